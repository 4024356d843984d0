"""Learned estimates from the load history.

Both models are count tables learned with grouped aggregates, so training is
one distributed pass and scoring is a join:

* failure chance: additive log-odds of the source's failure rate (shrunk
  towards the overall rate when it has few attempts), the hour of day of
  the start, and whether the source's previous attempt failed;
* load duration: the median log-duration of the source in training, shrunk
  towards the global median when the source has few loads.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadgate.functions.columns import MICROS_PER_HOUR, is_exactly, micros, seconds_between
from loadgate.operators.sequence import time_bucket, with_previous_in_order
from loadgate.schemas import COMPLETED, FAILED
from loadgate.sources.lineage import cut_lineage

DEFAULT_CUTOFF = dt.datetime(2026, 3, 20, tzinfo=dt.timezone.utc)


def _labelled(status: DataFrame) -> DataFrame:
    return status.where(
        F.col("start_time").isNotNull() & F.col("load_status").isin(COMPLETED, FAILED)
    ).select(
        "table_name",
        "start_time",
        is_exactly("load_status", FAILED).cast("int").alias("label"),
    )


def previous_failed(status: DataFrame, rows: DataFrame) -> DataFrame:
    """For (table_name, start_time) rows: whether the source's latest attempt
    started strictly earlier failed (null when there is none).  Attempts
    sharing a start time count as failed if any of them failed."""
    per_start = (
        status.where(F.col("start_time").isNotNull())
        .groupBy("table_name", "start_time")
        .agg(F.max(is_exactly("load_status", FAILED)).alias("_failed"))
    )
    prev = with_previous_in_order(
        per_start, ["table_name"], ["start_time"], time_bucket("start_time"), ["_failed"]
    ).select(
        "table_name",
        "start_time",
        F.when(F.col("has_prev"), F.col("prev__failed")).alias("prev_failed"),
    )
    return rows.select("table_name", "start_time").distinct().join(
        prev, ["table_name", "start_time"], "left"
    )


def _logit(p: Column) -> Column:
    q = F.least(F.greatest(p, F.lit(1e-6)), F.lit(1 - 1e-6))
    return F.log(q / (F.lit(1.0) - q))


def _hour_of_day(ts: str) -> Column:
    return (F.floor(micros(ts) / F.lit(MICROS_PER_HOUR)) % 24).cast("int")


def predict_source_failure(status: DataFrame, cutoff=DEFAULT_CUTOFF, strength: float = 20.0) -> DataFrame:
    """Chance that each attempt starting at or after ``cutoff`` fails, learned
    from attempts before it.

    Three effects add on the log-odds scale: the source's own failure rate
    (shrunk towards the overall rate), the UTC hour of the start, and
    whether the source's previous attempt failed.  Each is a grouped count
    over the training rows; the hour and previous-attempt tables have 24 and
    3 rows, so they are broadcast.
    """
    at = F.lit(cutoff).cast("timestamp")
    rows = _labelled(status)
    feats = rows.join(previous_failed(status, rows), ["table_name", "start_time"])
    feats = feats.withColumn("prev", F.coalesce(F.col("prev_failed").cast("int"), F.lit(-1)))
    feats = feats.withColumn("hour", _hour_of_day("start_time"))
    # Four aggregates and the scoring read the features; build them once.
    feats = cut_lineage(feats)
    train = feats.where(F.col("start_time") < at)
    overall = train.agg(F.avg("label")).first()[0] or 0.0
    base = _logit(F.lit(float(overall)))
    by_hour = train.groupBy("hour").agg(
        (_logit(F.avg("label")) - base).alias("_lh")
    )
    by_prev = train.groupBy("prev").agg(
        (_logit(F.avg("label")) - base).alias("_lp")
    )
    per_source = train.groupBy("table_name").agg(
        F.sum("label").alias("_f"), F.count(F.lit(1)).alias("_n")
    )
    test = feats.where(F.col("start_time") >= at)
    scored = (
        test.join(per_source, "table_name", "left")
        .join(F.broadcast(by_hour), "hour", "left")
        .join(F.broadcast(by_prev), "prev", "left")
    )
    p_source = (F.coalesce(F.col("_f"), F.lit(0)) + F.lit(strength * overall)) / (
        F.coalesce(F.col("_n"), F.lit(0)) + F.lit(strength)
    )
    z = _logit(p_source) + F.coalesce(F.col("_lh"), F.lit(0.0)) + F.coalesce(F.col("_lp"), F.lit(0.0))
    p = F.lit(1.0) / (F.lit(1.0) + F.exp(-z))
    return scored.select("table_name", "start_time", p.cast("double").alias("p_failed"))


def _completed(status: DataFrame) -> DataFrame:
    return status.where(
        is_exactly("load_status", COMPLETED)
        & F.col("start_time").isNotNull()
        & F.col("end_time").isNotNull()
        & (F.col("end_time") > F.col("start_time"))
    ).withColumn("duration_s", seconds_between("start_time", "end_time"))


def predict_load_duration(status: DataFrame, cutoff=DEFAULT_CUTOFF, strength: float = 5.0) -> DataFrame:
    """Predicted duration of each completed load starting at or after
    ``cutoff``, learned from completed loads before it."""
    at = F.lit(cutoff).cast("timestamp")
    loads = _completed(status).withColumn("_ln", F.log("duration_s"))
    train = loads.where(F.col("start_time") < at)
    overall = train.agg(F.percentile_approx("_ln", 0.5, 10_000)).first()[0] or 0.0
    per_source = train.groupBy("table_name").agg(
        F.percentile_approx("_ln", 0.5, 10_000).alias("_m"), F.count(F.lit(1)).alias("_n")
    )
    test = loads.where(F.col("start_time") >= at)
    scored = test.join(per_source, "table_name", "left")
    n = F.coalesce(F.col("_n"), F.lit(0))
    g = F.lit(float(overall))
    ln_pred = (F.coalesce(F.col("_m"), F.lit(0.0)) * n + g * F.lit(strength)) / (n + F.lit(strength))
    return scored.select("table_name", "start_time", F.exp(ln_pred).alias("predicted_s"))
