"""Per-run views of load requests."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadgate.functions.columns import MICROS_PER_DAY, is_exactly, micros
from loadgate.operators.sequence import running
from loadgate.schemas import COMPLETED


def requests_per_run(requests: DataFrame, deps: DataFrame) -> DataFrame:
    """Per job run: requests, distinct and repeated targets, unknown targets,
    and the span of request times."""
    registered = deps.select("target_name").distinct().withColumn("_known", F.lit(True))
    flagged = requests.join(registered, "target_name", "left")
    agg = flagged.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("n_requests"),
        F.countDistinct("target_name").alias("n_distinct_targets"),
        F.count_if(F.col("_known").isNull()).alias("n_unregistered"),
        F.min("requested_at").alias("first_request"),
        F.max("requested_at").alias("last_request"),
    )
    return agg.select(
        "run_id",
        "n_requests",
        "n_distinct_targets",
        (F.col("n_requests") - F.col("n_distinct_targets")).alias("n_repeated"),
        "n_unregistered",
        "first_request",
        "last_request",
    )


def stopped_runs(events: DataFrame) -> DataFrame:
    """Runs whose last known state is 'stopped'; of several states at the same last
    moment one is enough."""
    stopped = is_exactly("run_state", "stopped").alias("stopped")
    last = events.where("event_time is not null").groupBy("run_id").agg(F.max(F.struct("event_time", stopped)).alias("_last"))
    return last.where("_last.stopped").select("run_id")


def left_undone(runs: DataFrame, requests: DataFrame, audit: DataFrame) -> DataFrame:
    """Targets that the ``runs`` requested and that no load was tried for since.

    One row per target: in how many runs it is pending, and since when.  A run
    begins with its first request.
    """
    asked = requests.join(runs, "run_id", "left_semi")
    began = asked.groupBy("run_id").agg(F.min("requested_at").alias("began"))
    names = asked.select("run_id", "target_name").distinct().join(began, "run_id")
    tried = audit.groupBy(F.col("table_name").alias("target_name")).agg(F.max("start_time").alias("tried"))
    pending = names.join(tried, "target_name", "left").where("tried is null or tried < began")
    return pending.groupBy("target_name").agg(F.count("*").alias("n_runs"), F.min("began").alias("pending_since"))


def run_queue(requests: DataFrame, audit: DataFrame, at_once: int = 2) -> DataFrame:
    """How long each job run waits and takes if runs go one at a time, in order of
    arrival, and each loads ``at_once`` targets at the same time.

    A load takes its target's median time.  A run is worked through in the order of
    its requests, each load going where one ends first.  The queue itself needs no
    loop: with S the time that all runs up to one take together, that run ends at S
    plus the greatest idle time before any run up to it, and both are running
    aggregates.
    """
    done = audit.where(is_exactly("load_status", COMPLETED) & (F.col("end_time") >= F.col("start_time")))
    span = micros("end_time") - micros("start_time")
    # Half microseconds, so that a median between two values stays whole.
    usual = done.groupBy(F.col("table_name").alias("target_name")).agg((F.percentile(span, 0.5) * 2).cast("long").alias("d"))
    loads = requests.join(usual, "target_name", "left").select(
        "run_id", "requested_at", "request_id", F.coalesce("d", F.lit(0)).alias("d")
    )
    in_turn = F.sort_array(F.collect_list(F.struct("requested_at", "request_id", "d")))
    free = F.array_repeat(F.lit(0).cast("long"), at_once)
    ends = F.aggregate(
        "turns", free, lambda ends, load: F.array_sort(F.concat(F.array(ends[0] + load["d"]), F.slice(ends, 2, at_once - 1)))
    )
    runs = (
        loads.groupBy("run_id")
        .agg((micros(F.min("requested_at")) * 2).alias("arrival"), F.count("*").alias("n_loads"), in_turn.alias("turns"))
        .select("run_id", "arrival", "n_loads", F.array_max(ends).alias("takes"))
    )
    order, day = [F.col("arrival"), F.col("run_id")], F.floor(F.col("arrival") / F.lit(2 * MICROS_PER_DAY))
    summed = running(runs, [], order, day, {"total": ("sum", F.col("takes"))})
    idle = F.col("arrival") - (F.col("total") - F.col("takes"))
    queued = running(summed, [], order, day, {"idle": ("max", idle)})
    begins = F.col("idle") + F.col("total") - F.col("takes")
    return queued.select(
        "run_id", "n_loads", ((begins - F.col("arrival")) / 2e6).alias("wait_s"), (F.col("takes") / 2e6).alias("run_s")
    )
