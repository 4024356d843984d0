"""Raw change rows: the history of each record, and what each load brought."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loadgate.functions.columns import is_exactly
from loadgate.operators.asof import asof
from loadgate.schemas import COMPLETED, RAW_COLUMNS

RECORD = ["source_name", "record_key"]


def has_place() -> Column:
    """Whether a change row says which record it changes, and when."""
    return F.col("record_key").isNotNull() & F.col("changed_at").isNotNull()


def winning_changes(rows: DataFrame) -> DataFrame:
    """Of a record's rows of the same instant the one landed last.  The choice is
    an aggregate that does not depend on the order or number of batches."""
    last = F.max_by(F.struct(*RAW_COLUMNS), "row_id").alias("_last")
    return rows.where(has_place()).groupBy(*RECORD, "changed_at").agg(last).select("_last.*")


def record_periods(changes: DataFrame) -> DataFrame:
    """One row per period in which a record kept the same values.

    ``changes`` holds one row per record and instant.  A row of type 'delete' ends
    the record; any other gives its category and amount.  A row that repeats
    the state in force starts nothing new.
    """
    in_time = Window.partitionBy(*RECORD).orderBy("changed_at")
    state = F.struct(
        is_exactly("change_type", "delete").alias("gone"),
        F.when(~is_exactly("change_type", "delete"), F.struct("category", "amount_cents")).alias("values"),
    )
    turns = (
        changes.withColumn("_state", state)
        .withColumn("_before", F.lag("_state").over(in_time))
        .where(~F.col("_state").eqNullSafe(F.col("_before")))
        .withColumn("valid_to", F.lead("changed_at").over(in_time))
    )
    return turns.where(~F.col("_state.gone")).select(
        *RECORD, "category", "amount_cents", F.col("changed_at").alias("valid_from"), "valid_to"
    )


def loads_with_rows(status: DataFrame, raw: DataFrame) -> DataFrame:
    """Every completed load of the sources in ``raw`` with the rows it brought.

    A row belongs to its source's first completed load that started at or after
    the row's change.  Rows of the same instant are counted before the lookup,
    and loads that brought nothing are kept with a count of 0.
    """
    loads = (
        status.where(is_exactly("load_status", COMPLETED) & F.col("start_time").isNotNull())
        .select(F.col("table_name").alias("source_name"), "start_time")
        .distinct()
        .join(raw.select("source_name").distinct(), "source_name", "left_semi")
    )
    instants = raw.where("changed_at is not null").groupBy("source_name", "changed_at").agg(F.count("*").alias("n"))
    found = asof(
        instants,
        loads,
        keys=["source_name"],
        query_id=["changed_at", "n"],
        query_time=F.unix_micros("changed_at"),
        event_time=F.unix_micros("start_time"),
        payload=["start_time"],
        forward=True,
    )
    brought = (
        found.where("match is not null")
        .groupBy("source_name", F.col("match.start_time").alias("start_time"))
        .agg(F.sum("n").alias("n_rows"), F.max("changed_at").alias("last_change"))
    )
    return loads.join(brought, ["source_name", "start_time"], "left").select(
        "source_name", "start_time", F.coalesce("n_rows", F.lit(0)).cast("long").alias("n_rows"), "last_change"
    )


def newest_changes(rows: DataFrame) -> DataFrame:
    """Each record's last change: the latest, and of one instant the one landed last."""
    last = F.max_by(F.struct(*RAW_COLUMNS), F.struct("changed_at", "row_id")).alias("_last")
    return rows.where(has_place()).groupBy(*RECORD).agg(last).select("_last.*")


def totals_by_category(newest: DataFrame, sign: int = 1) -> DataFrame:
    """Records that exist, by raw table and category, and the sum of their amounts,
    given each record's newest change."""
    return (
        newest.where(~is_exactly("change_type", "delete"))
        .groupBy("source_name", "category")
        .agg(
            (F.count("*") * sign).alias("n_records"),
            (F.coalesce(F.sum("amount_cents"), F.lit(0)) * sign).alias("total_cents"),
        )
    )
