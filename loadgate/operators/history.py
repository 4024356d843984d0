"""Statistics over the load history of sources and targets.

Every per-source or per-target figure here is an aggregate that Spark splits
into a partial (map-side) and a final step, so a source that holds a large
share of the history is reduced inside each task before anything is shuffled.
Choosing "the newest row" is an aggregate too (``min`` of an ordering struct),
never a window over a whole key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadgate.functions.columns import (
    MICROS_PER_HOUR,
    is_exactly,
    micros,
    newest_audit_key,
    pick_first,
    seconds_between,
    source_system,
    utc_day,
)
from loadgate.schemas import COMPLETED, FAILED, IN_PROGRESS, RUNNING, STATUS_COLUMNS


def _hours(delta_micros: Column) -> Column:
    return delta_micros / F.lit(float(MICROS_PER_HOUR))


def completed_durations(status: DataFrame) -> DataFrame:
    """Completed loads with both times and a non-negative span, plus
    ``duration_s``; exact repeats stay separate rows."""
    return status.where(
        is_exactly("load_status", COMPLETED)
        & F.col("start_time").isNotNull()
        & F.col("end_time").isNotNull()
        & (F.col("end_time") >= F.col("start_time"))
    ).withColumn("duration_s", seconds_between("start_time", "end_time"))


def source_load_stats(status: DataFrame) -> DataFrame:
    """Per source: attempts by outcome and the spread of completed durations."""
    done = (
        is_exactly("load_status", COMPLETED)
        & F.col("start_time").isNotNull()
        & F.col("end_time").isNotNull()
        & (F.col("end_time") >= F.col("start_time"))
    )
    dur = F.when(done, seconds_between("start_time", "end_time"))
    stats = status.groupBy("table_name").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(is_exactly("load_status", COMPLETED)).alias("n_completed"),
        F.count_if(is_exactly("load_status", FAILED)).alias("n_failed"),
        F.avg(dur).alias("avg_duration_s"),
        F.min(dur).alias("min_duration_s"),
        F.max(dur).alias("max_duration_s"),
    )
    return stats.select(
        "table_name",
        "n_rows",
        "n_completed",
        "n_failed",
        (F.col("n_rows") - F.col("n_completed") - F.col("n_failed")).alias("n_other"),
        "avg_duration_s",
        "min_duration_s",
        "max_duration_s",
    )


def daily_source_load_summary(status: DataFrame) -> DataFrame:
    """Per UTC day of start and exact status value: attempts and distinct sources."""
    return (
        status.where(F.col("start_time").isNotNull())
        .groupBy(utc_day("start_time").alias("day"), "load_status")
        .agg(
            F.count(F.lit(1)).alias("n_loads"),
            F.countDistinct("table_name").alias("n_sources"),
        )
    )


def distinct_sources_per_day(status: DataFrame) -> DataFrame:
    """Per UTC day of start: distinct sources that attempted a load, and rows."""
    return (
        status.where(F.col("start_time").isNotNull())
        .groupBy(utc_day("start_time").alias("day"))
        .agg(
            F.countDistinct("table_name").alias("n_sources"),
            F.count(F.lit(1)).alias("n_rows"),
        )
    )


def last_completed_end(log: DataFrame, name: str = "table_name") -> DataFrame:
    """Per table: greatest non-null end_time of its exactly-'Completed' rows."""
    return log.groupBy(F.col("table_name").alias(name)).agg(
        F.max(F.when(is_exactly("load_status", COMPLETED), F.col("end_time"))).alias(
            "last_completed_end"
        )
    )


def source_freshness(status: DataFrame, as_of, stale_hours: float = 24.0) -> DataFrame:
    """When each source last loaded successfully and whether it is stale."""
    at = F.lit(as_of).cast("timestamp")
    since = _hours(micros(at) - micros("last_completed_end"))
    return last_completed_end(status).select(
        "table_name",
        "last_completed_end",
        since.alias("hours_since"),
        (F.col("last_completed_end").isNull() | (since > F.lit(float(stale_hours)))).alias(
            "stale"
        ),
    )


def target_freshness(deps: DataFrame, audit: DataFrame) -> DataFrame:
    """Per registered target: last successful load end and last attempt start."""
    registered = deps.select("target_name").distinct()
    per_table = audit.groupBy(F.col("table_name").alias("target_name")).agg(
        F.max(F.when(is_exactly("load_status", COMPLETED), F.col("end_time"))).alias(
            "last_completed_end"
        ),
        F.max("start_time").alias("last_attempt_start"),
    )
    joined = registered.join(per_table, "target_name", "left")
    return joined.select(
        "target_name",
        "last_completed_end",
        "last_attempt_start",
        F.col("last_completed_end").isNull().alias("never_loaded"),
    )


def target_run_summary(audit: DataFrame) -> DataFrame:
    """Per audited table: attempts, outcomes, last outcome and time span."""
    last_key = [
        F.col("start_time").isNull(),
        -micros("start_time"),
        ~is_exactly("load_status", FAILED),
        F.col("load_status").isNotNull(),
        F.col("load_status"),
    ]
    agg = audit.groupBy("table_name").agg(
        F.count(F.lit(1)).alias("n_attempts"),
        F.count_if(is_exactly("load_status", COMPLETED)).alias("n_completed"),
        F.count_if(is_exactly("load_status", FAILED)).alias("n_failed"),
        pick_first(last_key, ["load_status"], "_last"),
        F.min("start_time").alias("first_start"),
        F.max("start_time").alias("last_start"),
    )
    return agg.select(
        "table_name",
        "n_attempts",
        "n_completed",
        "n_failed",
        F.col("_last.row.load_status").alias("last_status"),
        "first_start",
        "last_start",
    )


def needed_audit_rows(audit: DataFrame, cutoff) -> DataFrame:
    """The audit log with ``_needed``: whether a row is recent, or a table's current
    state rests on it - its newest row and its last completed loads.

    Rows started at or after ``cutoff``, or at no known time, are recent.  Exact
    repeats are judged alike.
    """
    newest = latest_audit_per_target(audit).select("table_name", F.struct(*STATUS_COLUMNS).alias("_newest"))
    completed = F.coalesce(F.col("load_status") == COMPLETED, F.lit(False))
    ends = audit.groupBy("table_name").agg(F.max(F.when(completed, F.col("end_time"))).alias("_last_end"))
    recent = F.col("start_time").isNull() | (F.col("start_time") >= F.lit(cutoff).cast("timestamp"))
    is_newest = F.struct(*STATUS_COLUMNS).eqNullSafe(F.col("_newest"))
    is_last = completed & F.coalesce(F.col("end_time") == F.col("_last_end"), F.lit(False))
    return audit.join(newest.join(ends, "table_name"), "table_name").select(
        *STATUS_COLUMNS, (recent | is_newest | is_last).alias("_needed")
    )


def latest_audit_per_target(audit: DataFrame) -> DataFrame:
    """The newest audit row of every audited table, unchanged."""
    picked = audit.groupBy("table_name").agg(pick_first(newest_audit_key(), STATUS_COLUMNS))
    return picked.select(*[F.col(f"_pick.row.{c}").alias(c) for c in STATUS_COLUMNS])


def source_status_pivot(status: DataFrame) -> DataFrame:
    """One row per source with its attempts spread across status columns."""
    counts = status.groupBy("table_name").agg(
        F.count(F.lit(1)).alias("_n"),
        F.count_if(is_exactly("load_status", COMPLETED)).alias("n_completed"),
        F.count_if(is_exactly("load_status", FAILED)).alias("n_failed"),
        F.count_if(is_exactly("load_status", RUNNING)).alias("n_running"),
        F.count_if(is_exactly("load_status", IN_PROGRESS)).alias("n_in_progress"),
        F.count_if(F.col("load_status").isNull()).alias("n_null"),
    )
    other = F.col("_n") - (
        F.col("n_completed")
        + F.col("n_failed")
        + F.col("n_running")
        + F.col("n_in_progress")
        + F.col("n_null")
    )
    return counts.select(
        "table_name",
        "n_completed",
        "n_failed",
        "n_running",
        "n_in_progress",
        "n_null",
        other.alias("n_other"),
    )


def status_rollup_by_system(status: DataFrame) -> DataFrame:
    """Attempt counts per (system, status), per system and in total.

    A rollup, so Spark expands each row into its three grouping levels inside
    the partial aggregate; ``grouping_id`` tells a subtotal's null apart from
    a null status value.
    """
    rolled = (
        status.select(source_system("table_name").alias("system"), "load_status")
        .rollup("system", "load_status")
        .agg(F.count(F.lit(1)).alias("n_rows"), F.grouping_id().alias("_g"))
    )
    level = (
        F.when(F.col("_g") == 0, F.lit("status"))
        .when(F.col("_g") == 1, F.lit("system"))
        .otherwise(F.lit("total"))
    )
    return rolled.select(level.alias("level"), "system", "load_status", "n_rows")


def late_status_rows(status: DataFrame, hours: float = 1.0) -> DataFrame:
    """Status rows written more than ``hours`` after the load they describe
    ended (or started, while it has no end)."""
    anchor = F.coalesce(F.col("end_time"), F.col("start_time"))
    delay = micros("last_updated") - micros(anchor)
    return status.where(
        anchor.isNotNull()
        & F.col("last_updated").isNotNull()
        & (delay > F.lit(int(hours * MICROS_PER_HOUR)))
    ).select(*STATUS_COLUMNS, _hours(delay).alias("delay_h"))


def stuck_source_loads(status: DataFrame, as_of, hours: float = 6.0) -> DataFrame:
    """Loads still marked running ``hours`` after they started, with no later
    attempt of the same source.

    The few candidate rows are matched against one per-source maximum, so the
    history is aggregated, not joined to itself.
    """
    at = F.lit(as_of).cast("timestamp")
    limit = micros(at) - F.lit(int(hours * MICROS_PER_HOUR))
    candidates = status.where(
        F.col("load_status").isin(RUNNING, IN_PROGRESS)
        & F.col("end_time").isNull()
        & F.col("start_time").isNotNull()
        & (micros("start_time") <= limit)
    )
    newest = status.groupBy("table_name").agg(F.max("start_time").alias("_newest"))
    return candidates.join(newest, "table_name").where(
        F.col("start_time") >= F.col("_newest")
    ).select(
        "table_name",
        "start_time",
        _hours(micros(at) - micros("start_time")).alias("hours_running"),
    )


def refresh_interval_hours(freq: Column) -> Column:
    """Hours allowed between refreshes for a stored refresh_frequency."""
    norm = F.lower(F.regexp_replace(freq, r"^\s+|\s+$", ""))
    return (
        F.when(norm == "daily", F.lit(24.0))
        .when(norm == "hourly", F.lit(1.0))
        .when(norm == "weekly", F.lit(168.0))
        .when(norm == "15 minutes", F.lit(0.25))
    )


def refresh_overdue_targets(config: DataFrame, audit: DataFrame, as_of) -> DataFrame:
    """Targets whose last successful load is older than their refresh
    frequency allows at ``as_of``.

    Of a target's config rows the one with the smallest logic counts, and among
    rows with the same logic the one that asks for the most frequent refresh.
    """
    at = F.lit(as_of).cast("timestamp")
    interval = refresh_interval_hours(F.col("refresh_frequency")).alias("interval")
    # Null sorts first, so whether there is an interval is compared before it.
    order = F.struct("logic_type", "logic", interval.isNull().alias("none"), interval, "refresh_frequency")
    chosen = (
        config.groupBy("target_name").agg(F.min(order).alias("_c"))
        .select("target_name", "_c.refresh_frequency", F.col("_c.interval").alias("_interval"))
        .where(F.col("_interval").isNotNull())
    )
    last = last_completed_end(audit, "target_name")
    joined = chosen.join(last, "target_name", "left")
    age = _hours(micros(at) - micros("last_completed_end"))
    return joined.where(F.col("last_completed_end").isNull() | (age > F.col("_interval"))).select(
        "target_name",
        "refresh_frequency",
        "last_completed_end",
        (age - F.col("_interval")).alias("hours_overdue"),
    )


def owner_summary(config: DataFrame, audit: DataFrame) -> DataFrame:
    """Per owning team: configured targets, transform types and failed loads."""
    per_owner = config.groupBy("owner").agg(
        F.countDistinct("target_name").alias("n_targets"),
        F.count(F.lit(1)).alias("n_config_rows"),
        F.count_if(is_exactly("logic_type", "SQL")).alias("n_sql"),
        F.count_if(is_exactly("logic_type", "Notebook")).alias("n_notebook"),
    )
    failed = (
        audit.where(is_exactly("load_status", FAILED))
        .groupBy(F.col("table_name").alias("target_name"))
        .agg(F.count(F.lit(1)).alias("_failed"))
    )
    owned = config.select("owner", "target_name").distinct()
    failed_per_owner = (
        owned.join(failed, "target_name")
        .groupBy("owner")
        .agg(F.sum("_failed").alias("failed_loads"))
    )
    joined = per_owner.join(failed_per_owner, per_owner["owner"].eqNullSafe(failed_per_owner["owner"]), "left")
    return joined.select(
        per_owner["owner"],
        "n_targets",
        "n_config_rows",
        "n_sql",
        "n_notebook",
        (F.col("n_config_rows") - F.col("n_sql") - F.col("n_notebook")).alias("n_other"),
        F.coalesce(F.col("failed_loads"), F.lit(0)).cast("long").alias("failed_loads"),
    )
