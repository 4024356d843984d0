"""Data-quality checks of the control tables.

Each check classifies rows instead of dropping them, so a caller can route
the failing rows to a quarantine table and pass the rest on.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadgate.functions.columns import first_line, is_exactly, parse_source_list
from loadgate.operators.gate import dependency_edges
from loadgate.schemas import COMPLETED, FAILED, KNOWN_STATUSES, STATUS_COLUMNS, SUPPORTED_TYPES


def strip_ws(c: Column) -> Column:
    """Remove leading and trailing white space (not only blanks)."""
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def _codes(*pairs: tuple[Column, str]) -> Column:
    """Array of the codes whose condition holds, in the given order."""
    tagged = F.array(*[F.when(cond, F.lit(code)) for cond, code in pairs])
    return F.filter(tagged, lambda x: x.isNotNull())


def dedupe_rows(df: DataFrame, columns: list[str]) -> DataFrame:
    """Distinct rows over ``columns`` (nulls equal) with their copy count."""
    return df.groupBy(*columns).agg(F.count(F.lit(1)).alias("n_copies"))


def dedupe_source_status(status: DataFrame) -> DataFrame:
    return dedupe_rows(status, STATUS_COLUMNS)


def duplicate_target_registrations(deps: DataFrame) -> DataFrame:
    """Targets registered more than once and whether their lists agree."""
    agg = deps.groupBy("target_name").agg(
        F.count(F.lit(1)).alias("n_rows"),
        (
            F.countDistinct("source_tables")
            + F.max(F.col("source_tables").isNull().cast("long"))
        ).alias("n_distinct_lists"),
    )
    return agg.where(F.col("n_rows") >= 2).select(
        "target_name",
        "n_rows",
        F.col("n_distinct_lists").cast("long").alias("n_distinct_lists"),
        (F.col("n_distinct_lists") == 1).alias("same_lists"),
    )


def dependency_drift(deps: DataFrame, config: DataFrame) -> DataFrame:
    """Names listed on only one side: the registry's JSON list or the config's
    comma-separated dependencies text."""
    registry = (
        dependency_edges(deps)
        .where(F.col("source_name").isNotNull())
        .groupBy("target_name")
        .agg(F.collect_set("source_name").alias("_reg"))
    )
    registered = deps.select("target_name").distinct().join(registry, "target_name", "left")
    pieces = config.where(F.col("dependencies").isNotNull()).select(
        "target_name",
        F.explode_outer(F.split(F.col("dependencies"), ",")).alias("_piece"),
    )
    pieces = pieces.withColumn("_piece", strip_ws(F.col("_piece")))
    configured = pieces.groupBy("target_name").agg(
        F.collect_set(F.when(F.length("_piece") > 0, F.col("_piece"))).alias("_cfg")
    )
    joined = registered.join(configured, "target_name", "inner")
    reg = F.coalesce(F.col("_reg"), F.array().cast("array<string>"))
    cfg = F.col("_cfg")
    out = joined.select(
        "target_name",
        F.array_sort(F.array_except(reg, cfg)).alias("only_in_registry"),
        F.array_sort(F.array_except(cfg, reg)).alias("only_in_config"),
    )
    return out.where((F.size("only_in_registry") > 0) | (F.size("only_in_config") > 0))


def validate_source_status(status: DataFrame) -> DataFrame:
    """Every status row with the rules it breaks; clean rows are left out."""
    st = F.col("load_status")
    reasons = _codes(
        (st.isNull(), "null_status"),
        (st.isNotNull() & ~st.isin(*KNOWN_STATUSES), "unknown_status"),
        (F.col("start_time").isNull(), "null_start"),
        (F.col("end_time") < F.col("start_time"), "end_before_start"),
        (st.isin(COMPLETED, FAILED) & F.col("end_time").isNull(), "finished_without_end"),
        (strip_ws(F.col("table_name")) != F.col("table_name"), "padded_name"),
    )
    return status.select(*STATUS_COLUMNS, reasons.alias("reasons")).where(F.size("reasons") > 0)


def clean_source_status(status: DataFrame) -> DataFrame:
    """The status rows that break no rule, unchanged."""
    flagged = validate_source_status(status).drop("reasons")
    return status.exceptAll(flagged)


def validate_dependency_lists(deps: DataFrame) -> DataFrame:
    """Each registry row's dependency list, as 'ok' or its first defect."""
    arr = parse_source_list(F.col("source_tables"))
    issue = (
        F.when(F.col("source_tables").isNull(), F.lit("null_list"))
        .when(arr.isNull(), F.lit("not_json_array"))
        .when(F.size(arr) == 0, F.lit("empty_list"))
        .when(F.exists(arr, lambda x: x.isNull()), F.lit("null_element"))
        .when(F.size(F.array_distinct(arr)) < F.size(arr), F.lit("repeated_source"))
        .when(F.exists(arr, lambda x: strip_ws(x) != x), F.lit("padded_name"))
        .otherwise(F.lit("ok"))
    )
    n = F.when(arr.isNotNull(), F.size(arr))
    return deps.select("target_name", issue.alias("issue"), n.cast("int").alias("n_elements"))


def validate_target_config(deps: DataFrame, config: DataFrame) -> DataFrame:
    """Targets whose config is missing, orphaned, repeated, conflicting or of
    an unsupported type."""
    per_cfg = config.groupBy("target_name").agg(
        F.count(F.lit(1)).alias("n_config_rows"),
        F.countDistinct(F.struct("logic_type", "logic")).alias("_pairs"),
        F.count_if(
            ~F.coalesce(F.col("logic_type").isin(*SUPPORTED_TYPES), F.lit(False))
        ).alias("_unsupported"),
    )
    registered = deps.select("target_name").distinct().withColumn("_reg", F.lit(True))
    joined = per_cfg.join(registered, "target_name", "full_outer")
    n = F.coalesce(F.col("n_config_rows"), F.lit(0))
    reg = F.coalesce(F.col("_reg"), F.lit(False))
    issues = _codes(
        (reg & (n == 0), "no_config"),
        (~reg & (n > 0), "orphan_config"),
        (n >= 2, "repeated_config"),
        (F.coalesce(F.col("_pairs"), F.lit(0)) >= 2, "conflicting_config"),
        (F.coalesce(F.col("_unsupported"), F.lit(0)) > 0, "unsupported_type"),
    )
    out = joined.select("target_name", issues.alias("issues"), n.cast("long").alias("n_config_rows"))
    return out.where(F.size("issues") > 0)


def failed_messages(source_status: DataFrame, target_status: DataFrame) -> DataFrame:
    """Failed rows with error text from both logs: log, table_name, first_line."""
    def pick(df: DataFrame, log: str) -> DataFrame:
        return df.where(
            is_exactly("load_status", FAILED) & F.col("error_message").isNotNull()
        ).select(
            F.lit(log).alias("log"),
            "table_name",
            "error_message",
            first_line(F.col("error_message")).alias("first_line"),
        )

    return pick(source_status, "source").unionByName(pick(target_status, "target"))


def error_message_counts(source_status: DataFrame, target_status: DataFrame) -> DataFrame:
    """Failure texts per log, grouped by their first line."""
    return (
        failed_messages(source_status, target_status)
        .groupBy("log", "first_line")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.countDistinct("table_name").alias("n_tables"),
        )
    )
