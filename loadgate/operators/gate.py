"""The readiness gate and the registry views it is built from.

A target is ready when every status row of every dependency that has reported
is complete.  The gate never joins raw status rows to edges: it first reduces
``source_status`` to one row per source (a partial aggregate, so a source that
holds a large share of the history is combined on the map side), and only
that small per-source summary meets the edge list.  The counts are the same as
joining every edge to every status row, without the fan-out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loadgate.functions.columns import (
    is_exactly,
    newest_status_key,
    parse_source_list,
    pick_first,
)
from loadgate.schemas import COMPLETED, STATUS_COLUMNS

READINESS_COLUMNS = ["target_name", "n_dependencies", "n_completed", "is_ready"]


def dependency_edges(deps: DataFrame) -> DataFrame:
    """One ``(target_name, source_name)`` row per element of each registry list.

    Repeated elements and repeated registry rows each give their own row; a
    JSON null element gives a null ``source_name``; lists that are null, empty
    or not a JSON array give no row.  Names are kept exactly as written.
    """
    return deps.select(
        "target_name",
        F.explode(parse_source_list(F.col("source_tables"))).alias("source_name"),
    )


def list_targets(deps: DataFrame) -> DataFrame:
    """One row: the registry's row count and every target name, sorted.

    A target registered twice is counted and listed twice.  This returns a
    single row by design, so its array grows with the registry.
    """
    return deps.agg(
        F.count(F.lit(1)).alias("n_targets"),
        F.sort_array(F.collect_list("target_name")).alias("target_names"),
    )


def source_outcome_counts(status: DataFrame, label: str = COMPLETED) -> DataFrame:
    """Per source: all status rows and those whose status equals ``label``."""
    return status.groupBy(F.col("table_name").alias("source_name")).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(is_exactly("load_status", label)).alias("n_done"),
    )


def newest_status(status: DataFrame) -> DataFrame:
    """Each source's newest status row, all six columns unchanged.

    Newest means greatest start_time, then greatest end_time, then a row that
    is not 'Completed', then greatest last_updated, then smallest status and
    error text, nulls counting as oldest or smallest.  The choice is a
    ``min`` over an ordering struct, so it aggregates partially per task.
    """
    picked = status.groupBy("table_name").agg(
        pick_first(newest_status_key(), STATUS_COLUMNS, "_pick")
    )
    return picked.select(*[F.col(f"_pick.row.{c}").alias(c) for c in STATUS_COLUMNS])


def _finish(df: DataFrame) -> DataFrame:
    return df.select(
        "target_name",
        "n_dependencies",
        "n_completed",
        (F.col("n_dependencies") == F.col("n_completed")).alias("is_ready"),
    )


def _listed_edges(deps: DataFrame) -> DataFrame:
    return dependency_edges(deps).where(F.col("source_name").isNotNull())


def readiness(
    deps: DataFrame,
    status: DataFrame,
    label: str = COMPLETED,
    strict: bool = False,
    latest_only: bool = False,
    counts: DataFrame | None = None,
) -> DataFrame:
    """Readiness of every registered target.

    Default: each edge counts every status row of its source; edges whose
    source never reported are ignored, so a target can be ready with an input
    that never loaded, and a target none of whose sources reported has no row.
    ``n_completed`` counts rows whose status equals ``label`` exactly.

    ``strict``: an edge whose source never reported adds one dependency and no
    completion, so such a target is never ready.

    ``latest_only``: each source is judged on its newest status row only, so
    an old failure no longer blocks and a new one does.

    ``counts``, if given, are the ``source_outcome_counts`` of ``status`` for
    ``label``, which then need not be counted again.
    """
    edges = _listed_edges(deps)
    if latest_only:
        newest = newest_status(status).select(
            F.col("table_name").alias("source_name"),
            F.lit(1).cast("long").alias("n_rows"),
            is_exactly("load_status", label).cast("long").alias("n_done"),
        )
        per_source = newest
    else:
        per_source = source_outcome_counts(status, label) if counts is None else counts
    how = "left" if strict else "inner"
    joined = edges.join(per_source, "source_name", how)
    counts = joined.groupBy("target_name").agg(
        F.sum(F.coalesce(F.col("n_rows"), F.lit(1))).cast("long").alias("n_dependencies"),
        F.sum(F.coalesce(F.col("n_done"), F.lit(0))).cast("long").alias("n_completed"),
    )
    return _finish(counts)


def status_of_inputs(deps: DataFrame, status: DataFrame) -> DataFrame:
    """The status rows of the sources that ``deps`` lists, before any is counted."""
    listed = _listed_edges(deps).select(F.col("source_name").alias("table_name")).distinct()
    return status.join(listed, "table_name", "left_semi")


def readiness_for_targets(
    deps: DataFrame,
    status: DataFrame,
    targets: DataFrame,
    label: str = COMPLETED,
    **gate_options,
) -> DataFrame:
    """The gate restricted to the names in ``targets`` (column ``target_name``).

    The names are matched exactly; a name given twice gives one row.  The
    registry and the history are filtered before the gate runs, so only the
    requested targets' edges are joined and only their sources' rows counted.
    """
    wanted = targets.select("target_name").distinct()
    scoped = deps.join(wanted, "target_name", "left_semi")
    return readiness(scoped, status_of_inputs(scoped, status), label, **gate_options)


def newest_as_of(status: DataFrame, as_of) -> DataFrame:
    """Each source's newest status row among rows started at or before ``as_of``."""
    started = status.where(
        F.col("start_time").isNotNull() & (F.col("start_time") <= F.lit(as_of).cast("timestamp"))
    )
    return newest_status(started)


def readiness_as_of(deps: DataFrame, status: DataFrame, as_of) -> DataFrame:
    """Which targets were ready at ``as_of``, judged on each source's newest
    attempt started by then.  A running attempt counts as not completed."""
    newest = newest_as_of(status, as_of).select(
        F.col("table_name").alias("source_name"),
        is_exactly("load_status", COMPLETED).alias("done"),
    )
    joined = _listed_edges(deps).join(newest, "source_name", "inner")
    counts = joined.groupBy("target_name").agg(
        F.count(F.lit(1)).alias("n_dependencies"),
        F.count_if("done").alias("n_completed"),
    )
    return _finish(counts)


def unreported_dependencies(deps: DataFrame, status: DataFrame) -> DataFrame:
    """Distinct ``(target_name, source_name)`` edges whose source has no status
    row at all - the inputs the default gate silently ignores."""
    reported = status.select(F.col("table_name").alias("source_name")).distinct()
    return (
        _listed_edges(deps)
        .join(reported, "source_name", "left_anti")
        .select("target_name", "source_name")
        .distinct()
    )


def source_fanout(deps: DataFrame, status: DataFrame) -> DataFrame:
    """Per listed source: distinct dependent targets, edges naming it, and
    whether it ever reported."""
    reported = status.select(
        F.col("table_name").alias("source_name"), F.lit(True).alias("reported")
    ).distinct()
    per_source = _listed_edges(deps).groupBy("source_name").agg(
        F.countDistinct("target_name").alias("n_targets"),
        F.count(F.lit(1)).alias("n_edges"),
    )
    return per_source.join(reported, "source_name", "left").select(
        "source_name",
        "n_targets",
        "n_edges",
        F.coalesce(F.col("reported"), F.lit(False)).alias("reported"),
    )


def blocking_sources(deps: DataFrame, status: DataFrame, label: str = COMPLETED) -> DataFrame:
    """For each target the default gate blocks, the sources holding it back.

    ``n_bad_rows`` is the number of the source's status rows whose status is
    not ``label`` exactly (null included).
    """
    per_source = source_outcome_counts(status, label).where(F.col("n_rows") > F.col("n_done"))
    blocked = readiness(deps, status, label).where(~F.col("is_ready")).select("target_name")
    pairs = _listed_edges(deps).join(blocked, "target_name", "left_semi").distinct()
    return pairs.join(per_source, "source_name", "inner").select(
        "target_name",
        "source_name",
        (F.col("n_rows") - F.col("n_done")).alias("n_bad_rows"),
    )


def readiness_by_system(blocking: DataFrame) -> DataFrame:
    """Blocked targets, blocking sources and their unfinished status rows per
    source system, the part of a source's name before its first dot.

    ``blocking`` holds the pairs of ``blocking_sources``.  A source's rows count
    once, however many targets it blocks.
    """
    system = F.substring_index("source_name", ".", 1).alias("system")
    per_source = blocking.groupBy(system, "source_name").agg(F.max("n_bad_rows").alias("n_bad_rows"))
    sources = per_source.groupBy("system").agg(
        F.count("*").alias("n_blocking_sources"), F.sum("n_bad_rows").alias("n_bad_rows")
    )
    targets = blocking.groupBy(system).agg(F.countDistinct("target_name").alias("n_blocked_targets"))
    return targets.join(sources, "system").select(
        "system", "n_blocked_targets", "n_blocking_sources", "n_bad_rows"
    )


def top_blocking_sources(blocking: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` sources that block the most targets, ties by name.

    A top-k report: ``orderBy(...).limit(k)`` plans as a per-partition top-k
    followed by one small merge, so no task sorts the whole input.
    """
    per_source = blocking.groupBy("source_name").agg(
        F.countDistinct("target_name").alias("blocked_targets")
    )
    top = per_source.orderBy(F.col("blocked_targets").desc(), F.col("source_name")).limit(k)
    order = Window.orderBy(F.col("blocked_targets").desc(), F.col("source_name"))
    return top.select(
        F.row_number().over(order).cast("int").alias("rank"), "source_name", "blocked_targets"
    )
