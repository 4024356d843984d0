"""Jobs around the readiness gate: registry views, the gate and its variants,
and the plan of what a load run does with each target."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadgate.operators import gate, planning
from loadgate.plans.common import middle_start, tables, to_timestamp
from loadgate.schemas import COMPLETED

# DuckDB reference for the registry's dependency edges.  DuckDB rejects
# single-quoted JSON, so such lists are re-quoted before parsing.
EDGES_CTE = """
edges AS (
  SELECT target_name, unnest(json_extract_string(js, '$[*]')) AS source_name
  FROM (
    SELECT target_name,
      CASE WHEN rtrim(source_tables) NOT LIKE '%]' THEN NULL
           WHEN json_valid(source_tables) THEN source_tables
           WHEN json_valid(replace(source_tables, '''', '"')) THEN replace(source_tables, '''', '"')
      END AS js
    FROM target_dependencies
  ) WHERE json_type(js) = 'ARRAY'
)"""


def list_targets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The registry's row count and every registered name, repeats kept."""
    (deps,) = tables(spark, tables_dir, "target_dependencies")
    return gate.list_targets(deps)


LIST_TARGETS_SQL = """
SELECT count(*) AS n_targets,
       coalesce(list_sort(list(target_name)), []) AS target_names
FROM target_dependencies
"""


def dependency_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per listed dependency of every registry row."""
    (deps,) = tables(spark, tables_dir, "target_dependencies")
    return gate.dependency_edges(deps)


DEPENDENCY_EDGES_SQL = "WITH " + EDGES_CTE + " SELECT target_name, source_name FROM edges"


def target_readiness(spark: SparkSession, tables_dir: str, label: str = COMPLETED) -> DataFrame:
    """The default gate: per target, dependencies with status rows and those
    complete; ready when the counts match."""
    deps, status = tables(spark, tables_dir, "target_dependencies", "source_status")
    return gate.readiness(deps, status, label)


TARGET_READINESS_SQL = (
    "WITH "
    + EDGES_CTE
    + """
SELECT e.target_name,
       count(*) AS n_dependencies,
       count(*) FILTER (WHERE s.load_status = 'Completed') AS n_completed,
       count(*) = count(*) FILTER (WHERE s.load_status = 'Completed') AS is_ready
FROM edges e JOIN source_status s ON s.table_name = e.source_name
GROUP BY e.target_name
"""
)


def target_readiness_strict(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The gate with never-reported dependencies counted as incomplete."""
    deps, status = tables(spark, tables_dir, "target_dependencies", "source_status")
    return gate.readiness(deps, status, strict=True)


TARGET_READINESS_STRICT_SQL = (
    "WITH "
    + EDGES_CTE
    + """
SELECT e.target_name,
       count(*) AS n_dependencies,
       count(*) FILTER (WHERE s.load_status = 'Completed') AS n_completed,
       count(*) = count(*) FILTER (WHERE s.load_status = 'Completed') AS is_ready
FROM edges e LEFT JOIN source_status s ON s.table_name = e.source_name
WHERE e.source_name IS NOT NULL
GROUP BY e.target_name
"""
)

# DuckDB reference for each source's newest status row.
NEWEST_STATUS_CTE = """
newest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY table_name ORDER BY
      start_time DESC NULLS LAST, end_time DESC NULLS LAST,
      (load_status IS NOT DISTINCT FROM 'Completed') ASC,
      last_updated DESC NULLS LAST, load_status ASC NULLS FIRST,
      error_message ASC NULLS FIRST) AS rn
    FROM source_status
  ) WHERE rn = 1
)"""


def target_readiness_latest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The gate judged on each source's newest status row only."""
    deps, status = tables(spark, tables_dir, "target_dependencies", "source_status")
    return gate.readiness(deps, status, latest_only=True)


TARGET_READINESS_LATEST_SQL = (
    "WITH "
    + EDGES_CTE
    + ","
    + NEWEST_STATUS_CTE
    + """
SELECT e.target_name,
       count(*) AS n_dependencies,
       count(*) FILTER (WHERE n.load_status = 'Completed') AS n_completed,
       count(*) = count(*) FILTER (WHERE n.load_status = 'Completed') AS is_ready
FROM edges e JOIN newest n ON n.table_name = e.source_name
GROUP BY e.target_name
"""
)


def latest_run_id(requests: DataFrame) -> int:
    """The newest job run: the greatest run_id (one scalar to the driver)."""
    return requests.agg(F.max("run_id")).first()[0]


def readiness_for_requested_targets(
    spark: SparkSession,
    tables_dir: str,
    run_id: int | None = None,
    label: str = COMPLETED,
) -> DataFrame:
    """The gate for the targets requested in one job run (default: the newest
    run), judged with the success label ``label``."""
    deps, status, requests = tables(
        spark, tables_dir, "target_dependencies", "source_status", "load_requests"
    )
    if run_id is None:
        run_id = latest_run_id(requests)
    wanted = requests.where(F.col("run_id") == F.lit(run_id)).select("target_name")
    return gate.readiness_for_targets(deps, status, wanted, label)


READINESS_FOR_REQUESTED_TARGETS_SQL = (
    "WITH "
    + EDGES_CTE
    + """,
wanted AS (SELECT DISTINCT target_name FROM load_requests
           WHERE run_id = (SELECT max(run_id) FROM load_requests))
SELECT e.target_name,
       count(*) AS n_dependencies,
       count(*) FILTER (WHERE s.load_status = 'Completed') AS n_completed,
       count(*) = count(*) FILTER (WHERE s.load_status = 'Completed') AS is_ready
FROM edges e JOIN source_status s ON s.table_name = e.source_name
WHERE e.target_name IN (SELECT target_name FROM wanted)
GROUP BY e.target_name
"""
)


def readiness_as_of(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Which targets were ready at ``as_of`` (default: the middle of the status
    history), judged on each source's newest attempt started by then."""
    deps, status = tables(spark, tables_dir, "target_dependencies", "source_status")
    at = to_timestamp(as_of) if as_of is not None else middle_start(status)
    return gate.readiness_as_of(deps, status, at)


READINESS_AS_OF_SQL = (
    "WITH "
    + EDGES_CTE
    + """,
t AS (SELECT make_timestamp((min(epoch_us(start_time)) + max(epoch_us(start_time))) // 2)::TIMESTAMPTZ AS at
      FROM source_status),
kept AS (
  SELECT * FROM (
    SELECT s.*, row_number() OVER (PARTITION BY table_name ORDER BY start_time DESC,
      end_time DESC NULLS LAST, (load_status IS NOT DISTINCT FROM 'Completed') ASC) AS rn
    FROM source_status s, t WHERE s.start_time IS NOT NULL AND s.start_time <= t.at
  ) WHERE rn = 1
)
SELECT e.target_name,
       count(*) AS n_dependencies,
       count(*) FILTER (WHERE k.load_status = 'Completed') AS n_completed,
       count(*) = count(*) FILTER (WHERE k.load_status = 'Completed') AS is_ready
FROM edges e JOIN kept k ON k.table_name = e.source_name
GROUP BY e.target_name
"""
)


def unreported_dependencies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dependencies that never reported, which the default gate ignores."""
    deps, status = tables(spark, tables_dir, "target_dependencies", "source_status")
    return gate.unreported_dependencies(deps, status)


UNREPORTED_DEPENDENCIES_SQL = (
    "WITH "
    + EDGES_CTE
    + """
SELECT DISTINCT target_name, source_name FROM edges e
WHERE source_name IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM source_status s WHERE s.table_name = e.source_name)
"""
)


def source_fanout(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per listed source: dependent targets, edges, and whether it reported."""
    deps, status = tables(spark, tables_dir, "target_dependencies", "source_status")
    return gate.source_fanout(deps, status)


SOURCE_FANOUT_SQL = (
    "WITH "
    + EDGES_CTE
    + """
SELECT source_name, count(DISTINCT target_name) AS n_targets, count(*) AS n_edges,
       EXISTS (SELECT 1 FROM source_status s WHERE s.table_name = e.source_name) AS reported
FROM edges e WHERE source_name IS NOT NULL
GROUP BY source_name
"""
)


def blocking_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every blocked target, the sources holding it back."""
    deps, status = tables(spark, tables_dir, "target_dependencies", "source_status")
    return gate.blocking_sources(deps, status)


_BLOCKED_CTE = """,
ready AS (
  SELECT e.target_name,
         count(*) = count(*) FILTER (WHERE s.load_status = 'Completed') AS is_ready
  FROM edges e JOIN source_status s ON s.table_name = e.source_name
  GROUP BY e.target_name
),
bad AS (
  SELECT table_name, count(*) AS n_bad_rows FROM source_status
  WHERE load_status IS DISTINCT FROM 'Completed' GROUP BY table_name
),
blocking AS (
  SELECT DISTINCT e.target_name, e.source_name, b.n_bad_rows
  FROM edges e JOIN ready r ON r.target_name = e.target_name AND NOT r.is_ready
  JOIN bad b ON b.table_name = e.source_name
)"""

BLOCKING_SOURCES_SQL = (
    "WITH " + EDGES_CTE + _BLOCKED_CTE + " SELECT target_name, source_name, n_bad_rows FROM blocking"
)


def target_readiness_by_system(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What blocks targets, rolled up per source system, so that incidents reach
    the team that owns the system."""
    deps, status = tables(spark, tables_dir, "target_dependencies", "source_status")
    return gate.readiness_by_system(gate.blocking_sources(deps, status))


TARGET_READINESS_BY_SYSTEM_SQL = (
    "WITH "
    + EDGES_CTE
    + _BLOCKED_CTE
    + """,
sources AS (SELECT DISTINCT split_part(source_name, '.', 1) AS system, source_name, n_bad_rows FROM blocking),
targets AS (
  SELECT split_part(source_name, '.', 1) AS system, count(DISTINCT target_name) AS n_blocked_targets
  FROM blocking GROUP BY 1)
SELECT system, any_value(n_blocked_targets) AS n_blocked_targets, count(*) AS n_blocking_sources,
  sum(n_bad_rows)::BIGINT AS n_bad_rows
FROM sources JOIN targets USING (system) GROUP BY system
"""
)


def top_blocking_sources(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    """The ``k`` sources blocking the most targets."""
    deps, status = tables(spark, tables_dir, "target_dependencies", "source_status")
    return gate.top_blocking_sources(gate.blocking_sources(deps, status), k)


TOP_BLOCKING_SOURCES_SQL = (
    "WITH "
    + EDGES_CTE
    + _BLOCKED_CTE
    + """
SELECT CAST(row_number() OVER (ORDER BY count(DISTINCT target_name) DESC, source_name) AS INTEGER) AS rank,
       source_name, count(DISTINCT target_name) AS blocked_targets
FROM blocking GROUP BY source_name
ORDER BY blocked_targets DESC, source_name LIMIT 20
"""
)


def resolve_transforms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The one stored transformation of each registered target that has one."""
    deps, config = tables(spark, tables_dir, "target_dependencies", "target_config")
    return planning.resolve_transforms(deps, config)


RESOLVE_TRANSFORMS_SQL = """
SELECT target_name, min({'t': logic_type, 'l': logic}).t AS logic_type,
       min({'t': logic_type, 'l': logic}).l AS logic
FROM target_config
WHERE target_name IN (SELECT target_name FROM target_dependencies)
GROUP BY target_name
"""


def plan_loads(
    spark: SparkSession, tables_dir: str, strict: bool = False, latest_only: bool = False
) -> DataFrame:
    """What a load run does with every registered target, and why."""
    deps, status, config = tables(
        spark, tables_dir, "target_dependencies", "source_status", "target_config"
    )
    return planning.plan_loads(deps, status, config, strict=strict, latest_only=latest_only)


# The plan's CTEs after the edge list, shared with other reference queries.
PLAN_PARTS_CTE = """
ready AS (
  SELECT e.target_name,
         count(*) = count(*) FILTER (WHERE s.load_status = 'Completed') AS is_ready
  FROM edges e JOIN source_status s ON s.table_name = e.source_name
  GROUP BY e.target_name
),
cfg AS (
  SELECT target_name, min({'t': logic_type, 'l': logic}).t AS logic_type,
         min({'t': logic_type, 'l': logic}).l AS logic
  FROM target_config GROUP BY target_name
),
plan AS (
  SELECT n.target_name,
    CASE WHEN r.is_ready IS NULL THEN 'no_readiness'
         WHEN NOT r.is_ready THEN 'blocked'
         WHEN c.logic_type IS NULL THEN 'no_config'
         WHEN c.logic_type NOT IN ('SQL', 'Notebook') THEN 'unsupported_type'
         ELSE 'run' END AS decision,
    c.logic_type, c.logic
  FROM (SELECT DISTINCT target_name FROM target_dependencies) n
  LEFT JOIN ready r USING (target_name) LEFT JOIN cfg c USING (target_name)
)"""

_PLAN_CTE = EDGES_CTE + "," + PLAN_PARTS_CTE

PLAN_LOADS_SQL = "WITH " + _PLAN_CTE + " SELECT target_name, decision, logic_type, logic FROM plan"


def blocked_audit_records(spark: SparkSession, tables_dir: str, run_time=None) -> DataFrame:
    """Failed audit rows for every target the run will not load, stamped with
    ``run_time`` (default: now)."""
    import datetime as dt

    deps, status, config = tables(
        spark, tables_dir, "target_dependencies", "source_status", "target_config"
    )
    at = to_timestamp(run_time) if run_time is not None else dt.datetime.now(dt.timezone.utc)
    return planning.blocked_audit_records(planning.plan_loads(deps, status, config), at)
