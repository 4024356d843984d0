"""Jobs over the multi-level dependency graph."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loadgate.operators import graph
from loadgate.plans.common import tables
from loadgate.plans.gating import EDGES_CTE

# DuckDB reference for the target-to-target closure.  The recursion is
# bounded at 64 edges, so it only serves registries whose chains of targets
# are shorter than that; the Spark job itself has no such bound.
_CLOSURE_CTE = (
    "WITH RECURSIVE "
    + EDGES_CTE
    + """,
r AS (SELECT DISTINCT target_name FROM target_dependencies),
e AS (SELECT DISTINCT target_name, source_name FROM edges WHERE source_name IS NOT NULL),
i AS (SELECT DISTINCT target_name AS src, source_name AS dst FROM e
      WHERE source_name IN (SELECT target_name FROM r)),
leaf AS (SELECT * FROM e WHERE source_name NOT IN (SELECT target_name FROM r)),
walk(src, dst, depth) AS (
  SELECT src, dst, 1 FROM i
  UNION
  SELECT w.src, i.dst, w.depth + 1 FROM walk w JOIN i ON i.src = w.dst WHERE w.depth < 64),
reach AS (SELECT src, dst, min(depth) AS depth FROM walk GROUP BY 1, 2),
ts AS (SELECT target_name, source_name, min(depth)::INTEGER AS depth FROM (
  SELECT target_name, source_name, 1 AS depth FROM leaf
  UNION ALL
  SELECT reach.src, leaf.source_name, reach.depth + 1 FROM reach JOIN leaf ON leaf.target_name = reach.dst)
  GROUP BY 1, 2)"""
)


def transitive_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every raw source each target needs through chains of targets."""
    (deps,) = tables(spark, tables_dir, "target_dependencies")
    return graph.transitive_sources(deps)


TRANSITIVE_SOURCES_SQL = _CLOSURE_CTE + " SELECT target_name, source_name, depth FROM ts"


def dependency_cycles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Targets that depend on themselves through a chain of targets."""
    (deps,) = tables(spark, tables_dir, "target_dependencies")
    return graph.dependency_cycles(deps)


DEPENDENCY_CYCLES_SQL = (
    _CLOSURE_CTE
    + " SELECT src AS target_name, depth::INTEGER AS cycle_length FROM reach WHERE src = dst"
)


def load_order_levels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A load level per target so inputs load before the targets using them."""
    (deps,) = tables(spark, tables_dir, "target_dependencies")
    return graph.load_order_levels(deps)


_LEVELS_CTE = """,
cyc AS (SELECT src AS name FROM reach WHERE src = dst),
tainted AS (SELECT name FROM cyc UNION SELECT src FROM reach WHERE dst IN (SELECT name FROM cyc)),
ci AS (SELECT * FROM i WHERE src NOT IN (SELECT name FROM tainted)),
paths(src, dst, len) AS (
  SELECT src, dst, 1 FROM ci
  UNION
  SELECT p.src, ci.dst, p.len + 1 FROM paths p JOIN ci ON ci.src = p.dst),
lv AS (SELECT src, max(len) AS level FROM paths GROUP BY 1),
levels AS (
  SELECT r.target_name,
    CASE WHEN r.target_name IN (SELECT name FROM tainted) THEN NULL
         ELSE coalesce(lv.level, 0) END::INTEGER AS level
  FROM r LEFT JOIN lv ON lv.src = r.target_name)"""

LOAD_ORDER_LEVELS_SQL = _CLOSURE_CTE + _LEVELS_CTE + " SELECT target_name, level FROM levels"


def estimate_target_finish(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How long after a run starts each target can be finished, and the input it
    waits for longest."""
    deps, status, audit = tables(spark, tables_dir, "target_dependencies", "source_status", "target_status")
    return graph.target_finish(deps, status, audit)


# Follows every path from a target to an input, so it suits short chains only.
ESTIMATE_TARGET_FINISH_SQL = (
    _CLOSURE_CTE
    + _LEVELS_CTE
    + """,
took AS (
  SELECT table_name, is_target, median((epoch_us(end_time) - epoch_us(start_time)) / 1e6) AS s FROM (
    SELECT *, true AS is_target FROM target_status UNION ALL SELECT *, false FROM source_status)
  WHERE load_status = 'Completed' AND end_time >= start_time GROUP BY 1, 2),
own AS (
  SELECT r.target_name, coalesce(t.s, 0) AS s FROM r LEFT JOIN took t ON t.table_name = r.target_name AND t.is_target),
routes(top, here, s) AS (
  SELECT target_name, target_name, s FROM own WHERE target_name NOT IN (SELECT name FROM tainted)
  UNION ALL
  SELECT top, i.dst, routes.s + own.s FROM routes JOIN i ON i.src = routes.here JOIN own ON own.target_name = i.dst),
waits AS (
  SELECT l.target_name, max(coalesce(t.s, 0)) AS s
  FROM leaf l LEFT JOIN took t ON t.table_name = l.source_name AND NOT t.is_target GROUP BY 1),
finish AS (SELECT top AS name, max(routes.s + coalesce(w.s, 0)) AS s FROM routes LEFT JOIN waits w ON w.target_name = here GROUP BY 1),
inputs AS (
  SELECT l.target_name, l.source_name, coalesce(t.s, 0) AS s
  FROM leaf l LEFT JOIN took t ON t.table_name = l.source_name AND NOT t.is_target
  UNION ALL SELECT i.src, i.dst, f.s FROM i JOIN finish f ON f.name = i.dst),
last AS (
  SELECT target_name, source_name FROM inputs
  QUALIFY row_number() OVER (PARTITION BY target_name ORDER BY round(s, 6) DESC, source_name) = 1)
SELECT own.target_name, own.s AS typical_s, f.s AS finish_s, CASE WHEN f.s IS NOT NULL THEN last.source_name END AS last_input
FROM own LEFT JOIN finish f ON f.name = own.target_name LEFT JOIN last ON last.target_name = own.target_name
"""
)


def plan_incremental_rebuild(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Targets whose inputs have newer data than their last completed load,
    directly or through other targets, and the order to rebuild them in."""
    deps, status, audit = tables(spark, tables_dir, "target_dependencies", "source_status", "target_status")
    return graph.rebuild_waves(deps, status, audit)


PLAN_INCREMENTAL_REBUILD_SQL = (
    _CLOSURE_CTE
    + """,
built AS (
  SELECT table_name, max(start_time) AS built_at, max(end_time) AS data_time
  FROM target_status WHERE load_status = 'Completed' GROUP BY 1),
loaded AS (SELECT table_name, max(end_time) AS data_time FROM source_status WHERE load_status = 'Completed' GROUP BY 1),
newest AS (
  SELECT target_name, max(data_time) AS input_time FROM (
    SELECT leaf.target_name, data_time FROM leaf JOIN loaded ON table_name = source_name
    UNION ALL SELECT src, data_time FROM i JOIN built ON table_name = dst) GROUP BY 1),
itself AS (
  SELECT r.target_name FROM r LEFT JOIN built b ON b.table_name = r.target_name LEFT JOIN newest n USING (target_name)
  WHERE built_at IS NULL OR input_time > built_at),
due AS (SELECT target_name FROM itself UNION SELECT src FROM reach WHERE dst IN (SELECT target_name FROM itself)),
di AS (SELECT * FROM i WHERE src IN (SELECT target_name FROM due) AND dst IN (SELECT target_name FROM due)),
steps(src, dst, n) AS (
  SELECT src, dst, 1 FROM di UNION SELECT s.src, di.dst, s.n + 1 FROM steps s JOIN di ON di.src = s.dst WHERE s.n < 64),
depth AS (SELECT src, max(n) AS n FROM steps GROUP BY 1)
SELECT target_name, target_name IN (SELECT target_name FROM itself) AS due_itself,
  CASE WHEN coalesce(n, 0) < 64 THEN coalesce(n, 0) END::INTEGER AS wave
FROM due LEFT JOIN depth ON src = target_name
"""
)


def transitive_readiness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The gate over all raw sources reached through intermediate targets."""
    deps, status = tables(spark, tables_dir, "target_dependencies", "source_status")
    return graph.transitive_readiness(deps, status)


_NEWEST = """,
newest AS (SELECT * FROM (
  SELECT *, row_number() OVER (PARTITION BY table_name ORDER BY
    start_time DESC NULLS LAST, end_time DESC NULLS LAST,
    (load_status IS NOT DISTINCT FROM 'Completed') ASC,
    last_updated DESC NULLS LAST, load_status ASC NULLS FIRST,
    error_message ASC NULLS FIRST) AS rn
  FROM source_status) WHERE rn = 1)"""

TRANSITIVE_READINESS_SQL = (
    _CLOSURE_CTE
    + _NEWEST
    + """
SELECT ts.target_name, count(*) AS n_leaf_sources,
  count(*) FILTER (WHERE n.load_status = 'Completed') AS n_leaf_completed,
  count(*) = count(*) FILTER (WHERE n.load_status = 'Completed') AS is_ready
FROM ts LEFT JOIN newest n ON n.table_name = ts.source_name
GROUP BY ts.target_name
"""
)


def failed_source_impact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Targets held back, directly or not, by each source whose newest load
    did not complete."""
    deps, status = tables(spark, tables_dir, "target_dependencies", "source_status")
    return graph.failed_source_impact(deps, status)


FAILED_SOURCE_IMPACT_SQL = (
    _CLOSURE_CTE
    + _NEWEST
    + """
SELECT ts.source_name, count(DISTINCT ts.target_name) AS n_targets, max(ts.depth)::INTEGER AS max_depth
FROM ts JOIN newest n ON n.table_name = ts.source_name
WHERE n.load_status IS DISTINCT FROM 'Completed'
GROUP BY ts.source_name
"""
)


def load_plan_by_level(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The load plan with each target's load level, in the order a run
    should build them: level by level, so targets that other targets depend
    on are built first.  Targets on or upstream of a cycle have no level."""
    from loadgate.operators.planning import plan_loads

    deps, status, config = tables(
        spark, tables_dir, "target_dependencies", "source_status", "target_config"
    )
    plan = plan_loads(deps, status, config)
    levels = graph.load_order_levels(deps)
    return plan.join(levels, "target_name", "left").select(
        "target_name", "level", "decision", "logic_type", "logic"
    )


def _load_plan_by_level_sql() -> str:
    from loadgate.plans.gating import PLAN_PARTS_CTE

    return (
        _CLOSURE_CTE
        + _LEVELS_CTE
        + ","
        + PLAN_PARTS_CTE
        + """
SELECT p.target_name, l.level, p.decision, p.logic_type, p.logic
FROM plan p LEFT JOIN levels l USING (target_name)
"""
    )


LOAD_PLAN_BY_LEVEL_SQL = _load_plan_by_level_sql()
