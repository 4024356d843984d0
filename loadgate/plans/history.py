"""Jobs over the load history: per-source and per-target statistics, data
quality checks, and request bookkeeping.

Jobs that take a reference time default it to the newest start_time of the
log they read, i.e. the moment the history was last written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loadgate.operators import history, quality, requests
from loadgate.plans.common import newest_start, tables, to_timestamp
from loadgate.plans.gating import EDGES_CTE

FIRST_LINE_SQL = r"regexp_replace(regexp_extract(error_message, '^([^\r\n]*)', 1), '^\s+|\s+$', '', 'g')"


def latest_source_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The current status of every source: its newest status row."""
    from loadgate.operators.gate import newest_status

    (status,) = tables(spark, tables_dir, "source_status")
    return newest_status(status)


LATEST_SOURCE_STATUS_SQL = """
SELECT table_name, load_status, start_time, end_time, error_message, last_updated FROM (
  SELECT *, row_number() OVER (PARTITION BY table_name ORDER BY
    start_time DESC NULLS LAST, end_time DESC NULLS LAST,
    (load_status IS NOT DISTINCT FROM 'Completed') ASC,
    last_updated DESC NULLS LAST, load_status ASC NULLS FIRST,
    error_message ASC NULLS FIRST) AS rn
  FROM source_status) WHERE rn = 1
"""


def source_load_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per source: attempts by outcome and completed-duration spread."""
    (status,) = tables(spark, tables_dir, "source_status")
    return history.source_load_stats(status)


_DONE = "load_status = 'Completed' AND start_time IS NOT NULL AND end_time IS NOT NULL AND end_time >= start_time"
_DUR = "(epoch_us(end_time) - epoch_us(start_time)) / 1e6"

SOURCE_LOAD_STATS_SQL = f"""
SELECT table_name, count(*) AS n_rows,
  count(*) FILTER (WHERE load_status = 'Completed') AS n_completed,
  count(*) FILTER (WHERE load_status = 'Failed') AS n_failed,
  count(*) FILTER (WHERE load_status IS NULL OR load_status NOT IN ('Completed', 'Failed')) AS n_other,
  avg({_DUR}) FILTER (WHERE {_DONE}) AS avg_duration_s,
  min({_DUR}) FILTER (WHERE {_DONE}) AS min_duration_s,
  max({_DUR}) FILTER (WHERE {_DONE}) AS max_duration_s
FROM source_status GROUP BY table_name
"""


def daily_source_load_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily attempts and distinct sources per exact status value."""
    (status,) = tables(spark, tables_dir, "source_status")
    return history.daily_source_load_summary(status)


DAILY_SOURCE_LOAD_SUMMARY_SQL = """
SELECT (start_time AT TIME ZONE 'UTC')::DATE AS day, load_status,
  count(*) AS n_loads, count(DISTINCT table_name) AS n_sources
FROM source_status WHERE start_time IS NOT NULL GROUP BY 1, 2
"""


def distinct_sources_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many distinct sources attempted a load on each UTC day."""
    (status,) = tables(spark, tables_dir, "source_status")
    return history.distinct_sources_per_day(status)


DISTINCT_SOURCES_PER_DAY_SQL = """
SELECT (start_time AT TIME ZONE 'UTC')::DATE AS day,
  count(DISTINCT table_name) AS n_sources, count(*) AS n_rows
FROM source_status WHERE start_time IS NOT NULL GROUP BY 1
"""


def source_freshness(
    spark: SparkSession, tables_dir: str, as_of=None, stale_hours: float = 24.0
) -> DataFrame:
    """When each source last loaded successfully and whether it is stale at
    ``as_of`` (default: the newest start_time in the history)."""
    (status,) = tables(spark, tables_dir, "source_status")
    at = to_timestamp(as_of) if as_of is not None else newest_start(status)
    return history.source_freshness(status, at, stale_hours)


SOURCE_FRESHNESS_SQL = """
WITH t AS (SELECT max(start_time) AS at FROM source_status),
l AS (SELECT table_name, max(end_time) FILTER (WHERE load_status = 'Completed') AS last_completed_end
      FROM source_status GROUP BY table_name)
SELECT table_name, last_completed_end,
  (epoch_us(t.at) - epoch_us(last_completed_end)) / 3600e6 AS hours_since,
  last_completed_end IS NULL OR (epoch_us(t.at) - epoch_us(last_completed_end)) / 3600e6 > 24 AS stale
FROM l, t
"""


def target_freshness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """When each registered target last loaded successfully."""
    deps, audit = tables(spark, tables_dir, "target_dependencies", "target_status")
    return history.target_freshness(deps, audit)


TARGET_FRESHNESS_SQL = """
WITH a AS (SELECT table_name,
    max(end_time) FILTER (WHERE load_status = 'Completed') AS last_completed_end,
    max(start_time) AS last_attempt_start
  FROM target_status GROUP BY table_name)
SELECT r.target_name, a.last_completed_end, a.last_attempt_start,
  a.last_completed_end IS NULL AS never_loaded
FROM (SELECT DISTINCT target_name FROM target_dependencies) r
LEFT JOIN a ON a.table_name = r.target_name
"""


def target_run_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per audited table: attempts, outcomes, last outcome and time span."""
    (audit,) = tables(spark, tables_dir, "target_status")
    return history.target_run_summary(audit)


TARGET_RUN_SUMMARY_SQL = """
WITH last AS (
  SELECT table_name, load_status AS last_status FROM (
    SELECT table_name, load_status, row_number() OVER (PARTITION BY table_name ORDER BY
      start_time DESC NULLS LAST, (load_status IS NOT DISTINCT FROM 'Failed') DESC,
      load_status ASC NULLS FIRST) AS rn
    FROM target_status) WHERE rn = 1)
SELECT t.table_name, count(*) AS n_attempts,
  count(*) FILTER (WHERE load_status = 'Completed') AS n_completed,
  count(*) FILTER (WHERE load_status = 'Failed') AS n_failed,
  any_value(l.last_status) AS last_status,
  min(start_time) AS first_start, max(start_time) AS last_start
FROM target_status t JOIN last l USING (table_name)
GROUP BY t.table_name
"""


def latest_audit_per_target(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The newest audit row of every audited table."""
    (audit,) = tables(spark, tables_dir, "target_status")
    return history.latest_audit_per_target(audit)


LATEST_AUDIT_PER_TARGET_SQL = """
SELECT table_name, load_status, start_time, end_time, error_message, last_updated FROM (
  SELECT *, row_number() OVER (PARTITION BY table_name ORDER BY
    start_time DESC NULLS LAST, end_time DESC NULLS LAST, last_updated DESC NULLS LAST,
    (load_status IS NOT DISTINCT FROM 'Failed') DESC, error_message ASC NULLS FIRST,
    load_status ASC NULLS FIRST) AS rn
  FROM target_status) WHERE rn = 1
"""


def source_status_pivot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per source with attempt counts spread across status columns."""
    (status,) = tables(spark, tables_dir, "source_status")
    return history.source_status_pivot(status)


SOURCE_STATUS_PIVOT_SQL = """
SELECT table_name,
  count(*) FILTER (WHERE load_status = 'Completed') AS n_completed,
  count(*) FILTER (WHERE load_status = 'Failed') AS n_failed,
  count(*) FILTER (WHERE load_status = 'Running') AS n_running,
  count(*) FILTER (WHERE load_status = 'In Progress') AS n_in_progress,
  count(*) FILTER (WHERE load_status IS NULL) AS n_null,
  count(*) FILTER (WHERE load_status NOT IN ('Completed', 'Failed', 'Running', 'In Progress')) AS n_other
FROM source_status GROUP BY table_name
"""


def status_rollup_by_system(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Attempt counts by source system and status with subtotals and total."""
    (status,) = tables(spark, tables_dir, "source_status")
    return history.status_rollup_by_system(status)


STATUS_ROLLUP_BY_SYSTEM_SQL = """
SELECT CASE grouping(system, load_status) WHEN 0 THEN 'status' WHEN 1 THEN 'system' ELSE 'total' END AS level,
  system, load_status, count(*) AS n_rows
FROM (SELECT split_part(table_name, '.', 1) AS system, load_status FROM source_status)
GROUP BY ROLLUP (system, load_status)
"""


def late_status_rows(spark: SparkSession, tables_dir: str, hours: float = 1.0) -> DataFrame:
    """Status rows written more than ``hours`` after their load ended."""
    (status,) = tables(spark, tables_dir, "source_status")
    return history.late_status_rows(status, hours)


LATE_STATUS_ROWS_SQL = """
SELECT table_name, load_status, start_time, end_time, error_message, last_updated,
  (epoch_us(last_updated) - epoch_us(coalesce(end_time, start_time))) / 3600e6 AS delay_h
FROM source_status
WHERE coalesce(end_time, start_time) IS NOT NULL AND last_updated IS NOT NULL
  AND epoch_us(last_updated) - epoch_us(coalesce(end_time, start_time)) > 3600000000
"""


def stuck_source_loads(
    spark: SparkSession, tables_dir: str, as_of=None, hours: float = 6.0
) -> DataFrame:
    """Loads still marked running ``hours`` after they started, with no later
    attempt (``as_of`` defaults to the newest start_time in the history)."""
    (status,) = tables(spark, tables_dir, "source_status")
    at = to_timestamp(as_of) if as_of is not None else newest_start(status)
    return history.stuck_source_loads(status, at, hours)


STUCK_SOURCE_LOADS_SQL = """
WITH t AS (SELECT max(start_time) AS at FROM source_status),
m AS (SELECT table_name, max(start_time) AS newest FROM source_status GROUP BY table_name)
SELECT s.table_name, s.start_time, (epoch_us(t.at) - epoch_us(s.start_time)) / 3600e6 AS hours_running
FROM source_status s JOIN m USING (table_name), t
WHERE s.load_status IN ('Running', 'In Progress') AND s.end_time IS NULL
  AND s.start_time IS NOT NULL AND epoch_us(s.start_time) <= epoch_us(t.at) - 6 * 3600000000
  AND s.start_time >= m.newest
"""


def refresh_overdue_targets(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Targets whose last successful load is older than their refresh
    frequency allows (``as_of`` defaults to the newest audit start_time)."""
    config, audit = tables(spark, tables_dir, "target_config", "target_status")
    at = to_timestamp(as_of) if as_of is not None else newest_start(audit)
    return history.refresh_overdue_targets(config, audit, at)


REFRESH_OVERDUE_TARGETS_SQL = r"""
WITH allowed AS (
  SELECT *, CASE lower(regexp_replace(refresh_frequency, '^\s+|\s+$', '', 'g'))
    WHEN 'daily' THEN 24.0 WHEN 'hourly' THEN 1.0 WHEN 'weekly' THEN 168.0
    WHEN '15 minutes' THEN 0.25 END::DOUBLE AS h
  FROM target_config),
iv AS (
  SELECT target_name, refresh_frequency, h FROM allowed
  QUALIFY row_number() OVER (PARTITION BY target_name
    ORDER BY logic_type, logic, h ASC NULLS LAST, refresh_frequency) = 1),
l AS (SELECT table_name, max(end_time) FILTER (WHERE load_status = 'Completed') AS last_completed_end
      FROM target_status GROUP BY table_name),
t AS (SELECT max(start_time) AS at FROM target_status)
SELECT iv.target_name, iv.refresh_frequency, l.last_completed_end,
  (epoch_us(t.at) - epoch_us(l.last_completed_end)) / 3600e6 - iv.h AS hours_overdue
FROM iv LEFT JOIN l ON l.table_name = iv.target_name, t
WHERE iv.h IS NOT NULL AND (l.last_completed_end IS NULL
  OR (epoch_us(t.at) - epoch_us(l.last_completed_end)) / 3600e6 > iv.h)
"""


def owner_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per owning team: configured targets, transform types, failed loads."""
    config, audit = tables(spark, tables_dir, "target_config", "target_status")
    return history.owner_summary(config, audit)


OWNER_SUMMARY_SQL = """
WITH failed AS (SELECT table_name, count(*) AS n FROM target_status WHERE load_status = 'Failed' GROUP BY 1),
fo AS (SELECT o.owner, sum(f.n) AS failed_loads
       FROM (SELECT DISTINCT owner, target_name FROM target_config) o
       JOIN failed f ON f.table_name = o.target_name GROUP BY o.owner),
c AS (SELECT owner, count(DISTINCT target_name) AS n_targets, count(*) AS n_config_rows,
        count(*) FILTER (WHERE logic_type = 'SQL') AS n_sql,
        count(*) FILTER (WHERE logic_type = 'Notebook') AS n_notebook
      FROM target_config GROUP BY owner)
SELECT c.owner, n_targets, n_config_rows, n_sql, n_notebook,
  n_config_rows - n_sql - n_notebook AS n_other,
  coalesce(fo.failed_loads, 0)::BIGINT AS failed_loads
FROM c LEFT JOIN fo ON fo.owner IS NOT DISTINCT FROM c.owner
"""


def dedupe_source_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct source status rows with their copy counts."""
    (status,) = tables(spark, tables_dir, "source_status")
    return quality.dedupe_source_status(status)


DEDUPE_SOURCE_STATUS_SQL = """
SELECT table_name, load_status, start_time, end_time, error_message, last_updated,
  count(*) AS n_copies
FROM source_status GROUP BY ALL
"""


def duplicate_target_registrations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Targets registered more than once and whether their lists agree."""
    (deps,) = tables(spark, tables_dir, "target_dependencies")
    return quality.duplicate_target_registrations(deps)


DUPLICATE_TARGET_REGISTRATIONS_SQL = """
SELECT target_name, count(*) AS n_rows,
  count(DISTINCT source_tables) + max(CASE WHEN source_tables IS NULL THEN 1 ELSE 0 END) AS n_distinct_lists,
  count(DISTINCT source_tables) + max(CASE WHEN source_tables IS NULL THEN 1 ELSE 0 END) = 1 AS same_lists
FROM target_dependencies GROUP BY target_name HAVING count(*) >= 2
"""


def dependency_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dependencies named only in the registry or only in the config text."""
    deps, config = tables(spark, tables_dir, "target_dependencies", "target_config")
    return quality.dependency_drift(deps, config)


DEPENDENCY_DRIFT_SQL = (
    "WITH "
    + EDGES_CTE
    + r""",
reg AS (SELECT target_name, list(DISTINCT source_name) FILTER (WHERE source_name IS NOT NULL) AS r
        FROM edges GROUP BY target_name),
pieces AS (SELECT target_name,
             regexp_replace(unnest(string_split(dependencies, ',')), '^\s+|\s+$', '', 'g') AS p
           FROM target_config WHERE dependencies IS NOT NULL),
cfg AS (SELECT target_name, coalesce(list(DISTINCT p) FILTER (WHERE length(p) > 0), []::VARCHAR[]) AS c
        FROM pieces GROUP BY target_name),
x AS (
  SELECT g.target_name,
    list_sort(list_filter(coalesce(reg.r, []::VARCHAR[]), lambda v: NOT list_contains(cfg.c, v))) AS only_in_registry,
    list_sort(list_filter(cfg.c, lambda v: NOT list_contains(coalesce(reg.r, []::VARCHAR[]), v))) AS only_in_config
  FROM (SELECT DISTINCT target_name FROM target_dependencies) g
  LEFT JOIN reg USING (target_name) JOIN cfg USING (target_name))
SELECT * FROM x WHERE len(only_in_registry) > 0 OR len(only_in_config) > 0
"""
)


def validate_source_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Status rows that break a rule, with the codes of the rules broken."""
    (status,) = tables(spark, tables_dir, "source_status")
    return quality.validate_source_status(status)


VALIDATE_SOURCE_STATUS_SQL = r"""
SELECT * FROM (
  SELECT table_name, load_status, start_time, end_time, error_message, last_updated,
    list_filter([
      CASE WHEN load_status IS NULL THEN 'null_status' END,
      CASE WHEN load_status NOT IN ('Completed', 'Failed', 'Running', 'In Progress') THEN 'unknown_status' END,
      CASE WHEN start_time IS NULL THEN 'null_start' END,
      CASE WHEN end_time < start_time THEN 'end_before_start' END,
      CASE WHEN load_status IN ('Completed', 'Failed') AND end_time IS NULL THEN 'finished_without_end' END,
      CASE WHEN regexp_replace(table_name, '^\s+|\s+$', '', 'g') <> table_name THEN 'padded_name' END
    ], lambda x: x IS NOT NULL) AS reasons
  FROM source_status) WHERE len(reasons) > 0
"""


def validate_dependency_lists(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each registry row's list as 'ok' or by its first defect."""
    (deps,) = tables(spark, tables_dir, "target_dependencies")
    return quality.validate_dependency_lists(deps)


VALIDATE_DEPENDENCY_LISTS_SQL = r"""
WITH p AS (
  SELECT target_name, source_tables,
    CASE WHEN rtrim(source_tables) NOT LIKE '%]' THEN NULL
         WHEN json_valid(source_tables) THEN source_tables
         WHEN json_valid(replace(source_tables, '''', '"')) THEN replace(source_tables, '''', '"')
    END AS js
  FROM target_dependencies),
a AS (SELECT target_name, source_tables,
        CASE WHEN json_type(js) = 'ARRAY' THEN json_extract_string(js, '$[*]') END AS arr FROM p)
SELECT target_name,
  CASE WHEN source_tables IS NULL THEN 'null_list'
       WHEN arr IS NULL THEN 'not_json_array'
       WHEN len(arr) = 0 THEN 'empty_list'
       WHEN len(list_filter(arr, lambda x: x IS NULL)) > 0 THEN 'null_element'
       WHEN len(list_distinct(arr)) < len(arr) THEN 'repeated_source'
       WHEN len(list_filter(arr, lambda x: regexp_replace(x, '^\s+|\s+$', '', 'g') <> x)) > 0 THEN 'padded_name'
       ELSE 'ok' END AS issue,
  CASE WHEN arr IS NOT NULL THEN len(arr)::INTEGER END AS n_elements
FROM a
"""


def validate_target_config(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Targets whose config is missing, orphaned, repeated, conflicting or
    of an unsupported type."""
    deps, config = tables(spark, tables_dir, "target_dependencies", "target_config")
    return quality.validate_target_config(deps, config)


VALIDATE_TARGET_CONFIG_SQL = """
WITH c AS (SELECT target_name, count(*) AS n, count(DISTINCT (logic_type, logic)) AS pairs,
             count(*) FILTER (WHERE logic_type IS NULL OR logic_type NOT IN ('SQL', 'Notebook')) AS unsupported
           FROM target_config GROUP BY target_name),
r AS (SELECT DISTINCT target_name FROM target_dependencies),
j AS (SELECT coalesce(c.target_name, r.target_name) AS target_name, coalesce(c.n, 0) AS n,
        coalesce(c.pairs, 0) AS pairs, coalesce(c.unsupported, 0) AS unsupported,
        r.target_name IS NOT NULL AS reg
      FROM c FULL OUTER JOIN r ON c.target_name = r.target_name),
x AS (SELECT target_name, list_filter([
        CASE WHEN reg AND n = 0 THEN 'no_config' END,
        CASE WHEN NOT reg AND n > 0 THEN 'orphan_config' END,
        CASE WHEN n >= 2 THEN 'repeated_config' END,
        CASE WHEN pairs >= 2 THEN 'conflicting_config' END,
        CASE WHEN unsupported > 0 THEN 'unsupported_type' END], lambda v: v IS NOT NULL) AS issues,
        n::BIGINT AS n_config_rows FROM j)
SELECT * FROM x WHERE len(issues) > 0
"""


def error_message_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Failure texts of both logs, grouped by first line."""
    src, tgt = tables(spark, tables_dir, "source_status", "target_status")
    return quality.error_message_counts(src, tgt)


ERROR_MESSAGE_COUNTS_SQL = f"""
SELECT log, first_line, count(*) AS n_rows, count(DISTINCT table_name) AS n_tables FROM (
  SELECT 'source' AS log, table_name, {FIRST_LINE_SQL} AS first_line FROM source_status
  WHERE load_status = 'Failed' AND error_message IS NOT NULL
  UNION ALL
  SELECT 'target', table_name, {FIRST_LINE_SQL} FROM target_status
  WHERE load_status = 'Failed' AND error_message IS NOT NULL)
GROUP BY log, first_line
"""


def requests_per_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per job run: requested, repeated and unknown targets, and when."""
    reqs, deps = tables(spark, tables_dir, "load_requests", "target_dependencies")
    return requests.requests_per_run(reqs, deps)


REQUESTS_PER_RUN_SQL = """
SELECT run_id, count(*) AS n_requests, count(DISTINCT target_name) AS n_distinct_targets,
  count(*) - count(DISTINCT target_name) AS n_repeated,
  count(*) FILTER (WHERE target_name NOT IN (SELECT target_name FROM target_dependencies)) AS n_unregistered,
  min(requested_at) AS first_request, max(requested_at) AS last_request
FROM load_requests GROUP BY run_id
"""
