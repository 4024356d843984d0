"""Taking up the work of job runs that were stopped before their end."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loadgate.operators.planning import plan_loads
from loadgate.operators.requests import left_undone, stopped_runs
from loadgate.plans.common import tables
from loadgate.plans.gating import PLAN_LOADS_SQL
from loadgate.plans.loading import Transforms, load_targets
from loadgate.sources.lineage import cut_lineage
from loadgate.sources.tables import ControlStore


def pending_targets(
    events: DataFrame, requests: DataFrame, deps: DataFrame, status: DataFrame, config: DataFrame, audit: DataFrame
) -> DataFrame:
    """What all stopped runs left undone, each target once, and the load plan's
    decision for it."""
    pending = left_undone(stopped_runs(events), requests, audit)
    plan = plan_loads(deps, status, config, targets=pending).select("target_name", "decision")
    return pending.join(plan, "target_name")


def stopped_run_targets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The targets that a restart after an outage would have to load."""
    names = ("run_events", "load_requests", "target_dependencies", "source_status", "target_config", "target_status")
    return pending_targets(*tables(spark, tables_dir, *names))


STOPPED_RUN_TARGETS_SQL = f"""
WITH last AS (
  SELECT run_id, run_state FROM run_events WHERE event_time IS NOT NULL
  QUALIFY event_time = max(event_time) OVER (PARTITION BY run_id)),
began AS (
  SELECT run_id, min(requested_at) AS t FROM load_requests
  WHERE run_id IN (SELECT run_id FROM last WHERE run_state = 'stopped') GROUP BY 1),
pending AS (
  SELECT DISTINCT r.target_name, r.run_id, b.t FROM load_requests r JOIN began b ON b.run_id = r.run_id
  WHERE NOT EXISTS (FROM target_status s WHERE s.table_name = r.target_name AND s.start_time >= b.t)),
plan AS ({PLAN_LOADS_SQL})
SELECT p.target_name, count(*) AS n_runs, min(p.t) AS pending_since,
  coalesce(any_value(plan.decision), 'no_readiness') AS decision
FROM pending p LEFT JOIN plan ON plan.target_name = p.target_name GROUP BY 1
"""


def resume_stopped_runs(
    spark: SparkSession, store: ControlStore, events: DataFrame, transforms: Transforms | None = None
) -> DataFrame:
    """Load what stopped runs left undone and return it as it was before.

    ``events`` are the scheduler's records of the runs' states.  Every pending target
    is loaded once, however many runs asked for it, and gets one audit row, so
    repeating this after another stop loads only what is still pending.
    """
    names = ("load_requests", "target_dependencies", "source_status", "target_config", "target_status")
    pending = cut_lineage(pending_targets(events, *map(store.read, names)))
    load_targets(spark, store, transforms, pending.select("target_name"), raise_on_failure=False)
    return pending
