"""Jobs over the change rows that ingest jobs land in the raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loadgate.operators import changes
from loadgate.plans.common import tables
from loadgate.sources.tables import ControlStore


def verify_completed_loads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw rows that each completed load brought; a load with none reported
    success for nothing."""
    status, raw = tables(spark, tables_dir, "source_status", "raw_rows")
    return changes.loads_with_rows(status, raw)


VERIFY_COMPLETED_LOADS_SQL = """
WITH loads AS (
  SELECT DISTINCT table_name AS source_name, start_time FROM source_status
  WHERE load_status = 'Completed' AND start_time IS NOT NULL
    AND table_name IN (SELECT source_name FROM raw_rows)),
spans AS (
  SELECT *, lag(start_time) OVER (PARTITION BY source_name ORDER BY start_time) AS before FROM loads)
SELECT s.source_name, s.start_time, count(r.row_id) AS n_rows, max(r.changed_at) AS last_change
FROM spans s LEFT JOIN raw_rows r ON r.source_name = s.source_name
  AND r.changed_at <= s.start_time AND (s.before IS NULL OR r.changed_at > s.before)
GROUP BY 1, 2
"""


def merge_record_history(store: ControlStore, batch: DataFrame) -> DataFrame:
    """Merge landed change rows into the store and return the records' history.

    The store keeps the winning change of each record and instant, so batches may
    come late, in any order or twice.  Rows without a record or a time are set
    aside in ``unplaced_changes``, each once.
    """
    unplaced, placed = batch.where(~changes.has_place()), batch
    if store.exists("unplaced_changes"):
        unplaced = store.read("unplaced_changes").unionByName(unplaced)
    if store.exists("record_changes"):
        placed = store.read("record_changes").unionByName(placed)
    store.replace(unplaced.dropDuplicates(["row_id"]), "unplaced_changes")
    store.replace(changes.winning_changes(placed), "record_changes")
    return changes.record_periods(store.read("record_changes"))
