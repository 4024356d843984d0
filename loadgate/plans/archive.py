"""Moving old rows of the load log into an archive."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame

from loadgate.operators.history import needed_audit_rows
from loadgate.sources.lineage import cut_lineage
from loadgate.sources.versions import VersionedTable

CUTOFF = dt.datetime(2026, 3, 6, tzinfo=dt.timezone.utc)


def archive_load_log(log: VersionedTable, archive_path: str, cutoff: dt.datetime = CUTOFF) -> DataFrame:
    """Move the rows that no table's current state needs out of the log; return
    the log afterwards.

    The moved rows are written first, to a part of the archive that bears the
    number of the log's version, and only then is the log replaced.  A run
    repeated after a stop writes the same part anew, so no row is lost or kept
    twice.
    """
    rows = log.read()
    if rows is None:
        raise LookupError(f"no load log in {log.path}")
    judged = cut_lineage(needed_audit_rows(rows, cutoff))
    moved = judged.where("not _needed").drop("_needed")
    if not moved.isEmpty():
        moved.write.mode("overwrite").parquet(f"{archive_path}/log_version={log.versions()[-1]}")
        log.replace(judged.where("_needed").drop("_needed"))
    return log.read()


def archived_rows(log: VersionedTable, archive_path: str) -> DataFrame:
    """The archive without a part whose rows are still in the log."""
    parts = log.spark.read.parquet(archive_path)
    return parts.where(parts["log_version"] < log.versions()[-1]).drop("log_version")
