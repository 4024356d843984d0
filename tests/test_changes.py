"""Archiving the load log and merging change rows, over small made-up rows."""

import datetime as dt
import uuid

from loadgate.plans import archive, changes
from loadgate.schemas import RAW_SCHEMA, STATUS_SCHEMA
from loadgate.sources.tables import ControlStore
from loadgate.sources.versions import VersionedTable

DAY = dt.datetime(2026, 3, 1)


def at(day):
    return DAY + dt.timedelta(days=day)


def test_archive_keeps_all_rows_after_a_stop(spark, scratch, monkeypatch):
    rows = [("t", "Completed", at(0), at(1), None, None), ("t", "Failed", at(1), at(1), "x", None)] * 2
    rows += [("t", "Failed", at(2), at(2), "x", None), ("u", None, None, None, None, None)]
    log = VersionedTable(spark, f"{scratch}/log")
    log.replace(spark.createDataFrame(rows, STATUS_SCHEMA))
    with monkeypatch.context() as m:
        m.setattr(VersionedTable, "replace", lambda *a: 1 / 0)
        try:
            archive.archive_load_log(log, f"{scratch}/archive", at(9))
        except ZeroDivisionError:
            pass
    assert archive.archived_rows(log, f"{scratch}/archive").count() == 0
    for _ in range(2):
        left = archive.archive_load_log(log, f"{scratch}/archive", at(9))
        moved = archive.archived_rows(log, f"{scratch}/archive")
        assert [r.start_time for r in moved.collect()] == [at(1), at(1)]
        assert left.count() == 4


def test_periods_do_not_depend_on_the_order_of_batches(spark, scratch):
    rows = [
        (1, "s", 1, "insert", "a", 5, at(0)), (2, "s", 1, "update", "a", 5, at(1)),
        (3, "s", 1, "DELETE", None, 5, at(2)), (4, "s", 1, "delete", None, None, at(3)),
        (5, "s", 1, "delete", None, None, at(4)), (6, "s", 1, None, None, 5, at(5)),
        (7, "s", 1, "update", "b", 5, at(5)), (8, "s", None, "insert", "a", 5, at(0)), (9, "s", 2, "delete", "a", 1, at(0)),
    ]
    expected = [("a", at(0), at(2)), (None, at(2), at(3)), ("b", at(5), None)]
    for order in ([rows], [rows[4:], rows[:4], rows[4:]]):
        store = ControlStore(spark, f"{scratch}/{uuid.uuid4().hex}")
        for batch in order:
            history = changes.merge_record_history(store, spark.createDataFrame(batch, RAW_SCHEMA))
        found = history.orderBy("valid_from").select("category", "valid_from", "valid_to").collect()
        assert [tuple(r) for r in found] == expected
        assert store.read("unplaced_changes").count() == 1
