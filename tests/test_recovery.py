"""Stopped runs are taken up once, and the run queue follows its limits."""

import datetime as dt
import heapq
import random
from statistics import median

import pytest

from loadgate.operators.requests import run_queue
from loadgate.plans import recovery
from loadgate.sources.tables import ControlStore
from tests.compare import assert_same

T0 = dt.datetime(2026, 2, 1, tzinfo=dt.timezone.utc)


@pytest.mark.parametrize("data", ["sf001", "odd"])
def test_pending_targets_match_sql(spark, request, data):
    tables_dir = request.getfixturevalue(data)
    n = assert_same(recovery.stopped_run_targets(spark, tables_dir), tables_dir, recovery.STOPPED_RUN_TARGETS_SQL)
    assert n > 0


def test_each_pending_target_is_loaded_once(spark, scratch):
    minute = lambda m: T0 + dt.timedelta(minutes=m)
    events = spark.createDataFrame(
        [(1, "started", minute(0)), (1, "stopped", minute(9)), (2, "stopped", minute(5)), (2, "started", minute(6)),
         (3, "stopped", minute(8)), (3, "finished", minute(8)), (4, "stopped", None), (5, "Stopped", minute(1))],
        "run_id long, run_state string, event_time timestamp",
    )
    requests = [(1, 1, "a", 0), (2, 1, "b", 1), (3, 3, "a", 2), (4, 3, "a", 3), (5, 3, "ghost", 3), (6, 2, "c", 0), (7, 4, "c", 0), (8, 5, "c", 0)]
    store = ControlStore(spark, scratch)
    store.create()
    store.append(
        spark.createDataFrame([(*r[:3], minute(r[3])) for r in requests], "request_id long, run_id long, target_name string, requested_at timestamp"),
        "load_requests",
    )
    store.append(spark.createDataFrame([(n, '["raw.x"]') for n in "abc"], "target_name string, source_tables string"), "target_dependencies")
    store.append(spark.createDataFrame([("raw.x", "Completed")], "table_name string, load_status string"), "source_status")
    store.append(spark.createDataFrame([(n, "Notebook", n) for n in "abc"], "target_name string, logic_type string, logic string"), "target_config")
    # b was tried after its run began, a only before.
    store.append(
        spark.createDataFrame([("b", "Failed", minute(1)), ("a", "Completed", minute(-1))], "table_name string, load_status string, start_time timestamp"),
        "target_status",
    )
    built = []

    def code(path, target):
        return lambda session: (built.append(target), session.range(1))[1]

    got = recovery.resume_stopped_runs(spark, store, events, code)
    assert sorted(map(tuple, got.select("target_name", "n_runs", "decision").collect())) == [("a", 2, "run"), ("ghost", 1, "no_readiness")]
    assert {r.pending_since.replace(tzinfo=dt.timezone.utc) for r in got.where("target_name = 'a'").collect()} == {T0}
    assert built == ["a"] and store.read("target_status").count() == 4
    assert recovery.resume_stopped_runs(spark, store, events, code).count() == 0


def simulated(requests, audit, at_once):
    """Runs and loads one after the other, as the limits say."""
    spans = {}
    for name, status, start, end in audit:
        if status == "Completed" and start is not None and end is not None and end >= start:
            spans.setdefault(name, []).append((end - start).total_seconds())
    runs = {}
    for request_id, run_id, name, at in requests:
        runs.setdefault(run_id, []).append((at, request_id, name))
    found, free_at = {}, None
    for arrival, run_id in sorted((min(r)[0], k) for k, r in runs.items()):
        begins = arrival if free_at is None else max(arrival, free_at)
        slots = [0.0] * at_once
        for _, _, name in sorted(runs[run_id]):
            heapq.heapreplace(slots, slots[0] + (median(spans[name]) if name in spans else 0.0))
        found[run_id] = (len(runs[run_id]), (begins - arrival).total_seconds(), max(slots))
        free_at = begins + dt.timedelta(seconds=max(slots))
    return found


@pytest.mark.parametrize("at_once", [1, 2, 3])
def test_run_queue_matches_a_simulation(spark, at_once):
    rnd = random.Random(at_once)
    seconds = lambda n: T0 + dt.timedelta(seconds=rnd.randrange(n))
    audit = [(f"t{rnd.randrange(12)}", rnd.choice(["Completed", "Completed", "Failed", None]), seconds(900), seconds(9000)) for _ in range(150)]
    audit += [("t1", "Completed", None, T0), ("t1", "Completed", T0, None)]
    requests = [(i, rnd.randrange(60), f"t{rnd.randrange(15)}", seconds(400_000)) for i in range(400)]
    requests += [(1000, 98, "t1", T0), (1001, 97, "t2", T0), (1002, 97, "t2", T0)]
    got = run_queue(
        spark.createDataFrame(requests, "request_id long, run_id long, target_name string, requested_at timestamp"),
        spark.createDataFrame(audit, "table_name string, load_status string, start_time timestamp, end_time timestamp"),
        at_once,
    )
    rows = {r.run_id: (r.n_loads, pytest.approx(r.wait_s, abs=1e-5), pytest.approx(r.run_s, abs=1e-5)) for r in got.collect()}
    assert simulated(requests, audit, at_once) == rows
