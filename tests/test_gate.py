"""The readiness gate and the plan on the seed scenario and its edge cases."""

import datetime as dt

from loadgate.operators import gate
from tests.seed import STATUS, frames, ts


def as_dict(df, key="target_name"):
    return {r[key]: tuple(r)[1:] for r in df.collect()}


def test_seed_readiness(spark):
    deps, status, _ = frames(spark)
    got = as_dict(gate.readiness(deps, status))
    assert got == {"s1": (2, 2, True), "s2": (3, 2, False), "s3": (2, 1, False)}


def test_seed_edges_and_list(spark):
    deps, _, _ = frames(spark)
    assert gate.dependency_edges(deps).count() == 7
    row = gate.list_targets(deps).first()
    assert row["n_targets"] == 3 and row["target_names"] == ["s1", "s2", "s3"]


def _one(spark, lists, status=STATUS, **opts):
    deps, st, _ = frames(spark, status=status, deps=[("t", lists)])
    rows = gate.readiness(deps, st, **opts).collect()
    return tuple(rows[0])[1:] if rows else None


def test_unreported_dependency_is_ignored_unless_strict(spark):
    assert _one(spark, '["b1","ghost"]') == (1, 1, True)
    assert _one(spark, '["b1","ghost"]', strict=True) == (2, 1, False)


def test_history_counts_unless_latest_only(spark):
    later = STATUS + [("b3", "Completed", ts(12), ts(12, 10), None, None)]
    assert _one(spark, '["b3"]', status=later) == (2, 1, False)
    assert _one(spark, '["b3"]', status=later, latest_only=True) == (1, 1, True)


def test_null_and_other_case_status_are_not_completed(spark):
    for value in (None, "completed", "Completed "):
        st = [("x", value, ts(10), ts(11), None, None)]
        assert _one(spark, '["x"]', status=st) == (1, 0, False)


def test_repeated_names_count_twice(spark):
    assert _one(spark, '["b1","b1"]') == (2, 2, True)


def test_malformed_lists_give_no_row(spark):
    for text in ("[]", None, '["b1"', '["ghost"]', "b1, b2"):
        assert _one(spark, text) is None


def test_single_quoted_list_is_accepted(spark):
    assert _one(spark, "['b1', 'b2']") == (2, 2, True)


def test_custom_success_label(spark):
    assert _one(spark, '["b1","b2","b3"]', label="Failed") == (3, 1, False)


def test_quote_in_name_is_ordinary(spark):
    st = [("o'brien", "Completed", ts(10), ts(11), None, None)]
    deps, status, _ = frames(spark, status=st, deps=[("t'x", '["o\'brien"]')])
    assert as_dict(gate.readiness(deps, status)) == {"t'x": (1, 1, True)}


def test_strict_ready_implies_default_ready(spark, sf001):
    from loadgate.sources.tables import read_table

    deps = read_table(spark, sf001, "target_dependencies")
    status = read_table(spark, sf001, "source_status")
    strict = gate.readiness(deps, status, strict=True).where("is_ready")
    default = gate.readiness(deps, status)
    assert strict.exceptAll(default).count() == 0
    assert default.where("n_completed > n_dependencies").count() == 0


def test_status_validation_splits_rows(spark, odd):
    from loadgate.operators.quality import clean_source_status, validate_source_status
    from loadgate.sources.tables import read_table

    status = read_table(spark, odd, "source_status")
    flagged = validate_source_status(status)
    clean = clean_source_status(status)
    assert flagged.count() + clean.count() == status.count()
    assert flagged.where("size(reasons) = 0").count() == 0
