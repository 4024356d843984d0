"""Which of a target's config rows says how often it has to be refreshed."""

import datetime as dt

from loadgate.operators.history import refresh_overdue_targets

AT = dt.datetime(2026, 3, 1, 12, tzinfo=dt.timezone.utc)


def test_most_frequent_refresh_of_equal_logic_counts(spark):
    config = [
        ("a", "SQL", "x", "daily"), ("a", "SQL", "x", "hourly"), ("a", "SQL", "x", None),
        ("b", "SQL", "x", None), ("b", "SQL", "x", "someday"), ("b", "SQL", "x", " Weekly "),
        ("c", "SQL", "x", None), ("c", "SQL", "y", "hourly"),
        ("d", "Notebook", "z", "weekly"), ("d", "SQL", "a", "hourly"),
        ("e", "SQL", "x", "hourly"), ("e", "SQL", "x", "HOURLY"),
        ("f", "SQL", "x", "15 minutes"), ("f", "SQL", "x", "hourly"),
    ]
    two_hours_ago = AT - dt.timedelta(hours=2)
    audit = [(name, "Completed", two_hours_ago) for name in "abcdf"]
    got = refresh_overdue_targets(
        spark.createDataFrame(config, "target_name string, logic_type string, logic string, refresh_frequency string"),
        spark.createDataFrame(audit, "table_name string, load_status string, end_time timestamp"),
        AT,
    )
    rows = {r.target_name: (r.refresh_frequency, r.hours_overdue) for r in got.collect()}
    assert rows == {"a": ("hourly", 1.0), "e": ("HOURLY", None), "f": ("15 minutes", 1.75)}
