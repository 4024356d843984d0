"""The small seed scenario: four sources, three targets, two configs.

b3 failed; s1 needs b1 and b2 (ready), s2 needs b1, b2 and b3 (blocked), s3
needs b2 and b3 (blocked, and has no config).
"""

import datetime as dt

from loadgate.schemas import CONFIG_SCHEMA, DEPENDENCIES_SCHEMA, STATUS_SCHEMA
from loadgate.sources.tables import align_to


def ts(h, m=0, day=30):
    return dt.datetime(2023, 9, day, h, m, tzinfo=dt.timezone.utc)


STATUS = [
    ("b1", "Completed", ts(10), ts(10, 30), None, None),
    ("b2", "Completed", ts(10), ts(10, 30), None, None),
    ("b3", "Failed", ts(11), ts(11, 15), "Connection timeout while reading the landing folder", None),
    ("b4", "Completed", ts(10), ts(10, 30), None, None),
]
DEPS = [
    ("s1", '["b1","b2"]'),
    ("s2", '["b1","b2","b3"]'),
    ("s3", '["b2","b3"]'),
]
CONFIG = [
    ("s1", "b1", "Notebook", "/jobs/build_s1", "daily"),
    ("s2", "b1", "Notebook", "/jobs/build_s2", "daily"),
]


def frames(spark, status=STATUS, deps=DEPS, config=CONFIG):
    s = spark.createDataFrame(status, STATUS_SCHEMA)
    d = align_to(spark.createDataFrame(deps, "target_name string, source_tables string"), DEPENDENCIES_SCHEMA)
    c = align_to(
        spark.createDataFrame(
            config, "target_name string, source_table_name string, logic_type string, logic string, refresh_frequency string"
        ),
        CONFIG_SCHEMA,
    )
    return d, s, c
