"""Helpers shared by the named jobs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadgate.sources.tables import read_table


def tables(spark: SparkSession, tables_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, tables_dir, n) for n in names]


def to_timestamp(value) -> dt.datetime | None:
    """Accept a datetime or an ISO text (UTC when no offset is given)."""
    if value is None or isinstance(value, dt.datetime):
        if isinstance(value, dt.datetime) and value.tzinfo is None:
            return value.replace(tzinfo=dt.timezone.utc)
        return value
    parsed = dt.datetime.fromisoformat(str(value))
    if parsed.tzinfo is None:
        parsed = parsed.replace(tzinfo=dt.timezone.utc)
    return parsed


def newest_start(df: DataFrame) -> dt.datetime:
    """The newest start_time of a log: the default "now" of jobs over history.

    One scalar comes back to the driver; the scan is pruned to one column.
    """
    value = df.agg(F.max("start_time")).first()[0]
    return to_timestamp(value)


def middle_start(df: DataFrame) -> dt.datetime:
    """The midpoint (to the microsecond) of a log's start_time range."""
    row = df.agg(
        F.min(F.unix_micros("start_time")).alias("lo"), F.max(F.unix_micros("start_time")).alias("hi")
    ).first()
    mid = (row["lo"] + row["hi"]) // 2
    return dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(microseconds=mid)
