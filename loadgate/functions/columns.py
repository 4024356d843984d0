"""Column expressions used across the jobs.

Everything here is a built-in Spark expression, so it stays inside whole-stage
code generation.  Time arithmetic goes through epoch microseconds, which makes
day and hour boundaries UTC whatever the session time zone is.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from loadgate.schemas import COMPLETED, FAILED

MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3_600 * MICROS_PER_SECOND
MICROS_PER_DAY = 24 * MICROS_PER_HOUR


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def micros(ts: Column | str) -> Column:
    """Microseconds since the epoch of a timestamp (null stays null)."""
    return F.unix_micros(_col(ts))


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """``end - start`` in seconds as a double, at microsecond precision."""
    return (micros(end) - micros(start)) / F.lit(float(MICROS_PER_SECOND))


def utc_day(ts: Column | str) -> Column:
    """UTC calendar day of a timestamp, independent of the session time zone."""
    days = F.floor(micros(ts) / F.lit(MICROS_PER_DAY)).cast("int")
    return F.date_from_unix_date(days)


def hour_start(ts: Column | str) -> Column:
    """Start of the UTC hour holding a timestamp."""
    hours = F.floor(micros(ts) / F.lit(MICROS_PER_HOUR))
    return F.timestamp_micros(hours * F.lit(MICROS_PER_HOUR))


def is_exactly(c: Column | str, value: str) -> Column:
    """True when the column equals ``value`` exactly; false (not null) for null."""
    return F.coalesce(_col(c) == F.lit(value), F.lit(False))


_ELEMENT = r"""(?:"[^"\\]*+(?:\\.[^"\\]*+)*+"|'[^'\\]*+(?:\\.[^'\\]*+)*+'|null)"""
_SPACE = r"[ \t\r\n]*+"
#: A JSON array of strings or nulls and nothing else.  The repetitions never give
#: back what they matched, so lists of any length are checked in one pass.
SOURCE_LIST = rf"\A{_SPACE}\[{_SPACE}(?:{_ELEMENT}{_SPACE}(?:,{_SPACE}{_ELEMENT}{_SPACE})*+)?+\]{_SPACE}\z"


def parse_source_list(text: Column | str) -> Column:
    """Parse a registry dependency list into ``array<string>``.

    The list is a JSON array of strings; single-quoted strings are accepted as
    lenient JSON does, and a JSON null stays a null element.  Everything else
    gives null: null, comma-separated or unterminated text, other elements, and
    text before or after the array.
    """
    text = _col(text)
    return F.when(text.rlike(SOURCE_LIST), F.from_json(text, "array<string>"))


def source_system(name: Column | str) -> Column:
    """Part of a table name before its first '.', or the whole name."""
    return F.substring_index(_col(name), ".", 1)


def first_line(text: Column | str) -> Column:
    """Text before the first line break, stripped of surrounding white space."""
    head = F.regexp_extract(_col(text), r"^([^\r\n]*)", 1)
    return F.regexp_replace(head, r"^\s+|\s+$", "")


def _newest_first(ts: Column | str) -> list[Column]:
    # Greatest time first, null counted as the oldest.
    return [_col(ts).isNull(), -micros(ts)]


def _smallest_first(c: Column | str) -> list[Column]:
    # Smallest value first, null counted as the smallest.
    return [_col(c).isNotNull(), _col(c)]


def newest_status_key() -> list[Column]:
    """Ordering key (ascending) that puts a source's newest status row first.

    Greatest start_time, then greatest end_time, then a row that is not
    exactly 'Completed', then greatest last_updated, then smallest
    load_status, then smallest error_message; nulls count as oldest or
    smallest.  Use it with ``min(struct(*key, payload))`` so the choice is a
    partial aggregate and a hot source is combined before the shuffle.
    """
    return (
        _newest_first("start_time")
        + _newest_first("end_time")
        + [is_exactly("load_status", COMPLETED)]
        + _newest_first("last_updated")
        + _smallest_first("load_status")
        + _smallest_first("error_message")
    )


def newest_audit_key() -> list[Column]:
    """Ordering key (ascending) that puts a target's newest audit row first.

    Greatest start_time, then greatest end_time, then greatest last_updated,
    then 'Failed' before any other status, then smallest error_message, then
    smallest load_status; nulls count as oldest or smallest.
    """
    return (
        _newest_first("start_time")
        + _newest_first("end_time")
        + _newest_first("last_updated")
        + [~is_exactly("load_status", FAILED)]
        + _smallest_first("error_message")
        + _smallest_first("load_status")
    )


def pick_first(key: list[Column], payload: list[str], name: str = "_pick") -> Column:
    """Aggregate choosing the payload of the row with the smallest ``key``."""
    keyed = [k.alias(f"k{i}") for i, k in enumerate(key)]
    return F.min(F.struct(*keyed, F.struct(*payload).alias("row"))).alias(name)
