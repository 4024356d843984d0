"""Column expressions shared by the jobs."""

from loadgate.functions.columns import (
    first_line,
    hour_start,
    is_exactly,
    micros,
    newest_audit_key,
    newest_status_key,
    pick_first,
    parse_source_list,
    seconds_between,
    source_system,
    utc_day,
)
