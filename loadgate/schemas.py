"""Schemas of the control tables and the fixed vocabulary of the loader."""

from pyspark.sql import types as T

STATUS_COLUMNS = [
    "table_name",
    "load_status",
    "start_time",
    "end_time",
    "error_message",
    "last_updated",
]

# source_status and target_status share one layout.
STATUS_SCHEMA = T.StructType(
    [
        T.StructField("table_name", T.StringType(), False),
        T.StructField("load_status", T.StringType(), True),
        T.StructField("start_time", T.TimestampType(), True),
        T.StructField("end_time", T.TimestampType(), True),
        T.StructField("error_message", T.StringType(), True),
        T.StructField("last_updated", T.TimestampType(), True),
    ]
)

DEPENDENCIES_SCHEMA = T.StructType(
    [
        T.StructField("target_name", T.StringType(), False),
        T.StructField("source_tables", T.StringType(), True),
        T.StructField("all_loaded", T.BooleanType(), True),
        T.StructField("last_checked", T.TimestampType(), True),
        T.StructField("load_date", T.DateType(), True),
        T.StructField("comments", T.StringType(), True),
    ]
)

CONFIG_SCHEMA = T.StructType(
    [
        T.StructField("target_name", T.StringType(), False),
        T.StructField("source_table_name", T.StringType(), True),
        T.StructField("logic_type", T.StringType(), False),
        T.StructField("logic", T.StringType(), False),
        T.StructField("refresh_frequency", T.StringType(), True),
        T.StructField("last_refreshed", T.TimestampType(), True),
        T.StructField("dependencies", T.StringType(), True),
        T.StructField("owner", T.StringType(), True),
        T.StructField("created_at", T.TimestampType(), True),
        T.StructField("updated_at", T.TimestampType(), True),
    ]
)

REQUESTS_SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.LongType(), False),
        T.StructField("run_id", T.LongType(), False),
        T.StructField("target_name", T.StringType(), False),
        T.StructField("requested_at", T.TimestampType(), False),
        T.StructField("requested_by", T.StringType(), True),
    ]
)

# Control table name -> schema.  Non-nullable fields are the required columns
# that writers refuse to leave empty.
CONTROL_SCHEMAS = {
    "source_status": STATUS_SCHEMA,
    "target_dependencies": DEPENDENCIES_SCHEMA,
    "target_config": CONFIG_SCHEMA,
    "target_status": STATUS_SCHEMA,
    "load_requests": REQUESTS_SCHEMA,
}


# Change rows of raw tables.
RAW_SCHEMA = T.StructType(
    [
        T.StructField("row_id", T.LongType(), False),
        T.StructField("source_name", T.StringType(), False),
        T.StructField("record_key", T.LongType(), True),
        T.StructField("change_type", T.StringType(), True),
        T.StructField("category", T.StringType(), True),
        T.StructField("amount_cents", T.IntegerType(), True),
        T.StructField("changed_at", T.TimestampType(), True),
    ]
)
RAW_COLUMNS = RAW_SCHEMA.fieldNames()

# Tables the loader derives and keeps next to the control tables.
EXTRA_SCHEMAS = {
    "record_changes": RAW_SCHEMA,
    "unplaced_changes": RAW_SCHEMA,
    "source_status_snapshot": STATUS_SCHEMA,
}


def required_columns(table: str) -> list[str]:
    """Columns of a stored table that must never hold null."""
    schema = CONTROL_SCHEMAS.get(table, EXTRA_SCHEMAS.get(table))
    if schema is None:
        return []
    return [f.name for f in schema.fields if not f.nullable]


# Status values written by the loader and recognised by the gate.
COMPLETED = "Completed"
FAILED = "Failed"
RUNNING = "Running"
IN_PROGRESS = "In Progress"
KNOWN_STATUSES = [COMPLETED, FAILED, RUNNING, IN_PROGRESS]

# Transformation types the loader can execute.
SQL_TYPE = "SQL"
NOTEBOOK_TYPE = "Notebook"
SUPPORTED_TYPES = [SQL_TYPE, NOTEBOOK_TYPE]

# Plan decisions, in the order they are tested.
NO_READINESS = "no_readiness"
BLOCKED = "blocked"
NO_CONFIG = "no_config"
UNSUPPORTED_TYPE = "unsupported_type"
RUN = "run"
DECISIONS = [NO_READINESS, BLOCKED, NO_CONFIG, UNSUPPORTED_TYPE, RUN]

# Audit text recorded for every decision that does not run the transform.
BLOCKED_MESSAGES = {
    NO_READINESS: "no dependency of the target has a status row",
    BLOCKED: "upstream inputs not all completed",
    NO_CONFIG: "no transformation config for the target",
    UNSUPPORTED_TYPE: "transformation type is not supported",
}
