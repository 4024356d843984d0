"""Grouping failure messages into recurring root causes.

Messages that differ only in the values they mention - numbers, ids, quoted
names, paths - describe the same failure.  Each message's first line is
reduced to a template by masking those values, and messages sharing a
template form one cluster.  The masking is a chain of built-in regular
expressions, so it runs inside whole-stage code generation, and the
clustering is a single grouped aggregate.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadgate.functions.columns import first_line
from loadgate.operators.quality import failed_messages

# Value patterns masked in a message, applied in this order, with the
# placeholder each becomes.
MASKS = [
    (r"'[^']*'", "<str>"),
    (r'"[^"]*"', "<str>"),
    (r"`[^`]*`", "<name>"),
    (r"\b[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}\b", "<uuid>"),
    (r"\b\d{4}-\d{2}-\d{2}([ T]\d{2}:\d{2}(:\d{2}(\.\d+)?)?)?\b", "<time>"),
    (r"[A-Za-z]+://\S+", "<url>"),
    (r"(?:[\w.-]+)?(?:/[\w.*=-]+)+/?", "<path>"),
    (r"\b0x[0-9a-fA-F]+\b", "<hex>"),
    (r"\b[0-9a-fA-F]*\d[0-9a-fA-F]*[a-fA-F][0-9a-fA-F]*\b|\b[0-9a-fA-F]*[a-fA-F][0-9a-fA-F]*\d[0-9a-fA-F]*\b", "<hex>"),
    (r"\b[A-Za-z_]+[_.]?\d+[\w]*\b", "<id>"),
    (r"\d+(\.\d+)?", "<num>"),
    (r"\s+", " "),
]


def message_template(text: Column) -> Column:
    """The first line of a message with its variable values masked."""
    out = first_line(text)
    for pattern, placeholder in MASKS:
        out = F.regexp_replace(out, pattern, placeholder)
    return F.trim(out)


def cluster_error_messages(source_status: DataFrame, target_status: DataFrame) -> DataFrame:
    """Failure messages of both logs grouped by template, largest first."""
    rows = failed_messages(source_status, target_status).withColumn(
        "template", message_template(F.col("error_message"))
    )
    clusters = rows.groupBy("template").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.countDistinct("table_name").alias("n_tables"),
        F.count_if(F.col("log") == "source").alias("n_source_rows"),
        F.count_if(F.col("log") == "target").alias("n_target_rows"),
        F.countDistinct("first_line").alias("n_variants"),
        F.min("first_line").alias("example"),
    )
    return clusters.select(
        F.xxhash64("template").alias("cluster_id"),
        "template",
        "n_rows",
        "n_tables",
        "n_source_rows",
        "n_target_rows",
        "n_variants",
        "example",
    )
