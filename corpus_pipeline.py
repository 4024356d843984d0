"""Prepare the ``documents`` table for training a language model.

The stages run in order; each is written as Parquet before the next one reads
it, so a lost executor costs at most one stage.  Each stage takes the session,
the documents that the stage before kept, and the folder of the tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadgate.llm import bpe, jaccard, mixing, secret_scan, toxicity
from loadgate.llm.common import numbered, stored
from loadgate.sources.tables import read_table

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]

#: Rows that go to a Python worker at once.  Texts are long, and both sides hold a
#: whole batch in memory.
ROWS_AT_ONCE = 1000


def texts_of(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """The documents' own columns, to be sent to Python in small batches."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", ROWS_AT_ONCE)
    return docs.select(COLUMNS)


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Leave out the documents that the classifier, trained on these documents'
    labels, finds toxic."""
    docs = texts_of(spark, docs)
    classifier = toxicity.train(docs, read_table(spark, tables_dir, "labels"))
    return docs.where(toxicity.scored(F.col("text"), classifier) < 0.5)


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one row of each group that similar word shingles connect, repeated
    rows included: one with the smallest doc_id.  Rows without an id stay."""
    rows = numbered(texts_of(spark, docs))
    # Ids may repeat, even with different texts, so rows are linked by number.
    named = rows.where("doc_id is not null")
    links = jaccard.link_documents(named.select(F.col("row_id").alias("doc_id"), "text"))
    groups = links.where("n_links > 0").select(F.col("doc_id").alias("row_id"), "class_id")
    members = stored(groups.join(named.select("row_id", "doc_id"), "row_id"))
    first = members.groupBy("class_id").agg(F.min(F.struct("doc_id", "row_id")).alias("first"))
    dropped = members.join(first, "class_id").where("row_id <> first.row_id").select("row_id")
    return rows.join(dropped, "row_id", "left_anti").select(COLUMNS)


def redact_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace credentials in the texts by their kind."""
    text = secret_scan.redacted(F.col("text"), secret_scan.secret_spans(F.col("text")))
    return texts_of(spark, docs).withColumn("text", text).withColumn("n_chars", F.length("text").cast("long"))


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Take of each source the words that its weight asks for; a document's text
    then holds what is taken of it, repeats included."""
    taken = mixing.mixed_texts(texts_of(spark, docs), "lang", "source")
    return taken.withColumn("n_chars", F.length("text").cast("long")).select(COLUMNS)


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token counts and digests of the final texts."""
    return bpe.token_digests(texts_of(spark, docs))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_copies", drop_near_copies),
    ("secrets", redact_secrets),
    ("mixing", mix_sources),
    ("encoding", encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of a folder."""
    docs = read_table(spark, tables_dir, "documents")
    for _, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, tables_dir))
    return STAGES[-1][1](spark, docs, tables_dir)
