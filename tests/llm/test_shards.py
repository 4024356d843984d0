import zlib

import pytest
from pyspark.sql import functions as F

from loadgate.llm import shards


def check(rows, docs, n_shards=shards.SHARDS):
    """Every document once, right sizes and digests, slots without gaps."""
    texts = [(d, (t or "").encode()) for d, t in docs]
    assert sorted((r.doc_id, r.size, r.text_crc32) for r in rows) == sorted(
        (d, len(t) + 8, zlib.crc32(t)) for d, t in texts
    )
    slots = {}
    for r in rows:
        slots.setdefault(r.shard, []).append(r.slot)
    assert set(slots) <= set(range(n_shards))
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_corpus_is_split_evenly_and_copies_stay_together(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text").collect()
    rows = shards.document_shards(spark, sf001).collect()
    check(rows, docs)
    sizes = [sum(r.size for r in rows if r.shard == s) for s in range(24)]
    largest = max(r.size for r in rows)
    assert max(sizes) - min(sizes) <= largest
    places = {}
    for r in rows:
        places.setdefault(r.text_crc32, set()).add(r.shard)
    assert sum(len(p) > 1 for p in places.values()) <= 2


def test_one_text_can_fill_several_shards(spark):
    texts = [(i, "the same text again" if i % 3 else f"text {i}") for i in range(600)]
    docs = spark.createDataFrame(texts, "doc_id long, text string").withColumn("shard", F.lit("clash"))
    rows = shards.shard_documents(docs, 6).collect()
    check(rows, texts, 6)
    sizes = [sum(r.size for r in rows if r.shard == s) for s in range(6)]
    assert max(sizes) < 1.05 * min(sizes)


@pytest.mark.parametrize(
    "texts",
    [[], [(1, "one")], [(1, None), (2, ""), (None, "x"), (3, "é" * 100_000)], [(5, "twice"), (5, "twice")]],
)
def test_odd_tables(spark, texts):
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    got = shards.shard_documents(docs).collect()
    key = lambda x: (x[0] is None, x)
    assert sorted([(r.doc_id, r.size) for r in got], key=key) == sorted(
        [(d, len((t or "").encode()) + 8) for d, t in texts], key=key
    )
    assert len({(r.shard, r.slot) for r in got}) == len(texts)
