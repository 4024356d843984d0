import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from loadgate.llm import mixing


def test_targets_by_hand():
    # 120 words to share: 60, 20 and 40 by weight; the first is cut to 20 and its
    # 40 shared 1 to 2.
    assert mixing.targets([10, 35, 35]) == pytest.approx([20, 100 / 3, 200 / 3])
    assert mixing.targets([0, 0]) == [0, 0]


def test_permutation_is_one_to_one():
    for size in (1, 2, 3, 17, 1000):
        index = np.arange(size)
        for key in (0, 5):
            got = mixing.permuted(index, np.full(size, size), np.full(size, key))
            assert sorted(got) == list(index)
    assert (got != index).mean() > 0.9


def test_draws_sum_to_slots():
    slots = np.array([5, 0, 1000, 37])
    draws = mixing.shard_draws(slots, 8)
    assert (draws.sum(0) == slots).all() and np.ptp(draws.sum(1)) <= 8


def test_corpus_meets_its_targets(spark, sf001):
    rows = mixing.document_mix(spark, sf001).collect()
    docs = spark.read.parquet(f"{sf001}/documents.parquet").collect()
    source = {d.doc_id: d.source for d in docs}
    size = {d.doc_id: len(re.findall(r"[^\x20\x09-\x0D]+", d.text or "")) for d in docs}
    assert {r.doc_id: r.size for r in rows} == size and len(rows) == len(docs)
    taken, wanted = {}, {}
    for r in rows:
        assert r.taken <= 2 * r.size
        taken[source[r.doc_id]] = taken.get(source[r.doc_id], 0) + r.taken
        wanted[source[r.doc_id]] = r.target
    assert sum(wanted.values()) == pytest.approx(1.5 * sum(size.values()))
    for s, target in wanted.items():
        assert abs(taken[s] - target) <= 0.02 * target + mixing.BLOCK_WORDS
    assert sorted(rows) == sorted(mixing.document_mix(spark, sf001).collect())


def test_texts_hold_what_is_taken_and_odd_rows(spark):
    texts = [(i, " ".join(f"w{i}_{j}" for j in range(40 * i)), "ab"[i % 2]) for i in range(30)]
    texts += [(100, None, "a"), (101, "", None), (102, "one two\tthree", None), (102, "one two\tthree", None), (None, "x", "b")]
    docs = spark.createDataFrame(texts, "doc_id long, text string, source string").withColumn("block", F.lit("clash"))
    rows = mixing.mix_documents(docs).collect()
    assert len(rows) == len(texts) and all(r.taken <= 2 * r.size for r in rows)
    words = {}
    for r in rows:
        words[r.doc_id] = words.get(r.doc_id, 0) + r.taken
    unique = docs.where("doc_id <> 102 or doc_id is null")
    kept = mixing.mixed_texts(unique).collect()
    expected = {r.doc_id: r.taken for r in mixing.mix_documents(unique).collect() if r.taken}
    assert {r.doc_id: len(r.text.split()) for r in kept} == expected
    for r in kept:
        assert set(r.text.split()) <= set({t[0]: t[1] for t in texts}[r.doc_id].split())


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, source string")
    assert mixing.mix_documents(docs).collect() == []


def test_repeated_rows_without_words(spark):
    rows = [(1, None, "a"), (1, None, "a"), (2, "", "a"), (2, "", "a"), (3, "some words", "a"), (3, "some words", "a")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    assert sorted((r.doc_id, r.size) for r in mixing.mix_documents(docs).collect()) == [(1, 0)] * 2 + [(2, 0)] * 2 + [(3, 2)] * 2
