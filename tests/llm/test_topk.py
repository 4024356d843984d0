import math

import numpy as np

from loadgate.llm import topk


def brute_force(rows):
    vectors = [
        (i, np.floor(np.array(v, float) * 256).astype(int))
        for i, v in rows
        if v is not None and all(x is not None and math.isfinite(x) for x in v)
    ]
    for q, query in dict(vectors).items():
        if q % 50 == 0:
            scored = sorted((-int(query @ v), i) for i, v in vectors if i != q)[:5]
            yield from ((q, rank, i, -s) for rank, (s, i) in enumerate(scored, 1))


def test_corpus_matches_brute_force(spark, sf001):
    rows = [(r.vec_id, r.embedding) for r in spark.read.parquet(f"{sf001}/embeddings.parquet").collect()]
    assert sorted(map(tuple, topk.nearest_vectors(spark, sf001).collect())) == sorted(brute_force(rows))


def test_odd_rows_and_small_blocks(spark, scratch, monkeypatch):
    monkeypatch.setattr(topk, "BLOCK_VECTORS", 60)
    monkeypatch.setattr(topk, "BLOCK_QUERIES", 2)
    random = np.random.default_rng(3)
    rows = [(i, random.normal(size=8).round(2).tolist()) for i in range(1, 260)]
    rows += [(i, rows[49][1]) for i in range(300, 310)]  # ties
    rows += [rows[99]] * 2  # a repeated query
    rows += [(400, None), (401, [math.nan] * 8), (450, [math.inf] * 8), (451, [None] + [0.1] * 7), (500, [0.0] * 8)]
    spark.createDataFrame(rows, "vec_id long, embedding array<double>").write.parquet(f"{scratch}/embeddings.parquet")
    assert sorted(map(tuple, topk.nearest_vectors(spark, scratch).collect())) == sorted(brute_force(rows))


def test_possible_members_miss_nothing():
    random = np.random.default_rng(5)
    vectors = np.floor(random.normal(size=(900, 16)) * 60).astype("i8")
    index = topk.ImpactIndex(vectors)
    fewer = 0
    for query in vectors[:40]:
        members = index.possible_members(query, 5)
        assert set(np.argsort(-(vectors @ query))[:5]) <= set(members)
        fewer += len(members) < 450
    assert fewer > 20


def test_empty_table(spark, scratch):
    spark.createDataFrame([], "vec_id long, embedding array<float>").write.parquet(f"{scratch}/embeddings.parquet")
    assert topk.nearest_vectors(spark, scratch).collect() == []
