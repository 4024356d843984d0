import random

import pytest
from pyspark.sql import functions as F

from loadgate.llm import groups, jaccard


def sets(text):
    words = (text or "").split()
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def brute_force(rows, similarity=0.8):
    """(doc_id: (class_id, n_links)) by comparing all pairs."""
    owned = [(d, sets(t)) for d, t in rows]
    near = {d: set() for d, _ in rows}
    for i, (d, a) in enumerate(owned):
        for e, b in owned[:i]:
            if a and len(a & b) >= similarity * len(a | b) - 1e-9:
                near[d].add(e)
                near[e].add(d)
    result = {}
    for d in near:
        seen, todo = {d}, [d]
        while todo:
            new = near[todo.pop()] - seen
            seen |= new
            todo += new
        result[d] = (min(seen), len(near[d]))
    return result


def answer(frame):
    return {r.doc_id: (r.class_id, r.n_links) for r in frame.collect()}


def test_corpus_matches_brute_force(spark, sf001):
    rows = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text").collect()
    assert answer(jaccard.similar_documents(spark, sf001)) == brute_force(rows)


def test_large_groups_common_passages_and_odd_rows(spark, monkeypatch):
    monkeypatch.setattr(jaccard, "SMALL", 8)
    monkeypatch.setattr(groups, "BLOCK", 16)
    rng = random.Random(2)
    word = lambda: f"w{rng.randrange(3000)}"
    base, passage = [word() for _ in range(120)], [word() for _ in range(60)]
    rows = [(i, " ".join(base[: i % 60] + [word()] + base[i % 60 + 1 :])) for i in range(80)]
    rows += [(100 + i, " ".join([word() for _ in range(60)] + passage)) for i in range(80)]
    rows += [(200 + i, "an exact copy of one text in many rows") for i in range(50)]
    rows += [(300, None), (301, ""), (302, " "), (303, "short text"), (304, "short text"), (305, "x " * 50_000), (306, "x " * 9)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("item", F.lit("clash"))
    assert answer(jaccard.link_documents(docs)) == brute_force(rows)


@pytest.mark.parametrize("rows", [[], [(1, "one document")], [(None, "no id"), (2, None)]])
def test_small_tables(spark, rows):
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert answer(jaccard.link_documents(docs)) == {d: (d, 0) for d, _ in rows if d is not None}


def test_components_of_a_chain_and_a_star(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 140)] + [(7, 7)]
    got = {r.item: r.component for r in groups.components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {i: 0 for i in range(41)} | {i: 100 for i in range(100, 140)}
