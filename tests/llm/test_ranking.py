import math
import random
import re
from collections import Counter

import pytest

from loadgate.llm import ranking

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = {c: c + 32 for c in range(65, 91)}


def split(text):
    return [t.translate(LOWER) for t in TERM.findall(text or "")]


def brute_ranking(docs, items, best=20):
    """Score every document for every item, as the formula says."""
    counts = [(doc_id, Counter(split(text))) for doc_id, text in docs if doc_id is not None]
    n_docs = sum(1 for _, c in counts if c)
    n_terms = sum(c.total() for _, c in counts)
    df = Counter(t for _, c in counts for t in c)
    found = []
    for item_id, text in set(items):
        asked = Counter(split(text))
        scores = []
        for doc_id, c in counts:
            m = 75 + 25 * c.total() * n_docs // n_terms if c else 0
            score = sum(
                times * math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 12 * m))
                for t, times in asked.items() if c[t]
            )
            if score > 0:
                scores.append((-score, doc_id))
        found += [(item_id, rank, d, -s) for rank, (s, d) in enumerate(sorted(scores)[:best], 1)]
    return sorted(found, key=repr)


def ranked(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_corpus_matches_brute_force(spark, sf001):
    docs, items = (
        [tuple(r) for r in spark.read.parquet(f"{sf001}/{t}.parquet").select(i, "text").collect()]
        for t, i in (("documents", "doc_id"), ("benchmark", "item_id"))
    )
    assert ranked(ranking.benchmark_ranking(spark, sf001)) == brute_ranking(docs, items)


#: Made up: few distinct words, so that scores tie and terms belong to every owner.
@pytest.mark.parametrize("block,bundle", [(4096, 256), (32, 4)])
def test_ties_and_odd_rows_over_many_blocks(spark, monkeypatch, block, bundle):
    monkeypatch.setattr(ranking, "BLOCK_DOCUMENTS", block)
    monkeypatch.setattr(ranking, "BUNDLE", bundle)
    rnd = random.Random(6)
    words = [f"w{i}" for i in range(300)]
    text = lambda n: " ".join(words[min(299, int(rnd.expovariate(0.03)))] for _ in range(n))
    docs = [(i, text(rnd.randrange(1, 30))) for i in rnd.sample(range(-500, 5000), 900)]
    docs += [docs[0]] * 30 + [(7000, None), (7001, ""), (7002, "?! ._"), (None, "w1 w2"), (7003, "W1w2 w1\x00w2 é w3-É"), (7004, "w5 " * 30000)]
    items = [(i, text(12)) for i in range(9)]
    items += [items[0], (None, "w3 w3 w200"), (20, None), (21, ""), (22, "unheard"), (23, "é w5"), (0, "w9 other text")]
    d = spark.createDataFrame([(*r, "x") for r in docs], "doc_id long, text string, term string")
    i = spark.createDataFrame([(*r, "x") for r in items], "item_id long, text string, query string")
    assert ranked(ranking.rank_documents(d, i)) == brute_ranking(docs, items)
    assert ranked(ranking.rank_documents(d, i, best=3)) == brute_ranking(docs, items, best=3)


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "a b")], "item_id long, text string")
    assert ranking.rank_documents(docs.limit(0), items).collect() == []
    assert ranking.rank_documents(docs, items.limit(0)).collect() == []
