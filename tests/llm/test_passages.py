import random

import pytest
from pyspark.sql import functions as F

from loadgate.llm import passages


def brute_force(rows):
    """(doc_id, first_word, n_words, first_doc_id) from all runs of fifty words."""
    texts = [(doc, tuple((text or "").split())) for doc, text in rows]
    owners, copies = {}, {}
    for place, (doc, words) in enumerate(texts):
        copies.setdefault(words, []).append((doc, place))
        for i in range(len(words) - 49):
            owners.setdefault(words[i : i + 50], set()).add((doc, place))
    result = []
    for place, (doc, words) in enumerate(texts):
        if len(words) >= 50 and (doc, place) != min(copies[words]):
            result.append((doc, 0, len(words), min(copies[words])[0]))
            continue
        last, owner = None, None
        for i in range(len(words) - 49):
            found = owners[words[i : i + 50]]
            if len(found) > 1:
                if last is None or i - last > 50 or min(found)[0] != owner:
                    first, owner = i, min(found)[0]
                else:
                    result.pop()
                result.append((doc, first, i + 50 - first, owner))
                last = i
    return sorted(result)


def answer(frame):
    return sorted((r.doc_id, r.first_word, r.n_words, r.first_doc_id) for r in frame.collect())


def test_corpus_matches_brute_force(spark, sf001):
    rows = [(r.doc_id, r.text) for r in spark.read.parquet(f"{sf001}/documents.parquet").where("n_chars < 9000").collect()]
    assert answer(passages.find_passages(spark.createDataFrame(rows, "doc_id long, text string"))) == brute_force(rows)


def test_common_passage_and_odd_rows(spark):
    rng = random.Random(9)
    words = lambda n: [f"w{rng.randrange(5000)}" for _ in range(n)]
    common, short = words(70), words(49)
    rows = [(i, " ".join(words(i) + common + words(30))) for i in range(60)]
    rows += [(100 + i, " ".join(words(20) + short + words(20))) for i in range(20)]
    rows += [(200 + i, " ".join(common[:55])) for i in range(4)]
    rows += [(300, None), (301, ""), (302, "x " * 3000), (303, "x " * 51), (304, " ".join(words(60) * 2))]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("start", F.lit("clash"))
    assert answer(passages.find_passages(docs)) == brute_force(rows)


@pytest.mark.parametrize("rows", [[], [(1, "one two")], [(None, "x " * 60)]])
def test_small_tables(spark, rows):
    assert answer(passages.find_passages(spark.createDataFrame(rows, "doc_id long, text string"))) == []


def test_new_part_beside_an_older_passage(spark):
    old, new = (" ".join(f"{k}{i}" for i in range(60)) for k in "ab")
    docs = spark.createDataFrame([(1, f"{old} x"), (2, f"{old} {new}"), (3, f"{old} {new} y")], "doc_id long, text string")
    parts = [(0, 60, 1), (11, 109, 2)]
    assert answer(passages.find_passages(docs)) == [(1, 0, 60, 1), *((i, *p) for i in (2, 3) for p in parts)]


def test_first_copy_names_older_documents(spark):
    shared, own = (" ".join(f"{k}{i}" for i in range(60)) for k in "ab")
    rows = [(5, f"x {shared}"), (100, f"{shared} {own}"), (200, f"{shared} {own}"), (200, f"{shared} {own}"), (300, own + " z"), (400, "q " * 50), (400, "q " * 50)]
    expected = [(5, 1, 60, 5), (100, 0, 60, 5), (100, 11, 109, 100), (200, 0, 120, 100), (200, 0, 120, 100), (300, 0, 60, 100)]
    expected += [(400, 0, 50, 400)] * 2
    assert answer(passages.find_passages(spark.createDataFrame(rows, "doc_id long, text string"))) == expected
