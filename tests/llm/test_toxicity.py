import os
import zlib

import pytest
from pyspark.sql import functions as F

from loadgate.llm import toxicity


def test_held_out_accuracy(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    got = toxicity.document_toxicity(spark, folder)
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    rows = got.where("held_out").join(labels, "doc_id").select("toxic", "predicted", "score").collect()
    caught = [r.predicted for r in rows if r.toxic == 1]
    clean = [r.predicted for r in rows if r.toxic == 0]
    # About an eighth of the toxic labels are on texts with none of the telling words.
    assert sum(caught) >= 0.8 * len(caught)
    assert sum(clean) <= 0.02 * len(clean)


# Made-up comments.
RUDE, KIND = "you are a dreadful nitwit {}", "thank you for the careful answer {}"


@pytest.fixture(scope="module")
def comments(spark):
    texts = [(i, (RUDE if i % 3 == 0 else KIND).format(i), int(i % 3 == 0)) for i in range(90)]
    return spark.createDataFrame(texts, "doc_id long, text string, toxic int")


def test_learns_small_set_and_scores_odd_rows(spark, comments):
    model = toxicity.train(comments, comments.drop("text").withColumn("score", F.lit("clash")))
    odd = [(1, None), (2, ""), (3, "x"), (4, "Dreadful NITWIT"), (4, "Dreadful NITWIT"), (5, "é" * 400_000), (None, "thanks")]
    docs = spark.createDataFrame(odd, "doc_id long, text string").withColumn("score", F.lit("clash"))
    got = toxicity.score_documents(docs, model).collect()
    by = {r.doc_id: r for r in got}
    assert len(got) == 7 and all(0 <= r.score <= 1 for r in got)
    assert by[1].score == by[2].score == by[3].score == by[5].score
    assert by[4].predicted == 1 and by[None].held_out is False
    assert by[2].held_out == (zlib.crc32(b"2") % 5 == 0)


@pytest.mark.parametrize("condition, low, high", [("toxic = 1", 0.9, 1), ("toxic = 0", 0, 0.1), ("false", 0.5, 0.5)])
def test_one_class_or_none(spark, comments, condition, low, high):
    model = toxicity.train(comments, comments.where(condition).select("doc_id", "toxic"))
    scores = [r.score for r in toxicity.score_documents(comments, model).collect()]
    assert low <= min(scores) == max(scores) <= high


def test_empty_table(spark, comments):
    model = toxicity.train(comments, comments)
    assert toxicity.score_documents(comments.limit(0), model).collect() == []
