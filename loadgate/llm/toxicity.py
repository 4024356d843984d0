"""Score whole texts for toxicity with a linear classifier on character n-grams.

A text's features are the n-grams of its lower-cased UTF-8 bytes that it
contains at least once.  Each feature is scaled by its naive Bayes log-count
ratio, the logarithm of how much more often toxic texts contain it than others,
and a logistic regression weighs the scaled features.  N-grams of up to eight
bytes are packed into integers, so no two of them are ever confused.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loadgate.llm.common import give_back_memory, stored
from loadgate.sources.tables import read_table

LENGTHS = (4, 5, 6)

#: Labelled rows that a classifier is fitted on at most: those with the smallest
#: hashes of their ids.
TRAINING_ROWS = 12_000

#: Tasks that share the training rows, so that each holds few n-grams at once.
TRAINING_TASKS = 16

#: N-grams that tell the classes apart best and so become features.
FEATURES = 384

#: A held-out fifth: ids whose CRC-32, taken of the id as text, divides by 5.
FOLDS = 5

LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], np.uint8)
SLICE_BYTES = 1 << 19


def packed_grams(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(row, n-gram) of every place in the texts, some rows and one length at a
    time; n-grams are packed into 64-bit integers.  Null texts have none."""
    texts = texts.fill_null("").cast(pa.large_binary())
    ends = np.frombuffer(texts.buffers()[1], "i8")[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(ends, ends[first] + SLICE_BYTES, "right")) - 1)
        codes = LOWER[data[ends[first] : ends[last]]].astype(np.uint64)
        rows = np.repeat(np.arange(first, last, dtype=np.int32), np.diff(ends[first : last + 1]))
        grams = codes
        for length in range(2, max(LENGTHS) + 1):
            grams = (grams[:-1] << np.uint64(8)) | codes[length - 1 :]
            if length in LENGTHS and len(grams):
                yield rows, grams
        first = last


def whole(rows: np.ndarray, grams: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Those of the places ``at`` whose n-gram lies inside one text."""
    return at[rows[at] == rows[at + len(rows) - len(grams)]]


@dataclass(frozen=True)
class Classifier:
    """Sorted packed n-grams, the weight each adds to the log-odds, and the bias."""

    grams: np.ndarray
    weights: np.ndarray
    bias: float

    def present(self, texts: pa.Array) -> np.ndarray:
        """Distinct (row, feature) pairs of the texts, as row * features + feature."""
        size = len(self.grams)
        found = [np.empty(0, np.int64)]
        if size:
            mask = np.zeros(1 << 16, bool)  # cheap first look, by a hash of the n-gram
            mask[self._short(self.grams)] = True
            for rows, grams in packed_grams(texts):
                at = whole(rows, grams, np.flatnonzero(mask[self._short(grams)]))
                feature = np.minimum(np.searchsorted(self.grams, grams[at]), size - 1)
                equal = self.grams[feature] == grams[at]
                found.append(np.unique(rows[at[equal]].astype(np.int64) * size + feature[equal]))
        return np.unique(np.concatenate(found))

    @staticmethod
    def _short(grams: np.ndarray) -> np.ndarray:
        return ((grams * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(48)).astype(np.int32)

    def scores(self, texts: pa.Array) -> np.ndarray:
        row, feature = np.divmod(self.present(texts), max(1, len(self.grams)))
        odds = self.bias + np.bincount(row, self.weights[feature], len(texts))
        return 1 / (1 + np.exp(-np.clip(odds, -30, 30)))


def _class_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many toxic and other texts contain each n-gram, in partial counts: one
    for each slice of texts and length, so that a task holds few at once."""
    for batch in batches:
        toxic = np.asarray(batch["toxic"])
        for rows, grams in packed_grams(batch["text"]):
            at = whole(rows, grams, np.arange(len(grams)))
            order = np.lexsort((rows[at], grams[at]))
            row, gram = rows[at][order], grams[at][order]
            other_gram = np.append(True, gram[1:] != gram[:-1])[: len(gram)]
            new = other_gram | np.append(True, row[1:] != row[:-1])[: len(gram)]
            place = np.cumsum(other_gram)[new] - 1
            n_toxic = np.bincount(place, toxic[row[new]]).astype("i8")
            yield pa.RecordBatch.from_arrays(
                [pa.array(gram[other_gram].astype("i8")), pa.array(n_toxic), pa.array(np.bincount(place) - n_toxic)],
                ["gram", "n_toxic", "n_other"],
            )
        give_back_memory()


def _logistic(rows: np.ndarray, columns: np.ndarray, values: np.ndarray, labels: np.ndarray, width: int):
    """Ridge logistic regression by Newton's method; weights, then the bias."""
    x = np.zeros((len(labels), width + 1))
    x[rows, columns] = values[columns]
    x[:, width] = 1
    ridge = np.full(width + 1, 1.0)
    ridge[width] = 1e-6
    w = np.zeros(width + 1)
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (p - labels) + ridge * w
        step = np.linalg.solve((x * (p * (1 - p) + 1e-9)[:, None]).T @ x + np.diag(ridge), slope)
        w -= step
        if np.abs(step).max() < 1e-6:
            break
    return w[:width], w[width]


def fit(labelled: DataFrame) -> Classifier:
    """Fit on ``text`` and ``toxic`` (0 or 1, not null), a bounded set of rows.

    With only one class, or none, no feature tells them apart: the classifier
    then scores every text by the smoothed share of toxic rows.
    """
    rows = stored(labelled.select("text", F.col("toxic").cast("double").alias("toxic")))
    total = rows.agg(F.count("*").alias("n"), F.coalesce(F.sum("toxic"), F.lit(0.0)).alias("toxic")).first()
    n_toxic, n_other = total.toxic, total.n - total.toxic
    prior = Classifier(np.empty(0, np.uint64), np.empty(0), float(np.log((n_toxic + 1) / (n_other + 1))))
    if not n_toxic or not n_other:
        return prior
    a, b = F.col("n_toxic") + 1, F.col("n_other") + 1
    ratio = F.log(a / F.lit(n_toxic + 2)) - F.log(b / F.lit(n_other + 2))
    best = (
        rows.repartition(TRAINING_TASKS)
        .mapInArrow(_class_counts, "gram long, n_toxic long, n_other long")
        .groupBy("gram")
        .agg(F.sum("n_toxic").alias("n_toxic"), F.sum("n_other").alias("n_other"))
        .select("gram", ratio.alias("ratio"), F.abs(ratio / F.sqrt(1 / a + 1 / b)).alias("evidence"))
        .orderBy(F.desc("evidence"), "gram")
        .limit(FEATURES)
        .collect()
    )
    grams = np.array([r.gram for r in best], np.int64).astype(np.uint64)
    order = np.argsort(grams)
    ratios = np.array([r.ratio for r in best])[order]
    features = Classifier(grams[order], ratios, 0.0)

    def present(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row, feature = np.divmod(features.present(batch["text"]), len(features.grams))
            ends = np.searchsorted(row, np.arange(batch.num_rows + 1)).astype("i4")
            lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(feature))
            yield pa.RecordBatch.from_arrays([batch["toxic"], lists], ["toxic", "features"])

    found = rows.mapInArrow(present, "toxic double, features array<long>").toArrow()
    lists = found["features"].combine_chunks()
    row = np.repeat(np.arange(len(lists)), np.asarray(lists.value_lengths()))
    weights, bias = _logistic(row, np.asarray(lists.flatten()), ratios, np.asarray(found["toxic"]), len(grams))
    return Classifier(features.grams, weights * ratios, float(bias))


def scored(text: Column, classifier: Classifier) -> Column:
    """The chance, from 0 to 1, that a text is toxic.  Null and empty texts,
    which have no features, get the classifier's base rate."""

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        scores = pa.array(classifier.scores(texts))
        give_back_memory()
        return scores

    return score(text)


def held_out(doc_id: Column) -> Column:
    """Whether a document belongs to the part that is never learnt from."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % FOLDS == 0, F.lit(False))


def train(docs: DataFrame, labels: DataFrame, training_rows: int = TRAINING_ROWS) -> Classifier:
    """Fit on the texts of ``docs`` that ``labels`` marks, held-out ids excepted."""
    chosen = (
        labels.where(F.col("toxic").isin(0, 1) & F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id")))
        .select("doc_id", "toxic")
        .orderBy(F.xxhash64("doc_id"), "doc_id", "toxic")
        .limit(training_rows)
    )
    return fit(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id"))


def score_documents(docs: DataFrame, classifier: Classifier) -> DataFrame:
    """One row per document: doc_id, held_out, score and predicted (1 from a
    score of 0.5).  Other columns are ignored, repeated rows scored alike."""
    return docs.select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), scored(F.col("text"), classifier).alias("score")
    ).withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Learn from ``labels`` and score the whole ``documents`` table."""
    docs = read_table(spark, tables_dir, "documents")
    return score_documents(docs, train(docs, read_table(spark, tables_dir, "labels")))
