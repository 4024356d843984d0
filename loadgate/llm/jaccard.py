"""Find documents whose sets of word shingles are similar, by a chosen-path join.

Sets are split recursively: every node of the recursion samples one or two
coordinates of a MinHash signature, and sets that agree in a sampled value meet
in a child node.  Small nodes are compared by brute force, large ones split
again.  One run finds a similar pair with a known chance; runs are repeated,
side by side, until the target recall is met.  All sets that the candidates
connect are then compared exactly.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loadgate.llm.common import stored
from loadgate.llm.groups import exact_links, joined
from loadgate.sources.tables import read_table

SHINGLE_WORDS = 5
SIMILARITY = 0.8
TARGET_RECALL = 0.999

SIGNATURE = 64
#: Signatures that agree this far less than the similarity asks are candidates
#: too: four standard errors of the estimate.
SLACK = 0.2
#: Nodes of up to this many sets are compared by brute force.
SMALL = 64
#: Levels of the recursion that the number of runs allows for.
LEVELS = 3
#: Chance that a node samples two coordinates rather than one: so a similar pair
#: has on average one common child and is not lost on the way down.
SECOND = 1 / SIMILARITY - 1

_MULTIPLIERS = np.random.default_rng(7).integers(0, 2**63, SIGNATURE, np.uint64) * np.uint64(2) + np.uint64(1)


def runs_needed(recall: float = TARGET_RECALL) -> int:
    """Runs after which a pair of just the asked similarity is found with the
    target chance, even if it has to survive all levels."""
    once = (1 - SECOND) * SIMILARITY + SECOND * (1 - (1 - SIMILARITY) ** 2)
    return math.ceil(math.log(1 - recall) / math.log(1 - once**LEVELS))


class WordHashes(dict):
    """64-bit hashes of words, remembered while there are not too many."""

    def __missing__(self, word: str) -> int:
        if len(self) > 100_000:
            self.clear()
        self[word] = value = xxhash.xxh3_64_intdigest(word)
        return value


def shingles(text: str | None, hashes: WordHashes) -> np.ndarray:
    """Sorted distinct hashes of the text's runs of five words; a shorter text
    is one run, a text without words has none."""
    words = (text or "").split()
    values = np.fromiter(map(hashes.__getitem__, words), np.uint64, len(words))
    n = max(1, len(values) - SHINGLE_WORDS + 1) if len(values) else 0
    runs = np.zeros(n, np.uint64)
    for place in range(min(SHINGLE_WORDS, len(values))):
        runs = (runs ^ values[place : place + n]) * np.uint64(0x9E3779B97F4A7C15)
        runs ^= runs >> np.uint64(32)
    return np.unique(runs)


def _signature(values: np.ndarray) -> np.ndarray:
    """MinHash signature: the smallest value under each multiplication."""
    least = [(values[i : i + 512, None] * _MULTIPLIERS).min(0) for i in range(0, len(values), 512)]
    return (np.min(least, 0) >> np.uint64(33)).astype("i4")


def signed(text: Column) -> Column:
    """struct<digest, signature> of a text's shingle set; null without words."""
    hashes = WordHashes()

    @F.arrow_udf("struct<digest: binary, signature: array<int>>")
    def sign(texts: pa.Array) -> pa.Array:
        digests, signatures = [], []
        for text in texts:
            values = shingles(text.as_py(), hashes)
            digests.append(xxhash.xxh3_128_digest(values.tobytes()) if len(values) else None)
            signatures.append(_signature(values) if len(values) else None)
        return pa.StructArray.from_arrays(
            [pa.array(digests, pa.binary()), pa.array(signatures, pa.list_(pa.int32()))], ["digest", "signature"]
        )

    return sign(text)


def shingle_sets(text: Column) -> Column:
    """A text's shingles as array<long>."""
    hashes = WordHashes()

    @F.arrow_udf("array<long>")
    def cut(texts: pa.Array) -> pa.Array:
        return pa.array([shingles(t.as_py(), hashes).view("i8") for t in texts], pa.list_(pa.int64()))

    return cut(text)


def similar_sets(left: pa.Array, right: pa.Array, similarity: float = SIMILARITY) -> np.ndarray:
    """Which sets of two lists have at least the similarity, exactly."""
    sizes = [np.asarray(x.value_lengths()) for x in (left, right)]
    owners = np.repeat(np.arange(len(left) + len(right)), np.concatenate(sizes))
    values = np.concatenate([np.asarray(x.flatten()) for x in (left, right)])
    order = np.argsort(values, kind="stable")
    values, owners = values[order], owners[order]
    column = np.concatenate(([0], np.cumsum(values[1:] != values[:-1])))
    shared = np.zeros((len(left), len(right)), np.float64)
    for start in range(0, int(column[-1]) + 1 if len(values) else 0, 8192):
        part = slice(*np.searchsorted(column, (start, start + 8192)))
        has = np.zeros((len(left) + len(right), 8192), np.float32)
        has[owners[part], column[part] - start] = 1
        shared += has[: len(left)] @ has[len(left) :].T
    union = sizes[0][:, None] + sizes[1] - shared
    return shared >= similarity * union - 1e-9


def _children(node: Column, signature: str) -> Column:
    """The child nodes that a set goes to: hashes of the node, a coordinate that
    the node samples, and the set's value there."""

    def child(turn: int) -> Column:
        at = F.pmod(F.xxhash64(node, F.lit(turn)), F.lit(SIGNATURE)).cast("int")
        return F.xxhash64(node, at, F.col(signature)[at])

    two = F.pmod(F.xxhash64(node, F.lit(-1)), F.lit(10_000)) < int(SECOND * 10_000)
    return F.when(two, F.array(child(0), child(1))).otherwise(F.array(child(0)))


def _agreement(a: str, b: str) -> Column:
    return F.aggregate(F.zip_with(a, b, lambda x, y: (x == y).cast("int")), F.lit(0), lambda n, x: n + x) / SIGNATURE


def _brute_force(batches):
    """Candidate pairs (item, smallest connected item) within small nodes."""
    for batch in batches:
        a, b = [], []
        for members in batch["members"]:
            items = np.array([m["item"].as_py() for m in members.values])
            signatures = np.array([m["signature"].values.to_numpy() for m in members.values])
            agree = (signatures[:, None] == signatures).mean(2) >= SIMILARITY - SLACK
            connected, _ = joined(agree, items, items)
            a.append(items[connected != items])
            b.append(connected[connected != items])
        if a:
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(a)), pa.array(np.concatenate(b))], ["a", "b"])


def candidate_pairs(sets: DataFrame, runs: int) -> DataFrame:
    """Pairs (a, b) that connect all similar ``sets`` (item, signature), each
    found with the chance that ``runs`` gives."""
    spark = sets.sparkSession
    pairs = spark.createDataFrame([], "a long, b long")
    roots = F.explode(F.sequence(F.lit(1), F.lit(runs))).alias("root")
    nodes = sets.select("item", "signature", roots).withColumn("node", F.xxhash64("root")).drop("root")
    while True:
        split = nodes.select("item", F.explode(_children(F.col("node"), "signature")).alias("node"))
        # Most sets meet no other: only ids travel until that is known.
        split = stored(split)
        sizes = split.groupBy("node").agg(F.count("*").alias("size"), F.min("item").alias("leader")).where("size > 1")
        met = stored(split.join(sizes, "node").join(sets, "item"))
        small = met.where(F.col("size") <= SMALL).groupBy("node").agg(F.collect_list(F.struct("item", "signature")).alias("members"))
        pairs = pairs.unionByName(small.select("members").mapInArrow(_brute_force, "a long, b long"))
        large = met.where(F.col("size") > SMALL)
        if large.isEmpty():
            return pairs.distinct()
        # In a large node, sets similar to its leader pair with it and need not go
        # on: whatever is similar to them is close enough to the leader to pair too.
        leaders = large.where("item = leader").select("node", F.col("signature").alias("led")).dropDuplicates(["node"])
        compared = stored(large.join(leaders, "node").withColumn("agreement", _agreement("signature", "led")))
        near = compared.where((F.col("agreement") >= SIMILARITY - SLACK) & (F.col("item") != F.col("leader")))
        pairs = pairs.unionByName(near.select(F.col("item").alias("a"), F.col("leader").alias("b")))
        nodes = compared.where(F.col("agreement") < SIMILARITY).select("item", "signature", "node")


def link_documents(docs: DataFrame, recall: float = TARGET_RECALL) -> DataFrame:
    """One row per document: doc_id, class_id (the smallest doc_id reachable over
    links), n_links (other documents of at least the similarity) and kept
    (whether it is the one of its class that stays).

    Documents with equal shingle sets are linked, and compared with others only
    once.  Null and empty texts link with nothing.  Rows without a doc_id are
    left out, repeated rows count as documents, other columns are ignored.
    """
    rows = stored(docs.where("doc_id is not null").select("doc_id", signed(F.col("text")).alias("s")).select("doc_id", "s.*"))
    classes = stored(
        rows.where("digest is not null")
        .groupBy("digest")
        .agg(F.min("doc_id").alias("item"), F.count("*").alias("copies"), F.first("signature").alias("signature"))
    )
    texts = docs.select(F.col("doc_id").alias("item"), "text")

    def payloads(items: DataFrame) -> DataFrame:
        chosen = texts.join(items, "item").withColumn("payload", shingle_sets(F.col("text"))).drop("text")
        return chosen.dropDuplicates(["item"])  # repeated rows

    pairs = candidate_pairs(classes.select("item", "signature"), runs_needed(recall))
    found = exact_links(pairs, classes.select("item", "copies"), payloads, similar_sets)
    linked = classes.join(found, "item", "left").select(
        "digest",
        (F.coalesce("n_links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component", "item").alias("class_id"),
    )
    return (
        rows.join(linked, "digest", "left")
        .select("doc_id", F.coalesce("class_id", "doc_id").alias("class_id"), F.coalesce("n_links", F.lit(0)).alias("n_links"))
        .withColumn("kept", F.col("doc_id") == F.col("class_id"))
    )


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Link the whole ``documents`` table; see ``link_documents``."""
    return link_documents(read_table(spark, tables_dir, "documents"))
