"""Split a corpus into shards of nearly equal bytes with a k-d tree.

A node of the tree stands for a box in the space of the documents' metadata.
It is split along its widest dimension at the weighted median of the documents'
bytes (or at the quantile that its number of shards asks for) until every leaf
holds the bytes of one shard.  The medians of all nodes of a level are found
together from histograms that Spark counts, finer in each pass, so the driver
sees at most ``BINS`` sums a node and never a document.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadgate.llm.common import running_total, stored
from loadgate.sources.tables import read_table

SHARDS = 24
BINS = 1024

#: A cut may miss its quantile by this share of a shard's bytes.
TOLERANCE = 0.002

#: Copies of one text stay in one shard unless they hold more than this share of
#: a shard's bytes; then a cut may pass between them.
TOGETHER = 0.05


@dataclass
class Search:
    """A node that becomes ``shards`` shards, the first of them ``node``, and the
    interval of its widest dimension that still holds the quantile."""

    node: int
    shards: int
    key: int
    low: int
    high: int
    #: Bytes of the interval that belong to the left of the cut.
    wanted: float
    cut: int | None = None
    #: Where copies of one text are split: those with smaller hashes go left.
    hash_cut: int = 0
    among_copies: bool = False

    @property
    def width(self) -> int:
        return (self.high - self.low) // BINS + 1

    def narrow(self, sums: dict[int, int], single: set[int], leaf_bytes: float) -> bool:
        """Step into the bin that holds the quantile; true once the cut is set.
        ``sums`` has the bytes of the bins, ``single`` those of one document."""
        before = 0
        for place in sorted(sums):
            if before + sums[place] >= self.wanted:
                break
            before += sums[place]
        else:
            before -= sums[place]
        low = self.low + place * self.width
        one_text = self.width == 1 and not self.among_copies
        if place in single:
            done = True
        elif self.width > 1 or one_text:
            done = sums[place] <= leaf_bytes * (TOGETHER if one_text else TOLERANCE)
        else:
            done = True
        if done:
            nearest = low + self.width * (self.wanted - before > sums[place] / 2)
            if self.among_copies:
                self.hash_cut = nearest
            else:
                self.cut = nearest
            return True
        self.wanted -= before
        if one_text:
            self.cut, self.among_copies = low, True
            self.low, self.high = 0, (1 << 62) - 1
        else:
            self.low, self.high = low, low + self.width - 1
        return False


def _find_cuts(rows: DataFrame, searches: list[Search], leaf_bytes: float) -> None:
    """Count histograms of all open searches together until each has its cut."""
    value = F.when(F.col("among_copies"), F.col("_hash")).otherwise(F.col("_keys")[F.col("key")])
    todo = searches
    while todo:
        intervals = rows.sparkSession.createDataFrame(
            [(s.node, s.key, s.low, s.high, s.width, s.among_copies, s.cut) for s in todo],
            "_node int, key int, low long, high long, width long, among_copies boolean, cut long",
        )
        counted = (
            rows.join(F.broadcast(intervals), "_node")
            .where(~F.col("among_copies") | (F.col("_keys")[F.col("key")] == F.col("cut")))
            .withColumn("value", value)
            .where(F.col("value").between(F.col("low"), F.col("high")))
            .groupBy("_node", F.expr("(value - low) div width").alias("bin"))
            .agg(F.sum("size").alias("size"), F.count("*").alias("n"))
            .collect()
        )
        sums: dict[int, dict[int, int]] = {}
        single: dict[int, set[int]] = {}
        for r in counted:
            sums.setdefault(r["_node"], {})[r["bin"]] = r["size"]
            if r["n"] == 1:
                single.setdefault(r["_node"], set()).add(r["bin"])
        todo = [s for s in todo if not s.narrow(sums[s.node], single.get(s.node, set()), leaf_bytes)]


def partition(rows: DataFrame, dimensions: int, shards: int) -> DataFrame:
    """Add ``_node``, the shard of each row.

    ``rows`` holds ``size`` (bytes), ``_keys`` (an array of as many integers
    below 2**62 as there are dimensions) and ``_hash``, below 2**62 too, which
    tells copies apart.
    """
    rows = rows.withColumn("_node", F.lit(0))
    open_nodes = {0: shards}
    leaf_bytes = 0.0
    while open_nodes:
        ends = [
            f(F.col("_keys")[k]).alias(f"{name}{k}")
            for k in range(dimensions)
            for name, f in (("low", F.min), ("high", F.max))
        ]
        boxes = rows.groupBy("_node").agg(F.sum("size").alias("size"), *ends).collect()
        leaf_bytes = leaf_bytes or sum(b["size"] for b in boxes) / shards
        searches = []
        for box in boxes:
            if (n := open_nodes.get(box["_node"], 1)) > 1:
                key = max(range(dimensions), key=lambda k: box[f"high{k}"] - box[f"low{k}"])
                searches.append(
                    Search(box["_node"], n, key, box[f"low{key}"], box[f"high{key}"], box["size"] * (n // 2) / n)
                )
        if not searches:
            break
        _find_cuts(rows, searches, leaf_bytes)
        cuts = rows.sparkSession.createDataFrame(
            [(s.node, s.key, s.cut, s.hash_cut, s.shards // 2) for s in searches],
            "_node int, _key int, _cut long, _hash_cut long, _left int",
        )
        own = F.col("_keys")[F.col("_key")]
        stays = (own < F.col("_cut")) | ((own == F.col("_cut")) & (F.col("_hash") < F.col("_hash_cut")))
        rows = (
            rows.join(F.broadcast(cuts), "_node", "left")
            .withColumn("_node", F.col("_node") + F.when(stays | F.col("_key").isNull(), 0).otherwise(F.col("_left")))
            .drop("_key", "_cut", "_hash_cut", "_left")
        )
        open_nodes = {
            node: n
            for s in searches
            for node, n in ((s.node, s.shards // 2), (s.node + s.shards // 2, s.shards - s.shards // 2))
        }
    return rows


def shard_documents(docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """Give every document a shard and a slot in it.

    The dimensions are the text's length, on a logarithmic scale, and its
    digest: documents of like length come together, which saves padding, and
    copies have the same place in the tree.  Returns doc_id, size (UTF-8 bytes
    plus 8; a null text has none), text_crc32 (0 for a null text), law
    (``bytes``), shard, slot (from 0, without gaps) and grown_shard (null).
    Other columns are ignored; repeated rows each get a slot; with few
    documents some shards stay empty.
    """
    digest = F.coalesce(F.crc32("text"), F.lit(0))
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + 8
    rows = stored(docs.select("doc_id", size.alias("size"), digest.alias("text_crc32")))
    # Either key is 62 bits long: 30 of the dimension, then the digest's 32, or
    # the digest and then the length.
    length = F.least(F.log2("size") / 40 * (1 << 30), F.lit((1 << 30) - 1)).cast("long")
    keyed = rows.withColumns(
        {
            "_keys": F.array(
                F.shiftleft(length, 32) + F.col("text_crc32"), F.shiftleft(F.col("text_crc32"), 30) + length
            ),
            "_hash": F.shiftrightunsigned(F.xxhash64("doc_id"), 2),
        }
    )
    placed = partition(keyed, 2, shards)
    numbered = running_total(placed, "_node", F.col("doc_id"), F.lit(1), "slot", rows.count())
    return numbered.select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        F.col("_node").alias("shard"),
        F.col("slot").cast("long").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"),
    )


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shard the whole ``documents`` table; see ``shard_documents``."""
    return shard_documents(read_table(spark, tables_dir, "documents"))
