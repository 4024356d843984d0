"""Rank all documents for each of many text queries, with terms dealt to owners.

The index is kept in blocks of documents; within a block each term has one list of
the documents that hold it.  Terms belong to owners, rare terms to the first and
common ones to the last.  Queries travel in bundles: for each block a bundle
carries sparse accumulators, the integer scores so far, from owner to owner, and
each adds what its terms contribute.  An accumulator is let go once the terms still
to come cannot lift its document into the block's best.  The last owner selects
the best of the block, and the best of all blocks are the result.
"""

from __future__ import annotations

import zlib
from collections import defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loadgate.llm.common import numbered, stored
from loadgate.sources.tables import read_table

BEST = 20
#: Owners but the last hold terms that occur in at most these shares of documents.
OWNER_SHARES = (0.01, 0.1)
#: Queries in a bundle.
BUNDLE = 256
#: Documents and bytes of text in a block at most; a longer text is a block.
BLOCK_DOCUMENTS = 4096
BLOCK_BYTES = 32 << 20

#: What one occurrence weighs at most, however short the document.
MOST = 1_000_000
#: Checksums of query terms that tell the index which terms to keep.
CHECKSUMS = 1 << 20

#: Turns A-Z to a-z and every other ASCII character but digits and letters to a space.
_TERM_BYTES = bytes(
    b + 32 if 0x41 <= b <= 0x5A else b if b >= 0x80 or 0x30 <= b <= 0x39 or 0x61 <= b <= 0x7A else 0x20
    for b in range(256)
)


def terms(text: str | None) -> list[bytes]:
    """Stretches of letters, digits and non-ASCII characters; A-Z in lower case."""
    return (text or "").encode().translate(_TERM_BYTES).split()


def query_terms(queries: DataFrame) -> DataFrame:
    """(query, term, times) of ``query`` and ``text``."""

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [terms(t.as_py()) for t in batch["text"]]
            ends = np.cumsum([0] + [len(f) for f in found])
            lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array([t for f in found for t in f], pa.binary()))
            yield pa.RecordBatch.from_arrays([batch["query"], lists], ["query", "terms"])

    found = queries.select("query", "text").mapInArrow(split, "query long, terms array<binary>")
    return found.select("query", F.explode("terms").alias("term")).groupBy("query", "term").agg(F.count("*").alias("times"))


def indexed(docs: DataFrame, wanted: np.ndarray) -> DataFrame:
    """The index in blocks of documents; only terms of ``wanted`` checksums are kept.

    A row holds, for one ``term`` of one ``block``, the places of the documents with
    the term, how often each has it and how many terms each has.  The row without a
    term lists the ids of the block's documents, in ascending order.  ``n_docs``
    counts the documents of a row that have terms, ``n_terms`` their terms.
    """

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = TaskContext.get().partitionId() << 32
        for batch in batches:
            first = 0
            while first < len(batch):
                numbers = defaultdict(count().__next__)
                coded, size, last = [], 0, first
                while last < len(batch) and last - first < BLOCK_DOCUMENTS and size < BLOCK_BYTES:
                    text = batch["text"][last].as_py()
                    found = terms(text)
                    coded.append(np.fromiter(map(numbers.__getitem__, found), np.int64, len(found)))
                    size += len(text or "")
                    last += 1
                doc_ids = np.asarray(batch["doc_id"].slice(first, last - first))
                yield _block(block, list(numbers), coded, doc_ids, wanted)
                block, first = block + 1, last

    return (
        docs.where("doc_id is not null")
        .select(F.col("doc_id").cast("long"), "text")
        .mapInArrow(
            index,
            "block long, term binary, n_docs long, n_terms long,"
            " places array<int>, times array<int>, lengths array<int>, doc_ids array<long>",
        )
    )


def _block(
    block: int, names: list[bytes], coded: list[np.ndarray], doc_ids: np.ndarray, wanted: np.ndarray
) -> pa.RecordBatch:
    order = np.argsort(doc_ids, kind="stable")
    coded = [coded[i] for i in order]
    lengths = np.array([len(c) for c in coded], np.int32)
    codes, places = np.concatenate(coded), np.repeat(np.arange(len(coded)), lengths)
    kept = np.array([wanted[zlib.crc32(name) % CHECKSUMS] for name in names] + [False])[codes]
    pairs, times = np.unique(codes[kept] * len(coded) + places[kept], return_counts=True)
    term, place = np.divmod(pairs, len(coded))
    new = np.flatnonzero(np.append(True, np.diff(term) != 0)[: len(term)])
    # The last row is the one without a term; its lists of documents are empty.
    ends = np.concatenate([new, [len(term)] * 2]).astype("i4")

    def lists(values: np.ndarray, ends: np.ndarray, kind: pa.DataType) -> pa.Array:
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(values, kind))

    columns = {
        "block": pa.array(np.full(len(new) + 1, block)),
        "term": pa.array([names[t] for t in term[new]] + [None], pa.binary()),
        "n_docs": pa.array(np.append(np.diff(ends[:-1]), np.count_nonzero(lengths)), pa.int64()),
        "n_terms": pa.array(np.append(np.zeros(len(new)), lengths.sum()), pa.int64()),
        "places": lists(place, ends, pa.int32()),
        "times": lists(times, ends, pa.int32()),
        "lengths": lists(lengths[place], ends, pa.int32()),
        "doc_ids": lists(doc_ids[order], np.append(np.zeros(len(new) + 1), len(order)), pa.int64()),
    }
    return pa.RecordBatch.from_pydict(columns)


def _flat(column: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """All values of a column of lists, and where each list begins and the last ends."""
    lists = column.combine_chunks()
    lengths = np.asarray(lists.value_lengths())
    return np.asarray(lists.flatten()), np.concatenate([[0], np.cumsum(lengths)])


def _contribute(owner: int, n_docs: int, n_terms: int, best: int):
    """The step of one owner: take a bundle's accumulators for a block, add what the
    owner's terms give, and pass them on or, at the last owner, select the best."""

    def step(carried: pa.Table, postings: pa.Table) -> pa.Table:
        scores = np.zeros((BUNDLE, BLOCK_DOCUMENTS), np.int64)
        query, _ = _flat(carried["queries"])
        place, _ = _flat(carried["places"])
        scores[query, place] = _flat(carried["scores"])[0]
        if len(postings):
            places, ends = _flat(postings["places"])
            times, lengths = (_flat(postings[name])[0].astype(np.int64) for name in ("times", "lengths"))
            askers, asker_ends = _flat(postings["askers"])
            repeats, _ = _flat(postings["repeats"])
            norm = 100 - 25 + 25 * lengths * n_docs // n_terms
            gain = 1_000_000_000 * times // (1000 * times + 12 * norm)
            for i, weight in enumerate(postings["weight"].to_pylist()):
                of = slice(asker_ends[i], asker_ends[i + 1])
                docs = slice(ends[i], ends[i + 1])
                scores[askers[of, None], places[docs]] += repeats[of, None] * (weight * gain[docs])
        # A document stays if it can still be among the best.
        nth = min(best, BLOCK_DOCUMENTS)
        least = np.partition(scores, -nth, axis=1)[:, -nth]
        later = _flat(carried["later"])[0].reshape(-1, BUNDLE)[owner] * MOST
        query, place = np.nonzero((scores > 0) & (scores + later[:, None] >= least[:, None]))
        found = scores[query, place]
        block, bundle = carried["block"][0].as_py(), carried["bundle"][0].as_py()
        if owner < len(OWNER_SHARES):
            lists = [pa.array([x], pa.list_(kind)) for x, kind in ((query, pa.int32()), (place, pa.int32()), (found, pa.int64()))]
            return pa.table([carried["bundle"], carried["block"], carried["later"].cast(pa.list_(pa.int64())), *lists], _CARRIED)
        order = np.lexsort((place, -found, query))
        rank = np.arange(len(order)) - np.searchsorted(query[order], query[order])
        order = order[rank < best]
        return pa.table(
            [
                pa.array(query[order] + bundle * BUNDLE, pa.int64()),
                pa.array(np.full(len(order), block), pa.int64()),
                pa.array(place[order], pa.int32()),
                pa.array(found[order], pa.int64()),
            ],
            ["query", "block", "place", "score"],
        )

    return step


_CARRIED = ["bundle", "block", "later", "queries", "places", "scores"]
_CARRIED_TYPE = "bundle long, block long, later array<long>, queries array<int>, places array<int>, scores array<long>"


def rank_documents(docs: DataFrame, items: DataFrame, best: int = BEST) -> DataFrame:
    """The highest-scoring documents of each item: item_id, rank (from 1), doc_id, score.

    ``docs`` has integer doc_ids and ``text``, ``items`` item_id and ``text``.  A
    term weighs the more the fewer documents hold it, and counts the more often it
    occurs in a document that is short for the corpus; an item's repeated terms
    count again.  Equal scores are ranked by doc_id.  Only scores above 0 are
    returned, so items and documents without terms (null and empty texts) have no
    row.  Repeated documents are ranked one by one, those without a doc_id are left
    out; repeated items are answered once.  Other columns are ignored.
    """
    rows = numbered(items.select("item_id", "text"))
    queries = rows.groupBy("item_id", "text").agg(F.min("row_id").alias("query"))
    asked = stored(query_terms(queries))
    wanted = np.zeros(CHECKSUMS, bool)
    sums = asked.select((F.crc32("term") % CHECKSUMS).alias("sum")).distinct().collect()  # at most CHECKSUMS
    wanted[[r["sum"] for r in sums]] = True

    index = stored(indexed(docs, wanted))
    total = index.where("term is null").agg(F.sum("n_docs").alias("docs"), F.sum("n_terms").alias("terms")).first()
    n_docs, n_terms = total["docs"] or 0, total["terms"] or 1
    frequent = index.where("term is not null").groupBy("term").agg(F.sum("n_docs").alias("df"))
    weight = F.floor(1000 * F.log((2.0 * n_docs + 2) / (2.0 * F.col("df") + 1)))
    owner = sum((F.col("df") > share * n_docs).cast("int") for share in OWNER_SHARES)
    weighed = stored(
        asked.join(frequent, "term")
        .select("term", "times", weight.alias("weight"), owner.alias("owner"),
                F.expr(f"query div {BUNDLE}").alias("bundle"), (F.col("query") % BUNDLE).cast("int").alias("asker"))
        .where("weight > 0")
    )
    owned = weighed.groupBy("bundle", "term", "weight", "owner").agg(F.collect_list(F.struct("asker", "times")).alias("by"))
    owned = owned.select("bundle", "term", "weight", "owner", F.col("by.asker").alias("askers"), F.col("by.times").alias("repeats"))
    postings = index.select("block", "term", "places", "times", "lengths").join(owned, "term").drop("term")

    # For each owner, what the terms of later owners can add to each query's scores.
    later = F.array(*[
        F.coalesce(F.sum(F.when(F.col("owner") > o, F.col("times") * F.col("weight"))), F.lit(0))
        for o in range(len(OWNER_SHARES) + 1)
    ])
    bounds = weighed.groupBy("bundle", "asker").agg(later.alias("later"))
    bounds = bounds.groupBy("bundle").agg(F.map_from_entries(F.collect_list(F.struct("asker", "later"))).alias("bounds"))

    def of_owner(o: int) -> Column:
        places = F.sequence(F.lit(0), F.lit(BUNDLE - 1))
        return F.transform(places, lambda asker: F.coalesce(F.col("bounds")[asker][o], F.lit(0)))

    spread = F.flatten(F.array(*map(of_owner, range(len(OWNER_SHARES) + 1))))
    none = F.array().cast("array<int>")
    carried = (
        postings.select(F.col("bundle").alias("bundle"), F.col("block").alias("block")).distinct()
        .join(bounds.select("bundle", spread.alias("later")), "bundle")
        .select("bundle", "block", "later", none.alias("queries"), none.alias("places"), none.cast("array<long>").alias("scores"))
    )
    for o in range(len(OWNER_SHARES) + 1):
        last = o == len(OWNER_SHARES)
        own = postings.where(F.col("owner") == o).groupBy("bundle", "block")
        carried = carried.groupBy("bundle", "block").cogroup(own).applyInArrow(
            _contribute(o, n_docs, n_terms, best),
            "query long, block long, place int, score long" if last else _CARRIED_TYPE,
        )
    ids = index.where("term is null").select("block", "doc_ids")
    found = carried.join(ids, "block").select("query", "score", F.col("doc_ids")[F.col("place")].alias("doc_id"))
    rank = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "doc_id"))
    ranked = found.withColumn("rank", rank).where(F.col("rank") <= best)
    return ranked.join(queries, "query").select("item_id", "rank", "doc_id", "score")


def benchmark_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rank the whole ``documents`` table for each ``benchmark`` item."""
    return rank_documents(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
