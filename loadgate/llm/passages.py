"""Find passages that repeat across documents with a sparse suffix array.

Only suffixes that start at minimisers are kept: positions that the text itself
selects, so equal passages keep equal positions.  The suffixes are sorted by a
hash of their first words and compared with their neighbours, which brings
equal ones together.  All stretches of ``PASSAGE_WORDS`` words around a match are
then hashed and joined: one belongs to a repeated passage if another document
has it too.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loadgate.llm.common import numbered, stored
from loadgate.llm.jaccard import WordHashes
from loadgate.sources.tables import read_table

PASSAGE_WORDS = 50
#: The minimiser is the run of this many words with the smallest hash ...
RUN_WORDS = 5
#: ... among so many neighbouring runs.
WINDOW = 25
#: Words of a passage that follow its first minimiser at least; suffixes are
#: compared this far.
SUFFIX_WORDS = PASSAGE_WORDS - WINDOW + 1

_FACTOR = 0x9E3779B97F4A7C15
_INVERSE = pow(_FACTOR, -1, 1 << 64)


def _powers(base: int, n: int) -> np.ndarray:
    factors = np.full(n + 1, base, np.uint64)
    factors[0] = 1
    return np.cumprod(factors)


def word_values(text: str | None, hashes: WordHashes) -> np.ndarray:
    words = (text or "").split()
    return np.fromiter(map(hashes.__getitem__, words), np.uint64, len(words))


def run_hashes(values: np.ndarray, length: int) -> np.ndarray:
    """A hash of every run of ``length`` words, from differences of one running sum."""
    n = len(values)
    if n < length:
        return np.empty(0, np.uint64)
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(values * _powers(_FACTOR, n - 1), out=sums[1:])
    runs = (sums[length:] - sums[:-length]) * _powers(_INVERSE, n - length)
    return (runs ^ (runs >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)


def _extreme(values: np.ndarray, width: int, pick) -> np.ndarray:
    """The least or greatest (``pick``) of every ``width`` neighbouring values."""
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = pick(values[:-step], values[step:])
        covered += step
    return values


def minimisers(values: np.ndarray) -> np.ndarray:
    """Positions whose run is the smallest of some window."""
    runs = run_hashes(values, RUN_WORDS)
    if len(runs) < WINDOW:
        return np.empty(0, "i8")
    least = _extreme(runs, WINDOW, np.minimum)
    padded = np.concatenate([np.zeros(WINDOW - 1, np.uint64), least, np.zeros(WINDOW - 1, np.uint64)])
    return np.flatnonzero(_extreme(padded, WINDOW, np.maximum) == runs)


def suffixes(text: Column) -> Column:
    """struct<digest, n_words, suffixes>: a digest of the text's words, and the
    start and leading-words hash of each suffix that is kept."""
    hashes = WordHashes()

    @F.arrow_udf("struct<digest: binary, n_words: bigint, suffixes: array<struct<key: bigint, start: bigint>>>")
    def cut(texts: pa.Array) -> pa.Array:
        digests, counts, keys, starts, ends = [], [], [], [], [0]
        for text in texts:
            values = word_values(text.as_py(), hashes)
            at = minimisers(values)
            leading = run_hashes(values, SUFFIX_WORDS)
            at = at[at < len(leading)]
            digests.append(xxhash.xxh3_128_digest(values.tobytes()))
            counts.append(len(values))
            keys.append(leading[at].view("i8"))
            starts.append(at)
            ends.append(ends[-1] + len(at))
        flat = [pa.array(np.concatenate([np.empty(0, "i8"), *x])) for x in (keys, starts)]
        lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.StructArray.from_arrays(flat, ["key", "start"]))
        return pa.StructArray.from_arrays(
            [pa.array(digests, pa.binary()), pa.array(counts, pa.int64()), lists], ["digest", "n_words", "suffixes"]
        )

    return cut(text)


def _compare_neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of sorted suffixes, those whose neighbour has the same key (matched), and
    the first and last of the partition, whose neighbours lie elsewhere."""
    held, held_matched, first = None, False, True
    for batch in batches:
        if not batch.num_rows:
            continue
        table = pa.Table.from_batches([batch] if held is None else [held, batch]).combine_chunks()
        key = np.asarray(table["key"])
        equal = key[1:] == key[:-1]
        matched = np.concatenate(([False], equal)) | np.concatenate((equal, [False]))
        matched[0] |= held_matched
        border = np.zeros(len(key), bool)
        border[0] = first
        first = False
        held, held_matched = table.slice(len(key) - 1).to_batches()[0], bool(matched[-1])
        # The last row waits for the next batch, unless it is also the first.
        yield _marked(table.slice(0, len(key) - 1), matched[:-1], border[:-1])
        first = len(key) == 1
    if held is not None:
        yield _marked(pa.Table.from_batches([held]), np.array([held_matched]), np.array([True]))


def _marked(table: pa.Table, matched: np.ndarray, border: np.ndarray) -> pa.RecordBatch:
    kept = table.append_column("matched", pa.array(matched)).append_column("border", pa.array(border))
    kept = kept.filter(pa.array(matched | border)).combine_chunks()
    return pa.RecordBatch.from_arrays([c.combine_chunks() for c in kept.columns], kept.column_names)


def repeated_suffixes(rows: DataFrame) -> DataFrame:
    """Those of the suffixes (key, item, start) whose key another suffix has.

    The rows are sorted over all partitions, by item and start within a key, so
    a frequent key may fill many partitions.
    """
    order = ["key", "item", "start"]
    compared = stored(
        rows.select(order)
        .repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .mapInArrow(_compare_neighbours, "key long, item long, start long, matched boolean, border boolean")
    )
    borders = compared.where("border").select(order).distinct()  # two rows a partition
    shared = borders.groupBy("key").agg(F.count("*").alias("n")).where("n > 1")
    return compared.where("matched").select("item", "start").unionByName(
        borders.join(shared, "key").select("item", "start")
    )


def _stretches(text: Column, starts: Column) -> Column:
    """Start and hash of every stretch of a passage's length whose first
    minimiser can be one of ``starts``."""
    hashes = WordHashes()

    @F.arrow_udf("array<struct<start: bigint, hash: bigint>>")
    def cut(texts: pa.Array, lists: pa.Array) -> pa.Array:
        found, hashed, ends = [], [], [0]
        for text, places in zip(texts, lists):
            runs = run_hashes(word_values(text.as_py(), hashes), PASSAGE_WORDS)
            near = np.zeros(len(runs) + WINDOW, bool)
            for back in range(WINDOW):
                at = places.values.to_numpy() - back
                near[at[(at >= 0) & (at < len(runs))]] = True
            at = np.flatnonzero(near)
            found.append(at)
            hashed.append(runs[at].view("i8"))
            ends.append(ends[-1] + len(at))
        flat = [pa.array(np.concatenate([np.empty(0, "i8"), *x])) for x in (found, hashed)]
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.StructArray.from_arrays(flat, ["start", "hash"]))

    return cut(text, starts)


def _spans(item: Column, stretches: Column, copied_words: Column) -> Column:
    """Overlapping and touching stretches (start, first_doc) joined into spans, as
    long as their first document is the same.  A text that has copies is shared
    whole: ``copied_words`` is its length, and its other stretches are its own."""

    @F.arrow_udf("array<struct<first_word: bigint, n_words: bigint, first_doc_id: bigint>>")
    def join(items: pa.Array, lists: pa.Array, lengths: pa.Array) -> pa.Array:
        results = []
        for item, stretch, n_words in zip(items.to_pylist(), lists, lengths.to_pylist()):
            start = doc = np.empty(0, "i8")
            if stretch.is_valid:
                start, doc = (stretch.values.field(k).to_numpy() for k in ("start", "first_doc"))
            if n_words is not None:
                own = np.setdiff1d(np.arange(n_words - PASSAGE_WORDS + 1), start)
                start, doc = np.concatenate([start, own]), np.concatenate([doc, np.full(len(own), item)])
            order = np.argsort(start)
            start, doc = start[order], doc[order]
            new = np.concatenate(([0], np.flatnonzero((np.diff(start) > PASSAGE_WORDS) | (np.diff(doc) != 0)) + 1))
            last = np.concatenate((new[1:] - 1, [len(start) - 1]))
            lengths = start[last] - start[new] + PASSAGE_WORDS
            results.append(
                [
                    {"first_word": a, "n_words": n, "first_doc_id": d}
                    for a, n, d in zip(start[new].tolist(), lengths.tolist(), doc[new].tolist())
                ]
            )
        kind = pa.struct([(k, pa.int64()) for k in ("first_word", "n_words", "first_doc_id")])
        return pa.array(results, pa.list_(kind))

    return join(item, stretches, copied_words)


def find_passages(docs: DataFrame) -> DataFrame:
    """One row per passage of at least 50 words that another document has too.

    Columns: doc_id, first_word (its place among the text's white-space separated
    words, from 0), n_words and first_doc_id, the smallest doc_id that has it;
    where that is the document itself, the passage can stay.  Where the first
    document changes a new passage starts, which can overlap the one before.
    Of texts whose words are all equal, each but the first is one passage that
    names the first.  Shorter, null and empty texts have none, rows without a doc_id are left out, repeated rows
    count as documents, other columns are ignored.
    """
    named = docs.where("doc_id is not null").select("doc_id", "text")
    rows = numbered(named.select("doc_id", suffixes(F.col("text")).alias("s")).select("doc_id", "s.*").where(F.col("n_words") >= PASSAGE_WORDS))
    classes = stored(
        rows.groupBy("digest", "n_words")
        .agg(
            F.min(F.struct("doc_id", "row_id")).alias("first"),
            F.count("*").alias("copies"),
            F.first("suffixes").alias("suffixes"),
        )
        .select("digest", "n_words", F.col("first.doc_id").alias("item"), F.col("first.row_id").alias("first_row"), "copies", "suffixes")
    )
    kept = classes.select("item", F.explode("suffixes").alias("s")).select("item", "s.*")
    starts = repeated_suffixes(kept).groupBy("item").agg(F.collect_set("start").alias("starts"))
    texts = named.withColumnRenamed("doc_id", "item").join(starts, "item")
    stretches = stored(texts.select("item", F.explode(_stretches(F.col("text"), F.col("starts"))).alias("s")).select("item", "s.*"))
    shared = stretches.groupBy("hash").agg(F.min("item").alias("first_doc"), F.max("item").alias("last_doc")).where("first_doc < last_doc")
    found = stretches.join(shared, "hash").groupBy("item").agg(F.collect_set(F.struct("start", "first_doc")).alias("stretches"))
    copied_words = F.when(F.col("copies") > 1, F.col("n_words"))
    spans = (
        classes.select("item", copied_words.alias("copied_words"))
        .join(found, "item", "left")
        .where("stretches is not null or copied_words is not null")
        .select(F.col("item").alias("doc_id"), F.explode(_spans(F.col("item"), F.col("stretches"), F.col("copied_words"))).alias("s"))
        .select("doc_id", "s.*")
    )
    # The first of equal texts has its spans; each other one is a single passage.
    copied = classes.where("copies > 1").select("digest", "n_words", "item", "first_row")
    others = rows.join(copied, ["digest", "n_words"]).where("row_id <> first_row")
    whole = others.select("doc_id", F.lit(0).cast("long").alias("first_word"), "n_words", F.col("item").alias("first_doc_id"))
    return spans.unionByName(whole)


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Search the whole ``documents`` table; see ``find_passages``."""
    return find_passages(read_table(spark, tables_dir, "documents"))
