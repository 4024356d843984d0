"""Mix sources to target weights in fixed-length blocks of words.

The documents of a source are laid end to end and cut into blocks of equal
length.  Every output shard draws from a multinomial distribution how many
blocks each source gives it.  The slots of a source are numbered through all
shards and mapped to its blocks by a pseudorandom permutation, a new one for
each pass over the source, so no block repeats before all have been used.
Slots and block contents then meet in a join by block index.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loadgate.llm.common import give_back_memory, numbered, running_total
from loadgate.sources.tables import read_table

WORD = r"[^\x20\x09-\x0D]+"
#: Weights of the sources in code-point order, repeated as needed.
WEIGHTS = (3, 1, 2)
#: Words in the mix, as a share of all words.
BUDGET = 1.5
#: No source gives more than this many times its own words.
MOST_PASSES = 2
BLOCK_WORDS = 128
OUTPUT_SHARDS = 32
SEED = 20_260_105


def targets(sizes: list[int], budget: float = BUDGET, most: float = MOST_PASSES) -> list[float]:
    """Words each source should give: shares by weight, cut to ``most`` times its
    size, the excess shared out again by weight until no source is above."""
    size = np.array(sizes, float)
    weight = np.resize(np.array(WEIGHTS, float), len(size))
    target, is_open = np.zeros(len(size)), size > 0
    left = budget * size.sum()
    while is_open.any():
        share = left * weight / weight[is_open].sum()
        above = is_open & (share > most * size)
        if not above.any():
            target[is_open] = share[is_open]
            break
        target[above] = most * size[above]
        left -= target[above].sum()
        is_open &= ~above
    return target.tolist()


def shard_draws(slots: np.ndarray, shards: int, seed: int = SEED) -> np.ndarray:
    """Blocks that each shard (row) takes of each source (column).  Every shard
    draws from what the sources still have to give, so the columns sum to
    ``slots`` exactly and the mix stays on its targets."""
    random = np.random.default_rng(seed)
    left = slots.astype("i8").copy()
    draws = np.zeros((shards, len(slots)), "i8")
    for shard in range(shards):
        wanted = -(-left.sum() // (shards - shard))
        while wanted:
            drawn = np.minimum(random.multinomial(wanted, left / left.sum()), left)
            draws[shard] += drawn
            left -= drawn
            wanted -= drawn.sum()
    return draws


def permuted(index: np.ndarray, size: np.ndarray, key: np.ndarray) -> np.ndarray:
    """Map each index below ``size`` to another one, one to one for each key: a
    four-round Feistel network, repeated while its result is out of range."""
    half = np.maximum(1, (np.ceil(np.log2(np.maximum(size, 2))) + 1) // 2).astype(np.uint64)
    mask = (np.uint64(1) << half) - np.uint64(1)
    result = index.astype(np.uint64)
    todo = np.arange(len(index))
    while len(todo):
        h, m, k = half[todo], mask[todo], key[todo].astype(np.uint64)
        left, right = result[todo] >> h, result[todo] & m
        for turn in range(4):
            mixed = (right + k * np.uint64(4) + np.uint64(turn + 1)) * np.uint64(0x9E3779B97F4A7C15)
            mixed = (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
            left, right = right, left ^ ((mixed >> np.uint64(32)) & m)
        result[todo] = (left << h) | right
        todo = todo[result[todo] >= size[todo].astype(np.uint64)]
    return result.astype("i8")


def _slots(spark: SparkSession, blocks: np.ndarray, draws: np.ndarray, seed: int) -> DataFrame:
    """One row per slot of the mix: its output shard and place there, and the
    source, pass and block that fill it."""
    ends = np.cumsum(draws.ravel())
    shard_starts = np.concatenate(([0], np.cumsum(draws.sum(1))))
    earlier = np.cumsum(draws, 0) - draws  # slots of a source in the shards before

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            slot = np.asarray(batch["id"])
            cell = np.searchsorted(ends, slot, "right")
            shard, source = np.divmod(cell, draws.shape[1])
            index = earlier[shard, source] + slot - (ends[cell] - draws[shard, source])
            turn, place = np.divmod(index, blocks[source])
            block = permuted(place, blocks[source], seed + source * MOST_PASSES + turn)
            columns = [shard, slot - shard_starts[shard], source, turn, block]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c.astype("i8")) for c in columns], ["shard", "slot", "source_id", "turn", "block"]
            )

    return spark.range(int(draws.sum())).mapInArrow(
        fill, "shard long, slot long, source_id long, turn long, block long"
    )


def measured(docs: DataFrame, *others: str) -> DataFrame:
    """The rows of ``docs``, stored with what ``mix`` needs: doc_id, source, size
    (words), content (a hash of the text) and row_id; and the ``others`` asked for."""
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    columns = dict.fromkeys(["doc_id", "source", *others])
    return numbered(docs.select(*columns, size.alias("size"), F.xxhash64("text").alias("content")))


def mix(rows: DataFrame, block_words: int = BLOCK_WORDS, shards: int = OUTPUT_SHARDS, seed: int = SEED) -> DataFrame:
    """The mix of ``measured`` rows as an index: one row per piece of a document
    in a slot.

    Columns: doc_id, size (words), source_size, target, row_id, shard, slot and turn (which pass over the source), first_word
    and n_words.  A piece that the mix leaves out has null shard, slot and turn;
    documents without words have one such row with no words.
    """
    spark = rows.sparkSession
    sized = rows.select("doc_id", "source", "size", "content", "row_id")
    # One row per source comes to the driver, never one per document.
    sources = sized.groupBy("source").agg(F.sum("size").alias("n"), F.count("*").alias("rows")).collect()
    sources.sort(key=lambda r: (r["source"] is None, (r["source"] or "").encode()))
    sizes = [r["n"] for r in sources]
    wanted = targets(sizes)
    blocks = np.array([-(-n // block_words) for n in sizes], "i8")
    slots = np.array([round(t * b / max(1, n)) for t, b, n in zip(wanted, blocks, sizes)], "i8")
    draws = shard_draws(slots, shards, seed)
    known = spark.createDataFrame(
        [(r["source"], i, r["n"], t) for i, (r, t) in enumerate(zip(sources, wanted))],
        "_source string, source_id long, source_size long, target double",
    )
    named = sized.join(known, F.col("source").eqNullSafe(F.col("_source"))).drop("_source", "source")
    order = F.struct("doc_id", "content")  # ids may be missing or repeated
    n_rows = sum(r["rows"] for r in sources)
    placed = running_total(named, "source_id", order, F.col("size"), "_at", n_rows, F.col("row_id"))
    end = F.col("_at") + F.col("size")
    last = F.floor((end - 1) / block_words)
    pieces = placed.withColumn(
        "block", F.explode_outer(F.when(F.col("size") > 0, F.sequence(F.floor(F.col("_at") / block_words), last)))
    )
    begins = F.greatest(F.col("_at"), F.col("block") * block_words)
    return pieces.join(_slots(spark, blocks, draws, seed), ["source_id", "block"], "left").select(
        "doc_id",
        "size",
        "source_size",
        "target",
        "row_id",
        "shard",
        "slot",
        "turn",
        (begins - F.col("_at")).alias("first_word"),
        F.coalesce(F.least(end, (F.col("block") + 1) * block_words) - begins, F.lit(0)).alias("n_words"),
    )


def mix_documents(docs: DataFrame) -> DataFrame:
    """Per document, the words that the mix takes of it, repeats counted.

    Returns doc_id, size, source_size, target (both of its source) and taken.
    A null source is a source of its own, the last; null and empty texts have no
    words.  Other columns are ignored, an empty table gives an empty result.
    """
    used = F.when(F.col("slot").isNotNull(), F.col("n_words")).otherwise(0)
    return (
        mix(measured(docs))
        .groupBy("doc_id", "size", "source_size", "target", "row_id")
        .agg(F.sum(used).cast("long").alias("taken"))
        .drop("row_id")
    )


def excerpts(text: Column, pieces: Column) -> Column:
    """The words of a text that the mix takes: ``pieces`` is an array of structs
    of turn, first_word and n_words.  Pieces that follow each other in one pass
    stay joined as in the text; others are set apart by a line break."""
    word = regex.compile(WORD)

    @F.arrow_udf("string")
    def cut(texts: pa.Array, lists: pa.Array) -> pa.Array:
        results = []
        for text, found in zip(texts, lists):  # one text at a time, not a copy of all
            text, runs = text.as_py(), []
            for piece in sorted(found.as_py(), key=lambda p: (p["turn"], p["first_word"])):
                turn, first, end = piece["turn"], piece["first_word"], piece["first_word"] + piece["n_words"]
                if runs and runs[-1][0] == turn and runs[-1][2] == first:
                    runs[-1][2] = end
                else:
                    runs.append([turn, first, end])
            places = [m.span() for m in word.finditer(text)]
            results.append(
                "\n".join(
                    text if (first, end) == (0, len(places)) else text[places[first][0] : places[end - 1][1]]
                    for _, first, end in runs
                )
            )
        excerpt = pa.array(results, pa.string())
        results.clear()
        give_back_memory()
        return excerpt

    return cut(text, pieces)


def mixed_texts(docs: DataFrame, *others: str) -> DataFrame:
    """The documents of the mix: ``doc_id``, ``text``, which holds the words taken,
    repeats included, and the ``others`` asked for, as they were.  Every row is a
    document of its own; those of which nothing is taken are left out."""
    rows = measured(docs, "text", *others)
    piece = F.struct("turn", "first_word", "n_words")
    taken = mix(rows).where("slot is not null").groupBy("row_id").agg(F.collect_list(piece).alias("pieces"))
    text = excerpts(F.col("text"), F.col("pieces")).alias("text")
    return rows.join(taken, "row_id").select("doc_id", text, *others)


def document_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mix the whole ``documents`` table; see ``mix_documents``."""
    return mix_documents(read_table(spark, tables_dir, "documents"))
