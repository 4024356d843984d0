"""Exact nearest vectors by inner product, from an impact-ordered index.

Vectors are dealt into blocks.  For each component a block keeps its vectors in
the order of their impact, the amount that the component can add to a score,
in segments of equal quantised impact.  A query takes segments of all
components in descending order of what they add and sums quantised scores.  It
stops once a bound proves that only few vectors can still be among its best;
those, and no fewer, are scored exactly.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loadgate.llm.common import stored
from loadgate.sources.tables import read_table

BEST = 5
#: A query is asked for every row whose id this divides.
QUERY_STEP = 50
SCALE = 256
LEVELS = 32
BLOCK_VECTORS = 16_384
BLOCK_QUERIES = 1_024
#: Exact scoring starts when the possible members are this share of a block.
FEW = 1 / 32


class ImpactIndex:
    """Impact-ordered postings of one block of integer vectors."""

    def __init__(self, vectors: np.ndarray):
        self.vectors = vectors
        self.low, self.high = vectors.min(0), vectors.max(0)
        self.step = np.maximum(1, -(-(self.high - self.low + 1) // LEVELS))
        # A weight above zero gains from large components, one below from small
        # ones; both count as gains over the worst value in the block.
        self.sides = [self._postings(vectors - self.low), self._postings(self.high - vectors)]

    def _postings(self, gains: np.ndarray):
        """Vectors by descending level of gain, the levels, and where each ends."""
        levels = gains // self.step
        order = np.argsort(-levels, axis=0, kind="stable").T.astype(np.int32).copy()
        ranked = np.take_along_axis(levels, order.T, 0).T
        ends = np.array([np.searchsorted(-r, -np.arange(LEVELS), "right") for r in ranked])
        return order, ranked.astype("f8"), ends

    def possible_members(self, query: np.ndarray, best: int) -> np.ndarray:
        """Vectors that can be among the ``best`` for the query; none is missed."""
        n = len(self.vectors)
        weight = np.abs(query)
        unit = (weight * self.step).astype("f8")  # what one level adds
        if n <= best or not unit.any():
            return np.arange(n)
        sums = np.zeros(n)
        taken = np.zeros(len(query), int)
        threshold = unit.max() * LEVELS
        while True:
            threshold /= 2
            # Take each component's segments down to the level that adds this much.
            level = np.minimum(LEVELS, np.ceil(threshold / np.maximum(unit, 1e-9))).astype(int)
            if threshold < unit[unit > 0].min():
                level = np.zeros(len(query), int)
            for d in np.flatnonzero(unit):
                order, ranked, ends = self.sides[int(query[d] < 0)]
                end = ends[d, level[d]] if level[d] < LEVELS else 0
                if end > taken[d]:
                    part = slice(taken[d], end)
                    sums[order[d, part]] += ranked[d, part] * unit[d]
                    taken[d] = end
            # A vector not met yet in a component is below its level there; one
            # that was met gains less than one level more than was summed.
            slack = (np.maximum(level, 1) * unit).sum()
            known = np.partition(sums, n - best)[n - best]
            members = np.flatnonzero(sums + slack >= known)
            if len(members) <= max(best, n * FEW) or not level.any():
                return members

    def search(self, query: np.ndarray, own: int, ids: np.ndarray, best: int):
        """Ids and exact scores of the best vectors, ties to the smaller id."""
        members = self.possible_members(query, best + 1)  # the query may find itself
        members = members[ids[members] != own]
        scores = self.vectors[members] @ query
        order = np.lexsort((ids[members], -scores))[:best]
        return ids[members][order], scores[order]


def _matrix(lists: pa.ChunkedArray, width: int) -> np.ndarray:
    lists = lists.combine_chunks()
    lengths = np.asarray(lists.value_lengths())
    result = np.zeros((len(lists), width), "i8")
    result[np.repeat(np.arange(len(lists)), lengths), np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)] = np.asarray(lists.flatten())
    return result


def nearest(vectors: DataFrame, queries: DataFrame, best: int = BEST) -> DataFrame:
    """The ``best`` rows of ``vectors`` for each of ``queries``, both with vec_id
    and ``components`` (array<long>, not null), by inner product.

    Every block of vectors meets every block of queries in a task of its own.
    Vectors of unequal length are compared as if filled up with zeros.  A query
    never finds its own id.  Of repeated rows in ``vectors`` each one counts, a
    repeated query is searched once.
    """
    queries = stored(queries.dropDuplicates(["vec_id", "components"]))
    n_blocks = vectors.count() // BLOCK_VECTORS + 1
    n_queries = queries.count() // BLOCK_QUERIES + 1

    def dealt(rows: DataFrame, own: str, n: int, other: str, copies: int) -> DataFrame:
        return rows.select(
            "vec_id",
            "components",
            F.pmod(F.xxhash64("vec_id"), F.lit(n)).alias(own),
            F.explode(F.sequence(F.lit(0), F.lit(copies - 1)).cast("array<long>")).alias(other),
        )

    def search(left: pa.Table, right: pa.Table) -> pa.Table:
        found = {"query_id": [], "vec_id": [], "score": []}
        if len(left) and len(right):
            width = max(np.asarray(t["components"].combine_chunks().value_lengths()).max() for t in (left, right))
            ids = np.asarray(left["vec_id"])
            index = ImpactIndex(_matrix(left["components"], width))
            for own, query in zip(right["vec_id"].to_pylist(), _matrix(right["components"], width)):
                near, scores = index.search(query, own, ids, best)
                found["query_id"].append(np.full(len(near), own))
                found["vec_id"].append(near)
                found["score"].append(scores)
        return pa.table({k: pa.array(np.concatenate([np.empty(0, "i8"), *v]).astype("i8")) for k, v in found.items()})

    found = (
        dealt(vectors, "block", n_blocks, "part", n_queries)
        .groupBy("block", "part")
        .cogroup(dealt(queries, "part", n_queries, "block", n_blocks).groupBy("block", "part"))
        .applyInArrow(search, "query_id long, vec_id long, score long")
    )
    place = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        found.withColumn("rank", F.row_number().over(place))
        .where(F.col("rank") <= best)
        .select("query_id", "rank", "vec_id", "score")
    )


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every fiftieth row of ``embeddings``, the five best others.

    Components are scaled to whole numbers, floor(256 * x), so scores are exact.
    Vectors that are null or hold a null or non-finite component take no part.
    """
    x = F.col("embedding").cast("array<double>")
    usable = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    vectors = stored(
        read_table(spark, tables_dir, "embeddings")
        .where(F.col("vec_id").isNotNull() & F.coalesce(usable, F.lit(False)))
        .select("vec_id", F.transform(x, lambda v: F.floor(v * SCALE)).alias("components"))
    )
    return nearest(vectors, vectors.where(F.col("vec_id") % QUERY_STEP == 0))
