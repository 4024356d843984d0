"""Find near-duplicate embeddings with a pruned neighbour graph.

Vectors of a label are dealt to overlapping cells, each of which one task holds, and
in a cell to overlapping cluster shards.  In each shard every vector is tied to a
few diverse neighbours; the lists of a cell's shards are united.  A greedy search
then walks the graph from the shard's medoid towards each vector and, once near it,
spreads to all neighbours within range.  What it connects is compared exactly.  An
audit against brute force on a sample decides whether another round, with other
cells and shards, is needed.

Only the deal to cells moves vectors, so what a round writes is in proportion to
their number.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loadgate.llm.common import stored
from loadgate.llm.groups import exact_links, joined
from loadgate.sources.tables import read_table

SIMILARITY = 0.98
TARGET_RECALL = 0.99
#: Vectors whose links the audit finds by brute force.
AUDITED = 512

#: Most vectors of a cell, and of a shard.
CELL_VECTORS = 16_384
SHARD_VECTORS = 1_024
#: Cells that a vector joins, and shards in each of them.
OVERLAP = 2

NEAREST, RANDOM = 24, 8
#: A candidate is dropped if a kept neighbour is this much closer to it.
ALPHA = 1.2
BEAM = 8


def matrix(lists: pa.Array) -> np.ndarray:
    """Equally long vectors as the rows of a matrix in double precision, scaled so that
    their squares neither overflow nor vanish."""
    rows = np.asarray(lists.flatten()).astype("f8").reshape(len(lists), -1)
    return rows / np.abs(rows).max(1, initial=0, keepdims=True)


def units(lists: pa.Array) -> np.ndarray:
    """Equally long vectors, scaled to length 1."""
    rows = matrix(lists)
    return rows / np.linalg.norm(rows, axis=1)[:, None]


def linked(left: pa.Array, right: pa.Array) -> np.ndarray:
    """Which vectors have at least the asked cosine, in double precision."""
    a, b = matrix(left), matrix(right)
    return (a @ b.T) / (np.linalg.norm(a, axis=1)[:, None] * np.linalg.norm(b, axis=1)) >= SIMILARITY


def n_centres(size: int, most: int) -> int:
    """How many centres divide ``size`` vectors into parts of half of ``most``."""
    return -(-2 * OVERLAP * size // most)


def nearest(unit: np.ndarray, items: np.ndarray, centres: np.ndarray, n: int) -> np.ndarray:
    """The ``n`` nearest centres of each vector.  Equally near ones are taken by
    hash, so even a crowd of equal vectors is divided."""
    n = min(n, len(centres))
    noise = np.random.default_rng(len(centres)).random(4096 + len(centres), "f4") * np.float32(2e-6)
    turn = (items.astype("u8") * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(52)
    away = np.lib.stride_tricks.sliding_window_view(noise, len(centres))[turn] - unit @ centres.T
    return np.argpartition(away, n - 1, axis=1)[:, :n]


def deal(batch: pa.RecordBatch, splits: list[dict[int, np.ndarray]]) -> pa.RecordBatch:
    """Send the vectors of a batch (item, cell, payload) through all splits of cells.
    They join several parts at the first split, and one at each later one."""
    row, cell = np.arange(len(batch)), np.asarray(batch["cell"])
    items = np.asarray(batch["item"])
    for depth, centres in enumerate(splits):
        stays = ~np.isin(cell, list(centres))
        rows, cells = [row[stays]], [cell[stays]]
        for name in np.unique(cell[~stays]):
            own = row[cell == name]
            unit = units(batch["payload"].take(pa.array(own))).astype("f4")
            part = nearest(unit, items[own], centres[name], 1 if depth else OVERLAP)
            rows.append(np.repeat(own, part.shape[1]))
            cells.append((name + part.ravel() + 1) * np.int64(0x5851F42D4C957F2D))
        row, cell = np.concatenate(rows), np.concatenate(cells)
    taken = pa.array(row)
    return pa.RecordBatch.from_arrays([batch["item"].take(taken), pa.array(cell), batch["payload"].take(taken)], ["item", "cell", "payload"])


def overlapping_cells(vectors: DataFrame, seed: int) -> DataFrame:
    """Deal the vectors (item, space, payload) to cells of bounded size: item, cell, payload.
    Only vectors of one space can share a cell.

    A cell that is too large is split around members picked by hash.  The centres,
    one for thousands of vectors, go to all tasks; the vectors stay where they are.
    """
    whole = vectors.select("item", F.xxhash64("space").alias("cell"), "payload")
    splits: list[dict[int, np.ndarray]] = []
    rows = whole
    while True:
        sizes = rows.groupBy("cell").agg(F.count("*").alias("size")).where(F.col("size") > CELL_VECTORS).collect()
        if not sizes:
            return rows
        large = vectors.sparkSession.createDataFrame(
            [(r["cell"], r["size"], n_centres(r["size"], CELL_VECTORS) + 16) for r in sizes], "cell long, size long, wanted long"
        )
        turn = F.pmod(F.xxhash64("item", F.lit(seed), F.lit(len(splits))), F.col("size"))
        picked = rows.join(F.broadcast(large), "cell").where(turn < F.col("wanted")).select("cell", "item", "payload").toArrow()
        picked = picked.combine_chunks().sort_by([("cell", "ascending"), ("item", "ascending")])
        cells, start = np.unique(np.asarray(picked["cell"]), return_index=True)
        payload = picked["payload"].combine_chunks()
        ends = [*start[1:], len(payload)]
        splits.append({int(c): units(payload[i:j]).astype("f4") for c, i, j in zip(cells, start, ends)})

        def dealt(batches: Iterator[pa.RecordBatch], splits=tuple(splits)) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield deal(batch, splits)

        rows = whole.mapInArrow(dealt, whole.schema)


def cluster_shards(items: np.ndarray, unit: np.ndarray, most: int, seed: int) -> list[np.ndarray]:
    """Divide the vectors of a cell into overlapping shards of at most ``most``; the
    places of each shard's vectors, in order."""
    random = np.random.default_rng(seed)
    todo, done, overlap = [np.arange(len(items))], [], OVERLAP
    while todo:
        large = [own for own in todo if len(own) > most]
        done += [own for own in todo if 0 < len(own) <= most]
        todo = []
        for own in large:
            centres = unit[random.choice(own, max(2, n_centres(len(own), most)), replace=False)]
            part = nearest(unit[own], items[own] + len(done), centres, overlap)
            todo += [own[(part == i).any(1)] for i in range(len(centres))]
        overlap = 1
    return done


def diverse_neighbours(unit: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Diverse neighbours of every vector of a shard, in both directions."""
    n = len(unit)
    away = 1 - unit @ unit.T
    np.fill_diagonal(away, np.inf)
    nearest = np.argpartition(away, min(NEAREST, n - 1), axis=1)[:, :NEAREST] if n > 1 else np.zeros((n, 0), int)
    others = np.random.default_rng(n).integers(0, n, (n, RANDOM))
    candidates = np.concatenate([nearest, others], 1)
    own = np.arange(n)[:, None]
    candidates = np.take_along_axis(candidates, np.argsort(away[own, candidates], 1), 1)
    distance = away[own, candidates]
    alive = np.isfinite(distance)
    for place in range(candidates.shape[1]):
        closer = ALPHA * away[candidates[:, place, None], candidates] <= distance
        closer[:, : place + 1] = False
        alive &= ~(closer & alive[:, place, None])
    a, b = np.nonzero(alive)
    b = candidates[a, b]
    return np.concatenate([a, b]), np.concatenate([b, a])


def connected_in_range(items: np.ndarray, unit: np.ndarray, owner: np.ndarray, place: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Look up every vector of a shard in its graph, which ties ``owner`` to ``place``;
    pairs that connect all that were found in range."""
    n = len(items)
    degree = np.bincount(owner, minlength=n)
    graph = np.full((n, max(1, degree.max())), -1)
    graph[owner, np.arange(len(owner)) - (np.cumsum(degree) - degree)[owner]] = place

    seen = np.zeros((n, n), bool)
    found = np.zeros((n, n), bool)
    floor = SIMILARITY - 0.001  # single precision; compared exactly later

    def visit(query: np.ndarray, node: np.ndarray):
        """New nodes among the neighbours of ``node``, with their similarities."""
        near = graph[node]
        query, near = np.repeat(query, near.shape[1])[near.ravel() >= 0], near[near >= 0]
        key = np.unique((query * n + near)[~seen[query, near]])
        query, near = np.divmod(key, n)
        seen[query, near] = True
        similarity = np.einsum("ij,ij->i", unit[query], unit[near])
        inside = similarity >= floor
        found[query[inside], near[inside]] = True
        return query, near, similarity

    medoid = int(np.argmax(unit @ unit.mean(0)))
    beam = np.full((n, BEAM), -1)
    scores = np.full((n, BEAM), -np.inf, "f4")
    beam[:, 0], scores[:, 0] = medoid, unit @ unit[medoid]
    seen[:, medoid] = True
    found[:, medoid] = scores[:, 0] >= floor
    opened = np.zeros((n, BEAM), bool)
    while True:
        waiting = np.where(opened | (beam < 0), -np.inf, scores)
        best = waiting.argmax(1)
        query = np.flatnonzero(np.isfinite(waiting.max(1)))
        if not len(query):
            break
        opened[query, best[query]] = True
        q, near, similarity = visit(query, beam[query, best[query]])
        # Merge the new nodes into each beam: the best of both stay.
        rank = np.lexsort((-similarity, q))
        q, near, similarity = q[rank], near[rank], similarity[rank]
        turn = np.arange(len(q)) - np.searchsorted(q, q)
        kept = turn < BEAM
        fresh, values = np.full((n, BEAM), -1), np.full((n, BEAM), -np.inf, "f4")
        fresh[q[kept], turn[kept]], values[q[kept], turn[kept]] = near[kept], similarity[kept]
        beam, scores = np.concatenate([beam, fresh], 1), np.concatenate([scores, values], 1)
        opened = np.concatenate([opened, np.zeros((n, BEAM), bool)], 1)
        order = np.argsort(-scores, 1, kind="stable")[:, :BEAM]
        beam, scores, opened = (np.take_along_axis(x, order, 1) for x in (beam, scores, opened))

    query, node = np.nonzero(found)
    while len(query):  # spread from what is in range to what lies next to it
        reached = [visit(query[i : i + 50_000], node[i : i + 50_000]) for i in range(0, len(query), 50_000)]
        query, node, similarity = (np.concatenate(x) for x in zip(*reached))
        query, node = query[similarity >= floor], node[similarity >= floor]
    connected, _ = joined(found | found.T, items, items)
    return items[connected != items], connected[connected != items]


def search_cell(items: np.ndarray, unit: np.ndarray, most: int, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs that connect the near-duplicates in a cell."""
    n = len(items)
    shards = cluster_shards(items, unit, most, seed)
    ties = []
    for own in shards:
        a, b = diverse_neighbours(unit[own])
        ties.append(own[a] * n + own[b])
    owner, to = np.divmod(np.unique(np.concatenate(ties)), n)
    start = np.searchsorted(owner, np.arange(n + 1))
    pairs = []
    for own in shards:
        length = start[own + 1] - start[own]
        tie = np.arange(length.sum()) + np.repeat(start[own] - np.cumsum(length) + length, length)
        place = np.minimum(np.searchsorted(own, to[tie]), len(own) - 1)
        here = own[place] == to[tie]  # neighbours in other shards are searched there
        pairs.append(connected_in_range(items[own], unit[own], np.repeat(np.arange(len(own)), length)[here], place[here]))
    a, b = (np.concatenate(x) for x in zip(*pairs))
    return a, b


def candidate_pairs(vectors: DataFrame, seed: int) -> DataFrame:
    """Pairs that connect the near-duplicates among ``vectors`` (item, space, payload)."""
    most = SHARD_VECTORS

    def search(table: pa.Table) -> pa.Table:
        table = table.combine_chunks().sort_by("item")
        unit = units(table["payload"].combine_chunks()).astype("f4")
        return pa.table(dict(zip("ab", search_cell(np.asarray(table["item"]), unit, most, seed))))

    return overlapping_cells(vectors, seed).groupBy("cell").applyInArrow(search, "a long, b long").distinct()


def audited_recall(classes: DataFrame, found: DataFrame) -> float:
    """The share of links of a sample, found by comparing it with all vectors,
    whose ends ``found`` has in one component."""
    sample = classes.orderBy(F.xxhash64("item", F.lit(0))).limit(AUDITED).select("item", "space", "payload").toArrow()
    names, ids, payload = np.array(sample["space"].to_pylist()), np.asarray(sample["item"]), sample["payload"].combine_chunks()
    spaces = {n: (ids[names == n], units(payload.filter(pa.array(names == n)))) for n in set(names.tolist())}

    @F.arrow_udf("array<long>")
    def links(space: pa.Array, payload: pa.Array) -> pa.Array:
        results = []
        for i, name in enumerate(space.to_pylist()):
            own, others = spaces.get(name, (ids[:0], None))
            results.append(own[others @ units(payload[i : i + 1])[0] >= SIMILARITY] if len(own) else own)
        return pa.array(results, pa.list_(pa.int64()))

    pairs = classes.select("item", F.explode(links("space", "payload")).alias("other")).where("item <> other")
    other = found.select(F.col("item").alias("other"), F.col("component").alias("expected"))
    same = F.coalesce(F.col("component") == F.col("expected"), F.lit(False)).cast("double")
    share = pairs.join(found, "item", "left").join(other, "other", "left").agg(F.avg(same)).first()[0]
    return 1.0 if share is None else share


def link_vectors(rows: DataFrame, recall: float = TARGET_RECALL) -> DataFrame:
    """One row per vector: vec_id, n_links (others of the same label with a cosine
    of at least 0.98), component_id (the smallest vec_id reachable over links)
    and kept (whether it is that one).

    ``rows`` has vec_id, embedding and label.  Vectors that are null, zero or of
    no label, or that hold a null or non-finite component, link with nothing, and
    vectors of different length do not link.  Equal vectors are compared with
    others once.  Rows without a vec_id are left out, other columns ignored.
    """
    x = F.col("embedding").cast("array<double>")
    largest = F.array_max(F.transform(x, F.abs))
    usable = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v)) & (largest > 0) & (largest < float("inf")) & F.col("label").isNotNull()
    space = F.when(usable, F.concat_ws(":", "label", F.size(x)))
    single = rows.schema["embedding"].dataType == T.ArrayType(T.FloatType(), rows.schema["embedding"].dataType.containsNull)
    payload = F.when(usable, F.col("embedding") if single else x)
    vectors = rows.where("vec_id is not null").select("vec_id", space.alias("space"), payload.alias("payload"))
    classes = stored(
        vectors.where("space is not null").groupBy("space", "payload").agg(F.min("vec_id").alias("item"), F.count("*").alias("copies"))
    )

    def payloads(items: DataFrame) -> DataFrame:
        return classes.select("item", "payload").join(items, "item")

    candidates, seed = None, 0
    while True:
        pairs = stored(candidate_pairs(classes, seed))
        candidates = pairs if candidates is None else candidates.unionByName(pairs)
        found = stored(exact_links(candidates, classes.select("item", "copies"), payloads, linked))
        if audited_recall(classes, found) >= recall:
            break
        seed += 1
    linked_classes = classes.join(found, "item", "left").select(
        "space",
        "payload",
        (F.coalesce("n_links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component", "item").alias("component_id"),
    )
    return vectors.join(linked_classes, ["space", "payload"], "left").select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        F.coalesce("component_id", "vec_id").alias("component_id"),
        (F.col("vec_id") == F.coalesce("component_id", "vec_id")).alias("kept"),
    )


def near_duplicate_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Link the whole ``embeddings`` table; see ``link_vectors``."""
    return link_vectors(read_table(spark, tables_dir, "embeddings"))
