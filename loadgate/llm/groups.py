"""From candidate pairs to exact links and connected groups.

Near-duplicate searches only need to find enough pairs to connect each group.
Within a connected group all members are then compared exactly, in blocks, so
a group of any size is spread over many tasks and no pair is ever a row.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadgate.llm.common import stored

#: Members of a group that are compared with each other at once.
BLOCK = 256

#: Up to this many items (three numbers each, under 100 MB) are sent to where the
#: payloads are; beyond, the payloads are shuffled to the items.
FEW_ITEMS = 2_000_000


def components(edges: DataFrame) -> DataFrame:
    """Connected components of the edges (a, b): ``item`` and ``component``, the
    smallest item it is connected to, for every item that has an edge.

    Each round links the larger neighbours of every item to its smallest one,
    and then the smaller ones, until only stars are left; rounds grow with the
    logarithm of a component's extent.
    """
    edges = stored(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    seen = None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen:
            break
        seen = state
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("m"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        edges = stored(small.unionByName(least.withColumnRenamed("m", "b")).distinct())
    roots = edges.select(F.col("b").alias("item"), F.col("b").alias("component")).distinct()
    return edges.select(F.col("a").alias("item"), F.col("b").alias("component")).unionByName(roots)


def joined(links: np.ndarray, rows: np.ndarray, columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The smallest id that each row's and column's item is connected to through
    a matrix of links."""
    most = np.iinfo("i8").max
    while True:
        new_columns = np.minimum(columns, np.where(links, rows[:, None], most).min(0, initial=most))
        new_rows = np.minimum(rows, np.where(links, new_columns, most).min(1, initial=most))
        if (new_rows == rows).all() and (new_columns == columns).all():
            return rows, columns
        rows, columns = new_rows, new_columns


def exact_links(
    candidates: DataFrame,
    copies: DataFrame,
    payloads: Callable[[DataFrame], DataFrame],
    linked: Callable[[pa.Array, pa.Array], np.ndarray],
) -> DataFrame:
    """Exact links of every item that occurs in the ``candidates`` (a, b).

    ``copies`` (item, copies) says how many rows an item stands for.  ``payloads``
    gets the items as rows of ``item`` and other columns and adds ``payload``,
    what is compared.  ``linked`` compares two arrays of payloads, all with all.  Returns
    item, n_links (rows that other items stand for) and component.
    """
    groups = stored(components(candidates))
    sizes = groups.groupBy("component").agg((F.floor(F.count("*") / BLOCK) + 1).alias("parts"))
    n_items = groups.count()
    tasks = n_items // BLOCK + 1
    items = stored(groups.join(sizes, "component").join(copies, "item"))
    members = payloads(F.broadcast(items) if n_items <= FEW_ITEMS else items)
    part = F.pmod(F.xxhash64("item"), F.col("parts"))
    dealt = (
        members.select("*", part.alias("part"), F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).alias("other"))
        .withColumns({"first": F.least("part", "other"), "second": F.greatest("part", "other")})
        .withColumn(
            "task",  # small groups share tasks, a large one has one for each pair of its parts
            F.when(F.col("parts") > 1, F.xxhash64("component", "first", "second")).otherwise(
                F.pmod(F.xxhash64("component"), F.lit(tasks))
            ),
        )
        .select("task", "component", "first", "second", "part", "item", "copies", "payload")
    )

    def compare(table: pa.Table) -> pa.Table:
        table = table.combine_chunks().sort_by([(k, "ascending") for k in ("component", "first", "second", "part", "item")])
        group = np.stack([np.asarray(table[k]) for k in ("component", "first", "second")])
        part, item, copies = (np.asarray(table[k]) for k in ("part", "item", "copies"))
        payload = table["payload"].combine_chunks()
        new = np.flatnonzero(np.any(group[:, 1:] != group[:, :-1], axis=0)) + 1
        found = []
        for start, end in zip([0, *new], [*new, len(item)]):
            one = group[1, start] == group[2, start]
            middle = end if one else start + np.searchsorted(part[start:end], group[2, start])
            a, b = slice(start, middle), slice(start if one else middle, end)
            links = linked(payload[a], payload[b])
            if one:
                np.fill_diagonal(links, False)
            rows, columns = joined(links, item[a], item[b])
            found.append((item[a], links @ copies[b], np.minimum(rows, columns) if one else rows))
            if not one:
                found.append((item[b], links.T @ copies[a], columns))
        return pa.table(dict(zip(("item", "n_links", "component"), (np.concatenate(x) for x in zip(*found)))))

    found = stored(dealt.groupBy("task").applyInArrow(compare, "item long, n_links long, component long"))
    connected = components(found.select(F.col("item").alias("a"), F.col("component").alias("b")))
    counts = found.groupBy("item").agg(F.sum("n_links").alias("n_links"))
    return counts.join(connected, "item", "left").select(
        "item", "n_links", F.coalesce("component", "item").alias("component")
    )
