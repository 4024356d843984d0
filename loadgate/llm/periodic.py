"""Find stretches of a text in which the same words come round again and again.

The search reads words in order.  Whenever a block of 1, 2, 4, ... words is
complete, a catcher is set up for it.  Each word that is appended completes one
suffix of each of these lengths, and the suffix is compared with the two catchers
of its length that lie one possible period back.  Where they are equal, the text
repeats itself at that distance.  Such finds that follow each other are merged,
extended to both sides, and reported as runs if they hold enough periods.  Every
period belongs to one block length, so nothing is missed, and a word costs two
comparisons for each length.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: A run holds its period at least so often ...
PERIODS = 4
#: ... and has at least so many words.
SHORTEST = 6

#: Words of several texts that are searched together; a longer text goes alone.
WORDS_AT_ONCE = 1 << 18

_ODD = np.uint64(0x9E3779B97F4A7C15)
_MIX = np.uint64(0xBF58476D1CE4E5B9)


def _mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(31))) * _MIX
    return values ^ (values >> np.uint64(29))


class RunCatcher:
    """Catchers over a growing sequence of numbered words.

    ``longest_period`` bounds the periods that are looked for.  Words can be
    appended one at a time or many at once, with the same result.
    """

    def __init__(self, longest_period: int):
        self.levels = max(0, longest_period + 1).bit_length() - 1  # blocks of 2**level words
        self.size = 0
        # names[k][i] is a 64-bit hash of the 2**k words from place i on.
        self.names = [np.empty(0, np.uint64) for _ in range(self.levels)]
        self.caught: list[list[np.ndarray]] = [[] for _ in range(self.levels)]

    def append(self, words: np.ndarray) -> None:
        """Advance every catcher over ``words`` (integers)."""
        before, self.size = self.size, self.size + len(words)
        for level in range(self.levels):
            block = 1 << level
            # Suffixes of this length that end in a new word.
            first, end = max(0, before - block + 1), self.size - block + 1
            if end <= first:
                break
            if level:
                half, lower = block // 2, self.names[level - 1]
                new = _mixed(lower[first:end] * _ODD + lower[first + half : end + half])
            else:
                new = _mixed(words.astype(np.int64).view(np.uint64) * _ODD + _MIX)
            names = self.names[level] = np.concatenate([self.names[level], new])
            start = np.arange(first, end)
            for back in (2, 3):
                catcher = ((start + 1) // block - back) * block
                at = np.flatnonzero((names[np.maximum(catcher, 0)] == new) & (catcher >= 0))
                if len(at):
                    self.caught[level].append(np.stack([start[at] - catcher[at], catcher[at]]))

    def _stretches(self, level: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(start, end, period): words from start to end recur a period later."""
        block = 1 << level
        period, start = np.concatenate(self.caught[level], axis=1)
        order = np.lexsort((start, period))
        period, start = period[order], start[order]
        new = np.append(True, (np.diff(period) != 0) | (np.diff(start) != block))
        last = np.append(np.flatnonzero(new)[1:] - 1, len(start) - 1)
        start, end, period = start[new], start[last] + block, period[new]
        # Less than a block is missing on either side.
        for lower in reversed(range(level)):
            names, step = self.names[lower], 1 << lower
            right = np.minimum(end, self.size - step - period)
            end = end + step * ((right == end) & (names[right] == names[right + period]))
            left = np.maximum(start - step, 0)
            start = start - step * ((left == start - step) & (names[left] == names[left + period]))
        return start, end, period

    def runs(self, periods: int = PERIODS, shortest: int = SHORTEST) -> np.ndarray:
        """Runs of the words so far: rows of start, length and smallest period,
        by start, then period.  ``periods`` is 2 or more."""
        found = [np.empty((3, 0), np.int64)]
        for level in range(self.levels):
            if self.caught[level]:
                start, end, period = self._stretches(level)
                length = end - start + period
                kept = length >= np.maximum(shortest, periods * period)
                found.append(np.stack([start, length, period])[:, kept])
        start, length, period = np.concatenate(found, axis=1)
        # A run is found at every multiple of its period too, with the same ends.
        order = np.lexsort((period, length, start))
        rows = np.stack([start, length, period], axis=1)[order]
        new = np.append(True, (np.diff(rows[:, :2], axis=0) != 0).any(1))[: len(rows)]
        rows = rows[new]
        return rows[np.lexsort((rows[:, 2], rows[:, 0]))]


def _slices(texts: list[str | None]) -> Iterator[list[list[bytes]]]:
    """The words of the texts, some texts at a time.  Words are what ASCII white
    space separates."""
    held, n = [], 0
    for text in texts:
        words = (text or "").encode().split()
        if held and n + len(words) > WORDS_AT_ONCE:
            yield held
            held, n = [], 0
        held.append(words)
        n += len(words)
    if held:
        yield held


def _search(texts: list[list[bytes]], periods: int, shortest: int) -> Iterator[tuple[np.ndarray, str]]:
    """Runs and collapsed text of each text."""
    numbers = defaultdict(count().__next__)
    catcher = RunCatcher(max(map(len, texts)) // periods)
    # A number that occurs once parts each text from the next, so no run crosses it.
    coded = [np.fromiter(map(numbers.__getitem__, words), np.int64, len(words)) for words in texts]
    catcher.append(np.concatenate([part for i, codes in enumerate(coded) for part in (codes, [-1 - i])]))
    runs = catcher.runs(periods, shortest)
    begins = np.concatenate([[0], np.cumsum([len(words) + 1 for words in texts])])
    bounds = np.searchsorted(runs[:, 0], begins)
    for words, begin, low, high in zip(texts, begins, bounds, bounds[1:]):
        own = runs[low:high] - [begin, 0, 0]
        if len(own):
            depth = np.zeros(len(words) + 1, np.int64)
            np.add.at(depth, own[:, 0] + own[:, 2], 1)
            np.add.at(depth, own[:, 0] + own[:, 1], -1)
            words = [words[i] for i in np.flatnonzero(np.cumsum(depth[:-1]) == 0)]
        yield own, b" ".join(words).decode()


def periodic_runs(text: Column, periods: int = PERIODS, shortest: int = SHORTEST) -> Column:
    """struct<runs: array<struct<start, length, period>>, collapsed>.

    A run is a stretch of words that repeats with its smallest period at least
    ``periods`` times and cannot be longer; start counts words from 0.
    ``collapsed`` is the text with each run cut down to its first period, its
    words joined by one space.  Null and empty texts have no runs and collapse to
    an empty text.
    """
    run_type = pa.struct([(name, pa.int64()) for name in ("start", "length", "period")])

    @F.arrow_udf("struct<runs: array<struct<start: bigint, length: bigint, period: bigint>>, collapsed: string>")
    def search(texts: pa.Array) -> pa.Array:
        found = [result for part in _slices(texts.to_pylist()) for result in _search(part, periods, shortest)]
        ends = np.cumsum([0] + [len(runs) for runs, _ in found])
        rows = np.concatenate([np.empty((0, 3), np.int64)] + [runs for runs, _ in found])
        flat = pa.StructArray.from_arrays([pa.array(c) for c in rows.T.copy()], fields=list(run_type))
        lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), flat)
        return pa.StructArray.from_arrays(
            [lists, pa.array([text for _, text in found], pa.string())], ["runs", "collapsed"]
        )

    return search(text)


def run_digests(docs: DataFrame) -> DataFrame:
    """Per document: the number of runs, the run that repeats most often, and
    digests of all runs and of the collapsed text.

    The run is the one with the greatest length / period, then the smallest
    start, then the smallest period; its columns are null without runs.  One row
    per row of ``docs``, repeated rows included; other columns are ignored.
    """
    found = docs.select("doc_id", periodic_runs(F.col("text")).alias("found")).select("doc_id", "found.*")
    most = F.array_max(
        F.transform(
            "runs",
            lambda r: F.struct(
                (r["length"] / r["period"]).alias("exponent"),
                (-r["start"]).alias("before"),
                (-r["period"]).alias("shorter"),
                r["length"].alias("length"),
            ),
        )
    )
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return found.withColumn("most", most).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        (-F.col("most.before")).alias("start"),
        F.col("most.length").alias("length"),
        (-F.col("most.shorter")).alias("period"),
        F.expr("(1000 * most.length) div -most.shorter").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
