"""Pack tokenised documents into as few training sequences as possible.

Only the histogram of lengths decides where a piece of text goes, and a sequence
of C tokens has at most C lengths, so the plan is made on the driver whatever the
size of the corpus:

1. Lengths are put into classes, and all patterns of a few classes that fill a
   sequence are enumerated.
2. Non-negative least squares fits how often to use each pattern, so that
   together they need the pieces that there are.  The counts are rounded.
3. The pieces left over go, longest first, where they leave the least room free:
   into the gaps of the patterns or into new sequences.

The plan says for the n-th piece of each length in which sequence it lies and
where; Spark numbers the pieces of each length and looks that up.
"""

from __future__ import annotations

import os
import re
from array import array
from bisect import bisect_left, insort
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from loadgate.llm.bpe import byte_characters
from loadgate.llm.common import numbered, running_total
from loadgate.sources.tables import read_table

VOCABULARY = "word_bpe_49k.json"
CAPACITY = 4096
#: Closes each document.
END_ID = 1

#: Classes of lengths, and pieces in a pattern at most.
CLASSES = 64
IN_PATTERN = 4

#: Characters of text that are encoded at once, and of words that a worker remembers.
TEXT_AT_ONCE = 1 << 20
REMEMBERED = 8 << 20
#: A special token that stands between words that are encoded together, so that its
#: id parts them again, and how special tokens begin.
_BETWEEN = "<|startoftext|>"
_MARK = "<|"


# -- tokens -------------------------------------------------------------------


#: A word of Latin letters that marks may follow: always two tokens or more, parted
#: between the word and the marks.
_PLAIN = re.compile(r"([A-Za-zÀ-ÖØ-öø-ÿ]+)([!-/:-@\[-`{-~]*)")


class WordTokens(dict):
    """Ids, as little-endian 32-bit integers, of chunks of text without white space."""

    def __init__(self, vocabulary: str):
        super().__init__({"": b""})
        self.tokenizer = Tokenizer.from_str(vocabulary)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.model = self.tokenizer.model
        self.between = self.tokenizer.token_to_id(_BETWEEN)
        self.letters = {c: "".join(map(byte_characters().get, chr(c).encode())) for c in range(0xC0, 0x100)}
        self.characters = 0

    def learn(self, chunks: set[str]) -> None:
        """Encode the chunks that are not known yet."""
        if self.characters > REMEMBERED:
            self.clear()
            self[""] = b""
            self.characters = 0
        others = []
        for chunk in chunks:
            if chunk not in self:
                self.characters += len(chunk)
                plain = _PLAIN.fullmatch(chunk)
                if plain and _MARK not in chunk:
                    word, marks = plain.groups()
                    self[chunk] = self._word(word.lower()) + self._word(marks)
                else:
                    others.append(chunk)
        marked = [c for c in others if _MARK in c]
        for chunk in marked:
            self[chunk] = self._ids(chunk).tobytes()
        self._learn_together([c for c in others if _MARK not in c])

    def _word(self, word: str) -> bytes:
        known = self.get(word)
        if known is None:
            symbols = word if word.isascii() else word.translate(self.letters)
            self[word] = known = array("I", [t.id for t in self.model.tokenize(symbols)]).tobytes()
        return known

    def _learn_together(self, chunks: list[str]) -> None:
        """Encode many chunks with one call for each 64 of them."""
        for i in range(0, len(chunks), 64):
            part = chunks[i : i + 64]
            ids = self._ids(_BETWEEN.join(part))
            ends = np.append(np.flatnonzero(ids == self.between), len(ids))
            packed = ids.tobytes()
            for chunk, start, end in zip(part, [0, *(ends[:-1] + 1).tolist()], ends.tolist()):
                self[chunk] = packed[4 * start : 4 * end]

    def _ids(self, text: str) -> np.ndarray:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4")


@lru_cache(maxsize=1)
def word_tokens(vocabulary: str) -> WordTokens:
    """A worker's known words, kept from task to task."""
    return WordTokens(vocabulary)


#: White space, but for the separators that the vocabulary's patterns take for text.
_SPACE = re.compile(r"[^\S\x1c-\x1f]+")


def _chunks(text: str) -> list[str]:
    if any(c in text for c in "\x1c\x1d\x1e\x1f"):
        return [c for c in _SPACE.split(text) if c]
    return text.split()


def token_pieces(
    docs: DataFrame, vocabulary: str, capacity: int = CAPACITY, end_id: int = END_ID
) -> DataFrame:
    """Encode whole texts, close each with ``end_id`` and cut those of more than
    ``capacity`` tokens into pieces of that many; only the last may be shorter.

    Columns: doc_id, piece (from 0), start (tokens of the document before it),
    length and tokens (binary, little-endian 32-bit ids).  Null and empty texts
    consist of the end alone; repeated rows are all kept.  ``vocabulary`` is a
    tokenizer file's JSON text.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = word_tokens(vocabulary)
        end = np.array([end_id], "<u4").tobytes()
        size = 4 * capacity
        for batch in batches:
            first = 0
            while first < len(batch):
                held, characters, last = [], 0, first
                while last < len(batch) and characters < TEXT_AT_ONCE:
                    text = batch["text"][last].as_py() or ""
                    held.append(_chunks(text))
                    characters += len(text)
                    last += 1
                known.learn({c for chunks in held for c in chunks})
                row, piece, tokens = [], [], []
                for i, chunks in enumerate(held):
                    ids = b"".join(map(known.__getitem__, chunks)) + end
                    for k, at in enumerate(range(0, len(ids), size)):
                        row.append(first + i)
                        piece.append(k)
                        tokens.append(ids[at : at + size])
                number = pa.array(piece, pa.int32())
                start = np.array(piece, np.int64) * capacity
                length = np.array([len(t) // 4 for t in tokens], np.int64)
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"].take(pa.array(row)), number, pa.array(start), pa.array(length), pa.array(tokens, pa.binary())],
                    ["doc_id", "piece", "start", "length", "tokens"],
                )
                first = last

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        encode, f"doc_id {id_type}, piece int, start long, length long, tokens binary"
    )


# -- the plan -----------------------------------------------------------------


def patterns(total: int = CLASSES, most: int = IN_PATTERN) -> list[tuple[int, ...]]:
    """All non-increasing tuples of up to ``most`` numbers that sum to ``total``."""

    def extend(left: int, largest: int, places: int) -> Iterator[tuple[int, ...]]:
        if left == 0:
            yield ()
        elif places:
            for part in range(min(left, largest), (left - 1) // places, -1):
                for rest in extend(left - part, part, places - 1):
                    yield (part, *rest)

    return list(extend(total, total, most))


def non_negative_fit(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The x >= 0 that minimises |a x - b|, by an active set of columns."""
    x = np.zeros(a.shape[1])
    used: list[int] = []
    scale = max(1.0, np.abs(a.T @ b).max(initial=0.0))
    for _ in range(3 * a.shape[0]):
        gain = a.T @ (b - a @ x)
        gain[used] = 0
        best = int(gain.argmax())
        if gain[best] <= 1e-9 * scale:
            break
        used.append(best)
        while used:
            solution = np.linalg.lstsq(a[:, used], b, rcond=None)[0]
            if solution.min() > 0:
                break
            # Go towards the solution until a column is no longer needed.
            now = x[used]
            falling = solution <= 0
            step = (now[falling] / np.maximum(now[falling] - solution[falling], 1e-300)).min()
            now = now + step * (solution - now)
            x[:] = 0
            x[used] = now
            used = [c for c, value in zip(used, now) if value > 1e-12 * scale]
        x[:] = 0
        x[used] = solution if used else 0
    return x


class Plan:
    """Where the pieces of each length lie.

    Each row of ``slots`` covers consecutive pieces of one length: (length, number
    of its first piece, pieces in each sequence, first sequence, offset there).
    A row comes about when a group of equal sequences takes pieces, which at
    least halves its free room or ends the length; so there are at most some
    hundred thousand rows, however many pieces there are.
    """

    def __init__(self, counts: np.ndarray):
        self.capacity = len(counts) - 1
        self.left = counts.astype(np.int64).copy()
        self.placed = np.zeros(len(counts), np.int64)
        self.slots: list[tuple[int, int, int, int, int]] = []
        self.sequences = 0
        self.rooms: list[tuple[int, int, int]] = []  # free room, first sequence, sequences
        self._use_patterns()
        for length in range(self.capacity, 0, -1):
            self._best_fit(length)

    def _take(self, length: int, n: int, each: int, sequence: int, offset: int) -> None:
        self.slots.append((length, int(self.placed[length]), each, sequence, offset))
        self.placed[length] += n
        self.left[length] -= n

    def _use_patterns(self) -> None:
        width = -(-self.capacity // CLASSES)
        classes = -(-np.arange(len(self.left)) // width)
        wanted = np.bincount(classes, self.left, CLASSES + 1)[1:]
        tuples = patterns(-(-self.capacity // width))
        needs = np.zeros((CLASSES, len(tuples)))
        for column, parts in enumerate(tuples):
            np.add.at(needs[:, column], np.array(parts) - 1, 1)
        weight = np.arange(1, CLASSES + 1)[:, None] / CLASSES  # long pieces are hard to place later
        times = np.rint(non_negative_fit(needs * weight, wanted * weight[:, 0])).astype(np.int64)
        for column in np.argsort(-times, kind="stable"):
            self._repeat(tuples[column], int(times[column]), width)

    def _repeat(self, parts: tuple[int, ...], times: int, width: int) -> None:
        """Use a pattern up to so often: the longest pieces of each class, and last
        the longest piece that still fits, which takes up what the others spared."""
        while times:
            chosen: list[int] = []
            for place, part in enumerate(parts, 1):
                longest = part * width if place < len(parts) else self.capacity - sum(chosen)
                for length in range(min(longest, self.capacity), (part - 1) * width, -1):
                    if self.left[length] > chosen.count(length):
                        chosen.append(length)
                        break
                else:
                    return
            n = min(times, *(int(self.left[c]) // chosen.count(c) for c in chosen))
            offset = 0
            for length in chosen:
                self._take(length, n, 1, self.sequences, offset)
                offset += length
            self._open(self.capacity - offset, self.sequences, n)
            self.sequences += n
            times -= n

    def _open(self, room: int, first: int, n: int) -> None:
        if room and n:
            insort(self.rooms, (room, first, n))

    def _best_fit(self, length: int) -> None:
        while self.left[length]:
            at = bisect_left(self.rooms, (length, -1, -1))
            if at < len(self.rooms):
                room, first, n = self.rooms.pop(at)
            else:
                room, first = self.capacity, self.sequences
                n = -(-int(self.left[length]) // (room // length))
                self.sequences += n
            each = room // length
            full, rest = divmod(int(self.left[length]), each)
            if full >= n:
                full, rest = n, 0
            if full:
                self._take(length, full * each, each, first, self.capacity - room)
                self._open(room - each * length, first, full)
            if rest:
                self._take(length, rest, rest, first + full, self.capacity - room)
                self._open(room - rest * length, first + full, 1)
            self._open(room, first + full + (rest > 0), n - full - (rest > 0))


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Add sequence_id and offset to rows with a ``length`` from 1 to ``capacity``.

    Pieces of a sequence follow each other without gaps from offset 0.  Which of
    the pieces of one length goes where is pseudorandom.  ``pieces`` is stored
    first, so leave out columns that are not needed; a null or impossible length
    is an error.
    """
    message = F.lit("the length of a piece does not fit a sequence")
    length = F.when(F.col("length").between(1, capacity), F.col("length")).otherwise(F.raise_error(message).cast("long"))
    rows = numbered(pieces.withColumn("length", length))
    counts = np.zeros(capacity + 1, np.int64)
    for found, n in rows.groupBy("length").count().collect():  # at most ``capacity`` rows
        counts[found] = n
    plan = Plan(counts)
    slots = np.array(sorted(plan.slots), np.int64).reshape(-1, 5)
    before = np.cumsum(counts) - counts  # pieces that are shorter
    begins = before[slots[:, 0]] + slots[:, 1]

    @F.arrow_udf("struct<sequence_id: bigint, offset: bigint>")
    def place(lengths: pa.Array, numbers: pa.Array) -> pa.Array:
        lengths, numbers = np.asarray(lengths), np.asarray(numbers)
        at = np.searchsorted(begins, before[lengths] + numbers, "right") - 1
        _, first, each, sequence, offset = slots[at].T
        group, inside = np.divmod(numbers - first, each)
        return pa.StructArray.from_arrays(
            [pa.array(sequence + group), pa.array(offset + inside * lengths)], ["sequence_id", "offset"]
        )

    ordered = running_total(rows, "length", F.col("row_id"), F.lit(1), "number", int(counts.sum()))
    placed = ordered.withColumn("place", place(F.col("length"), F.col("number").cast("long")))
    return placed.select(*pieces.columns, "place.sequence_id", "place.offset")


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pack the whole ``documents`` table with the word vocabulary in TOKENIZER_DIR.

    Per piece: doc_id, piece, start, length, a checksum of its ids, sequence_id
    and offset.
    """
    with open(os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY), encoding="utf-8") as f:
        pieces = token_pieces(read_table(spark, tables_dir, "documents"), f.read())
    return pack(pieces.withColumn("ids_crc32", F.crc32("tokens")).drop("tokens"))
