import bisect
import os
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from loadgate.llm import packing

PATH = os.path.join(os.environ["TOKENIZER_DIR"], packing.VOCABULARY)

#: Made up: odd spacing, marks, special tokens spelled out, other scripts, long texts.
TEXTS = [
    None, "", " ", "Thing and\tother  things!!", "it's they'll 'S x'd", "a<|endoftext|>b <|ENDOFTEXT|>",
    "<|startoftext|><|endoftext|> <|STARTOFTEXT|> été ΣΟΣ İstanbul", "漢字仮名 한글 \U0001f600\U0001f600 ",
    "a\x1cb\x1d c\x00d", "́ lone mark", "x" * 3000, "</w> </w>< /w> w</w>", "word " * 4095, "word " * 4096,
    "one two three " * 5000,
]


@pytest.fixture(scope="module")
def library():
    tokenizer = Tokenizer.from_file(PATH)
    tokenizer.no_truncation()
    return tokenizer


def expected_pieces(library, rows):
    found = []
    for doc_id, text in rows:
        ids = library.encode(text or "", add_special_tokens=False).ids + [packing.END_ID]
        for piece, start in enumerate(range(0, len(ids), packing.CAPACITY)):
            part = np.array(ids[start : start + packing.CAPACITY], "<u4")
            found.append((doc_id, piece, start, len(part), zlib.crc32(part.tobytes())))
    return sorted(found, key=repr)


def check_places(rows):
    """Pieces fill each sequence from its start without gaps and fit it."""
    sequences = {}
    for row in rows:
        sequences.setdefault(row.sequence_id, []).append((row.offset, row.length))
    for parts in sequences.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= packing.CAPACITY
    return len(sequences)


def test_odd_texts(spark, library):
    rows = [(i, t, i) for i, t in enumerate(TEXTS)] + [(3, TEXTS[3], 0), (None, "no id", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, length long")
    with open(PATH, encoding="utf-8") as f:
        pieces = packing.token_pieces(docs, f.read())
    got = packing.pack(pieces).collect()
    parts = sorted(((r.doc_id, r.piece, r.start, r.length, zlib.crc32(r.tokens)) for r in got), key=repr)
    assert parts == expected_pieces(library, [r[:2] for r in rows])
    assert check_places(got) == -(-sum(r.length for r in got) // packing.CAPACITY)


def test_corpus(spark, sf001, library):
    got = packing.packed_documents(spark, sf001).collect()
    rows = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text").collect()
    parts = sorted(((r.doc_id, r.piece, r.start, r.length, r.ids_crc32) for r in got), key=repr)
    assert parts == expected_pieces(library, rows)
    assert check_places(got) <= -(-sum(r.length for r in got) // packing.CAPACITY) + 1


def test_empty_table_and_impossible_length(spark):
    pieces = spark.createDataFrame([], "doc_id long, length long")
    assert packing.pack(pieces).collect() == []
    for length in (0, 4097, None):
        with pytest.raises(Exception, match="does not fit"):
            packing.pack(spark.createDataFrame([(1, length)], pieces.schema))


def test_patterns_are_all_partitions_into_few_parts():
    assert sorted(packing.patterns(6, 3)) == [(2, 2, 2), (3, 2, 1), (3, 3), (4, 1, 1), (4, 2), (5, 1), (6,)]


def test_fit_is_optimal():
    """At the least-squares optimum no column in use has a slope, and no other
    column would lower the error."""
    rng = np.random.default_rng(4)
    for _ in range(20):
        a, b = rng.random((12, 40)) * (rng.random((12, 40)) < 0.3), rng.random(12) * 9
        x = packing.non_negative_fit(a, b)
        slope = a.T @ (b - a @ x)
        assert x.min() >= 0 and slope.max() < 1e-6 and np.abs(slope[x > 0]).max(initial=0) < 1e-6


def best_fit(lengths):
    """Sequences that plain best-fit packing needs, longest pieces first."""
    rooms, n = [], 0
    for length in sorted(lengths.tolist(), reverse=True):
        at = bisect.bisect_left(rooms, length)
        if at == len(rooms):
            n += 1
            bisect.insort(rooms, packing.CAPACITY - length)
        else:
            bisect.insort(rooms, rooms.pop(at) - length)
    return n


@pytest.mark.parametrize("low,high", [(1, 500), (1, 4097), (1000, 2100), (1300, 4097)])
def test_plan_places_every_piece_in_few_sequences(low, high):
    lengths = np.random.default_rng(low).integers(low, high, 20_000)
    counts = np.bincount(lengths, minlength=packing.CAPACITY + 1)
    plan = packing.Plan(counts)
    assert not plan.left.any() and (plan.placed == counts).all()
    assert plan.sequences <= 1.001 * best_fit(lengths)
    many = packing.Plan(counts * 10**6)
    assert len(many.slots) < 100_000
