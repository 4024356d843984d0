"""Byte-pair encoding and decoding of whole texts.

A merge can only join two symbols whose bytes lie side by side inside some
vocabulary token.  Wherever two neighbouring bytes occur together in no token,
no merge can ever cross, so the text may be cut there: the fragments are
encoded independently and their ids concatenated.  Words repeat far more often
than texts do, so each worker remembers the ids of those it has seen.
"""

from __future__ import annotations

import json
import os
from array import array
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain
from operator import add

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.models import BPE

from loadgate.llm.common import give_back_memory
from loadgate.sources.tables import read_table

VOCABULARY = "word_bpe_49k.json"

#: White-space-free chunks of text that a worker remembers; only speed depends
#: on it.
REMEMBERED = 150_000

#: Texts that are encoded and decoded at once.
ROWS = 128

#: White space as str.split() sees it, but not as the vocabulary's patterns do.
SEPARATORS = "\x1c\x1d\x1e\x1f"


def read_vocabulary(path: str) -> str:
    """The tokenizer file's JSON text, to be sent to the executors."""
    with open(path, encoding="utf-8") as f:
        return f.read()


def byte_characters() -> dict[int, str]:
    """The printable character that stands for each byte in the vocabulary:
    itself where Latin-1 has a visible one, else the next from U+0100 on."""
    visible = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    hidden = iter(range(0x100, 0x200))
    return {b: chr(b if b in visible else next(hidden)) for b in range(256)}


class Encoder(dict):
    """Token ids by white-space-free chunk of text, filled as chunks are met."""

    def __init__(self, vocabulary: str):
        super().__init__()
        spec = json.loads(vocabulary)
        model = spec["model"]
        merges = [tuple(m) for m in model["merges"]]
        self.normalizer = Tokenizer.from_str(vocabulary).normalizer
        self.inner = BPE(vocab=model["vocab"], merges=merges)
        self.last = BPE(
            vocab=model["vocab"], merges=merges, end_of_word_suffix=model["end_of_word_suffix"]
        )
        self.joined = {t[i : i + 2] for t in model["vocab"] for i in range(len(t) - 1)}
        self.characters = byte_characters()
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.special_pattern = regex.compile(
            "(" + "|".join(map(regex.escape, self.special)) + ")" if self.special else "(?!)"
        )
        self.word_pattern = regex.compile(
            spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        )

    def chunks(self, text: str) -> list[str]:
        if any(c in text for c in SEPARATORS):
            return [c for c in regex.split(r"[^\S\x1c-\x1f]+", text) if c]
        return text.split()

    def encode(self, text: str):
        """The ids of ``text``, one after the other."""
        if len(self) > REMEMBERED:
            self.clear()
        return chain.from_iterable(map(self.__getitem__, self.chunks(text)))

    def __missing__(self, chunk: str) -> tuple[int, ...]:
        ids: list[int] = []
        marked = any(name in chunk for name in self.special)
        for part in self.special_pattern.split(chunk) if marked else (chunk,):
            if part in self.special:
                ids.append(self.special[part])
            elif part:
                plain = part.lower() if part.isascii() else self.normalizer.normalize_str(part)
                one_word = plain.isascii() and plain.isalpha()
                for word in (plain,) if one_word else self.word_pattern.findall(plain):
                    known = self.get(word)
                    if known is None:
                        self[word] = known = self.word(word)
                    ids += known
        self[chunk] = found = tuple(ids)
        return found

    def word(self, word: str) -> tuple[int, ...]:
        """Cut where no token joins the neighbouring bytes; encode each part."""
        symbols = word if word.isascii() and word.isprintable() else word.encode().decode("latin-1").translate(self.characters)
        fragments, start = [], 0
        if not self.joined.issuperset(map(add, symbols, symbols[1:])):
            for i in range(1, len(symbols)):
                if symbols[i - 1 : i + 1] not in self.joined:
                    fragments.append(self.inner.tokenize(symbols[start:i]))
                    start = i
        fragments.append(self.last.tokenize(symbols[start:]))
        return tuple([token.id for fragment in fragments for token in fragment])


@lru_cache(maxsize=1)
def encoder(vocabulary: str) -> Encoder:
    """A worker's encoder, kept from task to task."""
    return Encoder(vocabulary)


def encode_texts(texts: pa.Array, vocabulary: str) -> pa.Array:
    """Token ids of each text; none for null and empty ones."""
    ids, ends = array("i"), [0]
    known = encoder(vocabulary)  # once, as finding it compares whole vocabularies
    for text in texts:
        ids.extend(known.encode(text.as_py() or ""))
        ends.append(len(ids))
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(ids, "i4")))


@lru_cache(maxsize=1)
def token_names(vocabulary: str) -> pa.Array:
    """The token of each id, null where there is none."""
    spec = json.loads(vocabulary)
    names = {i: token for token, i in spec["model"]["vocab"].items()}
    names |= {t["id"]: t["content"] for t in spec["added_tokens"]}
    return pa.array([names.get(i) for i in range(max(names) + 1)], pa.string())


def decode_ids(lists: pa.Array, vocabulary: str) -> pa.Array:
    """The text of each list of ids, special tokens included.

    The vocabulary has no decoder of its own, so tokens are joined by a space.
    Null gives null, an empty list an empty text; ids outside the vocabulary
    are left out.
    """
    tokens = token_names(vocabulary)
    known = np.append(tokens.is_valid().to_numpy(zero_copy_only=False), False)
    flat = lists.flatten().to_numpy(zero_copy_only=False)
    lengths = pc.fill_null(pc.list_value_length(lists), 0).to_numpy(zero_copy_only=False)
    inside = known[np.where((flat >= 0) & (flat < len(tokens)), flat, len(tokens)).astype("i4")]
    kept = np.concatenate(([0], np.cumsum(inside)))[np.concatenate(([0], np.cumsum(lengths)))]
    texts = tokens.take(pa.array(flat[inside].astype("i4")))
    joined = pc.binary_join(pa.ListArray.from_arrays(pa.array(kept, pa.int32()), texts), " ")
    return pc.if_else(lists.is_valid(), joined, None)


def encode_documents(docs: DataFrame, vocabulary: str) -> DataFrame:
    """Encode each document's whole text and decode the ids again.

    ``vocabulary`` is the tokenizer file's JSON text.  The ids equal those that
    the file gives without added special tokens; special tokens spelled out in a
    text are recognised.  Returns doc_id, token_ids and decoded; other columns
    are ignored, repeated rows are answered one by one, null texts count as
    empty, an empty table gives an empty result.
    """

    def round_trip(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), ROWS):  # small results leave the worker at once
                part = batch.slice(start, ROWS)
                ids = encode_texts(part["text"], vocabulary)
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"], ids, decode_ids(ids, vocabulary)], ["doc_id", "token_ids", "decoded"]
                )
            give_back_memory()

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        round_trip, f"doc_id {id_type}, token_ids array<int>, decoded string"
    )


def token_digests(docs: DataFrame, vocabulary_path: str | None = None) -> DataFrame:
    """Per document: its token count, and digests of its ids and decoded text,
    by which two runs or two encoders can be compared without the tokens.

    ``vocabulary_path`` defaults to the word vocabulary in TOKENIZER_DIR.
    """
    path = vocabulary_path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
    result = encode_documents(docs, read_vocabulary(path))
    return result.select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode and decode the whole ``documents`` table; see ``token_digests``."""
    return token_digests(read_table(spark, tables_dir, "documents"))
