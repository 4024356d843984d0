import hashlib
import os

import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from loadgate.llm import bpe

PATH = os.path.join(os.environ["TOKENIZER_DIR"], bpe.VOCABULARY)

#: Made up: odd spacing, marks, special tokens spelled out, other scripts.
TEXTS = [
    None, "", " ", "Thing and\tother  things!!", "it's they'll 'S x'd", "a<|endoftext|>b <|ENDOFTEXT|>",
    "<|startoftext|><|endoftext|> été ΣΟΣ İstanbul", "漢字仮名 한글 \U0001f600\U0001f600",
    "a\x1cb\x1d c\x00d", "́ lone mark", "x" * 3000, "</w> </w>< /w> w</w>", "12345 1½ ٣", "word " * 5000,
]


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(PATH)


def expected(library, text):
    ids = library.encode(text or "", add_special_tokens=False).ids
    back = library.decode(ids, skip_special_tokens=False)
    digest = lambda s: hashlib.sha256(s.encode()).hexdigest()
    return len(ids), digest(" ".join(map(str, ids))), digest(back)


def test_odd_texts_match_the_tokenizer_library(spark, library):
    docs = spark.createDataFrame(
        [(i, t, "x") for i, t in enumerate(TEXTS)], "doc_id long, text string, token_ids string"
    )
    got = {r[0]: tuple(r[1:]) for r in bpe.token_digests(docs, PATH).collect()}
    assert got == {i: expected(library, t) for i, t in enumerate(TEXTS)}


def test_corpus_matches_the_tokenizer_library(spark, sf001, library):
    got = {r[0]: tuple(r[1:]) for r in bpe.document_tokens(spark, sf001).collect()}
    rows = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text").collect()
    assert got == {d: expected(library, t) for d, t in rows}


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert bpe.token_digests(docs, PATH).collect() == []


def test_unknown_ids_are_left_out():
    ids = pa.array([[320, -1, 10**6, None, 49407], None, []], pa.list_(pa.int32()))
    got = bpe.decode_ids(ids, bpe.read_vocabulary(PATH)).to_pylist()
    assert got == ["a</w> <|endoftext|>", None, ""]
