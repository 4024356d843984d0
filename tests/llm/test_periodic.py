import hashlib
import random

import numpy as np
import pytest

from loadgate.llm import periodic


def brute_runs(words, periods=4, shortest=6):
    """Every maximal stretch, period by period; the smallest period wins."""
    found, n = {}, len(words)
    for q in range(1, n // 2 + 1):
        i = 0
        while i + q < n:
            j = i
            while j + q < n and words[j] == words[j + q]:
                j += 1
            if j - i + q >= max(shortest, periods * q):
                found.setdefault((i, j - i + q), q)
            i = j + 1
    return sorted((start, length, q) for (start, length), q in found.items())


def thue_morse(n):
    return [bin(i).count("1") % 2 for i in range(n)]


def sequences():
    rnd = random.Random(3)
    yield from ([], [0], [0] * 5, [0] * 6, [0] * 100, [0, 1] * 40 + [0], thue_morse(256))
    yield [0, 0, 0, 0, 0, 0, 1] * 9 + [0] * 7
    fibonacci = [[0], [0, 1]]
    while len(fibonacci[-1]) < 200:
        fibonacci.append(fibonacci[-1] + fibonacci[-2])
    yield fibonacci[-1]
    for _ in range(250):
        n, kinds = rnd.randrange(1, 120), rnd.choice([1, 2, 3, 9])
        words = [rnd.randrange(kinds) for _ in range(n)]
        unit, at = words[: rnd.randrange(1, 20)], rnd.randrange(n)
        yield words[:at] + unit * rnd.randrange(1, 9) + words[at:]


@pytest.mark.parametrize("periods,shortest", [(4, 6), (2, 2), (3, 1)])
def test_runs_match_brute_force(periods, shortest):
    for words in sequences():
        catcher = periodic.RunCatcher(len(words) // periods)
        catcher.append(np.array(words, np.int64))
        got = [tuple(r) for r in catcher.runs(periods, shortest).tolist()]
        assert got == brute_runs(words, periods, shortest), words


def test_words_can_be_appended_in_any_portions():
    rnd = random.Random(8)
    for words in [thue_morse(90), [0, 1, 2] * 20 + [0, 0] * 9, [5] * 40]:
        whole = periodic.RunCatcher(len(words) // 2)
        whole.append(np.array(words))
        portions = periodic.RunCatcher(len(words) // 2)
        at = 0
        while at < len(words):
            step = rnd.choice([1, 1, 1, 7])
            portions.append(np.array(words[at : at + step]))
            at += step
        assert portions.runs(2, 2).tolist() == whole.runs(2, 2).tolist()


def expected(text):
    words = (text or "").encode().split()
    runs = brute_runs(words)
    dropped = {i for start, length, q in runs for i in range(start + q, start + length)}
    kept = b" ".join(w for i, w in enumerate(words) if i not in dropped)
    best = min(runs, key=lambda r: (-r[1] / r[2], r[0], r[2]), default=None)
    most = best + (1000 * best[1] // best[2],) if best else (None,) * 4
    lines = "".join(f"{a},{b},{c}\n" for a, b, c in runs)
    return (len(runs), *most, hashlib.sha256(lines.encode()).hexdigest(), hashlib.sha256(kept).hexdigest())


#: Made up: no words, odd spacing, marks that only some functions take for white space.
TEXTS = [
    None, "", " \t\n ", "one", "a a a a a", "a a a a a a", "a b " * 4, "x y a b a b a b a b a z",
    "no break " * 6, "a\x1cb " * 6 + "a\x1cb", "A a A a A a A a", "é\tè\v" * 5, "la " * 30000, "u v w x y z " * 900 + "end",
    "la la la la la la lo lo lo lo lo lo",
]


def test_odd_texts_and_repeated_rows(spark, monkeypatch):
    rows = [(i, t, "x") for i, t in enumerate(TEXTS)] + [(5, TEXTS[5], "y"), (None, "b b b b b b b", "z")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs string")
    short = [r for r in rows if len(r[1] or "") < 5000]
    got = periodic.run_digests(docs).collect()
    assert len(got) == len(rows)
    by_id = {}
    for row in got:
        assert by_id.setdefault(row[0], tuple(row[1:])) == tuple(row[1:])
    assert {i: by_id[i] for i, _, _ in short} == {i: expected(t) for i, t, _ in short}
    assert by_id[12][:5] == (1, 0, 30000, 1, 30_000_000)
    assert by_id[13][:5] == (1, 0, 5400, 6, 900_000)


def test_texts_are_searched_apart():
    texts = [[b"a"] * 5, [b"a"] * 5, [b"a"] * 6]
    found = list(periodic._search(texts, 4, 6))
    assert [runs.tolist() for runs, _ in found] == [[], [], [[0, 6, 1]]]


def test_corpus_matches_brute_force(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").where("n_chars < 2500")
    got = {r[0]: tuple(r[1:]) for r in periodic.run_digests(docs).collect()}
    assert got == {r.doc_id: expected(r.text) for r in docs.collect()}


def test_empty_table(spark):
    assert periodic.run_digests(spark.createDataFrame([], "doc_id long, text string")).collect() == []
