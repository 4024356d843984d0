import corpus_pipeline
from loadgate.llm import secret_scan


def test_every_stage_takes_effect(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    counts = [docs.count()]
    for name, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, sf001).cache()
        counts.append(docs.count())
        if name != "encoding":
            assert docs.columns == corpus_pipeline.COLUMNS
        if name == "secrets":
            assert secret_scan.scan_documents(docs).where("n_assign + n_access + n_hex > 0").isEmpty()
    all_docs, clean, distinct, redacted, mixed, encoded = counts
    assert all_docs > clean > distinct == redacted > mixed == encoded > 0.5 * redacted
    assert docs.select("doc_id").distinct().count() == encoded


def test_empty_and_null_rows(spark, sf001):
    schema = "doc_id long, text string, lang string, source string, n_chars long, item int"
    for rows, expected in (([], 0), ([(1, None, None, None, None, 1), (2, "a few words", "en", None, 11, 1)], 1)):
        docs = spark.createDataFrame(rows, schema)
        for _, stage in corpus_pipeline.STAGES:
            docs = stage(spark, docs, sf001)
        assert docs.count() == expected


def test_repeated_and_missing_ids(spark, sf001):
    text = {k: " ".join(f"{k}{i}" for i in range(n)) for k, n in zip("abcdefg", (300, 20, 400, 150, 90, 200, 30))}
    keys = [(1, "a"), (1, "a"), (1, "a"), (3, "a"), (2, "b"), (2, "c"), (4, "c"), (5, "a"), (5, "d"), (None, "e"), (None, "f"), (6, "g")]
    rows = [(i, text[k], k, "s", len(text[k])) for i, k in keys]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")

    distinct = corpus_pipeline.drop_near_copies(spark, docs, sf001).collect()
    kept = [(1, "a"), (2, "b"), (2, "c"), (5, "d"), (6, "g"), (None, "e"), (None, "f")]
    assert sorted(((r.doc_id, r.lang) for r in distinct), key=str) == sorted(kept, key=str)

    # One source gives all its words once before any twice, so every row is in the mix.
    mixed = corpus_pipeline.mix_sources(spark, docs, sf001).collect()
    assert sorted(((r.doc_id, r.lang) for r in mixed), key=str) == sorted(keys, key=str)
    for r in mixed:
        words = r.text.split()
        assert set(words) == set(text[r.lang].split()) and len(words) <= 2 * len(set(words))
        assert r.n_chars == len(r.text)
