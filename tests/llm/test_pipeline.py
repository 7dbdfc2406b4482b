"""Each stage of the pipeline by itself, and the whole."""

from __future__ import annotations

import pytest

import corpus_pipeline as pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def _documents(spark, texts, lang=None):
    return spark.createDataFrame([(k, t, lang, "web", len(t or "")) for k, t in enumerate(texts)], SCHEMA)


def _kept(df):
    return sorted(r.doc_id for r in df.select("doc_id").collect())


@pytest.fixture()
def benchmark(spark, scratch):
    items = [(1, "Paris"), (2, "who painted the ceiling of the old chapel in the summer of 1511 and for whom"), (3, None), (4, "?")]
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    return scratch


def test_unlabelled_documents_stay(spark):
    docs = _documents(spark, ["A text about trains.", None, "", "123 !!", "Ещё один текст."])
    assert _kept(pipeline.known_language(spark, docs, "")) == [0, 4]


def test_short_benchmark_items_count_as_whole_lines(spark, benchmark):
    texts = ["She lives in Paris now.", "Name the capital.\nParis!\nNext question", "PARIS", None, "", "nothing here"]
    texts += ["Quiz: Who painted the ceiling of the old chapel in the summer of 1511, and for whom?"]
    assert _kept(pipeline.without_benchmarks(spark, _documents(spark, texts), benchmark)) == [0, 3, 4, 5]


def test_one_of_each_group_of_copies_stays(spark):
    text = " ".join(f"w{k}" for k in range(80))
    docs = _documents(spark, [text, text, text.replace("w70", "x"), "another text of its own", None, None])
    assert _kept(pipeline.one_of_near_duplicates(spark, docs, "")) == [0, 3, 4, 5]


def test_secrets_are_replaced_and_all_rows_stay(spark):
    # A credential made up for the test.
    docs = _documents(spark, ["my password = hunter2hunter2", "clean", None])
    cleaned = pipeline.without_secrets(spark, docs, "")
    assert cleaned.columns == docs.columns
    assert sorted(((r.doc_id, r.text) for r in cleaned.collect())) == [(0, "my [secret]"), (1, "clean"), (2, None)]


def test_stages_cope_with_empty_tables(spark, benchmark):
    for name, stage in pipeline.STAGES:
        assert stage(spark, _documents(spark, []), benchmark).count() == 0, name


def test_whole_run(spark, benchmark):
    words = lambda k: " ".join(f"word{k}x{i}" for i in range(60))
    rows = [(0, words(0), "en", "web", 1), (1, words(0), "en", "web", 1), (2, "Paris", None, "web", 1), (3, words(3), None, "web", 1), (4, None, None, None, None)]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{benchmark}/documents.parquet")
    found = pipeline.run(spark, benchmark)
    assert _kept(found) == [0, 3] and all(r.n_tokens > 0 for r in found.collect())
