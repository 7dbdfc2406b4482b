"""Tokeniser and n-gram vectors, and the plan shape of n-gram counting."""

from __future__ import annotations

from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from termstats.functions.text import hour_start, is_hashtag, is_mention, ngrams, tokens, utc_day
from termstats.operators.counts import ngram_counts, ngram_rows, split_words, word_counts

TOKEN_CASES = [
    ("a b  c", ["a", "b", "c"]),
    ("#Go #go #Go,", ["#Go", "#go", "#Go,"]),
    ("a\tb\nc\u000bd\f\r", ["a", "b", "c", "d"]),
    ("a\u00a0b c", ["a\u00a0b", "c"]),
    ("a \u2028", ["a", "\u2028"]),
    ("x\u3000y", ["x\u3000y"]),
    (" a b", ["", "a", "b"]),
    ("a b ", ["a", "b"]),
    ("\r\n a", ["", "a"]),
    ("", [""]),
    ("   ", []),
    ("\t\n", []),
    (None, []),
]

NGRAM_CASES = [
    ("a b c d e f", 5, ["a b c d e", "b c d e f"]),
    ("a b c d e", 5, ["a b c d e"]),
    ("a b c d", 5, []),
    ("a b c d ", 5, []),
    (" a b c d", 5, ["a b c d"]),
    (" a b c", 2, ["a", "a b", "b c"]),
    ("a a\n\na", 2, ["a a", "a a"]),
    (" a", 1, ["", "a"]),
    ("", 1, [""]),
    ("", 2, []),
    (None, 2, []),
]


def _texts(spark, values):
    return spark.createDataFrame([(i, v) for i, v in enumerate(values)], "id INT, text STRING")


def test_tokens(spark):
    df = _texts(spark, [t for t, _ in TOKEN_CASES])
    got = {r.id: r.t for r in df.select("id", tokens("text").alias("t")).collect()}
    for i, (_, want) in enumerate(TOKEN_CASES):
        assert got[i] == want, TOKEN_CASES[i]


def test_ngrams(spark):
    df = _texts(spark, [t for t, _, _ in NGRAM_CASES])
    for i, (_, n, want) in enumerate(NGRAM_CASES):
        row = df.where(F.col("id") == i).select(ngrams(tokens("text"), n).alias("g")).first()
        assert row.g == want, NGRAM_CASES[i]


def test_ngram_size_must_be_positive(spark):
    with pytest.raises(ValueError):
        ngrams(F.col("x"), 0)


def test_one_gram_rows_equal_split_words(spark):
    df = _texts(spark, [t for t, _ in TOKEN_CASES])
    assert sorted(r.term for r in ngram_rows(df, 1).collect()) == sorted(r.term for r in split_words(df).collect())


def test_counts_are_occurrences(spark):
    df = _texts(spark, ["go #Red go #Red", "go #Red go @ana", "#red #Blue, @ana #Blue", "#Blue", None])
    got = {r.term: r.cnt for r in word_counts(df).collect()}
    assert got == {"go": 4, "#Red": 3, "#Blue": 2, "@ana": 2, "#Blue,": 1, "#red": 1}
    grams = {r.term: r.cnt for r in ngram_counts(df, 3).collect()}
    assert grams == {
        "go #Red go": 2,
        "#Red go #Red": 1,
        "#Red go @ana": 1,
        "#red #Blue, @ana": 1,
        "#Blue, @ana #Blue": 1,
    }


def test_hashtag_and_mention_tests(spark):
    df = _texts(spark, ["#", "#a", "@", "@b:", "\u200f@c", "a#b"])
    rows = df.select("text", is_hashtag("text").alias("h"), is_mention("text").alias("m")).collect()
    got = {r.text: (r.h, r.m) for r in rows}
    assert got == {
        "#": (False, False),
        "#a": (True, False),
        "@": (False, False),
        "@b:": (False, True),
        "\u200f@c": (False, False),
        "a#b": (False, False),
    }


def test_utc_day_and_hour_ignore_session_zone(spark):
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        df = spark.sql("SELECT TIMESTAMP '2026-06-11 23:59:59.5 UTC' AS ts")
        row = df.select(utc_day("ts").cast("string").alias("d"), F.unix_micros(hour_start("ts")).alias("h")).first()
        assert row.d == "2026-06-11"
        expected = datetime(2026, 6, 11, 23, tzinfo=timezone.utc).timestamp()
        assert row.h == int(expected) * 1_000_000
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_ngram_plan_splits_each_text_once(spark):
    df = _texts(spark, ["a b c d e f"])
    plan = ngram_counts(df, 5)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("split(") == 1


def test_ngram_rows_match_vectors(spark):
    df = _texts(spark, [t for t, _, _ in NGRAM_CASES])
    for i, (_, n, want) in enumerate(NGRAM_CASES):
        got = [r.term for r in ngram_rows(df.where(F.col("id") == i), n).collect()]
        assert sorted(got) == sorted(want), NGRAM_CASES[i]
