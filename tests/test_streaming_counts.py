"""Running counts over a stream equal the batch answers and survive restarts without double counting."""

from __future__ import annotations

import os
from datetime import datetime

from termstats.operators.counts import hashtag_counts, word_counts
from termstats.sources.tables import POSTS_SCHEMA
from termstats.streaming.jobs import (
    current_table,
    start_hourly_hashtags,
    start_top_phrases,
    start_top_phrases_per_hour,
    start_word_counts,
    stream_table,
)

# Posts made up for the test; the last file holds a post written days before the others.
FILES = [
    [("#a b #a", datetime(2026, 6, 11, 10, 5)), (" #a", datetime(2026, 6, 11, 11, 0))],
    [("b\tc #B", datetime(2026, 6, 11, 10, 59)), (None, datetime(2026, 6, 12, 0, 0))],
    [("#a #a, #", datetime(2026, 6, 9, 3, 0))],
]


def _write(spark, folder, i):
    rows = [(i * 10 + j, 1, "@u", t, "en", ts, ts, None) for j, (t, ts) in enumerate(FILES[i])]
    spark.createDataFrame(rows, POSTS_SCHEMA).coalesce(1).write.parquet(os.path.join(folder, f"f{i}"))


def _all(spark, folder):
    return spark.read.parquet(os.path.join(folder, "*"))


def test_word_counts_restart(spark, scratch):
    source, out, ck = (os.path.join(scratch, d) for d in ("src", "out", "ck"))
    _write(spark, source, 0)
    _write(spark, source, 1)
    start_word_counts(stream_table(spark, os.path.join(source, "*"), POSTS_SCHEMA), out, ck)
    start_word_counts(stream_table(spark, os.path.join(source, "*"), POSTS_SCHEMA), out, ck)
    _write(spark, source, 2)
    start_word_counts(stream_table(spark, os.path.join(source, "*"), POSTS_SCHEMA), out, ck)
    got = sorted(tuple(r) for r in current_table(spark, out, ["term"], ["cnt"], "term STRING, cnt BIGINT").collect())
    assert got == sorted(tuple(r) for r in word_counts(_all(spark, source)).collect())


def test_hourly_hashtags_include_late_posts(spark, scratch):
    source, out, ck = (os.path.join(scratch, d) for d in ("src", "out", "ck"))
    for i in range(3):
        _write(spark, source, i)
        start_hourly_hashtags(stream_table(spark, os.path.join(source, "*"), POSTS_SCHEMA), out, ck)
    got = current_table(spark, out, ["window_start", "term"], ["cnt"], "window_start TIMESTAMP, term STRING, cnt BIGINT")
    from termstats.functions.text import hour_start

    want = hashtag_counts(_all(spark, source).select("text", hour_start("created_at").alias("window_start")), by=["window_start"])
    assert sorted(tuple(r) for r in got.collect()) == sorted(tuple(r) for r in want.collect())


def test_top_phrases_ranking_refreshed(spark, scratch):
    source, out, ck = (os.path.join(scratch, d) for d in ("src", "out", "ck"))
    watch = spark.createDataFrame([(1, "t", "#a"), (2, "t", "#a"), (3, "t", "b"), (4, "t", "#none")], "entry_no BIGINT, list_name STRING, term STRING")
    _write(spark, source, 0)
    start_top_phrases(stream_table(spark, os.path.join(source, "*"), POSTS_SCHEMA), watch, out, ck, n=2)
    assert [tuple(r) for r in spark.read.parquet(f"{out}/ranking").orderBy("rank").collect()] == [(1, "#a", 3), (2, "#a", 3)]
    _write(spark, source, 1)
    _write(spark, source, 2)
    start_top_phrases(stream_table(spark, os.path.join(source, "*"), POSTS_SCHEMA), watch, out, ck, n=3)
    ranked = [tuple(r) for r in spark.read.parquet(f"{out}/ranking").orderBy("rank").collect()]
    assert ranked == [(1, "#a", 4), (2, "#a", 4), (3, "b", 2)]


def test_hourly_rankings_refreshed_by_late_posts(spark, scratch):
    source, out, ck = (os.path.join(scratch, d) for d in ("src", "out", "ck"))
    watch = spark.createDataFrame([(1, "t", "#a"), (2, "t", "b"), (3, "t", ""), (4, "t", "b")], "entry_no BIGINT, list_name STRING, term STRING")
    for i in range(3):
        _write(spark, source, i)
        start_top_phrases_per_hour(stream_table(spark, os.path.join(source, "*"), POSTS_SCHEMA), watch, out, ck, n=2)
    got = [(r.window_start, r["rank"], r.term, r.cnt) for r in spark.read.parquet(f"{out}/ranking").orderBy("window_start", "rank").collect()]
    assert got == [
        (datetime(2026, 6, 9, 3), 1, "#a", 1),
        (datetime(2026, 6, 11, 10), 1, "#a", 2),
        (datetime(2026, 6, 11, 10), 2, "b", 2),
        (datetime(2026, 6, 11, 11), 1, "", 1),
        (datetime(2026, 6, 11, 11), 2, "#a", 1),
    ]


def test_compaction_keeps_counts(spark, scratch):
    source, out, ck = (os.path.join(scratch, d) for d in ("src", "out", "ck"))
    for i in range(3):
        _write(spark, source, i)
    start_word_counts(stream_table(spark, os.path.join(source, "*"), POSTS_SCHEMA, max_bytes_per_trigger=1), out, ck, compact_every=1)
    assert sorted(os.listdir(os.path.join(out, "snapshots"))) == ["upto=000000000001", "upto=000000000002"]
    got = sorted(tuple(r) for r in current_table(spark, out, ["term"], ["cnt"], "term STRING, cnt BIGINT").collect())
    assert got == sorted(tuple(r) for r in word_counts(_all(spark, source)).collect())
