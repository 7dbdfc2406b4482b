"""Table reading: column pruning, and no shuffle before a job's own work."""

from __future__ import annotations

import pytest

from termstats.plans import corpus, feed, watchlist
from termstats.sources.tables import read_posts
from termstats.streaming import jobs


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_reader_prunes_columns(spark, sf001):
    assert "ReadSchema: struct<text:string>" in _plan(read_posts(spark, sf001, ["text"]))


@pytest.mark.parametrize("job", [corpus.word_counts, corpus.split_words, feed.parse_posts, watchlist.match_phrases])
def test_no_round_robin_shuffle(spark, sf001, job):
    assert "RoundRobin" not in _plan(job(spark, sf001))


def test_streams_read_tables_stored_as_folders(spark, sf0001, scratch, monkeypatch):
    """Each streaming job equals its batch job on tables of several files, over several micro-batches."""
    for name in ("posts", "post_lines", "watch_terms"):
        spark.read.parquet(f"{sf0001}/{name}.parquet").repartition(3).write.parquet(f"{scratch}/{name}.parquet")
    monkeypatch.setattr(jobs.stream_table, "__defaults__", (1000,))
    rows = lambda df: sorted(map(tuple, df.collect()), key=repr)
    assert rows(jobs.streaming_word_counts(spark, scratch)) == rows(corpus.word_counts(spark, sf0001))
    assert rows(jobs.streaming_hourly_hashtags(spark, scratch)) == rows(corpus.hourly_hashtag_counts(spark, sf0001))
    assert rows(jobs.streaming_top_phrases(spark, scratch)) == rows(watchlist.top_phrase_ranking(spark, sf0001))
    assert rows(jobs.streaming_ingest_posts(spark, scratch)) == rows(feed.parse_posts(spark, sf0001))
