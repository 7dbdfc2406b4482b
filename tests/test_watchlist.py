"""Watch-list matching on a small hand-made corpus with duplicate, blank, spaced and unmatched entries."""

from __future__ import annotations

import pytest

from termstats.operators import matching as M
from termstats.operators.counts import word_counts
from termstats.operators.ranking import sort_by_count, top_n, top_n_per_group

# Posts and watch entries made up for the test.
POSTS = [
    (1, "go #Red go #Red"),
    (2, "go #Red go @ana"),
    (3, "#red #Blue, @ana #Blue"),
    (4, "#Blue"),
    (5, None),
    (5, " lead"),
]
WATCH = [
    (1, "tags", "#Red"),
    (2, "tags", "#Red"),
    (3, "tags", "#Blue"),
    (4, "people", "@ana"),
    (5, "tags", "go #Red"),
    (6, "tags", "#Green"),
    (7, "words", ""),
    (8, "people", "\u200f@ana"),
    (9, "tags", "#BLUE,"),
]


@pytest.fixture(scope="module")
def posts(spark):
    return spark.createDataFrame(POSTS, "post_id BIGINT, text STRING")


@pytest.fixture(scope="module")
def watch(spark):
    return spark.createDataFrame(WATCH, "entry_no BIGINT, list_name STRING, term STRING")


def test_match_phrases_keeps_duplicates_and_blank(posts, watch):
    got = sorted((r.term, r.cnt) for r in M.match_phrases(M.watch_term_counts(posts, watch), watch).collect())
    assert got == sorted([("#Red", 3), ("#Red", 3), ("#Blue", 2), ("@ana", 2), ("", 1)])


def test_match_from_full_counts_equals_filtered_counts(posts, watch):
    full = M.match_phrases(word_counts(posts), watch).select("term", "cnt")
    filtered = M.match_phrases(M.watch_term_counts(posts, watch), watch).select("term", "cnt")
    assert sorted(full.collect()) == sorted(filtered.collect())


def test_top_and_sort_break_ties_on_term(posts, watch):
    matched = M.match_phrases(M.watch_term_counts(posts, watch), watch).select("term", "cnt")
    assert [tuple(r) for r in top_n(matched, 3).collect()] == [(1, "#Red", 3), (2, "#Red", 3), (3, "#Blue", 2)]
    ranks = [tuple(r) for r in sort_by_count(matched).orderBy("rank").collect()]
    assert ranks == [(1, "#Red", 3), (2, "#Red", 3), (3, "#Blue", 2), (4, "@ana", 2), (5, "", 1)]


def test_top_per_list(posts, watch):
    matched = M.match_phrases(M.watch_term_counts(posts, watch), watch).select("list_name", "term", "cnt")
    got = sorted(tuple(r) for r in top_n_per_group(matched, ["list_name"], 2).collect())
    assert got == [("people", 1, "@ana", 2), ("tags", 1, "#Red", 3), ("tags", 2, "#Red", 3), ("words", 1, "", 1)]


def test_unmatched_and_post_counts(posts, watch):
    unmatched = sorted(r.entry_no for r in M.unmatched_phrases(posts, watch).collect())
    assert unmatched == [5, 6, 8, 9]
    counts = {r.term: r.posts for r in M.phrase_post_counts(posts, watch).collect()}
    assert counts == {"#Red": 2, "#Blue": 2, "@ana": 2, "go #Red": 0, "#Green": 0, "": 1, "\u200f@ana": 0, "#BLUE,": 0}


def test_duplicates(watch):
    assert [tuple(r) for r in M.watch_list_duplicates(watch).collect()] == [("#Red", 2, 1)]


def test_cooccurrence_counts_posts_once(spark, watch):
    posts = spark.createDataFrame(
        [(1, "#Red @ana #Red"), (1, "#Red @ana"), (2, "@ana #Blue #Red"), (3, "#Red"), (4, "#Red\t@ana")],
        "post_id BIGINT, text STRING",
    )
    got = sorted(tuple(r) for r in M.phrase_cooccurrence(posts, watch).collect())
    assert got == [("#Blue", "#Red", 1), ("#Blue", "@ana", 1), ("#Red", "@ana", 3)]


def test_normalized_matching(spark):
    posts = spark.createDataFrame(
        [(1, "\u00c9t\u00e9 e\u0301te\u0301 \u00c9T\u00c9, \u200f@Ana @ana! x"), (2, "\u00e9t\u00e9")], "post_id BIGINT, text STRING"
    )
    watch = spark.createDataFrame(
        [(1, "w", "été"), (2, "w", "\u200f@ana"), (3, "w", ",,"), (4, "w", "zzz")], "entry_no BIGINT, list_name STRING, term STRING"
    )
    got = sorted(tuple(r) for r in M.phrase_matches_normalized(word_counts(posts), watch).collect())
    assert got == [(1, "été", 4), (2, "\u200f@ana", 2), (4, "zzz", 0)]


def test_daily_trend_uses_calendar_day(spark):
    from pyspark.sql import functions as F

    posts = spark.createDataFrame(
        [("#Red #Red", "2026-06-11"), ("#Red", "2026-06-12"), ("#Red", "2026-06-14")], "text STRING, day STRING"
    ).withColumn("day", F.to_date("day"))
    watch = spark.createDataFrame([(1, "t", "#Red"), (2, "t", "#Red")], "entry_no BIGINT, list_name STRING, term STRING")
    got = sorted((str(r.day), r.cnt, r.prev_cnt, r.change) for r in M.phrase_daily_trend(posts, watch).collect())
    assert got == [("2026-06-11", 2, 0, 2), ("2026-06-12", 1, 2, -1), ("2026-06-14", 1, 0, 1)]


def test_global_rank_over_many_partitions(spark):
    from pyspark.sql import functions as F

    from termstats.operators.ranking import global_rank

    rows = [(f"t{i % 37}", (i * 7919) % 101) for i in range(2000)]
    df = spark.createDataFrame(rows, "term STRING, cnt BIGINT").repartition(9)
    got = [tuple(r) for r in global_rank(df, [F.col("cnt").desc(), F.col("term").asc()]).orderBy("rank").collect()]
    want = sorted(rows, key=lambda r: (-r[1], r[0]))
    assert [r[0] for r in got] == list(range(1, len(rows) + 1))
    assert [(t, c) for _, t, c in got] == want
