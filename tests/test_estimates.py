"""Approximate jobs stay within their stated error bounds of the exact answers."""

from __future__ import annotations

import math
import os

import pytest
from pyspark.sql import functions as F

from termstats.functions.text import token_count, tokens, utc_day
from termstats.operators.counts import split_words, word_counts
from termstats.plans import estimates
from termstats.sources.tables import read_posts, read_watch_terms


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, data_root):
    return os.path.join(data_root, request.param)


@pytest.fixture(scope="module")
def exact_counts(spark, tables):
    return {r.term: r.cnt for r in word_counts(read_posts(spark, tables, ["text"])).collect()}


def test_unique_authors_within_five_percent(spark, tables):
    est = estimates.approx_unique_authors(spark, tables).first().users
    exact = read_posts(spark, tables, ["user_id"]).where(F.col("user_id").isNotNull()).distinct().count()
    assert abs(est - exact) <= 0.05 * exact


def test_distinct_terms_per_day_within_five_percent(spark, tables):
    est = {r.day: r.terms for r in estimates.approx_distinct_terms_per_day(spark, tables).collect()}
    posts = read_posts(spark, tables, ["text", "created_at"]).select("text", utc_day("created_at").alias("day"))
    exact = {r.day: r.n for r in split_words(posts, keep=["day"]).groupBy("day").agg(F.countDistinct("term").alias("n")).collect()}
    assert est.keys() == exact.keys()
    for day, n in exact.items():
        assert abs(est[day] - n) <= 0.05 * n, day


def test_heavy_hitters_bounds(spark, tables, exact_counts):
    total = sum(exact_counts.values())
    got = {r.term: r.est_cnt for r in estimates.approx_top_words(spark, tables).collect()}
    for term, c in exact_counts.items():
        if c >= 0.001 * total:
            assert term in got, term
        if c < 0.0005 * total:
            assert term not in got, term
    for term, est in got.items():
        assert abs(est - exact_counts[term]) <= 0.0005 * total, term


def test_count_min_never_undercounts(spark, tables, exact_counts):
    total = sum(exact_counts.values())
    rows = estimates.approx_word_counts(spark, tables).collect()
    assert len(rows) == read_watch_terms(spark, tables).count()
    close = 0
    for r in rows:
        c = exact_counts.get(r.term, 0)
        assert r.est_cnt >= c, r.term
        close += r.est_cnt <= c + 0.001 * total
    assert close >= 0.99 * len(rows)


def test_length_quantiles_rank_error(spark, tables):
    got = {r.lang: r for r in estimates.approx_length_quantiles(spark, tables).collect()}
    posts = read_posts(spark, tables, ["text", "lang"]).where(F.col("text").isNotNull())
    lengths: dict = {}
    for r in posts.select("lang", token_count("text").alias("n")).collect():
        lengths.setdefault(r.lang, []).append(r.n)
    assert got.keys() == lengths.keys()
    for lang, values in lengths.items():
        values.sort()
        m = len(values)
        for name, q in (("p50", 0.5), ("p90", 0.9), ("p99", 0.99)):
            v = getattr(got[lang], name)
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and any(abs(rank - q * m) <= max(0.01 * m, 1) for rank in ranks), (lang, name)


def test_sampled_counts_are_scaled_sample_counts(spark, tables, exact_counts):
    rows = estimates.sampled_word_counts(spark, tables, seed=7).collect()
    assert rows
    for r in rows:
        assert r.est_cnt % 100 == 0 and r.term in exact_counts
        assert r.est_cnt <= 100 * exact_counts[r.term]


def test_count_min_shape():
    from termstats.operators.sketches import count_min_shape

    depth, width = count_min_shape(0.001, 0.01)
    assert width == math.ceil(math.e / 0.001) and depth == math.ceil(math.log(100))


def test_sample_accuracy_on_widespread_tokens(spark, data_root):
    """Estimates scatter around the exact counts as a row sample of this size must, and no more."""
    base = os.path.join(data_root, "sf0.1")
    rows = read_posts(spark, base, ["text"]).withColumn("row", F.monotonically_increasing_id())
    per_row = split_words(rows, keep=["row"]).groupBy("row", "term").count()
    found = per_row.groupBy("term").agg(F.count("*").alias("rows"), F.sum("count").alias("n"), F.sum(F.col("count") ** 2).alias("squares"), F.max("count").alias("most"))
    widespread = found.where("rows >= 10000").collect()
    assert widespread
    seeds = range(1, 11)
    estimates_by_seed = [{r.term: r.est_cnt for r in estimates.sampled_word_counts(spark, base, seed=s).collect()} for s in seeds]
    for r in widespread:
        deviation = (99 * r.squares) ** 0.5
        errors = [e.get(r.term, 0) - r.n for e in estimates_by_seed]
        # One very long text in the sample counts a hundredfold.
        assert max(map(abs, errors)) <= 3 * deviation + 100 * r.most, r.term
        assert abs(sum(errors) / len(errors)) <= 5 * deviation / len(errors) ** 0.5, r.term
