"""Feed jobs against brute-force answers from the plain-Python reader and tokeniser."""

from __future__ import annotations

import collections
import os

import pytest

from feed_oracle import parse_line
from text_oracle import ngrams, tokens
from termstats.operators.counts import filter_frequent, word_counts
from termstats.plans import feed
from termstats.plans.feed import feed_posts


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, data_root):
    return os.path.join(data_root, request.param)


@pytest.fixture(scope="module")
def plain(spark, tables):
    lines = spark.read.parquet(f"{tables}/post_lines.parquet").collect()
    posts = [(r.line_id, r.file_name, parse_line(r.value), r.value) for r in lines]
    return posts


def _accepted(plain):
    return [p for _, _, p, _ in plain if p is not None]


def test_count_ids_and_extract(spark, tables, plain):
    accepted = _accepted(plain)
    assert feed.count_posts(spark, tables).first().cnt == len(accepted)
    assert sorted(feed.extract_ids(spark, tables).collect(), key=repr) == sorted(
        [(i,) for i, _ in accepted], key=repr
    )
    got = collections.Counter(r.id for r in feed.unique_ids(spark, tables).collect())
    assert got == collections.Counter(set(i for i, _ in accepted))


def test_common_words_threshold(spark, tables, plain):
    counts = collections.Counter(t for _, text in _accepted(plain) for t in tokens(text))
    got = {r.term: r.cnt for r in filter_frequent(word_counts(feed_posts(spark, tables)), 100).collect()}
    assert got == {t: c for t, c in counts.items() if c > 100}
    assert {r.term: r.cnt for r in feed.common_words(spark, tables).collect()} == {
        t: c for t, c in counts.items() if c > 1000
    }


def test_quality_by_file(spark, tables, plain):
    want = collections.defaultdict(lambda: [0, 0, 0, 0])
    for _, name, post, value in plain:
        w = want[name]
        w[0] += 1
        w[1] += post is not None
        w[2] += post is None
        w[3] += value.strip(" \t\n\x0b\x0c\r") == ""
    got = {r.file_name: [r.lines, r.posts, r.rejected, r.blank] for r in feed.feed_quality_by_file(spark, tables).collect()}
    assert got == dict(want)
