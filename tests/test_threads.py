"""Reply threads equal those that a plain union-find gives."""

from __future__ import annotations

from collections import Counter

from termstats.operators.threads import reply_threads
from termstats.plans.conversations import reply_threads as archive_threads
from termstats.sources.tables import read_posts

SCHEMA = "post_id BIGINT, reply_to_id BIGINT"


def _threads(rows):
    root = {}

    def find(x):
        root.setdefault(x, x)
        while root[x] != x:
            root[x] = root[root[x]]
            x = root[x]
        return x

    for post, parent in rows:
        find(post)
        if parent is not None:
            root[find(post)] = find(parent)
    posts = {post for post, _ in rows}
    least, size = {}, Counter(find(p) for p in posts)
    for p in sorted(posts, reverse=True):
        least[find(p)] = p
    return sorted((p, least[find(p)], size[find(p)]) for p in posts)


def _got(df):
    return sorted(tuple(r) for r in df.collect())


def test_chains_circles_and_absent_parents(spark):
    rows = [(i + 1, i) for i in range(10, 40)]  # a chain whose first post is absent
    rows += [(101, 5), (102, 5), (102, 5), (102, 200), (200, None)]  # an absent parent, copies that disagree
    rows += [(300, 300), (301, 302), (302, 303), (303, 301), (400, None), (-7, 400)]  # itself, a circle, a lone reply
    assert _got(reply_threads(spark.createDataFrame(rows, SCHEMA))) == _threads(rows)


def test_empty_archive(spark):
    assert _got(reply_threads(spark.createDataFrame([], SCHEMA))) == []


def test_whole_archive(spark, sf001):
    rows = [tuple(r) for r in read_posts(spark, sf001, ["post_id", "reply_to_id"]).collect()]
    assert _got(archive_threads(spark, sf001)) == _threads(rows)
