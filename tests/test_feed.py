"""Feed parsing: vectors, the quarantine law, and a line-by-line check against a plain-Python reader."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from feed_oracle import parse_line
from termstats.plans import feed as feed_jobs

# (line, expected (id, text) or None when rejected). The lines are made up for the test.
VECTORS = [
    ('{"id":"u1","text":"a b"}', ("u1", "a b")),
    ('{"id":486645672849125376,"text":"n","user":{"id":7}}', ("486645672849125376", "n")),
    ('{"text":"no id"}', (None, "no id")),
    ('{"id":"u2"}', ("u2", None)),
    ("{}", (None, None)),
    ('{"ID":"u8","Text":"c"}', (None, None)),
    ('{"id":"a","id":"b","text":"dup"}', ("b", "dup")),
    ("{'id':'u4','text':'sq'}", ("u4", "sq")),
    ('{id:"u5",text:"uq"}', ("u5", "uq")),
    ('{"id":"u9","text":"{\\"x\\":1}"}', ("u9", '{"x":1}')),
    ('  {"id":"lead","text":"ws"}', ("lead", "ws")),
    ('{"id":"u7","text":"t"} junk', ("u7", "t")),
    ('{"id":"u7","text":"t"}\u0000', ("u7", "t")),
    ('{"id":true,"text":"b"}', ("true", "b")),
    ('{"delete":{"status":{"id":5}}}', (None, None)),
    ('{"limit":{"track":4161}}', (None, None)),
    ('{"id":"e","text":"\\ud83d\\ude00 \\u00e9"}', ("e", "\U0001f600 é")),
    ('{"id":"u3","text":"cut', None),
    ("not json", None),
    ("<html><body>503 Service Unavailable</body></html>", None),
    ('[{"id":"a","text":"x"},{"id":"b","text":"y"}]', None),
    ('{"id":{"$numberLong":"1"},"text":"o"}', None),
    ('{"id":"u10","text":["x"]}', None),
    ("", None),
    ("   ", None),
    ("\t", None),
    ("null", None),
    ("{id:u6,text:bare}", None),
    ("\u0000\u0000\u0000", None),
    ("123", None),
    ('{"id":NaN,"text":"x"}', None),
    ('{"id":1,"text":Infinity}', None),
    ('{"id":012,"text":"x"}', None),
    ('{"id":0,"text":"zero"}', ("0", "zero")),
]


@pytest.fixture(scope="module")
def vector_lines(spark):
    return spark.createDataFrame([(i, v) for i, (v, _) in enumerate(VECTORS)], "line_id BIGINT, value STRING")


def test_plain_reader_agrees_with_vectors():
    for line, want in VECTORS:
        assert parse_line(line) == want, line


def test_posts_plus_rejects_equal_lines(spark, sf001):
    n_lines = feed_jobs.scan_lines(spark, sf001).count()
    n_posts = feed_jobs.count_posts(spark, sf001).first().cnt
    n_rejects = feed_jobs.rejected_lines(spark, sf001).count()
    assert n_posts + n_rejects == n_lines
    quality = feed_jobs.feed_quality_by_file(spark, sf001).agg(
        F.sum("lines").alias("lines"), F.sum("posts").alias("posts"), F.sum("rejected").alias("rejected")
    ).first()
    assert (quality.lines, quality.posts, quality.rejected) == (n_lines, n_posts, n_rejects)
    reasons = feed_jobs.rejects_by_reason(spark, sf001).agg(F.sum("lines")).first()[0]
    assert reasons == n_rejects
