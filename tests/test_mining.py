"""Frequent phrase mining equals a brute-force count of every n-gram of every length."""

from __future__ import annotations

import collections
import random

from termstats.operators.mining import frequent_phrases
from text_oracle import tokens


def _brute_force(texts, threshold):
    counts = collections.Counter()
    for text in texts:
        toks = tokens(text)
        for n in range(1, len(toks) + 1):
            for i in range(len(toks) - n + 1):
                counts[(n, " ".join(t for t in toks[i : i + n] if t != ""))] += 1
    return {k: v for k, v in counts.items() if v > threshold}


def test_matches_brute_force(spark):
    rng = random.Random(3)
    words = ["a", "b", "c", "#x", "@y"]
    # Made-up texts: random short sentences, repeated templates, a leading space and empties.
    texts = [" ".join(rng.choice(words) for _ in range(rng.randint(0, 9))) for _ in range(300)]
    texts += ["go team go team go"] * 5 + [" a b c", "", "   ", None, "a\tb\nc"]
    df = spark.createDataFrame([(t,) for t in texts], "text STRING")
    got = {(r.n, r.term): r.cnt for r in frequent_phrases(df, 4).collect()}
    assert got == _brute_force(texts, 4)


def test_leading_empty_token_gives_same_string_under_two_lengths(spark):
    df = spark.createDataFrame([(" a",)] * 3 + [("a",)] * 2, "text STRING")
    got = sorted((r.n, r.term, r.cnt) for r in frequent_phrases(df, 2).collect())
    assert got == [(1, "", 3), (1, "a", 5), (2, "a", 3)]


def test_archive_phrases_match_plain_counts(spark, sf001):
    import collections

    from text_oracle import ngrams

    texts = [r.text for r in spark.read.parquet(f"{sf001}/posts.parquet").select("text").collect()]
    got = {(r.n, r.term): r.cnt for r in frequent_phrases(spark.read.parquet(f"{sf001}/posts.parquet"), 100).collect()}
    top = max(n for n, _ in got)
    want = {}
    for n in range(1, top + 2):
        counts = collections.Counter(g for t in texts for g in ngrams(tokens(t), n))
        want.update({(n, g): c for g, c in counts.items() if c > 100})
    assert got == want
