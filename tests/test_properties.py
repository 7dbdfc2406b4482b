"""Properties: tokeniser parity on generated texts, count laws, and results independent of partitioning."""

from __future__ import annotations

import collections

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from termstats.functions.text import tokens
from termstats.operators.counts import ngram_counts, ngram_rows, split_words, word_counts
from termstats.operators.stats import corpus_totals
from text_oracle import ngrams as plain_ngrams
from text_oracle import tokens as plain_tokens

# Characters that stress the tokeniser: every ASCII whitespace, the non-splitting
# separators, a combining accent, hashtag and mention marks and a few letters.
ALPHABET = [" ", "\t", "\n", "\x0b", "\x0c", "\r", "\u00a0", "\u2028", "\u3000", "\u0301", "\u200f", "#", "@", ",", "a", "b", "\u00e9"]
TEXTS = st.one_of(st.none(), st.text(alphabet=st.sampled_from(ALPHABET), max_size=14))


@settings(max_examples=6, deadline=None, derandomize=True, suppress_health_check=list(HealthCheck))
@given(st.lists(TEXTS, min_size=40, max_size=40))
def test_tokens_and_ngrams_match_plain_python(spark, texts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "id INT, text STRING")
    got = {r.id: r.t for r in df.select("id", tokens("text").alias("t")).collect()}
    for i, t in enumerate(texts):
        assert got[i] == plain_tokens(t), repr(t)
    for n in (1, 2, 3):
        want = collections.Counter(g for t in texts for g in plain_ngrams(plain_tokens(t), n))
        assert collections.Counter(r.term for r in ngram_rows(df, n).collect()) == want


def test_count_laws(spark, sf001):
    posts = spark.read.parquet(f"{sf001}/posts.parquet").select("text")
    totals = corpus_totals(posts).first()
    words = word_counts(posts).agg(F.count(F.lit(1)).alias("terms"), F.sum("cnt").alias("tokens")).first()
    grams = ngram_counts(posts, 5).agg(F.sum("cnt")).first()[0]
    assert (words.terms, words.tokens) == (totals.terms, totals.tokens)
    assert grams == totals.fivegrams
    assert split_words(posts).count() == totals.tokens


def test_partitioning_never_changes_counts(spark, sf001):
    posts = spark.read.parquet(f"{sf001}/posts.parquet").select("text")
    base = sorted(word_counts(posts).collect())
    for n in (1, 3, 17):
        assert sorted(word_counts(posts.repartition(n)).collect()) == base
    assert sorted(ngram_counts(posts.repartition(5), 3).collect()) == sorted(ngram_counts(posts, 3).collect())
