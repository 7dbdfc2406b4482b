"""Term occurrence counts.

Counting is ``explode`` of a per-row array followed by ``groupBy(...).count()``.
Spark plans that as a partial (map-side) aggregate before the shuffle and a final
aggregate after it, so a very frequent term - the skewed case - is collapsed to one
row per task before anything crosses the network.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termstats.functions.text import is_hashtag, is_mention, ngram_text, ngram_windows, tokens
from termstats.operators.parts import deal_texts


def split_words(posts: DataFrame, text_col: str = "text", keep: Sequence[str] = ()) -> DataFrame:
    """One row per token occurrence: ``term`` plus any ``keep`` columns."""
    return posts.select(*keep, F.explode(tokens(text_col)).alias("term"))


def distinct_words(posts: DataFrame, text_col: str = "text", keep: Sequence[str] = ()) -> DataFrame:
    """One row per distinct token of each row: ``term`` plus any ``keep`` columns.

    De-duplicating inside the row, before the explode, means a word used many
    times in one text produces one row, not one per use.
    """
    return posts.select(*keep, F.explode(F.array_distinct(tokens(text_col))).alias("term"))


def ngram_rows(posts: DataFrame, n: int, text_col: str = "text", keep: Sequence[str] = ()) -> DataFrame:
    """One row per n-gram occurrence: ``term`` plus any ``keep`` columns.

    The tokens are selected first, the windows of ``n`` tokens are generated with
    ``inline`` and each is joined into a string in compiled code; the optimized plan
    splits each text exactly once.
    """
    if n == 1:
        return split_words(posts, text_col, keep)
    with_tokens = posts.select(*keep, tokens(text_col).alias("_tokens"))
    windows = with_tokens.select(*keep, F.inline(ngram_windows(F.col("_tokens"), n)))
    slots = [F.col(f"t{k}") for k in range(n)]
    return windows.select(*keep, ngram_text(slots).alias("term"))


def count_terms(terms: DataFrame, term_col: str = "term", by: Sequence[str] = ()) -> DataFrame:
    """Occurrences of each distinct value of ``term_col`` (null is one group): ``term, cnt``."""
    return terms.groupBy(*by, F.col(term_col).alias("term")).agg(F.count(F.lit(1)).alias("cnt"))


def word_counts(posts: DataFrame, text_col: str = "text", by: Sequence[str] = ()) -> DataFrame:
    """Corpus word frequencies: one row per distinct token (per ``by`` group) with its occurrences."""
    return count_terms(split_words(posts, text_col, keep=by), by=by)


def ngram_counts(posts: DataFrame, n: int = 5, text_col: str = "text", by: Sequence[str] = ()) -> DataFrame:
    """Corpus n-gram frequencies: one row per distinct n-gram with its occurrences.

    Most n-grams are rare, so a task holds nearly as many as its texts have words. The texts are
    dealt into parts of bounded length first, which bounds the memory of a task.
    """
    texts = deal_texts(posts.select(*dict.fromkeys([text_col, *by])), text_col)
    return count_terms(ngram_rows(texts, n, text_col, keep=by), by=by)


def filter_frequent(counts: DataFrame, threshold: int, cnt_col: str = "cnt") -> DataFrame:
    """Counts strictly above ``threshold`` (a count equal to it is dropped)."""
    return counts.where(F.col(cnt_col) > F.lit(threshold))


def hashtag_counts(posts: DataFrame, text_col: str = "text", by: Sequence[str] = ()) -> DataFrame:
    """Occurrences of each hashtag token, exactly as written."""
    return count_terms(split_words(posts, text_col, keep=by).where(is_hashtag("term")), by=by)


def mention_counts(posts: DataFrame, text_col: str = "text", by: Sequence[str] = ()) -> DataFrame:
    """Occurrences of each mention token, exactly as written."""
    return count_terms(split_words(posts, text_col, keep=by).where(is_mention("term")), by=by)


def term_document_frequency(
    posts: DataFrame, doc_col: str = "post_id", text_col: str = "text"
) -> DataFrame:
    """For each token, the number of distinct documents whose text uses it: ``term, posts``.

    The (document, term) pairs are de-duplicated first, keyed on both columns, so
    a term used by a large share of documents is still spread over many tasks.
    """
    pairs = distinct_words(posts, text_col, keep=[doc_col]).distinct()
    return pairs.groupBy("term").agg(F.count(F.lit(1)).alias("posts"))
