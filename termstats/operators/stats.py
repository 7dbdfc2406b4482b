"""Per-group summaries of the archive: lengths, totals, authors and arrival delays."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termstats.functions.text import tokens, utc_day


def text_length_stats(posts: DataFrame, group_col: str = "lang", text_col: str = "text") -> DataFrame:
    """Per group (null one group): rows, null texts, tokens, longest text and mean tokens per non-null text."""
    t = posts.select(group_col, F.col(text_col).isNull().alias("_null"), F.size(tokens(text_col)).alias("_n"))
    non_null = F.sum(F.when(~F.col("_null"), 1).otherwise(0))
    return t.groupBy(group_col).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.sum(F.col("_null").cast("bigint")).alias("null_texts"),
        F.sum("_n").cast("bigint").alias("tokens"),
        F.max("_n").cast("bigint").alias("max_tokens"),
        (F.sum("_n") / F.when(non_null > 0, non_null)).cast("double").alias("avg_tokens"),
    )


def corpus_totals(posts: DataFrame, text_col: str = "text", n: int = 5) -> DataFrame:
    """One row of check totals: rows, null and empty texts, tokens, distinct terms and n-gram occurrences.

    Row-level totals come from one aggregate over the rows and the distinct-term
    count from a grouped count; the two one-row results are stacked and folded
    into a single row.
    """
    tok = posts.select(F.col(text_col).alias("_t"), tokens(text_col).alias("_tokens"))
    n_tokens = F.size("_tokens")
    null_long = F.lit(None).cast("bigint")
    row_totals = tok.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count(F.when(F.col("_t").isNull(), 1)).alias("null_texts"),
        F.count(F.when(F.col("_t") == "", 1)).alias("empty_texts"),
        F.coalesce(F.sum(n_tokens), F.lit(0)).cast("bigint").alias("tokens"),
        null_long.alias("terms"),
        F.coalesce(F.sum(F.greatest(n_tokens - F.lit(n - 1), F.lit(0))), F.lit(0)).cast("bigint").alias("fivegrams"),
    )
    distinct_terms = tok.select(F.explode(F.array_distinct("_tokens")).alias("term")).distinct()
    term_total = distinct_terms.agg(
        *[null_long.alias(c) for c in ("n_rows", "null_texts", "empty_texts", "tokens")],
        F.count(F.lit(1)).alias("terms"),
        null_long.alias("fivegrams"),
    )
    cols = ["n_rows", "null_texts", "empty_texts", "tokens", "terms", "fivegrams"]
    return row_totals.unionByName(term_total).agg(*[F.max(c).alias(c) for c in cols])


def posts_per_user(posts: DataFrame) -> DataFrame:
    """Per user_id (null one group): rows, distinct posts, first and last created_at."""
    per_post = posts.groupBy("user_id", "post_id").agg(
        F.count(F.lit(1)).alias("_rows"), F.min("created_at").alias("_first"), F.max("created_at").alias("_last")
    )
    return per_post.groupBy("user_id").agg(
        F.sum("_rows").cast("bigint").alias("n_rows"),
        F.count("post_id").alias("posts"),
        F.min("_first").alias("first_at"),
        F.max("_last").alias("last_at"),
    )


def distinct_posts_per_user(posts: DataFrame) -> DataFrame:
    """Per non-null user_id, the number of distinct post_id values: ``user_id, posts``."""
    pairs = posts.where(F.col("user_id").isNotNull()).select("user_id", "post_id").distinct()
    return pairs.groupBy("user_id").agg(F.count("post_id").alias("posts"))


def late_arrival_report(posts: DataFrame, late_after_s: int = 3600) -> DataFrame:
    """Per UTC day of writing: rows, rows received more than ``late_after_s`` late, longest delay (s)."""
    delay_us = F.unix_micros("received_at") - F.unix_micros("created_at")
    d = posts.select(utc_day("created_at").alias("day"), delay_us.alias("_d"))
    return d.groupBy("day").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count(F.when(F.col("_d") > F.lit(late_after_s * 1_000_000), 1)).alias("late_rows"),
        (F.max("_d") / F.lit(1_000_000)).cast("bigint").alias("max_delay_s"),
    )


__all__ = [
    "corpus_totals",
    "distinct_posts_per_user",
    "late_arrival_report",
    "posts_per_user",
    "text_length_stats",
]
