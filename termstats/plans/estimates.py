"""Approximate statistics: sketches, quantile summaries and samples."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termstats.functions.text import token_count, utc_day
from termstats.operators import sketches as S
from termstats.operators.counts import distinct_words, split_words
from termstats.plans._common import output_dir
from termstats.sources.tables import read_posts, read_watch_terms


def approx_unique_authors(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated number of distinct non-null user_ids (HyperLogLog++, about 1% error)."""
    return S.approx_distinct(read_posts(spark, base_dir, ["user_id"]), "user_id", alias="users")


def approx_distinct_terms_per_day(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated number of distinct tokens per UTC day of writing."""
    posts = read_posts(spark, base_dir, ["text", "created_at"]).select("text", utc_day("created_at").alias("day"))
    return S.approx_distinct(distinct_words(posts, keep=["day"]), "term", by=["day"], alias="terms")


def approx_length_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of tokens per non-null text, per language."""
    posts = read_posts(spark, base_dir, ["text", "lang"]).where(F.col("text").isNotNull())
    lengths = posts.select("lang", token_count("text").alias("n_tokens"))
    return S.approx_quantiles(lengths, "n_tokens", ["lang"], {"p50": 0.5, "p90": 0.9, "p99": 0.99})


def approx_top_words(spark: SparkSession, base_dir: str, support: float = 0.001, tolerance: float = 0.0005) -> DataFrame:
    """Heavy-hitter words in one bounded-memory pass: ``term, est_cnt``."""
    return S.heavy_hitters(split_words(read_posts(spark, base_dir, ["text"])), support, tolerance)


def approx_word_counts(
    spark: SparkSession, base_dir: str, epsilon: float = 0.0005, delta: float = 0.005
) -> DataFrame:
    """Count-min estimate of each watch entry's corpus count, never below the true count."""
    depth, width = S.count_min_shape(epsilon, delta)
    sketch = S.count_min_sketch(split_words(read_posts(spark, base_dir, ["text"])), depth, width)
    watch = read_watch_terms(spark, base_dir).select("entry_no", "term")
    return S.count_min_estimate(sketch, watch, depth, width, key_col="entry_no")


def sampled_word_counts(spark: SparkSession, base_dir: str, fraction: float = 0.01, seed: int | None = None) -> DataFrame:
    """Word counts estimated from a 1% Bernoulli sample of archive rows: ``term, est_cnt``."""
    return S.sampled_counts(read_posts(spark, base_dir, ["text"]), fraction, seed)


def unique_authors_any_period(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated number of authors of every range of days, from one written summary a day: ``first_day, last_day, users``."""
    path = output_dir(spark, "daily_authors", base_dir)
    posts = read_posts(spark, base_dir, ["user_id", "created_at"]).select(utc_day("created_at").alias("day"), "user_id")
    S.daily_summaries(posts, "user_id").write.mode("overwrite").parquet(path)
    return S.distinct_in_periods(spark.read.parquet(path)).withColumnRenamed("n", "users")
