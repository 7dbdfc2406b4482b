"""Jobs over the raw JSON-lines feed (``post_lines``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termstats.functions.text import ASCII_WHITESPACE
from termstats.operators.counts import filter_frequent, word_counts
from termstats.sources.feed import parse_feed
from termstats.sources.feed import parse_posts as parse_feed_posts
from termstats.sources.feed import rejected_lines as feed_rejects
from termstats.plans._common import output_dir
from termstats.sources.tables import read_post_lines


def feed_posts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Posts of the feed: ``line_id, id, text`` for every accepted line."""
    return parse_feed_posts(read_post_lines(spark, base_dir, ["line_id", "value"]))


def scan_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """The feed as delivered: one row per line, ``line_id, value`` untouched."""
    return read_post_lines(spark, base_dir, ["line_id", "value"])


def parse_posts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Feed lines parsed into posts with a nullable id and text."""
    return feed_posts(spark, base_dir)


def rejected_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every feed line that is not a post, with its line_id and value unchanged.

    The lines are written as a quarantine table (Parquet, replacing the last run)
    and read back.
    """
    path = output_dir(spark, "quarantine", base_dir)
    feed_rejects(read_post_lines(spark, base_dir, ["line_id", "value"])).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def extract_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    """The id of every parsed post, repeats and nulls kept."""
    return feed_posts(spark, base_dir).select("id")


def count_posts(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row: the number of posts parsed from the feed."""
    return feed_posts(spark, base_dir).agg(F.count(F.lit(1)).alias("cnt"))


def unique_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    """The distinct post ids of the feed; all null ids are one row."""
    return feed_posts(spark, base_dir).select("id").distinct()


def common_words(spark: SparkSession, base_dir: str, threshold: int = 1000) -> DataFrame:
    """Words of the feed's posts seen more than ``threshold`` times."""
    return filter_frequent(word_counts(feed_posts(spark, base_dir)), threshold)


def feed_quality_by_file(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per feed file: lines read, accepted as posts, rejected, and blank."""
    lines = read_post_lines(spark, base_dir, ["file_name", "value"])
    parsed = parse_feed(lines)
    blank = F.trim(F.col("value"), F.lit(ASCII_WHITESPACE)) == ""
    return parsed.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(F.col("accepted"), 1)).alias("posts"),
        F.count(F.when(~F.col("accepted"), 1)).alias("rejected"),
        F.count(F.when(blank, 1)).alias("blank"),
    )


def duplicate_feed_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Values delivered on two or more lines: ``value, copies, first_line_id``."""
    lines = read_post_lines(spark, base_dir, ["line_id", "value"])
    return (
        lines.groupBy("value")
        .agg(F.count(F.lit(1)).alias("copies"), F.min("line_id").alias("first_line_id"))
        .where(F.col("copies") >= 2)
    )


def rejects_by_reason(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rejected feed lines per reason: ``reason, lines, first_line_id``.

    Reasons: blank, null, array, not_json, malformed_object (truncated, bare values),
    nested_id, nested_text.
    """
    parsed = parse_feed(read_post_lines(spark, base_dir, ["line_id", "value"]))
    return (
        parsed.where(~F.col("accepted"))
        .groupBy("reason")
        .agg(F.count(F.lit(1)).alias("lines"), F.min("line_id").alias("first_line_id"))
    )


# The result stated in SQL (DuckDB over the tables as views) ---------------------

SCAN_LINES_SQL = "SELECT line_id, value FROM post_lines"
DUPLICATE_FEED_LINES_SQL = (
    "SELECT value, count(*) AS copies, min(line_id) AS first_line_id FROM post_lines "
    "GROUP BY value HAVING count(*) >= 2"
)
