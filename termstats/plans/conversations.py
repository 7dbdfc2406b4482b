"""Jobs over who talks to whom in the archive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from termstats.operators import influence, threads
from termstats.sources.tables import read_posts


def reply_threads(spark: SparkSession, base_dir: str) -> DataFrame:
    """The conversation each post belongs to: ``post_id, thread_id, thread_posts``."""
    return threads.reply_threads(read_posts(spark, base_dir, ["post_id", "reply_to_id"]))


def account_influence(spark: SparkSession, base_dir: str) -> DataFrame:
    """How much the conversation turns to each account: ``handle, mentioned_by, score``."""
    return influence.account_influence(read_posts(spark, base_dir, ["handle", "text"]))
