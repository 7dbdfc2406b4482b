"""Jobs that find posts, topics and bursts of attention in the archive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termstats.operators import bursts, search, topics
from termstats.operators.archive import latest_copies
from termstats.plans import _sql as S
from termstats.plans._common import output_dir
from termstats.sinks.steps import keep
from termstats.sources.tables import read_posts, read_watch_terms


def search_posts(spark: SparkSession, base_dir: str, n: int = 10) -> DataFrame:
    """Index the latest copy of each post and answer every watch entry with its ten most relevant posts."""
    index = output_dir(spark, "search_index", base_dir)
    posts = latest_copies(read_posts(spark, base_dir, ["post_id", "received_at", "text"])).select("post_id", "text")
    search.write_search_index(keep(posts, "latest-texts"), index)
    return search.search(spark, index, read_watch_terms(spark, base_dir), n)


def post_topics(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    """The topic of each post; the typical words of each topic are written beside it."""
    posts = keep(latest_copies(read_posts(spark, base_dir, ["post_id", "received_at", "text"])).select("post_id", "text"), "latest-texts")
    assigned = keep(topics.assign_topics(posts, k), "topics")
    topics.typical_words(assigned).write.mode("overwrite").parquet(output_dir(spark, "topic_words", base_dir))
    return assigned.select("post_id", "topic")


def hashtag_bursts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Periods in which a hashtag is used far more than usual, with start, end and strength."""
    posts = read_posts(spark, base_dir, ["post_id", "received_at", "text", "created_at"])
    # Of copies that are otherwise equal, the one written first counts.
    posts = posts.select("post_id", "received_at", "text", (-F.unix_micros("created_at")).alias("age"))
    latest = latest_copies(posts).select(F.timestamp_micros(-F.col("age")).alias("created_at"), "text")
    return bursts.hashtag_bursts(keep(latest, "latest-texts"))


# The result stated in SQL (DuckDB over the tables as views) ---------------------

SEARCH_POSTS_SQL = (
    "WITH latest AS (SELECT * FROM posts QUALIFY row_number() OVER "
    "(PARTITION BY post_id ORDER BY received_at DESC, text DESC NULLS LAST) = 1), "
    f"tk AS (SELECT post_id, {S.TOKENS} AS tokens FROM latest), "
    "size AS (SELECT count(*) AS p, avg(len(tokens)) AS a FROM tk), "
    "uses AS (SELECT post_id, len(tokens) AS l, unnest(tokens) AS word FROM tk), "
    "f AS (SELECT word, post_id, l, count(*) AS f FROM uses GROUP BY ALL), "
    "df AS (SELECT word, count(*) AS df FROM f GROUP BY word), "
    f"asked AS (SELECT DISTINCT term, unnest({S.TOKENS}) AS word FROM (SELECT term, term AS text FROM watch_terms)), "
    "scored AS (SELECT term, post_id, sum(ln(1 + (p - df + 0.5) / (df + 0.5)) * 2.2 * f / (f + 1.2 * (0.25 + 0.75 * l / a))) AS score "
    "FROM asked JOIN f USING (word) JOIN df USING (word), size GROUP BY term, post_id) "
    "SELECT term, row_number() OVER w AS rank, post_id, score FROM scored "
    "WINDOW w AS (PARTITION BY term ORDER BY round(score, 9) DESC, post_id) QUALIFY rank <= 10"
)
