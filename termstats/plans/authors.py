"""Jobs over authors and arrival times of the post archive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termstats.operators import sessions
from termstats.operators.counts import count_terms as count_values
from termstats.operators.ranking import top_n
from termstats.operators.stats import distinct_posts_per_user
from termstats.operators.stats import late_arrival_report as late_report
from termstats.operators.stats import posts_per_user as activity
from termstats.plans import _sql as S
from termstats.sources.tables import read_posts


def count_terms(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows per author handle (null one group): ``term, cnt``."""
    return count_values(read_posts(spark, base_dir, ["handle"]), "handle")


def unique_authors(spark: SparkSession, base_dir: str) -> DataFrame:
    """The distinct user_ids; all nulls are one row."""
    return read_posts(spark, base_dir, ["user_id"]).distinct()


def posts_per_user(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per user_id: rows, distinct posts, first and last post time."""
    return activity(read_posts(spark, base_dir, ["user_id", "post_id", "created_at"]))


def top_posters(spark: SparkSession, base_dir: str, n: int = 10) -> DataFrame:
    """The ten authors with the most distinct posts: ``rank, user_id, posts``."""
    per_user = distinct_posts_per_user(read_posts(spark, base_dir, ["user_id", "post_id"]))
    return top_n(per_user, n, order_by=[F.col("posts").desc(), F.col("user_id").asc()])


def late_arrival_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per day of writing: rows, rows over an hour late, longest delay in seconds."""
    return late_report(read_posts(spark, base_dir, ["created_at", "received_at"]))


def author_sessions(spark: SparkSession, base_dir: str, gap_minutes: int = 30) -> DataFrame:
    """Sittings of each author, cut at pauses of over 30 minutes: ``user_id, session_start, session_end, posts``."""
    return sessions.author_sessions(read_posts(spark, base_dir, ["user_id", "post_id", "created_at"]), gap_minutes)


# The result stated in SQL (DuckDB over the tables as views) ---------------------

COUNT_TERMS_SQL = "SELECT handle AS term, count(*) AS cnt FROM posts GROUP BY handle"
UNIQUE_AUTHORS_SQL = "SELECT DISTINCT user_id FROM posts"
POSTS_PER_USER_SQL = (
    "SELECT user_id, count(*) AS n_rows, count(DISTINCT post_id) AS posts, "
    "min(created_at) AS first_at, max(created_at) AS last_at FROM posts GROUP BY user_id"
)
TOP_POSTERS_SQL = (
    "WITH c AS (SELECT user_id, count(DISTINCT post_id) AS posts FROM posts WHERE user_id IS NOT NULL GROUP BY user_id) "
    "SELECT CAST(row_number() OVER (ORDER BY posts DESC, user_id) AS INTEGER) AS rank, user_id, posts "
    "FROM c ORDER BY posts DESC, user_id LIMIT 10"
)
LATE_ARRIVAL_REPORT_SQL = (
    f"SELECT {S.utc_day('created_at')} AS day, count(*) AS n_rows, "
    "count(*) FILTER (WHERE epoch_us(received_at) - epoch_us(created_at) > 3600000000) AS late_rows, "
    "CAST(trunc(max(epoch_us(received_at) - epoch_us(created_at)) / 1000000) AS BIGINT) AS max_delay_s "
    "FROM posts GROUP BY 1"
)
AUTHOR_SESSIONS_SQL = (
    "WITH cut AS (SELECT user_id, post_id, created_at, CASE WHEN created_at <= lag(created_at) OVER w + INTERVAL 30 MINUTE "
    "THEN 0 ELSE 1 END AS opens FROM posts WHERE user_id IS NOT NULL WINDOW w AS (PARTITION BY user_id ORDER BY created_at)), "
    "numbered AS (SELECT *, sum(opens) OVER (PARTITION BY user_id ORDER BY created_at RANGE UNBOUNDED PRECEDING) AS n FROM cut) "
    "SELECT user_id, min(created_at) AS session_start, max(created_at) AS session_end, count(DISTINCT post_id) AS posts "
    "FROM numbered GROUP BY user_id, n"
)
