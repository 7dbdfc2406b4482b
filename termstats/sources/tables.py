"""Table readers.

Every reader selects only the columns a job asks for, so the Parquet scan reads
just those columns (``ReadSchema`` in the plan). How many tasks a
scan gets follows from the table's files and row groups alone.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

POSTS_SCHEMA = (
    "post_id BIGINT, user_id BIGINT, handle STRING, text STRING, lang STRING, "
    "created_at TIMESTAMP, received_at TIMESTAMP, reply_to_id BIGINT"
)
POST_LINES_SCHEMA = "line_id BIGINT, file_name STRING, line_no INT, value STRING"
WATCH_TERMS_SCHEMA = "entry_no BIGINT, list_name STRING, term STRING"


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(
    spark: SparkSession, base_dir: str, name: str, columns: Sequence[str] | None = None
) -> DataFrame:
    """Read table ``name`` from ``base_dir`` keeping only ``columns``."""
    df = spark.read.parquet(table_path(base_dir, name))
    return df.select(*columns) if columns else df


def read_posts(spark: SparkSession, base_dir: str, columns: Sequence[str] | None = None) -> DataFrame:
    """The typed post archive, one row per received copy of a post."""
    return read_table(spark, base_dir, "posts", columns)


def read_post_lines(spark: SparkSession, base_dir: str, columns: Sequence[str] | None = None) -> DataFrame:
    """The raw feed, one row per delivered JSON line."""
    return read_table(spark, base_dir, "post_lines", columns)


def read_watch_terms(spark: SparkSession, base_dir: str) -> DataFrame:
    """The watch-lists verbatim: entry_no, list_name and the untrimmed term."""
    return read_table(spark, base_dir, "watch_terms", ["entry_no", "list_name", "term"])


def read_text_lines(spark: SparkSession, path: str, column: str = "value") -> DataFrame:
    """Read text files as one row per line, exactly as written (no trimming or decoding)."""
    return spark.read.text(path).withColumnRenamed("value", column)
