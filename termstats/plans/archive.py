"""Archive maintenance jobs: exact de-duplication, a store of the latest copy per post, the archive of a feed.

The latest-copy store is one Parquet table partitioned by ``id_bucket``, a time bucket computed
from the post id alone (post ids are snowflake ids, whose high bits are the creation time in
milliseconds). Every copy of a post therefore lives in one bucket, and a batch of new posts
touches only the few most recent buckets.

A merge reads just those buckets, saves their new contents beside the store, and then replaces
them. If it stops in between, the next merge first puts the saved contents in place.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from termstats.operators.archive import ARCHIVE_COLUMNS, dedup_rows, latest_copies
from termstats.operators.feed_archive import archive_feed
from termstats.plans._common import output_dir
from termstats.sinks import fs
from termstats.sources.tables import read_post_lines, read_posts

# Width of a store bucket in the id's time bits: one day of milliseconds.
BUCKET_MILLIS = 86_400_000
# Snowflake ids keep 22 low bits for worker and sequence numbers.
SNOWFLAKE_TIME_SHIFT = 22


def id_bucket(post_id: Column | str = "post_id") -> Column:
    """The store bucket of a post id: its creation day as encoded in a snowflake id."""
    col = F.col(post_id) if isinstance(post_id, str) else post_id
    return F.floor(F.shiftright(col, SNOWFLAKE_TIME_SHIFT) / F.lit(BUCKET_MILLIS)).cast("bigint")


def _saved(store: str) -> str:
    return f"{store.rstrip('/')}-merge"


def _put_in_place(spark: SparkSession, store: str) -> None:
    """Replace the buckets of the store that the saved merge holds."""
    rows = spark.read.parquet(_saved(store))
    # Range partitioning gives each task a contiguous slice of (bucket, post_id): few files for
    # each bucket, a busy bucket spread over many tasks, files sorted by id.
    ranged = rows.repartitionByRange("id_bucket", "post_id")
    ranged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("id_bucket").parquet(store)
    # A new merge replaces this mark together with the saved rows.
    spark.range(0).write.mode("overwrite").parquet(f"{_saved(store)}/_in_place")


def read_store(spark: SparkSession, store: str) -> DataFrame:
    """The store's contents."""
    return spark.read.parquet(store).select(*ARCHIVE_COLUMNS)


def upsert_latest(incoming: DataFrame, store: str) -> DataFrame:
    """Merge ``incoming`` archive rows into the store at ``store``; return the store's contents.

    A newer copy (greater received_at, then greater text) replaces the stored one;
    an older or equal copy changes nothing. One merge runs at a time.
    """
    spark = incoming.sparkSession
    if fs.exists(spark, f"{_saved(store)}/_SUCCESS") and not fs.exists(spark, f"{_saved(store)}/_in_place"):
        _put_in_place(spark, store)
    rows = incoming.select(*ARCHIVE_COLUMNS, id_bucket("post_id").alias("id_bucket"))
    if fs.exists(spark, store):
        # The touched buckets are a handful of day numbers, listed on the driver.
        touched = [r[0] for r in rows.select("id_bucket").distinct().collect()]
        stored = spark.read.parquet(store).where(F.col("id_bucket").isin(touched))
        rows = rows.unionByName(stored.withColumn("id_bucket", F.col("id_bucket").cast("bigint")))
    latest_copies(rows).write.mode("overwrite").parquet(_saved(store))
    _put_in_place(spark, store)
    return read_store(spark, store)


def latest_posts_upsert(spark: SparkSession, base_dir: str) -> DataFrame:
    """Merge the archive into the latest-copy store and return the store's contents."""
    store = output_dir(spark, "latest_posts_store", base_dir)
    return upsert_latest(read_posts(spark, base_dir), store)


def dedup_post_archive(spark: SparkSession, base_dir: str) -> DataFrame:
    """The archive without exact re-deliveries, written as Parquet and read back."""
    path = output_dir(spark, "dedup_post_archive", base_dir)
    dedup_rows(read_posts(spark, base_dir)).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def build_post_archive(spark: SparkSession, base_dir: str) -> DataFrame:
    """Turn the raw feed into a typed archive: the last copy of each post that no notice deletes."""
    lines = read_post_lines(spark, base_dir, ["line_id", "value"])
    return archive_feed(lines, output_dir(spark, "post_archive", base_dir))


# The result stated in SQL (DuckDB over the tables as views) ---------------------

LATEST_POSTS_SQL = (
    "SELECT post_id, user_id, handle, text, lang, created_at, received_at, reply_to_id FROM posts "
    "QUALIFY row_number() OVER (PARTITION BY post_id ORDER BY received_at DESC, text DESC NULLS LAST) = 1"
)
DEDUP_POST_ARCHIVE_SQL = "SELECT DISTINCT * FROM posts"
