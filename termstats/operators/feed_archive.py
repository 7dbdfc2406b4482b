"""From raw feed lines to a typed archive of posts, with deletion notices applied.

The feed is parsed once: posts, deletion notices and unreadable lines are written side by side.
A post and the notice that deletes it may stand anywhere in the feed, so both go to the task of
their post id, where one aggregate keeps the last copy of the post and sees any notice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termstats.sources.feed import parse_feed

_PARSED = "line_id BIGINT, post_id BIGINT, user_id BIGINT, handle STRING, text STRING, lang STRING, created_at TIMESTAMP, value STRING, outcome STRING"


def _whole(digits: Column) -> Column:
    """A number written in plain digits; null if it is anything else or too large."""
    return F.when(digits.rlike("^[0-9]+$"), digits).try_cast("bigint")


def _plain(value: Column) -> Column:
    """A field that should be a word; null if it is an object or an array."""
    return F.when(~value.rlike(r"^[{\[]"), value)


def feed_time(written: Column) -> Column:
    """The instant of a time written like ``Thu Jun 11 00:11:18 +0000 2026``; null if unreadable."""
    parts = r"^[A-Z][a-z]{2} ([A-Z][a-z]{2} [0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2} [+-][0-9]{4} [0-9]{4})$"
    return F.try_to_timestamp(F.nullif(F.regexp_extract(written, parts, 1), F.lit("")), F.lit("MMM dd HH:mm:ss xx yyyy"))


def _typed(lines: DataFrame) -> DataFrame:
    """One row for each line, told apart by ``outcome``: ``post``, ``deletion``, ``rejected`` or ``other``."""
    parsed = parse_feed(lines.select("line_id", "value"), fields=["user", "lang", "created_at", "delete"])
    nested = lambda column, schema: F.from_json(column, schema, {"mode": "PERMISSIVE"})
    status = nested(F.col("delete"), "status STRING")["status"]
    read = parsed.select("*", nested(F.col("user"), "id STRING, screen_name STRING").alias("author"), nested(status, "id STRING")["id"].alias("deleted"))
    post, deleted = _whole(F.col("id")), _whole(F.col("deleted"))
    kinds = [(~F.col("accepted"), "rejected", None), (deleted.isNotNull(), "deletion", deleted), (post.isNotNull(), "post", post)]
    outcome = F.array(
        *(F.when(F.coalesce(when, F.lit(False)), F.struct(F.lit(kind).alias("outcome"), (F.lit(None) if key is None else key).cast("bigint").alias("post_id"))) for when, kind, key in kinds),
        F.when(F.col("accepted") & post.isNull() & deleted.isNull(), F.struct(F.lit("other").alias("outcome"), F.lit(None).cast("bigint").alias("post_id"))),
    )
    name = _plain(F.col("author.screen_name"))
    return read.select(
        "line_id",
        _whole(F.col("author.id")).alias("user_id"),
        F.concat(F.lit("@"), name).alias("handle"),
        "text",
        _plain(F.col("lang")).alias("lang"),
        feed_time(F.col("created_at")).alias("created_at"),
        F.when(~F.col("accepted"), F.col("value")).alias("value"),
        F.inline(F.array_compact(outcome)),
    )


def archive_feed(lines: DataFrame, out: str) -> DataFrame:
    """Build the archive of feed ``lines (line_id, value)`` under ``out``, replacing the last run.

    ``out/lines`` holds every line by outcome, unreadable ones with their value; ``out/posts``
    the archive, which is returned: ``post_id, user_id, handle, text, lang, created_at``. A post
    is taken whole from its last line. Fields that are missing or unreadable are null. A post
    named by a deletion notice is left out, whether the notice came before or after it. Lines
    whose id is not a whole number of 64 bits give no post.
    """
    spark = lines.sparkSession
    _typed(lines).write.mode("overwrite").partitionBy("outcome").parquet(f"{out}/lines")
    read = spark.read.schema(_PARSED).parquet(f"{out}/lines").where(F.col("outcome").isin("post", "deletion"))
    fields = ["user_id", "handle", "text", "lang", "created_at"]
    last = read.groupBy("post_id").agg(
        F.max(F.when(F.col("outcome") == "post", F.struct("line_id", *fields))).alias("last"),
        F.max(F.col("outcome") == "deletion").alias("deleted"),
    )
    archive = last.where(~F.col("deleted")).select("post_id", *(F.col(f"last.{name}").alias(name) for name in fields))
    archive.write.mode("overwrite").parquet(f"{out}/posts")
    return spark.read.schema(archive.schema).parquet(f"{out}/posts")
