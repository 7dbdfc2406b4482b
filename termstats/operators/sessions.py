"""Sittings of authors: posts that follow each other without a long pause."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from termstats.functions.text import hour_start
from termstats.sinks.steps import keep


def author_sessions(posts: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Sessions of each author: ``user_id, session_start, session_end, posts`` (distinct post ids).

    A post at most ``gap_minutes`` after the one before belongs to the same session. Rows without
    user_id or created_at are left out; repeated rows make no difference.

    Times are compared within one author's hour, and hours through their first and last times,
    so that an author with a large share of all posts is spread over many tasks.
    """
    gap = F.expr(f"INTERVAL {int(gap_minutes)} MINUTES")
    rows = posts.where("user_id IS NOT NULL AND created_at IS NOT NULL").select("user_id", "post_id", "created_at", hour_start("created_at").alias("hour"))
    rows = keep(rows.distinct(), "author-posts")

    # Where a session starts: after a pause, or at the author's first post.
    in_hour, hours = Window.partitionBy("user_id", "hour").orderBy("created_at"), Window.partitionBy("user_id").orderBy("hour")
    edges = rows.groupBy("user_id", "hour").agg(F.min("created_at").alias("first"), F.max("created_at").alias("last"))
    edges = edges.withColumn("before", F.lag("last").over(hours)).select("user_id", "hour", "before")
    previous = F.coalesce(F.lag("created_at").over(in_hour), F.col("before"))
    starts = F.when(previous.isNull() | (F.col("created_at") > previous + gap), F.col("created_at"))
    marked = keep(rows.join(edges, ["user_id", "hour"]).select("user_id", "post_id", "created_at", "hour", starts.alias("start")), "session-starts")

    # The last start at or before a post is that of its session; it may lie in an earlier hour.
    latest = marked.groupBy("user_id", "hour").agg(F.max("start").alias("latest"))
    earlier = F.max("latest").over(hours.rowsBetween(Window.unboundedPreceding, -1))
    running = F.max("start").over(in_hour.rangeBetween(Window.unboundedPreceding, Window.currentRow))
    placed = marked.join(latest.select("user_id", "hour", earlier.alias("earlier")), ["user_id", "hour"]).select(
        "user_id", "post_id", "created_at", F.coalesce(running, "earlier").alias("session_start")
    )
    each = placed.groupBy("user_id", "session_start", "post_id").agg(F.max("created_at").alias("last"))
    return each.groupBy("user_id", "session_start").agg(F.max("last").alias("session_end"), F.count("post_id").alias("posts"))
