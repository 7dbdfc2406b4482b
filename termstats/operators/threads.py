"""Conversations: posts connected by replies, over any number of steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termstats.operators.components import connected_components
from termstats.sinks.steps import keep


def reply_threads(posts: DataFrame) -> DataFrame:
    """The thread of each distinct post: ``post_id, thread_id, thread_posts``.

    A reply and its parent share a thread, also when the parent itself is not in ``posts``;
    all copies of a post connect. ``thread_id`` is the least post_id of the thread that
    ``posts`` holds, ``thread_posts`` the number of its posts held there. A post without
    replies is a thread of its own.

    Threads are counted with partial sums and joined back, so one thread with a large share
    of all posts is never gathered in one task.
    """
    replies = posts.select(F.col("post_id").alias("node"), F.col("reply_to_id").alias("hub"))
    reached = connected_components(replies)
    held = posts.select("post_id").where(F.col("post_id").isNotNull()).distinct()
    rooted = keep(
        held.join(reached, F.col("post_id") == F.col("node"), "left").select(
            "post_id", F.coalesce("hub", "post_id").alias("root")
        ),
        "threads",
    )
    threads = rooted.groupBy("root").agg(
        F.min("post_id").alias("thread_id"), F.count(F.lit(1)).alias("thread_posts")
    )
    return rooted.join(threads, "root").select("post_id", "thread_id", "thread_posts")
