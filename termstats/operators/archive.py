"""Post-archive maintenance: exact de-duplication and the latest copy of each post.

The archive receives re-deliveries (identical rows) and corrections (same post_id,
later ``received_at``, changed text). Picking the latest copy is a ``max`` over a
struct ordered by (received_at, text, ...): an ordinary combinable aggregate, so
it needs no window; rows are dealt by post first, so each is sorted once. Structs compare
field by field with null lowest, which is exactly the tie rule wanted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ARCHIVE_COLUMNS = ["post_id", "user_id", "handle", "text", "lang", "created_at", "received_at", "reply_to_id"]


def dedup_rows(posts: DataFrame) -> DataFrame:
    """One row per distinct whole row (nulls compare equal); corrections stay separate."""
    return posts.dropDuplicates()


def latest_copies(posts: DataFrame, key: str = "post_id") -> DataFrame:
    """One row per ``key``: the greatest ``received_at``, ties broken by the greatest text (null lowest)."""
    rest = [c for c in posts.columns if c not in (key, "received_at", "text")]
    best = F.max(F.struct("received_at", "text", *rest)).alias("_best")
    picked = posts.repartition(key).groupBy(key).agg(best)
    return picked.select(key, *[F.col(f"_best.{c}").alias(c) for c in posts.columns if c != key]).select(*posts.columns)
