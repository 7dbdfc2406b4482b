"""Ordering and top-k.

Ties break on ``term`` ascending. Spark compares strings by their UTF-8 bytes, which
is code-point order.

A global top-N is ``orderBy(...).limit(n)``, planned as ``TakeOrderedAndProject``:
each task keeps its own N best rows and only those reach the final merge.
A top-N per group is ``row_number() <= n`` over a window; Spark inserts a partial
``WindowGroupLimit`` before the shuffle, so even a huge group sends at most N rows
per map task to the task that ranks it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from termstats.session import ensure_checkpoint_dir


def _order(order_by: Sequence[Column | str]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in order_by]


def by_count(cnt_col: str = "cnt", term_col: str = "term") -> list[Column]:
    """Count descending, then term in code-point order."""
    return [F.col(cnt_col).desc(), F.col(term_col).asc()]


def global_rank(df: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    """All rows with ``rank`` = 1-based position in ``order_by`` order, computed without one big task.

    Rows are range-partitioned on the order (equal keys share a partition), numbered
    inside each partition, and shifted by the number of rows in the partitions
    before it; those per-partition sizes are one row per partition. The partitioned
    rows are checkpointed, so that sizes and numbers come from the same partitions.
    """
    order = _order(order_by)
    ensure_checkpoint_dir(df.sparkSession)
    ranged = df.repartitionByRange(*order).withColumn("_part", F.spark_partition_id()).checkpoint()
    sizes = ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    local = ranged.withColumn("_local", F.row_number().over(Window.partitionBy("_part").orderBy(*order)))
    rank = (F.col("_offset") + F.col("_local")).cast("int").alias("rank")
    return local.join(F.broadcast(offsets), "_part").select(rank, *df.columns)


def sort_by_count(counts: DataFrame, cnt_col: str = "cnt", term_col: str = "term") -> DataFrame:
    """All rows with ``rank`` = 1-based position by count descending, then term."""
    return global_rank(counts, by_count(cnt_col, term_col))


def top_n(
    counts: DataFrame, n: int = 10, order_by: Sequence[Column | str] | None = None
) -> DataFrame:
    """The first ``n`` rows by count descending then term, with a 1-based ``rank``.

    The limit is applied by ``TakeOrderedAndProject`` before the rank is numbered,
    so only ``n`` rows per task are ever merged.
    """
    order = _order(order_by) if order_by else by_count()
    head = counts.orderBy(*order).limit(n)
    w = Window.orderBy(*order)
    return head.select(F.row_number().over(w).alias("rank"), *counts.columns)


def top_n_per_group(
    counts: DataFrame,
    group_cols: Sequence[str],
    n: int = 10,
    order_by: Sequence[Column | str] | None = None,
) -> DataFrame:
    """The first ``n`` rows of each group by count descending then term, with ``rank``."""
    order = _order(order_by) if order_by else by_count()
    w = Window.partitionBy(*group_cols).orderBy(*order)
    ranked = counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= F.lit(n))
    rest = [c for c in counts.columns if c not in group_cols]
    return ranked.select(*group_cols, "rank", *rest)
