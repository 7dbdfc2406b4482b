"""Join helpers.

``bounded_broadcast`` broadcasts a join side only after counting that it holds at
most ``max_rows`` rows (a bounded ``limit(max_rows + 1).count()``). A larger side is
returned unchanged and Spark plans a shuffle join for it, where adaptive execution
splits skewed partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A watch-list is a few hundred rows; this bound keeps a broadcast well under
# executor memory even for long terms.
DEFAULT_BROADCAST_ROWS = 200_000


def fits_broadcast(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> bool:
    """True when ``df`` has at most ``max_rows`` rows (reads at most ``max_rows + 1``)."""
    return df.limit(max_rows + 1).count() <= max_rows


def bounded_broadcast(
    df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS, bounded_by: DataFrame | None = None
) -> DataFrame:
    """``broadcast(df)`` if it is proven small, else ``df`` for a shuffle join.

    ``bounded_by`` may name a DataFrame with at least as many rows as ``df`` (the
    table ``df`` is a projection or de-duplication of), whose count is cheaper: a
    plain table scan is counted from file metadata, with no shuffle.
    """
    return F.broadcast(df) if fits_broadcast(bounded_by if bounded_by is not None else df, max_rows) else df
