"""Approximate answers from compact, mergeable summaries.

* distinct counts - HyperLogLog++ (``approx_count_distinct``) with a 1% target error;
* quantiles - ``percentile_approx`` (a mergeable quantile summary);
* point counts that never undercount - a count-min sketch built as a plain
  ``groupBy(row, bucket).count()`` over hashed tokens, so it is an ordinary partial
  aggregate of ``depth x width`` cells, and queried by joining the queried terms'
  cells and taking the least count;
* heavy hitters in one bounded-memory pass - Spark's frequent-items sketch;
* a Bernoulli row sample with counts scaled back up.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from termstats.operators.counts import split_words

def approx_distinct(df: DataFrame, col: str, by: list[str] | None = None, rsd: float = 0.01, alias: str = "n") -> DataFrame:
    """Estimated number of distinct non-null values of ``col`` (per ``by`` group) as DOUBLE."""
    est = F.approx_count_distinct(col, rsd).cast("double").alias(alias)
    return df.groupBy(*(by or [])).agg(est)


#: Size of a daily summary: 2 ** 16 registers of a byte each, for a standard error of 0.4%.
SUMMARY_REGISTERS_LOG2 = 16


def daily_summaries(df: DataFrame, col: str, day_col: str = "day") -> DataFrame:
    """A summary of the distinct non-null values of ``col`` for each day that has some: ``day, summary``."""
    known = df.where(F.col(col).isNotNull() & F.col(day_col).isNotNull())
    return known.groupBy(F.col(day_col).alias("day")).agg(F.hll_sketch_agg(col, SUMMARY_REGISTERS_LOG2).alias("summary"))


def distinct_in_periods(summaries: DataFrame) -> DataFrame:
    """Estimated distinct values of every range of days, from ``summaries (day, summary)`` alone.

    Returns ``first_day, last_day, n`` for each pair of days that have a summary. Periods that
    begin on the same day grow by one summary at a time.
    """
    last = summaries.select(F.col("day").alias("last_day"), "summary")
    periods = summaries.select(F.col("day").alias("first_day")).join(last, F.col("first_day") <= F.col("last_day"))
    growing = Window.partitionBy("first_day").orderBy("last_day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    merged = F.hll_sketch_estimate(F.hll_union_agg("summary").over(growing))
    return periods.select("first_day", "last_day", merged.cast("double").alias("n"))


def approx_quantiles(
    df: DataFrame, value_col: str, by: list[str], quantiles: dict[str, float], accuracy: int = 10_000
) -> DataFrame:
    """Approximate quantiles of ``value_col`` per group; relative rank error about 1/accuracy."""
    probs = list(quantiles.values())
    q = F.percentile_approx(value_col, probs, accuracy).alias("_q")
    out = df.groupBy(*by).agg(q)
    return out.select(*by, *[F.col("_q")[i].cast("bigint").alias(name) for i, name in enumerate(quantiles)])


# Count-min sketch ------------------------------------------------------------


def count_min_shape(epsilon: float, delta: float) -> tuple[int, int]:
    """(depth, width) giving error at most ``epsilon * N`` with probability ``1 - delta``."""
    width = int(math.ceil(math.e / epsilon))
    depth = int(math.ceil(math.log(1.0 / delta)))
    return depth, width


def _cells(term_col: str, depth: int, width: int) -> Column:
    return F.array(
        *[
            F.struct(F.lit(i).alias("row"), F.pmod(F.xxhash64(F.lit(i), F.col(term_col)), F.lit(width)).alias("bucket"))
            for i in range(depth)
        ]
    )


def count_min_sketch(terms: DataFrame, depth: int, width: int, term_col: str = "term") -> DataFrame:
    """The sketch as a table ``row, bucket, cnt`` of at most ``depth * width`` cells."""
    cells = terms.select(F.inline(_cells(term_col, depth, width)))
    return cells.groupBy("row", "bucket").agg(F.count(F.lit(1)).alias("cnt"))


def count_min_estimate(
    sketch: DataFrame, queries: DataFrame, depth: int, width: int, key_col: str, term_col: str = "term"
) -> DataFrame:
    """Estimated count of each query row's term: the least of its cells (0 for an empty cell).

    The estimate never undercounts. ``key_col`` identifies query rows; all query
    columns are kept, plus ``est_cnt``. The sketch has at most ``depth * width``
    rows by construction, so it is broadcast.
    """
    probes = queries.select(key_col, F.inline(_cells(term_col, depth, width)))
    hit = probes.join(F.broadcast(sketch), ["row", "bucket"], "left")
    est = hit.groupBy(key_col).agg(F.min(F.coalesce("cnt", F.lit(0))).alias("est_cnt"))
    return queries.join(est, key_col)


# Heavy hitters ------------------------------------------------------------------


def heavy_hitters(terms: DataFrame, support: float, tolerance: float, term_col: str = "term") -> DataFrame:
    """Heavy hitters of a column of terms in one pass: ``term, est_cnt``.

    With ``N`` the number of rows, every term with a true count of at least
    ``support * N`` is returned, no term below ``(support - tolerance) * N`` is, and
    ``est_cnt`` is off by less than ``tolerance * N / 2``.

    Spark's frequent-items sketch keeps its counters in a table whose size follows from
    the tolerance (its error is 3.5 / size), so memory per task is bounded.
    """
    size = 1 << math.ceil(math.log2(7 / tolerance))
    most, counters = F.lit(math.ceil(1 / (support - tolerance))), F.lit(size * 3 // 4)
    top = F.call_function("approx_top_k", F.col(term_col).cast("string"), most, counters)
    found = terms.agg(top.alias("top"), F.count(F.lit(1)).alias("n")).select("n", F.inline("top"))
    return found.where(F.col("count") >= F.lit(support - tolerance / 2) * F.col("n")).select(
        F.col("item").alias("term"), F.col("count").alias("est_cnt")
    )


def sampled_counts(terms_source: DataFrame, fraction: float, seed: int | None = None, text_col: str = "text") -> DataFrame:
    """Word counts estimated from a Bernoulli sample of rows: ``term, est_cnt`` (occurrences / fraction)."""
    sample = terms_source.sample(withReplacement=False, fraction=fraction, seed=seed)
    scale = 1.0 / fraction
    return (
        split_words(sample, text_col)
        .groupBy("term")
        .agg(F.round(F.count(F.lit(1)) * F.lit(scale)).cast("bigint").alias("est_cnt"))
    )
