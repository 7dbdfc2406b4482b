"""Periods in which a hashtag is used far more than usual (a two-state burst model)."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termstats.functions.text import is_hashtag, utc_day
from termstats.operators.counts import distinct_words

#: A hashtag bursts when it is used this many times as often as over all days.
FACTOR = 2

_BURSTS = "term STRING, first_day DATE, last_day DATE, posts BIGINT, weight DOUBLE"


def burst_days(used: np.ndarray, posts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Bursting days of many terms, and how much likelier each day is as a burst.

    ``used`` has a row for each term and a column for each day, ``posts`` the posts of each day.
    Of all ways to name days calm or bursting, that of the least cost is taken; going over to a
    burst costs the logarithm of the number of days. Among equals it has the fewest bursting days.
    """
    usual = used.sum(axis=1, keepdims=True) / posts.sum()
    can = FACTOR * usual[:, 0] < 1
    calm, burst = (np.where(can[:, None], share, 0.5 / FACTOR) for share in (usual, FACTOR * usual))
    cost_calm, cost_burst = (-(used * np.log(q) + (posts - used) * np.log1p(-q)) for q in (calm, burst))
    enter, days = np.log(len(posts)), len(posts)
    # Costs up to a day that is calm or bursting, the bursting days so far, and the state before.
    total = np.stack([np.zeros(len(used)), np.full(len(used), np.inf)])
    bursts, before = np.zeros((2, len(used)), dtype=np.int64), np.zeros((days, 2, len(used)), dtype=np.int8)
    rows = np.arange(len(used))
    for day in range(days):
        ways = np.stack([total, total + np.array([[enter], [0.0]])])
        near = np.abs(ways[:, 1] - ways[:, 0]) <= 1e-9 * np.maximum(1, np.abs(ways[:, 0]))
        before[day] = np.where(near, bursts[1] < bursts[0], ways[:, 1] < ways[:, 0])
        total = ways[np.arange(2)[:, None], before[day], rows] + np.stack([cost_calm[:, day], cost_burst[:, day]])
        bursts = bursts[before[day], rows] + np.array([[0], [1]])
    near = np.abs(total[1] - total[0]) <= 1e-9 * np.maximum(1, np.abs(total[0]))
    state = np.where(near, bursts[1] < bursts[0], total[1] < total[0]).astype(np.int8)
    out = np.zeros(used.shape, dtype=bool)
    for day in range(days - 1, -1, -1):
        out[:, day] = state
        state = before[day][state, rows]
    return out & can[:, None], cost_calm - cost_burst


def hashtag_bursts(posts: DataFrame) -> DataFrame:
    """Bursts of each hashtag of ``posts (created_at, text)``: ``term, first_day, last_day, posts, weight``.

    Days are UTC dates with posts; ``weight`` says how much better the burst explains its days
    than the usual use does. The posts of each day travel to the tasks; a term is a short list of
    days and counts there, however often it is used.
    """
    dated = posts.select(utc_day("created_at").alias("day"), "text").where("day IS NOT NULL")
    days = dated.groupBy("day").agg(F.count("*").alias("posts")).orderBy("day").collect()
    dates, held = np.array([row.day for row in days], dtype="datetime64[D]"), np.array([row.posts for row in days], dtype=np.int64)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin in range(0, batch.num_rows, 1024):
                part = batch.slice(begin, 1024)
                own = part.column("used")
                row = np.repeat(np.arange(part.num_rows), np.asarray(own.value_lengths()))
                day, count = (own.flatten().field(k) for k in range(2))
                used = np.zeros((part.num_rows, len(dates)), dtype=np.int64)
                used[row, np.searchsorted(dates, np.asarray(day).astype("datetime64[D]"))] = count.to_numpy()
                bursting, gain = burst_days(used, held)
                edges = np.diff(np.pad(bursting, ((0, 0), (1, 1))).astype(np.int8), axis=1)
                (term, first), (_, last) = np.nonzero(edges > 0), np.nonzero(edges < 0)
                sums = lambda values: np.pad(np.cumsum(values, axis=1), ((0, 0), (1, 0)))
                over = lambda values: sums(values)[term, last] - sums(values)[term, first]
                yield pa.RecordBatch.from_arrays(
                    [part.column("term").take(pa.array(term)), pa.array(dates[first]), pa.array(dates[last - 1]), pa.array(over(used)), pa.array(over(gain))],
                    ["term", "first_day", "last_day", "posts", "weight"],
                )

    used = distinct_words(dated, keep=["day"]).where(is_hashtag("term")).groupBy("term", "day").agg(F.count("*").alias("posts"))
    return used.groupBy("term").agg(F.collect_list(F.struct("day", "posts")).alias("used")).mapInArrow(find, _BURSTS)
