"""Latest-copy store merges and exact de-duplication of the archive."""

from __future__ import annotations

import os
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from termstats.operators.archive import dedup_rows, latest_copies
from termstats.plans import archive
from termstats.plans.archive import id_bucket, read_store, upsert_latest
from termstats.sources.tables import POSTS_SCHEMA


def _rows(spark, rows):
    full = [
        (pid, 7, "@h", text, "en", datetime(2026, 6, 11, 1), datetime(2026, 6, 11, 1, 0, rec), None)
        for pid, text, rec in rows
    ]
    return spark.createDataFrame(full, POSTS_SCHEMA)


def _state(df):
    return sorted((r.post_id, r.text, r.received_at.second) for r in df.collect())


def test_latest_copy_tie_rules(spark):
    df = _rows(spark, [(1, "a", 1), (1, "b", 2), (2, None, 5), (2, "x", 5), (3, "z", 9), (3, "z", 9)])
    assert _state(latest_copies(df)) == [(1, "b", 2), (2, "x", 5), (3, "z", 9)]


# Snowflake-style ids made up for the test: two posts a day apart, one more on the second day.
DAY = 86_400_000 << 22
P1, P2, P3 = 5_000 * DAY + 1, 5_001 * DAY + 2, 5_001 * DAY + 3


def test_upsert_replaces_only_with_newer_copies(spark, scratch):
    store = os.path.join(scratch, "store")
    upsert_latest(_rows(spark, [(P1, "a", 1), (P2, "b", 1)]), store)
    upsert_latest(_rows(spark, [(P1, "new", 3), (P2, "old", 0)]), store)
    state = _state(read_store(spark, store))
    assert state == [(P1, "new", 3), (P2, "b", 1)]
    upsert_latest(_rows(spark, [(P1, "new", 3), (P2, "old", 0)]), store)
    assert _state(read_store(spark, store)) == state


def _files(store, day):
    return sorted(os.listdir(os.path.join(store, f"id_bucket={day}")))


def test_upsert_rewrites_only_touched_buckets(spark, scratch):
    store = os.path.join(scratch, "store")
    upsert_latest(_rows(spark, [(P1, "a", 1), (P2, "b", 1)]), store)
    first, second = _files(store, 5000), _files(store, 5001)
    upsert_latest(_rows(spark, [(P3, "c", 1)]), store)
    assert _files(store, 5000) == first and _files(store, 5001) != second
    assert _state(read_store(spark, store)) == [(P1, "a", 1), (P2, "b", 1), (P3, "c", 1)]
    assert spark.range(1).select(id_bucket(F.lit(P3))).first()[0] == 5001


def test_an_interrupted_merge_is_finished_by_the_next(spark, scratch, monkeypatch):
    store = os.path.join(scratch, "store")
    upsert_latest(_rows(spark, [(P1, "a", 1)]), store)
    with monkeypatch.context() as patch:
        patch.setattr(archive, "_put_in_place", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            upsert_latest(_rows(spark, [(P1, "new", 2)]), store)
    assert _state(read_store(spark, store)) == [(P1, "a", 1)]
    upsert_latest(_rows(spark, [(P2, "b", 1)]), store)
    assert _state(read_store(spark, store)) == [(P1, "new", 2), (P2, "b", 1)]


def test_dedup_keeps_corrections(spark):
    df = _rows(spark, [(1, "a", 1), (1, "a", 1), (1, "b", 2)])
    assert _state(dedup_rows(df)) == [(1, "a", 1), (1, "b", 2)]
