"""The command-line runner finds jobs by name and writes their result."""

from __future__ import annotations

import os

import pytest

from termstats.__main__ import main


def test_writes_result(spark, sf0001, scratch):
    out = os.path.join(scratch, "top")
    main(["top_phrase_ranking", sf0001, "--out", out])
    rows = spark.read.parquet(out).orderBy("rank").collect()
    assert [r.rank for r in rows] == list(range(1, len(rows) + 1)) and len(rows) <= 10
