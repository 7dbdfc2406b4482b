"""The report from raw files, long ids, id lists and whole-table ranks."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from termstats.operators.ranking import global_rank


def test_global_rank_has_no_gaps_without_exchange_reuse(spark):
    rows = spark.range(400_000).select((F.xxhash64("id") % 1000).alias("cnt"), F.col("id").cast("string").alias("term"))
    before = spark.conf.get("spark.sql.exchange.reuse")
    spark.conf.set("spark.sql.exchange.reuse", "false")
    try:
        ranked = global_rank(rows.withColumn("extra", F.lit("x")), ["cnt", "term"])
        found = ranked.agg(F.countDistinct("rank"), F.min("rank"), F.max("rank")).first()
    finally:
        spark.conf.set("spark.sql.exchange.reuse", before)
    assert tuple(found) == (400_000, 1, 400_000)
