"""Neighbouring words that meet more often than chance would have it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termstats.functions.text import ngram_windows, tokens
from termstats.sinks.steps import keep


def word_collocations(posts: DataFrame, threshold: int = 50, text_col: str = "text") -> DataFrame:
    """Pairs of neighbouring tokens seen more than ``threshold`` times: ``first_word, second_word, cnt, lift``.

    ``lift`` is the pair's count over the count expected if the words on the left and on the
    right of all pairs were matched at random; 1 means no attraction. Rare pairs count
    towards what is expected. The pairs are counted once and kept; the number of all pairs
    is the only value that reaches the driver.
    """
    split = posts.select(tokens(text_col).alias("_tokens"))
    pairs = split.select(F.inline(ngram_windows(F.col("_tokens"), 2))).toDF("first_word", "second_word")
    counts = keep(pairs.groupBy("first_word", "second_word").agg(F.count(F.lit(1)).alias("cnt")), "word-pairs")
    total = float(counts.agg(F.sum("cnt")).first()[0] or 0)
    on_left = counts.groupBy("first_word").agg(F.sum("cnt").cast("double").alias("_left"))
    on_right = counts.groupBy("second_word").agg(F.sum("cnt").cast("double").alias("_right"))
    lift = F.col("cnt").cast("double") * F.lit(total) / (F.col("_left") * F.col("_right"))
    return (
        counts.where(F.col("cnt") > F.lit(threshold))
        .join(on_left, "first_word")
        .join(on_right, "second_word")
        .select("first_word", "second_word", "cnt", lift.alias("lift"))
    )
