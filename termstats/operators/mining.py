"""Frequent phrase mining: every n-gram, of any length, occurring more than a threshold.

Level-wise (Apriori) search. An n-gram string fixes its tokens, so an (n+1)-gram can
only be frequent where both the n-gram starting at the same position and the one
starting one position later are frequent. Each level therefore keeps the
*occurrences* of its frequent n-grams - ``(row, pos, gram, last)`` - and builds the
next level's candidates from neighbours: occurrences at ``pos`` and ``pos + 1`` of the
same row, found with ``lead`` over the row's positions. Candidates are counted with a partial aggregate and cut to the frequent ones;
the search stops at the first level with none.

Every level is one shuffle by row and a grouped count keyed on the n-gram, so no key
holds more than one row's positions or one phrase's occurrences after partial
aggregation. Each level's occurrences are checkpointed
to the session's checkpoint folder, which cuts the lineage so a lost executor only
recomputes the current level.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from termstats.functions.text import tokens
from termstats.operators.joins import bounded_broadcast
from termstats.session import ensure_checkpoint_dir


def _frequent(occurrences: DataFrame, threshold: int) -> DataFrame:
    return (
        occurrences.groupBy("gram")
        .agg(F.count(F.lit(1)).alias("cnt"))
        .where(F.col("cnt") > F.lit(threshold))
    )


def frequent_phrases(
    posts: DataFrame, threshold: int, text_col: str = "text", max_n: int | None = None
) -> DataFrame:
    """All ``(n, term, cnt)`` with ``cnt > threshold`` occurrences of the n-gram ``term``.

    ``max_n`` optionally stops the search at that length; by default it runs until
    no longer n-gram is frequent.

    Level 1 is a plain word count over the scan. From then on each level writes one
    checkpoint, its candidate occurrences; the frequent set is counted from it and
    the surviving occurrences are semi-joined from it again for the next level.
    """
    spark = posts.sparkSession
    ensure_checkpoint_dir(spark)
    rows = posts.select(F.monotonically_increasing_id().alias("row"), tokens(text_col).alias("_tokens"))
    candidates = rows.select("row", F.posexplode("_tokens").alias("pos", "gram")).withColumn("last", F.col("gram"))

    levels = []
    n = 1
    while True:
        frequent = _frequent(candidates, threshold).checkpoint(eager=True)
        if frequent.isEmpty():
            break
        levels.append(frequent.select(F.lit(n).alias("n"), F.col("gram").alias("term"), "cnt"))
        if max_n is not None and n >= max_n:
            break
        occurrences = candidates.join(bounded_broadcast(frequent.select("gram")), "gram", "left_semi")
        in_row = Window.partitionBy("row").orderBy("pos")
        joined = (
            occurrences.withColumns({"next": F.lead("last").over(in_row), "next_pos": F.lead("pos").over(in_row)})
            .where(F.col("next_pos") == F.col("pos") + 1)
        )
        gram = F.when(F.col("gram") == "", F.col("next")).otherwise(F.concat_ws(" ", "gram", "next"))
        candidates = joined.select("row", "pos", gram.alias("gram"), F.col("next").alias("last")).checkpoint(eager=True)
        n += 1
    if not levels:
        return spark.createDataFrame([], "n INT, term STRING, cnt BIGINT")
    result = levels[0]
    for level in levels[1:]:
        result = result.unionByName(level)
    return result.select(F.col("n").cast("int").alias("n"), "term", "cnt")
