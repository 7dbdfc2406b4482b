"""A search index of posts, and searches answered from it by relevance (BM25)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termstats.functions.text import tokens
from termstats.operators.joins import bounded_broadcast
from termstats.operators.parts import parts
from termstats.operators.ranking import top_n_per_group
from termstats.sinks.steps import keep

#: How soon repeats of a word stop to count, and how much of that depends on the post's length.
SATURATION, LENGTH_SHARE = 1.2, 0.75


def write_search_index(posts: DataFrame, path: str) -> None:
    """Index ``posts (post_id, text)``, one row a post, under ``path``, replacing the last run.

    ``path/posts`` holds the length of each post, ``path/words`` a row for each word of a post
    with its uses, sorted by word so that a search reads only the parts that hold its words.
    The number of parts follows from the number of words, so that each is sorted in bounded memory.
    """
    split = posts.select("post_id", tokens("text").alias("words"))
    split.select("post_id", F.size("words").alias("length")).write.mode("overwrite").parquet(f"{path}/posts")
    made = parts(posts.sparkSession.read.parquet(f"{path}/posts").agg(F.sum("length")).first()[0])
    uses = (
        split.repartition(made, "post_id")
        .select("post_id", F.size("words").alias("length"), F.explode("words").alias("word"))
        .groupBy("word", "post_id", "length")
        .agg(F.count("*").alias("uses"))
    )
    uses.repartitionByRange(made, "word", "post_id").sortWithinPartitions("word", "post_id").write.mode("overwrite").parquet(f"{path}/words")


def search(spark: SparkSession, path: str, searches: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` most relevant indexed posts for each distinct ``term`` of ``searches``.

    Returns ``term, rank, post_id, score``. A rare word says more than a common one, a repeat less
    than the first use, and a use in a short post more than in a long one. Scores that differ by
    no more than rounding are equal; such posts are ranked by post_id. A search none of whose
    words is indexed has no row.
    """
    size = spark.read.parquet(f"{path}/posts").agg(F.count("*").alias("posts"), F.avg("length").alias("average")).first()
    wanted = searches.select("term").distinct().select("term", F.explode(F.array_distinct(tokens("term"))).alias("word"))
    words = bounded_broadcast(wanted.select("word").distinct(), bounded_by=searches)
    hits = spark.read.parquet(f"{path}/words").join(words, "word", "left_semi")
    held = hits.groupBy("word").agg(F.count("*").alias("held"))
    rarity = F.log(1 + (size["posts"] - F.col("held") + 0.5) / (F.col("held") + 0.5))
    weights = keep(wanted.join(held, "word").select("term", "word", "held", rarity.alias("weight")), "weights")
    made = parts(weights.agg(F.sum("held")).first()[0])
    length = (1 - LENGTH_SHARE) + LENGTH_SHARE * F.col("length") / F.lit(size["average"] or 1.0)
    score = F.col("weight") * (SATURATION + 1) * F.col("uses") / (F.col("uses") + SATURATION * length)
    scored = hits.join(bounded_broadcast(weights), "word").select("term", "post_id", score.alias("score"))
    # Most posts hold one word of a search: there is little to add up before the rows are dealt.
    scores = scored.repartition(made, "term", "post_id").groupBy("term", "post_id").agg(F.sum("score").alias("score"))
    return top_n_per_group(scores, ["term"], n, [F.round("score", 9).desc(), F.col("post_id").asc()]).select("term", "rank", "post_id", "score")
