"""Topics of posts, learnt from their words alone."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import IDF, HashingTF, Normalizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termstats.functions.text import tokens
from termstats.operators.counts import split_words
from termstats.operators.parts import parts
from termstats.operators.ranking import top_n_per_group

#: Buckets that words are hashed to; the centres of all topics together have this many values each.
FEATURES = 1 << 14

#: Words in fewer posts say nothing about a topic.
MIN_POSTS = 20

#: Posts whose word vectors a task holds and reads anew in each round of clustering, at most.
PART_POSTS = 200_000


def assign_topics(posts: DataFrame, k: int = 10, seed: int = 1) -> DataFrame:
    """Add ``topic``, a number from 0 to ``k`` - 1, to ``posts (text, ...)``.

    Posts with similar words share a topic: they are clustered by the angle between their word
    vectors, in which rare words weigh more. A null text, or one without a word, has the topic null.
    """
    words = posts.withColumn("_words", F.array_distinct(F.array_remove(tokens("text"), "")))
    filled = words.where(F.size("_words") > 0)
    held = filled.count()
    if not held:
        return posts.withColumn("topic", F.lit(None).cast("int"))
    # Vectors take many times the bytes of the texts by which a scan is cut into tasks.
    made = parts(held, PART_POSTS)
    learnt = filled.select("_words").repartition(made) if made > filled.rdd.getNumPartitions() else filled
    steps = [
        HashingTF(inputCol="_words", outputCol="_counts", numFeatures=FEATURES, binary=True),
        IDF(inputCol="_counts", outputCol="_weights", minDocFreq=MIN_POSTS),
        Normalizer(inputCol="_weights", outputCol="_vector"),
        # The row solver also copes with fewer different posts than topics.
        KMeans(featuresCol="_vector", predictionCol="_topic", k=k, seed=seed, maxIter=20, solver="row"),
    ]
    model = Pipeline(stages=steps).fit(learnt)
    return model.transform(words).select(*posts.columns, F.when(F.size("_words") > 0, F.col("_topic")).alias("topic"))


def typical_words(posts: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` words that tell each ``topic`` of ``posts (text, topic)`` most: ``topic, rank, term, cnt, lift``.

    A word counts for what it adds to the topic: its uses there, times how much more often it is
    used there than elsewhere (``lift``, on a logarithmic scale).
    """
    counts = split_words(posts.where("topic IS NOT NULL"), keep=["topic"]).where("term != ''").groupBy("topic", "term").agg(F.count("*").alias("cnt"))
    by_topic = counts.groupBy("topic").agg(F.sum("cnt").alias("of_topic"))
    by_term = counts.groupBy("term").agg(F.sum("cnt").alias("of_term"))
    total = F.lit(by_topic.agg(F.sum("of_topic")).first()[0] or 1)
    lifted = counts.join(by_term, "term").join(F.broadcast(by_topic), "topic")
    lifted = lifted.select("topic", "term", "cnt", (F.col("cnt") * total / (F.col("of_term") * F.col("of_topic"))).alias("lift"))
    return top_n_per_group(lifted, ["topic"], n, [(F.col("cnt") * F.log("lift")).desc(), F.col("term").asc()])
