"""Counting watch-list entries of any number of words as phrases."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termstats.functions.text import tokens
from termstats.operators.joins import bounded_broadcast


def multiword_phrase_counts(posts: DataFrame, watch_terms: DataFrame, text_col: str = "text") -> DataFrame:
    """Places where each entry's words follow each other in a text: ``entry_no, term, cnt``.

    Words must be equal exactly; which white space parts them makes no difference. Overlapping
    places all count, and so does an entry inside a longer one. Entries without a word are left
    out, those that never occur have 0.

    One pass over the texts finds the entries of all lengths: a place is looked at only if some
    entry begins with its word, and then gives one row for each length of entry that begins so.
    """
    entries = watch_terms.select("entry_no", "term", F.array_remove(tokens("term"), "").alias("words")).where(F.size("words") > 0)
    phrases = entries.select(F.array_join("words", " ").alias("phrase"), F.size("words").alias("size"), F.element_at("words", 1).alias("word"))
    longest = phrases.agg(F.max("size")).first()[0] or 1
    starts = phrases.groupBy("word").agg(F.collect_set("size").alias("sizes"))

    # Each word with those after it, one column each; null beyond the end of the text.
    split = posts.select(tokens(text_col).alias("_words")).where(F.size("_words") > 0)
    later = [F.slice("_words", k + 1, F.greatest(F.size("_words"), F.lit(1))).alias(f"w{k}") for k in range(longest)]
    places = split.select(F.inline(F.arrays_zip(*later))).withColumnRenamed("w0", "word")
    found = places.join(bounded_broadcast(starts, bounded_by=watch_terms), "word")
    words = F.array("word", *(f"w{k}" for k in range(1, longest)))
    sizes = F.filter("sizes", lambda size: F.element_at(words, size).isNotNull())
    counted = (
        found.select(F.explode(F.transform(sizes, lambda size: F.array_join(F.slice(words, F.lit(1), size), " "))).alias("phrase"))
        .join(bounded_broadcast(phrases.select("phrase").distinct(), bounded_by=watch_terms), "phrase", "left_semi")
        .groupBy("phrase")
        .agg(F.count("*").alias("cnt"))
    )
    return entries.join(counted, F.array_join("words", " ") == F.col("phrase"), "left").select(
        "entry_no", "term", F.coalesce("cnt", F.lit(0)).cast("bigint").alias("cnt")
    )
