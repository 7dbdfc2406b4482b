"""Hashtags and handles that keep company with the entries of a watch-list but are on no list."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termstats.functions.normalize import lenient_norm
from termstats.functions.text import tokens
from termstats.operators.joins import bounded_broadcast
from termstats.operators.ranking import top_n_per_group
from termstats.sinks.steps import keep


def watch_list_suggestions(posts: DataFrame, watch_terms: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` strongest suggestions for each list: ``list_name, rank, term, posts, strength``.

    ``posts`` has ``post_id`` and ``text``, one row a post; it is read more than once, so save it
    first. A suggestion shares more posts (``posts``) with the list's entries than it would by chance; ``strength`` is the logarithm of how many times more,
    times the shared posts, so that neither rare accidents nor ubiquitous tags lead. Case, Unicode
    form and trailing punctuation make no difference. A list that no post mentions has no row.

    Words are normalised once each, not once a use. A post then carries only the lists and tags
    it holds, so the pairs to count grow with the lists and not with the vocabulary.
    """
    entries = watch_terms.select("list_name", lenient_norm("term").alias("norm")).where("norm != ''")
    entries = entries.groupBy("norm").agg(F.collect_set("list_name").alias("lists"))
    words = posts.select("post_id", F.explode(F.array_distinct(tokens("text"))).alias("word"))
    named = words.select("word").distinct().select("word", lenient_norm("word").alias("norm"))
    tag = F.col("norm").rlike("^[#@]") & (F.length("norm") > 1) & F.col("lists").isNull()
    known = keep(
        named.join(bounded_broadcast(entries, bounded_by=watch_terms), "norm", "left")
        .select("word", "lists", F.when(tag, F.col("norm")).alias("tag"))
        .where("lists IS NOT NULL OR tag IS NOT NULL"),
        "known-words",
    )
    held = keep(
        words.join(bounded_broadcast(known), "word")
        .groupBy("post_id")
        .agg(F.array_distinct(F.flatten(F.collect_set("lists"))).alias("lists"), F.collect_set("tag").alias("tags")),
        "lists-and-tags",
    )
    with_tag = held.select(F.explode("tags").alias("term")).groupBy("term").agg(F.count("*").alias("tagged"))
    with_list = held.select(F.explode("lists").alias("list_name")).groupBy("list_name").agg(F.count("*").alias("listed"))
    both = (
        held.select(F.explode("lists").alias("list_name"), "tags")
        .select("list_name", F.explode("tags").alias("term"))
        .groupBy("list_name", "term")
        .agg(F.count("*").alias("posts"))
    )
    expected = F.col("tagged").cast("double") * F.col("listed")
    found = F.col("posts").cast("double") * F.lit(posts.count())
    scored = (
        both.join(with_tag, "term")
        .join(bounded_broadcast(with_list, bounded_by=watch_terms), "list_name")
        .where(found > expected)
        .select("list_name", "term", "posts", (F.col("posts") * F.log(found / expected)).alias("strength"))
    )
    return top_n_per_group(scored, ["list_name"], n, [F.col("strength").desc(), F.col("term").asc()])
