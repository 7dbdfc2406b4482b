"""Watch-list matching.

A watch entry matches a token only when the two are equal exactly (binary: no
trimming, folding or normalisation), so an entry holding a space never matches and
a blank entry matches the empty token. Entries listed twice give two rows wherever
rows are per entry.

Token streams are first cut down to watch-listed terms with a semi-join against the
distinct entries, broadcast when the list is proven small (see ``joins``). Only
matching tokens are then counted, so the shuffle carries at most one row per
watch term per task instead of the whole vocabulary.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from termstats.functions.normalize import lenient_norm
from termstats.operators.counts import count_terms, distinct_words, split_words
from termstats.operators.joins import bounded_broadcast


def distinct_watch_terms(watch_terms: DataFrame) -> DataFrame:
    return watch_terms.select("term").distinct()


def watch_tokens(
    posts: DataFrame,
    watch_terms: DataFrame,
    text_col: str = "text",
    keep: Sequence[str] = (),
    once_per_row: bool = False,
) -> DataFrame:
    """Token occurrences (with ``keep`` columns) whose token equals some watch entry.

    With ``once_per_row`` each distinct token of a row appears once.
    """
    words = (distinct_words if once_per_row else split_words)(posts, text_col, keep=keep)
    terms = bounded_broadcast(distinct_watch_terms(watch_terms), bounded_by=watch_terms)
    return words.join(terms, "term", "left_semi")


def watch_term_counts(
    posts: DataFrame, watch_terms: DataFrame, text_col: str = "text", by: Sequence[str] = ()
) -> DataFrame:
    """Occurrences of each distinct watch term that occurs (per ``by`` group): ``term, cnt``."""
    return count_terms(watch_tokens(posts, watch_terms, text_col, keep=by), by=by)


def match_phrases(counts: DataFrame, watch_terms: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Each watch entry equal to a counted term, with that term's count.

    ``counts`` holds ``term, cnt`` (and ``by`` columns). Unmatched entries are absent;
    an entry listed twice gives two rows. Extra watch columns (``entry_no``,
    ``list_name``) are carried along when present.
    """
    carried = [c for c in ("entry_no", "list_name") if c in watch_terms.columns]
    entries = watch_terms.select(*carried, "term")
    matched = counts.join(bounded_broadcast(entries, bounded_by=watch_terms), "term", "inner")
    return matched.select(*by, *carried, "term", "cnt")


def watch_list_duplicates(watch_terms: DataFrame) -> DataFrame:
    """Terms listed more than once: ``term, entries, first_entry``."""
    return (
        watch_terms.groupBy("term")
        .agg(F.count(F.lit(1)).alias("entries"), F.min("entry_no").alias("first_entry"))
        .where(F.col("entries") >= 2)
    )


def phrase_post_counts(
    posts: DataFrame, watch_terms: DataFrame, doc_col: str = "post_id", text_col: str = "text"
) -> DataFrame:
    """Per distinct watch term, the number of distinct documents using it (0 if none)."""
    pairs = watch_tokens(posts, watch_terms, text_col, keep=[doc_col], once_per_row=True).distinct()
    per_term = pairs.groupBy("term").agg(F.count(F.lit(1)).alias("posts"))
    return (
        distinct_watch_terms(watch_terms)
        .join(per_term, "term", "left")
        .select("term", F.coalesce("posts", F.lit(0)).cast("bigint").alias("posts"))
    )


def unmatched_phrases(posts: DataFrame, watch_terms: DataFrame, text_col: str = "text") -> DataFrame:
    """Watch entries equal to no token of any text: ``entry_no, list_name, term``."""
    seen = watch_tokens(posts, watch_terms, text_col, once_per_row=True).select("term").distinct()
    return watch_terms.join(seen, "term", "left_anti").select("entry_no", "list_name", "term")


def phrase_daily_trend(posts: DataFrame, watch_terms: DataFrame, day_col: str = "day", text_col: str = "text") -> DataFrame:
    """Per watch term and day it occurs: ``cnt``, ``prev_cnt`` (calendar day before, 0 if none) and ``change``."""
    return daily_trend(watch_term_counts(posts, watch_terms, text_col, by=[day_col]), day_col)


def phrase_first_seen(posts: DataFrame, watch_terms: DataFrame, time_col: str = "created_at", text_col: str = "text") -> DataFrame:
    """Per distinct watch term that occurs: first and last use time and total occurrences."""
    hits = watch_tokens(posts, watch_terms, text_col, keep=[time_col])
    return hits.groupBy("term").agg(
        F.min(time_col).alias("first_at"), F.max(time_col).alias("last_at"), F.count(F.lit(1)).alias("cnt")
    )


def daily_trend(daily: DataFrame, day_col: str = "day") -> DataFrame:
    """Add ``prev_cnt`` (the count on the calendar day before, 0 if none) and ``change`` to ``term, day, cnt`` rows.

    The previous day is found with ``lag`` over each term's days; a term's window
    holds one row per day, so it stays small however often the term is used.
    """
    w = Window.partitionBy("term").orderBy(day_col)
    prev_day = F.lag(day_col).over(w)
    prev_cnt = F.lag("cnt").over(w)
    prev = F.when(F.date_diff(F.col(day_col), prev_day) == 1, prev_cnt).otherwise(F.lit(0)).cast("bigint")
    return daily.select("term", day_col, "cnt", prev.alias("prev_cnt")).withColumn(
        "change", F.col("cnt") - F.col("prev_cnt")
    )


def phrase_cooccurrence(
    posts: DataFrame,
    watch_terms: DataFrame,
    doc_col: str = "post_id",
    text_col: str = "text",
    by: Sequence[str] = (),
) -> DataFrame:
    """For watch terms a < b, the number of distinct documents with a row using both (per ``by`` group).

    Each row's distinct watch terms are gathered (one group per row, bounded by the
    row's own length), turned into its sorted pairs, de-duplicated per document and
    counted per pair with a partial aggregate.
    """
    rows = posts.select(*by, doc_col, text_col).withColumn("_row", F.monotonically_increasing_id())
    hits = watch_tokens(rows, watch_terms, text_col, keep=["_row", doc_col, *by], once_per_row=True)
    per_row = (
        hits.groupBy("_row", doc_col, *by)
        .agg(F.array_sort(F.collect_set("term")).alias("m"))
        .where(F.size("m") >= 2)
    )
    m = F.col("m")
    pairs = F.flatten(
        F.transform(
            F.sequence(F.lit(1), F.size(m) - 1),
            lambda i: F.transform(
                F.slice(m, i + 1, F.size(m) - i),
                lambda b: F.struct(F.element_at(m, i).alias("term_a"), b.alias("term_b")),
            ),
        )
    )
    exploded = per_row.select(*by, doc_col, F.inline(pairs)).distinct()
    return exploded.groupBy(*by, "term_a", "term_b").agg(F.count(F.lit(1)).alias("posts"))


def phrase_matches_normalized(word_counts: DataFrame, watch_terms: DataFrame) -> DataFrame:
    """Per watch entry with a non-empty normalised form, the occurrences of tokens normalising alike.

    ``word_counts`` holds exact ``term, cnt``. The normaliser runs once per distinct
    term; normalised counts are summed and joined to the normalised entries.
    """
    normed = (
        word_counts.select(lenient_norm("term").alias("norm"), "cnt")
        .groupBy("norm")
        .agg(F.sum("cnt").alias("cnt"))
    )
    entries = watch_terms.select("entry_no", "term", lenient_norm("term").alias("norm")).where(F.col("norm") != "")
    return entries.join(normed, "norm", "left").select(
        "entry_no", "term", F.coalesce("cnt", F.lit(0)).cast("bigint").alias("cnt")
    )


__all__ = [
    "distinct_watch_terms",
    "match_phrases",
    "phrase_cooccurrence",
    "daily_trend",
    "phrase_daily_trend",
    "phrase_first_seen",
    "phrase_matches_normalized",
    "phrase_post_counts",
    "unmatched_phrases",
    "watch_list_duplicates",
    "watch_term_counts",
    "watch_tokens",
]
