"""Jobs that rank and match watch-list entries (``watch_terms``) against the archive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from termstats.functions.text import utc_day
from termstats.operators import matching as M
from termstats.operators import phrases, suggestions
from termstats.operators.archive import latest_copies
from termstats.operators.counts import word_counts
from termstats.operators.ranking import sort_by_count as rank_all
from termstats.operators.ranking import top_n, top_n_per_group
from termstats.plans import _sql as S
from termstats.plans._common import output_dir
from termstats.sinks.files import read_ranked, write_ranked
from termstats.sinks.steps import keep
from termstats.sources.tables import read_posts, read_watch_terms


def _texts(spark: SparkSession, base_dir: str, *extra: str) -> DataFrame:
    return read_posts(spark, base_dir, ["text", *extra])


def read_phrases(spark: SparkSession, base_dir: str) -> DataFrame:
    """The watch-list verbatim: ``entry_no, term``."""
    return read_watch_terms(spark, base_dir).select("entry_no", "term")


def matched_entries(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each watch entry equal to a token, with the token's corpus count: ``entry_no, list_name, term, cnt``."""
    watch = read_watch_terms(spark, base_dir)
    return M.match_phrases(M.watch_term_counts(_texts(spark, base_dir), watch), watch)


def match_phrases(spark: SparkSession, base_dir: str) -> DataFrame:
    """Watch entries paired with the corpus count of the identical word: ``term, cnt``."""
    return matched_entries(spark, base_dir).select("term", "cnt")


def sort_by_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Matched watch entries ordered by count: ``rank, term, cnt``."""
    return rank_all(match_phrases(spark, base_dir))


def top_phrase_ranking(spark: SparkSession, base_dir: str, n: int = 10) -> DataFrame:
    """The ten most frequent watch entries: ``rank, term, cnt`` (computed, not written)."""
    return top_n(match_phrases(spark, base_dir), n)


def top_phrases(spark: SparkSession, base_dir: str, n: int = 10) -> DataFrame:
    """The ten most frequent watch entries, written as one ordered CSV file and read back: ``rank, term, cnt``."""
    path = output_dir(spark, "top_phrases", base_dir)
    write_ranked(top_phrase_ranking(spark, base_dir, n), path)
    return read_ranked(spark, path)


def top_phrases_per_list(spark: SparkSession, base_dir: str, n: int = 10) -> DataFrame:
    """The ten most frequent entries of each watch-list: ``list_name, rank, term, cnt``."""
    per_list = matched_entries(spark, base_dir).select("list_name", "term", "cnt")
    return top_n_per_group(per_list, ["list_name"], n)


def top_phrases_by_day(spark: SparkSession, base_dir: str, n: int = 10) -> DataFrame:
    """The ten most frequent watch entries of each UTC day: ``day, rank, term, cnt``."""
    watch = read_watch_terms(spark, base_dir)
    posts = _texts(spark, base_dir, "created_at").select("text", utc_day("created_at").alias("day"))
    daily = M.match_phrases(M.watch_term_counts(posts, watch, by=["day"]), watch, by=["day"])
    return top_n_per_group(daily.select("day", "term", "cnt"), ["day"], n)


def phrase_post_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per distinct watch term, the number of distinct posts using it (0 if none)."""
    return M.phrase_post_counts(_texts(spark, base_dir, "post_id"), read_watch_terms(spark, base_dir))


def unmatched_phrases(spark: SparkSession, base_dir: str) -> DataFrame:
    """Watch entries that never occur as a token: ``entry_no, list_name, term``."""
    return M.unmatched_phrases(_texts(spark, base_dir), read_watch_terms(spark, base_dir))


def watch_list_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Watch terms listed more than once: ``term, entries, first_entry``."""
    return M.watch_list_duplicates(read_watch_terms(spark, base_dir))


def phrase_daily_trend(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily counts of each watch term with the change from the day before."""
    posts = _texts(spark, base_dir, "created_at").select("text", utc_day("created_at").alias("day"))
    return M.phrase_daily_trend(posts, read_watch_terms(spark, base_dir))


def phrase_cooccurrence_by_day(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per UTC day, posts mentioning each pair of watch terms together: ``day, term_a, term_b, posts``."""
    posts = _texts(spark, base_dir, "post_id", "created_at").select(
        "post_id", "text", utc_day("created_at").alias("day")
    )
    return M.phrase_cooccurrence(posts, read_watch_terms(spark, base_dir), by=["day"])


def phrase_first_seen(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per watch term that occurs: when it was first and last used, and how often: ``term, first_at, last_at, cnt``."""
    return M.phrase_first_seen(_texts(spark, base_dir, "created_at"), read_watch_terms(spark, base_dir))


def phrase_cooccurrence(spark: SparkSession, base_dir: str) -> DataFrame:
    """Posts mentioning each pair of watch terms together: ``term_a, term_b, posts``."""
    return M.phrase_cooccurrence(_texts(spark, base_dir, "post_id"), read_watch_terms(spark, base_dir))


def phrase_matches_normalized(spark: SparkSession, base_dir: str) -> DataFrame:
    """Watch entries counted leniently (case, Unicode form, leading mark, trailing punctuation ignored)."""
    return M.phrase_matches_normalized(word_counts(_texts(spark, base_dir)), read_watch_terms(spark, base_dir))


def multiword_phrase_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every watch entry counted as a phrase of one or more words: ``entry_no, term, cnt``."""
    return phrases.multiword_phrase_counts(read_posts(spark, base_dir, ["text"]), read_watch_terms(spark, base_dir))


def watch_list_suggestions(spark: SparkSession, base_dir: str, n: int = 10) -> DataFrame:
    """For each watch-list, the ten unlisted hashtags and handles that keep most company with its entries."""
    posts = latest_copies(read_posts(spark, base_dir, ["post_id", "received_at", "text"])).select("post_id", "text")
    return suggestions.watch_list_suggestions(keep(posts, "latest-texts"), read_watch_terms(spark, base_dir), n)


# The result stated in SQL (DuckDB over the tables as views) ---------------------

READ_PHRASES_SQL = "SELECT entry_no, term FROM watch_terms"
MATCH_PHRASES_SQL = f"WITH {S.TOKENIZED}, {S.WORDS}, {S.WORD_COUNTS}, {S.WATCH_HITS} SELECT term, cnt FROM hits"
SORT_BY_COUNT_SQL = (
    f"WITH {S.TOKENIZED}, {S.WORDS}, {S.WORD_COUNTS}, {S.WATCH_HITS} "
    "SELECT CAST(row_number() OVER (ORDER BY cnt DESC, term) AS INTEGER) AS rank, term, cnt FROM hits"
)
TOP_PHRASES_SQL = f"SELECT * FROM ({SORT_BY_COUNT_SQL}) WHERE rank <= 10"
TOP_PHRASES_PER_LIST_SQL = (
    f"WITH {S.TOKENIZED}, {S.WORDS}, {S.WORD_COUNTS}, {S.WATCH_HITS}, "
    "r AS (SELECT list_name, CAST(row_number() OVER (PARTITION BY list_name ORDER BY cnt DESC, term) AS INTEGER) AS rank, "
    "term, cnt FROM hits) SELECT * FROM r WHERE rank <= 10"
)
TOP_PHRASES_BY_DAY_SQL = (
    f"WITH {S.TOKENIZED}, w AS (SELECT {S.utc_day('created_at')} AS day, unnest(tokens) AS term FROM tk), "
    "c AS (SELECT day, term, count(*) AS cnt FROM w GROUP BY day, term), "
    "h AS (SELECT c.day, w.term, c.cnt FROM watch_terms w JOIN c ON w.term = c.term), "
    "r AS (SELECT day, CAST(row_number() OVER (PARTITION BY day ORDER BY cnt DESC, term) AS INTEGER) AS rank, term, cnt FROM h) "
    "SELECT * FROM r WHERE rank <= 10"
)
TOP_PHRASES_PER_HOUR_SQL = (
    f"WITH {S.TOKENIZED}, w AS (SELECT {S.utc_hour('created_at')} AS window_start, unnest(tokens) AS term FROM tk), "
    "c AS (SELECT window_start, term, count(*) AS cnt FROM w GROUP BY window_start, term), "
    "h AS (SELECT c.window_start, w.term, c.cnt FROM watch_terms w JOIN c ON w.term = c.term), "
    "r AS (SELECT window_start, CAST(row_number() OVER (PARTITION BY window_start ORDER BY cnt DESC, term) AS INTEGER) AS rank, "
    "term, cnt FROM h) SELECT * FROM r WHERE rank <= 10"
)
PHRASE_POST_COUNTS_SQL = (
    f"WITH {S.TOKENIZED}, w AS (SELECT post_id, unnest(tokens) AS term FROM tk), "
    "d AS (SELECT DISTINCT term FROM watch_terms) "
    "SELECT d.term, count(DISTINCT w.post_id) AS posts FROM d LEFT JOIN w ON d.term = w.term GROUP BY d.term"
)
UNMATCHED_PHRASES_SQL = (
    f"WITH {S.TOKENIZED}, {S.WORDS} SELECT entry_no, list_name, term FROM watch_terms "
    "WHERE term NOT IN (SELECT term FROM words)"
)
WATCH_LIST_DUPLICATES_SQL = (
    "SELECT term, count(*) AS entries, min(entry_no) AS first_entry FROM watch_terms GROUP BY term HAVING count(*) >= 2"
)
PHRASE_DAILY_TREND_SQL = (
    f"WITH {S.TOKENIZED}, w AS (SELECT {S.utc_day('created_at')} AS day, unnest(tokens) AS term FROM tk), "
    "c AS (SELECT term, day, count(*) AS cnt FROM w WHERE term IN (SELECT term FROM watch_terms) GROUP BY term, day) "
    "SELECT a.term, a.day, a.cnt, coalesce(b.cnt, 0) AS prev_cnt, a.cnt - coalesce(b.cnt, 0) AS change "
    "FROM c a LEFT JOIN c b ON a.term = b.term AND b.day = a.day - 1"
)
PHRASE_COOCCURRENCE_SQL = (
    f"WITH r AS (SELECT row_number() OVER () AS rid, post_id, {S.TOKENS} AS tokens FROM posts), "
    "w AS (SELECT DISTINCT rid, post_id, unnest(tokens) AS term FROM r), "
    "m AS (SELECT * FROM w WHERE term IN (SELECT term FROM watch_terms)) "
    "SELECT a.term AS term_a, b.term AS term_b, count(DISTINCT a.post_id) AS posts "
    "FROM m a JOIN m b ON a.rid = b.rid AND a.term < b.term GROUP BY a.term, b.term"
)
# norm(s): NFC, lower case, leading U+200F removed, trailing , . ! ? : ; and ASCII whitespace removed.
_NORM = (
    "rtrim(ltrim(lower(nfc_normalize({x})), chr(8207)), "
    "',.!?:;' || chr(32) || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))"
)
PHRASE_MATCHES_NORMALIZED_SQL = (
    f"WITH {S.TOKENIZED}, {S.WORDS}, {S.WORD_COUNTS}, "
    f"n AS (SELECT {_NORM.format(x='term')} AS norm, sum(cnt) AS cnt FROM wc GROUP BY 1), "
    f"e AS (SELECT entry_no, term, {_NORM.format(x='term')} AS norm FROM watch_terms) "
    "SELECT e.entry_no, e.term, CAST(coalesce(n.cnt, 0) AS BIGINT) AS cnt FROM e LEFT JOIN n ON e.norm = n.norm "
    "WHERE e.norm <> ''"
)
PHRASE_FIRST_SEEN_SQL = (
    f"WITH {S.TOKENIZED}, w AS (SELECT created_at, unnest(tokens) AS term FROM tk) "
    "SELECT term, min(created_at) AS first_at, max(created_at) AS last_at, count(*) AS cnt FROM w "
    "WHERE term IN (SELECT term FROM watch_terms) GROUP BY term"
)
PHRASE_COOCCURRENCE_BY_DAY_SQL = (
    f"WITH r AS (SELECT row_number() OVER () AS rid, post_id, {S.utc_day('created_at')} AS day, {S.TOKENS} AS tokens FROM posts), "
    "w AS (SELECT DISTINCT rid, post_id, day, unnest(tokens) AS term FROM r), "
    "m AS (SELECT * FROM w WHERE term IN (SELECT term FROM watch_terms)) "
    "SELECT a.day, a.term AS term_a, b.term AS term_b, count(DISTINCT a.post_id) AS posts "
    "FROM m a JOIN m b ON a.rid = b.rid AND a.term < b.term GROUP BY a.day, a.term, b.term"
)
WATCH_LIST_SUGGESTIONS_SQL = (
    "WITH latest AS (SELECT * FROM posts QUALIFY row_number() OVER "
    "(PARTITION BY post_id ORDER BY received_at DESC, text DESC NULLS LAST) = 1), "
    f"uses AS (SELECT post_id, unnest({S.TOKENS}) AS word FROM latest), "
    f"w AS (SELECT DISTINCT post_id, {_NORM.format(x='word')} AS term FROM uses), "
    f"entries AS (SELECT DISTINCT list_name, {_NORM.format(x='term')} AS term FROM watch_terms), "
    "l AS (SELECT DISTINCT list_name, post_id FROM w JOIN entries USING (term) WHERE term <> ''), "
    "t AS (SELECT * FROM w WHERE term[1] IN ('#', '@') AND length(term) > 1 AND term NOT IN (SELECT term FROM entries)), "
    "p AS (SELECT count(*) AS p FROM latest), c AS (SELECT term, count(*) AS c FROM t GROUP BY term), "
    "e AS (SELECT list_name, count(*) AS e FROM l GROUP BY list_name), "
    "b AS (SELECT list_name, term, count(*) AS b FROM l JOIN t USING (post_id) GROUP BY ALL), "
    "s AS (SELECT list_name, term, b AS posts, b * ln(b * p / (c * e)) AS strength "
    "FROM b JOIN c USING (term) JOIN e USING (list_name), p WHERE b * p > c * e) "
    "SELECT list_name, row_number() OVER (PARTITION BY list_name ORDER BY strength DESC, term) AS rank, term, posts, strength "
    "FROM s QUALIFY rank <= 10"
)
