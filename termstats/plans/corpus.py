"""Term statistics over the post archive (``posts.text``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termstats.functions.text import hour_start, utc_day
from termstats.operators import counts as C
from termstats.operators import collocations
from termstats.operators.archive import latest_copies
from termstats.operators.matching import daily_trend
from termstats.operators.mining import frequent_phrases
from termstats.operators.ranking import top_n as take_top
from termstats.operators.ranking import top_n_per_group
from termstats.operators.stats import corpus_totals as totals
from termstats.operators.stats import text_length_stats as length_stats
from termstats.plans import _sql as S
from termstats.plans._common import output_dir
from termstats.sinks.files import format_counts as render_counts
from termstats.sinks.files import read_counts, write_counts
from termstats.sources.tables import read_posts


def _texts(spark: SparkSession, base_dir: str, *extra: str) -> DataFrame:
    return read_posts(spark, base_dir, ["text", *extra])


def extract_text(spark: SparkSession, base_dir: str) -> DataFrame:
    """The text of every archive row, nulls and repeats kept."""
    return read_posts(spark, base_dir, ["text"])


def split_words(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per token occurrence."""
    return C.split_words(_texts(spark, base_dir))


def ngrams(spark: SparkSession, base_dir: str, n: int = 5) -> DataFrame:
    """One row per n-gram occurrence (n = 5)."""
    return C.ngram_rows(_texts(spark, base_dir), n)


def word_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Occurrences of each distinct token."""
    return C.word_counts(_texts(spark, base_dir))


def ngram_counts(spark: SparkSession, base_dir: str, n: int = 5) -> DataFrame:
    """Occurrences of each distinct 5-gram, written as a CSV counts folder and read back."""
    path = output_dir(spark, "ngram_counts", base_dir, f"n={n}")
    write_counts(C.ngram_counts(_texts(spark, base_dir), n), path)
    return read_counts(spark, path)


def bigram_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Occurrences of each distinct 2-gram."""
    return C.ngram_counts(_texts(spark, base_dir), 2)


def trigram_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Occurrences of each distinct 3-gram."""
    return C.ngram_counts(_texts(spark, base_dir), 3)


def filter_frequent(spark: SparkSession, base_dir: str, n: int = 2, threshold: int = 50) -> DataFrame:
    """2-grams occurring more than 50 times."""
    return C.filter_frequent(C.ngram_counts(_texts(spark, base_dir), n), threshold)


def top_n(spark: SparkSession, base_dir: str, n: int = 10) -> DataFrame:
    """The ten most frequent words: ``rank, term, cnt``."""
    return take_top(C.word_counts(_texts(spark, base_dir)), n)


def format_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Word counts rendered as ``term:count`` lines."""
    return render_counts(C.word_counts(_texts(spark, base_dir)), ":")


def corpus_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row of check totals of the archive."""
    return totals(_texts(spark, base_dir))


def text_length_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Post length in tokens per language tag."""
    return length_stats(_texts(spark, base_dir, "lang"))


def hashtag_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Occurrences of each hashtag, exactly as written."""
    return C.hashtag_counts(_texts(spark, base_dir))


def mention_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Occurrences of each mention, exactly as written."""
    return C.mention_counts(_texts(spark, base_dir))


def word_counts_by_lang(spark: SparkSession, base_dir: str) -> DataFrame:
    """Word frequencies per language tag (null tag one group)."""
    return C.word_counts(_texts(spark, base_dir, "lang"), by=["lang"])


def _with_day(spark: SparkSession, base_dir: str) -> DataFrame:
    return _texts(spark, base_dir, "created_at").select("text", utc_day("created_at").alias("day"))


def word_counts_by_day(spark: SparkSession, base_dir: str) -> DataFrame:
    """Word frequencies per UTC day of writing."""
    return C.word_counts(_with_day(spark, base_dir), by=["day"])


def hourly_hashtag_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hashtag occurrences per UTC hour of writing: ``window_start, term, cnt``."""
    hourly = _texts(spark, base_dir, "created_at").select("text", hour_start("created_at").alias("window_start"))
    return C.hashtag_counts(hourly, by=["window_start"])


def top_hashtags_per_day(spark: SparkSession, base_dir: str, n: int = 10) -> DataFrame:
    """The ten most used hashtags of each day: ``day, rank, term, cnt``."""
    return top_n_per_group(C.hashtag_counts(_with_day(spark, base_dir), by=["day"]), ["day"], n)


def hashtag_daily_trend(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per hashtag and UTC day it is used: ``cnt``, the previous calendar day's ``prev_cnt`` and ``change``."""
    return daily_trend(C.hashtag_counts(_with_day(spark, base_dir), by=["day"]))


def term_document_frequency(spark: SparkSession, base_dir: str) -> DataFrame:
    """For each word, the number of distinct post_ids using it."""
    return C.term_document_frequency(_texts(spark, base_dir, "post_id"))


def top_terms_per_user(spark: SparkSession, base_dir: str, n: int = 3) -> DataFrame:
    """The three most used words of each author: ``user_id, rank, term, cnt``."""
    posts = _texts(spark, base_dir, "user_id").where(F.col("user_id").isNotNull())
    return top_n_per_group(C.word_counts(posts, by=["user_id"]), ["user_id"], n)


def word_counts_latest_posts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Word frequencies over the latest copy of each post."""
    posts = read_posts(spark, base_dir, ["post_id", "received_at", "text"])
    return C.word_counts(latest_copies(posts).select("text"))


def frequent_phrase_mining(spark: SparkSession, base_dir: str, threshold: int = 100) -> DataFrame:
    """Every n-gram of any length occurring more than 100 times: ``n, term, cnt``."""
    return frequent_phrases(_texts(spark, base_dir), threshold)


def word_collocations(spark: SparkSession, base_dir: str, threshold: int = 50) -> DataFrame:
    """Neighbouring words seen more than 50 times, with how much more often than by chance."""
    return collocations.word_collocations(_texts(spark, base_dir), threshold)


# The result stated in SQL (DuckDB over the tables as views) ---------------------

EXTRACT_TEXT_SQL = "SELECT text FROM posts"
SPLIT_WORDS_SQL = f"WITH {S.TOKENIZED}, {S.WORDS} SELECT term FROM words"
NGRAMS_SQL = f"WITH {S.TOKENIZED} SELECT unnest({S.ngrams(5)}) AS term FROM tk"
WORD_COUNTS_SQL = f"WITH {S.TOKENIZED}, {S.WORDS}, {S.WORD_COUNTS} SELECT term, cnt FROM wc"


def ngram_counts_sql(n: int) -> str:
    return (
        f"WITH {S.TOKENIZED}, g AS (SELECT unnest({S.ngrams(n)}) AS term FROM tk) "
        "SELECT term, count(*) AS cnt FROM g GROUP BY term"
    )


NGRAM_COUNTS_SQL = ngram_counts_sql(5)
BIGRAM_COUNTS_SQL = ngram_counts_sql(2)
TRIGRAM_COUNTS_SQL = ngram_counts_sql(3)
FILTER_FREQUENT_SQL = f"SELECT * FROM ({BIGRAM_COUNTS_SQL}) WHERE cnt > 50"
TOP_N_SQL = (
    f"WITH {S.TOKENIZED}, {S.WORDS}, {S.WORD_COUNTS} "
    "SELECT CAST(row_number() OVER (ORDER BY cnt DESC, term) AS INTEGER) AS rank, term, cnt "
    "FROM wc ORDER BY cnt DESC, term LIMIT 10"
)
FORMAT_COUNTS_SQL = f"WITH {S.TOKENIZED}, {S.WORDS}, {S.WORD_COUNTS} SELECT term || ':' || cnt AS line FROM wc"
CORPUS_TOTALS_SQL = (
    f"WITH {S.TOKENIZED}, {S.WORDS} SELECT "
    "(SELECT count(*) FROM tk) AS n_rows, "
    "(SELECT count(*) FROM tk WHERE text IS NULL) AS null_texts, "
    "(SELECT count(*) FROM tk WHERE text = '') AS empty_texts, "
    "(SELECT count(*) FROM words) AS tokens, "
    "(SELECT count(DISTINCT term) FROM words) AS terms, "
    "(SELECT CAST(coalesce(sum(greatest(len(tokens) - 4, 0)), 0) AS BIGINT) FROM tk) AS fivegrams"
)
TEXT_LENGTH_STATS_SQL = (
    f"WITH {S.TOKENIZED} SELECT lang, count(*) AS n_rows, "
    "count(*) FILTER (WHERE text IS NULL) AS null_texts, "
    "CAST(sum(len(tokens)) AS BIGINT) AS tokens, CAST(max(len(tokens)) AS BIGINT) AS max_tokens, "
    "CAST(sum(len(tokens)) AS DOUBLE) / nullif(count(text), 0) AS avg_tokens "
    "FROM tk GROUP BY lang"
)
HASHTAG_COUNTS_SQL = (
    f"WITH {S.TOKENIZED}, {S.WORDS} SELECT term, count(*) AS cnt FROM words "
    "WHERE starts_with(term, '#') AND length(term) >= 2 GROUP BY term"
)
MENTION_COUNTS_SQL = (
    f"WITH {S.TOKENIZED}, {S.WORDS} SELECT term, count(*) AS cnt FROM words "
    "WHERE starts_with(term, '@') AND length(term) >= 2 GROUP BY term"
)
WORD_COUNTS_BY_LANG_SQL = (
    f"WITH {S.TOKENIZED}, w AS (SELECT lang, unnest(tokens) AS term FROM tk) "
    "SELECT lang, term, count(*) AS cnt FROM w GROUP BY lang, term"
)
WORD_COUNTS_BY_DAY_SQL = (
    f"WITH {S.TOKENIZED}, w AS (SELECT {S.utc_day('created_at')} AS day, unnest(tokens) AS term FROM tk) "
    "SELECT day, term, count(*) AS cnt FROM w GROUP BY day, term"
)
HOURLY_HASHTAG_COUNTS_SQL = (
    f"WITH {S.TOKENIZED}, w AS (SELECT {S.utc_hour('created_at')} AS window_start, unnest(tokens) AS term FROM tk) "
    "SELECT window_start, term, count(*) AS cnt FROM w "
    "WHERE starts_with(term, '#') AND length(term) >= 2 GROUP BY window_start, term"
)
TOP_HASHTAGS_PER_DAY_SQL = (
    f"WITH {S.TOKENIZED}, w AS (SELECT {S.utc_day('created_at')} AS day, unnest(tokens) AS term FROM tk), "
    "c AS (SELECT day, term, count(*) AS cnt FROM w WHERE starts_with(term, '#') AND length(term) >= 2 GROUP BY day, term), "
    "r AS (SELECT day, CAST(row_number() OVER (PARTITION BY day ORDER BY cnt DESC, term) AS INTEGER) AS rank, term, cnt FROM c) "
    "SELECT * FROM r WHERE rank <= 10"
)
TERM_DOCUMENT_FREQUENCY_SQL = (
    f"WITH {S.TOKENIZED}, w AS (SELECT post_id, unnest(tokens) AS term FROM tk) "
    "SELECT term, count(DISTINCT post_id) AS posts FROM w GROUP BY term"
)
TOP_TERMS_PER_USER_SQL = (
    f"WITH {S.TOKENIZED}, w AS (SELECT user_id, unnest(tokens) AS term FROM tk WHERE user_id IS NOT NULL), "
    "c AS (SELECT user_id, term, count(*) AS cnt FROM w GROUP BY user_id, term), "
    "r AS (SELECT user_id, CAST(row_number() OVER (PARTITION BY user_id ORDER BY cnt DESC, term) AS INTEGER) AS rank, term, cnt FROM c) "
    "SELECT * FROM r WHERE rank <= 3"
)
WORD_COUNTS_LATEST_POSTS_SQL = (
    "WITH latest AS (SELECT * FROM posts QUALIFY row_number() OVER "
    "(PARTITION BY post_id ORDER BY received_at DESC, text DESC NULLS LAST) = 1), "
    f"tk AS (SELECT {S.TOKENS} AS tokens FROM latest), {S.WORDS}, {S.WORD_COUNTS} SELECT term, cnt FROM wc"
)
WORD_COLLOCATIONS_SQL = (
    f"WITH {S.TOKENIZED}, g AS (SELECT tokens, unnest(range(1, len(tokens))) AS i FROM tk), "
    "p AS (SELECT tokens[i] AS first_word, tokens[i + 1] AS second_word FROM g), "
    "c AS (SELECT first_word, second_word, count(*) AS cnt FROM p GROUP BY first_word, second_word), "
    "s AS (SELECT *, CAST(sum(cnt) OVER () AS DOUBLE) AS n, CAST(sum(cnt) OVER (PARTITION BY first_word) AS DOUBLE) AS f, "
    "CAST(sum(cnt) OVER (PARTITION BY second_word) AS DOUBLE) AS s FROM c) "
    "SELECT first_word, second_word, cnt, cnt * n / (f * s) AS lift FROM s WHERE cnt > 50"
)
HASHTAG_DAILY_TREND_SQL = (
    f"WITH {S.TOKENIZED}, w AS (SELECT {S.utc_day('created_at')} AS day, unnest(tokens) AS term FROM tk), "
    "c AS (SELECT term, day, count(*) AS cnt FROM w WHERE starts_with(term, '#') AND length(term) >= 2 GROUP BY term, day) "
    "SELECT a.term, a.day, a.cnt, coalesce(b.cnt, 0) AS prev_cnt, a.cnt - coalesce(b.cnt, 0) AS change "
    "FROM c a LEFT JOIN c b ON a.term = b.term AND b.day = a.day - 1"
)
