"""DuckDB statements of the tokeniser and n-grams, used to state the jobs' results in SQL.

The SQL of a job states its result independently of the Spark plan, over
the tables registered as views (``posts``, ``post_lines``, ``watch_terms``).
"""

from __future__ import annotations

# Tokens of column `text`: split at runs of the six ASCII whitespace characters; a
# leading run gives one empty token; empty text is one empty token; null or
# whitespace-only text gives none.
TOKENS = (
    "CASE WHEN text = '' THEN [''] "
    "WHEN text IS NULL OR NOT regexp_matches(text, '[^ \\t\\n\\x0B\\f\\r]') THEN []::VARCHAR[] "
    "ELSE regexp_split_to_array(regexp_replace(text, '[ \\t\\n\\x0B\\f\\r]+$', ''), '[ \\t\\n\\x0B\\f\\r]+') END"
)


def ngrams(n: int, tokens: str = "tokens") -> str:
    """The n-grams of list column ``tokens``; a leading empty token adds no space."""
    return (
        f"list_transform(range(1, len({tokens}) - {n} + 2), "
        f"lambda i: ltrim(array_to_string({tokens}[i : i + {n} - 1], ' '), ' '))"
    )


# UTC calendar day and hour of a timestamp column, without time-zone settings.
def utc_day(col: str) -> str:
    return f"(DATE '1970-01-01' + CAST(floor(epoch_us({col}) / 86400000000) AS INTEGER))"


def utc_hour(col: str) -> str:
    return f"make_timestamp(CAST(floor(epoch_us({col}) / 3600000000) * 3600000000 AS BIGINT))"


TOKENIZED = f"tk AS (SELECT *, {TOKENS} AS tokens FROM posts)"
WORDS = "words AS (SELECT unnest(tokens) AS term FROM tk)"
WORD_COUNTS = "wc AS (SELECT term, count(*) AS cnt FROM words GROUP BY term)"
WATCH_HITS = "hits AS (SELECT w.term, c.cnt, w.entry_no, w.list_name FROM watch_terms w JOIN wc c ON w.term = c.term)"
