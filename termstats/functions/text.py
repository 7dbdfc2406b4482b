"""Tokeniser and n-gram expressions.

Tokens are the pieces of a text between runs of ASCII whitespace (space, tab, LF,
VT, FF, CR). Nothing else splits: U+00A0, U+2028 and U+3000 stay inside tokens, and
no case folding, punctuation stripping or Unicode normalisation is applied, so
``#ABC``, ``#abc`` and ``#ABC,`` are three different terms.

Edge cases:

* a leading whitespace run yields one empty token, a trailing run yields none;
* an empty text is a single empty token;
* a null or whitespace-only text yields no tokens.

Everything here is a built-in Spark expression, so it runs inside whole-stage
codegen on the executors; no row ever passes through Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The six ASCII whitespace characters that separate tokens.
ASCII_WHITESPACE = " \t\n\u000b\u000c\r"
# The same set as a regular expression matching one run of them.
_WHITESPACE_RUN = "[ \\t\\n\\x0B\\f\\r]+"


def _empty() -> Column:
    return F.array().cast("array<string>")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def tokens(text: Column | str) -> Column:
    """Array of the whitespace-separated tokens of ``text`` (see module docstring)."""
    t = _col(text)
    trimmed = F.rtrim(t, F.lit(ASCII_WHITESPACE))
    return (
        F.when(t.isNull(), _empty())
        .when(t == F.lit(""), F.array(F.lit("")))
        .when(trimmed == F.lit(""), _empty())
        .otherwise(F.split(trimmed, _WHITESPACE_RUN))
    )


def token_count(text: Column | str) -> Column:
    """Number of tokens of ``text``; 0 for null or whitespace-only text."""
    return F.size(tokens(text))


def ngrams(token_array: Column | str, n: int) -> Column:
    """Array of the overlapping ``n``-grams of a token array.

    An n-gram is ``n`` consecutive tokens joined by single spaces; an empty token
    (only ever the first one) fills a slot but adds no space. ``t`` tokens give
    ``max(0, t - n + 1)`` n-grams.

    Pass a column that already holds the tokens (select them first): if the
    tokeniser is written inside this expression, the text is split again for
    every n-gram.
    """
    if not isinstance(n, int) or isinstance(n, bool) or n < 1:
        raise ValueError(f"n-gram size must be a positive integer, got {n!r}")
    arr = _col(token_array)
    if n == 1:
        return arr
    windows = F.transform(
        F.sequence(F.lit(1), F.size(arr) - F.lit(n - 1)),
        lambda i: F.array_join(F.array_remove(F.slice(arr, i, n), ""), " "),
    )
    return F.when(F.size(arr) >= F.lit(n), windows).otherwise(_empty())


def ngram_windows(token_array: Column | str, n: int) -> Column:
    """The runs of ``n`` consecutive tokens as an array of structs (one field per slot).

    ``arrays_zip`` of the token array shifted by 0..n-1 places: compiled code with
    no per-element lambda. Null when there are fewer than ``n`` tokens, so
    ``inline`` yields no row. Join a struct's fields with ``ngram_text``.
    """
    if not isinstance(n, int) or isinstance(n, bool) or n < 1:
        raise ValueError(f"n-gram size must be a positive integer, got {n!r}")
    arr = _col(token_array)
    count = F.size(arr) - F.lit(n - 1)
    shifted = [F.slice(arr, F.lit(k + 1), F.greatest(count, F.lit(1))).alias(f"t{k}") for k in range(n)]
    return F.when(count >= F.lit(1), F.arrays_zip(*shifted))


def ngram_text(slots: list[Column]) -> Column:
    """Join one window's tokens with single spaces; an empty (first) token adds no space.

    Non-empty tokens never start with a space, so the only leading space comes from
    an empty first token, and ``ltrim`` removes exactly that.
    """
    return F.ltrim(F.concat_ws(" ", *slots))


def is_hashtag(term: Column | str) -> Column:
    """True for a token whose first character is ``#`` and that has two or more characters."""
    t = _col(term)
    return t.startswith("#") & (F.length(t) >= F.lit(2))


def is_mention(term: Column | str) -> Column:
    """True for a token whose first character is ``@`` and that has two or more characters."""
    t = _col(term)
    return t.startswith("@") & (F.length(t) >= F.lit(2))


_MICROS_PER_DAY = 86_400_000_000
_MICROS_PER_HOUR = 3_600_000_000


def utc_day(ts: Column | str) -> Column:
    """UTC calendar date of a timestamp, independent of the session time zone."""
    return F.date_from_unix_date(
        F.floor(F.unix_micros(_col(ts)) / F.lit(_MICROS_PER_DAY)).cast("int")
    )


def hour_start(ts: Column | str) -> Column:
    """The timestamp truncated to its UTC hour, independent of the session time zone."""
    micros = F.unix_micros(_col(ts))
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(_MICROS_PER_HOUR)))
