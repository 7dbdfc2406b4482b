"""Column expressions shared by every job."""

from termstats.functions.normalize import lenient_norm, norm_term
from termstats.functions.text import (
    ASCII_WHITESPACE,
    hour_start,
    is_hashtag,
    is_mention,
    ngram_text,
    ngram_windows,
    ngrams,
    token_count,
    tokens,
    utc_day,
)

__all__ = [
    "ASCII_WHITESPACE",
    "hour_start",
    "is_hashtag",
    "is_mention",
    "lenient_norm",
    "ngram_text",
    "ngram_windows",
    "ngrams",
    "norm_term",
    "token_count",
    "tokens",
    "utc_day",
]
