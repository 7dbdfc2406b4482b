"""Readers for the post archive, the raw feed and the watch-lists."""
from termstats.sources.tables import (
    POSTS_SCHEMA,
    read_post_lines,
    read_posts,
    read_table,
    read_text_lines,
    read_watch_terms,
)

__all__ = [
    "POSTS_SCHEMA",
    "read_post_lines",
    "read_posts",
    "read_table",
    "read_text_lines",
    "read_watch_terms",
]
