"""Plain-Python tokeniser and n-grams, stated independently of the Spark expressions."""

from __future__ import annotations

import re

_WS = " \t\n\x0b\x0c\r"
_RUN = re.compile("[ \t\n\x0b\x0c\r]+")


def tokens(text):
    if text is None:
        return []
    if text == "":
        return [""]
    stripped = text.rstrip(_WS)
    if not stripped:
        return []
    return _RUN.split(stripped)


def ngrams(toks, n):
    return [" ".join(t for t in toks[i : i + n] if t != "") for i in range(len(toks) - n + 1)]
