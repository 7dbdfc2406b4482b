"""Rows that every text job has to cope with."""

from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, kept string, spans int, score string"


@pytest.fixture(scope="session")
def odd_rows() -> list[tuple]:
    """Made-up texts: nulls, empty ones, ties, repeated rows, a very long one, and columns with clashing names."""
    words = [f"w{k}" for k in range(400)]
    draw = random.Random(5)
    long = " ".join(draw.choice(words) for _ in range(30_000))
    texts = [None, "", " \t\n ", "one", "a b c d e f", "a b c d e f", "Ünï cödé ½ 中文  x", "x" * 70_000, long, long + " end", "!!! ... 123"]
    rows = [(k, t, None if k % 3 else "en", None, "no", 1, "s") for k, t in enumerate(texts)]
    return [*rows, rows[4], (None, "no id here", "en", None, None, None, None)]


@pytest.fixture(scope="session")
def odd(spark, odd_rows):
    return spark.createDataFrame(odd_rows, SCHEMA).repartition(3)


@pytest.fixture(scope="session")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="session")
def prose():
    """Texts in two invented languages with some near copies."""
    draw = random.Random(11)
    stems = {"en": ["the", "thing", "and", "over", "with", "house"], "xx": ["zoq", "quxa", "vazi", "ziqu", "xov", "qaz"]}
    rows = []
    for k in range(120):
        lang = "en" if k % 2 else "xx"
        rows.append((k, " ".join(draw.choice(stems[lang]) + draw.choice(stems[lang]) for _ in range(draw.randint(30, 90))), lang))
    for k in range(120, 160):  # near copies: a few words replaced
        words = rows[draw.randrange(100)][1].split()
        for _ in range(draw.randint(0, 3)):
            words[draw.randrange(len(words))] = "other"
        rows.append((k, " ".join(words), "en"))
    return rows
