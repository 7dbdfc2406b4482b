"""Ranked search equals scoring every document for every query."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np

from termstats.llm import ranked_search
from termstats.llm.ranked_search import Treap, benchmark_matches, best_columns, build_index, search

_LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def _terms(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", (text or "").translate(_LOWER))


def _ranking(documents, items, n=20):
    uses = [(doc_id, Counter(_terms(text))) for doc_id, text in documents]
    uses = [(doc_id, held) for doc_id, held in uses if held]
    total = sum(sum(held.values()) for _, held in uses)
    df = Counter(term for _, held in uses for term in held)
    out = []
    for item_id, text in items:
        scores = []
        for doc_id, held in uses:
            length = 75 + 25 * sum(held.values()) * len(uses) // total
            score = sum(
                math.floor(1000 * math.log((2 * len(uses) + 2) / (2 * df[t] + 1))) * (10**9 * held[t] // (1000 * held[t] + 12 * length))
                for t in _terms(text)
                if t in held
            )
            if score > 0:
                scores.append((-score, doc_id is not None, doc_id))
        out += [(item_id, rank, doc_id, -score) for rank, (score, _, doc_id) in enumerate(sorted(scores)[:n], 1)]
    return sorted(out, key=repr)


def _got(df):
    return sorted((tuple(row) for row in df.collect()), key=repr)


def test_best_columns_of_random_grids():
    draw = np.random.default_rng(3)
    for rows, columns in ((1, 1), (1, 9), (40, 1), (7, 100), (90, 33)):
        grid = draw.integers(0, 5, (rows, columns)) * draw.integers(0, 2, (rows, columns))
        grid[0, 0] = 3
        row, column = np.nonzero(grid)
        treap = Treap.unpack(*Treap.pack(row, column, grid[row, column]))
        asked = [(s, r, int(draw.integers(0, 4))) for s in range(6) for r in sorted(set(draw.integers(0, rows, 5).tolist()))]
        found = best_columns(treap, *(np.array(x) for x in zip(*asked)), 4)
        want = []
        for s in range(6):
            sums = sum(w * grid[r] for t, r, w in asked if t == s)
            want += [(s, int(c), int(sums[c])) for c in np.lexsort((np.arange(columns), -sums))[:4] if sums[c] > 0]
        assert list(zip(*(x.tolist() for x in found))) == want


def test_rows_of_every_kind(spark, odd, odd_rows, nothing, monkeypatch):
    # Made-up queries: repeated words, none, unknown ones, and an id that stands twice.
    asked = [(1, "w1 w2 W2 w399 a b"), (2, None), (3, "!!"), (4, "nowhere"), (5, "a"), (5, "one ünï 中文"), (None, "w7 cödé here"), (6, "Ünï")]
    queries = spark.createDataFrame([(*row, "x") for row in asked], "item_id long, text string, doc_id string")
    want = _ranking([(r[0], r[1]) for r in odd_rows], [row for row in asked if row != (5, "a")])
    assert _got(search(build_index(odd), queries)) == want
    monkeypatch.setattr(ranked_search, "BLOCK_BYTES", 50)  # many small blocks
    assert _got(search(build_index(odd), queries)) == want
    assert _got(search(build_index(nothing), queries)) == []
    assert _got(search(build_index(odd), queries.limit(0))) == []


def test_ties_are_ranked_by_id(spark):
    draw = random.Random(4)
    rows = [(k, draw.choice(["red fox", "blue fox", "red hen red"])) for k in range(500)]
    documents = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    queries = [(k, draw.choice(["red fox fox", "hen", "blue", "red"])) for k in range(150)]
    assert _got(search(build_index(documents), spark.createDataFrame(queries, "item_id long, text string"), 30)) == _ranking(rows, queries, 30)


def test_benchmark_matches_of_a_folder(spark, sf0001):
    documents, items = (
        [tuple(r) for r in spark.read.parquet(f"{sf0001}/{name}.parquet").select(key, "text").collect()]
        for name, key in (("documents", "doc_id"), ("benchmark", "item_id"))
    )
    assert _got(benchmark_matches(spark, sf0001)) == _ranking(documents, items)
