"""Whitened coordinates equal those of plain integer and matrix arithmetic."""

from __future__ import annotations

import math

import numpy as np
import pytest

from termstats.llm.whitening import scatter, whiten, whitened_embeddings

SCHEMA = "vec_id long, embedding array<float>, component string"


@pytest.mark.parametrize("rows, columns, top", [(1, 1, 1), (64, 3, 2), (65, 5, 90), (1000, 4, 2**20), (3, 2, 2**51)])
def test_scatter_is_exact(rows, columns, top):
    values = np.random.default_rng(rows).integers(0, top, (rows, columns))
    exact = values.astype(object)
    assert (scatter(values) == exact.T.dot(exact)).all()


def _check(rows, got, components=16):
    """Compare with sums over Python integers; the sign of a component is free."""
    usable = {}
    for vec_id, vector, *_ in rows:
        if vector and all(c is not None and math.isfinite(c) for c in vector):
            usable[vec_id] = tuple(math.floor(64 * float(np.float32(c))) + 1_000_000 for c in vector)
    distinct = np.array(sorted(set(usable.values())), dtype=object)
    n, sums = len(distinct), distinct.sum(axis=0)
    centred = (n * distinct - sums).astype(float) / n
    variances, vectors = np.linalg.eigh(centred.T @ centred / n)
    variances, vectors = variances[::-1][:components], vectors[:, ::-1][:, :components]
    real = variances > 1e-9 * variances[0]
    shares = variances / np.trace(centred.T @ centred / n)
    assert len(got) == len(usable) * real.sum()
    table = {(row.vec_id, row.component): row for row in got}
    for k in range(int(real.sum())):
        signs = set()
        for vec_id, x in usable.items():
            row = table[vec_id, k + 1]
            want = ((n * np.array(x, dtype=object) - sums).astype(float) / n) @ vectors[:, k] / math.sqrt(variances[k])
            assert row.n == n and row.deviation == sum((n * a - s) ** 2 for a, s in zip(x, sums))
            assert row.explained == pytest.approx(shares[k], rel=1e-9) and row.identity_error < 1e-9
            assert abs(row.whitened) == pytest.approx(abs(want), abs=1e-6)
            if abs(want) > 1e-3:
                signs.add(row.whitened * want > 0)
        assert len(signs) == 1


def test_odd_vectors(spark):
    draw = np.random.default_rng(8)
    rows = [(k, draw.normal(size=6).tolist(), "x") for k in range(200)]
    rows += [(k, rows[3][1], "copy") for k in range(200, 400)]
    rows += [(401, None, "x"), (402, [1.0, None, 0.0, 0.0, 0.0, 0.0], "x"), (403, [math.nan] * 6, "x"), (404, [math.inf, 0.0, 0.0, 0.0, 0.0, 0.0], "x"), (405, [], "x")]
    got = whiten(spark.createDataFrame(rows, SCHEMA).repartition(4)).collect()
    _check(rows, got)
    shorter = spark.createDataFrame([*rows, (500, [1.0, 2.0], "x")], SCHEMA)
    assert whiten(shorter).where("vec_id = 500").count() == 0


def test_tables_without_variance(spark):
    assert whiten(spark.createDataFrame([], SCHEMA)).collect() == []
    assert whiten(spark.createDataFrame([(1, None, "x")], SCHEMA)).collect() == []
    assert whiten(spark.createDataFrame([(1, [1.0, 2.0], "x"), (2, [1.0, 2.0], "x")], SCHEMA)).collect() == []
    line = [(k, [float(k), 2.0 * k], "x") for k in range(9)]  # one direction only
    _check(line, whiten(spark.createDataFrame(line, SCHEMA)).collect())


def test_very_large_entries(spark):
    rows = [(k, [1e30 if k else 0.0, float(k)], "x") for k in range(3)]
    assert {row.deviation for row in whiten(spark.createDataFrame(rows, SCHEMA)).collect()} == {None}


def test_whole_table(spark, sf0001):
    rows = [tuple(r) for r in spark.read.parquet(f"{sf0001}/embeddings.parquet").select("vec_id", "embedding").collect()]
    _check(rows, whitened_embeddings(spark, sf0001).collect())
