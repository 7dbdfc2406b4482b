"""Whitening of embeddings: uncorrelated coordinates of equal spread, from exact sums.

Entries are scaled to whole numbers. The sums of products of all pairs of dimensions come
from bit planes: one bit of one dimension over many rows is packed into 64-bit words, and the
rows in which two bits are both set are counted by ``AND`` and popcount. Weighted by what the
bits are worth, these counts are the exact sums, which are centred as integers before a
single division. Only the sums, whose number follows from the number of dimensions, reach
the driver.
"""

from __future__ import annotations

from collections.abc import Iterator
from decimal import Decimal
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termstats.sinks.steps import keep
from termstats.sources.tables import read_table

#: An entry c becomes floor(SCALE * c) + ORIGIN; beyond LIMIT it counts as the limit.
SCALE, ORIGIN, LIMIT = 64, 1_000_000, 2.0**50

#: Rows whose bit planes are held at once.
ROWS = 16_384


class Whitening(NamedTuple):
    """What is known of the distinct vectors: their number, sums and components."""

    n: int
    sums: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    explained: np.ndarray
    identity_error: float


def _points(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Whole numbers of the usable vectors, less ``ORIGIN``, as 64-bit integers end to end."""
    for batch in batches:
        vectors = batch.column("embedding")
        sizes = np.asarray(vectors.value_lengths().fill_null(0))
        entries = vectors.flatten()
        entries = entries.cast(pa.float64()).fill_null(np.nan).to_numpy(zero_copy_only=False)
        bounds = np.concatenate([[0], np.cumsum(sizes)])
        wrong = np.concatenate([[0], np.cumsum(~np.isfinite(entries))])
        use = np.flatnonzero((sizes > 0) & (wrong[bounds[1:]] == wrong[bounds[:-1]]))
        scaled = np.clip(np.floor(SCALE * np.nan_to_num(entries)), -LIMIT, LIMIT).astype(np.int64)
        points = [scaled[a:b].tobytes() for a, b in zip(bounds[use], bounds[use + 1])]
        yield pa.RecordBatch.from_arrays(
            [batch.column("vec_id").take(pa.array(use)), pa.array(sizes[use], pa.int32()), pa.array(points, pa.binary())],
            ["vec_id", "size", "point"],
        )


def _matrix(points: pa.Array, size: int) -> np.ndarray:
    return np.frombuffer(b"".join(points.to_pylist()), dtype=np.int64).reshape(-1, size)


def bit_planes(values: np.ndarray) -> np.ndarray:
    """Pack each bit of each column of non-negative integers into words: column, bit, word."""
    rows, columns = values.shape
    width = max(int(values.max()).bit_length(), 1)
    packed = np.zeros((columns, width, -(-rows // 64) * 8), dtype=np.uint8)
    turned = np.ascontiguousarray(values.T)
    for bit in range(width):
        packed[:, bit, : -(-rows // 8)] = np.packbits(((turned >> bit) & 1).astype(np.uint8), axis=1)
    return packed.view(np.uint64)


def scatter(values: np.ndarray) -> np.ndarray:
    """Exact sums of products of the columns of non-negative integers, from their bit planes."""
    planes = bit_planes(values)
    columns, width, _ = planes.shape
    flat = planes.reshape(columns * width, -1)
    both = np.zeros((len(flat), len(flat)), dtype=np.int64)
    for k, plane in enumerate(flat):
        both[k, k:] = np.bitwise_count(flat[k:] & plane).sum(axis=1, dtype=np.int64)
    both += np.triu(both, 1).T
    # Sums that could exceed 64 bits are added as Python integers.
    worth = np.array([1 << bit for bit in range(width)], dtype=object if 2 * width + len(values).bit_length() > 62 else np.int64)
    half = both.reshape(-1, columns, width).dot(worth).reshape(columns, width, columns)
    return (half * worth[:, None]).sum(axis=1)


def _moments(size: int):
    """Partial sums of a task: the number of rows, sums of columns, sums of products, end to end."""
    upper = np.triu_indices(size)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 + size + len(upper[0]), dtype=object)
        for batch in batches:
            for begin in range(0, batch.num_rows, ROWS):
                values = _matrix(batch.column("point").slice(begin, ROWS), size)
                least = values.min(axis=0)
                raised = values - least
                sums, least = raised.astype(object).sum(axis=0) if raised.max() > 2**40 else raised.sum(axis=0).astype(object), least.astype(object)
                shifted = np.outer(least, sums)
                products = scatter(raised) + shifted + shifted.T + len(values) * np.outer(least, least)
                total += np.concatenate([[len(values)], sums + len(values) * least, products[upper]])
        if total[0]:
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.arange(len(total))), pa.array([Decimal(int(v)) for v in total], pa.decimal128(38, 0))], ["place", "total"]
            )

    return add


def fit(points: DataFrame, size: int, components: int) -> Whitening:
    """Components of the distinct ``point`` values, each counted once, by falling variance."""
    totals = points.select("point").distinct().mapInArrow(_moments(size), "place long, total decimal(38,0)")
    rows = totals.groupBy("place").agg(F.sum("total").alias("total")).orderBy("place").collect()
    n, *rest = (int(row.total) for row in rows)
    sums, products = np.array(rest[:size], dtype=object), np.zeros((size, size), dtype=object)
    products[np.triu_indices(size)] = rest[size:]
    products += np.triu(products, 1).T
    covariance = (n * products - np.outer(sums, sums)).astype(float) / float(n * n)
    variances, vectors = np.linalg.eigh(covariance)
    # Directions in which the vectors do not differ have no whitened coordinate.
    order = np.argsort(-variances, kind="stable")[:components]
    order = order[variances[order] > size * np.finfo(float).eps * max(variances.max(), 0.0)]
    variances, vectors = variances[order], vectors[:, order]
    scaled = vectors / np.sqrt(variances)
    error = np.abs(scaled.T @ covariance @ scaled - np.eye(len(order))).max(initial=0.0)
    return Whitening(n, sums, scaled, variances, variances / np.trace(covariance), float(error))


def _whiten(found: Whitening):
    size, count = found.components.shape
    mean = np.array([float(s) / found.n for s in found.sums])

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin in range(0, batch.num_rows, ROWS):
                part = batch.slice(begin, ROWS)
                values = _matrix(part.column("point"), size)
                fits = size * (found.n * int(np.abs(values).max()) + max(abs(s) for s in found.sums)) ** 2 < 2**63
                exact = np.int64 if fits else object
                deviation = ((found.n * values.astype(exact) - found.sums.astype(exact)) ** 2).sum(axis=1)
                deviation = pa.array(deviation if fits else [v if v < 2**63 else None for v in deviation], pa.int64())
                row = pa.array(np.repeat(np.arange(len(values)), count))
                everywhere = len(values) * count
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column("vec_id").take(row),
                        pa.array(np.tile(np.arange(1, count + 1, dtype=np.int32), len(values))),
                        pa.array(np.full(everywhere, found.n)),
                        deviation.take(row),
                        pa.array(((values - mean) @ found.components).ravel()),
                        pa.array(np.tile(found.explained, len(values))),
                        pa.array(np.full(everywhere, found.identity_error)),
                    ],
                    ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"],
                )

    return score


def whiten(embeddings: DataFrame, components: int = 16) -> DataFrame:
    """Whitened coordinates of ``embeddings (vec_id, embedding)``, a row for each vector and component.

    The components are fitted on the distinct vectors, so copies have no weight, and numbered
    from 1 by falling variance. Returns ``vec_id, component, n`` (distinct vectors),
    ``deviation`` (squared distance from the mean, times n squared, exact; null if a 64-bit
    integer cannot hold it), ``whitened``, ``explained`` (the component's share of the
    variance) and ``identity_error`` (how far the covariance of the whitened vectors is from
    the identity matrix, at most).

    Vectors that are null or empty, or hold a null, NaN or infinite entry, have no rows, nor have
    those of another length than most. Directions without variance are no components. Repeated
    rows and null ids stay.
    """
    kind = embeddings.schema["vec_id"].dataType.simpleString()
    points = keep(
        embeddings.select("vec_id", F.col("embedding").cast("array<double>")).mapInArrow(_points, f"vec_id {kind}, size int, point binary"),
        "points",
    )
    usual = points.groupBy("size").count().orderBy(F.desc("count"), F.desc("size")).first()
    schema = f"vec_id {kind}, component int, n long, deviation long, whitened double, explained double, identity_error double"
    if usual is None:
        return embeddings.sparkSession.createDataFrame([], schema)
    points = points.where(F.col("size") == usual["size"])
    return points.mapInArrow(_whiten(fit(points, usual["size"], components)), schema)


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The first 16 whitened coordinates of all embeddings of a folder of tables."""
    return whiten(read_table(spark, folder, "embeddings", ["vec_id", "embedding"]))
