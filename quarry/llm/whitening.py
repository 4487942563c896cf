"""Whitening of vectors: their leading principal components, scaled to unit variance.

Tasks add up the vectors and their centred products; what reaches the driver grows with the square of
the number of dimensions, not with the number of vectors. The components found there go back to all
tasks, which project every vector.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.eigenvectors import leading_eigenvectors

#: Entries are rounded down to steps of 1 / SCALE and shifted to positive whole numbers.
SCALE, SHIFT = 1024, 100_000
RESULT = (
    "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
)


def whole_vectors(vectors: DataFrame) -> DataFrame:
    """``vec_id, x``: the usable vectors as whole numbers."""
    vector = F.col("embedding").cast("array<double>")
    usable = F.forall(vector, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) != float("inf")))
    # Spark may look at sizes before it drops rows, so unusable vectors must not be computed at all.
    x = F.when(usable, F.transform(vector, lambda c: F.floor(c * SCALE) + SHIFT))
    return vectors.select("vec_id", x.alias("x")).where("x is not null")


def _matrix(column: pa.Array) -> np.ndarray:
    """Vectors of one length as the rows of a matrix."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _total(rows: DataFrame, part: Callable[[np.ndarray], np.ndarray], shape: tuple[int, int]) -> np.ndarray:
    """The sum of ``part(x)`` over all batches of vectors, added up by Spark entry by entry."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(part(_matrix(batch.column("x"))) for batch in batches if batch.num_rows)
        if isinstance(total, np.ndarray):
            flat = total.ravel()
            yield pa.record_batch([pa.array(np.arange(len(flat))), pa.array(flat)], names=["place", "value"])

    sums = rows.select("x").mapInArrow(add, "place long, value double").groupBy("place").agg(F.sum("value").alias("value"))
    total = np.zeros(shape[0] * shape[1])
    for row in sums.collect():
        total[row.place] = row.value
    return total.reshape(shape)


def whiten(vectors: DataFrame, components: int = 8) -> DataFrame:
    """``vec_id, component, n, deviation, whitened, explained, identity_error`` for every vector.

    ``vectors`` has ``vec_id`` and ``embedding``. Vectors that are null or hold null or non-finite
    entries are left out. ``n`` counts the others, ``deviation`` is the exact squared distance of n
    times the vector from the sum of all (null if a long cannot hold it), ``whitened`` the centred
    vector along a component in units of its spread, ``explained`` the component's share of the
    variance, and ``identity_error`` how far the covariance of all whitened values is from the
    identity at most.

    Components along which nothing varies do not exist, so equal vectors, a single one and an
    empty table give no rows. Of vectors of several lengths only those of the most frequent length
    (the larger of equals) take part. Repeated rows count and return as often as they occur.
    Entries must be below 2**40 in size. Other columns are ignored.
    """
    spark = vectors.sparkSession
    rows = whole_vectors(vectors)
    # One row per dimension of each length.
    sums = rows.select(F.size("x").alias("size"), F.posexplode("x").alias("place", "value"))
    sums = sums.groupBy("size", "place").agg(F.count("*").alias("n"), F.sum("value").alias("total")).collect()
    if not sums:
        return spark.createDataFrame([], RESULT)
    n, size = max((row.n, row.size) for row in sums)
    total = np.zeros(size, np.int64)
    for row in sums:
        if row.size == size:
            total[row.place] = row.total
    rows = rows.where(F.size("x") == size)

    def centred(x: np.ndarray) -> np.ndarray:
        return (n * x - total) / n  # whole numbers up to the division, so nothing cancels

    def products(x: np.ndarray) -> np.ndarray:
        return centred(x).T @ centred(x)

    covariance = _total(rows, products, (size, size)) / n
    values, directions = leading_eigenvectors((covariance + covariance.T) / 2, components)
    k = len(values)
    if not k:
        return spark.createDataFrame([], RESULT)
    scaled = directions / np.sqrt(values)
    explained = values / np.trace(covariance)

    def whitened_products(x: np.ndarray) -> np.ndarray:
        whitened = centred(x) @ scaled
        return whitened.T @ whitened

    error = float(np.abs(_total(rows, whitened_products, (k, k)) / n - np.eye(k)).max())

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            x = _matrix(batch.column("x"))
            deviation = ((n * x - total) ** 2).sum(axis=1)
            too_large = (centred(x) ** 2).sum(axis=1) * float(n) ** 2 >= 2.0**63
            columns = [
                pa.array(np.repeat(batch.column("vec_id").to_numpy(zero_copy_only=False), k), pa.int64()),
                pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), len(x))),
                pa.array(np.full(len(x) * k, n)),
                pa.array(np.repeat(deviation, k), mask=np.repeat(too_large, k)),
                pa.array((centred(x) @ scaled).ravel()),
                pa.array(np.tile(explained, len(x))),
                pa.array(np.full(len(x) * k, error)),
            ]
            yield pa.record_batch(columns, names=[field.split()[0] for field in RESULT.split(", ")])

    return rows.mapInArrow(project, RESULT)
