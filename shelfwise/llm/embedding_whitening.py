"""Whiten embeddings: uncorrelated components of variance one, from an exact covariance.

The covariance comes from variances alone.  For two dimensions a and b,
``var(a + b) - var(a) - var(b)`` is twice their covariance, so it is enough to sum the
squares of every centred dimension and of every sum of two.  Vectors are whole
numbers, such as fixed-point embeddings, and all sums are exact: large offsets, the order of
the rows and the number of tasks change nothing.  Only the finished matrix, whose
size depends on the dimensions alone, is decomposed in one place.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.staging import stored

COMPONENTS = 16
#: Numbers that a Python task works on at a time.
PIECE_NUMBERS = 1_000_000
#: Components with a smaller share of the largest variance count as having none.
NO_VARIANCE = 1e-12


@dataclass(frozen=True)
class Whitening:
    """A fitted transformation.  ``pivot`` is near the mean; ``rest`` is what the centred vectors still sum to."""

    n: int
    pivot: np.ndarray
    rest: np.ndarray
    variances: np.ndarray
    directions: np.ndarray
    total_variance: float

    def centred(self, vectors: np.ndarray) -> np.ndarray:
        return (vectors - self.pivot).astype(float) - (self.rest / self.n).astype(float)

    def apply(self, vectors: np.ndarray) -> np.ndarray:
        """Whitened components of each row; NaN where the component has no variance."""
        usable = self.variances > NO_VARIANCE * self.total_variance
        scale = np.sqrt(np.where(usable, self.variances, np.nan))
        return self.centred(vectors) @ self.directions / scale


def _pieces(batches: Iterator[pa.RecordBatch], dimensions: int) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    rows = max(1, PIECE_NUMBERS // dimensions)
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            piece = batch.slice(start, rows)
            yield piece, piece.column("vector").flatten().to_numpy(zero_copy_only=False).reshape(-1, dimensions)


def _exact(numbers: np.ndarray, limit: int) -> np.ndarray:
    """``numbers`` as they are if all stay below ``limit``, else as whole numbers of any size."""
    return numbers if np.abs(numbers).max(initial=0) < limit else numbers.astype(object)


def _column_sums(numbers: np.ndarray) -> np.ndarray:
    return _exact(numbers, (1 << 62) // max(1, len(numbers))).sum(axis=0).astype(object)


def _square_sums(numbers: np.ndarray) -> np.ndarray:
    return _column_sums(_exact(numbers, 1 << 31) ** 2)


def _totals(vectors: DataFrame, dimensions: int, measure: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The exact sum over all vectors of what ``measure`` returns: summed in each task, then by Spark."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for _, matrix in _pieces(batches, dimensions):
            total = measure(matrix) if total is None else total + measure(matrix)
        if total is not None:
            numbers = pa.array([Decimal(int(value)) for value in total], pa.decimal128(38, 0))
            yield pa.RecordBatch.from_arrays([pa.array(range(len(total)), pa.int32()), numbers], ["place", "total"])

    rows = vectors.mapInArrow(add, "place int, total decimal(38, 0)").groupBy("place").agg(F.sum("total").alias("total")).collect()
    return np.array([int(row.total) for row in sorted(rows)], dtype=object)


def fit_whitening(vectors: DataFrame, dimensions: int, components: int = COMPONENTS) -> Whitening:
    """Fit to the rows of ``vectors`` (vector: whole numbers, all of length ``dimensions``)."""
    *sums, n = _totals(vectors, dimensions, lambda matrix: np.append(_column_sums(matrix), len(matrix)))
    pivot = np.array([round(total / n) for total in sums], dtype=np.int64)
    rest = np.array([total - n * int(middle) for total, middle in zip(sums, pivot, strict=True)], dtype=object)

    def squares(matrix: np.ndarray) -> np.ndarray:
        """Sums of squares of each centred dimension, followed by those of its sum with every later one."""
        centred = _exact(matrix - pivot, 1 << 61)
        return np.concatenate([
            np.append(_square_sums(centred[:, [i]]), _square_sums(centred[:, i + 1:] + centred[:, [i]])) for i in range(dimensions)])

    spread = np.zeros((dimensions, dimensions), dtype=object)  # variance times n squared, of each dimension and each sum of two
    spread[np.triu_indices(dimensions)] = _totals(vectors, dimensions, squares)
    together = rest[:, None] + rest[None, :]
    np.fill_diagonal(together, rest)
    spread = n * spread - together**2
    own = spread.diagonal()
    covariance = np.diag((own / n**2).astype(float))
    for i in range(dimensions):
        for j in range(i + 1, dimensions):
            covariance[i, j] = covariance[j, i] = (spread[i, j] - own[i] - own[j]) / (2 * n**2)
    variances, directions = np.linalg.eigh(covariance)
    order = np.argsort(-variances, kind="stable")[:components]
    return Whitening(int(n), pivot, rest, variances[order], directions[:, order], float(np.trace(covariance)))


def _identity_error(vectors: DataFrame, model: Whitening) -> float | None:
    """The largest difference between the measured covariance of the whitened vectors and the identity."""
    usable = np.flatnonzero(model.variances > NO_VARIANCE * model.total_variance)
    width = len(usable)
    if not width:
        return None

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width, width + 1))
        for _, matrix in _pieces(batches, len(model.pivot)):
            white = model.apply(matrix)[:, usable]
            total += np.column_stack([white.T @ white, white.sum(axis=0)])
        yield pa.RecordBatch.from_arrays([pa.array(range(total.size), pa.int32()), pa.array(total.ravel())], ["place", "total"])

    rows = vectors.mapInArrow(add, "place int, total double").groupBy("place").agg(F.sum("total").alias("total")).collect()
    total = np.array([row.total for row in sorted(rows)]).reshape(width, width + 1) / model.n
    return float(np.abs(total[:, :-1] - np.outer(total[:, -1], total[:, -1]) - np.eye(width)).max())


def whiten(vectors: DataFrame, id_column: str = "vec_id", vector_column: str = "vector", components: int = COMPONENTS) -> DataFrame:
    """The whitened components of every row of ``vectors``, fitted to its distinct vectors.

    ``vector_column`` holds arrays of whole numbers.  Returns per row and component the id; component, from 1 by
    falling variance; n, the number of distinct vectors; deviation, the squared distance from
    their mean times n squared, exact, or null beyond 64 bits; whitened; explained, the component's share of all
    variance; identity_error, how far the whitened vectors are from uncorrelated components of variance one.
    A component without variance has null in whitened.  Rows whose vector is null,
    empty, holds a null or differs in length from most distinct vectors are left out;
    an empty table gives no rows.
    """
    known = vectors.select(F.col(id_column).alias("id"), F.col(vector_column).cast("array<bigint>").alias("vector")).where(
        (F.size("vector") > 0) & ~F.exists("vector", lambda entry: entry.isNull()))
    fitted = stored(known.select("vector").distinct(), "distinct_vectors")
    kind = known.schema["id"].dataType.simpleString()
    schema = f"`{id_column}` {kind}, component int, n long, deviation long, whitened double, explained double, identity_error double"
    usual = fitted.groupBy(F.size("vector").alias("length")).count().orderBy(F.desc("count"), "length").first()
    if usual is None:
        return vectors.sparkSession.createDataFrame([], schema)
    same_length = F.size("vector") == usual.length
    fitted = fitted.where(same_length)
    model = fit_whitening(fitted, usual.length, components)
    error = _identity_error(fitted, model)
    width = len(model.variances)
    explained = model.variances / model.total_variance if model.total_variance else np.full(width, np.nan)

    def transform(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, matrix in _pieces(batches, len(model.pivot)):
            scaled = _exact(_exact(matrix - model.pivot, (1 << 62) // model.n) * model.n - model.rest, 1 << 31)
            deviation = pa.array([int(value) if value < 1 << 63 else None for value in (scaled.astype(object) ** 2).sum(axis=1)], pa.int64())
            white = model.apply(matrix).ravel()
            repeat = pa.array(np.repeat(np.arange(batch.num_rows), width))
            rows = len(repeat)
            yield pa.RecordBatch.from_arrays([
                batch.column("id").take(repeat), pa.array(np.tile(np.arange(1, width + 1, dtype=np.int32), batch.num_rows)),
                pa.array(np.full(rows, model.n)), deviation.take(repeat), pa.array(white, mask=np.isnan(white)),
                pa.array(np.tile(explained, batch.num_rows), from_pandas=True), pa.array([error] * rows, pa.float64()),
            ], [id_column, "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return known.where(same_length).mapInArrow(transform, schema)
