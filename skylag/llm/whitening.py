"""Whiten embeddings: principal components with unit variance, by shifted Cholesky QR.

The centred rows A are never in one place.  Each distributed pass adds up the
Gram matrix of the rows as they stand, orthogonalised by triangular solves with
the factors so far, and its Cholesky factor is the next one.  A small shift lets
the first pass succeed however badly conditioned the rows are, and the passes
after it repair what the shift spoils.  The product R of the factors has the
singular values and right vectors of A, to double precision, which the
eigenvectors of a covariance matrix taken in one pass have not.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skylag.llm.common import prepare

PASSES = 3
# Variance below this share of the largest one is rounding noise.
NO_VARIANCE = 1e-20
ROW = "i int, v binary"


@dataclass(frozen=True)
class Whitening:
    """What ``whiten`` needs: rows seen, their sums by dimension, and the components by falling variance.

    ``sums`` are exact for whole numbers.  A component is a unit row; ``total``
    is the variance over all dimensions.
    """

    n: int
    sums: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    total: float

    def centred(self, rows: np.ndarray) -> np.ndarray:
        whole = self.sums // max(self.n, 1)
        return (rows - whole) - (self.sums - whole * self.n) / max(self.n, 1)

    def whitened(self, rows: np.ndarray) -> np.ndarray:
        return self.centred(rows) @ (self.components.T / np.sqrt(self.variances))


def is_vector(column: Column) -> Column:
    """Not null, not empty, and every entry a finite number."""
    infinite = F.lit(float("inf"))
    finite = F.forall(column, lambda c: c.isNotNull() & ~F.isnan(c.cast("double")) & (F.abs(c.cast("double")) < infinite))
    return F.coalesce((F.size(column) > 0) & finite, F.lit(False))


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def _sums(vectors: DataFrame) -> tuple[int, np.ndarray]:
    """Number and sums of the vectors of the most frequent length, the longer of two."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[int, tuple[int, np.ndarray]] = {}
        for batch in batches:
            lengths = batch.column(0).value_lengths().to_numpy(zero_copy_only=False)
            for width in np.unique(lengths).tolist():
                rows = _matrix(batch.column(0).filter(pa.array(lengths == width)), width)
                n, sums = found.get(width, (0, 0))
                found[width] = (n + len(rows), sums + rows.sum(0))
        columns = [[i for w in found for i in range(w)], [w for w in found for _ in range(w)],
                   [n for w, (n, _) in found.items() for _ in range(w)], [x for _, s in found.values() for x in s.tolist()]]
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.int32(), pa.int32(), pa.int64(), number), strict=True)],
                                         ["i", "width", "n", "total"])

    kind = vectors.schema[0].dataType.elementType.simpleString()
    whole = kind in ("tinyint", "smallint", "int", "bigint")
    number = pa.int64() if whole else pa.float64()
    sums = (vectors.mapInArrow(add, f"i int, width int, n long, total {'long' if whole else 'double'}")
            .groupBy("width", "i").agg(F.sum("n").alias("n"), F.sum("total").alias("total")))
    widths = sums.where("i = 0").orderBy(F.desc("n"), F.desc("width")).limit(1)
    rows = sorted(sums.join(F.broadcast(widths.select("width")), "width").collect(), key=lambda r: r["i"])
    return (rows[0]["n"] if rows else 0), np.array([r["total"] for r in rows], np.int64 if whole else np.float64)


def _gram(vectors: DataFrame, width: int, rows_as) -> np.ndarray:
    """``QᵀQ`` over all vectors, where ``rows_as`` gives Q's rows of a batch.

    A task sends one partial sum, row by row, and the rows are added up apart
    from each other, so the driver gets one matrix whatever the number of tasks.
    """
    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            if batch.num_rows:
                q = rows_as(_matrix(batch.column(0), width))
                total = total + q.T @ q
        if np.ndim(total):
            yield pa.RecordBatch.from_arrays([pa.array(range(len(total)), pa.int32()), pa.array([r.tobytes() for r in total])], ["i", "v"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[int, np.ndarray] = {}
        for batch in batches:
            for i, v in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                total[i] = total.get(i, 0) + np.frombuffer(v)
        yield pa.RecordBatch.from_arrays([pa.array(total, pa.int32()), pa.array([v.tobytes() for v in total.values()], pa.binary())], ["i", "v"])

    found = vectors.mapInArrow(multiply, ROW).repartition("i").mapInArrow(add, ROW).collect()
    return np.array([np.frombuffer(r["v"]) for r in sorted(found, key=lambda r: r["i"])])


def _of_width(df: DataFrame, column: str, width: int) -> DataFrame:
    return df.where(is_vector(F.col(column)) & (F.size(column) == width))


def fit_whitening(df: DataFrame, column: str = "embedding", components: int = 8) -> Whitening:
    """The ``components`` directions of largest variance of all vectors in ``column``.

    Rows whose vector is null, empty or holds a null, NaN or infinite entry are
    left out, and so are vectors of another length than most.  Directions
    without variance are no components, so there may be fewer: none for an empty
    table, one vector or equal vectors.
    """
    prepare(df)
    n, sums = _sums(df.where(is_vector(F.col(column))).select(column))
    width = len(sums)
    start = Whitening(n, sums, np.empty((0, width)), np.empty(0), 0.0)
    if not n:
        return start
    vectors = _of_width(df, column, width).select(column)
    factors: list[np.ndarray] = []

    def orthogonal(rows: np.ndarray) -> np.ndarray:
        q = start.centred(rows).T
        for factor in factors:
            q = np.linalg.solve(factor.T, q)
        return q.T

    for i in range(PASSES):
        gram = _gram(vectors, width, orthogonal)
        norm = np.linalg.norm(gram, 2)
        if not norm:
            return start
        rounding = np.finfo(float).eps * norm
        shift = 11 * (n * width + width * (width + 1)) * rounding if i == 0 else width * rounding
        factors.append(np.linalg.cholesky(gram + shift * np.eye(width)).T)
    r = np.linalg.multi_dot(factors[::-1])
    _, scale, directions = np.linalg.svd(r)
    variances = scale**2 / n
    kept = min(components, int((variances > NO_VARIANCE * variances[0]).sum()))
    return Whitening(n, sums, directions[:kept], variances[:kept], float(variances.sum()))


def whiten(df: DataFrame, model: Whitening, column: str = "embedding", output: str = "whitened") -> DataFrame:
    """The rows of ``df`` that have a vector of the model's length, with their whitened components as array ``output``."""
    prepare(df)

    @F.arrow_udf("array<double>")
    def project(vectors: Iterator[pa.Array]) -> Iterator[pa.Array]:
        size = len(model.components)
        for batch in vectors:
            rows = model.whitened(_matrix(batch, len(model.sums)))
            yield pa.ListArray.from_arrays(pa.array(np.arange(len(rows) + 1) * size, pa.int32()), pa.array(rows.ravel()))

    return _of_width(df, column, len(model.sums)).withColumn(output, project(F.col(column)))


def identity_error(df: DataFrame, model: Whitening, column: str = "embedding") -> float:
    """How far the covariance of the whitened vectors is from the identity: the largest difference of an entry."""
    size = len(model.components)
    if not size:
        return 0.0
    covariance = _gram(_of_width(df, column, len(model.sums)).select(column), len(model.sums), model.whitened) / model.n
    return float(np.abs(covariance - np.eye(size)).max())
