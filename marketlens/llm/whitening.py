"""Whitening of embeddings: decorrelated components of unit variance.

Covariances come from variances alone, by polarisation: cov(a, b) = (var(a + b) - var(a) - var(b)) / 2. So each task
only adds up squares, of every dimension and of the sum of every pair of dimensions. Entries are first put on a grid
of whole numbers, which makes all these sums exact: they don't depend on how the rows are spread over tasks. What
reaches the driver is one number for each pair of dimensions, however many rows there are.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.llm.vectors import is_finite, matrix

#: Grid steps in one unit, and the number that stands for zero.
STEPS, ZERO = 64, 1_000_000
#: Rows whose squares are added at once; more could pass 64 bits.
_ROWS = 2048
_LARGEST = 1 << 24


def on_grid(values: np.ndarray) -> np.ndarray:
    """Entries as whole numbers, exactly; huge ones as Python integers."""
    scaled = np.floor(values.astype(np.float64) * STEPS)
    if len(scaled) and np.abs(scaled).max(initial=0) >= 2.0**62:
        return np.array([[int(v) for v in row] for row in scaled], dtype=object).reshape(scaled.shape) + ZERO
    return scaled.astype(np.int64) + ZERO


@dataclass
class Whitening:
    """A fitted whitening: ``n`` vectors with sums ``total`` of each dimension, and components by falling variance."""

    n: int
    total: list[int]
    axes: np.ndarray
    variance: np.ndarray
    explained: np.ndarray
    identity_error: float

    def apply(self, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each vector's coordinates, and its exact squared distance from the mean times ``n`` squared."""
        x = on_grid(values)
        centre = np.array([round(s / self.n) for s in self.total], dtype=x.dtype)
        rest = np.array([(s - self.n * int(c)) / self.n for s, c in zip(self.total, centre)])
        white = ((x - centre).astype(np.float64) - rest) @ self.axes / np.sqrt(self.variance)
        apart = float(np.abs((x - centre).astype(np.float64)).max(initial=0)) + 1
        exact = np.int64 if x.shape[1] * (self.n * apart) ** 2 < 2.0**62 else object
        off = self.n * x.astype(exact) - np.array(self.total, dtype=exact)
        return white, (off * off).sum(axis=1)


def _sums(batches: Iterator[pa.RecordBatch], centre: list[int] | None) -> Iterator[pa.RecordBatch]:
    """Per length of vectors and pair of dimensions, over one task: sums of entries, or of squares.

    Without ``centre`` these are the entries' sums (both dimensions equal). With it they are squares of centred
    entries, and of the sums of two of them.
    """
    found: dict[int, tuple[int, np.ndarray]] = {}
    for batch in batches:
        sizes = batch.column(0).value_lengths().to_numpy(zero_copy_only=False)
        for size in np.unique(sizes):
            own = batch.column(0).filter(pa.array(sizes == size))
            for at in range(0, len(own), _ROWS):
                x = on_grid(matrix(own.slice(at, _ROWS)))
                if centre is None:
                    part = x.sum(axis=0)
                else:
                    x = x - np.array(centre, dtype=x.dtype)
                    if x.dtype != object and np.abs(x).max(initial=0) >= _LARGEST:
                        x = x.astype(object)
                    part = [(x[:, i] * x[:, i]).sum() for i in range(size)]
                    for i in range(size - 1):
                        both = x[:, i + 1 :] + x[:, i : i + 1]
                        part.extend((both * both).sum(axis=0))
                n, before = found.get(int(size), (0, 0))
                found[int(size)] = (n + len(x), before + np.array([int(v) for v in part], dtype=object))
    for size, (n, sums) in found.items():
        rows = {"size": [size] * len(sums), "place": list(range(len(sums))), "n": [n] * len(sums), "total": [str(v) for v in sums]}
        yield pa.RecordBatch.from_pydict(rows, pa.schema({"size": pa.int32(), "place": pa.int32(), "n": pa.int64(), "total": pa.string()}))


def _totals(vectors: DataFrame, centre: list[int] | None) -> DataFrame:
    parts = vectors.mapInArrow(lambda b: _sums(b, centre), "size int, place int, n bigint, total string")
    return parts.groupBy("size", "place").agg(F.sum("n").alias("n"), F.sum(F.col("total").cast("decimal(38,0)")).alias("total"))


def fit_whitening(vectors: DataFrame, vector_col: str = "embedding", components: int = 32) -> Whitening | None:
    """Fit on all finite vectors of the commonest length; None if no component has any variance."""
    usable = vectors.where(is_finite(F.col(vector_col)) & (F.size(vector_col) > 0)).select(vector_col)
    sums = _totals(usable, None)
    commonest = sums.where("place = 0").orderBy(F.desc("n"), F.desc("size")).first()
    if commonest is None:
        return None
    size, n = commonest["size"], commonest["n"]
    total = [int(r.total) for r in sums.where(F.col("size") == size).orderBy("place").collect()]
    centre = [round(s / n) for s in total]
    left = [s - n * c for s, c in zip(total, centre)]
    squares = [int(r.total) for r in _totals(usable.where(F.size(vector_col) == size), centre).orderBy("place").collect()]
    variance = lambda square, shift: n * square - shift * shift
    own = [variance(q, s) for q, s in zip(squares, left)]
    covariance = np.diag([v / n**2 for v in own])
    i, j = np.triu_indices(size, 1)
    for a, b, square in zip(i.tolist(), j.tolist(), squares[size:]):
        covariance[a, b] = covariance[b, a] = (variance(square, left[a] + left[b]) - own[a] - own[b]) / (2 * n**2)
    values, axes = np.linalg.eigh(covariance)
    values, axes = values[::-1][:components], axes[:, ::-1][:, :components]
    real = values > max(values[0], 0) * size * np.finfo(float).eps * 8
    if not real.any():
        return None
    values, axes = values[real], axes[:, real]
    scaled = axes / np.sqrt(values)
    error = np.abs(scaled.T @ covariance @ scaled - np.eye(len(values))).max()
    return Whitening(n, total, axes, values, values / np.trace(covariance), float(error))


def whiten(
    vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", components: int = 32
) -> DataFrame:
    """``(id, n, deviation, whitened, explained, identity_error)`` for each usable vector.

    Entries count in steps of 1/64. ``whitened`` has the coordinates on the principal components, scaled to unit
    variance, and ``explained`` each component's share of all variance. ``deviation`` is the exact squared distance
    from the mean times ``n`` squared, null beyond 64 bits; ``identity_error`` the largest entry by which the
    covariance of the coordinates misses the identity.

    Vectors that are null, empty or hold a null, NaN or infinite entry are left out, and those of another length than
    the commonest. Components without variance are left out: a table without any gives no rows. Repeated rows
    count and are returned as often as they occur. Other columns aren't read.
    """
    fitted = fit_whitening(vectors, vector_col, components)
    rows = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).alias("vector"))
    kind = rows.schema["id"].dataType.simpleString()
    schema = f"id {kind}, n bigint, deviation bigint, whitened array<double>, explained array<double>, identity_error double"
    if fitted is None:
        return vectors.sparkSession.createDataFrame([], schema).withColumnRenamed("id", id_col)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            white, deviation = fitted.apply(matrix(batch.column(1)))
            offsets = np.arange(len(white) + 1, dtype=np.int32) * white.shape[1]
            lists = lambda values: pa.ListArray.from_arrays(offsets, pa.array(np.ascontiguousarray(values).ravel()))
            columns = [
                batch.column(0),
                pa.array(np.full(len(white), fitted.n)),
                pa.array([int(d) if d < 2**63 else None for d in deviation], pa.int64()),
                lists(white),
                lists(np.tile(fitted.explained, (len(white), 1))),
                pa.array(np.full(len(white), fitted.identity_error)),
            ]
            yield pa.RecordBatch.from_arrays(columns, names=["id", "n", "deviation", "whitened", "explained", "identity_error"])

    usable = rows.where(is_finite(F.col("vector")) & (F.size("vector") == len(fitted.total)))
    return usable.mapInArrow(project, schema).withColumnRenamed("id", id_col)
