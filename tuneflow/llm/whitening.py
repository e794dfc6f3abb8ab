"""Whitening embeddings, with covariances that are exact whatever the order of rows.

Entries become whole numbers.  Of each dimension the distance to its smallest
value is written in binary, and every binary digit of many rows is packed into
64-bit words, a bit plane.  The product of two dimensions, summed over rows, is
then the number of common one bits of their planes, weighted by powers of two.
Whole numbers add up to the same total in every order, so reruns agree to the
last bit.  Sums are centred as whole numbers too, and only then divided.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tuneflow.session import materialise

SCALE, OFFSET = 64, 1_000_000
NEGLIGIBLE = 1e-12  # share of the variance below which a direction has none


@dataclass(frozen=True)
class Whitening:
    """What was learned: vectors are centred by ``total / n`` and projected on ``directions``."""

    n: int  # distinct vectors
    total: list[int]  # their sum
    variances: np.ndarray  # of the components, falling
    explained: np.ndarray  # their shares of the whole variance
    directions: np.ndarray  # unit vectors, one column per component
    identity_error: float = 0.0  # how far the whitened vectors' covariance is from the identity

    def whiten(self, x: np.ndarray) -> np.ndarray:
        centre = np.array([total / self.n for total in self.total])
        return (x - centre) @ self.directions / np.sqrt(self.variances)


def whole_numbers(vector: str) -> Column:
    """Entries as whole numbers; null if the vector or an entry is null, infinite or not a number."""
    usable = F.forall(vector, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    return F.when(usable, F.transform(
        vector, lambda c: F.floor(c.cast("double") * SCALE) + OFFSET))


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def bit_planes(x: np.ndarray, digits: list[int]) -> np.ndarray:
    """The binary digits of non-negative ``x``, each as one row of 64-bit words over all rows."""
    padded = np.zeros((-(-len(x) // 64) * 64, x.shape[1]), np.int64)
    padded[:len(x)] = x
    planes = [np.packbits((padded[:, i] >> digit & 1).astype(np.uint8)).view(np.uint64)
              for i, n in enumerate(digits) for digit in range(n)]
    return np.array(planes, np.uint64).reshape(len(planes), -1)


def common_bits(planes: np.ndarray) -> np.ndarray:
    """How many rows have a one in both planes, for every pair."""
    counts = np.zeros((len(planes),) * 2, np.int64)
    for i, plane in enumerate(planes):
        counts[i, i:] = np.bitwise_count(planes[i:] & plane).sum(axis=1, dtype=np.int64)
    return np.maximum(counts, counts.T)


def cross_products(vectors: DataFrame, lowest: list[int], highest: list[int]) -> np.ndarray:
    """Exact sums of ``(x_i - lowest_i) * (x_j - lowest_j)`` over all rows of ``vectors(x)``."""
    digits = [(high - low).bit_length() for low, high in zip(lowest, highest)]
    size = len(digits)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, rows = 0, 0
        for batch in batches:
            if batch.num_rows:
                x = _matrix(batch.column("x")) - np.array(lowest)
                counts, rows = counts + common_bits(bit_planes(x, digits)), rows + len(x)
        if not rows:
            return
        wide = 2 * max(digits) + rows.bit_length() > 62
        powers = np.zeros((size, sum(digits)), object if wide else np.int64)
        at = 0
        for i, n in enumerate(digits):
            powers[i, at:at + n] = [1 << digit for digit in range(n)]
            at += n
        sums = powers @ counts.astype(powers.dtype) @ powers.T
        i, j = np.triu_indices(size)
        yield pa.RecordBatch.from_arrays(
            [pa.array(i, pa.int32()), pa.array(j, pa.int32()),
             pa.array([int(v) for v in sums[i, j]], pa.decimal128(38))], ["i", "j", "total"])

    sums = vectors.mapInArrow(run, "i int, j int, total decimal(38,0)").groupBy("i", "j").agg(
        F.sum("total").cast("string").alias("total"))
    found = np.zeros((size, size), object)
    for row in sums.toLocalIterator():  # one row per pair of dimensions
        found[row.i, row.j] = found[row.j, row.i] = int(row.total)
    return found


def fit_whitening(vectors: DataFrame, components: int) -> Whitening | None:
    """Fit to ``vectors(x)``, which are distinct and equally long; None if they do not vary."""
    per_dimension = vectors.select(F.posexplode("x").alias("at", "value")).groupBy("at").agg(
        F.count(F.lit(1)).alias("n"), F.sum("value").alias("total"), F.min("value").alias("low"),
        F.max("value").alias("high"))
    rows = sorted(per_dimension.collect())  # one row per dimension
    if not rows or all(row.low == row.high for row in rows):
        return None
    n, lowest = rows[0].n, [row.low for row in rows]
    products = cross_products(vectors, lowest, [row.high for row in rows])
    shifted = [row.total - n * row.low for row in rows]
    centred = n * products - np.outer(np.array(shifted, object), np.array(shifted, object))
    covariance = np.array([[value / (n * n) for value in line] for line in centred])
    variances, directions = np.linalg.eigh(covariance)
    variances, directions = variances[::-1], directions[:, ::-1]
    spread = np.trace(covariance)
    kept = min(components, int((variances > NEGLIGIBLE * spread).sum()))
    fitted = Whitening(n, [row.total for row in rows], variances[:kept],
                       variances[:kept] / spread, directions[:, :kept])
    return replace(fitted, identity_error=_identity_error(vectors, fitted))


def _identity_error(vectors: DataFrame, fitted: Whitening) -> float:
    size = len(fitted.variances)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((size + 1, size))
        for batch in batches:
            if batch.num_rows:
                w = fitted.whiten(_matrix(batch.column("x")))
                sums += np.vstack([w.T @ w, w.sum(axis=0)])
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.arange(sums.size), pa.int32()), pa.array(sums.ravel())], ["at", "total"])

    sums = np.zeros((size + 1) * size)
    for row in (vectors.mapInArrow(run, "at int, total double").groupBy("at")
                .agg(F.sum("total").alias("total")).toLocalIterator()):
        sums[row.at] = row.total
    sums = sums.reshape(size + 1, size) / fitted.n
    covariance = sums[:-1] - np.outer(sums[-1], sums[-1])
    return float(np.abs(covariance - np.eye(size)).max())


def whiten(rows: DataFrame, vector: str, components: int = 16) -> tuple[DataFrame, Whitening | None]:
    """``rows`` with ``x``, ``deviation`` and ``whitened`` in place of ``vector``, and the fit.

    Rows whose vector is null or holds a null, infinite or NaN entry are dropped,
    and so are those of another length than most rows have (of equally common
    ones, the greatest).  The fit takes every distinct vector once, so copies
    carry no weight.  ``x`` has the entries as whole numbers, ``whitened`` up to
    ``components`` values; directions without variance give none, so vectors that
    are all equal give an empty list.  ``deviation`` is the exact squared distance
    of ``n`` times the vector to the sum of all.  Columns with these three names
    are replaced, and all others pass through.
    """
    others = [c for c in rows.columns if c not in (vector, "x", "deviation", "whitened")]
    usable = rows.select(*others, whole_numbers(vector).alias("x")).where("x is not null")
    length = (usable.groupBy(F.size("x").alias("length")).count()
              .orderBy(F.desc("count"), F.desc("length")).first())
    usable = usable.where(F.size("x") == (length.length if length else 0))
    distinct = materialise(usable.select("x").distinct(), "distinct_vectors")
    fitted = fit_whitening(distinct, components)
    if fitted is None:
        return usable.withColumns({"deviation": F.lit(0).cast("decimal(38,0)"),
                                   "whitened": F.array().cast("array<double>")}), None
    n, total = fitted.n, fitted.total

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            x = _matrix(batch.column("x"))
            reach = max(n * int(x.max()) - min(total), max(total) - n * int(x.min()))
            exact = x if reach * reach * x.shape[1] < 1 << 63 else x.astype(object)
            deviation = ((n * exact - np.array(total, exact.dtype)) ** 2).sum(axis=1)
            values = fitted.whiten(x)
            ends = pa.array(np.arange(len(x) + 1) * values.shape[1], pa.int32())
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array([int(d) for d in deviation], pa.decimal128(38)),
                 pa.ListArray.from_arrays(ends, pa.array(values.ravel()))],
                [*batch.schema.names, "deviation", "whitened"])

    schema = usable.withColumns({"deviation": F.lit(0).cast("decimal(38,0)"),
                                 "whitened": F.array().cast("array<double>")}).schema
    return usable.mapInArrow(run, schema), fitted
