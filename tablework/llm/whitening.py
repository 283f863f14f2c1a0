"""Whitening of embeddings by a singular value decomposition in steps.

Blocks of centred rows are reduced to small triangular matrices, these are
joined pairwise or more at a time until one is left, and only that one, with a
row for each dimension, is decomposed on the driver (see ``bidiagonal``).  The
covariance matrix itself, which squares rounding errors, is never formed.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, LongType

from tablework.llm.bidiagonal import bidiagonalised, right_vectors, singular_values
from tablework.llm.common import extended, row_of, stored

#: Larger entries count as not finite; with them whole numbers stay exact.
LARGEST = float(1 << 40)
_BLOCK = 4096


def whole_vector(vector: Column, steps: int = 64, offset: int = 1_000_000) -> Column:
    """Every entry as ``floor(steps * entry) + offset``; NULL for vectors that are NULL, empty or not finite throughout."""
    entry = lambda c: c.cast("double")
    good = F.forall(vector, lambda c: F.coalesce(F.abs(entry(c)) < LARGEST, F.lit(False)))  # false for NaN, too
    return F.when(good & (F.size(vector) > 0), F.transform(vector, lambda c: (F.floor(entry(c) * steps) + offset).cast("long")))


@dataclass
class Whitening:
    """What turns rows into whitened ones: number of rows and sums they were fitted on, directions, and their variances."""

    rows: int
    sums: np.ndarray
    directions: np.ndarray
    variances: np.ndarray
    total: float

    def centred(self, x: np.ndarray) -> np.ndarray:
        """Rows without the mean; its whole part is taken off first, so nothing is rounded before."""
        whole, rest = np.divmod(self.sums, self.rows)
        return (x - whole) - rest / self.rows

    def apply(self, x: np.ndarray) -> np.ndarray:
        """Rows in whitened coordinates."""
        return self.centred(x) @ (self.directions / np.sqrt(self.variances))

    def deviations(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sum over dimensions of ``(rows * x - sums)^2``, and whether it fits into 64 bits.

        Whole numbers that overflow on the way are right again in the end if the result fits.
        """
        exact = ((x * self.rows - self.sums) ** 2).sum(axis=1)
        rough = (self.centred(x) ** 2).sum(axis=1) * float(self.rows) ** 2
        return exact, rough < 2.0 ** 63 * (1 - 1e-9)


def _matrix(batch: pa.RecordBatch, column: str = "x") -> np.ndarray:
    """The vectors of a batch as one array."""
    return batch.column(column).flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, -1)


def _summed(df: DataFrame) -> np.ndarray:
    """Entry-wise sum of the arrays in column ``part``; only the sums reach the driver."""
    cells = df.select(F.posexplode("part").alias("at", "value")).groupBy("at").agg(F.sum("value").alias("value"))
    return np.array([r.value for r in cells.orderBy("at").collect()])


def _triangle(rows: np.ndarray) -> np.ndarray:
    """The square triangular factor of ``rows``, padded if there are fewer rows than columns."""
    r = np.linalg.qr(rows, mode="r")
    return np.vstack([r, np.zeros((rows.shape[1] - len(r), rows.shape[1]))])


def reduced(vectors: DataFrame, centre: Whitening, fan_in: int = 8) -> np.ndarray:
    """One triangular matrix R for which ``R'R`` is that of all centred rows of column ``x``.

    Every task reduces its rows block by block; then up to ``fan_in`` results are joined at a time.
    """
    def packed(r: np.ndarray) -> pa.Array:
        return pa.array([r.ravel()], pa.list_(pa.float64()))

    def first(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        r = None
        for batch in batches:
            x = _matrix(batch)
            for at in range(0, len(x), _BLOCK):
                block = centre.centred(x[at:at + _BLOCK])
                r = _triangle(block if r is None else np.vstack([r, block]))
        if r is not None:
            yield pa.RecordBatch.from_arrays([packed(r)], ["r"])

    def join(table: pa.Table) -> pa.Table:
        width = len(centre.sums)
        rows = table.column("r").combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(-1, width)
        return pa.table({"r": packed(_triangle(rows))})

    number = F.monotonically_increasing_id()
    now = stored(vectors.select("x").mapInArrow(first, "r array<double>"), "triangles")
    while (count := now.count()) > 1:
        # consecutive numbers per task, so every group has about fan_in members
        groups = now.withColumn("group", F.pmod(F.xxhash64(number), F.lit(-(-count // fan_in))))
        now = stored(groups.groupBy("group").applyInArrow(join, "r array<double>"), "triangles")
    return np.array(now.first().r).reshape(len(centre.sums), -1)


def fit_whitening(vectors: DataFrame, components: int | None = None) -> Whitening | None:
    """Fit on the rows of column ``x``, arrays of whole numbers of one length; None without rows.

    Directions are the unit eigenvectors of the covariance (divisor: number of
    rows) by falling eigenvalue, at most ``components``; those without variance are left out.
    """
    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(np.append(b.num_rows, _matrix(b).sum(axis=0)) for b in batches if b.num_rows)
        if not np.isscalar(total):
            yield pa.RecordBatch.from_arrays([pa.array([total], pa.list_(pa.int64()))], ["part"])

    found = _summed(vectors.select("x").mapInArrow(sums, "part array<long>"))
    if not len(found):
        return None
    fit = Whitening(int(found[0]), found[1:].astype(np.int64), np.empty((0, 0)), np.empty(0), 0.0)
    diagonal, above, turn = bidiagonalised(reduced(vectors, fit))
    values = singular_values(diagonal, above)
    fit.total = float((values ** 2).sum()) / fit.rows
    values = values[values > len(values) * np.finfo(float).eps * values[0]][:components]
    fit.directions = turn @ right_vectors(diagonal, above, values)
    fit.variances = values ** 2 / fit.rows
    return fit


def identity_error(vectors: DataFrame, fit: Whitening) -> float | None:
    """Largest entry, by absolute value, of the whitened rows' covariance minus the identity; None without directions."""
    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(w.T @ w for w in (fit.apply(_matrix(b)) for b in batches if b.num_rows))
        if not np.isscalar(total):
            yield pa.RecordBatch.from_arrays([pa.array([total.ravel()], pa.list_(pa.float64()))], ["part"])

    size = len(fit.variances)
    if not size:
        return None
    covariance = _summed(vectors.select("x").mapInArrow(products, "part array<double>")) / fit.rows
    return float(np.abs(covariance.reshape(size, size) - np.eye(size)).max())


def whiten(rows: DataFrame, vector: str = "embedding", components: int = 16, carry: list[str] | None = None) -> DataFrame:
    """Whitened coordinates of every usable row, one output row for each component.

    Entries become whole numbers first (see ``whole_vector``), and the fit takes
    every distinct vector once, so copies don't pull it.  Dropped are rows whose
    vector is NULL or empty, has NULL, non-finite or huge entries, or is not of
    the commonest length (of equally common ones, the longest).

    Returns ``row`` (the columns to ``carry``, default all), ``component`` from
    1 on, ``n`` distinct vectors, ``deviation`` (sum of ``(n * x - sums)^2``;
    NULL where 64 bits don't hold it), ``whitened``, the share of variance
    ``explained``, and ``identity_error``.  Components without variance have
    ``explained`` 0 and ``whitened`` NULL.
    """
    usable = rows.select(row_of(rows, carry), whole_vector(rows[vector]).alias("x")).where("x IS NOT NULL")
    distinct = stored(usable.select("x").distinct(), "distinct-vectors")
    lengths = distinct.groupBy(F.size("x").alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    width = lengths.length if lengths else 0
    vectors, usable = (df.where(F.size("x") == width) for df in (distinct, usable))
    fit = fit_whitening(vectors, components)
    error = fit and identity_error(vectors, fit)
    shown = min(components, width)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _matrix(batch)
            deviation, fits = fit.deviations(x)
            whitened = fit.apply(x)
            ends = pa.array(np.arange(batch.num_rows + 1, dtype=np.int32) * whitened.shape[1])
            yield pa.RecordBatch.from_arrays(
                [batch.column("row"), pa.array(deviation, mask=~fits), pa.ListArray.from_arrays(ends, pa.array(whitened.ravel()))],
                ["row", "deviation", "whitened"])

    schema = extended(extended(usable.select("row").schema, "deviation", LongType()), "whitened", ArrayType(DoubleType()))
    found = usable.mapInArrow(project, schema)
    variances = list(fit.variances / fit.total) if fit and fit.total else []
    shares = F.array(*[F.lit(float(v)) for v in variances + [0.0] * (shown - len(variances))]).cast("array<double>")
    return found.select("row", "deviation", "whitened", F.posexplode(shares).alias("at", "explained")).select(
        "row", (F.col("at") + 1).alias("component"), F.lit(fit.rows if fit else 0).cast("long").alias("n"), "deviation",
        F.get("whitened", F.col("at")).alias("whitened"), "explained", F.lit(error).cast("double").alias("identity_error"))
