"""Whitening vectors along the leading components of their covariance.

The covariance is summed on the executors, one small matrix per partition. Its
largest eigenvalues are found by contour integration (FEAST): shifted systems
are solved at points of a circle in the complex plane that encloses an interval,
and their weighted sum projects random vectors onto the eigenvectors of that
interval. A Rayleigh-Ritz step within this subspace gives the components. The
inertia of a shifted matrix counts the eigenvalues above the shift, which picks
the interval and proves that none was missed.
"""

from __future__ import annotations

from collections.abc import Iterator
from decimal import Decimal
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carepath.llm.embeddings import usable
from carepath.llm.shared import stored
from carepath.llm.whole_vectors import whole_components

POINTS = 8
EXACT = 1e-14     # a component's residual, relative to the largest eigenvalue
FLAT = 1e-12      # below this share of the trace, an eigenvalue counts as zero


def eigenvalues_above(matrix: np.ndarray, shift: float) -> int:
    """How many eigenvalues of a symmetric matrix exceed the shift.

    By Sylvester's law, the signs of the pivots of a symmetric elimination of
    matrix - shift * identity tell. The largest entry is taken as pivot: alone
    on the diagonal, or as a two by two block, which has one eigenvalue of each sign.
    """
    left, found = matrix - shift * np.eye(len(matrix)), 0
    while left.any():
        size = np.abs(left)
        i = int(size.diagonal().argmax())
        largest = size[i, i]
        np.fill_diagonal(size, 0)
        r, s = np.unravel_index(size.argmax(), size.shape)
        pivot = [i] if largest >= 0.64 * size[r, s] else [int(r), int(s)]
        found += int(left[i, i] > 0) if len(pivot) == 1 else 1
        rest = np.setdiff1d(np.arange(len(left)), pivot)
        across = left[np.ix_(pivot, rest)]
        left = left[np.ix_(rest, rest)] - across.T @ np.linalg.solve(left[np.ix_(pivot, pivot)], across)
    return found


def interval_above(matrix: np.ndarray, count: int) -> tuple[float, float, int]:
    """An interval that holds the ``count`` largest eigenvalues, and how many it holds.

    It holds more only where the next ones are equal to the last up to rounding.
    """
    high = float(np.abs(matrix).sum(axis=1).max()) * 1.01
    low, least, inside = -high, high, len(matrix)
    while inside != count and least - low > 1e-13 * high:
        shift = (low + least) / 2
        above = eigenvalues_above(matrix, shift)
        if above >= count:
            low, inside = shift, above
        else:
            least = shift
    return low, high, inside


def components_between(matrix: np.ndarray, low: float, high: float, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` eigenvalues in an interval, falling, and their unit eigenvectors as columns."""
    nodes, weights = np.polynomial.legendre.leggauss(POINTS)
    turns = (high - low) / 2 * np.exp(0.5j * np.pi * (1 + nodes))
    identity, rng = np.eye(len(matrix)), np.random.default_rng(1)
    width = min(len(matrix), 2 * count + 2)
    basis = rng.standard_normal((len(matrix), width))
    tries = 0
    while True:
        projected = sum(w / 2 * (turn * np.linalg.solve(((low + high) / 2 + turn) * identity - matrix, basis)).real
                        for turn, w in zip(turns, weights))
        q = np.linalg.qr(projected)[0]
        values, within = np.linalg.eigh(q.T @ matrix @ q)
        basis = q @ within
        inside = np.flatnonzero((values > low) & (values < high))[::-1]
        residual = np.abs(matrix @ basis[:, inside] - basis[:, inside] * values[inside]).max(initial=0)
        tries += 1
        if len(inside) == count and (residual <= EXACT * high or tries > 20):
            return values[inside], basis[:, inside]
        if tries % 10 == 0 and width < len(matrix):   # a wider subspace; the whole space has them all
            width = min(len(matrix), 2 * width)
            basis = np.concatenate((basis, rng.standard_normal((len(matrix), width - basis.shape[1]))), axis=1)
        elif tries > 60:
            raise ArithmeticError(f"found {len(inside)} of {count} eigenvalues between {low} and {high}")


def largest_components(matrix: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The largest eigenvalues above zero, ``count`` at most, and their unit eigenvectors as columns."""
    count = min(count, eigenvalues_above(matrix, FLAT * float(np.trace(matrix))) if matrix.any() else 0)
    if not count:
        return np.empty(0), np.empty((len(matrix), 0))
    low, high, inside = interval_above(matrix, count)
    values, vectors = components_between(matrix, low, high, inside)
    return values[:count], vectors[:, :count]


class Fit(NamedTuple):
    """What the distinct vectors of one length give."""
    n: int
    sums: list[int]
    trace: float
    values: np.ndarray
    axes: np.ndarray     # one column per component, divided by the component's deviation

    def whitened(self, vectors: np.ndarray) -> np.ndarray:
        return (vectors - np.array([s / self.n for s in self.sums])) @ self.axes


def _by_length(batch: pa.RecordBatch) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(length, positions, vectors) for each length of vector in a batch."""
    lengths = batch.column("x").value_lengths().to_numpy()
    for length in np.unique(lengths).tolist():
        at = np.flatnonzero(lengths == length)
        yield length, at, batch.column("x").take(pa.array(at)).flatten().to_numpy().reshape(len(at), length)


def _products(distinct: DataFrame, centred: dict) -> dict[int, np.ndarray]:
    """Per length, the sum over all vectors of the outer product of ``centred[length](vector)`` with itself.

    Every partition sums its own matrix first; the driver gets one matrix per length.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = {}
        for batch in batches:
            for length, _, vectors in _by_length(batch):
                moved = centred[length](vectors)
                total[length] = total.get(length, 0) + moved.T @ moved
        for length, matrix in total.items():
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(matrix.size, length)), pa.array(np.arange(matrix.size)), pa.array(matrix.ravel())],
                names=["length", "at", "total"])

    sums = distinct.mapInArrow(run, "length long, at long, total double").groupBy("length", "at").agg(F.sum("total").alias("total"))
    found = {}
    for length, at, total in sums.orderBy("length", "at").collect():
        found.setdefault(length, []).append(total)
    return {length: np.array(flat).reshape(round(len(flat) ** 0.5), -1) for length, flat in found.items()}


def whiten(embeddings: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", components: int = 4,
           scale: int = 256) -> DataFrame:
    """(id, ``component``, ``n``, ``deviation``, ``whitened``, ``explained``, ``identity_error``) per vector and component.

    Components become floor(scale * x). Mean and covariance are those of the distinct
    vectors, ``n`` in number, so that copies don't weigh; every row is whitened.
    ``deviation`` is the exact sum of (n * x - sum)^2 over the dimensions, as a
    decimal. ``explained`` is the component's share of the variance and
    ``identity_error`` how far the covariance of the whitened distinct vectors is
    from the identity.

    Vectors that are null, empty or hold null or non-finite components are left out.
    Vectors of different lengths are fitted apart. Components without variance are
    left out, so equal vectors alone and an empty table give no rows. Rows repeating
    an id each give theirs.
    """
    spark, vector = embeddings.sparkSession, F.col(vector_col)
    rows = stored(embeddings.where(usable(vector)).select(
        F.col(id_col).alias("id"), whole_components(vector, scale).alias("x")))
    distinct = stored(rows.select("x").distinct())
    # One sum per dimension reaches the driver.
    totals = distinct.select(F.size("x").alias("length"), F.posexplode("x").alias("at", "c")).groupBy("length", "at").agg(
        F.sum("c").alias("total"), F.count(F.lit(1)).alias("n")).orderBy("length", "at").collect()
    sums, counts = {}, {}
    for length, _, total, n in totals:
        sums.setdefault(length, []).append(total)
        counts[length] = n
    means = {length: np.array([s / counts[length] for s in sums[length]]) for length in sums}
    fits = {}
    for length, matrix in _products(distinct, {k: lambda x, mean=mean: x - mean for k, mean in means.items()}).items():
        covariance = matrix / counts[length]
        values, vectors = largest_components((covariance + covariance.T) / 2, components)
        fits[length] = Fit(counts[length], sums[length], float(np.trace(covariance)), values, vectors / np.sqrt(values))
    checks = _products(distinct, {length: fit.whitened for length, fit in fits.items()})
    errors = {length: float(np.abs(matrix / counts[length] - np.eye(len(matrix))).max(initial=0))
              for length, matrix in checks.items()}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for length, at, vectors in _by_length(batch):
                fit = fits[length]
                count, wide = len(fit.values), vectors.astype(object)
                apart = wide * fit.n - np.array(fit.sums, object)
                deviation = [Decimal(int(d)) for d in (apart * apart).sum(axis=1)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id").take(pa.array(np.repeat(at, count))),
                     pa.array(np.tile(np.arange(1, count + 1, dtype=np.int32), len(at))),
                     pa.array(np.full(len(at) * count, fit.n)),
                     pa.array(np.repeat(np.array(deviation, object), count), pa.decimal128(38, 0)),
                     pa.array(fit.whitened(vectors).ravel()),
                     pa.array(np.tile(fit.values / fit.trace if count else fit.values, len(at))),
                     pa.array(np.full(len(at) * count, errors.get(length, 0.0)))],
                    names=["id", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    kind = embeddings.schema[id_col].dataType.simpleString()
    return rows.mapInArrow(run, f"id {kind}, component int, n long, deviation decimal(38,0), whitened double, "
                                "explained double, identity_error double").withColumnRenamed("id", id_col)
