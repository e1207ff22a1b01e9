"""Whitening of embeddings: uncorrelated components of unit variance.

Spark adds up the covariance, a table of dimensions by dimensions. Its leading eigenvalues
are found one by one by slicing its spectrum: how many eigenvalues lie above a number follows
from the signs of a factorisation, so every eigenvalue is known to be the k-th largest.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def eigenvalues_below(matrix: np.ndarray, shift: float) -> int:
    """How many eigenvalues of a symmetric matrix lie below ``shift``.

    By Sylvester's law these are the negative pivots of the factorisation L D L^T of the shifted
    matrix. Pivots are chosen from the whole rest, single or as pairs, so that no step divides by a
    small number. A pair has one negative and one positive eigenvalue.
    """
    rest = matrix - shift * np.eye(len(matrix))
    below = 0
    while len(rest):
        diagonal = np.abs(np.diag(rest))
        beside = np.abs(rest - np.diag(np.diag(rest)))
        i, j = np.unravel_index(np.argmax(beside), beside.shape)
        # (1 + sqrt(17)) / 8 bounds the growth of the rest best.
        if diagonal.max() >= 0.6404 * beside[i, j]:
            taken = [int(np.argmax(diagonal))]
            below += int(rest[taken[0], taken[0]] < 0)
        else:
            taken = [int(i), int(j)]
            below += 1
        kept = np.setdiff1d(np.arange(len(rest)), taken)
        pivot, across = rest[np.ix_(taken, taken)], rest[np.ix_(kept, taken)]
        if not pivot.any():
            break  # nothing but zeros is left
        rest = rest[np.ix_(kept, kept)] - across @ np.linalg.solve(pivot, across.T)
    return below


def refined(matrix: np.ndarray, value: float, start: np.ndarray, steps: int = 12) -> tuple[float, np.ndarray]:
    """An eigenvalue near ``value`` and its unit eigenvector, which ``start`` must not be orthogonal to.

    Rayleigh quotient iteration: each step solves with the best value so far, which triples the
    number of right digits.
    """
    same = np.eye(len(matrix))
    size = np.abs(matrix).sum(axis=1).max()
    vector = start
    best = (np.inf, value, vector)
    for _ in range(steps):
        try:
            vector = np.linalg.solve(matrix - value * same, vector)
        except np.linalg.LinAlgError:  # the value is exact
            vector = np.linalg.solve(matrix - (value + size * 1e-15) * same, vector)
        vector /= np.abs(vector).max()
        vector /= np.linalg.norm(vector)
        value = float(vector @ matrix @ vector)
        error = float(np.linalg.norm(matrix @ vector - value * vector))
        if error >= best[0] / 2 and best[0] < size * 1e-12:
            break
        best = min(best, (error, value, vector), key=lambda found: found[0])
    return best[1], best[2]


def leading_eigenpairs(matrix: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` largest positive eigenvalues of a covariance, falling, and their unit eigenvectors as rows.

    For each number k, halving finds an interval that holds the k-th largest eigenvalue and no
    other, and the refined value counts only if it lies in there. Pairs that are found move to the
    far end of the spectrum before the next is refined, so that equal eigenvalues, which can't be
    parted, get orthogonal vectors too. Eigenvalues that are zero but for rounding are left out,
    as nothing varies along their vectors.
    """
    d = len(matrix)
    size = float(np.abs(matrix).sum(axis=1).max(initial=0))
    least = max(size, np.finfo(float).tiny) * d * 1e-15
    values: list[float] = []
    vectors = np.empty((0, d))
    counted: dict[float, int] = {}
    unfound = matrix
    random = np.random.default_rng(0)

    def above(x: float) -> int:
        if x not in counted:
            counted[x] = d - eigenvalues_below(matrix, x)
        return counted[x]

    for k in range(1, min(count, d) + 1):
        if not size or above(least) < k:
            break
        # Earlier counts already narrow the interval.
        low = max((x for x, n in counted.items() if n >= k), default=least)
        high = min((x for x, n in counted.items() if n < k), default=size * 1.001)
        while True:
            middle = (low + high) / 2
            slack = least if high - low <= least else 0
            if slack or above(low) == k and above(high) == k - 1:
                value, vector = refined(unfound, middle, random.standard_normal(d))
                if low - slack <= value <= high + slack:
                    break
            low, high = (middle, high) if above(middle) >= k else (low, middle)
        values.append(value)
        vector = vector - vectors.T @ (vectors @ vector)
        vectors = np.vstack([vectors, vector / np.linalg.norm(vector)])
        unfound = unfound - (value + size) * np.outer(vectors[-1], vectors[-1])
    return np.array(values), vectors


def _matrix(column: pa.Array) -> np.ndarray:
    """Equally long lists as the rows of a matrix."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def summed(rows: DataFrame, part: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The sum of ``part`` over blocks of the vectors ``x``: one flat array, added up per task and then by Spark."""

    def add(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if len(batch):
                new = part(_matrix(batch.column(0)))
                total = new if total is None else total + new
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], ["cell", "value"])

    cells = rows.select("x").mapInArrow(add, "cell long, value double").groupBy("cell").agg(F.sum("value").alias("value"))
    return np.array([r["value"] for r in sorted(cells.collect())])


@dataclass(frozen=True)
class Whitening:
    """What :func:`fit_whitening` learns; ``axes`` holds one unit vector per row."""

    n: int
    sums: list[int]
    variances: np.ndarray
    axes: np.ndarray
    total_variance: float

    def __call__(self, x: np.ndarray) -> np.ndarray:
        near = np.array([s // self.n for s in self.sums])
        rest = np.array([s % self.n for s in self.sums]) / self.n
        return ((x - near) - rest) @ self.axes.T / np.sqrt(self.variances)

    def deviation(self, x: np.ndarray) -> list[int]:
        """n^2 times the squared distance of each vector from the mean, exact at any size."""
        near = np.array([s // self.n for s in self.sums])
        rest = [s % self.n for s in self.sums]
        y = x - near
        most = self.n * (int(np.abs(y).max(initial=0)) + 1)
        kind = np.int64 if most * most * len(rest) < 2**63 else object
        return ((y.astype(kind) * self.n - np.array(rest, kind)) ** 2).sum(axis=1).tolist()


def fit_whitening(rows: DataFrame, components: int = 32) -> Whitening | None:
    """Learns the whitening of the whole-number vectors ``x``, all equally long; None without rows.

    The covariance is summed over vectors less their rounded mean, so that a large common offset
    costs no digits, and in products of whole numbers, so that their order doesn't matter.
    """
    first = rows.select(F.size("x").alias("d")).first()
    if first is None:
        return None
    n, *sums = rows.agg(F.count(F.lit(1)), *[F.sum(F.col("x")[k]) for k in range(first["d"])]).first()
    near = np.array([round(s / n) for s in sums])

    def products(x: np.ndarray) -> np.ndarray:
        y = (x - near).astype(float)
        return (y.T @ y).ravel()

    offset = np.array([(s - n * int(c)) / n for s, c in zip(sums, near)])
    covariance = summed(rows, products).reshape(len(sums), -1) / n - np.outer(offset, offset)
    variances, axes = leading_eigenpairs(covariance, components)
    return Whitening(n, sums, variances, axes, float(np.trace(covariance)))


def identity_error(rows: DataFrame, model: Whitening) -> float:
    """How far the covariance of the whitened rows is from the identity, at its worst place."""
    k = len(model.variances)

    def products(x: np.ndarray) -> np.ndarray:
        y = model(x)
        return np.concatenate([y.sum(axis=0), (y.T @ y).ravel()])

    sums = summed(rows, products) / model.n
    return float(np.abs(sums[k:].reshape(k, k) - np.outer(sums[:k], sums[:k]) - np.eye(k)).max(initial=0))


def whole_vectors(vectors: DataFrame, scale: int, offset: int) -> DataFrame:
    """``vec_id`` and ``x``: each component times ``scale``, rounded down, plus ``offset``.

    Leaves out null and empty vectors and those with null, NaN or infinite components. All others must
    be equally long; of several lengths the commonest stays, the longer one of equally common ones.
    """
    finite = F.forall("embedding", lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    complete = vectors.filter((F.size("embedding") > 0) & finite)
    common = complete.groupBy(F.size("embedding").alias("d")).count().orderBy(F.desc("count"), F.desc("d")).first()
    whole = F.transform("embedding", lambda c: F.floor(c.cast("double") * scale) + offset)
    return complete.filter(F.size("embedding") == (common["d"] if common else 0)).select("vec_id", whole.alias("x"))


def whiten(vectors: DataFrame, components: int = 32, scale: int = 64, offset: int = 1_000_000) -> DataFrame:
    """``vec_id, whitened, n, deviation, explained, identity_error`` of every complete vector.

    ``whitened`` holds its leading components, falling by variance, and ``explained`` the share of the total
    variance that each of them carries. ``deviation`` is n^2 times the squared distance from the mean, null beyond
    the range of a long. See :func:`whole_vectors` for what is left out. Directions in which nothing
    varies are no components, so equal vectors have none. Repeated rows count each; other columns are not read.
    """
    rows = whole_vectors(vectors, scale, offset)
    kind = rows.schema["vec_id"].dataType.simpleString()
    schema = f"vec_id {kind}, whitened array<double>, n long, deviation long"
    model = fit_whitening(rows, components)

    def project(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            x = _matrix(batch.column(1))
            y = model(x)
            lists = pa.ListArray.from_arrays(pa.array(np.arange(len(y) + 1) * y.shape[1], pa.int32()), pa.array(y.ravel()))
            far = [v if v < 2**63 else None for v in model.deviation(x)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), lists, pa.array(np.full(len(y), model.n)), pa.array(far, pa.int64())],
                ["vec_id", "whitened", "n", "deviation"],
            )

    explained = [] if model is None else (model.variances / (model.total_variance or 1)).tolist()
    return rows.mapInArrow(project, schema).select(
        "*",
        F.array(*[F.lit(share) for share in explained]).cast("array<double>").alias("explained"),
        F.lit(identity_error(rows, model) if explained else 0.0).alias("identity_error"),
    )
