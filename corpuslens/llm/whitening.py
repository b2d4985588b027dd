"""Whitening of embeddings: principal components scaled to unit variance.

The covariance is factored by a pivoted Cholesky decomposition and the triangular
factor rotated by one-sided Jacobi, which finds small eigenvalues as precisely as
large ones. Sums over the table are taken by its tasks; only a square matrix of
the vectors' dimension reaches the driver.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corpuslens.llm.staging import stored
from corpuslens.llm.whole_vectors import unpacked, whole_vectors

_ROWS = 4096


def pivoted_cholesky(matrix: np.ndarray) -> tuple[np.ndarray, int]:
    """``factor`` with ``factor @ factor.T`` equal to a positive semidefinite matrix, and its rank.

    Each step takes the largest diagonal entry left, and stops when only rounding
    errors remain. Up to the order of its rows the factor is lower triangular.
    """
    rest, diagonal = matrix.astype(float).copy(), np.diag(matrix).astype(float).copy()
    size = len(matrix)
    factor, limit = np.zeros((size, size)), size * np.finfo(float).eps * diagonal.max(initial=0)
    for k in range(size):
        pivot = int(np.argmax(np.diag(rest)))
        if rest[pivot, pivot] <= limit:
            return factor[:, :k], k
        factor[:, k] = rest[:, pivot] / np.sqrt(rest[pivot, pivot])
        rest -= np.outer(factor[:, k], factor[:, k])
        rest[pivot, :] = rest[:, pivot] = 0
    return factor, size


def jacobi(factor: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues, falling, and unit eigenvectors (columns) of ``factor @ factor.T``.

    Pairs of columns are rotated until all are orthogonal; then their squared
    norms are the eigenvalues and their directions the eigenvectors. Each step
    rotates disjoint pairs together, dealt like the rounds of a tournament.
    """
    columns = factor.astype(float).copy()
    count = columns.shape[1]
    seats = np.arange(count + count % 2)
    turned = count > 1
    while turned:
        turned = False
        for _ in range(len(seats) - 1):
            a, b = seats[: len(seats) // 2], seats[len(seats) // 2 :][::-1]
            real = (a < count) & (b < count)
            a, b = a[real], b[real]
            x, y = columns[:, a], columns[:, b]
            xx, yy, xy = (x * x).sum(0), (y * y).sum(0), (x * y).sum(0)
            slanted = np.abs(xy) > 4 * np.finfo(float).eps * np.sqrt(xx * yy) * np.sqrt(len(columns))
            if slanted.any():
                turned = True
                a, b, x, y = a[slanted], b[slanted], x[:, slanted], y[:, slanted]
                ratio = (yy[slanted] - xx[slanted]) / (2 * xy[slanted])
                tangent = np.where(ratio < 0, -1, 1) / (np.abs(ratio) + np.hypot(1, ratio))
                cosine = 1 / np.hypot(1, tangent)
                columns[:, a] = cosine * (x - tangent * y)
                columns[:, b] = cosine * (tangent * x + y)
            seats = np.concatenate([seats[:1], seats[-1:], seats[1:-1]])
    squares = (columns**2).sum(0)
    order = np.argsort(-squares, kind="stable")
    return squares[order], columns[:, order] / np.sqrt(squares[order])


@dataclass(frozen=True)
class Whitening:
    """What was learned from ``n`` distinct vectors.

    ``sums`` holds their exact sum per dimension, ``eigenvalues`` and ``components``
    (columns) the principal axes of their covariance, whose trace is ``variance``.
    """

    n: int
    sums: list[int]
    eigenvalues: np.ndarray
    components: np.ndarray
    variance: float

    def _apart(self, vectors: np.ndarray) -> np.ndarray:
        """``n`` times each whole vector less the sums, exactly."""
        whole, rest = np.array([divmod(s, self.n) for s in self.sums], "i8").T
        return self.n * (vectors - whole) - rest

    def centred(self, vectors: np.ndarray) -> np.ndarray:
        """Whole vectors less the mean."""
        return self._apart(vectors) / self.n

    def deviation(self, vectors: np.ndarray) -> list[int]:
        """The exact sum of squares of ``n`` times each whole vector less the sums."""
        apart = self._apart(vectors)
        if np.abs(apart).max(initial=0) >= 2**31 / np.sqrt(apart.shape[1] or 1):
            apart = apart.astype(object)  # Python's numbers, as 64 bits would not do
        return [int(d) for d in (apart * apart).sum(1)]

    def whitened(self, vectors: np.ndarray, components: int) -> np.ndarray:
        """Coordinates on the first components, scaled to unit variance."""
        return self.centred(vectors) @ self.components[:, :components] / np.sqrt(self.eigenvalues[:components])


def _sum_outer(vectors: DataFrame, prepare: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The sum of ``x.T @ x`` over all blocks ``x = prepare(rows)``; each matrix row is summed on its own."""

    def multiply(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = 0
        for rows in batches:
            for at in range(0, len(rows), _ROWS):
                x = prepare(unpacked(rows["vector"].iloc[at : at + _ROWS].tolist()))
                total = total + x.T @ x
        if np.ndim(total):
            yield pd.DataFrame({"i": np.arange(len(total)), "line": list(total)})

    lines = vectors.select("vector").mapInPandas(multiply, "i int, line array<double>")
    cells = lines.select("i", F.posexplode("line").alias("j", "x")).groupBy("i", "j").agg(F.sum("x").alias("x"))
    found = cells.groupBy("i").agg(F.transform(F.array_sort(F.collect_list(F.struct("j", "x"))), lambda c: c["x"]).alias("line")).collect()
    return np.array([r["line"] for r in sorted(found, key=lambda r: r["i"])])


def fit_whitening(vectors: DataFrame) -> Whitening:
    """Learn from every row of ``vectors`` (packed whole ``vector``). Without rows there are no components.

    Two passes are made: exact sums first, so that vectors are centred before they
    are multiplied.
    """

    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            if len(rows):
                x = unpacked(rows["vector"].tolist())
                yield pd.DataFrame({"i": np.arange(x.shape[1]), "total": x.sum(0), "n": len(x)})

    found = vectors.select("vector").mapInPandas(add, "i int, total long, n long").groupBy("i").agg(
        F.sum(F.col("total").cast("decimal(38,0)")).alias("total"), F.sum("n").alias("n")
    ).collect()
    n, sums = max((r["n"] for r in found), default=0), [int(r["total"]) for r in sorted(found, key=lambda r: r["i"])]
    start = Whitening(n, sums, np.zeros(0), np.zeros((len(sums), 0)), 0.0)
    if not n:
        return start
    covariance = _sum_outer(vectors, start.centred) / n
    factor, _ = pivoted_cholesky(covariance)
    return Whitening(n, sums, *jacobi(factor), float(np.trace(covariance)))


def identity_error(vectors: DataFrame, model: Whitening, components: int) -> float:
    """The largest difference between the covariance of whitened ``vectors`` and the identity."""
    squares = _sum_outer(vectors, lambda x: model.whitened(x, components))
    return float(np.abs(squares / model.n - np.eye(components)).max())


def whiten(embeddings: DataFrame, components: int = 4, scale: int = 256) -> DataFrame:
    """Whitened coordinates of every vector.

    ``embeddings`` has ``vec_id`` and ``embedding``; other columns are ignored.
    Components are first made whole (see ``whole_vectors``), and rows without a usable
    vector are left out. The axes are learned from each distinct vector once, so
    copies don't weigh more. Returns per row ``vec_id``, ``n`` (distinct vectors),
    ``deviation`` (exact sum over dimensions of ``(n * x - sum)^2``, a decimal),
    ``whitened`` and ``explained`` (arrays over the components: coordinates, and shares
    of the variance) and ``identity_error``. Vectors that vary in fewer
    dimensions have fewer components; if all are equal there are none. Without
    usable vectors there are no rows.
    """
    whole = stored(whole_vectors(embeddings, "vec_id", scale=scale), "whole-vectors")
    distinct = stored(whole.select("vector").distinct(), "distinct-vectors")
    model = fit_whitening(distinct)
    used = min(components, len(model.eigenvalues))
    error = identity_error(distinct, model, used) if used else 0.0

    def project(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            if len(rows):
                vectors = unpacked(rows["vector"].tolist())
                deviation = [Decimal(d) for d in model.deviation(vectors)]
                yield pd.DataFrame({"vec_id": rows["vec_id"].array, "deviation": deviation, "whitened": list(model.whitened(vectors, used))})

    kind = whole.schema["vec_id"].dataType.simpleString()
    explained = [F.lit(float(e / model.variance)) for e in model.eigenvalues[:used]]
    return whole.mapInPandas(project, f"vec_id {kind}, deviation decimal(38,0), whitened array<double>").select(
        "vec_id", F.lit(model.n).cast("long").alias("n"), "deviation", "whitened",
        F.array(*explained).cast("array<double>").alias("explained"), F.lit(error).alias("identity_error"),
    )
