"""Whitening of vectors by Golub-Kahan-Lanczos bidiagonalisation.

The centred fit rows form a tall matrix X that stays on the executors. Each step multiplies it
with a short vector v and its transpose with the long vector u = Xv. Both products are sums over
rows, so one pass gives both. A long vector is never stored: every u is X times some short
vector, and that one stands for it. So both sides can be fully reorthogonalised on the driver,
which holds a few short vectors for each step. The singular values of the small bidiagonal
matrix are those of X.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.tables import written
from tessera.llm.vectors import matrix

KEEP = 16
_EPSILON = np.finfo(float).eps


@dataclass
class Whitening:
    """Components as rows, by falling variance, with what is needed to project on them.

    ``n`` rows with the exact ``sums`` were fitted; ``total`` is the trace of their covariance.
    ``identity_error`` is the largest absolute entry of the covariance of the whitened fit rows
    minus the identity.
    """

    n: int
    sums: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    total: float
    identity_error: float = 0.0

    def centred(self, x: np.ndarray) -> np.ndarray:
        """Rows minus the mean. Whole numbers are subtracted before the division, so nothing cancels."""
        return (self.n * x - self.sums) / self.n

    def project(self, x: np.ndarray) -> np.ndarray:
        return self.centred(x) @ (self.components / np.sqrt(self.variances)[:, None]).T


def summed(rows: DataFrame, amounts: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The sum of ``amounts``, a few numbers for each batch of vectors, over all ``rows`` (x).

    Each task returns one short row.
    """

    def add(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                own = amounts(matrix(batch["x"]))
                total = own if total is None else total + own
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()]), pa.array([total.dtype.str])], ["sum", "type"])

    return sum(np.frombuffer(r["sum"], r["type"]) for r in rows.mapInArrow(add, "sum binary, type string").collect())


def bidiagonalise(product: Callable[[np.ndarray], tuple[float, np.ndarray]], width: int, steps: int, seed: int = 1) -> tuple[np.ndarray, np.ndarray]:
    """Singular values of X, largest first, and its right singular vectors as rows.

    ``product`` takes a short vector w and returns the squared length of Xw and XᵀXw. Where the
    vectors reached so far are closed under X, a new random direction starts the next block, so
    equal singular values are all found when ``steps`` is ``width``.
    """
    rng = np.random.default_rng(seed)
    right, left, pulled = (np.zeros((steps, width)) for _ in range(3))  # v, the w with u = Xw, and Xᵀu
    small = np.zeros((steps, steps))

    def clear(v: np.ndarray, j: int) -> np.ndarray:
        for _ in range(2):  # the second time removes what rounding left
            v = v - (right[:j] @ v) @ right[:j]
        return v

    v, scale = rng.normal(size=width), 0.0
    for j in range(steps):
        right[j] = v / np.linalg.norm(v)
        w = right[j]
        for _ in range(2):
            w = w - (pulled[:j] @ w) @ left[:j]
        squared, back = product(w)
        alpha = np.sqrt(squared)
        scale = max(scale, alpha)
        v, beta = np.zeros(width), 0.0
        if alpha > 100 * width * _EPSILON * scale:
            left[j], pulled[j], small[j, j] = w / alpha, back / alpha, alpha
            v = clear(pulled[j], j + 1)
            beta = np.linalg.norm(v)
        if j + 1 < steps:
            if beta > 100 * width * _EPSILON * scale:
                small[j, j + 1] = beta
            else:
                v = clear(rng.normal(size=width), j + 1)
    _, values, vectors = np.linalg.svd(small)
    return values, vectors @ right


def fit_whitening(vectors: DataFrame, keep: int = KEEP, steps: int | None = None) -> Whitening:
    """Fit on the distinct vectors of ``vectors`` (x: whole numbers, all of one length).

    Finds up to ``keep`` components; directions in which the vectors don't vary have none, so equal
    vectors, a single one or an empty table give none at all. There is one pass over the rows
    for each of ``steps``, by default the length of the vectors, which finds every component;
    fewer steps find the leading ones approximately.
    """
    rows = written(vectors.select("x").distinct(), "distinct-vectors")
    first = rows.first()
    if first is None or not first["x"]:
        return Whitening(0, np.zeros(0, np.int64), np.zeros((0, 0)), np.zeros(0), 0.0)
    width = len(first["x"])
    counted = summed(rows, lambda x: np.append(x.sum(axis=0), len(x)))
    fit = Whitening(int(counted[-1]), counted[:-1], np.zeros((0, width)), np.zeros(0), 0.0)
    rows = rows.persist(StorageLevel.MEMORY_AND_DISK)  # a lost executor's part is read again from the written table

    def product(w: np.ndarray) -> tuple[float, np.ndarray]:
        def both(x: np.ndarray) -> np.ndarray:
            own = fit.centred(x)
            u = own @ w
            return np.append(u @ own, u @ u)

        found = summed(rows, both)
        return found[-1], found[:-1]

    total = float(summed(rows, lambda x: np.array([(fit.centred(x) ** 2).sum()]))[0])
    values, components = bidiagonalise(product, width, min(steps or width, width))
    found = np.flatnonzero(values > 1e-10 * values[0])[:keep]
    fit = Whitening(fit.n, fit.sums, components[found], values[found] ** 2 / fit.n, total / fit.n)
    if len(found):
        def moments(x: np.ndarray) -> np.ndarray:
            white = fit.project(x)
            return np.concatenate([(white.T @ white).ravel(), white.sum(axis=0)])

        sums = summed(rows, moments) / fit.n
        means = sums[-len(found) :]
        covariance = sums[: -len(found)].reshape(len(found), -1) - np.outer(means, means)
        fit.identity_error = float(np.abs(covariance - np.eye(len(found))).max())
    rows.unpersist()
    return fit


def whiten(vectors: DataFrame, fit: Whitening) -> DataFrame:
    """``vectors`` with ``whitened``, the coordinates of x on the components at unit variance, and ``deviation``.

    The deviation is the squared distance from the mean times n squared, exact, or null where
    it does not fit in 64 bits.
    """

    @F.arrow_udf("whitened array<double>, deviation long")
    def place(x: pa.Array) -> pa.Array:
        own = matrix(x)
        white = fit.project(own) if len(fit.components) else np.zeros((len(own), 0))
        apart = fit.n * own - fit.sums
        fits = (apart.astype(float) ** 2).sum(axis=1) < 2.0**63
        squares = (apart * apart).sum(axis=1)
        return pa.StructArray.from_arrays([pa.array(list(white), pa.list_(pa.float64())), pa.array(squares, mask=~fits)], ["whitened", "deviation"])

    return vectors.withColumn("_place", place("x")).select("*", "_place.*").drop("_place")
