"""Embeddings whitened: rotated onto their principal components, each with variance 1.

Entries are first put on a grid of whole numbers, so that counts, sums and products
are exact whatever order Spark adds them in, and each distinct vector counts once.
Products are summed over what is left of a vector after taking off the (rounded) mean,
which keeps them small. The covariance has one row per dimension, never per vector, so
its eigenvectors are computed in one place (``eigen``).
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.llm.common import cut_lineage
from marquee.llm.eigen import EXTENDED, eigenvectors

STEPS, SHIFT = 64, 1_000_000
COMPONENTS = 16


def on_grid(vector: Column, steps: int = STEPS, shift: int = SHIFT) -> Column:
    """Each entry as a whole number of 1/``steps``, plus ``shift``. Null for a vector that
    is null, empty or has an entry that is null or not finite."""
    usable = (F.size(vector) > 0) & F.forall(vector, lambda c: F.coalesce(F.abs(c) < float("inf"), F.lit(False)))
    return F.when(usable, F.transform(vector, lambda c: F.floor(c.cast("double") * steps) + shift))


@dataclass(frozen=True)
class Whitening:
    """What was fitted: ``n`` distinct vectors, their sums, and their components by falling variance."""

    n: int
    sums: list[int]
    components: np.ndarray  # a column each, divided by its standard deviation
    explained: list[float]

    @property
    def middle(self) -> np.ndarray:
        """The mean, rounded to whole numbers."""
        return np.array([(2 * s + self.n) // (2 * self.n) for s in self.sums], np.int64)

    @property
    def rest(self) -> list[int]:
        """``n`` times what the rounding took off the mean."""
        return [s - self.n * int(m) for s, m in zip(self.sums, self.middle)]

    def project(self, vectors: np.ndarray) -> np.ndarray:
        offset = np.array([r / self.n for r in self.rest])
        return (vectors - self.middle - offset) @ self.components

    def deviations(self, vectors: np.ndarray) -> list[Decimal]:
        """Squared distance between ``n`` times each vector and the sums, exactly."""
        near = vectors - self.middle
        squares, crossed = (near * near).sum(axis=1), near.astype(object) @ np.array(self.rest, object)
        fixed = sum(r * r for r in self.rest)
        return [Decimal(self.n**2 * int(s) - 2 * self.n * c + fixed) for s, c in zip(squares, crossed)]


def _matrix(vectors: pa.Array) -> np.ndarray:
    return vectors.flatten().to_numpy().reshape(len(vectors), -1)


def _products(vectors: DataFrame, size: int, project: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The sum of p pᵀ over the projections p (of length ``size``) of all vectors ``x``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, size))
        for batch in batches:
            if len(batch):
                p = project(_matrix(batch.column("x")))
                total += p.T @ p
        yield pa.RecordBatch.from_pydict({"i": pa.array(range(size), pa.int32()), "row": pa.array(list(total))})

    sums = vectors.mapInArrow(run, "i int, row array<double>").select("i", F.posexplode("row").alias("j", "value"))
    total = np.zeros((size, size))
    for r in sums.groupBy("i", "j").agg(F.sum("value").alias("value")).toLocalIterator():
        total[r["i"], r["j"]] = r["value"]
    return total


def fit(vectors: DataFrame, most: int = COMPONENTS) -> tuple[Whitening, float]:
    """Fits the first ``most`` components to the distinct vectors ``x`` (arrays of long), and
    returns how far the covariance of the whitened ones is from the identity.

    Null vectors are left out, and those shorter than the longest. Directions in which the
    vectors do not vary are no components; without vectors there are none."""
    distinct = cut_lineage(vectors.where(F.col("x").isNotNull()).select("x").distinct())
    size = distinct.agg(F.max(F.size("x"))).first()[0]
    if size is None:
        return Whitening(0, [], np.zeros((0, 0)), []), 0.0
    distinct = distinct.where(F.size("x") == size)
    entries = distinct.select(F.posexplode("x").alias("i", "value")).groupBy("i")
    rows = entries.agg(F.sum(F.col("value").cast("decimal(38,0)")).alias("s"), F.count("*").alias("n")).orderBy("i").collect()
    model = Whitening(rows[0]["n"], [int(r["s"]) for r in rows], np.zeros((size, 0)), [])
    middle = model.middle
    rest = np.array(model.rest, EXTENDED) / model.n
    covariance = _products(distinct, size, lambda x: (x - middle).astype(float)).astype(EXTENDED) / model.n - np.outer(rest, rest)
    values, axes = eigenvectors(covariance)
    varying = values[:most] > values[0] * size * np.finfo(float).eps
    kept = np.flatnonzero(varying & (values[:most] > 0))
    components = (axes[:, kept] / np.sqrt(values[kept])).astype(float)
    model = Whitening(model.n, model.sums, components, [float(values[k] / np.trace(covariance)) for k in kept])
    if not len(kept):
        return model, 0.0
    whitened = _products(distinct, len(kept), model.project) / model.n
    return model, float(np.abs(whitened - np.eye(len(kept))).max())


def whiten(vector: Column, model: Whitening) -> Column:
    """``deviation`` (decimal) and ``whitened`` (a double per component) of a vector on the
    grid. Null for vectors that are null or of another length than the fitted ones."""

    @F.arrow_udf("deviation decimal(38,0), whitened array<double>")
    def run(vectors: pa.Array) -> pa.Array:
        x = _matrix(vectors)
        deviation = pa.array(model.deviations(x), pa.decimal128(38, 0))
        return pa.StructArray.from_arrays([deviation, pa.array(list(model.project(x)), pa.list_(pa.float64()))], ["deviation", "whitened"])

    usable = F.coalesce(F.size(vector) == len(model.sums), F.lit(False))
    # The function gets the mean itself, which is within the grid, where there is no vector.
    stand_in = F.array(*[F.lit(int(m)) for m in model.middle]).cast("array<long>")
    return F.when(usable, run(F.when(usable, vector).otherwise(stand_in)))
