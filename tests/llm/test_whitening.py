"""Refined eigenvectors, and whitening against numpy on all distinct vectors."""

from __future__ import annotations

import numpy as np
import pytest
from marquee.llm import jobs
from marquee.llm.eigen import EXTENDED, eigenvectors


@pytest.mark.parametrize(
    "values",
    [
        np.linspace(1, 2, 30),
        np.r_[1 + np.arange(6) * 1e-10, np.linspace(2, 3, 24)],  # one cluster
        np.r_[1 + np.array([0, 1e-12, 1e-6, 1e-6 + 1e-12]), np.linspace(2, 3, 26)],  # clusters in a cluster
        np.r_[np.zeros(5), np.ones(5), 7.0],
        np.zeros(4),
        np.array([3.0]),
    ],
)
def test_eigenvectors_of_close_and_equal_eigenvalues(values):
    size, rng = len(values), np.random.default_rng(1)
    turned = np.linalg.qr(rng.normal(size=(size, size)))[0].astype(EXTENDED)
    matrix = (turned * values) @ turned.T
    matrix = (matrix + matrix.T) / 2
    found, vectors = eigenvectors(matrix)
    scale = max(np.abs(values).max(), 1e-300)
    assert np.all(np.diff(found) <= 0)
    assert np.abs(matrix @ vectors - vectors * found).max() <= 1e-15 * scale
    assert np.abs(vectors.T @ vectors - np.eye(size)).max() < 1e-14


SCHEMA = "vec_id long, embedding array<float>, n string"


def write(spark, folder, vectors):
    rows = [(i, v, "made up") for i, v in enumerate(vectors)]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{folder}/embeddings.parquet")


def test_embeddings(spark, tmp_path):
    rng = np.random.default_rng(2)
    good = (rng.normal(size=(300, 20)) * np.linspace(1, 3, 20) + 40).astype(np.float32).tolist()
    good += good[:50] + [good[0]] * 100  # copies count once in the fit, but all are whitened
    odd = [None, [], [None] * 20, [float("nan")] + good[0][1:], [float("inf")] + good[0][1:], good[0][:3]]
    write(spark, tmp_path, good + odd)
    got = jobs.whiten_embeddings(spark, str(tmp_path)).toPandas().sort_values(["vec_id", "component"])
    assert sorted(set(got["vec_id"])) == list(range(len(good))) and len(got) == 16 * len(good)
    x = np.floor(64 * np.array(good, np.float32).astype(float)).astype(np.int64) + 1_000_000
    fitted = np.unique(x, axis=0)
    n, sums = len(fitted), fitted.sum(axis=0)
    centred = fitted - sums / n
    values, axes = np.linalg.eigh(centred.T @ centred / n)
    values, axes = values[::-1], axes[:, ::-1]
    want = (x - sums / n) @ axes[:, :16] / np.sqrt(values[:16])
    whitened = got["whitened"].to_numpy().reshape(-1, 16)
    sign = np.sign((whitened * want).sum(axis=0))
    assert np.abs(whitened - want * sign).max() < 1e-9
    assert (got["n"] == n).all() and got["identity_error"].max() < 1e-9
    assert (got["deviation"].to_numpy().reshape(-1, 16)[:, 0] == ((n * x - sums) ** 2).sum(axis=1)).all()
    assert np.allclose(got["explained"][:16], values[:16] / values.sum())


@pytest.mark.parametrize(
    "vectors,components",
    [([], 0), ([None, []], 0), ([[1.0, 2.0]] * 3, 0), ([[1.0, 2.0], [2.0, 4.0], [3.0, 6.0]], 1), ([[5.0], [7.0]], 1)],
)
def test_only_directions_that_vary_are_components(spark, tmp_path, vectors, components):
    write(spark, tmp_path, vectors)
    got = jobs.whiten_embeddings(spark, str(tmp_path)).collect()
    assert len(got) == components * len(vectors)
    assert all(abs(r["explained"] - 1) < 1e-12 and r["identity_error"] < 1e-9 for r in got)
