"""Clusters and whitening of vectors against plain numpy."""

from __future__ import annotations

import hashlib

import numpy as np
import pytest

from tunemart.llm import jobs, pivot_clusters, qd_whitening

EMBEDDINGS = "vec_id bigint, embedding array<double>, label int, vector string"


@pytest.fixture
def folder(spark, tmp_path):
    """Embeddings in four lumps with copies and odd rows."""
    random = np.random.default_rng(11)
    centres = random.normal(size=(4, 64))
    vectors = centres[random.integers(0, 4, 400)] + random.normal(scale=0.3, size=(400, 64))
    vectors[200:260] = vectors[0]
    odd = [None, [], [1.0] * 63, [None] * 64, [float("nan")] * 64, [float("inf")] * 64]
    rows = [(i, v.tolist(), None, "x") for i, v in enumerate(vectors)] + [(1_000 + i, v, 1, None) for i, v in enumerate(odd)]
    spark.createDataFrame(rows, EMBEDDINGS).repartition(5).write.parquet(f"{tmp_path}/embeddings.parquet")
    return str(tmp_path), vectors


def brute_force(x: np.ndarray, centroids: np.ndarray, rounds: int):
    for _ in range(rounds):
        chosen = ((x[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
        centroids = np.array([x[chosen == k].sum(axis=0) // (chosen == k).sum() if (chosen == k).any() else c for k, c in enumerate(centroids)])
    distances = ((x[:, None] - centroids) ** 2).sum(axis=2)
    return distances.argmin(axis=1), distances.min(axis=1), centroids


def test_clusters_equal_a_comparison_with_every_centroid(spark, folder):
    path, vectors = folder
    x = np.floor(1_024 * vectors).astype(np.int64)
    order = sorted(range(len(x)), key=lambda i: hashlib.sha256(f"3:{i}".encode()).hexdigest())
    chosen, distances, centroids = brute_force(x, x[order[:8]], 10)
    found = sorted(jobs.vector_clusters(spark, path).collect())
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids]
    assert [tuple(r) for r in found] == [
        (i, k, d, distances[chosen == k].sum(), distances.sum(), digests[k]) for i, (k, d) in enumerate(zip(chosen, distances, strict=True))]


def test_bounds_hold_for_pivots_with_copies():
    random = np.random.default_rng(2)
    x = random.integers(-1_000, 1_000, (300, 10))
    over = pivot_clusters.simplex(np.vstack([x[:4], x[:4], x[:1] + 1, x[4:9]]))
    assert 5 <= len(over.pivots) <= 10
    apexes, true = over.apexes(x), ((x[:, None] - x) ** 2).sum(axis=2)
    lower = ((apexes[:, None] - apexes) ** 2).sum(axis=2)
    upper = lower + 4 * np.outer(apexes[:, -1], apexes[:, -1])
    assert (lower <= true + 1e-3).all() and (upper >= true - 1e-3).all()
    assert (lower > 0.3 * true).mean() > 0.9


def test_clusters_of_few_and_equal_vectors(spark):
    rows = [(1, [5, 5]), (1, [5, 5]), (None, [7, 5]), (2, [5, 5])]
    found = pivot_clusters.cluster(spark.createDataFrame(rows, "vec_id bigint, vector array<bigint>"), clusters=8, rounds=2).collect()
    assert sorted((r.vec_id or 0, r.distance, r.inertia) for r in found) == [(0, 0, 0), (1, 0, 0), (1, 0, 0), (2, 0, 0)]
    assert len({r.cluster for r in found}) == 2
    assert pivot_clusters.cluster(spark.createDataFrame([], "vec_id bigint, vector array<bigint>")).collect() == []
    with pytest.raises(Exception, match="a component is too large"):
        pivot_clusters.cluster(spark.createDataFrame([(1, [1 << 40])], "vec_id bigint, vector array<bigint>"))


def solved(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    size = rows.shape[1]
    factor = np.linalg.qr(np.vstack([rows, np.zeros((size, size))]), mode="r")
    diagonal, upper, right = qd_whitening.bidiagonal(factor)
    squares = qd_whitening.squared_singular_values(diagonal, upper)
    lead = squares[squares > 1e-24 * squares[0]]
    return factor, squares, right @ qd_whitening.directions(diagonal, upper, lead)


def hard_cases() -> dict[str, np.ndarray]:
    random = np.random.default_rng(4)
    rotation = [np.linalg.qr(random.normal(size=(24, 24)))[0] for _ in range(2)]
    return {
        "plain": random.normal(size=(200, 24)),
        "one column": random.normal(size=(9, 1)),
        "falling over ten powers": random.normal(size=(200, 24)) * np.logspace(0, -10, 24),
        "equal values": np.eye(24) * 3,
        "values in groups of six": rotation[0] * np.repeat([1.0, 2.0, 3.0, 4.0], 6) @ rotation[1],
        "fewer rows than columns": random.normal(size=(7, 24)),
        "copied columns": np.repeat(random.normal(size=(200, 12)), 2, axis=1),
    }


@pytest.mark.parametrize("case", hard_cases())
def test_singular_values_and_directions(case):
    rows = hard_cases()[case]
    factor, squares, found = solved(rows)
    expected = np.linalg.svd(factor, compute_uv=False)
    assert np.allclose(np.sqrt(squares), expected, rtol=0, atol=1e-13 * expected[0])
    assert np.allclose(found.T @ found, np.eye(found.shape[1]), atol=1e-11)
    assert np.allclose(factor.T @ (factor @ found), found * squares[: found.shape[1]], atol=1e-12 * squares[0])


def test_whitened_components_equal_those_of_the_covariance(spark, folder):
    path, vectors = folder
    x = np.floor(64 * vectors).astype(np.int64) + 1_000_000
    centred = (len(x) * x - x.sum(axis=0)) / len(x)
    values, axes = (part[..., ::-1][..., :32] for part in np.linalg.eigh(centred.T @ centred / len(x)))
    expected = centred @ axes / np.sqrt(values)
    found = jobs.whitened_vectors(spark, path).toPandas().sort_values(["vec_id", "component"])
    white = found.whitened.to_numpy().reshape(-1, 32)
    assert np.allclose(white * np.sign((white * expected).sum(axis=0)), expected, atol=1e-9)
    assert found.deviation.tolist() == np.repeat(((len(x) * x - x.sum(axis=0)) ** 2).sum(axis=1), 32).tolist()
    assert np.allclose(found.explained[:32], values / np.trace(centred.T @ centred / len(x))) and found.identity_error.iloc[0] < 1e-9


def test_factors_of_many_tasks_are_joined_in_steps(spark):
    rows = np.random.default_rng(6).integers(-50, 50, (500, 6))
    table = spark.createDataFrame([(v.tolist(),) for v in rows], "vector array<bigint>").repartition(80)
    centred = rows - rows.mean(axis=0)
    factor = qd_whitening.triangular_factor(table, 500, rows.sum(axis=0))
    assert np.allclose(factor.T @ factor, centred.T @ centred)


def test_vectors_without_variance_have_no_components(spark, tmp_path):
    spark.createDataFrame([(i, [1.0, 2.0], None, None) for i in range(3)], EMBEDDINGS).write.parquet(f"{tmp_path}/equal/embeddings.parquet")
    spark.createDataFrame([], EMBEDDINGS).write.parquet(f"{tmp_path}/none/embeddings.parquet")
    assert jobs.whitened_vectors(spark, f"{tmp_path}/equal").collect() == jobs.whitened_vectors(spark, f"{tmp_path}/none").collect() == []
    assert jobs.vector_clusters(spark, f"{tmp_path}/none").collect() == []
