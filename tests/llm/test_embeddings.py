"""Hard negatives, pivot search and whitening against plain counts over vectors made up for the tests."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from flightdeck.llm.hard_negatives import hard_negatives, pairs_above
from flightdeck.llm.pivot_search import greatest_products
from flightdeck.llm.vectors import whole_vectors
from flightdeck.llm.whitening import refined_eigenvectors, whitened_vectors

SCHEMA = "vec_id long, embedding array<float>, label int, pivot string, score string"


def _rows(count: int, size: int = 12) -> list[tuple]:
    """Random vectors, a third of them equal, some short, zero, null or broken."""
    rng = np.random.default_rng(5)
    rows = []
    for i in range(count):
        vector = [float(c) for c in rng.normal(size=size).astype("f4")]
        if i % 3 == 0:
            vector = [0.5] * size
        rows.append((i, vector, int(rng.integers(0, 3)), "p", "s"))
    odd = [None, [None] * size, [float("nan")] * size, [float("inf")] + [0.0] * (size - 1), [1.0], [], [0.0] * size]
    rows += [(count + i, vector, 1, None, None) for i, vector in enumerate(odd)]
    return rows + [(count + len(odd), [0.5] * size, None, None, None)]


def _whole(rows: list[tuple], scale: int, size: int = 12) -> dict[int, np.ndarray]:
    kept = {}
    for i, vector, *_ in rows:
        if vector is not None and all(c is not None and np.isfinite(c) for c in vector):
            kept[i] = np.floor(np.array(vector + [0.0] * (size - len(vector))) * scale).astype(int)
    return kept


@pytest.mark.parametrize("block_rows", [16, 4096])
def test_pivot_search_finds_the_best_of_all(spark, block_rows):
    rows = _rows(300)
    points = whole_vectors(spark.createDataFrame(rows, SCHEMA), 256, "vec_id", "pivot", "score")
    x = _whole(rows, 256)
    expected = set()
    for query in (i for i in x if i % 10 == 0):
        best = sorted((-int(x[query] @ x[i]), i) for i in x if i != query)[:5]
        expected |= {(query, rank, i, -score) for rank, (score, i) in enumerate(best, 1)}
    found = greatest_products(points, points.where("vec_id % 10 = 0"), block_rows=block_rows)
    assert {tuple(r) for r in found.collect()} == expected


@pytest.mark.parametrize("block_rows", [40, 4096])
def test_hard_negatives_are_the_best_in_every_window(spark, block_rows):
    rows = _rows(300)
    points = whole_vectors(spark.createDataFrame(rows, SCHEMA), 256, "vec_id", "label", "score")
    x, labels = _whole(rows, 256), {r[0]: r[2] for r in rows if r[2] is not None}
    x = {i: v for i, v in x.items() if i in labels}
    expected = set()
    for anchor in (i for i in x if i % 10 == 0):
        ordered = sorted((-int(x[anchor] @ x[i]), i) for i in x if i != anchor)
        for positive_score, positive in [(-s, i) for s, i in ordered if labels[i] == labels[anchor]][:5]:
            window = [(-s, i) for s, i in ordered if labels[i] != labels[anchor] and 80 * positive_score <= -100 * s <= 100 * positive_score]
            expected |= {(anchor, positive, rank, i, positive_score, s) for rank, (s, i) in enumerate(window[:5], 1)}
    found = hard_negatives(points, points.where("vec_id % 10 = 0"), block_rows=block_rows)
    assert {tuple(r) for r in found.collect()} == expected


def test_pairs_above_a_threshold_are_complete():
    rng = np.random.default_rng(1)
    for size in (1, 8, 30):
        queries, x = rng.integers(-9, 9, (20, size)).astype(float), rng.integers(-9, 9, (50, size)).astype(float)
        x[:, size // 3 :] *= rng.random((50, 1)) < 0.5
        for least in (-np.inf, -20.0, 0.0, 40.0, 200.0, 1e9):
            query, row, score = pairs_above(queries, x, np.full(20, least))
            expected = {(q, r): s for (q, r), s in np.ndenumerate(queries @ x.T) if s >= least}
            assert dict(zip(zip(query.tolist(), row.tolist()), score)) == expected


def test_whitening_is_exact(spark):
    rows = _rows(200)
    points = whole_vectors(spark.createDataFrame(rows, SCHEMA), 64, "vec_id")
    found = {r.vec_id: r for r in whitened_vectors(points.withColumn("x", F.transform("x", lambda c: c + 1_000_000)), 7).collect()}
    # A short vector is filled up by zeros, which lie a million away from the others.
    short = {r[0]: 12 - len(r[1]) for r in rows if r[1] is not None and len(r[1]) < 12}
    x = {i: v + 1_000_000 * (np.arange(12) < 12 - short.get(i, 0)) for i, v in _whole(rows, 64).items()}
    assert found.keys() == x.keys()
    stacked = np.array([x[i] for i in sorted(x)])
    n, centred = len(x), stacked - stacked.mean(0)
    values, vectors = np.linalg.eigh(centred.T @ centred / n)
    expected = centred @ vectors[:, ::-1][:, :7] / np.sqrt(values[::-1][:7])
    actual = np.array([found[i].whitened for i in sorted(x)])
    assert np.allclose(np.abs(actual), np.abs(expected), atol=1e-5)
    assert np.allclose(actual.T @ actual / n, np.eye(7), atol=1e-8)
    for i, row in found.items():
        assert row.n == n and row.identity_error < 1e-8
        assert int(row.deviation) == sum((n * int(c) - int(s)) ** 2 for c, s in zip(x[i], stacked.sum(0)))
        assert np.allclose(row.explained, values[::-1][:7] / values.sum(), rtol=1e-6)


def test_equal_vectors_have_no_direction_of_variance(spark):
    points = spark.createDataFrame([(i, [3, 4]) for i in range(5)], "vec_id long, x array<bigint>")
    assert [(r.whitened, r.explained, r.deviation) for r in whitened_vectors(points).collect()] == [([], [], 0)] * 5


@pytest.mark.parametrize(
    "values",
    [np.linspace(1, 2, 40), np.r_[np.ones(9), 2:9], 1 + 1e-9 * np.arange(12), np.r_[np.zeros(4), 1e-9, 1, 500], np.zeros(3)],
    ids=["apart", "some equal", "close", "tiny", "zero"],
)
def test_eigenvectors_to_double_precision(values):
    turn = np.linalg.qr(np.random.default_rng(2).normal(size=(len(values),) * 2))[0]
    a = (turn * values) @ turn.T
    a = (a + a.T) / 2
    found, vectors = refined_eigenvectors(a)
    size = max(values.max(), 1)
    assert np.allclose(found, np.sort(values)[::-1], atol=1e-14 * size, rtol=0)
    assert np.abs(vectors.T @ vectors - np.eye(len(values))).max() < 1e-14
    assert np.abs(a @ vectors - vectors * found).max() < 1e-14 * size


def test_empty_tables(spark):
    vectors = spark.createDataFrame([], SCHEMA)
    points = whole_vectors(vectors, 256, "vec_id", "label")
    assert greatest_products(points, points).count() == 0
    assert hard_negatives(points, points).count() == 0
    assert whitened_vectors(points).count() == 0


def test_vectors_too_long_for_exact_scores_are_refused(spark):
    points = spark.createDataFrame([(1, [2**30]), (2, [1])], "vec_id long, x array<bigint>")
    with pytest.raises(ValueError):
        greatest_products(points, points)
