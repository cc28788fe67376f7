"""Clustering and compression of vectors against brute force, on small made-up tables."""

from __future__ import annotations

import hashlib

import numpy as np
import pytest

from sensorstats.llm import clustering, vector_codes
from sensorstats.llm.vectors import LARGEST


def _table(spark, values, extra=(), width=None):
    rows = [(i, [float(x) for x in v], i % 3 or None, "x") for i, v in enumerate(values)]
    return spark.createDataFrame([*rows, *extra], "vec_id bigint, embedding array<float>, label int, parts string")


def _nearest(rows, centres):
    distances = ((rows[:, None].astype(object) - centres[None]) ** 2).sum(2)
    best = distances.argmin(1)
    return best, distances[np.arange(len(rows)), best]


def test_the_walk_finds_the_nearest_centroid_with_ties():
    rng = np.random.default_rng(1)
    for spread in (2, 50, 100_000):
        for width, count in ((1, 1), (2, 7), (16, 40)):
            centroids, rows = rng.integers(-spread, spread, (count, width)), rng.integers(-spread, spread, (500, width))
            centroids[-1] = centroids[0]
            label, distance = clustering.SortedCentroids(centroids).nearest(rows)
            want = _nearest(rows, centroids)
            assert (label == want[0]).all() and (distance == want[1]).all()


def test_clusters_equal_brute_force(spark, tmp_path):
    rng = np.random.default_rng(2)
    values = rng.normal(0, 0.2, (400, 64)).astype(np.float32)
    values[100:230] = values[100]  # a third of all vectors are the same
    odd = [(500, None, 1, "x"), (501, [None] * 64, 1, "x"), (502, [float("nan")] * 64, 1, "x"), (503, [1.0] * 63, 1, "x")]
    _table(spark, values, odd).repartition(7).write.parquet(f"{tmp_path}/embeddings.parquet")
    rows = np.floor(values.astype(float) * 1024).astype(np.int64)
    first = sorted(range(400), key=lambda i: hashlib.sha256(f"3:{i}".encode()).hexdigest())[:8]
    centroids = rows[first]
    for _ in range(10):
        label, _ = _nearest(rows, centroids)
        centroids = np.array([rows[label == c].sum(0) // (label == c).sum() if (label == c).any() else centroids[c] for c in range(8)])
    label, distance = _nearest(rows, centroids)
    found = {r["vec_id"]: tuple(r)[1:] for r in clustering.vector_clusters(spark, str(tmp_path)).collect()}
    assert len(found) == 400
    for i in range(400):
        own = distance[label == label[i]].sum()
        digest = hashlib.sha256(",".join(map(str, centroids[label[i]])).encode()).hexdigest()
        assert found[i] == (label[i], distance[i], own, distance.sum(), digest)


def test_codes_equal_brute_force(spark, tmp_path):
    rng = np.random.default_rng(3)
    values = (rng.integers(-3, 4, (300, 16)) / 8 + rng.integers(0, 2, (300, 1)) / 64).astype(np.float32)
    odd = [(500, None, 1, "x"), (501, [1.0, None], 1, "x"), (502, [float("inf")] * 16, 1, "x"), (503, [1.0] * 24, 7, "x"), (504, [1.0] * 3, 7, "x"), (505, [], 7, "x")]
    _table(spark, values, odd).repartition(5).write.parquet(f"{tmp_path}/embeddings.parquet")
    parts = np.floor(values.astype(float) * 4096).astype(np.int64).reshape(300, 8, 2)
    codes, errors, books = np.empty((300, 8), int), 0, []
    for p in range(8):
        book = parts[:16, p]
        for _ in range(6):
            code, _ = _nearest(parts[:, p], book)
            book = np.array([parts[code == e, p].sum(0) // (code == e).sum() if (code == e).any() else book[e] for e in range(16)])
        codes[:, p], error = _nearest(parts[:, p], book)
        errors, books = errors + error, [*books, book]
    digest = hashlib.sha256(",".join(map(str, np.array(books).ravel())).encode()).hexdigest()
    found = {r["vec_id"]: tuple(r)[1:] for r in vector_codes.vector_codes(spark, str(tmp_path)).collect()}
    labels = np.arange(300) % 3
    for i in range(300):
        assert found.pop(i) == ("".join(f"{c:02x}" for c in codes[i]), errors[i], errors[labels == labels[i]].sum(), digest)
    assert found == {i: (None, None, None, digest) for i in (503, 504, 505)}  # of another length: no code


def test_the_trie_walk_in_small_blocks(monkeypatch):
    monkeypatch.setattr(vector_codes, "NODES", 3)
    rng = np.random.default_rng(4)
    for width in (1, 2, 5):
        parts, entries = rng.integers(-3, 3, (400, width)), rng.integers(-3, 3, (6, width))
        code, distance = vector_codes.nearest_entries(parts, entries)
        want = _nearest(parts, entries)
        assert (code == want[0]).all() and (distance == want[1]).all()


@pytest.mark.parametrize("job", [clustering.vector_clusters, vector_codes.vector_codes])
def test_empty_tables_few_vectors_and_very_large_components(spark, tmp_path, job):
    _table(spark, [], [(1, None, None, None)]).write.parquet(f"{tmp_path}/embeddings.parquet")
    assert job(spark, str(tmp_path)).count() == 0
    few = [(1, [3e38] * 64, 1, "x"), (1, [3e38] * 64, 1, "x"), (None, [-3e38] * 64, None, "x")]
    _table(spark, [], few).write.parquet(f"{tmp_path}/few/embeddings.parquet")
    rows = job(spark, f"{tmp_path}/few").collect()
    assert len(rows) == 3 and {r[2] for r in rows} == {0}  # every vector is a centroid or entry of its own
    assert clustering.SortedCentroids(np.full((1, 64), LARGEST)).nearest(np.full((1, 64), -LARGEST))[1][0] == 64 * 4 * LARGEST**2
