"""Centroid clustering that finds each vector's nearest centroid with the threshold algorithm.

For every dimension the centroids are kept sorted by their component there.  A
vector walks each list outwards from its own value, all dimensions in step.
A centroid met for the first time gets its exact distance.  What has not been
met yet is at least as far as the sum of the squared distances at the lists'
frontiers; once that sum exceeds the best exact distance, the search ends.

Components are whole numbers, so distances, ties (won by the smaller centroid
number) and new centroids are exact, whatever the order of the work.  Every round
is one scan that returns a sum for each centroid and dimension.

Vectors that are missing, have another length or hold missing or non-finite
components take no part.  Repeated rows count as often as they occur.  With fewer
vectors than centroids asked for, every vector starts one.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorstats.llm.common import written
from sensorstats.llm.vectors import as_cells, as_matrix, component_sums, fetched_sums, usable, whole_numbers
from sensorstats.sources.tables import read_table

#: Numbers that a block of vectors may hold in each working array.
BLOCK = 1 << 20
_FAR = np.int64(1) << 31


class SortedCentroids:
    """Centroids with one list per dimension, sorted by component."""

    def __init__(self, centroids: np.ndarray) -> None:
        self.centroids = centroids
        self._order = np.argsort(centroids, axis=0, kind="stable")
        self._values = np.take_along_axis(centroids, self._order, 0)

    def nearest(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number of the nearest centroid of every vector, and its squared distance."""
        size = max(1, BLOCK // sum(self.centroids.shape))
        found = [self._walk(vectors[i : i + size]) for i in range(0, len(vectors), size)]
        return tuple(np.concatenate(x) for x in zip(*found, strict=True)) if found else (np.empty(0, np.int64),) * 2

    def _walk(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        count, width = self.centroids.shape
        dimensions = np.arange(width)
        up = np.stack([np.searchsorted(self._values[:, d], vectors[:, d]) for d in dimensions], 1)
        down = up - 1
        met = np.zeros((len(vectors), count), bool)
        label, best = np.zeros(len(vectors), np.int64), np.full(len(vectors), np.iinfo(np.int64).max)
        open_ = np.arange(len(vectors))
        for _ in range(count):
            own = vectors[open_]
            below = np.where(down >= 0, own - self._values[np.maximum(down, 0), dimensions], _FAR)
            above = np.where(up < count, self._values[np.minimum(up, count - 1), dimensions] - own, _FAR)
            step_down = below <= above
            centroid = self._order[np.where(step_down, down, up), dimensions]
            new = np.zeros((len(open_), count), bool)
            np.put_along_axis(new, centroid, True, 1)
            new &= ~met[open_]
            met[open_] |= new
            row, number = np.nonzero(new)
            distance = np.full(new.shape, np.iinfo(np.int64).max)
            for i in range(0, len(row), BLOCK // width + 1):
                part = slice(i, i + BLOCK // width + 1)
                distance[row[part], number[part]] = ((own[row[part]] - self.centroids[number[part]]) ** 2).sum(1)
            number = distance.argmin(1)
            distance = distance[np.arange(len(open_)), number]
            better = (distance < best[open_]) | (distance == best[open_]) & (number < label[open_])
            label[open_[better]], best[open_[better]] = number[better], distance[better]
            frontier = (np.where(step_down, below, above) ** 2).sum(1)
            left = frontier <= best[open_]
            open_, up, down = open_[left], (up + ~step_down)[left], (down - step_down)[left]
            if not len(open_):
                break
        return label, best


def first_centroids(vectors: DataFrame, count: int, seed: int) -> np.ndarray:
    """The ``count`` vectors whose ids have the smallest hashes, in hash order."""
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    rows = vectors.orderBy(order.asc_nulls_last(), "parts").limit(count).select("parts").collect()
    return np.array([r[0] for r in rows], np.int64)


def fitted_centroids(vectors: DataFrame, width: int, count: int, rounds: int, seed: int) -> np.ndarray:
    """Centroids after ``rounds`` of assigning vectors (vec_id, parts) and taking the floor of each cluster's mean."""
    centroids = first_centroids(vectors, count, seed)
    for _ in range(rounds if len(centroids) else 0):
        lists = SortedCentroids(centroids)

        def sums(batches: Iterator[pa.RecordBatch], lists: SortedCentroids = lists) -> Iterator[pa.RecordBatch]:
            total = np.zeros((len(lists.centroids), width + 1), np.int64)
            for batch in batches:
                rows = as_matrix(batch.column("parts"), width)
                members, own = component_sums(lists.nearest(rows)[0], rows, len(total))
                total += np.c_[members, own]
            yield as_cells(total)

        total = fetched_sums(vectors.select("parts").mapInArrow(sums, "cell long, total long"), (len(centroids), width + 1))
        members = total[:, :1]
        moved = np.where(members > 0, total[:, 1:] // np.maximum(members, 1), centroids)
        if (moved == centroids).all():
            break  # every further round would repeat this one
        centroids = moved
    return centroids


def clustered(
    vectors: DataFrame, width: int = 64, count: int = 8, rounds: int = 10, scale: float = 1024.0, seed: int = 3
) -> tuple[DataFrame, np.ndarray]:
    """vec_id, cluster and squared distance of every usable vector, and the final centroids."""
    kept = vectors.filter(usable() & (F.size("embedding") == width)).select("vec_id", whole_numbers(scale).alias("parts"))
    kept = written(kept, "whole-number-vectors")
    centroids = fitted_centroids(kept, width, count, rounds, seed)
    lists = SortedCentroids(centroids.reshape(-1, width))

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            label, distance = lists.nearest(as_matrix(batch.column("parts"), width))
            columns = [batch.column("vec_id"), pa.array(label.astype(np.int32)), pa.array(distance)]
            yield pa.RecordBatch.from_arrays(columns, ["vec_id", "cluster", "distance"])

    schema = f"vec_id {kept.schema['vec_id'].dataType.simpleString()}, cluster int, distance long"
    return kept.mapInArrow(assign, schema), centroids


def vector_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cluster of every vector, with the squared distances summed over it and over all vectors.

    A sum that no 64-bit number can hold is NULL.
    """
    found, centroids = clustered(read_table(spark, data_dir, "embeddings"))
    found = written(found, "vector-clusters")
    digests = [(i, hashlib.sha256(",".join(map(str, c.tolist())).encode()).hexdigest()) for i, c in enumerate(centroids)]
    per_cluster = found.groupBy("cluster").agg(F.try_sum("distance").alias("cluster_inertia"))
    total = found.agg(F.try_sum("distance").alias("inertia"))
    clusters = spark.createDataFrame(digests, "cluster int, centroid_sha256 string").join(per_cluster, "cluster")
    clusters = clusters.join(F.broadcast(total))  # one row
    joined = found.join(F.broadcast(clusters), "cluster")  # one row per centroid
    return joined.select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
