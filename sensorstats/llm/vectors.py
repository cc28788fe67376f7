"""Whole-number vectors: the form in which vectors are clustered and compressed exactly."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Components beyond this size take this size, so that squared distances fit 64 bits.
LARGEST = 1 << 27


def usable(embedding: str = "embedding") -> Column:
    """True for vectors without missing, infinite or undefined components."""
    finite = F.forall(embedding, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite, F.lit(False))


def whole_numbers(scale: float, embedding: str = "embedding") -> Column:
    """floor(scale * x) of every component x."""
    limit = F.lit(float(LARGEST))
    return F.transform(embedding, lambda x: F.floor(F.least(F.greatest(x.cast("double") * scale, -limit), limit)).cast("int"))


def as_matrix(vectors: pa.Array, width: int) -> np.ndarray:
    """A batch's vectors, all of ``width`` components, as rows of 64-bit numbers."""
    return vectors.flatten().to_numpy(zero_copy_only=False).astype(np.int64).reshape(len(vectors), width)


def component_sums(members: np.ndarray, rows: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """How many rows belong to each of ``count`` groups, and their componentwise sums."""
    order = np.argsort(members, kind="stable")
    used, starts = np.unique(members[order], return_index=True)
    sums = np.zeros((count, rows.shape[1]), np.int64)
    if len(used):
        sums[used] = np.add.reduceat(rows[order], starts, 0)
    return np.bincount(members, minlength=count), sums


def fetched_sums(partial: DataFrame, shape: tuple[int, ...]) -> np.ndarray:
    """Partial sums (cell, total) of many tasks added up: an array of a size fixed by ``shape``."""
    out = np.zeros(int(np.prod(shape)), np.int64)
    for cell, total in partial.groupBy("cell").agg(F.sum("total")).collect():
        out[cell] = total
    return out.reshape(shape)


def as_cells(sums: np.ndarray) -> pa.RecordBatch:
    """The non-zero numbers of an array with their positions, for ``fetched_sums``."""
    flat = sums.ravel()
    cells = np.flatnonzero(flat)
    return pa.RecordBatch.from_arrays([pa.array(cells), pa.array(flat[cells])], ["cell", "total"])
