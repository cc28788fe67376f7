"""Compression of vectors into short codes, one codebook entry for each part of a vector.

Vectors are cut into equal parts, and each part position has a codebook of its
own.  The different parts of a batch form a trie in lexicographic order: parts
that begin with the same components share the distances to all codebook entries
accumulated so far.  The trie is walked depth first, in blocks of nodes, so only
the distances along the current path are held.  At a leaf, the smallest distance
gives the code, and the part counts as often as it occurs.

Components are whole numbers, so codes and codebooks are exact, whatever the
order of the work.  Every round is one scan that returns a sum for each codebook
component.

Vectors that are missing or hold missing or non-finite components take no part.
Vectors that cannot be cut into equal parts, or are not as long as the others
(those of the smallest id), keep their row, without a code.  Repeated rows count
as often as they occur.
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

#: Trie nodes whose distances are computed together.
NODES = 4096


def nearest_entries(parts: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Nearest codebook entry of every part (ties to the lower one) and its squared distance."""
    order = np.lexsort(parts.T[::-1])
    ordered = parts[order]
    # a node is a beginning that parts share; it starts where one of its components changes
    changed = np.logical_or.accumulate(ordered[1:] != ordered[:-1], axis=1)
    starts = [np.r_[0, 1 + np.flatnonzero(changed[:, d])] for d in range(parts.shape[1])]
    leaves = starts[-1]
    code, distance = np.empty(len(leaves), np.int64), np.empty(len(leaves), np.int64)
    stack = [(0, np.zeros(1, np.int64), len(parts), np.zeros((1, len(entries)), np.int64))]
    while stack:
        depth, nodes, end, totals = stack.pop()
        low, high = np.searchsorted(starts[depth], [nodes[0], end])
        children = starts[depth][low:high]
        parent = np.searchsorted(nodes, children, "right") - 1
        sums = totals[parent] + (ordered[children, depth][:, None] - entries[:, depth]) ** 2
        if depth + 1 == parts.shape[1]:
            code[low:high] = sums.argmin(1)
            distance[low:high] = sums.min(1)
            continue
        for i in reversed(range(0, len(children), NODES)):
            until = children[i + NODES] if i + NODES < len(children) else end
            stack.append((depth + 1, children[i : i + NODES], until, sums[i : i + NODES]))
    leaf = np.empty(len(parts), np.int64)
    leaf[order] = np.repeat(np.arange(len(leaves)), np.diff(np.r_[leaves, len(parts)]))
    return code[leaf], distance[leaf]


def encoded(rows: np.ndarray, codebooks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Codes (one column per part position) and summed squared distances of whole vectors."""
    parts = rows.reshape(len(rows), len(codebooks), -1)
    found = [nearest_entries(parts[:, p], codebooks[p]) for p in range(len(codebooks) if len(rows) else 0)]
    if not found:
        return np.empty((0, len(codebooks)), np.int64), np.empty(0, np.int64)
    return np.stack([c for c, _ in found], 1), sum(d for _, d in found)


def fitted_codebooks(vectors: DataFrame, width: int, parts: int, entries: int, rounds: int) -> np.ndarray:
    """Codebooks (part, entry, component), first taken from the smallest ids, then moved to the floors of the means."""
    first = vectors.orderBy(F.col("vec_id").asc_nulls_last(), "parts").limit(entries).select("parts").collect()
    codebooks = np.array([r[0] for r in first], np.int64).reshape(len(first), parts, width // parts).transpose(1, 0, 2)
    for _ in range(rounds):

        def sums(batches: Iterator[pa.RecordBatch], codebooks: np.ndarray = codebooks) -> Iterator[pa.RecordBatch]:
            total = np.zeros((*codebooks.shape[:2], codebooks.shape[2] + 1), np.int64)
            for batch in batches:
                rows = as_matrix(batch.column("parts"), width)
                codes, own = encoded(rows, codebooks)[0], rows.reshape(len(rows), parts, -1)
                for p in range(parts):
                    total[p] += np.column_stack(component_sums(codes[:, p], own[:, p], total.shape[1]))
            yield as_cells(total)

        partial = vectors.select("parts").mapInArrow(sums, "cell long, total long")
        total = fetched_sums(partial, (*codebooks.shape[:2], codebooks.shape[2] + 1))
        used = total[:, :, :1]
        moved = np.where(used > 0, total[:, :, 1:] // np.maximum(used, 1), codebooks)
        if (moved == codebooks).all():
            break  # every further round would repeat this one
        codebooks = moved
    return codebooks


def compressed(
    vectors: DataFrame, parts: int = 8, entries: int = 16, rounds: int = 6, scale: float = 4096.0
) -> tuple[DataFrame, np.ndarray]:
    """vec_id, label, code (one byte per part) and squared error of every usable vector, and the codebooks."""
    if not 0 < entries <= 256:
        raise ValueError("a code byte tells 256 entries apart")
    kept = vectors.filter(usable()).select("vec_id", "label", whole_numbers(scale).alias("parts"))
    kept = written(kept, "whole-number-vectors")
    even = kept.filter((F.size("parts") > 0) & (F.size("parts") % parts == 0))
    first = even.orderBy(F.col("vec_id").asc_nulls_last(), "parts").select(F.size("parts")).first()
    kinds = {c: kept.schema[c].dataType.simpleString() for c in ("vec_id", "label")}
    schema = f"vec_id {kinds['vec_id']}, label {kinds['label']}, code binary, error long"
    if first is None:
        bare = kept.select("vec_id", "label", F.lit(None).cast("binary").alias("code"), F.lit(None).cast("long").alias("error"))
        return bare, np.empty((parts, 0, 0), np.int64)
    width = first[0]
    codebooks = fitted_codebooks(kept.filter(F.size("parts") == width), width, parts, entries, rounds)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fits = np.asarray(batch.column("parts").value_lengths()) == width
            rows = as_matrix(batch.column("parts").filter(pa.array(fits)), width)
            codes, errors = encoded(rows, codebooks)
            packed, total = np.full(len(fits), None, object), np.zeros(len(fits), np.int64)
            packed[fits] = [c.tobytes() for c in codes.astype(np.uint8)]
            total[fits] = errors
            columns = [batch.column("vec_id"), batch.column("label"), pa.array(packed, pa.binary()), pa.array(total, mask=~fits)]
            yield pa.RecordBatch.from_arrays(columns, ["vec_id", "label", "code", "error"])

    return kept.mapInArrow(encode, schema), codebooks


def vector_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The code of every vector and its error, with the errors summed over vectors of the same label.

    A sum that no 64-bit number can hold is NULL.
    """
    found, codebooks = compressed(read_table(spark, data_dir, "embeddings"))
    found = written(found, "vector-codes")
    digest = hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()
    per_label = found.groupBy(F.col("label").alias("summed_label")).agg(F.try_sum("error").alias("label_error"))
    joined = found.join(per_label, F.expr("label <=> summed_label"))
    return joined.select("vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
