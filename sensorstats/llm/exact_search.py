"""Exact top-k search by inner product, as tiled matrix products.

Candidates stay where they are stored.  Queries come to them in waves of bounded
size: each task multiplies tiles of the wave's queries with tiles of its own
candidates and keeps only the scores that reach a query's list of best rows so
far.  Spark then merges the lists of all tasks, first within and then across
partitions.  Only one wave of queries is ever held by the driver and the tasks.

Components are quantised to whole numbers, so scores are exact and ties are
real ties, won by the smaller id.  Rows without an id, and vectors that are
missing or hold missing or non-finite components, take no part.  Rows that repeat
an id count as one vector, the largest in array order.  Vectors of different
lengths never meet.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sensorstats.llm.common import written
from sensorstats.llm.vectors import as_matrix
from sensorstats.session import fresh_output_dir
from sensorstats.sources.tables import read_table

#: Numbers in the queries of one wave: 32 MB.
WAVE_NUMBERS = 1 << 22
QUERY_TILE = 512
CANDIDATE_TILE = 8192
_NO_ID, _NO_SCORE = np.iinfo(np.int64).max, -np.iinfo(np.int64).max


def quantised(vectors: DataFrame, scale: float = 64.0) -> DataFrame:
    """vec_id and the whole-number components floor(scale * x) of every usable vector."""
    parts = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("long"))
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = vectors.filter("vec_id IS NOT NULL AND embedding IS NOT NULL").filter(finite)
    return usable.select("vec_id", parts.alias("parts")).groupBy("vec_id").agg(F.max("parts").alias("parts"))


def _scores(queries: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    """Exact integer inner products: floating-point while every sum fits its 53 bits."""
    bound = float(np.abs(queries).max(initial=0)) * float(np.abs(candidates).max(initial=0)) * queries.shape[1]
    if bound < 2**53:
        return queries.astype("f8") @ candidates.astype("f8").T
    return queries @ candidates.T


class BestLists:
    """The ``k`` best candidates of every query so far, the highest score first and the smaller id at ties."""

    def __init__(self, queries: np.ndarray, k: int):
        self.queries, self.k, self.seen = queries, k, 0
        self.ids = np.full((len(queries), k), _NO_ID)
        self.scores = np.full((len(queries), k), _NO_SCORE)

    def add(self, ids: np.ndarray, candidates: np.ndarray) -> None:
        """Let candidates into the lists, in tiles that grow with the rows seen, so that few of a tile's scores enter."""
        start = 0
        while start < len(ids):
            end = start + min(CANDIDATE_TILE, max(16 * self.k, self.seen))
            for first in range(0, len(self.queries), QUERY_TILE):
                self._add_tile(slice(first, first + QUERY_TILE), ids[start:end], candidates[start:end])
            self.seen += end - start
            start = end

    def _add_tile(self, tile: slice, ids: np.ndarray, candidates: np.ndarray) -> None:
        best_ids, best = self.ids[tile], self.scores[tile]
        scores = _scores(self.queries[tile], candidates)
        query, found = np.nonzero(scores >= best[:, -1:])
        score, found_ids = scores[query, found].astype(np.int64), ids[found]
        enters = (score > best[query, -1]) | (found_ids < best_ids[query, -1])
        if not enters.any():
            return
        changed, query = np.unique(query[enters], return_inverse=True)
        query = np.concatenate([np.repeat(np.arange(len(changed)), self.k), query])
        score = np.concatenate([best[changed].ravel(), score[enters]])
        found_ids = np.concatenate([best_ids[changed].ravel(), found_ids[enters]])
        order = np.lexsort((found_ids, -score, query))
        starts = np.searchsorted(query[order], np.arange(len(changed)))
        top = order[starts[:, None] + np.arange(self.k)]
        best_ids[changed], best[changed] = found_ids[top], score[top]


def _lists_of_task(wave, k: int):
    """For ``mapInArrow`` over candidates: the best lists of the wave's queries among one task's rows.

    ``wave`` is a broadcast map from a vector length to the ids and the matrix of its queries.
    """

    def lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = {width: BestLists(queries, k) for width, (_, queries) in wave.value.items()}
        for batch in batches:
            widths = pc.list_value_length(batch.column("parts"))
            for width in best.keys() & set(widths.unique().to_pylist()):
                rows = batch.filter(pc.equal(widths, width))
                best[width].add(rows.column("vec_id").to_numpy(), as_matrix(rows.column("parts"), width))
        for width, (query_ids, _) in wave.value.items():
            for first in range(0, len(query_ids), QUERY_TILE):
                tile = slice(first, first + QUERY_TILE)
                ids, scores = best[width].ids[tile].ravel(), best[width].scores[tile].ravel()
                filled = scores != _NO_SCORE
                columns = [np.repeat(query_ids[tile], k)[filled], ids[filled], scores[filled]]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["query_id", "vec_id", "score"])

    return lists


def _fetched(queries: DataFrame) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """The queries of one wave by their length: ids and matrix."""
    table = queries.select("vec_id", "parts").toArrow().combine_chunks()
    widths = pc.list_value_length(table["parts"])
    out = {}
    for width in widths.unique().to_pylist():
        rows = table.filter(pc.equal(widths, width)).combine_chunks()
        out[width] = rows["vec_id"].to_numpy(), as_matrix(rows["parts"].combine_chunks(), width)
    return out


def top_k(queries: DataFrame, candidates: DataFrame, k: int = 20, wave_numbers: int = WAVE_NUMBERS) -> DataFrame:
    """Each query's ``k`` highest-scoring candidates other than itself: query_id, rank, vec_id, score.

    Both tables, of ``quantised`` rows, are read once per wave, so pass stored
    ones.  The result of every wave is written before the next wave starts.
    """
    spark = queries.sparkSession
    numbers = queries.agg(F.sum(F.size("parts") + 1)).first()[0] or 0
    waves = max(1, -(-numbers // wave_numbers))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    path = fresh_output_dir(spark, "nearest")
    for wave in range(waves):
        shared = spark.sparkContext.broadcast(_fetched(queries.filter(F.pmod(F.xxhash64("vec_id"), F.lit(waves)) == wave)))
        # a query can be in its own list: one more row leaves k others
        lists = candidates.select("vec_id", "parts").mapInArrow(
            _lists_of_task(shared, k + 1), "query_id long, vec_id long, score long"
        )
        ranked = lists.filter("query_id <> vec_id").withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
        ranked.select("query_id", "rank", "vec_id", "score").write.mode("append").parquet(path)
        shared.destroy()
    return spark.read.schema("query_id long, rank int, vec_id long, score long").parquet(path)


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest other vectors of every twentieth vector, by exact integer inner product."""
    vectors = written(quantised(read_table(spark, data_dir, "embeddings")), "whole-vectors")
    return top_k(vectors.filter(F.col("vec_id") % 20 == 0), vectors)
