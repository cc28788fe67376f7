"""Mixing sources to target weights.

Each source gets a share of the wanted total in proportion to its weight, but
never more than ``max_epochs`` times its own size; what capped sources cannot
take is shared out again by weight among the others.  Documents are then taken
whole: as many full repetitions as the target allows, and one more for the
documents that come first in a seeded order until the rest of the target is
reached.  The same seed gives the same mix.

Missing sources count as one source of their own, missing texts as size 0.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sensorstats.llm.common import WORD, key_of, whole_text, written
from sensorstats.sources.tables import read_table

#: Documents of a source fall into 2^14 slices of the seeded order, which are summed before any sort.
_SLICE_BITS = 14


def cycled_weights(sources: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Add ``weight``: ``weights`` repeated along the sources in code-point order, the missing source last."""
    position = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    values = F.array(*[F.lit(float(w)) for w in weights])
    return sources.withColumn("weight", F.get(values, F.pmod(position, F.lit(len(weights)))))


def capped_targets(sources: DataFrame, share: float, max_epochs: float) -> DataFrame:
    """Add ``target`` to sources with ``source_size`` and ``weight`` (one small row per source).

    Sources sorted by cap per weight fill up one after the other.  With the
    first i sources full, the others stand at level (total - full) / weights
    left; the highest such level is where no source is above its cap.
    """
    cap = F.col("source_size") * F.lit(float(max_epochs))
    order = Window.orderBy(cap / F.col("weight"), F.col("source").asc_nulls_last())
    before, onward = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    total = F.sum("source_size").over(everything) * F.lit(float(share))
    levels = sources.withColumn(
        "level", (total - F.coalesce(F.sum(cap).over(before), F.lit(0.0))) / F.sum("weight").over(onward)
    )
    target = F.least(cap, F.max("level").over(everything) * F.col("weight"))
    return levels.withColumn("target", target).drop("level")


def _rank(id_column: str, seed: int) -> Column:
    """A document's place in the seeded order: 63 random bits."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col(id_column)), 1)


def mixing_plan(sizes: DataFrame, weights: Sequence[float], share: float, max_epochs: float, seed: int) -> DataFrame:
    """Per source: source_size, target, whole repetitions and the last place that gets one more.

    ``sizes`` holds source, size and place.  Slice sums find where the target is
    reached; only the documents of that one slice per source are sorted.
    """
    slices = sizes.groupBy("source", F.shiftrightunsigned("place", 63 - _SLICE_BITS).alias("slice")).agg(
        F.sum("size").alias("slice_size")
    )
    sources = slices.groupBy("source").agg(F.sum("slice_size").alias("source_size"))
    targets = capped_targets(cycled_weights(sources, weights), share, max_epochs)
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    targets = targets.withColumn("whole", whole.cast("int")).withColumn(
        "rest", F.col("target") - F.col("whole") * F.col("source_size")
    )
    targets = targets.withColumn("source_key", key_of("source"))

    running = Window.partitionBy("source").orderBy("slice")
    reached = slices.withColumn("before", F.sum("slice_size").over(running) - F.col("slice_size"))
    reached = reached.withColumn("source_key", key_of("source")).drop("source")
    edge = (
        reached.join(targets.select("source_key", "rest"), "source_key")
        .filter((F.col("before") < F.col("rest")) & (F.col("before") + F.col("slice_size") >= F.col("rest")))
        .select("source_key", "slice", "before", "rest")
    )
    inside = (
        sizes.withColumn("source_key", key_of("source"))
        .withColumn("slice", F.shiftrightunsigned("place", 63 - _SLICE_BITS))
        .join(edge, ["source_key", "slice"])
    )
    upto = F.col("before") + F.sum("size").over(Window.partitionBy("source_key").orderBy("place"))
    cuts = (
        inside.withColumn("middle", upto - F.col("size") / 2)
        .groupBy("source_key")
        .agg(
            F.coalesce(
                F.max(F.when(F.col("middle") <= F.col("rest"), F.col("place"))),
                F.min("place") - 1,
            ).alias("last_extra")
        )
    )
    return (
        targets.join(cuts, "source_key", "left")
        .withColumn("last_extra", F.coalesce("last_extra", F.lit(-1).cast("long")))
        .select("source_key", "source_size", "target", "whole", "last_extra")
    )


def mix_sources(
    docs: DataFrame,
    weights: Sequence[float] = (5, 2, 1),
    share: float = 1.5,
    max_epochs: float = 2.0,
    seed: int = 17,
    id_column: str = "doc_id",
) -> tuple[DataFrame, DataFrame]:
    """The sizes table and the plan of the mix; ``repetitions`` turns them into counts per document."""
    sizes = docs.select(
        F.col(id_column).alias("doc_id"),
        "source",
        F.regexp_count(whole_text(), F.lit(WORD)).cast("long").alias("size"),
        _rank(id_column, seed).alias("place"),
    )
    sizes = written(sizes, "mixing-sizes")
    return sizes, written(mixing_plan(sizes, weights, share, max_epochs, seed), "mixing-plan")


def repetitions(place: Column) -> Column:
    """How often the mix takes a document, given its place and its source's plan row."""
    return F.col("whole") + F.when(place <= F.col("last_extra"), 1).otherwise(0)


def mixed_documents(docs: DataFrame, seed: int = 17, id_column: str = "doc_id", **settings) -> DataFrame:
    """The documents as the mix takes them: each repeated as often as planned, with its own columns only."""
    _, plan = mix_sources(docs, seed=seed, id_column=id_column, **settings)
    row = docs.select(
        F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"),
        key_of("source").alias("source_key"),
        _rank(id_column, seed).alias("place"),
    )
    taken = row.join(plan, "source_key").withColumn("times", repetitions(F.col("place"))).filter("times > 0")
    return taken.select("doc", F.explode(F.sequence(F.lit(1), F.col("times")))).select("doc.*")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that a mix of one and a half times the corpus takes from every document."""
    sizes, plan = mix_sources(read_table(spark, data_dir, "documents"))
    taken = sizes.withColumn("source_key", key_of("source")).join(plan, "source_key")
    return taken.select(
        "doc_id", "size", "source_size", "target", (F.col("size") * repetitions(F.col("place"))).alias("taken")
    )
