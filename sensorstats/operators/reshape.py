"""Ordering and reshaping of result tables for charts and reports."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sensorstats.columns import ITEMS
from sensorstats.session import checkpoint_dir

# monotonically_increasing_id() puts the partition index above bit 33.
_PARTITION_SHIFT = 33


def task_count(rows: DataFrame, least: int = 1, rows_per_task: int = 1_000_000) -> int:
    """Number of tasks, at least ``least``, that leaves none more than about ``rows_per_task`` of ``rows``.

    Sensor values compress so well that a task's share in bytes says little about the memory its rows take.
    """
    return max(least, -(-rows.count() // rows_per_task))


def spread(rows: DataFrame, *keys: str, tasks: int | None = None) -> DataFrame:
    """``rows`` dealt by ``keys`` over ``tasks`` partitions, so that grouping by them moves nothing more.

    For keys with few rows each, where combining before the shuffle only fills memory.  By default
    there are as many partitions as the session shuffles to, or more for a large table, whose rows are
    counted for it.  Naming the number keeps Spark from merging partitions by their compressed size,
    which for sensor values is a small part of what they take in memory.
    """
    return rows.repartition(tasks or task_count(rows, shuffle_tasks(rows)), *keys)


def shuffle_tasks(rows: DataFrame) -> int:
    """The number of partitions the session shuffles to."""
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def number_rows(df: DataFrame, order: Sequence[str | Column], name: str = "position") -> DataFrame:
    """Number rows 1, 2, 3, ... in a total ``order`` without a single-partition window.

    The rows are range-partitioned and sorted by Spark, then checkpointed to
    the session's checkpoint folder so partition contents and order are fixed
    even if an executor is lost.  Each partition's row count (one row per
    partition) gives its offset; the offsets table is bounded by the number of
    partitions, which is what makes broadcasting it safe.
    """
    checkpoint_dir(df.sparkSession)
    fixed = df.orderBy(*order).checkpoint(eager=True)
    tagged = fixed.withColumn("_part", F.spark_partition_id()).withColumn(
        "_local",
        F.monotonically_increasing_id() - F.shiftleft(F.spark_partition_id().cast("long"), _PARTITION_SHIFT),
    )
    sizes = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_rows"))
    offsets = sizes.select(
        "_part",
        F.coalesce(
            F.sum("_rows").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias("_offset"),
    )
    numbered = tagged.join(F.broadcast(offsets), "_part")
    return numbered.withColumn(name, (F.col("_offset") + F.col("_local") + F.lit(1)).cast("bigint")).drop(
        "_part", "_local", "_offset"
    )


def first_rows(df: DataFrame, order: Sequence[str], n: int, name: str = "position") -> DataFrame:
    """The first ``n`` rows in ``order`` (ascending, NULLs first, NaN after numbers), numbered 1..n.

    Spark plans ``orderBy().limit()`` as a per-partition top-n followed by a
    merge of at most n rows per partition, so no task sees more than that.
    """
    keys = [F.col(c).asc_nulls_first() for c in order]
    top = df.orderBy(*keys).limit(n)
    return top.withColumn(name, F.row_number().over(Window.orderBy(*keys)).cast("bigint"))


def year_over_year(
    means: DataFrame,
    axis: str,
    years: Sequence[int] = (2017, 2018, 2019),
    prefix: str = "avg_",
    items=ITEMS,
) -> DataFrame:
    """One row per item and ``axis`` value, one column ``y<year>`` per year of the item's mean.

    The years are passed to ``pivot`` explicitly, so Spark runs no extra job to
    discover them.
    """
    long = means.select(
        "year",
        axis,
        F.inline(
            F.array(
                *[
                    F.struct(F.lit(label).alias("item"), F.col(prefix + column).alias("mean"))
                    for label, column in items
                ]
            )
        ),
    )
    wide = long.groupBy("item", axis).pivot("year", list(years)).agg(F.max("mean"))
    return wide.select("item", axis, *[F.col(str(y)).alias(f"y{y}") for y in years])
