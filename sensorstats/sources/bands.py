"""The pollutant band table: four exclusive upper bounds per item.

The band table is validated with a single Spark aggregation that returns at
most seven rows, never the table itself.  The bounds of the six items become
literals in the classification expressions, where Catalyst folds them as
constants.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorstats.columns import BOUND_COLUMNS, DEFAULT_BOUNDS, ITEM_LABELS
from sensorstats.functions.text import normalize_item_name


class BandTableError(ValueError):
    """The band table misses an item, repeats one, or has bounds out of order."""


@dataclass(frozen=True)
class Bands:
    """Validated bounds (good, normal, bad, very_bad) for each item label."""

    bounds: Mapping[str, tuple[float, float, float, float]]

    def __getitem__(self, item: str) -> tuple[float, float, float, float]:
        return self.bounds[item]

    @classmethod
    def default(cls) -> Bands:
        return cls(dict(DEFAULT_BOUNDS))


def load_bands(item_info: DataFrame) -> Bands:
    """Validate the band table and return the bounds of the six items.

    Fails with :class:`BandTableError` unless each item appears exactly once
    (names compared without case, 'PM2.5' read as 'PM2_5') and every row has
    strictly ascending bounds, none of them missing or NaN.  Rows of other items
    are allowed, in any number: one aggregation returns a row per known item and
    one for all others.
    """
    key = F.upper(F.replace(F.upper("item_name"), F.lit("PM2.5"), F.lit("PM2_5")))
    bounds = [F.col(b).cast("double") for b in BOUND_COLUMNS]
    ordered = ~F.isnan(bounds[-1])  # NaN sorts above every number, so it can only hide in the last bound
    for low, high in zip(bounds, bounds[1:], strict=False):
        ordered = ordered & (low < high)
    groups = (
        item_info.groupBy(F.when(key.isin(*ITEM_LABELS), key).alias("item"))
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_if(~F.coalesce(ordered, F.lit(False))).alias("unordered"),
            *[F.max(b).alias(name) for b, name in zip(bounds, BOUND_COLUMNS, strict=True)],
        )
        .collect()
    )
    found = {row["item"]: row for row in groups}
    problems = []
    unordered = sum(row["unordered"] for row in groups)
    if unordered:
        problems.append(f"{unordered} row(s) without good < normal < bad < very_bad")
    for label in ITEM_LABELS:
        times = found[label]["rows"] if label in found else 0
        if times != 1:
            problems.append(f"item {label} appears {times} time(s), expected once")
    if problems:
        raise BandTableError("invalid band table: " + "; ".join(problems))
    return Bands({label: tuple(found[label][b] for b in BOUND_COLUMNS) for label in ITEM_LABELS})


def threshold_table(item_info: DataFrame) -> DataFrame:
    """The validated band table with item names as the reading columns use them."""
    load_bands(item_info)
    return item_info.select(
        F.col("item_code").cast("bigint").alias("item_code"),
        normalize_item_name(F.col("item_name")).alias("item"),
        F.col("unit"),
        *[F.col(c).cast("double").alias(c) for c in BOUND_COLUMNS],
    )


def item_names(item_info: DataFrame) -> DataFrame:
    """Each band-table row's item name next to the reading-column form of it."""
    return item_info.select(
        F.col("item_code").cast("bigint").alias("item_code"),
        F.col("item_name"),
        normalize_item_name(F.col("item_name")).alias("item"),
    )


def bands_frame(spark: SparkSession, bands: Bands) -> DataFrame:
    """The validated bounds as a six-row DataFrame (item, good, normal, bad, very_bad)."""
    rows = [(label, *bands[label]) for label in ITEM_LABELS]
    return spark.createDataFrame(
        rows, "item string, good double, normal double, bad double, very_bad double"
    )
