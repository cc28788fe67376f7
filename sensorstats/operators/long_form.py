"""Wide-to-long reshaping of the six item columns.

Per-item analyses (level shares, extremes, medians, ...) run once over a long
form (item, value, level) instead of six separate pipelines, so the readings
are scanned once and one aggregation covers all items.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorstats.columns import ITEMS, LEVEL_SUFFIX


def melt_items(
    df: DataFrame,
    keep: Sequence[str | Column],
    with_level: bool = True,
    items=ITEMS,
) -> DataFrame:
    """One row per input row and item: ``keep`` columns, ``item`` label, ``value`` (and ``level``)."""
    entries = []
    for label, column in items:
        fields = [F.lit(label).alias("item"), F.col(column).cast("double").alias("value")]
        if with_level:
            fields.append(F.col(column + LEVEL_SUFFIX).alias("level"))
        entries.append(F.struct(*fields))
    return df.select(*keep, F.inline(F.array(*entries)))


def valid_readings(quality: DataFrame, keep: Sequence[str | Column]) -> DataFrame:
    """Long rows whose masked value and level are both present (levels 0-3)."""
    return melt_items(quality, keep).filter(F.col("value").isNotNull() & F.col("level").isNotNull())
