"""Cleaning and classification of readings: the quality table every analysis reads.

readings -> sentinel_to_null -> classify_levels -> mask_outliers = quality rows.

All three steps are narrow projections: no shuffle, one pass, fused into a
single whole-stage-codegen stage right after the Parquet scan.
"""

from __future__ import annotations

import struct
from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import FloatType

from sensorstats.columns import (
    ITEMS,
    LEVEL_SUFFIX,
    MISSING_SENTINEL,
    QUALITY_COLUMNS,
    READING_COLUMNS,
    SENTINEL_COLUMNS,
)
from sensorstats.functions.levels import level_of, masked_value
from sensorstats.sources.bands import Bands


def sentinel_to_null(
    df: DataFrame, columns: Iterable[str] = SENTINEL_COLUMNS, sentinel: float = MISSING_SENTINEL
) -> DataFrame:
    """Replace exactly ``sentinel`` (default -1) by NULL in ``columns``; nothing else changes."""
    present = [c for c in columns if c in df.columns]
    return df.withColumns(
        {c: F.when(F.col(c) == F.lit(sentinel), F.lit(None)).otherwise(F.col(c)) for c in present}
    )


def classify_levels(df: DataFrame, bands: Bands, items=ITEMS) -> DataFrame:
    """Add ``<item>_quality`` (0-4, NULL for NULL values) for every item, values untouched.

    In a float column the bounds are rounded to floats too, so that a value
    stored on a bound still takes the higher level.
    """

    def bounds(label: str, column: str) -> list[float]:
        single = isinstance(df.schema[column].dataType, FloatType)
        return [struct.unpack("f", struct.pack("f", b))[0] if single else b for b in bands[label]]

    return df.withColumns(
        {column + LEVEL_SUFFIX: level_of(F.col(column), bounds(label, column)) for label, column in items}
    )


def mask_outliers(df: DataFrame, items=ITEMS) -> DataFrame:
    """NULL every value whose level is 4; rows and levels stay."""
    return df.withColumns(
        {column: masked_value(F.col(column), F.col(column + LEVEL_SUFFIX)) for _, column in items}
    )


def classified_readings(readings: DataFrame, bands: Bands) -> DataFrame:
    """Readings with -1 as NULL and a level per item, before masking."""
    cleaned = sentinel_to_null(readings.select(*READING_COLUMNS))
    return classify_levels(cleaned, bands).select(*QUALITY_COLUMNS)


def quality_rows(readings: DataFrame, bands: Bands) -> DataFrame:
    """The quality table: cleaned, classified readings with level-4 values masked."""
    return mask_outliers(classified_readings(readings, bands)).select(*QUALITY_COLUMNS)
