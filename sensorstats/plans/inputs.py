"""Shared inputs of the batch jobs: quality rows built from a data folder.

A data folder holds the tables as ``<name>.parquet``.  The band table is
validated before anything else runs, so a bad band table stops a job before
it reads any readings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorstats.columns import TIME
from sensorstats.functions.calendar import year_range
from sensorstats.operators.cleaning import classified_readings, quality_rows
from sensorstats.sources import tables
from sensorstats.sources.bands import Bands, load_bands


def bands(spark: SparkSession, data_dir: str) -> Bands:
    """Validated bounds of the six items from the band table in ``data_dir``."""
    return load_bands(tables.item_info(spark, data_dir))


def quality(
    spark: SparkSession, data_dir: str, validated: Bands | None = None, year: int | None = None
) -> DataFrame:
    """Quality rows: -1 as NULL, levels per item, level-4 values masked.

    Pass ``validated`` bounds when the caller already loaded them, to skip a second validation.
    With ``year``, only readings of that calendar year are read.
    """
    readings = tables.readings(spark, data_dir)
    if year is not None:
        readings = readings.filter(year_range(F.col(TIME), year))
    return quality_rows(readings, validated or bands(spark, data_dir))


def classified(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings with -1 as NULL and levels per item, values not masked."""
    return classified_readings(tables.readings(spark, data_dir), bands(spark, data_dir))


def _quality_ctes() -> str:
    """SQL (DuckDB dialect) for the quality rows over views ``readings`` and ``item_info``."""
    from sensorstats.columns import ITEMS, SENTINEL_COLUMNS

    def clean(c: str) -> str:
        return f"CASE WHEN {c} = -1 THEN NULL ELSE {c} END AS {c}" if c in SENTINEL_COLUMNS else c

    def bound(label: str, name: str) -> str:
        return f"(SELECT {name} FROM bands WHERE item = '{label}')"

    def level(label: str, c: str) -> str:
        steps = " ".join(
            f"WHEN {c} < {bound(label, b)} THEN {i}" for i, b in enumerate(("good", "normal", "bad", "very_bad"))
        )
        return f"CASE WHEN {c} IS NULL THEN NULL {steps} ELSE 4 END AS {c}_quality"

    cols = ["measured_at", "station", "address", "latitude", "longitude"] + [c for _, c in ITEMS]
    masked = [f"CASE WHEN {c}_quality = 4 THEN NULL ELSE {c} END AS {c}" for _, c in ITEMS]
    levels = [f"{c}_quality" for _, c in ITEMS]
    return (
        "bands AS (SELECT upper(replace(upper(item_name), 'PM2.5', 'PM2_5')) AS item, "
        "good, normal, bad, very_bad FROM item_info),\n"
        f"clean AS (SELECT {', '.join(clean(c) for c in cols)} FROM readings),\n"
        f"classified AS (SELECT *, {', '.join(level(label, c) for label, c in ITEMS)} FROM clean),\n"
        f"quality AS (SELECT measured_at, station, address, latitude, longitude, {', '.join(masked)}, "
        f"{', '.join(levels)} FROM classified)"
    )


def _long_cte(source: str, name: str, with_level: bool = True) -> str:
    """SQL unpivoting the six items of ``source`` into (item, value[, level]) rows named ``name``."""
    from sensorstats.columns import ITEMS

    parts = []
    for label, c in ITEMS:
        lvl = f", {c}_quality AS level" if with_level else ""
        parts.append(
            f"SELECT measured_at, station, address, latitude, longitude, '{label}' AS item, {c} AS value{lvl} "
            f"FROM {source}"
        )
    return f"{name} AS (" + " UNION ALL ".join(parts) + ")"


# DuckDB views the expected-rows SQL reads: readings, item_info, wind, raw_lines.
QUALITY_SQL_CTES = _quality_ctes()
QUALITY_LONG_SQL_CTE = _long_cte("quality", "long")
CLASSIFIED_LONG_SQL_CTE = _long_cte("classified", "long_raw")
