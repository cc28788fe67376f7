"""Readers for the original comma-separated input files.

Measurement, band-table and wind files each start with one header line per
file; columns bind by position and the header text is ignored.  Spark's CSV
reader does the splitting (with standard double-quote handling: a doubled quote is one quote), so only the
columns a query uses are parsed, in parallel over file splits.

``mode`` follows Spark's CSV modes: ``FAILFAST`` (default) stops on the first
malformed line, ``DROPMALFORMED`` skips such lines, ``PERMISSIVE`` keeps them
with NULLs.  For a quarantine of bad lines, see :mod:`sensorstats.sources.landed_lines`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorstats.columns import ITEM_COLUMNS
from sensorstats.functions.text import normalize_address, normalize_item_name

# Landed timestamps: minutes, optionally with seconds and microseconds.
TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm[:ss[.SSSSSS]]"

MEASUREMENT_CSV_SCHEMA = (
    "measured_at timestamp_ntz, station bigint, address string, latitude double, longitude double, "
    + ", ".join(f"{c} double" for c in ITEM_COLUMNS)
)
BAND_CSV_SCHEMA = (
    "item_code bigint, item_name string, unit string, good double, normal double, bad double, very_bad double"
)
WIND_CSV_SCHEMA = (
    "location string, measured_at timestamp_ntz, measurement_period string, avg_wind_dir int, "
    "avg_inst_wind_speed int, max_wind_angle int, max_wind_speed int"
)


def _reader(spark: SparkSession, schema: str, mode: str):
    return (
        spark.read.schema(schema)
        .option("header", True)
        .option("escape", '"')
        .option("mode", mode)
        .option("timestampNTZFormat", TIMESTAMP_FORMAT)
        .option("enforceSchema", True)
    )


def read_measurements_csv(spark: SparkSession, path: str, mode: str = "FAILFAST") -> DataFrame:
    """Measurement files as readings: the address's commas become semicolons, -1 stays -1."""
    df = _reader(spark, MEASUREMENT_CSV_SCHEMA, mode).csv(path)
    return df.withColumn("address", normalize_address(F.col("address")))


def read_bands_csv(spark: SparkSession, path: str, mode: str = "FAILFAST") -> DataFrame:
    """Band-table files, item names as written (validate with ``load_bands``)."""
    return _reader(spark, BAND_CSV_SCHEMA, mode).csv(path)


def read_band_items_csv(spark: SparkSession, path: str, mode: str = "FAILFAST") -> DataFrame:
    """Band-table files with item names as the reading columns use them ('PM2.5' -> 'PM2_5')."""
    return read_bands_csv(spark, path, mode).withColumn("item_name", normalize_item_name(F.col("item_name")))


def read_wind_csv(spark: SparkSession, path: str, mode: str = "FAILFAST", keep_location: bool = False) -> DataFrame:
    """Wind files; the leading location field is dropped unless ``keep_location``."""
    df = _reader(spark, WIND_CSV_SCHEMA, mode).csv(path)
    return df if keep_location else df.drop("location")
