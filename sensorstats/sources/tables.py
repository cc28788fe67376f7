"""Readers for the stored tables.

Every table is Parquet, so column pruning and filter push-down reach the
scan.  The readers only name the columns a job needs; Catalyst prunes the rest.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sensorstats.session import table_path


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Table ``name`` stored as ``<data_dir>/<name>.parquet`` (a file or a folder of files)."""
    return spark.read.parquet(table_path(data_dir, name))


def readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Station reports: measured_at, station, address, latitude, longitude and six items."""
    return read_table(spark, data_dir, "readings")


def item_info(spark: SparkSession, data_dir: str) -> DataFrame:
    """Band table: item_code, item_name, unit, good, normal, bad, very_bad."""
    return read_table(spark, data_dir, "item_info")


def districts(spark: SparkSession, data_dir: str) -> DataFrame:
    """District outlines: district_code, district_name, outline (WKT polygon, longitude first)."""
    return read_table(spark, data_dir, "districts")


def wind(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weather-site readings tagged with a period code (H hourly, D daily, ...)."""
    return read_table(spark, data_dir, "wind")


def raw_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed CSV files, one row per line: file_name, line_no, line."""
    return read_table(spark, data_dir, "raw_lines")
