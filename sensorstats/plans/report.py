"""The end-to-end batch report: quality table, level-share exports and wind correlations.

Run order, with each expensive input computed once:

1. validate the band table (one small aggregate);
2. build and write the quality table (one scan of the readings);
3. compute level shares from the written table and write one CSV folder per item;
4. correlate mean wind speed with every item from the written table and the hourly wind rows.

The tables can come from a data folder or from the three original CSV files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorstats.columns import ITEM_LABELS
from sensorstats.operators import levels as level_ops
from sensorstats.operators import wind as wind_ops
from sensorstats.operators.cleaning import quality_rows
from sensorstats.plans import inputs
from sensorstats.plans.ingest import LANDED_READINGS_MERGE_SQL, MERGED_WIND_SQL, merged_readings, merged_wind
from sensorstats.plans.levels import LEVEL_SHARE_FILE_SCHEMA, LEVEL_SHARE_SQL, read_quality_table, write_quality_table
from sensorstats.plans.wind import WIND_CORRELATION_REPORT_SQL
from sensorstats.session import fresh_output_dir
from sensorstats.sources import tables
from sensorstats.sources.bands import Bands, load_bands
from sensorstats.sources.csv_files import read_result_csv, write_single_csv_per_value
from sensorstats.sources.csv_inputs import read_bands_csv, read_measurements_csv, read_wind_csv


def _written_report(cleaned: DataFrame, wind: DataFrame, root: str) -> DataFrame:
    """Write the quality table and the level shares under ``root``; return each item's wind correlation."""
    write_quality_table(cleaned, f"{root}/quality")
    quality = read_quality_table(cleaned.sparkSession, f"{root}/quality", cleaned.schema)
    write_single_csv_per_value(level_ops.level_share(quality), "item", f"{root}/level_share", ITEM_LABELS)
    return wind_ops.correlation(quality, wind_ops.hourly_wind(wind), nulls="zero")


def full_report_run(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run the whole batch report and return one row per item with its wind correlation and output paths."""
    root = out_dir or fresh_output_dir(spark, "report")
    report = _written_report(inputs.quality(spark, data_dir), tables.wind(spark, data_dir), root)
    return report.select(
        "item",
        "pairs",
        "correlation",
        F.lit(f"{root}/quality").alias("quality_table"),
        F.concat(F.lit(f"{root}/level_share/item="), F.col("item")).alias("level_share_export"),
    )


def report_from_csv(
    spark: SparkSession, measurements: str, wind: str, bands: str | None = None, out_dir: str | None = None
) -> DataFrame:
    """Run the batch report from the original CSV files and return the level shares with each item's wind correlation.

    Without a band file the default bands apply.  A field that does not fit its
    column fails the job: both inputs are stored as tables first, which parses
    every field once.
    """
    root = out_dir or fresh_output_dir(spark, "csv-report")
    known = load_bands(read_bands_csv(spark, bands)) if bands else Bands.default()
    parsed = read_wind_csv(spark, wind)
    parsed.write.parquet(f"{root}/wind")
    stored = spark.read.schema(parsed.schema).parquet(f"{root}/wind")
    return _shares_with_wind(_written_report(quality_rows(read_measurements_csv(spark, measurements), known), stored, root), root)


def landed_report_run(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The nightly run: fold newly landed files into both stored tables, then renew the level shares and wind correlations.

    Merged tables, quarantined lines and exports are written to a new folder; the stored
    tables stay as they are.  Running it again on the merged tables changes nothing.
    """
    root = out_dir or fresh_output_dir(spark, "landed-report")
    known = inputs.bands(spark, data_dir)
    readings, wind = merged_readings(spark, data_dir, root), merged_wind(spark, data_dir, root)
    return _shares_with_wind(_written_report(quality_rows(readings, known), wind, root), root)


def _shares_with_wind(report: DataFrame, root: str) -> DataFrame:
    """The exported level shares, each with its item's wind correlation."""
    spark = report.sparkSession
    shares = read_result_csv(spark, f"{root}/level_share", "item string, " + LEVEL_SHARE_FILE_SCHEMA)
    with_wind = shares.join(F.broadcast(report.select("item", "correlation")), "item", "left")  # six rows
    return with_wind.select("item", "station", "latitude", "longitude", "level", "percentage", "correlation")


# SQL (DuckDB) of the expected rows: both reports over the merged tables.
_SHARES_WITH_WIND_SQL = f"SELECT s.*, c.correlation FROM ({LEVEL_SHARE_SQL}) s JOIN ({WIND_CORRELATION_REPORT_SQL}) c USING (item)"
LANDED_REPORT_RUN_SQL = (
    f"WITH new_readings AS MATERIALIZED ({LANDED_READINGS_MERGE_SQL}), new_wind AS MATERIALIZED ({MERGED_WIND_SQL})\n"
    + _SHARES_WITH_WIND_SQL.replace("FROM readings", "FROM new_readings").replace("FROM wind", "FROM new_wind")
)
