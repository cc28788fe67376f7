"""Jobs around quality levels: the quality table, extremes, counts and shares.

Each job takes a SparkSession and the folder holding the tables and returns
a DataFrame; jobs that also write files take the output folder as an
argument (a fresh folder under the session's output root by default).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from sensorstats.columns import ITEM_LABELS, LATITUDE, LONGITUDE, QUALITY_COLUMNS, READING_COLUMNS, STATION, TIME
from sensorstats.functions.calendar import year_range
from sensorstats.functions.text import normalize_address as comma_free
from sensorstats.operators import cleaning
from sensorstats.operators import levels as ops
from sensorstats.operators.reshape import number_rows, task_count
from sensorstats.plans import inputs
from sensorstats.session import file_parts, fresh_output_dir
from sensorstats.sources import tables
from sensorstats.sources.bands import item_names, threshold_table
from sensorstats.sources.csv_files import read_result_csv, write_single_csv_per_value

LEVEL_SHARE_FILE_SCHEMA = "station bigint, latitude double, longitude double, level int, percentage double"


def write_quality_table(quality: DataFrame, path: str) -> None:
    """Write quality rows as Parquet partitioned by calendar year.

    Analyses over a time range then read only the matching year folders, and
    the year column is derived, so no reading column changes.  Within each
    task the rows are sorted by year, station and time (a local sort, no
    shuffle), so Parquet row groups carry narrow station and time ranges that
    filtered reads can skip.  The source files are read in parts of about a
    million rows, as far as their row groups allow, since a task sorts all it reads.
    """
    with_year = quality.withColumn("year", F.year(F.col(TIME)))
    ordered = with_year.sortWithinPartitions("year", STATION, TIME)
    spark = quality.sparkSession
    with file_parts(spark, task_count(quality, spark.sparkContext.defaultParallelism)):
        ordered.write.mode("errorifexists").partitionBy("year").parquet(path)


def read_quality_table(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """Read a written quality table back with its 17 columns.

    A table written without rows has no file to take the columns from; pass its ``schema`` then.
    """
    reader = spark.read
    if schema is not None:
        reader = reader.schema(StructType([*schema, StructField("year", IntegerType())]))
    return reader.parquet(path).select(*QUALITY_COLUMNS)


def quality_table_build(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Validate the band table, build the quality table and write it as Parquet.

    Returns the written table, so later actions read it instead of recomputing it.
    """
    path = out_dir or fresh_output_dir(spark, "quality")
    quality = inputs.quality(spark, data_dir)
    write_quality_table(quality, path)
    return read_quality_table(spark, path, quality.schema)


def classify_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings with -1 as NULL and a level per item, values not masked."""
    return inputs.classified(spark, data_dir)


def sentinel_to_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings with the missing-value code -1 replaced by NULL in every numeric column."""
    return cleaning.sentinel_to_null(tables.readings(spark, data_dir).select(*READING_COLUMNS))


def extreme_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings at level 4 (at or beyond the very-bad bound, or NaN) per item, with the unmasked value."""
    return ops.extreme_readings(inputs.classified(spark, data_dir))


def level_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid readings per item, station, position and level."""
    return ops.level_counts(inputs.quality(spark, data_dir))


def station_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid readings per item and station over all positions: the share denominator."""
    return ops.station_counts(inputs.quality(spark, data_dir))


def level_counts_with_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Level counts per station position next to the station's total, the two parts of a share."""
    return ops.level_counts_with_totals(inputs.quality(spark, data_dir))


def level_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main result: each station's share of valid readings at each level, per item."""
    return ops.level_share(inputs.quality(spark, data_dir))


def level_share_export(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Compute level shares and write one single-file headerless CSV folder per item.

    Folders are ``<out_dir>/item=<ITEM>``, each file with columns station,
    latitude, longitude, level, percentage.  The returned rows are read back
    from the written files, so the shares are computed once.
    """
    path = out_dir or fresh_output_dir(spark, "level-share")
    write_single_csv_per_value(level_share(spark, data_dir), "item", path, ITEM_LABELS)
    return read_result_csv(spark, path, "item string, " + LEVEL_SHARE_FILE_SCHEMA).select(
        "item", STATION, LATITUDE, LONGITUDE, "level", "percentage"
    )


def level_share_cumulative(spark: SparkSession, data_dir: str) -> DataFrame:
    """Level shares with the start and end of each level's pie wedge within its station."""
    return ops.level_share_cumulative(level_share(spark, data_dir))


def level_pie_layers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pie wedges per station with the colour of their level, for the pie-marker map."""
    return ops.level_pie_layers(level_share_cumulative(spark, data_dir))


def station_level_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """One ordered (level, share) list per item and station position, ready to draw as a pie."""
    return ops.station_level_distribution(level_share(spark, data_dir))


def yearly_level_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Level shares per item, calendar year and station, to compare years."""
    return ops.yearly_level_share(inputs.quality(spark, data_dir))


def sort_by_station(spark: SparkSession, data_dir: str) -> DataFrame:
    """Level shares numbered in item order, then station, level, latitude, longitude."""
    shares = level_share(spark, data_dir).withColumn("_item_rank", ops.item_rank())
    numbered = number_rows(shares, ["_item_rank", STATION, "level", LATITUDE, LONGITUDE])
    return numbered.select("position", "item", STATION, LATITUDE, LONGITUDE, "level", "percentage")


def filter_year(spark: SparkSession, data_dir: str, year: int = 2018) -> DataFrame:
    """Quality rows of one calendar year; the range filter reaches the Parquet scan."""
    return inputs.quality(spark, data_dir).filter(year_range(F.col(TIME), year))


def threshold_table_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """The validated band table with item names as the reading columns use them; fails on a bad table."""
    return threshold_table(tables.item_info(spark, data_dir))


def normalize_item_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each band-table item name next to its reading-column form ('PM2.5' becomes 'PM2_5')."""
    return item_names(tables.item_info(spark, data_dir))


def normalize_address(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct address next to its comma-free form."""
    addresses = tables.readings(spark, data_dir).select("address").distinct()
    return addresses.select("address", comma_free(F.col("address")).alias("normalized"))


# SQL (DuckDB) of the rows each job returns, over views of the same tables.
_Q = "WITH " + inputs.QUALITY_SQL_CTES
_QL = _Q + ",\n" + inputs.QUALITY_LONG_SQL_CTE
_VALID = "long WHERE value IS NOT NULL AND level IS NOT NULL"

QUALITY_TABLE_SQL = _Q + "\nSELECT * FROM quality"
CLASSIFIED_SQL = (
    _Q + "\nSELECT measured_at, station, address, latitude, longitude, so2, no2, o3, co, pm10, pm2_5, "
    "so2_quality, no2_quality, o3_quality, co_quality, pm10_quality, pm2_5_quality FROM classified"
)
SENTINEL_TO_NULL_SQL = _Q + "\nSELECT * FROM clean"
FILTER_YEAR_SQL = (
    _Q + "\nSELECT * FROM quality WHERE measured_at >= TIMESTAMP '2018-01-01' AND measured_at < TIMESTAMP '2019-01-01'"
)
EXTREME_READINGS_SQL = (
    _Q + ",\n" + inputs.CLASSIFIED_LONG_SQL_CTE + "\nSELECT item, measured_at, station, address, latitude, longitude, "
    "value FROM long_raw WHERE level = 4"
)
LEVEL_COUNTS_SQL = (
    _QL + f"\nSELECT item, station, latitude, longitude, CAST(level AS INTEGER) AS level, count(*) AS count "
    f"FROM {_VALID} GROUP BY ALL"
)
STATION_COUNTS_SQL = _QL + f"\nSELECT item, station, count(*) AS total_count FROM {_VALID} GROUP BY ALL"
LEVEL_SHARE_SQL = (
    _QL + ",\n"
    f"counts AS (SELECT item, station, latitude, longitude, level, count(*) AS n FROM {_VALID} "
    "AND station IS NOT NULL GROUP BY ALL)\n"
    "SELECT item, station, latitude, longitude, CAST(level AS INTEGER) AS level, "
    "CAST(n AS DOUBLE) / sum(n) OVER (PARTITION BY item, station) AS percentage FROM counts"
)
LEVEL_SHARE_CUMULATIVE_SQL = (
    "WITH shares AS (" + LEVEL_SHARE_SQL.replace("WITH ", "WITH ", 1) + ")\n"
    "SELECT *, coalesce(sum(percentage) OVER (PARTITION BY item, station ORDER BY level, latitude, longitude "
    "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS start, "
    "coalesce(sum(percentage) OVER (PARTITION BY item, station ORDER BY level, latitude, longitude "
    "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) + percentage AS \"end\" FROM shares"
)
LEVEL_PIE_LAYERS_SQL = (
    "WITH wedges AS (" + LEVEL_SHARE_CUMULATIVE_SQL + ")\n"
    "SELECT *, CAST(CASE level WHEN 2 THEN 1.0 WHEN 3 THEN 1.0 ELSE 0.0 END AS DOUBLE) AS r, "
    "CAST(CASE level WHEN 1 THEN 0.8 WHEN 2 THEN 0.8 ELSE 0.0 END AS DOUBLE) AS g, "
    "CAST(CASE level WHEN 0 THEN 1.0 ELSE 0.0 END AS DOUBLE) AS b FROM wedges"
)
SORT_BY_STATION_SQL = (
    "WITH shares AS (" + LEVEL_SHARE_SQL + ")\n"
    "SELECT row_number() OVER (ORDER BY CASE item WHEN 'SO2' THEN 0 WHEN 'NO2' THEN 1 WHEN 'O3' THEN 2 "
    "WHEN 'CO' THEN 3 WHEN 'PM10' THEN 4 ELSE 5 END, station, level, latitude, longitude) AS position, "
    "item, station, latitude, longitude, level, percentage FROM shares"
)
YEARLY_LEVEL_SHARE_SQL = (
    _QL + ",\n"
    f"counts AS (SELECT item, CAST(year(measured_at) AS INTEGER) AS year, station, level, count(*) AS readings "
    f"FROM {_VALID} AND station IS NOT NULL GROUP BY ALL)\n"
    "SELECT item, year, station, CAST(level AS INTEGER) AS level, readings, "
    "CAST(readings AS DOUBLE) / sum(readings) OVER (PARTITION BY item, year, station) AS percentage FROM counts"
)
THRESHOLD_TABLE_SQL = (
    "SELECT item_code, replace(item_name, 'PM2.5', 'PM2_5') AS item, unit, good, normal, bad, very_bad FROM item_info"
)
NORMALIZE_ITEM_NAME_SQL = "SELECT item_code, item_name, replace(item_name, 'PM2.5', 'PM2_5') AS item FROM item_info"
NORMALIZE_ADDRESS_SQL = "SELECT DISTINCT address, replace(address, ',', ';') AS normalized FROM readings"
LEVEL_COUNTS_WITH_TOTALS_SQL = (
    _QL + ",\n"
    f"counts AS (SELECT item, station, latitude, longitude, level, count(*) AS count FROM {_VALID} "
    "AND station IS NOT NULL GROUP BY ALL)\n"
    "SELECT c.item, c.station, c.latitude, c.longitude, CAST(c.level AS INTEGER) AS level, c.count, t.total_count "
    "FROM counts c JOIN (SELECT item, station, sum(count) AS total_count FROM counts GROUP BY ALL) t "
    "ON c.item = t.item AND c.station = t.station"
)
STATION_LEVEL_DISTRIBUTION_SQL = (
    "WITH shares AS (" + LEVEL_SHARE_SQL + ")\n"
    "SELECT item, station, latitude, longitude, "
    "list({'level': level, 'percentage': percentage} ORDER BY level) AS levels FROM shares GROUP BY ALL"
)
