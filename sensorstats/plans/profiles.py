"""Profile jobs: weekly, daily, hourly and station statistics, their CSV exports and chart tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorstats.columns import ITEMS, QUALITY_COLUMNS, SENTINEL_COLUMNS, TIME, WIND_NUMERIC_COLUMNS
from sensorstats.functions import calendar as cal
from sensorstats.operators import profiles as ops
from sensorstats.operators.reshape import first_rows, year_over_year
from sensorstats.plans import inputs
from sensorstats.session import fresh_output_dir
from sensorstats.sources import tables
from sensorstats.sources.csv_files import read_result_csv, write_single_csv

_ITEM_COLUMNS = [c for _, c in ITEMS]
_AVG_SCHEMA = ", ".join(f"avg_{c} double" for c in _ITEM_COLUMNS)


def weekly_mean(spark: SparkSession, data_dir: str, year: int | None = None) -> DataFrame:
    """Means by calendar year and ISO week (2019-12-30 is in (2019, 1))."""
    return ops.weekly(inputs.quality(spark, data_dir, year=year))


def weekly_stddev(spark: SparkSession, data_dir: str, year: int | None = None) -> DataFrame:
    """Sample deviations by calendar year and ISO week."""
    return ops.weekly(inputs.quality(spark, data_dir, year=year), ("stddev",))


def weekly_mean_iso_year(spark: SparkSession, data_dir: str, year: int | None = None) -> DataFrame:
    """Means by ISO week-numbering year and ISO week, so year-end weeks stay whole."""
    return ops.weekly(inputs.quality(spark, data_dir, year=year), iso_year=True)


def daily_mean(spark: SparkSession, data_dir: str, year: int | None = None) -> DataFrame:
    """Means by calendar year and day of year."""
    return ops.daily(inputs.quality(spark, data_dir, year=year))


def daily_stddev(spark: SparkSession, data_dir: str, year: int | None = None) -> DataFrame:
    """Sample deviations by calendar year and day of year."""
    return ops.daily(inputs.quality(spark, data_dir, year=year), ("stddev",))


def hourly_stats(spark: SparkSession, data_dir: str, year: int | None = None) -> DataFrame:
    """Daily cycle: means and sample deviations by calendar year and hour of day."""
    return ops.hourly(inputs.quality(spark, data_dir, year=year))


def year_profile_report(spark: SparkSession, data_dir: str, year: int = 2017) -> DataFrame:
    """Weekly, daily and hourly profiles of one calendar year in one table."""
    return ops.periods(inputs.quality(spark, data_dir, year=year))


def station_hourly_stats(spark: SparkSession, data_dir: str, year: int | None = None) -> DataFrame:
    """Daily cycle per station: means and deviations by year, hour of day and station."""
    return ops.station_hourly(inputs.quality(spark, data_dir, year=year))


def station_weekly_stats(spark: SparkSession, data_dir: str, year: int | None = None) -> DataFrame:
    """Means and deviations per station, calendar year and ISO week."""
    return ops.station_weekly(inputs.quality(spark, data_dir, year=year))


def station_timestamp_stats(spark: SparkSession, data_dir: str, year: int | None = None) -> DataFrame:
    """Means and deviations per exact timestamp and station; shows repeated and revised reports."""
    return ops.station_timestamp(inputs.quality(spark, data_dir, year=year))


def station_mean(spark: SparkSession, data_dir: str, year: int | None = None) -> DataFrame:
    """All-time means per station, positions together."""
    return ops.station_all_time(inputs.quality(spark, data_dir, year=year))


def station_mean_located(spark: SparkSession, data_dir: str, year: int | None = None) -> DataFrame:
    """All-time means per station position: the table the colour-dot map reads."""
    return ops.station_all_time(inputs.quality(spark, data_dir, year=year), located=True)


def station_daily_stats(spark: SparkSession, data_dir: str, year: int | None = None) -> DataFrame:
    """Readings, means and maxima per station and calendar date."""
    return ops.station_daily(inputs.quality(spark, data_dir, year=year))


def describe_quality(spark: SparkSession, data_dir: str, year: int | None = None) -> DataFrame:
    """Typed count, mean, deviation, min and max of each item in the quality table."""
    return ops.describe(inputs.quality(spark, data_dir, year=year), _ITEM_COLUMNS)


def describe_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed summary of the stored readings before any cleaning (sentinels, NaN and faults included)."""
    return ops.describe(tables.readings(spark, data_dir), list(SENTINEL_COLUMNS))


def describe_wind(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed count, mean, deviation, min and max of the wind table's numeric columns."""
    return ops.describe(tables.wind(spark, data_dir), list(WIND_NUMERIC_COLUMNS))


def calendar_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calendar keys of every distinct reading time."""
    ts = F.col(TIME)
    times = tables.readings(spark, data_dir).select(TIME).distinct()
    return times.select(
        TIME,
        cal.calendar_year(ts).alias("year"),
        cal.iso_year(ts).alias("iso_year"),
        cal.iso_week(ts).alias("week"),
        cal.day_of_year(ts).alias("day"),
        cal.hour_of_day(ts).alias("hour"),
    )


def preview(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """The first ``n`` quality rows in a fixed total order, numbered from 1."""
    order = list(QUALITY_COLUMNS)  # levels last: a masked and a missing value are both NULL
    rows = first_rows(inputs.quality(spark, data_dir), order, n)
    return rows.select("position", *QUALITY_COLUMNS)


def year_over_year_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly means as one series per item and year along the ISO-week axis."""
    return year_over_year(weekly_mean(spark, data_dir), "week")


def year_over_year_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily means as one series per item and year along the day-of-year axis."""
    return year_over_year(daily_mean(spark, data_dir), "day")


def year_over_year_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily-cycle means as one series per item and year along the hour axis."""
    return year_over_year(hourly_stats(spark, data_dir), "hour")


def _export(spark: SparkSession, result: DataFrame, schema: str, name: str, out_dir: str | None) -> DataFrame:
    """Write ``result`` as one headerless CSV file and return the rows read back from it."""
    path = out_dir or fresh_output_dir(spark, name)
    write_single_csv(result, path)
    return read_result_csv(spark, path, schema)


def weekly_profile_export(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Weekly means written as one headerless CSV (year, week, six means) for the line charts."""
    return _export(spark, weekly_mean(spark, data_dir), f"year int, week int, {_AVG_SCHEMA}", "weekly-means", out_dir)


def daily_profile_export(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Daily means written as one headerless CSV (year, day, six means) for the line charts."""
    return _export(spark, daily_mean(spark, data_dir), f"year int, day int, {_AVG_SCHEMA}", "daily-means", out_dir)


def hourly_profile_export(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Daily-cycle means written as one headerless CSV (year, hour, six means)."""
    means = hourly_stats(spark, data_dir).select("year", "hour", *[f"avg_{c}" for c in _ITEM_COLUMNS])
    return _export(spark, means, f"year int, hour int, {_AVG_SCHEMA}", "hourly-means", out_dir)


def station_means_export(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """All-time station means written as one headerless CSV (station, six means)."""
    return _export(spark, station_mean(spark, data_dir), f"station bigint, {_AVG_SCHEMA}", "station-means", out_dir)


# SQL (DuckDB) of the expected rows for the profile jobs.
_Q = "WITH " + inputs.QUALITY_SQL_CTES + "\n"


def _stats_sql(keys: str, group: str, stats: tuple[str, ...]) -> str:
    fns = {"avg": "avg", "stddev": "stddev_samp", "max": "max"}
    cols = ", ".join(f"{fns[s]}({c}) AS {s}_{c}" for s in stats for c in _ITEM_COLUMNS)
    return _Q + f"SELECT {keys}, {cols} FROM quality GROUP BY {group}"


_YW = "CAST(year(measured_at) AS INTEGER) AS year, CAST(weekofyear(measured_at) AS INTEGER) AS week"
_YD = "CAST(year(measured_at) AS INTEGER) AS year, CAST(dayofyear(measured_at) AS INTEGER) AS day"
_YH = "CAST(year(measured_at) AS INTEGER) AS year, CAST(hour(measured_at) AS INTEGER) AS hour"

WEEKLY_MEAN_SQL = _stats_sql(_YW, "1, 2", ("avg",))
WEEKLY_STDDEV_SQL = _stats_sql(_YW, "1, 2", ("stddev",))
WEEKLY_MEAN_ISO_YEAR_SQL = _stats_sql(
    "CAST(isoyear(measured_at) AS INTEGER) AS year, CAST(weekofyear(measured_at) AS INTEGER) AS week", "1, 2", ("avg",)
)
DAILY_MEAN_SQL = _stats_sql(_YD, "1, 2", ("avg",))
DAILY_STDDEV_SQL = _stats_sql(_YD, "1, 2", ("stddev",))
HOURLY_STATS_SQL = _stats_sql(_YH, "1, 2", ("avg", "stddev"))
HOURLY_MEANS_SQL = _stats_sql(_YH, "1, 2", ("avg",))
STATION_HOURLY_STATS_SQL = _stats_sql(_YH + ", station", "1, 2, 3", ("avg", "stddev"))
STATION_WEEKLY_STATS_SQL = _stats_sql(_YW + ", station", "1, 2, 3", ("avg", "stddev"))
STATION_TIMESTAMP_STATS_SQL = _stats_sql("measured_at, station", "1, 2", ("avg", "stddev"))
STATION_MEAN_SQL = _stats_sql("station", "1", ("avg",))
STATION_MEAN_LOCATED_SQL = _stats_sql("station, latitude, longitude", "1, 2, 3", ("avg",))
STATION_DAILY_STATS_SQL = _stats_sql(
    "station, CAST(measured_at AS DATE) AS day, count(*) AS readings", "1, 2", ("avg", "max")
)
DESCRIBE_QUALITY_SQL = _Q + " UNION ALL ".join(
    f"SELECT '{c}' AS column, count({c}) AS count, avg({c}) AS mean, stddev_samp({c}) AS stddev, "
    f"min({c}) AS min, max({c}) AS max FROM quality"
    for c in _ITEM_COLUMNS
)
DESCRIBE_READINGS_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column, count({c}) AS count, avg({c}) AS mean, stddev_samp({c}) AS stddev, "
    f"CAST(min({c}) AS DOUBLE) AS min, CAST(max({c}) AS DOUBLE) AS max FROM readings"
    for c in ("station", "latitude", "longitude", *_ITEM_COLUMNS)
)
DESCRIBE_WIND_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column, count({c}) AS count, avg({c}) AS mean, stddev_samp({c}) AS stddev, "
    f"CAST(min({c}) AS DOUBLE) AS min, CAST(max({c}) AS DOUBLE) AS max FROM wind"
    for c in WIND_NUMERIC_COLUMNS
)
CALENDAR_PARTS_SQL = (
    "SELECT DISTINCT measured_at, CAST(year(measured_at) AS INTEGER) AS year, "
    "CAST(isoyear(measured_at) AS INTEGER) AS iso_year, CAST(weekofyear(measured_at) AS INTEGER) AS week, "
    "CAST(dayofyear(measured_at) AS INTEGER) AS day, CAST(hour(measured_at) AS INTEGER) AS hour FROM readings"
)
PREVIEW_SQL = (
    _Q + "SELECT row_number() OVER (ORDER BY measured_at NULLS FIRST, station NULLS FIRST, address NULLS FIRST, "
    "latitude NULLS FIRST, longitude NULLS FIRST, so2 NULLS FIRST, no2 NULLS FIRST, o3 NULLS FIRST, "
    "co NULLS FIRST, pm10 NULLS FIRST, pm2_5 NULLS FIRST) AS position, * FROM quality "
    "ORDER BY position LIMIT 20"
)


def _year_over_year_sql(means_sql: str, axis: str) -> str:
    unpivot = " UNION ALL ".join(
        f"SELECT year, {axis}, '{label}' AS item, avg_{c} AS mean FROM means" for label, c in ITEMS
    )
    return (
        f"WITH means AS ({means_sql}), long AS ({unpivot})\n"
        f"SELECT item, {axis}, max(mean) FILTER (WHERE year = 2017) AS y2017, "
        f"max(mean) FILTER (WHERE year = 2018) AS y2018, max(mean) FILTER (WHERE year = 2019) AS y2019 "
        f"FROM long GROUP BY item, {axis}"
    )


YEAR_OVER_YEAR_WEEKLY_SQL = _year_over_year_sql(WEEKLY_MEAN_SQL, "week")
YEAR_OVER_YEAR_DAILY_SQL = _year_over_year_sql(DAILY_MEAN_SQL, "day")
YEAR_OVER_YEAR_HOURLY_SQL = _year_over_year_sql(HOURLY_MEANS_SQL, "hour")
_PERIODS = {"week": "week(measured_at)", "day": "dayofyear(measured_at)", "hour": "hour(measured_at)"}
YEAR_PROFILE_REPORT_SQL = (
    f"WITH {inputs.QUALITY_SQL_CTES},\n{inputs.QUALITY_LONG_SQL_CTE}\n"
    + " UNION ALL ".join(
        f"SELECT '{name}' AS profile, CAST({key} AS INTEGER) AS period, item, count(*) AS readings, avg(value) AS mean, "
        "stddev_samp(value) AS stddev FROM long WHERE year(measured_at) = 2017 AND value IS NOT NULL GROUP BY ALL"
        for name, key in _PERIODS.items()
    )
)
