"""Monitoring jobs: data quality of the readings, pollution episodes, rankings and anomalies."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sensorstats.columns import ITEMS
from sensorstats.operators import approx
from sensorstats.operators import monitoring as ops
from sensorstats.operators.clustering import profile_clusters
from sensorstats.plans import inputs
from sensorstats.sources import tables


def duplicate_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """(station, time) reported more than once, with the number of rows and of distinct versions."""
    return ops.duplicate_readings(tables.readings(spark, data_dir))


def station_location_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Positions of stations reported at more than one position, with when each was used."""
    return ops.station_location_changes(tables.readings(spark, data_dir))


def reading_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each month's clock hours in which each station reported."""
    return ops.reading_coverage(tables.readings(spark, data_dir))


def station_day_coverage_alerts(spark: SparkSession, data_dir: str, min_share: float = 0.75) -> DataFrame:
    """Station days with fewer than 18 of 24 clock hours reported: too incomplete for a valid daily mean."""
    return ops.daily_coverage_alerts(tables.readings(spark, data_dir), min_share)


def data_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each station's outages: runs of 24 or more clock hours without a report."""
    return ops.data_gaps(tables.readings(spark, data_dir))


def value_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per item, counts of sentinels, NULLs, NaNs, other negatives, extremes and values on a bound."""
    return ops.value_quality_report(tables.readings(spark, data_dir), inputs.bands(spark, data_dir))


def exceedance_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs of consecutive clock hours at level 2 or worse per station and item."""
    return ops.exceedance_episodes(inputs.quality(spark, data_dir))


def rolling_24h_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trailing 24-hour particulate means per station at each hour with a report."""
    return ops.rolling_mean_24h(inputs.quality(spark, data_dir))


def rolling_24h_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trailing 24-hour particulate means per station and hour, with the level each mean reaches."""
    bands = inputs.bands(spark, data_dir)
    return ops.rolling_24h_levels(inputs.quality(spark, data_dir, bands), bands)


def monthly_exceedance_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per station, item and month, the days whose daily mean is at level 2 (bad) or worse."""
    bands = inputs.bands(spark, data_dir)
    return ops.monthly_exceedance_days(inputs.quality(spark, data_dir, bands), bands)


def daily_worst_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Worst valid level per station, day and item, and how many clock hours reached it."""
    return ops.daily_worst_level(inputs.quality(spark, data_dir))


def top_polluted_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per calendar year, the five stations with the highest mean PM2.5."""
    return ops.top_stations(inputs.quality(spark, data_dir), n=5, column="pm2_5")


def anomaly_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """PM10 readings more than three deviations from their station's mean at that hour of day."""
    return ops.anomalies(inputs.quality(spark, data_dir), column="pm10", threshold=3.0)


def approx_station_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 95th percentile of each item per station, exact counts."""
    return approx.station_percentiles(inputs.quality(spark, data_dir))


def approx_weekly_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate weekly median of each item over all stations, exact counts."""
    return approx.weekly_median(inputs.quality(spark, data_dir))


def approx_daily_active_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per day and an HLL estimate of the distinct stations reporting that day."""
    return approx.daily_active_stations(tables.readings(spark, data_dir))


def station_profile_clusters(spark: SparkSession, data_dir: str, k: int = 4) -> DataFrame:
    """Stations grouped by the shape of their PM10 daily cycle (k-means on 24-hour profiles)."""
    return profile_clusters(inputs.quality(spark, data_dir), k=k, column="pm10")


def station_year_profile_clusters(spark: SparkSession, data_dir: str, k: int = 4) -> DataFrame:
    """Station-year PM10 daily cycles clustered together, to track stations whose cycle changes."""
    return profile_clusters(inputs.quality(spark, data_dir), k=k, column="pm10", by_year=True)


# SQL (DuckDB) of the expected rows for the monitoring jobs.
_Q = "WITH " + inputs.QUALITY_SQL_CTES + ",\n"
_QL = _Q + inputs.QUALITY_LONG_SQL_CTE + ",\n"
_HOURS = (
    "hours AS (SELECT DISTINCT station, date_trunc('hour', measured_at) AS hour FROM readings "
    "WHERE station IS NOT NULL)"
)

DUPLICATE_READINGS_SQL = (
    "SELECT station, measured_at, sum(copies) AS rows, count(*) AS versions FROM "
    "(SELECT station, measured_at, address, latitude, longitude, so2, no2, o3, co, pm10, pm2_5, count(*) AS copies "
    "FROM readings WHERE station IS NOT NULL GROUP BY ALL) GROUP BY station, measured_at HAVING sum(copies) > 1"
)
_LOCATED = (
    "located AS (SELECT measured_at, CASE WHEN station = -1 THEN NULL ELSE station END AS station, "
    "CASE WHEN latitude = -1 THEN NULL ELSE latitude END AS latitude, "
    "CASE WHEN longitude = -1 THEN NULL ELSE longitude END AS longitude FROM readings),\n"
    "positions AS (SELECT station, latitude, longitude, min(measured_at) AS first_at, max(measured_at) AS last_at, "
    "count(*) AS readings FROM located WHERE station IS NOT NULL AND latitude IS NOT NULL "
    "AND longitude IS NOT NULL GROUP BY ALL)"
)
STATION_LOCATION_CHANGES_SQL = (
    "WITH " + _LOCATED + "\nSELECT * FROM positions WHERE station IN "
    "(SELECT station FROM positions GROUP BY station HAVING count(*) >= 2)"
)
STATION_POINTS_SQL = (
    "WITH " + _LOCATED + "\nSELECT station, latitude, longitude, longitude AS x, latitude AS y, 4326 AS srid, "
    "'POINT (' || CAST(longitude AS VARCHAR) || ' ' || CAST(latitude AS VARCHAR) || ')' AS wkt, first_at, last_at "
    "FROM positions"
)
READING_COVERAGE_SQL = (
    "WITH " + _HOURS + ",\n"
    "monthly AS (SELECT station, CAST(year(hour) AS INTEGER) AS year, CAST(month(hour) AS INTEGER) AS month, "
    "count(*) AS hours_reported FROM hours GROUP BY ALL)\n"
    "SELECT *, CAST(24 * day(last_day(make_date(year, month, 1))) AS INTEGER) AS hours_in_month, "
    "hours_reported / (24.0 * day(last_day(make_date(year, month, 1)))) AS coverage FROM monthly"
)
DATA_GAPS_SQL = (
    "WITH " + _HOURS + ",\n"
    "steps AS (SELECT station, hour, lag(hour) OVER (PARTITION BY station ORDER BY hour) AS prev FROM hours)\n"
    "SELECT station, prev + INTERVAL 1 HOUR AS gap_start, hour - INTERVAL 1 HOUR AS gap_end, "
    "CAST(date_diff('hour', prev, hour) - 1 AS BIGINT) AS hours FROM steps "
    "WHERE date_diff('hour', prev, hour) - 1 >= 24"
)
VALUE_QUALITY_REPORT_SQL = (
    "WITH bands AS (SELECT upper(replace(upper(item_name), 'PM2.5', 'PM2_5')) AS item, good, normal, bad, very_bad "
    "FROM item_info)\n"
    + " UNION ALL ".join(
        f"SELECT '{label}' AS item, count(*) AS rows, count(*) FILTER (WHERE {c} = -1) AS sentinel, "
        f"count(*) FILTER (WHERE {c} IS NULL) AS nulls, count(*) FILTER (WHERE isnan({c})) AS nans, "
        f"count(*) FILTER (WHERE {c} < 0 AND {c} <> -1) AS other_negative, "
        f"count(*) FILTER (WHERE NOT isnan({c}) AND {c} >= (SELECT very_bad FROM bands WHERE item = '{label}')) "
        f"AS extreme, count(*) FILTER (WHERE {c} IN (SELECT unnest([good, normal, bad, very_bad]) FROM bands "
        f"WHERE item = '{label}')) AS on_bound FROM readings"
        for label, c in ITEMS
    )
)
_HOURLY_LEVELS = (
    "hl AS (SELECT station, item, date_trunc('hour', measured_at) AS hour, max(level) AS level FROM long "
    "WHERE value IS NOT NULL AND level IS NOT NULL AND station IS NOT NULL GROUP BY ALL)"
)
EXCEEDANCE_EPISODES_SQL = (
    _QL + _HOURLY_LEVELS + ",\n"
    "high AS (SELECT *, date_diff('hour', TIMESTAMP '1970-01-01', hour) - row_number() OVER "
    "(PARTITION BY station, item ORDER BY hour) AS island FROM hl WHERE level >= 2)\n"
    "SELECT station, item, min(hour) AS start_hour, max(hour) AS end_hour, count(*) AS hours, "
    "CAST(max(level) AS INTEGER) AS peak_level FROM high GROUP BY station, item, island"
)
DAILY_WORST_LEVEL_SQL = (
    _QL + _HOURLY_LEVELS + ",\n"
    "days AS (SELECT station, CAST(hour AS DATE) AS day, item, level FROM hl)\n"
    "SELECT d.station, d.day, d.item, CAST(w.worst AS INTEGER) AS worst_level, count(*) AS hours_at_worst "
    "FROM days d JOIN (SELECT station, day, item, max(level) AS worst FROM days GROUP BY ALL) w "
    "ON d.station = w.station AND d.day = w.day AND d.item = w.item AND d.level = w.worst "
    "GROUP BY d.station, d.day, d.item, w.worst"
)
ROLLING_24H_MEAN_SQL = (
    _Q + "per_hour AS (SELECT station, date_trunc('hour', measured_at) AS hour FROM quality "
    "WHERE station IS NOT NULL GROUP BY ALL)\n"
    "SELECT p.station, p.hour, count(*) AS readings24, avg(q.pm10) AS avg24_pm10, avg(q.pm2_5) AS avg24_pm2_5 "
    "FROM per_hour p JOIN quality q ON q.station = p.station "
    "AND q.measured_at >= p.hour - INTERVAL 23 HOUR AND q.measured_at < p.hour + INTERVAL 1 HOUR "
    "GROUP BY p.station, p.hour"
)
TOP_POLLUTED_STATIONS_SQL = (
    _Q + "means AS (SELECT CAST(year(measured_at) AS INTEGER) AS year, station, avg(pm2_5) AS avg_pm2_5, "
    "count(*) AS readings FROM quality WHERE station IS NOT NULL AND pm2_5 IS NOT NULL GROUP BY ALL),\n"
    "ranked AS (SELECT year, CAST(row_number() OVER (PARTITION BY year ORDER BY avg_pm2_5 DESC, station) AS INTEGER) "
    "AS rank, station, avg_pm2_5, readings FROM means)\n"
    "SELECT * FROM ranked WHERE rank <= 5"
)
ANOMALY_READINGS_SQL = (
    _Q + "rows AS (SELECT measured_at, station, pm10, hour(measured_at) AS hod FROM quality "
    "WHERE station IS NOT NULL AND pm10 IS NOT NULL),\n"
    "stats AS (SELECT station, hod, avg(pm10) AS mean, stddev_samp(pm10) AS stddev FROM rows GROUP BY ALL)\n"
    "SELECT r.measured_at, r.station, r.pm10, s.mean, s.stddev, (r.pm10 - s.mean) / s.stddev AS z "
    "FROM rows r JOIN stats s ON r.station = s.station AND r.hod = s.hod "
    "WHERE s.stddev IS NOT NULL AND s.stddev <> 0 AND abs((r.pm10 - s.mean) / s.stddev) > 3"
)


def _level_sql(value: str, label: str) -> str:
    steps = " ".join(
        f"WHEN {value} < (SELECT {b} FROM bands WHERE item = '{label}') THEN {i}"
        for i, b in enumerate(("good", "normal", "bad", "very_bad"))
    )
    return f"CASE WHEN {value} IS NULL THEN NULL {steps} ELSE 4 END"


ROLLING_24H_LEVEL_SQL = (
    "WITH bands AS (SELECT upper(replace(upper(item_name), 'PM2.5', 'PM2_5')) AS item, good, normal, bad, very_bad "
    "FROM item_info), means AS (" + ROLLING_24H_MEAN_SQL + ")\n"
    "SELECT *, CAST(" + _level_sql("avg24_pm10", "PM10") + " AS INTEGER) AS level24_pm10, "
    "CAST(" + _level_sql("avg24_pm2_5", "PM2_5") + " AS INTEGER) AS level24_pm2_5 FROM means"
)
STATION_DAY_COVERAGE_ALERTS_SQL = (
    "WITH " + _HOURS + ",\n"
    "daily AS (SELECT station, CAST(hour AS DATE) AS day, count(*) AS hours_reported FROM hours GROUP BY ALL)\n"
    "SELECT station, day, hours_reported, hours_reported / 24.0 AS coverage FROM daily WHERE hours_reported / 24.0 < 0.75"
)
MONTHLY_EXCEEDANCE_DAYS_SQL = (
    _Q + "daily AS (SELECT station, CAST(measured_at AS DATE) AS day, "
    + ", ".join(f"avg({c}) AS {c}" for _, c in ITEMS)
    + " FROM quality WHERE station IS NOT NULL GROUP BY ALL),\n"
    "levels AS ("
    + " UNION ALL ".join(
        f"SELECT station, day, '{label}' AS item, {_level_sql(c, label)} AS level FROM daily" for label, c in ITEMS
    )
    + ")\nSELECT station, item, CAST(year(day) AS INTEGER) AS year, CAST(month(day) AS INTEGER) AS month, "
    "count(*) FILTER (WHERE level >= 2) AS exceedance_days, count(*) AS days_with_data "
    "FROM levels WHERE level IS NOT NULL GROUP BY ALL"
)
