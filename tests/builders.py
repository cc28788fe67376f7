"""Small hand-built tables for unit tests (values are made up for the tests)."""

from __future__ import annotations

import datetime as dt

READINGS_SCHEMA = (
    "measured_at timestamp_ntz, station bigint, address string, latitude double, longitude double, "
    "so2 double, no2 double, o3 double, co double, pm10 double, pm2_5 double"
)
ITEM_INFO_SCHEMA = (
    "item_code bigint, item_name string, unit string, good double, normal double, bad double, very_bad double"
)
WIND_SCHEMA = (
    "location string, measured_at timestamp_ntz, measurement_period string, avg_wind_dir int, "
    "avg_inst_wind_speed int, max_wind_angle int, max_wind_speed int"
)
BAND_ROWS = [
    (1, "SO2", "ppm", 0.02, 0.05, 0.15, 1.0),
    (2, "NO2", "ppm", 0.03, 0.06, 0.2, 2.0),
    (3, "O3", "ppm", 0.03, 0.09, 0.15, 0.5),
    (4, "CO", "ppm", 2.0, 9.0, 15.0, 50.0),
    (5, "PM10", "ug/m3", 30.0, 80.0, 150.0, 600.0),
    (6, "PM2.5", "ug/m3", 15.0, 35.0, 75.0, 500.0),
]


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


def reading(when: str, station, so2=0.01, no2=0.02, o3=0.01, co=1.0, pm10=20.0, pm2_5=10.0, lat=37.5, lon=127.0):
    return (ts(when), station, f"{station}, Main St, Town", lat, lon, so2, no2, o3, co, pm10, pm2_5)


def readings_df(spark, rows):
    return spark.createDataFrame(rows, READINGS_SCHEMA)


def item_info_df(spark, rows=None):
    return spark.createDataFrame(rows or BAND_ROWS, ITEM_INFO_SCHEMA)


def write_tables(spark, folder: str, readings=None, item_info=None, wind=None, raw_lines=None) -> str:
    """Write the given DataFrames as <folder>/<name>.parquet, as the jobs expect."""
    for name, df in (("readings", readings), ("item_info", item_info), ("wind", wind), ("raw_lines", raw_lines)):
        if df is not None:
            df.write.parquet(f"{folder}/{name}.parquet")
    return folder
