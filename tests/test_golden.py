"""A small hand-made data set (made up for the test) with answers worked out by hand."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from sensorstats.operators import levels as level_ops
from sensorstats.operators import profiles, wind
from sensorstats.operators.cleaning import classified_readings, quality_rows
from sensorstats.sources.bands import load_bands
from tests.builders import READINGS_SCHEMA, WIND_SCHEMA, item_info_df, ts

ROWS = [
    ("2017-01-01 00:00", 101, "1; Main St; Town", 37.5, 127.0, 0.01, 0.02, 0.01, 1, 20, 10),
    ("2017-01-01 01:00", 101, "1; Main St; Town", 37.5, 127.0, 0.02, 0.03, 0.03, 2, 30, 15),
    ("2017-01-01 02:00", 101, "1; Main St; Town", 37.5, 127.0, -1, -1, -1, -1, -1, -1),
    ("2017-12-31 00:00", 101, "1; Main St; Town", 37.5, 127.0, 1.0, 2.0, 0.5, 50, 600, 500),
    ("2018-01-01 00:00", 102, "Plain Road", 37.5, 127.1, 0.05, 0.06, 0.09, 9, 80, 35),
    ("2018-12-31 00:00", 102, "Plain Road", 37.5, 127.1, 0.15, 0.2, 0.15, 15, 150, 75),
    ("2018-12-31 01:00", 102, "Plain Road", 37.5, 127.1, -0.5, 0.02, 0.01, 1, 0, 0),
    ("2019-06-15 12:00", 103, "Hill Lane", 37.5, 126.8, -1, 0.02, 0.01, 1, 40, -1),
]
WIND = [
    ("a", "2017-01-01 00:00", "H", 0, 1, 10, 2),
    ("a", "2017-01-01 01:00", "H", 90, 2, 100, 4),
    ("a", "2017-01-01 02:00", "H", 180, 9, 190, 12),
    ("a", "2017-01-01 00:00", "D", 270, 50, 280, 60),
    ("a", "2018-01-01 00:00", "H", 270, 4, 280, 6),
    ("b", "2018-01-01 00:00", "H", 260, 3, 270, 5),
    ("a", "2020-01-01 00:00", "H", 0, 7, 0, 9),
]


@pytest.fixture(scope="module")
def tables(spark):
    readings = spark.createDataFrame(
        [(ts(r[0]), r[1], r[2], *[float(v) for v in r[3:]]) for r in ROWS], READINGS_SCHEMA
    )
    wind_rows = spark.createDataFrame([(w[0], ts(w[1]), *w[2:]) for w in WIND], WIND_SCHEMA)
    bands = load_bands(item_info_df(spark))
    return readings, wind_rows, bands


def _col(df, column):
    return [r[column] for r in df.orderBy("measured_at", "station").collect()]


def test_levels_in_file_order(tables):
    readings, _, bands = tables
    classified = classified_readings(readings, bands)
    assert _col(classified, "pm10_quality") == [0, 1, None, 4, 2, 3, 0, 1]
    assert _col(classified, "so2_quality") == [0, 1, None, 4, 2, 3, 0, None]
    assert _col(quality_rows(readings, bands), "pm10") == [20.0, 30.0, None, None, 80.0, 150.0, 0.0, 40.0]


def test_level_shares(tables):
    readings, _, bands = tables
    shares = level_ops.level_share(quality_rows(readings, bands))
    pm10 = {(r["station"], r["level"]): round(r["percentage"], 6) for r in shares.filter(F.col("item") == "PM10").collect()}
    third = round(1 / 3, 6)
    assert pm10 == {(101, 0): 0.5, (101, 1): 0.5, (102, 0): third, (102, 2): third, (102, 3): third, (103, 1): 1.0}
    so2 = {(r["station"], r["level"]) for r in shares.filter(F.col("item") == "SO2").collect()}
    assert so2 == {(101, 0), (101, 1), (102, 0), (102, 2), (102, 3)}


def test_weekly_means_both_year_conventions(tables):
    readings, _, bands = tables
    quality = quality_rows(readings, bands)
    calendar = {(r["year"], r["week"]): (r["avg_pm10"], r["stddev_pm10"]) for r in profiles.weekly(quality, ("avg", "stddev")).collect()}
    assert set(calendar) == {(2017, 52), (2018, 1), (2019, 24)}
    assert math.isclose(calendar[(2017, 52)][0], 25.0) and math.isclose(calendar[(2017, 52)][1], 7.071068, rel_tol=1e-6)
    assert math.isclose(calendar[(2018, 1)][0], 76.666667, rel_tol=1e-6)
    assert math.isclose(calendar[(2018, 1)][1], 75.055535, rel_tol=1e-6)
    assert calendar[(2019, 24)] == (40.0, None)
    iso = {(r["year"], r["week"]): r["avg_pm10"] for r in profiles.weekly(quality, iso_year=True).collect()}
    assert iso == {(2016, 52): 25.0, (2017, 52): None, (2018, 1): 80.0, (2019, 1): 75.0, (2019, 24): 40.0}


def test_wind_join_and_correlations(tables):
    readings, wind_rows, bands = tables
    quality = quality_rows(readings, bands)
    hourly = wind.hourly_wind(wind_rows)
    assert hourly.count() == 6
    assert wind.join_wind(quality, hourly).count() == 5
    zero = {r["item"]: r["correlation"] for r in wind.correlation(quality, hourly, "zero").collect()}
    drop = {r["item"]: r["correlation"] for r in wind.correlation(quality, hourly, "drop").collect()}
    assert math.isclose(zero["PM10"], -0.349079, abs_tol=1e-6)
    assert math.isclose(drop["PM10"], 0.927450, abs_tol=1e-6)
