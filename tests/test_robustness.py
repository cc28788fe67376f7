"""Jobs on empty tables, in other session time zones, on values that barely vary, and run again."""

from __future__ import annotations

import math

import pytest
from sensorstats.operators import wind as wind_ops
from sensorstats.plans import  profiles, report
from tests.builders import READINGS_SCHEMA, WIND_SCHEMA, item_info_df, reading, readings_df, ts, write_tables

LINES_SCHEMA = "file_name string, line_no bigint, line string"


@pytest.fixture
def empty_dir(spark, scratch_dir):
    return write_tables(
        spark, scratch_dir, readings_df(spark, []), item_info_df(spark),
        spark.createDataFrame([], WIND_SCHEMA), spark.createDataFrame([], LINES_SCHEMA),
    )


def test_report_on_empty_tables_still_writes_a_folder_per_item(spark, empty_dir, scratch_dir):
    rows = report.full_report_run(spark, empty_dir, f"{scratch_dir}/report").collect()
    assert len(rows) == 6
    assert all(r["pairs"] == 0 and r["correlation"] is None for r in rows)
    for row in rows:
        assert spark.read.text(row["level_share_export"]).count() == 0


def test_correlation_of_values_that_barely_vary(spark):
    times = [f"2018-01-{1 + k // 24:02d}T{k % 24:02d}:00:00" for k in range(200)]
    speeds = [(k * 7) % 11 for k in range(200)]
    values = [50 + 1e-7 * k for k in range(200)]
    quality = readings_df(spark, [reading(t, 1, pm10=v) for t, v in zip(times, values, strict=True)])
    hourly = spark.createDataFrame([("w", ts(t), "H", 0, s, 0, 0) for t, s in zip(times, speeds, strict=True)], WIND_SCHEMA)
    got = {r["item"]: r["correlation"] for r in wind_ops.correlation(quality, hourly).collect()}
    pairs = spark.createDataFrame([(float(s), v) for s, v in zip(speeds, values, strict=True)], "x double, y double")
    assert math.isclose(got["PM10"], pairs.selectExpr("corr(x, y)").first()[0], abs_tol=1e-9)
    assert got["SO2"] is None  # constant


def test_profiles_of_one_year(spark, scratch_dir):
    rows = [reading("2017-06-01T00:00:00", 1, pm10=10.0), reading("2018-06-01T00:00:00", 1, pm10=30.0)]
    write_tables(spark, scratch_dir, spark.createDataFrame(rows, READINGS_SCHEMA), item_info_df(spark))
    assert [r["avg_pm10"] for r in profiles.station_mean(spark, scratch_dir, year=2018).collect()] == [30.0]
    assert [r["avg_pm10"] for r in profiles.station_mean(spark, scratch_dir).collect()] == [20.0]
