"""Quality levels, masking, band validation and level shares on hand-built rows."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from sensorstats.operators import levels as ops
from sensorstats.operators.cleaning import classified_readings, quality_rows, sentinel_to_null
from sensorstats.sources.bands import BandTableError, load_bands, threshold_table
from tests.builders import BAND_ROWS, item_info_df, reading, readings_df

NAN = float("nan")


def test_levels_on_bounds_take_the_higher_level(spark):
    bands = load_bands(item_info_df(spark))
    pm10 = [29.999, 30.0, 79.9, 80.0, 150.0, 599.0, 600.0, 1e6, -0.5, -3.0, -1.0, None, NAN]
    rows = [reading("2018-01-01 00:00", 101, pm10=v) for v in pm10]
    got = [r["pm10_quality"] for r in classified_readings(readings_df(spark, rows), bands).collect()]
    assert got == [0, 1, 1, 2, 3, 3, 4, 4, 0, 0, None, None, 4]


def test_level_never_falls_as_value_rises(spark):
    bands = load_bands(item_info_df(spark))
    values = [i * 0.37 for i in range(-5, 2000)]
    rows = [reading("2018-01-01 00:00", 101, pm2_5=v) for v in values]
    got = classified_readings(readings_df(spark, rows), bands).orderBy("pm2_5").select("pm2_5_quality").collect()
    levels = [r[0] for r in got]
    assert levels == sorted(levels)


def test_sentinel_only_exact_minus_one(spark):
    rows = [reading("2018-01-01 00:00", -1, so2=-1.0, no2=-0.5, o3=NAN, co=None, lat=-1.0)]
    out = sentinel_to_null(readings_df(spark, rows)).first()
    assert out["station"] is None and out["so2"] is None and out["latitude"] is None
    assert out["no2"] == -0.5 and math.isnan(out["o3"]) and out["co"] is None


def test_masking_keeps_rows_and_level_four(spark):
    bands = load_bands(item_info_df(spark))
    rows = [reading("2018-01-01 00:00", 101, pm10=700.0, co=NAN), reading("2018-01-01 01:00", 101, pm10=700.0)]
    q = quality_rows(readings_df(spark, rows), bands)
    out = q.collect()
    assert len(out) == 2
    assert all(r["pm10"] is None and r["pm10_quality"] == 4 for r in out)
    assert out[0]["co"] is None and out[0]["co_quality"] == 4
    again = quality_rows(q.drop(*[c for c in q.columns if c.endswith("_quality")]), bands).collect()
    assert [r["pm10"] for r in again] == [None, None]


def _bands_with(spark, rows):
    return load_bands(item_info_df(spark, rows))


def test_band_table_validation(spark):
    assert _bands_with(spark, BAND_ROWS)["PM2_5"] == (15.0, 35.0, 75.0, 500.0)
    with pytest.raises(BandTableError, match="PM10 appears 0"):
        _bands_with(spark, [r for r in BAND_ROWS if r[1] != "PM10"])
    with pytest.raises(BandTableError, match="SO2 appears 2"):
        _bands_with(spark, BAND_ROWS + [(9, "so2", "ppm", 0.1, 0.2, 0.3, 0.4)])
    with pytest.raises(BandTableError, match="without good < normal"):
        _bands_with(spark, BAND_ROWS + [(9, "XYZ", "ppm", 0.3, 0.2, 0.3, 0.4)])
    extra = _bands_with(spark, BAND_ROWS + [(9, "XYZ", "ppm", 0.1, 0.2, 0.3, 0.4)])
    assert extra["SO2"] == (0.02, 0.05, 0.15, 1.0)


def test_threshold_table_renames_only_the_literal_pm25(spark):
    rows = BAND_ROWS + [(7, "PM2x5", "ug/m3", 1.0, 2.0, 3.0, 4.0)]
    items = {r["item_code"]: r["item"] for r in threshold_table(item_info_df(spark, rows)).collect()}
    assert items[6] == "PM2_5" and items[7] == "PM2x5"


def test_level_share_golden(spark):
    bands = load_bands(item_info_df(spark))
    rows = [
        reading("2017-01-01 00:00", 101, pm10=20.0),
        reading("2017-01-01 01:00", 101, pm10=30.0),
        reading("2017-01-01 02:00", 101, pm10=-1.0),
        reading("2017-12-31 00:00", 101, pm10=600.0),
        reading("2018-01-01 00:00", 102, pm10=80.0, lon=127.1),
        reading("2018-12-31 00:00", 102, pm10=150.0, lon=127.1),
        reading("2018-12-31 01:00", 102, pm10=0.0, lon=127.1),
        reading("2019-06-15 12:00", 103, pm10=40.0, lon=126.8),
        reading("2019-06-15 13:00", None, pm10=40.0, lon=126.8),
    ]
    shares = ops.level_share(quality_rows(readings_df(spark, rows), bands)).filter(F.col("item") == "PM10")
    got = {(r["station"], r["level"]): round(r["percentage"], 6) for r in shares.collect()}
    assert got == {(101, 0): 0.5, (101, 1): 0.5, (102, 0): 0.333333, (102, 2): 0.333333, (102, 3): 0.333333, (103, 1): 1.0}


def test_shares_of_a_moved_station_sum_to_one_over_positions(spark):
    bands = load_bands(item_info_df(spark))
    rows = [reading("2018-01-01 00:00", 101, pm10=20.0), reading("2018-01-01 01:00", 101, pm10=20.0, lat=38.0)]
    rows += [reading("2018-01-01 02:00", 101, pm10=90.0, lat=38.0)] * 2
    q = quality_rows(readings_df(spark, rows), bands)
    shares = ops.level_share(q).filter(F.col("item") == "PM10").collect()
    assert math.isclose(sum(r["percentage"] for r in shares), 1.0)
    dist = ops.station_level_distribution(ops.level_share(q)).filter(F.col("item") == "PM10").collect()
    assert sorted(len(r["levels"]) for r in dist) == [1, 2]
    wedges = ops.level_share_cumulative(ops.level_share(q)).filter(F.col("item") == "PM10").orderBy("level", "latitude")
    ends = [r["end"] for r in wedges.collect()]
    assert math.isclose(ends[-1], 1.0) and ends == sorted(ends)


def test_valid_readings_are_levels_zero_to_three(spark):
    from sensorstats.operators.long_form import valid_readings

    bands = load_bands(item_info_df(spark))
    rows = [reading("2018-01-01 00:00", 101, pm10=v, so2=None) for v in (10.0, 700.0, None, -1.0, 90.0)]
    valid = valid_readings(quality_rows(readings_df(spark, rows), bands), ["station"])
    pm10 = sorted((r["value"], r["level"]) for r in valid.filter(F.col("item") == "PM10").collect())
    assert pm10 == [(10.0, 0), (90.0, 2)]
    assert valid.filter(F.col("item") == "SO2").count() == 0


def test_large_band_tables_load_and_a_bad_row_anywhere_in_them_fails(spark):
    extra = [(100 + i, f"X{i}", "ppm", 1.0, 2.0, 3.0, 4.0) for i in range(20_000)]
    assert _bands_with(spark, BAND_ROWS + extra)["PM2_5"] == (15.0, 35.0, 75.0, 500.0)
    for bad in ((1.0, 1.0, 3.0, 4.0), (1.0, 2.0, 3.0, float("nan")), (1.0, None, 3.0, 4.0)):
        with pytest.raises(BandTableError, match="1 row"):
            _bands_with(spark, BAND_ROWS + extra + [(99, "Y", "ppm", *bad)])
