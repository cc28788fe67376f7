"""Correlation and regression from per-timestamp sums agree with a brute-force pass over all pairs."""

from __future__ import annotations

import math
import random

import numpy as np

from sensorstats.operators import wind as ops
from sensorstats.operators.cleaning import quality_rows
from sensorstats.sources.bands import load_bands
from tests.builders import WIND_SCHEMA, item_info_df, reading, readings_df, ts


def _tables(spark, seed=3):
    rng = random.Random(seed)
    hours = [f"2018-03-0{d} {h:02d}:00" for d in range(1, 4) for h in range(24)]
    rows = []
    for h in hours:
        for station in (101, 102, 103):
            if rng.random() < 0.8:
                pm10 = rng.choice([None, -1.0, 700.0] + [rng.uniform(0, 200) for _ in range(6)])
                rows.append(reading(h, station, pm10=pm10, co=rng.uniform(0, 5)))
    rows.append(rows[0])  # an exact repeat
    wind = []
    for h in hours:
        for site in ("A", "B")[: rng.randint(0, 2)]:
            speed = rng.choice([None, 0, 1, 2, 3, 5, 8])
            wind.append((site, ts(h), "H", rng.randint(0, 359), speed, 0, 9))
    wind.append(("A", ts(hours[0]), "D", 10, 40, 0, 50))
    bands = load_bands(item_info_df(spark))
    return quality_rows(readings_df(spark, rows), bands), spark.createDataFrame(wind, WIND_SCHEMA)


def _pairs(quality, wind, column):
    q = quality.select("measured_at", column).collect()
    w = ops.hourly_wind(wind).select("measured_at", "avg_inst_wind_speed").collect()
    return [(b[1], a[1]) for a in q for b in w if a[0] == b[0]]


def _pearson(xs, ys):
    if len(xs) < 2 or min(xs) == max(xs) or min(ys) == max(ys):
        return None
    return float(np.corrcoef(xs, ys)[0, 1])


def test_correlation_matches_brute_force(spark):
    quality, wind = _tables(spark)
    for nulls in ("zero", "drop"):
        got = {r["item"]: r for r in ops.correlation(quality, ops.hourly_wind(wind), nulls).collect()}
        for item, column in (("PM10", "pm10"), ("CO", "co")):
            pairs = _pairs(quality, wind, column)
            if nulls == "zero":
                pairs = [(x or 0, y or 0) for x, y in pairs]
            else:
                pairs = [(x, y) for x, y in pairs if x is not None and y is not None]
            want = _pearson([p[0] for p in pairs], [p[1] for p in pairs])
            assert got[item]["pairs"] == len(pairs)
            assert (got[item]["correlation"] is None) == (want is None)
            if want is not None:
                assert math.isclose(got[item]["correlation"], want, rel_tol=1e-9, abs_tol=1e-12)


def test_regression_matches_least_squares(spark):
    quality, wind = _tables(spark, seed=5)
    got = {r["item"]: r for r in ops.regression(quality, ops.hourly_wind(wind)).collect()}
    pairs = [(x, y) for x, y in _pairs(quality, wind, "pm10") if x is not None and y is not None]
    slope, intercept = np.polyfit([p[0] for p in pairs], [p[1] for p in pairs], 1)
    assert got["PM10"]["pairs"] == len(pairs)
    assert math.isclose(got["PM10"]["slope"], slope, rel_tol=1e-9)
    assert math.isclose(got["PM10"]["intercept"], intercept, rel_tol=1e-9)


def test_constant_and_empty_inputs_give_null(spark):
    bands = load_bands(item_info_df(spark))
    rows = [reading("2018-01-01 00:00", 101, pm10=10.0), reading("2018-01-01 01:00", 101, pm10=10.0)]
    quality = quality_rows(readings_df(spark, rows), bands)
    wind = spark.createDataFrame(
        [("A", ts("2018-01-01 00:00"), "H", 0, 2, 0, 3), ("A", ts("2018-01-01 01:00"), "H", 0, 4, 0, 5)], WIND_SCHEMA
    )
    out = {r["item"]: r for r in ops.correlation(quality, wind, "drop").collect()}
    assert out["PM10"]["pairs"] == 2 and out["PM10"]["correlation"] is None
    none = spark.createDataFrame([], WIND_SCHEMA)
    empty = {r["item"]: r for r in ops.correlation(quality, none, "zero").collect()}
    assert len(empty) == 6 and empty["SO2"]["pairs"] == 0 and empty["SO2"]["correlation"] is None


def test_repeated_wind_timestamps_multiply_readings(spark):
    quality, wind = _tables(spark, seed=11)
    joined = ops.join_wind(quality, ops.hourly_wind(wind))
    assert joined.count() == len(_pairs(quality, wind, "pm10"))
