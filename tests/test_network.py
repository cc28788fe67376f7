"""Stations compared with districts, neighbours, the network and their own past, on made-up tables against brute force."""

from __future__ import annotations

import datetime as dt
import math
import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from sensorstats.operators.cleaning import quality_rows
from sensorstats.operators.drift import drift_runs, steady_runs
from sensorstats.operators.forecast import daily_forecasts
from sensorstats.operators.merging import merged_rows
from sensorstats.operators.neighbours import compared_with_neighbours, nearest_neighbours
from sensorstats.operators.wind import wind_as_of
from sensorstats.sources.bands import load_bands
from tests.builders import WIND_SCHEMA, item_info_df, reading, readings_df, ts
from tests.conftest import as_bag


def _inside(x: float, y: float, rings) -> bool:
    """Sum of angles: a ring turns around a point inside it once."""
    turns = 0
    for ring in rings:
        angle = 0.0
        for (x1, y1), (x2, y2) in zip(ring, ring[1:]):
            turn = math.atan2(y2 - y, x2 - x) - math.atan2(y1 - y, x1 - x)
            angle += (turn + math.pi) % (2 * math.pi) - math.pi
        turns += round(abs(angle) / (2 * math.pi))
    return turns % 2 == 1


def _ring(rng: random.Random, x: float, y: float, size: float) -> list[tuple[float, float]]:
    corners = []
    for k in range(rng.randint(3, 12)):
        angle, far = 2 * math.pi * k / 12, size * rng.uniform(0.5, 1)
        corners.append((round(x + far * math.cos(angle), 5), round(y + far * math.sin(angle), 5)))
    return [*corners, corners[0]]


def _km(a, b) -> float:
    (lat1, lon1), (lat2, lon2) = ([math.radians(v) for v in p] for p in (a, b))
    h = math.sin((lat2 - lat1) / 2) ** 2 + math.cos(lat1) * math.cos(lat2) * math.sin((lon2 - lon1) / 2) ** 2
    return 2 * 6371 * math.asin(math.sqrt(min(1, h)))


def test_nearest_neighbours_match_all_pairs_with_ties(spark):
    rng, day = random.Random(2), dt.timedelta(days=1)
    sites = []
    for station in range(120):
        lat, lon = (37 + rng.randint(0, 4) / 8, 127 + rng.randint(0, 9) / 8) if station % 3 else (rng.uniform(-89, 89), rng.uniform(-180, 180))
        start = ts("2018-01-01 00:00") + rng.randint(0, 60) * day
        sites.append((station // 2, lat, lon, start, start + rng.randint(0, 25) * day))
    sites.append((999, 37.0, 127.0, ts("2030-01-01 00:00"), ts("2030-01-01 00:00")))  # no other site is active then
    table = spark.createDataFrame(sites, "station bigint, latitude double, longitude double, first_at timestamp_ntz, last_at timestamp_ntz")
    want = {}
    for s in sites:
        others = [o for o in sites if o[0] != s[0] and s[3] <= o[4] and o[3] <= s[4]]
        if others:
            want[s[:3]] = min((round(_km(s[1:3], o[1:3]), 6), *o[:3]) for o in others)
    rows = nearest_neighbours(table.dropDuplicates(["station", "latitude", "longitude"])).collect()
    got = {tuple(r)[:3]: (round(r["distance_km"], 6), *tuple(r)[3:6]) for r in rows}
    assert got == want


def test_neighbours_share_hours_and_steady_sites_have_no_correlation(spark):
    rows = [reading(f"2018-01-01 {h:02d}:{m}", s, pm10=v, lat=37 + s / 100) for h, m in ((0, "10"), (0, "50"), (1, "00"), (2, "00")) for s, v in ((1, 10.0 + h), (2, 20.0), (3, 5.0 * h))]
    rows.append(reading("2018-01-01 09:00", 4, pm10=None, lat=38.0))
    quality = quality_rows(readings_df(spark, rows), load_bands(item_info_df(spark)))
    got = {r["station"]: r for r in compared_with_neighbours(quality).collect()}
    assert set(got) == {1, 2, 3}  # the fourth is never active with another
    assert (got[1]["neighbour"], got[1]["shared_hours"], got[1]["mean_difference"], got[1]["correlation"]) == (2, 3, -9.0, None)
    assert got[2]["neighbour"] in (1, 3) and got[3]["neighbour"] == 2


def test_merging_replaces_by_key_and_again_changes_nothing(spark):
    schema = "station bigint, measured_at int, value string"
    stored = spark.createDataFrame([(1, 1, "old"), (1, 1, "old"), (1, 2, "kept"), (None, 1, "no station"), (2, 2, "twice"), (2, 2, "twice")], schema)
    landed = [("b", 1, 1, 1, None), ("a", 9, 1, 1, "earlier file"), ("b", 2, 3, 3, "x"), ("b", 10, 3, 3, "last"), ("b", 3, None, 1, "stays too")]
    landed = spark.createDataFrame(landed, "file_name string, line_no bigint, " + schema)
    keys, order = ("station", "measured_at"), ("file_name", "line_no")
    once = merged_rows(stored, landed, keys, order)
    want = [(1, 1, None), (1, 2, "kept"), (None, 1, "no station"), (2, 2, "twice"), (2, 2, "twice"), (3, 3, "last"), (None, 1, "stays too")]
    assert as_bag(once.collect()) == as_bag(want)
    known = landed.filter("station IS NOT NULL")
    first = merged_rows(stored, known, keys, order)
    assert as_bag(merged_rows(first, known, keys, order).collect()) == as_bag(first.collect())


def test_merging_moves_few_of_the_rows_it_keeps(spark):
    stored = spark.range(0, 20_000, 1, 1).selectExpr("id AS station", "cast(id % 7 AS int) AS measured_at", "'old' AS value")
    landed = spark.range(0, 20_000, 20).selectExpr("'a' AS file_name", "id AS line_no", "cast(id AS int) AS station", "id % 7 AS measured_at", "'new' AS value")
    before = {name: spark.conf.get(name) for name in ("spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.enabled")}
    try:  # as for landed keys that are too many to send to every task
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        spark.conf.set("spark.sql.adaptive.enabled", "false")
        merged = merged_rows(stored, landed, ("station", "measured_at"), ("file_name", "line_no"))
        rows = merged.selectExpr("station", "value", "spark_partition_id() AS part").collect()
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    assert sorted(r[:2] for r in rows) == [(i, "old" if i % 20 else "new") for i in range(20_000)]
    together = Counter(r["part"] for r in rows if r["value"] == "old").most_common(1)[0][1]
    assert 0.8 * 19_000 < together < 19_000


def _daily(spark, values: dict[int, list[float]], start: str = "2018-06-01"):
    first = dt.datetime.fromisoformat(start)
    rows = [(first + dt.timedelta(days=i), s, None if v is None else float(v)) for s, series in values.items() for i, v in enumerate(series)]
    return spark.createDataFrame(rows, "measured_at timestamp_ntz, station bigint, pm10 double")


def test_forecasts_see_no_later_value(spark):
    rng = np.random.default_rng(3)
    series = {s: list(50 + 10 * s + np.cumsum(rng.normal(0, 3, 300))) for s in range(4)}
    series[7] = [None] * 250 + [40.0] * 50  # begins in the forecast year
    changed = {s: [v if i < 260 else 999.0 for i, v in enumerate(own)] for s, own in series.items()}
    before, after = ({(r["station"], r["day"]): r["predicted"] for r in daily_forecasts(_daily(spark, x), 2019, 30.0).collect()} for x in (series, changed))
    same = dt.date(2018, 6, 1) + dt.timedelta(days=260)
    assert len(before) == 4 * 86 + 50 and all(math.isfinite(p) for p in before.values())
    assert all(abs(after[k] - p) < 1e-6 for k, p in before.items() if k[1] <= same)
    assert any(abs(after[k] - p) > 1 for k, p in before.items() if k[1] > same)


def test_forecasts_without_any_past(spark):
    rows = daily_forecasts(_daily(spark, {1: [10.0, 20.0]}, "2019-01-01"), 2019, 30.0).orderBy("day").collect()
    assert [r["predicted"] for r in rows] == [30.0, 10.0]


def _price(values, starts, price) -> float:
    ends = [*starts[1:], len(values)]
    return sum(((values[a:b] - values[a:b].mean()) ** 2).sum() for a, b in zip(starts, ends)) + price * (len(starts) - 1)


def test_runs_cost_least_of_all_ways_to_cut():
    rng = np.random.default_rng(5)
    for _ in range(30):
        values = rng.normal(0, 1, 14) + np.repeat(rng.normal(0, 3, 7), 2)
        price = 3 * (np.diff(values) ** 2).mean() / 2 * math.log(14)
        ways = [(0, *c) for n in range(4) for c in combinations(range(3, 12), n) if all(b - a >= 3 for a, b in zip((0, *c), (*c, 14)))]
        best = min(ways, key=lambda starts: _price(values, starts, price))
        assert steady_runs(values, 3) == list(best)
    assert steady_runs(np.full(100, 0.1)) == [0] and steady_runs(np.arange(27.0)) == [0]


def test_shifted_sensors_are_found_and_steady_ones_are_not(spark):
    rng = np.random.default_rng(6)
    weather = 40 + 20 * np.sin(np.arange(200) / 9)
    series = {s: list(weather * (1 + s / 10) * rng.normal(1, 0.03, 200)) for s in range(5)}
    series[2][120:] = [v * 1.5 for v in series[2][120:]]
    runs = drift_runs(_daily(spark, series)).collect()
    shifts = [(r["station"], (r["first_day"] - dt.date(2018, 6, 1)).days) for r in runs if r["first_day"] > dt.date(2018, 6, 1)]
    assert (2, 120) in shifts and sum(r["days"] for r in runs) == 1000
    twice = _daily(spark, {s: [2 * v for v in own] for s, own in series.items()})
    assert as_bag(drift_runs(twice).drop("ratio").collect()) == as_bag(r[:4] for r in map(tuple, runs))


@pytest.mark.parametrize("age", [1, 3, 24])
def test_latest_wind_matches_brute_force(spark, age):
    rng = random.Random(age)
    start = ts("2018-01-01 00:00")
    winds = [(start + dt.timedelta(minutes=10 * rng.randint(0, 1000)), rng.choice([None, 1, 2, 9])) for _ in range(60)]
    winds += winds[:5]
    rows = [reading(str(start + dt.timedelta(minutes=10 * rng.randint(-50, 1300))), rng.choice([None, 1, 2])) for _ in range(300)]
    quality = quality_rows(readings_df(spark, rows), load_bands(item_info_df(spark)))
    wind = spark.createDataFrame([("a", at, "H", 0, speed, 0, 0) for at, speed in winds], WIND_SCHEMA)
    want = []
    for row in rows:
        at = max((w for w, speed in winds if speed is not None and w <= row[0] <= w + dt.timedelta(hours=age)), default=None)
        speeds = [speed for w, speed in winds if w == at and speed is not None]
        want.append((row[0], row[1], at, sum(speeds) / len(speeds) if speeds else None))
    got = wind_as_of(quality, wind, age).select("measured_at", "station", "wind_at", "wind_speed").collect()
    assert as_bag(got) == as_bag(want)
