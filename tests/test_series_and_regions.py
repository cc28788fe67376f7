"""Regional episodes against a brute-force search, and the quality of estimates for missing hours."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from sensorstats.columns import ITEMS
from sensorstats.functions.calendar import clock_hour
from sensorstats.operators.gaps import completed_series
from sensorstats.plans import inputs
from tests.builders import ts

START = ts("2018-01-01 00:00")
ROWS = "station bigint, latitude double, longitude double, measured_at timestamp_ntz, pm10 double, pm10_quality int"


def _episodes(rows) -> set:
    """Flood fill over single cell hours."""
    sites = defaultdict(lambda: defaultdict(bool))
    for station, lat, lon, at, value, level in rows:
        if None not in (station, lat, lon, value):
            hour = (at - START) // dt.timedelta(hours=1)
            sites[int(lat * 2 // 1), int(lon * 2 // 1), hour][station, lat, lon] |= level >= 2
    bad = {cell for cell, seen in sites.items() if 2 * sum(seen.values()) >= len(seen)}
    found = set()
    while bad:
        todo, group = [bad.pop()], []
        while todo:
            x, y, t = todo.pop()
            group.append((t, x, y))
            near = {(x + a, y + b, t + c) for a in (-1, 0, 1) for b in (-1, 0, 1) for c in (-1, 0, 1)} & bad
            bad -= near
            todo += near
        cells = {c[1:] for c in group}
        if len(cells) > 1:
            stations = {site[0] for t, x, y in group for site, is_bad in sites[x, y, t].items() if is_bad}
            first = min(group)
            hours = [START + dt.timedelta(hours=t) for t in (first[0], max(group)[0])]
            found.add((hours[0], *first[1:], hours[1], len(cells), len(group), len(stations)))
    return found


def test_removed_hours_are_estimated_better_than_by_station_medians(spark, data_root):
    quality = inputs.quality(spark, f"{data_root}/sf0.01").withColumn("hour", clock_hour(F.col("measured_at")))
    removed = F.pmod(F.xxhash64("station", "hour"), F.lit(10)) == 0
    left = quality.filter(~removed | F.col("station").isNull()).drop("hour")
    series = completed_series(left).cache()
    medians = series.filter("NOT estimated").groupBy("item", "station").agg(F.median("value").alias("median"))
    parts = [F.struct(F.lit(label).alias("item"), F.col(f"true_{c}").alias("truth")) for label, c in ITEMS]
    truth = quality.filter(removed).groupBy("station", "hour").agg(*[F.avg(c).alias(f"true_{c}") for _, c in ITEMS])
    truth = truth.select("station", "hour", F.inline(F.array(*parts))).dropna()
    tried = truth.join(series.filter("estimated"), ["item", "station", "hour"]).join(medians, ["item", "station"])
    errors = tried.groupBy("item").agg(F.avg(F.abs(F.col("value") - F.col("truth"))), F.avg(F.abs(F.col("median") - F.col("truth")))).collect()
    assert len(errors) == len(ITEMS) and all(ours < median for _, ours, median in errors), errors


def test_completed_series_fills_only_hours_others_know(spark):
    none = dict.fromkeys((c for _, c in ITEMS), None)
    hour = lambda n: START + dt.timedelta(hours=n)
    rows = [(1, hour(0), 10.0), (1, hour(4), 14.0), (2, hour(1), 5.0), (2, hour(3), None), (3, hour(1), None), (3, hour(4), None), (None, hour(2), 7.0)]
    table = spark.createDataFrame(rows, "station bigint, measured_at timestamp_ntz, pm10 double")
    table = table.withColumns({c: F.lit(None).cast("double") for c in none if c != "pm10"})
    found = {(r["station"], r["hour"]): (r["value"], r["estimated"]) for r in completed_series(table).collect()}
    known = {(1, hour(0)): 10.0, (1, hour(4)): 14.0, (2, hour(1)): 5.0}
    assert {k: v for k, (v, estimated) in found.items() if not estimated} == known
    assert {k for k, (_, estimated) in found.items() if estimated} == {(1, hour(1)), (3, hour(1)), (3, hour(4))}
    assert found[3, hour(4)][0] == 14.0 and all(v is not None for v, _ in found.values())
