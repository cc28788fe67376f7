"""Approximate aggregates checked against exact answers computed by brute force."""

from __future__ import annotations

import math
from collections import defaultdict

from sensorstats.columns import ITEMS
from sensorstats.plans import monitoring
from sensorstats.plans.inputs import quality


def _within_rank(values, got, q):
    values = sorted(values)
    n = len(values)
    target = math.ceil(q * n)
    ranks = [i + 1 for i, v in enumerate(values) if v == got]
    return ranks and min(abs(r - target) for r in ranks) <= 0.01 * n


def test_station_percentiles_rank_error(spark, data_root):
    data_dir = f"{data_root}/sf0.001"
    rows = quality(spark, data_dir).collect()
    exact = defaultdict(list)
    for r in rows:
        if r["station"] is None:
            continue
        for label, column in ITEMS:
            if r[column] is not None:
                exact[(r["station"], label)].append(r[column])
    got = monitoring.approx_station_percentiles(spark, data_dir).collect()
    assert len(got) == len(exact)
    for r in got:
        values = exact[(r["station"], r["item"])]
        assert r["readings"] == len(values)
        assert _within_rank(values, r["p50"], 0.5) and _within_rank(values, r["p95"], 0.95)


def test_weekly_median_rank_error(spark, data_root):
    data_dir = f"{data_root}/odd"
    got = monitoring.approx_weekly_median(spark, data_dir)
    exact = defaultdict(list)
    for r in quality(spark, data_dir).collect():
        iso = r["measured_at"].isocalendar()
        for label, column in ITEMS:
            if r[column] is not None:
                exact[(r["measured_at"].year, iso[1], label)].append(r[column])
    rows = got.collect()
    assert len(rows) == len(exact)
    for r in rows:
        values = exact[(r["year"], r["week"], r["item"])]
        assert r["readings"] == len(values) and _within_rank(values, r["median"], 0.5)


def test_daily_active_stations_exact_below_one_hundred(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    rows = spark.read.parquet(f"{data_dir}/readings.parquet").collect()
    per_day, stations = defaultdict(int), defaultdict(set)
    for r in rows:
        day = r["measured_at"].date()
        per_day[day] += 1
        if r["station"] is not None:
            stations[day].add(r["station"])
    got = monitoring.approx_daily_active_stations(spark, data_dir).collect()
    assert len(got) == len(per_day)
    for r in got:
        exact = len(stations[r["day"]])
        assert r["rows"] == per_day[r["day"]]
        assert r["stations"] == exact if exact < 100 else abs(r["stations"] - exact) <= 0.05 * exact
