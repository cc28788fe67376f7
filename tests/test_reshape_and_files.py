"""Row numbering, year-over-year pivots and CSV exports."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from sensorstats.operators.reshape import number_rows, year_over_year


def test_number_rows_is_a_total_order_numbering(spark):
    df = spark.range(0, 5000, numPartitions=7).select(
        (F.col("id") % 13).alias("a"), (F.col("id") * 7919 % 5000).alias("b")
    )
    out = number_rows(df, ["a", "b"]).collect()
    assert sorted(r["position"] for r in out) == list(range(1, 5001))
    by_position = [(r["a"], r["b"]) for r in sorted(out, key=lambda r: r["position"])]
    assert by_position == sorted(by_position)


def test_year_over_year(spark):
    means = spark.createDataFrame(
        [(2017, 1, 1.0), (2018, 1, None), (2019, 2, 3.0), (2020, 3, 9.0)], "year int, week int, avg_pm10 double"
    )
    for c in ("so2", "no2", "o3", "co", "pm2_5"):
        means = means.withColumn(f"avg_{c}", F.lit(None).cast("double"))
    out = {(r["item"], r["week"]): r for r in year_over_year(means, "week").collect()}
    assert len(out) == 18
    assert out[("PM10", 1)]["y2017"] == 1.0 and out[("PM10", 1)]["y2018"] is None
    assert out[("PM10", 2)]["y2019"] == 3.0 and out[("PM10", 3)]["y2019"] is None
