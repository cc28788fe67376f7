"""Plan checks: built-in expressions only, one scan of the readings, filters reaching the scan."""

from __future__ import annotations

import re
from contextlib import contextmanager

import pytest
from sensorstats.operators.gaps import completed_series
from sensorstats.operators.reshape import spread
from sensorstats.plans import inputs, levels, monitoring, profiles


@contextmanager
def _settings(spark, values: dict[str, str]):
    before = {name: spark.conf.get(name) for name in values}
    try:
        for name, value in values.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_level_share_scans_readings_once_without_python(spark, data_root):
    plan = _plan(levels.level_share(spark, f"{data_root}/sf0.001"))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert plan.count("readings.parquet") == 1


def test_year_filter_and_columns_reach_the_scan(spark, data_root):
    plan = _plan(levels.filter_year(spark, f"{data_root}/sf0.001"))
    assert "PushedFilters: [IsNotNull(measured_at), GreaterThanOrEqual(measured_at" in plan
    weekly = _plan(profiles.weekly_mean(spark, f"{data_root}/sf0.001"))
    assert "address" not in weekly.split("ReadSchema:")[1].split("\n")[0]


def test_daily_worst_level_shuffles_station_days_only(spark, data_root):
    assert _plan(monitoring.daily_worst_level(spark, f"{data_root}/sf0.001")).count("Exchange") == 1


@pytest.mark.parametrize(
    "job, shuffles", [(monitoring.rolling_24h_mean, 2), (monitoring.rolling_24h_level, 2), (profiles.station_timestamp_stats, 1)]
)
def test_rows_of_nearly_unique_keys_are_not_combined_before_the_shuffle(spark, data_root, job, shuffles):
    plan = _plan(job(spark, f"{data_root}/sf0.001"))
    assert plan.count("REPARTITION_BY_NUM") == plan.count("Exchange") == shuffles
    assert "HashAggregate" not in plan[plan.rindex("Exchange"):]


def test_estimates_are_made_where_a_stations_hours_lie(spark, data_root):
    with _settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan = _plan(completed_series(inputs.quality(spark, f"{data_root}/sf0.001")))
    assert not re.search(r"hashpartitioning\(item#\d+, station", plan)


def test_rows_are_dealt_over_more_tasks_than_the_session_asks_for_when_they_are_many(spark):
    with _settings(spark, {"spark.sql.shuffle.partitions": "2"}):
        assert spread(spark.range(10), "id").rdd.getNumPartitions() == 2
        assert spread(spark.range(2_500_000), "id").rdd.getNumPartitions() == 3
