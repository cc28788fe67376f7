"""Properties: results do not depend on partitioning or the session time zone; calendar keys pair as documented."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from sensorstats.functions import calendar as cal
from sensorstats.operators import levels as level_ops
from sensorstats.operators.cleaning import quality_rows
from sensorstats.sources import tables
from sensorstats.sources.bands import load_bands
from tests.conftest import as_bag


def test_level_share_does_not_depend_on_partitioning(spark, data_root):
    data_dir = f"{data_root}/odd"
    bands = load_bands(tables.item_info(spark, data_dir))
    readings = tables.readings(spark, data_dir)
    one = level_ops.level_share(quality_rows(readings.coalesce(1), bands)).collect()
    many = level_ops.level_share(quality_rows(readings.repartition(13), bands)).collect()
    assert as_bag(one) == as_bag(many)


def test_calendar_year_pairs_with_iso_week(spark):
    days = ["2017-01-01", "2018-12-31", "2019-12-30", "2020-12-31", "2021-01-03"]
    df = spark.createDataFrame([(dt.datetime.fromisoformat(d),) for d in days], "t timestamp_ntz")
    t = F.col("t")
    got = [
        (r[0], r[1], r[2])
        for r in df.select(cal.calendar_year(t), cal.iso_week(t), cal.iso_year(t)).collect()
    ]
    assert got == [(2017, 52, 2016), (2018, 1, 2019), (2019, 1, 2020), (2020, 53, 2020), (2021, 53, 2020)]
