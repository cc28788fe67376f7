"""Jobs on an empty readings table and on tables stored as several files."""

from __future__ import annotations

import pytest

from sensorstats.plans import levels, monitoring
from tests.builders import WIND_SCHEMA, item_info_df, reading, readings_df, ts, write_tables
from tests.conftest import as_bag


@pytest.fixture(scope="module")
def empty_dir(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("empty"))
    wind_rows = [("A", ts("2018-01-01 00:00"), "H", 10, 3, 20, 5)]
    return write_tables(
        spark,
        folder,
        readings=readings_df(spark, []),
        item_info=item_info_df(spark),
        wind=spark.createDataFrame(wind_rows, WIND_SCHEMA),
    )


def test_table_stored_as_several_files(spark, tmp_path_factory):
    rows = [reading(f"2018-01-0{d} {h:02d}:00", 100 + h % 3, pm10=float(h * 9)) for d in (1, 2) for h in range(24)]
    one = write_tables(spark, str(tmp_path_factory.mktemp("one")), readings=readings_df(spark, rows), item_info=item_info_df(spark))
    many_dir = str(tmp_path_factory.mktemp("many"))
    readings_df(spark, rows).repartition(4).write.parquet(f"{many_dir}/readings.parquet")
    item_info_df(spark).write.parquet(f"{many_dir}/item_info.parquet")
    assert as_bag(levels.level_share(spark, one).collect()) == as_bag(levels.level_share(spark, many_dir).collect())
    assert as_bag(monitoring.exceedance_episodes(spark, one).collect()) == as_bag(
        monitoring.exceedance_episodes(spark, many_dir).collect()
    )
