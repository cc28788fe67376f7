"""The end-to-end report writes what the individual jobs compute."""

from __future__ import annotations

import pytest

from sensorstats.plans import levels, report
from tests.builders import WIND_SCHEMA, item_info_df, reading, readings_df, ts, write_tables
from tests.test_csv_inputs import BANDS, WIND, write_lines


def test_report_from_csv_files_with_and_without_bands(spark, scratch_dir):
    # Made-up files: two stations, PM10 20 and 40 at one of them, wind speeds 1 and 3.
    header = "date,station,address,latitude,longitude,SO2,NO2,O3,CO,PM10,PM2_5"
    lines = [header, "2017-01-01 00:00,1,A,37.5,127,,,,,20,", "2017-01-01 01:00,1,A,37.5,127,,,,,40,", "2017-01-01 01:00,2,B,37.6,127,,,,,-1,"]
    measurements = write_lines(f"{scratch_dir}/csv-m", "m.csv", lines)
    winds = write_lines(f"{scratch_dir}/csv-w", "w.csv", [*WIND[:2], "a,2017-01-01 01:00,H,0,3,10,4"])
    bands = write_lines(f"{scratch_dir}/csv-b", "b.csv", [line.replace("PM10,ug/m3,30", "PM10,ug/m3,50") for line in BANDS])
    default = report.report_from_csv(spark, measurements, winds).collect()
    assert sorted(r[:6] for r in default) == [("PM10", 1, 37.5, 127.0, 0, 0.5), ("PM10", 1, 37.5, 127.0, 1, 0.5)]
    # pairs (1, 20), (3, 40), (3, 0): the missing value counts as zero
    assert [r["correlation"] for r in default] == pytest.approx([0.0, 0.0], abs=1e-12)
    wider = report.report_from_csv(spark, measurements, winds, bands, out_dir=f"{scratch_dir}/csv-report").collect()
    assert [r[:6] for r in wider] == [("PM10", 1, 37.5, 127.0, 0, 1.0)]
    broken = write_lines(f"{scratch_dir}/csv-x", "w.csv", [*WIND, "a,2017-01-01 02:00,H,0,1,10,strong"])
    with pytest.raises(Exception, match="(?i)malformed|strong"):
        report.report_from_csv(spark, measurements, broken)


def _files_of_readings(spark, folder: str, files: int) -> str:
    data_dir = write_tables(spark, folder, item_info=item_info_df(spark))
    rows = [reading("2018-01-01 00:00:00", station) for station in range(files)]
    readings_df(spark, rows).repartitionByRange(files, "station").write.parquet(f"{data_dir}/readings.parquet")
    return data_dir


def test_quality_table_is_sorted_in_parts_as_small_as_its_rows_need(spark, scratch_dir, monkeypatch):
    data_dir = _files_of_readings(spark, scratch_dir, 12)
    monkeypatch.setattr(levels, "task_count", lambda rows, least: 12)
    table = levels.quality_table_build(spark, data_dir)
    assert len(table.inputFiles()) == 12 and table.count() == 12
    assert spark.conf.get("spark.sql.files.minPartitionNum", None) is None


def test_full_report_sorts_its_quality_table_in_small_parts_too(spark, scratch_dir, monkeypatch):
    data_dir = _files_of_readings(spark, scratch_dir, 12)
    spark.createDataFrame([("WS", ts("2018-01-01 00:00:00"), "H", 90, 3, 90, 5)], WIND_SCHEMA).write.parquet(f"{data_dir}/wind.parquet")
    monkeypatch.setattr(levels, "task_count", lambda rows, least: 12)
    written = report.full_report_run(spark, data_dir).first()["quality_table"]
    assert len(spark.read.parquet(written).inputFiles()) == 12
