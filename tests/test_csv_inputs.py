"""Reading the original CSV input files; the file contents are made up for the test."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from sensorstats.sources.bands import load_bands
from sensorstats.sources.csv_inputs import read_band_items_csv, read_bands_csv, read_measurements_csv, read_wind_csv

MEASUREMENTS = [
    "date,station,address,latitude,longitude,SO2,NO2,O3,CO,PM10,PM2_5",
    '2017-01-01 00:00,101,"1, Main St, Town",37.5,127.0,0.01,0.02,0.01,1,20,10',
    "2017-01-01 01:00:30,102,Plain Road,37.5,127.1,-1,,0.03,2,30,15",
]
BANDS = [
    "item_code,item_name,unit,good,normal,bad,very_bad",
    "1,SO2,ppm,0.02,0.05,0.15,1.0",
    "2,NO2,ppm,0.03,0.06,0.2,2.0",
    "3,O3,ppm,0.03,0.09,0.15,0.5",
    "4,CO,ppm,2,9,15,50",
    "5,PM10,ug/m3,30,80,150,600",
    "6,PM2.5,ug/m3,15,35,75,500",
]
WIND = [
    "location,date,measurementPeriod,averageWindDir,averageInstWindSpeed,maxWindAngle,maxWindSpeed",
    "a,2017-01-01 00:00,H,0,1,10,2",
    "a,2017-01-01 00:00,D,270,50,280,60",
]


def write_lines(folder: str, name: str, lines: list[str], crlf: bool = False) -> str:
    os.makedirs(folder, exist_ok=True)
    path = os.path.join(folder, name)
    with open(path, "w", newline="") as handle:
        handle.write(("\r\n" if crlf else "\n").join(lines) + "\n")
    return path


def test_measurements_each_file_has_its_header(spark, scratch_dir):
    folder = os.path.join(scratch_dir, "m")
    write_lines(folder, "a.csv", MEASUREMENTS)
    write_lines(folder, "b.csv", MEASUREMENTS[:2], crlf=True)
    rows = sorted(read_measurements_csv(spark, folder).collect(), key=lambda r: (r["station"], r["measured_at"]))
    assert len(rows) == 3
    assert rows[0]["address"] == "1; Main St; Town" and rows[0]["measured_at"] == dt.datetime(2017, 1, 1)
    last = rows[-1]
    assert last["measured_at"] == dt.datetime(2017, 1, 1, 1, 0, 30) and last["so2"] == -1.0 and last["no2"] is None


def test_bad_field_fails_or_is_dropped(spark, scratch_dir):
    folder = os.path.join(scratch_dir, "bad")
    write_lines(folder, "a.csv", MEASUREMENTS + ["2017-01-01 02:00,ST9,Plain,37.5,127.1,1,1,1,1,1,1"])
    with pytest.raises(Exception):
        read_measurements_csv(spark, folder).collect()
    # count() alone parses no column, so malformed lines only show when fields are read.
    assert len(read_measurements_csv(spark, folder, mode="DROPMALFORMED").collect()) == 2


def test_bands_and_wind(spark, scratch_dir):
    bands = write_lines(os.path.join(scratch_dir, "b"), "bands.csv", BANDS)
    assert load_bands(read_bands_csv(spark, bands))["PM2_5"] == (15.0, 35.0, 75.0, 500.0)
    assert "PM2_5" in {r["item_name"] for r in read_band_items_csv(spark, bands).collect()}
    wind = read_wind_csv(spark, write_lines(os.path.join(scratch_dir, "w"), "wind.csv", WIND))
    assert wind.columns[0] == "measured_at" and wind.count() == 2


def test_doubled_quotes_in_an_address_are_one_quote(spark, scratch_dir):
    path = write_lines(scratch_dir, "m.csv", [MEASUREMENTS[0], '2017-01-01 00:00,101,"12, ""Old"" Mill, Town",37.5,127.0,0.01,0.02,0.01,1,20,10'])
    row = read_measurements_csv(spark, path).first()
    assert row["address"] == '12; "Old" Mill; Town' and row["pm2_5"] == 10
