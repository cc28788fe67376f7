"""Parsing of landed CSV lines; every line here is made up for the test."""

from __future__ import annotations

import datetime as dt

from sensorstats.sources import landed_lines as lines

HEADER = "date,station,address,latitude,longitude,SO2,NO2,O3,CO,PM10,PM2_5"
M = "landing/measurement_t.csv"
W = "landing/wind_t.csv"


def _raw(spark, rows):
    return spark.createDataFrame(rows, "file_name string, line_no bigint, line string")


def test_measurement_lines(spark):
    raw = _raw(
        spark,
        [
            (M, 1, "﻿" + HEADER + "\r"),
            (M, 2, '2018-01-01 00:00,101,"1, Main St, Town ",37.5,127.0,0.01,,0.03,1,-1,1e-05\r'),
            (M, 3, "2018-02-30 00:00,101,Plain,37.5,127.0,0.01,0.02,0.03,1,20,10"),
            (M, 4, HEADER),
            (M, 5, "\r"),
            (M, 6, "2018-01-01 00:00:30,ST1,Plain,37.5,127.0,0.01,0.02,0.03,1,20,10"),
            (M, 7, "2018-01-01 00:00,101,Plain,37.5,127.0,0.01,n/a,0.03,1,20,10"),
            (M, 8, "2018-01-01 00:00,101,Plain,37.5,127.0,0.01,0.02,0.03,1,20"),
            (M, 9, "2018-01-01 00:00, 101,Plain,37.5,127.0,0.01,0.02,0.03,1,20,10"),
            (M, 10, "2018-01-01 00:00:59,101,Plain,x,127.0,0.01,0.02,0.03,1,20,10"),
            (M, 11, "2018-01-01 23:59:59,101,Plain,37.5,127.0,NaN,0.02,0.03,1,20,10"),
            (M, 12, "2018-01-01 23:59:59,101,Plain,37.5,127.0,.5,0.02,0.03,1,20,10\r\r"),
            (W, 2, "A,2018-01-01 00:00,H,1,2,3,4"),
        ],
    )
    parsed = {r["line_no"]: r for r in lines.parsed_measurements(raw).collect()}
    rejects = {r["line_no"]: r["reason"] for r in lines.measurement_rejects(raw).collect()}
    assert sorted(parsed) == [2]
    row = parsed[2]
    assert row["address"] == "1; Main St; Town " and row["no2"] is None and row["pm10"] == -1.0
    assert row["pm2_5"] == 1e-05 and row["measured_at"] == dt.datetime(2018, 1, 1)
    assert sorted(rejects) == [3, 4, 6, 7, 8, 9, 10, 11, 12]
    assert rejects[3] == "bad date" and rejects[8] == "field count" and rejects[6] == "non-integer station"


def test_wind_lines(spark):
    raw = _raw(
        spark,
        [
            (W, 1, "location,date,measurementPeriod,averageWindDir,averageInstWindSpeed,maxWindAngle,maxWindSpeed"),
            (W, 2, "A,2018-01-01 00:00,H,10,,20,5\r"),
            (W, 3, "A,2018-01-01 00:00,h,10,calm,20,5"),
            (W, 4, "A,2018-01-01 00:00,D,10,3.5,20,5"),
            (W, 5, "A,2018-01-01 00:00,M,10,3,20,5"),
            (W, 6, "A,2018-13-01 00:00,H,10,3,20,5"),
            (W, 7, ""),
        ],
    )
    parsed = {r["line_no"]: r for r in lines.parsed_wind(raw).collect()}
    rejects = {r["line_no"] for r in lines.wind_rejects(raw).collect()}
    assert sorted(parsed) == [2, 5] and parsed[2]["avg_inst_wind_speed"] is None
    assert parsed[5]["measurement_period"] == "M"
    assert rejects == {3, 4, 6}


def test_skip_header_drops_only_line_one(spark):
    raw = _raw(spark, [(M, 1, HEADER), (M, 2, HEADER), (W, 1, "x"), (W, 3, "y")])
    assert sorted(r["line_no"] for r in lines.skip_header(raw).collect()) == [2, 3]


def test_timestamps_must_be_real_clock_times(spark):
    from pyspark.sql import functions as F

    from sensorstats.functions.text import parse_local_time

    texts = ["2018-01-01 10:00:60", "2018-01-01 24:00", "2018-01-01 10:60", "2019-02-29 00:00", "2020-02-29 23:59:59"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(parse_local_time(F.col("t"))).collect()]
    assert got[:4] == [None, None, None, None]
    assert got[4] == dt.datetime(2020, 2, 29, 23, 59, 59)


def test_quoted_split_matches_python_csv(spark):
    import csv
    import io
    import random

    from pyspark.sql import functions as F

    rng = random.Random(17)
    alphabet = "ab ,;-xyz0123456789é한"
    texts, expected = [], []
    for _ in range(400):
        fields = []
        for _ in range(rng.randint(1, 12)):
            text = "".join(rng.choice(alphabet) for _ in range(rng.randint(0, 8)))
            fields.append(text)
        out = io.StringIO()
        csv.writer(out, quoting=csv.QUOTE_MINIMAL, lineterminator="").writerow(fields)
        texts.append(out.getvalue())
        expected.append([f.replace(",", ";") for f in next(csv.reader([out.getvalue()]))])
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    got = {r["i"]: r["f"] for r in df.select("i", lines.split_quoted(F.col("t")).alias("f")).collect()}
    for i, want in enumerate(expected):
        # csv gives no field for an empty line; the splitter gives one empty field.
        assert got[i] == (want or [""]), texts[i]
