"""Monitoring jobs on a small made-up table, with the answers worked out by hand."""

from __future__ import annotations

import pytest

from sensorstats.plans import monitoring
from tests.builders import item_info_df, reading, readings_df, ts, write_tables

ROWS = [
    reading("2018-01-01T00:10:00", 1),
    reading("2018-01-01T00:10:00", 1),  # an exact copy
    reading("2018-01-01T00:50:00", 1, pm10=100.0),  # level 2 sets the level of hour 0
    reading("2018-01-01T01:00:00", 1, pm10=200.0),  # level 3
    reading("2018-01-01T02:00:00", 1, pm10=None),  # no valid value: ends the episode, but the hour is reported
    reading("2018-01-01T03:00:00", 1, pm10=80.0),  # on the bound of level 2
    reading("2018-01-02T04:00:00", 1),  # after 24 hours without a report
    reading("2018-02-01T00:00:00", 2),
    reading("2018-02-01T00:00:00", 2, lat=38.0),  # the same time from another position
    reading("2018-02-01T23:00:00", 2),  # after 22 hours: no outage
    reading("2018-01-01T00:10:00", None),
]


@pytest.mark.parametrize(
    ("job", "expected"),
    [
        (
            monitoring.duplicate_readings,
            [(1, ts("2018-01-01T00:10:00"), 2, 1), (2, ts("2018-02-01T00:00:00"), 2, 2)],
        ),
        (
            monitoring.station_location_changes,
            [
                (2, 37.5, 127.0, ts("2018-02-01T00:00:00"), ts("2018-02-01T23:00:00"), 2),
                (2, 38.0, 127.0, ts("2018-02-01T00:00:00"), ts("2018-02-01T00:00:00"), 1),
            ],
        ),
        (monitoring.reading_coverage, [(1, 2018, 1, 5, 744, 5 / 744), (2, 2018, 2, 2, 672, 2 / 672)]),
        (monitoring.data_gaps, [(1, ts("2018-01-01T04:00:00"), ts("2018-01-02T03:00:00"), 24)]),
        (
            monitoring.exceedance_episodes,
            [
                (1, "PM10", ts("2018-01-01T00:00:00"), ts("2018-01-01T01:00:00"), 2, 3),
                (1, "PM10", ts("2018-01-01T03:00:00"), ts("2018-01-01T03:00:00"), 1, 2),
            ],
        ),
    ],
)
def test_monitoring_job_gives_the_worked_answer(spark, scratch_dir, job, expected):
    write_tables(spark, scratch_dir, readings_df(spark, ROWS), item_info_df(spark))
    assert sorted(map(tuple, job(spark, scratch_dir).collect())) == expected
