"""Grouped statistics of the six items: weekly, daily, hourly and per-station profiles.

All profiles are one ``groupBy().agg()`` over the quality rows with all six
items and all statistics in the same aggregate, so each profile is a single
scan with map-side partial aggregation and one shuffle of partial results.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorstats.columns import ITEM_COLUMNS, ITEMS, STATION, TIME
from sensorstats.functions import calendar as cal
from sensorstats.operators.reshape import spread

STATISTICS = {
    "avg": F.avg,
    "stddev": F.stddev_samp,
    "max": F.max,
    "min": F.min,
}


def item_stats(
    df: DataFrame,
    keys: Mapping[str, Column],
    stats: Sequence[str] = ("avg",),
    extra: Sequence[Column] = (),
    columns: Sequence[str] = ITEM_COLUMNS,
) -> DataFrame:
    """``<stat>_<item>`` for every statistic and item, grouped by the named key expressions."""
    aggs = list(extra)
    for stat in stats:
        fn = STATISTICS[stat]
        aggs.extend(fn(F.col(c)).cast("double").alias(f"{stat}_{c}") for c in columns)
    return df.groupBy(*[expr.alias(name) for name, expr in keys.items()]).agg(*aggs)


def _ts() -> Column:
    return F.col(TIME)


def weekly(quality: DataFrame, stats: Sequence[str] = ("avg",), iso_year: bool = False) -> DataFrame:
    """By calendar year (or ISO week-numbering year) and ISO week."""
    year = cal.iso_year(_ts()) if iso_year else cal.calendar_year(_ts())
    return item_stats(quality, {"year": year, "week": cal.iso_week(_ts())}, stats)


def daily(quality: DataFrame, stats: Sequence[str] = ("avg",)) -> DataFrame:
    """By calendar year and day of year."""
    return item_stats(quality, {"year": cal.calendar_year(_ts()), "day": cal.day_of_year(_ts())}, stats)


def hourly(quality: DataFrame, stats: Sequence[str] = ("avg", "stddev")) -> DataFrame:
    """Daily cycle: by calendar year and hour of day."""
    return item_stats(quality, {"year": cal.calendar_year(_ts()), "hour": cal.hour_of_day(_ts())}, stats)


def periods(quality: DataFrame) -> DataFrame:
    """Number of values, mean and deviation of every item by ISO week, day of year and hour of day, in one scan."""
    keys = {"week": cal.iso_week(_ts()), "day": cal.day_of_year(_ts()), "hour": cal.hour_of_day(_ts())}
    each = F.inline(F.array(*[F.struct(F.lit(name).alias("profile"), key.alias("period")) for name, key in keys.items()]))
    rows = quality.select(*ITEM_COLUMNS, each)
    counts = [F.count(c).alias(f"n_{c}") for c in ITEM_COLUMNS]
    wide = item_stats(rows, {"profile": F.col("profile"), "period": F.col("period")}, ("avg", "stddev"), counts)
    items = [
        F.struct(
            F.lit(label).alias("item"), F.col(f"n_{c}").alias("readings"), F.col(f"avg_{c}").alias("mean"), F.col(f"stddev_{c}").alias("stddev")
        )
        for label, c in ITEMS
    ]
    return wide.select("profile", "period", F.inline(F.array(*items))).filter("readings > 0")


def station_hourly(quality: DataFrame, stats: Sequence[str] = ("avg", "stddev")) -> DataFrame:
    """Daily cycle per station: by calendar year, hour of day and station."""
    keys = {"year": cal.calendar_year(_ts()), "hour": cal.hour_of_day(_ts()), STATION: F.col(STATION)}
    return item_stats(quality, keys, stats)


def station_weekly(quality: DataFrame, stats: Sequence[str] = ("avg", "stddev")) -> DataFrame:
    """Per station and week: by calendar year, ISO week and station."""
    keys = {"year": cal.calendar_year(_ts()), "week": cal.iso_week(_ts()), STATION: F.col(STATION)}
    return item_stats(quality, keys, stats)


def station_timestamp(quality: DataFrame, stats: Sequence[str] = ("avg", "stddev")) -> DataFrame:
    """Per exact timestamp and station: shows repeated and revised reports.

    Most groups are a single row, so rows are shuffled as they are: partial statistics would be several times their size.
    """
    rows = spread(quality.select(TIME, STATION, *ITEM_COLUMNS), TIME, STATION)
    return item_stats(rows, {TIME: _ts(), STATION: F.col(STATION)}, stats)


def station_all_time(quality: DataFrame, located: bool = False) -> DataFrame:
    """All-time means per station, or per station position when ``located``."""
    keys = {STATION: F.col(STATION)}
    if located:
        keys.update({"latitude": F.col("latitude"), "longitude": F.col("longitude")})
    return item_stats(quality, keys, ("avg",))


def station_daily(quality: DataFrame) -> DataFrame:
    """Readings count, means and maxima per station and calendar date."""
    keys = {STATION: F.col(STATION), "day": cal.calendar_date(_ts())}
    return item_stats(quality, keys, ("avg", "max"), extra=[F.count(F.lit(1)).alias("readings")])


def describe(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Typed count, mean, sample deviation, min and max of each column, one row per column."""
    aggs = []
    for c in columns:
        v = F.col(c).cast("double")
        aggs += [
            F.count(v).alias(f"{c}__count"),
            F.avg(v).alias(f"{c}__mean"),
            F.stddev_samp(v).alias(f"{c}__stddev"),
            F.min(v).alias(f"{c}__min"),
            F.max(v).alias(f"{c}__max"),
        ]
    summary = df.agg(*aggs)
    entries = [
        F.struct(
            F.lit(c).alias("column"),
            F.col(f"{c}__count").cast("bigint").alias("count"),
            F.col(f"{c}__mean").alias("mean"),
            F.col(f"{c}__stddev").alias("stddev"),
            F.col(f"{c}__min").alias("min"),
            F.col(f"{c}__max").alias("max"),
        )
        for c in columns
    ]
    return summary.select(F.inline(F.array(*entries)))
