"""Approximate aggregates for station comparison at scale.

Percentiles use Spark's mergeable quantile sketch (``percentile_approx``) and
distinct counts a DataSketches HLL sketch (``hll_sketch_agg``).  Both are
partial aggregates: executors build sketches map-side and only sketches cross
the shuffle, so memory per group stays bounded however skewed the keys are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorstats.columns import ITEMS, STATION, TIME
from sensorstats.functions import calendar as cal

# Relative rank error 1/accuracy = 0.001, well inside a 1% rank tolerance.
PERCENTILE_ACCURACY = 1000
# HLL sketch size 2^14: about 0.8% standard error once estimating, exact for small counts.
HLL_LG_K = 14


def _wide_quantiles(df: DataFrame, keys: list[str], quantiles: tuple[float, ...], accuracy: int) -> DataFrame:
    """Per group: count and one multi-quantile sketch per item, then one row per group and item.

    All six items are sketched in the same aggregate, so each reading updates
    its group once instead of once per item, and groups with no values for an
    item give no row for it.
    """
    aggs = []
    for _, column in ITEMS:
        aggs += [
            F.count(column).alias(f"{column}__n"),
            F.percentile_approx(column, list(quantiles), accuracy).alias(f"{column}__q"),
        ]
    wide = df.groupBy(*keys).agg(*aggs)
    entries = [
        F.struct(F.lit(label).alias("item"), F.col(f"{column}__n").alias("readings"), F.col(f"{column}__q").alias("q"))
        for label, column in ITEMS
    ]
    return wide.select(*keys, F.inline(F.array(*entries))).filter(F.col("readings") > F.lit(0))


def station_percentiles(quality: DataFrame, accuracy: int = PERCENTILE_ACCURACY) -> DataFrame:
    """Approximate median and 95th percentile of each item per station; exact count."""
    rows = quality.filter(F.col(STATION).isNotNull())
    long = _wide_quantiles(rows, [STATION], (0.5, 0.95), accuracy)
    return long.select(STATION, "item", "readings", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p95"))


def weekly_median(quality: DataFrame, accuracy: int = PERCENTILE_ACCURACY) -> DataFrame:
    """Approximate median of each item per calendar year and ISO week, over all stations."""
    ts = F.col(TIME)
    keyed = quality.select(
        cal.calendar_year(ts).alias("year"), cal.iso_week(ts).alias("week"), *[c for _, c in ITEMS]
    )
    long = _wide_quantiles(keyed, ["year", "week"], (0.5,), accuracy)
    return long.select("year", "week", "item", "readings", F.col("q")[0].alias("median"))


def daily_active_stations(readings: DataFrame, lg_k: int = HLL_LG_K) -> DataFrame:
    """Rows per day (exact) and distinct reporting stations per day (HLL sketch estimate)."""
    per_day = readings.groupBy(cal.calendar_date(F.col(TIME)).alias("day")).agg(
        F.count(F.lit(1)).alias("rows"), F.hll_sketch_agg(F.col(STATION), lg_k).alias("_sketch")
    )
    return per_day.select("day", "rows", F.hll_sketch_estimate("_sketch").cast("bigint").alias("stations"))
