"""Level counts and shares: what fraction of its readings each station spends at each level.

Plan shape at scale: one scan of the quality rows and one wide aggregate per
group (station position, year, ...) holding a conditional count for each item
and level, partially aggregated map-side; only then are the 24 counters
reshaped into (item, level, count) rows, so no reading is ever copied per
item.  Station totals are a window over the *aggregated* counts, whose groups
hold at most levels x positions rows however large one station is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sensorstats.columns import ITEM_ORDER, ITEMS, LATITUDE, LEVEL_SUFFIX, LONGITUDE, STATION, TIME
from sensorstats.functions.calendar import calendar_year
from sensorstats.functions.levels import MASKED_LEVEL
from sensorstats.functions.maps import level_color
from sensorstats.operators.long_form import melt_items

VALID_LEVELS = (0, 1, 2, 3)

POSITION_KEYS = (STATION, LATITUDE, LONGITUDE)


def extreme_readings(classified: DataFrame) -> DataFrame:
    """Readings at level 4 per item, values still visible (run on classified, unmasked rows)."""
    keep = [TIME, STATION, "address", LATITUDE, LONGITUDE]
    return (
        melt_items(classified, keep)
        .filter(F.col("level") == F.lit(MASKED_LEVEL))
        .select("item", *keep, "value")
    )


def level_count_rows(quality: DataFrame, keys: list[str | Column], name: str = "count") -> DataFrame:
    """Valid readings per group, item and level, for levels with at least one reading.

    A valid reading has a masked value and a level (so levels 0-3).  One wide
    aggregate keeps a conditional counter per item and level; the counters are
    then turned into (item, level, count) rows and empty levels dropped.
    """
    aggs, entries = [], []
    for label, column in ITEMS:
        value, level = F.col(column), F.col(column + LEVEL_SUFFIX)
        for lvl in VALID_LEVELS:
            counter = f"_{column}_{lvl}"
            aggs.append(F.count_if(value.isNotNull() & (level == F.lit(lvl))).alias(counter))
            entries.append(
                F.struct(F.lit(label).alias("item"), F.lit(lvl).alias("level"), F.col(counter).alias(name))
            )
    wide = quality.groupBy(*keys).agg(*aggs)
    key_names = wide.columns[: len(keys)]
    return wide.select(*key_names, F.inline(F.array(*entries))).filter(F.col(name) > F.lit(0))


def level_counts(quality: DataFrame) -> DataFrame:
    """Valid readings per item, station, position and level; a NULL station is its own group."""
    counts = level_count_rows(quality, list(POSITION_KEYS))
    return counts.select("item", *POSITION_KEYS, "level", "count")


def station_counts(quality: DataFrame) -> DataFrame:
    """Valid readings per item and station over all its positions: the share denominator."""
    aggs, entries = [], []
    for label, column in ITEMS:
        valid = F.col(column).isNotNull() & F.col(column + LEVEL_SUFFIX).isin(*VALID_LEVELS)
        aggs.append(F.count_if(valid).alias(f"_{column}"))
        entries.append(F.struct(F.lit(label).alias("item"), F.col(f"_{column}").alias("total_count")))
    wide = quality.groupBy(STATION).agg(*aggs)
    long = wide.select(STATION, F.inline(F.array(*entries)))
    return long.filter(F.col("total_count") > F.lit(0)).select("item", STATION, "total_count")


def level_counts_with_totals(quality: DataFrame) -> DataFrame:
    """Valid readings per item, station position and level next to the station's total over all positions.

    NULL stations are left out.  The total is a window sum over the aggregated
    counts, which gives the same rows as joining the counts with per-station
    totals but aggregates the readings only once.
    """
    counts = level_count_rows(quality.filter(F.col(STATION).isNotNull()), list(POSITION_KEYS))
    counts = counts.select("item", *POSITION_KEYS, "level", "count")
    return counts.withColumn("total_count", F.sum("count").over(Window.partitionBy("item", STATION)))


def level_share(quality: DataFrame) -> DataFrame:
    """Fraction of a station's valid readings at each level, per item and position.

    Rows with a NULL station are left out.  The denominator counts the station's
    valid readings over all its positions, so a moved station's shares sum to 1
    across positions.
    """
    counts = level_counts_with_totals(quality)
    return counts.select(
        "item",
        *POSITION_KEYS,
        "level",
        (F.col("count").cast("double") / F.col("total_count").cast("double")).alias("percentage"),
    )


def level_share_cumulative(shares: DataFrame) -> DataFrame:
    """Start and end of each level's wedge within its station (ordered by level, latitude, longitude)."""
    order = Window.partitionBy("item", STATION).orderBy("level", LATITUDE, LONGITUDE)
    before = F.sum("percentage").over(order.rowsBetween(Window.unboundedPreceding, -1))
    return shares.withColumn("start", F.coalesce(before, F.lit(0.0))).withColumn(
        "end", F.col("start") + F.col("percentage")
    )


def level_pie_layers(cumulative: DataFrame) -> DataFrame:
    """Pie wedges with the colour of their level."""
    r, g, b = level_color(F.col("level"))
    return cumulative.withColumns({"r": r, "g": g, "b": b})


def station_level_distribution(shares: DataFrame) -> DataFrame:
    """One row per item and station position with its (level, percentage) list sorted by level."""
    return shares.groupBy("item", *POSITION_KEYS).agg(
        F.sort_array(F.collect_list(F.struct("level", "percentage"))).alias("levels")
    )


def yearly_level_share(quality: DataFrame) -> DataFrame:
    """Level shares per item, calendar year and station (positions merged)."""
    keys = [calendar_year(F.col(TIME)).alias("year"), STATION]
    counts = level_count_rows(quality.filter(F.col(STATION).isNotNull()), keys, name="readings")
    counts = counts.select("item", "year", STATION, "level", "readings")
    total = F.sum("readings").over(Window.partitionBy("item", "year", STATION))
    return counts.withColumn("percentage", F.col("readings").cast("double") / total.cast("double"))


def item_rank(item: str = "item"):
    """Sort key placing items in their standard order SO2, NO2, O3, CO, PM10, PM2_5."""
    expr = F.lit(len(ITEM_ORDER))
    for label, i in sorted(ITEM_ORDER.items(), key=lambda kv: -kv[1]):
        expr = F.when(F.col(item) == F.lit(label), F.lit(i)).otherwise(expr)
    return expr
