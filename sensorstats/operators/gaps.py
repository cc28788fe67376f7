"""Hourly series without gaps: missing values estimated from what the other stations measured.

For each item, a station's value is taken to follow the mean of the other stations in the
same hour, by a share that all stations have in common, plus a level of its own.  The share
is the one of a few candidates that comes closest to the known values.  Share 0 stands for
the station's median, so where stations have nothing in common, the median is the estimate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sensorstats.columns import ITEMS, STATION, TIME
from sensorstats.functions.calendar import hour_from_index, hour_index
from sensorstats.operators.reshape import spread
from sensorstats.session import checkpoint_dir, fresh_output_dir

SHARES = (0.0, 0.2, 0.4, 0.6, 0.8, 1.0)
_COLUMNS = [c for _, c in ITEMS]


def stored_hours(quality: DataFrame) -> DataFrame:
    """Mean of every item per station and clock hour, written once and read by each of the later steps."""
    spark = quality.sparkSession
    path = fresh_output_dir(spark, "hourly-means")
    hours = quality.dropna(subset=[STATION]).groupBy(STATION, hour_index(F.col(TIME)).alias("hour")).agg(*[F.avg(c).alias(c) for c in _COLUMNS])
    hours.write.parquet(path)
    return spark.read.schema(hours.schema).parquet(path)


def network_hours(hours: DataFrame) -> DataFrame:
    """Sum and number of the stations' values of every item per clock hour."""
    return hours.groupBy("hour").agg(*[f(c).alias(f"{c}_{name}") for c in _COLUMNS for name, f in (("sum", F.sum), ("n", F.count))])


def beside_others(hours: DataFrame, network: DataFrame) -> DataFrame:
    """item, station, hour, value and ``others``, the mean of the other stations' values in that hour."""
    items = []
    for label, c in ITEMS:
        n = F.col(f"{c}_n") - F.col(c).isNotNull().cast("int")
        others = F.when(n > 0, (F.col(f"{c}_sum") - F.coalesce(c, F.lit(0.0))) / n)
        items.append(F.struct(F.lit(label).alias("item"), F.col(c).cast("double").alias("value"), others.alias("others")))
    rows = hours.join(F.broadcast(network), "hour")  # a row per clock hour, however many stations there are
    return rows.select(STATION, "hour", F.inline(F.array(*items))).filter("value IS NOT NULL OR others IS NOT NULL")


def _by_station(levels: DataFrame, *values: str) -> DataFrame:
    """One row per station with a map from item to ``values``, to be joined without moving hours that lie together by station."""
    entry = F.struct("item", F.struct(*values))
    return levels.groupBy(STATION).agg(F.map_from_entries(F.collect_list(entry)).alias("of_item"))


def station_levels(series: DataFrame) -> DataFrame:
    """Per item and station the ``share`` of the other stations' mean it follows, and its own ``level``."""
    known = series.dropna(subset=["value", "others"])
    left = [F.col("value") - share * F.col("others") for share in SHARES]
    levels = known.groupBy("item", STATION).agg(F.array(*[F.percentile_approx(x, 0.5) for x in left]).alias("levels")).checkpoint()
    own = F.try_element_at("of_item", F.col("item"))["levels"]
    misses = [F.avg(F.abs(x - own[k])) for k, x in enumerate(left)]
    tried = F.array(*[F.struct(miss.alias("miss"), F.lit(k).alias("k")) for k, miss in enumerate(misses)])
    best = known.join(_by_station(levels, "levels"), STATION).groupBy("item").agg(F.array_min(tried)["k"].alias("k"))
    shares = F.array(*[F.lit(share) for share in SHARES])
    chosen = levels.join(F.broadcast(best), "item")  # six rows
    return chosen.select("item", STATION, F.get(shares, F.col("k")).alias("share"), F.get("levels", F.col("k")).alias("level"))


def every_hour(hours: DataFrame) -> DataFrame:
    """The hours from each station's first to its last row; those without a row have no values."""
    following = F.lead("hour").over(Window.partitionBy(STATION).orderBy("hour"))
    silent = F.sequence(F.col("hour"), F.coalesce(F.col("next") - 1, F.col("hour")))
    rows = hours.withColumn("next", following).withColumn("at", F.explode(silent))
    return rows.select(STATION, F.col("at").alias("hour"), *[F.when(F.col("at") == F.col("hour"), F.col(c)).alias(c) for c in _COLUMNS])


def completed_series(quality: DataFrame) -> DataFrame:
    """item, station, hour, value and ``estimated``: the known hourly means and estimates for the gaps between them.

    A station without any value of an item takes the mean of the others.  The long series, six
    rows per station hour, is never stored or shuffled: only the hourly means are, by station.
    """
    checkpoint_dir(quality.sparkSession)
    stored = stored_hours(quality)
    hours, network = spread(stored, STATION), network_hours(stored)
    levels = _by_station(station_levels(beside_others(hours, network)), "share", "level")
    own = F.try_element_at("of_item", F.col("item"))
    follows = own["share"] * F.col("others") + own["level"]
    return beside_others(every_hour(hours), network).join(levels, STATION, "left").select(
        "item",
        STATION,
        hour_from_index(F.col("hour")).alias("hour"),
        F.coalesce("value", follows, "others").alias("value"),
        F.col("value").isNull().alias("estimated"),
    )
