"""Each station site next to its nearest neighbour that was active at the same time.

Sites are points on the unit sphere, sorted into cubic cells.  A site meets the sites of
its own and the 26 surrounding cells; a neighbour found within one cell width is the
nearest one.  Sites without such a neighbour try again with cells four times as wide, so
most sites are compared with few others, whatever their number.
"""

from __future__ import annotations

from math import asin, sqrt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorstats.columns import LATITUDE, LONGITUDE, STATION, TIME
from sensorstats.functions.calendar import hour_index
from sensorstats.session import checkpoint_dir

EARTH_RADIUS_KM = 6371.0
SITE = (STATION, LATITUDE, LONGITUDE)


def distance_km(lat_1: Column, lon_1: Column, lat_2: Column, lon_2: Column) -> Column:
    """Great-circle distance between two positions in degrees."""
    north = F.pow(F.sin(F.radians(lat_2 - lat_1) / 2), 2)
    east = F.pow(F.sin(F.radians(lon_2 - lon_1) / 2), 2) * F.cos(F.radians(lat_1)) * F.cos(F.radians(lat_2))
    return 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.least(north + east, F.lit(1.0))))


def active_sites(quality: DataFrame) -> DataFrame:
    """Distinct station positions with their first and last report."""
    located = quality.dropna(subset=list(SITE))
    return located.groupBy(*SITE).agg(F.min(TIME).alias("first_at"), F.max(TIME).alias("last_at"))


def nearest_neighbours(sites: DataFrame) -> DataFrame:
    """Every site with the nearest site of another station whose active time overlaps its own.

    Ties go to the lowest station, then latitude, then longitude.
    """
    spark = sites.sparkSession
    checkpoint_dir(spark)
    lat, lon = F.radians(LATITUDE), F.radians(LONGITUDE)
    points = sites.withColumns({"x": F.cos(lat) * F.cos(lon), "y": F.cos(lat) * F.sin(lon), "z": F.sin(lat)}).checkpoint()
    extent = points.agg(F.count(F.lit(1)), *[F.max(c) - F.min(c) for c in "xyz"]).first()
    width = max(1e-6, max(x or 0.0 for x in extent[1:]) / sqrt(max(1, extent[0])))
    others = points.select(*[F.col(c).alias(f"other_{c}") for c in points.columns])
    open_, found = points, []
    while True:
        left, right = open_, others
        for c in "xyz":
            cell = F.floor(F.col(c) / width)
            left = left.withColumn(f"cell_{c}", F.explode(F.array(cell - 1, cell, cell + 1)))
            right = right.withColumn(f"cell_{c}", F.floor(F.col(f"other_{c}") / width))
        met = left.join(right, ["cell_x", "cell_y", "cell_z"]).filter(
            "station <> other_station AND first_at <= other_last_at AND other_first_at <= last_at"
        )
        km = distance_km(F.col(LATITUDE), F.col(LONGITUDE), F.col("other_latitude"), F.col("other_longitude"))
        best = F.min(F.struct(km.alias("distance_km"), "other_station", "other_latitude", "other_longitude")).alias("best")
        nearest = open_.join(met.groupBy(*SITE).agg(best), list(SITE), "left").checkpoint()
        # farther sites may lie outside the cells, unless those hold the whole sphere
        sure = 2 * EARTH_RADIUS_KM * asin(min(1.0, width / 2)) * (1 - 1e-9) if width < 2 else float("inf")
        found.append(nearest.filter(F.col("best.distance_km") <= sure))
        open_ = nearest.filter(F.coalesce(F.col("best.distance_km") > sure, F.lit(True))).drop("best")
        if width >= 2 or open_.isEmpty():
            break
        width *= 4
    every = found[0]
    for more in found[1:]:
        every = every.unionByName(more)
    return every.select(
        *SITE,
        F.col("best.other_station").alias("neighbour"),
        F.col("best.other_latitude").alias("neighbour_latitude"),
        F.col("best.other_longitude").alias("neighbour_longitude"),
        F.col("best.distance_km").alias("distance_km"),
    )


def compared_with_neighbours(quality: DataFrame, column: str = "pm10") -> DataFrame:
    """How each site's hourly means of ``column`` differ from its neighbour's in the hours both have."""
    pairs = nearest_neighbours(active_sites(quality))
    hours = quality.dropna(subset=[*SITE, column]).groupBy(*SITE, hour_index(F.col(TIME)).alias("hour")).agg(F.avg(column).alias("own"))
    near = hours.select(
        F.col(STATION).alias("neighbour"),
        F.col(LATITUDE).alias("neighbour_latitude"),
        F.col(LONGITUDE).alias("neighbour_longitude"),
        "hour",
        F.col("own").alias("other"),
    )
    neighbour = ["neighbour", "neighbour_latitude", "neighbour_longitude"]
    shared = pairs.join(hours, list(SITE)).join(near, [*neighbour, "hour"])
    varies = (F.min("own") < F.max("own")) & (F.min("other") < F.max("other"))
    spread = F.nullif(F.stddev_pop("own") * F.stddev_pop("other"), F.lit(0.0))
    compared = shared.groupBy(*SITE).agg(
        F.count(F.lit(1)).alias("shared"),
        F.avg(F.col("own") - F.col("other")).alias("mean_difference"),
        F.when(varies, F.covar_pop("own", "other") / spread).alias("correlation"),
    )
    return pairs.join(compared, list(SITE), "left").select(
        *SITE, *neighbour, "distance_km", F.coalesce("shared", F.lit(0)).cast("bigint").alias("shared_hours"), "mean_difference", "correlation"
    )
