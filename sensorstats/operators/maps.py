"""Map layers: station points and colour-graded station means.

The drawing itself stays with the plotting code; these operators compute the
tables it reads, on Spark.
"""

from __future__ import annotations

from math import degrees, pi

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorstats.columns import ITEMS, LATITUDE, LONGITUDE, STATION
from sensorstats.functions.maps import graded_color, point_columns, point_wkt
from sensorstats.operators.monitoring import station_positions
from sensorstats.operators.neighbours import EARTH_RADIUS_KM, distance_km
from sensorstats.sources.bands import Bands


def station_points(readings: DataFrame) -> DataFrame:
    """One EPSG:4326 point per station position with the period it was used."""
    positions = station_positions(readings)
    point = point_columns(F.col(LONGITUDE), F.col(LATITUDE))
    return positions.select(
        STATION,
        LATITUDE,
        LONGITUDE,
        *[expr.alias(name) for name, expr in point.items()],
        point_wkt(F.col(LONGITUDE), F.col(LATITUDE)).alias("wkt"),
        "first_at",
        "last_at",
    )


def graded_level(located_means: DataFrame, bands: Bands) -> DataFrame:
    """Per station position and item: the mean, its band, position in the band and blended colour."""
    long = located_means.select(
        STATION,
        LATITUDE,
        LONGITUDE,
        F.inline(
            F.array(
                *[F.struct(F.lit(label).alias("item"), F.col(f"avg_{column}").alias("mean")) for label, column in ITEMS]
            )
        ),
    )
    graded = {name: F.lit(None) for name in ("band", "position", "r", "g", "b")}
    for label, _ in ITEMS:
        per_item = graded_color(F.col("mean"), bands[label])
        is_item = F.col("item") == F.lit(label)
        graded = {name: F.when(is_item, per_item[name]).otherwise(graded[name]) for name in graded}
    return long.select(
        STATION,
        LATITUDE,
        LONGITUDE,
        "item",
        "mean",
        graded["band"].cast("int").alias("band"),
        *[graded[name].cast("double").alias(name) for name in ("position", "r", "g", "b")],
    )


def with_points(df: DataFrame) -> DataFrame:
    """Add x (longitude), y (latitude) and srid columns."""
    return df.withColumns(point_columns(F.col(LONGITUDE), F.col(LATITUDE)))


def map_grid(located_means: DataFrame, bands: Bands, radius_km: float = 50.0, points_per_degree: int = 20) -> DataFrame:
    """Station means spread over a regular grid: one row per item and grid point with a station within ``radius_km``.

    A point's value is the mean of those stations' means, weighted by the inverse square of
    their distance (at least 1 km), with the map colour of that value.  Each station writes
    to the points around it, and these are added up, so no station meets a point out of reach.
    """
    n, sites = points_per_degree, located_means.dropna(subset=[STATION, LATITUDE, LONGITUDE])
    reach = radius_km / EARTH_RADIUS_KM + 1e-9  # as an angle
    south, north = (F.col(LATITUDE) - degrees(reach)) * n, (F.col(LATITUDE) + degrees(reach)) * n
    rows = F.sequence(F.greatest(F.ceil(south), F.lit(-90 * n)).cast("int"), F.least(F.floor(north), F.lit(90 * n)).cast("int"))
    near = sites.filter(F.abs(LATITUDE) <= 90).withColumn("lat_step", F.explode(rows))
    # the farthest meridian within reach; near a pole all of them are
    aside = F.sin(F.lit(reach)) / F.cos(F.radians(LATITUDE))
    width = F.when((F.abs(F.radians(LATITUDE)) + reach < pi / 2) & (aside < 1), F.degrees(F.asin(aside))).otherwise(180.0)
    first = F.ceil((F.col(LONGITUDE) - width) * n - 1e-6)
    last = F.least(F.floor((F.col(LONGITUDE) + width) * n + 1e-6), first + 360 * n - 1)
    near = near.withColumn("lon_step", F.explode(F.sequence(first, last)))
    near = near.withColumn("lon_step", (F.pmod(F.col("lon_step") + 180 * n, F.lit(360 * n)) - 180 * n).cast("int"))
    km = distance_km(F.col(LATITUDE), F.col(LONGITUDE), F.col("lat_step") / n, F.col("lon_step") / n)
    near = near.withColumn("km", km).filter(F.col("km") <= radius_km)
    weight = 1 / F.pow(F.greatest("km", F.lit(1.0)), 2)
    items = []
    for label, column in ITEMS:
        mean = F.col(f"avg_{column}")
        weighted = F.sum(weight * mean) / F.sum(F.when(mean.isNotNull(), weight))
        value = F.greatest(F.min(mean), F.least(F.max(mean), weighted))  # rounding must not leave the sources' range
        items.append(F.struct(F.lit(label).alias("item"), F.count(mean).alias("sources"), value.alias("value")))
    points = near.groupBy("lat_step", "lon_step").agg(F.array(*items).alias("items"))
    long = points.select("lat_step", "lon_step", F.inline("items")).filter("sources > 0")
    colors = {name: F.lit(None) for name in ("band", "r", "g", "b")}
    for label, _ in ITEMS:
        graded = graded_color(F.col("value"), bands[label])
        colors = {name: F.when(F.col("item") == label, graded[name]).otherwise(other) for name, other in colors.items()}
    return long.select(
        "item",
        "lat_step",
        "lon_step",
        (F.col("lat_step") / n).alias(LATITUDE),
        (F.col("lon_step") / n).alias(LONGITUDE),
        "sources",
        "value",
        colors.pop("band").cast("int").alias("band"),
        *[color.cast("double").alias(name) for name, color in colors.items()],
    )
