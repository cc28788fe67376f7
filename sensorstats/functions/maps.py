"""Map expressions: level colours, colour grading within a band, station points."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from sensorstats.columns import LEVEL_COLORS, WGS84_SRID
from sensorstats.functions.levels import band_position


def level_color(level: Column) -> tuple[Column, Column, Column]:
    """(r, g, b) of quality levels 0-3; NULL for any other level."""
    channels = []
    for channel in range(3):
        expr = F.lit(None).cast("double")
        for lvl, rgb in enumerate(LEVEL_COLORS):
            expr = F.when(level == F.lit(lvl), F.lit(float(rgb[channel]))).otherwise(expr)
        channels.append(expr)
    return channels[0], channels[1], channels[2]


def graded_color(value: Column, bounds: Sequence[float]) -> dict[str, Column]:
    """Band, position within it and a colour blended between the band's colour and the next.

    With p the position of ``value`` in band i, the colour is
    (1 - p) * C[i] + p * C[min(i + 1, 3)]; the top band is flat red.
    """
    band, _, _, position = band_position(value, bounds)
    out = {"band": band, "position": position}
    for channel, name in enumerate(("r", "g", "b")):
        here = F.lit(None).cast("double")
        nxt = F.lit(None).cast("double")
        for i, rgb in enumerate(LEVEL_COLORS):
            following = LEVEL_COLORS[min(i + 1, len(LEVEL_COLORS) - 1)]
            here = F.when(band == F.lit(i), F.lit(float(rgb[channel]))).otherwise(here)
            nxt = F.when(band == F.lit(i), F.lit(float(following[channel]))).otherwise(nxt)
        out[name] = (F.lit(1.0) - position) * here + position * nxt
    return out


def point_wkt(x: Column, y: Column) -> Column:
    """Well-known text 'POINT (x y)' with each number in Spark's round-trip decimal form."""
    return F.concat(F.lit("POINT ("), x.cast("string"), F.lit(" "), y.cast("string"), F.lit(")"))


def point_columns(longitude: Column, latitude: Column) -> dict[str, Column]:
    """x (longitude), y (latitude) and the spatial reference id of station points."""
    return {"x": longitude, "y": latitude, "srid": F.lit(WGS84_SRID).cast("int")}


def compass_sector(direction: Column) -> Column:
    """Eight 45-degree sectors, 0 = north (337.5-22.5), 2 = east, 4 = south, 6 = west."""
    return F.floor(F.pmod(direction.cast("double") + F.lit(22.5), F.lit(360.0)) / F.lit(45.0)).cast("int")
