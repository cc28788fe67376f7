"""Map jobs: station points, colour-graded station means and the layers the map notebooks draw."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sensorstats.columns import ITEMS
from sensorstats.operators import maps as ops
from sensorstats.operators.neighbours import EARTH_RADIUS_KM
from sensorstats.plans import inputs
from sensorstats.operators.profiles import station_all_time
from sensorstats.plans.profiles import STATION_MEAN_LOCATED_SQL
from sensorstats.session import fresh_output_dir
from sensorstats.sources import tables
from sensorstats.sources.csv_files import read_result_csv, write_single_csv

LOCATED_MEANS_SCHEMA = "station bigint, latitude double, longitude double, " + ", ".join(
    f"avg_{c} double" for _, c in ITEMS
)


def station_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """One EPSG:4326 point per station position, with its WKT and the period it was used."""
    return ops.station_points(tables.readings(spark, data_dir))


def _located_means(spark: SparkSession, data_dir: str, bands) -> DataFrame:
    return station_all_time(inputs.quality(spark, data_dir, bands), located=True)


def graded_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each station position's mean of each item placed in its band, with the blended map colour."""
    bands = inputs.bands(spark, data_dir)
    return ops.graded_level(_located_means(spark, data_dir, bands), bands)


def station_map_layers(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write located station means as one headerless CSV; return graded colours and points per item.

    The layers are computed from the written file, so the readings are scanned once.
    """
    bands = inputs.bands(spark, data_dir)
    path = out_dir or fresh_output_dir(spark, "station-means-located")
    write_single_csv(_located_means(spark, data_dir, bands), path)
    located = read_result_csv(spark, path, LOCATED_MEANS_SCHEMA)
    return ops.with_points(ops.graded_level(located, bands))


def pollution_map_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Station means spread over a grid of a twentieth of a degree, to draw each item as a surface instead of dots."""
    bands = inputs.bands(spark, data_dir)
    return ops.map_grid(_located_means(spark, data_dir, bands), bands)


# SQL (DuckDB) of the expected rows: band, position and blended colour per station position and item.
def _graded_sql(means: str = STATION_MEAN_LOCATED_SQL) -> str:
    from sensorstats.columns import LEVEL_COLORS

    colors = LEVEL_COLORS
    parts = []
    for label, c in ITEMS:
        parts.append(
            f"SELECT station, latitude, longitude, '{label}' AS item, avg_{c} AS mean, "
            f"(SELECT good FROM bands WHERE item = '{label}') AS b0, (SELECT normal FROM bands WHERE item = '{label}') "
            f"AS b1, (SELECT bad FROM bands WHERE item = '{label}') AS b2, "
            f"(SELECT very_bad FROM bands WHERE item = '{label}') AS b3 FROM means"
        )
    band = "CASE WHEN mean < b0 THEN 0 WHEN mean < b1 THEN 1 WHEN mean < b2 THEN 2 WHEN mean < b3 THEN 3 END"
    lo = "CASE band WHEN 0 THEN 0.0 WHEN 1 THEN b0 WHEN 2 THEN b1 WHEN 3 THEN b2 END"
    hi = "CASE band WHEN 0 THEN b0 WHEN 1 THEN b1 WHEN 2 THEN b2 WHEN 3 THEN b3 END"

    def channel(k: int) -> str:
        here = " ".join(f"WHEN {i} THEN {colors[i][k]}" for i in range(4))
        nxt = " ".join(f"WHEN {i} THEN {colors[min(i + 1, 3)][k]}" for i in range(4))
        return f"(1 - position) * (CASE band {here} END) + position * (CASE band {nxt} END)"

    return (
        f"WITH means AS ({means}),\n"
        "bands AS (SELECT upper(replace(upper(item_name), 'PM2.5', 'PM2_5')) AS item, good, normal, bad, very_bad "
        "FROM item_info),\n"
        f"long AS ({' UNION ALL '.join(parts)}),\n"
        f"banded AS (SELECT *, {band} AS band FROM long),\n"
        f"placed AS (SELECT *, (mean - ({lo})) / (({hi}) - ({lo})) AS position FROM banded)\n"
        f"SELECT station, latitude, longitude, item, mean, band, position, {channel(0)} AS r, {channel(1)} AS g, "
        f"{channel(2)} AS b FROM placed"
    )


GRADED_LEVEL_SQL = _graded_sql()
STATION_MAP_LAYERS_SQL = (
    "WITH graded AS (" + GRADED_LEVEL_SQL + ")\nSELECT *, longitude AS x, latitude AS y, 4326 AS srid FROM graded"
)



def _map_grid_sql() -> str:
    """Every grid latitude near a station with every grid longitude, graded like stations."""
    away = (
        f"{2 * EARTH_RADIUS_KM} * asin(sqrt(least(1, pow(sin(radians(y / 20 - latitude) / 2), 2) + "
        "pow(sin(radians(x / 20 - longitude) / 2), 2) * cos(radians(latitude)) * cos(radians(y / 20)))))"
    )
    near = (
        f"WITH located AS ({STATION_MEAN_LOCATED_SQL}),\n"
        "rows AS (SELECT located.*, y FROM located JOIN range(-1800, 1801) AS r(y) ON abs(y / 20 - latitude) < 0.5 "
        "WHERE station IS NOT NULL AND longitude IS NOT NULL),\n"
        f"reached AS (SELECT *, {away} AS km FROM rows, range(-3600, 3600) AS r(x)),\n"
        "near AS (SELECT *, 1 / pow(greatest(km, 1), 2) AS w FROM reached WHERE km <= 50)"
    )
    spread = ", ".join(f"sum(avg_{c} * w) / sum(w) FILTER (avg_{c} IS NOT NULL) AS avg_{c}" for _, c in ITEMS)
    points = f"SELECT y AS station, y / 20 AS latitude, x / 20 AS longitude, {spread} FROM near GROUP BY y, x"
    sources = " UNION ALL ".join(f"SELECT '{label}' AS item, y, x, count(avg_{c}) AS sources FROM near GROUP BY y, x" for label, c in ITEMS)
    return (
        f"{near},\ngraded AS ({_graded_sql(points)}),\nsources AS ({sources})\n"
        "SELECT item, CAST(y AS INTEGER) AS lat_step, CAST(x AS INTEGER) AS lon_step, latitude, longitude, sources, mean AS value, band, r, g, b "
        "FROM graded JOIN sources USING (item) WHERE y = station AND x = round(longitude * 20) AND sources > 0"
    )


POLLUTION_MAP_GRID_SQL = _map_grid_sql()
