"""Names and fixed values shared by every job.

A reading row carries a timestamp, a station code, its address and position,
and one concentration column per pollutant ("item").  Items are always
handled in the order below, which is also the column order of every export.
"""

from __future__ import annotations

# The six pollutants: (label used in results, column name in the readings table).
ITEMS: tuple[tuple[str, str], ...] = (
    ("SO2", "so2"),
    ("NO2", "no2"),
    ("O3", "o3"),
    ("CO", "co"),
    ("PM10", "pm10"),
    ("PM2_5", "pm2_5"),
)
ITEM_LABELS: tuple[str, ...] = tuple(label for label, _ in ITEMS)
ITEM_COLUMNS: tuple[str, ...] = tuple(column for _, column in ITEMS)
ITEM_ORDER: dict[str, int] = {label: i for i, label in enumerate(ITEM_LABELS)}

TIME = "measured_at"
STATION = "station"
ADDRESS = "address"
LATITUDE = "latitude"
LONGITUDE = "longitude"

READING_COLUMNS: tuple[str, ...] = (TIME, STATION, ADDRESS, LATITUDE, LONGITUDE) + ITEM_COLUMNS
# Numeric reading columns in which the sentinel marks a missing value.
SENTINEL_COLUMNS: tuple[str, ...] = (STATION, LATITUDE, LONGITUDE) + ITEM_COLUMNS
MISSING_SENTINEL = -1

LEVEL_SUFFIX = "_quality"
LEVEL_COLUMNS: tuple[str, ...] = tuple(c + LEVEL_SUFFIX for c in ITEM_COLUMNS)
QUALITY_COLUMNS: tuple[str, ...] = READING_COLUMNS + LEVEL_COLUMNS

BOUND_COLUMNS: tuple[str, ...] = ("good", "normal", "bad", "very_bad")

WIND_NUMERIC_COLUMNS: tuple[str, ...] = (
    "avg_wind_dir",
    "avg_inst_wind_speed",
    "max_wind_angle",
    "max_wind_speed",
)
WIND_SPEED = "avg_inst_wind_speed"
WIND_DIRECTION = "avg_wind_dir"
HOURLY_PERIOD = "H"

# Map colours of quality levels 0-3 as (r, g, b): blue, green, amber, red.
LEVEL_COLORS: tuple[tuple[float, float, float], ...] = (
    (0.0, 0.0, 1.0),
    (0.0, 0.8, 0.0),
    (1.0, 0.8, 0.0),
    (1.0, 0.0, 0.0),
)

# Spatial reference of station points: WGS84 longitude/latitude degrees.
WGS84_SRID = 4326

# Default band table (exclusive upper bounds of levels 0-3), used when no
# band table is supplied: item -> (good, normal, bad, very_bad).
DEFAULT_BOUNDS: dict[str, tuple[float, float, float, float]] = {
    "SO2": (0.02, 0.05, 0.15, 1.0),
    "NO2": (0.03, 0.06, 0.2, 2.0),
    "O3": (0.03, 0.09, 0.15, 0.5),
    "CO": (2.0, 9.0, 15.0, 50.0),
    "PM10": (30.0, 80.0, 150.0, 600.0),
    "PM2_5": (15.0, 35.0, 75.0, 500.0),
}

# Headers of the landed CSV files, fields by position.
MEASUREMENT_FIELDS = 11
WIND_FIELDS = 7
MEASUREMENT_PREFIX = "landing/measurement_"
WIND_PREFIX = "landing/wind_"
