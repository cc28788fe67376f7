"""Column expressions built only from Spark's own functions (no Python UDFs)."""

from sensorstats.functions.calendar import (
    calendar_date,
    calendar_year,
    clock_hour,
    day_of_year,
    hour_from_index,
    hour_index,
    hour_of_day,
    hours_in_month,
    iso_week,
    iso_year,
    year_range,
)
from sensorstats.functions.levels import band_position, level_of, masked_value
from sensorstats.functions.maps import compass_sector, graded_color, level_color, point_columns, point_wkt
from sensorstats.functions.text import (
    normalize_address,
    normalize_item_name,
    parse_decimal,
    parse_integer,
    parse_local_time,
    strip_one_cr,
)

__all__ = [
    "band_position",
    "calendar_date",
    "calendar_year",
    "clock_hour",
    "compass_sector",
    "day_of_year",
    "graded_color",
    "hour_from_index",
    "hour_index",
    "hour_of_day",
    "hours_in_month",
    "iso_week",
    "iso_year",
    "level_color",
    "level_of",
    "masked_value",
    "normalize_address",
    "normalize_item_name",
    "parse_decimal",
    "parse_integer",
    "parse_local_time",
    "point_columns",
    "point_wkt",
    "strip_one_cr",
    "year_range",
]
