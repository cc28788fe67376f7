"""Sources and sinks: stored tables, the band table, landed CSV lines, CSV exports."""

from sensorstats.sources.bands import BandTableError, Bands, bands_frame, item_names, load_bands, threshold_table
from sensorstats.sources.landed_lines import (
    classify_measurement_lines,
    classify_wind_lines,
    date_text_parses,
    measurement_rejects,
    parsed_measurements,
    parsed_wind,
    skip_header,
    wind_rejects,
)
from sensorstats.sources.tables import item_info, raw_lines, read_table, readings, wind

__all__ = [
    "BandTableError",
    "Bands",
    "bands_frame",
    "classify_measurement_lines",
    "classify_wind_lines",
    "date_text_parses",
    "item_info",
    "item_names",
    "load_bands",
    "measurement_rejects",
    "parsed_measurements",
    "parsed_wind",
    "raw_lines",
    "read_table",
    "readings",
    "skip_header",
    "threshold_table",
    "wind",
    "wind_rejects",
]
