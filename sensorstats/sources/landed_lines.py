"""Parsing of landed CSV lines into typed rows, with a quarantine for bad lines.

Landed files arrive as rows of (file_name, line_no, line).  Line 1 of every
file is its header.  Each data line is split and typed with Spark expressions
only, so parsing runs inside whole-stage code generation on every executor;
a line that fails any rule keeps its original text and gets a reason label
instead of stopping the job.

Measurement lines: 11 fields split on commas outside double quotes; a quoted
field loses its quotes and its inner commas become semicolons.
Wind lines: 7 plain comma-separated fields.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorstats.columns import (
    ITEM_COLUMNS,
    MEASUREMENT_FIELDS,
    MEASUREMENT_PREFIX,
    WIND_FIELDS,
    WIND_PREFIX,
)
from sensorstats.functions.text import parse_decimal, parse_integer, parse_local_time, strip_one_cr

MEASUREMENT_COLUMNS = (
    "file_name",
    "line_no",
    "measured_at",
    "station",
    "address",
    "latitude",
    "longitude",
) + ITEM_COLUMNS
WIND_LINE_COLUMNS = (
    "file_name",
    "line_no",
    "measured_at",
    "measurement_period",
    "avg_wind_dir",
    "avg_inst_wind_speed",
    "max_wind_angle",
    "max_wind_speed",
)
REJECT_COLUMNS = ("file_name", "line_no", "line", "reason")


def skip_header(raw_lines: DataFrame) -> DataFrame:
    """All lines except line 1 of each file, whatever line 1 says."""
    return raw_lines.filter(F.col("line_no") != F.lit(1)).select("file_name", "line_no", "line")


def data_lines(raw_lines: DataFrame, prefix: str) -> DataFrame:
    """Non-empty data lines of files whose name starts with ``prefix``.

    Adds ``text``: the line without one trailing carriage return.
    """
    return (
        raw_lines.filter(F.col("file_name").startswith(prefix) & (F.col("line_no") > F.lit(1)))
        .withColumn("text", strip_one_cr(F.col("line")))
        .filter(F.col("text") != F.lit(""))
    )


def split_quoted(text: Column) -> Column:
    """Split on commas outside double quotes; quotes are dropped, inner commas become ';'.

    Splitting on the quote character leaves the quoted spans at odd positions,
    so only those have their commas replaced before the pieces are rejoined.
    A doubled quote inside a quoted field is dropped rather than kept as one quote.
    """
    pieces = F.split(text, '"', -1)
    unquoted = F.transform(
        pieces, lambda piece, i: F.when(i % 2 == 1, F.replace(piece, F.lit(","), F.lit(";"))).otherwise(piece)
    )
    return F.split(F.array_join(unquoted, ""), ",", -1)


def _field(fields: Column, i: int) -> Column:
    return F.get(fields, i)


def classify_measurement_lines(raw_lines: DataFrame) -> DataFrame:
    """Every non-empty measurement data line with its typed fields and a reject reason (NULL if it parses)."""
    lines = data_lines(raw_lines, MEASUREMENT_PREFIX).withColumn("fields", split_quoted(F.col("text")))
    fields = F.col("fields")
    typed = {
        "measured_at": parse_local_time(_field(fields, 0)),
        "station": parse_integer(_field(fields, 1)),
        "address": _field(fields, 2),
        "latitude": parse_decimal(_field(fields, 3)),
        "longitude": parse_decimal(_field(fields, 4)),
    }
    bad_item = F.lit(False)
    for i, column in enumerate(ITEM_COLUMNS):
        raw = _field(fields, 5 + i)
        value = F.when(raw == F.lit(""), F.lit(None).cast("double")).otherwise(parse_decimal(raw))
        typed[column] = value
        bad_item = bad_item | ((raw != F.lit("")) & value.isNull())
    out = lines.select("file_name", "line_no", "line", "fields", *[e.alias(n) for n, e in typed.items()])
    out = out.withColumn("_bad_item", bad_item)
    reason = (
        F.when(F.size("fields") != F.lit(MEASUREMENT_FIELDS), F.lit("field count"))
        .when(F.col("measured_at").isNull(), F.lit("bad date"))
        .when(F.col("station").isNull(), F.lit("non-integer station"))
        .when(F.col("latitude").isNull() | F.col("longitude").isNull(), F.lit("non-numeric coordinate"))
        .when(F.col("_bad_item"), F.lit("non-numeric item value"))
    )
    return out.withColumn("reason", reason).drop("fields", "_bad_item")


def parsed_measurements(raw_lines: DataFrame) -> DataFrame:
    """Typed readings from landed measurement lines that parse; -1 is kept as -1."""
    return classify_measurement_lines(raw_lines).filter(F.col("reason").isNull()).select(*MEASUREMENT_COLUMNS)


def measurement_rejects(raw_lines: DataFrame) -> DataFrame:
    """Landed measurement data lines that do not parse, with the original text and a reason."""
    return classify_measurement_lines(raw_lines).filter(F.col("reason").isNotNull()).select(*REJECT_COLUMNS)


def classify_wind_lines(raw_lines: DataFrame) -> DataFrame:
    """Every non-empty wind data line with typed fields and a reject reason (NULL if it parses)."""
    lines = data_lines(raw_lines, WIND_PREFIX).withColumn("fields", F.split(F.col("text"), ",", -1))
    fields = F.col("fields")
    speed_text = _field(fields, 4)
    typed = {
        "location": _field(fields, 0),
        "measured_at": parse_local_time(_field(fields, 1)),
        "measurement_period": _field(fields, 2),
        "avg_wind_dir": parse_integer(_field(fields, 3), "int"),
        "avg_inst_wind_speed": F.when(speed_text == F.lit(""), F.lit(None).cast("int")).otherwise(
            parse_integer(speed_text, "int")
        ),
        "max_wind_angle": parse_integer(_field(fields, 5), "int"),
        "max_wind_speed": parse_integer(_field(fields, 6), "int"),
    }
    out = lines.select("file_name", "line_no", "line", "fields", *[e.alias(n) for n, e in typed.items()])
    bad_speed = (speed_text != F.lit("")) & F.col("avg_inst_wind_speed").isNull()
    reason = (
        F.when(F.size("fields") != F.lit(WIND_FIELDS), F.lit("field count"))
        .when(F.col("measured_at").isNull(), F.lit("bad date"))
        .when(
            F.col("avg_wind_dir").isNull()
            | bad_speed
            | F.col("max_wind_angle").isNull()
            | F.col("max_wind_speed").isNull(),
            F.lit("non-integer wind field"),
        )
    )
    return out.withColumn("reason", reason).drop("fields")


def parsed_wind(raw_lines: DataFrame) -> DataFrame:
    """Typed wind rows from landed wind lines that parse; every period code is kept."""
    return classify_wind_lines(raw_lines).filter(F.col("reason").isNull()).select(*WIND_LINE_COLUMNS)


def wind_rejects(raw_lines: DataFrame) -> DataFrame:
    """Landed wind data lines that do not parse, with the original text and a reason."""
    return classify_wind_lines(raw_lines).filter(F.col("reason").isNotNull()).select(*REJECT_COLUMNS)


def date_text_parses(raw_lines: DataFrame) -> DataFrame:
    """Each distinct date text of measurement data lines, how it parses, and how many lines carry it."""
    lines = data_lines(raw_lines, MEASUREMENT_PREFIX)
    counted = lines.groupBy(F.substring_index(F.col("text"), ",", 1).alias("date_text")).agg(
        F.count(F.lit(1)).alias("lines")
    )
    return counted.select("date_text", parse_local_time(F.col("date_text")).alias("parsed"), "lines")
