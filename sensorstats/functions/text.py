"""String expressions: address and item-name normalisation, strict field parsing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted shapes of landed text fields.
DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}(:[0-9]{2})?\z"
INTEGER_PATTERN = r"^[+-]?[0-9]+\z"
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def normalize_address(address: Column) -> Column:
    """Turn every comma into a semicolon so the address is safe in comma-separated exports."""
    return F.translate(address, ",", ";")


def normalize_item_name(name: Column) -> Column:
    """Band-table item name as used by reading columns: the literal text 'PM2.5' becomes 'PM2_5'."""
    return F.replace(name, F.lit("PM2.5"), F.lit("PM2_5"))


def strip_one_cr(line: Column) -> Column:
    """Remove one trailing carriage return, as left by files with CRLF line ends."""
    return F.when(line.endswith("\r"), line.substr(F.lit(1), F.length(line) - F.lit(1))).otherwise(line)


def parse_local_time(text: Column) -> Column:
    """'yyyy-MM-dd HH:mm' or 'yyyy-MM-dd HH:mm:ss' as a zone-free timestamp, NULL if invalid.

    The text must have exactly that shape and name a real calendar time
    (no 30 February, no hour 24); anything else gives NULL.
    """
    shaped = text.rlike(DATE_PATTERN)
    seconds = F.when(F.length(text) == F.lit(19), F.substring(text, 18, 2)).otherwise(F.lit("0"))
    # make_timestamp reads second 60 as the next minute; a real clock time stops at 59.
    real_second = seconds.cast("int") < F.lit(60)
    ts = F.try_make_timestamp_ntz(
        F.substring(text, 1, 4).cast("int"),
        F.substring(text, 6, 2).cast("int"),
        F.substring(text, 9, 2).cast("int"),
        F.substring(text, 12, 2).cast("int"),
        F.substring(text, 15, 2).cast("int"),
        seconds.cast("decimal(8,6)"),
    )
    return F.when(shaped & real_second, ts)


def parse_integer(text: Column, type_name: str = "bigint") -> Column:
    """Strict integer: optional sign and digits only, no spaces; NULL otherwise or on overflow."""
    return F.when(text.rlike(INTEGER_PATTERN), text.try_cast(type_name))


def parse_decimal(text: Column) -> Column:
    """Strict decimal number (optional exponent), no spaces, no NaN or infinity; NULL otherwise."""
    return F.when(text.rlike(DECIMAL_PATTERN), text.try_cast("double"))
