"""Small helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorstats.session import fresh_output_dir

#: Characters that separate words: space, tab, line feed, vertical tab, form feed, carriage return.
SPACES = " \t\n\x0b\f\r"
WORD = r"[^\x20\x09-\x0D]+"
SPACE_RUN = r"[\x20\x09-\x0D]+"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` evaluated once per row, however often the body uses it."""
    return F.transform(F.array(value), body)[0]


def whole_text(column: str = "text") -> Column:
    """The text, with a missing text as the empty one."""
    return F.coalesce(F.col(column), F.lit(""))


def key_of(column: str) -> Column:
    """A join key for a nullable string column: NULL becomes a value of its own."""
    return F.coalesce(F.concat(F.lit("="), F.col(column)), F.lit(""))


def written(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as a table in the session's shared folder and read it back.

    Later steps then start from durable files: a lost executor costs a reread,
    not a recomputation of everything before.
    """
    path = fresh_output_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
