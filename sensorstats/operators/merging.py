"""Keyed replacement: newly landed rows take the place of stored rows with the same key.

Most stored rows share no key with a landed row and stay where they are.  To find
them, every landed key sets one bit of a small table, at a place given by its hash, and
Spark sends that table to every task.  Only stored rows whose bit is set are compared
with the landed keys themselves, so few rows are shuffled that need not be replaced.

The last landed row of a key is found by an aggregate that combines before the shuffle,
so a key that was delivered many times does not gather in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The bits lie in words of 64 (2^6), and 512 (2^9) words make a row of 4 KB.
_WORDS_PER_ROW = 512
_BITS_PER_ROW = 64 * _WORDS_PER_ROW
# With 8 bits for every landed row, about one in nine of the other stored rows is compared too.
_BITS_PER_KEY = 8
# At most 64 MB are sent to a task; beyond that more rows are compared, and none is missed.
_MOST_ROWS = 16_384


def last_of_each_key(landed: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """The last row of every key by ``order``; rows whose key holds a NULL match nothing and all stay."""
    whole = F.forall(F.array(*[F.col(k).isNull() for k in keys]), lambda missing: ~missing)
    last = landed.filter(whole).groupBy(*keys).agg(F.max_by(F.struct(*landed.columns), F.struct(*order)).alias("row"))
    return last.select("row.*").unionByName(landed.filter(~whole))


def _landed_bits(places: DataFrame, rows: int) -> DataFrame:
    """``rows`` rows of bits, those at the given ``_place`` set: the row's number ``_row`` and its words ``_words``."""
    bit = F.expr("shiftleft(1L, cast(_place & 63 as int))")
    landed = places.select(F.shiftright("_place", 6).alias("word"), bit.alias("bits"))
    empty = places.sparkSession.range(rows * _WORDS_PER_ROW).select(F.col("id").alias("word"), F.lit(0).cast("bigint").alias("bits"))
    words = landed.unionByName(empty).groupBy("word").agg(F.bit_or("bits").alias("bits"))
    in_order = F.sort_array(F.collect_list(F.struct("word", "bits")))
    return words.groupBy(F.shiftright("word", 9).alias("_row")).agg(in_order["bits"].alias("_words"))


def unreplaced_rows(stored: DataFrame, landed: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Stored rows that share no key with a landed row."""
    rows = min(_MOST_ROWS, landed.count() * _BITS_PER_KEY // _BITS_PER_ROW + 1)
    # equal keys have equal hashes only if their types are equal too
    common = stored.select(*keys).unionByName(landed.select(*keys)).schema
    place = F.pmod(F.xxhash64(*[F.col(k.name).cast(k.dataType) for k in common]), F.lit(rows * _BITS_PER_ROW))
    stored_places, landed_places = stored.withColumn("_place", place), landed.select(*keys, place.alias("_place"))

    row = F.shiftright("_place", 15)
    met = stored_places.join(F.broadcast(_landed_bits(landed_places, rows)), row == F.col("_row"))
    is_set = F.getbit(F.get("_words", F.shiftright("_place", 6) % _WORDS_PER_ROW), F.col("_place") % 64) == 1
    # _row, which only the bits have, keeps Spark from comparing the keys before it has tested the bits
    landed_keys = landed_places.select(*keys, row.alias("_row")).distinct()
    compared = met.filter(is_set).select(*stored.columns, "_row").join(landed_keys, [*keys, "_row"], "left_anti")
    return met.filter(~is_set).select(*stored.columns).unionByName(compared.select(*stored.columns))


def merged_rows(stored: DataFrame, landed: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Stored rows that no landed row replaces, unchanged, and the last landed row of every key.

    Merging the same landed rows into the result again gives the same rows.
    """
    last = last_of_each_key(landed, keys, order).select(*stored.columns)
    return unreplaced_rows(stored, landed, keys).unionByName(last)
