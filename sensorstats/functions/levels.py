"""Quality-level expressions.

A value v gets level 0 if v < good, 1 if v < normal, 2 if v < bad, 3 if
v < very_bad and 4 otherwise; a value on a bound therefore takes the higher
level.  NULL stays NULL.  NaN is below no bound, so it lands in level 4, which
is what marks instrument faults.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

MASKED_LEVEL = 4


def level_of(value: Column, bounds: Sequence[float]) -> Column:
    """Quality level 0-4 of ``value`` for the four ascending upper bounds."""
    good, normal, bad, very_bad = (float(b) for b in bounds)
    return (
        F.when(value.isNull(), F.lit(None))
        .when(value < F.lit(good), F.lit(0))
        .when(value < F.lit(normal), F.lit(1))
        .when(value < F.lit(bad), F.lit(2))
        .when(value < F.lit(very_bad), F.lit(3))
        .otherwise(F.lit(MASKED_LEVEL))
        .cast("int")
    )


def masked_value(value: Column, level: Column) -> Column:
    """The value, or NULL where its level is 4; the level itself is left alone."""
    return F.when(level == F.lit(MASKED_LEVEL), F.lit(None).cast("double")).otherwise(value)


def band_position(value: Column, bounds: Sequence[float]) -> tuple[Column, Column, Column, Column]:
    """Band index, band start and band end of ``value``, plus its fraction within the band.

    The band is the first i with value < bound_i; band 0 starts at 0 so negative
    values extrapolate below it.  Values at or above the top bound, NaN and NULL
    get NULL everywhere.
    """
    b = [float(x) for x in bounds]
    starts = [0.0] + b[:-1]
    band = F.lit(None).cast("int")
    lo = F.lit(None).cast("double")
    hi = F.lit(None).cast("double")
    # Built from the top band down so the first matching band wins.
    for i in reversed(range(len(b))):
        cond = value < F.lit(b[i])
        band = F.when(cond, F.lit(i)).otherwise(band)
        lo = F.when(cond, F.lit(starts[i])).otherwise(lo)
        hi = F.when(cond, F.lit(b[i])).otherwise(hi)
    position = (value - lo) / (hi - lo)
    return band, lo, hi, position
