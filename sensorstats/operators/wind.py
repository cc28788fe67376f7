"""Wind covariates: hourly filter, timestamp join, correlation and regression.

Readings and wind rows meet on the exact timestamp; location is ignored, so
one wind row serves every station and several wind rows at one time multiply
a reading.

No statistic needs the joined pairs themselves.  At one timestamp every reading
meets every wind row, so a pair's contribution depends only on per-timestamp
counts, means and squared deviations of either side.  Both sides are first
reduced to those (map-side partial aggregation shrinks the readings by roughly
the number of stations), the small tables are joined, and the contributions
added up.  Deviations are taken from means known beforehand, not from sums of
squares, which would cancel out for values that barely vary.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sensorstats.columns import HOURLY_PERIOD, ITEMS, QUALITY_COLUMNS, STATION, TIME, WIND_DIRECTION, WIND_NUMERIC_COLUMNS, WIND_SPEED
from sensorstats.functions.calendar import hour_index
from sensorstats.functions.maps import compass_sector
from sensorstats.operators.long_form import melt_items

NULL_MODES = ("zero", "drop")


def hourly_wind(wind: DataFrame) -> DataFrame:
    """Wind rows whose period code is exactly 'H'."""
    return wind.filter(F.col("measurement_period") == F.lit(HOURLY_PERIOD))


def join_wind(quality: DataFrame, hourly: DataFrame) -> DataFrame:
    """Every quality row paired with every hourly wind row of the same timestamp.

    A reading meets the list of its wind rows once and is repeated only afterwards, so its
    levels are worked out once and not for every pair.
    """
    return quality.join(wind_by_time(hourly), TIME, "inner").select(*QUALITY_COLUMNS, F.inline("winds"))


def wind_by_time(hourly: DataFrame) -> DataFrame:
    """One row per timestamp with ``winds``, the list of its wind rows."""
    return hourly.groupBy(TIME).agg(F.collect_list(F.struct("measurement_period", *WIND_NUMERIC_COLUMNS)).alias("winds"))


def wind_periods(hourly: DataFrame, max_age_hours: int) -> DataFrame:
    """For every time with a known wind speed: the mean speed, and until when it is the latest known one.

    A period ends before the next wind time, or after ``max_age_hours``.  One row for each
    clock hour it touches; there are about as many rows as hours, however many sites report.
    """
    if not 1 <= max_age_hours <= 24:
        raise ValueError("the greatest age of a wind report must be 1 to 24 hours")
    speeds = hourly.filter(F.col(WIND_SPEED).isNotNull()).groupBy(F.col(TIME).alias("wind_at")).agg(F.avg(WIND_SPEED).alias("wind_speed"))
    own_day = F.to_date("wind_at")
    # each time also joins the day before, whose last time it may follow
    days = speeds.withColumn("day", F.explode(F.array(own_day, F.date_sub(own_day, 1))))
    following = F.lead("wind_at").over(Window.partitionBy("day").orderBy("wind_at"))
    oldest = F.col("wind_at") + F.make_dt_interval(F.lit(0), F.lit(max_age_hours))
    periods = days.withColumn("next_at", following).filter(F.col("day") == own_day).withColumn("last_at", oldest)
    hours = F.sequence(hour_index(F.col("wind_at")), hour_index(F.least("next_at", "last_at")))
    return periods.select("wind_at", "wind_speed", "next_at", "last_at", F.explode(hours).alias("wind_hour"))


def wind_as_of(quality: DataFrame, hourly: DataFrame, max_age_hours: int = 3) -> DataFrame:
    """Every quality row with the latest wind time at most ``max_age_hours`` before it, and the mean speed then.

    At most one period holds a reading, so rows are neither lost nor multiplied.
    """
    periods, at = wind_periods(hourly, max_age_hours), F.col(TIME)
    holds = (hour_index(at) == F.col("wind_hour")) & (at >= F.col("wind_at")) & (at <= F.col("last_at"))
    holds = holds & (F.col("next_at").isNull() | (at < F.col("next_at")))
    rows = quality.select(TIME, STATION, *[c for _, c in ITEMS]).join(periods, holds, "left")
    return rows.select(TIME, STATION, *[c for _, c in ITEMS], "wind_at", "wind_speed")


def joined_export_rows(joined: DataFrame) -> DataFrame:
    """The joined rows narrowed to time, the six masked items and mean wind speed."""
    return joined.select(TIME, *[c for _, c in ITEMS], WIND_SPEED)


def _moments(v: Column, prefix: str) -> list[Column]:
    """Count, mean, sum of squared deviations, minimum and maximum."""
    return [
        F.count(v).alias(f"{prefix}n"),
        F.avg(v).alias(f"{prefix}mean"),
        (F.var_pop(v) * F.count(v)).alias(f"{prefix}dev"),
        F.min(v).alias(f"{prefix}min"),
        F.max(v).alias(f"{prefix}max"),
    ]


def _readings_by_time(quality: DataFrame, fill: bool = False) -> DataFrame:
    """Per timestamp and item the moments ``y_*`` of the values; with ``fill``, NULL counts as 0."""
    per_item = []
    for _, column in ITEMS:
        value = F.col(column).cast("double")
        per_item += _moments(F.coalesce(value, F.lit(0.0)) if fill else value, f"{column}__y_")
    item_rows = [
        F.struct(
            F.lit(label).alias("item"),
            *[F.col(f"{column}__y_{m}").alias(f"y_{m}") for m in ("n", "mean", "dev", "min", "max")],
        )
        for label, column in ITEMS
    ]
    long = quality.groupBy(TIME).agg(*per_item).select(TIME, F.inline(F.array(*item_rows)))
    return long.filter(F.col("y_n") > 0)


def pair_sums(quality: DataFrame, hourly: DataFrame, nulls: str = "zero", max_lag_hours: int | None = None) -> DataFrame:
    """Per item the pairs, means mx and my, and sums of squares and products of deviations sxx, syy, sxy.

    ``nulls="zero"`` counts a NULL speed or value as 0 (every joined row is a
    pair); ``nulls="drop"`` keeps only pairs with both present.  Also returns
    whether x or y is constant over the pairs, detected exactly from min and max.

    With ``max_lag_hours``, readings are paired with the wind of 0 to that many
    hours earlier, and the sums are grouped by ``lag_hours`` as well.  Only the
    per-timestamp wind table (one row per timestamp) is repeated per lag.
    """
    if nulls not in NULL_MODES:
        raise ValueError(f"nulls must be one of {NULL_MODES}, got {nulls!r}")
    speed = F.col(WIND_SPEED).cast("double")
    if nulls == "zero":
        speed = F.coalesce(speed, F.lit(0.0))
    wind_t = hourly.groupBy(TIME).agg(*_moments(speed, "x_")).filter(F.col("x_n") > 0)
    lags = F.sequence(F.lit(0), F.lit(int(max_lag_hours or 0)))
    wind_t = wind_t.select("*", F.explode(lags).alias("lag_hours"))
    wind_t = wind_t.withColumn(TIME, F.col(TIME) + F.make_dt_interval(F.lit(0), F.col("lag_hours")))
    both = _readings_by_time(quality, nulls == "zero").join(wind_t, TIME)

    keys = ["item", "lag_hours"]
    nr, nw = F.col("y_n").cast("double"), F.col("x_n").cast("double")
    everything = Window.partitionBy(*keys)  # a row per hour with wind, however many readings there are
    pairs = F.sum(nr * nw).over(everything)
    centred = both.withColumns(
        {
            "mx": F.sum(nr * nw * F.col("x_mean")).over(everything) / pairs,
            "my": F.sum(nr * nw * F.col("y_mean")).over(everything) / pairs,
        }
    )
    dx, dy = F.col("x_mean") - F.col("mx"), F.col("y_mean") - F.col("my")
    sums = centred.groupBy(*keys)
    return sums.agg(
        F.sum(F.col("y_n") * F.col("x_n")).alias("pairs"),
        F.first("mx").alias("mx"),
        F.first("my").alias("my"),
        F.sum(nr * nw * dx * dy).alias("sxy"),
        F.sum(nr * (F.col("x_dev") + nw * dx * dx)).alias("sxx"),
        F.sum(nw * (F.col("y_dev") + nr * dy * dy)).alias("syy"),
        (F.min("x_min") == F.max("x_max")).alias("x_constant"),
        (F.min("y_min") == F.max("y_max")).alias("y_constant"),
    )


def _pearson() -> Column:
    spread = F.sqrt("sxx") * F.sqrt("syy")
    ok = (F.col("pairs") >= 2) & ~F.col("x_constant") & ~F.col("y_constant") & (spread > 0)
    return F.when(ok, F.least(F.lit(1.0), F.greatest(F.lit(-1.0), F.col("sxy") / spread)))


def lagged_correlation(quality: DataFrame, hourly: DataFrame, max_lag_hours: int = 6) -> DataFrame:
    """Pearson r of each item with the mean wind speed 0 to ``max_lag_hours`` hours earlier (both present)."""
    s = pair_sums(quality, hourly, "drop", max_lag_hours)
    return s.select("item", F.col("lag_hours").cast("int"), F.col("pairs").cast("bigint"), _pearson().alias("correlation"))


def correlation(quality: DataFrame, hourly: DataFrame, nulls: str = "zero") -> DataFrame:
    """Pearson r between mean wind speed and each item; NULL when undefined."""
    s = pair_sums(quality, hourly, nulls)
    return _all_items(s.select("item", F.col("pairs").cast("bigint").alias("pairs"), _pearson().alias("correlation")))


def regression(quality: DataFrame, hourly: DataFrame) -> DataFrame:
    """Least-squares line value = intercept + slope * speed per item, over pairs with both present."""
    s = pair_sums(quality, hourly, "drop")
    ok = (F.col("pairs") >= 2) & ~F.col("x_constant") & (F.col("sxx") > 0)
    with_slope = s.withColumn("slope", F.when(ok, F.col("sxy") / F.col("sxx")))
    intercept = F.col("my") - F.col("slope") * F.col("mx")
    return _all_items(
        with_slope.select("item", F.col("pairs").cast("bigint").alias("pairs"), "slope", intercept.alias("intercept"))
    )


def _all_items(per_item: DataFrame) -> DataFrame:
    """One row per item even when an item has no pairs (pairs 0, statistics NULL)."""
    spark = per_item.sparkSession
    labels = spark.createDataFrame([(label,) for label, _ in ITEMS], "item string")
    out = labels.join(per_item, "item", "left")
    return out.withColumn("pairs", F.coalesce(F.col("pairs"), F.lit(0).cast("bigint")))


def _wind_counts(hourly: DataFrame, key: Column, name: str) -> DataFrame:
    """Hourly wind rows per timestamp and value of ``key``, those without one left out."""
    rows = hourly.select(TIME, key.alias(name)).filter(F.col(name).isNotNull())
    return rows.groupBy(TIME, name).agg(F.count(F.lit(1)).alias("winds"))


def scatter_points(quality: DataFrame, hourly: DataFrame) -> DataFrame:
    """Distinct (item, speed, value) points of the joined pairs with their multiplicity."""
    values = melt_items(quality.select(TIME, *[c for _, c in ITEMS]), [TIME], with_level=False)
    counted = values.filter(F.col("value").isNotNull()).groupBy(TIME, "item", "value").agg(F.count(F.lit(1)).alias("values"))
    met = counted.join(_wind_counts(hourly, F.col(WIND_SPEED), "speed"), TIME)
    return met.groupBy("item", "speed", "value").agg(F.sum(F.col("values") * F.col("winds")).alias("n"))


def _grouped_values(quality: DataFrame, hourly: DataFrame, key: Column, name: str) -> DataFrame:
    """Count, mean and sum of squared deviations of each item over the pairs with each value of ``key``."""
    met = _readings_by_time(quality).join(_wind_counts(hourly, key, name), TIME)
    pairs = F.col("y_n") * F.col("winds")
    group = Window.partitionBy("item", name)  # a row per hour with wind, however many readings there are
    total = F.sum(pairs).over(group)
    centred = met.withColumns(
        {"readings": total, "avg_value": F.sum(pairs * F.col("y_mean")).over(group) / total}
    )
    off = F.col("y_mean") - F.col("avg_value")
    squares = F.sum(F.col("winds") * F.col("y_dev") + pairs * off * off)
    return centred.groupBy("item", name, "readings", "avg_value").agg(squares.alias("deviations"))


def speed_profile(quality: DataFrame, hourly: DataFrame) -> DataFrame:
    """Mean and sample deviation of each item at each whole wind speed."""
    found = _grouped_values(quality, hourly, F.col(WIND_SPEED), "speed")
    deviation = F.sqrt(F.col("deviations") / F.nullif(F.col("readings") - 1, F.lit(0)))
    return found.select("item", "speed", "readings", "avg_value", deviation.alias("stddev_value"))


def direction_sector_means(quality: DataFrame, hourly: DataFrame) -> DataFrame:
    """Mean of each item by the 45-degree compass sector the wind came from."""
    found = _grouped_values(quality, hourly, compass_sector(F.col(WIND_DIRECTION)), "sector")
    return found.select("sector", "item", "readings", "avg_value")


def adjusted_years(quality: DataFrame, hourly: DataFrame, years: Sequence[int]) -> DataFrame:
    """Mean of each item in each of ``years``, as measured and as if all had the same months and winds.

    Pairs of readings and wind rows are grouped by calendar month and wind speed.  Groups found in
    every year are compared, each weighted by its pairs over all years; other groups count only in
    ``pairs`` and ``mean``.  Items without a common group are left out.
    """
    wanted = F.year(TIME).isin(*years)
    values = [F.struct(F.count(c).alias("n"), F.sum(F.col(c).cast("double")).alias("sum")).alias(c) for _, c in ITEMS]
    readings = quality.filter(wanted).groupBy(TIME).agg(*values)
    speeds = hourly.filter(wanted & F.col(WIND_SPEED).isNotNull()).groupBy(TIME, WIND_SPEED).agg(F.count(F.lit(1)).alias("reports"))
    groups = readings.join(speeds, TIME).groupBy(F.year(TIME).alias("year"), F.month(TIME).alias("month"), WIND_SPEED)
    sums = [
        F.struct(
            F.lit(label).alias("item"),
            F.sum(F.col(f"{c}.n") * F.col("reports")).alias("n"),
            F.sum(F.col(f"{c}.sum") * F.col("reports")).alias("sum"),
        )
        for label, c in ITEMS
    ]
    long = groups.agg(F.array(*sums).alias("items")).select("year", "month", WIND_SPEED, F.inline("items")).filter("n > 0")
    alike = Window.partitionBy("item", "month", WIND_SPEED)  # a row per year
    shared = F.count(F.lit(1)).over(alike) == len(set(years))
    weighed = long.withColumn("weight", F.when(shared, F.sum("n").over(alike)))
    by_year = weighed.groupBy("item", "year").agg(
        F.sum("n").alias("pairs"),
        F.coalesce(F.sum(F.when(F.col("weight").isNotNull(), F.col("n"))), F.lit(0)).alias("comparable_pairs"),
        (F.sum("sum") / F.sum("n")).alias("mean"),
        (F.sum(F.col("weight") * F.col("sum") / F.col("n")) / F.sum("weight")).alias("adjusted_mean"),
    )
    return by_year.filter("comparable_pairs > 0")
