"""Next-day forecasts of each station's daily mean from what was known the evening before.

A linear model combines the station's last value, its means over the last week, the last
four weeks and all earlier days, the network's mean over the last days, and the season.
Every input of a day comes from earlier days, and the weights are learned from days before
the forecast period, so no later value can reach a forecast.
"""

from __future__ import annotations

from math import pi

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sensorstats.columns import STATION, TIME
from sensorstats.functions.calendar import calendar_date

_STATION_MEANS = {"last_week": 7, "last_weeks": 28, "earlier": None}
FEATURES = ("last_value", "network_day", "network_week", *_STATION_MEANS, "season_sin", "season_cos")


def station_days(quality: DataFrame, column: str = "pm10") -> DataFrame:
    """Mean of ``column`` per station and calendar date, and the date as a day number."""
    known = quality.dropna(subset=[STATION, column])
    means = known.groupBy(STATION, calendar_date(F.col(TIME)).alias("day")).agg(F.avg(column).alias("actual"))
    return means.withColumn("number", F.unix_date("day"))


def network_means(days: DataFrame, length: int, name: str) -> DataFrame:
    """Mean over all stations of the ``length`` days before each day."""
    sums = days.groupBy("number").agg(F.sum("actual").alias("total"), F.count(F.lit(1)).alias("stations"))
    ahead = F.explode(F.sequence(F.col("number") + 1, F.col("number") + length)).alias("number")
    return sums.select(ahead, "total", "stations").groupBy("number").agg((F.sum("total") / F.sum("stations")).alias(name))


def known_before(days: DataFrame, fallback: float) -> DataFrame:
    """The model's inputs for every station day, from earlier days only.

    What a station does not have yet is taken from its longer means, then from the
    network, then from ``fallback``.
    """
    past = Window.partitionBy(STATION).orderBy("number")
    columns = {"last_value": F.lag("actual").over(past)}
    for name, length in _STATION_MEANS.items():
        start = Window.unboundedPreceding if length is None else -length
        columns[name] = F.avg("actual").over(past.rangeBetween(start, -1))
    found = days.withColumns(columns)
    for name, length in (("network_day", 1), ("network_week", 7), ("network_weeks", 56)):
        found = found.join(network_means(days, length, name), "number", "left")
    network = F.coalesce("network_weeks", F.lit(float(fallback)))
    found = found.withColumn("earlier", F.coalesce("earlier", network))
    angle = F.dayofyear("day") * (2 * pi / 365.25)
    return found.withColumns(
        {
            "last_value": F.coalesce("last_value", "earlier"),
            "last_weeks": F.coalesce("last_weeks", "earlier"),
            "last_week": F.coalesce("last_week", "last_weeks", "earlier"),
            "network_week": F.coalesce("network_week", network),
            "network_day": F.coalesce("network_day", "network_week", network),
            "season_sin": F.sin(angle),
            "season_cos": F.cos(angle),
        }
    )


def daily_forecasts(quality: DataFrame, year: int, fallback: float, column: str = "pm10") -> DataFrame:
    """station, day, actual and predicted daily mean for every station day of ``year``.

    Without two earlier days to learn from, the station's mean so far is the forecast.
    """
    days = station_days(quality, column).filter(F.year("day") <= year)
    inputs = VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(known_before(days, fallback))
    asked = inputs.filter(F.year("day") == year)
    learned = inputs.filter(F.year("day") < year)
    predicted = F.col("earlier")
    if learned.limit(2).count() == 2:
        model = LinearRegression(featuresCol="features", labelCol="actual", regParam=0.01, solver="normal").fit(learned)
        asked, predicted = model.transform(asked), F.col("prediction")
    return asked.select(STATION, "day", "actual", predicted.alias("predicted"))
