"""Days on which a station's level shifted for good against the rest of the network.

Each day a station is compared with the mean of all others, which removes weather and
season.  The daily ratios are then cut into runs of steady level: the cuts minimise the
squared deviations from the runs' means plus a price per cut, which grows with the noise
from day to day.  A station's series holds one number per day, so one task per station
finds its cuts by dynamic programming.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorstats.columns import STATION
from sensorstats.operators.forecast import station_days

SHORTEST_RUN = 14


def network_ratios(days: DataFrame) -> DataFrame:
    """station, day and its daily mean divided by the mean of the other stations that day."""
    totals = days.groupBy("day").agg(F.sum("actual").alias("total"), F.count(F.lit(1)).alias("stations"))
    others = (F.col("total") - F.col("actual")) / F.nullif(F.col("stations") - 1, F.lit(0))
    rest = days.join(totals, "day").withColumn("others", others).filter("others > 0")
    return rest.select(STATION, "day", (F.col("actual") / F.col("others")).alias("ratio"))


def steady_runs(values: np.ndarray, shortest: int = SHORTEST_RUN) -> list[int]:
    """Where each run begins.  Ties go to fewer cuts, then to earlier ones."""
    n = len(values)
    if n < 2 * shortest:
        return [0]
    values = values - values.mean()
    sums, squares = np.r_[0, values.cumsum()], np.r_[0, (values**2).cumsum()]
    price = 1.5 * (np.diff(values) ** 2).mean() * np.log(n)
    tie = 1e-9 * max(squares[-1], 1e-12)
    total, cuts, begin = np.full(n + 1, np.inf), np.zeros(n + 1, int), np.zeros(n + 1, int)
    for end in range(shortest, n + 1):
        starts = np.arange(end - shortest + 1)
        starts = starts[(starts == 0) | (starts >= shortest)]
        spread = squares[end] - squares[starts] - (sums[end] - sums[starts]) ** 2 / (end - starts)
        before, own_cuts = np.where(starts > 0, total[starts] + price, 0), np.where(starts > 0, cuts[starts] + 1, 0)
        whole = before + np.maximum(spread, 0)
        near = np.flatnonzero(whole <= whole.min() + tie)
        best = near[np.lexsort((starts[near], own_cuts[near]))[0]]
        total[end], cuts[end], begin[end] = whole[best], own_cuts[best], starts[best]
    found = [begin[n]]
    while found[-1]:
        found.append(begin[found[-1]])
    return found[::-1]


def drift_runs(quality: DataFrame, column: str = "pm10") -> DataFrame:
    """One row per station and run of steady level: first and last day, number of days and mean ratio."""

    def runs(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("day")
        ratios = rows["ratio"].to_numpy()
        starts = steady_runs(ratios)
        ends = [*starts[1:], len(ratios)]
        return pd.DataFrame(
            {
                STATION: rows[STATION].iloc[0],
                "first_day": rows["day"].iloc[starts].to_numpy(),
                "last_day": rows["day"].iloc[[e - 1 for e in ends]].to_numpy(),
                "days": [e - s for s, e in zip(starts, ends, strict=True)],
                "ratio": [ratios[s:e].mean() for s, e in zip(starts, ends, strict=True)],
            }
        )

    ratios = network_ratios(station_days(quality, column))
    return ratios.groupBy(STATION).applyInPandas(runs, "station bigint, first_day date, last_day date, days bigint, ratio double")
