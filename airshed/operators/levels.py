"""How a city's particulates compare with its usual level: lasting changes, single readings far above it, and alerts."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airshed.operators.stations import nearest_earlier

#: Costs closer than this count as equal.
TOLERANCE = 1e-9


def regime_bounds(values: np.ndarray, shortest: int) -> list[int]:
    """Where the regimes of a series begin, and its length as the last bound.

    The cost of a division is the squared distance of the values to the mean of
    their regime, and for each regime 2 ln(n) times the variance of all values.
    The division with the least cost is found, and of equal ones one with the
    fewest regimes.
    """
    n = len(values)
    if n < 2 * shortest:
        return [0, n]
    centred = values - values.mean()
    sums, squares = np.r_[0.0, np.cumsum(centred)], np.r_[0.0, np.cumsum(centred**2)]
    penalty = 2 * np.log(n) * (centred**2).mean()

    def costs(before: np.ndarray, end: int) -> np.ndarray:
        """The cost of the first ``end`` values by where their last regime begins; ``before`` holds that of the values ahead of it."""
        begin = np.arange(end - shortest + 1)
        return before[begin] + squares[end] - squares[begin] - (sums[end] - sums[begin]) ** 2 / (end - begin) + penalty

    least = np.r_[0.0, np.full(n, np.inf)]
    for end in range(shortest, n + 1):
        least[end] = costs(least, end).min()
    # The same with exactly 1, 2, ... regimes, until that is as cheap.
    layer, begins = np.r_[0.0, np.full(n, np.inf)], []
    while True:
        following, begin = np.full(n + 1, np.inf), np.zeros(n + 1, int)
        for end in range(shortest, n + 1):
            found = costs(layer, end)
            begin[end] = found.argmin()
            following[end] = found[begin[end]]
        begins.append(begin)
        layer = following
        if layer[n] <= least[n] + TOLERANCE:
            break
    bounds = [n]
    for begin in reversed(begins):
        bounds.insert(0, int(begin[bounds[0]]))
    return bounds


def pollution_regimes(history: DataFrame, shortest: int = 14) -> DataFrame:
    """Periods of at least ``shortest`` days in which a city's daily mean PM2.5 kept one level.

    Spark forms the daily means; a task gets only those of one city, a number a day.
    """
    days = history.where("pm2_5 is not null").groupBy("city", F.to_date("observed_at").alias("day")).agg(F.avg("pm2_5").alias("mean"))

    def divide(own: pd.DataFrame) -> pd.DataFrame:
        own = own.sort_values("day", ignore_index=True)
        values = own["mean"].to_numpy(float)
        bounds = regime_bounds(values, shortest)
        rows = [(own["city"][0], own["day"][a], own["day"][b - 1], b - a, values[a:b].mean()) for a, b in zip(bounds, bounds[1:])]
        return pd.DataFrame(rows, columns=["city", "first_day", "last_day", "days", "mean_pm2_5"])

    return days.groupBy("city").applyInPandas(divide, "city string, first_day date, last_day date, days bigint, mean_pm2_5 double")


def suspect_readings(readings: DataFrame, days: int = 7, least_values: int = 10, factor: float = 8.0) -> DataFrame:
    """Readings whose PM2.5 exceeds ``factor`` times the median of the city's ``days`` before them.

    At least ``least_values`` such values are needed. Readings are brought
    together per city and period of ``days``, each with the period before it, so
    no task gets a city whole.
    """
    period = F.floor(F.unix_micros("observed_at") / F.lit(days * 86_400_000_000))
    values = readings.where("pm2_5 is not null").select("city", "observed_at", "pm2_5", period.alias("own"))
    placed = values.select("*", F.explode(F.array("own", F.col("own") + 1)).alias("period"))

    def compare(some: pd.DataFrame) -> pd.DataFrame:
        some = some.sort_values("observed_at")
        earlier = some.set_index("observed_at")["pm2_5"].rolling(f"{days}D", closed="left", min_periods=1)
        some = some.assign(usual_pm2_5=earlier.median().to_numpy(), earlier_values=earlier.count().fillna(0).to_numpy(np.int64))
        above = some["pm2_5"] - factor * some["usual_pm2_5"] > TOLERANCE
        return some.loc[above & (some["earlier_values"] >= least_values) & (some["own"] == some["period"]), columns]

    columns = ["city", "observed_at", "pm2_5", "usual_pm2_5", "earlier_values"]
    return placed.groupBy("city", "period").applyInPandas(compare, "city string, observed_at timestamp, pm2_5 double, usual_pm2_5 double, earlier_values bigint")


def air_alerts(readings: DataFrame, limit: int = 60, silence_hours: int = 12) -> DataFrame:
    """Runs of readings with a ``european_aqi`` above ``limit``, per city: one row per alert.

    ``last_bad_at`` is its last bad reading. ``recovered_at`` is the next reading,
    if that is good and at most ``silence_hours`` later, else NULL. A longer
    silence ends the run.

    Whether a reading begins or ends an alert depends on its neighbours within the
    silence alone. So they are compared per city and period of that length, with
    the periods beside it.
    """
    silence = silence_hours * 3600
    at = F.col("observed_at")
    known = readings.where("european_aqi is not null").select("city", at, "european_aqi", F.explode(F.array(*map(F.lit, (-1, 0, 1)))).alias("_shift"))
    slot = F.floor(F.unix_seconds(at) / silence) + F.col("_shift")
    order = Window.partitionBy("city", "_slot").orderBy("observed_at")
    row, wait = F.struct("observed_at", "european_aqi"), F.expr(f"interval {silence_hours} hours")
    near = known.withColumn("_slot", slot).select("*", F.lag(row).over(order).alias("before"), F.lead(row).over(order).alias("after"))
    bad = near.where((F.col("_shift") == 0) & (F.col("european_aqi") > limit))
    goes_on = (F.col("before.european_aqi") > limit) & (F.col("before.observed_at") + wait >= at)
    recovers = (F.col("after.european_aqi") <= limit) & (at + wait >= F.col("after.observed_at"))
    bad = bad.select("city", "observed_at", "european_aqi", F.coalesce(~goes_on, F.lit(True)).alias("begins"), F.when(recovers, F.col("after.observed_at")).alias("recovered_at"))
    alerts = nearest_earlier(bad, bad.where("begins").select("city", "observed_at"), "begin")
    return alerts.groupBy("city", F.col("begin.observed_at").alias("raised_at")).agg(
        F.max("recovered_at").alias("recovered_at"), F.max("observed_at").alias("last_bad_at"), F.count("*").alias("bad_readings"), F.max("european_aqi").alias("peak_aqi")
    )
