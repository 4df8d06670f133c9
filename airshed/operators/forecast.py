"""Hourly PM2.5 forecasts from the days before, with what came true beside them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airshed.operators.stations import nearest_earlier


def forecast_pm25(history: DataFrame, days: int = 30, window: int = 7) -> DataFrame:
    """Forecast each hour of the last ``days`` days of ``history`` and of the day after.

    A forecast lies halfway between two medians over the ``window`` days before its
    day: that of the same hour and that of all hours. A city without values in these
    days keeps its last one. ``actual`` is what was measured, ``naive`` the value 24 hours earlier.
    """
    last = F.lit(history.agg(F.to_date(F.max("observed_at"))).first()[0]).cast("date")
    first = F.date_sub(last, days - 1)
    # Rows equal in city and time are copies.
    values = history.where("pm2_5 is not null").groupBy("city", "observed_at").agg(F.max("pm2_5").alias("pm2_5"))

    recent = values.where(F.col("observed_at") >= F.date_sub(first, window))
    ahead = F.explode(F.sequence(F.lit(1), F.lit(window)))
    seen = recent.select("city", "observed_at", "pm2_5", ahead.alias("ahead")).withColumn("day", F.date_add(F.to_date("observed_at"), F.col("ahead")))
    seen = seen.where(F.col("day").between(first, F.date_add(last, 1))).withColumn("hour", F.hour("observed_at"))
    by_hour = seen.groupBy("city", "day", "hour").agg(F.median("pm2_5").alias("of_hour"))
    by_day = seen.groupBy("city", "day").agg(F.median("pm2_5").alias("of_day"))

    eve = (F.col("day").cast("timestamp") - F.expr("interval 1 microsecond")).alias("observed_at")
    cities = values.select("city").distinct().select("city", F.explode(F.sequence(first, F.date_add(last, 1))).alias("day"))
    known = nearest_earlier(cities.select("city", "day", eve), values).where("earlier is not null")
    hours = known.select("city", "day", F.col("earlier.pm2_5").alias("latest"), F.explode(F.sequence(F.lit(0), F.lit(23))).alias("hour"))
    hours = hours.join(by_day, ["city", "day"], "left").join(by_hour, ["city", "day", "hour"], "left")
    expected = F.coalesce((F.col("of_hour") + F.col("of_day")) / 2, "of_day", "latest")
    at = F.col("day").cast("timestamp") + F.make_dt_interval(hours=F.col("hour"))
    found = hours.select("city", at.alias("observed_at"), F.greatest(expected, F.lit(0.0)).alias("forecast"))
    later = (F.col("observed_at") + F.expr("interval 24 hours")).alias("observed_at")
    actual, naive = recent.select("city", "observed_at", F.col("pm2_5").alias("actual")), recent.select("city", later, F.col("pm2_5").alias("naive"))
    return found.join(actual, ["city", "observed_at"], "left").join(naive, ["city", "observed_at"], "left")


def forecast_errors(forecasts: DataFrame) -> DataFrame:
    """One row: the mean absolute error of ``forecast`` and ``naive`` over the ``hours`` where both can be judged."""
    judged = forecasts.where("actual is not null and naive is not null")
    errors = [F.avg(F.abs(F.col(c) - F.col("actual"))).alias(f"{c}_error") for c in ("forecast", "naive")]
    return judged.agg(F.count("*").alias("hours"), *errors)
