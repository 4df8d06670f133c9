"""Comparing places and times: the last history hour before a reading, stations near each other, merges of files by month."""

from __future__ import annotations

from collections.abc import Sequence
from math import pi, sin

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airshed.functions.expressions import WHO_PM25_24H
from airshed.functions.positions import with_positions
from airshed.operators.analytics import _pearson

EARTH_RADIUS_KM = 6371.0


def nearest_earlier(readings: DataFrame, history: DataFrame, name: str = "earlier") -> DataFrame:
    """Add to each reading, as the struct ``name``, the history row of its city with the greatest ``observed_at`` not later than its own.

    Both sides are brought together per city and day, not in pairs, so a city
    with a large share of the rows is spread over its days. What a day begins
    with is the last row of the days before it.
    """
    day, at = F.to_date("observed_at").alias("_day"), F.col("observed_at")
    row = F.struct(at, *[c for c in history.columns if c not in ("city", "observed_at")])
    hours = history.where(F.col("city").isNotNull() & at.isNotNull()).select("city", at, day, row.alias("_row"))
    own = readings.select("*", day, F.lit(1).alias("_side"))
    days = hours.groupBy("city", "_day").agg(F.max("_row").alias("_last")).unionByName(own.select("city", "_day").distinct(), allowMissingColumns=True)
    days = days.groupBy("city", "_day").agg(F.max("_last").alias("_last"))
    earlier_days = Window.partitionBy("city").orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    days = days.select("city", "_day", F.last("_last", ignorenulls=True).over(earlier_days).alias("_before"))
    within = Window.partitionBy("city", "_day").orderBy("observed_at", F.coalesce("_side", F.lit(0))).rowsBetween(Window.unboundedPreceding, 0)
    both = own.unionByName(hours, allowMissingColumns=True).withColumn("_now", F.last("_row", ignorenulls=True).over(within)).where("_side = 1")
    return both.join(days, ["city", "_day"], "left").select(*readings.columns, F.coalesce("_now", "_before").alias(name))


def _distance_km() -> Column:
    """Great-circle distance between the columns ``latitude``/``longitude`` and those with the suffix ``_b``."""
    lat, lat_b = F.radians("latitude"), F.radians("latitude_b")
    half = lambda a, b: F.pow(F.sin((a - b) / 2), 2)
    chord = half(lat, lat_b) + F.cos(lat) * F.cos(lat_b) * half(F.radians("longitude"), F.radians("longitude_b"))
    return 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.least(chord, F.lit(1.0))))


def stations_within(stations: DataFrame, km: float, same: Sequence[str] = (), carried: Sequence[str] = ()) -> DataFrame:
    """Pairs of stations at most ``km`` apart: ``city_a`` (first by code point), ``city_b`` and ``distance_km``.

    The sphere stands in a grid of cubes as wide as the straight line between two
    points ``km`` apart. So only stations in neighbouring cubes are compared.
    Rows pair up only if they are equal in the columns ``same``. Of the columns
    ``carried`` a pair has both values, that of ``city_b`` with the suffix ``_b``.
    """
    width = 2 * sin(min(km / EARTH_RADIUS_KM, pi) / 2) * (1 + 1e-9)
    lat, lon = F.radians("latitude"), F.radians("longitude")
    place = [F.floor(c / width) for c in (F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat))]
    placed = stations.select("city", "latitude", "longitude", *same, *carried, *[c.alias(f"cube_{i}") for i, c in enumerate(place)])
    around = placed.select(*[F.col(c).alias(f"{c}_b") for c in ("city", "latitude", "longitude", *carried)], *same, "cube_0", "cube_1", "cube_2")
    for i in range(3):
        around = around.withColumn(f"cube_{i}", F.explode(F.array(*[F.col(f"cube_{i}") + step for step in (-1, 0, 1)])))
    pairs = placed.join(around, ["cube_0", "cube_1", "cube_2", *same]).where("city < city_b").withColumn("distance_km", _distance_km())
    return pairs.where(F.col("distance_km") <= km).select(F.col("city").alias("city_a"), "city_b", "distance_km", *carried, *[f"{c}_b" for c in carried])


def neighbouring_stations(stations: DataFrame, readings: DataFrame, km: float = 300.0) -> DataFrame:
    """Do stations at most ``km`` apart have their bad days together? One row per pair.

    A day is bad when its mean ``pm2_5`` exceeds the daily guideline. Days count
    if both stations have a mean. The correlation is NULL with fewer than three
    such days or when one side never changes.

    There are far more pairs than stations, so the stations' months travel to
    their neighbourhood. The days of a pair are summed up where they meet.
    """
    pairs = stations_within(stations, km)
    daily = readings.groupBy("city", F.to_date("observed_at").alias("day")).agg(F.avg("pm2_5").alias("mean")).where("mean is not null")
    means = F.array(*[F.max(F.when(F.dayofmonth("day") == day, F.col("mean"))) for day in range(1, 32)])
    months = daily.groupBy("city", F.trunc("day", "month").alias("month")).agg(means.alias("means"))
    met = stations_within(stations.join(months, "city"), km, same=["month"], carried=["means"])
    met = met.select("city_a", "city_b", F.col("means").alias("a"), F.col("means_b").alias("b"))
    shared = met.select("city_a", "city_b", F.inline(F.arrays_zip("a", "b"))).where("a is not null and b is not null")
    bad_a, bad_b = (F.col(s) > WHO_PM25_24H + 1e-9 for s in "ab")
    found = shared.groupBy("city_a", "city_b").agg(
        F.count("*").alias("shared_days"), F.count_if(bad_a).alias("bad_days_a"), F.count_if(bad_b).alias("bad_days_b"),
        F.count_if(bad_a & bad_b).alias("bad_days_both"), _pearson(F.col("a"), F.col("b")).alias("r"),
    )
    counts = [F.coalesce(c, F.lit(0)).alias(c) for c in ("shared_days", "bad_days_a", "bad_days_b", "bad_days_both")]
    out = pairs.join(found, ["city_a", "city_b"], "left")
    return out.select("city_a", "city_b", "distance_km", *counts, F.when(F.col("shared_days") >= 3, F.col("r")).alias("pm2_5_correlation"))


#: What the weather does to the air everywhere alike.
WEATHER = ("wind_speed_10m", "temperature_2m", "relative_humidity_2m", "precipitation")


def weather_adjusted_ranking(history: DataFrame) -> DataFrame:
    """Cities by their mean PM2.5 as if all had the same weather, highest first.

    Over all city-days that have every measure, daily PM2.5 is fitted by a level
    per city and one slope per weather measure. Within a city only the slopes
    matter, so these follow from a few sums over all days, and the levels from
    each city's means.
    """
    columns = ["pm2_5", *WEATHER]
    days = history.groupBy("city", F.to_date("observed_at").alias("day")).agg(*[F.avg(c).alias(c) for c in columns]).dropna()
    days = days.checkpoint()
    cities = days.groupBy("city").agg(F.count("*").alias("days"), *[F.avg(c).alias(f"{c}_mean") for c in columns])
    apart = days.join(cities, "city").select(*[(F.col(c) - F.col(f"{c}_mean")).alias(c) for c in columns])
    products = apart.agg(*[F.coalesce(F.sum(F.col(a) * F.col(b)), F.lit(0.0)) for a in WEATHER for b in columns]).first()
    sums = np.array(products, float).reshape(len(WEATHER), len(columns))
    slopes = np.linalg.lstsq(sums[:, 1:], sums[:, 0], rcond=None)[0]
    usual = days.agg(*[F.avg(c) for c in WEATHER]).first()
    adjusted = F.col("pm2_5_mean")
    for c, slope, mean in zip(WEATHER, slopes.tolist(), usual):
        adjusted = adjusted + F.lit(slope) * (F.lit(mean) - F.col(f"{c}_mean"))
    found = cities.select("city", "days", F.col("pm2_5_mean").alias("mean_pm2_5"), adjusted.alias("adjusted_pm2_5"))
    ranked = with_positions(found, [F.desc("adjusted_pm2_5"), F.asc("city")])
    return ranked.select(F.col("position").cast("int"), "city", "days", "mean_pm2_5", "adjusted_pm2_5")


def merge_effects(readings: DataFrame) -> DataFrame:
    """What merging each ``source_file``, in their order, into an empty table of readings changes, per month of observation.

    A file offers its newest row per city and time. That is inserted if the key is
    new, and replaces the stored row if it was ingested later. All merges are
    worked out together: what is stored is the newest of all earlier offers.
    """
    offers = readings.groupBy("source_file", "city", "observed_at").agg(F.max("ingested_at").alias("ingested_at"))
    earlier = Window.partitionBy("city", "observed_at").orderBy("source_file").rowsBetween(Window.unboundedPreceding, -1)
    stored, new = F.max("ingested_at").over(earlier), F.count("*").over(earlier) == 0
    newer = F.col("ingested_at").isNotNull() & (stored.isNull() | (F.col("ingested_at") > stored))
    changes = offers.select("source_file", F.trunc("observed_at", "month").alias("month"), new.alias("new"), (~new & newer).alias("newer"))
    counts = changes.groupBy("source_file", "month").agg(F.count_if("new").alias("inserted"), F.count_if("newer").alias("replaced"))
    return counts.where("inserted + replaced > 0")


def daily_sketches(history: DataFrame, measure: str = "pm2_5", k: int = 1000) -> DataFrame:
    """A small summary of the values of each city and day, from which percentiles of any range of days follow."""
    values = history.where(F.col(measure).isNotNull())
    return values.groupBy("city", F.to_date("observed_at").alias("day")).agg(F.count("*").alias("readings"), F.kll_sketch_agg_double(measure, k).alias("sketch"))


def percentiles(sketches: DataFrame, start: str | None = None, end: str | None = None, k: int = 1000) -> DataFrame:
    """The number of values per city and their 50th, 90th and 98th percentile, from the summaries of the days ``start`` to ``end``."""
    for bound, keep in ((start, F.col("day") >= F.lit(start).cast("date")), (end, F.col("day") <= F.lit(end).cast("date"))):
        sketches = sketches.where(keep) if bound is not None else sketches
    merged = sketches.groupBy("city").agg(F.sum("readings").alias("readings"), F.kll_merge_agg_double("sketch", k).alias("s"))
    return merged.select("city", "readings", *[F.kll_sketch_get_quantile_double("s", F.lit(p / 100)).alias(f"p{p}") for p in (50, 90, 98)])
