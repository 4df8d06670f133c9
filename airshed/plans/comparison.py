"""Questions that bring datasets or places together: live readings and history, stations near each other, ranges of days."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airshed.operators import reference, stations
from airshed.plans import live
from airshed.plans.backfill import _database
from airshed.session import pin_utc
from airshed.sources import tables
from airshed.sources.catalog import ensure_database, publish_table


def nearest_history_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How has the air changed since the last hour that the history has of each reading's city?"""
    pin_utc(spark)
    measures = {"temperature_2m": "history_temperature_c", "pm2_5": "history_pm2_5", "european_aqi": "history_european_aqi"}
    readings = live.stg_weather(spark, tables_dir).select("city", "observed_at", "temperature_c", "pm2_5", "european_aqi")
    hours = tables.history_table(spark, tables_dir).select("city", "observed_at", *measures)
    found = stations.nearest_earlier(readings, hours)
    return found.select(*readings.columns, F.col("earlier.observed_at").alias("history_at"), *[F.col(f"earlier.{c}").alias(n) for c, n in measures.items()])


def neighbouring_stations(spark: SparkSession, tables_dir: str, km: float = 300.0) -> DataFrame:
    """Do stations at most ``km`` apart have their bad-air days together?"""
    return stations.neighbouring_stations(tables.stations_table(spark, tables_dir), live.stg_weather(spark, tables_dir), km)


def pm25_percentiles(spark: SparkSession, tables_dir: str, start: str | None = None, end: str | None = None) -> DataFrame:
    """Typical and extreme PM2.5 per city for a range of days.

    Stores a summary per city and day as the table ``pm25_daily_sketches`` and
    answers from that alone.
    """
    pin_utc(spark)
    database, root = _database(spark, tables_dir)
    name = f"{database}.pm25_daily_sketches"
    publish_table(spark, stations.daily_sketches(tables.history_table(spark, tables_dir)), name, root)
    return stations.percentiles(spark.table(name), start, end)


def weather_adjusted_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where is the air bad for other reasons than the weather?"""
    pin_utc(spark)
    return stations.weather_adjusted_ranking(tables.history_table(spark, tables_dir))


def mend_city_reference(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish a ``mended_cities`` table in which each city has one entry, for the marts to join."""
    lay = live.layout(spark, tables_dir)
    ensure_database(spark, lay.database, f"{lay.tables}/_database")
    mended = reference.mend_cities(tables.stations_table(spark, tables_dir), tables.city_reference_in_stored_order(spark, tables_dir))
    publish_table(spark, mended, lay.name("mended_cities"), lay.tables)
    return spark.table(lay.name("mended_cities"))


def fill_history_from_live(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the history with live readings in its gaps as ``current_history``, which analytics read between backfills.

    The backfilled history itself stays as it is, so live rows never stand in the way of a later backfill.
    """
    pin_utc(spark)
    filled = reference.fill_from_live(
        tables.history_table(spark, tables_dir), live.stg_weather(spark, tables_dir),
        tables.stations_table(spark, tables_dir), tables.city_reference_in_stored_order(spark, tables_dir),
    )
    database, root = _database(spark, tables_dir)
    publish_table(spark, filled, f"{database}.current_history", root, sort_by=["city", "observed_at"])
    return spark.table(f"{database}.current_history")


# ---------------------------------------------------------------- reference SQL
# DuckDB statements of these jobs over the same tables (session zone UTC).

NEAREST_HISTORY_HOUR_SQL = f"""
SELECT r.city, r.observed_at, r.temperature_c, r.pm2_5, r.european_aqi, h.observed_at AS history_at,
       h.temperature_2m AS history_temperature_c, h.pm2_5 AS history_pm2_5, h.european_aqi AS history_european_aqi
FROM ({live.STG_WEATHER_SQL}) r
ASOF LEFT JOIN (SELECT * REPLACE (CAST(observed_at AS TIMESTAMPTZ) AS observed_at) FROM air_history) h
  ON r.city = h.city AND r.observed_at >= h.observed_at
"""

NEIGHBOURING_STATIONS_SQL = f"""
WITH pairs AS (
  SELECT a.city AS city_a, b.city AS city_b,
         2 * 6371 * asin(least(1, sqrt(pow(sin(radians(a.latitude - b.latitude) / 2), 2)
           + cos(radians(a.latitude)) * cos(radians(b.latitude)) * pow(sin(radians(a.longitude - b.longitude) / 2), 2)))) AS distance_km
  FROM stations a JOIN stations b ON a.city < b.city),
daily AS (
  SELECT city, CAST(observed_at AS DATE) AS day, avg(pm2_5) AS mean FROM ({live.STG_WEATHER_SQL})
  GROUP BY ALL HAVING avg(pm2_5) IS NOT NULL)
SELECT city_a, city_b, distance_km, count(b.mean) AS shared_days,
       count(*) FILTER (WHERE a.mean > 15.000000001 AND b.mean IS NOT NULL) AS bad_days_a,
       count(*) FILTER (WHERE b.mean > 15.000000001) AS bad_days_b,
       count(*) FILTER (WHERE a.mean > 15.000000001 AND b.mean > 15.000000001) AS bad_days_both,
       CASE WHEN count(b.mean) >= 3 AND var_samp(a.mean) FILTER (WHERE b.mean IS NOT NULL) > 0 AND var_samp(b.mean) > 0
            THEN corr(a.mean, b.mean) END AS pm2_5_correlation
FROM pairs LEFT JOIN daily a ON a.city = city_a LEFT JOIN daily b ON b.city = city_b AND b.day = a.day
WHERE distance_km <= 300 GROUP BY ALL
"""

MEND_CITY_REFERENCE_SQL = r"""
WITH refs AS (SELECT *, row_number() OVER () AS nth, lower(regexp_replace(city, '^\s+|\s+$', '', 'g')) AS name FROM city_reference),
own AS (SELECT *, lower(regexp_replace(city, '^\s+|\s+$', '', 'g')) AS name FROM stations),
names AS (SELECT country, arg_min(country_name, (-n, country_name)) AS most
          FROM (SELECT country, country_name, count(*) AS n FROM refs WHERE country_name <> '' GROUP BY ALL) GROUP BY country),
matched AS (
  SELECT s.city, s.country, s.latitude, s.longitude,
         (SELECT {'p': population, 't': timezone} FROM refs r WHERE r.name = s.name ORDER BY (r.city = s.city) DESC, nth DESC LIMIT 1) AS m
  FROM own s),
entries AS (
  SELECT city, country, latitude, longitude, m.p AS population, coalesce(nullif(m.t, ''), 'UTC') AS timezone FROM matched
  UNION ALL
  SELECT city, country, latitude, longitude, population, timezone FROM refs
  WHERE name NOT IN (SELECT name FROM own) QUALIFY row_number() OVER (PARTITION BY city ORDER BY nth DESC) = 1)
SELECT e.city, e.country, coalesce(most, e.country) AS country_name, e.latitude, e.longitude, e.population, e.timezone
FROM entries e LEFT JOIN names n ON e.country = n.country
"""
