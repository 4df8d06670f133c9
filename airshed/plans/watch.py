"""Watching the air: alerts and KPIs kept current from the stream, readings to distrust, lasting changes of level, and forecasts."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from airshed import schemas
from airshed.operators import forecast, levels
from airshed.plans import live
from airshed.session import pin_utc
from airshed.sources import tables
from airshed.sources.catalog import ensure_database, publish_table
from airshed.streaming import revisions

log = logging.getLogger("airshed")


def incremental_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily air-quality KPIs per country. Only days that new landing files change are worked out again."""
    pin_utc(spark)
    root = f"{live.layout(spark, tables_dir).root}/country_kpis"
    revisions.stream_country_kpis(live.landing_table_stream(spark, tables_dir), root)
    return revisions.read_country_kpis(spark, root)


def stream_air_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """When was the air of each city Poor or worse, from the first bad reading to recovery or silence?"""
    pin_utc(spark)
    root = f"{live.layout(spark, tables_dir).root}/air_alerts"
    revisions.stream_air_alerts(live.landing_table_stream(spark, tables_dir), root)
    return revisions.read_air_alerts(spark, root)


def suspect_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings with PM2.5 far above the city's usual level.

    They are published as the table ``suspect_readings``, and all others as
    ``trusted_readings``, from which marts can be built.
    """
    lay = live.layout(spark, tables_dir)
    readings = live.stg_weather(spark, tables_dir).checkpoint()
    ensure_database(spark, lay.database, f"{lay.tables}/_database")
    publish_table(spark, levels.suspect_readings(readings), lay.name("suspect_readings"), lay.tables)
    suspect = spark.table(lay.name("suspect_readings"))
    trusted = readings.join(suspect.select(*schemas.READING_KEY), schemas.READING_KEY, "left_anti").select(readings.columns)
    publish_table(spark, trusted, lay.name("trusted_readings"), lay.tables)
    return suspect


def pollution_regimes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """When did each city's usual PM2.5 level change lastingly?"""
    pin_utc(spark)
    return levels.pollution_regimes(tables.history_table(spark, tables_dir))


def forecast_pm25(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What PM2.5 will each city have in the hours of the coming day, and how good were such forecasts in the last 30 days?

    The forecasts are published as the table ``pm25_forecast``; their mean error goes to the log.
    """
    pin_utc(spark)
    lay = live.layout(spark, tables_dir)
    ensure_database(spark, lay.database, f"{lay.tables}/_database")
    publish_table(spark, forecast.forecast_pm25(tables.history_table(spark, tables_dir)), lay.name("pm25_forecast"), lay.tables)
    found = spark.table(lay.name("pm25_forecast"))
    log.info("PM2.5 forecasts: %s", forecast.forecast_errors(found).first().asDict())
    return found


# Independent DuckDB statements of the jobs above, over the input tables.

INCREMENTAL_KPIS_SQL = f"""
SELECT country, CAST(observed_at AS DATE) AS day, count(*) AS reading_count, avg(pm2_5) AS avg_pm2_5, avg(pm10) AS avg_pm10,
       avg(european_aqi) AS avg_european_aqi, avg(ozone) AS avg_ozone
FROM ({live.STG_WEATHER_SQL}) GROUP BY ALL
"""

STREAM_AIR_ALERTS_SQL = f"""
WITH s AS ({live.STG_WEATHER_SQL}),
r AS (SELECT city, observed_at, european_aqi, european_aqi > 60 AS bad,
             lag(observed_at) OVER w AS earlier, lag(european_aqi > 60) OVER w AS was_bad,
             lead(observed_at) OVER w AS later, lead(european_aqi > 60) OVER w AS stays_bad
      FROM s WHERE european_aqi IS NOT NULL WINDOW w AS (PARTITION BY city ORDER BY observed_at)),
n AS (SELECT *, count(*) FILTER (WHERE NOT coalesce(was_bad AND observed_at - earlier <= INTERVAL 12 HOURS, false))
                OVER (PARTITION BY city ORDER BY observed_at) AS alert
      FROM r WHERE bad)
SELECT city, min(observed_at) AS raised_at,
       CASE WHEN arg_max(later - observed_at <= INTERVAL 12 HOURS AND NOT stays_bad, observed_at) THEN max(later)
            WHEN max(observed_at) + INTERVAL 12 HOURS < (SELECT max(observed_at) FROM s) THEN max(observed_at) + INTERVAL 12 HOURS END AS cleared_at,
       count(*) AS bad_readings, max(european_aqi) AS peak_aqi
FROM n GROUP BY city, alert
"""

SUSPECT_READINGS_SQL = f"""
SELECT * FROM (
  SELECT city, observed_at, pm2_5, median(pm2_5) OVER w AS usual_pm2_5, count(pm2_5) OVER w AS earlier_values FROM ({live.STG_WEATHER_SQL})
  WINDOW w AS (PARTITION BY city ORDER BY observed_at RANGE BETWEEN INTERVAL 7 DAYS PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING))
WHERE earlier_values >= 10 AND pm2_5 - 8 * usual_pm2_5 > 1e-9
"""
