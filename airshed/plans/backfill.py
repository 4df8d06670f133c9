"""The history backfill: stored hourly responses to the 30-column hourly history,
its exports and profiles."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airshed import schemas
from airshed.functions.positions import with_positions
from airshed.operators import analytics, history
from airshed.plans import live
from airshed.session import pin_utc, source_tag, workspace
from airshed.sources import tables
from airshed.sources.catalog import ensure_database, publish_table
from airshed.sources.files import CSV_OPTIONS
from airshed.sources.payloads import decode_hourly_payloads

# The backfill's default date range (inclusive days).
DEFAULT_START = "2025-06-01"
DEFAULT_END = "2026-06-01"

log = logging.getLogger("airshed")


def _database(spark: SparkSession, tables_dir: str) -> tuple[str, str]:
    tag = source_tag(tables_dir)
    root = workspace(spark, "history", tag)
    db = f"airshed_history_{tag}"
    ensure_database(spark, db, f"{root}/_database")
    return db, root


def decode_hourly(spark: SparkSession, tables_dir: str, start: str = DEFAULT_START, end: str = DEFAULT_END) -> DataFrame:
    """Stored hourly responses exploded to one row per response and array position."""
    pin_utc(spark)
    return decode_hourly_payloads(tables.hourly_responses_table(spark, tables_dir), start, end)


def resolve_station_metadata(spark: SparkSession, tables_dir: str) -> DataFrame:
    """City-table attributes for each station, with defaults where the city table lacks the city."""
    return history.resolve_station_metadata(
        tables.stations_table(spark, tables_dir), tables.city_reference_in_stored_order(spark, tables_dir)
    )


def history_frame(spark: SparkSession, tables_dir: str, start: str = DEFAULT_START, end: str = DEFAULT_END) -> DataFrame:
    """The hourly history built from the stored responses (lazy, not written)."""
    pin_utc(spark)
    return history.build_history(
        tables.hourly_responses_table(spark, tables_dir),
        tables.stations_table(spark, tables_dir),
        tables.city_reference_in_stored_order(spark, tables_dir),
        start,
        end,
    )


def export_history_copies(spark: SparkSession, hist: DataFrame, database: str, root: str, table: str = "history") -> str:
    """Replace the Parquet copy and the CSV copy of a history, both ordered by city, then time.

    Both are written as new versions and published as ``table`` and
    ``<table>_csv`` only after the write succeeded, so a failed export
    leaves the previous copies readable, and so does a history without rows,
    which raises ``ValueError``. Returns the Parquet copy's table name.
    """
    order = ["city", "observed_at"]
    name = f"{database}.{table}"
    # Ordered once for both copies; a second ordering would move every row again.
    ordered = hist.repartitionByRange(*order).sortWithinPartitions(*order).persist()
    try:
        publish_table(spark, ordered, name, root, allow_empty=False)
        publish_table(spark, ordered, f"{name}_csv", root, fmt="csv", options=CSV_OPTIONS)
    finally:
        ordered.unpersist()
    return name


def publish_history(spark: SparkSession, hist: DataFrame, tables_dir: str, table: str) -> DataFrame:
    """Export both copies of a history with its profile (``<table>_profile``) and rows per city (``<table>_rows_per_city``)."""
    database, root = _database(spark, tables_dir)
    name = export_history_copies(spark, hist, database, root, table)
    published = spark.table(name)
    publish_table(spark, history.history_profile(published), f"{name}_profile", root)
    publish_table(spark, history.rows_per_city(published), f"{name}_rows_per_city", root)
    profile = spark.table(f"{name}_profile").first()
    log.info("%s profile: %s", table, profile.asDict() if profile else None)
    return published


def build_history(spark: SparkSession, tables_dir: str, start: str = DEFAULT_START, end: str = DEFAULT_END) -> DataFrame:
    """Backfill job: build the history, fail when no city is usable, publish it as ``history`` and return it."""
    return publish_history(spark, history_frame(spark, tables_dir, start, end), tables_dir, "history")


def backfill_exposure(spark: SparkSession, tables_dir: str, start: str = DEFAULT_START, end: str = DEFAULT_END) -> DataFrame:
    """From stored hourly responses straight to population exposure per city, as one plan."""
    hist = history_frame(spark, tables_dir, start, end)
    return analytics.population_exposure(hist)


def extend_history(spark: SparkSession, tables_dir: str, start: str = DEFAULT_START, end: str = DEFAULT_END) -> DataFrame:
    """Add the hours of a new backfill that the stored history lacks; stored rows stay as they are.

    The result is published as ``extended_history``, with its copies and profile. A
    backfill without any usable city publishes nothing.
    """
    pin_utc(spark)
    stored = tables.history_table(spark, tables_dir)
    key = ["city", "observed_at"]
    # The new hours stand grouped by this key already, so only the stored keys move to meet them.
    known = stored.select(*key).distinct().withColumn("_known", F.lit(True))
    new = history_frame(spark, tables_dir, start, end).to(schemas.HISTORY).join(known, key, "left").checkpoint()
    if new.isEmpty():
        log.error("the backfill has no usable city; the history stays as it is")
        return stored
    extended = stored.unionByName(new.where("_known is null").select(stored.columns))
    return publish_history(spark, extended, tables_dir, "extended_history")


def pollution_episodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stretches of days with bad air in each city."""
    pin_utc(spark)
    return analytics.pollution_episodes(tables.history_table(spark, tables_dir))


def history_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What the next backfill has to fetch: the hours that the history lacks."""
    pin_utc(spark)
    return analytics.history_gaps(tables.history_table(spark, tables_dir))


def reconcile_live_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Do the live readings and the backfilled history of the same hours agree?"""
    on_the_hour = F.col("observed_at") == F.date_trunc("hour", "observed_at")
    now = live.stg_weather(spark, tables_dir).where(on_the_hour).withColumnRenamed("temperature_c", "temperature")
    return analytics.reconcile_hours(now, history_frame(spark, tables_dir).withColumnRenamed("temperature_2m", "temperature"))


def export_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the history as sorted Parquet and CSV copies; return its rows with their positions."""
    pin_utc(spark)
    database, root = _database(spark, tables_dir)
    name = export_history_copies(spark, tables.history_table(spark, tables_dir), database, root, "exported_history")
    published = spark.table(name)
    ranked = with_positions(published, [F.col("city").asc_nulls_last(), F.col("observed_at").asc_nulls_last()])
    return ranked.select(*schemas.HISTORY_COLUMNS, F.col("position").cast("bigint"))


def history_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One-row validation profile of the hourly history."""
    return history.history_profile(tables.history_table(spark, tables_dir))


def approx_history_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """History profile with sketched distinct counts of cities and city-days."""
    pin_utc(spark)
    return history.approx_history_profile(tables.history_table(spark, tables_dir))


def rows_per_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row count of the hourly history per city."""
    return history.rows_per_city(tables.history_table(spark, tables_dir))


# ---------------------------------------------------------------- reference SQL
# DuckDB statements of the profile jobs over the history table (session zone UTC).

HISTORY_PROFILE_SQL = """
SELECT count(*) AS rows, count(DISTINCT city) AS cities,
       min(observed_at) AS first_observed_at, max(observed_at) AS last_observed_at,
       count(*) FILTER (WHERE city IS NULL) + count(*) FILTER (WHERE observed_at IS NULL)
         + count(*) FILTER (WHERE temperature_2m IS NULL) AS key_nulls,
       count(european_aqi) / count(*) * 100 AS aqi_present_pct,
       min(european_aqi) AS min_european_aqi, max(european_aqi) AS max_european_aqi,
       min(pm2_5) AS min_pm2_5, max(pm2_5) AS max_pm2_5,
       min(temperature_2m) AS min_temperature_2m, max(temperature_2m) AS max_temperature_2m
FROM air_history
"""

ROWS_PER_CITY_SQL = "SELECT city, count(*) AS rows FROM air_history GROUP BY city"

EXPORT_HISTORY_SQL = "SELECT *, row_number() OVER (ORDER BY city, observed_at) AS position FROM air_history"

_WEATHER_ARRAYS = ["temperature_2m", "relative_humidity_2m", "wind_speed_10m", "weather_code", "precipitation", "apparent_temperature"]
_AIR_ARRAYS = ["pm2_5", "pm10", "european_aqi", "ozone", "nitrogen_dioxide", "sulphur_dioxide", "carbon_monoxide"]
_ALL_ARRAYS = _WEATHER_ARRAYS + _AIR_ARRAYS


def _array(name: str) -> str:
    return f"json_transform(json_extract(body, '$.hourly.{name}'), '[\"VARCHAR\"]') AS a_{name}"


# Parallel unnesting pads shorter lists with NULL, which is what a short array means.
DECODE_HOURLY_PAYLOADS_SQL = f"""
WITH ok AS (
  SELECT city, kind, fetched_at, body FROM hourly_responses
  WHERE status IS NOT NULL AND status < 400 AND coalesce(json_valid(body), false)
    AND json_type(body, '$.hourly.time') = 'ARRAY'),
lists AS (
  SELECT city, kind, fetched_at, json_transform(json_extract(body, '$.hourly.time'), '["VARCHAR"]') AS a_time,
         {", ".join(_array(m) for m in _ALL_ARRAYS)}
  FROM ok),
rows AS (
  SELECT city, kind, fetched_at, unnest(range(len(a_time))) AS pos, unnest(a_time) AS time,
         {", ".join(f"unnest(a_{m}[1:len(a_time)]) AS {m}" for m in _ALL_ARRAYS)}
  FROM lists)
SELECT city, kind, fetched_at, CAST(pos AS INTEGER) AS pos, time,
       {", ".join(f"CASE WHEN kind = '{'weather' if m in _WEATHER_ARRAYS else 'air'}' THEN {m} END AS {m}" for m in _ALL_ARRAYS)}
FROM rows
WHERE regexp_matches(time, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
  AND substr(time, 1, 10) BETWEEN '{DEFAULT_START}' AND '{DEFAULT_END}'
"""
