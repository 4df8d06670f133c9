"""Staging views, the fact table and the KPI marts of the live path."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airshed import schemas
from airshed.functions.expressions import reading_id, round_half_away, rounded_mean, temperature_band
from airshed.functions.positions import with_positions
from airshed.operators.cleaning import latest_per_key

MEASURE_RENAMES = {
    "temperature_2m": "temperature_c",
    "relative_humidity_2m": "humidity_pct",
    "wind_speed_10m": "wind_speed_kmh",
}

FACT_COLUMNS = [
    "reading_id",
    "city",
    "country",
    "country_name",
    "population",
    "timezone",
    "observed_at",
    "temperature_c",
    "humidity_pct",
    "wind_speed_kmh",
    "weather_code",
    "pm10",
    "pm2_5",
    "european_aqi",
    "ozone",
    "aqi_category",
    "temperature_band",
    "ingested_at",
]


def latest_reading(raw: DataFrame) -> DataFrame:
    """The whole row with the newest ``ingested_at`` per (city, observed_at); NULL ranks lowest.

    Removes the repeats that arrive across polls. Times are not truncated, so
    15:30 and 15:45 stay two readings.
    """
    return latest_per_key(raw.select(*schemas.RAW_COLUMNS), schemas.READING_KEY, ["ingested_at"])


def stg_weather(raw: DataFrame) -> DataFrame:
    """Staging model: newest reading per key with three measures renamed."""
    return latest_reading(raw).withColumnsRenamed(MEASURE_RENAMES)


def stg_cities(cities: DataFrame) -> DataFrame:
    """Staging model of the city reference, coordinates renamed; every row kept."""
    return cities.select(
        "city",
        "country",
        "country_name",
        F.col("latitude").alias("city_latitude"),
        F.col("longitude").alias("city_longitude"),
        "population",
        "timezone",
    )


def enrich_readings(stg: DataFrame, cities: DataFrame) -> DataFrame:
    """Left-join the city attributes on city and country (exact text).

    Unmatched readings keep NULL attributes; a repeated reference pair repeats
    the reading. The dimension is small next to the readings, so Spark
    broadcasts it when its measured size is under the broadcast threshold and
    falls back to a shuffle join (with adaptive skew splitting) otherwise.
    """
    dim = cities.select("city", "country", "country_name", "population", "timezone")
    return stg.join(dim, ["city", "country"], "left")


def fct_weather_readings(stg: DataFrame, cities: DataFrame) -> DataFrame:
    """Fact table: enriched newest readings with a hashed id and a temperature band."""
    enriched = enrich_readings(stg, cities)
    return enriched.select(
        reading_id("city", "observed_at").alias("reading_id"),
        "city",
        "country",
        "country_name",
        "population",
        "timezone",
        "observed_at",
        "temperature_c",
        "humidity_pct",
        "wind_speed_kmh",
        "weather_code",
        "pm10",
        "pm2_5",
        "european_aqi",
        "ozone",
        "aqi_category",
        temperature_band("temperature_c").alias("temperature_band"),
        "ingested_at",
    )


def agg_weather_by_city(fact: DataFrame) -> DataFrame:
    """Weather KPIs per (city, country); rounding is half away from zero."""
    return fact.groupBy("city", "country").agg(
        F.count(F.lit(1)).alias("reading_count"),
        rounded_mean("temperature_c", 2).alias("avg_temperature_c"),
        round_half_away(F.min("temperature_c"), 2).alias("min_temperature_c"),
        round_half_away(F.max("temperature_c"), 2).alias("max_temperature_c"),
        rounded_mean("humidity_pct", 1).alias("avg_humidity_pct"),
        round_half_away(F.max("wind_speed_kmh"), 1).alias("max_wind_speed_kmh"),
        F.max("observed_at").alias("latest_observed_at"),
    )


def agg_air_quality_by_country(fact: DataFrame) -> DataFrame:
    """Air-quality KPIs per (country, country_name); means are over readings.

    NULL keys form their own groups, so a reading without a matching city row
    splits its country (the uniqueness check on ``country`` reports it).
    """
    return fact.groupBy("country", "country_name").agg(
        F.count(F.lit(1)).alias("reading_count"),
        rounded_mean("pm2_5", 2).alias("avg_pm2_5"),
        rounded_mean("pm10", 2).alias("avg_pm10"),
        rounded_mean("european_aqi", 1).alias("avg_european_aqi"),
        rounded_mean("ozone", 1).alias("avg_ozone"),
        F.max("observed_at").alias("latest_observed_at"),
    )


def country_air_leaderboard(air_by_country: DataFrame) -> DataFrame:
    """Countries from worst to cleanest average AQI with explicit positions 1..n.

    Ties are broken by country, then country name; NULLs sort last.
    """
    ranked = with_positions(
        air_by_country.select("country", "country_name", "avg_european_aqi", "reading_count"),
        [
            F.col("avg_european_aqi").desc_nulls_last(),
            F.col("country").asc_nulls_last(),
            F.col("country_name").asc_nulls_last(),
        ],
    )
    return ranked.select(
        F.col("position").cast("int").alias("position"),
        "country",
        "country_name",
        "avg_european_aqi",
        "reading_count",
    )
