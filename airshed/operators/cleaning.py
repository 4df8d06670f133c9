"""Cleaning the live readings: flatten, validate, keep one row per key, label AQI."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airshed import schemas
from airshed.functions.expressions import aqi_category, parse_ingested_at, parse_observed_at


def valid_reading():
    """A reading is usable when it has a city, an observation time and a temperature."""
    return F.col("city").isNotNull() & F.col("observed_at").isNotNull() & F.col("temperature_2m").isNotNull()


def flatten_readings(landing: DataFrame) -> DataFrame:
    """Lift the nested landing blocks into the 14 flat, typed reading columns.

    ``observed_at`` comes from ``weather.time``; ``air_quality.time`` is not used.
    Humidity, weather code and AQI narrow to INT, a value outside INT giving
    NULL. Nothing raises on bad input. Extra columns of ``landing`` (such as
    ``source_file``) are kept at the end.
    """
    extra = [c for c in landing.columns if c not in {f.name for f in schemas.LANDING.fields}]
    return landing.select(
        F.col("city"),
        F.col("country"),
        F.col("latitude"),
        F.col("longitude"),
        parse_observed_at(F.col("weather.time")).alias("observed_at"),
        F.col("weather.temperature_2m").alias("temperature_2m"),
        F.col("weather.relative_humidity_2m").try_cast("int").alias("relative_humidity_2m"),
        F.col("weather.wind_speed_10m").alias("wind_speed_10m"),
        F.col("weather.weather_code").try_cast("int").alias("weather_code"),
        F.col("air_quality.pm10").alias("pm10"),
        F.col("air_quality.pm2_5").alias("pm2_5"),
        F.col("air_quality.european_aqi").try_cast("int").alias("european_aqi"),
        F.col("air_quality.ozone").alias("ozone"),
        parse_ingested_at(F.col("ingested_at")).alias("ingested_at"),
        *extra,
    )


def drop_incomplete_readings(df: DataFrame) -> DataFrame:
    """Drop rows without city, observation time or temperature; missing air values are fine."""
    return df.where(valid_reading())


def latest_per_key(df: DataFrame, key: Sequence[str], order: Sequence[str], newest: bool = True) -> DataFrame:
    """Keep one whole row per ``key``: the greatest (or least) by ``order``.

    NULL ranks lowest in ``order``; remaining ties are broken by the other
    columns, so the choice is deterministic. Implemented as an aggregate of a
    struct, which Spark pre-aggregates on the map side before the shuffle, so
    a key with very many copies never lands whole in one task.
    """
    key = list(key)
    order = list(order)
    rest = [c for c in df.columns if c not in key and c not in order]
    packed = F.struct(*[F.col(c) for c in order + rest])
    pick = F.max(packed) if newest else F.min(packed)
    return df.groupBy(*key).agg(pick.alias("_row")).select(
        *[F.col(c) if c in key else F.col(f"_row.{c}").alias(c) for c in df.columns]
    )


def with_aqi_category(df: DataFrame) -> DataFrame:
    return df.withColumn("aqi_category", aqi_category("european_aqi"))


def clean_readings(landing: DataFrame, key: Sequence[str] = schemas.READING_KEY) -> DataFrame:
    """Flatten, drop incomplete rows, keep one row per key, label AQI (processed column order).

    Incomplete rows are dropped before deduplication, so an invalid repeat never
    displaces a valid row. Among valid rows of a key the newest ingest is kept.
    """
    flat = drop_incomplete_readings(flatten_readings(landing))
    kept = latest_per_key(flat.select(*schemas.FLAT_COLUMNS), key, ["ingested_at"])
    return with_aqi_category(kept).select(*schemas.PROCESSED_COLUMNS)


def clean_file_batch(landing: DataFrame, file_col: str = "source_file") -> DataFrame:
    """Clean a batch of landing lines file by file: one row per (file, city, observed_at).

    A reading that arrives in two files is kept twice, as the append-only
    processed folder expects. The file's name stays as ``source_file``.
    """
    flat = drop_incomplete_readings(flatten_readings(landing))
    kept = latest_per_key(flat.select(*schemas.FLAT_COLUMNS, file_col), [file_col, *schemas.READING_KEY], ["ingested_at"])
    return with_aqi_category(kept).select(*schemas.PROCESSED_COLUMNS, F.col(file_col).alias("source_file"))


def landing_rejects(landing: DataFrame) -> DataFrame:
    """Count landing lines by the first cleaning rule they fail, or ``accepted``.

    Always four rows, with zero counts where no line has that reason;
    ``bad_ingested_at`` counts the lines of each reason whose ingest stamp is
    missing or malformed.
    """
    reasons = ["missing_city", "bad_observed_at", "missing_temperature", "accepted"]
    reason = (
        F.when(F.col("city").isNull(), "missing_city")
        .when(parse_observed_at(F.col("weather.time")).isNull(), "bad_observed_at")
        .when(F.col("weather.temperature_2m").isNull(), "missing_temperature")
        .otherwise("accepted")
    )
    bad_ingest = parse_ingested_at(F.col("ingested_at")).isNull()
    # One aggregate pass; the four reasons become rows afterwards.
    aggs = []
    for r in reasons:
        aggs.append(F.count_if(F.col("_r") == r).alias(f"{r}__rows"))
        aggs.append(F.count_if((F.col("_r") == r) & F.col("_bad")).alias(f"{r}__bad"))
    counts = landing.select(reason.alias("_r"), bad_ingest.alias("_bad")).agg(*aggs)
    stacked = ", ".join(f"'{r}', `{r}__rows`, `{r}__bad`" for r in reasons)
    return counts.selectExpr(f"stack({len(reasons)}, {stacked}) as (reason, rows, bad_ingested_at)").select(
        "reason", F.col("rows").cast("bigint"), F.col("bad_ingested_at").cast("bigint")
    )
