"""The hourly history: station metadata, the backfill build and its profiles."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airshed import schemas
from airshed.functions.expressions import (
    aqi_category,
    calendar_parts,
    clean_number,
    parse_observed_at,
    temperature_band,
    who_flags,
)
from airshed.operators.cleaning import latest_per_key
from airshed.sources.payloads import decode_hourly, explode_hourly

# Defaults for a station that the city reference lacks.
DEFAULT_TIMEZONE = "UTC"


def _blank_to_null(c: Column) -> Column:
    return F.when(c.isNull() | (c.cast("string") == F.lit("")), F.lit(None)).otherwise(c)


def last_row_per_city(seed: DataFrame, order_col: str = "_stored_order") -> DataFrame:
    """One reference row per city: the last one in stored order.

    ``order_col`` holds the stored order captured at the scan (see
    ``sources.tables.with_stored_order``). Without it, a monotonically
    increasing id stands in, which follows the order of a single-file input.
    """
    if order_col not in seed.columns:
        seed = seed.withColumn(order_col, F.monotonically_increasing_id())
    return latest_per_key(seed, ["city"], [order_col]).drop(order_col)


def resolve_station_metadata(stations: DataFrame, seed: DataFrame) -> DataFrame:
    """Attach reference attributes to each station by exact city name.

    Coordinates and country come from the station list. Without a matching
    reference row, or where its value is NULL or empty, ``country_name`` is the
    station's country code, ``timezone`` is UTC and ``population`` is NULL.
    """
    ref = last_row_per_city(seed.where(F.col("city").isNotNull())).select(
        "city",
        F.col("country_name").alias("_country_name"),
        F.col("population").alias("_population"),
        F.col("timezone").alias("_timezone"),
    )
    joined = stations.join(ref, "city", "left")
    return joined.select(
        "city",
        "country",
        F.coalesce(_blank_to_null(F.col("_country_name")), F.col("country")).alias("country_name"),
        "latitude",
        "longitude",
        F.col("_population").cast("bigint").alias("population"),
        F.coalesce(_blank_to_null(F.col("_timezone")), F.lit(DEFAULT_TIMEZONE)).alias("timezone"),
    )


def _measure(name: str) -> Column:
    v = clean_number(F.col(name))
    if name in schemas.HOURLY_INTEGER_MEASURES:
        return F.rint(v).try_cast("int").alias(name)
    return v.alias(name)


def coerce_measures(df: DataFrame) -> DataFrame:
    """Make the 13 hourly measures numeric: junk, overflow and NaN become NULL;
    humidity, weather code and AQI round half to even into INT."""
    return df.select(*[_measure(c) if c in schemas.HOURLY_MEASURES else F.col(c) for c in df.columns])


def join_weather_air(rows: DataFrame) -> DataFrame:
    """Weather positions with the air values of the same run and time, for runs in which both calls succeeded.

    ``rows`` holds the positions of both kinds, with air calls marked (see
    ``explode_hourly``). Weather-only hours stay (NULL air); air-only hours go. All
    rows of a run come together once. A run is two responses, so none is large,
    and a city with many rows spreads over its runs.
    """
    is_air = F.col("kind") == "air"
    run = Window.partitionBy("city", "fetched_at")
    air = F.min(F.when(is_air & F.col("time").isNotNull(), F.struct(*schemas.HOURLY_AIR_ARRAYS)))
    # Runs first: what is grouped by run need not move again to be grouped by run and time.
    both = rows.withColumn("_usable", F.max(is_air).over(run)).withColumn("_air", air.over(Window.partitionBy("city", "fetched_at", "time")))
    return both.where((F.col("kind") == "weather") & F.col("_usable")).select(
        "city", "fetched_at", "time", "pos", *schemas.HOURLY_WEATHER_ARRAYS, *[F.col(f"_air.{c}").alias(c) for c in schemas.HOURLY_AIR_ARRAYS]
    )


def attach_station_columns(hourly: DataFrame, stations_meta: DataFrame) -> DataFrame:
    """Put the resolved station attributes on each hourly row; rows of unknown cities drop."""
    return hourly.join(stations_meta, "city", "inner")


def build_history(responses: DataFrame, stations: DataFrame, seed: DataFrame, start=None, end=None) -> DataFrame:
    """Build the 30-column hourly history from stored backfill responses.

    A run is one (city, fetched_at) of a station city. It is used when both its
    weather and its air call succeeded and the weather body has a non-empty
    ``hourly.time``. Each weather position gives a row; air values join on equal
    time (air-only hours are dropped, a run without air data keeps NULLs).
    Measures are coerced to numbers with junk as NULL; humidity, weather code
    and AQI round half to even. Rows without a valid time or temperature, or
    outside [start, end], are dropped, and per (city, observed_at) the earliest
    run, then the lowest position, wins.
    """
    hourly = join_weather_air(explode_hourly(decode_hourly(responses), start, end, mark_air=True))
    placed = attach_station_columns(hourly, resolve_station_metadata(stations, seed))
    typed = coerce_measures(
        placed.select(
            "city",
            "country",
            "country_name",
            "latitude",
            "longitude",
            "population",
            "timezone",
            "fetched_at",
            "pos",
            parse_observed_at(F.col("time")).alias("observed_at"),
            *schemas.HOURLY_MEASURES,
        )
    )
    valid = typed.where(F.col("observed_at").isNotNull() & F.col("temperature_2m").isNotNull())
    if start is not None:
        valid = valid.where(F.to_date("observed_at") >= F.to_date(F.lit(str(start))))
    if end is not None:
        valid = valid.where(F.to_date("observed_at") <= F.to_date(F.lit(str(end))))
    first = latest_per_key(valid, schemas.READING_KEY, ["fetched_at", "pos"], newest=False)
    return label_history(first.drop("fetched_at", "pos"))


def label_history(df: DataFrame) -> DataFrame:
    """Add bands, UTC calendar parts and WHO flags, and put the 30 columns in order.

    Columns beyond the 30 follow them in their existing order.
    """
    derived = {
        "aqi_category": aqi_category("european_aqi"),
        "temperature_band": temperature_band("temperature_2m"),
        **calendar_parts("observed_at"),
        **who_flags("pm2_5"),
    }
    out = df.withColumns(derived)
    return order_history_columns(out)


def order_history_columns(df: DataFrame) -> DataFrame:
    """The 30 known columns first, in their fixed order, then any extras; ``time`` dropped."""
    known = [c for c in schemas.HISTORY_COLUMNS if c in df.columns]
    extra = [c for c in df.columns if c not in known and c != "time"]
    return df.select(*known, *extra)


def history_profile(history: DataFrame) -> DataFrame:
    """One-row profile: size, coverage, key NULL cells, AQI coverage and value ranges."""
    return history.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("city").alias("cities"),
        F.min("observed_at").alias("first_observed_at"),
        F.max("observed_at").alias("last_observed_at"),
        (
            F.count_if(F.col("city").isNull())
            + F.count_if(F.col("observed_at").isNull())
            + F.count_if(F.col("temperature_2m").isNull())
        ).alias("key_nulls"),
        (F.try_divide(F.count("european_aqi"), F.count(F.lit(1))) * 100).alias("aqi_present_pct"),
        F.min("european_aqi").alias("min_european_aqi"),
        F.max("european_aqi").alias("max_european_aqi"),
        F.min("pm2_5").alias("min_pm2_5"),
        F.max("pm2_5").alias("max_pm2_5"),
        F.min("temperature_2m").alias("min_temperature_2m"),
        F.max("temperature_2m").alias("max_temperature_2m"),
    ).select(
        F.col("rows").cast("bigint"),
        F.col("cities").cast("bigint"),
        "first_observed_at",
        "last_observed_at",
        F.col("key_nulls").cast("bigint"),
        "aqi_present_pct",
        F.col("min_european_aqi").cast("int"),
        F.col("max_european_aqi").cast("int"),
        "min_pm2_5",
        "max_pm2_5",
        "min_temperature_2m",
        "max_temperature_2m",
    )


def approx_history_profile(history: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Profile for very large histories: exact size and time range, sketched distinct counts.

    Distinct cities and city-days come from HyperLogLog++ sketches with
    relative standard deviation ``rsd``, merged across partitions, so no set of
    keys is ever gathered in one place.
    """
    city_day = F.when(F.col("city").isNotNull(), F.concat_ws("\u0000", F.col("city"), F.to_date("observed_at").cast("string")))
    return history.agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"),
        F.min("observed_at").alias("first_observed_at"),
        F.max("observed_at").alias("last_observed_at"),
        F.approx_count_distinct("city", rsd).cast("bigint").alias("cities"),
        F.approx_count_distinct(city_day, rsd).cast("bigint").alias("city_days"),
    )


def rows_per_city(history: DataFrame) -> DataFrame:
    """Row count per city; a NULL city forms one row."""
    return history.groupBy("city").agg(F.count(F.lit(1)).alias("rows"))
