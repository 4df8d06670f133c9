"""Keeping the city reference and the history usable: one entry per city, and live hours where the history has none."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airshed import schemas
from airshed.operators.cleaning import latest_per_key
from airshed.operators.history import DEFAULT_TIMEZONE, _blank_to_null, label_history, resolve_station_metadata
from airshed.sources.tables import STORED_ORDER


def _spelling(city: str = "city") -> Column:
    """A city's name without regard to case and outer white space."""
    return F.lower(F.regexp_replace(city, r"^\s+|\s+$", ""))


def mend_cities(stations: DataFrame, reference: DataFrame) -> DataFrame:
    """One entry per city: every station, then the cities of ``reference`` that no station spells in any way.

    A station takes population and time zone from the last reference row of its
    exact name, or else of the same name in other spelling. Each country has the
    one name that most reference rows give it. ``reference`` has its stored order.
    """
    reference = reference.where(F.col("city").isNotNull())
    named = reference.where(F.length("country_name") > 0).groupBy("country", "country_name").agg((-F.count("*")).alias("n"))
    names = named.groupBy("country").agg(F.min(F.struct("n", "country_name")).alias("_most"))
    attributes = F.struct("population", "timezone")
    exact = latest_per_key(reference, ["city"], [STORED_ORDER])
    loose = latest_per_key(reference.withColumn("_name", _spelling()), ["_name"], [STORED_ORDER]).select("_name", attributes.alias("_loose"))
    own = stations.select("city", "country", "latitude", "longitude", _spelling().alias("_name"))
    found = own.join(exact.select("city", attributes.alias("_exact")), "city", "left").join(loose, "_name", "left")
    match = F.coalesce("_exact", "_loose")
    mended = found.select(
        "city", "country", "latitude", "longitude", match["population"].alias("population"),
        F.coalesce(_blank_to_null(match["timezone"]), F.lit(DEFAULT_TIMEZONE)).alias("timezone"),
    )
    others = exact.withColumn("_name", _spelling()).join(own.select("_name"), "_name", "left_anti").select(mended.columns)
    out = mended.unionByName(others).join(names, "country", "left")
    return out.withColumn("country_name", F.coalesce("_most.country_name", "country")).select(*schemas.CITIES.fieldNames())


def fill_from_live(history: DataFrame, readings: DataFrame, stations: DataFrame, reference: DataFrame) -> DataFrame:
    """The history, and live readings for the full hours of station cities that it lacks.

    A history row always stays as it is. Measures that live readings do not have are NULL.
    """
    names = {"temperature_c": "temperature_2m", "humidity_pct": "relative_humidity_2m", "wind_speed_kmh": "wind_speed_10m"}
    measures = ["temperature_2m", "relative_humidity_2m", "wind_speed_10m", "weather_code", "pm2_5", "pm10", "european_aqi", "ozone"]
    hours = readings.withColumnsRenamed(names).where(F.col("observed_at") == F.date_trunc("hour", "observed_at")).select("city", "observed_at", *measures)
    hours = hours.join(history.select("city", "observed_at"), ["city", "observed_at"], "left_anti").join(resolve_station_metadata(stations, reference), "city")
    lacking = {f.name: F.lit(None).cast(f.dataType) for f in schemas.HISTORY.fields if f.name in schemas.HOURLY_MEASURES and f.name not in measures}
    return history.unionByName(label_history(hours.withColumns(lacking)).to(schemas.HISTORY))
