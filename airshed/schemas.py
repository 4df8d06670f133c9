"""Declared schemas and column orders. Nothing in the package infers a schema."""

from __future__ import annotations

from pyspark.sql import types as T

# Nested blocks of a landing record, as the live collectors write them.
WEATHER_BLOCK = T.StructType(
    [
        T.StructField("time", T.StringType()),
        T.StructField("temperature_2m", T.DoubleType()),
        T.StructField("relative_humidity_2m", T.LongType()),
        T.StructField("wind_speed_10m", T.DoubleType()),
        T.StructField("weather_code", T.LongType()),
    ]
)
AIR_BLOCK = T.StructType(
    [
        T.StructField("time", T.StringType()),
        T.StructField("pm10", T.DoubleType()),
        T.StructField("pm2_5", T.DoubleType()),
        T.StructField("european_aqi", T.LongType()),
        T.StructField("ozone", T.DoubleType()),
    ]
)

# One NDJSON line of a landing file.
LANDING = T.StructType(
    [
        T.StructField("city", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("weather", WEATHER_BLOCK),
        T.StructField("air_quality", AIR_BLOCK),
        T.StructField("ingested_at", T.StringType()),
    ]
)
# The landing table keeps the name of the file each line came from.
LANDING_TABLE = T.StructType(LANDING.fields + [T.StructField("source_file", T.StringType())])

STATIONS = T.StructType(
    [
        T.StructField("city", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
    ]
)

CITIES = T.StructType(
    [
        T.StructField("city", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("country_name", T.StringType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("population", T.LongType()),
        T.StructField("timezone", T.StringType()),
    ]
)

RESPONSES = T.StructType(
    [
        T.StructField("city", T.StringType()),
        T.StructField("kind", T.StringType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("status", T.IntegerType()),
        T.StructField("body", T.StringType()),
    ]
)

# Flat, typed reading; the order the cleaning job writes to the processed folder.
READING_FIELDS = [
    ("city", T.StringType()),
    ("country", T.StringType()),
    ("latitude", T.DoubleType()),
    ("longitude", T.DoubleType()),
    ("observed_at", T.TimestampType()),
    ("temperature_2m", T.DoubleType()),
    ("relative_humidity_2m", T.IntegerType()),
    ("wind_speed_10m", T.DoubleType()),
    ("weather_code", T.IntegerType()),
    ("pm10", T.DoubleType()),
    ("pm2_5", T.DoubleType()),
    ("european_aqi", T.IntegerType()),
    ("ozone", T.DoubleType()),
    ("ingested_at", T.TimestampType()),
]
FLAT_COLUMNS = [name for name, _ in READING_FIELDS]
PROCESSED_COLUMNS = FLAT_COLUMNS + ["aqi_category"]
# The raw table puts the label before the ingest time.
RAW_COLUMNS = FLAT_COLUMNS[:-1] + ["aqi_category", "ingested_at"]
RAW = T.StructType(
    [T.StructField(n, t) for n, t in READING_FIELDS[:-1]]
    + [T.StructField("aqi_category", T.StringType()), T.StructField("ingested_at", T.TimestampType())]
)
PROCESSED = T.StructType(
    [T.StructField(n, t) for n, t in READING_FIELDS] + [T.StructField("aqi_category", T.StringType())]
)

READING_KEY = ["city", "observed_at"]

# The hourly history: 30 columns in this order.
HISTORY = T.StructType(
    [
        T.StructField("city", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("country_name", T.StringType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("population", T.LongType()),
        T.StructField("timezone", T.StringType()),
        T.StructField("observed_at", T.TimestampType()),
        T.StructField("date", T.StringType()),
        T.StructField("month", T.IntegerType()),
        T.StructField("month_name", T.StringType()),
        T.StructField("hour", T.IntegerType()),
        T.StructField("weekday", T.StringType()),
        T.StructField("temperature_2m", T.DoubleType()),
        T.StructField("apparent_temperature", T.DoubleType()),
        T.StructField("relative_humidity_2m", T.IntegerType()),
        T.StructField("wind_speed_10m", T.DoubleType()),
        T.StructField("precipitation", T.DoubleType()),
        T.StructField("weather_code", T.IntegerType()),
        T.StructField("temperature_band", T.StringType()),
        T.StructField("pm2_5", T.DoubleType()),
        T.StructField("pm10", T.DoubleType()),
        T.StructField("european_aqi", T.IntegerType()),
        T.StructField("aqi_category", T.StringType()),
        T.StructField("ozone", T.DoubleType()),
        T.StructField("nitrogen_dioxide", T.DoubleType()),
        T.StructField("sulphur_dioxide", T.DoubleType()),
        T.StructField("carbon_monoxide", T.DoubleType()),
        T.StructField("pm25_exceeds_who_24h", T.BooleanType()),
        T.StructField("pm25_exceeds_who_annual", T.BooleanType()),
    ]
)
HISTORY_COLUMNS = [f.name for f in HISTORY.fields]

# Arrays of an hourly backfill body, per kind of call.
HOURLY_WEATHER_ARRAYS = [
    "temperature_2m",
    "relative_humidity_2m",
    "wind_speed_10m",
    "weather_code",
    "precipitation",
    "apparent_temperature",
]
HOURLY_AIR_ARRAYS = [
    "pm2_5",
    "pm10",
    "european_aqi",
    "ozone",
    "nitrogen_dioxide",
    "sulphur_dioxide",
    "carbon_monoxide",
]
HOURLY_MEASURES = HOURLY_WEATHER_ARRAYS + HOURLY_AIR_ARRAYS
# Measures the history stores as whole numbers.
HOURLY_INTEGER_MEASURES = ["relative_humidity_2m", "weather_code", "european_aqi"]

# The five metrics a dashboard user can plot; european_aqi is the default.
METRICS = ["european_aqi", "pm2_5", "pm10", "ozone", "nitrogen_dioxide"]
DEFAULT_METRIC = "european_aqi"
