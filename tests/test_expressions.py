"""Band limits, time parsing, ids, rounding and flags on small literal inputs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from airshed.functions import expressions as X


def test_aqi_bands_inclusive(spark):
    values = [None, -1, 20, 21, 40, 41, 60, 61, 80, 81, 100, 101]
    df = spark.createDataFrame([(v,) for v in values], "aqi int")
    got = [r[0] for r in df.select(X.aqi_category("aqi")).collect()]
    assert got == [
        "Unknown", "Good", "Good", "Fair", "Fair", "Moderate", "Moderate",
        "Poor", "Poor", "Very poor", "Very poor", "Extremely poor",
    ]


def test_temperature_bands_exclusive(spark):
    values = [None, -0.1, 0.0, 9.9, 10.0, 20.0, 30.0]
    df = spark.createDataFrame([(v,) for v in values], "t double")
    got = [r[0] for r in df.select(X.temperature_band("t")).collect()]
    assert got == ["Unknown", "Freezing", "Cold", "Cold", "Mild", "Warm", "Hot"]


def test_who_flags_missing_is_false(spark):
    values = [None, "NaN", "5", "5.1", "15", "15.1"]
    df = spark.createDataFrame([(v,) for v in values], "pm string").select(X.clean_number("pm").alias("pm"))
    flags = X.who_flags("pm")
    rows = df.select(flags["pm25_exceeds_who_24h"], flags["pm25_exceeds_who_annual"]).collect()
    assert [r[0] for r in rows] == [False, False, False, False, False, True]
    assert [r[1] for r in rows] == [False, False, False, True, True, True]


def test_time_formats_are_exact(spark):
    rows = [("2025-06-14T15:45",), ("bad",), ("2025-06-14T15:45:00",), ("14/06/2025 15:45",), (None,)]
    df = spark.createDataFrame(rows, "t string")
    got = [r[0] for r in df.select(X.parse_observed_at("t")).collect()]
    assert got[0] == dt.datetime(2025, 6, 14, 15, 45)
    assert got[1:] == [None, None, None, None]
    ing = spark.createDataFrame([("2025-06-14T15:50:19Z",), ("2025-06-14 15:50:19",)], "t string")
    got = [r[0] for r in ing.select(X.parse_ingested_at("t")).collect()]
    assert got == [dt.datetime(2025, 6, 14, 15, 50, 19), None]


def test_integer_measures_round_half_even(spark):
    df = spark.createDataFrame([("20.5",), ("21.5",), ("n/a",), ("1e20",)], "v string")
    got = [r[0] for r in df.select(F.rint(X.clean_number("v")).try_cast("int")).collect()]
    assert got == [20, 22, None, None]


def test_rounding_modes(spark):
    df = spark.createDataFrame([(0.125,), (-2.5,), (1.005,)], "x double")
    rows = df.select(X.round_half_away("x", 2), X.round_half_even("x", 2), X.round_half_away("x", 0)).collect()
    assert rows[0][0] == 0.13 and rows[0][1] == 0.12
    assert rows[1][2] == -3.0
    # 1.005 * 100 is just below 100.5 in binary, so both modes give 1.0.
    assert rows[2][0] == 1.0 and rows[2][1] == 1.0


def test_reading_id(spark):
    # A made-up reading: the id is the MD5 of "Berlin|2026-06-14 15:45:00+00".
    df = spark.createDataFrame([("Berlin", dt.datetime(2026, 6, 14, 15, 45))], "city string, observed_at timestamp")
    assert df.select(X.reading_id()).first()[0] == "ee6f48a1ba73e71b755ba8731b030b09"
    nulls = spark.createDataFrame([(None, dt.datetime(2026, 6, 14, 15, 45))], "city string, observed_at timestamp")
    assert nulls.select(X.reading_id()).first()[0] is None


def test_calendar_parts_utc(spark):
    df = spark.createDataFrame([(dt.datetime(2025, 6, 30, 23, 0),)], "observed_at timestamp")
    r = df.select(*[c.alias(n) for n, c in X.calendar_parts().items()]).first()
    assert (r["date"], r["month"], r["month_name"], r["hour"], r["weekday"]) == ("2025-06-30", 6, "Jun", 23, "Monday")
