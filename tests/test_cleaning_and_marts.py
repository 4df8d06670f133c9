"""Cleaning, newest-row selection, enrichment and checks on small made-up readings."""

from __future__ import annotations

import datetime as dt

import pytest

from airshed import schemas
from airshed.operators import cleaning, marts

# Made-up landing lines for the tests: (city, country, weather time, temperature, aqi, ingested_at).


def landing(spark, rows):
    data = []
    for city, country, time, temp, aqi, ingested in rows:
        weather = None if time is None and temp is None else (time, temp, 50, 10.0, 1)
        data.append((city, country, 1.0, 2.0, weather, ("x", 1.0, 2.0, aqi, 3.0), ingested))
    return spark.createDataFrame(data, schemas.LANDING)


def test_newest_ingest_wins_whole_row(spark):
    df = landing(
        spark,
        [
            ("A", "XA", "2025-06-14T15:45", 20.0, 10, "2025-06-14T15:50:00Z"),
            ("A", "XA", "2025-06-14T15:45", 21.0, None, "2025-06-14T15:55:00Z"),
            ("A", "XA", "2025-06-14T15:45", 22.0, 30, "not a time"),
        ],
    )
    out = marts.stg_weather(cleaning.clean_readings(df).select(*schemas.RAW_COLUMNS)).collect()
    assert len(out) == 1
    assert out[0]["temperature_c"] == 21.0 and out[0]["european_aqi"] is None
    assert out[0]["aqi_category"] == "Unknown"


def test_invalid_repeat_never_displaces_valid_row(spark):
    df = landing(
        spark,
        [
            ("A", "XA", "2025-06-14T15:45", 20.0, 10, "2025-06-14T15:50:00Z"),
            ("A", "XA", "2025-06-14T15:45", None, 10, "2025-06-14T15:55:00Z"),
        ],
    )
    out = cleaning.clean_readings(df).collect()
    assert [r["temperature_2m"] for r in out] == [20.0]


def test_times_are_not_truncated_and_bad_rows_drop(spark):
    df = landing(
        spark,
        [
            ("A", "XA", "2025-06-14T15:30", 20.0, 10, "2025-06-14T15:50:00Z"),
            ("A", "XA", "2025-06-14T15:45", 20.0, 10, "2025-06-14T15:50:00Z"),
            ("A", "XA", "bad", 20.0, 10, "2025-06-14T15:50:00Z"),
            ("A", "XA", "2025-06-14T15:45:00", 20.0, 10, "2025-06-14T15:50:00Z"),
            (None, None, None, None, None, None),
        ],
    )
    assert cleaning.clean_readings(df).count() == 2


def test_landing_rejects_has_four_reasons(spark):
    df = landing(
        spark,
        [
            (None, "XA", "2025-06-14T15:30", 20.0, 10, "2025-06-14T15:50:00Z"),
            ("A", "XA", "bad", 20.0, 10, "2025-06-14 15:50:00"),
            ("A", "XA", "2025-06-14T15:45", 20.0, 10, "2025-06-14T15:50:00Z"),
        ],
    )
    got = {r["reason"]: (r["rows"], r["bad_ingested_at"]) for r in cleaning.landing_rejects(df).collect()}
    assert got == {"missing_city": (1, 0), "bad_observed_at": (1, 1), "missing_temperature": (0, 0), "accepted": (1, 0)}


@pytest.mark.parametrize("partitions", [1, 3, 8])
def test_result_does_not_depend_on_partitioning(spark, partitions):
    rows = [
        ("A", "XA", f"2025-06-14T15:{m:02d}", float(m), m, f"2025-06-14T16:{s:02d}:00Z")
        for m in range(0, 60, 15)
        for s in range(0, 30, 5)
    ]
    df = landing(spark, rows).repartition(partitions)
    out = sorted((r["observed_at"], r["ingested_at"]) for r in cleaning.clean_readings(df).collect())
    assert out == [(dt.datetime(2025, 6, 14, 15, m), dt.datetime(2025, 6, 14, 16, 25)) for m in range(0, 60, 15)]
