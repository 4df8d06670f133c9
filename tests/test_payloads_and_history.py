"""Decoding stored responses and building the hourly history from made-up bodies."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from airshed import schemas
from airshed.operators import history

T0 = dt.datetime(2025, 6, 1, 0, 0, 3)


def responses(spark, rows):
    return spark.createDataFrame(rows, schemas.RESPONSES)


def hourly_body(times, **arrays):
    return json.dumps({"hourly": {"time": times, **arrays}})


def stations_and_seed(spark):
    # Made-up station list and city reference for the tests.
    stations = spark.createDataFrame(
        [("A", "XA", 1.0, 2.0), ("B", "XB", 3.0, 4.0), ("C", "XC", 5.0, 6.0)], schemas.STATIONS
    )
    seed = spark.createDataFrame(
        [
            ("A", "XA", "Aland", 0.0, 0.0, 100, "Etc/GMT-1"),
            ("A", "XA", "Aland", 0.0, 0.0, 200, ""),
            ("B", "XB", None, 0.0, 0.0, 300, "Etc/GMT-2"),
        ],
        schemas.CITIES,
    ).coalesce(1)
    return stations, seed


def test_station_metadata_defaults_and_last_row_wins(spark):
    stations, seed = stations_and_seed(spark)
    got = {r["city"]: r for r in history.resolve_station_metadata(stations, seed).collect()}
    assert (got["A"]["population"], got["A"]["timezone"], got["A"]["country_name"]) == (200, "UTC", "Aland")
    assert (got["B"]["country_name"], got["B"]["timezone"]) == ("XB", "Etc/GMT-2")
    assert (got["C"]["country_name"], got["C"]["timezone"], got["C"]["population"]) == ("XC", "UTC", None)
    assert got["C"]["latitude"] == 5.0


def test_history_run_rules(spark):
    stations, seed = stations_and_seed(spark)
    times = ["2025-06-01T00:00", "2025-06-01T01:00"]
    weather = hourly_body(times, temperature_2m=[10.0, 11.0], relative_humidity_2m=[50.5, 51.5])
    rows = [
        # A: both calls fine; the air data has one extra air-only hour.
        ("A", "weather", T0, 200, weather),
        ("A", "air", T0, 200, hourly_body(times + ["2025-06-01T02:00"], pm2_5=[20.0, "n/a", 1.0], european_aqi=[20.5, 101, 1])),
        # B: the air call failed, so the city is skipped.
        ("B", "weather", T0, 200, weather),
        ("B", "air", T0, 429, '{"error": true}'),
        # C: the air body is empty, so the city stays with NULL air values.
        ("C", "weather", T0, 200, weather),
        ("C", "air", T0, 200, '{"hourly": {}}'),
        # A again, a later run with revised values: the earlier run wins.
        ("A", "weather", T0 + dt.timedelta(days=1), 200, hourly_body(times, temperature_2m=[99.0, 99.0])),
        ("A", "air", T0 + dt.timedelta(days=1), 200, hourly_body(times, pm2_5=[99.0, 99.0])),
    ]
    out = history.build_history(responses(spark, rows), stations, seed, "2025-06-01", "2026-06-01").collect()
    by = {(r["city"], r["hour"]): r for r in out}
    assert sorted(by) == [("A", 0), ("A", 1), ("C", 0), ("C", 1)]
    a0, a1 = by[("A", 0)], by[("A", 1)]
    assert (a0["temperature_2m"], a0["pm2_5"], a0["european_aqi"], a0["aqi_category"]) == (10.0, 20.0, 20, "Good")
    assert (a1["pm2_5"], a1["european_aqi"], a1["relative_humidity_2m"]) == (None, 101, 52)
    assert a0["relative_humidity_2m"] == 50 and a0["pm25_exceeds_who_24h"] and not a1["pm25_exceeds_who_24h"]
    assert by[("C", 0)]["pm2_5"] is None and by[("C", 0)]["aqi_category"] == "Unknown"
    assert by[("C", 0)]["weekday"] == "Sunday" and by[("C", 0)]["date"] == "2025-06-01"
    assert list(out[0].asDict()) == schemas.HISTORY_COLUMNS


@pytest.mark.parametrize("end,expected", [("2025-06-01", 1), ("2025-05-31", 0)])
def test_history_range_end_is_inclusive(spark, end, expected):
    stations, seed = stations_and_seed(spark)
    rows = [
        ("C", "weather", T0, 200, hourly_body(["2025-06-01T23:00", "2025-06-02T00:00"], temperature_2m=[1.0, 2.0])),
        ("C", "air", T0, 200, "{}"),
    ]
    got = history.build_history(responses(spark, rows), stations, seed, "2025-05-01", end).count()
    assert got == expected


def test_last_seed_row_wins_across_files(spark, scratch):
    import os
    import uuid

    import pyarrow as pa
    import pyarrow.parquet as pq

    from airshed.sources.tables import city_reference_in_stored_order

    # Two made-up seed files. The later one by name is the larger, which Spark
    # packs into a partition first; its row for city A must still win.
    folder = os.path.join(scratch, "seed-" + uuid.uuid4().hex[:8])
    os.makedirs(os.path.join(folder, "city_reference.parquet"))
    cols = [f.name for f in schemas.CITIES.fields]

    def write(name, rows):
        table = pa.table({c: [r[i] for r in rows] for i, c in enumerate(cols)})
        pq.write_table(table, os.path.join(folder, "city_reference.parquet", name))

    write("part-0.parquet", [("A", "XA", "Aland", 0.0, 0.0, 100, "UTC")])
    write("part-1.parquet", [(f"Z{i}", "XZ", "Zed", 0.0, 0.0, i, "UTC") for i in range(2000)] + [("A", "XA", "Aland", 0.0, 0.0, 200, "UTC")])
    seed = city_reference_in_stored_order(spark, folder)
    stations = spark.createDataFrame([("A", "XA", 1.0, 2.0)], schemas.STATIONS)
    assert history.resolve_station_metadata(stations, seed).first()["population"] == 200


def test_history_reads_the_responses_once(spark, sf0001):
    from airshed.sources import tables

    built = history.build_history(
        tables.hourly_responses_table(spark, sf0001), tables.stations_table(spark, sf0001), tables.city_reference_table(spark, sf0001)
    )
    plan = built._jdf.queryExecution().executedPlan().toString()
    assert sum("FileScan" in line and "body" in line for line in plan.split("\n")) == 1
