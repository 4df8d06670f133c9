"""Incremental ingest, raw reload, upserts and publishing on made-up landing files."""

from __future__ import annotations

import json
import os
import uuid

import pytest

from airshed import schemas
from airshed.operators.merge import merge_latest
from airshed.plans import live
from airshed.session import workspace
from airshed.sources.catalog import publish_table


def line(city, time, temp, ingested):
    """One made-up NDJSON landing line."""
    return json.dumps(
        {
            "city": city, "country": "XA", "latitude": 1.0, "longitude": 2.0,
            "weather": {"time": time, "temperature_2m": temp, "relative_humidity_2m": 50, "wind_speed_10m": 3.0, "weather_code": 1},
            "air_quality": {"time": time, "pm10": 1.0, "pm2_5": 2.0, "european_aqi": 30, "ozone": 4.0},
            "ingested_at": ingested,
        }
    )


@pytest.fixture()
def place(scratch):
    root = os.path.join(scratch, "stream-" + uuid.uuid4().hex[:8])
    os.makedirs(os.path.join(root, "landing"))
    return root


def land(root, name, lines):
    with open(os.path.join(root, "landing", name), "w", encoding="utf-8") as fh:
        fh.write("\n".join(lines) + "\n")


def layout_for(root):
    return live.LiveLayout(root=root, database="t_" + uuid.uuid4().hex[:8])


def test_merge_is_order_independent_and_idempotent(spark, place):
    def rows(temp, ingested):
        df = spark.createDataFrame(
            [json.loads(line("A", "2025-06-14T15:45", temp, ingested))], schemas.LANDING
        )
        return live.raw_rows(df)

    early, late = rows(20.0, "2025-06-14T15:50:00Z"), rows(21.0, "2025-06-14T15:55:00Z")
    for name, order in [("m1", [early, late]), ("m2", [late, early, late])]:
        table = f"default.{name}_{uuid.uuid4().hex[:6]}"
        for batch in order:
            merge_latest(spark, batch, table, os.path.join(place, "tables"))
        got = spark.table(table).collect()
        assert len(got) == 1 and got[0]["temperature_2m"] == 21.0


def test_publish_replaces_whole_and_keeps_old_copy_on_failure(spark, place):
    name = f"default.pub_{uuid.uuid4().hex[:6]}"
    publish_table(spark, spark.range(3), name, place)
    publish_table(spark, spark.range(5), name, place)
    assert spark.table(name).count() == 5
    bad = spark.range(2).selectExpr("raise_error('boom') AS id")
    with pytest.raises(Exception):
        publish_table(spark, bad, name, place)
    assert spark.table(name).count() == 5


def test_workspace_is_the_same_for_every_application(spark, scratch):
    before = workspace(spark, "live")
    spark.sparkContext.setCheckpointDir(f"{scratch}/checkpoints")  # a new folder, as a new application gets
    assert workspace(spark, "live") == before


def test_merge_rewrites_only_touched_months(spark, place):
    def rows(time, temp, ingested):
        df = spark.createDataFrame([json.loads(line("A", time, temp, ingested))], schemas.LANDING)
        return live.raw_rows(df)

    table = f"default.months_{uuid.uuid4().hex[:6]}"
    root = os.path.join(place, "tables")
    merge_latest(spark, rows("2025-06-14T15:45", 20.0, "2025-06-14T15:50:00Z").unionByName(
        rows("2025-07-14T15:45", 25.0, "2025-07-14T15:50:00Z")), table, root)
    june = sorted(spark.table(table).where("observed_month = '2025-06'").inputFiles())
    assert merge_latest(spark, rows("2025-07-14T15:45", 26.0, "2025-07-14T15:55:00Z"), table, root) == ["2025-07"]
    assert sorted(spark.table(table).where("observed_month = '2025-06'").inputFiles()) == june
    got = {r["observed_at"].month: r["temperature_2m"] for r in spark.table(table).collect()}
    assert got == {6: 20.0, 7: 26.0}


def test_refresh_rerun_without_new_files_keeps_tables(spark, place):
    lay = layout_for(place)
    land(place, "f1.json", [line("A", "2025-06-14T15:45", 20.0, "2025-06-14T15:50:00Z")])
    cities = spark.createDataFrame([("A", "XA", "Aland", 1.0, 2.0, 10, "UTC")], schemas.CITIES)
    first = live.refresh_marts(spark, os.path.join(place, "landing"), cities, lay).collect()
    files = {m: spark.table(lay.name(m)).inputFiles() for m in ["cities", live.RAW_TABLE, "fct_weather_readings", "agg_weather_by_city", "agg_air_quality_by_country"]}
    again = live.refresh_marts(spark, os.path.join(place, "landing"), cities, lay).collect()
    assert sorted(map(tuple, first)) == sorted(map(tuple, again)) and len(again) == 17
    assert {m: spark.table(lay.name(m)).inputFiles() for m in files} == files


def test_landing_table_stored_as_a_folder_of_parts(spark, scratch, sf0001):
    folder = os.path.join(scratch, "tables-" + uuid.uuid4().hex[:8])
    src = spark.read.parquet(os.path.join(sf0001, "landing_records.parquet"))
    src.repartition(3).write.parquet(os.path.join(folder, "landing_records.parquet"))
    assert live.landing_table_source(folder) == (os.path.join(folder, "landing_records.parquet"), None)
    assert live.landing_table_source(sf0001)[1] == "landing_records.parquet"
    from_parts = live.stream_clean_landing(spark, folder).count()
    assert from_parts == live.stream_clean_landing(spark, sf0001).count() > 0
