"""Archived landing files, strict JSON, percentiles from summaries, merges by month and histories that are added to: made-up rows."""

from __future__ import annotations

import datetime as dt
import json
import os
import random
import uuid

import pytest

from airshed import schemas
from airshed.operators import stations
from airshed.operators.merge import merge_latest
from airshed.plans import archive, backfill, comparison, live
from airshed.sources.archive import archived_lines, file_audit
from airshed.streaming.audit import read_audit, stream_archived_files

STAMP = "2025-06-14T15:50:00Z"


def record(city="A", time="2025-06-14T15:45", temperature=20.0, **more) -> str:
    """One made-up landing line."""
    return json.dumps({"city": city, "weather": {"time": time, "temperature_2m": temperature}, "ingested_at": STAMP} | more)


FILES = {
    "a.json": "\r\n".join([record(), record(), "", record("B", "2025-06-14T15:45:00"), record("C")[:-9], "  "]),
    "b.json": "\n".join([record(5), record(None), record("D", temperature="x"), record("É"), '{"city": "A"} x', "[1]", record("A", weather=7)]),
    "empty.json": "",
    "last.json": record(temperature=21, latitude="1.5", weather_code=64.5) + "\n" + record("E")[:5],
}
AUDIT = {"a.json": (4, 1, 1, 1, 1), "b.json": (7, 2, 4, 0, 1), "empty.json": (0, 0, 0, 0, 0), "last.json": (2, 1, 0, 0, 1)}


def test_every_line_of_a_file_is_accounted_for(spark):
    files = spark.createDataFrame(list(FILES.items()), "source_file string, content string")
    assert {r[0]: tuple(r)[1:] for r in file_audit(archived_lines(files)).collect()} == AUDIT


def test_a_field_of_another_type_is_null_alone(spark):
    lines = [record(5, latitude=1, longitude="2", country=True), record("x", weather={"time": 3, "temperature_2m": 1, "weather_code": 64.5, "relative_humidity_2m": 50})]
    a, b = archived_lines(spark.createDataFrame([("f", "\n".join(lines))], "source_file string, content string")).collect()
    assert (a["city"], a["latitude"], a["longitude"], a["country"], a["weather"]["temperature_2m"]) == (None, 1.0, None, None, 20.0)
    assert b["city"] == "x" and tuple(b["weather"]) == (None, 1.0, 50, None, None)


@pytest.mark.parametrize("files_per_batch", [1, 100])
def test_archive_stream_counts_copies_once_for_any_batch(spark, scratch, files_per_batch):
    root = os.path.join(scratch, "archive-" + uuid.uuid4().hex[:8])
    rows = spark.createDataFrame([*FILES.items(), ("a.json", FILES["a.json"])], "source_file string, content string")
    rows.repartition(3).write.parquet(f"{root}/files")

    def run() -> int:
        stream = spark.readStream.schema(rows.schema).option("maxFilesPerTrigger", files_per_batch).parquet(f"{root}/files")
        return stream_archived_files(stream, f"{root}/processed", f"{root}/audit", f"{root}/checkpoint")

    assert read_audit(spark, f"{root}/audit").collect() == []
    assert run() >= 1 and run() == 0
    assert {r[0]: tuple(r)[1:] for r in read_audit(spark, f"{root}/audit").collect()} == AUDIT
    assert spark.read.option("recursiveFileLookup", "true").parquet(f"{root}/processed").select("source_file", "city").distinct().count() == 3


def test_percentiles_of_any_range_of_days(spark):
    rng = random.Random(3)
    rows = [("hot", dt.datetime(2025, 6, 1) + dt.timedelta(hours=h), rng.expovariate(0.1)) for h in range(6000)]
    rows += [("one", dt.datetime(2025, 6, 1), 7.0), ("none", dt.datetime(2025, 6, 1), None), ("late", dt.datetime(2026, 6, 1), 1.0)]
    sketches = stations.daily_sketches(spark.createDataFrame(rows, "city string, observed_at timestamp, pm2_5 double"))
    got = {r["city"]: r for r in stations.percentiles(sketches, "2025-06-01", "2025-12-31").collect()}
    assert got.keys() == {"hot", "one"} and tuple(got["one"]) == ("one", 1, 7.0, 7.0, 7.0)
    values = [v for c, at, v in rows if c == "hot" and at.year == 2025 and v is not None]
    assert got["hot"]["readings"] == len(values)
    for p in (50, 90, 98):
        found = got["hot"][f"p{p}"]
        assert sum(v < found for v in values) <= (p + 1) / 100 * len(values) and sum(v <= found for v in values) >= (p - 1) / 100 * len(values)


def test_last_history_hour_may_be_days_old(spark):
    at = lambda day, hour: dt.datetime(2025, 6, day, hour)
    hours = spark.createDataFrame([("a", at(1, 5), 1.0), ("a", at(3, 5), None), ("b", at(9, 0), 9.0)], "city string, observed_at timestamp, v double")
    readings = spark.createDataFrame([("a", at(1, 4)), ("a", at(1, 5)), ("a", at(2, 9)), ("a", at(3, 4)), ("a", at(8, 1)), ("b", at(8, 1)), ("c", at(8, 1))], "city string, observed_at timestamp")
    got = {(r["city"], r["observed_at"]): r["earlier"] and tuple(r["earlier"]) for r in stations.nearest_earlier(readings, hours).collect()}
    assert list(got[k] for k in sorted(got)) == [None, (at(1, 5), 1.0), (at(1, 5), 1.0), (at(1, 5), 1.0), (at(3, 5), None), None, None]


def test_stations_are_paired_across_the_poles_and_the_date_line(spark):
    rows = [("east", 0.0, 179.5), ("west", 0.0, -179.5), ("pole", 89.5, 10.0), ("pole 2", 89.5, -170.0), ("far", 10.0, 100.0), ("same", 10.0, 100.0)]
    df = spark.createDataFrame(rows, "city string, latitude double, longitude double")
    got = {(r["city_a"], r["city_b"]): round(r["distance_km"], 1) for r in stations.stations_within(df, 300).collect()}
    assert got == {("east", "west"): 111.2, ("pole", "pole 2"): 111.2, ("far", "same"): 0.0}


def flat(spark, rows):
    """Made-up readings (city, time, temperature, time of ingest)."""
    lines = [{"city": c, "weather": {"time": t, "temperature_2m": v}, "ingested_at": i} for c, t, v, i in rows]
    return live.raw_rows(spark.createDataFrame(lines, schemas.LANDING))


def test_a_merge_that_changes_nothing_writes_nothing(spark, scratch):
    table, root = f"default.kept_{uuid.uuid4().hex[:6]}", os.path.join(scratch, uuid.uuid4().hex)
    june, july = ("A", "2025-06-14T15:45", 20.0, STAMP), ("A", "2025-07-14T15:45", 25.0, STAMP)
    merge_latest(spark, flat(spark, [june, july]), table, root)
    before = sorted(spark.table(table).inputFiles())
    assert merge_latest(spark, flat(spark, [june, (*july[:2], 9.0, None)]), table, root) == []
    assert sorted(spark.table(table).inputFiles()) == before
    assert merge_latest(spark, flat(spark, [june, ("B", *july[1:])]), table, root) == ["2025-07"]


def test_polls_are_landed_once(spark, scratch):
    folder = os.path.join(scratch, uuid.uuid4().hex)
    records = spark.createDataFrame([{"city": c, "ingested_at": f"2025-06-14T15:5{p}:00Z"} for c in "AB" for p in range(3)], schemas.LANDING)
    live.land_new_polls(records.where("ingested_at < '2025-06-14T15:52'"), folder)
    live.land_new_polls(records, folder)
    live.land_new_polls(records, folder)
    assert sorted(r[0] for r in spark.read.schema("city string").option("recursiveFileLookup", "true").json(folder).collect()) == sorted("AB" * 3)


def responses(days: dict[str, float], fetched: dt.datetime, city: str) -> list[tuple]:
    """A made-up backfill with one hour a day."""
    times = [f"{d}T00:00" for d in days]
    weather, air = {"time": times, "temperature_2m": [*days.values()]}, {"time": times, "pm2_5": [3.0] * len(times)}
    return [(city, kind, fetched, 200, json.dumps({"hourly": block})) for kind, block in (("weather", weather), ("air", air))]


@pytest.fixture()
def folder(spark, scratch):
    root = os.path.join(scratch, "history-" + uuid.uuid4().hex[:8])
    spark.createDataFrame([("A", "XA", 1.0, 2.0), ("B", "XB", 1.0, 2.0)], schemas.STATIONS).write.parquet(f"{root}/stations.parquet")
    spark.createDataFrame([("A", "XA", "Aland", 1.0, 2.0, 10, "UTC")], schemas.CITIES).write.parquet(f"{root}/city_reference.parquet")
    rows = responses({"2025-06-02": 2.0, "2025-06-03": 3.0}, dt.datetime(2025, 7, 1), "A") + responses({"2025-06-02": 5.0}, dt.datetime(2025, 7, 1), "B")
    spark.createDataFrame(rows, schemas.RESPONSES).write.parquet(f"{root}/hourly_responses.parquet")
    old = responses({"2025-06-01": 1.0, "2025-06-02": 99.0}, dt.datetime(2025, 6, 9), "A")
    spark.createDataFrame(old, schemas.RESPONSES).write.parquet(f"{root}/old/hourly_responses.parquet")
    stored = backfill.history.build_history(spark.read.parquet(f"{root}/old/hourly_responses.parquet"), spark.read.parquet(f"{root}/stations.parquet"), spark.read.parquet(f"{root}/city_reference.parquet"))
    stored.write.parquet(f"{root}/air_history.parquet")
    lines = [{"city": "A", "country": "XA", "weather": {"time": t, "temperature_2m": v}, "ingested_at": STAMP} for t, v in (("2025-06-03T00:00", 4.0), ("2025-06-03T00:15", 9.0))]
    spark.createDataFrame([x | {"source_file": "f"} for x in lines], schemas.LANDING_TABLE).write.parquet(f"{root}/landing_records.parquet")
    return root


def test_added_hours_leave_stored_ones_and_the_backfill_alone(spark, folder):
    built = backfill.build_history(spark, folder).count()
    hours = {(r["city"], r["date"]): r["temperature_2m"] for r in backfill.extend_history(spark, folder).collect()}
    assert hours == {("A", "2025-06-01"): 1.0, ("A", "2025-06-02"): 99.0, ("A", "2025-06-03"): 3.0, ("B", "2025-06-02"): 5.0}
    database, _ = backfill._database(spark, folder)
    assert spark.table(f"{database}.history").count() == built == 3
    assert spark.table(f"{database}.extended_history_csv").count() == 4 and spark.table(f"{database}.extended_history_profile").first()["rows"] == 4


def test_live_and_backfilled_hours_are_compared_on_the_hour(spark, folder):
    rows = {r["city"]: tuple(r) for r in backfill.reconcile_live_history(spark, folder).collect()}
    assert rows.keys() == {"A", "B"} and 1.0 in rows["A"]  # 4.0 live against 3.0 in the backfill


def test_refresh_tells_a_failure_and_follows_a_corrected_city_table(spark, scratch, folder):
    lay = live.LiveLayout(root=os.path.join(scratch, uuid.uuid4().hex), database="t_" + uuid.uuid4().hex[:8])
    spark.sql(f"CREATE DATABASE {lay.database}")
    assert live.refresh_outcome(spark, lay) is None
    refresh = lambda cities: live.refresh_marts(spark, f"{folder}/landing_records.parquet", spark.createDataFrame(cities, schemas.CITIES), lay, fail=False, landing_format="parquet")
    assert refresh([("Z", "XZ", "Zed", 1.0, 2.0, 10, "UTC")]).count() == 17 and live.refresh_outcome(spark, lay) == "failed"
    refresh([("A", "XA", "Aland", 1.0, 2.0, 10, "UTC")])
    assert live.refresh_outcome(spark, lay) == "passed"
    assert [r["country_name"] for r in spark.table(lay.name("agg_air_quality_by_country")).collect()] == ["Aland"]


def test_live_hours_fill_gaps_only(spark, folder):
    stored = {(r["city"], r["date"]): r for r in spark.read.parquet(f"{folder}/air_history.parquet").collect()}
    filled = {(r["city"], r["date"]): r for r in comparison.fill_history_from_live(spark, folder).collect()}
    assert {k: filled[k] for k in stored} == stored and filled.keys() - stored.keys() == {("A", "2025-06-03")}
    new = filled[("A", "2025-06-03")]  # the reading at a quarter past is not on the hour
    assert (new["temperature_2m"], new["country_name"], new["weekday"], new["precipitation"], new["aqi_category"]) == (4.0, "Aland", "Tuesday", None, "Unknown")


def test_weather_is_taken_out_of_the_ranking(spark):
    rng = random.Random(8)
    levels, rows = {"calm": 20.0, "windy": 40.0, "wet": 30.0}, []
    for city, level in levels.items():
        for day in range(40):
            x = [rng.uniform(0, 9) + 20 * (city == "windy"), rng.uniform(0, 30), rng.uniform(20, 90), rng.uniform(0, 5) + 9 * (city == "wet")]
            pm = level - 1.5 * x[0] + 0.2 * x[1] + 0.05 * x[2] - 0.5 * x[3]
            rows.append((city, dt.datetime(2025, 6, 1) + dt.timedelta(days=day), pm, *x))
    rows.append(("gap", dt.datetime(2025, 6, 1), 5.0, None, 1.0, 1.0, 1.0))
    names = "city string, observed_at timestamp, pm2_5 double, " + ", ".join(f"{c} double" for c in stations.WEATHER)
    got = stations.weather_adjusted_ranking(spark.createDataFrame(rows, names)).orderBy("position").collect()
    assert [(r["position"], r["city"], r["days"]) for r in got] == [(1, "windy", 40), (2, "wet", 40), (3, "calm", 40)]
    top = got[0]["adjusted_pm2_5"]
    assert [top - r["adjusted_pm2_5"] for r in got] == pytest.approx([0.0, 10.0, 20.0])
    assert sum(r["adjusted_pm2_5"] for r in got) == pytest.approx(sum(r["mean_pm2_5"] for r in got))


def test_archive_jobs_equal_a_plain_reading_of_the_files(spark, sf001):
    """Every archived file of the shared tables, line by line with the standard library."""
    number = lambda v: float(v) if isinstance(v, (int, float)) and not isinstance(v, bool) else None
    files = {r["source_file"]: r["content"] for r in spark.read.parquet(f"{sf001}/landing_files.parquet").collect()}
    audit, newest = {}, {}
    for name, content in files.items():
        lines = [x for x in content.replace("\r\n", "\n").split("\n") if x.strip()]
        unreadable, complete = 0, []
        for line in lines:
            try:
                row = json.loads(line)
            except ValueError:
                unreadable += 1
                continue
            weather = row.get("weather") or {}
            time, temperature = weather.get("time"), number(weather.get("temperature_2m"))
            if isinstance(row.get("city"), str) and isinstance(time, str) and len(time) == 16 and temperature is not None:
                complete.append((row["city"], time))
                offer = (row["ingested_at"] or "", temperature)
                newest[complete[-1]] = max(newest.get(complete[-1], offer), offer)
        written = len(set(complete))
        audit[name] = (len(lines), unreadable, len(lines) - unreadable - len(complete), len(complete) - written, written)
    assert {r[0]: tuple(r)[1:] for r in archive.landing_file_batches(spark, sf001).collect()} == audit
    got = {(r["city"], r["observed_at"].strftime("%Y-%m-%dT%H:%M")): r["temperature_2m"] for r in archive.replay_landing_files(spark, sf001).collect()}
    assert got == {k: t for k, (_, t) in newest.items()}
