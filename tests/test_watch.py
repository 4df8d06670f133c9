"""Jobs that watch the air: results kept current batch by batch, and regimes of a city's level. All rows are made up."""

from __future__ import annotations

import datetime as dt
import itertools
import math
import os
import random
import uuid

import numpy as np
import pytest

from airshed import schemas
from airshed.operators import levels
from airshed.operators.forecast import forecast_errors, forecast_pm25
from airshed.plans import watch
from airshed.streaming import revisions
from tests.compare import assert_same_rows, duck

START = dt.datetime(2025, 6, 1)


def landing_line(rng: random.Random, file: int) -> tuple:
    """A line whose city, time and values repeat often, so that many readings are revised."""
    time = START + dt.timedelta(hours=rng.choice([1, 3, 7]) * rng.randrange(20))
    ingested = START + dt.timedelta(days=9, minutes=rng.randrange(50))
    aqi = rng.choice([None, 20, 60, 61, 90, 90, 95])
    weather = (time.strftime("%Y-%m-%dT%H:%M"), 20.0, 50, 3.0, 1)
    air = (weather[0], 1.5, rng.choice([None, 4.25, 8.5]), aqi, 70.0)
    return rng.choice("ABC"), rng.choice(["X", "Y", None]), 1.0, 2.0, weather, air, ingested.strftime("%Y-%m-%dT%H:%M:%SZ"), f"{file:03d}.json"


@pytest.mark.parametrize("run,read,sql", [
    (revisions.stream_country_kpis, revisions.read_country_kpis, watch.INCREMENTAL_KPIS_SQL),
    (revisions.stream_air_alerts, revisions.read_air_alerts, watch.STREAM_AIR_ALERTS_SQL),
], ids=["kpis", "alerts"])
def test_results_stay_current_with_late_and_revised_readings(spark, scratch, run, read, sql):
    rng, root = random.Random(7), os.path.join(scratch, "watch-" + uuid.uuid4().hex[:8])
    lines = []
    stream = lambda: spark.readStream.schema(schemas.LANDING_TABLE).option("maxFilesPerTrigger", 1).parquet(f"{root}/landing")
    for file in range(5):
        some = [landing_line(rng, file) for _ in range(25)]
        lines += some
        spark.createDataFrame(some, schemas.LANDING_TABLE).coalesce(1).write.mode("append").parquet(f"{root}/landing")
        if file != 2:  # the next run finds two files, which makes two batches
            run(stream(), f"{root}/state")
            spark.createDataFrame(lines, schemas.LANDING_TABLE).coalesce(1).write.parquet(f"{root}/{file}/all")
            con = duck(root)
            con.execute(f"CREATE VIEW landing_records AS SELECT * FROM read_parquet('{root}/{file}/all/*.parquet')")
            assert_same_rows(read(spark, f"{root}/state"), con, sql)
    written = sorted(os.listdir(f"{root}/state/results"))
    assert run(stream(), f"{root}/state") == 0 and sorted(os.listdir(f"{root}/state/results")) == written


def test_only_changed_days_are_written(spark, scratch):
    root = os.path.join(scratch, "watch-" + uuid.uuid4().hex[:8])
    rng = random.Random(1)
    lines = [landing_line(rng, 0) for _ in range(60)]
    late = lines[0][:4] + (("2025-06-02T23:59", 1.0, 1, 1.0, 1),) + lines[0][5:7] + ("001.json",)
    for some in (lines, [*lines[:30], late]):
        spark.createDataFrame(some, schemas.LANDING_TABLE).coalesce(1).write.mode("append").parquet(f"{root}/landing")
        revisions.stream_country_kpis(spark.readStream.schema(schemas.LANDING_TABLE).parquet(f"{root}/landing"), f"{root}/state")
    second = spark.read.parquet(f"{root}/state/results/batch=000000000001")
    assert {r["day"] for r in second.select("day").collect()} == {dt.date(2025, 6, 2)}


def cheapest(values: list[float], shortest: int) -> tuple[float, int]:
    """The least cost of all divisions, tried one by one, and the fewest regimes that reach it."""
    n, whole = len(values), np.var(values)
    found = []
    for k in range(n // shortest):
        for cuts in itertools.combinations(range(shortest, n), k):
            parts = np.split(np.array(values), cuts)
            if min(map(len, parts)) >= shortest:
                found.append((sum(((p - p.mean()) ** 2).sum() + 2 * math.log(n) * whole for p in parts), len(parts)))
    least = min(cost for cost, _ in found)
    return least, min(k for cost, k in found if cost <= least + 1e-9)


def test_regimes_cost_least():
    rng = random.Random(5)
    for n in [1, 5, 6, 7, 12, 15, 15, 16, 16]:
        values = [rng.choice([0, 0, 40]) * (i // 5 % 2) + rng.random() for i in range(n)] if n != 12 else [7.1] * n
        bounds = levels.regime_bounds(np.array(values), 3)
        assert bounds[0] == 0 and bounds[-1] == n
        if n >= 6:
            parts = np.split(np.array(values), bounds[1:-1])
            cost = sum(((p - p.mean()) ** 2).sum() + 2 * math.log(n) * np.var(values) for p in parts)
            least, fewest = cheapest(values, 3)
            assert min(map(len, parts)) >= 3 and cost == pytest.approx(least, abs=1e-8) and len(parts) == fewest


def test_a_lasting_change_starts_a_regime(spark):
    rows = [(city, START + dt.timedelta(days=d, hours=h), (5.0 if d < 40 else 30.0) + h) for city in ("A", None) for d in range(80) if d != 50 for h in (0, 2)]
    rows += [("A", START + dt.timedelta(days=90), None), ("none", START, None), ("short", START, 3.0)]
    got = {tuple(r) for r in levels.pollution_regimes(spark.createDataFrame(rows, "city string, observed_at timestamp, pm2_5 double")).collect()}
    day = lambda d: (START + dt.timedelta(days=d)).date()
    assert got == {(c, *r) for c in ("A", None) for r in [(day(0), day(39), 40, 6.0), (day(40), day(79), 39, 31.0)]} | {("short", day(0), day(0), 1, 3.0)}


def test_suspect_readings_are_kept_apart(spark, sf0001):
    suspect = watch.suspect_readings(spark, sf0001)
    from airshed.plans import live

    lay = live.layout(spark, sf0001)
    trusted, all_rows = spark.table(lay.name("trusted_readings")), live.stg_weather(spark, sf0001)
    assert trusted.columns == all_rows.columns
    assert trusted.count() + suspect.count() == all_rows.count() and trusted.exceptAll(all_rows).isEmpty()


def test_median_covers_exactly_the_days_before(spark):
    """A value seven days earlier counts, one a second older doesn't; ten values are needed and their median times eight must be exceeded."""
    base = START + dt.timedelta(days=10)
    times = [base - dt.timedelta(days=7)] + [base - dt.timedelta(hours=h) for h in range(1, 10)]
    rows = [("A", t, 1.0) for t in times] + [("A", base, 8.5), ("A", base - dt.timedelta(days=7, seconds=1), 100.0)]
    rows += [("B", t, 1.0) for t in times[1:]] + [("B", base, 99.0), ("C", base, None)] + [("C", t, 1.0) for t in times] + [("D", t, 1.0) for t in times] + [("D", base, 8.0)]
    got = levels.suspect_readings(spark.createDataFrame(rows, "city string, observed_at timestamp, pm2_5 double")).collect()
    assert [tuple(r) for r in got] == [("A", base, 8.5, 1.0, 10)]


def test_forecasts_know_only_earlier_days(spark):
    rng = random.Random(2)
    rows = [("A", START + dt.timedelta(hours=h), 10.0 + h % 24 + rng.random()) for h in range(24 * 12)]
    rows += [("B", START, 6.0), ("C", START + dt.timedelta(days=11, hours=5), 3.0), ("D", START, None), rows[0]]
    frame = lambda some: spark.createDataFrame(some, "city string, observed_at timestamp, pm2_5 double")
    got = {(r["city"], r["observed_at"]): r for r in forecast_pm25(frame(rows), days=3).collect()}
    days = lambda city: sorted({at.date().day for c, at in got if c == city})
    assert (days("A"), days("B"), days("C"), days("D")) == ([10, 11, 12, 13], [10, 11, 12, 13], [13], []) and len(got) == 24 * 9
    values = {(c, t): v for c, t, v in rows}
    for (city, at), r in got.items():
        before = [v for (c, t), v in values.items() if c == city and v is not None and 0 < (at.date() - t.date()).days <= 7]
        same = [v for (c, t), v in values.items() if c == city and v is not None and 0 < (at.date() - t.date()).days <= 7 and t.hour == at.hour]
        want = (np.median(before) + np.median(same)) / 2 if same else np.median(before) if before else 6.0
        assert r["forecast"] == pytest.approx(want)
        assert (r["actual"], r["naive"]) == (values.get((city, at)), values.get((city, at - dt.timedelta(days=1))))
    changed = [(c, t, -900.0 if t >= START + dt.timedelta(days=11) and c == "A" else v) for c, t, v in rows]
    again = {(r["city"], r["observed_at"]): r["forecast"] for r in forecast_pm25(frame(changed), days=3).collect()}
    assert all(again[k] == r["forecast"] for k, r in got.items() if k[1] < START + dt.timedelta(days=12)) and min(again.values()) >= 0


def test_forecasts_beat_the_day_before(spark, data_root):
    found = forecast_errors(watch.forecast_pm25(spark, os.path.join(data_root, "sf0.1"))).first()
    assert found["hours"] >= 1000 and found["forecast_error"] < found["naive_error"]


def test_no_history_gives_no_rows(spark):
    none = spark.createDataFrame([], "city string, observed_at timestamp, pm2_5 double")
    assert forecast_pm25(none).collect() == levels.pollution_regimes(none).collect() == []
