"""Jobs without a SQL statement, checked against plain-Python versions on the test tables."""

from __future__ import annotations

import datetime as dt
import json
import math
import os
import re

import pyarrow.parquet as pq
import pytest

from airshed import schemas
from airshed.plans import backfill, live

WEATHER = schemas.HOURLY_WEATHER_ARRAYS
AIR = schemas.HOURLY_AIR_ARRAYS


def rows_of(tables_dir, name):
    return pq.read_table(os.path.join(tables_dir, f"{name}.parquet")).to_pylist()


def parse_json(body):
    if body is None:
        return None
    try:
        return json.loads(body)
    except ValueError:
        return None


def ok(r):
    return r["status"] is not None and r["status"] < 400 and parse_json(r["body"]) is not None


def number(v):
    if v is None or isinstance(v, bool):
        return None
    try:
        x = float(v.strip()) if isinstance(v, str) else float(v)
    except ValueError:
        return None
    return None if math.isnan(x) else x


def whole(v):
    x = number(v)
    if x is None or math.isinf(x):
        return None
    n = round(x)
    return n if -(2**31) <= n < 2**31 else None


def parse_time(t):
    if not isinstance(t, str) or not re.fullmatch(r"\d{4}-\d{2}-\d{2}T\d{2}:\d{2}", t):
        return None
    try:
        return dt.datetime.strptime(t, "%Y-%m-%dT%H:%M")
    except ValueError:
        return None


def brute_history(tables_dir, start, end):
    stations = {s["city"]: s for s in rows_of(tables_dir, "stations")}
    seed = {}
    for c in rows_of(tables_dir, "city_reference"):
        if c["city"] is not None:
            seed[c["city"]] = c
    resp = rows_of(tables_dir, "hourly_responses")
    runs = {}
    for r in resp:
        key = (r["city"], r["fetched_at"])
        runs.setdefault(key, {"weather": [], "air": []})[r["kind"]].append(r)
    out = {}
    for (city, fetched), kinds in runs.items():
        if city not in stations:
            continue
        wok = [w for w in kinds["weather"] if ok(w) and (parse_json(w["body"]).get("hourly") or {}).get("time")]
        aok = [a for a in kinds["air"] if ok(a)]
        if not wok or not aok:
            continue
        wh = parse_json(wok[0]["body"])["hourly"]
        ah = parse_json(aok[0]["body"]).get("hourly") or {}
        air_by_time = {}
        for i, t in enumerate(ah.get("time") or []):
            air_by_time.setdefault(t, {m: (ah.get(m) or [])[i] if i < len(ah.get(m) or []) else None for m in AIR})
        st, ref = stations[city], seed.get(city, {})
        for pos, t in enumerate(wh["time"]):
            ts = parse_time(t)
            if ts is None or not (start <= ts.date().isoformat() <= end):
                continue
            vals = {m: (wh.get(m) or [])[pos] if pos < len(wh.get(m) or []) else None for m in WEATHER}
            vals.update(air_by_time.get(t, {m: None for m in AIR}))
            rec = {m: (whole(v) if m in schemas.HOURLY_INTEGER_MEASURES else number(v)) for m, v in vals.items()}
            if rec["temperature_2m"] is None:
                continue
            rec.update(
                country_name=ref.get("country_name") or st["country"],
                timezone=ref.get("timezone") or "UTC",
                population=ref.get("population"),
            )
            k = (city, ts)
            if k not in out or (fetched, pos) < out[k][0]:
                out[k] = ((fetched, pos), rec)
    return {k: v[1] for k, v in out.items()}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_build_history_matches_bruteforce(spark, data_root, folder):
    sf001 = os.path.join(data_root, folder)
    got = {(r["city"], r["observed_at"]): r for r in backfill.history_frame(spark, sf001).collect()}
    want = brute_history(sf001, backfill.DEFAULT_START, backfill.DEFAULT_END)
    assert got.keys() == want.keys() and len(got) > 0
    for k, w in want.items():
        g = got[k]
        for m in schemas.HOURLY_MEASURES + ["country_name", "timezone", "population"]:
            a, b = g[m], w[m]
            assert (a is None and b is None) or a == b or (isinstance(a, float) and math.isclose(a, b)), (k, m, a, b)
        assert g["pm25_exceeds_who_24h"] == (w["pm2_5"] is not None and w["pm2_5"] > 15)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_decode_current_matches_python_json(spark, data_root, folder):
    sf0001 = os.path.join(data_root, folder)
    got = sorted(
        (tuple(r) for r in live.decode_current(spark, sf0001).collect()), key=lambda t: (t[0], t[1], str(t[2]), str(t))
    )
    want = []
    fields_w = ["temperature_2m", "relative_humidity_2m", "wind_speed_10m", "weather_code"]
    fields_a = ["pm10", "pm2_5", "european_aqi", "ozone"]
    longs = {"relative_humidity_2m", "weather_code", "european_aqi"}
    for r in rows_of(sf0001, "current_responses"):
        good = ok(r)
        cur = (parse_json(r["body"]) or {}).get("current") if good else None
        cur = cur if isinstance(cur, dict) else {}

        def val(name, kind):
            if not good or r["kind"] != kind:
                return None
            v = cur.get(name)
            if v is None or isinstance(v, bool):
                return None
            if name in longs:
                return v if isinstance(v, int) else None
            return float(v) if isinstance(v, (int, float)) else None

        fetched = r["fetched_at"].astimezone(dt.timezone.utc).replace(tzinfo=None)
        want.append(
            (r["city"], r["kind"], fetched, r["status"], good, good and len(cur) > 0,
             cur.get("time") if good else None, *[val(f, "weather") for f in fields_w], *[val(f, "air") for f in fields_a])
        )
    want.sort(key=lambda t: (t[0], t[1], str(t[2]), str(t)))
    assert got == want


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_decode_hourly_matches_raw_json_tokens(spark, data_root, folder):
    sf001 = os.path.join(data_root, folder)
    got = {
        (r["city"], r["kind"], r["fetched_at"], r["pos"]): r
        for r in backfill.decode_hourly(spark, sf001).collect()
    }
    want = {}
    for r in rows_of(sf001, "hourly_responses"):
        if not ok(r):
            continue
        raw = json.loads(r["body"], parse_float=str, parse_int=str)
        block = raw.get("hourly") or {}
        times = block.get("time")
        if not isinstance(times, list):
            continue
        fetched = r["fetched_at"].astimezone(dt.timezone.utc).replace(tzinfo=None)
        arrays = WEATHER if r["kind"] == "weather" else AIR
        for pos, t in enumerate(times):
            if not (isinstance(t, str) and re.match(r"\d{4}-\d{2}-\d{2}", t) and "2025-06-01" <= t[:10] <= "2026-06-01"):
                continue
            rec = {}
            for m in arrays:
                arr = block.get(m)
                v = arr[pos] if isinstance(arr, list) and pos < len(arr) else None
                rec[m] = None if v is None else str(v)
            want[(r["city"], r["kind"], fetched, pos)] = rec
    assert got.keys() == want.keys() and len(got) > 0
    mismatched = [(k, m, got[k][m], w[m]) for k, w in want.items() for m in w if got[k][m] != w[m]]
    assert not mismatched, mismatched[:5]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_sketched_profile_is_close_to_exact(spark, data_root, folder):
    from pyspark.sql import functions as F

    d = os.path.join(data_root, folder)
    approx = backfill.approx_history_profile(spark, d).first()
    hist = spark.read.parquet(os.path.join(d, "air_history.parquet"))
    exact = hist.agg(
        F.count(F.lit(1)).alias("rows"),
        F.min("observed_at").alias("lo"),
        F.max("observed_at").alias("hi"),
        F.count_distinct("city").alias("cities"),
        F.count_distinct("city", F.to_date("observed_at")).alias("city_days"),
    ).first()
    assert (approx["rows"], approx["first_observed_at"], approx["last_observed_at"]) == (exact["rows"], exact["lo"], exact["hi"])
    for k in ["cities", "city_days"]:
        assert abs(approx[k] - exact[k]) <= 0.05 * exact[k], (k, approx[k], exact[k])
