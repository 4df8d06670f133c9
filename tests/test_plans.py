"""Physical plans: built-in expressions only, no cartesian products, pushed-down filters."""

from __future__ import annotations

import contextlib
import io
import re
import uuid

import pytest

from airshed import schemas
from airshed.operators import history, stations
from airshed.plans import backfill, dashboard, live
from airshed.streaming import revisions


def plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


JOBS = [
    live.clean_landing_batch,
    live.stg_weather,
    live.country_air_leaderboard,
    live.orphan_reading_cities,
    live.decode_current,
    live.outcomes,
    backfill.history_frame,
    backfill.backfill_exposure,
    dashboard.city_ranking_all_metrics,
    dashboard.hour_month_matrix,
    dashboard.category_mix,
    dashboard.wind_pm25_trend,
    dashboard.dashboard_snapshot,
]


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_no_python_udf_or_cartesian_product(spark, sf0001, job):
    text = plan(job(spark, sf0001))
    for bad in ["BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"]:
        assert bad not in text, bad


def test_small_dimension_is_broadcast(spark, sf0001):
    m = live._models(spark, sf0001)
    assert "BroadcastHashJoin" in plan(m["fct_weather_readings"])


def test_day_and_city_filters_reach_the_scan(spark, sf0001):
    text = plan(dashboard.filter_city_dates(spark, sf0001, ["Velmarra-Sur"], "2025-07-01", "2025-07-31"))
    pushed = [line for line in text.splitlines() if "PushedFilters" in line]
    assert pushed and "observed_at" in pushed[0] and "EqualTo(city" in pushed[0]


def test_only_needed_columns_are_read(spark, sf0001):
    text = plan(dashboard.city_metric_ranking(spark, sf0001, "pm2_5"))
    schema = [line for line in text.splitlines() if "ReadSchema" in line][0]
    assert "pm2_5" in schema and "ozone" not in schema and "weekday" not in schema


def test_responses_of_a_run_meet_in_one_shuffle(spark):
    columns = ["city string", "kind string", "fetched_at timestamp", "pos int", "time string"]
    rows = spark.createDataFrame([], ", ".join(columns + [f"{m} string" for m in schemas.HOURLY_MEASURES]))
    assert plan(history.join_weather_air(rows)).count(") Exchange\n") == 1


def test_readings_that_hold_now_are_found_without_sorting(spark):
    text = plan(revisions._standing(spark.createDataFrame([], revisions.READINGS), ["european_aqi"]))
    assert "HashAggregate" in text and "Sort" not in text


def test_days_of_neighbouring_stations_are_not_shuffled_pair_by_pair(spark):
    key = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(key)
    spark.conf.set(key, "-1")
    try:
        places = spark.createDataFrame([], "city string, latitude double, longitude double")
        readings = spark.createDataFrame([], "city string, observed_at timestamp, pm2_5 double")
        text = plan(stations.neighbouring_stations(places, readings))
    finally:
        spark.conf.set(key, before)
    assert "hashpartitioning(cube_0" in text and not re.search(r"hashpartitioning\(city_b#\d+, day#\d+", text)
