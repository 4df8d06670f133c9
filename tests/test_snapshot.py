"""The one-pass dashboard snapshot agrees with the panel-by-panel calculations."""

from __future__ import annotations

import math

from airshed.operators import analytics
from airshed.plans import dashboard


def _close(a, b):
    if a is None or b is None:
        return a is b
    return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)


def test_snapshot_matches_single_panels(spark, sf0001):
    f = dashboard.selection(spark, sf0001)
    snap = analytics.dashboard_snapshot(f, "pm2_5").collect()
    by = {}
    for r in snap:
        by.setdefault(r["panel"], []).append(r)

    ranking = {r["city"]: (r["value"], r["readings"]) for r in analytics.city_metric_ranking(f, "pm2_5").collect()}
    assert {r["city"]: (r["value"], r["n"]) for r in by["ranking"]} == ranking

    series = {(r["day"], r["city"]): r["value"] for r in analytics.daily_series(f, "pm2_5").collect()}
    got = {(r["day"], r["city"]): r["value"] for r in by["series"]}
    assert got.keys() == series.keys() and all(_close(got[k], series[k]) for k in got)

    mix = {(r["city"], r["aqi_category"]): (r["hours"], r["share"]) for r in analytics.category_mix(f).collect()}
    assert {(r["city"], r["label"]): (r["n"], r["value"]) for r in by["band_mix"]} == mix

    exp = {r["city"]: (r["total_hours"], r["exceedance_pct"], r["exposure_index"]) for r in analytics.population_exposure(f).collect()}
    assert {r["city"]: (r["n"], r["value"], r["extra"]) for r in by["exposure"]} == exp

    kpi = analytics.headline_kpis(f).first()
    got_kpi = {r["label"]: r["value"] for r in by["kpi"]}
    assert _close(got_kpi["avg_eaqi"], kpi["avg_eaqi"]) and _close(got_kpi["pct_unhealthy"], kpi["pct_unhealthy"])
    assert got_kpi["who_hours"] == kpi["who_hours"]

    corr = analytics.wind_pm25_correlation(analytics.daily_wind_pm25(f)).first()
    assert _close(by["correlation"][0]["value"], corr["correlation"]) and by["correlation"][0]["n"] == corr["points"]
    assert len(by.get("trend", [])) == analytics.wind_pm25_trend(analytics.daily_wind_pm25(f)).count()

    heat = analytics.seasonal_profile_all_metrics(f).where("metric = 'pm2_5'").collect()
    assert {(r["hour"], r["month_name"]): r["value"] for r in heat} == {(r["hour"], r["label"]): r["value"] for r in by["heatmap"]}
