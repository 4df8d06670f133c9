"""Dashboard calculations on small made-up histories."""

from __future__ import annotations

import datetime as dt
import math

from airshed import schemas
from airshed.operators import analytics


def history(spark, rows):
    """Made-up hourly rows: (city, population, observed_at, pm2_5, wind, aqi, month_name)."""
    data = []
    for city, pop, ts, pm, wind, aqi, month in rows:
        rec = {c: None for c in schemas.HISTORY_COLUMNS}
        rec.update(
            city=city, country="XA", country_name="Aland", latitude=1.0, longitude=2.0, population=pop,
            timezone="UTC", observed_at=ts, month_name=month or ts.strftime("%b"), hour=ts.hour,
            temperature_2m=10.0, pm2_5=pm, wind_speed_10m=wind, european_aqi=aqi,
            aqi_category="Unknown" if aqi is None else "Good",
            pm25_exceeds_who_24h=bool(pm is not None and pm > 15),
            pm25_exceeds_who_annual=bool(pm is not None and pm > 5),
        )
        data.append(tuple(rec[c] for c in schemas.HISTORY_COLUMNS))
    return analytics.analysis_frame(spark.createDataFrame(data, schemas.HISTORY))


def t(day, hour=0, month=6):
    return dt.datetime(2025, month, day, hour)


def test_day_range_is_inclusive_and_empty_list_selects_nothing(spark):
    f = history(spark, [("A", 1, t(10, 23), 1.0, 1.0, 1, None), ("A", 1, t(11, 0), 1.0, 1.0, 1, None)])
    assert analytics.filter_city_dates(f, ["A"], "2025-06-01", "2025-06-10").count() == 1
    assert analytics.filter_city_dates(f, [], None, None).count() == 0
    assert analytics.filter_city_dates(f, ["a"], None, None).count() == 0


def test_exposure_example(spark):
    f = history(spark, [("A", 1_000_000, t(1, h), pm, 1.0, 1, None) for h, pm in enumerate([20.0, 15.0, None, 4.0])])
    r = analytics.population_exposure(f).first()
    assert (r["total_hours"], r["unhealthy_hours"], r["exceedance_pct"], r["exposure_index"]) == (4, 1, 25.0, 250.0)
    no_pop = history(spark, [("B", None, t(1), 20.0, 1.0, 1, None)])
    assert analytics.population_exposure(no_pop).count() == 0


def test_worst_and_cleanest_ignore_missing_means(spark):
    f = history(
        spark,
        [("W", 1, t(1), 1.0, 1.0, 50, None), ("C", 1, t(1), 1.0, 1.0, 10, None), ("N", 1, t(1), 1.0, 1.0, None, None)],
    )
    got = {r["role"]: (r["city"], r["value"]) for r in analytics.worst_and_cleanest_city(analytics.city_metric_ranking(f)).collect()}
    assert got == {"worst": ("W", 50.0), "cleanest": ("C", 10.0)}


def test_correlation_and_trend_example(spark):
    pts = [(1.0, 9.0), (2.0, 7.0), (3.0, 4.0), (4.0, 4.0)]
    f = history(spark, [("A", 1, t(d + 1), pm, w, 1, None) for d, (w, pm) in enumerate(pts)])
    daily = analytics.daily_wind_pm25(f)
    r = analytics.wind_pm25_correlation(daily).first()
    assert r["points"] == 4 and math.isclose(r["correlation"], -0.948683, abs_tol=1e-6)
    trend = analytics.wind_pm25_trend(daily).orderBy("point").collect()
    assert len(trend) == 50
    assert math.isclose(trend[0]["wind"], 1.0) and math.isclose(trend[-1]["wind"], 4.0)
    assert math.isclose(trend[0]["pm25"], 10.5 - 1.8) and math.isclose(trend[-1]["pm25"], 10.5 - 1.8 * 4)


def test_too_few_points_or_constant_wind(spark):
    two = history(spark, [("A", 1, t(1), 1.0, 1.0, 1, None), ("A", 1, t(2), 2.0, 2.0, 1, None)])
    daily = analytics.daily_wind_pm25(two)
    assert analytics.wind_pm25_correlation(daily).first()["correlation"] is None
    assert analytics.wind_pm25_trend(daily).count() == 0
    flat = history(spark, [("A", 1, t(d), float(d), 3.0, 1, None) for d in range(1, 6)])
    assert analytics.wind_pm25_correlation(analytics.daily_wind_pm25(flat)).first()["correlation"] is None
    assert analytics.wind_pm25_trend(analytics.daily_wind_pm25(flat)).count() == 0


def test_month_columns_follow_the_unfiltered_order(spark):
    rows = [("A", 1, t(1, 5, m), 1.0, 1.0, 10 * m, None) for m in (6, 7, 8)]
    f = history(spark, rows)
    months = analytics.month_names_in_order(f)
    assert months == ["Jun", "Jul", "Aug"]
    july = analytics.filter_city_dates(f, None, "2025-07-01", "2025-07-31")
    m = analytics.hour_month_matrix(july, "european_aqi", months).collect()
    assert m[0].asDict() == {"hour": 5, "Jun": None, "Jul": 70.0, "Aug": None}


def test_category_mix_shares(spark):
    rows = [("A", 1, t(1, h), 1.0, 1.0, None if h == 0 else 10, None) for h in range(3)]
    got = {r["aqi_category"]: (r["hours"], r["share"]) for r in analytics.category_mix(history(spark, rows)).collect()}
    assert got == {"Unknown": (1, 33.3), "Good": (2, 66.7)}


def test_selected_rows_keep_their_types(spark, sf0001):
    from airshed.plans import dashboard

    rows = dashboard.filter_city_dates(spark, sf0001)
    assert [f.name for f in rows.schema.fields] == schemas.HISTORY_COLUMNS + ["day"]
    assert rows.schema["european_aqi"].dataType.simpleString() == "int"
    assert rows.schema["day"].dataType.simpleString() == "date"
    frame = dashboard.analytics_frame(spark, sf0001)
    assert frame.schema["european_aqi"].dataType.simpleString() == "double"
