"""Each job against its reference SQL, over the shared test tables at sf0.01."""

from __future__ import annotations

import pytest

from airshed.plans import backfill, comparison, dashboard, live, watch
from tests.compare import assert_same_rows, duck

CASES = [
    ("flatten_landing", live.flatten_landing, live.FLATTEN_LANDING_SQL),
    ("clean_landing_batch", live.clean_landing_batch, live.CLEAN_LANDING_BATCH_SQL),
    ("landing_rejects", live.landing_rejects, live.LANDING_REJECTS_SQL),
    ("stg_weather", live.stg_weather, live.STG_WEATHER_SQL),
    ("stg_cities", live.stg_cities, live.STG_CITIES_SQL),
    ("fct_weather_readings", live.fct_weather_readings, live.FCT_WEATHER_READINGS_SQL),
    ("agg_weather_by_city", live.agg_weather_by_city, live.AGG_WEATHER_BY_CITY_SQL),
    ("agg_air_quality_by_country", live.agg_air_quality_by_country, live.AGG_AIR_QUALITY_BY_COUNTRY_SQL),
    ("country_air_leaderboard", live.country_air_leaderboard, live.COUNTRY_AIR_LEADERBOARD_SQL),
    ("quality_report", live.quality_report, live.QUALITY_REPORT_SQL),
    ("null_key_violations", live.null_key_violations, live.NULL_KEY_VIOLATIONS_SQL),
    ("duplicate_reading_ids", live.duplicate_reading_ids, live.DUPLICATE_READING_IDS_SQL),
    ("duplicate_reference_cities", live.duplicate_reference_cities, live.DUPLICATE_REFERENCE_CITIES_SQL),
    ("unexpected_aqi_categories", live.unexpected_aqi_categories, live.UNEXPECTED_AQI_CATEGORIES_SQL),
    ("orphan_reading_cities", live.orphan_reading_cities, live.ORPHAN_READING_CITIES_SQL),
    ("response_outcomes", live.outcomes, live.RESPONSE_OUTCOMES_SQL),
    ("decode_current_payloads", live.decode_current, live.DECODE_CURRENT_PAYLOADS_SQL),
    ("poll_landing_records", live.poll_landing_records, live.POLL_LANDING_RECORDS_SQL),
    ("decode_hourly_payloads", backfill.decode_hourly, backfill.DECODE_HOURLY_PAYLOADS_SQL),
    ("stream_clean_landing", live.stream_clean_landing, live.STREAM_CLEAN_LANDING_SQL),
    ("load_raw_readings", live.load_raw_readings, live.LOAD_RAW_READINGS_SQL),
    ("build_models", live.build_models, live.BUILD_MODELS_SQL),
    ("merge_latest_readings", live.merge_latest_readings, live.MERGE_LATEST_READINGS_SQL),
    ("stream_upsert_latest_readings", live.stream_upsert_latest_readings, live.MERGE_LATEST_READINGS_SQL),
    ("refresh_marts", live.refresh_marts_report, live.QUALITY_REPORT_SQL),
    ("refresh_from_responses", live.refresh_from_responses, live.REFRESH_FROM_RESPONSES_SQL),
    ("merge_touched_months", live.merge_touched_months, live.MERGE_TOUCHED_MONTHS_SQL),
    ("nearest_history_hour", comparison.nearest_history_hour, comparison.NEAREST_HISTORY_HOUR_SQL),
    ("neighbouring_stations", comparison.neighbouring_stations, comparison.NEIGHBOURING_STATIONS_SQL),
    ("mend_city_reference", comparison.mend_city_reference, comparison.MEND_CITY_REFERENCE_SQL),
    ("incremental_kpis", watch.incremental_kpis, watch.INCREMENTAL_KPIS_SQL),
    ("stream_air_alerts", watch.stream_air_alerts, watch.STREAM_AIR_ALERTS_SQL),
    ("suspect_readings", watch.suspect_readings, watch.SUSPECT_READINGS_SQL),
    ("history_profile", backfill.history_profile, backfill.HISTORY_PROFILE_SQL),
    ("rows_per_city", backfill.rows_per_city, backfill.ROWS_PER_CITY_SQL),
    ("export_history", backfill.export_history, backfill.EXPORT_HISTORY_SQL),
    ("analytics_frame", dashboard.analytics_frame, dashboard.ANALYTICS_FRAME_SQL),
    ("filter_city_dates", dashboard.filter_city_dates, dashboard.FILTER_CITY_DATES_SQL),
    ("export_filtered_csv", dashboard.export_filtered_csv, dashboard.FILTER_CITY_DATES_SQL),
    ("filter_domains", dashboard.filter_domains, dashboard.FILTER_DOMAINS_SQL),
    ("selection_summary", dashboard.selection_summary, dashboard.SELECTION_SUMMARY_SQL),
    ("city_metric_ranking", dashboard.city_metric_ranking, dashboard.CITY_METRIC_RANKING_SQL),
    ("city_ranking_all_metrics", dashboard.city_ranking_all_metrics, dashboard.CITY_RANKING_ALL_METRICS_SQL),
    ("daily_city_series", dashboard.daily_city_series, dashboard.DAILY_CITY_SERIES_SQL),
    ("daily_series_all_metrics", dashboard.daily_series_all_metrics, dashboard.DAILY_SERIES_ALL_METRICS_SQL),
    ("month_order", dashboard.month_order, dashboard.MONTH_ORDER_SQL),
    ("hour_month_matrix", dashboard.hour_month_matrix, dashboard.HOUR_MONTH_MATRIX_SQL),
    ("seasonal_profile_all_metrics", dashboard.seasonal_profile_all_metrics, dashboard.SEASONAL_PROFILE_ALL_METRICS_SQL),
    ("category_mix", dashboard.category_mix, dashboard.CATEGORY_MIX_SQL),
    ("population_exposure", dashboard.population_exposure, dashboard.POPULATION_EXPOSURE_SQL),
    ("exceedance_ranking", dashboard.exceedance_ranking, dashboard.EXCEEDANCE_RANKING_SQL),
    ("headline_kpis", dashboard.headline_kpis, dashboard.HEADLINE_KPIS_SQL),
    ("worst_and_cleanest_city", dashboard.worst_and_cleanest_city, dashboard.WORST_AND_CLEANEST_CITY_SQL),
    ("daily_wind_pm25", dashboard.daily_wind_pm25, dashboard.DAILY_WIND_PM25_SQL),
    ("wind_pm25_correlation", dashboard.wind_pm25_correlation, dashboard.WIND_PM25_CORRELATION_SQL),
    ("wind_pm25_trend", dashboard.wind_pm25_trend, dashboard.WIND_PM25_TREND_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_job_matches_sql(spark, sf001, name, job, sql):
    con = duck(sf001)
    assert_same_rows(job(spark, sf001), con, sql)


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_job_matches_sql_on_odd_rows(spark, data_root, name, job, sql):
    """The same statements over the small tables with NULLs, repeated rows and repeated keys."""
    import os

    odd = os.path.join(data_root, "odd")
    assert_same_rows(job(spark, odd), duck(odd), sql)
