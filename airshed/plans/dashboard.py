"""The dashboard's calculations as jobs over the hourly history table.

Each job reads the history, adds the UTC day, applies the default selection
(every city, the whole range) and computes one panel. ``dashboard_snapshot``
computes every panel for one selection from one shared filtered scan.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from airshed import schemas
from airshed.operators import analytics
from airshed.session import pin_utc, workspace
from airshed.sources import tables
from airshed.sources.files import write_csv


def frame(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The analysis frame: the history with ``day`` and the five metrics as DOUBLE."""
    pin_utc(spark)
    return analytics.analysis_frame(tables.history_table(spark, tables_dir))


def selection(spark: SparkSession, tables_dir: str, cities: Sequence[str] | None = None, start=None, end=None) -> DataFrame:
    return analytics.filter_city_dates(frame(spark, tables_dir), cities, start, end)


def analytics_frame(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The hourly history loaded for analysis."""
    return frame(spark, tables_dir)


def history_rows(spark: SparkSession, tables_dir: str, cities: Sequence[str] | None = None, start=None, end=None) -> DataFrame:
    """Selected history rows with their 30 columns unchanged, plus ``day``."""
    pin_utc(spark)
    rows = analytics.with_day(tables.history_table(spark, tables_dir))
    return analytics.filter_city_dates(rows, cities, start, end)


def filter_city_dates(spark: SparkSession, tables_dir: str, cities: Sequence[str] | None = None, start=None, end=None) -> DataFrame:
    """History rows for the chosen cities and inclusive day range."""
    return history_rows(spark, tables_dir, cities, start, end)


def filter_domains(spark: SparkSession, tables_dir: str, countries: Sequence[str] | None = None) -> DataFrame:
    """Countries available and the cities within the chosen ones."""
    return analytics.filter_domains(frame(spark, tables_dir), countries)


def selection_summary(spark: SparkSession, tables_dir: str, cities: Sequence[str] | None = None, start=None, end=None) -> DataFrame:
    """First and last day of the data and what the selection keeps."""
    return analytics.selection_summary(frame(spark, tables_dir), cities, start, end)


def export_filtered_csv(
    spark: SparkSession, tables_dir: str, cities: Sequence[str] | None = None, start=None, end=None, path: str | None = None
) -> DataFrame:
    """Write the selected rows, with their day, as UTF-8 CSV with a header; returns the rows written."""
    rows = history_rows(spark, tables_dir, cities, start, end)
    from airshed.session import new_version

    out = path or workspace(spark, "exports", new_version())
    write_csv(rows, out)
    return rows


def city_metric_ranking(spark: SparkSession, tables_dir: str, metric: str = schemas.DEFAULT_METRIC) -> DataFrame:
    """Mean of the chosen metric per city, with reading counts."""
    return analytics.city_metric_ranking(selection(spark, tables_dir), metric)


def city_ranking_all_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """City ranking for all five metrics, with rank positions."""
    return analytics.city_ranking_all_metrics(selection(spark, tables_dir))


def daily_city_series(spark: SparkSession, tables_dir: str, metric: str = schemas.DEFAULT_METRIC) -> DataFrame:
    """Daily mean of the chosen metric per city."""
    return analytics.daily_series(selection(spark, tables_dir), metric)


def daily_series_all_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily means of all five metrics per city, long form."""
    return analytics.daily_series_all_metrics(frame(spark, tables_dir))


def month_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Month names ordered by first observation in the whole history."""
    return analytics.month_order(frame(spark, tables_dir))


def hour_month_matrix(spark: SparkSession, tables_dir: str, metric: str = schemas.DEFAULT_METRIC) -> DataFrame:
    """Mean of the chosen metric by hour and month (month columns in first-observation order)."""
    full = frame(spark, tables_dir)
    months = analytics.month_names_in_order(full)
    return analytics.hour_month_matrix(analytics.filter_city_dates(full), metric, months)


def seasonal_profile_all_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hour-by-month means of all five metrics, long form."""
    return analytics.seasonal_profile_all_metrics(frame(spark, tables_dir))


def category_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hours and share per AQI category and city."""
    return analytics.category_mix(frame(spark, tables_dir))


def population_exposure(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Population-weighted exposure to PM2.5 above the WHO 24-hour guideline."""
    return analytics.population_exposure(selection(spark, tables_dir))


def exceedance_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cities ordered by share of hours above the WHO 24-hour guideline, lowest first."""
    return analytics.exceedance_ranking(analytics.population_exposure(selection(spark, tables_dir)))


def headline_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean AQI, share of unhealthy hours and hours above the WHO 24-hour guideline."""
    return analytics.headline_kpis(selection(spark, tables_dir))


def worst_and_cleanest_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cities with the worst and the cleanest mean AQI."""
    return analytics.worst_and_cleanest_city(analytics.city_metric_ranking(selection(spark, tables_dir), "european_aqi"))


def daily_wind_pm25(spark: SparkSession, tables_dir: str) -> DataFrame:
    """City-day means of wind speed and PM2.5."""
    return analytics.daily_wind_pm25(selection(spark, tables_dir))


def wind_pm25_correlation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pearson correlation of daily wind and daily PM2.5 over all city-days."""
    return analytics.wind_pm25_correlation(analytics.daily_wind_pm25(selection(spark, tables_dir)))


def wind_pm25_trend(spark: SparkSession, tables_dir: str, points: int = 50) -> DataFrame:
    """Least-squares PM2.5-on-wind line sampled at evenly spaced winds."""
    return analytics.wind_pm25_trend(analytics.daily_wind_pm25(selection(spark, tables_dir)), points)


# ---------------------------------------------------------------- reference SQL
# Independent statements of what the jobs above return, in DuckDB's dialect,
# over the input tables registered as views under their own names, with the
# session time zone set to UTC. The tests compare each job with its statement.

_FRAME = (
    "(SELECT * REPLACE (CAST(european_aqi AS DOUBLE) AS european_aqi), "
    "CAST(observed_at AS DATE) AS day FROM air_history)"
)
_GROUP = "city, country_name, latitude, longitude, population"
_GROUP_NOT_NULL = " AND ".join(f"{c} IS NOT NULL" for c in _GROUP.split(", "))
_METRIC_NAMES = ["european_aqi", "pm2_5", "pm10", "ozone", "nitrogen_dioxide"]

ANALYTICS_FRAME_SQL = f"SELECT * FROM {_FRAME}"

FILTER_CITY_DATES_SQL = "SELECT *, CAST(observed_at AS DATE) AS day FROM air_history WHERE city IS NOT NULL"

FILTER_DOMAINS_SQL = "SELECT DISTINCT country_name, city FROM air_history WHERE country_name IS NOT NULL"

SELECTION_SUMMARY_SQL = f"""
SELECT min(day) AS first_day, max(day) AS last_day,
       count(*) FILTER (WHERE city IS NOT NULL) AS readings,
       count(DISTINCT city) AS cities
FROM {_FRAME}
"""

CITY_METRIC_RANKING_SQL = f"""
SELECT {_GROUP}, round_even(avg(CAST(european_aqi AS DECIMAL(18, 8))) * 10, 0) / 10 AS value, count(*) AS readings
FROM {_FRAME} WHERE {_GROUP_NOT_NULL}
GROUP BY {_GROUP}
"""

CITY_RANKING_ALL_METRICS_SQL = (
    "SELECT metric, " + _GROUP + ", value, readings, CAST(row_number() OVER (PARTITION BY metric "
    "ORDER BY value DESC NULLS LAST, city, country_name, latitude, longitude, population) AS INTEGER) AS rank FROM ("
    + " UNION ALL ".join(
        f"SELECT '{m}' AS metric, {_GROUP}, round_even(avg(CAST({m} AS DECIMAL(18, 8))) * 10, 0) / 10 AS value, count(*) AS readings "
        f"FROM {_FRAME} WHERE {_GROUP_NOT_NULL} GROUP BY {_GROUP}"
        for m in _METRIC_NAMES
    )
    + ")"
)

DAILY_CITY_SERIES_SQL = f"SELECT day, city, avg(european_aqi) AS value FROM {_FRAME} GROUP BY day, city"

DAILY_SERIES_ALL_METRICS_SQL = " UNION ALL ".join(
    f"SELECT '{m}' AS metric, day, city, avg({m}) AS value FROM {_FRAME} GROUP BY day, city" for m in _METRIC_NAMES
)

MONTH_ORDER_SQL = """
SELECT month_name, first_observed_at,
       CAST(row_number() OVER (ORDER BY first_observed_at, month_name) AS INTEGER) AS position
FROM (SELECT month_name, min(observed_at) AS first_observed_at FROM air_history GROUP BY month_name)
"""

_MONTHS = ["Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec", "Jan", "Feb", "Mar", "Apr", "May"]
HOUR_MONTH_MATRIX_SQL = (
    "SELECT hour, "
    + ", ".join(
        f"round_even(avg(CAST(european_aqi AS DECIMAL(18, 8))) FILTER (WHERE month_name = '{m}') * 10, 0) / 10 AS \"{m}\"" for m in _MONTHS
    )
    + f" FROM {_FRAME} WHERE european_aqi IS NOT NULL AND city IS NOT NULL GROUP BY hour"
)

SEASONAL_PROFILE_ALL_METRICS_SQL = " UNION ALL ".join(
    f"SELECT '{m}' AS metric, hour, month_name, round_even(avg(CAST({m} AS DECIMAL(18, 8))) * 10, 0) / 10 AS value "
    f"FROM {_FRAME} WHERE {m} IS NOT NULL GROUP BY hour, month_name"
    for m in _METRIC_NAMES
)

CATEGORY_MIX_SQL = """
SELECT city, aqi_category, hours,
       round_even(hours / sum(hours) OVER (PARTITION BY city) * 100 * 10, 0) / 10 AS share
FROM (SELECT city, aqi_category, count(*) AS hours FROM air_history GROUP BY city, aqi_category)
"""

POPULATION_EXPOSURE_SQL = """
SELECT city, population, total_hours, unhealthy_hours,
       round_even(unhealthy_hours / total_hours * 100 * 10, 0) / 10 AS exceedance_pct,
       round_even(population * unhealthy_hours / total_hours / 1000, 0) AS exposure_index
FROM (SELECT city, population, count(*) AS total_hours,
             count(*) FILTER (WHERE pm25_exceeds_who_24h) AS unhealthy_hours
      FROM air_history WHERE city IS NOT NULL AND population IS NOT NULL GROUP BY city, population)
"""

EXCEEDANCE_RANKING_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY exceedance_pct, city, population) AS INTEGER) AS position,
       city, population, exceedance_pct
FROM ({POPULATION_EXPOSURE_SQL})
"""

HEADLINE_KPIS_SQL = """
SELECT avg(european_aqi) AS avg_eaqi,
       count(*) FILTER (WHERE aqi_category IN ('Poor', 'Very poor', 'Extremely poor')) * 100.0 / count(*) AS pct_unhealthy,
       count(*) FILTER (WHERE pm25_exceeds_who_24h) AS who_hours
FROM air_history
"""

WORST_AND_CLEANEST_CITY_SQL = f"""
WITH r AS (SELECT city, value FROM ({CITY_METRIC_RANKING_SQL}) WHERE value IS NOT NULL)
SELECT * FROM (SELECT 'worst' AS role, city, value FROM r ORDER BY value DESC, city LIMIT 1)
UNION ALL
SELECT * FROM (SELECT 'cleanest' AS role, city, value FROM r ORDER BY value ASC, city DESC LIMIT 1)
"""

DAILY_WIND_PM25_SQL = f"""
SELECT day, city, avg(wind_speed_10m) AS wind, avg(pm2_5) AS pm25
FROM {_FRAME} WHERE city IS NOT NULL GROUP BY day, city
HAVING avg(wind_speed_10m) IS NOT NULL AND avg(pm2_5) IS NOT NULL
"""

WIND_PM25_CORRELATION_SQL = f"""
SELECT count(*) AS points,
       CASE WHEN count(*) >= 3 AND stddev_samp(wind) > 0 AND stddev_samp(pm25) > 0 THEN corr(wind, pm25) END AS correlation
FROM ({DAILY_WIND_PM25_SQL})
"""

WIND_PM25_TREND_SQL = f"""
WITH fit AS (
  SELECT count(*) AS n, regr_slope(pm25, wind) AS slope, regr_intercept(pm25, wind) AS intercept,
         min(wind) AS lo, max(wind) AS hi
  FROM ({DAILY_WIND_PM25_SQL}))
SELECT CAST(p AS INTEGER) AS point, lo + p * (hi - lo) / 49 AS wind, intercept + slope * (lo + p * (hi - lo) / 49) AS pm25
FROM fit, range(0, 50) t(p)
WHERE n >= 3 AND hi > lo
"""


def dashboard_snapshot(
    spark: SparkSession,
    tables_dir: str,
    metric: str = schemas.DEFAULT_METRIC,
    cities: Sequence[str] | None = None,
    start=None,
    end=None,
) -> DataFrame:
    """Every dashboard panel for one selection and metric, from one scan of the history."""
    return analytics.dashboard_snapshot(selection(spark, tables_dir, cities, start, end), metric)
