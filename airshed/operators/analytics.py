"""Pollution analytics over the hourly history: the dashboard's calculations.

Every function takes the analysis frame (the history plus ``day``) and returns
a lazy DataFrame. Groupings use partial (map-side) aggregation, so a city that
holds a large share of the rows never lands whole in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airshed import schemas
from airshed.functions.expressions import (
    WHO_PM25_24H,
    UNHEALTHY_AQI_LABELS,
    day_range_filter,
    round_half_even,
    rounded_mean,
    utc_day,
)
from airshed.functions.positions import with_positions

CITY_GROUP = ["city", "country_name", "latitude", "longitude", "population"]


def check_metric(metric: str) -> str:
    if metric not in schemas.METRICS:
        raise ValueError(f"metric must be one of {schemas.METRICS}, got {metric!r}")
    return metric


def analysis_frame(history: DataFrame) -> DataFrame:
    """The history with the UTC ``day`` appended and the five plotted metrics as DOUBLE."""
    cols = []
    for c in history.columns:
        if c in schemas.METRICS:
            cols.append(F.col(c).cast("double").alias(c))
        else:
            cols.append(F.col(c))
    return history.select(*cols, utc_day("observed_at").alias("day"))


def with_day(history: DataFrame) -> DataFrame:
    """The history rows unchanged, with their UTC ``day`` appended."""
    return history.withColumn("day", utc_day("observed_at"))


def filter_city_dates(frame: DataFrame, cities: Sequence[str] | None = None, start=None, end=None) -> DataFrame:
    """Rows of the listed cities (exact names) with ``day`` in [start, end], both inclusive.

    ``cities=None`` keeps every city and an open ``start``/``end`` keeps the
    whole range; an empty list selects nothing. The day bounds are applied to
    the raw timestamp so they reach the Parquet scan.
    """
    out = day_range_filter(frame, start, end)
    if cities is None:
        return out.where(F.col("city").isNotNull())
    cities = list(cities)
    if not cities:
        return out.where(F.lit(False))
    return out.where(F.col("city").isin(cities))


def filter_domains(frame: DataFrame, countries: Sequence[str] | None = None) -> DataFrame:
    """Distinct (country_name, city) pairs for the chosen countries (all by default)."""
    if countries is None:
        cond = F.col("country_name").isNotNull()
    else:
        countries = list(countries)
        cond = F.col("country_name").isin(countries) if countries else F.lit(False)
    return frame.where(cond).select("country_name", "city").distinct()


def selection_summary(frame: DataFrame, cities: Sequence[str] | None = None, start=None, end=None) -> DataFrame:
    """First and last day of all data, and the rows and cities the selection keeps, in one pass."""
    cond = F.col("observed_at").isNotNull()
    if start is not None:
        cond = cond & (F.col("day") >= F.to_date(F.lit(str(start))))
    if end is not None:
        cond = cond & (F.col("day") <= F.to_date(F.lit(str(end))))
    if cities is None:
        cond = cond & F.col("city").isNotNull()
    else:
        cities = list(cities)
        cond = cond & (F.col("city").isin(cities) if cities else F.lit(False))
    return frame.select("day", "city", cond.alias("_in")).agg(
        F.min("day").alias("first_day"),
        F.max("day").alias("last_day"),
        F.count_if("_in").cast("bigint").alias("readings"),
        F.count_distinct(F.when(F.col("_in"), F.col("city"))).cast("bigint").alias("cities"),
    )


def _city_groups(frame: DataFrame) -> DataFrame:
    cond = F.lit(True)
    for c in CITY_GROUP:
        cond = cond & F.col(c).isNotNull()
    return frame.where(cond)


def city_metric_ranking(frame: DataFrame, metric: str = schemas.DEFAULT_METRIC) -> DataFrame:
    """Mean of ``metric`` per city group (1 dp, ties to even) and the group's row count.

    Groups with a NULL key are left out; ``readings`` counts rows whose metric
    is NULL too.
    """
    check_metric(metric)
    return _city_groups(frame).groupBy(*CITY_GROUP).agg(
        rounded_mean(metric, 1, half_even=True).alias("value"),
        F.count(F.lit(1)).alias("readings"),
    )


def _long_metrics(df: DataFrame, keys: Sequence[str], prefix: str = "") -> DataFrame:
    """Turn one column per metric into (metric, value) rows."""
    pairs = ", ".join(f"'{m}', `{prefix}{m}`" for m in schemas.METRICS)
    return df.selectExpr(
        *[f"`{k}`" for k in keys], f"stack({len(schemas.METRICS)}, {pairs}) as (metric, value)"
    )


def city_ranking_all_metrics(frame: DataFrame) -> DataFrame:
    """City ranking for all five metrics from one aggregation pass, with 1-based ranks.

    Rank orders by value descending (NULL last), then city and the other group
    columns ascending, separately for each metric.
    """
    per_city = _city_groups(frame).groupBy(*CITY_GROUP).agg(
        *[rounded_mean(m, 1, half_even=True).alias(f"v_{m}") for m in schemas.METRICS],
        F.count(F.lit(1)).alias("readings"),
    )
    long = _long_metrics(per_city, [*CITY_GROUP, "readings"], prefix="v_")
    ranked = with_positions(
        long,
        [F.col("value").desc_nulls_last(), *[F.col(c).asc_nulls_last() for c in CITY_GROUP]],
        name="rank",
        within=["metric"],
    )
    return ranked.select("metric", *CITY_GROUP, "value", "readings", F.col("rank").cast("int").alias("rank"))


def daily_series(frame: DataFrame, metric: str = schemas.DEFAULT_METRIC) -> DataFrame:
    """Unrounded daily mean of ``metric`` per city; days without rows are not filled."""
    check_metric(metric)
    return frame.groupBy("day", "city").agg(F.avg(metric).alias("value"))


def daily_series_all_metrics(frame: DataFrame) -> DataFrame:
    """Daily per-city means of all five metrics in long form, from one aggregation."""
    wide = frame.groupBy("day", "city").agg(*[F.avg(m).alias(m) for m in schemas.METRICS])
    return _long_metrics(wide, ["day", "city"]).select("metric", "day", "city", "value")


def month_order(frame: DataFrame) -> DataFrame:
    """Month names ordered by their first observation; months of different years pool.

    The result has at most twelve rows (one per month name), so the final
    ranking window runs on a bounded input.
    """
    firsts = frame.groupBy("month_name").agg(F.min("observed_at").alias("first_observed_at"))
    w = Window.orderBy(F.col("first_observed_at").asc_nulls_last(), F.col("month_name").asc_nulls_last())
    return firsts.withColumn("position", F.row_number().over(w).cast("int"))


def month_names_in_order(frame: DataFrame) -> list[str]:
    """The month names of ``frame`` in first-observation order (at most twelve strings)."""
    rows = month_order(frame).where(F.col("month_name").isNotNull()).orderBy("position").collect()
    return [r["month_name"] for r in rows]


def hour_month_matrix(frame: DataFrame, metric: str = schemas.DEFAULT_METRIC, months: Sequence[str] | None = None) -> DataFrame:
    """Mean ``metric`` by hour (rows) and month name (columns), pooled over cities and years.

    Columns follow ``months`` (by default the first-observation order); a month
    without data is a NULL column and an hour without any value has no row.
    Values are rounded to 1 dp, ties to even.
    """
    check_metric(metric)
    if months is None:
        months = month_names_in_order(frame)
    months = list(months)
    pivoted = (
        frame.where(F.col(metric).isNotNull())
        .groupBy("hour")
        .pivot("month_name", months)
        .agg(rounded_mean(metric, 1, half_even=True))
    )
    return pivoted.select("hour", *[F.col(f"`{m}`").alias(m) for m in months])


def seasonal_profile_all_metrics(frame: DataFrame) -> DataFrame:
    """Hour-by-month means of all five metrics in long form, from one aggregation."""
    wide = frame.groupBy("hour", "month_name").agg(*[rounded_mean(m, 1, half_even=True).alias(m) for m in schemas.METRICS])
    return (
        _long_metrics(wide, ["hour", "month_name"])
        .where(F.col("value").isNotNull())
        .select("metric", "hour", "month_name", "value")
    )


def category_mix(frame: DataFrame) -> DataFrame:
    """Hours per (city, AQI category) and their share of the city's hours (%, 1 dp, ties to even).

    The city totals come from a window over the already aggregated counts, at
    most seven rows per city.
    """
    counts = frame.groupBy("city", "aqi_category").agg(F.count(F.lit(1)).alias("hours"))
    total = F.sum("hours").over(Window.partitionBy("city"))
    return counts.select(
        "city",
        "aqi_category",
        "hours",
        round_half_even(F.col("hours") / total * 100, 1).alias("share"),
    )


def population_exposure(frame: DataFrame) -> DataFrame:
    """Per (city, population): hours, hours above the WHO 24-hour PM2.5 guideline,
    their share (%, 1 dp) and population x share / 1000 (whole number), ties to even.

    Cities without a population are left out. Missing PM2.5 hours count in the total.
    """
    grouped = frame.where(F.col("city").isNotNull() & F.col("population").isNotNull()).groupBy("city", "population").agg(
        F.count(F.lit(1)).alias("total_hours"),
        F.count_if(F.col("pm25_exceeds_who_24h")).alias("unhealthy_hours"),
    )
    return grouped.select(
        "city",
        "population",
        F.col("total_hours").cast("bigint"),
        F.col("unhealthy_hours").cast("bigint"),
        round_half_even(F.col("unhealthy_hours") / F.col("total_hours") * 100, 1).alias("exceedance_pct"),
        round_half_even(F.col("population") * F.col("unhealthy_hours") / F.col("total_hours") / 1000, 0).alias(
            "exposure_index"
        ),
    )


def exceedance_ranking(exposure: DataFrame) -> DataFrame:
    """Cities by share of hours above the WHO 24-hour guideline, lowest first, with positions."""
    ranked = with_positions(
        exposure.select("city", "population", "exceedance_pct"),
        [F.col("exceedance_pct").asc_nulls_last(), F.col("city").asc_nulls_last(), F.col("population").asc_nulls_last()],
    )
    return ranked.select(F.col("position").cast("int"), "city", "population", "exceedance_pct")


def headline_kpis(frame: DataFrame) -> DataFrame:
    """Mean AQI, % of rows in the unhealthy AQI bands and hours above the WHO 24-hour guideline."""
    return frame.agg(
        F.avg("european_aqi").alias("avg_eaqi"),
        F.try_divide(F.count_if(F.col("aqi_category").isin(UNHEALTHY_AQI_LABELS)) * 100.0, F.count(F.lit(1))).alias("pct_unhealthy"),
        F.count_if(F.col("pm25_exceeds_who_24h")).cast("bigint").alias("who_hours"),
    )


def worst_and_cleanest_city(ranking: DataFrame) -> DataFrame:
    """The city with the highest and the one with the lowest mean AQI.

    Order is value descending, then city ascending: ``worst`` is the first row
    and ``cleanest`` the last. Cities without a value are ignored. Each side is
    a distributed top-1, never a sort of all cities in one task.
    """
    valued = ranking.where(F.col("value").isNotNull()).select("city", "value")
    worst = valued.orderBy(F.col("value").desc(), F.col("city").asc_nulls_last()).limit(1)
    cleanest = valued.orderBy(F.col("value").asc(), F.col("city").desc_nulls_first()).limit(1)
    return worst.select(F.lit("worst").alias("role"), "city", "value").unionByName(
        cleanest.select(F.lit("cleanest").alias("role"), "city", "value")
    )


def daily_wind_pm25(frame: DataFrame) -> DataFrame:
    """City-day means of wind speed and PM2.5, each over its own hours; incomplete days dropped."""
    return (
        frame.groupBy("day", "city")
        .agg(F.avg("wind_speed_10m").alias("wind"), F.avg("pm2_5").alias("pm25"))
        .where(F.col("wind").isNotNull() & F.col("pm25").isNotNull())
    )


def _pearson(x: Column, y: Column) -> Column:
    return F.try_divide(F.covar_samp(x, y), F.stddev_samp(x) * F.stddev_samp(y))


def wind_pm25_correlation(daily: DataFrame) -> DataFrame:
    """Pearson correlation of daily wind and PM2.5 over all city-days.

    NULL with fewer than three points or when either variable is constant.
    """
    return daily.agg(
        F.count(F.lit(1)).cast("bigint").alias("points"),
        _pearson(F.col("wind"), F.col("pm25")).alias("_r"),
    ).select("points", F.when(F.col("points") >= 3, F.col("_r")).alias("correlation"))


def wind_pm25_trend(daily: DataFrame, points: int = 50) -> DataFrame:
    """Least-squares line of PM2.5 on wind, sampled at ``points`` evenly spaced winds.

    No rows with fewer than three points or when every wind is equal.
    """
    fit = daily.agg(
        F.count(F.lit(1)).alias("n"),
        F.regr_slope("pm25", "wind").alias("slope"),
        F.regr_intercept("pm25", "wind").alias("intercept"),
        F.min("wind").alias("lo"),
        F.max("wind").alias("hi"),
    ).where((F.col("n") >= 3) & (F.col("hi") > F.col("lo")) & F.col("slope").isNotNull())
    steps = points - 1
    sampled = fit.select(
        "slope", "intercept", "lo", "hi", F.explode(F.sequence(F.lit(0), F.lit(steps))).alias("point")
    ).withColumn("wind", F.col("lo") + F.col("point") * (F.col("hi") - F.col("lo")) / F.lit(steps))
    return sampled.select(
        F.col("point").cast("int"),
        "wind",
        (F.col("intercept") + F.col("slope") * F.col("wind")).alias("pm25"),
    )


SNAPSHOT_COLUMNS = [
    "panel", "city", "label", "day", "hour", "latitude", "longitude", "population", "value", "extra", "n",
]


def dashboard_snapshot(selected: DataFrame, metric: str = schemas.DEFAULT_METRIC, points: int = 50) -> DataFrame:
    """Every dashboard panel for one selection and metric, in long form.

    One grouping-sets aggregate reads the selection once and yields the groups
    of all panels (overall, city, city-day, hour-month, city-band and
    city-population); that small result is checkpointed and every panel is
    derived from it. Panels (``panel`` column) and how they use the columns:

    * ``kpi``: ``label`` is avg_eaqi, pct_unhealthy or who_hours; ``value``.
    * ``ranking``: city, ``label`` = country name, coordinates, population,
      ``value`` = mean metric (1 dp), ``n`` = readings.
    * ``series``: city, day, ``value`` = mean metric (unrounded).
    * ``heatmap``: hour, ``label`` = month name, ``value`` = mean metric (1 dp).
    * ``band_mix``: city, ``label`` = AQI category, ``n`` = hours, ``value`` = share (%).
    * ``exposure``: city, population, ``n`` = hours, ``value`` = exceedance %,
      ``extra`` = exposure index.
    * ``scatter``: city, day, ``extra`` = mean wind, ``value`` = mean PM2.5.
    * ``correlation``: ``value`` = Pearson r, ``n`` = points.
    * ``trend``: ``n`` = point, ``extra`` = wind, ``value`` = fitted PM2.5.
    """
    check_metric(metric)
    sets = [
        [],
        CITY_GROUP,
        ["day", "city"],
        ["hour", "month_name"],
        ["city", "aqi_category"],
        ["city", "population"],
    ]
    cols = ["city", "country_name", "latitude", "longitude", "population", "day", "hour", "month_name", "aqi_category"]
    groups = (
        selected.groupingSets([[F.col(c) for c in s] for s in sets], *cols)
        .agg(
            F.grouping_id().alias("gid"),
            F.count(F.lit(1)).alias("rows"),
            F.avg(metric).alias("m"),
            rounded_mean(metric, 1, half_even=True).alias("m1"),
            F.avg("wind_speed_10m").alias("wind"),
            F.avg("pm2_5").alias("pm25"),
            F.avg("european_aqi").alias("aqi"),
            F.count_if(F.col("aqi_category").isin(UNHEALTHY_AQI_LABELS)).alias("unhealthy_band"),
            F.count_if(F.col("pm25_exceeds_who_24h")).alias("who"),
        )
        .checkpoint(eager=True)
    )

    def gid(group: list[str]) -> int:
        return sum(1 << (len(cols) - 1 - i) for i, c in enumerate(cols) if c not in group)

    def part(group: list[str]) -> DataFrame:
        return groups.where(F.col("gid") == gid(group))

    def shape(df: DataFrame, panel: str, **exprs) -> DataFrame:
        return df.select(
            *[
                (exprs[c] if c in exprs else (F.lit(panel) if c == "panel" else F.lit(None))).alias(c)
                for c in SNAPSHOT_COLUMNS
            ]
        )

    overall = part([])
    kpi = overall.select(
        F.explode(
            F.array(
                F.struct(F.lit("avg_eaqi").alias("k"), F.col("aqi").alias("v")),
                F.struct(F.lit("pct_unhealthy").alias("k"), (F.col("unhealthy_band") * 100.0 / F.col("rows")).alias("v")),
                F.struct(F.lit("who_hours").alias("k"), F.col("who").cast("double").alias("v")),
            )
        ).alias("kv")
    )
    city_rows = part(CITY_GROUP)
    for c in CITY_GROUP:
        city_rows = city_rows.where(F.col(c).isNotNull())
    city_days = part(["day", "city"])
    heat = part(["hour", "month_name"]).where(F.col("m").isNotNull())
    bands = part(["city", "aqi_category"])
    exposure_rows = part(["city", "population"]).where(F.col("city").isNotNull() & F.col("population").isNotNull())
    daily = city_days.select("day", "city", "wind", "pm25").where(F.col("wind").isNotNull() & F.col("pm25").isNotNull())
    corr = wind_pm25_correlation(daily)
    trend = wind_pm25_trend(daily, points)
    panels = [
        shape(kpi, "kpi", label=F.col("kv.k"), value=F.col("kv.v")),
        shape(
            city_rows, "ranking", city=F.col("city"), label=F.col("country_name"), latitude=F.col("latitude"),
            longitude=F.col("longitude"), population=F.col("population"), value=F.col("m1"),
            n=F.col("rows"),
        ),
        shape(city_days, "series", city=F.col("city"), day=F.col("day"), value=F.col("m")),
        shape(heat, "heatmap", hour=F.col("hour"), label=F.col("month_name"), value=F.col("m1")),
        shape(
            bands, "band_mix", city=F.col("city"), label=F.col("aqi_category"), n=F.col("rows"),
            value=round_half_even(F.col("rows") / F.sum("rows").over(Window.partitionBy("city")) * 100, 1),
        ),
        shape(
            exposure_rows, "exposure", city=F.col("city"), population=F.col("population"), n=F.col("rows"),
            value=round_half_even(F.col("who") / F.col("rows") * 100, 1),
            extra=round_half_even(F.col("population") * F.col("who") / F.col("rows") / 1000, 0),
        ),
        shape(daily, "scatter", city=F.col("city"), day=F.col("day"), extra=F.col("wind"), value=F.col("pm25")),
        shape(corr, "correlation", value=F.col("correlation"), n=F.col("points")),
        shape(trend, "trend", n=F.col("point").cast("bigint"), extra=F.col("wind"), value=F.col("pm25")),
    ]
    out = panels[0]
    for p in panels[1:]:
        out = out.unionByName(p)
    return out.select(
        F.col("panel").cast("string"), F.col("city").cast("string"), F.col("label").cast("string"),
        F.col("day").cast("date"), F.col("hour").cast("int"), F.col("latitude").cast("double"),
        F.col("longitude").cast("double"), F.col("population").cast("bigint"), F.col("value").cast("double"),
        F.col("extra").cast("double"), F.col("n").cast("bigint"),
    )


def pollution_episodes(frame: DataFrame) -> DataFrame:
    """Runs of consecutive days on which a city's mean PM2.5 exceeds the WHO 24-hour guideline.

    A day without values ends a run. One row per run, with the mean and the
    greatest of its daily means.
    """
    daily = frame.groupBy("city", utc_day("observed_at").alias("day")).agg(F.avg("pm2_5").alias("mean"))
    bad = daily.where(F.col("mean") > WHO_PM25_24H + 1e-9)
    nth = F.row_number().over(Window.partitionBy("city").orderBy("day"))
    return bad.withColumn("run", F.date_sub("day", nth)).groupBy("city", "run").agg(
        F.min("day").alias("first_day"), F.max("day").alias("last_day"), F.count("*").alias("days"),
        F.avg("mean").alias("mean_pm2_5"), F.max("mean").alias("peak_pm2_5"),
    ).drop("run")


def history_gaps(history: DataFrame) -> DataFrame:
    """Stretches of hours that a city lacks between the first and the last hour of the whole history."""
    hours = history.select("city", F.date_trunc("hour", "observed_at").alias("hour")).where("hour is not null").distinct()
    first, last = hours.agg(F.min("hour").cast("string"), F.max("hour").cast("string")).first()
    hour = F.expr("interval 1 hour")
    first, last = (F.lit(x).cast("timestamp") for x in (first, last))
    # The hour after the last one closes a gap at the end.
    points = hours.union(hours.select("city").distinct().select("city", last + hour))
    before = F.coalesce(F.lag("hour").over(Window.partitionBy("city").orderBy("hour")), first - hour)
    gaps = points.withColumn("before", before).where(F.col("hour") > F.col("before") + hour)
    missing = F.expr("(unix_seconds(hour) - unix_seconds(before)) div 3600 - 1")
    return gaps.select("city", (F.col("before") + hour).alias("gap_start"), (F.col("hour") - hour).alias("gap_end"), missing.alias("hours"))


def reconcile_hours(live: DataFrame, history: DataFrame) -> DataFrame:
    """Per city: hours in each dataset and in both, and how far their values lie apart where both have one.

    ``live`` and ``history`` have one row per city and ``observed_at``, with the
    columns ``temperature``, ``pm2_5`` and ``european_aqi``.
    """
    values = ["temperature", "pm2_5", "european_aqi"]
    sides = {"l": live, "h": history}
    packed = [
        df.select("city", "observed_at", *[(F.struct(*values) if s == side else F.lit(None)).alias(s) for s in sides])
        for side, df in sides.items()
    ]
    hours = packed[0].unionByName(packed[1]).groupBy("city", "observed_at").agg(F.max("l").alias("l"), F.max("h").alias("h"))
    both = F.col("l").isNotNull() & F.col("h").isNotNull()
    apart = [F.avg(F.abs(F.col(f"l.{v}").cast("double") - F.col(f"h.{v}"))).alias(f"{v}_diff") for v in values]
    return hours.groupBy("city").agg(
        F.count("l").alias("live_hours"), F.count("h").alias("history_hours"), F.count_if(both).alias("matched_hours"), *apart
    )
