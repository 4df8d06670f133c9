"""The live path: landing records to cleaned readings, the raw table, staging
views, the fact and KPI marts, and their data checks."""

from __future__ import annotations

import logging
import os
import re
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airshed import schemas
from airshed.functions.expressions import AQI_LABELS
from airshed.operators import cleaning, marts, quality
from airshed.operators.merge import merge_latest
from airshed.operators.stations import merge_effects
from airshed.session import pin_utc, source_tag, workspace
from airshed.sources import tables
from airshed.sources.catalog import (
    VERSION_PROPERTY,
    ensure_database,
    publish_table,
    set_table_property,
    table_exists,
    table_property,
)
from airshed.sources.files import scan_processed
from airshed.sources.payloads import assemble_landing_records, decode_current_payloads, land_polls, response_outcomes
from airshed.streaming.ingest import landing_stream, stream_clean_landing as run_ingest
from airshed.streaming.upsert import stream_upsert_latest

# Mart and staging names, as the checks refer to them.
RAW_TABLE = "raw_weather_readings"
# Property on the last-published mart: the newest batch of readings that the marts were built from.
BUILT_FROM_PROPERTY = "airshed.built_from"
# Property on the same mart: a digest of the city table's rows.
CITIES_PROPERTY = "airshed.cities"
# Property of the database: whether the last refresh passed its checks.
OUTCOME_PROPERTY = "airshed.refresh"
MODEL_NAMES = ["stg_cities", "stg_weather", "fct_weather_readings", "agg_weather_by_city", "agg_air_quality_by_country"]


log = logging.getLogger("airshed")


@dataclass(frozen=True)
class LiveLayout:
    """Where one deployment's live-path state lives."""

    root: str
    database: str

    @property
    def processed(self) -> str:
        return f"{self.root}/processed"

    @property
    def ingest_checkpoint(self) -> str:
        return f"{self.root}/checkpoints/ingest"

    @property
    def upsert_checkpoint(self) -> str:
        return f"{self.root}/checkpoints/upsert"

    @property
    def tables(self) -> str:
        return f"{self.root}/tables"

    @property
    def landing(self) -> str:
        return f"{self.root}/landing"

    def name(self, table: str) -> str:
        return f"{self.database}.{table}"


def layout(spark: SparkSession, tables_dir: str) -> LiveLayout:
    """The state folder and database for the live path of one input folder."""
    tag = source_tag(tables_dir)
    return LiveLayout(root=workspace(spark, "live", tag), database=f"airshed_{tag}")


def raw_rows(landing: DataFrame) -> DataFrame:
    """Valid flattened landing rows with their AQI label, in raw column order.

    This is what the raw table holds once every landing file has been ingested
    (the per-file deduplication of the ingest never changes which row is newest
    for a key), so the models can also be derived straight from the landing table.
    """
    flat = cleaning.drop_incomplete_readings(cleaning.flatten_readings(landing))
    return cleaning.with_aqi_category(flat).select(*schemas.RAW_COLUMNS)


def models_from(raw: DataFrame, cities: DataFrame, materialize: bool = False) -> dict[str, DataFrame]:
    """All live models as lazy DataFrames, keyed by model name.

    With ``materialize`` the deduplicated staging rows are checkpointed once,
    so evaluating many checks over the models does not repeat the dedup.
    """
    stg = marts.stg_weather(raw)
    if materialize:
        stg = stg.checkpoint(eager=True)
    fact = marts.fct_weather_readings(stg, cities)
    return {
        "cities": cities,
        "stg_cities": marts.stg_cities(cities),
        "stg_weather": stg,
        "fct_weather_readings": fact,
        "agg_weather_by_city": marts.agg_weather_by_city(fact),
        "agg_air_quality_by_country": marts.agg_air_quality_by_country(fact),
    }


def _models(spark: SparkSession, tables_dir: str, materialize: bool = False) -> dict[str, DataFrame]:
    pin_utc(spark)
    return models_from(
        raw_rows(tables.landing_table(spark, tables_dir)), tables.city_reference_table(spark, tables_dir), materialize
    )


# ---------------------------------------------------------------- cleaning


def flatten_landing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every landing row as a flat typed reading; bad times become NULL, nothing is dropped."""
    pin_utc(spark)
    landing = tables.landing_table(spark, tables_dir).drop("source_file")
    return cleaning.flatten_readings(landing).select(*schemas.FLAT_COLUMNS)


def clean_landing_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole landing table cleaned as one batch: one labelled row per (city, observed_at)."""
    pin_utc(spark)
    landing = tables.landing_table(spark, tables_dir).drop("source_file")
    return cleaning.clean_readings(landing)


def landing_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many landing rows each cleaning rule rejects first, and how many pass."""
    pin_utc(spark)
    return cleaning.landing_rejects(tables.landing_table(spark, tables_dir))


# ---------------------------------------------------------------- models


def stg_weather(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staging view: the newest valid reading per (city, observed_at), measures renamed."""
    return _models(spark, tables_dir)["stg_weather"]


def stg_cities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staging view of the city reference with renamed coordinates."""
    return marts.stg_cities(tables.city_reference_table(spark, tables_dir))


def _publish_one(spark: SparkSession, tables_dir: str, model: str) -> DataFrame:
    lay = layout(spark, tables_dir)
    ensure_database(spark, lay.database, f"{lay.tables}/_database")
    df = _models(spark, tables_dir)[model]
    publish_table(spark, df, lay.name(model), lay.tables)
    return spark.table(lay.name(model))


def fct_weather_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fact table of newest readings with city attributes, reading id and temperature band; published."""
    return _publish_one(spark, tables_dir, "fct_weather_readings")


def agg_weather_by_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weather KPIs per city and country; published as a table."""
    return _publish_one(spark, tables_dir, "agg_weather_by_city")


def agg_air_quality_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Air-quality KPIs per country: which countries have the worst air; published as a table."""
    return _publish_one(spark, tables_dir, "agg_air_quality_by_country")


def country_air_leaderboard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Countries ranked from worst to cleanest average AQI."""
    return marts.country_air_leaderboard(_models(spark, tables_dir)["agg_air_quality_by_country"])


# ---------------------------------------------------------------- checks


def quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The seventeen declared data checks with their failure counts."""
    return quality.quality_report(_models(spark, tables_dir, materialize=True))


def null_key_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """NULL counts of every declared not-null column."""
    return quality.null_key_violations(_models(spark, tables_dir, materialize=True))


def duplicate_reading_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reading ids that occur more than once in the fact table."""
    fact = _models(spark, tables_dir)["fct_weather_readings"]
    return quality.check_unique(fact.select("reading_id"), "reading_id")


def duplicate_reference_cities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cities listed more than once in the city reference."""
    return quality.check_unique(tables.city_reference_table(spark, tables_dir).select("city"), "city")


def unexpected_aqi_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staging AQI labels outside the seven accepted ones."""
    stg = _models(spark, tables_dir)["stg_weather"]
    return quality.check_accepted_values(stg.select("aqi_category"), "aqi_category", AQI_LABELS)


def orphan_reading_cities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staging cities with no row in the city reference, with their reading counts."""
    m = _models(spark, tables_dir)
    return quality.orphan_cities(m["stg_weather"], m["cities"])


# ---------------------------------------------------------------- stored responses


def decode_current(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stored live response decoded into flags and a flat current reading."""
    pin_utc(spark)
    return decode_current_payloads(tables.current_responses_table(spark, tables_dir))


def outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many stored calls succeeded, failed, timed out, returned bad JSON or no data."""
    return response_outcomes(
        tables.current_responses_table(spark, tables_dir), tables.hourly_responses_table(spark, tables_dir)
    )


def poll_landing_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landing records from stored live responses; each poll not yet landed is landed as one NDJSON file.

    Returns the records. Polls whose calls all failed land nothing; their
    count is reported in the ``airshed`` log.
    """
    pin_utc(spark)
    responses = tables.current_responses_table(spark, tables_dir)
    records = assemble_landing_records(tables.stations_table(spark, tables_dir), decode_current_payloads(responses))
    # The files, the count of empty polls and the caller all read the records; the bodies are parsed once.
    records = records.checkpoint()
    land_new_polls(records, layout(spark, tables_dir).landing)
    _report_empty_polls(responses, records)
    return records


def land_new_polls(records: DataFrame, landing_dir: str) -> None:
    """Land the polls that the folder lacks; a poll is known by the ``ingested_at`` of its records."""
    try:
        landed = records.sparkSession.read.schema("ingested_at string").option("recursiveFileLookup", "true").json(landing_dir)
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
    else:
        records = records.join(landed.distinct(), "ingested_at", "left_anti").select(records.columns)
    if not records.isEmpty():
        land_polls(records, landing_dir)


def refresh_from_responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole live path: from stored API responses to the air quality of each country.

    Lands new polls as files, ingests these as a stream, reloads the raw table,
    publishes the models and runs the checks. A second run finds nothing new.
    """
    pin_utc(spark)
    tag = source_tag(tables_dir)
    lay = LiveLayout(root=workspace(spark, "responses", tag), database=f"airshed_responses_{tag}")
    ensure_database(spark, lay.database, f"{lay.tables}/_database")
    decoded = decode_current_payloads(tables.current_responses_table(spark, tables_dir))
    land_new_polls(assemble_landing_records(tables.stations_table(spark, tables_dir), decoded).checkpoint(), lay.landing)
    report = refresh_marts(spark, lay.landing, tables.city_reference_table(spark, tables_dir), lay, fail=False)
    log.info("checks after the refresh: %d of %d passed", report.where("passed").count(), report.count())
    return spark.table(lay.name("agg_air_quality_by_country"))


def _report_empty_polls(responses: DataFrame, records: DataFrame) -> None:
    polls = responses.select(F.date_format("fetched_at", "yyyy-MM-dd'T'HH:mm:ss'Z'").alias("ingested_at")).distinct()
    empty = polls.join(records.select("ingested_at").distinct(), "ingested_at", "left_anti").count()
    if empty:
        log.error("%d poll(s) produced no landing records and wrote nothing", empty)


# ---------------------------------------------------------------- incremental ingest and tables


def table_stream_source(tables_dir: str, table: str) -> tuple[str, str | None]:
    """Where to stream an input table from: (folder, file-name filter).

    A table is normally a folder of Parquet parts, streamed as it is. A table
    stored as one local file is streamed from its folder, restricted to that
    file name, because the file stream source only accepts folders.
    """
    path = tables.table_path(tables_dir, table)
    local = path[len("file:"):] if path.startswith("file:") else (path if "://" not in path else None)
    if local is not None and os.path.isfile(local):
        return tables_dir.rstrip("/"), os.path.basename(local)
    return path, None


def landing_table_source(tables_dir: str) -> tuple[str, str | None]:
    """Where to stream the landing table from: (folder, file-name filter)."""
    return table_stream_source(tables_dir, "landing_records")


def landing_table_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    folder, name = landing_table_source(tables_dir)
    return landing_stream(spark, folder, fmt="parquet", file_name=name)


def ingest_landing(spark: SparkSession, tables_dir: str, lay: LiveLayout | None = None) -> list[int]:
    """Stream the landing table's new files into the processed folder; returns rows per batch."""
    pin_utc(spark)
    lay = lay or layout(spark, tables_dir)
    return run_ingest(landing_table_stream(spark, tables_dir), lay.processed, lay.ingest_checkpoint)


def stream_clean_landing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Incremental ingest of the landing table; returns the processed folder's rows."""
    lay = layout(spark, tables_dir)
    ingest_landing(spark, tables_dir, lay)
    return scan_processed(spark, lay.processed).select(*schemas.PROCESSED_COLUMNS)


def processed_version(spark: SparkSession, lay: LiveLayout) -> str | None:
    """The newest batch of the processed folder; None without readings."""
    return scan_processed(spark, lay.processed).agg(F.max("batch")).first()[0]


def load_raw(spark: SparkSession, lay: LiveLayout) -> int:
    """Bring the raw table up to date with the processed parts; empty or missing input keeps the table as it is.

    The table stands on the processed folder itself, so no reading is copied.
    Returns its number of rows (0 without input).
    """
    version, name = processed_version(spark, lay), lay.name(RAW_TABLE)
    if version is None:
        return 0
    ensure_database(spark, lay.database, f"{lay.tables}/_database")
    if (table_property(spark, name, VERSION_PROPERTY) or "").startswith(lay.tables):
        spark.sql(f"DROP TABLE {name}")  # from when the table was a copy
    if not table_exists(spark, name):
        spark.catalog.createTable(name, path=lay.processed, source="parquet", schema=schemas.RAW, recursiveFileLookup="true")
    set_table_property(spark, name, VERSION_PROPERTY, version)
    spark.catalog.refreshTable(name)
    rows = spark.table(name).count()
    log.info("%s: %d rows loaded", name, rows)
    return rows


def load_raw_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingest new landing files and bring the raw table up to date with all processed rows."""
    lay = layout(spark, tables_dir)
    ingest_landing(spark, tables_dir, lay)
    load_raw(spark, lay)
    if not table_exists(spark, lay.name(RAW_TABLE)):
        return spark.createDataFrame([], schemas.RAW)
    return spark.table(lay.name(RAW_TABLE))


def stg_weather_view_sql(raw_table: str) -> str:
    """SQL of the staging view: newest reading per key, ties broken by the other columns."""
    rest = [c for c in schemas.RAW_COLUMNS if c not in ("city", "observed_at", "ingested_at")]
    packed = ", ".join(["ingested_at", *rest])
    renames = {**marts.MEASURE_RENAMES}
    out = []
    for c in schemas.RAW_COLUMNS:
        src = c if c in ("city", "observed_at") else f"r.{c}"
        out.append(f"{src} AS {renames.get(c, c)}")
    return (
        f"SELECT {', '.join(out)} FROM ("
        f"SELECT city, observed_at, max(struct({packed})) AS r FROM {raw_table} GROUP BY city, observed_at)"
    )


def stg_cities_view_sql(cities_table: str) -> str:
    return (
        "SELECT city, country, country_name, latitude AS city_latitude, longitude AS city_longitude, "
        f"population, timezone FROM {cities_table}"
    )


def publish_models(
    spark: SparkSession, lay: LiveLayout, cities: DataFrame, gate: bool = False
) -> DataFrame:
    """Publish cities, the two staging views and the three marts; evaluate the checks.

    Returns the evaluated 17-row report. With ``gate`` the checks run on the
    candidate models first and nothing is published when one fails.
    """
    ensure_database(spark, lay.database, f"{lay.tables}/_database")
    raw = spark.table(lay.name(RAW_TABLE))
    if gate:
        report = quality.quality_report(models_from(raw, cities, materialize=True))
        _raise_on_failure(report)
    publish_table(spark, cities, lay.name("cities"), lay.tables)
    spark.sql(f"CREATE OR REPLACE VIEW {lay.name('stg_cities')} AS {stg_cities_view_sql(lay.name('cities'))}")
    spark.sql(f"CREATE OR REPLACE VIEW {lay.name('stg_weather')} AS {stg_weather_view_sql(lay.name(RAW_TABLE))}")
    stg = spark.table(lay.name("stg_weather"))
    cities_t = spark.table(lay.name("cities"))
    publish_table(spark, marts.fct_weather_readings(stg, cities_t), lay.name("fct_weather_readings"), lay.tables)
    fact = spark.table(lay.name("fct_weather_readings"))
    publish_table(spark, marts.agg_weather_by_city(fact), lay.name("agg_weather_by_city"), lay.tables)
    publish_table(spark, marts.agg_air_quality_by_country(fact), lay.name("agg_air_quality_by_country"), lay.tables)
    raw_version = table_property(spark, lay.name(RAW_TABLE), VERSION_PROPERTY)
    if raw_version:
        set_table_property(spark, lay.name("agg_air_quality_by_country"), BUILT_FROM_PROPERTY, raw_version)
    set_table_property(spark, lay.name("agg_air_quality_by_country"), CITIES_PROPERTY, _digest(cities))
    published = {m: spark.table(lay.name(m)) for m in ["cities", *MODEL_NAMES]}
    return quality.quality_report(published)


def _digest(df: DataFrame) -> str:
    """Changes with any row of ``df``, but not with the order of its rows."""
    n, total = df.agg(F.count("*"), F.sum(F.xxhash64(*df.columns).cast("decimal(38,0)"))).first()
    return f"{n}:{total}"


def _raise_on_failure(report: DataFrame) -> list:
    rows = report.collect()  # seventeen rows, one per declared check
    failed = [(r["model"], r["column_name"], r["check"], r["failures"]) for r in rows if not r["passed"]]
    if failed:
        raise quality.QualityCheckFailed(failed, rows)
    return rows


def build_models(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Materialize the staging views and the marts from the raw readings; row count per model."""
    pin_utc(spark)
    lay = layout(spark, tables_dir)
    ingest_landing(spark, tables_dir, lay)
    load_raw(spark, lay)
    publish_models(spark, lay, tables.city_reference_table(spark, tables_dir))
    kinds = {"stg_cities": "view", "stg_weather": "view"}
    counts = [
        spark.table(lay.name(m)).agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(m).alias("model"), F.lit(kinds.get(m, "table")).alias("materialization"), F.col("rows").cast("bigint")
        )
        for m in MODEL_NAMES
    ]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


def refresh_marts(
    spark: SparkSession,
    landing_source: str,
    cities: DataFrame,
    lay: LiveLayout,
    gate: bool = False,
    fail: bool = True,
    landing_format: str = "json",
    landing_file_name: str | None = None,
) -> DataFrame:
    """One live refresh: ingest new landing files, reload raw, publish models, run the checks.

    Stops at the first failing step. By default the checks run after
    publishing and any failure raises ``QualityCheckFailed``; with ``gate`` the
    checks run first and a failure leaves the published tables unchanged.
    ``fail=False`` returns the report instead of raising. Either way a failure is
    logged, and ``refresh_outcome`` tells it from then on. A rerun without new
    files and with the same cities leaves every table as it was.
    """
    pin_utc(spark)
    stream = landing_stream(spark, landing_source, fmt=landing_format, file_name=landing_file_name)
    written = run_ingest(stream, lay.processed, lay.ingest_checkpoint)
    raw_version = processed_version(spark, lay)
    built_from = table_property(spark, lay.name("agg_air_quality_by_country"), BUILT_FROM_PROPERTY)
    same_cities = table_property(spark, lay.name("agg_air_quality_by_country"), CITIES_PROPERTY) == _digest(cities)
    up_to_date = raw_version is not None and raw_version == built_from and same_cities
    if not sum(written) and up_to_date:
        # Nothing new landed: keep every table as it is and re-run the checks on it.
        report = quality.quality_report({m: spark.table(lay.name(m)) for m in ["cities", *MODEL_NAMES]})
    else:
        load_raw(spark, lay)
        if not table_exists(spark, lay.name(RAW_TABLE)):
            raise RuntimeError("no processed readings to load; the raw table does not exist yet")
        try:
            report = publish_models(spark, lay, cities, gate=gate)
        except quality.QualityCheckFailed as failed:
            _record_outcome(spark, lay, failed.report_rows)
            if fail:
                raise
            return spark.createDataFrame(failed.report_rows)
    rows = report.collect()  # seventeen rows
    bad = _record_outcome(spark, lay, rows)
    if bad and fail:
        raise quality.QualityCheckFailed(bad, rows)
    return spark.createDataFrame(rows, report.schema)


def _record_outcome(spark: SparkSession, lay: LiveLayout, rows: list) -> list[tuple]:
    """Log the failed checks and keep the run's outcome as a property of the database; returns the failed checks."""
    bad = [(r["model"], r["column_name"], r["check"], r["failures"]) for r in rows if not r["passed"]]
    for model, column, check, failures in bad:
        log.error("refresh failed: %s.%s %s: %d", model, column, check, failures)
    spark.sql(f"ALTER DATABASE {lay.database} SET DBPROPERTIES ('{OUTCOME_PROPERTY}' = '{'failed' if bad else 'passed'}')")
    return bad


def refresh_outcome(spark: SparkSession, lay: LiveLayout) -> str | None:
    """``passed`` or ``failed``, as the last refresh ended; None before the first one. For schedulers, which see no rows."""
    rows = spark.sql(f"DESCRIBE DATABASE EXTENDED {lay.database}").where("info_name = 'Properties'").collect()
    found = re.search(rf"\({re.escape(OUTCOME_PROPERTY)},(\w+)\)", rows[0]["info_value"] if rows else "")
    return found and found.group(1)


def refresh_marts_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the live refresh over the landing table and return its check report without raising."""
    lay = layout(spark, tables_dir)
    folder, name = landing_table_source(tables_dir)
    return refresh_marts(
        spark,
        folder,
        tables.city_reference_table(spark, tables_dir),
        lay,
        fail=False,
        landing_format="parquet",
        landing_file_name=name,
    )


# ---------------------------------------------------------------- latest-readings table


def merge_latest_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge the valid landing rows into the persistent latest-readings table; newest ingest wins."""
    pin_utc(spark)
    lay = layout(spark, tables_dir)
    ensure_database(spark, lay.database, f"{lay.tables}/_database")
    updates = raw_rows(tables.landing_table(spark, tables_dir))
    name = lay.name("latest_readings_merged")
    merge_latest(spark, updates, name, lay.tables)
    return spark.table(name).select(*schemas.RAW_COLUMNS)


def merge_touched_months(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge the landing files into a readings table of their own, and log which months each file's merge changed."""
    pin_utc(spark)
    lay = layout(spark, tables_dir)
    ensure_database(spark, lay.database, f"{lay.tables}/_database")
    landing = tables.landing_table(spark, tables_dir)
    merge_latest(spark, raw_rows(landing), lay.name("latest_readings_logged"), lay.tables)
    return merge_effects(cleaning.drop_incomplete_readings(cleaning.flatten_readings(landing)))


def stream_upsert_latest_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the landing table into the latest-readings table, resuming from its checkpoint."""
    pin_utc(spark)
    lay = layout(spark, tables_dir)
    ensure_database(spark, lay.database, f"{lay.tables}/_database")
    name = lay.name("latest_readings")
    stream_upsert_latest(spark, landing_table_stream(spark, tables_dir), name, lay.tables, lay.upsert_checkpoint)
    if not table_exists(spark, name):
        # No new batch, and a catalog that does not know the table: merge nothing, which restores it.
        merge_latest(spark, spark.createDataFrame([], schemas.RAW), name, lay.tables)
    if not table_exists(spark, name):
        return spark.createDataFrame([], schemas.RAW)
    return spark.table(name).select(*schemas.RAW_COLUMNS)


# ---------------------------------------------------------------- city seed


def load_city_seed(spark: SparkSession, seed_path: str, lay: LiveLayout) -> DataFrame:
    """Read the city seed CSV under the declared types and publish it as the cities table."""
    from airshed.sources.files import scan_city_seed

    ensure_database(spark, lay.database, f"{lay.tables}/_database")
    seed = scan_city_seed(spark, seed_path)
    publish_table(spark, seed, lay.name("cities"), lay.tables)
    return spark.table(lay.name("cities"))


# ---------------------------------------------------------------- reference SQL
# Independent DuckDB statements of the live-path jobs over the input tables
# registered as views under their own names (session zone UTC). Ties between
# rows of one key are broken like the jobs do (newest ingest, then the other
# columns, greatest first), so the comparison is exact.

_AQI_CASE = (
    "CASE WHEN european_aqi IS NULL THEN 'Unknown' WHEN european_aqi <= 20 THEN 'Good' "
    "WHEN european_aqi <= 40 THEN 'Fair' WHEN european_aqi <= 60 THEN 'Moderate' "
    "WHEN european_aqi <= 80 THEN 'Poor' WHEN european_aqi <= 100 THEN 'Very poor' ELSE 'Extremely poor' END"
)

FLATTEN_LANDING_SQL = """
SELECT city, country, latitude, longitude,
       CAST(try_strptime(weather.time, '%Y-%m-%dT%H:%M') AS TIMESTAMPTZ) AS observed_at,
       weather.temperature_2m AS temperature_2m,
       TRY_CAST(weather.relative_humidity_2m AS INTEGER) AS relative_humidity_2m,
       weather.wind_speed_10m AS wind_speed_10m,
       TRY_CAST(weather.weather_code AS INTEGER) AS weather_code,
       air_quality.pm10 AS pm10, air_quality.pm2_5 AS pm2_5,
       TRY_CAST(air_quality.european_aqi AS INTEGER) AS european_aqi,
       air_quality.ozone AS ozone,
       CAST(try_strptime(ingested_at, '%Y-%m-%dT%H:%M:%SZ') AS TIMESTAMPTZ) AS ingested_at
FROM landing_records
"""

_TIE_BREAK = ", ".join(
    f"{c} DESC NULLS LAST"
    for c in [
        "ingested_at", "country", "latitude", "longitude", "temperature_2m", "relative_humidity_2m",
        "wind_speed_10m", "weather_code", "pm10", "pm2_5", "european_aqi", "ozone",
    ]
)

CLEAN_LANDING_BATCH_SQL = f"""
SELECT city, country, latitude, longitude, observed_at, temperature_2m, relative_humidity_2m, wind_speed_10m,
       weather_code, pm10, pm2_5, european_aqi, ozone, ingested_at, {_AQI_CASE} AS aqi_category
FROM (SELECT *, row_number() OVER (PARTITION BY city, observed_at ORDER BY {_TIE_BREAK}) AS rn
      FROM ({FLATTEN_LANDING_SQL})
      WHERE city IS NOT NULL AND observed_at IS NOT NULL AND temperature_2m IS NOT NULL)
WHERE rn = 1
"""

STG_WEATHER_SQL = f"""
SELECT city, country, latitude, longitude, observed_at, temperature_2m AS temperature_c,
       relative_humidity_2m AS humidity_pct, wind_speed_10m AS wind_speed_kmh, weather_code, pm10, pm2_5,
       european_aqi, ozone, aqi_category, ingested_at
FROM ({CLEAN_LANDING_BATCH_SQL})
"""

STG_CITIES_SQL = """
SELECT city, country, country_name, latitude AS city_latitude, longitude AS city_longitude, population, timezone
FROM city_reference
"""

FCT_WEATHER_READINGS_SQL = f"""
SELECT md5(s.city || '|' || strftime(s.observed_at, '%Y-%m-%d %H:%M:%S') || '+00') AS reading_id,
       s.city, s.country, c.country_name, c.population, c.timezone, s.observed_at, s.temperature_c,
       s.humidity_pct, s.wind_speed_kmh, s.weather_code, s.pm10, s.pm2_5, s.european_aqi, s.ozone,
       s.aqi_category,
       CASE WHEN s.temperature_c IS NULL THEN 'Unknown' WHEN s.temperature_c < 0 THEN 'Freezing'
            WHEN s.temperature_c < 10 THEN 'Cold' WHEN s.temperature_c < 20 THEN 'Mild'
            WHEN s.temperature_c < 30 THEN 'Warm' ELSE 'Hot' END AS temperature_band,
       s.ingested_at
FROM ({STG_WEATHER_SQL}) s
LEFT JOIN city_reference c ON s.city = c.city AND s.country = c.country
"""

AGG_WEATHER_BY_CITY_SQL = f"""
SELECT city, country, count(*) AS reading_count,
       round(avg(CAST(temperature_c AS DECIMAL(18, 8))) * 100, 0) / 100 AS avg_temperature_c,
       round(min(temperature_c) * 100, 0) / 100 AS min_temperature_c,
       round(max(temperature_c) * 100, 0) / 100 AS max_temperature_c,
       round(avg(CAST(humidity_pct AS DECIMAL(18, 8))) * 10, 0) / 10 AS avg_humidity_pct,
       round(max(wind_speed_kmh) * 10, 0) / 10 AS max_wind_speed_kmh,
       max(observed_at) AS latest_observed_at
FROM ({FCT_WEATHER_READINGS_SQL})
GROUP BY city, country
"""

AGG_AIR_QUALITY_BY_COUNTRY_SQL = f"""
SELECT country, country_name, count(*) AS reading_count,
       round(avg(CAST(pm2_5 AS DECIMAL(18, 8))) * 100, 0) / 100 AS avg_pm2_5,
       round(avg(CAST(pm10 AS DECIMAL(18, 8))) * 100, 0) / 100 AS avg_pm10,
       round(avg(CAST(european_aqi AS DECIMAL(18, 8))) * 10, 0) / 10 AS avg_european_aqi,
       round(avg(CAST(ozone AS DECIMAL(18, 8))) * 10, 0) / 10 AS avg_ozone,
       max(observed_at) AS latest_observed_at
FROM ({FCT_WEATHER_READINGS_SQL})
GROUP BY country, country_name
"""

COUNTRY_AIR_LEADERBOARD_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY avg_european_aqi DESC NULLS LAST, country ASC NULLS LAST,
                               country_name ASC NULLS LAST) AS INTEGER) AS position,
       country, country_name, avg_european_aqi, reading_count
FROM ({AGG_AIR_QUALITY_BY_COUNTRY_SQL})
"""

LANDING_REJECTS_SQL = """
WITH r AS (
  SELECT CASE WHEN city IS NULL THEN 'missing_city'
              WHEN try_strptime(weather.time, '%Y-%m-%dT%H:%M') IS NULL THEN 'bad_observed_at'
              WHEN weather.temperature_2m IS NULL THEN 'missing_temperature'
              ELSE 'accepted' END AS reason,
         try_strptime(ingested_at, '%Y-%m-%dT%H:%M:%SZ') IS NULL AS bad
  FROM landing_records)
SELECT reasons.reason, count(r.reason) AS rows, count(*) FILTER (WHERE r.bad) AS bad_ingested_at
FROM (VALUES ('missing_city'), ('bad_observed_at'), ('missing_temperature'), ('accepted')) reasons(reason)
LEFT JOIN r ON r.reason = reasons.reason
GROUP BY reasons.reason
"""

DUPLICATE_READING_IDS_SQL = f"""
SELECT reading_id, count(*) AS n FROM ({FCT_WEATHER_READINGS_SQL})
WHERE reading_id IS NOT NULL GROUP BY reading_id HAVING count(*) > 1
"""

DUPLICATE_REFERENCE_CITIES_SQL = """
SELECT city, count(*) AS n FROM city_reference WHERE city IS NOT NULL GROUP BY city HAVING count(*) > 1
"""

UNEXPECTED_AQI_CATEGORIES_SQL = f"""
SELECT aqi_category, count(*) AS n FROM ({STG_WEATHER_SQL})
WHERE aqi_category IS NOT NULL
  AND aqi_category NOT IN ('Good', 'Fair', 'Moderate', 'Poor', 'Very poor', 'Extremely poor', 'Unknown')
GROUP BY aqi_category
"""

ORPHAN_READING_CITIES_SQL = f"""
SELECT city, count(*) AS readings FROM ({STG_WEATHER_SQL}) s
WHERE city IS NOT NULL AND NOT EXISTS (SELECT 1 FROM city_reference c WHERE c.city = s.city)
GROUP BY city
"""


def _null_count(model_sql: str, model: str, column: str) -> str:
    return (
        f"SELECT '{model}' AS model, '{column}' AS column_name, 'not_null' AS \"check\", "
        f"count(*) FILTER (WHERE {column} IS NULL) AS failures FROM ({model_sql})"
    )


def _unique_count(model_sql: str, model: str, column: str) -> str:
    return (
        f"SELECT '{model}' AS model, '{column}' AS column_name, 'unique' AS \"check\", count(*) AS failures "
        f"FROM (SELECT {column} FROM ({model_sql}) WHERE {column} IS NOT NULL GROUP BY {column} HAVING count(*) > 1)"
    )


_MODEL_SQL = {
    "cities": "SELECT * FROM city_reference",
    "stg_cities": STG_CITIES_SQL,
    "stg_weather": STG_WEATHER_SQL,
    "fct_weather_readings": FCT_WEATHER_READINGS_SQL,
    "agg_weather_by_city": AGG_WEATHER_BY_CITY_SQL,
    "agg_air_quality_by_country": AGG_AIR_QUALITY_BY_COUNTRY_SQL,
}

NULL_KEY_VIOLATIONS_SQL = "SELECT model, column_name, failures AS nulls FROM (" + " UNION ALL ".join(
    _null_count(_MODEL_SQL[m], m, c)
    for m, c in [
        ("cities", "city"), ("cities", "country"), ("stg_weather", "city"), ("stg_weather", "observed_at"),
        ("stg_cities", "city"), ("fct_weather_readings", "reading_id"), ("fct_weather_readings", "city"),
        ("fct_weather_readings", "observed_at"), ("agg_weather_by_city", "city"),
        ("agg_air_quality_by_country", "country"),
    ]
) + ")"

QUALITY_REPORT_SQL = (
    "SELECT model, column_name, \"check\", failures, failures = 0 AS passed FROM ("
    + " UNION ALL ".join(
        [
            f"SELECT model, column_name, 'not_null' AS \"check\", nulls AS failures FROM ({NULL_KEY_VIOLATIONS_SQL})",
            *[
                _unique_count(_MODEL_SQL[m], m, c)
                for m, c in [
                    ("cities", "city"), ("stg_cities", "city"), ("fct_weather_readings", "reading_id"),
                    ("agg_weather_by_city", "city"), ("agg_air_quality_by_country", "country"),
                ]
            ],
            "SELECT 'stg_weather' AS model, 'aqi_category' AS column_name, 'accepted_values' AS \"check\", "
            f"count(*) AS failures FROM ({UNEXPECTED_AQI_CATEGORIES_SQL})",
            "SELECT 'stg_weather' AS model, 'city' AS column_name, 'relationships' AS \"check\", "
            f"coalesce(sum(readings), 0) AS failures FROM ({ORPHAN_READING_CITIES_SQL})",
        ]
    )
    + ")"
)

RESPONSE_OUTCOMES_SQL = """
WITH r AS (
  SELECT 'current' AS source, kind, status, body,
         coalesce(json_valid(body), false) AS valid,
         coalesce(CASE WHEN json_valid(body) THEN len(json_keys(json_extract(body, '$.current'))) > 0 END, false) AS has_data
  FROM current_responses
  UNION ALL
  SELECT 'hourly' AS source, kind, status, body,
         coalesce(json_valid(body), false) AS valid,
         coalesce(CASE WHEN json_valid(body) THEN json_array_length(json_extract(body, '$.hourly.time')) > 0 END, false) AS has_data
  FROM hourly_responses)
SELECT source, kind,
       CASE WHEN status IS NULL THEN 'timeout' WHEN status >= 400 THEN 'http_error'
            WHEN body IS NULL OR NOT valid THEN 'bad_json' WHEN NOT has_data THEN 'no_data' ELSE 'ok' END AS outcome,
       count(*) AS responses
FROM r GROUP BY ALL
"""

STREAM_CLEAN_LANDING_SQL = f"""
SELECT city, country, latitude, longitude, observed_at, temperature_2m, relative_humidity_2m, wind_speed_10m,
       weather_code, pm10, pm2_5, european_aqi, ozone, ingested_at, {_AQI_CASE} AS aqi_category
FROM (SELECT *, row_number() OVER (PARTITION BY source_file, city, observed_at ORDER BY {_TIE_BREAK}) AS rn
      FROM ({FLATTEN_LANDING_SQL.replace("FROM landing_records", ", source_file FROM landing_records")})
      WHERE city IS NOT NULL AND observed_at IS NOT NULL AND temperature_2m IS NOT NULL)
WHERE rn = 1
"""

MERGE_TOUCHED_MONTHS_SQL = f"""
WITH offers AS (
  SELECT source_file, city, observed_at, max(ingested_at) AS ingested_at
  FROM (SELECT *, CAST(try_strptime(weather.time, '%Y-%m-%dT%H:%M') AS TIMESTAMPTZ) AS observed_at
        FROM (SELECT city, weather, source_file, CAST(try_strptime(ingested_at, '%Y-%m-%dT%H:%M:%SZ') AS TIMESTAMPTZ) AS ingested_at
              FROM landing_records))
  WHERE city IS NOT NULL AND observed_at IS NOT NULL AND weather.temperature_2m IS NOT NULL GROUP BY ALL),
stored AS (
  SELECT *, count(*) OVER earlier AS n, max(coalesce(ingested_at, '-infinity')) OVER earlier AS newest FROM offers
  WINDOW earlier AS (PARTITION BY city, observed_at ORDER BY source_file ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING))
SELECT source_file, CAST(date_trunc('month', observed_at) AS DATE) AS month, count(*) FILTER (WHERE n = 0) AS inserted,
       count(*) FILTER (WHERE n > 0 AND coalesce(ingested_at, '-infinity') > newest) AS replaced
FROM stored GROUP BY ALL HAVING inserted + replaced > 0
"""

MERGE_LATEST_READINGS_SQL = f"""
SELECT city, country, latitude, longitude, observed_at, temperature_2m, relative_humidity_2m, wind_speed_10m,
       weather_code, pm10, pm2_5, european_aqi, ozone, aqi_category, ingested_at
FROM ({CLEAN_LANDING_BATCH_SQL})
"""

# A field of the live body converts only when its JSON type fits the column:
# whole numbers for BIGINT fields, any number for DOUBLE fields.
_LONG_FIELDS = ["relative_humidity_2m", "weather_code", "european_aqi"]
_WEATHER_FIELDS = ["temperature_2m", "relative_humidity_2m", "wind_speed_10m", "weather_code"]
_AIR_FIELDS = ["pm10", "pm2_5", "european_aqi", "ozone"]


def _current_field(name: str, kind: str) -> str:
    path = f"'$.current.{name}'"
    if name in _LONG_FIELDS:
        value = f"CASE WHEN json_type(body, {path}) IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(body, {path}) AS BIGINT) END"
    else:
        value = (
            f"CASE WHEN json_type(body, {path}) IN ('BIGINT', 'UBIGINT', 'DOUBLE') "
            f"THEN TRY_CAST(json_extract_string(body, {path}) AS DOUBLE) END"
        )
    return f"CASE WHEN ok AND kind = '{kind}' THEN {value} END AS {name}"


DECODE_CURRENT_PAYLOADS_SQL = (
    "SELECT city, kind, fetched_at, status, ok, "
    "ok AND coalesce(CASE WHEN ok THEN len(json_keys(json_extract(body, '$.current'))) > 0 END, false) AS has_current, "
    "CASE WHEN ok THEN json_extract_string(body, '$.current.time') END AS time, "
    + ", ".join([_current_field(n, "weather") for n in _WEATHER_FIELDS] + [_current_field(n, "air") for n in _AIR_FIELDS])
    + " FROM (SELECT *, coalesce(status IS NOT NULL AND status < 400 AND json_valid(body), false) AS ok FROM current_responses)"
)

LOAD_CITY_REFERENCE_SQL = "SELECT city, country, country_name, latitude, longitude, population, timezone FROM city_reference"

POLL_LANDING_RECORDS_SQL = f"""
WITH d AS (SELECT DISTINCT ON (city, fetched_at, kind) * FROM ({DECODE_CURRENT_PAYLOADS_SQL}) WHERE ok)
SELECT s.city, s.country, s.latitude, s.longitude,
       {{'time': w.time, 'temperature_2m': w.temperature_2m, 'relative_humidity_2m': w.relative_humidity_2m,
         'wind_speed_10m': w.wind_speed_10m, 'weather_code': w.weather_code}} AS weather,
       {{'time': a.time, 'pm10': a.pm10, 'pm2_5': a.pm2_5, 'european_aqi': a.european_aqi, 'ozone': a.ozone}} AS air_quality,
       strftime(w.fetched_at, '%Y-%m-%dT%H:%M:%SZ') AS ingested_at
FROM stations s
JOIN d w ON w.city = s.city AND w.kind = 'weather'
JOIN d a ON a.city = s.city AND a.fetched_at = w.fetched_at AND a.kind = 'air'
"""

LOAD_RAW_READINGS_SQL = f"""
SELECT city, country, latitude, longitude, observed_at, temperature_2m, relative_humidity_2m, wind_speed_10m,
       weather_code, pm10, pm2_5, european_aqi, ozone, aqi_category, ingested_at
FROM ({STREAM_CLEAN_LANDING_SQL})
"""

BUILD_MODELS_SQL = " UNION ALL ".join(
    f"SELECT '{m}' AS model, '{kind}' AS materialization, count(*) AS rows FROM ({_MODEL_SQL[m]})"
    for m, kind in [
        ("stg_cities", "view"),
        ("stg_weather", "view"),
        ("fct_weather_readings", "table"),
        ("agg_weather_by_city", "table"),
        ("agg_air_quality_by_country", "table"),
    ]
)

# The country table, with the landing records that the stored responses give.
REFRESH_FROM_RESPONSES_SQL = f"WITH landing_records AS ({POLL_LANDING_RECORDS_SQL}) {AGG_AIR_QUALITY_BY_COUNTRY_SQL}"
