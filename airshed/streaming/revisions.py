"""Results kept current from a stream in which readings arrive late, twice or revised.

Each micro-batch adds to three logs, in a folder of its own per batch: the readings
that it changed, and the rows of the results that follow from these. A replayed
batch looks only at earlier ones and writes the same rows again. What holds now
is the newest row of each key.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airshed import schemas
from airshed.operators.cleaning import clean_readings, latest_per_key
from airshed.operators.levels import air_alerts

READINGS = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in schemas.RAW.fields) + ", batch bigint"
KPIS = "country string, day date, reading_count bigint, avg_pm2_5 double, avg_pm10 double, avg_european_aqi double, avg_ozone double, batch bigint"
ALERTS = "city string, raised_at timestamp, recovered_at timestamp, last_bad_at timestamp, bad_readings bigint, peak_aqi int, batch bigint"
ALERT_KEY = ["city", "raised_at"]


def _read(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    try:
        return spark.read.schema(schema).option("recursiveFileLookup", "true").parquet(folder)
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def _write(rows: DataFrame, folder: str, batch_id: int) -> None:
    rows.withColumn("batch", F.lit(batch_id).cast("bigint")).write.mode("overwrite").parquet(f"{folder}/batch={batch_id:012d}")


def _newest(readings: DataFrame) -> DataFrame:
    """The newest reading per city and time; of equal ones that of the earliest batch."""
    ranked = readings.select(*schemas.RAW_COLUMNS, (-F.col("batch")).alias("_age"))
    return latest_per_key(ranked, schemas.READING_KEY, ["ingested_at"])


def _standing(logged: DataFrame, columns: list[str]) -> DataFrame:
    """These columns of the reading that holds now for each city and time.

    A batch logs a reading only if it wins over the earlier ones, so that of the
    newest batch holds. Rows need not be compared whole, which would take a sort of them all.
    """
    return logged.groupBy(*schemas.READING_KEY).agg(*[F.max_by(c, "batch").alias(c) for c in columns])


def _changed_readings(lines: DataFrame, batch_id: int, folder: str) -> DataFrame:
    """Log the readings of a batch that are new or win over the logged ones, and return them."""
    spark = lines.sparkSession
    incoming = clean_readings(lines.select(*schemas.LANDING.fieldNames())).select(*schemas.RAW_COLUMNS).persist()
    try:
        first, last = incoming.agg(F.min("observed_at"), F.max("observed_at")).first()
        logged = _read(spark, folder, READINGS).where((F.col("batch") < batch_id) & F.col("observed_at").between(F.lit(first), F.lit(last)))
        logged = logged.join(incoming.select(*schemas.READING_KEY), schemas.READING_KEY, "left_semi")
        both = _newest(incoming.withColumn("batch", F.lit(batch_id)).unionByName(logged))
        _write(both.where(F.col("_age") == -batch_id).drop("_age"), folder, batch_id)
    finally:
        incoming.unpersist()
    return spark.read.schema(READINGS).parquet(f"{folder}/batch={batch_id:012d}")


def _update_kpis(changed: DataFrame, readings: DataFrame, folder: str, batch_id: int) -> None:
    """Log the KPIs of the days on which a reading changed."""
    day = F.to_date("observed_at")
    first, last = changed.agg(F.min(day), F.max(day)).first()
    within = readings.where((F.col("observed_at") >= F.lit(first)) & (F.col("observed_at") < F.date_add(F.lit(last), 1)))
    rows = within.withColumn("day", day).join(changed.select(day.alias("day")).distinct(), "day", "left_semi")
    measures = ["pm2_5", "pm10", "european_aqi", "ozone"]
    means = [F.avg(c).alias(f"avg_{c}") for c in measures]
    _write(_standing(rows, ["country", *measures]).groupBy("country", day.alias("day")).agg(F.count("*").alias("reading_count"), *means), folder, batch_id)


def _update_alerts(changed: DataFrame, readings: DataFrame, folder: str, batch_id: int) -> None:
    """Log the alerts that the changed readings raise, alter or end. One that no longer holds is logged without values.

    A city's alerts are found anew from the last one that began before its
    first changed reading. What lies before cannot change.
    """
    known = _alerts_now(_read(changed.sparkSession, folder, ALERTS).where(F.col("batch") < batch_id))
    since = changed.groupBy("city").agg(F.min("observed_at").alias("since"))
    begun = known.join(since, "city").where("raised_at <= since").groupBy("city").agg(F.max("raised_at").alias("begun"))
    since = since.join(begun, "city", "left").select("city", F.coalesce("begun", "since").alias("since")).checkpoint()
    earliest = since.agg(F.min("since")).first()[0]
    rows = readings.where(F.col("observed_at") >= F.lit(earliest)).join(since, "city").where("observed_at >= since")
    found = air_alerts(_standing(rows, ["european_aqi"])).checkpoint()
    known = known.join(since, "city").where("raised_at >= since").select(found.columns)
    gone = known.join(found, ALERT_KEY, "left_anti").select(*ALERT_KEY)
    _write(found.subtract(known).unionByName(gone, allowMissingColumns=True), folder, batch_id)


def _alerts_now(logged: DataFrame) -> DataFrame:
    return latest_per_key(logged, ALERT_KEY, ["batch"]).where("bad_readings is not null").drop("batch")


def _run(stream: DataFrame, root: str, update: Callable[[DataFrame, DataFrame, str, int], None]) -> int:
    """Hand each batch's changed readings, and all readings up to it, to ``update``; returns the batches that changed any."""
    batches = [0]

    def per_batch(lines: DataFrame, batch_id: int) -> None:
        changed = _changed_readings(lines, batch_id, f"{root}/readings")
        if not changed.isEmpty():
            readings = _read(lines.sparkSession, f"{root}/readings", READINGS).where(F.col("batch") <= batch_id)
            update(changed, readings, f"{root}/results", batch_id)
            batches[0] += 1

    stream.writeStream.foreachBatch(per_batch).option("checkpointLocation", f"{root}/checkpoint").trigger(availableNow=True).start().awaitTermination()
    return batches[0]


def stream_country_kpis(stream: DataFrame, root: str) -> int:
    """Bring the daily KPIs under ``root`` up to date with the landing lines not yet seen."""
    return _run(stream, root, _update_kpis)


def read_country_kpis(spark: SparkSession, root: str) -> DataFrame:
    """Air-quality KPIs per country and day. A day counts as its newest batch wrote it, so groups that lost all readings are gone."""
    logged = _read(spark, f"{root}/results", KPIS)
    return logged.join(logged.groupBy("day").agg(F.max("batch").alias("batch")), ["day", "batch"]).select(logged.columns[:-1])


def stream_air_alerts(stream: DataFrame, root: str) -> int:
    """Bring the alerts under ``root`` up to date with the landing lines not yet seen."""
    return _run(stream, root, _update_alerts)


def read_air_alerts(spark: SparkSession, root: str, silence_hours: int = 12) -> DataFrame:
    """All alerts as they stand. Without a recovery, one is cleared once readings of any city are ``silence_hours`` past its last bad one."""
    newest = _read(spark, f"{root}/readings", READINGS).agg(F.max("observed_at")).first()[0]
    silent = F.col("last_bad_at") + F.expr(f"interval {silence_hours} hours")
    cleared = F.coalesce("recovered_at", F.when(silent < F.lit(newest), silent))
    return _alerts_now(_read(spark, f"{root}/results", ALERTS)).select(*ALERT_KEY, cleared.alias("cleared_at"), "bad_readings", "peak_aqi")
