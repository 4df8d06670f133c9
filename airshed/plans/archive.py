"""Jobs over the raw text of archived landing files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from airshed import schemas
from airshed.operators.cleaning import clean_readings
from airshed.plans import live
from airshed.session import pin_utc
from airshed.sources import tables
from airshed.sources.archive import archived_lines
from airshed.sources.catalog import ensure_database, publish_table
from airshed.streaming.audit import read_audit, stream_archived_files


def replay_landing_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rebuild the newest reading per city and time from the archive, for instance after the processed data was lost.

    The result replaces the table ``replayed_readings`` whole.
    """
    pin_utc(spark)
    lay = live.layout(spark, tables_dir)
    ensure_database(spark, lay.database, f"{lay.tables}/_database")
    lines = archived_lines(tables.read_table(spark, tables_dir, "landing_files"))
    readings = clean_readings(lines.select(*schemas.LANDING.fieldNames())).select(*schemas.RAW_COLUMNS)
    publish_table(spark, readings, lay.name("replayed_readings"), lay.tables)
    return spark.table(lay.name("replayed_readings"))


def landing_file_batches(spark: SparkSession, tables_dir: str, files_per_batch: int = 100) -> DataFrame:
    """What became of the lines of every archived file when the archive was ingested as a stream.

    ``files_per_batch`` bounds the stored parts of the archive that a micro-batch
    reads. It changes no count, and a rerun without new parts adds nothing.
    """
    pin_utc(spark)
    lay = live.layout(spark, tables_dir)
    folder, name = live.table_stream_source(tables_dir, "landing_files")
    reader = spark.readStream.schema("source_file string, content string").option("maxFilesPerTrigger", files_per_batch)
    stream = (reader.option("pathGlobFilter", name) if name else reader).parquet(folder)
    root = f"{lay.root}/archive"
    stream_archived_files(stream, f"{root}/processed", f"{root}/audit", f"{root}/checkpoint")
    return read_audit(spark, f"{root}/audit")
