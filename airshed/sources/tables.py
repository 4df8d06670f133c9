"""Reading the input tables of a deployment by name.

A deployment keeps its inputs as Parquet datasets in one folder, one dataset
per name (``<folder>/<name>.parquet``). Every reader declares the expected
columns, so a table with extra columns still yields the declared shape.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airshed import schemas


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def _select(df: DataFrame, schema) -> DataFrame:
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def landing_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landing lines with the name of the file each came from."""
    return _select(read_table(spark, tables_dir, "landing_records"), schemas.LANDING_TABLE)


def stations_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _select(read_table(spark, tables_dir, "stations"), schemas.STATIONS)


def city_reference_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _select(read_table(spark, tables_dir, "city_reference"), schemas.CITIES)


STORED_ORDER = "_stored_order"


def with_stored_order(df: DataFrame) -> DataFrame:
    """Add ``_stored_order``, increasing with file path, then position within the file.

    Captured at the scan from the file path, the split's start offset and a
    monotonically increasing id (increasing within a split), so it does not
    depend on how Spark packs files into partitions.
    """
    return df.withColumn(
        STORED_ORDER,
        F.struct(
            F.col("_metadata.file_path").alias("file"),
            F.col("_metadata.file_block_start").alias("start"),
            F.monotonically_increasing_id().alias("row"),
        ),
    )


def city_reference_in_stored_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The city reference with its stored row order in ``_stored_order``."""
    df = with_stored_order(read_table(spark, tables_dir, "city_reference"))
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schemas.CITIES.fields], STORED_ORDER)


def current_responses_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _select(read_table(spark, tables_dir, "current_responses"), schemas.RESPONSES)


def hourly_responses_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _select(read_table(spark, tables_dir, "hourly_responses"), schemas.RESPONSES)


def history_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _select(read_table(spark, tables_dir, "air_history"), schemas.HISTORY)
