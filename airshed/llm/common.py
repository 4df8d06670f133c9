"""Helpers that the corpus operators share."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airshed.session import checkpoint_root


#: Spark's setting to remove the shuffle files of a query as soon as it ends.
FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def stored(df: DataFrame, name: str, compression: str = "snappy", free_shuffles: bool = False) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and return it read back.

    Cuts the lineage: work that several later steps need runs once, and a lost
    executor costs only the tasks it was running. With ``free_shuffles`` the
    shuffle files of the write go at once, not when the driver next collects
    its garbage.
    """
    path = f"{checkpoint_root(df.sparkSession)}/corpus/{name}-{uuid.uuid4().hex}"
    conf = df.sparkSession.conf
    before = conf.get(FREE_SHUFFLES, None)
    if free_shuffles:
        conf.set(FREE_SHUFFLES, "true")
    try:
        df.write.parquet(path, compression=compression)
    finally:
        if free_shuffles:
            conf.unset(FREE_SHUFFLES) if before is None else conf.set(FREE_SHUFFLES, before)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def fold(key: str, folds: int) -> Column:
    """The fold of a row: CRC-32 of its key as text, modulo ``folds``."""
    return F.crc32(F.coalesce(F.col(key).cast("string"), F.lit(""))) % folds


def keep_about(key: str, share: Column) -> Column:
    """True for a fixed pseudo-random choice of about ``share`` of the rows."""
    return F.pmod(F.xxhash64(key), F.lit(1_000_000)) < share * 1_000_000


def documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/documents.parquet")
