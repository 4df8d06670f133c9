"""Ingest of archived landing files as a stream, with an account of every file's lines."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from airshed import schemas
from airshed.sources.archive import archived_lines, file_audit
from airshed.streaming.ingest import append_clean_batch

AUDIT = "source_file string, lines bigint, unreadable bigint, incomplete bigint, repeated bigint, written bigint"


def stream_archived_files(stream: DataFrame, processed_dir: str, audit_dir: str, checkpoint_dir: str) -> int:
    """Clean every file of the stream not yet seen into the processed folder, and write its audit row; returns the batches.

    Both outputs stand in a folder per batch, which a replayed batch writes anew.
    """
    batches = [0]

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        lines = archived_lines(batch.dropDuplicates(["source_file"])).persist()
        try:
            file_audit(lines).write.mode("overwrite").parquet(f"{audit_dir}/batch={batch_id:012d}")
            append_clean_batch(lines.where("readable").select(*schemas.LANDING.fieldNames(), "source_file"), processed_dir, batch_id)
            batches[0] += 1
        finally:
            lines.unpersist()

    stream.writeStream.foreachBatch(per_batch).option("checkpointLocation", checkpoint_dir).trigger(availableNow=True).start().awaitTermination()
    return batches[0]


def read_audit(spark: SparkSession, audit_dir: str) -> DataFrame:
    """One row per file. Copies of a file that came in several batches have equal rows and count once."""
    try:
        found = spark.read.schema(AUDIT).option("recursiveFileLookup", "true").parquet(audit_dir)
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], AUDIT)
    return found.dropDuplicates(["source_file"])
