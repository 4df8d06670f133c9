"""Streaming upsert: each new landing batch is cleaned and merged into the latest-readings table.

Progress lives in the stream checkpoint; the merge is idempotent, so a batch
replayed after a restart leaves the table as it was, and a restart with no
new files changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from airshed import schemas
from airshed.operators.cleaning import clean_readings
from airshed.operators.merge import merge_latest


def stream_upsert_latest(
    spark: SparkSession, stream: DataFrame, table: str, root: str, checkpoint_dir: str
) -> int:
    """Merge every available landing batch into ``table``; returns the number of batches."""
    batches = [0]

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        cleaned = clean_readings(batch.select(*[f.name for f in schemas.LANDING.fields]))
        cleaned = cleaned.select(*schemas.RAW_COLUMNS).persist()
        try:
            if not cleaned.isEmpty():
                merge_latest(spark, cleaned, table, root)
                batches[0] += 1
        finally:
            cleaned.unpersist()

    query = (
        stream.writeStream.foreachBatch(per_batch)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return batches[0]
