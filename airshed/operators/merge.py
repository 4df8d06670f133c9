"""Upserting readings into a latest-readings table keyed by (city, observed_at).

The table is partitioned by observation month. A merge rewrites only the
months that its batch changes: the stored rows of those months and the batch are
reduced to one row per key, written as a new versioned folder, and each
touched partition is then pointed at its new files. Untouched months are
never read or rewritten, and old files are never overwritten, so a reader
always sees complete partitions and a failed merge leaves the table as it was
(or with some months already merged, which a replay of the batch completes).

An in-memory catalog forgets the table when its application ends, while the
files and the stream's checkpoint stay. Because the newest reading of a key wins
in every copy, the newest over all copies is the table again; the next merge
restores it that way.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from airshed import schemas
from airshed.operators.cleaning import latest_per_key
from airshed.session import new_version
from airshed.sources.catalog import table_exists, table_location

PARTITION_COLUMN = "observed_month"


def _ddl(df: DataFrame) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema.fields)


def _earlier_copies(spark: SparkSession, folder: str, schema: StructType) -> DataFrame:
    """The readings of all copies under the table's folder; none if it was never written."""
    reader = spark.read.schema(schema).option("recursiveFileLookup", "true").option("pathGlobFilter", "*.parquet")
    try:
        return reader.parquet(folder)
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def _changed_months(incoming: DataFrame, stored: DataFrame, key: list[str], order: list[str]) -> list[str]:
    """The months in which ``incoming`` has a new key, or a row that wins over the stored one."""
    rest = [c for c in incoming.columns if c not in key]
    packed = F.struct(*order, *[c for c in rest if c not in order])
    on = [F.col(f"i.{c}").eqNullSafe(F.col(f"s.{c}")) for c in key]
    old = stored.select(*key, packed.alias("row"))
    both = incoming.select(*key, PARTITION_COLUMN, packed.alias("row")).alias("i").join(old.alias("s"), on, "left")
    changed = both.where(F.col("s.row").isNull() | (F.col("i.row") > F.col("s.row")))
    return sorted(r[0] for r in changed.select(PARTITION_COLUMN).distinct().collect())


def merge_latest(
    spark: SparkSession,
    updates: DataFrame,
    table: str,
    root: str,
    key: Sequence[str] = schemas.READING_KEY,
    order: Sequence[str] = ("ingested_at",),
    columns: Sequence[str] = schemas.RAW_COLUMNS,
) -> list[str]:
    """Merge ``updates`` into ``table``: a new key is inserted, an existing row is
    replaced only by one with a greater ``order`` value (NULL lowest).

    The winner per key is the greatest (order, remaining columns) struct, so the
    outcome does not depend on batch order and merging the same rows again
    changes nothing. Returns the months that were rewritten. A table that the
    catalog lacks is first restored from the copies in its folder, if any.
    """
    cols = list(columns)
    updates = updates.select(*cols)
    if not table_exists(spark, table):
        updates = updates.unionByName(_earlier_copies(spark, table_location(root, table), updates.schema))
    month = F.date_format(F.col("observed_at"), "yyyy-MM")
    # Reduce the batch first: one row per key before anything is shuffled with the table.
    incoming = latest_per_key(updates, list(key), list(order)).withColumn(PARTITION_COLUMN, month)
    incoming = incoming.persist()
    try:
        # Calendar months present in the batch: a short, bounded list.
        months = sorted(r[0] for r in incoming.select(PARTITION_COLUMN).distinct().collect() if r[0] is not None)
        if not months:
            return []
        version = f"{table_location(root, table)}/{new_version()}"
        if table_exists(spark, table):
            stored = spark.table(table).where(F.col(PARTITION_COLUMN).isin(months)).select(*cols, PARTITION_COLUMN)
            months = _changed_months(incoming, stored, list(key), list(order))
            if not months:
                return []
            merged = latest_per_key(stored.unionByName(incoming).where(F.col(PARTITION_COLUMN).isin(months)), list(key), list(order))
        else:
            merged = incoming
        merged.select(*cols, PARTITION_COLUMN).write.mode("errorifexists").partitionBy(PARTITION_COLUMN).parquet(version)
        if not table_exists(spark, table):
            spark.sql(
                f"CREATE TABLE {table} ({_ddl(merged.select(*cols, PARTITION_COLUMN))}) USING parquet "
                f"PARTITIONED BY ({PARTITION_COLUMN}) LOCATION '{version}'"
            )
            spark.sql(f"ALTER TABLE {table} RECOVER PARTITIONS")
        else:
            for m in months:
                where = f"{version}/{PARTITION_COLUMN}={m}"
                spark.sql(f"ALTER TABLE {table} ADD IF NOT EXISTS PARTITION ({PARTITION_COLUMN}='{m}') LOCATION '{where}'")
                spark.sql(f"ALTER TABLE {table} PARTITION ({PARTITION_COLUMN}='{m}') SET LOCATION '{where}'")
        spark.catalog.refreshTable(table)
        return months
    finally:
        incoming.unpersist()
