"""Publishing tables and views in the Spark catalog.

A table is replaced by writing a complete new copy under a fresh versioned
folder and only then pointing the catalog entry at it. A failed write leaves
the previous copy and the table untouched, a job can read a table while it
writes its replacement, and nothing overwrites the files it is reading.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from airshed.session import new_version


def ensure_database(spark: SparkSession, database: str, location: str | None = None) -> None:
    """Create the namespace if it is missing."""
    where = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`{where}")


def table_exists(spark: SparkSession, name: str) -> bool:
    return spark.catalog.tableExists(name)


def table_location(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name.replace('.', '/')}"


def _columns(df: DataFrame) -> list[tuple[str, str]]:
    """Names and types. Whether a column may be NULL is a property of a plan, not of a stored table."""
    return df.dtypes


def publish_table(
    spark: SparkSession,
    df: DataFrame,
    name: str,
    root: str,
    fmt: str = "parquet",
    options: dict[str, str] | None = None,
    sort_by: list[str] | None = None,
    allow_empty: bool = True,
) -> str:
    """Replace table ``name`` with the rows of ``df``; returns the new copy's folder.

    ``sort_by`` range-partitions and sorts the copy, so its files are in that
    order (and readers get tight min/max statistics for pruning). Without
    ``allow_empty`` a copy without rows raises ``ValueError`` and the table
    keeps its old one.
    """
    path = f"{table_location(root, name)}/{new_version()}"
    out = df
    if sort_by:
        # Range-partition, then sort each partition: files come out in order
        # without funnelling the data through one task.
        out = out.repartitionByRange(*sort_by).sortWithinPartitions(*sort_by)
    writer = out.write.mode("errorifexists").format(fmt)
    for k, v in (options or {}).items():
        writer = writer.option(k, v)
    writer.save(path)
    if not allow_empty and spark.read.format(fmt).schema(df.schema).options(**(options or {})).load(path).isEmpty():
        raise ValueError(f"{name}: the new copy has no rows; the table was left as it was")
    if table_exists(spark, name) and _columns(spark.table(name)) == _columns(df):
        # Same shape: one catalog update repoints the table, with no moment without it.
        spark.sql(f"ALTER TABLE {name} SET LOCATION '{path}'")
        spark.catalog.refreshTable(name)
    else:
        spark.sql(f"DROP TABLE IF EXISTS {name}")
        spark.catalog.createTable(name, path=path, source=fmt, schema=df.schema, **(options or {}))
    set_table_property(spark, name, VERSION_PROPERTY, path)
    return path


# Table property holding the folder of the table's current copy.
VERSION_PROPERTY = "airshed.version"


def set_table_property(spark: SparkSession, name: str, key: str, value: str) -> None:
    spark.sql(f"ALTER TABLE {name} SET TBLPROPERTIES ('{key}' = '{value}')")


def table_property(spark: SparkSession, name: str, key: str) -> str | None:
    """A table property's value, or None when the table or the property is missing."""
    if not table_exists(spark, name):
        return None
    for row in spark.sql(f"SHOW TBLPROPERTIES {name}").collect():
        if row["key"] == key:
            return row["value"]
    return None
