"""Archived landing files: their raw text, back as landing records.

An archive row is ``(source_file, content)``. A line counts if it is one complete
JSON object. A field that is missing, null or of another type is NULL by itself
and spoils nothing else.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from airshed import schemas
from airshed.functions.expressions import parse_observed_at
from airshed.sources.payloads import STRICT_JSON, json_valid


def _any_type(kind: T.DataType) -> T.DataType:
    """The same shape, with text fields open to any value, so that their type can be looked at."""
    if isinstance(kind, T.StructType):
        return T.StructType([T.StructField(f.name, _any_type(f.dataType)) for f in kind.fields])
    return T.VariantType() if isinstance(kind, T.StringType) else kind


def _texts_only(value: Column, kind: T.DataType) -> Column:
    """Turn a value read as ``_any_type(kind)`` into ``kind``: what was not written as text is NULL."""
    if isinstance(kind, T.StructType):
        fields = [_texts_only(value.getField(f.name), f.dataType).alias(f.name) for f in kind.fields]
        return F.when(value.isNotNull(), F.struct(*fields))
    if isinstance(kind, T.StringType):
        return F.when(F.schema_of_variant(value) == "STRING", F.try_variant_get(value, "$", "string"))
    return value


def archived_lines(files: DataFrame) -> DataFrame:
    """One row per non-blank line of each file: ``source_file``, ``readable`` and the landing columns.

    Lines end with LF or CRLF. A file without such lines has one row in which ``readable`` is NULL.
    """
    lines = F.filter(F.split("content", "\r?\n"), lambda line: line.rlike(r"\S"))
    rows = files.select("source_file", F.explode_outer(lines).alias("line"))
    record = F.from_json("line", _any_type(schemas.LANDING), STRICT_JSON)
    rows = rows.select("source_file", (json_valid("line") & F.col("line").rlike(r"^\s*\{")).alias("valid"), "line", record.alias("r"))
    readable = F.when(F.col("line").isNotNull(), F.col("valid"))
    fields = [F.when(F.col("valid"), _texts_only(F.col("r").getField(f.name), f.dataType)).alias(f.name) for f in schemas.LANDING.fields]
    return rows.select("source_file", readable.alias("readable"), *fields)


def file_audit(lines: DataFrame) -> DataFrame:
    """Account for every line of each file: ``lines`` = ``unreadable`` + ``incomplete`` + ``repeated`` + ``written``.

    Incomplete lines lack a city, a valid observation time or a temperature. Of
    the rest, each city and time is written once per file.
    """
    time = F.col("weather.time")
    complete = F.col("readable") & F.col("city").isNotNull() & parse_observed_at(time).isNotNull() & F.col("weather.temperature_2m").isNotNull()
    rows = lines.select("source_file", "readable", F.when(complete, F.struct("city", time.alias("time"))).alias("reading"))
    counts = rows.groupBy("source_file").agg(
        F.count("readable").alias("lines"), F.count_if(~F.col("readable")).alias("unreadable"),
        F.count("reading").alias("complete"), F.count_distinct("reading").alias("written"),
    )
    return counts.select(
        "source_file", "lines", "unreadable", (F.col("lines") - F.col("unreadable") - F.col("complete")).alias("incomplete"),
        (F.col("complete") - F.col("written")).alias("repeated"), "written",
    )
