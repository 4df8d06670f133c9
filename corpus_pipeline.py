"""From raw documents to a token store: the stages of the training corpus, in order.

Each stage gets what the one before kept. ``run`` writes every stage's result to
the shared checkpoint folder and goes on from the written table, so a failure
costs one stage at most.

Rows that repeat an id count as one document, and so do rows without an id: they
stay or go together, and stand together in the mixture.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airshed.llm import decontaminate, jobs, language, mixing, simhash
from airshed.llm.common import fold
from airshed.session import checkpoint_root


def _keep(docs: DataFrame, keys: DataFrame) -> DataFrame:
    keys = keys.select(F.col("doc_id").alias("_kept"))
    return docs.join(keys, F.col("doc_id").eqNullSafe(F.col("_kept")), "left_semi")


def keep_identified_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents without a recognisable language: null texts and texts without letters.

    If no document names its language, none can be learned, and all texts with letters stay.
    """
    model = language.fit_language_model(docs.where(fold("doc_id", 3) != 1))
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    return _keep(docs, language.identify_languages(docs, model).where(F.col("lang_pred") != language.UNDETERMINED))


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the document with the least id of each near-duplicate group."""
    return _keep(docs, simhash.near_duplicates(docs, shingle=4, radius=4).where("doc_id <=> component_id"))


def drop_benchmark_quotes(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents of which at least a twentieth quotes benchmark items."""
    found = decontaminate.contamination(docs, spark.read.parquet(f"{tables_dir}/benchmark.parquet"))
    return _keep(docs, found.where("not contaminated"))


def order_by_mixture(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Sort the documents so that every source keeps its target share from beginning to end."""
    places = mixing.mix_sources(docs).groupBy(F.col("doc_id").alias("_placed")).agg(F.min(F.struct("slot", "place")).alias("_at"))
    return docs.join(places, F.col("doc_id").eqNullSafe(F.col("_placed"))).orderBy("_at").select(docs.columns)


def store_tokens(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Encode the documents in their stored order, which is the mixture's, and return the store's index."""
    placed = docs.select("*", F.col("_metadata.file_name").alias("_file"), F.col("_metadata.row_index").alias("_row"))
    return jobs.encode_and_read_back(placed, order=["_file", "_row"])


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("language", keep_identified_languages),
    ("near duplicates", keep_one_of_near_duplicates),
    ("benchmark quotes", drop_benchmark_quotes),
    ("source mixture", order_by_mixture),
    ("token store", store_tokens),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    docs = jobs.documents(spark, tables_dir)
    folder = f"{checkpoint_root(spark)}/corpus/stages-{uuid.uuid4().hex}"
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
