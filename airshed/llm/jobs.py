"""Corpus jobs over the tables of a folder: each reads ``documents`` whole and returns one row per document.

Columns with digests let two runs, or two engines, be compared without moving the texts.
"""

from __future__ import annotations

import hashlib
import os
import uuid
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airshed.llm import alignment, chat, decontaminate, language, line_dedup, mixing, packing, quality, simhash, suffix_tree, token_store
from airshed.llm.common import documents, fold
from airshed.session import checkpoint_root

#: Name of the tokenizer file in the folder that TOKENIZER_DIR names.
TOKENIZER = "byte_bpe_50k.json"
#: The sentencepiece model beside it.
PIECE_MODEL = "piece_bpe_32k.model"
END_ID = 2


def tokenizer_path(folder: str | None = None, name: str = TOKENIZER) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Drop lines that at least five documents share, except where they stand last."""
    cleaned = line_dedup.drop_repeated_lines(documents(spark, tables_dir))
    return cleaned.select("doc_id", "n_lines", "n_dropped", F.sha2("kept", 256).alias("kept_sha256"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score the quality of every document; a fifth of the labelled ones is held out of training."""
    docs, labels = documents(spark, tables_dir), spark.read.parquet(f"{tables_dir}/labels.parquet")
    model = quality.fit_quality_model(docs, labels.where(fold("doc_id", 5) != 0), metadata=["n_chars"])
    return quality.score_quality(docs, model, threshold=0.3).select("doc_id", (fold("doc_id", 5) == 0).alias("held_out"), "score", "predicted")


def language_model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log probability of every document under word counts and under the corpus model; a fifth is held out of training."""
    return suffix_tree.score_corpus(documents(spark, tables_dir), fold("doc_id", 5) != 1)


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group documents whose SimHash fingerprints over four-word shingles are chained by at most four differing bits."""
    return simhash.near_duplicates(documents(spark, tables_dir), shingle=4, radius=4)


def source_mixture(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order in which to read the documents so that each source keeps its damped share throughout."""
    return mixing.mix_sources(documents(spark, tables_dir))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predict the language of every document; a third is held out of training."""
    docs = documents(spark, tables_dir)
    model = language.fit_language_model(docs.where(fold("doc_id", 3) != 1))
    return language.identify_languages(docs, model).select("doc_id", (fold("doc_id", 3) == 1).alias("held_out"), "lang_pred", "score", "ambiguous")


def conversation_digests(turns: DataFrame, tokenizer: str) -> DataFrame:
    """Format conversations, and digest what can be read back from the formatted texts, ids and masks."""

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        form = chat.chat_format(tokenizer)
        for batch in batches:
            told = ["".join(f"{role}\n{text}\n" for role, text in form.turns(x)) for x in batch["formatted"]]
            loss = [form.loss_text(ids, mask) for ids, mask in zip(batch["ids"], batch["loss"])]
            yield batch[["conv", "part", "n_turns"]].assign(told=told, loss=loss, formatted_chars=batch["formatted"].str.len())

    def digest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        of, sums, sha = None, None, None

        def made() -> tuple:
            return of, sums[0], sha[0].hexdigest(), sums[1], sha[1].hexdigest(), sums[2]

        for batch in batches:
            out = []
            for conv, n, told, loss, chars in zip(batch["conv"].where(batch["conv"].notna(), None), batch["n_turns"], batch["told"], batch["loss"], batch["formatted_chars"]):
                if sums is None or conv != of:
                    out += [made()] if sums else []
                    of, sums, sha = conv, [0, 0, 0], [hashlib.sha256(), hashlib.sha256()]
                sums = [sums[0] + n, sums[1] + len(loss), sums[2] + chars]
                sha[0].update(told.encode())
                sha[1].update(loss.encode())
            yield pd.DataFrame(out, columns=columns)
        if sums:
            yield pd.DataFrame([made()], columns=columns)

    schema = "conv string, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, formatted_chars bigint"
    columns = [c.split()[0] for c in schema.split(", ")]
    parts = chat.format_conversations(turns, tokenizer).withColumn("conv", F.col("conv_id").cast("string")).drop("conv_id")
    parts = parts.mapInPandas(read, "conv string, part bigint, n_turns bigint, told string, loss string, formatted_chars bigint")
    # A task gets all parts of a conversation one after the other and holds few of them at a time.
    found = parts.repartition("conv").sortWithinPartitions("conv", "part").mapInPandas(digest, schema)
    return found.select(F.col("conv").cast("bigint").alias("conv_id"), *columns[1:])


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document quotes benchmark items in windows of thirteen words, and which items it nearly quotes."""
    found = decontaminate.contamination(documents(spark, tables_dir), spark.read.parquet(f"{tables_dir}/benchmark.parquet"), near_share=0.8)
    items: Column = F.sha2(F.array_join("items", ","), 256)
    return found.select("doc_id", "n_words", "n_hit", "n_items", items.alias("items_sha256"), "contaminated", "near_items")


def encode_and_read_back(docs: DataFrame, order: list[str] | None = None) -> DataFrame:
    """Write the documents' token ids to a new store under the checkpoint folder and digest what it holds."""
    path = f"{checkpoint_root(docs.sparkSession)}/corpus/tokens-{uuid.uuid4().hex}"
    token_store.write_token_store(docs, path, tokenizer_path(), END_ID, order=order)
    return token_store.token_checksums(docs.sparkSession.read.parquet(path))


def stored_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode every document in the order of the ids, store the tokens and read them back."""
    return encode_and_read_back(documents(spark, tables_dir))


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pack all documents into sequences of at most 1,024 tokens; one row per piece, as read back from the sequences."""
    pieces = packing.read_pieces(packing.pack_documents(documents(spark, tables_dir), tokenizer_path(), END_ID))
    return pieces.select(F.col("key").alias("doc_id"), "piece", "start", F.col("length").cast("bigint"), F.crc32("ids").alias("ids_crc32"), "sequence_id", F.col("offset").cast("bigint"))


def aligned_tokenizers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the tokens of two public tokenizers line up in every document, and how usual its pairs of tokens are."""
    return alignment.align_tokenizers(documents(spark, tables_dir), tokenizer_path(), tokenizer_path(name=PIECE_MODEL))
