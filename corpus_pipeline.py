"""Turns the documents of a folder into training sequences, stage by stage.

Each stage takes the documents that the one before it kept. Its result is written as Parquet
in the shared folder and read again, so a lost executor never costs more than one stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketlens.llm.jaccard_join import jaccard_classes
from ticketlens.llm.packing import pack
from ticketlens.llm.repeated_spans import remove_repeated_spans
from ticketlens.llm.secrets import redact_secrets
from ticketlens.llm.tables import unused_name
from ticketlens.llm.toxicity import toxicity_scores
from ticketlens.sources.storage import stored


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that score 0.5 or more for toxicity, as learned from the table labels.

    The score follows from the text alone, so rows without doc_id are told apart by their texts.
    """
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet").select("doc_id", F.col("toxic").alias("label"))
    key = unused_name(docs, "key")
    of_text = F.xxhash64(F.lit("no doc_id"), "text").bitwiseOR(F.lit(-1 << 63))  # below 0, apart from usual ids
    keyed = docs.withColumn(key, F.coalesce(F.col("doc_id").cast("long"), of_text))
    scores = toxicity_scores(keyed.select(F.col(key).alias("doc_id"), "text"), labels)
    toxic = scores.where("score >= 0.5").select(F.col("doc_id").alias(key)).distinct()
    return keyed.join(toxic, key, "left_anti").select(docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document of least doc_id of each class of near copies.

    Rows that share a doc_id are one document and stay or go together; those without one stay.
    """
    copies = jaccard_classes(docs).where("component_id < doc_id").select("doc_id").distinct()
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def cut_repeated_spans(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut runs of sentences out of texts that an earlier document has."""
    return _measured(remove_repeated_spans(docs).select(docs.columns))


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Put a mask in place of every secret."""
    return _measured(redact_secrets(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all documents that are left into sequences of 4096 ids; one without text is a lone end id."""
    return pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), end_id=2)


def _measured(docs: DataFrame) -> DataFrame:
    """``docs`` with n_chars, where they have it, set to the length of the changed texts."""
    return docs.withColumns({"n_chars": F.length("text").cast(docs.schema["n_chars"].dataType)} if "n_chars" in docs.columns else {})


STAGES = [
    ("toxicity", drop_toxic),
    ("near copies", drop_near_copies),
    ("repeated spans", cut_repeated_spans),
    ("secrets", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The pieces of all sequences packed from what the stages leave of the table documents."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "_"))
    return docs
