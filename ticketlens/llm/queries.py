"""The corpus operators applied to the tables of a folder: (spark, folder) -> DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketlens.llm.alignment import align_tokens
from ticketlens.llm.byte_pairs import decode_ids, encode_texts, read_ranks
from ticketlens.llm.jaccard_join import jaccard_classes
from ticketlens.llm.packing import pack
from ticketlens.llm.pair_index import decode_documents, encode_documents
from ticketlens.llm.quality import quality_scores
from ticketlens.llm.repeated_spans import remove_repeated_spans
from ticketlens.llm.secrets import KINDS, find_secrets
from ticketlens.llm.token_shards import read_token_shards, write_token_shards
from ticketlens.llm.toxicity import toxicity_scores
from ticketlens.llm.vector_search import nearest_vectors
from ticketlens.sources.storage import fresh_path

#: The id that ends each document.
END_ID = 2
#: Splits texts before byte-level merges.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def _read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{table}.parquet")


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors found for every twentieth row of embeddings."""
    return nearest_vectors(_read(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0)


def documents_without_repeated_spans(spark: SparkSession, folder: str) -> DataFrame:
    """All documents, with sentence runs that an earlier one has cut out of their texts."""
    return remove_repeated_spans(_read(spark, folder, "documents"))


def sharded_document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Place, length and checksum of each document's ids, read back from the shard files written for it."""
    path = fresh_path(spark, "token_shards")
    write_token_shards(_read(spark, folder, "documents"), path, _tokenizer("word_bpe_49k.json"), END_ID)
    return read_token_shards(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def _held_out() -> Column:
    """True for the fifth of the documents whose labels are not learned from."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0


def toxicity_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's toxicity, with the labelled documents that speak for it."""
    docs, labels = _read(spark, folder, "documents"), _read(spark, folder, "labels")
    scores = toxicity_scores(docs, labels.where(~_held_out()).select("doc_id", F.col("toxic").alias("label")))
    return scores.select("doc_id", _held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "neighbours")


def quality_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's quality score."""
    docs, labels = _read(spark, folder, "documents"), _read(spark, folder, "labels")
    scores = quality_scores(docs, labels.where(~_held_out()).select("doc_id", F.col("quality").alias("label")))
    return scores.select("doc_id", _held_out().alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def near_copies_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's class of texts that share at least 85 percent of their four-word shingles."""
    return jaccard_classes(_read(spark, folder, "documents"), 4, 85)


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document lies in sequences of 4096 ids, with its ids' checksum."""
    pieces = pack(_read(spark, folder, "documents"), _tokenizer("word_bpe_49k.json"), END_ID)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def byte_pairs_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Number and digest of each document's byte-level ids, and the digest of the text they decode to."""
    ranks = read_ranks(_tokenizer("byte_bpe_50k.tiktoken"))
    both = decode_ids(encode_texts(_read(spark, folder, "documents"), ranks, SPLIT_PATTERN), ranks)
    return both.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                       F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
                       F.sha2("decoded", 256).alias("decoded_sha256"))


def secrets_in_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and places of the secrets in each document."""
    joined = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    number = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    found = find_secrets(_read(spark, folder, "documents"))
    known = F.filter("secrets", lambda s: s["kind"] != "random")
    return found.select("doc_id", *map(number, KINDS[:3]), F.sha2(joined(known), 256).alias("base_sha256"),
                        joined(F.col("secrets")).alias("spans"))


def aligned_tokens_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of a byte-level and a sentencepiece tokenizer go together in each document."""
    return align_tokens(_read(spark, folder, "documents"), _tokenizer("byte_bpe_50k.json"), _tokenizer("piece_bpe_32k.model"))


def merged_pairs_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Number and digest of each document's ids by a tokenizer file, and the digest of the text they decode to."""
    path = _tokenizer("byte_bpe_50k.json")
    both = decode_documents(encode_documents(_read(spark, folder, "documents"), path), path)
    return both.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                       F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
                       F.sha2("decoded", 256).alias("decoded_sha256"))
