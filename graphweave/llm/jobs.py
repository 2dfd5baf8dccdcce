"""Jobs over a data folder: each reads its tables and returns one DataFrame."""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from graphweave.llm.bpe import encode_and_decode
from graphweave.llm.fingerprints import document_fingerprints
from graphweave.llm.language_model import text_log_probabilities
from graphweave.llm.languages import language
from graphweave.llm.mixing import describe, mix
from graphweave.llm.near_duplicates import near_duplicates
from graphweave.llm.packing import pack_documents
from graphweave.llm.quality import quality_score
from graphweave.llm.sharding import assign_shards
from graphweave.llm.token_alignment import align_tokens, link_support
from graphweave.llm.toxicity import toxicity_score
from graphweave.llm.training import held_out
from graphweave.llm.vector_duplicates import near_duplicate_vectors
from graphweave.session import stored

# Texts that score lower count as junk.
MIN_QUALITY = 0.3


def _documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The component of near copies that each document belongs to, and whether it is the one to keep."""
    return near_duplicates(_documents(spark, data_dir))


def packed_sequences(spark: SparkSession, data_dir: str, tokenizer_file: str | None = None) -> DataFrame:
    """Where each piece of each document stands in training sequences of 2048 tokens, with a checksum of its ids."""
    pieces = pack_documents(_documents(spark, data_dir), tokenizer_file or default_tokenizer())
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """The place of each document in 40 shards of near-equal size in bytes."""
    return assign_shards(_documents(spark, data_dir)).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def text_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of all documents, and how alike each is to an edited copy and to the next document."""
    return document_fingerprints(_documents(spark, data_dir))


def _scores(spark: SparkSession, data_dir: str, score: Callable[..., Column], threshold: float) -> DataFrame:
    documents, labels = _documents(spark, data_dir), spark.read.parquet(f"{data_dir}/labels.parquet")
    return documents.select("doc_id", held_out().alias("held_out"), score(documents, labels).alias("score")).withColumn(
        "predicted", (F.col("score") >= threshold).cast("int"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each document is toxic, learnt from the labelled ones."""
    return _scores(spark, data_dir, toxicity_score, 0.5)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How good each document's text is, learnt from the labelled ones."""
    return _scores(spark, data_dir, quality_score, MIN_QUALITY)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of each document, learnt from the documents that name theirs."""
    documents = _documents(spark, data_dir)
    found = documents.select("doc_id", held_out().alias("held_out"), language(documents.where(~held_out())).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score"))


def mixed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents to draw so that sources, languages and topics have evened-out shares of the tokens."""
    return mix(stored(describe(_documents(spark, data_dir)), "described"))


def text_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How probable each document's text is to a language model learnt from four in five of them."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 1
    documents = _documents(spark, data_dir)
    return text_log_probabilities(documents, ~held_out).select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score", "bits_per_byte")


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many near copies each embedding has, and the group it belongs to."""
    return near_duplicate_vectors(spark.read.parquet(f"{data_dir}/embeddings.parquet"))


def default_tokenizer() -> str:
    """The byte-level BPE file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def token_round_trips(spark: SparkSession, data_dir: str, tokenizer_file: str | None = None) -> DataFrame:
    """How many tokens each document has, with checksums of its token ids and of the text decoded from them."""
    return encode_and_decode(_documents(spark, data_dir), tokenizer_file or default_tokenizer()).select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"))


def aligned_tokens(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """How the tokens of a byte-level and a SentencePiece tokenizer line up in each document, and how usual that is."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    aligned = align_tokens(
        _documents(spark, data_dir), os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model"))
    checksum = F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise("").alias("groups_sha256")
    return link_support(stored(aligned.select("doc_id", "n_a", "n_b", "n_groups", checksum, "links"), "aligned")).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
