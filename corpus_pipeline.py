"""The training-corpus pipeline: from raw documents to packed sequences, in five stages.

Each stage reads what the one before it kept. All but the last return the columns of the documents table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from graphweave.llm.jobs import MIN_QUALITY, default_tokenizer
from graphweave.llm.languages import in_known_language
from graphweave.llm.mixing import describe, mix
from graphweave.llm.near_duplicates import near_duplicates
from graphweave.llm.packing import pack_documents
from graphweave.llm.quality import quality_score
from graphweave.llm.training import held_out
from graphweave.session import stored


def good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier, learnt from the labelled ones, takes for junk."""
    return docs.where(quality_score(docs, spark.read.parquet(f"{sf_dir}/labels.parquet")) >= MIN_QUALITY)


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without any letter and those in none of the languages that the documents name."""
    return docs.where(in_known_language(docs.where(~held_out())))


def numbered(docs: DataFrame, label: str) -> tuple[DataFrame, str]:
    """The documents, stored with a number for each row, and the name of its column, which no other column has."""
    name = "row_number"
    while name.lower() in (c.lower() for c in docs.columns):
        name += "_"
    return stored(docs.withColumn(name, F.monotonically_increasing_id()), label), name


def one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row of each group of near copies, also where rows share an id or have none."""
    rows, number = numbered(docs, "numbered-documents")
    found = near_duplicates(rows.select(F.col(number).alias("doc_id"), "text"))
    copies = found.where("NOT kept").select(F.col("doc_id").alias(number))
    return rows.join(copies, number, "left_anti").select(docs.columns)


def balanced_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Draw documents so that sources, languages and topics have evened-out shares of the tokens.

    Each row is drawn for itself, also where rows share an id or have none. Rows without words are drawn like others.
    """
    rows, number = numbered(docs, "documents-to-mix")
    described = describe(rows.select(F.col(number).alias("doc_id"), "text", "source", "lang"))
    left = mix(stored(described, "described")).where("NOT drawn").select(F.col("doc_id").alias(number))
    return rows.join(left, number, "left_anti").select(docs.columns)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of all documents, placed in training sequences without padding."""
    return pack_documents(docs, default_tokenizer())


STAGES = [
    ("quality", good_quality),
    ("language", known_language),
    ("near_duplicates", one_of_each),
    ("mixing", balanced_sources),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder; each stage's result is written before the next reads it."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"pipeline-{name}")
    return docs
