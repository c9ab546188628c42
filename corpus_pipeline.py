"""Prepare a training corpus: from raw documents to packed sequences.

``run(spark, data_dir)`` applies the stages in order to the ``documents``
table of a folder. Each stage reads what the one before wrote, so a stage that
fails can be repeated from its predecessor's files.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salestide.llm import mixing, near_duplicates, packing, quality, secrets
from salestide.session import new_work_dir


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the quality model accepts; it learns from the ``labels`` table."""
    model = quality.train(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))
    worth = max(docs.columns, key=len) + "_score"  # longer than any name, so it replaces no column
    return quality.score(docs, model, worth).where(F.col(worth) >= quality.ACCEPT).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return near_duplicates.drop_near_duplicates(docs)


def redact_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, with secrets replaced and their length counted again."""
    clean = secrets.redact_secrets(docs)
    if "n_chars" in docs.columns:
        clean = clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return clean


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents repeated or left out until each source has its target share."""
    return mixing.mix_sources(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of all documents, packed into sequences."""
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], packing.VOCABULARY))


STAGES = [
    ("quality classifier", keep_good),
    ("near-duplicate removal", drop_near_duplicates),
    ("secret redaction", redact_secrets),
    ("source mixing", mix_sources),
    ("sequence packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``data_dir``; returns the packed pieces."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    folder = new_work_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
