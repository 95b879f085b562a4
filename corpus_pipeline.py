"""From raw documents to packed training sequences, stage by stage.

Each stage gets what the one before it kept, as a table of documents, and
its decisions take effect: documents go, passages go, secrets are masked.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm import packing, quality, repeats, secrets, simhash


def quality_rules(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that fail the quality rules go."""
    return quality.keep_good_documents(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Of each group of near duplicates, the document with the smallest id stays."""
    return simhash.keep_one_of_each(docs)


def repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Passages that occur more than once go; documents without any keep their text as it is."""
    judged = repeats.remove_repeats(docs.drop("n_chars"))
    text = F.when(F.col("repeats.n_removed") > 0, F.col("repeats.text")).otherwise(F.col("text"))
    return _with_text(judged, text, docs.columns)


def secret_scan(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Secrets are masked."""
    masked = secrets.redact_secrets(docs)
    return _with_text(masked, F.col("text"), docs.columns)


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents become pieces of training sequences."""
    return packing.pack_documents(docs)


STAGES = [
    ("quality_rules", quality_rules),
    ("near_duplicates", near_duplicates),
    ("repeated_passages", repeated_passages),
    ("secret_scan", secret_scan),
    ("packing", pack),
]


def _with_text(docs: DataFrame, text: F.Column, columns: list[str]) -> DataFrame:
    """The given columns with a new text, and its length where there is a column for it."""
    new = {"text": text, "n_chars": F.length(text).cast("long")}
    return docs.select(*(new.get(name, F.col(f"`{name}`")).alias(name) for name in columns))


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the folder's documents.

    Each stage's result is written as Parquet to a new folder below
    ``spark.checkpoint.dir``, which all executors share, and read again.
    """
    shared = f"{spark.sparkContext.getCheckpointDir() or spark.conf.get('spark.checkpoint.dir')}/corpus-{uuid.uuid4()}"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        stage(spark, docs, folder).write.parquet(f"{shared}/{name}")
        docs = spark.read.parquet(f"{shared}/{name}")
    return docs
