"""Preparing a training corpus: rejects, duplicates, source weights, token ids.

``STAGES`` names the steps.  Each takes ``(spark, docs, data_dir)`` and returns a DataFrame;
all but the last return the columns of ``docs``.  ``run`` applies them to the documents of a
folder and writes each step's result under ``spark.checkpoint.dir`` before the next reads it,
so that a lost executor costs one step's partition and not the steps before.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landledger.llm import exact_dedup, mixing, near_dups, pieces, quality, queries
from landledger.session import checkpoint_dir


def _chosen(docs: DataFrame, decisions: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose id is among the decisions; a null id matches a null one."""
    ids = decisions.select(F.col("doc_id").alias("_id"))
    return docs.join(ids, F.col("doc_id").eqNullSafe(F.col("_id")), "left_semi")


def good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the quality classifier keeps."""
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    return _chosen(docs, quality.classify(docs, labels).filter("kept"))


def one_of_each_text(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Of equal texts, the document with the smallest id."""
    return _chosen(docs, exact_dedup.deduplicate(docs).filter("kept"))


def one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Of documents that share four fifths of their five-word shingles, the one with the smallest id."""
    groups = near_dups.near_duplicates(docs, words=5, similarity=0.8)
    return _chosen(docs, groups.filter(F.col("doc_id").eqNullSafe(F.col("component_id"))))


def mixed_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents as often as the mix of their sources takes them."""
    copies = mixing.mix(docs.select("doc_id", "source", mixing.word_count(F.col("text")).alias("size"))).filter(
        "copies > 0").select(F.col("doc_id").alias("_id"), F.col("copies").alias("_copies"))
    taken = docs.join(copies, F.col("doc_id").eqNullSafe(F.col("_id")))
    return taken.withColumn("_copy", F.explode(F.sequence(F.lit(1), "_copies"))).select(*docs.columns)


def token_ids(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """SentencePiece ids of each document, and whether they decode to its text."""
    return pieces.encode_documents(docs, queries.piece_model())


STAGES = [
    ("quality classifier", good_quality),
    ("exact dedup", one_of_each_text),
    ("near-duplicate groups", one_of_each_group),
    ("source mix", mixed_sources),
    ("token ids", token_ids),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents of ``data_dir``."""
    folder = f"{checkpoint_dir(spark)}/corpus-{uuid.uuid4().hex}"
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
