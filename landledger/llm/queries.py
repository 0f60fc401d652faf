"""The corpus operators applied to the tables of a data folder: ``(spark, data_dir) -> DataFrame``."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landledger.llm import (
    exact_dedup, knn, licence_scan, mixing, near_dups, neural_lm, pieces, quality, secret_scan, sharding, vector_codes,
)
from landledger.llm.hot_joins import attach


def _documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that a mix of all sources at weights 5, 2, 1 takes from each document."""
    return mixing.mix(
        _documents(spark, data_dir).select("doc_id", "source", mixing.word_count(F.col("text")).alias("size"))
    )


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licences named or quoted in each document, with the sentences that show them."""
    return licence_scan.scan_licences(_documents(spark, data_dir))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in each document: counts and a digest for the three basic kinds, and all spans."""
    found = secret_scan.find_secrets(_documents(spark, data_dir))
    basic = ["assign", "access", "hex"]

    def joined(spans):
        return F.array_join(
            F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["stop"])), ","
        )

    def of(*kinds):
        return F.filter("spans", lambda s: s["kind"].isin(*kinds))

    counts = [F.size(of(kind)).cast("long").alias(f"n_{kind}") for kind in basic]
    return found.select(
        "doc_id", *counts, F.sha2(joined(of(*basic)).cast("binary"), 256).alias("base_sha256"),
        joined(F.col("spans")).alias("spans"),
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents stay when equal texts are reduced to one."""
    return exact_dedup.deduplicate(_documents(spark, data_dir))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents dealt to 24 shards of near-equal bytes."""
    return sharding.shard_by_bytes(_documents(spark, data_dir), shards=24).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 5 best matches among all vectors for every 50th one, by integer inner product."""
    def whole(x):
        x = x.cast("double")
        return F.when(F.abs(x) < 2.0**54, F.floor(x * 256).cast("double")).otherwise(x)

    vectors = spark.read.parquet(f"{data_dir}/embeddings.parquet").select(
        "vec_id", F.transform("embedding", whole).alias("vector")
    )
    return knn.top_k(vectors, F.col("vec_id") % 50 == 0, k=5)


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share nine tenths of their three-word shingles."""
    return near_dups.near_duplicates(_documents(spark, data_dir), words=3, similarity=0.9)


def piece_model(folder: str | None = None) -> bytes:
    """The SentencePiece vocabulary file of a folder, by default that of ``TOKENIZER_DIR``."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        return file.read()


def document_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """SentencePiece ids of each document, and whether they decode to its text."""
    return pieces.encode_documents(_documents(spark, data_dir), piece_model())


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log10 probability of each document; a seventh of them is held out from training."""
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % 7 == 2
    scores = neural_lm.score_texts(_documents(spark, data_dir), ~held_out)
    return scores.select("doc_id", held_out.alias("held_out"), *scores.columns[1:])


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Perplexity of each document under a model of trusted ones, and whether it is kept."""
    return quality.classify(
        _documents(spark, data_dir), spark.read.parquet(f"{data_dir}/labels.parquet")
    )


def compressed_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Eight-byte codes of all vectors, with their errors and those summed over equal labels."""
    vectors = spark.read.parquet(f"{data_dir}/embeddings.parquet").select(
        "vec_id", F.col("embedding").alias("vector"), "label"
    )
    codes, codebooks = vector_codes.compress(vectors)
    digits = F.transform("code", lambda c: F.lower(F.lpad(F.hex(c.cast("long")), 2, "0")))
    digest = hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()
    labels = codes.groupBy("label").agg(F.sum("error").alias("label_error"), F.count("*").alias("uses"))
    return attach(codes, labels, "label", "uses").select(
        "vec_id", F.array_join(digits, "").alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256")
    )
