"""Jobs over a folder of tables: each takes the session and the folder, and returns its result."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clientele.llm import (
    epsilon_join,
    exact_dedup,
    line_dedup,
    mixing,
    packing,
    quality_classifier,
    quality_rules,
    repeated_bytes,
    simhash,
    simple8b,
    token_counts,
)


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def near_duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of embeddings of one label with a cosine of at least 0.98."""
    return epsilon_join.vector_components(_table(spark, data_dir, "embeddings"))


def token_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token ids of all documents, written in Simple-8b shards and read back: where each document lies."""
    return simple8b.token_shard_report(_table(spark, data_dir, "documents"), _tokenizer("word_bpe_49k.json"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of 2048 tokens: where each piece lies."""
    return packing.packing_report(_table(spark, data_dir, "documents"), _tokenizer("word_bpe_49k.json"))


def near_duplicate_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprints of all documents and the groups they form."""
    return simhash.simhash_components(_table(spark, data_dir, "documents"))


def quality_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality counts of all documents, and which pass the rules and the outlier test."""
    return quality_rules.quality_report(_table(spark, data_dir, "documents"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of all documents, learned from two thirds of the labelled ones."""
    def held_out(doc_id: str) -> Column:
        return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 3 == 1

    docs, labels = (_table(spark, data_dir, t) for t in ("documents", "labels"))
    model = quality_classifier.fit_quality(docs, labels.where(~held_out("doc_id")))
    scored = quality_classifier.score_quality(docs.select("doc_id", "text"), model)
    return scored.select(
        "row.doc_id", held_out("row.doc_id").alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document the weighted mix of sources takes."""
    return mixing.mix_report(_table(spark, data_dir, "documents"))


def shared_line_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without the lines that ten documents or more share."""
    return line_dedup.line_report(_table(spark, data_dir, "documents"))


def repeated_byte_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without strings of 400 bytes that also start elsewhere."""
    return repeated_bytes.removal_report(_table(spark, data_dir, "documents"))


def tokens_by_line(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of every line of every document, from one encoding of each document."""
    return token_counts.line_tokens(_table(spark, data_dir, "documents"), _tokenizer("byte_bpe_50k.tiktoken"))


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose texts differ in white space alone, and which one of each stays."""
    return exact_dedup.duplicate_groups(_table(spark, data_dir, "documents"))
