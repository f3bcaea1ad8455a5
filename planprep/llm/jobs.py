"""Corpus jobs over a folder of tables: ``(spark, folder) -> DataFrame``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from planprep.llm import (
    decontamination,
    exact_dedup,
    line_dedup,
    minhash_dedup,
    packing,
    simhash_dedup,
    substring_dedup,
    token_files,
)
from planprep.llm.encoding import tokenizer_file
from planprep.llm.language_model import language_model_scores
from planprep.llm.linear_text import held_out
from planprep.llm.quality import quality_scores
from planprep.llm.toxicity import toxicity_scores


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Which document stays of each group of equal texts."""
    return exact_dedup.exact_duplicates(documents(spark, folder))


def token_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place in the corpus's token files."""
    return token_files.encoded_documents(documents(spark, folder), tokenizer_file())


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents as pieces of training sequences of at most 1024 tokens."""
    return packing.packed_sequences(documents(spark, folder), tokenizer_file())


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose fingerprints nearly agree."""
    return simhash_dedup.near_duplicates(documents(spark, folder))


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share 85 % of their three-word shingles."""
    return minhash_dedup.near_duplicates(documents(spark, folder), words=3, similarity=0.85)


def repeated_strings(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without strings of 400 bytes that recur."""
    found = substring_dedup.without_repeated_strings(documents(spark, folder))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without lines that many documents share."""
    found = line_dedup.without_repeated_lines(documents(spark, folder))
    return found.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def language_model(spark: SparkSession, folder: str) -> DataFrame:
    """Log-probability of every document; one in seven is held out."""
    return language_model_scores(documents(spark, folder), held_out(F.col("doc_id"), 7, 2))


def toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is toxic; one in four is held out."""
    return toxicity_scores(documents(spark, folder), spark.read.parquet(f"{folder}/labels.parquet"))


def quality(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is of good quality; one in five is held out."""
    return quality_scores(documents(spark, folder), spark.read.parquet(f"{folder}/labels.parquet"))


def benchmark_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items that documents hold, word for word or edited."""
    return decontamination.benchmark_matches(documents(spark, folder), spark.read.parquet(f"{folder}/benchmark.parquet"))
