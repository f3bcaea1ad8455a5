"""The corpus pipeline: from raw documents to packed training sequences.

Each stage gets what the one before kept.  All but the last return the columns
of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from planprep.llm.common import stored
from planprep.llm.decontamination import without_benchmark
from planprep.llm.encoding import tokenizer_file
from planprep.llm.exact_dedup import exact_duplicates
from planprep.llm.packing import packed_sequences
from planprep.llm.simhash_dedup import near_duplicates
from planprep.llm.toxicity import without_toxic


def numbered(docs: DataFrame, job: str) -> DataFrame:
    """``docs`` with a number of its own for each row, in ``__row``.  Stored,
    since numbers given anew might differ."""
    return stored(docs.withColumn("__row", F.monotonically_increasing_id()), job)


def one_per_group(rows: DataFrame, groups: DataFrame) -> DataFrame:
    """One of the numbered ``rows`` per group, the one with the smallest id.

    ``groups`` has the ``__row`` and ``group`` of every row.  A row without an
    id stays only if no row of its group has one.
    """
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "__row"))
    kept = (rows.select("__row", "doc_id").join(groups, "__row").groupBy("group").agg(first.alias("first"))
            .select("first.__row"))
    return rows.join(kept, "__row", "left_semi").drop("__row")


def toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the classifier takes for toxic."""
    return without_toxic(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))


def exact_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of equal texts."""
    rows = numbered(docs, "exact_dedup_rows")
    found = exact_duplicates(rows, id_col="__row")
    return one_per_group(rows, found.select(F.col("doc_id").alias("__row"), F.col("keep_id").alias("group")))


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies, the one with the
    smallest id."""
    rows = numbered(docs, "near_dedup_rows")
    found = near_duplicates(rows, id_col="__row")
    return one_per_group(rows, found.select(F.col("doc_id").alias("__row"), F.col("component_id").alias("group")))


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    return without_benchmark(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode and pack what is left into training sequences."""
    return packed_sequences(docs, tokenizer_file())


STAGES = [("toxicity", toxicity), ("exact dedup", exact_dedup), ("near dedup", near_dedup),
          ("decontamination", decontamination), ("packing", packing)]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``, storing each result."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "_"))
    return docs
