"""Exact duplicates by a tree merge of sorted digest runs.

Each input partition makes one run: its distinct text digests in order, each
with the smallest document id that has it and a count.  Runs then merge in
rounds, ``FAN_IN`` at a time, and every round keeps one entry per digest, so a
text that a third of the corpus repeats leaves each partition once.  An entry
also carries the text's length and a second hash; texts count as equal only if
all three agree, at every level.

Runs are only labels on rows.  Spark spreads each round over the cluster by
digest, so no task ever holds a whole run, and the smallest id is taken as a
struct so that Spark merges in digest order (a sort aggregate).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from planprep.llm.common import WHITESPACE, id_and_text, stored

FAN_IN = 16
KEY = ["digest", "n_bytes", "second"]


def text_digests(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document: the SHA-256, length and second hash of its text with each
    stretch of white space as one space, and the partition it was read by."""
    plain = (id_and_text(docs, id_col, text_col)
             .select("doc_id", F.regexp_replace("text", WHITESPACE, " ").alias("text")))
    return plain.select("doc_id", F.unhex(F.sha2("text", 256)).alias("digest"),
                        F.octet_length("text").alias("n_bytes"), F.xxhash64("text").alias("second"),
                        F.spark_partition_id().alias("run"))


def merged(digests: DataFrame) -> DataFrame:
    """One row per distinct text: its key, ``first`` (a struct with the
    smallest id) and ``group_size``."""
    runs = digests.groupBy(*KEY, "run").agg(
        F.min(F.when(F.col("doc_id").isNotNull(), F.struct("doc_id"))).alias("first"), F.count("*").alias("group_size"))
    left = (digests.agg(F.max("run")).first()[0] or 0) + 1
    while left > 1:
        runs = runs.groupBy(*KEY, F.floor(F.col("run") / FAN_IN).alias("run")).agg(
            F.min("first").alias("first"), F.sum("group_size").alias("group_size"))
        left = -(-left // FAN_IN)
    return runs.drop("run")


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row of ``docs``: ``doc_id``, ``keep_id`` (the smallest id with an
    equal text), ``group_size``, ``kept`` and ``text_sha256``.

    Null and empty texts are equal to each other.  A row without an id never
    stays if its text has one elsewhere; rows that repeat an id and its text
    are one document, and all are marked like it.  Other columns are ignored.
    """
    digests = stored(text_digests(docs, id_col, text_col), "exact_dedup")
    return (digests.join(merged(digests), KEY)
            .select("doc_id", F.col("first.doc_id").alias("keep_id"), "group_size",
                    F.col("doc_id").eqNullSafe(F.col("first.doc_id")).alias("kept"),
                    F.lower(F.hex("digest")).alias("text_sha256")))
