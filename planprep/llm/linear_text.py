"""What the two text classifiers share: word hashes, a bounded sample of
labelled documents, and scoring."""

from __future__ import annotations

import re
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from planprep.llm.common import id_and_text

#: A run of letters and digits, or a run of other marks.
TOKEN = re.compile(rb"[A-Za-z0-9\x80-\xff]+|[^A-Za-z0-9\x80-\xff\s]+")

Features = Callable[[str], np.ndarray]


def token_hashes(text: bytes) -> np.ndarray:
    return np.fromiter(map(zlib.crc32, TOKEN.findall(text)), np.uint32)


def sigmoid(margin: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(margin, -500, 500)))


def held_out(doc_id: Column, folds: int, fold: int) -> Column:
    """Whether a document belongs to the fold that no model learns from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % folds == fold, F.lit(False))


def sampled(ids: DataFrame, limit: int) -> DataFrame:
    """``limit`` rows of ``ids`` at most, the same ones each time."""
    return ids.orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit)


def sample_features(docs: DataFrame, sample: DataFrame, features: Features) -> tuple[np.ndarray, list[np.ndarray]]:
    """The labels and features of the sampled documents.  ``sample`` holds
    ``doc_id`` and ``label`` of a bounded number of documents."""
    def found(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"label": batch["label"], "features": [features(t).tobytes() for t in batch["text"]]})

    rows = (docs.join(F.broadcast(sample), "doc_id").select("label", "text")
            .mapInPandas(found, "label int, features binary").toPandas())
    return rows["label"].to_numpy(int), [np.frombuffer(x, np.uint32) for x in rows["features"]]


def scored(docs: DataFrame, score: Callable[[list[str]], np.ndarray], held: Column, id_col: str, text_col: str,
           threshold: float) -> DataFrame:
    """``doc_id``, ``held_out``, ``score`` and ``predicted`` per row."""
    def scores(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"doc_id": batch["doc_id"].astype("Int64"), "score": score(batch["text"])})

    return (id_and_text(docs, id_col, text_col).mapInPandas(scores, "doc_id long, score double")
            .select("doc_id", held.alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted")))
