"""Text quality by Naive Bayes support vectors.

Each word and pair of neighbouring words is an indicator, scaled by the log of
how much more frequent it is in good text than in bad.  A linear model with
hinge loss is then fitted to the scaled indicators by dual coordinate descent,
one document at a time.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from planprep.llm.common import id_and_text
from planprep.llm.linear_text import held_out, sample_features, sampled, scored, sigmoid, token_hashes

SLOTS = 1 << 20


def ngram_slots(text: str) -> np.ndarray:
    """The slots of the text's words and pairs; a word that follows itself
    makes the same pair whatever the word."""
    words = token_hashes(text.encode())
    pairs = np.where(words[1:] == words[:-1], np.uint32(1), words[:-1] * np.uint32(0x9E3779B1) + words[1:])
    return np.unique(np.concatenate([words, pairs]) % np.uint32(SLOTS))


@dataclass
class QualityModel:
    """Per slot the log-count ratio and the weight times that ratio, a bias,
    and the line that turns a margin into the logit of a probability."""

    ratio: np.ndarray
    weights: np.ndarray
    bias: float
    slope: float = 1.0
    offset: float = 0.0

    def margins(self, rows: list[np.ndarray]) -> np.ndarray:
        return np.array([self.weights[x].sum() / (np.linalg.norm(self.ratio[x]) + 1e-9) + self.bias for x in rows], float)

    def __call__(self, texts) -> np.ndarray:
        return sigmoid(self.slope * self.margins([ngram_slots(t) for t in texts]) + self.offset)


def log_count_ratio(rows: list[np.ndarray], good: np.ndarray) -> np.ndarray:
    counts = [np.ones(SLOTS), np.ones(SLOTS)]
    for row, label in zip(rows, good):
        counts[label][row] += 1
    return np.log(counts[1] / counts[1].sum()) - np.log(counts[0] / counts[0].sum())


def fit_hinge(rows: list[np.ndarray], good: np.ndarray, ratio: np.ndarray, cost: float = 1.0, rounds: int = 8) -> QualityModel:
    """Dual coordinate descent: each step solves one document's multiplier."""
    sign = 2 * good - 1
    scale = [ratio[x] / (np.linalg.norm(ratio[x]) + 1e-9) for x in rows]
    weights, bias, multiplier = np.zeros(SLOTS), 0.0, np.zeros(len(rows))
    rng = np.random.default_rng(0)
    for _ in range(rounds):
        for i in rng.permutation(len(rows)):
            x, v = rows[i], scale[i]
            gap = sign[i] * (weights[x] @ v + bias) - 1
            new = min(max(multiplier[i] - gap / (v @ v + 1), 0.0), cost)
            step = (new - multiplier[i]) * sign[i]
            if step:
                weights[x] += step * v
                bias += step
                multiplier[i] = new
    return QualityModel(ratio.astype(np.float32), (weights * ratio).astype(np.float32), bias)


def fit_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                max_documents: int = 10_000) -> QualityModel:
    """Learn ``labels`` (``doc_id``, ``quality`` 0 or 1) from up to
    ``max_documents`` labelled documents, taken in hash order.  If they hold
    only one class, every text scores that class; without any, 0.5."""
    labels = labels.select(F.col("doc_id").cast("long"), F.col("quality").cast("int").alias("label")).dropna()
    good, rows = sample_features(id_and_text(docs, id_col, text_col), sampled(labels.distinct(), max_documents), ngram_slots)
    if len(set(good)) < 2:
        only = 0.0 if not len(good) else 20.0 * (2 * good[0] - 1)
        return QualityModel(np.zeros(SLOTS, np.float32), np.zeros(SLOTS, np.float32), only)
    model = fit_hinge(rows, good, log_count_ratio(rows, good))
    # Logistic regression of the labels on the margin, by Newton's method.
    margins = np.column_stack([model.margins(rows), np.ones(len(rows))])
    line = np.array([1.0, 0.0])
    for _ in range(20):
        p = sigmoid(margins @ line)
        curve = (margins * (p * (1 - p))[:, None]).T @ margins + 1e-2 * np.eye(2)
        line = line - np.linalg.solve(curve, margins.T @ (p - good) + 1e-2 * (line - [1, 0]))
    model.slope, model.offset = map(float, line)
    return model


def quality_scores(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", folds: int = 5,
                   fold: int = 0, threshold: float = 0.3, **limits) -> DataFrame:
    """Per row of ``docs``: ``doc_id``, ``held_out``, ``score`` (0 to 1) and
    ``predicted`` (1 from ``threshold`` on).

    Documents whose id's CRC-32 leaves ``fold`` when divided by ``folds`` are
    held out: the model learns from none of them.  A null or empty text is
    scored by the bias alone; rows may repeat or lack an id; only the text
    counts, whatever other columns there are.
    """
    held = held_out(F.col("doc_id"), folds, fold)
    model = fit_quality(id_and_text(docs, id_col, text_col), labels.filter(~held), **limits)
    return scored(docs, model, held, id_col, text_col, threshold)
