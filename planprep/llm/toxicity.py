"""Toxic text, learned from confirmed examples and unlabelled text only.

The classifier minimises the non-negative positive-unlabelled risk.  With the
share of toxic text (the class prior) known, the loss on clean text is the loss
of unlabelled text as clean, less what its toxic part adds; where the estimate
turns negative, the model has begun to fit the noise, and the step is reversed.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from planprep.llm.common import id_and_text, keep_rows
from planprep.llm.linear_text import held_out, sample_features, sampled, scored, sigmoid, token_hashes


def distinct_words(text: str) -> np.ndarray:
    return np.unique(token_hashes(text.encode().lower()))


@dataclass
class ToxicWords:
    """Weights of single words (by hash, in order) and a bias."""

    words: np.ndarray
    weights: np.ndarray
    bias: float

    def __call__(self, texts) -> np.ndarray:
        margins = []
        for text in texts:
            found = distinct_words(text)
            at = np.searchsorted(self.words, found)
            at[at == len(self.words)] = 0
            margins.append(self.weights[at[self.words[at] == found]].sum() if len(self.words) else 0.0)
        return sigmoid(np.array(margins, float) + self.bias)


def telling_words(toxic: list[np.ndarray], unlabelled: list[np.ndarray]) -> np.ndarray:
    """All words of three or more toxic documents that are at least half as
    frequent again there as among the unlabelled ones."""
    words, counts = np.unique(np.concatenate(toxic), return_counts=True)
    others = np.concatenate(unlabelled)
    elsewhere = np.bincount(np.searchsorted(words, others[np.isin(others, words)]), minlength=len(words))
    return words[(counts > 2) & (counts / len(toxic) > 1.5 * elsewhere / len(unlabelled))]


class Indicators:
    """Which of the telling words each document has, as pairs of document and
    word, so that memory grows with the words found and not with the vocabulary."""

    def __init__(self, telling: np.ndarray, rows: list[np.ndarray]):
        found = [np.flatnonzero(np.isin(telling, row)) for row in rows]
        self.word = np.concatenate(found)
        self.row = np.repeat(np.arange(len(rows)), [len(f) for f in found])
        self.rows, self.words = len(rows), len(telling)

    def __matmul__(self, weights: np.ndarray) -> np.ndarray:
        """The sum of the weights of each document's words."""
        return np.bincount(self.row, weights[self.word], self.rows)

    def by_word(self, values: np.ndarray) -> np.ndarray:
        """The sum of the documents' values over those that have each word."""
        return np.bincount(self.word, values[self.row], self.words)


def risk_and_slope(weights: np.ndarray, toxic: Indicators, unlabelled: Indicators,
                   prior: float) -> tuple[float, float, np.ndarray]:
    """The loss on toxic text, the estimated loss on clean text, and the slope to
    follow.  ``weights`` ends with the bias.  It is the slope of the sum of both;
    where the clean loss is below zero, it leads that back up instead."""
    p, u = toxic @ weights[:-1] + weights[-1], unlabelled @ weights[:-1] + weights[-1]
    toxic_risk = prior * np.logaddexp(0, -p).mean()
    clean_risk = np.logaddexp(0, u).mean() - prior * np.logaddexp(0, p).mean()
    slope_u, slope_p = sigmoid(u) / len(u), -prior * sigmoid(p) / len(p)
    if clean_risk >= 0:
        slope_p = slope_p - prior * sigmoid(-p) / len(p)
    else:
        slope_u, slope_p = -slope_u, -slope_p
    slope = np.append(toxic.by_word(slope_p) + unlabelled.by_word(slope_u), slope_p.sum() + slope_u.sum())
    return toxic_risk, clean_risk, slope


def fit_risk(toxic: Indicators, unlabelled: Indicators, prior: float, steps: int = 300, rate: float = 0.1,
             shrink: float = 3e-5) -> tuple[np.ndarray, float]:
    """Weights and bias with the least non-negative risk, by Adam."""
    weights = np.zeros(toxic.words + 1)
    mean, square = np.zeros_like(weights), np.zeros_like(weights)
    for step in range(1, steps + 1):
        slope = risk_and_slope(weights, toxic, unlabelled, prior)[2]
        slope[:-1] += shrink * weights[:-1]
        mean, square = 0.9 * mean + 0.1 * slope, 0.999 * square + 0.001 * slope ** 2
        weights = weights - rate * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.999 ** step)) + 1e-8)
    # Shift the bias until the mean score of unlabelled text is the prior.
    margins, low, high = unlabelled @ weights[:-1], -50.0, 50.0
    for _ in range(60):
        bias = (low + high) / 2
        low, high = (low, bias) if sigmoid(margins + bias).mean() > prior else (bias, high)
    return weights[:-1], bias


def fit_toxicity(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 max_toxic: int = 4000, max_unlabelled: int = 8000) -> ToxicWords:
    """Learn from up to ``max_toxic`` documents that ``labels`` (``doc_id``,
    ``toxic``) marks 1 and ``max_unlabelled`` of all ``docs``, toxic or not.

    Both samples are taken in hash order.  The prior, the share of toxic text
    among all documents, is taken to be that among the labelled ones.  Without
    toxic examples or any text, every score is 0.
    """
    docs = id_and_text(docs, id_col, text_col)
    labels = labels.select(F.col("doc_id").cast("long"), F.col("toxic").alias("label"))
    prior = labels.agg(F.avg("label")).first()[0] or 0.0
    samples = ((1, sampled(labels.filter("label = 1").select("doc_id").distinct(), max_toxic)),
               (0, sampled(docs.select("doc_id").distinct(), max_unlabelled)))
    toxic, unlabelled = (sample_features(docs, sample.select("doc_id", F.lit(label).alias("label")), distinct_words)[1]
                         for label, sample in samples)
    if not toxic or not unlabelled:
        return ToxicWords(np.zeros(0, np.uint32), np.zeros(0), -500.0)
    telling = telling_words(toxic, unlabelled)
    return ToxicWords(telling, *fit_risk(Indicators(telling, toxic), Indicators(telling, unlabelled), prior))


def toxicity_scores(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", folds: int = 4,
                    fold: int = 2, threshold: float = 0.3, **limits) -> DataFrame:
    """Per row of ``docs``: ``doc_id``, ``held_out``, ``score`` (0 to 1) and
    ``predicted`` (1 from ``threshold`` on).

    Documents whose id's CRC-32 leaves ``fold`` when divided by ``folds`` are
    held out: the model learns from none of them.  Only the words of a text
    count.  A null or empty text gets the score of a text without telling
    words; rows may repeat or lack an id; other columns are ignored.
    """
    learn = ~held_out(F.col("doc_id"), folds, fold)
    known = id_and_text(docs, id_col, text_col).filter(learn)
    model = fit_toxicity(known, labels.filter(learn), **limits)
    return scored(docs, model, ~learn, id_col, text_col, threshold)


def without_toxic(docs: DataFrame, labels: DataFrame, text_col: str = "text", threshold: float = 0.3,
                  **limits) -> DataFrame:
    """The rows of ``docs``, all columns, that score below ``threshold``."""
    model = fit_toxicity(docs, labels, text_col=text_col, **limits)
    return keep_rows(docs, text_col, lambda texts: model(texts) < threshold)
