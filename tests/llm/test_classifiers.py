import os
import zlib

import numpy as np
import pytest

from planprep.llm.quality import quality_scores
from planprep.llm.toxicity import Indicators, risk_and_slope, toxicity_scores, without_toxic


@pytest.fixture(scope="module")
def corpus(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    return tuple(spark.read.parquet(f"{folder}/{name}.parquet").cache() for name in ("documents", "labels"))


def measured(scores, labels, column, folds, fold):
    """Share of pairs in the right order, precision and recall, held out."""
    rows = scores.join(labels, "doc_id").filter("held_out").select("doc_id", "score", "predicted", column).collect()
    assert all(zlib.crc32(str(r.doc_id).encode()) % folds == fold for r in rows)
    ones, zeros = ([r.score for r in rows if r[column] == label] for label in (1, 0))
    order = sum((a > b) + (a == b) / 2 for a in ones for b in zeros) / len(ones) / len(zeros)
    right = sum(r.predicted and r[column] for r in rows)
    return order, right / max(1, sum(r.predicted for r in rows)), right / len(ones)


def test_toxicity_on_held_out_documents(corpus):
    order, precision, recall = measured(toxicity_scores(*corpus), corpus[1], "toxic", 4, 2)
    assert order > 0.97 and precision > 0.8 and recall > 0.8, (order, precision, recall)


def test_quality_on_held_out_documents(corpus):
    order, precision, recall = measured(quality_scores(*corpus), corpus[1], "quality", 5, 0)
    assert order > 0.97 and precision > 0.95 and recall > 0.95, (order, precision, recall)


@pytest.mark.parametrize("scores", [toxicity_scores, quality_scores])
def test_odd_rows(spark, odd_docs, odd_texts, scores):
    labels = spark.createDataFrame([(i, i % 2, 1 - i % 2) for i in range(12)] + [(4, None, None)],
                                   "doc_id long, toxic int, quality int")
    for given in (labels, labels.limit(0), labels.filter("toxic = 1"), labels.filter("toxic = 0")):
        rows = scores(odd_docs, given).collect()
        assert len(rows) == len(odd_texts)
        assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.3) for r in rows)
    assert scores(odd_docs.limit(0), labels).count() == 0


def test_toxic_rows_go(spark):
    """Made-up texts in which one invented word marks the toxic ones."""
    rows = [(i, f"some text {i % 13} {'vorpish' if i % 5 == 0 else 'fine'} more {i % 7}", i) for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, extra long")
    labels = spark.createDataFrame([(i, int(i % 5 == 0)) for i in range(200)], "doc_id long, toxic int")
    kept = without_toxic(docs, labels)
    assert {r.doc_id for r in kept.collect()} == {i for i in range(400) if i % 5}
    assert kept.columns == docs.columns


def test_rows_without_text_are_not_toxic(spark, odd_docs, odd_texts):
    labels = spark.createDataFrame([(i, int(i == 9)) for i in range(3, 12)], "doc_id long, toxic int")
    assert without_toxic(odd_docs.filter("text is null or text = ''"), labels).count() == 2
    assert without_toxic(odd_docs.limit(0), labels).count() == 0
    assert without_toxic(odd_docs, labels.limit(0)).count() == len(odd_texts)


@pytest.mark.parametrize("size, turned", [(0.1, False), (30.0, True)])
def test_risk_and_slope_equal_a_plain_calculation(size, turned):
    """Non-negative risk of random indicators; large weights make it overfit."""
    rng = np.random.default_rng(6)
    telling = np.arange(7, dtype=np.uint32)
    toxic, unlabelled = ([telling[rng.random(7) < share] for _ in range(n)] for share, n in ((0.6, 20), (0.2, 50)))
    weights, prior = size * np.append(rng.random(7), -0.5), 0.3

    def plain(w):
        loss = lambda rows, sign: np.mean([np.log1p(np.exp(-sign * (w[r].sum() + w[-1]))) for r in rows])
        return prior * loss(toxic, 1), loss(unlabelled, -1) - prior * loss(toxic, -1)

    parts = Indicators(telling, toxic), Indicators(telling, unlabelled)
    toxic_risk, clean_risk, slope = risk_and_slope(weights, *parts, prior)
    assert np.allclose((toxic_risk, clean_risk), plain(weights)) and (clean_risk < 0) == turned
    followed = (lambda w: -plain(w)[1]) if turned else (lambda w: sum(plain(w)))
    steps = 1e-5 * np.eye(8)
    assert np.allclose(slope, [(followed(weights + d) - followed(weights - d)) / 2e-5 for d in steps], atol=1e-6)
