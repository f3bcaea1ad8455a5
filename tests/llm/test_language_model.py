import re
from collections import Counter
from math import log10

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from planprep.llm.language_model import Block, language_model_scores, packed, planes, unpacked, unplaned


def by_hand(rows, failure=0.7):
    """The same model with dictionaries, one token at a time."""
    texts = [(doc, [*re.findall("[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or "")), None])
             for doc, t in rows]
    learned = [words for doc, words in texts if doc is None or doc % 3]
    count = Counter(w for words in learned for w in words)
    pairs = Counter(p for words in learned for p in zip(["START", *words], words))
    triples = Counter(t for words in learned for t in zip(["START", *words], words, words[1:]))
    n, v = count.total(), len(count)
    once, twice = (sum(c == k for c in count.values()) for k in (1, 2))
    discount = min(0.9, max(0.1, once / max(1, once + 2 * twice)))

    def probability(state, word):
        if not state:
            return (count[word] - discount) / n if count[word] else discount * v / n
        less = probability(state[1:], word)
        if len(state) == 2:
            seen, arc = pairs[state], triples[*state, word]
        else:
            seen, arc = count[None if state == ("START",) else state[0]], pairs[*state, word]
        return (1 - failure) * arc / seen + failure * less if seen else less

    def states(words):
        return [("START",), *zip(["START", *words], words[:-1])]

    for state in [("START",), *((w,) for w in count), *list(pairs)[:300]]:
        if state[-1] is not None:  # a distribution over known words and one for the rest
            assert sum(probability(state, w) for w in [*count, "unseen"]) == pytest.approx(1)
    return {doc: (doc is not None and doc % 3 == 0, len(words), sum(count[w] > 0 for w in words), n,
                  pytest.approx(sum(log10((count[w] + 1) / (n + v + 1)) for w in words)),
                  pytest.approx(sum(log10(probability(s, w)) for s, w in zip(states(words), words))))
            for doc, words in texts}


def answer(docs):
    return {row[0]: tuple(row)[1:] for row in language_model_scores(docs, F.col("doc_id") % 3 == 0).collect()}


def test_scores_equal_a_walk_through_the_automaton(spark, monkeypatch):
    monkeypatch.setattr("planprep.llm.language_model.BLOCK_BYTES", 2000)
    monkeypatch.setattr("planprep.llm.language_model.SHARD_NGRAMS", 300)
    rows = [(i, " ".join(f"{'W' if k % 3 else 'w'}{(i * k) % (7 + i % 40)}" for k in range(i % 50))) for i in range(400)]
    assert answer(spark.createDataFrame(rows, "doc_id long, text string")) == by_hand(rows)


def test_the_word_before_last_counts(spark):
    # Both pairs "b c" and "b d" are equally frequent; only the word before tells them apart.
    rows = [(1, "a b c"), (2, "x b d"), (3, "a b c"), (6, "a b d")]
    scores = answer(spark.createDataFrame(rows, "doc_id long, text string"))
    assert scores[3][-1] > scores[6][-1] + 0.1


def test_odd_rows(spark, odd_docs, odd_texts):
    assert answer(odd_docs) == by_hand(odd_texts)
    assert answer(odd_docs.limit(0)) == {}
    assert all(row[3] == 0 for row in answer(odd_docs.filter("doc_id % 3 = 0")).values())


@pytest.mark.parametrize("shards", [1, 3, 125, 70_000, 25_000_000])
def test_every_ngram_has_one_shard_however_many_there_are(shards):
    # Two blocks share words made up for the test; a shared n-gram must meet in one shard.
    blocks = [Block(pd.Series([" ".join(f"w{i}" for i in range(a, a + 900)), ""]), shards) for a in (0, 300)]
    owners = []
    for block in blocks:
        sizes = [b - a for a, b in block.edges]
        assert min(sizes) > 0 and sum(sizes) == len(block.distinct) and block.shards.max() < shards
        owners.append(dict(zip(block.distinct.tolist(), np.repeat(block.shards, sizes).tolist())))
    shared = owners[0].keys() & owners[1].keys()
    assert len(shared) > 1000 and all(owners[0][k] == owners[1][k] for k in shared)


@pytest.mark.parametrize("values", [[], [0], [0] * 9, [5, 0, 2**63 - 1], list(range(1000))])
def test_planes_round_trip(values):
    assert unplaned(planes(np.array(values, np.int64))).tolist() == values
    keys = np.cumsum(np.array(values[:100], np.uint64) * np.uint64(2**50), dtype=np.uint64) if len(values) > 9 else np.array(values, np.uint64)
    keys.sort()
    assert unpacked(packed(keys)).tolist() == keys.tolist()
