"""Similarity joins of made-up texts against all pairs."""

import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from planprep.llm.minhash_dedup import in_blocks, near_duplicates, sketch, spanning_links


def word_sets(rows, words):
    found = []
    for doc, text in rows:
        tokens = re.findall("[^\x20\x09-\x0D]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
        size = min(words, len(tokens)) or 1
        found.append((doc, {tuple(tokens[i:i + size]) for i in range(len(tokens) - size + 1)} - {()}))
    return found


def by_hand(rows, words, percent):
    """Every pair compared."""
    sets = word_sets(rows, words)
    root = list(range(len(sets)))

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for i, (_, a) in enumerate(sets):
        for j, (_, b) in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= percent * len(a | b):
                root[find(i)] = find(j)
    names = {}
    for i, (doc, _) in enumerate(sets):
        if doc is not None:
            names[find(i)] = min(doc, names.get(find(i), doc))
    return sorted(((doc, len(s), names.get(find(i)), doc == names.get(find(i))) for i, (doc, s) in enumerate(sets)), key=str)


def changed(words, places, name):
    words = list(words)
    for place in places:
        words[place] = f"{name}{place}"
    return " ".join(words)


def made_up():
    """Copies with few and many edits, chains of ever more edits, and texts
    that share one long passage only."""
    rng = random.Random(8)
    base = [f"w{rng.randrange(900)}" for _ in range(150)]
    texts = [" ".join(base)] + [changed(base, rng.sample(range(150), i % 5), f"e{i}x") for i in range(260)]
    for start in range(6):
        words = [f"c{start}y{rng.randrange(500)}" for _ in range(120)]
        for step in range(12):
            texts.append(" ".join(words))
            words[step * 9] = "changed"
    texts += [" ".join(base[:90] + [f"own{i}z{k}" for k in range(60)]) for i in range(60)]
    texts += [" ".join(rng.choice("abcdefg") for _ in range(rng.randrange(1, 9))) for _ in range(80)]
    rng.shuffle(texts)
    return list(enumerate(texts))


@pytest.mark.parametrize("words, percent", [(3, 85), (5, 80)])
def test_components_equal_those_of_all_pairs(spark, words, percent):
    rows = made_up()
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = near_duplicates(docs, words=words, similarity=percent / 100)
    assert sorted(map(tuple, found.collect()), key=str) == by_hand(rows, words, percent)


def test_odd_rows(odd_docs, odd_texts):
    found = near_duplicates(odd_docs, words=3, similarity=0.85).collect()
    assert sorted(map(tuple, found), key=str) == by_hand(odd_texts, 3, 85)


def test_empty_table(spark):
    assert near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_spanning_links_connect_what_all_pairs_connect():
    rng = np.random.default_rng(4)
    for _ in range(40):
        points = np.sort(rng.random(80) * rng.choice([3, 12, 40]))
        links = spanning_links(rng.permutation(80), lambda i: abs(points - points[i]), 0.3)
        group = list(range(80))
        for a, b in links:
            assert abs(points[a] - points[b]) <= 0.3
            group = [group[a] if g == group[b] else g for g in group]
        steps = np.diff(points) <= 0.3
        assert [group[i] == group[i + 1] for i in range(79)] == steps.tolist()


def test_sketches_estimate_similarity():
    rng = np.random.default_rng(2)
    for shared in (0, 20, 300):
        pool = rng.integers(0, 1 << 63, 400, dtype=np.uint64)
        a, b = np.sort(pool[:350]), np.sort(np.concatenate([pool[:shared], pool[350:]]))
        same = len(np.intersect1d(a, b)) / len(np.union1d(a, b))
        agree = 1 - np.bitwise_count(sketch(a) ^ sketch(b)).sum() / 256
        assert abs(agree - (1 + same) / 2) < 0.12


def test_every_two_rows_of_a_split_group_share_a_block(spark):
    rows = spark.createDataFrame([(g, bytes([g, i]), n) for g, n in ((1, 3), (2, 40)) for i in range(n)], "root long, set binary, n long")
    blocks = {}
    for row in in_blocks(rows, "root", F.col("n"), 10).collect():
        blocks.setdefault(tuple(row.block), set()).add(row.set)
    assert [len(b) for key, b in blocks.items() if key[0] == 1] == [3]
    big = [b for key, b in blocks.items() if key[0] == 2]
    assert len(big) == 6 and max(map(len, big)) < 40
    assert all(any({bytes([2, i]), bytes([2, j])} <= b for b in big) for i in range(40) for j in range(i))
