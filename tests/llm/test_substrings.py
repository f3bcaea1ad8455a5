import random
from collections import Counter

import pytest

from planprep.llm.substring_dedup import without_repeated_strings


def by_hand(rows, length):
    texts = [(doc, (text or "").encode()) for doc, text in rows]
    seen = Counter(t[i:i + length] for _, t in texts for i in range(len(t) - length + 1))
    found = []
    for doc, text in texts:
        gone = bytearray(len(text))
        for i in range(len(text) - length + 1):
            if seen[text[i:i + length]] > 1:
                gone[i:i + length] = b"\1" * length
        spans = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        found.append((doc, bytes(b for b, g in zip(text, gone) if not g), len(text), sum(gone), spans))
    return sorted(found, key=str)


def answer(docs, length):
    return sorted(((r.doc_id, bytes(r.kept), r.n_bytes, r.n_removed, r.n_spans)
                   for r in without_repeated_strings(docs, length=length).collect()), key=str)


@pytest.mark.parametrize("length", [20, 51])
def test_equals_brute_force(spark, length):
    rng = random.Random(length)
    passages = ["".join(rng.choices("abcdé ", k=rng.randrange(15, 140))) for _ in range(25)]
    passages += ["a" * 90, "ab" * 60, "abcdefghij" * 9, "x" * 20, "x" * 21]
    rows = []
    for doc in range(300):
        parts = [rng.choice([rng.choice(passages), "".join(rng.choices("abcdefgh", k=rng.randrange(60)))])
                 for _ in range(rng.randrange(6))]
        rows.append((doc, "".join(p[rng.randrange(9):] for p in parts)))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    expected = by_hand(rows, length)
    assert sum(r[4] for r in expected) > 100
    assert answer(docs, length) == expected


def test_odd_rows(odd_docs, odd_texts):
    assert answer(odd_docs, 400) == by_hand(odd_texts, 400)
    assert answer(odd_docs.limit(0), 400) == []


def test_long_texts_are_cut_in_chunks(spark):
    rng = random.Random(9)
    text = "".join(rng.choices("abcdefghijklmnop", k=300_000))
    rows = [(1, text), (2, text[150_000:290_000] + "z" * 500), (3, "y" + text[262_000:262_300])]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert answer(docs, 64) == by_hand(rows, 64)
