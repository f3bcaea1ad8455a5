import random
import re
from collections import defaultdict

import numpy as np

from planprep.llm.line_dedup import PerfectHash, without_repeated_lines


def by_hand(rows):
    def key(line):
        return re.sub("[A-Z]", lambda m: m[0].lower(), line.strip(" \t\n\v\f\r"))

    holders = defaultdict(set)
    for doc, text in rows:
        if doc is not None:
            for line in (text or "").split("\n"):
                holders[key(line)].add(doc)
    found = []
    for doc, text in rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if doc is None or len(key(x)) < 20 or len(holders[key(x)]) < 3
                or max(holders[key(x)]) == doc]
        found.append((doc, "\n".join(kept), len(lines), len(lines) - len(kept)))
    return sorted(found, key=str)


def test_perfect_hash_is_minimal():
    rng = np.random.default_rng(1)
    low, high = rng.integers(0, 2**63, (2, 20_000)).astype(np.uint64)
    low[:50] = low[50:100]  # half of the pair may repeat
    index = PerfectHash.build(low, high)
    assert sorted(index.slots(low, high)) == list(range(20_000))


def test_lines_of_many_documents_stay_in_the_last(spark):
    rng = random.Random(5)
    lines = [f"{'Shared' if i % 2 else 'ÉÄ common'} line number {i}" for i in range(40)] + ["short", "", "é" * 19, "é" * 20]
    rows = [(i, "\n".join(rng.choice(["", " ", "\t"]) + rng.choice([str, str.upper])(rng.choice(lines)) + "\r"
                          for _ in range(rng.randrange(12)))) for i in range(300)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert sorted(map(tuple, without_repeated_lines(docs).collect()), key=str) == by_hand(rows)


def test_a_document_in_two_rows_counts_once(spark):
    shared, other = "a line that documents share", "another line of several documents"
    rows = [(1, shared), (2, shared), (2, shared), (3, other), (4, other), (5, other + "\nend"), (5, other)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    found = sorted(map(tuple, without_repeated_lines(docs).collect()), key=str)
    assert found == by_hand(rows)
    assert (1, shared, 1, 0) in found and (3, "", 1, 1) in found


def test_odd_rows(odd_docs, odd_texts):
    found = without_repeated_lines(odd_docs, min_docs=2)
    assert found.count() == len(odd_texts)
    assert sorted(map(tuple, without_repeated_lines(odd_docs).collect()), key=str) == by_hand(odd_texts)
    assert without_repeated_lines(odd_docs.limit(0)).count() == 0
