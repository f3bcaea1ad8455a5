import hashlib
import re
from collections import defaultdict

import pytest
import xxhash

from planprep.llm.components import connected_components
from planprep.llm.exact_dedup import exact_duplicates
from planprep.llm.simhash_dedup import near_duplicates


def given(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, text string")


def exact_by_hand(rows):
    groups = defaultdict(list)
    for doc, text in rows:
        groups[re.sub("[\x20\x09-\x0D]+", " ", text or "")].append(doc)
    found = []
    for text, ids in groups.items():
        keep = min((i for i in ids if i is not None), default=None)
        digest = hashlib.sha256(text.encode()).hexdigest()
        found += [(i, keep, len(ids), i == keep, digest) for i in ids]
    return sorted(found, key=str)


def test_exact_duplicates_of_odd_rows(odd_docs, odd_texts):
    found = sorted(map(tuple, exact_duplicates(odd_docs).collect()), key=str)
    assert found == exact_by_hand(odd_texts)


def test_exact_duplicates_merge_over_many_runs(spark):
    rows = [(i, f"text {i % 70}" + " " * (i % 3)) for i in range(2000, 0, -1)]
    docs = given(spark, rows).repartition(40)
    assert sorted(map(tuple, exact_duplicates(docs).collect()), key=str) == exact_by_hand(rows)


def print_by_hand(text):
    words = re.findall("[^\x20\x09-\x0D]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
    if not words:
        return 0
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def near_by_hand(rows, distance=2):
    prints = {doc: print_by_hand(text) for doc, text in rows}
    root = {doc: doc for doc in prints}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for a in prints:
        for b in prints:
            if a < b and (prints[a] ^ prints[b]).bit_count() <= distance:
                low, high = sorted((find(a), find(b)))
                root[high] = low
    return sorted((doc, f"{p:016x}", find(doc)) for doc, p in prints.items())


def edited(i):
    """Made-up near copies: a long text with one or two words changed."""
    words = [f"w{k * k % 311}" for k in range(400)]
    words[i % 397] = f"edit{i}"
    words[i * 7 % 400] = f"more{i % 5}"
    return " ".join(words)


@pytest.mark.parametrize("distance", [1, 2, 3])
def test_near_duplicates_link_what_brute_force_links(spark, distance):
    rows = [(i, edited(i)) for i in range(300)] + [(1000 + i, f"text {i} of {i % 7} " * (i % 4)) for i in range(60)]
    found = sorted(map(tuple, near_duplicates(given(spark, rows), distance=distance).collect()))
    expected = near_by_hand(rows, distance)
    assert found == expected
    assert 1 < len({row[2] for row in expected}) < len(rows)


def test_near_duplicates_of_odd_rows(odd_docs, odd_texts):
    rows = [r for r in odd_texts if r[0] is not None]
    found = near_duplicates(odd_docs).collect()
    assert sorted(map(tuple, (r for r in found if r.doc_id is not None))) == near_by_hand(rows)
    assert len(found) == len(odd_texts)


@pytest.mark.parametrize("operator", [exact_duplicates, near_duplicates])
def test_empty_table(spark, operator):
    assert operator(given(spark, [])).count() == 0


def test_components_of_chains_and_stars(spark):
    edges = [(i, i + 1) for i in range(60)] + [(100, i) for i in range(101, 160)] + [(5, 5), (-4, -9)]
    found = {r.node: r.root for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {**dict.fromkeys(range(61), 0), **dict.fromkeys(range(100, 160), 100), -4: -9, -9: -9}
