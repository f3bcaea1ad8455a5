import random
import time
from itertools import combinations

import pytest

from planprep.llm.decontamination import SeedIndex, benchmark_matches, without_benchmark


def words(rng, n):
    return ["".join(rng.choices("abcdefghij", k=5)) for _ in range(n)]


@pytest.fixture(scope="module")
def planted(spark):
    """Made-up items, and documents that hold them whole, edited or in part."""
    rng = random.Random(11)
    items = [words(rng, n) for n in (12, 15, 30, 60, 25, 8, 3, 0)]
    docs, holds = [], {}
    for doc in range(200):
        text = words(rng, rng.randrange(0, 300))
        item = list(items[doc % 6])
        if doc % 4 == 0:
            holds[doc] = doc % 6
            for at in rng.sample(range(len(item)), len(item) // 6):
                item[at] = "changed"
        elif doc % 4 == 1:
            item = item[:4]  # too short to count
        else:
            item = []
        at = rng.randrange(len(text) + 1)
        docs.append((doc, " ".join(text[:at]) + "\n" + " ".join(item).upper() + "\t" + " ".join(text[at:])))
    return (spark.createDataFrame(docs, "doc_id long, text string"),
            spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(items)] + [(99, None)],
                                  "item_id long, text string"), holds)


def test_edited_passages_are_found_and_clean_documents_left(planted):
    docs, items, holds = planted
    found = benchmark_matches(docs, items).collect()
    assert {r.doc_id: r.item_id for r in found} == holds
    assert all(r.matched >= 0.8 * r.length for r in found)
    assert {r.doc_id for r in without_benchmark(docs, items).collect()} == set(range(200)) - holds.keys()


def test_part_of_a_long_item_counts(spark, planted):
    _, items, _ = planted
    part = items.filter("item_id = 3").first().text.split()[20:40]
    docs = spark.createDataFrame([(1, "before it " + " ".join(part) + " after it")], "doc_id long, text string")
    row = benchmark_matches(docs, items).first()
    assert (row.item_id, row.matched, row.at) == (3, 20, 2)


def test_odd_rows(odd_docs, planted):
    _, items, _ = planted
    assert benchmark_matches(odd_docs, items).count() == 0
    own = benchmark_matches(odd_docs, odd_docs, item_id_col="doc_id")
    assert {(r.doc_id, r.item_id) for r in own.collect()} >= {(12, 12), (13, 12)}
    assert benchmark_matches(odd_docs, items.limit(0)).count() == 0
    assert without_benchmark(odd_docs, items).count() == odd_docs.count()
    assert without_benchmark(odd_docs, items).columns == odd_docs.columns


@pytest.mark.parametrize("length", [5, 6, 7, 9, 10, 11, 12, 14, 15, 16])
def test_no_pattern_of_replaced_words_is_missed(length):
    item = words(random.Random(length), length)
    index = SeedIndex([(1, " ".join(item))])
    for replaced in combinations(range(length), length // 5):
        text = " ".join("changed" if i in replaced else w for i, w in enumerate(item))
        assert index.matches(f"some words before {text} and after"), replaced


def matches_of_all_alignments(items, text, min_words=12):
    """The numbers of the items that agree in enough words of a long enough
    stretch, by trying every stretch of every alignment."""
    found = set()
    for n, item in enumerate(items):
        least = min(min_words, len(item))
        for shift in range(-len(item), len(text)) if least >= 5 else ():
            start, stop = max(0, shift), min(len(text), shift + len(item))
            same = [text[i] == item[i - shift] for i in range(start, stop)]
            if any(5 * sum(same[a:b]) >= 4 * (b - a) for a in range(len(same)) for b in range(a + least, len(same) + 1)):
                found.add(n)
    return found


@pytest.mark.parametrize("seed", range(6))
def test_equals_a_search_of_all_alignments(seed):
    rng = random.Random(seed)
    items = [rng.choices("abc" if seed % 2 else "abcdefgh", k=rng.choice([0, 1, 4, 5, 6, 8, 11, 12, 17, 26]))
             for _ in range(25)]
    index = SeedIndex([(n, " ".join(item)) for n, item in enumerate(items)])
    for _ in range(12):
        text = rng.choices("abcdefgh", k=rng.randrange(25))
        for item in rng.sample(items, 2):
            text += [rng.choice("abcdefgh") if rng.random() < 0.2 else w for w in item]
        assert {m[0] for m in index.matches(" ".join(text))} == matches_of_all_alignments(items, text)


def test_a_phrase_that_all_items_share_costs_little():
    rng = random.Random(8)
    phrase = "which of the following is"
    index = SeedIndex([(n, f"{phrase} {' '.join(words(rng, 12))}") for n in range(20_000)])
    began = time.monotonic()
    assert index.matches(f"some text before {phrase} another thing " * 20) == []
    assert time.monotonic() - began < 10
