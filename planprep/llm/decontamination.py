"""Benchmark passages in training documents, found by spaced seeds.

A seed is a mask over neighbouring words: positions marked 1 are hashed
together, the others may hold anything.  Masks of the benchmark's words are
hashed into a table, every position of every document probes it, and each hit
gives an alignment of the item with the document.  Around the hit, the words
are compared one by one, so an item with substituted words is still found and
a chance hit is not.

The benchmark is the query set.  It is taken in blocks of bounded size, each
sent to all tasks, and documents are never shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from planprep.llm.common import id_and_text, keep_rows, mixed

#: Four words each, within a window of five.  Whichever word of the window was
#: replaced, one of these fits the other four.
MASKS = ("1111", "11101", "11011", "10111")
#: Words beside a hit that are compared before the whole item is.
NEAR = 15
#: Alignments that are compared at a time.
ALIGNMENTS = 50_000
#: Most words of benchmark text that are sent to the tasks at once.
BLOCK_WORDS = 1_000_000
MATCH = "doc_id long, item_id long, item_words int, length int, matched int, at int"


def word_hashes(text: str) -> np.ndarray:
    return np.fromiter(map(xxh64_intdigest, text.encode().lower().split()), np.uint64)


def seeds(words: np.ndarray, mask: str) -> np.ndarray:
    """A hash of the marked words at every position where the mask fits."""
    n = max(0, len(words) - len(mask) + 1)
    found = np.zeros(n, np.uint64)
    for i, mark in enumerate(mask):
        if mark == "1":
            found = found * np.uint64(0x9E3779B97F4A7C15) + words[i:i + n]
    return mixed(found)


class SeedIndex:
    """The seeds of a block of benchmark items.

    A document matches an item if they agree, word by word, in at least
    ``share`` of a stretch of ``min_words`` words or of the whole item if it is
    shorter.  Items with fewer than five words match nothing.

    With a ``share`` of 0.8 or more, no match is missed: cut such a stretch into
    pieces of five to nine words, and in one of them at most one word differs,
    so a mask fits there.  In the same way, one piece of 10 to 19 words
    has that share of equal words.  It lies near the hit, which is how chance
    hits of common words are told apart without comparing whole items.
    """

    def __init__(self, items: list[tuple[int | None, str]], min_words: int = 12, share: float = 0.8):
        self.min_words, self.share = max(5, min_words), share
        self.items = [(item, word_hashes(text)) for item, text in items]
        sizes = np.array([len(words) for _, words in self.items])
        #: All items end to end, which item each word is of, and where each starts.
        self.words = np.concatenate([words for _, words in self.items])
        self.owner, self.starts = np.repeat(np.arange(len(sizes)), sizes), np.cumsum(sizes) - sizes
        self.enough = np.ceil(share * np.minimum(sizes, min(10, self.min_words)) - 1e-9)
        self.padded = np.pad(self.words, NEAR + 5)
        self.tables = []
        for mask in MASKS:
            found = seeds(self.words, mask)
            first, last = self.owner[:len(found)], self.owner[len(mask) - 1:]
            place = np.flatnonzero((first == last) & (sizes[first] >= 5))
            place = place[np.argsort(found[place])]
            # Two bits of a hash rule out nearly all positions before the search.
            filled = np.zeros(1 << 22, bool)
            filled[found[place] >> np.uint64(42)] = True
            self.tables.append((filled, found[place], place))

    def hits(self, words: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Places in the items and in ``words`` where a mask finds the same
        words, at most ``ALIGNMENTS`` at a time, however common a seed is."""
        for mask, (filled, table, place) in zip(MASKS, self.tables):
            found = seeds(words, mask)
            at = np.flatnonzero(filled[found >> np.uint64(42)])
            first = np.searchsorted(table, found[at])
            stops = np.cumsum(np.searchsorted(table, found[at], "right") - first)
            for start in range(0, int(stops[-1]) if len(stops) else 0, ALIGNMENTS):
                n = np.arange(start, min(start + ALIGNMENTS, int(stops[-1])))
                hit = np.searchsorted(stops, n, "right")
                before = np.where(hit > 0, stops[hit - 1], 0)
                yield place[first[hit] + n - before], at[hit]

    def matches(self, text: str) -> list[tuple]:
        """Per item found in ``text``: its id and number of words, the length
        and number of equal words of the best stretch, and where that starts."""
        words = word_hashes(text)
        padded = np.pad(words, NEAR + 5, constant_values=1)
        lines = set()
        for place, at in self.hits(words):
            equal = np.zeros(len(at), np.int64)
            for i in range(5, 2 * NEAR + 10):  # from NEAR words before the hit to NEAR + 4 after its start
                equal += self.padded[place + i] == padded[at + i]
            near = equal >= self.enough[self.owner[place]]
            item = self.owner[place[near]]
            lines.update(zip(item.tolist(), (at[near] - place[near] + self.starts[item]).tolist()))
        best: dict[int, tuple] = {}
        for item, shift in lines:
            if (found := self.stretch(self.items[item][1], words, shift)) and found > best.get(item, (0,)):
                best[item] = found
        return [(self.items[i][0], len(self.items[i][1]), length, equal, at)
                for i, (length, equal, at) in sorted(best.items())]

    def stretch(self, item: np.ndarray, words: np.ndarray, shift: int) -> tuple[int, int, int] | None:
        """The longest stretch with enough equal words if item word 0 lies at
        document word ``shift``."""
        start, stop = max(0, shift), min(len(words), shift + len(item))
        equal = np.concatenate([[0], np.cumsum(words[start:stop] == item[start - shift:stop - shift])])
        # Equal words above the share so far: a stretch is good if this doesn't fall.
        above = equal - self.share * np.arange(len(equal)) + 1e-9 * np.arange(len(equal))
        lowest = np.minimum.accumulate(above)
        ends = np.arange(len(above))
        starts = np.searchsorted(-lowest, -above)
        i = int((ends - starts).argmax())
        a, length = int(starts[i]), int(ends[i] - starts[i])
        if length < min(self.min_words, len(item)):
            return None
        same = a + np.flatnonzero(np.diff(equal[a:i + 1]))
        return int(same[-1] - same[0]) + 1, len(same), start + int(same[0])


def indexes(benchmark: DataFrame, id_col: str, text_col: str, **rule) -> Iterator[SeedIndex]:
    """The benchmark's items, in blocks of at most ``BLOCK_WORDS`` words or one item."""
    block, size = [], 0
    for row in benchmark.select(benchmark[id_col].cast("long"), F.coalesce(benchmark[text_col], F.lit(""))) \
            .toLocalIterator():
        words = len(row[1].split())
        if block and size + words > BLOCK_WORDS:
            yield SeedIndex(block, **rule)
            block, size = [], 0
        block.append(tuple(row))
        size += words
    if block:
        yield SeedIndex(block, **rule)


def benchmark_matches(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      item_id_col: str = "item_id", item_text_col: str = "text", **rule) -> DataFrame:
    """One row per document and benchmark item that it holds: ``doc_id``,
    ``item_id``, ``item_words``, and of the longest stretch that agrees its
    ``length``, the words ``matched`` and the word it starts ``at``.

    Words are what white space separates, with A-Z in lower case.  Null and
    empty texts match nothing, repeated rows each give their own matches, rows
    without an id are reported without one, and other columns are ignored.
    """
    spark, found = docs.sparkSession, None
    docs = id_and_text(docs, id_col, text_col)
    for index in indexes(benchmark, item_id_col, item_text_col, **rule):
        sent = spark.sparkContext.broadcast(index)

        def search(batches: Iterator[pd.DataFrame], sent=sent) -> Iterator[pd.DataFrame]:
            for batch in batches:
                rows = [(None if pd.isna(doc) else int(doc), *match)
                        for doc, text in zip(batch["doc_id"], batch["text"]) for match in sent.value.matches(text)]
                yield pd.DataFrame(rows, columns=[c.split()[0] for c in MATCH.split(", ")]) \
                    .astype({"doc_id": "Int64", "item_id": "Int64"})

        part = docs.mapInPandas(search, MATCH)
        found = part if found is None else found.unionAll(part)
    return spark.createDataFrame([], MATCH) if found is None else found


def without_benchmark(docs: DataFrame, benchmark: DataFrame, text_col: str = "text", item_id_col: str = "item_id",
                      item_text_col: str = "text", **rule) -> DataFrame:
    """The rows of ``docs``, all columns, that hold no benchmark item."""
    for index in indexes(benchmark, item_id_col, item_text_col, **rule):
        sent = docs.sparkSession.sparkContext.broadcast(index)
        docs = keep_rows(docs, text_col, lambda texts, sent=sent: [not sent.value.matches(t) for t in texts])
    return docs
