"""Removal of long strings that occur more than once, by prefix-free parsing.

A suffix array would bring equal strings together by sorting every position of
the corpus.  Parsing makes that affordable for repetitive text:

* **Triggers** cut each text into phrases.  Every string of ``length`` bytes
  belongs to the window (half as long) with the smallest rolling hash in it, so
  equal strings always have equal triggers, wherever they start.
* **The dictionary** holds each distinct phrase once: the strings of one
  trigger, with all bytes they cover.  If a phrase occurs twice, so does each
  of its strings, and nothing more needs comparing.
* **Suffixes of the dictionary** are compared only where a trigger has several
  distinct phrases, at the edges of repeats.  There, the strings of each
  phrase are hashed and sorted, each distinct phrase once.

Equality at a fixed length is all that counts, so suffixes are sorted by a
64-bit hash of their first ``length`` bytes, not by their letters.  Work on
exact copies grows with the dictionary, not with the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from planprep.llm.common import id_and_text, mixed, stored

#: Starts of strings that are worked on at a time.
CHUNK = 1 << 18
#: Strings compared in one task, about.
TASK_STRINGS = 1_000_000
BASE = 0x9E3779B97F4A7C15


@lru_cache(maxsize=1)
def tables() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A random number for each byte; powers of the base and their inverses."""
    size = CHUNK + (1 << 16)
    powers, inverses = np.full((2, size), 1, np.uint64)
    powers[1:], inverses[1:] = np.uint64(BASE), np.uint64(pow(BASE, -1, 1 << 64))
    return (np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64),
            np.multiply.accumulate(powers), np.multiply.accumulate(inverses))


class Rolling:
    """Hashes of any stretch of a text of at most ``CHUNK + 65536`` bytes."""

    def __init__(self, text: np.ndarray):
        values, powers, self.inverses = tables()
        self.sums = np.zeros(len(text) + 1, np.uint64)
        np.cumsum(values[text] * powers[:len(text)], out=self.sums[1:])

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mixed((self.sums[ends] - self.sums[starts]) * self.inverses[starts])


def chunks(text: bytes, length: int) -> Iterator[tuple[int, np.ndarray]]:
    """Stretches that together hold every string of ``length`` bytes once."""
    data = np.frombuffer(text, np.uint8)
    for at in range(0, len(data) - length + 1, CHUNK):
        yield at, data[at:at + CHUNK + length - 1]


def phrases(text: bytes, length: int) -> Iterator[tuple[np.ndarray, ...]]:
    """Per phrase: its first string's start, its number of strings, the hash
    of its trigger, its own hash, and whether the trigger repeats within it."""
    window = length // 2
    span = length - window + 1  # windows in a string
    for at, data in chunks(text, length):
        rolling = Rolling(data)
        starts = np.arange(len(data) - window + 1)
        found = rolling.hashes(starts, starts + window)
        # Sliding minimum from running minima of blocks, forwards and backwards.
        blocks = np.full(-(-len(found) // span) * span, np.uint64(2**64 - 1))
        blocks[:len(found)] = found
        blocks = blocks.reshape(-1, span)
        ahead = np.minimum.accumulate(blocks, axis=1).ravel()
        behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
        strings = len(data) - length + 1
        trigger = np.minimum(behind[:strings], ahead[span - 1:span - 1 + strings])
        first = np.flatnonzero(np.concatenate([[True], trigger[1:] != trigger[:-1]]))
        last = np.concatenate([first[1:], [strings]]) - 1
        views = np.lib.stride_tricks.sliding_window_view(found, span)
        own = trigger[first]
        left = first + (views[first] == own[:, None]).argmax(axis=1)
        right = last + span - 1 - (views[last][:, ::-1] == own[:, None]).argmax(axis=1)
        phrase = mixed(rolling.hashes(first, last + length) + (last - first).astype(np.uint64))
        yield at + first, last - first + 1, own, phrase, left != right


def phrase_table(docs: DataFrame, length: int) -> DataFrame:
    names = ["start", "strings", "trigger", "phrase", "again"]

    def parsed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for key, text in zip(batch["key"], batch["text"]):
                for found in phrases(text.encode(), length):
                    columns = [x.view(np.int64) if x.dtype == np.uint64 else x for x in found]
                    yield pd.DataFrame({"key": key, **dict(zip(names, columns))})

    return docs.mapInPandas(merged_frames(parsed), "key long, start long, strings int, trigger long, phrase long, again boolean")


def merged_frames(source, rows: int = 20_000):
    """``source`` with its many small frames joined to larger ones."""
    def joined(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, size = [], 0
        for frame in source(batches):
            held.append(frame)
            size += len(frame)
            if size >= rows:
                yield pd.concat(held, ignore_index=True)
                held, size = [], 0
        if held:
            yield pd.concat(held, ignore_index=True)

    return joined


def open_phrases(dictionary: DataFrame) -> DataFrame:
    """The distinct phrases whose strings must be compared: those of triggers
    with several phrases, or with a trigger that repeats.  ``parts`` says over
    how many tasks a trigger's strings are spread."""
    counts = (dictionary.groupBy("trigger").agg(F.count("*").alias("phrases"), F.max("again").alias("again"))
              .filter("phrases > 1 or again")
              .select("trigger", F.ceil(F.col("phrases") * 200 / TASK_STRINGS).cast("int").alias("parts")))
    return dictionary.join(counts, "trigger").select(
        "trigger", "parts", "at.key", "at.start", "at.strings", (F.col("n") == 1).alias("asks"))


def string_hashes(docs: DataFrame, wanted: DataFrame, length: int) -> DataFrame:
    """The hashes of all strings of the ``wanted`` phrases, a row per phrase
    and part: ``starts`` and ``hashes`` as packed arrays."""
    groups = wanted.count() * 100 // TASK_STRINGS + 1
    lists = wanted.groupBy("key").agg(F.collect_list(F.struct(
        "start", "strings", F.pmod("trigger", F.lit(groups)).alias("group"), "parts", "asks")).alias("phrases"))

    def hashed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for key, text, found in zip(batch["key"], batch["text"], batch["phrases"]):
                data, rows = np.frombuffer(text.encode(), np.uint8), []
                for p in found:
                    first = np.arange(p["strings"])
                    hashes = Rolling(data[p["start"]:p["start"] + p["strings"] + length - 1]).hashes(first, first + length)
                    part = hashes % np.uint64(p["parts"])
                    for i in np.unique(part):
                        rows.append((p["group"], int(i), key, p["asks"],
                                     (p["start"] + first[part == i]).tobytes() if p["parts"] > 1 else
                                     np.int64(p["start"]).tobytes(), hashes[part == i].tobytes()))
                yield pd.DataFrame(rows, columns=["group", "part", "key", "asks", "starts", "hashes"])

    return docs.join(lists, "key").mapInPandas(
        merged_frames(hashed, 2000), "group long, part int, key long, asks boolean, starts binary, hashes binary")


def covered(length: int):
    """Finds the stretches covered by strings that occur twice in a group."""
    def search(rows: pd.DataFrame) -> pd.DataFrame:
        hashes = [np.frombuffer(h, np.uint64) for h in rows["hashes"]]
        every = np.sort(np.concatenate(hashes))
        twice = np.unique(every[1:][every[1:] == every[:-1]])
        found = []
        for key, asks, starts, own in zip(rows["key"], rows["asks"], rows["starts"], hashes):
            if not asks or not len(twice):
                continue
            at = np.searchsorted(twice, own)
            at[at == len(twice)] = 0
            starts = np.frombuffer(starts, np.int64)
            starts = (starts if len(starts) == len(own) else starts[0] + np.arange(len(own)))[twice[at] == own]
            if len(starts):
                breaks = np.flatnonzero(np.diff(starts) > length)
                firsts = starts[np.concatenate([[0], breaks + 1])]
                lasts = starts[np.concatenate([breaks, [len(starts) - 1]])]
                found += [(key, int(a), int(b) + length) for a, b in zip(firsts, lasts)]
        return pd.DataFrame(found, columns=["key", "first", "stop"])

    return search


def without_repeated_strings(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                             length: int = 400) -> DataFrame:
    """Per row of ``docs``: ``doc_id``, the bytes ``kept`` of its text, and
    ``n_bytes``, ``n_removed`` and ``n_spans`` (removed stretches).

    A byte goes if any string of ``length`` bytes (at most 65,536) that covers
    it also starts elsewhere in the corpus, in the same document included.
    Texts are UTF-8 and matches never cross documents.  Null and short texts
    stay as they are.  A repeated row counts as another occurrence.  Ids must
    tell different texts apart; rows without one are told apart by their text.
    Other columns are ignored.
    """
    docs = id_and_text(docs, id_col, text_col).withColumn("key", F.coalesce("doc_id", F.xxhash64("text")))
    table = stored(phrase_table(docs.select("key", "text"), length), "phrases")
    dictionary = table.groupBy("trigger", "phrase").agg(
        F.count("*").alias("n"), F.max("again").alias("again"), F.min(F.struct("key", "start", "strings")).alias("at"))
    dictionary = stored(dictionary, "phrase_dictionary")
    repeated = dictionary.filter("n > 1").select("trigger", "phrase")
    whole = (table.join(repeated, ["trigger", "phrase"], "left_semi")
             .select("key", F.col("start").alias("first"), (F.col("start") + F.col("strings") + (length - 1)).alias("stop")))
    wanted = stored(open_phrases(dictionary), "open_phrases")
    # The same columns as in the last join, so that Spark shuffles the texts once.
    edges = (string_hashes(docs, wanted, length).groupBy("group", "part")
             .applyInPandas(covered(length), "key long, first long, stop long"))
    spans = whole.unionAll(edges).groupBy("key").agg(F.sort_array(F.collect_list(F.struct("first", "stop"))).alias("spans"))

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for text, spans in zip(batch["text"], batch["spans"]):
                data, kept, at, removed = text.encode(), [], 0, 0
                for span in [] if spans is None else spans:
                    if span["first"] > at or not removed:
                        kept.append(data[at:span["first"]])
                        removed += 1
                    at = max(at, span["stop"])
                kept = b"".join([*kept, data[at:]])
                rows.append((kept, len(data), len(data) - len(kept), removed))
            out = pd.DataFrame(rows, columns=["kept", "n_bytes", "n_removed", "n_spans"])
            yield out.assign(doc_id=batch["doc_id"].astype("Int64").array)

    return docs.join(spans, "key", "left").drop("key").mapInPandas(
        cut, "doc_id long, kept binary, n_bytes long, n_removed long, n_spans long")
