"""Removal of lines that many documents share.

The hashes of all frequent lines go into shards by hash.  A shard is a minimal
perfect hash over its lines plus compact arrays: a fingerprint, the number of
documents and the last document of each line.  Documents send their lines'
hashes to the shard and probe the arrays; no line text is ever joined.

Shards hold a bounded number of lines, and a shard whose lines are probed very
often is copied so that no task answers more than ``PROBES`` of them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_intdigest

from planprep.llm.common import id_and_text, mixed, stored

SHARD_LINES = 50_000
PROBES = 500_000
LOW64 = (1 << 64) - 1
SHARD = ("shard long, levels array<int>, bits binary, fingerprints binary, last binary, n_docs binary")


class PerfectHash:
    """A minimal perfect hash of distinct pairs of unsigned 64-bit numbers.

    Each level hashes the pairs left over into twice as many bits and keeps
    those that are alone on theirs; a pair's slot is the rank of its bit.
    """

    def __init__(self, levels: np.ndarray, bits: np.ndarray):
        self.levels, self.bits = levels, np.unpackbits(bits, bitorder="little")
        self.rank = np.cumsum(self.bits, dtype=np.int64) - 1

    @staticmethod
    def places(low: np.ndarray, high: np.ndarray, level: int, size: int) -> np.ndarray:
        seed = np.uint64(0x9E3779B97F4A7C15 * (2 * level + 1) & LOW64)
        return (mixed(low ^ seed) ^ mixed(high + seed)) % np.uint64(size)

    @classmethod
    def build(cls, low: np.ndarray, high: np.ndarray) -> PerfectHash:
        levels, parts = [], []
        while len(low):
            size = 16 * (len(low) // 8 + 1)
            at = cls.places(low, high, len(levels), size)
            alone = np.bincount(at.astype(np.int64), minlength=size) == 1
            levels.append(size)
            parts.append(np.packbits(alone, bitorder="little"))
            again = ~alone[at]
            low, high = low[again], high[again]
        return cls(np.array(levels, np.int32), np.concatenate(parts))

    def slots(self, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """The slot of each pair; pairs that were not built in get any slot, or -1."""
        found, start, todo = np.full(len(low), -1), 0, np.arange(len(low))
        for level, size in enumerate(self.levels):
            at = start + self.places(low[todo], high[todo], level, int(size)).astype(np.int64)
            here = self.bits[at] == 1
            found[todo[here]] = self.rank[at[here]]
            todo, start = todo[~here], start + int(size)
        return found


def line_key(line: bytes, min_chars: int) -> int | None:
    """A 128-bit hash of the line as it is compared: without white space at its
    ends and with A-Z in lower case; None if that is shorter than ``min_chars``."""
    key = line.strip().lower()
    if len(key) < min_chars or (not key.isascii() and len(key.decode()) < min_chars):
        return None
    return xxh3_128_intdigest(key)


def line_hashes(docs: DataFrame, min_chars: int) -> DataFrame:
    """``doc_id`` and the two halves of the hash of each of its distinct lines."""
    def hashed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            ids, keys = [], []
            for doc, text in zip(batch["doc_id"], batch["text"]):
                found = {line_key(line, min_chars) for line in text.encode().split(b"\n")} - {None}
                ids += [doc] * len(found)
                keys += found
            data = np.frombuffer(b"".join(k.to_bytes(16, "little") for k in keys), "<i8").reshape(-1, 2)
            yield pd.DataFrame({"doc_id": pd.array(ids, "Int64"), "low": data[:, 0], "high": data[:, 1]})

    return docs.mapInPandas(hashed, "doc_id long, low long, high long")


def build_shard(lines: pd.DataFrame) -> pd.DataFrame:
    low, high = (lines[c].to_numpy(np.int64).view(np.uint64) for c in ("low", "high"))
    index = PerfectHash.build(low, high)
    order = np.argsort(index.slots(low, high))
    return pd.DataFrame([(
        int(lines["shard"].iloc[0]), index.levels, np.packbits(index.bits, bitorder="little").tobytes(),
        high[order].tobytes(), lines["last"].to_numpy(np.int64)[order].tobytes(),
        np.minimum(lines["n_docs"], 2**32 - 1).to_numpy(np.uint32)[order].tobytes())],
        columns=[c.split()[0] for c in SHARD.split(", ")])


def probe_shard(lines: pd.DataFrame, shard: pd.DataFrame) -> pd.DataFrame:
    """The lines that are frequent and not in the last document that has them."""
    found = lines.iloc[:0]
    if len(lines) and len(shard):
        arrays = shard.iloc[0]
        low, high = (lines[c].to_numpy(np.int64).view(np.uint64) for c in ("low", "high"))
        slots = PerfectHash(arrays["levels"], np.frombuffer(arrays["bits"], np.uint8)).slots(low, high)
        hit = (slots >= 0) & (np.frombuffer(arrays["fingerprints"], np.uint64)[slots] == high)
        hit &= np.frombuffer(arrays["last"], np.int64)[slots] != lines["doc_id"].to_numpy(np.int64)
        found = lines[hit]
    return found[["doc_id", "low"]]


def repeated_lines(docs: DataFrame, min_docs: int, min_chars: int) -> DataFrame:
    """``doc_id`` and the list ``drop`` of hashes of the lines it loses."""
    # Rows may repeat an id; a document counts once for each of its lines.
    lines = stored(line_hashes(docs, min_chars).filter("doc_id is not null").distinct(), "line_hashes")
    frequent = stored(lines.groupBy("low", "high").agg(F.count("*").alias("n_docs"), F.max("doc_id").alias("last"))
                      .filter(F.col("n_docs") >= min_docs), "frequent_lines")
    shards = frequent.count() // SHARD_LINES + 1
    shard = F.pmod("high", F.lit(shards)).alias("shard")
    arrays = frequent.select("*", shard).groupBy("shard").applyInPandas(build_shard, SHARD)
    # One small row per shard: how many copies of it answer the probes.
    copies = (lines.groupBy(shard).agg(F.count("*").alias("n"))
              .select("shard", F.ceil(F.col("n") / PROBES).cast("int").alias("copies")))
    probes = (lines.select("*", shard).join(F.broadcast(copies), "shard")
              .withColumn("copy", F.pmod(F.xxhash64("doc_id"), "copies").cast("int")).drop("copies"))
    arrays = (arrays.join(F.broadcast(copies), "shard")
              .withColumn("copy", F.explode(F.sequence(F.lit(0), F.col("copies") - 1))).drop("copies"))
    return (probes.groupBy("shard", "copy").cogroup(arrays.groupBy("shard", "copy"))
            .applyInPandas(probe_shard, "doc_id long, low long")
            .groupBy("doc_id").agg(F.collect_set("low").alias("drop")))


def without_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_docs: int = 3,
                           min_chars: int = 20) -> DataFrame:
    """Per row of ``docs``: ``doc_id``, the ``text`` left, ``n_lines`` before
    and ``n_dropped``.

    Lines compare without white space at their ends and with A-Z in lower
    case.  A line of at least ``min_chars`` characters found in at least
    ``min_docs`` documents stays only in the one with the largest id.  A null
    or empty text is one empty line; rows without an id keep all their lines
    and count for none, and rows that repeat an id count as one document.  Other columns are ignored.
    """
    docs = id_and_text(docs, id_col, text_col)

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for text, drop in zip(batch["text"], batch["drop"]):
                lines = kept = text.split("\n")
                if drop is not None:
                    gone = {int(low) & LOW64 for low in drop}
                    kept = [x for x in lines if (k := line_key(x.encode(), min_chars)) is None or k & LOW64 not in gone]
                rows.append(("\n".join(kept), len(lines), len(lines) - len(kept)))
            out = pd.DataFrame(rows, columns=["text", "n_lines", "n_dropped"])
            yield out.assign(doc_id=batch["doc_id"].astype("Int64").array)

    return (docs.join(repeated_lines(docs, min_docs, min_chars), "doc_id", "left")
            .mapInPandas(cut, "doc_id long, text string, n_lines long, n_dropped long"))
