"""Scores of texts under an n-gram model learned from the corpus itself.

The model is a weighted backoff automaton.  A state is the last two words read
(the start of a text counts as one).  It has an arc for every word seen after
them, and a failure arc to the state of the last word alone.  That one fails to
the root, which knows all words and gives unseen ones the mass that absolute
discounting sets aside.  Reading a text from left to right carries the state
and adds up log-probabilities.

The arcs of a large corpus fit no machine, so each block of documents gets just
its own.  Blocks send the hashes of their distinct words, pairs and triples,
with the counts of their training documents, to shards by hash; shards add up
and answer each block.  A very frequent word is one entry per block.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from planprep.llm.common import id_and_text, mixed

#: About how much text a block holds, and how many n-grams a shard gets.
BLOCK_BYTES = 10_000_000
SHARD_NGRAMS = 4_000_000
#: Hashes that stand for the end and the start of a text.
END, START = np.uint64(1), np.uint64(2)
SCORES = ("doc_id long, held_out boolean, n_tokens long, n_known long, base_score double, score double")


def tokens(text: str) -> np.ndarray:
    """Hashes of the text's words, A-Z in lower case, and of its end."""
    words = text.encode().lower().split()
    return np.append(np.fromiter(map(xxh64_intdigest, words), np.uint64, len(words)), END)


@dataclass
class Totals:
    """Of the training documents: tokens, distinct tokens, and how many of
    those occur once and twice."""

    tokens: int
    distinct: int
    once: int
    twice: int

    @property
    def discount(self) -> float:
        return min(0.9, max(0.1, self.once / max(1, self.once + 2 * self.twice)))


def corpus_totals(docs: DataFrame, shards: int) -> Totals:
    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                words, n = np.unique(mixed(np.concatenate([tokens(t) for t in batch["text"]])), return_counts=True)
                found, edges = stretches(words, 64, shards)
                yield pd.DataFrame({"shard": found, "keys": [packed(words[a:b]) for a, b in edges],
                                    "counts": [planes(n[a:b]) for a, b in edges]})

    def totals(rows: pd.DataFrame) -> pd.DataFrame:
        _, at = np.unique(np.concatenate([unpacked(k) for k in rows["keys"]]), return_inverse=True)
        n = np.bincount(at, np.concatenate([unplaned(c) for c in rows["counts"]])).astype(np.int64)
        return pd.DataFrame([(n.sum(), len(n), (n == 1).sum(), (n == 2).sum())], columns=["tokens", "distinct", "once", "twice"])

    words = docs.filter("not held_out").select("text").mapInPandas(counted, "shard long, keys binary, counts binary")
    row = (words.groupBy("shard").applyInPandas(totals, "tokens long, distinct long, once long, twice long")
           .groupBy().sum().first())
    return Totals(*[n or 0 for n in row])


def stretches(keys: np.ndarray, bits: int, shards: int) -> tuple[np.ndarray, list[tuple[int, int]]]:
    """The shards that own ascending ``keys`` of so many bits, and from where to
    where each one's keys go.  Shards that own none of them cost nothing."""
    stretch = np.uint64(min(2**bits // shards, 2**64 - 1))
    owner = np.minimum(keys // stretch, np.uint64(shards - 1)).astype(np.int64)
    edges = np.concatenate([[0], np.flatnonzero(np.diff(owner)) + 1, [len(keys)]]) if len(keys) else np.zeros(1, int)
    return owner[edges[:-1]], list(zip(edges[:-1].tolist(), edges[1:].tolist()))


def distinct_and_places(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct values in order, and the place of each value among them.
    Like ``np.unique``, in about half the memory; sorts ``values`` in place."""
    order = np.argsort(values).astype(np.uint32 if len(values) < 2**32 else np.uint64)
    values.sort()
    new = np.append(True, values[1:] != values[:-1])[:len(values)]
    at = np.empty_like(order)
    at[order] = np.cumsum(new, dtype=order.dtype) - order.dtype.type(1)
    return values[new], at


class Block:
    """The tokens of a block of documents, and its distinct n-grams.

    N-grams are sorted by hash and each shard owns a stretch of hashes, so a
    block can tell from the order alone which answer belongs to which n-gram.
    """

    def __init__(self, texts: pd.Series, shards: int):
        found = [tokens(t) for t in texts]
        self.ends = np.cumsum([len(f) for f in found])
        words = np.concatenate(found)
        before = np.concatenate([[START], words[:-1]])
        self.starts = np.concatenate([[0], self.ends[:-1]])
        before[self.starts] = START
        pairs = mixed(mixed(before) * np.uint64(3) + words)
        # The first word of a text follows nothing but the start, so it ends no triple.
        self.third = np.delete(np.arange(len(words)), self.starts)
        triples = mixed(pairs[self.third - 1] * np.uint64(5) + words[self.third])
        ngrams = np.concatenate([mixed(words), pairs, triples])
        del found, words, before, pairs, triples
        # 47 bits within a shard are enough: one n-gram in some 50 million shares
        # its hash there with another.  Shorter hashes shuffle less.
        bits = min(64, 47 + (shards - 1).bit_length())
        ngrams >>= np.uint64(64 - bits)
        self.distinct, self.at = distinct_and_places(ngrams)
        self.shards, self.edges = stretches(self.distinct, bits, shards)

    def counts(self, learn: np.ndarray) -> np.ndarray:
        """How often each n-gram occurs in the documents marked ``learn``."""
        weight = np.repeat(learn, np.diff(self.ends, prepend=0))
        weight = np.concatenate([weight, weight, weight[self.third]])
        return np.bincount(self.at[weight], minlength=len(self.distinct))

    def by_token(self, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Of each token, the counts of the word, pair and triple it ends."""
        n = self.ends[-1]
        triple = np.zeros(n, np.int64)
        triple[self.third] = counts[self.at[2 * n:]]
        return counts[self.at[:n]], counts[self.at[n:2 * n]], triple


def planes(values: np.ndarray) -> bytes:
    """Numbers bit by bit: how many, how many bits, then the lowest bit of all,
    the next one and so on.  High bits are nearly all zero, which Spark's
    compression of shuffles removes."""
    width = int(values.max(initial=0)).bit_length()
    octets = np.ascontiguousarray(values.astype("<u8").view(np.uint8).reshape(-1, 8).T)
    return len(values).to_bytes(4, "little") + bytes([width]) + b"".join(
        np.packbits(octets[bit // 8] >> np.uint8(bit % 8) & np.uint8(1)).tobytes() for bit in range(width))


def unplaned(data: bytes) -> np.ndarray:
    n, width = int.from_bytes(data[:4], "little"), data[4]
    bits = np.frombuffer(data, np.uint8, offset=5).reshape(width, -(-n // 8)) if width else []
    octets = np.zeros((8, n), np.uint8)
    for bit, plane in enumerate(bits):
        octets[bit // 8] |= np.unpackbits(plane, count=n) << np.uint8(bit % 8)
    return np.ascontiguousarray(octets.T).view("<i8").ravel()


def packed(keys: np.ndarray) -> bytes:
    """Ascending numbers as the planes of their differences."""
    return planes(np.diff(keys, prepend=np.uint64(0)))


def unpacked(data: bytes) -> np.ndarray:
    return np.cumsum(unplaned(data).view(np.uint64), dtype=np.uint64)


def add_up(rows: pd.DataFrame) -> pd.DataFrame:
    """Answer every block of a shard with the corpus counts of its n-grams."""
    keys = [unpacked(k) for k in rows["keys"]]
    distinct, at = np.unique(np.concatenate(keys), return_inverse=True)
    counts = np.bincount(at, np.concatenate([unplaned(c) for c in rows["counts"]]), len(distinct)).astype(np.int64)
    answers = np.split(counts[at], np.cumsum([len(k) for k in keys])[:-1])
    return rows[["block", "shard"]].assign(counts=[planes(a) for a in answers])


def log10_probabilities(count: np.ndarray, arcs: list[tuple[np.ndarray, np.ndarray]], totals: Totals,
                        failure: float) -> np.ndarray:
    """Of each token, from its count and, for the states from one word up, how
    often it was read there and how often the state was left."""
    unseen = totals.discount * totals.distinct / max(1, totals.tokens) if totals.tokens else 1.0
    found = np.where(count > 0, (count - totals.discount) / max(1, totals.tokens), unseen)
    for arc, state in arcs:
        found = np.where(state > 0, (1 - failure) * arc / np.maximum(state, 1) + failure * found, found)
    return np.log10(found)


def language_model_scores(docs: DataFrame, held_out: Column, id_col: str = "doc_id", text_col: str = "text",
                          failure: float = 0.7) -> DataFrame:
    """Per row of ``docs``: ``doc_id``, ``held_out``, ``n_tokens`` (words and
    one end), ``n_known`` (seen in training), ``train_tokens``, ``base_score``
    (add-one smoothed single words) and ``score``, both log10 probabilities.

    ``held_out`` is an expression over the document id, which is called
    ``doc_id``; documents where it is true are scored but not learned from.
    ``failure`` is the weight of each failure arc.  A null or empty text is
    just its end.  Without training text all words are unseen and equally one
    class.  Repeated rows count each time; other columns are ignored.
    """
    docs = id_and_text(docs, id_col, text_col).withColumn("held_out", F.coalesce(held_out, F.lit(False)))
    size = docs.agg(F.sum(F.octet_length("text") + 1)).first()[0] or 0
    blocks, shards = size // BLOCK_BYTES + 1, size // 2 // SHARD_NGRAMS + 1
    totals = corpus_totals(docs, shards)
    docs = docs.withColumn("block", F.pmod(F.xxhash64("doc_id", F.length("text")), F.lit(blocks))).repartition("block")

    def ask(rows: pd.DataFrame) -> pd.DataFrame:
        block = Block(rows["text"], shards)
        counts = block.counts(~rows["held_out"].to_numpy(bool))
        return pd.DataFrame({"block": rows["block"].iloc[0], "shard": block.shards,
                             "keys": [packed(block.distinct[a:b]) for a, b in block.edges],
                             "counts": [planes(counts[a:b]) for a, b in block.edges]})

    def read(rows: pd.DataFrame, answers: pd.DataFrame) -> pd.DataFrame:
        block = Block(rows["text"], shards)
        count, pair, triple = block.by_token(
            np.concatenate([unplaned(c) for c in answers.sort_values("shard")["counts"]]))
        starts = block.starts
        # A state has been left as often as its words were read; the start, as often as texts ended.
        one, two = (np.concatenate([[0], c[:-1]]) for c in (count, pair))
        one[starts], two[starts] = count[block.ends - 1], 0
        base = np.log10((count + 1) / (totals.tokens + totals.distinct + 1))
        score = log10_probabilities(count, [(pair, one), (triple, two)], totals, failure)
        return pd.DataFrame({
            "doc_id": rows["doc_id"].astype("Int64"), "held_out": rows["held_out"], "n_tokens": block.ends - starts,
            "n_known": np.add.reduceat((count > 0).astype(int), starts),
            "base_score": np.add.reduceat(base, starts), "score": np.add.reduceat(score, starts)})

    answers = (docs.groupBy("block").applyInPandas(ask, "block long, shard long, keys binary, counts binary")
               .groupBy("shard").applyInPandas(add_up, "block long, shard long, counts binary"))
    return (docs.groupBy("block").cogroup(answers.groupBy("block")).applyInPandas(read, SCORES)
            .select("doc_id", "held_out", "n_tokens", "n_known", F.lit(totals.tokens).cast("long").alias("train_tokens"),
                    "base_score", "score"))
