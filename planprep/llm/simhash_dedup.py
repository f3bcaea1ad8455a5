"""Near duplicates: SimHash fingerprints linked by generalised pigeonhole.

If 64 bits are split into ``m`` parts with thresholds that sum to
``distance - m + 1``, two fingerprints within ``distance`` bits agree within
the threshold in at least one part (a threshold of -1 skips a part).  Bits that
tend to flip together share a part, and dynamic programming picks the
thresholds with the least estimated work for the corpus at hand.

A part's value that many fingerprints share would need all pairs of them.
There, fingerprints meet at *hubs* instead: everything within half the distance
of a common value is linked through one of its members.  A hub holds no more
members than it has neighbours, so the work stays in proportion to the rows
and no link is lost.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from planprep.llm.common import id_and_text, stored
from planprep.llm.components import connected_components

BITS = 64
#: A part's value with more fingerprints than this is resolved through hubs.
CROWDED = 32


def fingerprint(text: str, words: int = 3, seed: int = 42) -> int:
    """The SimHash of ``text``: a bit is set if it is set in over half of the
    XXH64 hashes of the text's shingles of ``words`` words."""
    from xxhash import xxh64_intdigest

    found = text.encode().lower().split()  # bytes: only A-Z and ASCII white space
    if not found:
        return 0
    if len(found) < words:
        shingles = [b" ".join(found)]
    else:
        shingles = map(b" ".join, zip(*(found[i:] for i in range(words))))
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(seed)), "<u8")
    ones = np.zeros(BITS, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        ones += np.unpackbits(hashes[at:at + (1 << 16)].view(np.uint8).reshape(-1, 8), axis=1,
                              bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 3) -> DataFrame:
    """``doc_id`` and its ``fingerprint`` as a signed long."""
    def made(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"doc_id": batch["doc_id"].astype("Int64"),
                                "fingerprint": [fingerprint(t, words) for t in batch["text"]]})

    return id_and_text(docs, id_col, text_col).mapInPandas(made, "doc_id long, fingerprint long")


def bit_counts(prints: DataFrame) -> tuple[int, np.ndarray]:
    """How many fingerprints there are, and how many have bits i and j set."""
    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        both = np.zeros((BITS, BITS), np.int64)
        for batch in batches:
            bits = np.unpackbits(batch["fingerprint"].to_numpy("<i8").view(np.uint8).reshape(-1, 8), axis=1,
                                 bitorder="little").astype(np.float32)
            both += (bits.T @ bits).astype(np.int64)
        yield pd.DataFrame({"i": range(BITS), "both": list(both)})

    rows = (prints.select("fingerprint").mapInPandas(counted, "i int, both array<bigint>")
            .select("i", F.posexplode("both").alias("j", "n")).groupBy("i", "j").agg(F.sum("n").alias("n")).collect())
    both = np.zeros((BITS, BITS))
    for row in rows:
        both[row.i, row.j] = row.n
    return prints.count(), both


def correlated_order(n: int, both: np.ndarray) -> list[int]:
    """The bits in a chain where each is followed by the free one that it
    correlates with most."""
    share = np.diag(both) / max(n, 1)
    spread = np.sqrt(np.maximum(share * (1 - share), 1e-9))
    tied = np.abs(both / max(n, 1) - np.outer(share, share)) / np.outer(spread, spread)
    np.fill_diagonal(tied, 0)
    chain = [int(tied.sum(axis=1).argmax())]
    free = set(range(BITS)) - set(chain)
    while free:
        chain.append(max(sorted(free), key=lambda b: tied[chain[-1], b]))
        free.remove(chain[-1])
    return chain


def plan_parts(n: int, both: np.ndarray, distance: int) -> list[tuple[list[int], int]]:
    """Parts of the 64 bits, each with its threshold, at the least estimated
    number of probes and candidate pairs."""
    chain = correlated_order(n, both)
    share = np.diag(both) / max(n, 1)
    differs = 2 * share * (1 - share)  # for two fingerprints taken at random
    best = (float("inf"), [])
    for m in range(1, distance + 3):
        parts = [list(map(int, part)) for part in np.array_split(chain, m)]
        # plans[t]: least cost and thresholds whose sum is t - m, so far
        plans = {0: (0.0, [])}
        for part in parts:
            chance = np.ones(1)
            for bit in part:
                chance = np.convolve(chance, [1 - differs[bit], differs[bit]])
            cost, probes = [0.0], 0
            for radius in range(distance + 1):
                probes += len(list(combinations(part, radius)))
                cost.append(n * probes + n * n / 2 * chance[:radius + 1].sum())
            grown: dict[int, tuple[float, list[int]]] = {}
            for total, (spent, chosen) in plans.items():
                for step, extra in enumerate(cost):  # threshold: step - 1
                    if total + step not in grown or spent + extra < grown[total + step][0]:
                        grown[total + step] = (spent + extra, [*chosen, step - 1])
            plans = grown
        if (found := plans.get(distance + 1)) and found[0] < best[0]:
            best = (found[0], [(p, t) for p, t in zip(parts, found[1]) if t >= 0])
    return best[1]


def signed(mask: int) -> int:
    return mask - (1 << BITS) if mask >> (BITS - 1) else mask


def flips(bits: list[int], most: int) -> list[int]:
    """All masks with up to ``most`` of ``bits`` set, as signed longs."""
    return [signed(sum(1 << b for b in c)) for k in range(most + 1) for c in combinations(bits, k)]


def longs(values: list[int]):
    return F.array(*[F.lit(v).cast("long") for v in values])


def links(prints: DataFrame, distance: int) -> DataFrame:
    """Pairs ``a, b`` of distinct fingerprints within ``distance`` bits that
    connect everything such pairs connect."""
    parts = plan_parts(*bit_counts(prints), distance)
    owned, probes = None, None
    for number, (part, threshold) in enumerate(parts):
        mask = signed(sum(1 << b for b in part))
        key = F.col("fingerprint").bitwiseAND(F.lit(mask).cast("long"))
        own = prints.select(F.lit(number).alias("part"), key.alias("key"), "fingerprint")
        owned = own if owned is None else owned.unionAll(own)
        if threshold > 0:
            own = own.select("part", F.explode(longs(flips(part, threshold))).alias("flip"), "key", "fingerprint") \
                .select("part", F.col("key").bitwiseXOR(F.col("flip")).alias("key"), "fingerprint")
        probes = own if probes is None else probes.unionAll(own)
    sizes = owned.groupBy("part", "key").agg(F.count("*").alias("n"))
    crowded = stored(sizes.filter(F.col("n") > CROWDED).select("part", "key"), "simhash_crowded")

    index = owned.join(crowded, ["part", "key"], "left_anti").withColumnRenamed("fingerprint", "b")
    pairs = (probes.withColumnRenamed("fingerprint", "a").join(index, ["part", "key"])
             .filter((F.col("a") < F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= distance))
             .select("a", "b"))

    members = probes.join(crowded, ["part", "key"], "left_semi").select("fingerprint").distinct()
    near, far = distance // 2, -(-distance // 2)
    # Two prints at up to `near` and `far` flips from a hub are within the distance.
    hubs = (members.select("fingerprint", F.explode(longs(flips(list(range(BITS)), far))).alias("flip"))
            .select(F.col("fingerprint").bitwiseXOR(F.col("flip")).alias("hub"), "fingerprint",
                    F.when(F.bit_count("flip") <= near, F.col("fingerprint")).alias("close"))
            .groupBy("hub").agg(F.min("close").alias("a"), F.collect_list("fingerprint").alias("all"))
            .filter(F.col("a").isNotNull() & (F.size("all") > 1))
            .select("a", F.explode("all").alias("b")).filter("a <> b"))
    return pairs.unionAll(hubs)


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 3,
                    distance: int = 2) -> DataFrame:
    """Per row of ``docs``: ``doc_id``, ``fingerprint`` (16 hex digits) and
    ``component_id``, the smallest id reachable over fingerprints that differ
    in at most ``distance`` bits.

    Texts without words, null ones included, have the fingerprint zero and are
    linked like any other.  Rows with equal texts share a component; rows
    without an id take part but never name one.  Other columns are ignored.
    """
    prints = stored(fingerprints(docs, id_col, text_col, words), "simhash_prints")
    distinct = stored(prints.select("fingerprint").distinct(), "simhash_distinct")
    roots = connected_components(links(distinct, distance))
    labelled = (prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first"))
                .join(roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left")
                .select("fingerprint", "first", F.coalesce("root", "fingerprint").alias("root")))
    names = labelled.groupBy("root").agg(F.min("first").alias("component_id"))
    # Rejoin by fingerprint: a name per distinct print, then a row per document.
    named = labelled.join(names, "root").select("fingerprint", "component_id")
    return (prints.join(named, "fingerprint")
            .select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id"))
