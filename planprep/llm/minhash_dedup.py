"""Near duplicates by the words they share: a chosen-path set similarity join.

A document is the set of its word shingles.  In each of several independent
trees it follows a path: at every node it selects one of its shingles, the
least under a hash that depends on the path so far, and moves to that shingle's
child.  Alike documents select alike, so they meet in some tree.

Documents are compared in the first node on their path that few enough share, by
sketches of 256 bits.  Nodes that stay crowded to the end hold documents that
are nearly all alike; there, and when full sets confirm the candidates, pivots
spare most comparisons: by the triangle inequality, what is far from a pivot is
far from everything close to it.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterable, Iterator

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from planprep.llm.common import mixed, stored
from planprep.llm.components import connected_components
from planprep.llm.streams import gathered, per_group

SKETCH_BITS = 256
_random = np.random.default_rng(13)
#: Odd multipliers: each orders all 32-bit numbers in another way.
ORDERS = _random.integers(0, 1 << 31, SKETCH_BITS, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
#: Weigh the places of a shingle's words.
PLACES = _random.integers(0, 1 << 63, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def shingles(text: str, words: int) -> np.ndarray:
    """The distinct shingles of ``words`` words as sorted 64-bit hashes; the
    whole text is one if it has fewer words."""
    from xxhash import xxh64_intdigest

    found = text.encode().lower().split()  # bytes: only A-Z and ASCII white space
    hashes = np.fromiter(map(xxh64_intdigest, found), np.uint64, len(found))
    size = min(words, len(hashes))
    if not size:
        return hashes
    total = np.full(len(hashes) - size + 1, size, np.uint64)
    for place in range(size):
        total += hashes[place:len(hashes) - size + 1 + place] * PLACES[place]
    return np.unique(mixed(total))


def sketch(items: np.ndarray) -> np.ndarray:
    """A bit per order of the items, taken from the least one.  Two sets with
    similarity s agree in (1 + s) / 2 of the bits."""
    short = (items >> np.uint64(32)).astype(np.uint32)
    least = np.full(SKETCH_BITS, 0xFFFFFFFF, np.uint32)
    for at in range(0, len(short), 256):
        np.minimum(least, (ORDERS[:, None] * short[at:at + 256]).min(axis=1), out=least)
    return np.packbits((least * np.uint32(0x9E3779B1)) >> np.uint32(31) == 1).view("<i8")


def paths(items: np.ndarray, trees: int, levels: int) -> np.ndarray:
    """The nodes on the way down each tree, a row per tree."""
    short = (items >> np.uint64(32)).astype(np.uint32)
    at = mixed(np.arange(1, trees + 1, dtype=np.uint64))
    nodes = np.empty((trees, levels), np.uint64)
    for level in range(levels):
        order = at.astype(np.uint32) | np.uint32(1)
        chosen = [int((short * o).argmin()) for o in order]
        nodes[:, level] = at = mixed(at + items[chosen])
    return nodes.view(np.int64)


def spanning_links(order: Iterable[int], distances: Callable[[int], np.ndarray], radius: float) -> list[tuple[int, int]]:
    """Pairs within ``radius`` that connect all that such pairs connect.

    ``distances`` gives a metric from one item to all.  Items become pivots in
    the given order unless a pivot is near.  Two items near different pivots
    are compared only if the distances to the pivots allow a link.
    """
    order = np.asarray(order)
    group, pivot = np.arange(len(order)), np.full(len(order), -1)
    links: list[tuple[int, int]] = []

    def join(item: int, others: np.ndarray) -> None:
        names, first = np.unique(group[others], return_index=True)
        links.extend((item, int(others[f])) for name, f in zip(names, first) if name != group[item])
        group[np.isin(group, names)] = group[item]

    close: dict[int, tuple[np.ndarray, np.ndarray]] = {}
    for item in order.tolist():
        if pivot[item] >= 0:
            continue
        far = distances(item)
        near = np.flatnonzero(far <= radius)
        join(item, near)
        mine = near[pivot[near] < 0]
        pivot[mine] = item
        if len(mine) > 1:
            around = np.flatnonzero(far <= 3 * radius)
            close[item] = around, far[around]
    for a, (around, _) in close.items():
        for b in around[pivot[around] == around].tolist():
            if b <= a or b not in close or group[a] == group[b]:
                continue
            sides = []
            for own, other in ((a, b), (b, a)):
                items, far = close[other]
                sides.append(items[(pivot[items] == own) & (far <= 2 * radius)])
            for x in sides[0].tolist():
                hits = sides[1][distances(x)[sides[1]] <= radius]
                if len(hits):
                    join(x, hits[:1])
                    break
    return links


def in_blocks(rows: DataFrame, key: str, size: Column, limit: int) -> DataFrame:
    """``rows`` with their ``block``: all rows of a key up to ``limit`` in
    ``size``.  Beyond it the key is split, and each two of its parts share a
    block, so that every pair of rows still meets in one."""
    parts = F.ceil(size / limit)
    part = F.pmod(F.xxhash64("set"), parts)
    others = F.filter(F.sequence(F.lit(0).cast("long"), parts - 1), lambda k: (parts == 1) | (k != F.col("part")))
    return (rows.withColumn("part", part)
            .withColumn("other", F.explode(others))
            .withColumn("block", F.struct(key, F.least("part", "other").alias("a"), F.greatest("part", "other").alias("b"))))


def candidates(sets: DataFrame, levels: int, bits: int, small: int) -> DataFrame:
    """Pairs ``a, b`` of sets whose sketches differ in at most ``bits`` bits and
    that meet in a tree; of crowded nodes, as many as connect the rest."""
    def differ(x: Column, y: Column) -> Column:
        return sum(F.bit_count(x["sketch"][i].bitwiseXOR(y["sketch"][i])) for i in range(SKETCH_BITS // 64))

    found, crowded = [], None
    for level in range(levels):
        rows = sets.select("set", "sketch", F.explode("paths").alias("path"))
        if crowded is not None:
            above = crowded.select(F.col("node").alias("above"))
            rows = rows.join(above, F.col("path")[level - 1] == F.col("above"), "left_semi")
        rows = rows.select(F.col("path")[level].alias("node"), "set", "sketch")
        sizes = rows.groupBy("node").agg(F.count("*").alias("n"))
        crowded = stored(sizes.filter(F.col("n") > small), "crowded_nodes")
        nodes = (rows.join(crowded, "node", "left_anti").groupBy("node")
                 .agg(F.collect_list(F.struct("set", "sketch")).alias("items")).filter(F.size("items") > 1))
        pairs = (nodes.select("items", F.explode("items").alias("x"))
                 .select("x", F.explode("items").alias("y")).filter("x.set < y.set")
                 .filter(differ(F.col("x"), F.col("y")) <= bits))
        found.append(stored(pairs.select(F.col("x.set").alias("a"), F.col("y.set").alias("b")).distinct(), "candidates"))

    def alike(_: tuple, rows: Iterator[tuple]) -> Iterator[tuple]:
        _, names, sketches = zip(*rows)
        marks = np.array(sketches, np.int64)
        for x, y in spanning_links(range(len(names)), lambda i: np.bitwise_count(marks ^ marks[i]).sum(axis=1), bits):
            yield names[x], names[y]

    rows = (sets.select("set", "sketch", F.explode("paths").alias("path"))
            .select(F.col("path")[levels - 1].alias("node"), "set", "sketch").join(crowded, "node"))
    blocks = gathered(in_blocks(rows, "node", F.col("n"), 10_000).select("block", "set", "sketch"), ["block"], ["set"])
    found.append(per_group(blocks, alike, "a binary, b binary"))
    pairs = found[0]
    for more in found[1:]:
        pairs = pairs.unionAll(more)
    return pairs


def confirmed(texts: DataFrame, words: int, similarity: float) -> DataFrame:
    """Pairs ``a, b`` of sets that connect all of a ``block`` whose full sets
    are similar enough.  ``texts`` has ``block``, ``set`` and ``text``."""
    def linked(_: tuple, rows: Iterator[tuple]) -> Iterator[tuple]:
        whole = {}
        for _, name, text in rows:
            if name not in whole:
                whole[name] = shingles(text, words)
        names, sets = list(whole), list(whole.values())
        sizes = np.array([len(s) for s in sets])
        starts = np.cumsum(sizes) - sizes
        _, items, common = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)

        def distances(i: int) -> np.ndarray:
            mine = np.zeros(len(common), bool)
            mine[items[starts[i]:starts[i] + sizes[i]]] = True
            both = np.add.reduceat(mine[items], starts, dtype=np.int64)
            return 1 - both / (sizes + sizes[i] - both)

        # The text that most others derive from comes first.
        order = np.argsort(-np.add.reduceat(common[items], starts) / sizes, kind="stable")
        for x, y in spanning_links(order, distances, 1 - similarity + 1e-10):
            yield names[x], names[y]

    return per_group(gathered(texts.select("block", "set", "text"), ["block"], ["set"]), linked, "a binary, b binary")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 5,
                    similarity: float = 0.8, trees: int = 12, levels: int = 4) -> DataFrame:
    """Per row of ``docs``: ``doc_id``, ``n_shingles`` (the size of its set),
    ``component_id``, the smallest id reachable over pairs with at least this
    Jaccard similarity, and ``kept``, whether that is its own.

    Links are confirmed on full sets.  A pair at the limit of 0.85 meets in one
    of 12 trees with a probability above 0.9998, a closer one almost surely.
    Texts without words, null ones included, are linked to nothing.  Rows with
    equal sets share a component; rows without an id take part but never name
    one, and are kept only if their component has no name.  Other columns are
    ignored.
    """
    rows = docs.select(docs[id_col].cast("long").alias("doc_id"), F.coalesce(docs[text_col], F.lit("")).alias("text"))
    rows = rows.withColumn("digest", F.unhex(F.md5("text")))

    def described(_: tuple, given: Iterator[tuple]) -> Iterator[tuple]:
        for name, text, digest in given:
            items = shingles(text, words)
            if len(items):
                key = hashlib.blake2b(items.tobytes(), digest_size=16).digest()
                yield name, digest, len(items), key, sketch(items).tolist(), paths(items, trees, levels).tolist()
            else:
                yield name, digest, 0, None, None, None

    found = stored(per_group(rows, described, "doc_id long, digest binary, n_shingles long, set binary,"
                                              " sketch array<long>, paths array<array<long>>", keys=0), "shingle_sets")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "digest")).alias("first")
    sets = stored(found.filter("n_shingles > 0").groupBy("set").agg(
        first, *[F.any_value(c).alias(c) for c in ("n_shingles", "sketch", "paths")]), "distinct_sets")

    # Two sets with this similarity differ in more bits about once in 10^8 cases.
    share = (1 - similarity) / 2
    bits = int(SKETCH_BITS * share + 5.6 * (SKETCH_BITS * share * (1 - share)) ** 0.5)
    rough = stored(connected_components(candidates(sets.select("set", "sketch", "paths"), levels, bits, small=32)),
                   "rough_groups")

    members = rough.select(F.col("node").alias("set"), "root").join(sets.select("set", "first", "n_shingles"), "set")
    sizes = members.groupBy("root").agg(F.sum("n_shingles").alias("size"))
    blocks = in_blocks(members.join(sizes, "root"), "root", F.col("size"), 4_000_000)
    wanted = blocks.select("block", "set", F.col("first.doc_id").alias("first_id"), F.col("first.digest").alias("first_digest"))
    texts = rows.join(wanted, (F.col("digest") == F.col("first_digest")) & F.col("doc_id").eqNullSafe(F.col("first_id")))
    roots = connected_components(confirmed(texts, words, similarity)).withColumnRenamed("node", "set")

    named = sets.select("set", "first.doc_id").join(roots, "set", "left").withColumn("root", F.coalesce("root", "set"))
    names = named.groupBy("root").agg(F.min("doc_id").alias("name"))
    named = named.join(names, "root").select("set", "name")
    linked = F.when(F.col("n_shingles") > 0, F.col("name")).otherwise(F.col("doc_id"))
    return (found.select("doc_id", "n_shingles", "set").join(named, "set", "left")
            .select("doc_id", "n_shingles", linked.alias("component_id"), F.col("doc_id").eqNullSafe(linked).alias("kept")))
