"""Packing of documents into training sequences of several lengths.

Context lengths are powers of two: the tiers.  A document goes to the shortest
tier that holds it; from those longer than the longest context, whole windows
are cut first.  Tiers are packed from the longest down.  A window takes the
longest piece of its tier, and its gap takes ever shorter pieces, mostly from
the tiers below; when none fits, the shortest one is cut to close the window.
So no window needs padding.

Each task packs the documents it reads, so nothing is shuffled.
"""

from __future__ import annotations

import zlib
from bisect import bisect_right, insort
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame

from planprep.llm.common import id_and_text
from planprep.llm.encoding import encoder

PIECE = ("doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long,"
         " sequence_length long, step_group long")


def pack(pieces: list[tuple[int, int, int]], context: int, last: bool, shortest: int = 64) -> tuple[list[list], list]:
    """Pack ``(length, document, start)`` pieces into windows of the tiers from
    ``shortest`` to ``context``.

    Returns the windows, each a list of pieces that fill it, and the pieces
    that fill no whole window; with ``last`` these are closed as still shorter
    windows too.
    """
    windows, waiting = [], []
    for length, doc, start in pieces:
        while length >= context:
            windows.append([(context, doc, start)])
            length, start = length - context, start + context
        if length:
            waiting.append((length, doc, start))
    waiting.sort()
    left = sum(p[0] for p in waiting)
    while waiting:
        size = min(context, max(shortest, 1 << (waiting[-1][0] - 1).bit_length()))
        if size > left:
            if not last:
                break
            size = 1 << (left.bit_length() - 1)
        window, gap = [], size
        while gap:
            fits = bisect_right(waiting, (gap, float("inf"), 0))
            if fits:
                piece = waiting.pop(fits - 1)
            else:  # nothing fits: cut the shortest
                length, doc, start = waiting.pop(0)
                piece = (gap, doc, start)
                insort(waiting, (length - gap, doc, start + gap))
            window.append(piece)
            gap -= piece[0]
        windows.append(window)
        left -= size
    return windows, waiting


def step_groups(windows: list[list], step_tokens: int) -> list[int]:
    """The step each window belongs to.  A step has windows of one length, about
    ``step_tokens`` tokens in all, and as much attention work (the sum of
    squared piece lengths) as the other steps of that length."""
    tiers: dict[int, list[int]] = {}
    for i, window in enumerate(windows):
        tiers.setdefault(sum(p[0] for p in window), []).append(i)
    group, first = [0] * len(windows), 0
    for size, tier in tiers.items():
        # Deal windows, heaviest first, forth and back over the tier's steps.
        tier.sort(key=lambda i: -sum(p[0] ** 2 for p in windows[i]))
        steps = -(-len(tier) * size // step_tokens)
        for n, i in enumerate(tier):
            lap, seat = divmod(n, steps)
            group[i] = first + (steps - 1 - seat if lap % 2 else seat)
        first += steps
    return group


def packed_sequences(docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text",
                     context: int = 1024, end_id: int = 0, step_windows: int = 64,
                     pool_tokens: int = 2_000_000) -> DataFrame:
    """One row per piece of a document, with its place in a sequence.

    Every text is encoded whole and ends with ``end_id``; a null or empty text
    is just that id.  ``context`` must be a power of two.  Sequences of one length
    are dealt into ``step_group``s with as many tokens as ``step_windows`` of the
    longest and about equal attention work.  A task packs ``pool_tokens`` at a
    time and hands what is left over to the next pool.  Rows that repeat are
    packed as documents of their own; other columns are ignored.
    """
    end = end_id.to_bytes(4, "little")

    def sequences(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from pyspark import TaskContext

        first = TaskContext.get().partitionId() << 36
        made = 0
        held: dict[int, tuple[int | None, bytes]] = {}
        pool: list[tuple[int, int, int]] = []

        def closed(last: bool) -> pd.DataFrame:
            nonlocal pool, made
            windows, pool = pack(pool, context, last)
            rows = []
            for i, (window, group) in enumerate(zip(windows, step_groups(windows, step_windows * context))):
                offset, size = 0, sum(p[0] for p in window)
                for length, doc, start in window:
                    name, ids = held[doc]
                    rows.append((name, start, length, zlib.crc32(ids[4 * start:4 * (start + length)]), len(ids) // 4,
                                 first + made + i, offset, size, first + made + group))
                    offset += length
            made += len(windows)
            kept = {doc for _, doc, _ in pool}
            for doc in held.keys() - kept:
                del held[doc]
            out = pd.DataFrame(rows, columns=[c.split()[0] for c in PIECE.split(", ")])
            return out.astype({"doc_id": "Int64"})

        number = tokens = 0
        for batch in batches:
            for name, ids in zip(batch["doc_id"], encoder(tokenizer).encode(batch["text"])):
                held[number] = (None if pd.isna(name) else int(name), ids + end)
                pool.append((len(ids) // 4 + 1, number, 0))
                tokens += len(ids) // 4 + 1
                number += 1
                if tokens >= pool_tokens:
                    yield closed(last=False)
                    tokens = 0
        if pool:
            yield closed(last=True)

    return id_and_text(docs, id_col, text_col).mapInPandas(sequences, PIECE)
