"""Token-id files with near-minimal document boundaries.

A corpus is stored as segments, each one row of a Parquet table:

``part, segment``  order of the segment; ascending document ids overall
``doc_ids``        ids of its documents
``width, ids``     all their token ids end to end, 2 or 4 bytes each
``low_bits, low, high``  where each document ends, Elias-Fano coded

Elias-Fano keeps the low bits of each boundary as they are and the high bits
in unary, about ``2 + log2(ids / documents)`` bits a document.  ``select``
finds one boundary from a sample of the unary part's set bits.

Spark's own writer puts the segments in place, so a lost executor leaves no
half-written file and any storage that Spark reaches will do.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from planprep.llm.common import id_and_text
from planprep.llm.encoding import encoder
from planprep.session import run_folder

SEGMENT = ("part int, segment int, n_ids long, doc_ids array<bigint>, width int, ids binary,"
           " low_bits int, low binary, high binary")


class Boundaries:
    """Elias-Fano coded ascending numbers, each readable on its own."""

    BLOCK = 64  # bytes of the unary part between two counts of its set bits

    def __init__(self, n: int, low_bits: int, low: bytes, high: bytes):
        self.n, self.low_bits = n, low_bits
        self.low, self.high = np.frombuffer(low, np.uint8), np.frombuffer(high, np.uint8)
        held = np.add.reduceat(np.bitwise_count(self.high), np.arange(0, len(self.high), self.BLOCK), dtype=np.uint32)
        self.before = np.cumsum(held, dtype=np.uint32) - held

    @staticmethod
    def encode(values: np.ndarray) -> tuple[int, bytes, bytes]:
        n, top = len(values), int(values[-1])
        low_bits = max(0, (top // n).bit_length() - 1)
        lows = (values[:, None] >> np.arange(low_bits)) & 1
        high = np.zeros((top >> low_bits) + n, np.uint8)
        high[(values >> low_bits) + np.arange(n)] = 1
        return (low_bits, np.packbits(lows.astype(np.uint8), bitorder="little").tobytes(),
                np.packbits(high, bitorder="little").tobytes())

    def _lows(self, first: int, count: int) -> np.ndarray:
        start, stop = first * self.low_bits, (first + count) * self.low_bits
        bits = np.unpackbits(self.low[start // 8:(stop + 7) // 8], bitorder="little")
        bits = bits[start % 8:start % 8 + stop - start].reshape(count, self.low_bits)
        return bits @ (1 << np.arange(self.low_bits, dtype=np.int64))

    def select(self, i: int) -> int:
        """The ``i``-th number (from 0)."""
        block = int(np.searchsorted(self.before, i, side="right")) - 1
        at = block * self.BLOCK
        ones = np.flatnonzero(np.unpackbits(self.high[at:at + self.BLOCK], bitorder="little"))
        place = 8 * at + int(ones[i - int(self.before[block])])
        return ((place - i) << self.low_bits) + int(self._lows(i, 1)[0])

    def all(self) -> np.ndarray:
        ones = np.flatnonzero(np.unpackbits(self.high, bitorder="little"))
        return ((ones - np.arange(self.n)) << self.low_bits) + self._lows(0, self.n)


def write_token_files(docs: DataFrame, path: str, tokenizer: str, id_col: str = "doc_id", text_col: str = "text",
                      end_id: int = 0, segment_ids: int = 1_000_000) -> None:
    """Encode every text of ``docs``, append ``end_id`` to each, and write
    segments of about ``segment_ids`` ids in ascending document order.

    A null text is empty, so it holds just ``end_id``; rows without an id come
    first, and rows that share one follow each other.  Other columns are
    ignored.  An empty table gives an empty file set.
    """
    end = end_id.to_bytes(4, "little")

    def segments(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from pyspark import TaskContext

        part, segment = TaskContext.get().partitionId(), 0
        encode = encoder(tokenizer).encode
        held, sizes, data = [], [], []
        width = 2 if encoder(tokenizer).tokenizer.get_vocab_size() <= 1 << 16 and end_id < 1 << 16 else 4

        def segment_row() -> pd.DataFrame:
            ends = np.cumsum(sizes)
            ids = np.frombuffer(b"".join(data), "<u4").astype(f"<u{width}").tobytes()
            return pd.DataFrame([(part, segment, int(ends[-1]), held, width, ids, *Boundaries.encode(ends))],
                                columns=[c.split()[0] for c in SEGMENT.split(", ")])

        total = 0
        for batch in batches:
            names = [None if pd.isna(i) else int(i) for i in batch["doc_id"]]
            for name, ids in zip(names, encode(batch["text"])):
                held.append(name)
                data.append(ids + end)
                sizes.append(len(ids) // 4 + 1)
                total += sizes[-1]
                if total >= segment_ids:
                    yield segment_row()
                    segment, total = segment + 1, 0
                    held, sizes, data = [], [], []
        if held:
            yield segment_row()

    ordered = id_and_text(docs, id_col, text_col).repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInPandas(segments, SEGMENT).write.parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """One row per document of the files at ``path``: ``doc_id``, ``start``
    (ids of all documents before it), ``n_tokens`` and ``ids_crc32`` (of its
    ids as little-endian unsigned 32-bit integers)."""
    files = spark.read.schema(SEGMENT).parquet(path)

    def documents(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for s in batch.itertuples():
                ends = Boundaries(len(s.doc_ids), s.low_bits, s.low, s.high).all()
                starts = np.concatenate([[0], ends[:-1]])
                ids = np.frombuffer(s.ids, f"<u{s.width}").astype("<u4")
                yield pd.DataFrame({
                    "part": s.part, "segment": s.segment, "doc_id": pd.array(s.doc_ids, "Int64"), "start": starts,
                    "n_tokens": ends - starts, "ids_crc32": [zlib.crc32(ids[a:b]) for a, b in zip(starts, ends)]})

    rows = files.mapInPandas(documents, "part int, segment int, doc_id long, start long, n_tokens long, ids_crc32 long")
    # Running sums within each part, then over the parts, of which there is one per task that wrote.
    before = Window.rowsBetween(Window.unboundedPreceding, -1)
    sizes = files.select("part", "segment", "n_ids")
    within = sizes.withColumn("within", F.sum("n_ids").over(before.partitionBy("part").orderBy("segment")))
    parts = sizes.groupBy("part").agg(F.sum("n_ids").alias("n_ids"))
    parts = parts.select("part", F.sum("n_ids").over(before.orderBy("part")).alias("parts"))
    offsets = within.join(parts, "part").select(
        "part", "segment", (F.coalesce("within", F.lit(0)) + F.coalesce("parts", F.lit(0))).alias("offset"))
    return (rows.join(offsets, ["part", "segment"])
            .select("doc_id", (F.col("start") + F.col("offset")).alias("start"), "n_tokens", "ids_crc32"))


def encoded_documents(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Write ``docs`` as token files in a fresh shared folder and read back."""
    path = run_folder(docs.sparkSession, "token_files")
    write_token_files(docs, path, tokenizer)
    return read_token_files(docs.sparkSession, path)
