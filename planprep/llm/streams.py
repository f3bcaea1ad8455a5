"""Sorted rows, read one by one inside a task.

Groups of any size pass through a task as a stream: the rows of a key arrive
together and in order, and no more than one batch of them is in memory.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def per_group(df: DataFrame, work: Callable[[tuple, Iterator[tuple]], Iterable[tuple]], schema: str,
              keys: int = 1) -> DataFrame:
    """The rows that ``work`` makes of each group of ``df``.

    A group is a run of rows that agree in the first ``keys`` columns.  ``df``
    must hold the rows of a group next to each other in one partition; the
    result keeps the order of the groups.  ``work`` gets the key and an
    iterator over the rows.
    """
    made_schema = StructType.fromDDL(schema)

    def made(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        arrow = to_arrow_schema(made_schema)
        rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns)))
        out = (row for key, group in groupby(rows, itemgetter(slice(keys))) for row in work(key, group))
        while chunk := list(islice(out, 2048)):
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*chunk), arrow)], schema=arrow)

    return df.mapInArrow(made, made_schema)


def joined_sha256(df: DataFrame, key: str, text: str, separator: str) -> DataFrame:
    """``key`` and ``sha256`` (lowercase hex) of its texts, joined by
    ``separator`` in the order of the rows.  Rows must be grouped as for
    ``per_group``; a null text counts as empty."""
    between = separator.encode()

    def digest(name: tuple, rows: Iterator[tuple]) -> Iterable[tuple]:
        made = hashlib.sha256((next(rows)[1] or "").encode())
        for _, part in rows:
            made.update(between)
            made.update((part or "").encode())
        return [(*name, made.hexdigest())]

    kind = df.schema[key].dataType.simpleString()
    return per_group(df.select(key, text), digest, f"`{key}` {kind}, sha256 string")


def gathered(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """``df`` with the rows of each key in one partition, in ``order``."""
    return df.repartition(*keys).sortWithinPartitions(*keys, *order)
