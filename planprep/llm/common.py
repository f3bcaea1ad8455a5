"""Helpers that the corpus operators share."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from planprep.session import run_folder

#: One or more of space, tab, line feed, vertical tab, form feed, return.
WHITESPACE = r"[\x20\x09-\x0D]+"


def stored(df: DataFrame, job: str) -> DataFrame:
    """``df`` written once as Parquet below the shared folder, and read back.

    This cuts the lineage: a lost executor costs a re-read, not a re-run of
    everything before.  The files stay, since the caller's DataFrame reads
    them; clear the shared folder when the job's results are written.
    """
    spark = df.sparkSession
    path = run_folder(spark, job)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def id_and_text(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Just the two columns, named ``doc_id`` and ``text``, text never null."""
    return docs.select(docs[id_col].cast("long").alias("doc_id"),
                       F.coalesce(docs[text_col], F.lit("")).alias("text"))


def mixed(values: np.ndarray) -> np.ndarray:
    """Unsigned 64-bit numbers with every input bit spread over all bits."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def keep_rows(docs: DataFrame, text_col: str, wanted: Callable[[list[str]], Iterable[bool]]) -> DataFrame:
    """The rows of ``docs``, all columns, whose texts ``wanted`` accepts.  It
    gets the texts of a batch, null ones as empty.  Nothing is shuffled."""
    def kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [t or "" for t in batch.column(text_col).to_pylist()]
            yield batch.filter(pa.array(wanted(texts), pa.bool_()))

    return docs.mapInArrow(kept, docs.schema)
