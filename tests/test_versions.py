"""Tables that change in one step: crashes between any two steps of a write."""

from itertools import count

import pytest
from pyspark.sql import functions as F
from planprep.sources import storage

SCHEMA = "PRODUCT_ID BIGINT, PERIOD_DT DATE, QTY DOUBLE, MODIFIED_DTTM TIMESTAMP"


class Crash(Exception):
    pass


def crashing(monkeypatch, owner, names, step):
    """Let the calls of ``names`` fail from the one numbered ``step`` on."""
    calls = count()
    for name in names:
        def call(*args, _real=getattr(owner, name), **kwargs):
            if next(calls) >= step:
                raise Crash
            return _real(*args, **kwargs)
        monkeypatch.setattr(owner, name, call)


def batches(spark):
    rows = [(p, d, float(v), f"2024-05-0{v} 00:00:00") for v in (1, 2, 3) for p in (1, 2)
            for d in ("2024-01-31", "2024-02-01", None) if (p + v) % 3]
    df = spark.createDataFrame(rows, "PRODUCT_ID BIGINT, d STRING, QTY DOUBLE, m STRING").select(
        "PRODUCT_ID", F.col("d").cast("date").alias("PERIOD_DT"), "QTY", F.col("m").cast("timestamp").alias("MODIFIED_DTTM"))
    return [df.where(f"QTY = {v}") for v in (2, 1, 3)]


def test_only_one_writer_makes_a_version(spark, tmp_path):
    storage.write_whole(spark, f"{tmp_path}/7", "a")
    with pytest.raises(FileExistsError):
        storage.write_whole(spark, f"{tmp_path}/7", "b")
    assert storage.read_text(spark, f"{tmp_path}/7") == "a"
