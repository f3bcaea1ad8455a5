from __future__ import annotations

import math
import os
import tempfile
from datetime import timezone

from decimal import Decimal

import duckdb
import pytest
from pyspark.sql import SparkSession


def data_root() -> str:
    """Folder holding sf0.001, sf0.01, sf0.1 and odd; must be given."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    session = (SparkSession.builder.master("local[4]")
               .appName("planprep-tests")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.ui.enabled", "false")
               .config("spark.sql.adaptive.enabled", "true")
               .getOrCreate())
    if not session.conf.get("spark.checkpoint.dir", None) and not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="planprep-test-ck-"))
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def sf01() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def odd() -> str:
    return os.path.join(data_root(), "odd")


class Rows:
    """A result as column names and Python row tuples (no pandas, so dates
    such as year 5999 survive)."""

    def __init__(self, columns, rows):
        self.columns = list(columns)
        self.rows = [tuple(r) for r in rows]

    def __len__(self):
        return len(self.rows)


def duck(folder: str, sql: str) -> Rows:
    """Run ``sql`` in DuckDB with every Parquet table of ``folder`` as a view."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for f in sorted(os.listdir(folder)):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{os.path.join(folder, f)}')")
    cur = con.execute(sql)
    return Rows([d[0] for d in cur.description], cur.fetchall())


def spark_rows(df) -> Rows:
    return Rows(df.columns, [tuple(r) for r in df.collect()])


def _norm(v):
    if v is None:
        return (0, "")
    if isinstance(v, float):
        if math.isnan(v):
            return (0, "")
        if v.is_integer() and abs(v) < 2**53:
            return (1, str(int(v)))
        return (1, f"{v:.9g}")
    if isinstance(v, Decimal):
        return _norm(float(v))
    if getattr(v, "tzinfo", None) is not None:
        v = v.astimezone(timezone.utc).replace(tzinfo=None)
    if hasattr(v, "isoformat"):
        s = v.isoformat()
        return (1, s[:10] if s.endswith("T00:00:00") else s)
    return (1, str(v))


def normalized(result: Rows, columns: list[str]) -> list[tuple]:
    idx = [result.columns.index(c) for c in columns]
    return [tuple(_norm(r[i]) for i in idx) for r in result.rows]


def assert_same_rows(spark_df, expected: Rows, ordered: bool = False) -> None:
    """Multiset (or, with ``ordered``, sequence) equality of a Spark result
    and expected rows, matching columns by name."""
    got = spark_rows(spark_df)
    assert sorted(got.columns) == sorted(expected.columns), (got.columns, expected.columns)
    g, e = normalized(got, got.columns), normalized(expected, got.columns)
    assert len(g) == len(e), (len(g), len(e))
    if not ordered:
        g, e = sorted(g), sorted(e)
    assert g == e
