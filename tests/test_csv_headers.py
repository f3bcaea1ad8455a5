"""CSV folders whose files order, name and omit their columns differently."""

import gzip

import pytest

from planprep.sources.tables import TableSet, load_csv, read_csv

SCHEMA = "ID BIGINT, NAME STRING, QTY DOUBLE"


@pytest.fixture
def folder(tmp_path):
    """Made-up deliveries, one with a deliberately bad cell."""
    path = tmp_path / "deliveries.csv"
    path.mkdir()
    (path / "a.csv").write_text("ID,NAME,QTY\n1,one,1.5\n2,\"two,\nlines\",2.5\n")
    (path / "b.csv").write_text("qty, name,id\r\n3.5,three,3\r\nn/a,four,4\r\n")
    (path / "c.csv.gz").write_bytes(gzip.compress(b"\xef\xbb\xbfID,NAME,QTY\n5,five,5.5\n"))
    (path / "d.csv").write_text("NAME,other,ID\nsix,x,6\n")
    (path / "_SUCCESS").write_text("")
    (path / "empty.csv").write_text("")
    return path


EXPECTED = [(1, "one", 1.5), (2, "two,\nlines", 2.5), (3, "three", 3.5), (4, "four", None), (5, "five", 5.5), (6, "six", None)]


def test_each_file_is_read_by_its_own_header(spark, folder):
    schema = spark.createDataFrame([], SCHEMA).schema
    assert sorted(map(tuple, read_csv(spark, str(folder), schema).collect())) == EXPECTED


def test_load_reports_what_some_files_lack(spark, folder, tmp_path):
    schema = spark.createDataFrame([], SCHEMA).schema
    report = load_csv(spark, [str(folder), str(folder / "a.csv")], schema, str(tmp_path / "out"))
    loaded = spark.read.parquet(str(tmp_path / "out")).collect()
    assert sorted(map(tuple, loaded)) == sorted(EXPECTED + EXPECTED[:2])
    found = {(r.PATH == str(folder), r.COLUMN_NAME): (r.IN_FILE, r.UNREADABLE) for r in report.collect()}
    assert found == {(True, "ID"): (True, 0), (True, "NAME"): (True, 0), (True, "QTY"): (False, 1),
                     (False, "ID"): (True, 0), (False, "NAME"): (True, 0), (False, "QTY"): (True, 0)}


def test_a_table_without_declared_schema_has_the_columns_of_all_files(spark, folder):
    tables = TableSet(spark, str(folder.parent), format="csv")
    assert tables.columns("deliveries")[:3] == ["ID", "NAME", "QTY"]
    assert tables.read("deliveries").count() == len(EXPECTED)
