"""Named tables in a folder, read with their declared schemas.

A ``TableSet`` is the unit every job receives: a folder that holds one
Parquet (or headed CSV) table per name.  Reads are lazy, so Catalyst prunes
the columns a check does not use and pushes its filters into the scan.
"""

from __future__ import annotations

import os
from collections.abc import Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from planprep.sources import storage
from planprep.sources.schemas import schema_of


_FOOTERS: dict = {}


class TableNotFound(LookupError):
    """Raised when a named table has no file in the folder."""


@dataclass
class TableSet:
    """Tables stored as ``<folder>/<name>.<format>``.

    ``format`` is ``parquet`` (the default) or ``csv``; CSV files must have a
    header line.  Known tables are read with their declared schema; unknown
    ones fall back to the file's own schema.  ``where`` maps a table's name to
    an SQL condition; only rows that meet it are read.
    """

    spark: SparkSession
    folder: str
    format: str = "parquet"
    where: Mapping[str, str] = field(default_factory=dict)
    _footer: dict = field(default_factory=dict, repr=False)
    _found: set = field(default_factory=set, repr=False)

    def path(self, name: str) -> str:
        return f"{self.folder.rstrip('/')}/{name}.{self.format}"

    def exists(self, name: str) -> bool:
        """Whether the table has a file; a table once found is not sought again."""
        if name not in self._found and storage.exists(self.spark, self.path(name)):
            self._found.add(name)
        return name in self._found

    def file_schema(self, name: str) -> StructType:
        """The schema stored in the table's files (footers only, no scan), or
        the declared one while the table's folder has none.

        Local tables are remembered by path, size and modification time, so
        jobs over the same unchanged folder read each footer once.
        """
        if name not in self._footer:
            if not self.exists(name):
                raise TableNotFound(name)
            path = self.path(name)
            stamp = storage.stamp(self.spark, path)
            cached = _FOOTERS.get((path, self.format, stamp)) if stamp else None
            if cached is None:
                if self.format == "csv":
                    headers = [self.spark.read.option("header", True).csv(files) for files in csv_groups(self.spark, path)]
                    cached = StructType([StructField(c, StringType())
                                         for c in dict.fromkeys(c.strip() for h in headers for c in h.columns)])
                else:
                    try:
                        cached = self.spark.read.format(self.format).load(path).schema
                    except AnalysisException:
                        if schema_of(name) is None or storage.data_files(self.spark, path):
                            raise
                        return schema_of(name)
                if stamp:
                    _FOOTERS[(path, self.format, stamp)] = cached
            self._footer[name] = cached
        return self._footer[name]

    def columns(self, name: str) -> list[str]:
        return self.file_schema(name).fieldNames()

    def read(self, name: str) -> DataFrame:
        rows = self._read(name)
        return rows.where(self.where[name]) if name in self.where else rows

    def _read(self, name: str) -> DataFrame:
        """Read a table with its declared schema.

        Only declared columns that the file holds are requested, so a column
        missing from the file stays missing instead of turning into nulls.
        A column stored with another type (say a double-typed id) is read as
        stored and cast to the declared type, null where the cast fails.
        """
        declared = schema_of(name)
        present = self.file_schema(name)
        if declared is None:
            schema = present
        else:
            stored = {f.name: f for f in present.fields}
            schema = StructType([f for f in declared.fields if f.name in stored]
                                + [f for f in present.fields if f.name not in declared.fieldNames()])
        if self.format == "csv":
            return read_csv(self.spark, self.path(name), schema)
        if declared is None:
            return self.spark.read.schema(schema).format(self.format).load(self.path(name))
        as_stored = StructType([stored[f.name] if f.name in stored else f for f in schema.fields])
        df = self.spark.read.schema(as_stored).format(self.format).load(self.path(name))
        mismatched = {f.name: f.dataType for f, g in zip(schema.fields, as_stored.fields) if f.dataType != g.dataType}
        if not mismatched:
            return df
        return df.withColumns({c: F.col(c).try_cast(t) for c, t in mismatched.items()})

    def read_stream(self, name: str) -> DataFrame:
        """Read a table as a stream of the files that appear under its path.

        A table stored as a single file is streamed from its folder with a
        file-name filter, since a streaming file source needs a directory.
        """
        schema = schema_of(name) or self.file_schema(name)
        path = self.path(name)
        reader = self.spark.readStream.schema(schema)
        if storage.is_folder(self.spark, path):
            return reader.format(self.format).load(path)
        return (reader.option("pathGlobFilter", os.path.basename(path))
                .format(self.format).load(self.folder))


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a headed CSV folder or file into ``schema``.

    Columns are found by the header names of each file, ignoring case, in
    whatever order the file has them; a column that the file lacks is null.  A
    cell that does not parse is null and costs neither its row nor the run.  The
    empty field is null (so is an empty string).  Quoted fields may hold commas,
    quotes (doubled) and, if the schema has text columns, line breaks; files
    without text columns are split among tasks.
    """
    groups = csv_groups(spark, path)
    return reduce(DataFrame.unionAll, [typed_cells(*csv_cells(spark, files, schema), schema) for files in groups])


def csv_groups(spark: SparkSession, path: str) -> list[list[str]]:
    """The files of ``path``, grouped by their header lines.

    Only the header lines come to the driver, several files at a time.  If all
    are equal, the group is ``path`` itself.
    """
    files = storage.data_files(spark, path)
    with ThreadPoolExecutor(16) as pool:
        headers = list(pool.map(lambda f: storage.first_line(spark, f).strip("\ufeff\r "), files))
    groups: dict[str, list[str]] = {}
    for file, header in zip(files, headers):
        groups.setdefault(header, []).append(file)
    return list(groups.values()) if len(groups) > 1 else [[path]]


def csv_cells(spark: SparkSession, files: list[str], schema: StructType) -> tuple[DataFrame, dict[str, Column]]:
    """CSV files of one header as text, and the column that holds each field of
    ``schema``; fields that the header lacks are left out."""
    text = any(isinstance(f.dataType, StringType) for f in schema.fields)
    raw = (spark.read.option("header", True).option("multiLine", text).option("quote", '"').option("escape", '"')
           .option("nullValue", "").option("enforceSchema", False).csv(files))
    stored = {c.strip().lower(): c for c in raw.columns}
    return raw, {f.name: F.col(f"`{stored[f.name.lower()]}`") for f in schema.fields if f.name.lower() in stored}


def typed_cells(raw: DataFrame, cells: Mapping[str, Column], schema: StructType) -> DataFrame:
    return raw.select(*[cells.get(f.name, F.lit(None)).try_cast(f.dataType).alias(f.name) for f in schema.fields])


def load_csv(spark: SparkSession, paths: Sequence[str], schema: StructType, target: str) -> DataFrame:
    """Load CSV deliveries into a typed Parquet table at ``target``.

    Each path is a file or a folder; every file may have a header of its own.
    Returns the load's report, one row per path and column of ``schema``:
    ``PATH``, ``COLUMN_NAME``, ``IN_FILE``, whether all its files have the
    column, and ``UNREADABLE``, the number of cells that hold text of another
    type.  They are null in the table.  The cells are counted while the table is
    written.
    """
    parts, seen = [], []
    for path in paths:
        for files in csv_groups(spark, path):
            raw, cells = csv_cells(spark, files, schema)
            counts = Observation()
            bad = [F.count_if(cells[f.name].isNotNull() & cells[f.name].try_cast(f.dataType).isNull()).alias(f.name)
                   for f in schema.fields if f.name in cells]
            parts.append(typed_cells(raw.observe(counts, F.count("*").alias("rows read"), *bad), cells, schema))
            seen.append((path, cells, counts))
    reduce(DataFrame.unionAll, parts).write.parquet(target)
    report = [(path, c, all(c in cells for p, cells, _ in seen if p == path),
               sum(counts.get.get(c, 0) for p, _, counts in seen if p == path))
              for path in dict.fromkeys(paths) for c in schema.fieldNames()]
    return spark.createDataFrame(report, "PATH STRING, COLUMN_NAME STRING, IN_FILE BOOLEAN, UNREADABLE BIGINT")


def write_csv(df: DataFrame, path: str) -> None:
    """Write a headed CSV folder that ``read_csv`` reads back unchanged."""
    (df.write.mode("errorifexists")
     .option("header", True)
     .option("quote", '"')
     .option("escape", '"')
     .option("quoteAll", False)
     .option("nullValue", "")
     .option("emptyValue", '""')
     .option("dateFormat", "yyyy-MM-dd")
     .csv(path))


def with_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Project ``df`` onto ``schema``: missing columns become typed nulls."""
    have = set(df.columns)
    return df.select(*[
        (F.col(f.name).cast(f.dataType) if f.name in have else F.lit(None).cast(f.dataType)).alias(f.name)
        for f in schema.fields
    ])



def ensure_tables(tables: TableSet, names: Sequence[str], target: str | None = None) -> DataFrame:
    """Check that each named table exists; create the missing ones empty,
    with their declared schemas, in ``target`` (default: the table folder).

    Returns one row per name: ``TABLE_NAME``, ``EXISTED`` and ``CREATED_AT``
    (the path of a created table, else null).  Only metadata is read.
    """
    rows = []
    for name in names:
        if tables.exists(name):
            rows.append((name, True, None))
            continue
        schema = schema_of(name)
        if schema is None:
            raise LookupError(f"no declared schema for table {name}")
        path = f"{(target or tables.folder).rstrip('/')}/{name}.{tables.format}"
        empty = tables.spark.createDataFrame([], schema)
        if tables.format == "csv":
            write_csv(empty, path)
        else:
            empty.write.mode("errorifexists").format(tables.format).save(path)
        rows.append((name, False, path))
    return tables.spark.createDataFrame(rows, "TABLE_NAME STRING, EXISTED BOOLEAN, CREATED_AT STRING")
