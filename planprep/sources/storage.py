"""Questions about paths, put to the file system that holds them.

A path without a scheme belongs to Spark's default file system, which on a
cluster is shared storage and not the driver's own disk.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def _located(spark: SparkSession, path: str):
    where = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return where.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), where


def exists(spark: SparkSession, path: str) -> bool:
    system, where = _located(spark, path)
    return bool(system.exists(where))


def is_folder(spark: SparkSession, path: str) -> bool:
    system, where = _located(spark, path)
    return bool(system.exists(where) and system.getFileStatus(where).isDirectory())


def stamp(spark: SparkSession, path: str) -> tuple | None:
    """Size and modification time, where the file system keeps both for files
    and folders (local disks do); None elsewhere."""
    system, where = _located(spark, path)
    if system.getScheme() != "file" or not system.exists(where):
        return None
    status = system.getFileStatus(where)
    return status.getLen(), status.getModificationTime()


def names(spark: SparkSession, path: str) -> list[str]:
    """The names of the files and folders in ``path``; none if it is missing."""
    system, where = _located(spark, path)
    return sorted(f.getPath().getName() for f in system.listStatus(where)) if system.exists(where) else []


def data_files(spark: SparkSession, path: str) -> list[str]:
    """The data files that Spark reads from ``path``, a file, a folder or a
    pattern; hidden ones, named with a leading dot or underscore, are none."""
    system, where = _located(spark, path)
    found, left = [], list(system.globStatus(where) or [])
    while left:
        status = left.pop()
        if status.isDirectory():
            left += [f for f in system.listStatus(status.getPath()) if f.getPath().getName()[0] not in "._"]
        elif status.getLen():
            found.append(status.getPath().toString())
    return sorted(found)


def first_line(spark: SparkSession, path: str) -> str:
    """The first line of a text file, which may be compressed."""
    system, where = _located(spark, path)
    jvm = spark.sparkContext._jvm
    codec = jvm.org.apache.hadoop.io.compress.CompressionCodecFactory(system.getConf()).getCodec(where)
    stream = system.open(where)
    try:
        line = jvm.org.apache.hadoop.io.Text()
        jvm.org.apache.hadoop.util.LineReader(codec.createInputStream(stream) if codec else stream).readLine(line)
        return line.toString()
    finally:
        stream.close()


def read_text(spark: SparkSession, path: str) -> str:
    system, where = _located(spark, path)
    stream = system.open(where)
    try:
        return spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def write_whole(spark: SparkSession, path: str, text: str) -> None:
    """Write a new small file that others see complete or not at all."""
    system, where = _located(spark, path)
    _, draft = _located(spark, f"{path}.{uuid.uuid4().hex}.draft")
    stream = system.create(draft, False)
    try:
        stream.write(bytearray(text.encode()))
    finally:
        stream.close()
    if system.exists(where) or not system.rename(draft, where):
        raise FileExistsError(path)


def delete(spark: SparkSession, path: str) -> None:
    """Delete a folder.  Callers pass only what they have written themselves."""
    system, where = _located(spark, path)
    system.delete(where, True)
