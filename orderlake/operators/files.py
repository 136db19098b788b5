"""Small file operations through Hadoop's FileSystem (works on any store Spark can reach)."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(conf), p, jvm


def new_name() -> str:
    """A file name that no earlier run has used."""
    return uuid.uuid4().hex


def exists(spark: SparkSession, path: str) -> bool:
    fs, p, _ = _fs(spark, path)
    return bool(fs.exists(p))


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries of a folder (empty when it does not exist)."""
    fs, p, _ = _fs(spark, path)
    if not fs.exists(p):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(p))


def state(spark: SparkSession, path: str) -> str:
    """Names, sizes and times of change of the files at a path, as text that changes when they do."""
    fs, p, _ = _fs(spark, path)
    return " ".join(sorted(f"{s.getPath().getName()}:{s.getLen()}:{s.getModificationTime()}" for s in fs.listStatus(p)))


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file in one step: readers find the whole text before or after it, never none."""
    fs, p, jvm = _fs(spark, path)
    side = jvm.org.apache.hadoop.fs.Path(p.getParent(), f".{p.getName()}.{new_name()}")
    out = fs.create(side, True)
    out.write(bytearray(text, "utf-8"))
    out.close()
    rename = jvm.org.apache.hadoop.fs.Options.Rename
    how = spark.sparkContext._gateway.new_array(rename, 1)
    how[0] = rename.OVERWRITE
    jvm.org.apache.hadoop.fs.FileContext.getFileContext(fs.getUri(), fs.getConf()).rename(side, p, how)


def read_text(spark: SparkSession, path: str) -> str | None:
    fs, p, jvm = _fs(spark, path)
    if not fs.exists(p):
        return None
    stream = fs.open(p)
    try:
        return jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()
