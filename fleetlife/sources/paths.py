"""Path checks through the Hadoop file system of the session, so that they
work the same for local folders, HDFS and object stores."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def exists(spark: SparkSession, path: str) -> bool:
    """True when something exists at ``path`` (a glob matches when it matches anything)."""
    p, fs = _fs(spark, path)
    matches = fs.globStatus(p)
    return matches is not None and len(matches) > 0


def is_dir(spark: SparkSession, path: str) -> bool:
    """True when ``path`` is a folder."""
    p, fs = _fs(spark, path)
    return fs.exists(p) and fs.getFileStatus(p).isDirectory()


def data_files(spark: SparkSession, path: str) -> list[str]:
    """The data files at ``path``: the file itself, or a folder's files (recursively),
    skipping hidden and marker files whose names start with ``_`` or ``.``."""
    p, fs = _fs(spark, path)
    found = []
    for status in fs.globStatus(p) or []:
        if status.isDirectory():
            listing = fs.listFiles(status.getPath(), True)
            while listing.hasNext():
                f = listing.next().getPath()
                if not _hidden(f, status.getPath()):
                    found.append(f.toString())
        else:
            found.append(status.getPath().toString())
    return sorted(found)


def _hidden(path, root) -> bool:
    while path is not None and path != root:
        name = path.getName()
        if name.startswith("_") or name.startswith("."):
            return True
        path = path.getParent()
    return False


def first_line(spark: SparkSession, path: str) -> str:
    """The first line of a UTF-8 text file, without its line break or byte-order mark."""
    jvm = spark.sparkContext._jvm
    p, fs = _fs(spark, path)
    stream = fs.open(p)
    try:
        reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8"))
        line = reader.readLine() or ""
    finally:
        stream.close()
    return line.lstrip("﻿")
