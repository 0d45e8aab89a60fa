"""Small file-system helpers on the cluster's Hadoop file system.

They go through the session's Hadoop configuration, so the same calls work
for local paths, HDFS and object stores. Only metadata and single header
lines pass through the driver, never table data.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Names of the direct children of ``folder``; empty when it does not exist."""
    fs, p = _fs(spark, folder)
    if not fs.exists(p):
        return []
    return sorted(str(s.getPath().getName()) for s in fs.listStatus(p))


def list_files(spark: SparkSession, folder: str, suffix: str) -> list[str]:
    """Full paths of the files in ``folder`` whose names end with ``suffix``."""
    fs, p = _fs(spark, folder)
    return sorted(
        str(s.getPath().toString())
        for s in fs.listStatus(p)
        if s.isFile() and str(s.getPath().getName()).lower().endswith(suffix.lower())
    )


def first_line(spark: SparkSession, path: str) -> str:
    """The first line of a UTF-8 text file, without its line break."""
    fs, p = _fs(spark, path)
    jvm = spark.sparkContext._jvm
    stream = fs.open(p)
    try:
        reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8"))
        line = reader.readLine()
    finally:
        stream.close()
    return "" if line is None else str(line)


def delete_own(spark: SparkSession, path: str) -> None:
    """Remove a folder the calling job created itself in this run (staging output)."""
    fs, p = _fs(spark, path)
    fs.delete(p, True)
