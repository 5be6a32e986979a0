"""Small file-system helpers over Hadoop's FileSystem, so they work on any
store the cluster can reach (HDFS, object stores, local disks in tests)."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists."""
    fs, hpath = _fs(spark, path)
    return bool(fs.exists(hpath))


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists and is a folder."""
    fs, hpath = _fs(spark, path)
    return bool(fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory())


def file_state(spark: SparkSession, path: str) -> str:
    """A digest of the names, sizes and times of all files at or below ``path``.

    It changes when a file arrives, goes or is replaced.  Only file listings
    are read.
    """
    fs, hpath = _fs(spark, path)
    digest = hashlib.sha256()
    if fs.exists(hpath):
        files, found = fs.listFiles(hpath, True), []
        while files.hasNext():
            status = files.next()
            found.append(f"{status.getPath()} {status.getLen()} {status.getModificationTime()}\n")
        for line in sorted(found):
            digest.update(line.encode())
    return digest.hexdigest()


def stored_bytes(df: DataFrame) -> int:
    """Total size of the files that ``df`` is read from; 0 when it reads none."""
    total = 0
    for path in df.inputFiles():
        fs, hpath = _fs(df.sparkSession, path)
        total += fs.getFileStatus(hpath).getLen()
    return total


def list_partitions(spark: SparkSession, path: str, column: str) -> dict[str, str]:
    """Partition folders ``column=value`` directly below ``path``: value -> folder."""
    fs, hpath = _fs(spark, path)
    if not fs.exists(hpath):
        return {}
    found = {}
    prefix = f"{column}="
    for status in fs.listStatus(hpath):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(prefix):
            found[name[len(prefix):]] = status.getPath().toString()
    return found
