"""File-system lookups through Hadoop's ``FileSystem`` API.

The same calls work for HDFS, S3, local disks and anything else Spark reads,
because the file system is resolved from the path and the session's Hadoop
configuration.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


def _fs(spark: SparkSession, path: str):
    sc = spark.sparkContext
    jpath = sc._jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(sc._jsc.hadoopConfiguration()), jpath


def exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists."""
    fs, jpath = _fs(spark, path)
    return bool(fs.exists(jpath))


def is_dir(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a folder."""
    fs, jpath = _fs(spark, path)
    return bool(fs.getFileStatus(jpath).isDirectory())


def child_names(spark: SparkSession, path: str) -> list[str]:
    """Sorted names of the entries of folder ``path``; empty when it does not exist."""
    fs, jpath = _fs(spark, path)
    if not fs.exists(jpath):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(jpath))


def glob_names(spark: SparkSession, pattern: str) -> list[str]:
    """Sorted names of the entries matching a glob ``pattern``."""
    fs, jpath = _fs(spark, pattern)
    found = fs.globStatus(jpath)
    return [] if found is None else sorted(status.getPath().getName() for status in found)


def parent_and_name(spark: SparkSession, path: str) -> tuple[str, str]:
    """The folder holding ``path`` and the last component of ``path``."""
    _, jpath = _fs(spark, path)
    return jpath.getParent().toString(), jpath.getName()


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Give folder ``source`` the name ``target``, which must not exist."""
    fs, jpath = _fs(spark, source)
    if not fs.rename(jpath, spark.sparkContext._jvm.org.apache.hadoop.fs.Path(target)):
        raise OSError(f"could not rename {source} to {target}")
