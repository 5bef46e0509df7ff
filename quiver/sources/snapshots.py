"""Snapshot folders of a PageRank run: completeness, lookup and restart.

Step ``i`` of a run lives in folder ``i`` below the snapshot folder.  It is
written under a name of its own, ``_writing-<id>``, and gets its number when it
is complete, so whoever reads a numbered folder finds all ranks.  A number may
still be taken by a folder from elsewhere that lacks Spark's ``_SUCCESS``
marker.  It is never deleted (it was not made by this run): the step is then
named ``i.retry-<id>``, and readers take the complete copy.

Folder listing goes through Hadoop's ``FileSystem`` API, so the snapshot
folder may be on HDFS, S3 or a local disk alike.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from quiver.sources import files
from quiver.sources.sinks import write_delimited
from quiver.sources.text import read_ranks

SUCCESS = "_SUCCESS"


def _exists(spark: SparkSession, path: str) -> bool:
    return files.exists(spark, path)


def _children(spark: SparkSession, path: str) -> list[str]:
    return files.child_names(spark, path)


def _complete(spark: SparkSession, folder: str) -> bool:
    return _exists(spark, f"{folder}/{SUCCESS}")


def complete_copy(spark: SparkSession, snapshot_dir: str, step: int) -> str | None:
    """Path of a complete copy of ``step``, or None."""
    base = snapshot_dir.rstrip("/")
    names = [n for n in _children(spark, base) if n == str(step) or n.startswith(f"{step}.retry-")]
    names.sort(key=lambda n: (n != str(step), n))
    for name in names:
        if _complete(spark, f"{base}/{name}"):
            return f"{base}/{name}"
    return None


def write_step(ranks: DataFrame, snapshot_dir: str, step: int) -> None:
    """Write the ``(id, rank)`` of ``step`` as headerless text and number the folder once complete."""
    spark, base, run = ranks.sparkSession, snapshot_dir.rstrip("/"), uuid.uuid4().hex
    write_delimited(ranks.select("id", "rank"), f"{base}/_writing-{run}")
    taken = _exists(spark, f"{base}/{step}")
    files.rename(spark, f"{base}/_writing-{run}", f"{base}/{step}.retry-{run}" if taken else f"{base}/{step}")


def last_complete_step(spark: SparkSession, snapshot_dir: str, iterations: int) -> int:
    """The largest ``j`` such that steps ``1..j`` all have a complete copy."""
    done = 0
    for step in range(1, iterations + 1):
        if complete_copy(spark, snapshot_dir, step) is None:
            break
        done = step
    return done


def read_snapshot(spark: SparkSession, snapshot_dir: str, step: int) -> DataFrame:
    """The ranks of a complete ``step`` as ``(id, rank)``."""
    path = complete_copy(spark, snapshot_dir, step)
    if path is None:
        raise FileNotFoundError(f"no complete snapshot of step {step} in {snapshot_dir}")
    return read_ranks(spark, path)
