"""Session construction and shared scratch folders.

Jobs that cut lineage (iterative PageRank) or write files need a folder that
every executor can reach.  On a cluster that is the folder named by
``spark.checkpoint.dir``; it is read from the session and never invented,
except in local mode where a private temporary folder is a valid shared
folder because driver and executors are one process.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(app_name: str = "quiver", master: str | None = None,
                  shuffle_partitions: int | None = None,
                  extra_conf: dict | None = None) -> SparkSession:
    """Return a SparkSession with the settings these jobs are tuned for.

    AQE stays on so that shuffle partition counts and skewed join partitions
    are re-planned at run time; the explicit hot-key handling in
    :mod:`quiver.operators.skew` covers the cases AQE cannot see.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(DEFAULT_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def shared_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    Uses the session's checkpoint folder.  When none is configured and the
    session runs in local mode, a fresh temporary folder is created and set as
    the checkpoint folder; on a cluster a missing setting is an error, because
    a machine-local folder would be lost with its executor.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if current:
        return current
    if not _is_local(spark):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every "
            "executor can reach (HDFS, S3, ...) before running this job")
    folder = tempfile.mkdtemp(prefix="quiver-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir()


def fresh_folder(spark: SparkSession, label: str) -> str:
    """A new, unused folder path below :func:`shared_root` for one run."""
    return shared_root(spark).rstrip("/") + f"/{label}-{uuid.uuid4().hex}"


def written(df: DataFrame, label: str) -> DataFrame:
    """``df`` written once as Parquet below :func:`shared_root` and read back.

    Cuts the lineage, so what is built on the result neither computes ``df``
    again nor loses it with an executor.
    """
    path = fresh_folder(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)
