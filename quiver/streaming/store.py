"""A batch-log table: the exactly-once sink of the streaming jobs.

Each micro-batch writes its rows once, as its own Parquet folder named by
the batch id, from ``foreachBatch``.  A batch that is replayed after a
restart finds its committed folder (Spark's ``_SUCCESS`` marker) and writes
nothing, so together with the stream's checkpointed source offsets every
input row lands exactly once.  A folder left without the marker by a crash is
never deleted; the batch is written again beside it and readers ignore
uncommitted folders.

Reading merges the logged batches by key:

* ``add``: values are summed (running counts, degree merges),
* ``replace``: the value from the latest batch wins (stateful updates),
* ``append``: rows are kept as they are (edge and quarantine tables).

:meth:`BatchLogTable.compact` folds everything so far into one snapshot in a
new folder, ``since=<next batch>``, where later batches go, too.  Readers and
writers look only into the newest such folder, so their cost depends on the
batches since the last compaction and not on the age of the stream.
"""

from __future__ import annotations

import re
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quiver.sources import files

SUCCESS = "_SUCCESS"
BATCH_COL = "_batch_id"
_BATCH_DIR = re.compile(r"^batch=(\d+)(\.retry-[0-9a-f]+)?$")
_SINCE_DIR = re.compile(r"^since=(\d+)$")
_SNAPSHOT = "snapshot"


class BatchLogTable:
    """A table stored as one folder per streaming micro-batch."""

    def __init__(self, spark: SparkSession, path: str, keys: list[str], mode: str = "add"):
        if mode not in ("add", "replace", "append"):
            raise ValueError(f"unknown mode {mode}")
        self.spark, self.path, self.keys, self.mode = spark, path.rstrip("/"), list(keys), mode

    # ------------------------------------------------------------ file system
    def _written(self, folder: str, name: str) -> str | None:
        """The committed copy of ``name`` in ``folder``: itself, or a retry beside a stale one."""
        if not files.exists(self.spark, f"{folder}/{name}"):
            return None
        for copy in [name, *files.glob_names(self.spark, f"{folder}/{name}.retry-*")]:
            if files.exists(self.spark, f"{folder}/{copy}/{SUCCESS}"):
                return f"{folder}/{copy}"
        return None

    def _target(self, folder: str, name: str) -> str:
        """Where to write ``name``, which has no committed copy yet."""
        stale = files.exists(self.spark, f"{folder}/{name}")
        return f"{folder}/{name}.retry-{uuid.uuid4().hex}" if stale else f"{folder}/{name}"

    def _live(self) -> tuple[int, str, str | None]:
        """First batch of the newest folder with a committed snapshot, the folder, and the snapshot.

        Before the first compaction that is the table's own folder, from batch 0.
        """
        found = [m for m in map(_SINCE_DIR.match, files.child_names(self.spark, self.path)) if m]
        for match in reversed(found):
            folder = f"{self.path}/{match.group()}"
            snapshot = self._written(folder, _SNAPSHOT)
            if snapshot:
                return int(match.group(1)), folder, snapshot
        return 0, self.path, None

    def _batches(self, folder: str) -> dict[int, str]:
        """The committed batches in ``folder`` by their ids."""
        found: dict[int, str] = {}
        for match in filter(None, map(_BATCH_DIR.match, files.child_names(self.spark, folder))):
            if files.exists(self.spark, f"{folder}/{match.group()}/{SUCCESS}"):
                found.setdefault(int(match.group(1)), f"{folder}/{match.group()}")
        return found

    # ------------------------------------------------------------ writing
    def write_batch(self, df: DataFrame, batch_id: int) -> bool:
        """Write one micro-batch unless it is already committed; True when written."""
        since, folder, _ = self._live()
        name = f"batch={batch_id:012d}"
        if batch_id < since or self._written(folder, name):
            return False
        df.withColumn(BATCH_COL, F.lit(int(batch_id)).cast("bigint")).write.parquet(self._target(folder, name))
        return True

    def compact(self) -> None:
        """Fold the snapshot and all committed batches into the snapshot of a new folder."""
        _, folder, _ = self._live()
        batches = self._batches(folder)
        if batches:
            after = f"{self.path}/since={max(batches) + 1:012d}"
            self._merged().write.parquet(self._target(after, _SNAPSHOT))

    # ------------------------------------------------------------ reading
    def _merge(self, rows: DataFrame) -> DataFrame:
        values = [c for c in rows.columns if c not in self.keys and c != BATCH_COL]
        if self.mode == "append":
            return rows
        if self.mode == "add":
            aggs = [F.sum(c).alias(c) for c in values]
        else:
            aggs = [F.max_by(c, BATCH_COL).alias(c) for c in values]
        return rows.groupBy(*self.keys).agg(*aggs, F.max(BATCH_COL).alias(BATCH_COL))

    def _merged(self) -> DataFrame | None:
        _, folder, snapshot = self._live()
        paths = [snapshot] if snapshot else []
        paths += self._batches(folder).values()
        return self._merge(self.spark.read.parquet(*paths)) if paths else None

    def committed(self) -> bool:
        """Whether the table holds a snapshot or a batch."""
        _, folder, snapshot = self._live()
        return bool(snapshot or self._batches(folder))

    def read(self, schema: str | None = None) -> DataFrame:
        """The merged table without the batch column; empty with ``schema`` when nothing is committed."""
        merged = self._merged()
        if merged is None:
            if schema is None:
                raise FileNotFoundError(f"nothing committed in {self.path}")
            return self.spark.createDataFrame([], schema)
        return merged.drop(BATCH_COL)
