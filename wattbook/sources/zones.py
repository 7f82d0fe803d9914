"""A folder of Parquet tables with committed versions.

Every write of a table goes to a new version folder ``<root>/<name>/run=<run_id>``; Spark's
job commit marks the folder complete (``_SUCCESS``). Readers take the newest complete
version, so nobody reads a half-written table, and a run that stops part-way can be resumed
with the same ``run_id`` without duplicating anything. Old versions are kept; retention is
left to the operator.
"""

from __future__ import annotations

import datetime as _dt
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession


def new_run_id(now: _dt.datetime | None = None) -> str:
    """A sortable run identifier: UTC time stamp plus a random suffix."""
    now = now or _dt.datetime.now(_dt.timezone.utc)
    return now.strftime("%Y%m%dT%H%M%S%f") + "-" + uuid.uuid4().hex[:8]


class TableStore:
    """Versioned Parquet tables under one root folder (any Hadoop-compatible file system)."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        jvm = spark._jvm
        self._Path = jvm.org.apache.hadoop.fs.Path
        self._fs = self._Path(self.root).getFileSystem(spark._jsc.hadoopConfiguration())

    def version_path(self, name: str, run_id: str) -> str:
        return f"{self.root}/{name}/run={run_id}"

    def is_committed(self, name: str, run_id: str) -> bool:
        return self._fs.exists(self._Path(self.version_path(name, run_id) + "/_SUCCESS"))

    def committed_versions(self, name: str) -> list[str]:
        """Run ids of the complete versions, in the order in which they were committed."""
        folder = self._Path(f"{self.root}/{name}")
        if not self._fs.exists(folder):
            return []
        runs = []
        for status in self._fs.listStatus(folder):
            child = status.getPath().getName()
            done = self._Path(status.getPath().toString() + "/_SUCCESS")
            if child.startswith("run=") and self._fs.exists(done):
                runs.append((self._fs.getFileStatus(done).getModificationTime(), child[len("run="):]))
        return [run_id for _, run_id in sorted(runs)]

    def latest_path(self, name: str) -> str:
        runs = self.committed_versions(name)
        if not runs:
            raise FileNotFoundError(f"table {name} has no committed version under {self.root}")
        return self.version_path(name, runs[-1])

    def write(self, name: str, df: DataFrame, run_id: str, partition_by: Sequence[str] = ()) -> str:
        """Write ``df`` as version ``run_id`` of ``name`` (replacing only an uncommitted attempt
        of that same version) and return its folder."""
        path = self.version_path(name, run_id)
        df.write.mode("overwrite").partitionBy(*partition_by).parquet(path)
        return path

    def read(self, name: str, run_id: str | None = None) -> DataFrame:
        path = self.version_path(name, run_id) if run_id else self.latest_path(name)
        return self.spark.read.parquet(path)

    def name_version(self, name: str, run_id: str) -> DataFrame:
        """Let the catalog table ``name`` stand for version ``run_id`` and return that version.

        The catalog entry moves from one complete folder to the next, so ``spark.table(name)``
        always finds a whole table and queries that still read the old version keep its files. An
        entry for other columns is made anew; that leaves its files alone, too.
        """
        path, rows = self.version_path(name, run_id), self.read(name, run_id)
        known = self.spark.catalog.tableExists(name)
        if known and self.spark.catalog.getTable(name).tableType == "EXTERNAL" and self.spark.table(name).dtypes != rows.dtypes:
            self.spark.sql(f"DROP TABLE `{name}`")
            known = False
        if known:
            location = path.replace("\\", "\\\\").replace("'", "\\'")
            self.spark.sql(f"ALTER TABLE `{name}` SET LOCATION '{location}'")
            self.spark.catalog.refreshTable(name)
        else:
            self.spark.catalog.createTable(name, path=path, source="parquet")
        return rows

    def size_bytes(self, name: str, run_id: str) -> int | None:
        path = self._Path(self.version_path(name, run_id))
        if not self._fs.exists(path):
            return None
        return int(self._fs.getContentSummary(path).getLength())


def store_parquet(path: str):
    """A ``store`` callable: writes a frame to ``path`` once and returns a frame over the files."""

    def store(df: DataFrame) -> DataFrame:
        df.write.mode("error").parquet(path)
        return df.sparkSession.read.parquet(path)

    return store
