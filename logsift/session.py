"""Session helpers: a recommended SparkSession and shared scratch locations.

Jobs that write intermediate tables (checkpoints, state snapshots, round
trips) put them under the folder named by ``spark.checkpoint.dir``.  On a
cluster that setting must name shared storage; it is read from the session,
never invented, except on a ``local`` master where a private temporary folder
is an acceptable fallback.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    # Checkpointed tables go when nothing refers to them any more.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Streaming state (line ids seen, per-template registry rows) grows with the
    # input; RocksDB keeps it off the JVM heap and checkpoints only changes.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
# Heap for a local master, where the driver JVM also runs the tasks.
LOCAL_DRIVER_MEMORY = "16g"
# Rows of a short table that may be sent to every task, some tens of megabytes.
LOOKUP_ROWS = 200_000


def build_session(app_name: str = "logsift", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the settings the library expects.

    Event times are handled as UTC instants, so the session time zone is UTC.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
        if master.startswith("local") and not (conf or {}).get("spark.driver.memory"):
            builder = builder.config("spark.driver.memory", LOCAL_DRIVER_MEMORY)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and scratch tables.

    Returns ``spark.checkpoint.dir``.  When it is unset on a local master a
    fresh temporary folder is created and registered; on a cluster an unset
    value is an error, because a machine-local folder would not survive the
    loss of an executor.
    """
    sc = spark.sparkContext
    base = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None)
    if not base:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir must name a shared folder on a cluster")
        base = tempfile.mkdtemp(prefix="logsift-")
        spark.conf.set("spark.checkpoint.dir", base)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(base)
    return base


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique path under the shared folder for one run's output."""
    base = shared_dir(spark)
    sep = "" if base.endswith("/") else "/"
    return f"{base}{sep}logsift/{name}-{uuid.uuid4().hex[:12]}"


class ScratchTable:
    """A table written under the shared folder for one run, which reads it again and then drops it."""

    def __init__(self, rows: DataFrame, name: str):
        self._spark = rows.sparkSession
        self._path = scratch_path(self._spark, name)
        rows.write.parquet(self._path)

    def read(self) -> DataFrame:
        return self._spark.read.parquet(self._path)

    def drop(self) -> None:
        folder = self._spark.sparkContext._jvm.org.apache.hadoop.fs.Path(self._path)
        folder.getFileSystem(self._spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder.

    Used before iterative work (model fits) so that a lost executor recomputes
    from the checkpoint instead of from the source scan.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def lookup(table: DataFrame) -> DataFrame:
    """A table to join to many rows, written once; while it is small each task gets all of it, so those rows stay in place."""
    table = cut_lineage(table)
    return F.broadcast(table) if table.count() <= LOOKUP_ROWS else table


def table_path(data_dir: str, name: str) -> str:
    """Path of the Parquet table ``name`` inside ``data_dir``."""
    return os.path.join(data_dir, f"{name}.parquet")
