"""Versioned table snapshots keyed by micro-batch id.

Plain Parquet has no MERGE, so a keyed table maintained by a stream is a
series of snapshots ``<base>/batch_id=<n>``.  Batch ``n`` reads the newest
committed snapshot with a smaller id and writes its own folder, which a replay
of the same batch id overwrites with identical content.  A snapshot counts as
committed once Spark's ``_SUCCESS`` marker is present.  Paths go through the
Hadoop FileSystem API, so any storage Spark can write works.
"""

from __future__ import annotations

import re
from urllib.parse import quote, unquote

from pyspark.sql import DataFrame, SparkSession

_BATCH_DIR = re.compile(r"^batch_id=(\d+)$")


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return fs.exists(p) and fs.getFileStatus(p).isDirectory()


def committed_ids(spark: SparkSession, base: str) -> list[int]:
    """Batch ids under ``base`` whose snapshot finished writing."""
    fs, root = _fs(spark, base)
    if not fs.exists(root):
        return []
    jvm = spark.sparkContext._jvm
    ids = []
    for status in fs.listStatus(root):
        m = _BATCH_DIR.match(status.getPath().getName())
        if m and fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
            ids.append(int(m.group(1)))
    return sorted(ids)


def snapshot_path(base: str, batch_id: int) -> str:
    sep = "" if base.endswith("/") else "/"
    return f"{base}{sep}batch_id={batch_id}"


def latest_before(spark: SparkSession, base: str, batch_id: int | None = None) -> str | None:
    """Path of the newest committed snapshot with id < ``batch_id`` (any id if None)."""
    ids = [i for i in committed_ids(spark, base) if batch_id is None or i < batch_id]
    return snapshot_path(base, ids[-1]) if ids else None


def write_snapshot(df: DataFrame, base: str, batch_id: int) -> str:
    path = snapshot_path(base, batch_id)
    df.write.mode("overwrite").parquet(path)
    return path


def read_latest(spark: SparkSession, base: str, initial: DataFrame | None = None,
                before: int | None = None) -> DataFrame | None:
    path = latest_before(spark, base, before)
    if path is None:
        return initial
    return spark.read.parquet(path)


def _named_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/after={quote(name, safe='')}"


def committed_names(spark: SparkSession, base: str) -> list[str]:
    """Names of the finished snapshots that ``write_named`` left under ``base``, in code-point order."""
    fs, root = _fs(spark, base)
    if not fs.exists(root):
        return []
    done = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    found = [status.getPath() for status in fs.listStatus(root) if status.getPath().getName().startswith("after=")]
    return sorted(unquote(p.getName().removeprefix("after=")) for p in found if fs.exists(done(p, "_SUCCESS")))


def write_named(df: DataFrame, base: str, name: str) -> None:
    """Write the state of a table after the batch ``name``; what an interrupted run left of it is replaced."""
    df.write.mode("overwrite").parquet(_named_path(base, name))


def read_named(spark: SparkSession, base: str, initial: DataFrame, before: str | None = None) -> DataFrame:
    """The snapshot with the last name, or the last one before ``before``; ``initial`` if there is none."""
    names = [n for n in committed_names(spark, base) if before is None or n < before]
    return spark.read.parquet(_named_path(base, names[-1])) if names else initial
