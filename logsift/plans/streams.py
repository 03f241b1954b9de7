"""Streaming jobs run to completion over the tables in a folder.

Each function reads its input table as a file stream (``availableNow``), keeps
checkpoint and outputs in a fresh folder under the shared checkpoint folder,
and returns the final table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from logsift.session import scratch_path, table_path
from logsift.sources.entries import ENTRY_SCHEMA
from logsift.streaming import jobs as J
from logsift.streaming import snapshots as SN

RAW_LINE_SCHEMA = T.StructType([
    T.StructField("record_id", T.LongType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("arrived", T.TimestampType()),
    T.StructField("device_id", T.StringType()),
    T.StructField("message", T.StringType()),
])

LABEL_UPDATE_SCHEMA = T.StructType([
    T.StructField("update_seq", T.LongType()),
    T.StructField("doc_id", T.StringType()),
    T.StructField("anomaly_label_iforest", T.IntegerType()),
    T.StructField("anomaly_label_autoencoder", T.IntegerType()),
    T.StructField("explanation_text", T.StringType()),
])


def ingest_entry_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    paths = J.StreamPaths(scratch_path(spark, "entry-stream"))
    lines = J.table_stream(spark, table_path(data_dir, "entry_lines"), ENTRY_SCHEMA)
    J.ingest_entries_stream(lines, paths)
    return J.read_batches(spark, paths.output("entries"), J.ENTRY_TABLE_SCHEMA)


def track_templates_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    paths = J.StreamPaths(scratch_path(spark, "template-stream"))
    raw = J.table_stream(spark, table_path(data_dir, "raw_lines"), RAW_LINE_SCHEMA)
    J.track_templates_stream(raw, paths)
    latest = SN.read_latest(spark, paths.output("registry"))
    return latest if latest is not None else spark.createDataFrame([], J.REGISTRY_SCHEMA)


def upsert_labels_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    paths = J.StreamPaths(scratch_path(spark, "label-stream"))
    target = spark.read.parquet(table_path(data_dir, "label_index"))
    updates = J.table_stream(spark, table_path(data_dir, "label_updates"), LABEL_UPDATE_SCHEMA)
    J.upsert_labels_stream(updates, target, paths)
    return J.current_labels(spark, paths, target)
