"""Structured Streaming jobs: entry ingestion, template tracking, label merging.

All three read files as they arrive and are resumable from a checkpoint
location.  Outputs are written per micro-batch id with overwrite, so a batch
replayed after a failure rewrites the same folder and nothing is lost or
counted twice.

* ``ingest_entries_stream`` appends typed entries and quarantines bad lines.
* ``track_templates_stream`` deduplicates line ids (state keyed by
  ``record_id``; a copy is skipped however late it arrives), aggregates per
  template in update mode and merges the changed templates into a registry
  snapshot; templates absent from the previous snapshot are written to the
  delta output first, so each is emitted exactly once.
* ``upsert_labels_stream`` merges each micro-batch of label updates into the
  latest label snapshot; the applied ``update_seq`` per key is kept so that an
  older update arriving later never overwrites a newer one.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from logsift.functions.text import is_blank, mask_variables
from logsift.operators import labels as L
from logsift.operators import templates as TP
from logsift.sources import entries as E
from logsift.streaming import snapshots as SN


@dataclass
class StreamPaths:
    """Where a streaming job keeps its checkpoint and outputs."""

    root: str

    @property
    def checkpoint(self) -> str:
        return os.path.join(self.root, "checkpoint")

    def output(self, name: str) -> str:
        return os.path.join(self.root, name)


def file_stream(spark: SparkSession, folder: str, schema: T.StructType, pattern: str | None = None,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Parquet files arriving in ``folder`` (optionally filtered by file name)."""
    reader = spark.readStream.schema(schema)
    if pattern:
        reader = reader.option("pathGlobFilter", pattern)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def table_stream(spark: SparkSession, path: str, schema: T.StructType,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """A Parquet table as a stream, stored as one file or as a folder of part files."""
    if SN.is_folder(spark, path):
        return file_stream(spark, path, schema, None, max_files_per_trigger)
    folder, name = os.path.split(path)
    return file_stream(spark, folder, schema, name, max_files_per_trigger)


def _run(query_builder, available_now: bool):
    writer = query_builder.trigger(availableNow=True) if available_now else query_builder
    q = writer.start()
    if available_now:
        q.awaitTermination()
    return q


# ------------------------------------------------------------------ entries

def ingest_entries_stream(lines: DataFrame, paths: StreamPaths, available_now: bool = True):
    """Stream parsed-entry lines into ``entries`` and ``quarantine`` folders."""
    table, bad = paths.output("entries"), paths.output("quarantine")

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        E.typed_entries(batch, with_tags=False).write.mode("overwrite").parquet(
            SN.snapshot_path(table, batch_id))
        E.quarantined(batch).write.mode("overwrite").parquet(SN.snapshot_path(bad, batch_id))
        batch.unpersist()

    builder = (lines.writeStream.foreachBatch(write_batch)
               .option("checkpointLocation", paths.checkpoint))
    return _run(builder, available_now)


def read_batches(spark: SparkSession, base: str, schema: T.StructType) -> DataFrame:
    """All committed batch folders under ``base`` as one table."""
    ids = SN.committed_ids(spark, base)
    if not ids:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*[SN.snapshot_path(base, i) for i in ids])


ENTRY_TABLE_SCHEMA = T.StructType([
    T.StructField("line_no", T.LongType()),
    T.StructField("template_id", T.StringType()),
    T.StructField("template", T.StringType()),
    T.StructField("cluster_size", T.LongType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("device_id", T.StringType()),
    T.StructField("sample_first", T.StringType()),
])


# ---------------------------------------------------------------- templates

REGISTRY_SCHEMA = T.StructType([
    T.StructField("template_id", T.StringType()),
    T.StructField("template", T.StringType()),
    T.StructField("count", T.LongType()),
    T.StructField("first_seen", T.TimestampType()),
    T.StructField("last_seen", T.TimestampType()),
])


def track_templates_stream(raw: DataFrame, paths: StreamPaths, available_now: bool = True):
    """Keep the template registry of arriving raw lines and emit new templates once."""
    spark = raw.sparkSession
    registry_base, delta_base = paths.output("registry"), paths.output("delta")
    lines = (raw.dropDuplicates(["record_id"])
                .withColumn("template", mask_variables(F.col("message")))
                .where(F.col("template").isNotNull() & (F.col("template") != ""))
                .withColumn("template_id", TP.template_sha1("template")))
    agg = lines.groupBy("template_id").agg(
        F.first("template").alias("template"), F.count(F.lit(1)).alias("count"),
        F.min("ts").alias("first_seen"), F.max("ts").alias("last_seen"))

    def merge_batch(changed: DataFrame, batch_id: int) -> None:
        changed = changed.select(*REGISTRY_SCHEMA.fieldNames()).persist()
        previous = SN.read_latest(spark, registry_base,
                                  spark.createDataFrame([], REGISTRY_SCHEMA), before=batch_id)
        fresh = changed.join(previous.select("template_id"), "template_id", "left_anti")
        fresh.write.mode("overwrite").parquet(SN.snapshot_path(delta_base, batch_id))
        merged = (previous.join(changed.select("template_id"), "template_id", "left_anti")
                          .unionByName(changed))
        SN.write_snapshot(merged, registry_base, batch_id)
        changed.unpersist()

    builder = (agg.writeStream.outputMode("update").foreachBatch(merge_batch)
               .option("checkpointLocation", paths.checkpoint))
    return _run(builder, available_now)


# ------------------------------------------------------------------- labels

def upsert_labels_stream(updates: DataFrame, target: DataFrame, paths: StreamPaths,
                         available_now: bool = True):
    """Merge arriving label updates into the label table, one snapshot per batch."""
    spark = updates.sparkSession
    table_base, metrics_base = paths.output("labels"), paths.output("metrics")
    initial = target.select(*L.LABEL_COLUMNS).withColumn("applied_seq", F.lit(None).cast("long"))

    def merge_batch(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        previous = SN.read_latest(spark, table_base, initial, before=batch_id)
        merged = L.upsert_newer(previous, L.prepare_label_updates(batch))
        SN.write_snapshot(merged, table_base, batch_id)
        (batch.agg(F.lit(batch_id).alias("batch_id"), F.count(F.lit(1)).alias("updates"),
                   F.count_if(is_blank(F.col("doc_id"))).alias("skipped_updates"))
              .write.mode("overwrite").parquet(SN.snapshot_path(metrics_base, batch_id)))
        batch.unpersist()

    builder = (updates.writeStream.foreachBatch(merge_batch)
               .option("checkpointLocation", paths.checkpoint))
    return _run(builder, available_now)


def current_labels(spark: SparkSession, paths: StreamPaths, initial: DataFrame) -> DataFrame:
    """The latest committed label snapshot (the initial table before any batch)."""
    latest = SN.read_latest(spark, paths.output("labels"))
    return (latest if latest is not None else initial).select(*L.LABEL_COLUMNS)
