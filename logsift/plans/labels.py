"""Jobs over the label table and its updates."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logsift.functions.text import JUNK_PATTERN, is_blank
from logsift.operators import labels as L
from logsift.operators import verdict as V
from logsift.operators.clean import repair_template
from logsift.plans.hits import flat_hits, loaded_hits
from logsift.session import table_path


def read_label_index(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, "label_index"))


def read_label_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, "label_updates"))


def label_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return V.label_counts(read_label_index(spark, data_dir))


def prepare_label_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.prepare_label_updates(read_label_updates(spark, data_dir))


def upsert_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """The label table after merging all updates (not written)."""
    target = read_label_index(spark, data_dir).select(*L.LABEL_COLUMNS)
    return L.upsert_labels(target, prepare_label_updates(spark, data_dir))


def labelled_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every loaded hit with the labels its document has after all updates; NULL without any."""
    merged = upsert_labels(spark, data_dir).select(
        F.col("doc_id").alias("_label_key"), "anomaly_label_iforest", "anomaly_label_autoencoder", "explanation_text")
    hits = loaded_hits(spark, data_dir).select("hit_key", "ts", "doc_id", "device_id")
    return hits.join(merged, F.col("doc_id") == F.col("_label_key"), "left").select(
        *hits.columns, F.col("_label_key").isNotNull().alias("labelled"),
        "anomaly_label_iforest", "anomaly_label_autoencoder", "explanation_text")


@dataclass
class UpsertResult:
    path: str
    updates: int
    skipped_updates: int
    upserted_keys: int


def run_upsert(spark: SparkSession, target: DataFrame, updates: DataFrame,
               snapshot_path: str) -> UpsertResult:
    """Merge ``updates`` into ``target`` and write the result as a new snapshot.

    The skip counter is filled during the write by an observation, so no
    separate pass counts it.
    """
    observed, obs = L.observe_updates(updates)
    prepared = L.prepare_label_updates(observed)
    merged = L.upsert_labels(target.select(*L.LABEL_COLUMNS), prepared)
    L.write_snapshot(merged, snapshot_path)
    counts = obs.get
    keys = L.latest_updates(prepared).count()
    return UpsertResult(snapshot_path, counts["updates"], counts["skipped_updates"], keys)


def audit_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row of run counters over hits and label updates, from single aggregates.

    Every counter is a conditional count in one pass over its table, so the
    whole report costs one job per input table.
    """
    hits = flat_hits(spark, data_dir)
    repaired = repair_template(hits.withColumn(
        "template", F.when(F.col("ts").isNotNull(), F.col("template"))))
    junk = F.coalesce(F.col("template").rlike(JUNK_PATTERN), F.lit(False))
    hit_counts = repaired.agg(
        F.count(F.lit(1)).alias("hits"),
        F.count_if(F.col("ts").isNull()).alias("bad_timestamps"),
        F.count_if(F.col("ts").isNotNull() & junk).alias("junk_templates"),
        F.count_if(F.col("ts").isNotNull() & ~junk).alias("kept_hits"))
    updates = read_label_updates(spark, data_dir)
    index_keys = read_label_index(spark, data_dir).select("doc_id", F.lit(True).alias("_known"))
    keys = (updates.where(~is_blank(F.col("doc_id"))).select("doc_id").distinct()
                   .join(index_keys, "doc_id", "left"))
    key_counts = keys.agg(F.count(F.lit(1)).alias("upserted_keys"),
                          F.count_if(F.col("_known").isNull()).alias("inserted_keys"))
    skipped = updates.agg(F.count_if(is_blank(F.col("doc_id"))).alias("skipped_updates"))
    names = ("hits", "bad_timestamps", "junk_templates", "kept_hits",
             "skipped_updates", "upserted_keys", "inserted_keys")
    # Each part fills its own counters; summing the stacked one-row parts gives one row.
    parts = [p.select(*[(F.col(n) if n in p.columns else F.lit(0)).cast("long").alias(n)
                        for n in names]) for p in (hit_counts, skipped, key_counts)]
    stacked = parts[0].unionByName(parts[1]).unionByName(parts[2])
    return stacked.agg(*[F.sum(n).cast("long").alias(n) for n in names])


def detection_updates(detected: DataFrame) -> DataFrame:
    """Label updates from a detection result, one per document.

    A document reached through several hits takes the labels of its latest
    hit by (ts, hit_key); ``update_seq`` is that hit's event time in
    microseconds, so later detections win in later merges.
    """
    order = F.struct("ts", "hit_key")
    fields = F.struct(F.unix_micros("ts").alias("update_seq"), "anomaly_label_iforest",
                      "anomaly_label_autoencoder", "explanation_text")
    latest = (detected.where(F.col("doc_id").isNotNull())
                      .groupBy("doc_id").agg(F.max_by(fields, order).alias("_u")))
    return latest.select(F.col("_u.update_seq").alias("update_seq"), "doc_id",
                         "_u.anomaly_label_iforest", "_u.anomaly_label_autoencoder",
                         "_u.explanation_text")


def label_write_back(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect anomalies, turn them into updates and merge them into the label table."""
    from logsift.plans.detect import document_anomalies
    updates = L.prepare_label_updates(detection_updates(document_anomalies(spark, data_dir)))
    target = read_label_index(spark, data_dir).select(*L.LABEL_COLUMNS)
    return L.upsert_labels(target, updates)
