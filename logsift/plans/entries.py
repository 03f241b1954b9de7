"""Jobs over parsed-entry JSON Lines and the stored template registry."""

from __future__ import annotations

import datetime as dt
import logging
import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from logsift.functions.timestamps import iso_utc_text
from logsift.operators import templates as TP
from logsift.session import scratch_path, table_path
from logsift.sources import entries as E
from logsift.sources.files import write_jsonl
from logsift.streaming import snapshots as SN

UTC = dt.timezone.utc
LOG = logging.getLogger(__name__)


def entry_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.read_entry_lines(spark, table_path(data_dir, "entry_lines"))


def template_state(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, "template_state"))


def ingest_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed entries of every line that is a complete JSON object."""
    return E.typed_entries(entry_lines(spark, data_dir))


def malformed_entries(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Write the lines that are no complete JSON object, log how many there are and return them.

    Without ``out_path`` the table goes to a new folder under the checkpoint folder.
    """
    out_path = out_path or scratch_path(spark, "malformed-entries")
    counted = Observation("malformed entries")
    lines = E.quarantined(entry_lines(spark, data_dir)).withColumnRenamed("raw", "body")
    lines.observe(counted, F.count(F.lit(1)).alias("lines")).write.parquet(out_path)
    LOG.info("%d malformed entries written to %s", counted.get["lines"], out_path)
    return spark.read.parquet(out_path)


def tag_suspicious_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.tag_suspicious(entry_lines(spark, data_dir))


def run_tag_entries(spark: SparkSession, in_path: str, out_path: str, quarantine_path: str) -> int:
    """Tag a file or folder of JSON Lines entries and write it anew; returns how many lines were quarantined.

    ``out_path`` gets one tagged object per line, ``quarantine_path`` the lines that
    are no complete JSON object, with their numbers.  Neither may exist yet.
    """
    lines = E.read_entry_text(spark, in_path)
    E.tag_suspicious(lines).select("record").write.text(out_path)
    write_jsonl(E.quarantined(lines), quarantine_path, mode="errorifexists")
    return spark.read.text(quarantine_path).count()


def hashed_entries(lines: DataFrame) -> DataFrame:
    """Entries with a text template and the id recomputed from it."""
    typed = E.typed_entries(lines).where(F.col("template").isNotNull())
    return typed.withColumn("stored_id", F.col("template_id")).withColumn(
        "template_id", TP.template_sha1("template"))


def template_sha1(spark: SparkSession, data_dir: str) -> DataFrame:
    h = hashed_entries(entry_lines(spark, data_dir))
    matches = F.coalesce(F.col("stored_id") == F.col("template_id"), F.lit(False))
    return h.select("line_no", "template", "template_id", matches.alias("id_matches"))


def template_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    """A fresh registry of one batch, times as ISO UTC text with microseconds."""
    reg = TP.registry(hashed_entries(entry_lines(spark, data_dir)))
    return reg.select("template_id", "count", iso_utc_text("first_seen").alias("first_seen"),
                      iso_utc_text("last_seen").alias("last_seen"))


def new_templates(spark: SparkSession, data_dir: str) -> DataFrame:
    batch = hashed_entries(entry_lines(spark, data_dir)).drop("stored_id", "has_tags")
    fresh = TP.first_sightings(batch, template_state(spark, data_dir))
    return fresh.select("template_id", "line_no", "template", "cluster_size", "ts",
                        "device_id", "sample_first")


def track_templates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The registry after adding this batch to the stored state (not written)."""
    batch = hashed_entries(entry_lines(spark, data_dir))
    return TP.merge_registry(template_state(spark, data_dir), TP.registry(batch))


@dataclass
class TrackResult:
    delta_path: str
    full_path: str
    state_path: str


def run_track_templates(spark: SparkSession, state: DataFrame, lines: DataFrame,
                        out_dir: str, batch_id: int) -> TrackResult:
    """Resume, add a batch, emit new clusters and save the state.

    The job resumes from the newest state it saved under ``out_dir`` for a smaller
    ``batch_id``, or from ``state`` before the first batch.  Outputs are written
    before the state, each under a folder named by ``batch_id`` and overwritten on a
    replay, so running a batch again yields the same files and counts nothing twice.
    The full output is the set of all delta folders.
    """
    states = os.path.join(out_dir, "state")
    state = SN.read_latest(spark, states, state, before=batch_id)
    batch = hashed_entries(lines).drop("stored_id", "has_tags")
    delta = TP.first_sightings(batch, state)
    delta_path = os.path.join(out_dir, "delta", f"batch_id={batch_id}")
    write_jsonl(delta, delta_path, mode="overwrite")
    merged = TP.merge_registry(state, TP.registry(batch)).drop("is_new")
    state_path = SN.write_snapshot(merged, states, batch_id)
    return TrackResult(delta_path, os.path.join(out_dir, "delta"), state_path)


def stale_templates(spark: SparkSession, data_dir: str,
                    as_of: dt.datetime = dt.datetime(2024, 4, 1, tzinfo=UTC)) -> DataFrame:
    ids = hashed_entries(entry_lines(spark, data_dir)).select("template_id")
    return TP.stale_templates(template_state(spark, data_dir), ids, as_of)
