"""Incidents that are kept current while hits arrive, in any order.

There is no watermark: a hit counts at its own time, however late it comes, and one dated far
ahead closes nothing.  What a new hit can change is bounded all the same.  It alters burst counts
only from its own time on, and joins only incidents that end less than the limit before it.  So
each batch computes, per template, the time from there on again and keeps all earlier incidents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logsift.operators import bursts as B
from logsift.operators import clean as C
from logsift.plans.hits import cleaned_hits, keyword_flag
from logsift.plans.incidents import LIMIT_SECONDS, group_incidents
from logsift.session import cut_lineage, scratch_path, table_path
from logsift.sources.hits import HIT_SCHEMA, flatten_hits
from logsift.streaming import snapshots as SN
from logsift.streaming.jobs import StreamPaths, read_batches, table_stream

_LIMIT = LIMIT_SECONDS * 1_000_000
HIT_COLUMNS = ["hit_key", "ts", "tpl_hash", "cluster_size", "device_id"]
ARRIVED_SCHEMA = "hit_key string, ts timestamp, tpl_hash string, cluster_size long, device_id string, keyword_flag boolean"
INCIDENT_SCHEMA = ("tpl_hash string, started_at timestamp, ended_at timestamp, hits long, burst_hits long, "
                   "keyword_hits long, lines long, devices long, peak_burst long")


def merge_arrivals(incidents: DataFrame, hits: DataFrame, new: DataFrame, thresholds: DataFrame) -> DataFrame:
    """The incident table after ``new`` hits arrived; ``hits`` holds all so far, the new ones included."""
    first = new.groupBy("tpl_hash").agg(F.min(F.unix_micros("ts")).alias("_first"))
    touched = (incidents.join(first, "tpl_hash").where(F.unix_micros("ended_at") > F.col("_first") - _LIMIT)
               .groupBy("tpl_hash").agg(F.min(F.unix_micros("started_at")).alias("_open")))
    starts = cut_lineage(first.join(touched, "tpl_hash", "left").select("tpl_hash", F.least("_first", "_open").alias("_from")))
    earliest = starts.agg(F.min("_from")).first()[0]
    if earliest is None:
        return incidents
    # The plain comparison lets the scan skip files of older hits.
    recent = (hits.where(F.col("ts") > F.timestamp_micros(F.lit(earliest - _LIMIT))).join(starts, "tpl_hash")
              .where(F.unix_micros("ts") > F.col("_from") - _LIMIT))
    rolled = B.rolling_burst_count(cut_lineage(recent))
    flagged = B.flag_bursts(B.attach_thresholds(rolled, thresholds))
    alerts = flagged.where("burst_flag = 1 OR keyword_flag").where(F.unix_micros("ts") >= F.col("_from"))
    settled = (incidents.join(starts, "tpl_hash", "left")
               .where(F.col("_from").isNull() | (F.unix_micros("started_at") < F.col("_from"))).drop("_from"))
    return settled.unionByName(group_incidents(alerts))


def track_incidents(arriving: DataFrame, thresholds: DataFrame, paths: StreamPaths) -> None:
    """Process what has arrived on the stream of cleaned hits; a later call goes on from there.

    Copies of a hit are skipped however late they come.  A batch that is repeated after a failure
    writes the same folders again, so it counts once.
    """
    spark = arriving.sparkSession
    hit_base, incident_base = paths.output("hits"), paths.output("incidents")
    none = spark.createDataFrame([], INCIDENT_SCHEMA)
    schema = spark.createDataFrame([], ARRIVED_SCHEMA).schema

    def merge_batch(batch: DataFrame, batch_id: int) -> None:
        new = spark.read.schema(schema).parquet(SN.write_snapshot(batch, hit_base, batch_id))
        incidents = SN.read_latest(spark, incident_base, none, before=batch_id)
        hits = read_batches(spark, hit_base, schema)
        SN.write_snapshot(merge_arrivals(incidents, hits, new, thresholds), incident_base, batch_id)

    (arriving.dropDuplicates(["hit_key"]).writeStream.foreachBatch(merge_batch)
     .option("checkpointLocation", paths.checkpoint).trigger(availableNow=True).start().awaitTermination())


def incident_stream(spark: SparkSession, data_dir: str, first_new: str = "logs-2024.03.25", state_dir: str | None = None,
                    max_files_per_trigger: int | None = None) -> DataFrame:
    """Incidents among the hits of the indexes from ``first_new`` on, read as a stream.

    Hits burst by the thresholds of the earlier indexes, which are learnt once and kept in
    ``state_dir`` with the stream's state.  A run with the same folder goes on where the last one
    stopped.  Without a folder, a new one under the checkpoint folder is used.
    """
    paths = StreamPaths(state_dir or scratch_path(spark, "incident-stream"))
    limits = paths.output("thresholds")
    if not SN.latest_before(spark, limits):
        past = cut_lineage(cleaned_hits(spark, data_dir).where(F.col("_index") < first_new).select(*HIT_COLUMNS))
        SN.write_snapshot(B.template_thresholds(B.rolling_burst_count(past)), limits, 0)
    thresholds = SN.read_latest(spark, limits)
    raw = table_stream(spark, table_path(data_dir, "log_hits"), HIT_SCHEMA, max_files_per_trigger)
    flat = C.with_template_hash(C.with_event_time(flatten_hits(raw.where(F.col("_index") >= first_new))))
    arriving = C.clean_loaded(C.valid_time(flat)).select(*HIT_COLUMNS, keyword_flag().alias("keyword_flag"))
    track_incidents(arriving, thresholds, paths)
    return SN.read_latest(spark, paths.output("incidents"), spark.createDataFrame([], INCIDENT_SCHEMA))
