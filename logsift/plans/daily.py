"""Jobs that go on from day to day: loading the hits, the template registry, and templates for new lines."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logsift.functions.text import JUNK_PATTERN
from logsift.functions.timestamps import utc_date
from logsift.operators import clean as C
from logsift.operators import templates as TP
from logsift.plans.entries import template_state
from logsift.plans.hits import UTC, flat_hits, loaded_hits
from logsift.plans.raw import raw_lines
from logsift.session import cut_lineage, scratch_path, table_path
from logsift.sources.hits import read_hits
from logsift.streaming import snapshots as SN


def add_missing_rows(rows: DataFrame, path: str, key: str, partition_by: str | None = None) -> None:
    """Append the rows whose ``key`` the table at ``path`` doesn't hold yet, so a repeated load adds nothing."""
    spark = rows.sparkSession
    if SN.is_folder(spark, path):
        rows = rows.join(spark.read.schema(f"{key} string").parquet(path).select(key), key, "left_anti")
    if partition_by:
        # Ranges split a busy day over several files and keep quiet ones in one.
        rows.repartitionByRange(partition_by, key).write.mode("append").partitionBy(partition_by).parquet(path)
    else:
        rows.write.mode("append").parquet(path)


def load_daily_indexes(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the cleaned hits by event day and report what became of each daily index.

    ``out_dir`` gets the tables ``hits``, divided by ``event_day``, and
    ``invalid_time``, the hits without a valid time with their raw time.  Without it
    they go to a new folder under the checkpoint folder.
    """
    out_dir = out_dir or scratch_path(spark, "daily-load")
    hits = C.repair_template(flat_hits(spark, data_dir))
    junk = F.coalesce(F.col("template").rlike(JUNK_PATTERN), F.lit(False))
    hits = cut_lineage(hits.select(
        "_index", "ts_raw", *C.LOADED_COLUMNS, utc_date("ts").alias("event_day"),
        F.when(F.col("ts").isNull(), "invalid").when(junk, "junk").otherwise("kept").alias("_fate")))
    kept = hits.where("_fate = 'kept'").select(*C.LOADED_COLUMNS, "event_day")
    add_missing_rows(kept, os.path.join(out_dir, "hits"), "hit_key", "event_day")
    invalid = hits.where("_fate = 'invalid'").select("hit_key", F.col("ts_raw").alias("raw"), "doc_id", "device_id")
    add_missing_rows(invalid, os.path.join(out_dir, "invalid_time"), "hit_key")

    fate = lambda name: F.count_if(F.col("_fate") == name)
    fates = hits.groupBy("_index").agg(
        F.count(F.lit(1)).alias("_distinct"), fate("invalid").alias("bad_timestamps"), fate("junk").alias("junk_templates"),
        fate("kept").alias("written"), F.count_distinct(F.when(F.col("_fate") == "kept", F.col("event_day"))).alias("event_days"))
    read = read_hits(spark, table_path(data_dir, "log_hits")).groupBy("_index").agg(F.count(F.lit(1)).alias("rows_read"))
    return read.join(fates, "_index").select(
        "_index", "rows_read", (F.col("rows_read") - F.col("_distinct")).alias("copies"), "bad_timestamps",
        "junk_templates", "written", "event_days")


def merge_daily_registry(spark: SparkSession, data_dir: str, registry_dir: str | None = None) -> DataFrame:
    """The template registry after one run per daily index, each on the snapshot of the run before.

    A run writes a snapshot named after its index and starts from the newest one of an
    earlier index, wherever that came from, so the folders of later days need not hold the old
    indexes.  An index that has a snapshot already is not merged again.
    """
    registry_dir = registry_dir or scratch_path(spark, "daily-registry")
    stored = template_state(spark, data_dir).select("template_id", "count", "first_seen", "last_seen")
    known = loaded_hits(spark, data_dir).where(F.col("tpl_hash") != C.UNKNOWN_TEMPLATE_HASH)
    batches = cut_lineage(known.groupBy("_index", F.col("tpl_hash").alias("template_id")).agg(
        F.count(F.lit(1)).alias("count"), F.min("ts").alias("first_seen"), F.max("ts").alias("last_seen")))
    indexes = {row["_index"] for row in batches.select("_index").distinct().collect()}
    for index in sorted(indexes - set(SN.committed_names(spark, registry_dir))):
        state = SN.read_named(spark, registry_dir, stored, before=index)
        merged = TP.merge_registry(state, batches.where(F.col("_index") == index)).drop("is_new")
        SN.write_named(merged, registry_dir, index)
    return SN.read_named(spark, registry_dir, stored)


def match_new_lines(spark: SparkSession, data_dir: str, first_new: dt.datetime = dt.datetime(2024, 3, 25, tzinfo=UTC),
                    store_dir: str | None = None) -> DataFrame:
    """The template of each line that arrived from ``first_new`` on, from those mined earlier where one fits.

    Only lines that no stored template fits are mined, and what they give is added to the store,
    so a template keeps its id from day to day.  ``store_dir`` holds the table ``templates``; if that
    isn't there, it is first mined from the earlier lines.  Without a folder a new one under the checkpoint folder is used.
    """
    path = os.path.join(store_dir or scratch_path(spark, "mined-templates"), "templates")
    lines = cut_lineage(TP.masked_lines(raw_lines(spark, data_dir).select("record_id", "arrived", "message"))
                        .where("template != ''").select("record_id", "arrived", "template"))
    if not SN.is_folder(spark, path):
        TP.with_mined_templates(lines.where(F.col("arrived") < first_new)).select("template").distinct().write.parquet(path)
    new = lines.where(F.col("arrived") >= first_new).select("record_id", "template")
    matched = cut_lineage(new.join(TP.match_templates(new, spark.read.parquet(path)), "template", "left"))
    known = matched.where("matched IS NOT NULL").select("record_id", F.col("matched").alias("template"), F.lit(False).alias("is_new"))
    mined = TP.with_mined_templates(matched.where("matched IS NULL").select("record_id", "template"))
    # Written before the store grows, as it is read from there.
    result = cut_lineage(known.unionByName(mined.withColumn("is_new", F.lit(True))))
    add_missing_rows(result.where("is_new").select("template").distinct(), path, "template")
    return result.select("record_id", TP.template_sha1("template").alias("template_id"), "template", "is_new")
