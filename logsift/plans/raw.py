"""Jobs over raw syslog lines: masking, mining and the batch registry."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logsift.functions.timestamps import iso_utc_text
from logsift.operators import templates as TP
from logsift.session import cut_lineage, scratch_path, table_path
from logsift.sources.files import write_jsonl


def raw_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, "raw_lines"))


def mask_variables(spark: SparkSession, data_dir: str) -> DataFrame:
    return TP.masked_lines(raw_lines(spark, data_dir)).select("record_id", "template")


def mine_templates(spark: SparkSession, data_dir: str) -> DataFrame:
    masked = TP.masked_lines(raw_lines(spark, data_dir).select("record_id", "ts", "message"))
    return TP.mine_templates(masked)


def raw_template_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Registry of all raw lines by masked message (batch form of the stream)."""
    masked = TP.masked_lines(raw_lines(spark, data_dir).select("record_id", "ts", "message"))
    lines = (masked.where(F.col("template").isNotNull() & (F.col("template") != ""))
                   .withColumn("template_id", TP.template_sha1("template")))
    reg = TP.registry(lines, extra=("template",))
    return reg.select("template_id", "template", "count", "first_seen", "last_seen")


def nested_documents(documents: DataFrame) -> DataFrame:
    """Documents in the nested form in which exported hits hold them."""
    metadata = F.struct("template", "sample_first", "sample_last", "tpl_hash", "cluster_size", "device_id")
    features = F.struct("tpl_hash", F.col("template").alias("tpl_text"), "tpl_len", "var_cnt",
                        iso_utc_text("ts").alias("hour"), "msg_len", "word_count", "has_numbers")
    key = F.concat_ws("/", "tpl_hash", "device_id", iso_utc_text("window_start"))
    return documents.select(iso_utc_text("ts").alias("@timestamp"), F.col("sample_first").alias("message"),
                            F.sha1(key).alias("doc_id"), metadata.alias("metadata"), features.alias("features"))


def log_documents(spark: SparkSession, data_dir: str, window: str = "5 minutes") -> DataFrame:
    """Raw lines, each counted once, summarised per mined template, device and window."""
    masked = TP.masked_lines(raw_lines(spark, data_dir).select("record_id", "ts", "message", "device_id"))
    return TP.log_documents(TP.with_mined_templates(masked), window)


def build_log_documents(spark: SparkSession, data_dir: str, out_path: str | None = None,
                        window: str = "5 minutes") -> DataFrame:
    """Summarise raw lines into documents for detection and write these as JSON Lines.

    Without ``out_path`` the file goes to a new folder under the checkpoint folder.
    """
    documents = cut_lineage(log_documents(spark, data_dir, window))
    write_jsonl(nested_documents(documents), out_path or scratch_path(spark, "log-documents"))
    return documents
