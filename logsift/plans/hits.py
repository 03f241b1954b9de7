"""Jobs over the exported hits table: loading, cleaning and per-hit signals.

Each public function takes ``(spark, data_dir)``, reads the tables it needs
from ``data_dir`` and returns a DataFrame.  Shared stages are built by the
private helpers so every job sees the same cleaning.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logsift.functions.coerce import to_category
from logsift.functions.text import FORCE_KEYWORDS, log_level, mentions_any, nonempty
from logsift.functions.timestamps import local_hour as chicago_hour
from logsift.functions.timestamps import with_iso8601
from logsift.functions.timestamps import utc_date
from logsift.operators import aliases as AL
from logsift.operators import bursts as B
from logsift.operators import clean as C
from logsift.operators import sequences as S
from logsift.operators.rare_sequences import rare_sequences
from logsift.session import cut_lineage, lookup, table_path
from logsift.sources.hits import distinct_hits, flatten_hits, flatten_struct, read_hits

UTC = dt.timezone.utc


def flat_hits(spark: SparkSession, data_dir: str, device: str | None = None) -> DataFrame:
    """Deduplicated flat hits with ``ts`` and ``tpl_hash``; times may be NULL.

    Copies of a hit are equal, so a device is chosen before they are removed.
    """
    raw = read_hits(spark, table_path(data_dir, "log_hits"))
    if device is not None:
        raw = raw.where(F.col("_source.metadata.device_id") == device)
    flat = distinct_hits(flatten_hits(raw))
    return C.with_template_hash(C.with_event_time(flat))


def loaded_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.valid_time(flat_hits(spark, data_dir))


def cleaned_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loaded hits with templates repaired and junk templates removed.

    Not cached: a job that reads the hits once lets column pruning reach the
    Parquet scan, so only the nested leaves it uses are read.  Copies of a hit are
    equal, so they are removed last, when only what the job uses has to move.
    """
    return distinct_hits(cleaned_copies(spark, data_dir))


def cleaned_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """``cleaned_hits`` with all copies of a hit, for jobs that narrow the rows further before these are removed."""
    flat = flatten_hits(read_hits(spark, table_path(data_dir, "log_hits")))
    return C.clean_loaded(C.valid_time(C.with_template_hash(C.with_event_time(flat))))


def shared_hits(spark: SparkSession, data_dir: str,
                columns: Sequence[str] | None = None) -> DataFrame:
    """Cleaned hits narrowed to ``columns`` and written once, for jobs with branches.

    A job that joins a dictionary or aggregate of the hits back to the hits
    reads them in several branches; without this each branch would rescan,
    re-deduplicate and re-clean them.  The frame goes to the shared checkpoint
    folder rather than into the session's cache, which would answer later jobs
    over the same path with old rows.
    """
    h = cleaned_hits(spark, data_dir)
    if columns is not None:
        h = h.select(*columns)
    return cut_lineage(h)


def flatten_all_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every hit with each leaf of its document as a dotted column, copies kept.

    Names drop the ``_source`` level (``metadata.template``), the form a flat
    CSV export of the hits uses.
    """
    raw = read_hits(spark, table_path(data_dir, "log_hits"))
    return flatten_struct(raw, drop_prefix="_source")


def load_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hits with a valid event time, flattened, one row per hit."""
    return loaded_hits(spark, data_dir).select(*C.LOADED_COLUMNS)


def normalize_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every hit's raw event-time text and its UTC instant (NULL if invalid)."""
    return flat_hits(spark, data_dir).select("hit_key", F.col("ts_raw").alias("raw"), "ts")


def invalid_time_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quarantine: hits whose event time is missing or unparsable."""
    return C.invalid_time(flat_hits(spark, data_dir)).select(
        "hit_key", F.col("ts_raw").alias("raw"), "doc_id", "device_id")


def repair_template(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.repair_template(loaded_hits(spark, data_dir)).select("hit_key", "template")


def junk_template_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hits the junk rule drops, with the first rule that matched."""
    repaired = C.repair_template(loaded_hits(spark, data_dir))
    return C.junk_rows(repaired).select("hit_key", "template", "reason")


def clean_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaned_hits(spark, data_dir).select(*C.LOADED_COLUMNS)


def hits_for_device(spark: SparkSession, data_dir: str, device: str = "ap-00c1",
                    start: dt.datetime = dt.datetime(2024, 3, 10, tzinfo=UTC),
                    end: dt.datetime = dt.datetime(2024, 3, 17, tzinfo=UTC)) -> DataFrame:
    """Loaded hits of one device within [start, end)."""
    loaded = C.valid_time(flat_hits(spark, data_dir, device)).select(*C.LOADED_COLUMNS)
    return loaded.where(C.device_window(device, start, end))


def flag_abnormal_timestamps(spark: SparkSession, data_dir: str,
                             low: dt.datetime = dt.datetime(2010, 1, 1, tzinfo=UTC),
                             high: dt.datetime = dt.datetime(2030, 1, 1, tzinfo=UTC)) -> DataFrame:
    flat = flat_hits(spark, data_dir)
    return flat.select("hit_key", "ts", C.flag_abnormal_time(F.col("ts"), low, high)
                       .alias("suspicious"))


# ---------------------------------------------------------------- enrichment

def extract_code_text(spark: SparkSession, data_dir: str) -> DataFrame:
    h = cleaned_hits(spark, data_dir)
    return h.select("hit_key", *code_text_columns())


def code_text_columns():
    return [F.coalesce(nonempty(F.col("tpl_hash")), F.col("sample_first")).alias("extracted_code"),
            F.coalesce(nonempty(F.col("tpl_text")), F.col("sample_first")).alias("extracted_text")]


def sample_mismatch():
    return (~F.col("sample_first").eqNullSafe(F.col("sample_last"))).cast("int")


def flag_sample_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    h = cleaned_hits(spark, data_dir)
    return h.select("hit_key", sample_mismatch().alias("template_mismatch_flag"))


def level_columns(template: str = "template"):
    """log_level_code, log_level_text and log_level_mismatch for a row.

    The text is the template when non-empty; else ``sample_first`` when both
    samples are present (mismatch 1 when they differ); else the first
    non-empty of ``sample_first``, ``sample_last``, ``message``, else ''.
    """
    t, first, last = F.col(template), F.col("sample_first"), F.col("sample_last")
    has_template = F.coalesce(t != "", F.lit(False))
    both = first.isNotNull() & last.isNotNull()
    text = (F.when(has_template, t)
             .when(both, first)
             .otherwise(F.coalesce(nonempty(first), nonempty(last), nonempty(F.col("message")),
                                   F.lit(""))))
    mismatch = F.when(~has_template & both & (first != last), F.lit(1)).otherwise(F.lit(0))
    code, level = log_level(text)
    return [code.alias("log_level_code"), level.alias("log_level_text"),
            mismatch.cast("int").alias("log_level_mismatch")]


def extract_log_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per loaded hit (template as stored), the log level and mismatch flag."""
    h = loaded_hits(spark, data_dir)
    return h.select("hit_key", *level_columns())


def local_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    h = with_iso8601(cleaned_hits(spark, data_dir), "hour_raw", "hour_ts")
    return h.select("hit_key", chicago_hour("hour_ts").alias("hour_cst"))


def keyword_flag():
    return mentions_any(["template", "sample_first", "sample_last"], FORCE_KEYWORDS)


def flag_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    h = cleaned_hits(spark, data_dir)
    return h.select("hit_key", keyword_flag().alias("keyword_flag"))


def keyword_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    h = cleaned_hits(spark, data_dir)
    lv = level_columns()
    return (h.where(keyword_flag())
             .select("hit_key", "ts", "device_id", "template", lv[1]))


def device_level_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    h = cleaned_hits(spark, data_dir).select("device_id", "cluster_size", level_columns()[1])
    return (h.groupBy("device_id", "log_level_text")
             .agg(F.count(F.lit(1)).alias("hits"),
                  F.coalesce(F.sum("cluster_size"), F.lit(0)).cast("long").alias("lines")))


def template_daily_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    h = cleaned_hits(spark, data_dir).withColumn("day", utc_date("ts"))
    return (h.groupBy("tpl_hash", "day")
             .agg(F.count(F.lit(1)).alias("hits"),
                  F.coalesce(F.sum("cluster_size"), F.lit(0)).cast("long").alias("lines"),
                  F.count_distinct("device_id").alias("devices")))


def template_aliases(spark: SparkSession, data_dir: str, least: float = AL.SIMILARITY) -> DataFrame:
    """Templates that repeat a more common one in other words, and which one they should be counted with."""
    templates = cleaned_hits(spark, data_dir).groupBy("template").agg(F.count(F.lit(1)).alias("hits"))
    return AL.template_aliases(templates, least)


def repeated_doc_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents held by two or more hits (re-indexed copies under a new id)."""
    hits = distinct_hits(flatten_hits(read_hits(spark, table_path(data_dir, "log_hits"))))
    return (hits.where(F.col("doc_id").isNotNull())
                .groupBy("doc_id")
                .agg(F.count(F.lit(1)).alias("hits"),
                     F.min("_index").alias("first_index"),
                     F.max("_index").alias("last_index"))
                .where(F.col("hits") >= 2))


def first_hits(spark: SparkSession, data_dir: str, n: int = 5000) -> DataFrame:
    """The first ``n`` cleaned hits in (ts, hit_key) order, with their rank.

    ``orderBy().limit()`` plans as a per-partition top-n and a merge of at most
    n rows per task, so the cap never sorts the whole table.
    """
    h = cleaned_hits(spark, data_dir).select("hit_key", "ts", "tpl_hash", "template", "device_id")
    top = h.orderBy("ts", "hit_key").limit(n)
    return top.select(F.row_number().over(Window.orderBy("ts", "hit_key")).cast("int").alias("rank"),
                      "hit_key", "ts", "tpl_hash", "template", "device_id")


# -------------------------------------------------------------------- bursts

BURST_COLUMNS = ["hit_key", "ts", "tpl_hash", "template", "device_id", "cluster_size"]


def burst_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    h = shared_hits(spark, data_dir, BURST_COLUMNS)
    rolled = cut_lineage(B.rolling_burst_count(h))
    return B.flag_bursts(B.attach_thresholds(rolled, B.template_thresholds(rolled)))


def rolling_burst_count(spark: SparkSession, data_dir: str) -> DataFrame:
    h = shared_hits(spark, data_dir, ["hit_key", "ts", "tpl_hash", "cluster_size"])
    return B.rolling_burst_count(h).select("hit_key", "tpl_hash", "burst_count")


def template_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    h = shared_hits(spark, data_dir, ["hit_key", "ts", "tpl_hash", "cluster_size"])
    return B.template_thresholds(B.rolling_burst_count(h))


def flag_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    return burst_frame(spark, data_dir).select("hit_key", "burst_count", "threshold", "burst_flag")


def burst_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return (burst_frame(spark, data_dir).where(F.col("burst_flag") == 1)
            .select("hit_key", "ts", "tpl_hash", "template", "device_id", "cluster_size",
                    "burst_count", "threshold"))


# ----------------------------------------------------------------- sequences

def with_template_ids(hits: DataFrame) -> DataFrame:
    return S.attach_index(hits, lookup(S.template_ids(hits)), "tpl_hash")


def template_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.template_ids(cleaned_hits(spark, data_dir))


def transitions_frame(spark: SparkSession, data_dir: str, carry=()) -> DataFrame:
    """Transitions, written once: pair counts and the join back both read them."""
    h = shared_hits(spark, data_dir, ["hit_key", "ts", "tpl_hash"])
    return cut_lineage(S.template_transitions(with_template_ids(h), carry=carry))


def template_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    t = transitions_frame(spark, data_dir)
    return t.select("hit_key", "tpl_id", "prev_tpl_id", "tpl_bigram")


def transition_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.transition_counts(transitions_frame(spark, data_dir))


def frequent_transitions(spark: SparkSession, data_dir: str, min_count: int = S.MIN_COUNT) -> DataFrame:
    return S.frequent_transitions(S.transition_counts(transitions_frame(spark, data_dir)), min_count)


def flag_rare_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    t = S.flag_rare_transitions(transitions_frame(spark, data_dir))
    return t.select("hit_key", "tpl_bigram", "sequence_flag")


def rare_transition_events(spark: SparkSession, data_dir: str) -> DataFrame:
    t = S.flag_rare_transitions(transitions_frame(spark, data_dir, carry=("tpl_hash",)))
    return (t.where(F.col("sequence_flag") == 1)
             .select("hit_key", "ts", "tpl_bigram", "tpl_hash", "prev_tpl_hash"))


def flag_rare_device_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    h = with_template_ids(shared_hits(spark, data_dir, ["hit_key", "ts", "tpl_hash", "device_id"]))
    t = S.template_transitions(h, partition_by=("device_id",))
    flagged = S.flag_rare_transitions(t, keep_count=True)
    return flagged.select("hit_key", "device_id", "tpl_bigram", "n", "sequence_flag")


def rare_device_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unusual orders of three or more events on a device, where all shorter parts are usual."""
    return rare_sequences(with_template_ids(shared_hits(spark, data_dir, ["hit_key", "ts", "tpl_hash", "device_id"])))


def coerce_categorical(spark: SparkSession, data_dir: str) -> DataFrame:
    h = cleaned_hits(spark, data_dir)
    return h.select("hit_key", to_category("device_id").alias("device_id"),
                    to_category("source_file").alias("source_file"),
                    to_category(code_text_columns()[0]).alias("extracted_code"))
