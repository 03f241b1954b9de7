"""The detection job: features, both detectors, explanations and the vote.

``window_signals`` computes all that depends on other hits (bursts, transitions)
from four narrow columns.  ``detector_frame`` adds the coerced, encoded detector
inputs; it holds numbers and categories, no texts, and is written once to the shared
checkpoint folder, because both fits and their quantiles read it several times.
``detect_hits`` joins its result to the hits at the end, so that texts move only once.
Jobs that need a part of it build only that.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logsift.functions.coerce import to_category
from logsift.functions.text import nonempty
from logsift.functions.timestamps import iso_utc_text, utc_date, with_iso8601
from logsift.functions.timestamps import local_hour as chicago_hour
from logsift.operators import bursts as B
from logsift.operators import features as FE
from logsift.operators import sequences as S
from logsift.operators import verdict as V
from logsift.operators.clean import clean_loaded
from logsift.operators.autoencoder import autoencoder as run_autoencoder
from logsift.operators.forest import explain_outliers
from logsift.operators.forest import isolation_forest as run_forest
from logsift.plans.hits import (cleaned_copies, cleaned_hits, code_text_columns, keyword_flag, level_columns,
                                sample_mismatch, shared_hits)
from logsift.plans.raw import log_documents
from logsift.session import cut_lineage, lookup, scratch_path
from logsift.sources import files
from logsift.sources.hits import distinct_hits

SIGNAL_COLUMNS = ["hit_key", "ts", "tpl_hash", "template", "sample_first", "sample_last",
                  "cluster_size", "device_id", "doc_id", "message", "source_file", "tpl_text",
                  "tpl_len", "var_cnt", "tpl_complexity", "hour_raw", "msg_len", "word_count",
                  "tpl_count", "is_dynamic", "has_numbers"]
# What the windows over other hits need, and what the autoencoder's inputs need.
WINDOW_COLUMNS = ["hit_key", "ts", "tpl_hash", "cluster_size"]
NUMBER_COLUMNS = ["hit_key", "tpl_len", "var_cnt", "tpl_complexity", "hour_raw", "msg_len", "word_count",
                  "cluster_size", "tpl_count"]
WINDOW_SIGNALS = ["burst_count", "threshold", "burst_flag", "tpl_id", "prev_tpl_id", "tpl_bigram", "sequence_flag"]
DETECTOR_COLUMNS = [*NUMBER_COLUMNS, "ts", "tpl_hash", "device_id", "source_file", "is_dynamic", "has_numbers"]


def window_signals(hits: DataFrame, thresholds: DataFrame | None = None, ids: DataFrame | None = None,
                   frequent: DataFrame | None = None) -> DataFrame:
    """Per hit key its burst count, threshold and flag, and its transition from the hit before.

    Thresholds, template ids and frequent transitions come from the hits themselves
    unless they are given, for instance as an earlier run left them.
    """
    # Written at the points where an aggregate is joined back, so that no window runs twice.
    narrow = cut_lineage(hits.select(*WINDOW_COLUMNS))
    rolled = cut_lineage(B.rolling_burst_count(narrow).select("hit_key", "tpl_hash", "burst_count"))
    limits = lookup((B.template_thresholds(rolled) if thresholds is None else thresholds).select("tpl_hash", "threshold"))
    bursts = B.flag_bursts(B.attach_thresholds(rolled, limits)).select("hit_key", "burst_count", "threshold", "burst_flag")
    ids = lookup(S.template_ids(narrow) if ids is None else ids)
    numbered = S.attach_index(narrow.select("hit_key", "ts", "tpl_hash"), ids, "tpl_hash").drop("tpl_hash")
    moves = cut_lineage(S.template_transitions(numbered).drop("ts"))
    if frequent is None:
        frequent = S.frequent_transitions(S.transition_counts(moves))
    known = lookup(frequent.select("tpl_bigram", F.lit(0).alias("_frequent")))
    moves = moves.join(known, "tpl_bigram", "left").withColumn("sequence_flag", F.coalesce("_frequent", F.lit(1)))
    return bursts.join(moves.select("hit_key", "tpl_id", "prev_tpl_id", "tpl_bigram", "sequence_flag"), "hit_key")


def with_local_hour(hits: DataFrame) -> DataFrame:
    return with_iso8601(hits, "hour_raw", "hour_ts").withColumn("hour_cst", chicago_hour("hour_ts"))


def text_signals(hits: DataFrame) -> DataFrame:
    """Add every signal that follows from a hit's own texts."""
    return hits.select("*", *code_text_columns(), sample_mismatch().alias("template_mismatch_flag"),
                       *level_columns(), keyword_flag().alias("keyword_flag"))


def signal_frame(hits: DataFrame, windows: DataFrame) -> DataFrame:
    """Hits with every signal that the detectors and reasons use."""
    return with_local_hour(text_signals(hits.select(*SIGNAL_COLUMNS).join(windows, "hit_key")))


def with_texts(hits: DataFrame, rows: DataFrame) -> DataFrame:
    """Rows of a detector frame with the columns and signals of their hits' texts."""
    own = [c for c in SIGNAL_COLUMNS if c != "hit_key"]
    joined = text_signals(hits.select(*SIGNAL_COLUMNS)).join(rows.drop(*own, "extracted_code"), "hit_key")
    first = [*[f"f_{c}" for c in reversed(FE.CODE_COLUMNS)], *SIGNAL_COLUMNS, *WINDOW_SIGNALS]
    return joined.select(*first, *[c for c in joined.columns if c not in first])


def detector_columns(hits: DataFrame, *more: str | Column) -> DataFrame:
    """What the detectors read of hits; a sample stays only where it stands for a missing template hash."""
    sample = F.when(nonempty(F.col("tpl_hash")).isNull(), F.col("sample_first"))
    return hits.select(*DETECTOR_COLUMNS, sample.alias("sample_first"), *more)


def detector_hits(spark: SparkSession, data_dir: str, *more: str | Column) -> DataFrame:
    """``detector_columns`` of the cleaned hits.

    They are computed before copies of a hit are removed, so that no texts are sorted and moved for that.
    """
    return distinct_hits(detector_columns(cleaned_copies(spark, data_dir), *more))


def with_features(h: DataFrame, numeric: Sequence[str] = (), boolean: Sequence[str] = ()) -> DataFrame:
    """Add the coerced features with an ``f_`` prefix; the hour is the local one, raw values keep their names."""
    h = h.withColumns({f"f_{c}": F.col("hour_cst" if c == "hour" else c) for c in (*numeric, *boolean)})
    h = FE.coerce_numeric(h, [f"f_{c}" for c in numeric], hour_source="f_hour") if numeric else h
    return FE.coerce_boolean(h, [f"f_{c}" for c in boolean]) if boolean else h


def with_codes(h: DataFrame, dictionaries: DataFrame, codes: dict[str, str] = FE.CODE_COLUMNS) -> DataFrame:
    """Add each category's code from the dictionaries, -1 for one that they lack; rows hold ``f_`` categories."""
    dictionaries = cut_lineage(dictionaries)
    for c, code in codes.items():
        # Each by its own length: rows with one of a few sources must not meet in a task because templates are many.
        known = lookup(S.dictionary_of(dictionaries, c, f"f_{c}", code))
        h = h.join(known, f"f_{c}", "left").withColumn(code, F.coalesce(code, F.lit(-1)))
    return h


def detector_inputs(hits: DataFrame, windows: DataFrame, dictionaries: DataFrame) -> DataFrame:
    """``detector_columns`` with their window signals, ``forest_input`` and ``ae_input``."""
    def with_categories(h: DataFrame) -> DataFrame:
        h = h.withColumn("extracted_code", code_text_columns()[0])
        return h.withColumns({f"f_{c}": to_category(F.col(c)) for c in FE.CODE_COLUMNS})

    # Coded before the hits move to their signals, so that categories that nothing reads later stay behind.
    codes = list(FE.CODE_COLUMNS.values())
    coded = with_codes(with_categories(hits), dictionaries).select(*hits.columns, *codes)
    signals = with_local_hour(with_categories(coded.join(windows, "hit_key")))
    h = with_features(signals, FE.NUMERIC_FEATURES, FE.BOOLEAN_FEATURES)
    h = h.select(*[c for c in h.columns if c not in codes], *codes)
    forest_cols = [f"f_{c}" for c in (*FE.NUMERIC_FEATURES, *FE.BOOLEAN_FEATURES)] + list(FE.CODE_COLUMNS.values())
    return FE.assemble(h, forest_cols, [f"f_{c}" for c in FE.AUTOENCODER_FEATURES])


def detector_frame(hits: DataFrame, *more: str) -> DataFrame:
    """Window signals and detector inputs, all learnt from ``hits`` themselves, without the hits' texts.

    Category dictionaries are built from the cleaned input, not from the enriched frame.
    Columns named in ``more`` are kept.
    """
    narrow = cut_lineage(detector_columns(hits, *more))
    return detector_inputs(narrow, window_signals(narrow), S.dense_indexes(category_frame(narrow), list(FE.CODE_COLUMNS)))


def autoencoder_inputs(hits: DataFrame) -> DataFrame:
    """Hits with ``ae_input``, which depends on nothing but the hit itself."""
    numbers = with_features(with_local_hour(hits), FE.AUTOENCODER_FEATURES)
    return FE.assemble(numbers, [], [f"f_{c}" for c in FE.AUTOENCODER_FEATURES]).drop("forest_input")


def category_frame(hits: DataFrame) -> DataFrame:
    """The three categorical detector features of the cleaned hits, coerced."""
    code = code_text_columns()[0]
    return hits.select("hit_key", to_category("device_id").alias("device_id"),
                       to_category("source_file").alias("source_file"),
                       to_category(code).alias("extracted_code"))


def _features(spark: SparkSession, data_dir: str) -> DataFrame:
    return detector_frame(detector_hits(spark, data_dir))


def coerce_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    h = shared_hits(spark, data_dir, [*NUMBER_COLUMNS, "ts", "tpl_hash"])
    counts = B.rolling_burst_count(h.select(*WINDOW_COLUMNS)).select("hit_key", "burst_count")
    h = with_features(with_local_hour(h.select(*NUMBER_COLUMNS).join(counts, "hit_key")), FE.NUMERIC_FEATURES)
    return h.select("hit_key", *[F.col(f"f_{c}").alias(c) for c in FE.NUMERIC_FEATURES])


def coerce_boolean(spark: SparkSession, data_dir: str) -> DataFrame:
    h = shared_hits(spark, data_dir, [*WINDOW_COLUMNS, "is_dynamic", "has_numbers"])
    h = with_features(h.join(window_signals(h), "hit_key"), boolean=FE.BOOLEAN_FEATURES)
    return h.select("hit_key", *[F.col(f"f_{c}").alias(c) for c in FE.BOOLEAN_FEATURES])


def label_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    cats = category_frame(shared_hits(spark, data_dir, SIGNAL_COLUMNS))
    return FE.label_encode(cats).select("hit_key", *FE.CODE_COLUMNS.values())


def one_hot_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    return FE.one_hot_slots(category_frame(shared_hits(spark, data_dir, SIGNAL_COLUMNS)))


def assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return _features(spark, data_dir).select("hit_key", "forest_input", "ae_input")


def isolation_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    feats = cut_lineage(_features(spark, data_dir).select("hit_key", "forest_input"))
    scored = run_forest(feats)
    return scored.select("hit_key", "anomaly_score", "anomaly_label_iforest")


def explain_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Why the isolation forest marks a hit: each feature's share in isolating it, and the one that did most."""
    feats = cut_lineage(_features(spark, data_dir).select("hit_key", "forest_input"))
    explained = explain_outliers(feats, (*FE.NUMERIC_FEATURES, *FE.BOOLEAN_FEATURES, *FE.CODE_COLUMNS))
    return explained.select("hit_key", "anomaly_score", "feature_shares", "top_feature", "top_value")


def _numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    return cut_lineage(autoencoder_inputs(cleaned_hits(spark, data_dir).select(*NUMBER_COLUMNS)).select("hit_key", "ae_input"))


def autoencoder(spark: SparkSession, data_dir: str) -> DataFrame:
    return run_autoencoder(_numbers(spark, data_dir)).select("hit_key", "ae_score", "anomaly_label_autoencoder")


def autoencoder_with_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """The autoencoder on numbers, flags, device and source file, with each feature's share in the error.

    Twelve features: the eight numbers, standardised; two flags as 0 or 1; device and source
    file with one indicator per value.
    """
    flags = ("is_dynamic", "has_numbers")
    h = shared_hits(spark, data_dir, [*NUMBER_COLUMNS, "device_id", "source_file", *flags])
    cats = h.select(*[to_category(c).alias(c) for c in FE.ONE_HOT_FEATURES])
    codes = cut_lineage(S.dense_indexes(cats, list(FE.ONE_HOT_FEATURES)))
    widths = {r.feature: r["count"] for r in codes.groupBy("feature").count().collect()}
    h = with_features(with_local_hour(h), FE.AUTOENCODER_FEATURES, flags)
    h = with_codes(h.withColumns({f"f_{c}": to_category(F.col(c)) for c in FE.ONE_HOT_FEATURES}), codes,
                   {c: FE.CODE_COLUMNS[c] for c in FE.ONE_HOT_FEATURES})
    numbers = F.array(*[F.col(f"f_{c}").cast("double") for c in (*FE.AUTOENCODER_FEATURES, *flags)])
    rows = cut_lineage(h.select("hit_key", numbers.alias("ae_input"),
                                F.array(*[FE.CODE_COLUMNS[c] for c in FE.ONE_HOT_FEATURES]).alias("codes")))
    scored = run_autoencoder(rows, errors_out="feature_errors", codes="codes", standardised=len(FE.AUTOENCODER_FEATURES),
                             widths=[widths.get(c, 0) for c in FE.ONE_HOT_FEATURES])
    return scored.select("hit_key", "ae_score", "feature_errors", "anomaly_label_autoencoder")


def reconstruction_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per hit, one squared reconstruction error per autoencoder feature."""
    scored = run_autoencoder(_numbers(spark, data_dir))
    return scored.select("hit_key", "ae_score", *[
        F.element_at("recon_errors", i + 1).alias(f"recon_err_{c}")
        for i, c in enumerate(FE.AUTOENCODER_FEATURES)])


OUTPUT_DROP = ["forest_input", "ae_input", "recon_errors", "hour_ts", "_top_feature", "_top_value"]


def detect_hits(hits: DataFrame, contamination: float = 0.05) -> DataFrame:
    """Both detectors, explanations, the vote and forced keywords over cleaned hits.

    ``hits`` are read twice: for the detectors' numbers, and at the end with their texts.
    """
    return with_votes(with_texts(hits, with_verdicts(detector_frame(hits), contamination))).drop(*OUTPUT_DROP)


def with_verdicts(frame: DataFrame, contamination: float = 0.05) -> DataFrame:
    """Fit both detectors on ``frame`` and add their labels and the feature that the autoencoder misses most."""
    scored = run_forest(cut_lineage(frame), contamination=contamination, label_out="forest_raw")
    scored = run_autoencoder(scored, contamination=contamination, label_out="ae_raw",
                             score_out="anomaly_score_autoencoder")
    top_feature, top_value = V.top_error("recon_errors", "ae_input", FE.AUTOENCODER_FEATURES)
    return scored.withColumn("_top_feature", top_feature).withColumn("_top_value", top_value)


def with_votes(scored: DataFrame) -> DataFrame:
    """Add the explanation and the final labels to rows with verdicts and the flags of their texts."""
    scored = scored.withColumn("explanation_text", V.explanation(
        "ae_raw", "_top_feature", "_top_value", "burst_flag", "tpl_hash", "threshold",
        "sequence_flag", "tpl_bigram", "log_level_mismatch", "keyword_flag"))
    return V.force_include(V.ensemble_vote(scored, "forest_raw", "ae_raw"))


def document_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labels and explanations as in ``detect_anomalies``, with each hit's document but without its texts.

    What these say is kept as two flags, so the hits are read and their copies removed only once.
    """
    hits = detector_hits(spark, data_dir, "doc_id", level_columns()[2], keyword_flag().alias("keyword_flag"))
    voted = with_votes(with_verdicts(detector_frame(hits, "doc_id", "log_level_mismatch", "keyword_flag")))
    return voted.select("hit_key", "ts", "doc_id", "anomaly_label_iforest", "anomaly_label_autoencoder",
                        "anomaly_label_ensemble", "explanation_text")


def detect_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole detection job over the hits in ``data_dir``: one enriched row per hit."""
    return detect_hits(cleaned_hits(spark, data_dir))


def documents_as_hits(documents: DataFrame) -> DataFrame:
    """Log documents as cleaned hits; what only an indexed hit has is NULL.

    The key orders documents of one time by template and device, a missing device first.
    """
    device = F.coalesce(F.concat(F.lit("="), "device_id"), F.lit(""))
    key = F.concat_ws("\0", "tpl_hash", device, F.unix_micros("window_start").cast("string"))
    missing = {"message": "string", "doc_id": "string", "source_file": "string", "tpl_complexity": "double",
               "tpl_count": "long", "is_dynamic": "boolean"}
    hits = documents.withColumns({
        "hit_key": key, "tpl_text": F.col("template"), "hour_raw": iso_utc_text("ts"),
        **{name: F.lit(None).cast(kind) for name, kind in missing.items()}})
    return clean_loaded(hits)


def detect_raw_lines(spark: SparkSession, data_dir: str, contamination: float = 0.05) -> DataFrame:
    """From raw syslog lines to anomalies: one row per document of a template, device and five minutes."""
    hits = cut_lineage(documents_as_hits(log_documents(spark, data_dir)))
    found = detect_hits(hits, contamination)
    flags = ["burst_flag", "sequence_flag", F.col("keyword_flag").cast("int").alias("keyword_flag")]
    labels = ["anomaly_label_iforest", "anomaly_label_autoencoder", "anomaly_label_ensemble"]
    return found.join(hits.select("hit_key", "window_start"), "hit_key").select(
        "tpl_hash", "device_id", "window_start", "ts", "cluster_size", *flags, *labels)


def device_anomaly_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per device and UTC day: hits, ensemble anomalies and their share."""
    d = detect_anomalies(spark, data_dir).withColumn("day", utc_date("ts"))
    return (d.groupBy("device_id", "day")
             .agg(F.count(F.lit(1)).alias("hits"),
                  F.sum("anomaly_label_ensemble").cast("long").alias("anomalies"))
             .withColumn("anomaly_rate", F.col("anomalies") / F.col("hits")))


def export_detections_csv(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Write the enriched detection table as CSV with a header and read it back.

    Every output column of ``detect_anomalies`` is written (the per-feature
    errors and model vectors are already dropped); ``path`` defaults to a
    fresh folder under the shared checkpoint folder.  The result is read back
    with the same schema, so a caller can check what the file holds.  CSV
    cannot tell NULL text from empty text: both read back as NULL.
    """
    enriched = detect_anomalies(spark, data_dir)
    out = path or scratch_path(spark, "detections-csv")
    files.write_csv(enriched, out)
    return files.read_csv(spark, out, enriched.schema)
