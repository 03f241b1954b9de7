"""Incremental detection: fit on past daily indexes, save all that was learnt, label new hits from it.

A model folder holds, as Parquet, the burst thresholds, template ids, frequent transitions and
category codes of the past, both detectors, and the scores above which a hit is an outlier.
Labelling reads nothing of the past but that folder, so a run can be repeated and compared.
"""

from __future__ import annotations

import os

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logsift.operators import autoencoder as AE
from logsift.operators import features as FE
from logsift.operators import forest as IF
from logsift.operators import sequences as S
from logsift.operators.cutoff import CONTAMINATION, exact_quantile
from logsift.operators.model_store import load_arrays, save_arrays
from logsift.plans import detect
from logsift.plans.hits import keyword_flag
from logsift.session import cut_lineage, scratch_path
from logsift.streaming.snapshots import is_folder


def save_detectors(past: DataFrame, model_dir: str, contamination: float = CONTAMINATION) -> None:
    """Fit both detectors on cleaned hits and write the model folder; its cuts come last and mark it as whole."""
    spark = past.sparkSession
    at = lambda name: os.path.join(model_dir, name)
    past = detect.detector_columns(past)
    dictionaries = cut_lineage(S.dense_indexes(detect.category_frame(past), list(FE.CODE_COLUMNS)))
    frame = cut_lineage(detect.detector_inputs(past, detect.window_signals(past), dictionaries).select(
        "hit_key", "tpl_hash", "threshold", "tpl_id", "tpl_bigram", "sequence_flag", "forest_input", "ae_input"))
    dictionaries.write.parquet(at("category_codes"))
    frame.groupBy("tpl_hash").agg(F.first("threshold").alias("threshold"), F.first("tpl_id").alias("tpl_id")).write.parquet(
        at("templates"))
    frame.where("sequence_flag = 0").select("tpl_bigram").distinct().write.parquet(at("frequent_transitions"))

    forest = IF.fit_isolation_forest(frame)
    autoencoder = AE.fit_autoencoder(frame)
    cuts = {}
    if forest and autoencoder:
        save_arrays(spark, forest.as_arrays(), at("forest"))
        save_arrays(spark, autoencoder.as_arrays(), at("autoencoder"))
        scored = cut_lineage(with_scores(frame, forest, autoencoder).select("forest_score", "ae_score"))
        cuts = {c: np.array(exact_quantile(scored, c, 1.0 - contamination)) for c in scored.columns}
    save_arrays(spark, cuts, at("cuts"))


def with_scores(frame: DataFrame, forest: IF.IsolationForestModel, autoencoder: AE.AutoencoderModel) -> DataFrame:
    scored = frame.withColumn("forest_score", IF.score_column(forest, F.col("forest_input"), frame.sparkSession))
    return AE.score_rows(scored, autoencoder)


def label_hits(hits: DataFrame, model_dir: str) -> DataFrame:
    """``(hit_key, anomaly_label_iforest, anomaly_label_autoencoder, anomaly_label_ensemble)`` from a saved model.

    Burst counts and transitions are those among ``hits``; templates, devices and files that the
    model doesn't know have no threshold and no code, and their transitions are rare.  A model
    fitted on fewer than two hits marks no outliers.
    """
    spark = hits.sparkSession
    at = lambda name: os.path.join(model_dir, name)
    templates = spark.read.parquet(at("templates"))
    windows = detect.window_signals(hits, templates.select("tpl_hash", "threshold"), templates.select("tpl_hash", "tpl_id"),
                                    spark.read.parquet(at("frequent_transitions")))
    keywords = F.col("keyword_flag") if "keyword_flag" in hits.columns else keyword_flag().alias("keyword_flag")
    frame = detect.detector_inputs(detect.detector_columns(hits, keywords), windows, spark.read.parquet(at("category_codes")))
    cuts = load_arrays(spark, at("cuts"))
    if cuts:
        frame = with_scores(frame, IF.IsolationForestModel(**load_arrays(spark, at("forest"))),
                            AE.AutoencoderModel.from_arrays(load_arrays(spark, at("autoencoder"))))
        outlier = {c: (F.col(c) > float(cut)).cast("int") for c, cut in cuts.items()}
    else:
        outlier = {c: F.lit(0) for c in ("forest_score", "ae_score")}
    labelled = frame.select("hit_key", outlier["forest_score"].alias("anomaly_label_iforest"),
                            outlier["ae_score"].alias("anomaly_label_autoencoder"), "keyword_flag")
    return labelled.select("hit_key", "anomaly_label_iforest", "anomaly_label_autoencoder", F.greatest(
        "anomaly_label_iforest", "anomaly_label_autoencoder", F.coalesce("keyword_flag", F.lit(False)).cast("int")
    ).alias("anomaly_label_ensemble"))


def detect_new_hits(spark: SparkSession, data_dir: str, first_new: str = "logs-2024.03.25",
                    model_dir: str | None = None) -> DataFrame:
    """Labels for the hits of all daily indexes from ``first_new`` on, by detectors fitted on the earlier ones.

    ``model_dir`` is where the model is kept: one that is there is used as it is, else it is fitted and
    written.  Without it the model goes to a new folder under the checkpoint folder.
    """
    model_dir = model_dir or scratch_path(spark, "detectors")
    hits = cut_lineage(detect.detector_hits(spark, data_dir, "_index", keyword_flag().alias("keyword_flag")))
    if not is_folder(spark, os.path.join(model_dir, "cuts")):
        save_detectors(hits.where(F.col("_index") < first_new), model_dir)
    return label_hits(hits.where(F.col("_index") >= first_new), model_dir)
