"""Detection of new hits by a saved model, the registry over several folders, and categories in the autoencoder."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F
from logsift.plans import daily, detect, incremental
from logsift.plans.hits import cleaned_hits, keyword_flag, shared_hits

NEW = "logs-2024.03.25"


@pytest.fixture(scope="module")
def fitted(spark, sf_small, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("model") / "detectors")
    first = {r.hit_key: r for r in incremental.detect_new_hits(spark, sf_small, NEW, folder).collect()}
    hits = shared_hits(spark, sf_small, ["_index", *detect.SIGNAL_COLUMNS])
    return folder, first, hits


def _labels(rows):
    return {r.hit_key: r.anomaly_label_autoencoder for r in rows.collect()}


def test_a_replay_labels_alike_without_fitting(spark, sf_small, fitted, monkeypatch):
    folder, first, hits = fitted
    monkeypatch.setattr(incremental, "save_detectors", None)
    assert {r.hit_key: r for r in incremental.detect_new_hits(spark, sf_small, NEW, folder).collect()} == first
    assert first.keys() == {r.hit_key for r in hits.where(F.col("_index") >= NEW).collect()}
    keywords = {r.hit_key for r in detect.signal_frame(hits, detect.window_signals(hits)).where("keyword_flag").collect()}
    assert all(r.anomaly_label_ensemble == max(r.anomaly_label_iforest, r.anomaly_label_autoencoder, r.hit_key in keywords)
               for r in first.values())


def test_other_new_hits_change_no_autoencoder_label(fitted):
    folder, first, hits = fitted
    new = hits.where(F.col("_index") >= NEW)
    half = F.crc32("hit_key") % 2 == 0
    apart = _labels(incremental.label_hits(new.where(half), folder)) | _labels(incremental.label_hits(new.where(~half), folder))
    assert apart == {k: r.anomaly_label_autoencoder for k, r in first.items()}


def test_hits_far_outside_the_past_are_outliers_and_unknown_ones_stay(fitted):
    folder, _, hits = fitted
    one = hits.where(F.col("_index") >= NEW).limit(1)
    columns = ["tpl_len", "var_cnt", "msg_len", "word_count", "cluster_size", "tpl_count"]
    far = [one.withColumns({"hit_key": F.lit(c), c: F.lit(50_000_000).cast("long")}) for c in columns]
    made = one.withColumns({c: F.lit("made up") for c in ("hit_key", "tpl_hash", "device_id", "source_file")})
    for rows in far:
        made = made.unionByName(rows)
    got = _labels(incremental.label_hits(made, folder))
    assert got.keys() == {"made up", *columns} and all(got[c] == 1 for c in columns)


def test_without_a_past_only_keywords_count(spark, sf_small):
    rows = incremental.detect_new_hits(spark, sf_small, "").collect()
    assert rows and all((r.anomaly_label_iforest, r.anomaly_label_autoencoder) == (0, 0) for r in rows)
    assert 0 < sum(r.anomaly_label_ensemble for r in rows) < len(rows)


def test_category_errors_keep_their_rules(spark, sf_small):
    got = detect.autoencoder_with_categories(spark, sf_small).toPandas()
    errors = np.array(got["feature_errors"].to_list())
    cats = detect.category_frame(shared_hits(spark, sf_small))
    width = 10 + sum(cats.select(c).distinct().count() for c in ("device_id", "source_file"))
    assert errors.shape == (len(got), 12) and np.isfinite(errors).all() and (errors >= 0).all()
    assert got["ae_score"].to_numpy() == pytest.approx(errors.sum(axis=1) / width)
    assert 0.04 <= got["anomaly_label_autoencoder"].mean() <= 0.06


def test_registry_runs_on_separate_folders_equal_one_run(spark, sf_small, tmp_path):
    hits = spark.read.parquet(f"{sf_small}/log_hits.parquet").where("_index BETWEEN 'logs-2024.03.05' AND 'logs-2024.03.07'")
    state = spark.read.parquet(f"{sf_small}/template_state.parquet")
    indexes = sorted(r[0] for r in hits.select("_index").distinct().collect())
    parts = {"all": hits, **{i: hits.where(F.col("_index") == i) for i in indexes}}
    for name, rows in parts.items():
        rows.write.parquet(str(tmp_path / name / "log_hits.parquet"))
        state.write.parquet(str(tmp_path / name / "template_state.parquet"))
    want = sorted(daily.merge_daily_registry(spark, str(tmp_path / "all")).collect())
    registry = str(tmp_path / "registry")
    for name in [*indexes, indexes[-1]]:
        got = daily.merge_daily_registry(spark, str(tmp_path / name), registry)
    assert len(indexes) == 3 and sorted(got.collect()) == want


def test_copies_of_hits_are_removed_without_their_texts(spark, sf_small, capsys):
    narrow = detect.detector_hits(spark, sf_small, keyword_flag().alias("keyword_flag"))
    narrow.explain()
    assert "first(keyword_flag" in (plan := capsys.readouterr().out)
    assert not any(f"first({text}" in plan for text in ("template", "sample_last", "tpl_text", "message"))
    whole = detect.detector_columns(cleaned_hits(spark, sf_small), keyword_flag().alias("keyword_flag"))
    assert sorted(narrow.collect(), key=lambda r: r.hit_key) == sorted(whole.collect(), key=lambda r: r.hit_key)
