"""The two detectors and the contamination cutoff on rows built in the tests."""

import math

import numpy as np
import pyarrow as pa
import pytest


def _cloud(spark, n=1500, d=4, outliers=8, seed=7):
    """A Gaussian cloud with ``outliers`` rows planted far from it (keys o0..)."""
    rng = np.random.default_rng(seed)
    rows = [(f"n{i:05d}", [float(v) for v in rng.normal(0, 1, d)]) for i in range(n)]
    rows += [(f"o{i}", [float(v) for v in rng.normal(0, 1, d) + 12.0]) for i in range(outliers)]
    return spark.createDataFrame(rows, "hit_key string, forest_input array<double>")


def _ae_rows(spark, n=1200, seed=9):
    """Correlated features; the 'p' rows break the pattern in feature 2 only."""
    rng = np.random.default_rng(seed)
    rows = []
    for i in range(n):
        t = rng.normal()
        rows.append((f"n{i:05d}", [t, 2 * t, -t, 0.5 * t]))
    for i in range(6):
        t = rng.normal()
        rows.append((f"p{i}", [t, 2 * t, -t + 15.0, 0.5 * t]))
    return spark.createDataFrame(rows, "hit_key string, ae_input array<double>")


def test_detection_csv_export_reads_back_every_row(spark, sf_small):
    from logsift.plans import detect
    back = detect.export_detections_csv(spark, sf_small)
    direct = detect.detect_anomalies(spark, sf_small)
    assert back.columns == direct.columns
    cols = ["hit_key", "ts", "cluster_size", "anomaly_score", "anomaly_label_iforest",
            "anomaly_label_autoencoder", "anomaly_label_ensemble", "keyword_flag"]
    got = sorted(tuple(r) for r in back.select(*cols).collect())
    want = sorted(tuple(r) for r in direct.select(*cols).collect())
    assert len(got) == len(want)
    assert all(g[:3] == w[:3] and g[4:] == w[4:] and g[3] == pytest.approx(w[3])
               for g, w in zip(got, want))
    texts = sorted((r.hit_key, r.explanation_text or "") for r in back.collect())
    assert texts == sorted((r.hit_key, r.explanation_text or "") for r in direct.collect())


def _written(monkeypatch, *modules) -> list[dict[str, str]]:
    """Column types of every table that the modules write on their way."""
    tables = []
    for module in modules:
        keep = module.cut_lineage
        monkeypatch.setattr(module, "cut_lineage", lambda df, keep=keep: tables.append(dict(df.dtypes)) or keep(df))
    return tables


def test_detection_writes_no_texts(spark, sf_small, monkeypatch):
    from logsift.plans import csv_detect, detect, hits
    tables = _written(monkeypatch, detect, hits, csv_detect)
    assert {"message", "template", "tpl_text"} <= set(detect.detect_anomalies(spark, sf_small).columns)
    csv_detect.label_flat_rows(hits.flat_hits(spark, sf_small).drop("ts", "tpl_hash"))
    assert len(tables) > 2 and not any({"message", "template", "tpl_text"} & set(table) for table in tables)


def test_many_templates_do_not_gather_the_rows_of_a_source(spark, monkeypatch):
    from logsift import session
    from logsift.plans import detect
    monkeypatch.setattr(session, "LOOKUP_ROWS", 50)
    values = spark.createDataFrame([("source_file", "a", 0), ("source_file", "b", 1)] + [
        ("extracted_code", f"t{i:03d}", i) for i in range(100)], "feature string, value string, code int")
    rows = spark.createDataFrame([("a",), ("b",), ("c",)], "f_source_file string")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        coded = detect.with_codes(rows, values, {"source_file": "source_code"})
        assert "BroadcastHashJoin" in coded._jdf.queryExecution().executedPlan().toString()
        assert {r.f_source_file: r.source_code for r in coded.collect()} == {"a": 0, "b": 1, "c": -1}
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_write_back_labels_documents_as_detection_does_and_reads_texts_once(spark, sf_small, capsys):
    from logsift.plans import detect
    found = detect.document_anomalies(spark, sf_small)
    found.explain()
    assert "FileScan" not in capsys.readouterr().out
    whole = detect.detect_anomalies(spark, sf_small).select(found.columns)
    rows = sorted(found.collect(), key=lambda r: r.hit_key)
    assert rows and rows == sorted(whole.collect(), key=lambda r: r.hit_key)
