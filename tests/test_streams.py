"""Streaming jobs resumed from one checkpoint equal one batch run over all input."""

import datetime as dt
import os

from pyspark.sql import functions as F

from logsift.operators import labels as L
from logsift.operators import templates as TP
from logsift.plans.streams import LABEL_UPDATE_SCHEMA, RAW_LINE_SCHEMA
from logsift.sources.entries import ENTRY_SCHEMA
from logsift.streaming import jobs as J
from logsift.streaming import snapshots as SN

T0 = dt.datetime(2024, 3, 5, 10, 0, 0)


def _raw(spark, rows):
    return spark.createDataFrame(rows, RAW_LINE_SCHEMA)


def _line(i, msg, minutes, device="ap-3f2a"):
    ts = None if minutes is None else T0 + dt.timedelta(minutes=minutes)
    return (i, ts, T0 + dt.timedelta(minutes=abs(minutes or 0) + 1), device, msg)


FIRST = [
    _line(1, "netifd: Interface 'lan' is now up", 0),
    _line(2, "netifd: Interface 'wan' is now up", 1),
    _line(3, "dnsmasq[120]: query from 192.168.1.20", 2),
    _line(4, "dnsmasq[120]: query from 192.168.1.21", None),
    _line(5, "kernel: Ошибка 17 на порту", 3),
]
SECOND = [
    _line(3, "dnsmasq[120]: query from 192.168.1.20", 2),        # a copy delivered again
    _line(6, "dnsmasq[121]: query from 10.0.0.1", 10),
    _line(7, "hostapd: wlan0: STA 4 associated", 11),
    _line(8, "kernel: Ошибка 18 на порту", -30),                   # arrives late
    _line(9, "   ", 12),
]


def _batch_registry(spark, rows):
    masked = TP.masked_lines(_raw(spark, rows))
    lines = (masked.where(F.col("template") != "")
                   .withColumn("template_id", TP.template_sha1("template")))
    return TP.registry(lines, extra=("template",))


def test_template_stream_resumes_and_emits_each_template_once(spark, scratch_dir):
    src = os.path.join(scratch_dir, "raw")
    paths = J.StreamPaths(os.path.join(scratch_dir, "out"))
    _raw(spark, FIRST).coalesce(1).write.mode("append").parquet(src)
    J.track_templates_stream(J.file_stream(spark, src, RAW_LINE_SCHEMA), paths)
    _raw(spark, SECOND).coalesce(1).write.mode("append").parquet(src)
    J.track_templates_stream(J.file_stream(spark, src, RAW_LINE_SCHEMA), paths)

    got = SN.read_latest(spark, paths.output("registry"))
    want = _batch_registry(spark, FIRST + SECOND)
    cols = ["template_id", "template", "count", "first_seen", "last_seen"]
    assert sorted(got.select(*cols).collect()) == sorted(want.select(*cols).collect())

    delta = J.read_batches(spark, paths.output("delta"), J.REGISTRY_SCHEMA)
    emitted = [r.template_id for r in delta.collect()]
    assert len(emitted) == len(set(emitted))
    assert set(emitted) == {r.template_id for r in want.collect()}


def test_template_stream_replay_without_new_files_changes_nothing(spark, scratch_dir):
    src = os.path.join(scratch_dir, "raw")
    paths = J.StreamPaths(os.path.join(scratch_dir, "out"))
    _raw(spark, FIRST).write.mode("append").parquet(src)
    J.track_templates_stream(J.file_stream(spark, src, RAW_LINE_SCHEMA), paths)
    before = sorted(SN.read_latest(spark, paths.output("registry")).collect())
    ids = SN.committed_ids(spark, paths.output("registry"))
    J.track_templates_stream(J.file_stream(spark, src, RAW_LINE_SCHEMA), paths)
    assert SN.committed_ids(spark, paths.output("registry")) == ids
    assert sorted(SN.read_latest(spark, paths.output("registry")).collect()) == before


def _updates(spark, rows):
    return spark.createDataFrame(rows, LABEL_UPDATE_SCHEMA)


def test_label_stream_equals_one_batch_upsert(spark, scratch_dir):
    target = spark.createDataFrame(
        [("d1", 0, 0, "", "ap-3f2a", T0), (" d2", 1, 0, "old", "ap-00c1", T0),
         ("d3", None, None, None, "ap-00c1", T0)],
        "doc_id string, anomaly_label_iforest int, anomaly_label_autoencoder int, "
        "explanation_text string, device_id string, indexed_at timestamp")
    first = [(1, "d1", 1, 0, 'said "hi"\nthen left'), (2, " d2", 0, 1, "Grüße"),
             (3, "  ", 1, 1, "skipped"), (4, "new1", 1, None, None)]
    second = [(5, "d1", None, 1, "again"), (6, " d2", 1, 1, "back\\slash"),
              (7, None, 1, 1, "skipped too"), (8, "new1", 0, 0, "second")]
    src = os.path.join(scratch_dir, "updates")
    paths = J.StreamPaths(os.path.join(scratch_dir, "out"))
    _updates(spark, first).coalesce(1).write.mode("append").parquet(src)
    J.upsert_labels_stream(J.file_stream(spark, src, LABEL_UPDATE_SCHEMA), target, paths)
    _updates(spark, second).coalesce(1).write.mode("append").parquet(src)
    J.upsert_labels_stream(J.file_stream(spark, src, LABEL_UPDATE_SCHEMA), target, paths)

    got = J.current_labels(spark, paths, target)
    want = L.upsert_labels(target, L.prepare_label_updates(_updates(spark, first + second)))
    assert sorted(got.collect()) == sorted(want.select(*got.columns).collect())


def test_label_stream_keeps_newer_update_when_older_arrives_later(spark, scratch_dir):
    target = spark.createDataFrame(
        [("d1", 0, 0, "", "ap-3f2a", T0)],
        "doc_id string, anomaly_label_iforest int, anomaly_label_autoencoder int, "
        "explanation_text string, device_id string, indexed_at timestamp")
    src = os.path.join(scratch_dir, "updates")
    paths = J.StreamPaths(os.path.join(scratch_dir, "out"))
    _updates(spark, [(9, "d1", 1, 1, "newer")]).write.mode("append").parquet(src)
    J.upsert_labels_stream(J.file_stream(spark, src, LABEL_UPDATE_SCHEMA), target, paths)
    _updates(spark, [(3, "d1", 0, 0, "older")]).write.mode("append").parquet(src)
    J.upsert_labels_stream(J.file_stream(spark, src, LABEL_UPDATE_SCHEMA), target, paths)
    row = J.current_labels(spark, paths, target).first()
    assert (row.anomaly_label_iforest, row.explanation_text) == (1, "newer")


def test_entry_stream_ingests_each_line_once_across_restarts(spark, scratch_dir):
    good = '{"template_id": "x", "template": "a <*>", "cluster_size": 2, "timestamp": "2024-03-05T10:00:00Z"}'
    rows1 = [(1, good), (2, ""), (3, '{"template": "cut off')]
    rows2 = [(4, good.replace("a <*>", "b <*>")), (5, "[1, 2]")]
    src = os.path.join(scratch_dir, "entries")
    paths = J.StreamPaths(os.path.join(scratch_dir, "out"))
    spark.createDataFrame(rows1, ENTRY_SCHEMA).write.mode("append").parquet(src)
    J.ingest_entries_stream(J.file_stream(spark, src, ENTRY_SCHEMA), paths)
    J.ingest_entries_stream(J.file_stream(spark, src, ENTRY_SCHEMA), paths)
    spark.createDataFrame(rows2, ENTRY_SCHEMA).write.mode("append").parquet(src)
    J.ingest_entries_stream(J.file_stream(spark, src, ENTRY_SCHEMA), paths)
    table = J.read_batches(spark, paths.output("entries"), J.ENTRY_TABLE_SCHEMA)
    assert sorted(r.line_no for r in table.collect()) == [1, 4]
    bad = spark.read.parquet(paths.output("quarantine"))
    assert sorted(r.line_no for r in bad.collect()) == [2, 3, 5]
