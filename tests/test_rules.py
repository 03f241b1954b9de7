"""Text rules, label upserts, template mining and plan shape on rows built in the tests."""

import datetime as dt
import hashlib

import pytest
from pyspark.sql import functions as F

from logsift.functions import text as TX
from logsift.operators import labels as L
from logsift.operators import templates as TP
from logsift.plans import hits
from logsift.sources.hits import flatten_struct

T0 = dt.datetime(2024, 3, 5, 10, 0, 0)


def _eval(spark, values, fn):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    return [r.out for r in df.select("i", fn(F.col("v")).alias("out")).orderBy("i").collect()]


def test_strip_removes_unicode_white_space_but_not_inner_text(spark):
    got = _eval(spark, ["\t a b \r\n", "　日本 ", "\x1cx\x1f", None], TX.strip_ws)
    assert got == ["a b", "日本", "x", None]


@pytest.mark.parametrize("text,reason", [
    ("...", "no_word"), ("", "no_word"), ("   ", "no_word"), ("AAA failure", "aaa"),
    ("load x.ODL file", "odl"), ("Logged IN", "in_end"), ("logged in\n", "in_end"),
    ("logged in\r", None), ("Ошибка порта", None), ("info: ok", None), ("<*>", "no_word"),
])
def test_junk_rule(spark, text, reason):
    assert _eval(spark, [text], TX.junk_reason) == [reason]


@pytest.mark.parametrize("text,code,level", [
    ("kernel: ERROR then warn", "Unknown", "Error"),
    ("warn before error", "Unknown", "Warn"),
    ("errors are not words", "Unknown", "Unknown"),
    ("radio L3 ready", "L3", "DeviceLevel3"),
    ("radio l3 lower case", "Unknown", "Unknown"),
    ("L8 is out of range", "Unknown", "Unknown"),
    ("L2 and Notice", "Unknown", "Notice"),
    (None, "Unknown", "Unknown"),
])
def test_log_level(spark, text, code, level):
    got_code = _eval(spark, [text], lambda c: TX.log_level(c)[0])
    got_level = _eval(spark, [text], lambda c: TX.log_level(c)[1])
    assert (got_code[0], got_level[0]) == (code, level)


def test_keywords_any_case_as_substring(spark):
    df = spark.createDataFrame([("Kernel CRASHED", None, None), (None, None, "a critical b"),
                                ("fine", "ok", None)], "a string, b string, c string")
    assert [r.k for r in df.select(TX.mentions_any(["a", "b", "c"]).alias("k")).collect()] == [
        True, True, False]


def test_mask_variables(spark):
    got = _eval(spark, [
        "dnsmasq[120]: query 192.168.1.20 at 2024-03-05T10:00:01Z took 15 ms  ",
        "v1.2.3 build7 port 8080 temp 21.5",
        "999.1.1.1 and 1.2.3",
    ], TX.mask_variables)
    assert got == [
        "dnsmasq[<*>]: query <*> at <*> took <*> ms",
        "v1.2.3 build7 port <*> temp <*>",
        "<*> and 1.2.3",
    ]


def test_template_sha1_hashes_utf8_bytes(spark):
    text = "kernel: Ошибка <*> на порту"
    got = _eval(spark, [text], TP.template_sha1)
    assert got == [hashlib.sha1(text.encode("utf-8")).hexdigest()]


def test_mine_templates_generalises_varying_positions(spark):
    rows = [(1, T0, "hostapd: wlan0: STA aa associated"),
            (2, T0 + dt.timedelta(minutes=1), "hostapd: wlan0: STA bb associated"),
            (3, None, "hostapd: wlan0: STA cc associated"),
            (4, T0, "kernel: link down"),
            (5, T0, "kernel: link down"),
            (6, T0, "kernel: disk full now")]
    df = spark.createDataFrame(rows, "record_id long, ts timestamp, message string")
    got = {r.template: (r.cluster_size, r.sample_first, r.sample_last)
           for r in TP.mine_templates(TP.masked_lines(df)).collect()}
    assert got["hostapd: wlan0: STA <*> associated"] == (
        3, "hostapd: wlan0: STA aa associated", "hostapd: wlan0: STA cc associated")
    assert got["kernel: link down"][0] == 2
    assert got["kernel: disk full now"][0] == 1


def test_merge_registry_keeps_first_seen_and_never_moves_last_back(spark):
    state = spark.createDataFrame([("a", 5, T0, T0 + dt.timedelta(days=3)),
                                   ("old", 1, T0, T0)],
                                  "template_id string, count long, first_seen timestamp, "
                                  "last_seen timestamp")
    batch = spark.createDataFrame([("a", 2, T0 - dt.timedelta(days=1), T0 + dt.timedelta(days=1)),
                                   ("b", 1, None, None)],
                                  "template_id string, count long, first_seen timestamp, "
                                  "last_seen timestamp")
    got = {r.template_id: tuple(r)[1:] for r in TP.merge_registry(state, batch).collect()}
    assert got == {"a": (7, T0, T0 + dt.timedelta(days=3), False),
                   "old": (1, T0, T0, False),
                   "b": (1, None, None, True)}


LABELS = ("doc_id string, anomaly_label_iforest int, anomaly_label_autoencoder int, "
          "explanation_text string, device_id string, indexed_at timestamp")
UPDATES = ("update_seq long, doc_id string, anomaly_label_iforest int, "
           "anomaly_label_autoencoder int, explanation_text string")


def test_upsert_last_wins_null_overwrites_blank_skipped_key_untrimmed(spark):
    target = spark.createDataFrame([("d1", 0, 0, "x", "ap-1", T0), (" d2", 0, 0, "y", "ap-2", T0)],
                                   LABELS)
    updates = spark.createDataFrame([(1, "d1", 1, 1, "first"), (2, "d1", None, 0, "last"),
                                     (3, "d2", 1, 1, "other key"), (4, " ", 1, 1, "blank"),
                                     (5, None, 1, 1, "null"), (6, "", 1, 1, "empty")], UPDATES)
    got = {r.doc_id: tuple(r)[1:] for r in
           L.upsert_labels(target, L.prepare_label_updates(updates)).collect()}
    assert got == {"d1": (None, 0, "last", "ap-1", T0),
                   " d2": (0, 0, "y", "ap-2", T0),
                   "d2": (1, 1, "other key", None, None)}


def test_upsert_applied_twice_equals_once(spark):
    target = spark.createDataFrame([("d1", 0, 0, "x", "ap-1", T0)], LABELS)
    updates = L.prepare_label_updates(spark.createDataFrame(
        [(1, "d1", 1, 0, 'q "x"\n'), (2, "n", 0, 1, "ü")], UPDATES))
    once = L.upsert_labels(target, updates)
    twice = L.upsert_labels(once, updates)
    assert sorted(once.collect()) == sorted(twice.collect())


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [hits.clean_hits, hits.flag_bursts, hits.template_transitions,
                                 hits.flag_rare_device_transitions, hits.extract_log_level,
                                 hits.local_hour])
def test_hit_plans_stay_in_the_jvm_and_partitioned(spark, sf_small, job):
    plan = _plan(job(spark, sf_small))
    assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan
    assert "BatchEvalPython" not in plan
    # A window over hit rows always has a partition key; only tables of one
    # row per bucket or partition are ordered without one.
    for line in plan.splitlines():
        if "Window [" in line and "hit_key" in line:
            assert "], [" in line and "[], [" not in line, line


def test_flatten_struct_keeps_arrays_drops_empty_structs_and_later_name_wins(spark):
    schema = ("id string, doc struct<a: struct<b: int, c: array<int>>, empty: struct<>, "
              "`a.b`: int>, `doc.x` string")
    df = spark.createDataFrame([("r1", ((1, [2, 3]), (), 9), "x1"), ("r2", None, None)], schema)
    flat = flatten_struct(df)
    assert flat.columns == ["id", "doc.a.c", "doc.a.b", "doc.x"]
    rows = {r["id"]: tuple(r) for r in flat.collect()}
    assert rows["r1"] == ("r1", [2, 3], 9, "x1")
    assert rows["r2"] == ("r2", None, None, None)


def test_a_condition_on_templates_masks_no_message_again(spark):
    lines = spark.createDataFrame([(1, "cpu 7 busy"), (1, "cpu 7 busy"), (2, "")], "record_id long, message string")
    found = TP.masked_lines(lines).where("template != ''")
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("regexp_replace(") == len(TX.MASK_PATTERNS) + 1
    assert [(r.record_id, r.template) for r in found.collect()] == [(1, "cpu <*> busy")]
