"""Daily jobs run twice, incidents at their limits, and entry lines with odd but valid objects."""

import datetime as dt

from pyspark.sql import functions as F

from logsift.operators import templates
from logsift.plans import daily, entries, hits, incidents, raw

START = dt.datetime(2024, 3, 5, 23, 58)


def _rows(frame):
    return sorted(map(str, frame.collect()))


def test_a_repeated_load_changes_neither_table_nor_report(spark, odd_dir, scratch_dir):
    first = _rows(daily.load_daily_indexes(spark, odd_dir, scratch_dir))
    written = spark.read.parquet(f"{scratch_dir}/hits").drop("event_day")
    invalid = spark.read.parquet(f"{scratch_dir}/invalid_time")
    want = _rows(hits.clean_hits(spark, odd_dir)), _rows(hits.invalid_time_hits(spark, odd_dir))
    assert (_rows(written), _rows(invalid)) == want
    assert _rows(daily.load_daily_indexes(spark, odd_dir, scratch_dir)) == first
    again = spark.read.parquet(f"{scratch_dir}/hits").drop("event_day")
    assert (_rows(again), _rows(spark.read.parquet(f"{scratch_dir}/invalid_time"))) == want


def test_repeated_registry_runs_count_nothing_twice(spark, odd_dir, scratch_dir):
    first = _rows(daily.merge_daily_registry(spark, odd_dir, scratch_dir))
    assert _rows(daily.merge_daily_registry(spark, odd_dir, scratch_dir)) == first


def test_incidents_end_after_five_quiet_minutes(spark):
    seconds = [0, 299, 598, 898, 898, 5000]
    rows = [("a", START + dt.timedelta(seconds=s), None, f"d{i % 2}", None, 0, True) for i, s in enumerate(seconds)]
    alerts = spark.createDataFrame(
        rows, "tpl_hash string, ts timestamp, cluster_size long, device_id string, burst_count long, burst_flag int, keyword_flag boolean")
    got = incidents.group_incidents(alerts).orderBy("started_at").collect()
    assert [(r.hits, r.lines, r.devices, r.peak_burst) for r in got] == [(3, 0, 2, None), (2, 0, 2, None), (1, 0, 1, None)]


def test_precursors_lie_less_than_five_minutes_before_an_alert(spark):
    rows = [("alert", 600, "d", True), ("near", 301, "d", False), ("far", 300, "d", False), ("same", 600, "d", False),
            ("other", 599, "e", False)]
    table = spark.createDataFrame([(t, START + dt.timedelta(seconds=s), d, k) for t, s, d, k in rows],
                                  "tpl_hash string, ts timestamp, device_id string, keyword_flag boolean")
    got = {r.tpl_hash: (r.precursors, r.rate, r.lift) for r in incidents.precursor_rates(table).collect()}
    assert got == {"near": (1, 1.0, 4.0), "far": (0, 0.0, 0.0), "same": (0, 0.0, 0.0), "other": (0, 0.0, 0.0)}
    quiet = incidents.precursor_rates(table.where("NOT keyword_flag")).collect()
    assert len(quiet) == 4 and all(r.lift is None for r in quiet)


def test_lines_are_either_entries_or_malformed(spark, scratch_dir):
    good = ['{}', ' {"a":1}\r', '{"a":1,"a":2}\t', '{"timestamp":99999999999999999999999}', '{"template":"x","n":1e999}']
    bad = [None, "", "  ", "{", "[]", '"x"', "1", "null", '{"a":1}}', '{"a":1} {"b":2}', '{"a":1},{"b":2}', "{'a':1}", '{"a":NaN}',
           '{"a":1},"~end of line~"],["x"']
    folder = f"{scratch_dir}/tables"
    lines = spark.createDataFrame(list(enumerate(good + bad)), "line_no long, body string")
    lines.write.parquet(f"{folder}/entry_lines.parquet")
    assert {r.line_no for r in entries.ingest_entries(spark, folder).collect()} == set(range(len(good)))
    malformed = entries.malformed_entries(spark, folder)
    assert sorted(map(tuple, malformed.collect())) == sorted(list(enumerate(good + bad))[len(good):])


def test_documents_are_written_in_the_nested_form(spark, sf_small, scratch_dir):
    documents = raw.build_log_documents(spark, sf_small, f"{scratch_dir}/documents")
    written = spark.read.json(f"{scratch_dir}/documents").select("metadata.tpl_hash", "metadata.device_id", "features.msg_len")
    assert _rows(written) == _rows(documents.select("tpl_hash", "device_id", F.col("msg_len")))


def _best_by_hand(text, stored):
    line, fitting = text.split(), []
    for template in stored:
        tokens = template.split()
        if len(tokens) == len(line) and tokens[:2] == line[:2] and all(t in (w, "<*>") for t, w in zip(tokens[2:], line[2:])):
            fitting.append((-sum(t == w for t, w in zip(tokens, line)), template))
    return min(fitting)[1] if fitting else None


def test_texts_get_the_best_stored_template(spark):
    stored = ["a b c d", "a b <*> d", "a b <*> <*>", "a b c <*>", "a <*> c d", "x", "x y", "<*> b c", "a b é d"]
    texts = ["a b c d", "a b z d", "a b z z", "a b <*> d", "a b <*> z", "a <*> c d", "a q c d", "x", "y", "x y", "q b c", "<*> b c",
             "a b c d e", None, ""]
    frame = lambda rows: spark.createDataFrame([(r,) for r in rows], "template string")
    got = {r.template: r.matched for r in templates.match_templates(frame(texts), frame(stored)).collect()}
    assert got == {t: _best_by_hand(t, stored) for t in texts if t and _best_by_hand(t, stored)}


def test_new_lines_keep_known_templates(spark, sf_small, scratch_dir):
    got = daily.match_new_lines(spark, sf_small, store_dir=scratch_dir).toPandas()
    lines = templates.masked_lines(raw.raw_lines(spark, sf_small)).where("template != ''").toPandas()
    late = lines["arrived"] >= "2024-03-25"
    assert sorted(got["record_id"]) == sorted(lines["record_id"][late]) and 0 < got["is_new"].sum() < len(got)
    past = templates.with_mined_templates(templates.masked_lines(raw.raw_lines(spark, sf_small).where("arrived < '2024-03-25'")))
    mined = dict(past.select("record_id", "template").collect())
    stored = set(mined.values())
    text = dict(zip(lines["record_id"], lines["template"]))
    want = {t: _best_by_hand(t, stored) for t in set(text.values())}
    assert all(want[text[i]] == template for i, template in mined.items())
    assert all(want[text[r.record_id]] == (None if r.is_new else r.template) for r in got.itertuples())
    assert not stored & set(got["template"][got["is_new"]])
    again = daily.match_new_lines(spark, sf_small, store_dir=scratch_dir)
    assert again.where("is_new").count() == 0
