"""Tables stored as folders, files that arrive later, odd JSON lines and single-feature outliers."""

from __future__ import annotations

import json
import os

import pytest
from pyspark.sql import functions as F
from logsift.plans import detect, entries, hits, streams
from logsift.sources import entries as E


def _copy(spark, source: str, target: str, tables, parts: int = 1) -> None:
    for name in tables:
        frame = spark.read.parquet(f"{source}/{name}.parquet")
        frame.repartition(parts).write.parquet(f"{target}/{name}.parquet")


@pytest.mark.parametrize("job", ["ingest_entry_stream", "track_templates_stream", "upsert_labels_stream"])
def test_streams_read_folder_tables_like_single_files(spark, sf_small, scratch_dir, job):
    _copy(spark, sf_small, scratch_dir, ["entry_lines", "raw_lines", "label_index", "label_updates"], parts=3)
    run = getattr(streams, job)
    one, many = run(spark, sf_small), run(spark, scratch_dir)
    assert one.count() > 0
    assert one.exceptAll(many).count() == 0 and many.exceptAll(one).count() == 0


def test_later_files_are_seen_in_the_same_session(spark, sf_small, scratch_dir):
    path = f"{scratch_dir}/log_hits.parquet"
    every = spark.read.parquet(f"{sf_small}/log_hits.parquet")
    first = F.pmod(F.xxhash64("_id"), F.lit(2)) == 0
    jobs = [hits.flag_bursts, hits.template_transitions, detect.coerce_numeric]
    every.where(first).write.parquet(path)
    before = [job(spark, scratch_dir).count() for job in jobs]
    every.where(~first).write.mode("append").parquet(path)
    wanted = hits.clean_hits(spark, scratch_dir).count()
    assert all(job(spark, scratch_dir).count() == wanted > n for job, n in zip(jobs, before))


def test_only_one_whole_json_object_per_line_is_an_entry(spark):
    # Lines made up for the test.
    good = ['{"template":"a"}', '{"template":"a"}\r', '{"template":"a"}\t', ' {"template":"}","n":{"x":[1]}} ',
            '{"template":"a","timestamp":1709632801000000}']
    bad = ['{"template":"a"}}', '{"template":"a"} junk}', '{"template":"a"},{"b":1}', '[{"a":1}]', "", None, '{"a":',
           '{"a":1},"~end of line~"', '{"a":1}]']
    lines = spark.createDataFrame(list(enumerate(good + bad)), E.ENTRY_SCHEMA)
    found = {r.line_no: r.ts for r in E.typed_entries(lines).collect()}
    assert sorted(found) == list(range(len(good)))
    assert found[4] is None
    assert {r.line_no for r in E.quarantined(lines).collect()} == set(range(len(good), len(good) + len(bad)))


def test_a_tracked_batch_can_be_run_again(spark, scratch_dir, sf_small):
    state, lines = entries.template_state(spark, sf_small), entries.entry_lines(spark, sf_small)
    rows = lambda result: (sorted(map(tuple, spark.read.parquet(result.state_path).collect())),
                           spark.read.text(result.delta_path).count())
    first = rows(entries.run_track_templates(spark, state, lines, scratch_dir, 1))
    again = rows(entries.run_track_templates(spark, state, lines, scratch_dir, 1))
    assert first == again and first[1] > 0
    following = rows(entries.run_track_templates(spark, state, lines, scratch_dir, 2))
    assert following[1] == 0


def test_tagging_writes_objects_and_quarantine(spark, scratch_dir):
    # Lines made up for the test.
    source = os.path.join(scratch_dir, "in.jsonl")
    with open(source, "w", encoding="utf-8") as file:
        file.write('{"timestamp":"1980-05-01T00:00:00Z","comment":"ä"}\n{"broken":\n{"timestamp":"2024-03-01T00:00:00Z"}\n')
    bad = entries.run_tag_entries(spark, source, f"{scratch_dir}/out", f"{scratch_dir}/bad")
    tagged = [json.loads(r.value) for r in spark.read.text(f"{scratch_dir}/out").collect()]
    assert bad == 1
    assert {(t["timestamp"], t["suspicious"]) for t in tagged} == {
        ("1970-01-01T00:00:00Z", True), ("2024-03-01T00:00:00Z", False)}
