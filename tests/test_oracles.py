"""Spark jobs against the DuckDB reference SQL, at sf0.01 and on the dirty tables."""

import pytest

from logsift.plans import daily, detect, entries, hits, incidents, labels, raw, streams
from logsift.plans.oracle_sql import ORACLES

from .oracle import assert_same

JOBS = {
    "normalize_timestamps": hits.normalize_timestamps,
    "load_hits": hits.load_hits,
    "invalid_time_hits": hits.invalid_time_hits,
    "repair_template": hits.repair_template,
    "junk_template_rows": hits.junk_template_rows,
    "clean_hits": hits.clean_hits,
    "flag_sample_mismatch": hits.flag_sample_mismatch,
    "extract_code_text": hits.extract_code_text,
    "flag_keywords": hits.flag_keywords,
    "extract_log_level": hits.extract_log_level,
    "template_daily_volume": hits.template_daily_volume,
    "repeated_doc_ids": hits.repeated_doc_ids,
    "rolling_burst_count": hits.rolling_burst_count,
    "template_thresholds": hits.template_thresholds,
    "flag_bursts": hits.flag_bursts,
    "template_ids": hits.template_ids,
    "template_transitions": hits.template_transitions,
    "transition_counts": hits.transition_counts,
    "flag_rare_transitions": hits.flag_rare_transitions,
    "label_counts": labels.label_counts,
    "prepare_label_updates": labels.prepare_label_updates,
    "upsert_labels": labels.upsert_labels,
    "first_hits": hits.first_hits,
    "device_level_counts": hits.device_level_counts,
    "keyword_alerts": hits.keyword_alerts,
    "burst_events": hits.burst_events,
    "frequent_transitions": hits.frequent_transitions,
    "rare_transition_events": hits.rare_transition_events,
    "hits_for_device": hits.hits_for_device,
    "flag_abnormal_timestamps": hits.flag_abnormal_timestamps,
    "coerce_categorical": hits.coerce_categorical,
    "audit_counts": labels.audit_counts,
    "flatten_hits": hits.flatten_all_hits,
    "flag_rare_device_transitions": hits.flag_rare_device_transitions,
    "label_encode": detect.label_encode,
    "one_hot_encode": detect.one_hot_encode,
    "local_hour": hits.local_hour,
    "template_sha1": entries.template_sha1,
    "ingest_entries": entries.ingest_entries,
    "template_registry": entries.template_registry,
    "track_templates": entries.track_templates,
    "new_templates": entries.new_templates,
    "stale_templates": entries.stale_templates,
    "ingest_entry_stream": streams.ingest_entry_stream,
    "upsert_labels_stream": streams.upsert_labels_stream,
    "coerce_boolean": detect.coerce_boolean,
    "coerce_numeric": detect.coerce_numeric,
    "mask_variables": raw.mask_variables,
    "raw_template_registry": raw.raw_template_registry,
    "track_templates_stream": streams.track_templates_stream,
    "mine_templates": raw.mine_templates,
    "build_log_documents": raw.build_log_documents,
    "malformed_entries": entries.malformed_entries,
    "labelled_hits": labels.labelled_hits,
    "load_daily_indexes": daily.load_daily_indexes,
    "merge_registry": daily.merge_daily_registry,
    "alert_incidents": incidents.alert_incidents,
    "crash_precursors": incidents.crash_precursors,
}


@pytest.mark.parametrize("name", sorted(JOBS))
def test_matches_reference_sql(spark, sf_mid, name):
    assert_same(JOBS[name](spark, sf_mid), ORACLES[name], sf_mid)


@pytest.mark.parametrize("name", ["normalize_timestamps", "clean_hits", "junk_template_rows",
                                  "extract_log_level", "rolling_burst_count", "flag_bursts",
                                  "template_transitions", "repeated_doc_ids", "upsert_labels",
                                  "burst_events", "rare_transition_events", "coerce_categorical",
                                  "flag_abnormal_timestamps", "audit_counts", "flatten_hits",
                                  "flag_rare_device_transitions", "label_encode",
                                  "template_sha1", "ingest_entries", "template_registry",
                                  "track_templates", "new_templates", "stale_templates",
                                  "ingest_entry_stream", "upsert_labels_stream", "coerce_boolean",
                                  "coerce_numeric", "mask_variables", "raw_template_registry",
                                  "mine_templates", "build_log_documents", "malformed_entries",
                                  "labelled_hits", "load_daily_indexes", "merge_registry",
                                  "alert_incidents", "crash_precursors"])
def test_matches_reference_sql_on_dirty_tables(spark, odd_dir, name):
    assert_same(JOBS[name](spark, odd_dir), ORACLES[name], odd_dir)
