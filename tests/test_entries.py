"""Tagging of parsed entries, compared by value with a model built from the same lines."""

import json
import os

import duckdb
import pytest

from logsift.plans import entries
from logsift.plans.oracle_sql import parse_iso

EPOCH_TEXT = "1970-01-01T00:00:00Z"


def _expected(data_dir):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    path = os.path.join(data_dir, "entry_lines.parquet")
    rows = con.execute(f"""
        SELECT line_no, body,
          coalesce(json_type(body, '$.timestamp') = 'VARCHAR'
                   AND {parse_iso("json_extract_string(body, '$.timestamp')")}
                       < TIMESTAMP '1990-01-01 00:00:00', false) AS early
        FROM read_parquet('{path}')
        WHERE coalesce(json_valid(body), false) AND json_type(body) = 'OBJECT'""").fetchall()
    want = {}
    for line_no, body, early in rows:
        obj = json.loads(body)
        if early:
            obj["timestamp"] = EPOCH_TEXT
        obj["suspicious"] = bool(early)
        want[line_no] = (bool(early), obj)
    return want


@pytest.mark.parametrize("where", ["sf_mid", "odd_dir"])
def test_tagging_matches_a_model_of_the_rewrite(spark, request, where):
    data = request.getfixturevalue(where)
    want = _expected(data)
    got = {r.line_no: r for r in entries.tag_suspicious_entries(spark, data).collect()}
    assert got.keys() == want.keys()
    for line_no, (early, obj) in want.items():
        row = got[line_no]
        assert row.suspicious == early, line_no
        assert json.loads(row.record) == obj, line_no
        ts = obj.get("timestamp")
        if isinstance(ts, str):
            assert row.timestamp == ts, line_no
        elif "timestamp" not in obj:
            assert row.timestamp is None, line_no
