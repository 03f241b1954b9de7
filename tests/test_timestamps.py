"""ISO-8601 parsing, local hours and UTC formatting."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from logsift.functions import timestamps as TS
from logsift.functions.timestamps import iso_utc_text, local_hour, parse_iso8601

UTC = dt.timezone.utc

CASES = [
    ("2024-01-15T10:00:00-06:00", dt.datetime(2024, 1, 15, 16, 0, tzinfo=UTC)),
    ("2024-01-15 10:00:00", dt.datetime(2024, 1, 15, 10, 0, tzinfo=UTC)),
    ("20240115T100000Z", dt.datetime(2024, 1, 15, 10, 0, tzinfo=UTC)),
    ("2024-01-15T10:00Z", dt.datetime(2024, 1, 15, 10, 0, tzinfo=UTC)),
    ("2024-01-15T10Z", dt.datetime(2024, 1, 15, 10, 0, tzinfo=UTC)),
    ("2024-01-15", dt.datetime(2024, 1, 15, tzinfo=UTC)),
    ("20240115", dt.datetime(2024, 1, 15, tzinfo=UTC)),
    ("2024-03-19T03:26:43.427+02:00", dt.datetime(2024, 3, 19, 1, 26, 43, 427000, tzinfo=UTC)),
    ("2024-03-19T03:26:43,1234567+0200", dt.datetime(2024, 3, 19, 1, 26, 43, 123456, tzinfo=UTC)),
    ("2024-03-19T03:26:43-05", dt.datetime(2024, 3, 19, 8, 26, 43, tzinfo=UTC)),
    ("1969-12-31T23:59:59Z", dt.datetime(1969, 12, 31, 23, 59, 59, tzinfo=UTC)),
    ("2099-01-01T00:00:00Z", dt.datetime(2099, 1, 1, tzinfo=UTC)),
    ("2024-02-29T00:00:00Z", dt.datetime(2024, 2, 29, tzinfo=UTC)),
]

INVALID = ["10:00:00", "2024-1-5", "2024-02-30T00:00:00Z", "2024-W03-1", "2024-015",
           "2024-01-15T24:00:00Z", "2024-01-15T10:60:00Z", "not-a-time", "", " 2024-01-15",
           "2024-01-15\n", "2024-01-15T10:00:00Zx", "2024-0115", "2023-02-29", None,
           "2024-01-15T1000"]


def _parse(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "raw string")
    return [r.ts for r in df.select(parse_iso8601("raw").alias("ts")).collect()]


def _utc(ts):
    return None if ts is None else ts.replace(tzinfo=UTC)


def test_accepted_forms(spark):
    got = _parse(spark, [c[0] for c in CASES])
    for (raw, want), ts in zip(CASES, got):
        assert _utc(ts) == want, raw


def test_rejected_forms(spark):
    assert _parse(spark, INVALID) == [None] * len(INVALID)


@pytest.mark.parametrize("raw,hour", [
    ("2024-01-15T10:00:00Z", 4), ("2024-07-15T10:00:00Z", 5),
    ("2024-03-10T07:59:59Z", 1), ("2024-03-10T08:00:00Z", 3),
])
def test_local_hour_chicago(spark, raw, hour):
    df = spark.createDataFrame([(raw,)], "raw string")
    assert df.select(local_hour(parse_iso8601("raw"))).first()[0] == hour


def test_bare_hour_gives_null(spark):
    df = spark.createDataFrame([("14",)], "raw string")
    assert df.select(local_hour(parse_iso8601("raw"))).first()[0] is None


def test_iso_utc_text(spark):
    df = spark.createDataFrame([("2024-01-15T10:00:00.5-06:00",), (None,)], "raw string")
    out = [r[0] for r in df.select(iso_utc_text(parse_iso8601(F.col("raw")))).collect()]
    assert out == ["2024-01-15T16:00:00.500000Z", None]


def test_usual_times_are_read_by_a_cast_like_all_others(spark):
    texts = ["2024-02-29T23:59:59.25Z", "2024-02-29 23:59:59", "2024-02-29T01:02:03-23:59", "2024-02-30T01:02:03Z",
             "0000-01-01T00:00:00Z", "2024-02-29T24:00:00Z", "2024-02-29T23:59:60Z", "2024-02-29T01:02:03+05:60"]
    rows = spark.createDataFrame([(t,) for t in texts], "t string")
    apart = F.transform(F.array(TS.iso8601_fields("t")), lambda f: TS.iso8601_from_fields(f))[0]
    got = rows.select("t", F.unix_micros(TS.parse_iso8601("t")).alias("got"), F.unix_micros(apart).alias("want")).collect()
    assert all(r.got == r.want for r in got)
    assert [r.got is not None for r in got] == [True] * 3 + [False] * 5
    assert "cast" in str(TS.parse_iso8601("t")).lower()
