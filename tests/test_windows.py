"""Range-partitioned windows and the distributed dense index against brute force."""

import datetime as dt

import numpy as np
import pytest

from logsift.operators import bursts as B
from logsift.operators import sequences as S

T0 = dt.datetime(2024, 3, 5, 0, 0, 0)
SCHEMA = "hit_key string, tpl_hash string, device_id string, ts timestamp, cluster_size long"


def _rows(seed, n=400, span_seconds=7200):
    """Random hits with many time ties, NULL weights and hits on five-minute edges."""
    rng = np.random.default_rng(seed)
    rows = []
    for i in range(n):
        sec = int(rng.integers(0, span_seconds))
        if i % 7 == 0:
            sec = (sec // 300) * 300                 # exactly on a five-minute edge
        micros = int(rng.choice([0, 0, 1, 999_999]))
        weight = None if i % 11 == 0 else int(rng.integers(1, 50))
        rows.append((f"k{rng.integers(0, 10 ** 6):06d}-{i}", f"t{rng.integers(0, 4)}",
                     None if i % 13 == 0 else f"ap-{rng.integers(0, 3)}",
                     T0 + dt.timedelta(seconds=sec, microseconds=micros), weight))
    return rows


def _brute_rolling(rows, window_us=300_000_000):
    out = {}
    for key, tpl, _, ts, _ in rows:
        total = None
        for k2, t2, _, ts2, w2 in rows:
            if t2 != tpl or w2 is None:
                continue
            gap = (ts - ts2) // dt.timedelta(microseconds=1)
            if 0 <= gap < window_us and (gap > 0 or k2 <= key):
                total = (total or 0) + w2
        out[key] = total
    return out


@pytest.mark.parametrize("seed,bucket", [(1, 1), (2, 3), (3, 8), (4, 64)])
def test_partitioned_rolling_sum_equals_brute_force(spark, seed, bucket):
    rows = _rows(seed)
    df = spark.createDataFrame(rows, SCHEMA).repartition(5)
    got = {r.hit_key: r.burst_count
           for r in B.rolling_burst_count(df, partitions=bucket).collect()}
    assert got == _brute_rolling(rows)


def test_rolling_sum_spreads_one_hot_template_over_partitions(spark):
    # Every hit has the same template and falls inside one five-minute span.
    rows = [(f"k{i:04d}", "hot", "ap-1", T0 + dt.timedelta(milliseconds=37 * i), 1 + i % 3)
            for i in range(600)]
    df = spark.createDataFrame(rows, SCHEMA)
    got = {r.hit_key: r.burst_count for r in B.rolling_burst_count(df, partitions=16).collect()}
    assert got == _brute_rolling(rows)


def test_thresholds_use_sample_standard_deviation(spark):
    df = spark.createDataFrame([("a", 1), ("a", 2), ("a", 6), ("b", 4)],
                               "tpl_hash string, burst_count long")
    got = {r.tpl_hash: r.threshold for r in B.template_thresholds(df).collect()}
    assert got["a"] == pytest.approx(3.0 + 3.0 * float(np.std([1, 2, 6], ddof=1)))
    assert got["b"] is None


def _brute_lag(rows, by_device=False):
    order = sorted(rows, key=lambda r: (r[3], r[0]))
    prev, out = {}, {}
    for key, tpl, dev, _, _ in order:
        group = dev if by_device else None
        out[key] = prev.get(group)
        prev[group] = tpl
    return out


@pytest.mark.parametrize("seed,bucket", [(6, 1), (7, 5), (8, 64)])
def test_partitioned_global_lag_equals_brute_force(spark, seed, bucket):
    rows = _rows(seed, span_seconds=20_000)
    df = spark.createDataFrame(rows, SCHEMA).repartition(4)
    got = {r.hit_key: r.prev for r in
           S.ordered_lag(df, "tpl_hash", "prev", partitions=bucket).collect()}
    assert got == _brute_lag(rows)


def test_partitioned_lag_per_device_keeps_null_devices_as_one_group(spark):
    rows = _rows(9, span_seconds=20_000)
    df = spark.createDataFrame(rows, SCHEMA)
    got = {r.hit_key: r.prev for r in
           S.ordered_lag(df, "tpl_hash", "prev", partition_by=["device_id"]).collect()}
    assert got == _brute_lag(rows, by_device=True)


def test_lag_over_one_busy_instant_spread_over_partitions(spark):
    rows = [(f"k{i:04d}", f"t{i % 5}", f"ap-{i % 2}", T0, 1) for i in range(300)]
    df = spark.createDataFrame(rows, SCHEMA)
    got = {r.hit_key: r.prev for r in S.ordered_lag(df, "tpl_hash", "prev", partitions=16).collect()}
    assert got == _brute_lag(rows)
    per_device = {r.hit_key: r.prev for r in S.ordered_lag(
        df, "tpl_hash", "prev", partition_by=["device_id"], partitions=16).collect()}
    assert per_device == _brute_lag(rows, by_device=True)


def test_lag_carries_extra_columns(spark):
    rows = [("a", "t1", "d", T0, 1), ("b", "t2", "d", T0 + dt.timedelta(hours=5), 2)]
    df = spark.createDataFrame(rows, SCHEMA)
    got = {r.hit_key: (r.prev, r.prev_cluster_size) for r in
           S.ordered_lag(df, "tpl_hash", "prev", carry=["cluster_size"]).collect()}
    assert got == {"a": (None, None), "b": ("t1", 1)}


def test_lag_moves_rows_once_and_leaves_those_without_a_key_empty(spark):
    rows = [(key, f"t{i}", "d", T0 + dt.timedelta(hours=i), 1) for i, key in enumerate(["a", None, "b"])]
    lagged = S.ordered_lag(spark.createDataFrame(rows, SCHEMA), "tpl_hash", "prev", partition_by=["device_id"])
    assert {r.hit_key: r.prev for r in lagged.collect()} == {"a": None, None: None, "b": "t1"}
    # Only the table of carried values is joined, not the rows to themselves.
    assert lagged._jdf.queryExecution().optimizedPlan().toString().count("Join ") == 1


@pytest.mark.parametrize("parts", [1, 3, 16])
def test_dense_index_numbers_distinct_values_in_code_point_order(spark, parts):
    values = ["b", "a", "Ä", "a", "z", "é", None, "B", "日本", "b"]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = {r.v: r.code for r in S.dense_index(df, "v", "code", partitions=parts).collect()}
    distinct = sorted({v for v in values if v is not None}, key=lambda s: s.encode("utf-8"))
    assert got == {v: i for i, v in enumerate(distinct)}


def test_rare_transition_flag_counts_pairs_globally(spark):
    rows = [(f"h{i}", "x->y" if i < 6 else "y->x") for i in range(9)]
    df = spark.createDataFrame(rows, "hit_key string, tpl_bigram string")
    got = {r.hit_key: r.sequence_flag for r in S.flag_rare_transitions(df).collect()}
    assert got == {f"h{i}": 0 if i < 6 else 1 for i in range(9)}


def test_windows_stay_exact_when_range_boundaries_come_from_a_sample(spark):
    # Enough rows that Spark samples only part of the input for the range
    # boundaries, so every branch must see one and the same partitioning.
    rng = np.random.default_rng(21)
    n = 20_000
    secs = rng.integers(0, 3 * 3600, n)
    tpls = rng.choice(["hot", "a", "b"], n, p=[0.6, 0.3, 0.1])
    weights = rng.integers(1, 9, n)
    rows = [(f"k{i:06d}", str(tpls[i]), "ap-1", T0 + dt.timedelta(seconds=int(secs[i])),
             int(weights[i])) for i in range(n)]
    df = spark.createDataFrame(rows, SCHEMA).repartition(6)
    got = {r.hit_key: r.burst_count for r in B.rolling_burst_count(df, partitions=8).collect()}
    want = {}
    for tpl in ("hot", "a", "b"):
        mine = sorted((r for r in rows if r[1] == tpl), key=lambda r: (r[3], r[0]))
        us = np.array([(r[3] - T0) // dt.timedelta(microseconds=1) for r in mine])
        prefix = np.cumsum([r[4] for r in mine])
        lower = np.searchsorted(us, us - 300_000_000, side="right")
        for i, r in enumerate(mine):
            want[r[0]] = int(prefix[i] - (prefix[lower[i] - 1] if lower[i] > 0 else 0))
    assert got == want
    lagged = {r.hit_key: r.prev for r in S.ordered_lag(df, "tpl_hash", "prev", partitions=8).collect()}
    assert lagged == _brute_lag(rows)


@pytest.mark.parametrize("parts", [1, 2, 7])
def test_dense_indexes_number_each_column_like_its_own_dictionary(spark, parts):
    rows = [("b", "x", "1"), ("a", None, "2"), ("Ä", "x", "1"), ("b", "y", None),
            ("日本", "z", "3"), (None, "w", "2"), ("a", "é", "10")]
    df = spark.createDataFrame(rows, "p string, q string, r string")
    got = {}
    for r in S.dense_indexes(df, ["p", "q", "r"], partitions=parts).collect():
        got.setdefault(r.feature, {})[r.value] = r.code
    for i, col in enumerate(["p", "q", "r"]):
        distinct = sorted({row[i] for row in rows if row[i] is not None},
                          key=lambda s: s.encode("utf-8"))
        assert got[col] == {v: k for k, v in enumerate(distinct)}
