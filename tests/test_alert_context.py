"""Lines around alerts against a comparison of all pairs, and detection from raw lines."""

import datetime as dt

import numpy as np
from pyspark.sql import functions as F

from logsift.plans import detect, incidents

START = dt.datetime(2024, 3, 5, 23, 50)


def test_lines_near_alerts_equal_a_comparison_of_all_pairs(spark):
    rng = np.random.default_rng(7)
    at = lambda s: START + dt.timedelta(seconds=int(s))
    lines = [(i, at(s), d) for i, (s, d) in enumerate(zip(rng.integers(0, 4000, 300), rng.choice(["a", "b", "c"], 300)))]
    lines += [(900, at(10_000), "a"), (901, at(10_300), "a"), (902, at(10_299), "a"), (903, at(10_150), None)]
    alerts = [(f"k{i}", at(s), d) for i, (s, d) in enumerate(zip(rng.integers(0, 4000, 12), rng.choice(["a", "b"], 12)))]
    alerts += [("x2", at(10_000), "a"), ("x1", at(10_000), "a"), ("y", at(9_701), "a"), ("z", at(10_598), "a")]
    want = {}
    for record, ts, device in lines:
        near = sorted((abs(ts - t), t, k) for k, t, d in alerts if d == device and abs(ts - t) < dt.timedelta(seconds=300))
        if near:
            want[record] = (len(near), near[0][2], near[0][1])
    got = incidents.lines_near_alerts(spark.createDataFrame(lines, "record_id long, ts timestamp, device_id string"),
                                      spark.createDataFrame(alerts, "hit_key string, ts timestamp, device_id string"))
    assert {r.record_id: tuple(r)[1:] for r in got.collect()} == want


def test_raw_lines_delivered_twice_change_no_label(spark, sf_small, scratch_dir):
    lines = spark.read.parquet(f"{sf_small}/raw_lines.parquet")
    # A made-up flood: one device repeats a message far more often than any other.
    flood = spark.range(3000).select(
        (F.lit(10**9) + F.col("id")).alias("record_id"), F.lit(START).alias("ts"), F.lit(START).alias("arrived"),
        F.lit("ap-flood").alias("device_id"), F.lit("daemon: link state changed").alias("message"))
    lines = lines.unionByName(flood)
    lines.write.parquet(f"{scratch_dir}/once/raw_lines.parquet")
    lines.unionByName(lines.limit(500)).orderBy(F.desc("record_id")).write.parquet(f"{scratch_dir}/twice/raw_lines.parquet")
    once, twice = (sorted(map(str, detect.detect_raw_lines(spark, f"{scratch_dir}/{name}").collect())) for name in ("once", "twice"))
    assert once == twice
    rows = detect.detect_raw_lines(spark, f"{scratch_dir}/once").toPandas()
    assert rows[["tpl_hash", "device_id", "window_start"]].duplicated().sum() == 0
    flooded = rows[rows["device_id"] == "ap-flood"].iloc[0]
    assert flooded["cluster_size"] == 3000 and flooded["anomaly_label_iforest"] == flooded["anomaly_label_autoencoder"] == 1
    for label in ("anomaly_label_iforest", "anomaly_label_autoencoder"):
        assert 0.03 < rows[label].mean() < 0.07
