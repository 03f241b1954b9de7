"""Thresholds and cutoffs that grow day by day, live incidents, aliases of templates, and explained outliers."""

import datetime as dt
import itertools

import numpy as np
import pytest
from pyspark.sql import functions as F

from logsift.functions.text import mask_variables
from logsift.operators import aliases
from logsift.plans import daily_limits, hits, live_incidents
from logsift.plans.incidents import group_incidents
from logsift.operators import bursts as B

DAY = dt.date(2024, 3, 5)


def _copy_hits(spark, source, target, condition, files=1):
    table = spark.read.parquet(f"{source}/log_hits.parquet").where(condition)
    table.orderBy(F.xxhash64("_id")).repartition(files).write.parquet(f"{target}/log_hits.parquet")
    return str(target)


def _close(a, b):
    return a == b or (a is not None and b is not None and a == pytest.approx(b, rel=1e-9, abs=1e-9))


def test_the_last_threshold_of_a_template_is_that_of_all_days(spark, sf_small):
    rows = daily_limits.daily_thresholds(spark, sf_small).toPandas().sort_values("day")
    last = rows.drop_duplicates("tpl_hash", keep="last").set_index("tpl_hash")
    want = hits.template_thresholds(spark, sf_small).toPandas().set_index("tpl_hash").loc[last.index]
    for column in ("n", "mean_burst", "std_burst", "threshold"):
        assert np.allclose(last[column], want[column], rtol=1e-9, equal_nan=True)


def test_runs_over_successive_days_equal_one_run(spark, sf_small, scratch_dir):
    whole = {(r.tpl_hash, r.day): r for r in daily_limits.daily_thresholds(spark, sf_small).collect()}
    dated = hits.load_hits(spark, sf_small).select("hit_key", "ts")
    table = spark.read.parquet(f"{sf_small}/log_hits.parquet").withColumn("hit_key", F.concat("_index", F.lit("/"), "_id"))
    for i, end in enumerate(["2024-03-12 00:00:00", "9999-01-01 00:00:00"]):
        known = table.join(dated.where(F.col("ts") < F.lit(end).cast("timestamp")), "hit_key", "left_semi").drop("hit_key")
        known.write.parquet(f"{scratch_dir}/{i}/log_hits.parquet")
        got = daily_limits.daily_thresholds(spark, f"{scratch_dir}/{i}", f"{scratch_dir}/state").collect()
        assert i or 0 < len(got) < len(whole)
    assert len(got) == len(whole)
    assert all(_close(a, b) for r in got for a, b in zip(r, whole[r.tpl_hash, r.day]))


def test_bursts_of_a_day_are_judged_by_the_days_before(spark):
    sizes = {0: [1, 2, 3], 1: [100, 2], 2: [50, 400, None]}
    rows = [(f"{d}-{i}", dt.datetime.combine(DAY, dt.time(i)) + dt.timedelta(days=d), "t", size, DAY + dt.timedelta(days=d))
            for d, day in sizes.items() for i, size in enumerate(day)]
    table = spark.createDataFrame(rows, "hit_key string, ts timestamp, tpl_hash string, cluster_size long, day date")
    none = spark.createDataFrame([], daily_limits.STATE_SCHEMA)
    at_once = daily_limits.add_days(table, DAY, none).orderBy("day").collect()
    state = none
    for d in sizes:
        day = DAY + dt.timedelta(days=d)
        state = state.unionByName(daily_limits.add_days(table.where(F.col("day") == day), day, state))
    known, limit = [], None
    for d, (row, step) in enumerate(zip(at_once, state.orderBy("day").collect(), strict=True)):
        today = [s for s in sizes[d] if s is not None]
        assert row.day_bursts == (0 if limit is None else sum(s > limit for s in today))
        known += today
        limit = np.mean(known) + 3 * np.std(known, ddof=1)
        assert (row.hits, row.n) == (len(sizes[d]), len(known)) and row.threshold == pytest.approx(limit)
        assert all(_close(a, b) for a, b in zip(row, step))


def _all_at_once(spark, folder, first_new):
    table = hits.cleaned_hits(spark, folder).select("_index", *live_incidents.HIT_COLUMNS, hits.keyword_flag().alias("keyword_flag"))
    limits = B.template_thresholds(B.rolling_burst_count(table.where(F.col("_index") < first_new)))
    rolled = B.rolling_burst_count(table.where(F.col("_index") >= first_new))
    flagged = B.flag_bursts(B.attach_thresholds(rolled, limits))
    return group_incidents(flagged.where("burst_flag = 1 OR keyword_flag"))


def test_late_hits_and_restarts_leave_incidents_right(spark, sf_small, scratch_dir):
    first_new = "logs-2024.03.15"
    # Files in random order, so that most hits come late, and one file more after a stop.
    folder = _copy_hits(spark, sf_small, scratch_dir, F.lit(True), files=3)
    live = lambda: live_incidents.incident_stream(spark, folder, first_new, f"{scratch_dir}/state", max_files_per_trigger=1)
    live()
    some = spark.read.parquet(f"{sf_small}/log_hits.parquet").where(F.col("_index") >= first_new).limit(40)
    moved = some.withColumn("_id", F.concat("_id", F.lit("-again")))
    some.unionByName(moved).coalesce(1).write.mode("append").parquet(f"{folder}/log_hits.parquet")
    got, want = live(), _all_at_once(spark, folder, first_new).select(*live().columns)
    assert sorted(map(str, got.collect())) == sorted(map(str, want.collect())) and got.count() > 0


def _aliases_by_hand(rows, least):
    ranked = sorted(((-n, text, set(words)) for text, n, words in rows if words), key=lambda r: r[:2])
    found = {}
    for i, (_, text, words) in enumerate(ranked):
        alike = [(-len(words & w) / len(words | w), j) for j, (_, _, w) in enumerate(ranked[:i])]
        if alike and -min(alike)[0] >= least:
            found[text] = (ranked[min(alike)[1]][1], -min(alike)[0])
    return found


def test_aliases_equal_a_comparison_of_all_pairs(spark):
    rng = np.random.default_rng(5)
    words = [f"w{chr(97 + i)}" for i in range(14)]
    texts = {" ".join(rng.permutation(rng.choice(words, rng.integers(1, 9), replace=False))) for _ in range(400)}
    texts |= {"wa wb 17", "wb wa 10.0.0.1", "12", "<*>", "", "wa wa wb", "WA wb"}
    table = spark.createDataFrame([(t, int(rng.integers(1, 6))) for t in sorted(texts)], "template string, hits long")
    masked = table.select("template", "hits", mask_variables("template").alias("masked")).collect()
    rows = [(r.template, r.hits, [w for w in r.masked.split() if "<*>" not in w]) for r in masked]
    for least in (0.5, 0.7, 1.0):
        got = {r.template: (r.alias_of, r.similarity) for r in aliases.template_aliases(table, least).collect()}
        assert got == _aliases_by_hand(rows, least)


def test_templates_with_ids_of_their_own_are_compared_as_one(spark):
    # Made-up ids that no mask covers; some appear in two messages.
    texts = [f"peer 0x{i}a sent opcode {end}" for i in range(60) for end in ("p0 to me", "p0")[:1 + (i % 10 == 0)]]
    texts += ["peer sent opcode p0", "peer sent opcode p0 to me", "sent p0", "0xa 0xb 0xc opcode p0"]
    rows = [(text, 1 + i % 3, text.split()) for i, text in enumerate(texts)]
    table = spark.createDataFrame([row[:2] for row in rows], "template string, hits long")
    for least in (0.5, 0.7):
        got = {r.template: (r.alias_of, r.similarity) for r in aliases.template_aliases(table, least).collect()}
        assert got == _aliases_by_hand(rows, least) and len(got) > 60
    sets = spark.createDataFrame([(i, row[2]) for i, row in enumerate(rows)], "place long, words array<string>")
    # One group of all 54 sets with an id that no other has, twelve with an id of two messages, three without an id.
    assert aliases.shared_words(sets, 0.7).groupBy("size", "words").count().count() == 1 + 12 + 3
