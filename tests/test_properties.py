"""Property tests: label upserts and registry merges against plain Python models."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from logsift.operators import labels as L
from logsift.operators import templates as TP

T0 = dt.datetime(2024, 3, 1)
LABELS = ("doc_id string, anomaly_label_iforest int, anomaly_label_autoencoder int, "
          "explanation_text string, device_id string, indexed_at timestamp")
UPDATES = ("update_seq long, doc_id string, anomaly_label_iforest int, "
           "anomaly_label_autoencoder int, explanation_text string")
REGISTRY = "template_id string, count long, first_seen timestamp, last_seen timestamp"

keys = st.sampled_from(["a", "b", " a", "a ", "ü", "", "  ", None])
labels = st.one_of(st.none(), st.integers(0, 1))
texts = st.one_of(st.none(), st.sampled_from(["", "x", 'q "y"\n', "Grüße", "back\\slash"]))
SETTINGS = settings(max_examples=12, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture])


def _model_upsert(target, updates):
    table = {r[0]: r for r in target}
    latest = {}
    for seq, key, f, a, text in sorted(updates):
        if key is None or key.strip() == "":
            continue
        latest[key] = (f, a, text)
    for key, (f, a, text) in latest.items():
        old = table.get(key)
        table[key] = (key, f, a, text, old[4] if old else None, old[5] if old else None)
    return sorted(table.values(), key=repr)


@SETTINGS
@given(target_keys=st.lists(st.sampled_from(["a", " a", "b", "c"]), unique=True, max_size=4),
       updates=st.lists(st.tuples(keys, labels, labels, texts), max_size=8))
def test_upsert_matches_a_dictionary_model(spark, target_keys, updates):
    target = [(k, 0, 1, "old", f"ap-{i}", T0) for i, k in enumerate(target_keys)]
    numbered = [(i, k, f, a, t) for i, (k, f, a, t) in enumerate(updates)]
    got = L.upsert_labels(spark.createDataFrame(target, LABELS),
                          L.prepare_label_updates(spark.createDataFrame(numbered, UPDATES)))
    assert sorted((tuple(r) for r in got.collect()), key=repr) == _model_upsert(target, numbered)


times = st.one_of(st.none(), st.integers(0, 30).map(lambda d: T0 + dt.timedelta(days=d)))
occurrence = st.tuples(st.sampled_from(["t1", "t2", "t3"]), times)


def _batch(spark, rows):
    df = spark.createDataFrame(rows or [("t0", None)], "template_id string, ts timestamp")
    if not rows:
        df = df.limit(0)
    return TP.registry(df)


@SETTINGS
@given(first=st.lists(occurrence, max_size=6), second=st.lists(occurrence, max_size=6))
def test_two_merges_equal_one_merge_of_both_batches(spark, first, second):
    # Batches arrive in time order: every time of the second follows the first.
    second = [(t, None if ts is None else ts + dt.timedelta(days=31)) for t, ts in second]
    state = spark.createDataFrame([("t1", 3, T0 + dt.timedelta(days=5), T0 + dt.timedelta(days=9)),
                                   ("old", 1, T0, T0)], REGISTRY)
    stepwise = TP.merge_registry(TP.merge_registry(state, _batch(spark, first)),
                                 _batch(spark, second))
    at_once = TP.merge_registry(state, _batch(spark, first + second))
    cols = ["template_id", "count", "first_seen", "last_seen"]
    assert sorted(stepwise.select(*cols).collect()) == sorted(at_once.select(*cols).collect())
