"""The text operators on small rows against brute force, round trips and odd input.

All texts, credentials and personal data here are made up for the tests.
"""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from logsift.llm import (
    embeddings,
    fingerprints,
    minhash,
    mixing,
    personal_data,
    secrets,
    toxicity,
    url_filter,
    warc,
)
from logsift.llm.components import connected_components

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long, id string, size long"


def _documents(spark, texts, sources=("a", "b", None)):
    rows = [(i, t, None, sources[i % len(sources)], None, "other", 7) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCUMENTS)


def _copies(seed: int = 1) -> list[str | None]:
    """Texts with copies at all distances, a chain of copies, and odd ones."""
    draw = random.Random(seed)
    words = [f"word{i}" for i in range(400)]
    texts: list[str | None] = [None, "", " \t\n ", "One two", "one TWO", "one"]
    for _ in range(8):
        base = draw.choices(words, k=120)
        for _ in range(12):
            texts.append(" ".join(base))
            if draw.random() < 0.3:
                base = draw.choices(words, k=3) + base[3:]
            else:
                base = [w if draw.random() > 0.012 else draw.choice(words) for w in base]
    return texts + ["long " * 30_000]


def _components(n: int, links) -> list[int]:
    found = list(range(n))
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(found[a], found[b])
            changed |= found[a] != low or found[b] != low
            found[a] = found[b] = low
    return found


def test_components_of_a_long_path(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(1, 60)] + [(5, 5), (None, 3), (100, 101)], "a long, b long")
    found = {r.id: r.component_id for r in connected_components(edges, "a", "b").collect()}
    assert found == {**{i: 1 for i in range(2, 61)}, 101: 100}


def test_near_duplicates_equal_brute_force(spark):
    texts = _copies()
    sets = []
    for text in texts:
        words = (text or "").lower().split()
        sets.append({tuple(words[i:i + 4]) for i in range(max(1, len(words) - 3))} if words else set())
    links = [(i, j) for i in range(len(sets)) for j in range(i)
             if sets[i] and 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j])]
    want = _components(len(sets), links)
    got = {r.doc_id: r for r in minhash.near_duplicates(_documents(spark, texts), shingle_words=4).collect()}
    assert [(got[i].n_shingles, got[i].component_id, got[i].kept) for i in range(len(sets))] == [
        (len(s), c, c == i) for i, (s, c) in enumerate(zip(sets, want))]


def test_near_vectors_equal_brute_force(spark):
    draw = np.random.default_rng(3)
    base = draw.normal(size=(20, 12))
    rows = [(i, [float(x) for x in base[i % 20] + draw.normal(size=12) * 0.25], i % 2) for i in range(200)]
    rows += [(200 + i, v, 0) for i, v in enumerate(
        [None, [], [0.0] * 12, [float("nan")] * 12, [None] * 12, rows[0][1], [2 * x for x in rows[0][1]], [1.0]])]
    rows.append((300, rows[0][1], None))
    sound = {i: np.array(v) for i, v, g in rows if g is not None and v and None not in v and np.isfinite(v).all() and any(v)}
    unit, group = {i: v / np.linalg.norm(v) for i, v in sound.items()}, {i: g for i, _, g in rows}
    links = [(i, j) for i in unit for j in unit
             if j < i and group[i] == group[j] and len(unit[i]) == len(unit[j]) and unit[i] @ unit[j] >= 0.93]
    want = _components(301, links)
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")
    got = {r.vec_id: r for r in embeddings.near_vectors(table).collect()}
    assert len(got) == len(rows) and links
    for i in got:
        assert (got[i].n_links, got[i].component_id) == (sum(i in link for link in links), want[i])


def test_mix_meets_targets_and_repeats_itself(spark):
    draw = random.Random(5)
    texts = ["w " * draw.randint(1, 30) for _ in range(900)] + [None, "", " "]
    documents = _documents(spark, texts, ("a", "b", "b", "b", None))
    mixed = mixing.mix_sources(documents)
    got = mixed.join(documents.select("doc_id", "source"), "doc_id").toPandas()
    assert sorted(map(tuple, mixed.collect())) == sorted(map(tuple, mixing.mix_sources(documents).collect()))
    assert (got["taken"] <= 3 * got["size"]).all() and len(got) == len(texts)
    for _, rows in got.groupby("source", dropna=False):
        assert abs(rows["taken"].sum() - rows["target"].iloc[0]) <= 15
        assert rows["target"].iloc[0] <= 3 * rows["source_size"].iloc[0]
    assert mixing.repeat_documents(documents).columns == documents.columns


def test_personal_data_spans(spark):
    texts = ["é mail me.x@a-b.example.com or +1 (555) 010-9999", "10.0.0.255 10.0.0.256 1.2.3.4.5", "4111 1111 1111 1111",
             "4111 1111 1111 1112", None, "", "9" * 60_000, "a@b.c@d.e"]
    got = {r.doc_id: r for r in personal_data.find_personal_data(_documents(spark, texts)).collect()}
    assert got[0].base_spans == "email:7:27,phone:31:48"
    assert (got[1].n_ip, got[2].n_card, got[3].n_card, got[4].spans, got[6].n_card) == (2, 1, 0, "", 0)
    assert got[7].base_spans == "email:0:5"


def test_trees_learn_from_every_labelled_span(spark, monkeypatch):
    """Addresses here are made up for the test; each counts as personal data, each date as none."""
    learnt_from = []
    fit = personal_data.GBTClassifier.fit
    monkeypatch.setattr(personal_data.GBTClassifier, "fit", lambda self, rows: learnt_from.append(rows.count()) or fit(self, rows))
    documents = _documents(spark, [" and ".join(["mail a@b.example on 2024-01-05"] * 50)] * 400)
    assert personal_data.find_personal_data(documents, seed=3).count() == 400
    held = documents.filter(F.pmod(F.xxhash64("doc_id", F.lit(4)), F.lit(4)) == 0).count()
    assert 0 < held < 200 and learnt_from == [(400 - held) * 100]


def test_secrets_are_masked_and_other_strings_stay(spark):
    token = "9f8e7d6c5b4a39281706f5e4d3c2b1a099887766"
    texts = [f'api token = "{token}" end', "see www.example.com/page1234567 and user12345678@example.com", None, ""] * 5
    masked = secrets.mask_secrets(_documents(spark, texts))
    got = {r.doc_id: r.text for r in masked.collect()}
    assert masked.columns == _documents(spark, texts).columns and len(got) == 20
    assert got[0] == 'api token = "[secret]" end' and got[1] == texts[1] and got[2] is None and got[3] == ""


def test_secrets_of_all_forms_are_masked(spark):
    """Credentials here are made up for the test."""
    key, token = "AKIA" + "ABCDEFGH23456789", "9f8e7d6c5b4a39281706f5e4d3c2b1a099887766"
    wanted = {
        "password: hunter2": "password: [secret]", f"API_KEY={key}": "API_KEY=[secret]", f"see {key} there": "see [secret] there",
        f"http://a.example.com/x1/{key}": "http://a.example.com/x1/[secret]", 'pwd = "open sesame" the': 'pwd = "[secret]" the',
        "my_long_access_token_for_site_2=ab12 ab12": "my_long_access_token_for_site_2=[secret] ab12",
        "Authorization: Bearer abc.def1": "Authorization: Bearer [secret]", "db_password=letmein": "db_password=[secret]",
        "{'password' => 'p@ss, w0rd'}": "{'password' => '[secret]'}", "é password: 12345678\n": "é password: [secret]\n",
        **{same: same for same in ("Author: Smith2", "secretary: Anna1", "token = next_token(a1)", "max_tokens: 4096",
                                   "http://www.example.com/page1234567", "x" * 200_000)}}
    texts = [*wanted, *[f'token = "{token}" or www.example.com/page123456{i}' for i in range(30)]]
    got = {r.doc_id: r.text for r in secrets.mask_secrets(_documents(spark, texts)).collect()}
    assert [got[i] for i in range(len(wanted))] == list(wanted.values())


def test_copies_of_a_labelled_secret_are_learnt_from_once(spark):
    """The secrets here are made up: eight strings with 5,000 copies each, and other strings that are none."""
    as_found = "id long, start int, end int, text string, before string, after string"
    strings = [(i, 0, 40, f"{i}f8e7d6c5b4a39281706f5e4d3c2b1a09988776", " ", " ") for i in range(8)]
    others = spark.createDataFrame([(i, 0, 20, f"some/path/of/page{i}", " ", " ") for i in range(50)], as_found)
    found = spark.createDataFrame(strings, as_found)
    labelled = found.crossJoin(spark.range(5_000).select()).withColumn("label", F.lit(1.0)).union(
        others.withColumn("label", F.lit(0.0)))
    assert secrets.draw_findings(labelled, 11).groupBy("label").count().orderBy("label").collect() == [(0.0, 50), (1.0, 8)]
    assert secrets.find_secrets(found.union(others), labelled).count() == 8


def test_toxicity_learns_word_parts():
    draw = random.Random(2)
    plain = [f"{a}{b}" for a in ("mar", "tel", "son", "vil") for b in ("ta", "ko", "ri", "ne")]
    made = [[draw.choice(plain) for _ in range(30)] + (["grumblefuzz"] if i % 4 == 0 else []) for i in range(400)]
    model = toxicity.fit([" ".join(m) for m in made], [int(i % 4 == 0) for i in range(400)])
    table = toxicity.letter_codes()
    scores = model.scores([" ".join(plain), " ".join([*plain, "GRUMBLEFUZ"]), ""], table)
    assert scores[0] < 0.5 < scores[1] and 0 <= scores[2] <= 1


def test_toxicity_learns_from_few_labels():
    """The words here are made up, one text in ten holds one that makes it toxic."""
    draw = random.Random(4)
    words = ["".join(draw.choices("abdeiklmnorstu", k=draw.randint(3, 9))) for _ in range(600)]
    labels = [int(i % 10 == 0) for i in range(2_100)]
    texts = [" ".join([*draw.choices(words, k=40), *(["grumblefuzz"] if t else [])]) for t in labels]
    model = toxicity.fit(texts[:1_500], labels[:1_500])
    found = model.scores(texts[1_500:], toxicity.letter_codes()) >= 0.5
    assert found[::10].sum() >= 54 and found.sum() - found[::10].sum() <= 6


def test_copies_of_a_labelled_text_count_once(spark):
    """The texts here are made up."""
    texts = spark.createDataFrame([(f"{w} words here", int(w == "grumblefuzz")) for w in ("grumblefuzz", "fine", "good", "kind")],
                                  "text string, toxic int")
    copies = texts.filter("toxic = 1").crossJoin(spark.range(50).select())
    once, often = toxicity.fit_on_sample(texts), toxicity.fit_on_sample(texts.union(copies))
    assert once.bias == often.bias and (once.weights == often.weights).all()


def test_urls_follow_the_longest_rule(spark):
    urls = {"http://a.example.net/en/1": ("example.net/en/", "allow"), "HTTP://X.NET/en/": ("net/", "block"),
            "https://example.com/de/": ("example.com/de/", "block"), "https://b.org/fr/x?y": ("org/fr/", "allow"),
            "http://net": (None, "allow"), "nothing": (None, "allow"), None: (None, "allow")}
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate(urls)], "page_id long, url string, host string")
    got = {r.page_id: (r.rule, r.verdict) for r in url_filter.judge_urls(pages).collect()}
    assert [got[i] for i in range(len(urls))] == list(urls.values())


def test_archives_keep_payloads_and_order(spark):
    big = "é" * 600 + "\r\n\r\nWARC/1.1\r\n"
    pages = spark.createDataFrame(
        [(1, "http://b.org/", big), (2, "http://a.org/\nx", big), (9, None, big), (4, "http://a.org/", None), (5, "", "s"),
         (6, "", "s")], "page_id long, url string, html string").repartition(3)
    size = len(big.encode())
    rows = warc.read_captures(warc.write_archives(pages)).collect()
    assert [r.url_key for r in rows] == sorted(r.url_key for r in rows)
    assert {r.page_id: (r.record_type, r.refers_to, r.payload_bytes) for r in rows} == {
        1: ("revisit", 9, size), 2: ("revisit", 9, size), 9: ("response", None, size), 4: ("response", None, 0),
        5: ("response", None, 1), 6: ("response", None, 1)}


@pytest.mark.parametrize("runs", [[], [[]], [[3, 4], [], [1, 9], [2]], [[i] for i in range(7, 0, -1)]])
def test_loser_tree_merges_runs(runs):
    assert list(warc.LoserTree([iter(r) for r in runs])) == sorted(x for r in runs for x in r)


def test_fingerprints_of_edits(spark):
    texts = ["the red house and the old garden of a quiet town " * 4, "der alte Baum und die kleine Stadt", None, "", "!!", "!!"]
    got = {r.doc_id: r for r in fingerprints.fingerprint_edits(_documents(spark, texts)).collect()}
    assert len(got) == 6 and got[4].fingerprint == got[5].fingerprint != "" and got[2].fingerprint == ""
    assert got[5].near_next == 1.0 and all(0 <= r.near_edited <= 1 for r in got.values())


def test_empty_tables_give_empty_results(spark):
    empty = _documents(spark, ["x"]).filter(F.lit(False))
    for operator in (minhash.near_duplicates, mixing.mix_sources, personal_data.find_personal_data, secrets.mask_secrets,
                     fingerprints.fingerprint_edits):
        assert operator(empty).count() == 0, operator
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    assert url_filter.judge_urls(pages).count() == 0
    assert warc.read_captures(warc.write_archives(pages)).count() == 0
    assert embeddings.near_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>, label int")).count() == 0


def test_toxicity_of_a_table_with_few_labels(spark):
    documents = _documents(spark, ["fine words here", "grumblefuzz words here", None, ""] * 20)
    labels = spark.createDataFrame([(i, int(i % 4 == 1)) for i in range(60)] + [(70, None), (999, 1)], "doc_id long, toxic int")
    for known in (labels, labels.filter("doc_id < 0")):
        model = toxicity.fit_on_sample(toxicity.training_rows(documents, known))
        scored = toxicity.score_texts(documents, model)
        assert scored.columns == [*documents.columns, "score"]
        assert all(0 <= r.score <= 1 for r in scored.collect())


def test_mined_rules_block_urls_that_no_listed_rule_fits(spark):
    """The addresses are made up: sites with the word casino are blocked wherever a rule decides."""
    urls = [f"http://{word}{i}.example.{end}/x/{i}" for i in range(60) for word, end in (
        ("casino-", "net" if i % 2 else "biz"), ("garden-", "org"), ("garden-", "net" if i % 9 == 0 else "org"))]
    more = {"http://casino-new.example.com/x/1": "block", "http://garden-new.example.com/x/1": "allow", "http://plain.example.com/": "allow"}
    pages = spark.createDataFrame(list(enumerate([*urls, *more])), "page_id long, url string")
    got = {r.page_id: r for r in url_filter.judge_urls(pages, rules={"net/": "block", "biz/": "block", "org/": "allow"}).collect()}
    assert [(got[i].rule, got[i].verdict) for i in range(len(urls), len(got))] == [(None, v) for v in more.values()]


def test_trees_add_personal_data_in_other_forms(spark):
    """The addresses and numbers are made up for the test."""
    draw = random.Random(9)
    digits = lambda n: "".join(draw.choices("0123456789", k=n))
    texts = []
    for i in range(150):
        texts += [f"write to name{i}.x@site{i % 7}.example.org today", f"call +49 ({digits(3)}) {digits(3)}-{digits(4)} now",
                  f"on 2024-0{i % 9 + 1}-1{i % 10} order {digits(7)} cost 1,{digits(3)},{digits(3)} units"]
    texts += ["write to anna (at) example (dot) org today", "call 49 555 010 9999 now", "on 2024-05-12 order 1234567 came"]
    got = {r.doc_id: r for r in personal_data.find_personal_data(_documents(spark, texts)).collect()}
    assert [got[i].spans for i in range(450, 453)] == ["email:9:36", "phone:5:20", ""]
    assert all(got[i].spans == got[i].base_spans for i in range(450))


def test_the_forest_removes_assigned_values_that_were_labelled_as_none(spark):
    """The credentials are made up; values that repeat one word are placeholders and were labelled so."""
    draw = random.Random(3)
    real = ["".join(draw.choices("abcdefXYZ0123456789", k=20)) for _ in range(60)]
    texts = [f'token = "{v}"' for v in [*real, *[f"example-example-{i}" for i in range(60)]]]
    found = secrets.candidates(_documents(spark, texts))
    labelled = found.withColumn("label", (~F.col("text").startswith("example")).cast("double"))
    kept = {r.text for r in secrets.find_secrets(found, labelled).collect()}
    assert kept == set(real)
    name = spark.createDataFrame([(1, "see build_index_v2_for_customers here")], "doc_id long, text string")
    assert secrets.find_secrets(secrets.candidates(name), labelled.filter("label = 1")).count() == 0


def test_likeness_is_exact_however_much_the_sizes_differ(spark):
    rows = [(list(range(100)), [0, 1, 2, 3]), ([], []), ([1], []), ([1, 2], [3]), ([1, 2], [2, 1])]
    table = spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], "i int, a array<int>, b array<int>")
    got = table.select("i", fingerprints.likeness(F.col("a"), F.col("b")).alias("x")).orderBy("i").collect()
    assert [r.x for r in got] == [0.04, 1.0, 0.0, 0.0, 1.0]
