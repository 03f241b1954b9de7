"""The corpus pipeline and each of its stages on small documents, which are made up for the tests."""

from __future__ import annotations

import os
import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline

N = 1500  # documents before the copies and odd rows
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """Clean texts, toxic ones, copies, secrets, and odd rows; every third document is labelled."""
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    draw = random.Random(1)
    words = ["".join(draw.choices("abdeiklmnorstu", k=draw.randint(3, 9))) for _ in range(500)]
    text = lambda: " ".join(draw.choices(words, k=40))
    texts = [text() + (" grumblefuzz" if i % 5 == 0 else "") for i in range(N)]
    texts += [texts[1], texts[1].upper(), texts[2] + " more", f'{text()} token = "9f8e7d6c5b4a39281706f5e4d3c2b1a099887766"',
              None, "", " \n"]
    rows = [(i, t, None if i % 7 == 0 else "en", ("a", "b", None)[i % 3], None if t is None else len(t)) for i, t in enumerate(texts)]
    folder = tmp_path_factory.mktemp("tables")
    spark.createDataFrame(rows, SCHEMA).write.parquet(str(folder / "documents.parquet"))
    labels = [(i, None, int(i % 5 == 0)) for i in range(N) if i % 3]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(str(folder / "labels.parquet"))
    return str(folder)


def test_each_stage_does_its_part(spark, tables):
    docs = {"before": spark.read.parquet(f"{tables}/documents.parquet").cache()}
    last = "before"
    for name, stage in corpus_pipeline.STAGES:
        docs[name] = stage(spark, docs[last], tables).cache()
        last = name
    ids = {name: {r.doc_id for r in rows.select("doc_id").collect()} for name, rows in docs.items()}
    toxic = {i for i in range(N) if i % 5 == 0}
    assert len(ids["toxicity"] & toxic) <= 9 and len(ids["before"] - toxic - ids["toxicity"]) <= 18
    assert ids["toxicity"] - ids["near_duplicates"] == {N, N + 1, N + 2}
    assert ids["secrets"] == ids["near_duplicates"]
    assert docs["secrets"].filter(F.col("doc_id") == N + 3).first().text.endswith('token = "[secret]"')
    for name in ("toxicity", "near_duplicates", "secrets", "mixing"):
        assert docs[name].columns == docs["before"].columns
    sizes = {r.source: r.n for r in docs["mixing"].groupBy("source").agg(F.sum(F.size(F.split("text", " "))).alias("n")).collect()}
    assert sizes["b"] / sizes["a"] == pytest.approx(2, rel=0.05) and docs["tokens"].count() == docs["mixing"].count()
    assert docs["tokens"].filter("n_tokens = 0 AND length(decoded) > 0").count() == 0


def test_the_whole_run_equals_its_stages_and_leaves_one_table(spark, tables):
    got = corpus_pipeline.run(spark, tables)
    assert got.count() > 300 and got.filter("decoded LIKE '%9f8e7d6c%'").count() == 0
    base = spark.conf.get("spark.checkpoint.dir")
    assert len([d for d in os.listdir(os.path.join(base, "logsift")) if d.startswith("corpus-")]) == 1


def test_an_empty_corpus_stays_empty(spark, tables, tmp_path):
    spark.createDataFrame([], SCHEMA).write.parquet(str(tmp_path / "documents.parquet"))
    spark.read.parquet(f"{tables}/labels.parquet").write.parquet(str(tmp_path / "labels.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
