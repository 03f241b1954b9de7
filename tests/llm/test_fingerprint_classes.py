"""Classes of alike fingerprints against a comparison of all pairs."""

import random

from pyspark.sql import functions as F

from logsift.llm.fingerprints import fingerprint_classes, spots


def by_all_pairs(rows, least):
    """``rows`` are (doc_id, set of spots); the smallest id that each id reaches."""
    above = {doc: doc for doc, _ in rows}

    def top(doc):
        while above[doc] != doc:
            doc = above[doc]
        return doc

    for i, (a, x) in enumerate(rows):
        for b, y in rows[:i]:
            if (not x and not y) or (x or y) and len(x & y) / len(x | y) >= least:
                low, high = sorted((top(a), top(b)))
                above[high] = low
    return {doc: top(doc) for doc in above}


def made_up_texts():
    draw = random.Random(5)
    words = [f"word{i}" for i in range(300)]
    texts = []
    for _ in range(60):
        text = [draw.choice(["the", "of", *draw.sample(words, 4)]) for _ in range(draw.choice([3, 12, 60, 200]))]
        for _ in range(draw.choice([1, 4, 15])):
            texts.append(" ".join(text))
            # Each copy differs a little more from the first one.
            text = list(text)
            text[draw.randrange(len(text))] = draw.choice(words)
    return texts + [None, "", "", "...", "the", "the the"]


def test_classes_equal_a_comparison_of_all_pairs(spark):
    texts = made_up_texts()
    # An id that two texts share makes them one document.
    rows = [(i * 7 % 1009, text, "x") for i, text in enumerate(texts)] + [(7, texts[-10], "x"), (7, texts[1], "x"), (None, "the end", "x")]
    documents = spark.createDataFrame(rows, "doc_id int, text string, spots string")
    sets = [(r.doc_id, frozenset(r.found)) for r in documents.filter("doc_id IS NOT NULL").select(
        "doc_id", spots(F.coalesce("text", F.lit(""))).alias("found")).collect()]
    for least in (0.8, 0.5):
        want = by_all_pairs(sets, least)
        assert 20 < len(set(want.values())) < len(want) - 50
        found = fingerprint_classes(documents, least).collect()
        assert len(found) == len(rows) - 1
        assert {r.doc_id: r.component_id for r in found} == want
        assert all(r.kept == (r.doc_id == r.component_id) for r in found)


def test_no_documents_have_no_classes(spark):
    assert fingerprint_classes(spark.createDataFrame([], "doc_id long, text string")).collect() == []
