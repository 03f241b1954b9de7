"""Passages of benchmark items against a search for every window; all texts are made up for the tests."""

from __future__ import annotations

import random
import re

import pytest
from pyspark.sql import functions as F

from logsift.llm import contamination


def _words(text):
    return re.findall(r"[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def _by_hand(documents, items):
    found = []
    for doc_id, text in documents:
        words, hit, held = _words(text), set(), set()
        for item_id, passage in items:
            item = _words(passage)
            long = min(10, len(item))
            windows = {tuple(item[i:i + long]) for i in range(len(item) - long + 1)} if item else set()
            for i in range(len(words) - long + 1):
                if tuple(words[i:i + long]) in windows:
                    hit |= set(range(i, i + long))
                    held |= {str(item_id)} - {"None"}
        found.append((doc_id, len(words), len(hit), sorted(held)))
    return found


def _tables():
    draw = random.Random(8)
    vocabulary = [f"w{i}" for i in range(30)] + ["É", "the", "the"]
    text = lambda n: " ".join(draw.choices(vocabulary, k=n))
    items = [(i, text(draw.choice([1, 2, 3, 9, 10, 11, 40]))) for i in range(40) if i % 7] + [
        (50, None), (51, ""), (52, "?!"), (3, text(30)), (None, text(25)), (100, "one 2-THREE"), (101, items_text := text(12)), (102, items_text)]
    documents = []
    for i in range(150):
        parts = [text(draw.randint(0, 60))]
        for _ in range(i % 4):
            passage = (draw.choice(items)[1] or "").split()
            cut = draw.randint(0, 3)
            parts += [", ".join(passage[cut:]).upper(), text(draw.randint(0, 9))]
        documents.append((i, " ".join(parts)))
    return documents + [(200, None), (201, ""), (202, "..."), (None, items_text), (203, "one\n2\tthree"), (203, "one 2"),
                        (204, ("pad " * 5 + items_text + " ") * 3_000)], items


@pytest.mark.parametrize("broadcast_rows", [100_000, 0])
def test_passages_equal_brute_force(spark, monkeypatch, broadcast_rows):
    monkeypatch.setattr(contamination, "BROADCAST_ROWS", broadcast_rows)
    documents, items = _tables()
    table = spark.createDataFrame([(*d, "x", 1) for d in documents], "doc_id long, text string, item_id string, row int")
    marks = spark.createDataFrame(items, "item_id long, text string")
    got = [(r.doc_id, r.n_words, r.n_hit, r["items"]) for r in contamination.find_passages(table.repartition(4), marks).collect()]
    assert sorted(got, key=repr) == sorted(_by_hand(documents, items), key=repr)
    assert sum(n > 0 for _, _, n, _ in got) > 60


def test_long_windows_leave_single_words_alone(spark):
    documents = spark.createDataFrame([(1, "a b c d e f g h i j k"), (2, "a b c d e f g h i")], "doc_id long, text string")
    items = spark.createDataFrame([("q", "x a b c d e f g h i j")], "item_id string, text string")
    got = {r.doc_id: (r.n_hit, [tuple(s) for s in r.spans]) for r in contamination.find_passages(documents, items).collect()}
    assert got == {1: (10, [(0, 10)]), 2: (0, [])}
    nothing = contamination.find_passages(documents, items.filter(F.lit(False)))
    assert [r.n_hit for r in nothing.collect()] == [0, 0]
    assert contamination.find_passages(documents.filter(F.lit(False)), items).count() == 0
