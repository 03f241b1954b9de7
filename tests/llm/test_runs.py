"""Periodic runs against a search over all periods and starts; the texts are made up for the tests."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from logsift.llm import runs


def _all_runs(words):
    """Every maximal stretch, for every period, that no smaller period explains."""
    found = {}
    for period in range(1, len(words) // 4 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end - start + period
            if length >= max(6, 4 * period):
                found.setdefault((start, length), period)
            start = end + 1
    return sorted((s, n, p) for (s, n), p in found.items())


@pytest.mark.parametrize("letters", [1, 2, 3, 26])
def test_runs_equal_brute_force(letters):
    draw = random.Random(letters)
    for _ in range(400):
        words = [draw.choice("abcdefghijklmnopqrstuvwxyz"[:letters]) for _ in range(draw.randint(0, 60))]
        for _ in range(draw.randint(0, 3)):
            unit = [draw.choice("abcxyz") for _ in range(draw.randint(1, 6))]
            at = draw.randint(0, len(words))
            words[at:at] = (unit * 8)[:draw.randint(1, 8 * len(unit))]
        assert runs.word_runs(words) == _all_runs(words), words


def test_long_texts_of_few_words():
    assert runs.word_runs(["a"] * 60_000) == [(0, 60_000, 1)]
    assert runs.word_runs(["a", "b", "c"] * 20_000 + ["d"]) == [(0, 60_000, 3)]


def test_only_the_first_period_stays(spark):
    texts = ["x " + "buy now " * 5 + "y", "a\ta\na a a a", "no run here", None, "", " \n", "é é é é é é ж"]
    rows = [(i, t, "old", 7) for i, t in enumerate(texts)]
    table = spark.createDataFrame(rows, "doc_id long, text string, collapsed string, n_runs int")
    found = runs.find_runs(table)
    got = {r.doc_id: (r.collapsed, [tuple(x) for x in r.runs]) for r in found.collect()}
    assert got == {0: ("x buy now y", [(1, 10, 2)]), 1: ("a", [(0, 6, 1)]), 2: ("no run here", []), 3: ("", []), 4: ("", []),
                   5: ("", []), 6: ("é ж", [(0, 6, 1)])}
    assert found.columns == ["doc_id", "text", "n_runs", "runs", "collapsed"]
    report = {r.doc_id: r for r in runs.run_report(table).collect()}
    assert (report[0].n_runs, report[0].start, report[0].length, report[0].period, report[0].exponent_milli) == (1, 1, 10, 2, 5000)
    assert report[3].start is None and report[3].runs_sha256 == report[2].runs_sha256
    assert runs.run_report(table.filter(F.lit(False))).count() == 0


def test_the_strongest_run_wins_and_the_first_in_a_tie(spark):
    text = "a b a b a b a b - c c c c c c - d d d d d d"
    row = runs.run_report(spark.createDataFrame([(1, text)], "doc_id long, text string")).first()
    assert (row.n_runs, row.start, row.length, row.period, row.exponent_milli) == (3, 9, 6, 1, 6000)
