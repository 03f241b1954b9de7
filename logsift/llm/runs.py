"""Periodic runs of words: stretches that repeat the same few words again and again.

A run of period ``q`` is a stretch in which words ``q`` apart are equal, which no smaller
period explains and no neighbouring word extends.  Runs are found text by text:

1. the suffixes of a text, as sequences of words, are sorted, and neighbours in that order
   are linked by the number of words that both begin with (LCP);
2. links are taken by falling LCP, as in Kruskal's algorithm, and unite classes of suffixes,
   each with its positions in order;
3. two positions that become neighbours in a class, at a distance within the LCP, are the
   beginnings of two periods of one run.

Texts in which no five words in a row occur twice have no runs and skip all that.  The rest
costs ``n log n`` steps for sorting and ``n log^2 n`` at most for the classes.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A run has so many words, and so many periods, at least.  Its beginnings then share LEAST_SHARED words.
LEAST_WORDS, LEAST_PERIODS = 6, 4
LEAST_SHARED = 5
# Rows of a text table handled at once.
ROWS = 200

RUNS = "array<struct<start: long, length: long, period: long>>"
_RUNS = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))


def repeats_words(codes: np.ndarray) -> bool:
    """Whether some ``LEAST_SHARED`` codes in a row occur twice; may err on the side of yes."""
    size = len(codes) - LEAST_SHARED + 1
    if size < 2:
        return False
    joined = np.zeros(size, dtype=np.uint64)
    for k in range(LEAST_SHARED):
        joined = joined * np.uint64(0x9E3779B97F4A7C15) + codes[k:k + size].astype(np.uint64)
    joined.sort()
    return bool((joined[1:] == joined[:-1]).any())


def sorted_suffixes(codes: np.ndarray) -> np.ndarray:
    """Where each suffix begins, in lexicographic order, by doubling the compared length."""
    n, width = len(codes), 1
    rank = np.unique(codes, return_inverse=True)[1].astype(np.int64)
    while True:
        later = np.zeros(n, dtype=np.int64)
        later[:n - width] = rank[width:] + 1
        both = rank * (n + 1) + later
        order = np.argsort(both, kind="stable")
        moved = both[order]
        steps = np.concatenate([[0], np.cumsum(moved[1:] != moved[:-1])])
        rank[order] = steps
        width *= 2
        if steps[-1] == n - 1:
            return order


def shared_prefixes(codes: list[int], order: list[int]) -> list[int]:
    """How many codes each suffix shares with the one before it in ``order`` (Kasai's method)."""
    n, shared = len(codes), [0] * len(codes)
    place = [0] * n
    for at, start in enumerate(order):
        place[start] = at
    length = 0
    for start in range(n):
        if place[start]:
            other = order[place[start] - 1]
            most = n - max(start, other)
            while length < most and codes[start + length] == codes[other + length]:
                length += 1
            shared[place[start]] = length
            length = max(0, length - 1)
        else:
            length = 0
    return shared


def word_runs(words: list) -> list[tuple[int, int, int]]:
    """``(start, length, period)`` of all runs in a list of words, by start and period."""
    if not repeats_words(np.fromiter(map(hash, words), dtype=np.int64, count=len(words))):
        return []
    known: dict = {}
    codes = np.fromiter((known.setdefault(w, len(known)) for w in words), dtype=np.int64, count=len(words))
    order = sorted_suffixes(codes).tolist()
    word = codes.tolist()
    shared = np.array(shared_prefixes(word, order))
    links = np.flatnonzero(shared >= LEAST_SHARED)
    links = links[np.argsort(-shared[links], kind="stable")]
    parent: dict[int, int] = {}
    places: dict[int, list[int]] = {}
    found = []

    def root(x: int) -> int:
        while parent.get(x, x) != x:
            parent[x] = parent.get(parent[x], parent[x])
            x = parent[x]
        return x

    def neighbours(first: int, second: int, length: int) -> None:
        period = second - first
        size = period + length
        if (size >= max(LEAST_WORDS, LEAST_PERIODS * period)
                and (first == 0 or word[first - 1] != word[second - 1])):
            found.append((first, size, period))

    for link, length in zip(links.tolist(), shared[links].tolist()):
        a, b = root(order[link - 1]), root(order[link])
        large, small = places.pop(a, None) or [a], places.pop(b, None) or [b]
        if len(large) < len(small):
            a, b, large, small = b, a, small, large
        at = [bisect_left(large, x) for x in small]
        for k, x in enumerate(small):
            if at[k] and (k == 0 or at[k - 1] < at[k]):
                neighbours(large[at[k] - 1], x, length)
            if at[k] < len(large) and (k + 1 == len(small) or at[k] < at[k + 1]):
                neighbours(x, large[at[k]], length)
        if len(small) == 1:
            large.insert(at[0], small[0])
        else:
            large += small
            large.sort()
        parent[b] = a
        places[a] = large
    return sorted(found)


def without_repeats(words: list, runs: list[tuple[int, int, int]]) -> list:
    """The words that are in no run, or in the first period of each run that holds them."""
    if not runs:
        return words
    dropped = np.zeros(len(words) + 1, dtype=np.int64)
    for start, length, period in runs:
        dropped[start + period] += 1
        dropped[start + length] -= 1
    return [w for w, n in zip(words, np.cumsum(dropped).tolist()) if not n]


def find_runs(documents: DataFrame, text_column: str = "text") -> DataFrame:
    """Add ``runs``, an array of ``(start, length, period)``, and ``collapsed``, the text without their repeats.

    Words are parted by ASCII white space and compared exactly; ``start`` counts them from 0.
    ``collapsed`` holds the words that are left, joined by single spaces.  Null, empty and blank
    texts have no runs and an empty ``collapsed``.  Columns already named like the two new ones
    are replaced; all other columns and repeated rows stay.
    """
    kept = documents.drop("runs", "collapsed")
    at = kept.columns.index(text_column)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(0, batch.num_rows, ROWS):
                part = batch.slice(row, ROWS)
                found, texts = [], []
                for text in part.column(at).cast(pa.large_binary()).to_pylist():
                    words = (text or b"").split()
                    runs = word_runs(words)
                    found.append([{"start": s, "length": n, "period": p} for s, n, p in runs])
                    texts.append(b" ".join(without_repeats(words, runs)))
                yield pa.RecordBatch.from_arrays(
                    [*part.columns, pa.array(found, _RUNS), pa.array(texts, pa.binary()).cast(pa.string())],
                    names=[*part.schema.names, "runs", "collapsed"])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema.fields)
    return kept.mapInArrow(run, f"{schema + ', ' if schema else ''}runs {RUNS}, collapsed string")


def strongest_run(runs: Column) -> Column:
    """The run with the most periods, compared as exact fractions; the first in a tie, null if there are none."""
    return F.reduce(F.slice(runs, 2, F.greatest(F.size(runs) - 1, F.lit(0))), F.get(runs, 0), lambda best, r: F.when(
        r["length"] * best["period"] > best["length"] * r["period"], r).otherwise(best))


def run_report(documents: DataFrame) -> DataFrame:
    """Per document the number of runs, the strongest one, and digests of all runs and of the collapsed text."""
    found = find_runs(documents.select("doc_id", "text")).withColumn("best", strongest_run(F.col("runs")))
    lines = F.transform("runs", lambda r: F.concat(r["start"], F.lit(","), r["length"], F.lit(","), r["period"], F.lit("\n")))
    return found.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "best.start", "best.length", "best.period",
        F.expr("1000 * best.length div best.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
