"""The manifest against trees built by hand from the same rows, which are made up for the tests."""

from __future__ import annotations

import hashlib
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from logsift.llm import manifest

COLUMNS = ["doc_id", "text"]


def _digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def _tree(nodes):
    """The root, and for each node its siblings from the bottom up as ``(before, after)``."""
    siblings = [[] for _ in nodes]
    held = [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        for at in range(len(nodes)):
            first = at - at % 3
            for leaf in held[at]:
                siblings[leaf].append(("".join(nodes[first:at]), "".join(nodes[at + 1:first + 3])))
        held = [sum(held[i:i + 3], []) for i in range(0, len(nodes), 3)]
        nodes = [_digest("".join(nodes[i:i + 3])) for i in range(0, len(nodes), 3)]
    return nodes[0], siblings


def _by_hand(rows):
    value = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
    groups = defaultdict(list)
    for doc_id, source, text in rows:
        groups[(source is not None, (source or "").encode())].append(
            (doc_id is not None, doc_id or 0, _digest(value(doc_id) + value(text)), (doc_id, source)))
    trees = {g: (sorted(leaves), *_tree([x[2] for x in sorted(leaves)])) for g, leaves in sorted(groups.items())}
    root, above = _tree([t[1] for t in trees.values()])
    return sorted((repr(leaf[3]), leaf[2], subroot, root, own + top)
                  for (leaves, subroot, siblings), top in zip(trees.values(), above) for leaf, own in zip(leaves, siblings))


@pytest.mark.parametrize("levels", [1, 2, 6])
def test_manifest_equals_trees_built_by_hand(spark, monkeypatch, levels):
    monkeypatch.setattr(manifest, "BLOCK_LEVELS", levels)
    sizes = {None: 1, "": 2, "ä": 3, "a": 4, "b": 10, "large": 85}
    rows = [(n * 1000 + i, source, f"tëxt {i}\n") for n, (source, size) in enumerate(sizes.items()) for i in range(size)]
    rows += [(None, "a", None), (7, "b", ""), (7, "b", "x"), (8, None, "y"), (8, None, "y")]
    table = spark.createDataFrame(rows, "doc_id long, source string, text string").withColumn("leaf", F.lit(1)).repartition(5)
    found = manifest.build_manifest(table, COLUMNS)
    got = sorted((repr((r.doc_id, r.source)), r.leaf, r.subroot, r.root, [tuple(s) for s in r.siblings]) for r in found.collect())
    assert got == _by_hand(rows)
    folded = found.select("root", manifest.fold(F.col("leaf"), F.col("siblings")).alias("folded"),
                          manifest.fold(F.sha2(F.lit("other"), 256), F.col("siblings")).alias("wrong"))
    assert folded.filter("folded != root OR wrong = root").count() == 0


def test_one_row_is_its_own_root_and_no_rows_have_none(spark):
    table = spark.createDataFrame([(1, "a", "x")], "doc_id long, source string, text string")
    row = manifest.build_manifest(table, COLUMNS).first()
    assert row.leaf == row.subroot == row.root == _digest("1:11:x") and row.siblings == []
    assert manifest.build_manifest(table.filter(F.lit(False)), COLUMNS).count() == 0
