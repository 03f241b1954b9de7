"""A Merkle manifest of a dataset: one root digest for all rows, and a short proof for each.

Every row becomes a leaf digest.  The leaves of a source, in order, are hashed three by
three, level by level, until one digest is left; the digests of all sources are then hashed
the same way into the root.  Whoever knows the root can check a single row against it with
the row's *siblings*, the other digests that its own is hashed with on the way up.

A level is kept as one string of hexadecimal digits, 64 for each digest, cut into blocks
that begin where a subtree begins.  Parents are digests of fixed-width pieces of such a string, and
siblings are the pieces beside a digest.  Each block ends in one digest; these are the
leaves of a tree that is smaller by the size of a block, and so on.  So no source is
ever held by one task, whatever its size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logsift.session import cut_lineage

FAN_OUT = 3
# Levels of a block: it holds 3 ** 6 = 729 digests at most, 46 kB of hexadecimal digits.
BLOCK_LEVELS = 6
_DIGEST = 64
_SIBLINGS = "array<struct<before: string, after: string>>"


def digest(*parts: Column) -> Column:
    """Hexadecimal SHA-256 of the parts, one after the other."""
    return F.sha2(F.concat(*parts), 256)


def leaf_digest(columns: list[Column]) -> Column:
    """The digest of a row: per value its length in UTF-8 bytes, ``:`` and the value as text, or ``-`` for null."""
    text = [c.cast("string") for c in columns]
    return digest(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in text])


def fold(leaf: Column, siblings: Column) -> Column:
    """The root that follows from a leaf and its siblings."""
    return F.reduce(siblings, leaf, lambda node, s: digest(s["before"], node, s["after"]))


def numbered(nodes: DataFrame, tree: str, order: list[str]) -> DataFrame:
    """Add ``place``, the 0-based place of a row in its tree, and ``size``, the rows of the tree.

    Rows are dealt out by ranges, so that a large tree is spread over many tasks, and a table
    with one row per tree and task says how many rows came before.
    """
    dealt = cut_lineage(nodes.repartitionByRange(tree, *order).sortWithinPartitions(tree, *order)
                        .withColumn("_at", F.monotonically_increasing_id()))
    part = F.shiftright("_at", 33).alias("_part")
    parts = dealt.groupBy(tree, part).agg(F.count("*").alias("_n"), F.min("_at").alias("_first"))
    tasks = Window.partitionBy(tree)
    before = F.sum("_n").over(tasks.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))
    starts = parts.select(tree, "_part", (F.coalesce(before, F.lit(0)) - F.col("_first")).alias("_shift"),
                          F.sum("_n").over(tasks).alias("size"))
    return (dealt.withColumn("_part", part).join(starts, [tree, "_part"])
            .withColumn("place", F.col("_at") + F.col("_shift")).drop("_at", "_part", "_shift"))


def _piece(level: str, first: Column, count: Column | int) -> Column:
    """``count`` digests of a level from the 0-based digest ``first`` on."""
    return F.substring(F.col(level), first * _DIGEST + 1, F.lit(count) * _DIGEST)


def tree_proofs(nodes: DataFrame) -> DataFrame:
    """Roots and siblings of many trees at once.

    ``nodes`` has ``tree`` (never null), ``place`` and ``size`` as ``numbered`` gives them, ``node``, a
    digest, and ``item``, which is handed on.  The result has ``tree``, ``item``, ``root`` and ``siblings``,
    from the leaf up; a tree of one node is its own root and has none.
    """
    width = FAN_OUT ** BLOCK_LEVELS
    blocks = nodes.groupBy("tree", F.floor(F.col("place") / width).alias("block")).agg(
        F.first("size").alias("size"), F.array_sort(F.collect_list(F.struct("place", "node", "item"))).alias("members"))
    blocks = blocks.withColumn("level_0", F.array_join("members.node", "").cast("binary"))
    for n in range(BLOCK_LEVELS):
        digests = F.octet_length(f"level_{n}") / _DIGEST
        parents = F.transform(F.sequence(F.lit(0), F.ceil(digests / FAN_OUT).cast("int") - 1),
                              lambda i: F.sha2(_piece(f"level_{n}", i * FAN_OUT, FAN_OUT), 256))
        # A tree ends with one digest; in a larger tree a block's last run may be one digest and still has a parent.
        blocks = blocks.withColumn(f"level_{n + 1}", F.when(
            F.col("size") > FAN_OUT ** n, F.array_join(parents, "").cast("binary")).otherwise(F.col(f"level_{n}")))

    def beside(n: int, place: Column) -> Column:
        at = F.floor(place % width / FAN_OUT ** n).cast("int")
        first = at - at % FAN_OUT
        return F.when(F.col("size") > FAN_OUT ** n, F.struct(
            _piece(f"level_{n}", first, at - first).cast("string").alias("before"),
            _piece(f"level_{n}", at + 1, FAN_OUT - 1 - at + first).cast("string").alias("after")))

    blocks = cut_lineage(blocks.withColumn("top", F.col(f"level_{BLOCK_LEVELS}").cast("string")))
    largest = blocks.agg(F.max("size")).first()[0] or 0
    if largest > width:
        tops = blocks.select("tree", F.col("block").alias("place"), F.ceil(F.col("size") / width).alias("size"),
                             F.col("top").alias("node"), F.col("block").alias("item"))
        above = tree_proofs(tops).select("tree", F.col("item").alias("block"), "root", F.col("siblings").alias("above"))
        blocks = blocks.join(above, ["tree", "block"])
    else:
        blocks = blocks.withColumns({"root": F.col("top"), "above": F.array().cast(_SIBLINGS)})
    proofs = F.transform("members", lambda m: F.struct(
        m["item"].alias("item"),
        F.array_compact(F.array(*[beside(n, m["place"]) for n in range(BLOCK_LEVELS)])).alias("siblings")))
    return (blocks.select("tree", "root", "above", F.explode(proofs).alias("proof"))
            .select("tree", "root", "proof.item", F.concat("proof.siblings", "above").alias("siblings")))


def build_manifest(rows: DataFrame, columns: list[str], order_column: str = "doc_id",
                   group_column: str = "source", carry: list[str] | None = None) -> DataFrame:
    """``(order_column, group_column, leaf, subroot, root, siblings)`` for each row, with the columns in ``carry``.

    ``leaf`` is the digest of ``columns``.  Leaves of a group stand by ``order_column``, nulls first,
    and by digest where that repeats; groups stand by their name's UTF-8 bytes, the null group first.
    Equal rows are leaves of their own.  Other columns of ``rows`` are ignored.  A table without rows has no root.
    """
    item = [order_column, group_column, "leaf", *(carry or [])]
    leaves = rows.withColumn("leaf", leaf_digest([F.col(c) for c in columns])).select(
        F.coalesce(F.concat(F.lit("="), F.col(group_column).cast("string")), F.lit("")).alias("tree"),
        F.col(order_column).alias("order"), F.col("leaf").alias("node"), F.struct(*item).alias("item"))
    groups = cut_lineage(tree_proofs(numbered(leaves, "tree", ["order", "node"])))
    subroots = groups.groupBy("tree").agg(F.first("root").alias("node")).select(
        F.lit("all").alias("tree"), F.col("tree").alias("item"), "node")
    whole = tree_proofs(numbered(subroots, "tree", ["item"])).select(
        F.col("item").alias("tree"), F.col("root").alias("whole"), F.col("siblings").alias("above"))
    return groups.join(whole, "tree").select(
        *[f"item.{c}" for c in item], F.col("root").alias("subroot"), F.col("whole").alias("root"),
        F.concat("siblings", "above").alias("siblings"))


def proof_digest(siblings: Column) -> Column:
    """One digest for all siblings of a leaf, from the leaf up and from left to right."""
    return F.sha2(F.array_join(F.transform(siblings, lambda s: F.concat(s["before"], s["after"])), ""), 256)
