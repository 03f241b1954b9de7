"""Templates that are the same message under another text.

Templates are compared by their sets of constant words.  Those with equal sets are first
reduced to the most common one.  The rest is a prefix-filtered set join: with words ordered by
rarity, two sets of Jaccard similarity ``t`` share one of the first ``n - ceil(t n) + 1`` words
of each, so templates meet only over their rare words, and frequent words join nothing.

A word that a single template has, such as an id that was not masked, is in no other set and
only adds to the size of its own.  Sets that differ in nothing but such words are equally
similar to any other set, so they are compared as one group, not each with each.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logsift.functions.text import PLACEHOLDER, mask_variables
from logsift.operators.templates import TOKEN_SPLIT
from logsift.session import cut_lineage

SIMILARITY = 0.7


def constant_words(templates: DataFrame) -> DataFrame:
    """Add ``words``: the distinct words without a variable part, sorted; templates without any are left out."""
    tokens = F.split(mask_variables("template"), TOKEN_SPLIT)
    constant = F.filter(tokens, lambda w: (w != "") & ~w.contains(PLACEHOLDER))
    return templates.withColumn("words", F.array_sort(F.array_distinct(constant))).where(F.size("words") > 0)


def template_aliases(templates: DataFrame, least: float = SIMILARITY) -> DataFrame:
    """For each template the most similar of the more common ones, if its similarity is at least ``least``.

    ``templates`` has one row per ``template`` with its ``hits``.  Of two with equally many hits,
    the first by code point counts as the more common one, and it wins a tie in similarity.
    """
    known = cut_lineage(constant_words(templates))
    rank = F.struct((-F.col("hits")).alias("_hits"), F.col("template").alias("_text"))
    heads = known.groupBy("words").agg(F.min(rank).alias("head"))
    # Places are in the order of the ranks and stand for the texts, which would be long to compare and move.
    heads = cut_lineage(heads.repartitionByRange("head").sortWithinPartitions("head").select(
        F.monotonically_increasing_id().alias("place"), "words",
        F.col("head._text").alias("alias_of"), (-F.col("head._hits")).alias("alias_hits")))
    # Templates of equal words: all but the most common one are its aliases.
    equal = known.join(heads, "words").where(F.col("template") != F.col("alias_of")).withColumn("similarity", F.lit(1.0))
    alike = (most_similar(heads.select("place", "words"), least)
             .join(heads.select("place", F.col("alias_of").alias("template"), F.col("alias_hits").alias("hits")), "place")
             .join(heads.select(F.col("place").alias("other"), "alias_of", "alias_hits"), "other"))
    columns = ["template", "hits", "alias_of", "alias_hits", "similarity"]
    return equal.select(*columns).unionByName(alike.select(*columns))


def least_common(least: float) -> Column:
    """How many words of a set of ``size`` words are in every similar one, at least."""
    # A little below the product, so that rounding never asks for one more.
    return F.ceil(F.col("size") * F.lit(least) - F.lit(1e-9)).cast("int")


def shared_words(sets: DataFrame, least: float) -> DataFrame:
    """``size`` of each set and those of its ``words`` that other sets have too, the rarest first.

    Sets with too few such words to be similar to any other are left out.
    """
    words = sets.select("place", F.size("words").alias("size"), F.explode("words").alias("word"))
    rarity = words.groupBy("word").agg(F.count(F.lit(1)).alias("uses")).where("uses > 1")
    by_rarity = F.array_sort(F.collect_list(F.struct("uses", "word"))).getField("word")
    return (words.join(rarity, "word").groupBy("place", "size").agg(by_rarity.alias("words"))
            .where(F.size("words") >= least_common(least)))


def most_similar(sets: DataFrame, least: float) -> DataFrame:
    """For each ``place`` the most similar set of ``words`` at a lower place, ``other``, and the ``similarity``."""
    shared = cut_lineage(shared_words(sets, least))
    groups = cut_lineage(shared.groupBy("size", "words").agg(F.min("place").alias("first"), F.max("place").alias("last")))
    prefix = F.slice("words", F.lit(1), F.size("words") - least_common(least) + 1)
    indexed = groups.withColumn("word", F.explode(prefix))
    common = F.size(F.array_intersect("a.words", "b.words"))
    shorter, longer = F.least("a.size", "b.size"), F.greatest("a.size", "b.size")
    pairs = (indexed.alias("a").join(indexed.alias("b"), "word")
             .where((F.col("b.first") < F.col("a.last")) & (shorter >= longer * F.lit(least) - F.lit(1e-9)))
             .select("a.first", F.col("b.first").alias("other"), (common / (shorter + longer - common)).alias("similarity"))
             .where(F.col("similarity") >= least))
    # Of equally similar sets only the one at the lowest place can be the answer.
    offers = pairs.groupBy("first", "similarity").agg(F.min("other").alias("other"))
    best = F.min(F.struct((-F.col("similarity")).alias("_similarity"), "other")).alias("best")
    return (shared.join(groups, ["size", "words"]).select("place", "first")
            .join(offers, "first").where("other < place").groupBy("place").agg(best)
            .select("place", "best.other", (-F.col("best._similarity")).alias("similarity")))
