"""Document fingerprints from spots: common words and the content words that follow.

A spot begins at a common word, such as an article, and chains the next two content
words.  Such words are spread over running text but rare in menus, lists and other
boilerplate, so spots describe what a document says.  Its fingerprint is the sorted
set of its hashed spots, written as hexadecimal digits.  Likeness is the Jaccard
index of two sets.  ``fingerprint_classes`` finds the alike documents of a collection.

All of it runs as Spark SQL expressions.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logsift.llm.components import connected_components
from logsift.session import cut_lineage, table_path

# Articles, prepositions and other common words of English, French, German and Spanish.
ANCHORS = ("the a an and of to in is it that on for are as with this by be at or from le la les des du de et un une "
           "en dans que qui pour pas est sur der die das den dem des und ein eine ist nicht von zu mit auf "
           "el los las y del se por con una no para")
# One content word in so many, chosen by its hash, begins a spot too, for texts without common words.
OTHER_ANCHORS = 4
# Documents of one range of ids at least, and ranges at most.
RANGE_ROWS, MOST_RANGES = 500, 2000
_LETTER = r"[\p{L}\p{N}]"


def spots(text: Column) -> Column:
    """Distinct hashed spots of a whole text, sorted.

    Where no word begins a spot, all do; a
    text without words is one spot, an empty or null text has none.
    """
    anchors = "|".join(sorted(set(ANCHORS.split()), key=lambda w: (-len(w), w)))
    # "in the old house" becomes "in| the|old house": the last anchor of a row marks the next word.
    marked = F.regexp_replace(F.lower(text), F.lit(rf"(?<!{_LETTER})({anchors})[^\p{{L}}\p{{N}}]++"), F.lit(" $1|"))
    words = F.filter(F.split(marked, r"[^\p{L}\p{N}|]+"), lambda w: (w != "") & ~F.endswith(w, F.lit("|")))
    plain = lambda w: F.substring_index(w, "|", -1)
    hashed = lambda keep: lambda ws: F.filter(
        F.transform(ws, lambda w, i: F.when(keep(w), F.hash(F.regexp_extract(w, r"([^|]*\|)?[^|]*$", 0),
                                                           plain(F.get(ws, i + 1))))), lambda h: h.isNotNull())
    begins = lambda w: F.contains(w, F.lit("|")) | (F.pmod(F.hash(plain(w)), F.lit(OTHER_ANCHORS)) == 0)
    once = lambda column, make: F.transform(F.array(column), make)[0]
    found = once(words, lambda ws: once(hashed(begins)(ws), lambda hs: F.when(
        F.size(hs) > 0, hs).when(F.size(ws) > 0, hashed(lambda w: F.lit(True))(ws))
        .when(F.length(text) > 0, F.array(F.hash(text))).otherwise(hs)))
    return F.array_sort(F.array_distinct(found))


def fingerprint(spot_set: Column) -> Column:
    """Eight hexadecimal digits per spot."""
    return F.array_join(F.transform(spot_set, lambda h: F.right(F.concat(F.lit("0000000"), F.hex(h)), F.lit(8))), "")


def likeness(a: Column, b: Column) -> Column:
    """Jaccard index of two spot sets; two empty sets are alike."""
    both = F.size(F.array_intersect(a, b))
    return F.when((F.size(a) == 0) & (F.size(b) == 0), 1.0).otherwise(both / (F.size(a) + F.size(b) - both))


def length_class(spot_set: Column, least: float = 0.8) -> Column:
    """Partition by set size: sets two classes apart are less alike than ``least``."""
    return F.when(F.size(spot_set) > 0, F.floor(F.log(F.size(spot_set).cast("double")) / -math.log(least))).otherwise(-1)


def with_next(documents: DataFrame, columns: list[str]) -> DataFrame:
    """Add ``following``, a struct of ``columns`` of the next document by descending ``doc_id``.

    After the last document comes the first.  Documents are dealt out by ranges of
    their ids, so their texts move once; the first document of a range also goes to
    the range before, where it follows the last one.
    """
    ids = documents.select("doc_id")
    ranges = min(MOST_RANGES, max(1, ids.count() // RANGE_ROWS))
    bounds = ids.agg(F.percentile_approx("doc_id", [i / ranges for i in range(1, ranges)] or [0.5], 100 * ranges)).first()[0]
    bounds = F.array(*[F.lit(b).cast("long") for b in sorted(set(bounds or []))])
    part = F.size(F.filter(bounds, lambda b: b > F.col("doc_id")))
    firsts = ids.groupBy(part.alias("part")).agg(F.max("doc_id").alias("doc_id")).orderBy("part").collect()
    extra = documents.sparkSession.createDataFrame(
        [(first["doc_id"], before["part"]) for first, before in zip(firsts, firsts[-1:] + firsts[:-1])],
        "doc_id long, other_part int")
    dealt = documents.join(F.broadcast(extra), "doc_id", "left").withColumn("part", part).withColumn(
        "place", F.explode(F.array_compact(F.array(
            F.struct("part", F.lit(False).alias("visits")),
            F.when(F.col("other_part").isNotNull(), F.struct(F.col("other_part").alias("part"), F.lit(True).alias("visits"))))))
    ).drop("part", "other_part").select("*", "place.*").drop("place")
    order = Window.partitionBy("part").orderBy("visits", F.desc("doc_id"))
    return dealt.withColumn("following", F.lead(F.struct(*columns)).over(order)).filter("NOT visits").drop("part", "visits")


def fingerprint_edits(documents: DataFrame) -> DataFrame:
    """Fingerprints of all texts and of edited copies, with how alike they are.

    The last half of a text is replaced by the beginning of the next document's, by
    descending ``doc_id``; rows that repeat an id follow each other.  Null texts are
    empty.  Rows without an id are left out.  Equal texts have equal fingerprints.
    """
    read = documents.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text")).filter("doc_id IS NOT NULL")
    pairs = with_next(read.withColumn("spots", spots(F.col("text"))), ["text", "spots"])
    half = F.floor(F.length("text") / 2).cast("int")
    edited = F.concat(F.left("text", F.length("text") - half), F.left("following.text", half))
    pairs = pairs.withColumn("edited", edited).select(
        "doc_id", F.length("text").cast("long").alias("n_chars"), F.sha2("edited", 256).alias("edited_sha256"),
        "spots", F.col("following.spots").alias("next_spots"), spots(F.col("edited")).alias("edited_spots"))
    return pairs.select(
        "doc_id", "n_chars", "edited_sha256", fingerprint(F.col("spots")).alias("fingerprint"),
        fingerprint(F.col("edited_spots")).alias("edited_fingerprint"),
        likeness(F.col("spots"), F.col("edited_spots")).alias("near_edited"),
        likeness(F.col("spots"), F.col("next_spots")).alias("near_next"),
        length_class(F.col("spots")).alias("length_class"))


def fingerprint_classes(documents: DataFrame, least: float = 0.8) -> DataFrame:
    """``(doc_id, component_id, kept)``: documents linked by a likeness of ``least`` or more.

    ``component_id`` is the smallest ``doc_id`` reachable by links, and ``kept`` marks that
    document.  Null and empty texts are alike.  Rows without an id are left out; rows that
    repeat an id each come back.

    Equal sets are compared once.  Two alike sets share one of their rarest spots, and their
    sizes are of the same or of neighbouring classes, so only such sets meet in a bucket.
    There, all are compared with the smallest id; only those that differ from it are
    compared with the others too, so a group of many near copies isn't compared in pairs.
    """
    read = documents.select(F.col("doc_id").cast("long"), spots(F.coalesce("text", F.lit(""))).alias("spots")).filter("doc_id IS NOT NULL")
    read = cut_lineage(read.withColumn("set_key", F.sha2(fingerprint(F.col("spots")), 256)))
    firsts = read.groupBy("set_key").agg(F.min("doc_id").alias("first"))
    # An id may stand for several sets if rows repeat it, so sets are known by their key.
    sets = cut_lineage(read.join(firsts, "set_key").filter("doc_id = first").dropDuplicates(["set_key"])
                       .select("set_key", "first", "spots"))
    postings = cut_lineage(_postings(sets, least))
    leaders = postings.groupBy("spot", "bucket").agg(F.min("set_key").alias("leader"))
    led = postings.join(leaders, ["spot", "bucket"])
    near = cut_lineage(_alike(led.select(F.col("set_key").alias("a"), F.col("leader").alias("b")), sets, least))
    apart = led.filter("set_key != leader").join(
        near.select(F.col("a").alias("set_key"), F.col("b").alias("leader")).unionByName(
            near.select(F.col("b").alias("set_key"), F.col("a").alias("leader"))), ["set_key", "leader"], "left_anti")
    others = apart.select("spot", "bucket", F.col("set_key").alias("a"), F.col("size").alias("a_size")).join(
        postings.withColumnRenamed("set_key", "b"), ["spot", "bucket"]).filter(
        F.least("size", "a_size") >= F.greatest("size", "a_size") * (least - 1e-9))
    links = near.unionByName(_alike(others.select("a", "b"), sets, least))
    ends = [sets.select(F.col("set_key").alias(end), F.col("first").alias(f"{end}_first")) for end in "ab"]
    # Rows that repeat an id but differ in text are one document here.
    same_id = read.join(firsts, "set_key").filter("doc_id != first").select(F.col("doc_id").alias("a_first"), F.col("first").alias("b_first"))
    edges = links.join(ends[0], "a").join(ends[1], "b").select("a_first", "b_first").unionByName(same_id)
    found = connected_components(edges, "a_first", "b_first").withColumnRenamed("id", "doc_id")
    return (read.select("doc_id").join(found, "doc_id", "left")
            .withColumn("component_id", F.coalesce("component_id", "doc_id"))
            .withColumn("kept", F.col("component_id") == F.col("doc_id")))


def _postings(sets: DataFrame, least: float) -> DataFrame:
    """The rarest spots of each set, as many as two alike sets need to share one, by buckets of sizes."""
    each = sets.select("set_key", F.explode("spots").alias("spot"))
    rarity = each.groupBy("spot").agg(F.count("*").alias("sets"))
    size = F.size("by_rarity")
    needed = (size - F.ceil(size * least - 1e-9) + 1).cast("int")
    # Slightly wider classes, so that rounding can't put alike sets two classes apart.
    size_class = length_class(F.col("by_rarity"), least * (1 - 1e-9))
    return (each.join(rarity, "spot").groupBy("set_key").agg(F.array_sort(F.collect_list(F.struct("sets", "spot"))).alias("by_rarity"))
            .select("set_key", size.alias("size"), F.array(size_class, size_class + 1).alias("buckets"),
                    F.explode(F.slice("by_rarity", F.lit(1), needed)).alias("rare"))
            .filter("rare.sets > 1").select("set_key", "size", F.col("rare.spot").alias("spot"), F.explode("buckets").alias("bucket")))


def _alike(pairs: DataFrame, sets: DataFrame, least: float) -> DataFrame:
    """Distinct pairs of different sets, ``a`` before ``b``, whose likeness is ``least`` or more."""
    once = pairs.filter("a != b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
    full = [sets.select(F.col("set_key").alias(end), F.col("spots").alias(f"{end}_spots")) for end in "ab"]
    return once.join(full[0], "a").join(full[1], "b").filter(
        likeness(F.col("a_spots"), F.col("b_spots")) >= least).select("a", "b")


def document_fingerprints(spark, data_dir: str) -> DataFrame:
    """Fingerprints of all documents and of half-replaced copies."""
    return fingerprint_edits(spark.read.parquet(table_path(data_dir, "documents")))
