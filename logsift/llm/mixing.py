"""Mix sources to target weights by repeating and leaving out whole documents.

Sources share the total size by weight, but none gets more than ``most`` times
what it holds; what it can't use is shared again by weight among the others.  A
document's expected number of copies is its source's target over its size.  The
whole part is certain; the rest, a fraction, is settled by pivotal rounding: two
documents exchange mass at random until one of them has all of a copy or none,
and the other goes on to the next.  Words gained by one are lost by the other, so
a source's total stays at its target.

Groups of documents are settled side by side, long ones first, and leave one open
document each, mostly a short one; those form the next, much smaller, round, until
a source has one left.  That one is taken if it has half a copy or more, so a
source ends within half of this document of its target.  Random
numbers are hashes of ids, so reruns agree.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logsift.session import cut_lineage, table_path

WORD = r"[^\x20\x09-\x0D]+"
# Documents settled together in one row.
GROUP = 200

# Two open documents: v.kept has fraction p of a copy of its s words, v.d the same. Either
# v.kept gains words from v.d or the other way round, as many as one of them can bear.
_GAIN = "least((1 - v.kept.p) * v.kept.s, v.d.p * v.d.s)"
_LOSS = "least(v.kept.p * v.kept.s, (1 - v.d.p) * v.d.s)"
_DRAW = "(pmod(xxhash64(v.kept.id, v.d.id, {seed}L), 1000003) + 0.5D) / 1000003"
# After an exchange: x and y are the two documents; full ones are taken, empty ones dropped.
_SETTLE = """aggregate(documents,
  named_struct('kept', cast(null as struct<id:bigint, s:double, p:double>), 'taken', cast(array() as array<bigint>)),
  (a, d) -> transform(array(named_struct('kept', a.kept, 'taken', a.taken, 'd', d)), v ->
    CASE WHEN v.kept IS NULL THEN named_struct('kept', v.d, 'taken', v.taken)
    ELSE transform(array(CASE WHEN {draw} * ({gain} + {loss}) < {loss}
        THEN named_struct('x', named_struct('id', v.kept.id, 's', v.kept.s, 'p', v.kept.p + {gain} / v.kept.s),
                          'y', named_struct('id', v.d.id, 's', v.d.s, 'p', v.d.p - {gain} / v.d.s))
        ELSE named_struct('x', named_struct('id', v.kept.id, 's', v.kept.s, 'p', v.kept.p - {loss} / v.kept.s),
                          'y', named_struct('id', v.d.id, 's', v.d.s, 'p', v.d.p + {loss} / v.d.s)) END), w ->
      named_struct(
        'kept', CASE WHEN w.x.p > 1e-9 AND w.x.p < 1 - 1e-9 THEN w.x
                     WHEN w.y.p > 1e-9 AND w.y.p < 1 - 1e-9 THEN w.y END,
        'taken', concat(v.taken, filter(array(CASE WHEN w.x.p >= 1 - 1e-9 THEN w.x.id END,
                                              CASE WHEN w.y.p >= 1 - 1e-9 THEN w.y.id END), i -> i IS NOT NULL))
      ))[0] END)[0])"""


def source_targets(sized: DataFrame, weights: tuple[float, ...], most: float) -> DataFrame:
    """``(source, source_no, source_size, target)``, one row per source; null is a source of its own and comes last."""
    ordered = Window.orderBy(F.col("source").asc_nulls_last())
    wide = Window.partitionBy(F.lit(0))
    turn = (F.pmod(F.col("source_no") - 1, F.lit(len(weights))) + 1).cast("int")
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), turn)
    sources = (sized.groupBy("source").agg(F.sum("size").alias("source_size"))
               .withColumn("source_no", F.row_number().over(ordered)).withColumn("weight", weight).withColumn("most", most * F.col("source_size")))
    # Sources fill up in the order of their room per unit of weight; the level at which the rest
    # of the total goes into those that are not yet full is the same for all of these.
    filling = wide.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last())
    before = filling.rowsBetween(Window.unboundedPreceding, -1)
    onward = filling.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    level = ((F.sum("source_size").over(wide) - F.coalesce(F.sum("most").over(before), F.lit(0.0)))
             / F.sum("weight").over(onward))
    return (sources.withColumn("level", level)
            .withColumn("level", F.max(F.when(F.col("level") * F.col("weight") <= F.col("most"), F.col("level"))).over(wide))
            .select("source", "source_no", "source_size", F.least("most", F.col("level") * F.col("weight")).alias("target")))


def _settled(open_documents: DataFrame, seed: int) -> DataFrame:
    """Ids of the documents that get one more copy."""
    settle = _SETTLE.format(draw=_DRAW.format(seed=seed), gain=_GAIN, loss=_LOSS)
    taken = []
    while True:
        counts = open_documents.groupBy("source_no").agg(F.count("*").alias("n"))
        largest = counts.agg(F.max("n")).first()[0] or 0
        if largest <= 1:
            break
        groups = F.ceil(F.col("n") / GROUP)
        rounds = (open_documents.join(counts, "source_no")
                  .withColumn("part", F.pmod(F.xxhash64("id", F.lit(seed + len(taken))), groups))
                  .repartition("source_no", "part"))  # else a source's groups stay where its rows met its count
        done = cut_lineage(
            rounds.groupBy("source_no", "part")
            .agg(F.array_sort(F.collect_list(F.struct((-F.col("s")).alias("o"), F.xxhash64("id").alias("h"), "id", "s", "p"))).alias("documents"))
            .withColumn("documents", F.expr("transform(documents, x -> named_struct('id', x.id, 's', x.s, 'p', x.p))"))
            .select("source_no", F.expr(settle).alias("end")))
        taken.append(done.select(F.explode("end.taken").alias("id")))
        open_documents = done.filter("end.kept IS NOT NULL").select("source_no", "end.kept.*")
    taken.append(open_documents.filter("p >= 0.5").select("id"))
    ids = taken[0]
    for more in taken[1:]:
        ids = ids.union(more)
    return ids


def mix_sources(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                source_column: str = "source", weights: tuple[float, ...] = (1.0, 2.0, 3.0), most: float = 3.0,
                seed: int = 17) -> DataFrame:
    """``(id, size, source_size, target, copies, taken)`` per document.

    ``size`` counts the words of the whole text (0 for null and blank texts, which
    get no copy), ``copies`` how often the mix takes the document and ``taken`` the
    words that this makes.  Sources take the ``weights`` in turn, by code point, null
    last.  Rows that repeat an id within a source are taken equally often.  Other
    columns are ignored; an empty table gives an empty result.
    """
    sized = cut_lineage(documents.select(
        F.col(id_column).cast("long").alias("id"), F.col(source_column).alias("source"),
        F.coalesce(F.regexp_count(text_column, F.lit(WORD)), F.lit(0)).cast("long").alias("size")))
    targets = cut_lineage(source_targets(sized, weights, most))
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    rated = sized.join(targets.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of"))).drop("of")
    rated = rated.withColumn("rate", rate).withColumn("whole", F.floor(F.col("rate") + 1e-9))
    part = F.greatest(F.col("rate") - F.col("whole"), F.lit(0.0))
    open_documents = (rated.filter("size > 0").withColumn("p", part).filter("p > 1e-9")
                      .groupBy("source_no", "id").agg(F.sum("size").cast("double").alias("s"), F.first("p").alias("p")))
    more = _settled(open_documents, seed).distinct().withColumn("more", F.lit(1))
    copies = F.when(F.col("size") > 0, F.col("whole") + F.coalesce("more", F.lit(0))).otherwise(0).cast("long")
    return (rated.join(more, "id", "left").withColumn("copies", copies)
            .select(F.col("id").alias(id_column), "size", "source_size", "target", "copies",
                    (F.col("copies") * F.col("size")).alias("taken")))


def repeat_documents(documents: DataFrame, id_column: str = "doc_id", **options) -> DataFrame:
    """The mix itself: each document as often as it is taken, with its own columns."""
    copies = (mix_sources(documents, id_column, **options).filter("copies > 0")
              .select(F.col(id_column).alias("_taken_id"), "copies").dropDuplicates(["_taken_id"]))
    columns = [documents[c] for c in documents.columns]
    return (documents.join(copies, documents[id_column] == copies["_taken_id"])
            .select(*columns, F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))).alias("_copy"))
            .drop("_copy"))


def document_mix(spark, data_dir: str) -> DataFrame:
    """All documents with the words that a mix of their sources, weighted 1, 2, 3 in turn, takes."""
    mixed = mix_sources(spark.read.parquet(table_path(data_dir, "documents")))
    return mixed.select("doc_id", "size", "source_size", "target", "taken", "copies")
