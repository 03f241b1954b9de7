"""Template ids and transitions between consecutive hits.

Two building blocks keep these steps parallel at any scale:

* ``dense_index`` numbers the distinct values of a column 0..m-1 in sorted
  order without a single-task window: the values are range-partitioned and
  sorted, each partition numbers its rows with ``monotonically_increasing_id``
  (partition id in the high bits, position in the low bits), and a table with
  one row per partition supplies the offsets.
* ``ordered_lag`` takes the previous row's value in the order
  ``(ts, tie_key)``, globally or per group, by lagging within range
  partitions and carrying each partition's last value into the next through
  a table with one row per (partition, group).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logsift.session import cut_lineage

MIN_COUNT = 5
_LOW_BITS = (1 << 33) - 1


def dense_index(values: DataFrame, col: str, out: str, partitions: int | None = None) -> DataFrame:
    """Distinct non-NULL values of ``col`` with their 0-based rank by code point."""
    spark = values.sparkSession
    n_parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    distinct = values.select(col).where(F.col(col).isNotNull()).distinct()
    # Written once: the partition sizes and the numbered rows must come from the
    # same range shuffle, since each range shuffle samples its own boundaries.
    ranked = cut_lineage(distinct.repartitionByRange(n_parts, col)
                      .sortWithinPartitions(col)
                      .withColumn("_mid", F.monotonically_increasing_id())
                      .withColumn("_part", F.shiftright(F.col("_mid"), 33))
                      .withColumn("_pos", F.col("_mid").bitwiseAND(F.lit(_LOW_BITS))))
    # One row per partition: at most `n_parts` rows, so the window and the
    # broadcast below are bounded by the partition count, not the data.
    sizes = ranked.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.withColumn(
        "_offset",
        F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)))
    offsets = offsets.select("_part", F.coalesce("_offset", F.lit(0)).alias("_offset"))
    return (ranked.join(F.broadcast(offsets), "_part")
                  .select(col, (F.col("_offset") + F.col("_pos")).cast("int").alias(out)))


def dense_indexes(values: DataFrame, cols: Sequence[str],
                  partitions: int | None = None) -> DataFrame:
    """Dictionaries of several columns built in one pass: feature, value, code.

    ``code`` numbers the distinct non-NULL values (as text) of each column
    0..m-1 by code point, like ``dense_index``.  All (column, value) pairs
    share one distinct, one range shuffle and one offset table, whose rows
    are (partition, column) pairs: a partition may hold the end of one
    column's values and the start of the next.
    """
    spark = values.sparkSession
    n_parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    pairs = F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).cast("string").alias("value"))
                      for c in cols])
    distinct = (values.select(F.explode(pairs).alias("_fv"))
                      .select("_fv.feature", "_fv.value")
                      .where(F.col("value").isNotNull())
                      .distinct())
    # Written once for the same reason as in dense_index: sizes and positions
    # must come from one range shuffle.
    ranked = cut_lineage(distinct.repartitionByRange(n_parts, "feature", "value")
                      .sortWithinPartitions("feature", "value")
                      .withColumn("_mid", F.monotonically_increasing_id())
                      .withColumn("_part", F.shiftright(F.col("_mid"), 33))
                      .withColumn("_pos", F.col("_mid").bitwiseAND(F.lit(_LOW_BITS))))
    sizes = ranked.groupBy("_part", "feature").agg(F.count(F.lit(1)).alias("_n"),
                                                   F.min("_pos").alias("_start"))
    earlier = Window.partitionBy("feature").orderBy("_part").rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", "feature", "_start",
                           F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_offset"))
    return (ranked.join(F.broadcast(offsets), ["_part", "feature"])
                  .select("feature", "value",
                          (F.col("_offset") + F.col("_pos") - F.col("_start")).cast("int")
                          .alias("code")))


def dictionary_of(indexes: DataFrame, feature: str, value_name: str, code_name: str) -> DataFrame:
    """One column's dictionary from ``dense_indexes``: value -> code."""
    return (indexes.where(F.col("feature") == F.lit(feature))
                   .select(F.col("value").alias(value_name), F.col("code").alias(code_name)))


def attach_index(df: DataFrame, index: DataFrame, col: str) -> DataFrame:
    """Join a value -> id dictionary back to the rows (left join on ``col``)."""
    return df.join(index, col, "left")


def template_ids(hits: DataFrame, key: str = "tpl_hash", out: str = "tpl_id") -> DataFrame:
    return dense_index(hits, key, out)


def ordered_lag(df: DataFrame, value: str, out: str, ts: str = "ts", tie_key: str = "hit_key",
                partition_by: Sequence[str] = (), carry: Sequence[str] = (),
                partitions: int | None = None) -> DataFrame:
    """Add ``out``: ``value`` of the previous row in order ``(ts, tie_key)``.

    The previous row is taken within ``partition_by`` groups (all rows when
    empty; a NULL group value is a group of its own).  Columns in ``carry``
    are taken from the previous row as ``prev_<name>``.  The first row of a
    group gets NULLs.  ``tie_key`` must be unique per row.

    Rows are range-partitioned on ``(groups, ts, tie_key)``; Spark samples the
    boundaries, so a busy second or a chatty group is split over as many
    partitions as its rows need.  Each partition lags its own rows, and a
    table with one row per (partition, group) carries the last value of a
    group into the first row of that group in the next partition holding it.
    All columns of ``df`` move with the rows, so it should hold only what is needed.
    """
    groups = list(partition_by)
    fields = [value, *carry]
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    names = {value: out, **{c: f"prev_{c}" for c in carry}}
    # Written once so the lagged rows and the carry table see the same partition
    # boundaries (each range shuffle samples its own).
    staged = cut_lineage(df.repartitionByRange(n, *groups, ts, tie_key)
                    .withColumn("_rp", F.spark_partition_id()))
    within = Window.partitionBy("_rp", *groups).orderBy(ts, tie_key)
    lagged = staged.withColumns({
        **{f"_lag_{f}": F.lag(f).over(within) for f in fields},
        "_first": F.row_number().over(within) == 1,
        "_last": F.lead(F.lit(1)).over(within).isNull()})
    # Last row of each (partition, group), taken from the same window output
    # so the input is sorted once; at most partitions + groups rows.
    last = lagged.where(F.col("_last")).select(
        *groups, "_rp", *[F.col(f).alias(f"_last_{f}") for f in fields])
    between = Window.partitionBy(*groups).orderBy("_rp")
    carried = last.select(F.col("_rp").alias("_at"), *[F.col(g).alias(f"_of_{g}") for g in groups],
                          *[F.lag(f"_last_{f}").over(between).alias(f"_carry_{f}") for f in fields])
    cond = [F.col("_rp") == F.col("_at")] + [F.col(g).eqNullSafe(F.col(f"_of_{g}")) for g in groups]
    # A row without a key has a place in the order, but gets no previous row.
    previous = [F.when(F.col(tie_key).isNotNull(), F.when(F.col("_first"), F.col(f"_carry_{f}")).otherwise(F.col(f"_lag_{f}")))
                .alias(names[f]) for f in fields]
    return lagged.join(carried, cond, "left").select(*df.columns, *previous)


def bigram(prev: str, cur: str) -> F.Column:
    """'prev->cur', or 'start->cur' when there is no previous id."""
    return F.concat(F.coalesce(F.col(prev).cast("string"), F.lit("start")), F.lit("->"),
                    F.col(cur).cast("string"))


def template_transitions(hits_with_ids: DataFrame, id_col: str = "tpl_id",
                         partition_by: Sequence[str] = (), carry: Sequence[str] = (),
                         partitions: int | None = None) -> DataFrame:
    """Add ``prev_tpl_id`` and ``tpl_bigram`` in time order (global by default)."""
    out = ordered_lag(hits_with_ids, id_col, "prev_tpl_id", partition_by=partition_by,
                      partitions=partitions, carry=carry)
    return out.withColumn("tpl_bigram", bigram("prev_tpl_id", id_col))


def transition_counts(transitions: DataFrame, col: str = "tpl_bigram") -> DataFrame:
    return transitions.groupBy(col).agg(F.count(F.lit(1)).alias("n"))


def frequent_transitions(counts: DataFrame, min_count: int = MIN_COUNT) -> DataFrame:
    """Pairs seen strictly more than ``min_count`` times."""
    return counts.where(F.col("n") > F.lit(min_count))


def flag_rare_transitions(transitions: DataFrame, min_count: int = MIN_COUNT,
                          col: str = "tpl_bigram", out: str = "sequence_flag",
                          keep_count: bool = False) -> DataFrame:
    """1 when the row's pair is seen ``min_count`` times or fewer, else 0.

    The pair counts are a partial aggregate joined back on the pair, so a hot
    pair never lands in one task.
    """
    counts = transition_counts(transitions, col)
    joined = transitions.join(counts, col, "left")
    joined = joined.withColumn(out, F.when(F.col("n") > F.lit(min_count), F.lit(0))
                                     .otherwise(F.lit(1)).cast("int"))
    return joined if keep_count else joined.drop("n")
