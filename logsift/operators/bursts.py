"""Burst detection: a per-template rolling sum of cluster sizes and a threshold.

The rolling sum of a hit ``h`` covers the hits ``g`` of the same template with
``h.ts - window < g.ts`` that come at or before ``h`` in the order
``(ts, hit_key)``; NULL weights are skipped and a frame without any weight
gives NULL.

It is computed as a difference of prefix sums, so no template and no time
span is ever handled by one task:

* every hit also emits a *probe* row at ``ts - window`` that sorts after the
  real hits of that instant;
* real and probe rows are range-partitioned on ``(template, time, probe,
  key)``; Spark samples the boundaries, so a template that floods the input is
  spread over as many partitions as its rows need;
* each partition computes a running sum (and count) of the weights per
  template, and a table with one row per (template, partition) supplies the
  sums of the earlier partitions;
* a hit's rolling sum is its prefix sum minus the prefix sum at its probe,
  which counts exactly the hits at or before ``ts - window``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logsift.session import cut_lineage

WINDOW_SECONDS = 300
MULTIPLIER = 3.0

_MICROS = 1_000_000


def rolling_burst_count(df: DataFrame, key: str = "tpl_hash", ts: str = "ts",
                        order_key: str = "hit_key", weight: str = "cluster_size",
                        window_seconds: int = WINDOW_SECONDS, partitions: int | None = None,
                        out: str = "burst_count") -> DataFrame:
    """Add ``out``: the sum of ``weight`` over the trailing window per ``key``.

    ``order_key`` must be unique per row; it breaks ties between hits with the
    same time.  Rows without a time get NULL.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    win = window_seconds * _MICROS
    us = F.unix_micros(F.col(ts))
    # Each hit and its probe come out of one pass over the input.
    pair = F.array(
        F.struct(us.alias("_us"), F.lit(0).alias("_probe"), F.col(weight).cast("long").alias("_w")),
        F.struct((us - F.lit(win)).alias("_us"), F.lit(1).alias("_probe"),
                 F.lit(None).cast("long").alias("_w")))
    both = (df.where(us.isNotNull())
              .select(F.col(key).alias("_k"), F.col(order_key).alias("_o"),
                      F.explode(pair).alias("_r"))
              .select("_k", "_r._us", "_r._probe", "_o", "_r._w"))
    # Written once: the running sums and the per-partition offsets must see the
    # same partition boundaries, and two range shuffles would sample their
    # boundaries separately.
    ranged = cut_lineage(both.repartitionByRange(n, "_k", "_us", "_probe", "_o")
                  .withColumn("_p", F.spark_partition_id()))
    upto = (Window.partitionBy("_p", "_k").orderBy("_us", "_probe", "_o")
                  .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    local = ranged.withColumns({"_s": F.coalesce(F.sum("_w").over(upto), F.lit(0)),
                                "_c": F.count("_w").over(upto)})
    # One row per (template, partition): the weight sum and count of the
    # earlier partitions of that template.
    totals = ranged.groupBy("_k", "_p").agg(F.coalesce(F.sum("_w"), F.lit(0)).alias("_ts"),
                                            F.count("_w").alias("_tc"))
    earlier = Window.partitionBy("_k").orderBy("_p").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("_k", "_p",
                            F.coalesce(F.sum("_ts").over(earlier), F.lit(0)).alias("_os"),
                            F.coalesce(F.sum("_tc").over(earlier), F.lit(0)).alias("_oc"))
    prefix = (local.join(offsets, ["_k", "_p"], "left")
                   .select("_o", "_probe", (F.col("_s") + F.col("_os")).alias("_g"),
                           (F.col("_c") + F.col("_oc")).alias("_n")))
    # A hit and its probe are the two rows of one key: the window is the
    # hit's prefix minus the probe's, counted over non-NULL weights.
    is_hit = F.col("_probe") == 0
    pairs = prefix.groupBy("_o").agg(
        F.sum(F.when(is_hit, F.col("_g")).otherwise(-F.col("_g"))).alias("_sum"),
        F.sum(F.when(is_hit, F.col("_n")).otherwise(-F.col("_n"))).alias("_inside"))
    sums = pairs.select(F.col("_o").alias(order_key),
                        F.when(F.col("_inside") > 0, F.col("_sum")).cast("long").alias(out))
    return df.join(sums, order_key, "left")


def template_thresholds(bursts: DataFrame, key: str = "tpl_hash", value: str = "burst_count",
                        multiplier: float = MULTIPLIER) -> DataFrame:
    """Per key: n, mean, sample standard deviation and mean + k * std.

    A partial aggregate; a hot template costs one extra row per map task.
    """
    return (bursts.groupBy(key)
                  .agg(F.count(value).alias("n"),
                       F.avg(value).alias("mean_burst"),
                       F.stddev_samp(value).alias("std_burst"))
                  .withColumn("threshold",
                              F.col("mean_burst") + F.lit(float(multiplier)) * F.col("std_burst")))


def attach_thresholds(bursts: DataFrame, thresholds: DataFrame, key: str = "tpl_hash") -> DataFrame:
    """Left join each hit to its template's threshold.

    The threshold table has one row per template; adaptive execution
    broadcasts it when its measured size allows and otherwise splits the
    skewed template partitions of a sort-merge join.
    """
    return bursts.join(thresholds.select(key, "threshold"), key, "left")


def flag_bursts(df: DataFrame, value: str = "burst_count", threshold: str = "threshold",
                out: str = "burst_flag") -> DataFrame:
    """1 when both are present and value > threshold, else 0."""
    flag = F.when(F.col(value) > F.col(threshold), F.lit(1)).otherwise(F.lit(0))
    return df.withColumn(out, flag.cast("int"))


def with_bursts(df: DataFrame, multiplier: float = MULTIPLIER, **window_args) -> DataFrame:
    """rolling_burst_count, template_thresholds, attach_thresholds and flag_bursts."""
    rolled = rolling_burst_count(df, **window_args)
    thresholds = template_thresholds(rolled, multiplier=multiplier)
    return flag_bursts(attach_thresholds(rolled, thresholds))
