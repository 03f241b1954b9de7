"""Burst thresholds that are kept up to date day by day."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logsift.functions.timestamps import utc_date
from logsift.operators import bursts as B
from logsift.operators.day_store import first_day_to_add, read_days, write_days
from logsift.plans.hits import cleaned_hits
from logsift.session import cut_lineage, scratch_path

_DAY_MICROS = 86_400_000_000
STATE_SCHEMA = ("tpl_hash string, day date, hits long, n long, mean_burst double, squares double, "
                "std_burst double, threshold double, day_bursts long")


def running_thresholds(days: DataFrame, multiplier: float = B.MULTIPLIER) -> DataFrame:
    """Per template and day the threshold over all days up to it, and ``_limit``, that of its day before.

    ``days`` has ``tpl_hash``, ``day``, ``hits``, and count, mean and squared deviations of the
    day's burst counts as ``n``, ``mean`` and ``squares``.  A row may also stand for all earlier days.
    """
    in_order = Window.partitionBy("tpl_hash").orderBy("day")
    so_far = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    # Means are taken from the template's first one, as squares of large numbers would lose digits.
    shifted = days.withColumn("_centre", F.first("mean", ignorenulls=True).over(so_far)).withColumn(
        "_shift", F.coalesce(F.col("mean") - F.col("_centre"), F.lit(0.0)))
    squares = F.coalesce("squares", F.lit(0.0)) + F.col("n") * F.col("_shift") * F.col("_shift")
    summed = shifted.select("tpl_hash", "day", "hits", "_centre", F.sum("n").over(so_far).alias("n"),
                            F.sum(F.col("n") * F.col("_shift")).over(so_far).alias("_moved"),
                            F.sum(squares).over(so_far).alias("_squares"))
    moved = F.col("_moved") / F.nullif("n", F.lit(0))
    merged = summed.select("tpl_hash", "day", "hits", "n", (F.col("_centre") + moved).alias("mean_burst"), F.greatest(
        F.lit(0.0), F.col("_squares") - F.coalesce(F.col("_moved") * moved, F.lit(0.0))).alias("squares"))
    return (merged.withColumn("std_burst", F.when(F.col("n") > 1, F.sqrt(F.col("squares") / (F.col("n") - 1))))
            .withColumn("threshold", F.col("mean_burst") + F.lit(float(multiplier)) * F.col("std_burst"))
            .withColumn("_limit", F.lag("threshold").over(in_order)))


def add_days(hits: DataFrame, first: dt.date, saved: DataFrame, multiplier: float = B.MULTIPLIER) -> DataFrame:
    """The rows of all days from ``first`` on, from their hits and the saved rows of earlier days.

    ``hits`` has ``hit_key``, ``ts``, ``tpl_hash``, ``cluster_size`` and ``day``.  Of those before
    ``first``, only the last five minutes are used.
    """
    start = (first - dt.date(1970, 1, 1)).days * _DAY_MICROS - B.WINDOW_SECONDS * 1_000_000
    rolled = cut_lineage(B.rolling_burst_count(hits.where(F.unix_micros("ts") > start))
                         .where(F.col("day") >= first).select("tpl_hash", "day", "burst_count"))
    counted = F.count("burst_count")
    summaries = rolled.groupBy("tpl_hash", "day").agg(
        F.count(F.lit(1)).alias("hits"), counted.alias("n"), F.avg("burst_count").alias("mean"),
        (F.var_pop("burst_count") * counted).alias("squares"))
    last = F.max_by(F.struct("day", "hits", "n", F.col("mean_burst").alias("mean"), "squares"), "day")
    before = saved.where(F.col("day") < first).groupBy("tpl_hash").agg(last.alias("_last")).select("tpl_hash", "_last.*")
    rows = cut_lineage(running_thresholds(before.unionByName(summaries), multiplier).where(F.col("day") >= first))
    limits = rows.select("tpl_hash", "day", "_limit")
    above = (rolled.join(limits, ["tpl_hash", "day"]).groupBy("tpl_hash", "day")
             .agg(F.count_if(F.col("burst_count") > F.col("_limit")).alias("day_bursts")))
    return rows.drop("_limit").join(above, ["tpl_hash", "day"])


def daily_thresholds(spark: SparkSession, data_dir: str, state_dir: str | None = None,
                     multiplier: float = B.MULTIPLIER) -> DataFrame:
    """Per template and day: the threshold after that day, and the day's hits above the threshold before it.

    ``state_dir`` keeps the rows of each UTC day (see ``operators.day_store``); a run adds the new
    days to them.  Without a folder, a new one under the checkpoint folder is used.
    """
    state_dir = state_dir or scratch_path(spark, "daily-thresholds")
    hits = cut_lineage(cleaned_hits(spark, data_dir).select("hit_key", "ts", "tpl_hash", "cluster_size",
                                                            utc_date("ts").alias("day")))
    saved = read_days(spark, state_dir, STATE_SCHEMA)
    first = first_day_to_add(hits, saved)
    if first is not None:
        write_days(cut_lineage(add_days(hits, first, saved, multiplier)), state_dir, "tpl_hash")
    return read_days(spark, state_dir, STATE_SCHEMA).select(
        "tpl_hash", "day", "hits", "n", "mean_burst", "std_burst", "threshold", "day_bursts")
