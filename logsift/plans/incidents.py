"""Alerts over the cleaned hits: incidents, and the templates that precede trouble.

Both jobs cut time into slots as long as their time limit.  Two hits of one slot are
always closer than the limit, so a slot is reduced to its first and last time before
anything is compared.  What is then compared is bounded by the length of the log, not
by how many hits a template or a device has.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logsift.functions.text import nonempty
from logsift.operators import bursts as B
from logsift.plans.hits import BURST_COLUMNS, cleaned_hits, keyword_flag
from logsift.plans.raw import raw_lines
from logsift.session import cut_lineage

LIMIT_SECONDS = 300
_MICROS = 1_000_000


def time_slot(ts: str, seconds: int) -> Column:
    """Start of the slot that holds ``ts``, in microseconds since 1970."""
    us = F.unix_micros(ts)
    return us - F.pmod(us, F.lit(seconds * _MICROS))


def group_incidents(alerts: DataFrame, limit_seconds: int = LIMIT_SECONDS) -> DataFrame:
    """One row per incident: alerts of one template, each less than the limit after the one before.

    ``alerts`` has ``tpl_hash``, ``ts``, ``cluster_size``, ``device_id``,
    ``burst_count``, ``burst_flag`` (0 or 1) and ``keyword_flag``.
    """
    alerts = cut_lineage(alerts.withColumn("_slot", time_slot("ts", limit_seconds)))
    in_order = Window.partitionBy("tpl_hash").orderBy("_slot")
    pause = F.unix_micros("first") - F.unix_micros(F.lag("last").over(in_order))
    slots = (alerts.groupBy("tpl_hash", "_slot").agg(F.min("ts").alias("first"), F.max("ts").alias("last"))
             .withColumn("_start", F.when(F.coalesce(pause, F.lit(limit_seconds * _MICROS))
                                          >= F.lit(limit_seconds * _MICROS), F.col("first")))
             .select("tpl_hash", "_slot", F.last("_start", ignorenulls=True).over(in_order).alias("started_at")))
    return (alerts.join(slots, ["tpl_hash", "_slot"]).groupBy("tpl_hash", "started_at")
            .agg(F.max("ts").alias("ended_at"), F.count(F.lit(1)).alias("hits"),
                 F.count_if(F.col("burst_flag") == 1).alias("burst_hits"),
                 F.count_if("keyword_flag").alias("keyword_hits"),
                 F.coalesce(F.sum("cluster_size"), F.lit(0)).cast("long").alias("lines"),
                 F.count_distinct("device_id").alias("devices"), F.max("burst_count").alias("peak_burst")))


def alert_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hits that burst or mention critical or crash, grouped into incidents per template."""
    hits = cut_lineage(cleaned_hits(spark, data_dir).select(*BURST_COLUMNS, keyword_flag().alias("keyword_flag")))
    rolled = cut_lineage(B.rolling_burst_count(hits))
    flagged = B.flag_bursts(B.attach_thresholds(rolled, B.template_thresholds(rolled)))
    return group_incidents(flagged.where("burst_flag = 1 OR keyword_flag"))


def lines_near_alerts(lines: DataFrame, alerts: DataFrame, span_seconds: int = LIMIT_SECONDS) -> DataFrame:
    """The lines less than the span before or after an alert of their device, with the number of such
    alerts and the nearest one; the earlier alert wins a tie, then the smaller key.

    ``lines`` has ``record_id``, ``ts`` and ``device_id``; ``alerts`` has ``hit_key``, ``ts`` and
    ``device_id``.  Lines and alerts are never paired: a running sum counts the alerts, and a
    pass over each slot in either direction finds the nearest one.
    """
    span = F.lit(span_seconds * _MICROS)
    instants = cut_lineage(alerts.groupBy("device_id", "ts").agg(F.count(F.lit(1)).alias("_alerts"), F.min("hit_key").alias("_key")))
    at = time_slot("ts", span_seconds)
    around = instants.withColumn("_slot", F.explode(F.array(at - span, at, at + span)))
    near = cut_lineage(lines.select("record_id", "ts", "device_id", at.alias("_slot"))
                       .join(around.select("device_id", "_slot").distinct(), ["device_id", "_slot"], "left_semi"))

    # Two trailing sums make up the whole span: one ends just before the line, one just before the span's end.
    ends = F.array(F.struct("ts", F.concat(F.lit("0/"), "record_id").alias("_order")),
                   F.struct(F.timestamp_micros(F.unix_micros("ts") + span - 1).alias("ts"),
                            F.concat(F.lit("2/"), "record_id").alias("_order")))
    asked = near.select("record_id", "device_id", F.explode(ends).alias("_end")).select("record_id", "device_id", "_end.*")
    summed = cut_lineage(asked.unionByName(instants.select("device_id", "ts", F.concat(F.lit("1/"), "_key").alias("_order"),
                                                           "_alerts"), allowMissingColumns=True))
    counts = (B.rolling_burst_count(summed, "device_id", order_key="_order", weight="_alerts", window_seconds=span_seconds)
              .where("record_id IS NOT NULL").groupBy("record_id").agg(F.sum("burst_count").alias("alerts")))

    alert = F.struct(F.col("ts").alias("alert_ts"), F.col("_key").alias("nearest_alert"))
    both = near.unionByName(around.select("device_id", "_slot", "ts", alert.alias("_alert")), allowMissingColumns=True)
    slot = Window.partitionBy("device_id", "_slot")
    sides = both.select("record_id", "ts", F.last("_alert", True).over(slot.orderBy("ts")).alias("_before"),
                        F.last("_alert", True).over(slot.orderBy(F.desc("ts"))).alias("_after")).where("record_id IS NOT NULL")
    away = lambda side: F.abs(F.unix_micros("ts") - F.unix_micros(f"{side}.alert_ts"))
    nearer = F.when(away("_before") <= F.coalesce(away("_after"), away("_before")), F.col("_before")).otherwise(F.col("_after"))
    return (sides.withColumn("_nearest", nearer).where(away("_nearest") < span).join(counts, "record_id")
            .select("record_id", "alerts", "_nearest.nearest_alert", "_nearest.alert_ts"))


def named_device() -> Column:
    return nonempty(F.col("device_id")).isNotNull() & (F.col("device_id") != "Unknown")


def alert_context(spark: SparkSession, data_dir: str, span_seconds: int = LIMIT_SECONDS) -> DataFrame:
    """What the device of an alert logged around it: each raw line once, with the nearest alert.

    Alerts are the hits that burst or mention critical or crash, of devices with a name.
    """
    hits = cut_lineage(cleaned_hits(spark, data_dir).select(*BURST_COLUMNS, keyword_flag().alias("keyword_flag")))
    rolled = cut_lineage(B.rolling_burst_count(hits))
    flagged = B.flag_bursts(B.attach_thresholds(rolled, B.template_thresholds(rolled)))
    alerts = flagged.where("burst_flag = 1 OR keyword_flag").where(named_device()).select("hit_key", "ts", "device_id")
    lines = cut_lineage(raw_lines(spark, data_dir).select("record_id", "ts", "device_id", "message")
                        .where("ts IS NOT NULL").dropDuplicates(["record_id"]))
    return lines.join(lines_near_alerts(lines, alerts, span_seconds), "record_id").select(
        "record_id", "ts", "device_id", "message", "alerts", "nearest_alert", "alert_ts")


def precursor_rates(hits: DataFrame, limit_seconds: int = LIMIT_SECONDS) -> DataFrame:
    """Per template, how many of its hits have an alert of their device after them within the limit.

    ``hits`` has ``tpl_hash``, ``ts``, ``device_id`` and ``keyword_flag``, which marks
    the alerts.  ``lift`` compares a template's rate with that of all hits together.
    """
    limit = F.lit(limit_seconds * _MICROS)
    hits = cut_lineage(hits.withColumn("_us", F.unix_micros("ts")).withColumn("_slot", time_slot("ts", limit_seconds)))
    alerts = (hits.where("keyword_flag").groupBy("device_id", "_slot")
              .agg(F.min("_us").alias("_first"), F.max("_us").alias("_last")))
    none = F.lit(None).cast("long")
    # The next alert within the limit is in the hit's own slot or in the one after it.
    ahead = (alerts.select("device_id", "_slot", "_last", none.alias("_next"))
             .unionByName(alerts.select("device_id", (F.col("_slot") - limit).alias("_slot"), none.alias("_last"),
                                        F.col("_first").alias("_next")))
             .groupBy("device_id", "_slot").agg(F.max("_last").alias("_last"), F.min("_next").alias("_next")))
    follows = F.coalesce((F.col("_last") > F.col("_us")) | (F.col("_next") < F.col("_us") + limit), F.lit(False))
    counted = cut_lineage(
        hits.where("NOT keyword_flag").join(ahead, ["device_id", "_slot"], "left").withColumn("_follows", follows)
        .groupBy("tpl_hash").agg(
            F.count(F.lit(1)).alias("hits"), F.count_if("_follows").alias("precursors"),
            F.count_distinct(F.when(F.col("_follows"), F.col("device_id"))).alias("devices")))
    total = counted.agg(F.sum("hits").alias("hits"), F.sum("precursors").alias("precursors")).first()
    overall = total["precursors"] / total["hits"] if total["precursors"] else None
    return (counted.withColumn("rate", F.col("precursors") / F.col("hits"))
            .withColumn("lift", F.col("rate") / F.lit(overall).cast("double")))


def crash_precursors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which templates are followed by a critical or crash message of the same, named device."""
    hits = cleaned_hits(spark, data_dir).where(named_device())
    return precursor_rates(hits.select("tpl_hash", "ts", "device_id", keyword_flag().alias("keyword_flag")))
