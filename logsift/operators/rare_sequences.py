"""Rare sequences of events whose shorter parts are all common.

A sequence is rare if it occurs ``most`` times or less.  Only the shortest rare ones are
of interest: without its first or its last event, each is common.  They may have any
length, so counting them length by length would take as many steps as the longest
repeated sequence has events, and a heartbeat can repeat for days.  Instead:

1. Events are ranked by the 1, 2, 4, 8, ... events that begin with them, each ranking
   made from two ranks of the one before.  It ends when no longer stretch is common.
2. Only places that begin with a common pair matter from here on.  In the order of the last
   ranking, all places where a sequence occurs are next to each other.  So the longest common sequence that begins with an event is the longest one
   shared by two places that are ``most`` apart and have the event between them.
3. One event more makes it rare.  It is among the shortest rare ones if the sequence that
   begins one event later is common at least as far.

The number of steps grows with the logarithm of the longest common sequence.  Every step
is a join or a grouping over events, so a device or template with a third of all events
is spread over many tasks.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logsift.operators.sequences import MIN_COUNT
from logsift.session import cut_lineage, lookup

SESSION_GAP = 30 * 60
LEAST_LENGTH = 3
_LOW_BITS = (1 << 33) - 1


def numbered(rows: DataFrame, order: list[str], out: str) -> DataFrame:
    """Add ``out``: the place of each row, from 0, in an order without ties."""
    parts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    placed = cut_lineage(rows.repartitionByRange(parts, *order).sortWithinPartitions(*order)
                         .withColumn("_id", F.monotonically_increasing_id()))
    part = F.shiftright("_id", 33)
    # One row per partition.
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (placed.groupBy(part.alias("_part")).agg(F.count("*").alias("_n"))
               .select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset")))
    return (placed.withColumn("_part", part).join(F.broadcast(offsets), "_part")
            .withColumn(out, F.col("_offset") + F.col("_id").bitwiseAND(F.lit(_LOW_BITS)))
            .drop("_id", "_part", "_offset"))


def device_events(hits: DataFrame, gap_seconds: int = SESSION_GAP) -> DataFrame:
    """Events in the order of their devices and times, numbered by ``pos``.

    ``open`` says that the next event belongs to the same session: same device, and less
    than ``gap_seconds`` later.  Hits without a known device are left out.
    """
    known = hits.where(~F.col("device_id").isin("", "Unknown")).select("device_id", "ts", "hit_key", "tpl_id")
    events = cut_lineage(numbered(known, ["device_id", "ts", "hit_key"], "pos").drop("hit_key"))
    after = events.select((F.col("pos") - 1).alias("pos"), F.col("device_id").alias("_device"), F.col("ts").alias("_ts"))
    near = F.unix_micros("_ts") - F.unix_micros("ts") < gap_seconds * 1_000_000
    return cut_lineage(events.join(after, "pos", "left").withColumn(
        "open", F.coalesce((F.col("_device") == F.col("device_id")) & near, F.lit(False))).drop("_device", "_ts"))


def rankings(events: DataFrame, most: int) -> list[DataFrame]:
    """Ranks of the sequences of 1, 2, 4, ... events that begin at each ``pos``.

    Equal sequences have equal ``rank``, and ranks are in the order of the template ids.  A
    session's end cuts a sequence: ``length`` is what is left, and ``open`` says whether the
    session goes on behind it.  ``n`` is how often a sequence of full length occurs if it is
    common, else NULL; ``usual`` says whether the first two events are a common pair.  In the
    last ranking no sequence of full length is common.
    """
    often = lambda size: F.when((F.col("length") == size) & (F.col("n") > most), F.col("n")).alias("n")
    single = events.select("pos", F.col("tpl_id").cast("long").alias("rank"), F.lit(1).cast("long").alias("length"), "open")
    uses = lookup(single.groupBy("rank").agg(F.count("*").alias("n")))
    levels = [cut_lineage(single.join(uses, "rank", "left").select("pos", "rank", "length", "open", often(1), F.lit(True).alias("usual")))]
    while not levels[-1].where("n IS NOT NULL").isEmpty():
        level, size = levels[-1], 2 ** (len(levels) - 1)
        behind = level.select((F.col("pos") - size).alias("pos"), F.struct("rank", "length", "open").alias("behind"))
        pairs = cut_lineage(level.join(behind, "pos", "left").withColumn("behind", F.when(F.col("open"), F.col("behind"))).select(
            "pos", F.col("rank").alias("first"), F.coalesce("behind.rank", F.lit(-1)).alias("second"),
            (F.col("length") + F.coalesce("behind.length", F.lit(0))).alias("length"),
            F.coalesce("behind.open", F.lit(False)).alias("open"), "usual"))
        parts = int(events.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        ranks = cut_lineage(pairs.groupBy("first", "second").agg(F.count("*").alias("n")).repartitionByRange(parts, "first", "second")
                            .sortWithinPartitions("first", "second").withColumn("rank", F.monotonically_increasing_id()))
        ranked = pairs.join(ranks, ["first", "second"]).select("pos", "rank", "length", "open", often(2 * size), "usual")
        levels.append(cut_lineage(ranked.withColumn("usual", F.col("n").isNotNull()) if size == 1 else ranked))
    return levels


def common_lengths(levels: list[DataFrame], most: int) -> DataFrame:
    """``(pos, common)``: length of the longest common sequence that begins at ``pos``, if it has two events or more."""
    usual = levels[-1].where("usual").select("rank", "pos")
    order = cut_lineage(numbered(usual, ["rank", "pos"], "place").select("place", "pos"))
    pairs = (order.withColumnRenamed("pos", "a")
             .join(order.select((F.col("place") - most).alias("place"), F.col("pos").alias("b")), "place")
             .withColumn("shared", F.lit(0).cast("long")))
    for i, level in reversed(list(enumerate(levels[:-1]))):
        # What both places share is common, so a rare sequence is equal to none here.
        common = level.where("n IS NOT NULL")
        for end in "ab":
            pairs = pairs.join(common.select(F.col("pos").alias(end), F.struct("rank", "open").alias(f"at_{end}")), end, "left")
        same = F.coalesce(F.col("at_a.rank") == F.col("at_b.rank"), F.lit(False))
        # Where a session ends, the pair goes on from a place that doesn't exist.
        onward = lambda end: F.when(~same, F.col(end)).when(F.col(f"at_{end}.open"), F.col(end) + 2 ** i).otherwise(-1 - F.col("place"))
        pairs = pairs.select("place", onward("a").alias("a"), onward("b").alias("b"),
                             (F.col("shared") + F.when(same, 2 ** i).otherwise(0)).alias("shared"))
    reach = (pairs.where("shared > 1").select(F.explode(F.sequence("place", F.col("place") + most)).alias("place"), "shared")
             .groupBy("place").agg(F.max("shared").alias("common")))
    return cut_lineage(order.join(reach, "place").select("pos", "common"))


def count_sequences(levels: list[DataFrame], asked: DataFrame) -> DataFrame:
    """Add ``n``, how often the common sequence of ``size`` events at ``pos`` occurs.

    Those of 1, 2, 4, ... events are counted already.  Another sequence is known by its first and
    its last 2, 4, 8, ... events, which overlap.  A place is looked at once for each size that is
    asked for a sequence with the same first events.
    """
    counted = []
    for i, level in enumerate(levels[:-1]):
        common = level.where("n IS NOT NULL")
        counted.append(asked.where(F.col("size") == 2 ** i).join(common.select("pos", "n"), "pos"))
        if i == 0:
            continue
        head = common.select("pos", F.col("rank").alias("head"))
        tail = common.select(F.col("pos").alias("end"), F.col("rank").alias("tail"))
        end = (F.col("pos") + F.col("size") - 2 ** i).alias("end")
        known = (asked.where(F.col("size").between(2 ** i + 1, 2 ** (i + 1) - 1)).join(head, "pos")
                 .select("*", end).join(tail, "end").drop("end"))
        places = head.join(known.select("head", "size").distinct(), "head").select("head", "size", end).join(tail, "end")
        counts = places.groupBy("head", "size", "tail").agg(F.count("*").alias("n"))
        counted.append(known.join(counts, ["head", "size", "tail"]).drop("head", "tail"))
    return reduce(DataFrame.unionByName, counted)


def rare_sequences(hits: DataFrame, most: int = MIN_COUNT, gap_seconds: int = SESSION_GAP) -> DataFrame:
    """One row per shortest rare sequence of three or more events in a device's session.

    ``hits`` has ``hit_key``, ``ts``, ``device_id`` and ``tpl_id``.  ``expected`` is how often the
    sequence would occur if its last event did not depend on its first one.
    """
    events = device_events(hits, gap_seconds)
    levels = rankings(events, most)
    if len(levels) < LEAST_LENGTH:
        # No pair of events is common.
        return _described(events.limit(0).select("pos", F.lit(0).alias("common")), events).withColumn(
            "expected", F.lit(0.0)).select(*COLUMNS)
    common = common_lengths(levels, most)
    later = common.select((F.col("pos") - 1).alias("pos"), F.col("common").alias("later"))
    starts = cut_lineage(common.where(F.col("common") >= LEAST_LENGTH - 1).join(later, "pos").where("later >= common")
                         .join(levels[-1].where("usual").select("pos", "length"), "pos").where("length > common").select("pos", "common"))
    found = cut_lineage(_described(starts, events))
    part = lambda name, skip, size: F.struct(F.lit(name).alias("part"), (F.col("start") + skip).alias("pos"), size.alias("size"))
    size = F.col("length").cast("long")
    asked = found.select("start", F.explode(F.array(
        part("head", 0, size - 1), part("tail", 1, size - 1), part("middle", 1, size - 2))).alias("asked")).select("start", "asked.*")
    n = lambda name: F.max(F.when(F.col("part") == name, F.col("n"))).cast("double")
    expected = count_sequences(levels, cut_lineage(asked)).groupBy("start").agg((n("head") * n("tail") / n("middle")).alias("expected"))
    return found.join(expected, "start").select(*COLUMNS)


COLUMNS = ["sequence", "length", "n", "devices", "expected", "last_seen"]


def _described(starts: DataFrame, events: DataFrame) -> DataFrame:
    """Write out the sequences of ``common`` + 1 events that begin at ``pos``, and put equal ones together."""
    steps = starts.select(F.col("pos").alias("start"), F.explode(F.sequence("pos", F.col("pos") + F.col("common"))).alias("pos"))
    in_order = F.array_sort(F.collect_list(F.struct("pos", "tpl_id")))
    places = steps.join(events, "pos").groupBy("start").agg(
        F.array_join(F.transform(in_order, lambda e: e["tpl_id"].cast("string")), "->").alias("sequence"),
        F.count("*").cast("int").alias("length"), F.max("ts").alias("ts"), F.first("device_id").alias("device_id"))
    return places.groupBy("sequence", "length").agg(
        F.count("*").alias("n"), F.countDistinct("device_id").alias("devices"),
        F.max("ts").alias("last_seen"), F.min("start").alias("start"))
