"""Template mining, hashing and the template registry.

Mining is a set-based form of Drain's idea (He et al., ICWS 2017), so it does
not depend on arrival order: mask variable parts, reduce to distinct masked
texts, block them by token count and the first two tokens, and within a block
turn every position whose token varies into the placeholder.  A block where
fewer than half of the positions stay constant keeps each distinct text as its
own template.  All steps are aggregates over distinct texts and positions, so a
template that makes a tenth of all lines costs no more than any other.

The registry keeps ``count``, ``first_seen`` and ``last_seen`` per template id
(the SHA-1 of the template's UTF-8 bytes) and is merged with each batch by a
full outer join on the id.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logsift.functions.text import PLACEHOLDER, WHITESPACE, mask_variables

TOKEN_SPLIT = r"(?U)" + WHITESPACE + "+"
MIN_CONSTANT_SHARE = 0.5
BLOCK = ["_n", "_t0", "_t1"]


def template_sha1(col: Column | str) -> Column:
    """Lowercase 40-digit SHA-1 hex of the text's UTF-8 bytes."""
    c = F.col(col) if isinstance(col, str) else col
    return F.sha1(F.encode(c, "UTF-8"))


def masked_lines(lines: DataFrame, message: str = "message", key: str = "record_id") -> DataFrame:
    """One row per line key with the message masked into ``template``.

    Copies are removed last: a condition on the template would else be moved before
    the masking and mask every message again for each time it names the template.
    """
    return lines.withColumn("template", mask_variables(F.col(message))).dropDuplicates([key])


def with_blocks(texts: DataFrame) -> DataFrame:
    """Non-empty texts in ``template`` with their tokens and the block they belong to."""
    return (texts.where(F.col("template").isNotNull() & (F.col("template") != ""))
                 .withColumn("_tok", F.split(F.col("template"), TOKEN_SPLIT))
                 .withColumn("_n", F.size("_tok"))
                 .withColumn("_t0", F.element_at("_tok", 1))
                 .withColumn("_t1", F.try_element_at("_tok", F.lit(2))))


def with_mined_templates(masked: DataFrame, min_constant_share: float = MIN_CONSTANT_SHARE,
                         placeholder: str = PLACEHOLDER) -> DataFrame:
    """Replace each line's masked text by the template of its cluster.

    ``masked`` holds one row per line key (see ``masked_lines``); lines without text
    are left out.
    """
    lines = with_blocks(masked)
    block = BLOCK
    texts = lines.select(*block, "_tok").distinct()
    positions = (texts.select(*block, F.posexplode("_tok").alias("_pos", "_word"))
                      .groupBy(*block, "_pos")
                      .agg(F.min("_word").alias("_lo"), F.max("_word").alias("_hi")))
    kept = F.when(F.col("_lo") == F.col("_hi"), F.col("_lo")).otherwise(F.lit(placeholder))
    blocks = (positions.groupBy(*block)
                       .agg(F.count_if(F.col("_lo") == F.col("_hi")).alias("_const"),
                            F.array_sort(F.collect_list(F.struct("_pos", kept.alias("_w"))))
                             .alias("_words"))
                       .select(*block,
                               (F.col("_const") >= F.col("_n") * F.lit(min_constant_share))
                               .alias("_general"),
                               F.array_join(F.transform("_words", lambda x: x["_w"]), " ")
                               .alias("_block_template")))
    cond = [lines[c].eqNullSafe(blocks[c]) for c in block]
    return lines.join(blocks, cond, "left").select(
        *[lines[c] for c in masked.columns if c != "template"],
        F.when(blocks["_general"], blocks["_block_template"])
         .otherwise(F.array_join(lines["_tok"], " ")).alias("template"))


def match_templates(masked: DataFrame, stored: DataFrame, placeholder: str = PLACEHOLDER) -> DataFrame:
    """``(template, matched)``: for each distinct masked text the stored template that fits it best, if one does.

    A template fits a text of as many tokens and the same first two if every other token is
    equal or the placeholder.  The one with most equal tokens wins, then the first by code point.

    The stored templates of a block have few different patterns of placeholders.  A text is
    joined with these patterns; with a pattern's positions blanked out, it is looked up among the
    templates by its whole text.  So it never meets the templates of its block one by one.
    """
    templates = with_blocks(stored.select("template").distinct())
    blank = F.array_compact(F.transform("_tok", lambda w, i: F.when((i >= 2) & (w == placeholder), i)))
    patterns = templates.select(*BLOCK, blank.alias("_blank")).distinct()
    texts = with_blocks(masked.select("template").distinct())
    same = [texts[c].eqNullSafe(patterns[c]) for c in BLOCK]
    blanked = F.transform("_tok", lambda w, i: F.when(F.array_contains("_blank", i), placeholder).otherwise(w))
    unequal = F.size(F.filter("_blank", lambda i: F.get("_tok", i) != placeholder))
    tried = texts.join(patterns, same).select("template", F.array_join(blanked, " ").alias("matched"), unequal.alias("_unequal"))
    found = tried.join(templates.select(F.array_join("_tok", " ").alias("matched")), "matched")
    return (found.groupBy("template").agg(F.min(F.struct("_unequal", "matched")).alias("_best"))
            .select("template", "_best.matched"))


def mine_templates(masked: DataFrame, key: str = "record_id", ts: str = "ts", message: str = "message",
                   **mining) -> DataFrame:
    """Cluster masked lines into templates with size and first and last sample."""
    joined = with_mined_templates(masked, **mining)
    order = F.struct(F.col(ts).isNull(), F.col(ts), F.col(key))
    return (joined.groupBy("template")
                  .agg(F.count(key).alias("cluster_size"),
                       F.min_by(F.col(message), order).alias("sample_first"),
                       F.max_by(F.col(message), order).alias("sample_last"))
                  .select(template_sha1("template").alias("template_id"), "template",
                          "cluster_size", "sample_first", "sample_last"))


def log_documents(lines: DataFrame, window: str = "5 minutes") -> DataFrame:
    """Summarise lines per template, device and time window, with samples and text features.

    ``lines`` has ``record_id``, ``ts``, ``device_id``, ``message`` and ``template``;
    lines without a time are left out.
    """
    order = F.struct("ts", "record_id")
    first = F.col("sample_first")
    return (lines.where(F.col("ts").isNotNull())
            .groupBy("template", "device_id", F.window("ts", window)["start"].alias("window_start"))
            .agg(F.min("ts").alias("ts"), F.min_by("message", order).alias("sample_first"),
                 F.max_by("message", order).alias("sample_last"), F.count(F.lit(1)).alias("cluster_size"))
            .select(template_sha1("template").alias("tpl_hash"), "device_id", "window_start", "ts", "template",
                    "sample_first", "sample_last", "cluster_size", F.length("template").cast("long").alias("tpl_len"),
                    F.regexp_count("template", F.lit(r"<\*>")).cast("long").alias("var_cnt"),
                    F.length(first).cast("long").alias("msg_len"),
                    F.regexp_count(first, F.lit(r"(?U)\S+")).cast("long").alias("word_count"),
                    F.regexp_like(first, F.lit("[0-9]")).alias("has_numbers")))


def registry(batch: DataFrame, id_col: str = "template_id", ts: str = "ts",
             extra: tuple[str, ...] = ()) -> DataFrame:
    """Per template id: rows, earliest and latest time (rows without time count)."""
    aggs = [F.count(F.lit(1)).alias("count"), F.min(ts).alias("first_seen"),
            F.max(ts).alias("last_seen")]
    aggs += [F.first(c, ignorenulls=True).alias(c) for c in extra]
    return batch.groupBy(id_col).agg(*aggs)


def merge_registry(state: DataFrame, batch_registry: DataFrame,
                   id_col: str = "template_id") -> DataFrame:
    """Add a batch's counts to the stored state.

    A known id keeps its stored ``first_seen`` (the batch minimum only when
    none is stored yet); ``last_seen`` never moves back; a new id takes the
    batch values and is marked ``is_new``.
    """
    s = state.select(id_col, "count", "first_seen", "last_seen").alias("s")
    b = batch_registry.select(id_col, "count", "first_seen", "last_seen").alias("b")
    known = F.col(f"s.{id_col}").isNotNull()
    return (s.join(b, F.col(f"s.{id_col}") == F.col(f"b.{id_col}"), "full")
             .select(F.coalesce(F.col(f"s.{id_col}"), F.col(f"b.{id_col}")).alias(id_col),
                     (F.coalesce(F.col("s.count"), F.lit(0))
                      + F.coalesce(F.col("b.count"), F.lit(0))).cast("long").alias("count"),
                     F.when(known, F.coalesce(F.col("s.first_seen"), F.col("b.first_seen")))
                      .otherwise(F.col("b.first_seen")).alias("first_seen"),
                     F.greatest(F.col("s.last_seen"), F.col("b.last_seen")).alias("last_seen"),
                     (~known).alias("is_new")))


def first_sightings(batch: DataFrame, state: DataFrame, id_col: str = "template_id",
                    order: str = "line_no") -> DataFrame:
    """The first row (smallest ``order``) of each id the state has never seen."""
    fresh = batch.join(state.select(id_col), id_col, "left_anti")
    cols = [c for c in batch.columns if c != id_col]
    first = F.min_by(F.struct(*[F.col(c) for c in cols]), F.col(order))
    return fresh.groupBy(id_col).agg(first.alias("_r")).select(
        id_col, *[F.col(f"_r.{c}").alias(c) for c in cols])


def stale_templates(state: DataFrame, seen_ids: DataFrame, as_of,
                    id_col: str = "template_id") -> DataFrame:
    """Stored templates absent from ``seen_ids`` and whole days since last seen."""
    idle = F.floor((F.unix_micros(F.lit(as_of).cast("timestamp")) - F.unix_micros("last_seen"))
                   / F.lit(86_400_000_000)).cast("long")
    return (state.join(seen_ids.select(id_col).distinct(), id_col, "left_anti")
                 .select(id_col, "count", "last_seen", idle.alias("idle_days")))
