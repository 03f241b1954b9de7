"""Label write-back: clean update actions and a keyed merge into the label table.

Parquet has no MERGE, so an upsert produces a new snapshot: the latest update
per key (``max_by`` on the arrival sequence, a partial aggregate that stays
cheap for hot keys) is full-outer-joined to the current table on the key, and
the result is written to a new folder, never over the one being read.
Applying the same updates twice gives the same table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from logsift.functions.text import is_blank

LABEL_COLUMNS = ["doc_id", "anomaly_label_iforest", "anomaly_label_autoencoder",
                 "explanation_text", "device_id", "indexed_at"]
UPDATE_FIELDS = ["anomaly_label_iforest", "anomaly_label_autoencoder", "explanation_text"]


def prepare_label_updates(updates: DataFrame, key: str = "doc_id") -> DataFrame:
    """Drop updates whose key is NULL or blank; type the three label fields.

    Keys are kept exactly as stored (a leading space is part of the key).
    """
    return (updates.where(~is_blank(F.col(key)))
                   .select(F.col("update_seq").cast("long").alias("update_seq"),
                           F.col(key).cast("string").alias(key),
                           F.col("anomaly_label_iforest").cast("int").alias("anomaly_label_iforest"),
                           F.col("anomaly_label_autoencoder").cast("int")
                            .alias("anomaly_label_autoencoder"),
                           F.col("explanation_text").cast("string").alias("explanation_text")))


def observe_updates(updates: DataFrame, key: str = "doc_id") -> tuple[DataFrame, Observation]:
    """Counters of all, skipped (blank key) and kept updates, filled by the next action."""
    obs = Observation("label_updates")
    blank = is_blank(F.col(key))
    return updates.observe(obs, F.count(F.lit(1)).alias("updates"),
                           F.count_if(blank).alias("skipped_updates")), obs


def latest_updates(prepared: DataFrame, key: str = "doc_id") -> DataFrame:
    """One row per key: the update with the largest ``update_seq``."""
    latest = F.max_by(F.struct(*[F.col(c) for c in ["update_seq", *UPDATE_FIELDS]]),
                      F.col("update_seq"))
    return (prepared.groupBy(key).agg(latest.alias("_u"))
                    .select(key, *[F.col(f"_u.{c}").alias(c) for c in ["update_seq", *UPDATE_FIELDS]]))


def upsert_labels(target: DataFrame, updates: DataFrame, key: str = "doc_id",
                  keep_sequence: bool = False) -> DataFrame:
    """Merge prepared updates into ``target``.

    Known keys take the three label fields of their latest update, NULLs
    included, and keep ``device_id`` and ``indexed_at``; unknown keys are
    inserted with those two NULL; other rows are unchanged.  With
    ``keep_sequence`` the applied ``update_seq`` is kept so that later merges
    can ignore updates older than the one applied.
    """
    latest = latest_updates(updates, key).withColumn("_matched", F.lit(True))
    t = target.alias("t")
    u = latest.alias("u")
    merged = t.join(u, F.col(f"t.{key}") == F.col(f"u.{key}"), "full")
    hit = F.coalesce(F.col("u._matched"), F.lit(False))
    cols = [F.coalesce(F.col(f"t.{key}"), F.col(f"u.{key}")).alias(key)]
    for c in UPDATE_FIELDS:
        cols.append(F.when(hit, F.col(f"u.{c}")).otherwise(F.col(f"t.{c}")).alias(c))
    cols += [F.col("t.device_id").alias("device_id"), F.col("t.indexed_at").alias("indexed_at")]
    if keep_sequence:
        prior = F.col("t.applied_seq") if "applied_seq" in target.columns else F.lit(None)
        cols.append(F.when(hit, F.col("u.update_seq")).otherwise(prior).cast("long")
                    .alias("applied_seq"))
    return merged.select(*cols)


def upsert_newer(target: DataFrame, updates: DataFrame, key: str = "doc_id") -> DataFrame:
    """Like ``upsert_labels`` but an update older than the one already applied loses.

    ``target`` carries ``applied_seq``; used by incremental (streaming) merges,
    where an older update for a key can arrive after a newer one.
    """
    latest = latest_updates(updates, key)
    applied = target.select(key, "applied_seq")
    fresh = (latest.join(applied, key, "left")
                   .where(F.col("applied_seq").isNull() | (F.col("update_seq") > F.col("applied_seq")))
                   .drop("applied_seq"))
    return upsert_labels(target, fresh, key, keep_sequence=True)


def write_snapshot(df: DataFrame, path: str) -> str:
    """Write a table version to a new folder ``path`` and return it."""
    df.write.mode("errorifexists").parquet(path)
    return path
