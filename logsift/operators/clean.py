"""Loading and cleaning of flat hits.

Order matters and follows the detection job: parse the event time and
quarantine hits without one, fall back on the template hash, repair the
template, then drop junk templates.  Dropped rows take no part in windows,
adjacency or thresholds downstream.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from logsift.functions.text import JUNK_PATTERN, junk_reason, nonempty, strip_ws
from logsift.functions.timestamps import with_iso8601

UNKNOWN_TEMPLATE_HASH = "unknown_tpl"
UNKNOWN_TEMPLATE = "unknown_template"

LOADED_COLUMNS = ["hit_key", "ts", "tpl_hash", "template", "sample_first", "sample_last",
                  "cluster_size", "device_id", "doc_id", "message"]


def with_event_time(df: DataFrame, raw: str = "ts_raw", out: str = "ts") -> DataFrame:
    """Add ``out``: the ISO-8601 text ``raw`` as a UTC timestamp, NULL if invalid."""
    return with_iso8601(df, raw, out)


def with_template_hash(df: DataFrame, primary: str = "feat_tpl_hash",
                       fallback: str = "meta_tpl_hash", out: str = "tpl_hash") -> DataFrame:
    """Per row, the features hash, else the metadata hash, else 'unknown_tpl'.

    Only NULL falls back; an empty hash is a value of its own.
    """
    return df.withColumn(out, F.coalesce(F.col(primary), F.col(fallback),
                                         F.lit(UNKNOWN_TEMPLATE_HASH)))


def with_time_observation(df: DataFrame, name: str = "load_hits",
                          ts: str = "ts") -> tuple[DataFrame, Observation]:
    """Attach counters of all rows and rows without a valid time.

    The counts are filled in by whatever action runs the plan first, without a
    separate job.
    """
    obs = Observation(name)
    observed = df.observe(obs, F.count(F.lit(1)).alias("rows"),
                          F.count_if(F.col(ts).isNull()).alias("bad_timestamps"))
    return observed, obs


def valid_time(df: DataFrame, ts: str = "ts") -> DataFrame:
    return df.where(F.col(ts).isNotNull())


def invalid_time(df: DataFrame, ts: str = "ts") -> DataFrame:
    """The quarantine: rows whose event time is missing or unparsable."""
    return df.where(F.col(ts).isNull())


def repaired_template(template: Column, sample_first: Column, sample_last: Column,
                      fallback: str = UNKNOWN_TEMPLATE) -> Column:
    """Strip the template; when empty or a bare placeholder use a sample.

    Samples are used unstripped; the first non-empty of ``sample_first`` and
    ``sample_last`` wins, else ``fallback``.
    """
    t = F.coalesce(strip_ws(template), F.lit(""))
    replacement = F.coalesce(nonempty(sample_first), nonempty(sample_last), F.lit(fallback))
    return F.when((t == "") | (t == "<*>"), replacement).otherwise(t)


def repair_template(df: DataFrame, col: str = "template",
                    fallback: str = UNKNOWN_TEMPLATE) -> DataFrame:
    return df.withColumn(col, repaired_template(
        F.col(col), F.col("sample_first"), F.col("sample_last"), fallback))


def junk_rows(df: DataFrame, col: str = "template") -> DataFrame:
    """Rows whose (repaired) template is junk, with the first rule that applies."""
    return (df.withColumn("reason", junk_reason(F.col(col)))
              .where(F.col("reason").isNotNull()))


def drop_junk(df: DataFrame, col: str = "template", pattern: str = JUNK_PATTERN) -> DataFrame:
    """Remove rows whose template matches the junk ``pattern``."""
    return df.where(~F.coalesce(F.col(col).rlike(pattern), F.lit(False)))


def with_junk_observation(df: DataFrame, name: str = "clean_hits", col: str = "template",
                          pattern: str = JUNK_PATTERN) -> tuple[DataFrame, Observation]:
    obs = Observation(name)
    observed = df.observe(obs, F.count_if(
        F.coalesce(F.col(col).rlike(pattern), F.lit(False))).alias("junk_templates"))
    return observed, obs


def device_window(device: str, start, end, device_col: str = "device_id",
                  ts: str = "ts") -> Column:
    """Predicate for one device and the half-open time range [start, end).

    Simple comparisons on plain columns, so Catalyst pushes them into the scan
    where the columns are stored flat.
    """
    return ((F.col(device_col) == F.lit(device))
            & (F.col(ts) >= F.lit(start)) & (F.col(ts) < F.lit(end)))


def flag_abnormal_time(ts: Column, low, high) -> Column:
    """True when the instant is missing, before ``low`` or after ``high``."""
    return F.coalesce(ts.isNull() | (ts < F.lit(low)) | (ts > F.lit(high)), F.lit(True))


@dataclass
class LoadedHits:
    """Hits with a valid time and the quarantine of those without one."""

    valid: DataFrame
    invalid: DataFrame
    observation: Observation | None = None


def load_flat_hits(flat: DataFrame, observe: bool = False) -> LoadedHits:
    """Parse times and fall back on template hashes for deduplicated flat hits."""
    parsed = with_template_hash(with_event_time(flat))
    obs = None
    if observe:
        parsed, obs = with_time_observation(parsed)
    return LoadedHits(valid_time(parsed), invalid_time(parsed), obs)


def clean_loaded(valid: DataFrame) -> DataFrame:
    """Repair templates and drop junk: the input of every detector step."""
    return drop_junk(repair_template(valid))
