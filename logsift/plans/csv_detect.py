"""Forest-only detection over a flat CSV export of hits.

The CSV carries one row per hit with dotted header names.  Every value is
read as text and coerced: numbers that do not parse count as 0, missing
booleans as false, and the two categories are label-encoded.  An isolation
forest labels every row (-1 outlier, 1 normal); the rows are written back as
CSV with the label added.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from logsift.functions.coerce import to_bool_or_false, to_category, to_double_or_zero
from logsift.operators import features as FE
from logsift.operators.forest import fit_isolation_forest, label_outliers, outlier_cutoff
from logsift.operators.verdict import label_counts
from logsift.session import cut_lineage, lookup
from logsift.sources.files import read_csv, write_csv
from logsift.sources.hits import dotted_csv_schema, from_dotted, to_dotted

CSV_NUMERIC = ("tpl_len", "var_cnt", "tpl_complexity", "hour_raw", "msg_len", "word_count",
               "cluster_size", "tpl_count")
CSV_BOOLEAN = ("is_dynamic", "has_numbers")
CSV_CATEGORICAL = {"device_id": "device_code", "source_file": "source_code"}


CODES = {f"x_{c}": code for c, code in CSV_CATEGORICAL.items()}


def csv_values(flat: DataFrame) -> DataFrame:
    """Add the coerced features with an ``x_`` prefix."""
    return flat.select("*", *[to_double_or_zero(F.col(c)).alias(f"x_{c}") for c in CSV_NUMERIC],
                       *[to_bool_or_false(F.col(c)).cast("double").alias(f"x_{c}")
                         for c in CSV_BOOLEAN],
                       *[to_category(F.col(c)).alias(f"x_{c}") for c in CSV_CATEGORICAL])


def csv_inputs(values: DataFrame, dictionaries: DataFrame) -> DataFrame:
    """Add ``forest_input`` (8 numerics, 2 booleans, 2 category codes)."""
    df = FE.label_encode(values, CODES, dictionaries)
    cols = [f"x_{c}" for c in (*CSV_NUMERIC, *CSV_BOOLEAN)] + list(CSV_CATEGORICAL.values())
    return df.withColumn("forest_input", F.array(*[F.col(c).cast("double") for c in cols]))


def label_flat_rows(flat: DataFrame, contamination: float = 0.05, trees: int = 100,
                    seed: int = 42) -> tuple[DataFrame, DataFrame]:
    """All input columns plus ``anomaly_label`` (-1 outlier, 1 normal), and the same labels by key alone.

    Only keys and features are written for the fit.  The rows themselves are read once more
    when they get their labels, so their texts are neither shuffled nor kept.
    """
    values = csv_values(flat)
    narrow = cut_lineage(values.select("hit_key", *[c for c in values.columns if c.startswith("x_")]))
    dictionaries = lookup(FE.dense_indexes(narrow, list(CODES)))
    inputs = cut_lineage(csv_inputs(narrow, dictionaries).select("hit_key", "forest_input"))
    model = fit_isolation_forest(inputs, trees=trees, seed=seed)
    cutoff = outlier_cutoff(inputs, model, contamination=contamination)
    rows, keys = (label_outliers(df, model, cutoff, label_out="anomaly_label")
                  for df in (csv_inputs(values, dictionaries), inputs))
    return rows.select(*flat.columns, "anomaly_label"), keys.select("hit_key", "anomaly_label")


@dataclass
class CsvDetectResult:
    output_path: str
    label_counts: list[tuple[int, int]]


def detect_from_csv(spark: SparkSession, csv_path: str, output_path: str,
                    contamination: float = 0.05) -> CsvDetectResult:
    """Read the export, label every row, write it back as CSV and count labels."""
    flat = from_dotted(read_csv(spark, csv_path, dotted_csv_schema()))
    labelled, labels = label_flat_rows(flat, contamination)
    write_csv(to_dotted(labelled), output_path)
    counts = [(r["anomaly_label"], r["n"])
              for r in label_counts(labels, "anomaly_label").collect()]
    return CsvDetectResult(output_path, counts)


def read_labelled_csv(spark: SparkSession, path: str) -> DataFrame:
    schema = T.StructType([*dotted_csv_schema().fields,
                           T.StructField("anomaly_label", T.IntegerType())])
    return from_dotted(read_csv(spark, path, schema))
