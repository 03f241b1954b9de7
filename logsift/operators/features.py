"""Detector features: coercion, categorical encodings and input vectors.

The forest reads 16 values per hit (9 numeric, 4 boolean, 3 label-encoded
categories); the autoencoder reads the first 8 numerics.  Categories are
encoded with dictionaries built by ``dense_indexes``, so the codes follow the
sorted values and no step collects a dictionary to the driver.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logsift.functions.coerce import (numeric_to_double_or_zero, to_bool_or_false, to_category,
                                      to_double_or_zero)
from logsift.operators.sequences import dense_indexes, dictionary_of
from logsift.session import cut_lineage, lookup

NUMERIC_FEATURES = ("tpl_len", "var_cnt", "tpl_complexity", "hour", "msg_len", "word_count",
                    "cluster_size", "tpl_count", "burst_count")
BOOLEAN_FEATURES = ("is_dynamic", "has_numbers", "burst_flag", "sequence_flag")
CATEGORICAL_FEATURES = ("device_id", "source_file", "extracted_code")
AUTOENCODER_FEATURES = NUMERIC_FEATURES[:8]
ONE_HOT_FEATURES = ("device_id", "source_file")
CODE_COLUMNS = {"device_id": "device_code", "source_file": "source_code",
                "extracted_code": "extracted_code_code"}


def coerce_numeric(df: DataFrame, cols: Sequence[str] = NUMERIC_FEATURES,
                   hour_source: str = "hour_cst") -> DataFrame:
    """Each numeric feature as DOUBLE, missing or unparsable as 0.0.

    ``hour`` is taken from ``hour_source`` (the local hour); text columns
    are parsed as decimal numbers.
    """
    types = dict(df.dtypes)
    out = {}
    for c in cols:
        src = hour_source if c == "hour" else c
        if src not in types:
            out[c] = F.lit(0.0)
        elif types[src] == "string":
            out[c] = to_double_or_zero(F.col(src))
        else:
            out[c] = numeric_to_double_or_zero(F.col(src))
    return df.withColumns(out)


def coerce_boolean(df: DataFrame, cols: Sequence[str] = BOOLEAN_FEATURES) -> DataFrame:
    return df.withColumns({c: to_bool_or_false(F.col(c)) if c in df.columns else F.lit(False)
                           for c in cols})


def coerce_categorical(df: DataFrame, cols: Sequence[str] = CATEGORICAL_FEATURES) -> DataFrame:
    return df.withColumns({c: to_category(F.col(c)) if c in df.columns else F.lit("")
                           for c in cols})


def label_encode(df: DataFrame, codes: Mapping[str, str] = CODE_COLUMNS,
                 dictionaries: DataFrame | None = None) -> DataFrame:
    """Add an integer code per categorical column, in sorted value order.

    ``dictionaries`` are those of ``dense_indexes``, built from ``df`` unless given.
    """
    out = df
    dictionaries = cut_lineage(dense_indexes(df, list(codes))) if dictionaries is None else dictionaries
    for col, code in codes.items():
        out = out.join(lookup(dictionary_of(dictionaries, col, col, code)), col, "left")
    return out


def one_hot_slots(df: DataFrame, key: str = "hit_key",
                  cols: Sequence[str] = ONE_HOT_FEATURES) -> DataFrame:
    """One row per (key, feature): the value, its indicator slot and the width.

    The indicator vector of a feature has ``width`` slots with a single 1 at
    ``slot``; keeping the slot instead of a dense vector keeps rows small when
    a feature has many categories.
    """
    dictionaries = dense_indexes(df, list(cols))
    widths = dictionaries.groupBy("feature").agg(F.count(F.lit(1)).cast("int").alias("width"))
    parts = []
    for col in cols:
        index = dictionary_of(dictionaries, col, "value", "slot").withColumn("feature", F.lit(col))
        rows = (df.select(key, F.col(col).alias("value"))
                  .join(index, "value", "left")
                  .join(widths, "feature", "left"))
        parts.append(rows.select(key, "feature", "value", "slot", "width"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def assemble(df: DataFrame, forest_cols: Sequence[str] | None = None,
             ae_cols: Sequence[str] = AUTOENCODER_FEATURES) -> DataFrame:
    """Add ``forest_input`` and ``ae_input``: arrays of doubles, never NULL."""
    if forest_cols is None:
        forest_cols = [*NUMERIC_FEATURES, *BOOLEAN_FEATURES, *CODE_COLUMNS.values()]

    def as_double(c: str):
        return F.coalesce(F.col(c).cast("double"), F.lit(0.0))

    return df.withColumns({"forest_input": F.array(*[as_double(c) for c in forest_cols]),
                           "ae_input": F.array(*[as_double(c) for c in ae_cols])})
