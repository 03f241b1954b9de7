"""Fitted models as Parquet: one row per array, so that any later run can load and compare them."""

from __future__ import annotations

import numpy as np
from pyspark.sql import SparkSession

_SCHEMA = "name string, kind string, shape array<int>, data binary"


def save_arrays(spark: SparkSession, arrays: dict[str, np.ndarray], path: str) -> None:
    """Write ``arrays`` to a new folder ``path``."""
    rows = [(name, np.asarray(a).dtype.str, list(np.shape(a)), bytearray(np.ascontiguousarray(a).tobytes()))
            for name, a in arrays.items()]
    spark.createDataFrame(rows, _SCHEMA).coalesce(1).write.parquet(path)


def load_arrays(spark: SparkSession, path: str) -> dict[str, np.ndarray]:
    return {r.name: np.frombuffer(bytes(r.data), dtype=r.kind).reshape(r["shape"])
            for r in spark.read.schema(_SCHEMA).parquet(path).collect()}
