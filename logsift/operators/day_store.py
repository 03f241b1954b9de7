"""Tables that hold what is known after each day, so that the next day's run can go on from there.

A table is divided by ``day``.  A run writes the days from the first one that isn't there on, and
replaces them if it is repeated.  A saved day counts as complete.  If a day comes late, those after
it depend on it and are written again, so the run's input must still hold them.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from logsift.streaming.snapshots import is_folder


def read_days(spark: SparkSession, path: str, schema: str) -> DataFrame:
    return spark.read.schema(schema).parquet(path) if is_folder(spark, path) else spark.createDataFrame([], schema)


def first_day_to_add(rows: DataFrame, saved: DataFrame) -> dt.date | None:
    """The first day of ``rows`` that ``saved`` lacks; None if it has them all."""
    return rows.select("day").distinct().join(saved.select("day").distinct(), "day", "left_anti").agg({"day": "min"}).first()[0]


def write_days(rows: DataFrame, path: str, *spread_by: str) -> None:
    """Write whole days; ``spread_by`` names columns that divide a large day over several files."""
    (rows.repartitionByRange("day", *spread_by).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("day").parquet(path))
