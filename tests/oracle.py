"""Compare a Spark result with DuckDB reference SQL over the same Parquet tables."""

from __future__ import annotations

import glob
import math
import os

import duckdb
import pandas as pd
from pyspark.sql.types import DateType


def duckdb_frame(sql: str, data_dir: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(data_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetch_df()


def _norm_value(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6)
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.isoformat()
    if hasattr(v, "isoformat"):
        if getattr(v, "tzinfo", None) is not None:
            v = v.astimezone(__import__("datetime").timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if hasattr(v, "item"):
        return _norm_value(v.item())
    if isinstance(v, bool):
        return int(v)
    return v


def _as_day(v):
    """Render a DATE value as ``YYYY-MM-DD`` whether it arrives as a date or a midnight datetime."""
    v = _norm_value(v)
    return v[:10] if isinstance(v, str) else v


def normalized_rows(pdf: pd.DataFrame, columns: list[str], date_columns: frozenset = frozenset()) -> list[tuple]:
    rows = []
    for rec in pdf[columns].itertuples(index=False, name=None):
        rows.append(tuple((_as_day if c in date_columns else _norm_value)(
            None if (x is pd.NaT or (isinstance(x, float) and math.isnan(x))) else x)
            for c, x in zip(columns, rec)))
    return sorted(rows, key=lambda r: tuple("" if x is None else str(x) for x in r))


def assert_same(spark_df, sql: str, data_dir: str, ordered: bool = False) -> None:
    want_pdf = duckdb_frame(sql, data_dir)
    columns = list(spark_df.columns)
    got_pdf = spark_df.toPandas()
    assert list(want_pdf.columns) == columns, (list(want_pdf.columns), columns)
    dates = frozenset(f.name for f in spark_df.schema.fields if isinstance(f.dataType, DateType))
    got, want = normalized_rows(got_pdf, columns, dates), normalized_rows(want_pdf, columns, dates)
    assert len(got) == len(want), (len(got), len(want))
    bad = [(g, w) for g, w in zip(got, want) if g != w]
    assert not bad, f"{len(bad)} rows differ, first: {bad[:3]}"
