"""Comparing a Spark result with a DuckDB reference query over the same Parquet tables."""

from __future__ import annotations

import datetime
import glob
import math
import os

import duckdb
import numpy as np
import pandas as pd


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for path in glob.glob(os.path.join(folder, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    if isinstance(v, np.generic):
        v = v.item()
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_norm(x) for x in (v.tolist() if isinstance(v, np.ndarray) else v))
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        if math.isfinite(v) and v.is_integer():
            return int(v)
        return round(v, 9)
    if isinstance(v, datetime.date):  # also the days that pandas holds as timestamps
        v = pd.Timestamp(v)
    if isinstance(v, pd.Timestamp):
        return str(v.tz_localize(None) if v.tzinfo else v)
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    return str(v) if not isinstance(v, (int, bool)) else v


def rows(frame: pd.DataFrame, columns: list[str]) -> list[tuple]:
    return sorted((tuple(_norm(x) for x in r) for r in frame[columns].itertuples(index=False)), key=repr)


def assert_same(spark_df, con, sql: str) -> int:
    """Spark rows equal the reference rows as multisets; returns the row count.

    Inside arrays NaN and null differ.
    """
    got = spark_df.toPandas()
    want = con.execute(sql).df()
    columns = list(got.columns)
    for name, kind in spark_df.dtypes:
        if kind != "double":  # pandas turns the nulls of a whole-number column into NaN
            for frame in (got, want):
                frame[name] = frame[name].astype(object).where(frame[name].notna(), None)
    assert sorted(columns) == sorted(want.columns), (columns, list(want.columns))
    a, b = rows(got, columns), rows(want, columns)
    assert len(a) == len(b), (len(a), len(b))
    assert a == b
    return len(a)
