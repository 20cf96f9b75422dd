"""Comparison helpers: Spark results against DuckDB over the same Parquet tables."""

import datetime
import glob
import math
import os

import duckdb
import pandas as pd


def duck(folder: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    for path in glob.glob(os.path.join(folder, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.sql(sql).df()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if isinstance(v, datetime.date) and not isinstance(v, datetime.datetime):
        return datetime.datetime(v.year, v.month, v.day)
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def _sort_key(row):
    return tuple((x is None, round(x, 4) if isinstance(x, float) else str(x)) for x in row)


def rows_of(pdf: pd.DataFrame, columns):
    pdf = pdf[list(columns)].astype(object).where(pdf[list(columns)].notna(), None)
    return sorted((tuple(_norm(v) for v in r) for r in pdf.itertuples(index=False, name=None)), key=_sort_key)


def _close(a, b, rel):
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is None and b is None
        return math.isclose(a, b, rel_tol=rel, abs_tol=rel)
    return a == b


def assert_same(spark_df, duck_df, columns=None, rel=1e-7):
    """Same multiset of rows; floats equal within a relative tolerance."""
    columns = columns or list(spark_df.columns)
    left = rows_of(spark_df.toPandas(), columns)
    right = rows_of(duck_df, columns)
    assert len(left) == len(right), f"row count {len(left)} != {len(right)}"
    diffs = [(a, b) for a, b in zip(left, right)
             if len(a) != len(b) or not all(_close(x, y, rel) for x, y in zip(a, b))]
    assert not diffs, f"{len(diffs)} differing rows, first: {diffs[:3]}"
