"""Comparing Spark results with the same query run by DuckDB."""

from __future__ import annotations

import math
import os

import duckdb
import numpy as np
import pandas as pd

TABLES = ["customer_records", "customer_csv_lines", "model_scores"]


def duck_query(data_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, np.ndarray):
        return [_norm(x) for x in v.tolist()]
    if hasattr(v, "item") and not isinstance(v, (list, tuple)):
        try:
            return _norm(v.item())
        except (ValueError, AttributeError):
            pass
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if hasattr(v, "tolist"):
        return [_norm(x) for x in v.tolist()]
    if isinstance(v, (list, tuple)):
        return [_norm(x) for x in v]
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    return v


def _key(row):
    return tuple((0, "") if v is None else (1, repr(round(v, 6)) if isinstance(v, float) else repr(v))
                 for v in row)


def _close(a, b, rel=1e-9, abs_tol=1e-9):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol)
    if isinstance(a, list) and isinstance(b, list):
        return len(a) == len(b) and all(_close(x, y, rel, abs_tol) for x, y in zip(a, b))
    if type(a) is not type(b) and hasattr(a, "isoformat") and hasattr(b, "isoformat"):
        return str(a)[:10] == str(b)[:10]
    return a == b


def assert_same_rows(spark_df, duck_df: pd.DataFrame, rel: float = 1e-9, abs_tol: float = 1e-9):
    """Same columns, and the same multiset of rows within a float tolerance."""
    cols = spark_df.columns
    assert list(duck_df.columns) == cols, (list(duck_df.columns), cols)
    left = [[_norm(r[c]) for c in cols] for r in spark_df.collect()]
    right = [[_norm(v) for v in row] for row in duck_df.itertuples(index=False, name=None)]
    assert len(left) == len(right), (len(left), len(right))
    left.sort(key=_key)
    right.sort(key=_key)
    for a, b in zip(left, right):
        bad = [(c, x, y) for c, x, y in zip(cols, a, b) if not _close(x, y, rel, abs_tol)]
        assert not bad, (bad, a, b)
