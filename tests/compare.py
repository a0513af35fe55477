"""Compare a Spark result with the same query run in DuckDB over the raw tables."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

from countyflow.sources.tables import RAW_TABLES


def duckdb_result(folder: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    for t in RAW_TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    if hasattr(v, "tolist") and not isinstance(v, (str, bytes)):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return [_norm(x) for x in v]
    return v


def _close(a, b, tol: float) -> bool:
    a, b = _norm(a), _norm(b)
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, list) or isinstance(b, list):
        return isinstance(a, list) and isinstance(b, list) and len(a) == len(b) and all(_close(x, y, tol) for x, y in zip(a, b))
    if isinstance(a, bool) or isinstance(b, bool):
        return bool(a) == bool(b)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=tol)
    return str(a) == str(b)


def assert_same(spark_df, expected: pd.DataFrame, keys: list[str], tol: float = 1e-6, loose: dict[str, float] | None = None):
    """Same columns, same row count and equal values row by row after sorting on ``keys``.

    ``loose`` gives a larger tolerance for named columns (rounded statistics,
    whose last digit can depend on summation order).
    """
    got = spark_df.toPandas()
    assert list(got.columns) == list(expected.columns), (list(got.columns), list(expected.columns))
    assert len(got) == len(expected), (len(got), len(expected))
    got = got.sort_values(keys, na_position="first", kind="mergesort").reset_index(drop=True)
    exp = expected.sort_values(keys, na_position="first", kind="mergesort").reset_index(drop=True)
    loose = loose or {}
    bad = []
    for c in got.columns:
        t = loose.get(c, tol)
        for i, (a, b) in enumerate(zip(got[c], exp[c])):
            if not _close(a, b, t):
                bad.append((c, i, a, b, {k: got[k][i] for k in keys}))
                break
    assert not bad, bad[:10]
