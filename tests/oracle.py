"""Compare a Spark result with the same query answered by DuckDB."""

from __future__ import annotations

import glob
import math
import os

import duckdb
import pandas as pd


def duckdb_answer(tables_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(tables_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchdf()


def _norm(v):
    if v is None or v is pd.NaT:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return v
    if hasattr(v, "isoformat"):
        return str(v)[:10] if len(str(v)) >= 10 else str(v)
    if isinstance(v, (int,)):
        return v
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    return v


def _rows(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    out = []
    for rec in df[columns].itertuples(index=False, name=None):
        out.append(tuple(_norm(v) for v in rec))
    return out


def _key(row):
    return tuple((v is None, str(type(v).__name__) if v is None else "", v if v is not None else 0)
                 if not isinstance(v, float) else (v is None, "", round(v, 6)) for v in row)


def assert_same(spark_df, expected: pd.DataFrame, rel: float = 1e-9, abs_tol: float = 1e-9) -> None:
    """Same column names, same multiset of rows (floats compared with tolerance)."""
    got = spark_df.toPandas()
    assert list(got.columns) == list(expected.columns), (list(got.columns), list(expected.columns))
    cols = list(got.columns)
    g = sorted(_rows(got, cols), key=lambda r: tuple(str(x) if not isinstance(x, float) else f"{x:.6f}" for x in r))
    e = sorted(_rows(expected, cols), key=lambda r: tuple(str(x) if not isinstance(x, float) else f"{x:.6f}" for x in r))
    assert len(g) == len(e), f"row count {len(g)} != {len(e)}"
    for rg, re_ in zip(g, e):
        for name, a, b in zip(cols, rg, re_):
            if isinstance(a, float) or isinstance(b, float):
                if a is None or b is None:
                    assert a is None and b is None, (name, rg, re_)
                else:
                    assert math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol), (name, rg, re_)
            else:
                assert a == b or str(a) == str(b), (name, rg, re_)
