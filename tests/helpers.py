"""Shared helpers: run reference SQL with DuckDB and compare results with Spark's."""

from __future__ import annotations

import decimal
import math
import os

import duckdb
import pandas as pd

TABLES = (
    "sell_out", "store_registry", "product_catalog", "focus_skus", "focus_categories",
    "activation_minimums", "kpi_targets", "workbook_files",
)


def data_dir(scale: str) -> str:
    """Folder of one scale's tables, under the folder named by TEST_DATA_DIR."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duck_query(base_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        path = os.path.join(base_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return float(v)
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.isoformat()
    if hasattr(v, "isoformat"):
        return pd.Timestamp(v).isoformat()
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def rows_of(pdf: pd.DataFrame, columns) -> list[tuple]:
    out = []
    for rec in pdf[list(columns)].itertuples(index=False, name=None):
        out.append(tuple(_norm(x) for x in rec))
    return sorted(out, key=lambda r: tuple((x is None, str(type(x)), x if x is not None else 0) for x in r))


def compare(spark_df, expected: pd.DataFrame, rel_tol: float = 1e-6) -> list[str]:
    """Differences between a Spark result and an expected pandas frame (empty if equal)."""
    got = spark_df.toPandas()
    problems = []
    if list(got.columns) != list(expected.columns):
        problems.append(f"columns differ: {list(got.columns)} vs {list(expected.columns)}")
        return problems
    a, b = rows_of(got, got.columns), rows_of(expected, expected.columns)
    if len(a) != len(b):
        problems.append(f"row count {len(a)} vs {len(b)}")
    for x, y in zip(a, b):
        if x != y and not _close(x, y, rel_tol):
            problems.append(f"first difference: {x} vs {y}")
            break
    return problems


def _close(x, y, tol):
    if len(x) != len(y):
        return False
    for u, v in zip(x, y):
        if u == v:
            continue
        if isinstance(u, (int, float)) and isinstance(v, (int, float)) and not isinstance(u, bool):
            if abs(u - v) <= tol * max(1.0, abs(u), abs(v)):
                continue
        return False
    return True
