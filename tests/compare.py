"""Helpers to compare a Spark result with a DuckDB reference result."""

from __future__ import annotations

import math

import duckdb
import pandas as pd

INPUT_TABLES = ("sheet_lines", "fetches", "books", "store_months", "combined_months", "category_tree")


def duckdb_result(data_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    for t in INPUT_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con.execute(sql).df()


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, (int, float)):
        if isinstance(v, float) and math.isnan(v):
            return None
        return round(float(v), 6)
    if isinstance(v, pd.Timestamp):
        return v.date() if v == v.normalize() else v.to_pydatetime()
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        try:
            return _norm(v.item())
        except (ValueError, AttributeError):
            pass
    return v


def rows_of(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    out = []
    for rec in df[columns].itertuples(index=False, name=None):
        out.append(tuple(_norm(v) for v in rec))
    return out


def _key(row):
    return tuple((v is None, str(type(v)), v if v is not None else 0) for v in row)


def compare(spark_rows: pd.DataFrame, ref_rows: pd.DataFrame, ordered: bool = False,
            rel: float = 1e-9) -> list[str]:
    """Differences between two results (empty when they agree)."""
    cols = list(spark_rows.columns)
    problems = []
    if list(ref_rows.columns) != cols:
        problems.append(f"columns differ: {cols} vs {list(ref_rows.columns)}")
        return problems
    a, b = rows_of(spark_rows, cols), rows_of(ref_rows, cols)
    if len(a) != len(b):
        problems.append(f"row counts differ: {len(a)} vs {len(b)}")
    if not ordered:
        a, b = sorted(a, key=_key), sorted(b, key=_key)
    for ra, rb in zip(a, b):
        for c, x, y in zip(cols, ra, rb):
            if isinstance(x, float) and isinstance(y, float):
                if not math.isclose(x, y, rel_tol=rel, abs_tol=1e-6):
                    problems.append(f"{c}: {x} vs {y} in {ra} / {rb}")
                    break
            elif x != y:
                problems.append(f"{c}: {x!r} vs {y!r} in {ra} / {rb}")
                break
        if len(problems) > 5:
            break
    return problems
