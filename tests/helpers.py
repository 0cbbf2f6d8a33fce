"""Comparison of a Spark result with the same query run in DuckDB."""

from __future__ import annotations

import datetime as dt
import math

import pandas as pd

from tests.conftest import duck


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return v
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime):
        v = v.replace(tzinfo=None)
        # DuckDB dates arrive in pandas as midnight timestamps.
        return v.date() if v.time() == dt.time(0) else v
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def _sort_key(row):
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif isinstance(v, float):
            out.append((1, f"{v:.4g}"))
        else:
            out.append((1, str(v)))
    return out


def rows_of(pdf: pd.DataFrame) -> list[tuple]:
    rows = [tuple(_norm(v) for v in r) for r in pdf.itertuples(index=False, name=None)]
    return sorted(rows, key=_sort_key)


def _close(a, b, rel=1e-5):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        try:
            return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=1e-6)
        except (TypeError, ValueError):
            return False
    return a == b


def assert_same_rows(spark_df, sql: str, root: str, columns: list[str] | None = None):
    """The Spark result and the DuckDB result hold the same multiset of rows."""
    got = spark_df.toPandas()
    want = duck(root).execute(sql).df()
    if columns is None:
        columns = list(got.columns)
    assert list(got.columns) == columns, (list(got.columns), columns)
    want = want[columns] if set(columns) <= set(want.columns) else want
    g, w = rows_of(got), rows_of(want)
    assert len(g) == len(w), f"row counts differ: spark {len(g)} vs duckdb {len(w)}"
    bad = [(a, b) for a, b in zip(g, w) if not all(_close(x, y) for x, y in zip(a, b))]
    assert not bad, f"{len(bad)} rows differ, first: {bad[:3]}"
