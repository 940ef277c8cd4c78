"""Comparison of a Spark result with a DuckDB result of the same query."""

from __future__ import annotations

import datetime as dt
import math

import pandas as pd


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, digits)
    if isinstance(v, (pd.Timestamp, dt.datetime)):
        return pd.Timestamp(v).to_pydatetime().replace(tzinfo=None)
    if isinstance(v, dt.date):
        return dt.datetime(v.year, v.month, v.day)
    if hasattr(v, "tolist"):
        return _norm(v.tolist(), digits)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, dict):
        return tuple(_norm(x, digits) for x in v.values())
    return v


def rows_of(records, columns, digits):
    out = []
    for r in records:
        out.append(tuple(_norm(r[c], digits) for c in columns))
    return out


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def assert_same_rows(spark_df, duck_con, sql: str, digits: int = 6, rel: float = 1e-9):
    """Spark rows equal DuckDB rows as multisets (columns by Spark's names, doubles rounded)."""
    columns = spark_df.columns
    got = [r.asDict(recursive=True) for r in spark_df.collect()]
    want_df = duck_con.execute(sql).fetchdf()
    assert list(want_df.columns) == columns, (list(want_df.columns), columns)
    want = want_df.astype(object).where(pd.notna(want_df), None).to_dict("records")
    g = sorted(rows_of(got, columns, digits), key=_key)
    w = sorted(rows_of(want, columns, digits), key=_key)
    assert len(g) == len(w), f"row count {len(g)} != {len(w)}"
    bad = [(a, b) for a, b in zip(g, w) if not _close(a, b, rel)]
    assert not bad, f"{len(bad)} differing rows, first: {bad[:3]}"


def _close(a, b, rel):
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel) for x, y in zip(a, b))
    if isinstance(a, float) and isinstance(b, (float, int)):
        return math.isclose(a, b, rel_tol=rel, abs_tol=1e-6)
    if isinstance(b, float) and isinstance(a, int):
        return math.isclose(a, b, rel_tol=rel, abs_tol=1e-6)
    return a == b
