"""Comparing a Spark result with a DuckDB result as multisets of rows."""

from __future__ import annotations

import datetime as dt
import math

import pandas as pd


def _normalise(df: pd.DataFrame) -> pd.DataFrame:
    out = df.copy()
    for c in out.columns:
        s = out[c]
        if isinstance(s.dtype, pd.DatetimeTZDtype):
            out[c] = s.dt.tz_convert("UTC").dt.tz_localize(None)
        elif s.dtype == object:
            out[c] = s.map(lambda v: bytes(v) if isinstance(v, (bytearray, memoryview)) else v)
    return out


def rows(df: pd.DataFrame) -> list[tuple]:
    df = _normalise(df)
    def key(row):
        return tuple((v is None or (isinstance(v, float) and math.isnan(v)),
                      f"{v:.6g}" if isinstance(v, float) else str(v)) for v in row)
    return sorted((tuple(_scalar(v) for v in r)
                   for r in df.itertuples(index=False, name=None)), key=key)


def _scalar(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if hasattr(v, "item") and not isinstance(v, (bytes, str)):
        try:
            return v.item()
        except (ValueError, AttributeError):
            return v
    return v


def _same(a, b, rel: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=rel)
    if hasattr(a, "to_pydatetime"):
        a = a.to_pydatetime()
    if hasattr(b, "to_pydatetime"):
        b = b.to_pydatetime()
    if isinstance(a, dt.date) != isinstance(b, dt.date) or \
            isinstance(a, dt.datetime) != isinstance(b, dt.datetime):
        a = a.date() if isinstance(a, dt.datetime) else a
        b = b.date() if isinstance(b, dt.datetime) else b
    return a == b


def assert_same_rows(spark_df, duck_rel, rel: float = 1e-9) -> None:
    """Spark DataFrame and DuckDB relation (or a second Spark DataFrame) hold
    the same rows (any order)."""
    left = spark_df.toPandas()
    right = duck_rel.toPandas() if hasattr(duck_rel, "toPandas") else duck_rel.df()
    assert list(left.columns) == list(right.columns), (list(left.columns), list(right.columns))
    a, b = rows(left), rows(right)
    assert len(a) == len(b), f"{len(a)} rows against {len(b)}"
    for x, y in zip(a, b):
        assert all(_same(u, v, rel) for u, v in zip(x, y)), f"{x} != {y}"
