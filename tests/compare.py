"""Comparison of a Spark result with a DuckDB result, order-insensitive."""

from __future__ import annotations

import datetime
import math

import pandas as pd


def _norm(v):
    if v is None:
        return None
    if hasattr(v, "tolist") and not isinstance(v, (float, int, str)):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return [x.item() if hasattr(x, "item") else x for x in v]
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, pd.Timestamp):
        return v.tz_localize(None) if v.tzinfo else v
    if isinstance(v, datetime.datetime):
        return pd.Timestamp(v).tz_localize(None) if v.tzinfo else pd.Timestamp(v)
    if isinstance(v, datetime.date):
        return pd.Timestamp(v)
    if pd.isna(v) if not isinstance(v, (list, tuple)) else False:
        return None
    return v


def rows_of(df: pd.DataFrame, cols: list[str]) -> list[tuple]:
    out = []
    for rec in df[cols].itertuples(index=False, name=None):
        out.append(tuple(_norm(v) for v in rec))
    return out


def _key(row):
    return tuple((0, "") if v is None else (1, str(round(v, 6)) if isinstance(v, float) else str(v))
                 for v in row)


def assert_same_rows(spark_pdf: pd.DataFrame, duck_pdf: pd.DataFrame, cols: list[str],
                     tol: float = 1e-6) -> None:
    a = sorted(rows_of(spark_pdf, cols), key=_key)
    b = sorted(rows_of(duck_pdf, cols), key=_key)
    assert len(a) == len(b), f"row counts differ: {len(a)} vs {len(b)}"
    for ra, rb in zip(a, b):
        for c, va, vb in zip(cols, ra, rb):
            if isinstance(va, float) or isinstance(vb, float):
                assert va is not None and vb is not None or va is vb, (c, ra, rb)
                if va is not None:
                    assert abs(float(va) - float(vb)) <= tol * max(1.0, abs(float(vb))), (c, ra, rb)
            else:
                assert str(va) == str(vb), (c, ra, rb)
