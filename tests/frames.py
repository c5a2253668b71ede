"""Comparing Spark results with expected rows, order-insensitively and with float tolerance."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

import numpy as np
import pandas as pd


def norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, (np.floating,)):
        return None if np.isnan(v) else float(v)
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, np.bool_):
        return bool(v)
    if isinstance(v, Decimal):
        return float(v)
    if isinstance(v, pd.Timestamp):
        if v is pd.NaT:
            return None
        return v.tz_convert(None).to_pydatetime() if v.tzinfo else v.to_pydatetime()
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None) if v.tzinfo is None else v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, dt.date):
        return dt.datetime(v.year, v.month, v.day)
    if isinstance(v, (np.ndarray, list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, norm(x)) for k, x in v.items()))
    if v is pd.NaT or v is pd.NA:
        return None
    if hasattr(v, "asDict"):
        return tuple(norm(x) for x in v)
    return v


def _sort_key(row):
    out = []
    for v in row:
        if isinstance(v, float):
            out.append((1, round(v, 6)))
        elif v is None:
            out.append((0, ""))
        else:
            out.append((2, str(v)))
    return out


def close(a, b, rel=1e-7, abs_=1e-9) -> bool:
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is b
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(close(x, y, rel, abs_) for x, y in zip(a, b))
    return a == b


def rows_of(columns: list[str], rows: list[tuple], cols: list[str]) -> list[tuple]:
    idx = [columns.index(c) for c in cols]
    return sorted((tuple(norm(r[i]) for i in idx) for r in rows), key=_sort_key)


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return list(df.columns), [tuple(r) for r in df.collect()]


def assert_same_rows(actual: tuple[list[str], list[tuple]], expected: tuple[list[str], list[tuple]], rel: float = 1e-7) -> None:
    """Both sides are (column names, rows); rows compare as multisets."""
    cols = list(expected[0])
    assert sorted(actual[0]) == sorted(cols), (actual[0], cols)
    a, e = rows_of(actual[0], actual[1], cols), rows_of(expected[0], expected[1], cols)
    assert len(a) == len(e), f"{len(a)} rows != {len(e)} expected"
    bad = [(x, y) for x, y in zip(a, e) if not close(x, y, rel)]
    assert not bad, f"{len(bad)} rows differ, first: {bad[0]}"
