"""Compare a job's result with rows from another engine, tolerant of float noise.

Used by the test suite to check jobs against their reference SQL: both sides
become pandas frames, rows are put in one canonical order, and values are
compared exactly except for doubles (relative and absolute tolerance) and
timestamps (compared as UTC instants).
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd


def _norm_value(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.to_datetime64()
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        return pd.Timestamp(v).tz_convert("UTC").tz_localize(None).to_datetime64()
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_norm_value(x) for x in v)
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, (np.floating,)):
        return float(v)
    if isinstance(v, (np.bool_,)):
        return bool(v)
    return v


def _sort_key(row, digits: int):
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif isinstance(v, float):
            out.append((1, round(v, digits)))
        elif isinstance(v, (int, bool)):
            out.append((1, float(v)))
        else:
            out.append((2, str(v)))
    return out


def _close(a, b, rtol: float, atol: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        try:
            return math.isclose(float(a), float(b), rel_tol=rtol, abs_tol=atol)
        except (TypeError, ValueError):
            return False
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rtol, atol) for x, y in zip(a, b))
    if isinstance(a, np.datetime64) or isinstance(b, np.datetime64):
        return pd.Timestamp(a) == pd.Timestamp(b)
    return a == b


def compare_rows(
    got: pd.DataFrame, want: pd.DataFrame, *, rtol: float = 1e-7, atol: float = 1e-9, digits: int = 5
) -> list[str]:
    """Differences between two result frames (empty when they match as multisets)."""
    problems = []
    if list(got.columns) != list(want.columns):
        problems.append(f"columns differ: {list(got.columns)} != {list(want.columns)}")
        common = [c for c in want.columns if c in got.columns]
        got, want = got[common], want[common]
    if len(got) != len(want):
        problems.append(f"row counts differ: {len(got)} != {len(want)}")
        return problems
    g = [tuple(_norm_value(v) for v in r) for r in got.itertuples(index=False, name=None)]
    w = [tuple(_norm_value(v) for v in r) for r in want.itertuples(index=False, name=None)]
    g.sort(key=lambda r: _sort_key(r, digits))
    w.sort(key=lambda r: _sort_key(r, digits))
    bad = 0
    for a, b in zip(g, w):
        if not all(_close(x, y, rtol, atol) for x, y in zip(a, b)):
            bad += 1
            if bad <= 3:
                problems.append(f"row differs: {a} != {b}")
    if bad:
        problems.append(f"{bad} rows differ")
    return problems
