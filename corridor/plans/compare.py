"""Comparison of two query results as multisets of rows, with a tolerance on doubles.

Used to check a Spark result against reference SQL run on another engine:
row order is free, repeated rows must repeat the same number of times, and
doubles may differ in their last bits because sums run in another order.
"""

from __future__ import annotations

import math

import pandas as pd


def _normal(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return v + 0.0
    if hasattr(v, "item"):
        return _normal(v.item())
    return v


def _sort_key(row):
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif isinstance(v, bool):
            out.append((1, str(v)))
        elif isinstance(v, (int, float)):
            out.append((2, float(f"{float(v):.6g}")))
        else:
            out.append((3, str(v)))
    return out


def same_value(a, b, rel: float = 1e-9, abs_tol: float = 1e-9) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, bool) or isinstance(b, bool):
        return a == b
    if isinstance(a, float) or isinstance(b, float):
        try:
            return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol)
        except (TypeError, ValueError):
            return False
    return a == b


def rows_of(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    return [tuple(_normal(v) for v in r) for r in df[columns].itertuples(index=False, name=None)]


def diff_rows(left: pd.DataFrame, right: pd.DataFrame, rel: float = 1e-9) -> list[str]:
    """Differences between two results, empty when they hold the same rows.

    Columns are compared by name; both sides must have the same set.
    """
    problems = []
    if set(left.columns) != set(right.columns):
        return [f"columns differ: {sorted(left.columns)} vs {sorted(right.columns)}"]
    if len(left) != len(right):
        problems.append(f"row count {len(left)} vs {len(right)}")
    cols = list(left.columns)
    a = sorted(rows_of(left, cols), key=_sort_key)
    b = sorted(rows_of(right, cols), key=_sort_key)
    bad = 0
    for ra, rb in zip(a, b):
        if not all(same_value(x, y, rel) for x, y in zip(ra, rb)):
            bad += 1
            if bad <= 3:
                problems.append(f"row differs: {ra} vs {rb}")
    if bad:
        problems.append(f"{bad} differing rows")
    return problems
