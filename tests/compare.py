"""Comparing a Spark result with a reference result row by row."""

from __future__ import annotations

import datetime as dt
import math

import pandas as pd


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if v is pd.NaT:
        return None
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        return v.item()
    return v


def _same(a, b, rel: float, abs_: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        try:
            fa, fb = float(a), float(b)
        except (TypeError, ValueError):
            return False
        if math.isinf(fa) or math.isinf(fb):
            return fa == fb
        return abs(fa - fb) <= max(abs_, rel * max(abs(fa), abs(fb)))
    for x, y in ((a, b), (b, a)):
        if type(x) is dt.date and isinstance(y, dt.datetime):
            return y == dt.datetime(x.year, x.month, x.day)
    if hasattr(a, "isoformat") and hasattr(b, "isoformat"):
        return str(a)[:19] == str(b)[:19] and a == b
    return a == b


def assert_frames_match(spark_pdf: pd.DataFrame, ref_pdf: pd.DataFrame, key: list[str], rel: float = 1e-9, abs_: float = 1e-9):
    """Same columns, same keys and equal values (doubles within tolerance, nulls equal)."""
    assert list(spark_pdf.columns) == list(ref_pdf.columns), (list(spark_pdf.columns), list(ref_pdf.columns))
    assert len(spark_pdf) == len(ref_pdf), (len(spark_pdf), len(ref_pdf))
    if key:
        left = spark_pdf.sort_values(key, kind="mergesort").reset_index(drop=True)
        right = ref_pdf.sort_values(key, kind="mergesort").reset_index(drop=True)
    else:
        left, right = spark_pdf.reset_index(drop=True), ref_pdf.reset_index(drop=True)
    bad = []
    for col in left.columns:
        for i, (a, b) in enumerate(zip(left[col].tolist(), right[col].tolist())):
            a, b = _norm(a), _norm(b)
            if not _same(a, b, rel, abs_):
                bad.append((col, i, [_norm(left[k][i]) for k in key], a, b))
                if len(bad) > 8:
                    break
    assert not bad, f"{len(bad)} mismatches, first: {bad[:8]}"


def spark_rows(df) -> pd.DataFrame:
    rows = df.collect()
    return pd.DataFrame([r.asDict() for r in rows], columns=df.columns)
