"""Order-insensitive comparison of result tables with a float tolerance."""

from __future__ import annotations

import datetime as dt
import math

import pandas as pd


def _is_float(series: pd.Series) -> bool:
    return pd.api.types.is_float_dtype(series)


def _norm(value):
    if isinstance(value, (list, tuple)) or hasattr(value, "tolist") and not hasattr(value, "item"):
        return [_norm(v) for v in list(value)]
    if hasattr(value, "ndim") and getattr(value, "ndim", 0) == 1:
        return [_norm(v) for v in value.tolist()]
    if value is None or value is pd.NA or value is pd.NaT:
        return None
    if isinstance(value, float) and math.isnan(value):
        return None
    if hasattr(value, "item"):
        value = value.item()
    if isinstance(value, pd.Timestamp):
        value = value.to_pydatetime()
    if isinstance(value, dt.datetime) and value.time() == dt.time(0):
        return value.date()
    return value


def _key(value) -> str:
    v = _norm(value)
    return "\x00" if v is None else str(v)


def assert_same_rows(actual: pd.DataFrame, expected: pd.DataFrame, tol: float = 1e-6) -> None:
    """Same columns, same row count, same rows after sorting on non-float columns."""
    assert list(actual.columns) == list(expected.columns), (list(actual.columns), list(expected.columns))
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    keys = [c for c in expected.columns if not _is_float(expected[c]) and not _is_float(actual[c])]
    if keys:
        a = actual.assign(**{k: actual[k].map(_key) for k in keys}).sort_values(keys, kind="stable")
        e = expected.assign(**{k: expected[k].map(_key) for k in keys}).sort_values(keys, kind="stable")
    else:
        a, e = actual, expected
    a = a.reset_index(drop=True)
    e = e.reset_index(drop=True)
    for c in expected.columns:
        for i, (x, y) in enumerate(zip(a[c], e[c])):
            x, y = _norm(x), _norm(y)
            if x is None or y is None:
                assert x is None and y is None, f"{c} row {i}: {x!r} vs {y!r}\n{a.iloc[i].to_dict()}"
            elif isinstance(y, float) or isinstance(x, float):
                assert abs(float(x) - float(y)) <= tol * max(1.0, abs(float(y))), (
                    f"{c} row {i}: {x!r} vs {y!r}\n{a.iloc[i].to_dict()}"
                )
            else:
                assert str(x) == str(y), f"{c} row {i}: {x!r} vs {y!r}"
