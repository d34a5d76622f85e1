"""Comparison of result frames with a tolerance on floating-point columns."""

import math

import numpy as np
import pandas as pd


def _norm(df: pd.DataFrame) -> pd.DataFrame:
    df = df.copy()
    for c in df.columns:
        if str(df[c].dtype).startswith("datetime64"):
            if getattr(df[c].dt, "tz", None) is not None:
                df[c] = df[c].dt.tz_localize(None)
            df[c] = df[c].astype("datetime64[us]").astype(str)
        elif df[c].dtype == object:
            df[c] = df[c].map(lambda v: None if v is None or (isinstance(v, float) and math.isnan(v)) else str(v))
    return df


def assert_frames_match(actual: pd.DataFrame, expected: pd.DataFrame, rtol: float = 1e-7, atol: float = 1e-12):
    a, b = _norm(actual), _norm(expected)
    assert list(a.columns) == list(b.columns), (list(a.columns), list(b.columns))
    assert len(a) == len(b), (len(a), len(b))
    floats = [
        c for c in a.columns
        if pd.api.types.is_float_dtype(a[c]) or pd.api.types.is_float_dtype(b[c])
    ]
    keys = [c for c in a.columns if c not in floats]
    for df in (a, b):
        for c in floats:
            df["_k_" + c] = pd.to_numeric(df[c], errors="coerce").astype(float).round(6)
    order = keys + ["_k_" + c for c in floats]
    a = a.sort_values(order, na_position="first").reset_index(drop=True)
    b = b.sort_values(order, na_position="first").reset_index(drop=True)
    for c in floats:
        x = pd.to_numeric(a[c], errors="coerce").astype(float).to_numpy()
        y = pd.to_numeric(b[c], errors="coerce").astype(float).to_numpy()
        ok = np.isclose(x, y, rtol=rtol, atol=atol) | (np.isnan(x) & np.isnan(y))
        assert ok.all(), (c, x[~ok][:5], y[~ok][:5])
    for c in keys:
        xs = a[c].astype(str).where(a[c].notna(), None)
        ys = b[c].astype(str).where(b[c].notna(), None)
        same = (xs == ys) | (xs.isna() & ys.isna())
        assert same.all(), (c, list(xs[~same][:5]), list(ys[~same][:5]))
