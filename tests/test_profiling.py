"""Variance inflation against least squares on the raw rows, and the histogram law."""

import numpy as np
import pandas as pd
import pytest

from gridlens.operators.profiling import COLLINEARITY_COLUMNS, density_histogram, variance_inflation


def _brute_vif(pdf):
    x = pdf[COLLINEARITY_COLUMNS].dropna()
    x = x.loc[:, x.std(ddof=0) > 0]
    out = {}
    for c in x.columns:
        others = [o for o in x.columns if o != c]
        a = np.column_stack([np.ones(len(x))] + [x[o].to_numpy() for o in others])
        y = x[c].to_numpy()
        beta, *_ = np.linalg.lstsq(a, y, rcond=None)
        resid = y - a @ beta
        r2 = 1 - (resid @ resid) / ((y - y.mean()) @ (y - y.mean()))
        out[c] = np.inf if 1 - r2 < 1e-12 else 1 / (1 - r2)
    return out


def test_vif_matches_least_squares(spark):
    rng = np.random.default_rng(3)
    n = 400
    # Made-up readings: kva loosely follows kw, month is constant (left out).
    kw = rng.random(n) * 100
    pdf = pd.DataFrame(
        {
            "meter_id": "M1",
            "kw": kw,
            "kvarh": rng.random(n) * 30 + kw * 0.1,
            "kva": kw * 1.2 + rng.normal(0, 5, n),
            "ci": rng.random(n) * 1e-3,
            "hour": rng.integers(0, 24, n),
            "month": np.full(n, 3),
            "weekday": rng.integers(0, 7, n),
        }
    )
    got = {r["feature"]: r["vif"] for r in variance_inflation(spark.createDataFrame(pdf)).collect()}
    exp = _brute_vif(pdf)
    assert set(got) == set(exp)
    for c, v in exp.items():
        assert got[c] == pytest.approx(v, rel=1e-6)
        assert got[c] >= 1


def test_vif_perfect_collinearity_is_infinite(spark):
    rng = np.random.default_rng(4)
    n = 50
    kw = rng.random(n) * 100
    pdf = pd.DataFrame(
        {
            "meter_id": "M1", "kw": kw, "kvarh": rng.random(n), "kva": 2 * kw, "ci": rng.random(n),
            "hour": rng.integers(0, 24, n), "month": rng.integers(1, 13, n), "weekday": rng.integers(0, 7, n),
        }
    )
    got = {r["feature"]: r["vif"] for r in variance_inflation(spark.createDataFrame(pdf)).collect()}
    assert got["kw"] == float("inf") and got["kva"] == float("inf")


def test_vif_needs_eight_rows(spark):
    pdf = pd.DataFrame(
        {"meter_id": "M1", "kw": np.arange(7.0), "kvarh": np.arange(7.0) ** 2, "kva": np.arange(7.0) ** 0.5,
         "ci": np.arange(7.0) + 1, "hour": np.arange(7), "month": np.arange(7), "weekday": np.arange(7) % 3}
    )
    assert variance_inflation(spark.createDataFrame(pdf)).count() == 0


def test_density_integrates_to_one(spark):
    rng = np.random.default_rng(5)
    pdf = pd.DataFrame({"meter_id": "M1", "kwh": rng.gamma(2, 10, 500)})
    h = density_histogram(spark.createDataFrame(pdf)).toPandas()
    assert len(h) == 50 and h["count"].sum() == 500
    assert ((h["bin_hi"] - h["bin_lo"]) * h["density"]).sum() == pytest.approx(1.0)
    const = density_histogram(spark.createDataFrame(pd.DataFrame({"meter_id": ["M1"] * 3, "kwh": [2.0] * 3})))
    row = const.collect()
    assert len(row) == 1 and row[0]["count"] == 3 and row[0]["density"] is None
