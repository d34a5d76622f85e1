"""Forecast features and protocols on a ramp series, with a fixed 'yhat = lag 7' model
whose results can be computed by hand, and learned models on a seasonal series."""

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from gridlens.operators import features as feat

START = dt.date(2024, 1, 1)


def ramp(spark, n, meter="M1"):
    rows = [(meter, START + dt.timedelta(days=i), float(i + 1)) for i in range(n)]
    return spark.createDataFrame(rows, "meter_id string, ds date, y double")


def test_ramp_features(spark):
    f = feat.forecast_features(ramp(spark, 70)).orderBy("ds").toPandas()
    assert len(f) == 42
    r = f.iloc[0]
    assert r["y"] == 29 and r["lag_1"] == 28 and r["lag_28"] == 1
    assert r["roll_mean_3"] == pytest.approx(27) and r["roll_std_3"] == pytest.approx(1)
    assert r["roll_median_28"] == pytest.approx(14.5)
    assert r["roll_std_28"] == pytest.approx(8.225975, rel=1e-6)
    assert r["same_weekday_last_week"] == r["lag_7"]


def test_next_day_features_match_window_features(spark):
    rng = np.random.default_rng(1)
    rows = [("M1", START + dt.timedelta(days=i), float(v)) for i, v in enumerate(rng.random(60) * 100)]
    series = spark.createDataFrame(rows, "meter_id string, ds date, y double")
    full = feat.forecast_features(series).toPandas().set_index("ds")
    cut = series.filter(F.col("ds") < START + dt.timedelta(days=45))
    nxt = feat.next_day_features(cut).toPandas().iloc[0]
    row = full.loc[nxt["ds"]]
    for c in feat.PREDICTORS:
        assert nxt[c] == pytest.approx(row[c], rel=1e-9, abs=1e-12), c


def seasonal(spark, days=365):
    # Made-up daily energy of three meters: level, weekend dip, yearly wave, noise.
    rng = np.random.default_rng(42)
    rows = []
    for m, level in (("A", 100.0), ("B", 5000.0), ("C", 20.0)):
        for i in range(days):
            d = START + dt.timedelta(days=i)
            v = level * (1 + 0.3 * np.sin(2 * np.pi * i / 365.25)) * (0.6 if d.weekday() >= 5 else 1.0)
            rows.append((m, d, float(v * (1 + rng.normal(0, 0.03)))))
    return spark.createDataFrame(rows, "meter_id string, ds date, y double")


def test_feature_families_compose(spark):
    s = ramp(spark, 40)
    parts = feat.with_fourier(feat.with_day_features(feat.with_last_week(feat.with_rolling_median(
        feat.with_rolling_std(feat.with_rolling_mean(feat.with_lags(s)))))))
    whole = feat.forecast_features(s)
    a = parts.dropna().orderBy("ds").select(*whole.columns).toPandas()
    b = whole.orderBy("ds").toPandas()
    assert a.shape == b.shape
    assert np.allclose(a[feat.PREDICTORS].to_numpy(dtype=float), b[feat.PREDICTORS].to_numpy(dtype=float))
