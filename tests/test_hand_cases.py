"""Hand-computed cases on a five-reading meter (values worked out on paper)."""

import pytest
from pyspark.sql import functions as F

from gridlens.operators import ranking, rollups, scenarios
from gridlens.operators.forecast import forecast_accuracy
from gridlens.operators.prepare import prepare_readings
from gridlens.sources.readings import current_readings

from .readings_fixtures import tiny_raw


@pytest.fixture(scope="module")
def tiny(spark):
    return prepare_readings(current_readings(tiny_raw(spark))).orderBy("ts").cache()


def col(df, name):
    return [r[name] for r in df.orderBy("ts").select(name).collect()]


def approx(values, expected, tol=1e-9):
    assert len(values) == len(expected)
    for v, e in zip(values, expected):
        if e is None:
            assert v is None
        else:
            assert v == pytest.approx(e, rel=tol, abs=1e-15)


def test_derived_columns(tiny):
    assert tiny.count() == 5
    approx(col(tiny, "interval_h"), [0.25] * 5)
    approx(col(tiny, "kvarh"), [30, 40, 0, 60, 90])
    approx(col(tiny, "kw"), [160, 120, 0, 320, 480])
    approx(col(tiny, "ci"), [1e-4, 2e-4, None, 3e-4, 5e-4])
    approx(col(tiny, "pf"), [0.8, 0.6, None, 0.999, 0.8])
    approx(col(tiny, "kva"), [200, 200, None, 320 / 0.999, 600])
    approx(col(tiny, "weekday"), [4, 4, 5, 5, 5])


def test_saturated_pf_switches_to_energies(spark):
    prepared = prepare_readings(current_readings(tiny_raw(spark).withColumn("pf_lead", F.lit(100.0))))
    approx(col(prepared, "pf"), [0.8, 0.6, 0.999, 0.8, 0.8])


def test_headline_and_daily(tiny):
    k = rollups.kpi_summary(tiny).first()
    assert k["n_rows"] == 5
    assert k["total_kwh"] == pytest.approx(270)
    assert k["total_co2_t"] == pytest.approx(0.094)
    assert k["avg_pf"] == pytest.approx(0.79975)
    assert k["avg_ci"] == pytest.approx(2.75e-4)
    d = {r["ds"].isoformat(): r for r in rollups.daily_rollup(tiny).collect()}
    assert d["2024-01-05"]["kwh"] == pytest.approx(70)
    assert d["2024-01-05"]["avg_pf"] == pytest.approx(0.7)
    assert d["2024-01-05"]["avg_ci"] == pytest.approx(1.5e-4)
    assert d["2024-01-06"]["co2_t"] == pytest.approx(0.084)
    assert d["2024-01-06"]["avg_pf"] == pytest.approx(0.8995)
    assert rollups.reactive_ratio(tiny).first()["ratio"] == pytest.approx(220 / 270)


def test_dirtiest_interval_threshold(tiny):
    rows = ranking.dirtiest_intervals(tiny).collect()
    assert [r["ci"] for r in rows] == [pytest.approx(5e-4)]


def test_pf_correction_and_savings(tiny):
    c = scenarios.pf_correction(tiny, 0.8).first()
    assert c["kvarh_reduction"] == pytest.approx(17.5)
    assert c["loss_reduction_pct"] == pytest.approx(43.75)
    s = scenarios.pf_savings(tiny, target_pf=0.8).first()
    assert s["kwh_saved"] == pytest.approx(2.3625)
    assert s["co2_saved_t"] == pytest.approx(6.496875e-4)


def test_pools(tiny):
    p = scenarios.intensity_pools(tiny).first()
    assert p["clean_threshold"] == pytest.approx(1.6e-4)
    assert p["dirty_threshold"] == pytest.approx(3.8e-4)
    assert p["n_dirty"] == 1 and p["dirty_kwh"] == pytest.approx(120)


@pytest.mark.parametrize(
    "shift,budget,used,clean_ci,saved,n_used",
    [(0.1, 12, 12, 1e-4, 0.0048, 1), (0.5, 60, 40, 1e-4, 0.024, 1), (0.0, 0, 0, 0.0, 0.0, 1)],
)
def test_load_shift(tiny, shift, budget, used, clean_ci, saved, n_used):
    r = scenarios.load_shift(tiny, shift_pct=shift).first()
    assert r["shifted_kwh"] == pytest.approx(budget)
    assert r["used_kwh"] == pytest.approx(used)
    assert r["clean_ci"] == pytest.approx(clean_ci, abs=1e-15)
    assert r["co2_saved_t"] == pytest.approx(saved, abs=1e-15)
    assert r["n_clean_used"] == n_used
    assert r["money_saved"] == pytest.approx(budget * 8.0)


def test_load_shift_ignores_clean_quantile(tiny):
    a = scenarios.load_shift(tiny, clean_q=0.05).first().asDict()
    b = scenarios.load_shift(tiny, clean_q=0.5).first().asDict()
    assert a == b


def test_accuracy_metrics(spark):
    rows = [(100.0, 110.0), (0.0, 10.0), (50.0, 40.0), (0.0, 0.0), (70.0, None), (20.0, float("inf"))]
    ev = spark.createDataFrame([("M1", y, yh) for y, yh in rows], "meter_id string, y double, yhat double")
    m = forecast_accuracy(ev).first()
    assert m["n"] == 4
    assert m["rmse"] == pytest.approx(8.660254, rel=1e-6)
    assert m["mape"] == pytest.approx(15)
    assert m["smape"] == pytest.approx(77.248677, rel=1e-6)
    assert m["wape"] == pytest.approx(20)
