"""Laws the results must obey, checked on the table copy with nulls and repeated keys."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from gridlens.operators import profiling, rollups, scenarios
from gridlens.plans.common import load_current, load_prepared


@pytest.fixture(scope="module")
def prepared(spark, odd_dir):
    return load_prepared(spark, odd_dir).cache()


def test_prepared_keeps_every_current_row(spark, odd_dir, prepared):
    assert prepared.count() == load_current(spark, odd_dir).count()
    bad = prepared.filter(F.col("pf").isNotNull() & ((F.col("pf") < 0.01) | (F.col("pf") > 0.999)))
    assert bad.count() == 0


def test_daily_totals_add_up_to_kpis(prepared):
    k = {r["meter_id"]: r["total_kwh"] for r in rollups.kpi_summary(prepared).collect()}
    d = rollups.daily_rollup(prepared).groupBy("meter_id").agg(F.sum("kwh").alias("s")).collect()
    for r in d:
        assert r["s"] == pytest.approx(k[r["meter_id"]], rel=1e-9)


def test_correlations_are_symmetric(prepared):
    c = {(r["meter_id"], r["col_a"], r["col_b"]): r["r"] for r in profiling.pairwise_correlations(prepared).collect()}
    for (m, a, b), r in c.items():
        other = c[(m, b, a)]
        assert (r is None and other is None) or r == pytest.approx(other)
        if r is not None:
            assert abs(r) <= 1 + 1e-12
        if a == b and r is not None:
            assert r == pytest.approx(1.0)


def test_sweep_agrees_with_single_targets(prepared):
    # Loss reduction is a share in [0, 100]; it need not rise with the target, since a
    # large interval whose PF sits just below a new target dilutes the share.
    s = scenarios.pf_target_sweep(prepared).toPandas()
    assert len(s) % 20 == 0
    assert ((s["loss_reduction_pct"] >= 0) & (s["loss_reduction_pct"] <= 100)).all()
    single = {r["meter_id"]: r for r in scenarios.pf_correction(prepared, 0.87).collect()}
    for _, r in s[np.isclose(s["target_pf"], 0.87)].iterrows():
        assert r["loss_reduction_pct"] == pytest.approx(single[r["meter_id"]]["loss_reduction_pct"], rel=1e-9)
        assert r["kvarh_reduction"] == pytest.approx(single[r["meter_id"]]["kvarh_reduction"], rel=1e-9)


def test_allocation_stays_within_budget(prepared):
    alloc = scenarios.clean_allocation(prepared).groupBy("meter_id").agg(
        F.sum("used_kwh").alias("used"), F.count(F.lit(1)).alias("n")
    )
    pools = scenarios.intensity_pools(prepared).select("meter_id", (0.1 * F.col("dirty_kwh")).alias("b"))
    for r in alloc.join(pools, "meter_id").collect():
        if r["n"] == 1 and r["used"] == pytest.approx(r["b"]):
            continue
        assert r["used"] <= r["b"] * (1 + 1e-12)


def test_partitioning_does_not_change_results(spark, prepared):
    a = scenarios.load_shift(prepared).orderBy("meter_id").collect()
    old = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "13")
    try:
        b = scenarios.load_shift(prepared.repartition(5)).orderBy("meter_id").collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)
    for x, y in zip(a, b):
        for k, v in x.asDict().items():
            w = y[k]
            if isinstance(v, float) and w is not None:
                assert v == pytest.approx(w, rel=1e-9)
            else:
                assert v == w


def test_keyed_run_equals_pooled_run_of_one_meter(prepared):
    meter = prepared.select("meter_id").first()["meter_id"]
    one = prepared.filter(F.col("meter_id") == meter)
    keyed = scenarios.load_shift(prepared).filter(F.col("meter_id") == meter).drop("meter_id").first().asDict()
    pooled = scenarios.load_shift(one, keys=(), tie=("meter_id", "ts")).first().asDict()
    for k, v in keyed.items():
        if isinstance(v, float) and pooled[k] is not None:
            assert v == pytest.approx(pooled[k], rel=1e-9)
        else:
            assert v == pooled[k]


def test_pf_basis_reproduces_preparation(spark, odd_dir, prepared):
    from gridlens.operators.prepare import pf_basis

    flags = pf_basis(load_current(spark, odd_dir))
    rows = prepared.join(flags, "meter_id")
    kwh, kvarh = F.col("kwh"), F.col("kvarh")
    calc = F.when((kwh > 0) & (kvarh > 0), kwh / F.sqrt(kwh * kwh + kvarh * kvarh))
    pick = F.when(F.col("uses_derived"), F.coalesce(calc, F.col("pf_rep"))).otherwise(F.col("pf_rep"))
    clipped = F.when(pick < 0.01, 0.01).when(pick > 0.999, 0.999).otherwise(pick)
    bad = rows.filter(~F.col("pf").eqNullSafe(clipped))
    assert bad.count() == 0
    scale = rows.filter(F.col("percent_scale") & F.col("pf_lag").isNotNull() & F.col("pf_rep").isNotNull())
    assert scale.filter(F.col("pf_rep") > 1).count() == 0
