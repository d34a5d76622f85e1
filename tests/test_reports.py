"""The report jobs write side tables holding exactly the rows of the named jobs."""

import tempfile

from gridlens.operators import profiling, ranking, rollups
from gridlens.plans.common import load_prepared
from gridlens.plans.descriptive import descriptive_report

from .frames import assert_frames_match


def test_descriptive_report_side_tables(spark, small_dir):
    prepared = load_prepared(spark, small_dir)
    out = tempfile.mkdtemp(prefix="run-report-", dir="/tmp")
    head = descriptive_report(prepared, out).toPandas()
    kpi = rollups.kpi_summary(prepared).toPandas()
    assert sorted(head["meter_id"]) == sorted(kpi["meter_id"])
    expected = {
        "daily_rollup": rollups.daily_rollup(prepared),
        "hour_of_day_profile": rollups.hour_of_day_profile(prepared),
        "strong_correlations": profiling.strong_correlations(profiling.pairwise_correlations(prepared)),
        "dirtiest_intervals": ranking.dirtiest_intervals(prepared),
    }
    for name, df in expected.items():
        got = spark.read.parquet(f"{out}/{name}").select(*df.columns).toPandas()
        assert_frames_match(got, df.toPandas(), rtol=1e-9)
