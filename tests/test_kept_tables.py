"""Tables that the jobs keep: written once, replaced only where they changed, and complete
after a run that stopped half-way."""

import datetime as dt
import pathlib
import shutil
import tempfile

import pytest

from gridlens.operators.features import forecast_features
from gridlens.operators.forecast import recursive_forecast
from gridlens.operators.prepare import prepare_readings
from gridlens.operators.rollups import daily_rollup, kpi_summary
from gridlens.plans import common
from gridlens.plans.common import update_daily
from gridlens.sources.readings import current_readings
from gridlens.sources.store import ReadingStore, apply_batches

from .frames import assert_frames_match
from .readings_fixtures import RAW_SCHEMA, raw_rows

DAILY = "meter_id string, ds date, kwh double, co2_t double, avg_pf double, avg_ci double"


def _day(n):
    return dt.date(2024, 3, n)


def test_only_large_days_are_spread_over_files(spark, monkeypatch):
    rows = [(site, f"M{m:02}", _day(d), dt.datetime(2024, 3, d)) for site in ("A", None) for m in range(40) for d in (1, 2)]
    rows += [("A", "M00", _day(3), dt.datetime(2024, 3, 3))]
    table = spark.createDataFrame(rows, "site_code string, meter_id string, ds date, ts timestamp_ntz")
    base = tempfile.mkdtemp(prefix="run-days-", dir="/tmp")
    common.write_partitioned(table, f"{base}/small", "site_code")
    assert len(spark.read.parquet(f"{base}/small").inputFiles()) == 5

    monkeypatch.setattr(common, "ROWS_A_FILE", 10)
    common.write_partitioned(table, f"{base}/large", "site_code")
    written = spark.read.schema(table.schema).parquet(f"{base}/large")
    files = written.inputFiles()
    assert len([f for f in files if "ds=2024-03-03" in f]) == 1
    assert all(len([f for f in files if f"site_code={site}/ds=2024-03-01" in f]) > 1 for site in ("A", "__HIVE_DEFAULT_PARTITION__"))
    assert sorted(map(tuple, written.select(*table.columns).collect()), key=str) == sorted(rows, key=str)


def test_days_on_a_disk_are_single_files(spark):
    """No checksum files, each of which would cost a process; days that come in several
    batches, and names that folders can't have, are written whole."""
    meters = ["a/b=1%", "é: {x}", "~", "", "M 1"]
    rows = [(m, _day(d), dt.datetime(2024, 3, d, h), float(h), None) for m in meters for d in (1, 2) for h in range(7)]
    table = spark.createDataFrame(rows, "meter_id string, ds date, ts timestamp_ntz, kwh double, load_type string")
    path = tempfile.mkdtemp(prefix="run-days-", dir="/tmp") + "/table"
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "3")
    try:
        common.write_partitioned(table, path, "meter_id")
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    files = [f for f in pathlib.Path(path).rglob("*") if f.is_file()]
    assert len(files) == len({f.parent for f in files}) == 10
    written = spark.read.schema(table.schema).parquet(path).select(common._own_value("meter_id"), *table.columns[1:])
    assert sorted(map(tuple, written.collect()), key=str) == sorted(rows, key=str)


def test_only_changed_days_are_replaced(spark):
    path = tempfile.mkdtemp(prefix="run-daily-", dir="/tmp") + "/daily"
    rows = [("A", _day(1), 1.0, 0.1, 0.9, None), ("B", _day(1), 2.0, 0.1, 0.9, 0.5), ("A", _day(2), 3.0, 0.0, None, None)]
    first = update_daily(spark.createDataFrame(rows, DAILY), path)
    assert sorted(map(tuple, first.collect()), key=str) == sorted(rows, key=str)
    before = set(first.inputFiles())

    rows[2] = ("A", _day(2), 3.0, 0.0, 0.8, None)
    rows.append(("A", _day(3), 4.0, 0.0, 0.8, None))
    second = update_daily(spark.createDataFrame(rows, DAILY), path)
    assert sorted(map(tuple, second.collect()), key=str) == sorted(rows, key=str)
    assert {f for f in before if "ds=2024-03-01" in f} == before & set(second.inputFiles())
    assert set(update_daily(spark.createDataFrame(rows, DAILY), path).inputFiles()) == set(second.inputFiles())

    left = update_daily(spark.createDataFrame(rows[:2], DAILY), path)
    assert sorted(map(tuple, left.collect()), key=str) == sorted(rows[:2], key=str)


class Stopped(Exception):
    pass


def test_refresh_stopped_at_any_write_is_completed_by_the_next(spark, monkeypatch):
    """The second batch changes the scale of the power factor, so days it doesn't touch
    change as well."""
    old = [(f"2024-01-0{d} 10:00:00", 40.0, 0.01, 30.0, 0.0, 0.9, 0.8, "Light_Load") for d in (1, 2, 3)]
    new = [("2024-01-04 10:00:00", 50.0, 0.01, 30.0, 0.0, 90.0, 80.0, "Light_Load"), ("no time", 1.0, 1.0, 0.0, 0.0, 1.0, 1.0, None)]
    one = spark.createDataFrame(raw_rows(old), RAW_SCHEMA)
    both = one.unionByName(spark.createDataFrame(raw_rows(new, batch_id=2), RAW_SCHEMA))
    prepared = prepare_readings(current_readings(both))
    daily, kpis = daily_rollup(prepared).toPandas(), kpi_summary(prepared).toPandas()

    base = tempfile.mkdtemp(prefix="run-stopped-", dir="/tmp")
    apply_batches(spark, ReadingStore(f"{base}/0", n_buckets=2), one)
    write = ReadingStore._overwrite
    names = ["current", "day_stats", "kpis", "daily", "profiles"]
    for i, stop_at in enumerate(names, start=1):
        shutil.copytree(f"{base}/0", f"{base}/{i}")
        store = ReadingStore(f"{base}/{i}", n_buckets=2)

        def stopping(self, df, name, partition_by):
            if name == stop_at:
                raise Stopped(name)
            write(self, df, name, partition_by)

        monkeypatch.setattr(ReadingStore, "_overwrite", stopping)
        with pytest.raises(Stopped):
            apply_batches(spark, store, both)
        monkeypatch.setattr(ReadingStore, "_overwrite", write)
        assert apply_batches(spark, store, both)["batches"] == 1
        assert_frames_match(store.daily(spark).toPandas(), daily)
        assert_frames_match(store.kpis(spark).toPandas(), kpis)
        assert store.read(spark, "quarantine").count() == 1
