"""The shared table of merged readings: deliveries, stops and odd values."""

import datetime as dt
import tempfile

import pytest
from pyspark.sql import DataFrameWriter

from gridlens.operators.rollups import daily_rollup
from gridlens.plans import descriptive
from gridlens.plans.common import load_current, load_prepared
from gridlens.plans.incremental import run_incremental_meter_refresh
from gridlens.sources.current_table import CurrentTable
from gridlens.sources.readings import current_readings
from gridlens.streaming.readings import run_stream_daily_rollup

from .frames import assert_frames_match
from .readings_fixtures import ARRIVAL, RAW_SCHEMA, raw_rows


def _delivery(spark, times, batch_id, kwh=1.0, meter="M1"):
    rows = [(t, kwh, 0.01, 3.0, 0.0, 0.9, 0.8, "Light_Load") for t in times]
    received = ARRIVAL + dt.timedelta(days=batch_id)
    return spark.createDataFrame(raw_rows(rows, meter, batch_id, received), RAW_SCHEMA)


@pytest.fixture
def folder():
    return tempfile.mkdtemp(prefix="run-current-", dir="/tmp")


def _land(delivery, folder):
    delivery.coalesce(1).write.mode("append").parquet(f"{folder}/interval_readings.parquet")


def test_delivery_rewrites_only_its_periods(spark, folder):
    first = _delivery(spark, ["2024-01-05 10:00:00", "2024-02-05 10:00:00", "no time"], 1)
    second = _delivery(spark, ["2024-02-05 10:00:00", "2024-03-05 10:00:00", "none"], 2, kwh=2.0)
    landed, table = f"{folder}/interval_readings.parquet", CurrentTable(spark, f"{folder}/table")
    _land(first, folder)
    before = set(table.refresh(landed).inputFiles())
    assert table.superseded(0).isEmpty()
    _land(second, folder)
    after = table.refresh(landed)
    assert after.exceptAll(current_readings(first.unionByName(second))).isEmpty() and after.count() == 3
    kept = before & set(after.inputFiles())
    assert len(kept) == 1 and "2024-01" in kept.pop()
    assert table.quarantine().count() == 2
    assert set(table.refresh(landed).inputFiles()) == set(after.inputFiles())
    assert ["2024-02" in r["path"] for r in table.superseded(0).collect()] == [True]
    assert table.superseded(24).isEmpty()


def test_changed_files_are_merged_anew(spark, folder):
    landed, table = f"{folder}/interval_readings.parquet", CurrentTable(spark, f"{folder}/table")
    _land(_delivery(spark, ["2024-01-05 10:00:00"], 1), folder)
    table.refresh(landed)
    other = _delivery(spark, ["2024-05-05 10:00:00"], 1)
    other.write.mode("overwrite").parquet(landed)
    assert table.refresh(landed).exceptAll(current_readings(other)).isEmpty()
    other.where("false").write.mode("overwrite").parquet(landed)
    assert table.refresh(landed).count() == 0
    _land(other, folder)
    assert table.refresh(landed).count() == 1


class Stopped(Exception):
    pass


def test_refresh_stopped_at_any_write_is_repeated(spark, folder, monkeypatch):
    first = _delivery(spark, ["2024-01-05 10:00:00"], 1)
    second = _delivery(spark, ["2024-01-05 10:00:00", "2024-01-06 10:00:00"], 2, kwh=2.0)
    landed, table = f"{folder}/interval_readings.parquet", CurrentTable(spark, f"{folder}/table")
    _land(first, folder)
    table.refresh(landed)
    _land(second, folder)
    write = DataFrameWriter.parquet
    for stop_at in ("quarantine", "rows", "versions"):

        def stopping(self, path, *args, **kwargs):
            if path.endswith(f"/{stop_at}"):
                raise Stopped
            write(self, path, *args, **kwargs)

        monkeypatch.setattr(DataFrameWriter, "parquet", stopping)
        with pytest.raises(Stopped):
            table.refresh(landed)
        monkeypatch.setattr(DataFrameWriter, "parquet", write)
        assert [r["kwh"] for r in table.rows().collect()] == [1.0]
    assert sorted(r["kwh"] for r in table.refresh(landed).collect()) == [2.0, 2.0]


def test_white_space_and_empty_meters(spark, folder):
    _land(_delivery(spark, ["\t2024-01-05 10:00:00\r\n", " 2024-01-05 11:00:00"], 1, meter=""), folder)
    _land(_delivery(spark, ["2024-01-05 10:00:00"], 1, meter="~"), folder)
    assert load_current(spark, folder).count() == 3
    prepared = descriptive.run_prepare_readings(spark, folder)
    assert_frames_match(prepared.toPandas(), load_prepared(spark, folder).toPandas())
    assert sorted(r["meter_id"] for r in prepared.collect()) == ["", "", "~"]


@pytest.mark.parametrize("job", [run_incremental_meter_refresh, run_stream_daily_rollup])
def test_upkeep_goes_on_where_it_stopped(spark, folder, job):
    _land(_delivery(spark, ["2024-01-05 10:00:00"], 1), folder)
    assert job(spark, f"{folder}/").count() == 1
    _land(_delivery(spark, ["2024-01-05 10:00:00", "2024-01-06 10:00:00"], 2, kwh=5.0), folder)
    found = job(spark, f"{folder}/")
    assert_frames_match(found.toPandas(), daily_rollup(load_prepared(spark, folder)).toPandas())
