"""Uploaded files as plants of their own, gaps filled from them, and the shared merged table."""

import datetime as dt

import pandas as pd
import pytest

from gridlens.operators.backfill import backfill_from_uploads, with_backfill
from gridlens.operators.prepare import prepare_readings
from gridlens.operators.rollups import daily_rollup, kpi_summary
from gridlens.plans.common import load_current, load_filled, load_prepared
from gridlens.plans.uploads import prepare_uploads, run_ingest_csv_uploads, upload_report
from gridlens.sources import tables, uploads
from gridlens.sources.readings import current_readings

from .frames import assert_frames_match
from .readings_fixtures import RAW_SCHEMA, raw_rows

HEADER = "date,Usage_kWh,CO2(tCO2),Lagging_Current_Power_Factor"


def _files(spark, contents):
    """Made-up uploads, one per text, each an hour later than the one before."""
    rows = [(i, "M1", f"f{i}.csv", dt.datetime(2024, 1, 1, i), None, c) for i, c in enumerate(contents)]
    return spark.createDataFrame(
        rows, "upload_id long, meter_id string, file_name string, uploaded_at timestamp, date_format string, content string"
    )


def test_upload_report_figures_by_hand(spark, tmp_path):
    plain = f"{HEADER}\n2024-01-05 00:00:00,10,1,90\n2024-01-05 00:30:00,30,3,80\n2024-01-06 00:00:00,5,1,70\n"
    same_time = f"{HEADER},WeekStatus\n2024-01-05 00:00,4,1,0.9,\n2024-01-05 00:00,6,1,0.9,Weekend\n"
    files = _files(spark, [plain, same_time, "date,Usage_kWh\n2024-01-05 00:00,1\n", plain, HEADER])
    got = upload_report(files, str(tmp_path)).toPandas().set_index("upload_id").sort_index()
    assert list(got.index) == [0, 1, 3]
    assert got.loc[0].equals(got.loc[3])
    assert got.loc[0, ["n_rows", "interval_h", "total_kwh", "weekday_avg_kwh", "weekend_avg_kwh"]].tolist() == [3, 0.5, 45, 20, 5]
    assert got.loc[0, "avg_pf"] == pytest.approx(0.8)
    # Equal times count twice and leave the default interval; the supplied week status holds.
    assert got.loc[1, ["n_rows", "interval_h", "weekend_avg_kwh"]].tolist() == [2, 0.25, 6]
    assert pd.isna(got.loc[1, "weekday_avg_kwh"])
    assert [r["status"] for r in spark.read.parquet(f"{tmp_path}/rejected").collect()] == ["missing_co2"]
    assert spark.read.parquet(f"{tmp_path}/daily_rollup").count() == 5


def test_preparation_without_keys_treats_all_rows_as_one_plant(spark, small_dir):
    files = tables.csv_uploads(spark, small_dir).limit(1)
    per_upload = kpi_summary(prepare_uploads(files), ["upload_id"]).drop("upload_id").toPandas()
    rows = uploads.ingest_csv_uploads(files).drop("meter_id", "upload_id")
    assert_frames_match(kpi_summary(prepare_readings(rows, keys=()), []).toPandas(), per_upload)


def test_backfill_fills_only_undelivered_days(spark):
    line = "\n2024-01-{} 00:00:00,{},1,90"
    files = _files(spark, [HEADER + line.format("05", 1) + line.format("06", 2), HEADER + line.format("06", 3) + line.format("06", 4)])
    current = spark.sql("select 'M1' meter_id, timestamp_ntz'2024-01-05 12:00:00' ts, 7D kwh, 1L batch_id")
    filled = backfill_from_uploads(current, uploads.ingest_csv_uploads(files), files)
    assert [(r["kwh"], r["upload_id"], r["line_no"]) for r in filled.collect()] == [(4.0, 1, 2)]
    both = with_backfill(current, filled).orderBy("ts").collect()
    assert [(r["kwh"], r["batch_id"], r["upload_id"]) for r in both] == [(7.0, 1, None), (4.0, None, 1)]


def test_merged_table_is_shared_until_files_change(spark, small_dir, tmp_path):
    raw = tables.interval_readings(spark, small_dir)
    path = f"{tmp_path}/interval_readings.parquet"
    first = raw.where("batch_id % 2 = 0")
    first.write.parquet(path)
    merged = load_current(spark, str(tmp_path))
    assert load_current(spark, str(tmp_path)).inputFiles() == merged.inputFiles()
    assert merged.exceptAll(current_readings(first)).isEmpty()
    raw.where("batch_id % 2 = 1").write.mode("append").parquet(path)
    after = load_current(spark, str(tmp_path))
    assert after.exceptAll(current_readings(raw)).isEmpty() and after.count() == current_readings(raw).count()


def test_ingest_lands_new_uploads_and_rollups_take_in_filled_days(spark, tmp_path):
    line = "\n2024-01-{} 00:00:00,{},1,90"
    files = _files(spark, [HEADER + line.format("05", 1) + line.format("06", 2) + "\nnever,1,1,90", "date,Usage_kWh\n2024-01-05 00:00,1\n"])
    table = f"{tmp_path}/csv_uploads.parquet"
    files.where("false").write.parquet(table)
    assert run_ingest_csv_uploads(spark, str(tmp_path)).count() == 0
    files.coalesce(1).write.mode("append").parquet(table)
    rows = run_ingest_csv_uploads(spark, str(tmp_path))
    assert sorted((r["upload_id"], r["line_no"], r["kwh"]) for r in rows.collect()) == [(0, 1, 1.0), (0, 2, 2.0)]
    kept = rows.inputFiles()[0].split("/rows/")[0]
    assert spark.read.parquet(f"{kept}/quarantine").count() == 1
    assert [r["status"] for r in spark.read.parquet(f"{kept}/rejected").collect()] == ["missing_co2"]
    assert run_ingest_csv_uploads(spark, str(tmp_path)).inputFiles() == rows.inputFiles()

    raw = spark.createDataFrame(raw_rows([("2024-01-05 10:00:00", 7.0, 0.1, 0.0, 0.0, 0.9, 0.9, None)]), RAW_SCHEMA)
    raw.write.parquet(f"{tmp_path}/interval_readings.parquet")
    assert load_filled(spark, str(tmp_path)).count() == 1
    days = lambda **how: sorted((str(r["ds"]), r["kwh"]) for r in daily_rollup(load_prepared(spark, str(tmp_path), **how)).collect())
    assert days() == [("2024-01-05", 7.0)]
    assert days(fill_from_uploads=True) == [("2024-01-05", 7.0), ("2024-01-06", 2.0)]
