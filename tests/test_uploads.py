"""Parsing of uploaded CSV files.  File contents are made up for the tests."""

import datetime as dt

import pytest

from gridlens.sources import uploads as upload_ops
from gridlens.sources.uploads import (
    infer_upload_schema, ingest_csv_uploads, parsed_upload_lines, rejected_uploads, upload_validation,
)

SCHEMA = "upload_id bigint, meter_id string, file_name string, uploaded_at timestamp, date_format string, content string"
AT = dt.datetime(2024, 5, 1, tzinfo=dt.timezone.utc)

FILES = [
    # ISO times, CRLF endings, a quoted remark with commas, junk values, a second energy alias.
    (1, "M1", None,
     'date,kWh,kwh,CO2(tCO2),Lagging_Current_Power_Factor,WeekStatus,Remarks\r\n'
     '2024-01-05 10:00:00,1.5,1500,0.001,85.5,Weekday,"valve, pump, fan"\r\n'
     '2024-01-05 10:15,n/a,0,"1,204.50",#DIV/0!,Weekday,\r\n'
     'not a time,2,2,0.002,80,Weekday,\r\n'
     '\r\n'),
    # Day-first times declared in the upload; aliases for every required column.
    (2, "M2", "dd/MM/yyyy HH:mm",
     'Timestamp,Energy,CO2 (t),Load_Type\n13/01/2018 00:15,4,0.003,Light_Load\n01/02/2018 00:30,-,0.004,\n'),
    # Day-first times not declared: no line parses.
    (3, "M3", None, 'time,Usage,co2_t\n13/01/2018 00:15,4,0.003\n'),
    # No CO2 column.
    (4, "M4", None, 'date,Usage_kWh,NSM\n2024-01-01 00:00:00,3,0\n'),
]


@pytest.fixture(scope="module")
def uploads(spark):
    return spark.createDataFrame([(u, m, f"{m}.csv", AT, fmt, c) for u, m, fmt, c in FILES], SCHEMA)


def test_rows(uploads):
    rows = {(r["upload_id"], r["line_no"]): r for r in ingest_csv_uploads(uploads).collect()}
    assert set(rows) == {(1, 1), (1, 2), (2, 1), (2, 2)}
    r = rows[(1, 1)]
    assert r["ts"] == dt.datetime(2024, 1, 5, 10, 0)
    assert r["kwh"] == 1.5 and r["co2_t"] == 0.001 and r["pf_lag"] == 85.5 and r["week_status"] == "Weekday"
    r = rows[(1, 2)]
    assert r["ts"] == dt.datetime(2024, 1, 5, 10, 15)
    assert r["kwh"] is None and r["co2_t"] is None and r["pf_lag"] is None
    assert rows[(2, 1)]["ts"] == dt.datetime(2018, 1, 13, 0, 15)
    assert rows[(2, 2)]["ts"] == dt.datetime(2018, 2, 1, 0, 30) and rows[(2, 2)]["kwh"] is None
    assert rows[(2, 1)]["load_type"] == "Light_Load" and rows[(2, 2)]["load_type"] is None


def test_validation(uploads):
    v = {r["upload_id"]: r for r in upload_validation(uploads).collect()}
    assert (v[1]["time_col"], v[1]["kwh_col"], v[1]["co2_col"], v[1]["status"]) == ("date", "kWh", "CO2(tCO2)", "ok")
    assert (v[1]["n_lines"], v[1]["n_kept"], v[1]["n_bad_time"], v[1]["extra_cols"]) == (3, 2, 1, 2)
    assert (v[2]["status"], v[2]["n_kept"]) == ("ok", 2)
    assert (v[3]["status"], v[3]["n_kept"], v[3]["n_bad_time"]) == ("ok", 0, 1)
    assert (v[4]["status"], v[4]["co2_col"], v[4]["n_kept"], v[4]["n_bad_time"]) == ("missing_co2", None, 0, 0)


def test_only_rejected_uploads_are_split_again(uploads, monkeypatch):
    expected = sorted(upload_validation(uploads).collect())
    parsed, split, read = parsed_upload_lines(uploads), upload_ops.upload_lines, []

    def counted(resolved):
        read.extend(r["upload_id"] for r in resolved.select("upload_id").collect())
        return split(resolved)

    monkeypatch.setattr(upload_ops, "upload_lines", counted)
    assert sorted(upload_validation(uploads, parsed).collect()) == expected
    assert read == [4]
    assert [r["upload_id"] for r in rejected_uploads(uploads).collect()] == [4]


def test_schema_inference(uploads):
    s = {(r["upload_id"], r["column_name"]): r for r in infer_upload_schema(uploads).collect()}
    assert s[(4, "NSM")]["inferred_type"] == "int64"
    assert s[(4, "Usage_kWh")]["inferred_type"] == "int64"
    assert s[(1, "kWh")]["inferred_type"] == "float64"
    assert s[(1, "CO2(tCO2)")]["inferred_type"] == "object"
    assert s[(1, "date")]["role"] == "time" and s[(1, "kwh")]["role"] == "pass_through"


def test_read_csv_files(spark):
    import os
    import tempfile

    folder = tempfile.mkdtemp(prefix="run-csv-", dir="/tmp")
    # Made-up exports of two meters.
    with open(os.path.join(folder, "MA_2024.csv"), "w") as f:
        f.write("Date,Usage,tCO2\n2024-03-01 00:00:00,5,0.004\n2024-03-01 00:15:00,6,0.005\n")
    with open(os.path.join(folder, "MB.csv"), "w") as f:
        f.write("time,Energy_kWh,CO2_t,Load_Type\n2024-03-02 10:00,7,0.006,Light_Load\n")
    from gridlens.sources.uploads import read_meter_csv

    rows = sorted((r["meter_id"], r["ts"], r["kwh"]) for r in read_meter_csv(spark, folder).collect())
    assert rows == [
        ("MA", dt.datetime(2024, 3, 1, 0, 0), 5.0),
        ("MA", dt.datetime(2024, 3, 1, 0, 15), 6.0),
        ("MB", dt.datetime(2024, 3, 2, 10, 0), 7.0),
    ]


def test_large_files_are_read_in_pieces(spark, tmp_path):
    """Made-up files with different headers, cut into pieces of a few lines."""
    from gridlens.sources.uploads import csv_files_as_uploads, ingest_csv_uploads, read_meter_csv

    day = dt.datetime(2024, 3, 1)
    for name, header, end in (("MA_1", "Date,Usage,tCO2,Load_Type", "\n"), ("MB", "time,CO2_t,Energy_kWh", "\r\n"), ("MC", "time,kWh", "\n")):
        lines = [f"{day + dt.timedelta(hours=i)},{i},{i / 8},{'x' * (i % 30)}" for i in range(300)]
        lines[7], lines[90] = "", "never,1,2,3"
        (tmp_path / f"{name}.csv").write_bytes(end.join([header, *lines]).encode())
    (tmp_path / "MD.csv").write_text("")
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        spark.conf.set("spark.sql.files.maxPartitionBytes", "700b")
        spark.conf.set("spark.sql.files.openCostInBytes", "0b")
        assert spark.read.text(str(tmp_path)).rdd.getNumPartitions() > 10
        rows = sorted(map(tuple, read_meter_csv(spark, str(tmp_path)).collect()))
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
        spark.conf.unset("spark.sql.files.openCostInBytes")
    assert len(rows) == 2 * 298
    assert rows == sorted(map(tuple, ingest_csv_uploads(csv_files_as_uploads(spark, str(tmp_path))).collect()))


def test_landing_is_idempotent(spark, uploads):
    import tempfile

    from gridlens.plans.uploads import land_uploads

    out = tempfile.mkdtemp(prefix="run-landing-", dir="/tmp")
    assert land_uploads(spark, uploads.filter("upload_id <= 2"), out) == 2
    assert land_uploads(spark, uploads, out) == 2
    assert land_uploads(spark, uploads, out) == 0
    rows = spark.read.parquet(f"{out}/rows")
    assert rows.count() == ingest_csv_uploads(uploads).count()
    assert {r["upload_id"] for r in spark.read.parquet(f"{out}/rejected").collect()} == {4}


def test_normalize_parse_and_coerce(spark):
    import os
    import tempfile

    from gridlens.sources.uploads import coerce_measures, normalize_columns, parse_timestamps

    folder = tempfile.mkdtemp(prefix="run-csv-", dir="/tmp")
    # Made-up export with two energy aliases (kWh and kwh) and junk values.
    with open(os.path.join(folder, "m.csv"), "w") as f:
        f.write("Time,kWh,kwh,CO2,Load_Type\n2024-03-01 00:00,5,5000,0.004,Light_Load\nbad,6,6000,n/a,\n")
    raw = spark.read.csv(folder, header=True)
    df = coerce_measures(parse_timestamps(normalize_columns(raw)))
    rows = df.collect()
    assert len(rows) == 1
    r = rows[0]
    assert (r["kwh"], r["co2_t"], r["load_type"], r["kwh_extra"]) == (5.0, 0.004, "Light_Load", "5000")
    assert r["ts"] == dt.datetime(2024, 3, 1, 0, 0) and r["pf_lag"] is None
    with pytest.raises(ValueError):
        normalize_columns(spark.createDataFrame([("x", 1.0)], "date string, Usage double"))
