"""Upload ingest and validation against a plain-Python parse of the same files."""

import csv
import datetime as dt
import math
import re

import pandas as pd
import pytest

from gridlens.sources import tables
from gridlens.sources.uploads import ingest_csv_uploads, upload_validation

TIME = ["date", "Date", "DATE", "timestamp", "Timestamp", "time", "Time"]
ENERGY = ["Usage_kWh", "kWh", "kwh", "Usage", "energy_kWh", "Energy_kWh", "Energy"]
CO2 = ["CO2(tCO2)", "co2_t", "CO2_t", "CO2", "tCO2", "CO2 (t)"]
OPTIONAL = {
    "Lagging_Current_Reactive.Power_kVarh": "kvarh_lag",
    "Leading_Current_Reactive_Power_kVarh": "kvarh_lead",
    "Lagging_Current_Power_Factor": "pf_lag",
    "Leading_Current_Power_Factor": "pf_lead",
    "WeekStatus": "week_status",
    "Load_Type": "load_type",
}
NUMBER = re.compile(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?")


def _pattern(java: str) -> str:
    for a, b in (("yyyy", "%Y"), ("MM", "%m"), ("dd", "%d"), ("HH", "%H"), ("mm", "%M"), ("ss", "%S")):
        java = java.replace(a, b)
    return java


def _time(text, fmt):
    pats = [_pattern(fmt)] if fmt else ["%Y-%m-%d %H:%M:%S", "%Y-%m-%d %H:%M"]
    for p in pats:
        try:
            return dt.datetime.strptime(text, p)
        except ValueError:
            pass
    return None


def _number(text):
    t = text.strip()
    if not NUMBER.fullmatch(t):
        return None
    v = float(t)
    return v if math.isfinite(v) else None


def parse(upload_id, meter_id, fmt, content):
    lines = [ln[:-1] if ln.endswith("\r") else ln for ln in content.split("\n")]
    header = next(csv.reader([lines[0]]))
    def pick(names):
        return next((n for n in names if n in header), None)

    roles = {"time": pick(TIME), "kwh": pick(ENERGY), "co2": pick(CO2)}
    status = next((f"missing_{r}" for r in ("time", "kwh", "co2") if roles[r] is None), "ok")
    mapped = sum(1 for v in roles.values() if v) + sum(1 for n in OPTIONAL if n in header)
    rows, n_lines = [], 0
    for i, line in enumerate(lines[1:], start=1):
        if not line.strip():
            continue
        n_lines += 1
        if status != "ok":
            continue
        f = next(csv.reader([line]))
        get = lambda name: f[header.index(name)] if name in header and header.index(name) < len(f) else None
        ts = _time(get(roles["time"]).strip(), fmt) if get(roles["time"]) is not None else None
        if ts is None:
            continue
        row = {"upload_id": upload_id, "line_no": i, "meter_id": meter_id, "ts": ts,
               "kwh": _number(get(roles["kwh"]) or ""), "co2_t": _number(get(roles["co2"]) or "")}
        for name, out in OPTIONAL.items():
            v = get(name)
            if out in ("week_status", "load_type"):
                row[out] = v if v else None
            else:
                row[out] = _number(v) if v is not None else None
        rows.append(row)
    check = {"upload_id": upload_id, "status": status, "time_col": roles["time"], "kwh_col": roles["kwh"],
             "co2_col": roles["co2"], "n_lines": n_lines, "n_kept": len(rows),
             "n_bad_time": n_lines - len(rows) if status == "ok" else 0, "extra_cols": len(header) - mapped}
    return rows, check


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_uploads_match_plain_parse(spark, request, which):
    data_dir = request.getfixturevalue(which)
    up = tables.csv_uploads(spark, data_dir)
    rows, checks = [], []
    for r in up.select("upload_id", "meter_id", "date_format", "content").toLocalIterator():
        got_rows, got_check = parse(r["upload_id"], r["meter_id"], r["date_format"], r["content"])
        rows += got_rows
        checks.append(got_check)
    exp = pd.DataFrame(rows).sort_values(["upload_id", "line_no"]).reset_index(drop=True)
    got = ingest_csv_uploads(up).toPandas().sort_values(["upload_id", "line_no"]).reset_index(drop=True)
    assert len(got) == len(exp)
    for c in exp.columns:
        a, b = got[c], exp[c]
        if c == "ts":
            assert (pd.to_datetime(a) == pd.to_datetime(b)).all()
        elif c in ("week_status", "load_type", "meter_id"):
            assert ((a == b) | (a.isna() & b.isna())).all(), c
        else:
            assert ((a == b) | (a.isna() & b.isna())).all(), c
    v = upload_validation(up).toPandas().set_index("upload_id")
    for chk in checks:
        row = v.loc[chk["upload_id"]]
        for k, val in chk.items():
            if k != "upload_id":
                assert (row[k] == val) or (row[k] is None and val is None), (chk["upload_id"], k, row[k], val)
