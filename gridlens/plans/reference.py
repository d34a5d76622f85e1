"""Reference SQL (DuckDB dialect) stating what each job returns, used to test the jobs.

Each file in ``sql/`` is named for what it computes and reads the input tables under
their own names (``interval_readings``, ``meters``, ``sites``).  Files may read
``current_readings`` and ``prepare_readings``, which ``reference_sql`` supplies as common
table expressions from their own files.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).parent / "sql"

# Job name -> the reference file stating its result (jobs that maintain a table
# incrementally or by streaming must end with the table their batch job computes).
REFERENCE_FILES = {
    "current_readings": "current_readings",
    "prepare_readings": "prepare_readings",
    "interval_check": "interval_check",
    "pf_basis": "pf_basis",
    "reading_quality": "reading_quality",
    "daily_coverage": "daily_coverage",
    "kpi_summary": "kpi_summary",
    "daily_rollup": "daily_rollup",
    "daily_revisions": "daily_revisions",
    "monthly_rollup": "monthly_rollup",
    "peak_demand": "peak_demand",
    "hour_of_day_profile": "hour_of_day_profile",
    "load_type_benchmark": "load_type_benchmark",
    "reactive_ratio": "reactive_ratio",
    "intensity_by_hour": "intensity_by_hour",
    "intensity_by_weekday": "intensity_by_weekday",
    "recommend_pf_target": "recommend_pf_target",
    "extreme_days": "extreme_days",
    "extreme_hours": "extreme_hours",
    "pairwise_correlations": "pairwise_correlations",
    "strong_correlations": "strong_correlations",
    "classify_columns": "classify_columns",
    "numeric_summary": "numeric_summary",
    "density_histogram": "density_histogram",
    "box_summary": "box_summary",
    "constant_columns": "constant_columns",
    "dirtiest_intervals": "dirtiest_intervals",
    "fleet_dirtiest_intervals": "fleet_dirtiest_intervals",
    "daily_series": "daily_series",
    "forecast_features": "forecast_features",
    "next_day_features": "next_day_features",
    "holdout_split": "holdout_split",
    "standardization_stats": "standardization_stats",
    "incremental_meter_refresh": "daily_rollup",
    "stream_current_readings": "current_readings",
    "stream_daily_rollup": "daily_rollup",
    "stream_meter_kpis": "kpi_summary",
}


def _read(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text().strip().rstrip(";")


def reference_sql(job: str) -> str:
    """Self-contained DuckDB SQL for ``job`` over the input tables."""
    name = REFERENCE_FILES[job]
    body = _read(name)
    if name == "current_readings":
        return body
    ctes = f"WITH current_readings AS (\n{_read('current_readings')}\n)"
    if name != "prepare_readings":
        ctes += f",\nprepare_readings AS (\n{_read('prepare_readings')}\n)"
    return f"{ctes}\nSELECT * FROM (\n{body}\n) reference"
