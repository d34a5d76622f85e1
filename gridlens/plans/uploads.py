"""Jobs over uploaded meter CSV exports."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlens.operators import profiling, ranking, rollups
from gridlens.operators.prepare import prepare_readings
from gridlens.plans.common import load_filled
from gridlens.plans.whatif import whatif_figures
from gridlens.session import folder_path, materialize, work_path
from gridlens.sources import tables, uploads
from gridlens.streaming.uploads import ingest_upload_batch, landed_rows


def run_ingest_csv_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed reading rows of every uploaded CSV.  Uploads not seen before are landed first:
    rows, checks, rejected files and unusable lines are kept for ``data_dir``."""
    files = tables.csv_uploads(spark, data_dir)
    kept = folder_path(spark, "uploads", data_dir)
    land_uploads(spark, files, kept)
    return landed_rows(spark, kept).join(files.select("upload_id"), "upload_id", "left_semi")


def run_upload_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per upload: resolved header columns, status and line counts."""
    return uploads.upload_validation(tables.csv_uploads(spark, data_dir))


def run_infer_upload_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per upload and header column: the inferred type."""
    return uploads.infer_upload_schema(tables.csv_uploads(spark, data_dir))


def land_uploads(spark: SparkSession, new_uploads: DataFrame, out_dir: str) -> int:
    """Parses uploads not yet landed under ``out_dir`` and writes their rows (partitioned
    by upload), validation rows, rejected uploads and quarantined lines.  Uploads already
    present in the validation table are skipped, so a rerun after a stop neither loses nor
    repeats an upload.  Returns the number of uploads landed."""
    first = False
    try:
        done = spark.read.parquet(f"{out_dir.rstrip('/')}/validation").select("upload_id")
        new_uploads = new_uploads.join(done, "upload_id", "left_anti")
    except AnalysisException:
        first = True  # even without uploads the tables are written
    todo = new_uploads.checkpoint(eager=True)
    n = todo.count()
    if n or first:
        ingest_upload_batch(todo, out_dir)
    return n


UPLOAD = ("upload_id",)


def prepare_uploads(new_uploads: DataFrame) -> DataFrame:
    """Prepared readings of uploaded files, each a plant of its own.  Repeated lines count;
    files without a week status column get it from the date."""
    lines = uploads.parsed_upload_lines(new_uploads).where("ts is not null")
    weekend = F.when(F.weekday("ts") >= 5, "Weekend").otherwise("Weekday")
    rows = lines.withColumn("week_status", F.when(F.col("has_week_status"), F.col("week_status")).otherwise(weekend))
    return prepare_readings(materialize(rows, "upload-rows"), keys=UPLOAD, keep=("line_no",))


def upload_report(new_uploads: DataFrame, out_dir: str | None = None) -> DataFrame:
    """Per uploaded file with readings: headline figures, mean energy on weekdays and at
    weekends, power factor targets and what-if savings.

    With ``out_dir``, also writes the daily, hourly, load type, correlation and dirtiest
    interval tables of every upload, and the rejected files with the reason.
    """
    prepared = materialize(prepare_uploads(new_uploads), "prepared-uploads")
    if out_dir is not None:
        side = {
            "rejected": uploads.upload_validation(uploads.rejected_uploads(new_uploads)),
            "daily_rollup": rollups.daily_rollup(prepared, UPLOAD),
            "hour_of_day_profile": rollups.hour_of_day_profile(prepared, UPLOAD),
            "load_type_benchmark": rollups.load_type_benchmark(prepared, UPLOAD),
            "pairwise_correlations": profiling.pairwise_correlations(prepared, keys=UPLOAD),
            "dirtiest_intervals": ranking.dirtiest_intervals(prepared, keys=UPLOAD),
        }
        for name, table in side.items():
            table.write.mode("overwrite").parquet(f"{out_dir.rstrip('/')}/{name}")
    mean_on = lambda status: F.avg(F.when(F.col("week_status") == status, F.col("kwh")))
    week = prepared.groupBy("upload_id").agg(
        F.min("meter_id").alias("meter_id"),
        mean_on("Weekday").alias("weekday_avg_kwh"),
        mean_on("Weekend").alias("weekend_avg_kwh"),
    )
    figures = rollups.kpi_summary(prepared, UPLOAD).join(week, "upload_id")
    return figures.join(whatif_figures(prepared, UPLOAD, tie=("ts", "line_no")), "upload_id").select(
        "upload_id", "meter_id", "n_rows", "interval_h", "period_start", "period_end", "total_kwh", "total_co2_t",
        "avg_pf", "avg_ci", "weekday_avg_kwh", "weekend_avg_kwh", "advised_target", "whatif_target", "kvarh_reduction",
        "loss_reduction_pct", "kwh_saved", "co2_saved_t", "co2_shift_saved_t", "co2_shift_saved_pct", "money_saved",
    )


def run_upload_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """From each uploaded CSV to its headline and what-if figures; side tables go to a fresh
    folder under the session's checkpoint folder."""
    return upload_report(tables.csv_uploads(spark, data_dir), work_path(spark, "uploads"))


def run_backfill_from_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings of undelivered days taken from uploads.  They are derived anew from the
    current readings, so a day that is delivered later drops out by itself.  The analytics
    take them in on request, see ``load_prepared``."""
    return load_filled(spark, data_dir)
