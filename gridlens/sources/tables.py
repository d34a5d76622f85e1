"""Reading the input tables from a folder of Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Column order of landed readings, as the metering system delivers them.
READING_COLUMNS = [
    "meter_id",
    "raw_ts",
    "kwh",
    "co2_t",
    "kvarh_lag",
    "kvarh_lead",
    "pf_lag",
    "pf_lead",
    "week_status",
    "load_type",
    "nsm",
    "batch_id",
    "received_at",
]

# The six numeric measures of a reading.
MEASURES = ["kwh", "co2_t", "kvarh_lag", "kvarh_lead", "pf_lag", "pf_lead"]


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One table of the folder, e.g. ``interval_readings``, ``meters``, ``sites``."""
    return spark.read.parquet(table_path(data_dir, name))


def interval_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "interval_readings")


def meters(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "meters")


def sites(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "sites")


def csv_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "csv_uploads")


def tariff_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "tariff_bands")
