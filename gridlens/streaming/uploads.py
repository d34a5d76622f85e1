"""Structured Streaming ingest of uploaded CSV files.

Each micro-batch of new uploads is parsed and written with dynamic partition overwrite
keyed by ``upload_id``: parsed rows to ``rows``, per-upload checks to ``validation``,
unusable uploads to ``rejected`` and unparseable lines to ``quarantine``.  A replayed
micro-batch rewrites the same partitions, and the query's checkpoint makes each upload
file be consumed once across restarts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from gridlens.session import folder_path, materialize
from gridlens.sources import tables
from gridlens.sources.uploads import UPLOAD_ROW_COLUMNS, UPLOAD_ROW_SCHEMA, parsed_upload_lines, upload_validation


def _write(df: DataFrame, path: str) -> None:
    df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("upload_id").parquet(path)


def ingest_upload_batch(batch: DataFrame, out_dir: str) -> None:
    """Parses one batch of uploads and writes rows, validation, rejects and quarantine."""
    batch = batch.checkpoint(eager=True)
    base = out_dir.rstrip("/")
    lines = materialize(parsed_upload_lines(batch), "upload-lines")
    validation = upload_validation(batch, lines).checkpoint(eager=True)
    _write(validation.filter(F.col("status") != "ok"), f"{base}/rejected")
    _write(lines.where("ts is not null").select(*UPLOAD_ROW_COLUMNS), f"{base}/rows")
    _write(lines.where("ts is null").select("upload_id", "line_no", "meter_id", "raw_line"), f"{base}/quarantine")
    # Last, as an upload listed here counts as landed.
    _write(validation, f"{base}/validation")


def landed_rows(spark: SparkSession, out_dir: str) -> DataFrame:
    """The reading rows of all uploads written to ``out_dir``."""
    return spark.read.schema(UPLOAD_ROW_SCHEMA).parquet(f"{out_dir.rstrip('/')}/rows").select(*UPLOAD_ROW_COLUMNS)


def start_upload_stream(
    spark: SparkSession,
    source_dir: str,
    out_dir: str,
    checkpoint: str,
    file_glob: str = "*.parquet",
    available_now: bool = True,
) -> StreamingQuery:
    """Starts a stream of the upload files matching ``file_glob`` in ``source_dir`` into
    ``out_dir``."""
    schema = spark.read.option("pathGlobFilter", file_glob).parquet(source_dir).schema
    stream = spark.readStream.schema(schema).option("pathGlobFilter", file_glob).parquet(source_dir)
    writer = stream.writeStream.foreachBatch(lambda b, _: ingest_upload_batch(b, out_dir)).option(
        "checkpointLocation", checkpoint
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def run_stream_upload_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Streams the uploads of a folder that have arrived since the last run, and returns the
    reading rows of all."""
    root = folder_path(spark, "stream-uploads", data_dir)
    # Written as a pattern, the path may be that of a single file as well as a folder.
    q = start_upload_stream(spark, tables.table_path(data_dir, "{csv_uploads}"), f"{root}/out", f"{root}/checkpoint")
    q.awaitTermination()
    return landed_rows(spark, f"{root}/out")
