"""Structured Streaming upkeep of current readings, the daily rollup and meter KPIs.

Landed reading files are consumed as a file stream; every micro-batch is applied to a
``ReadingStore`` with ``foreachBatch``: merged into the current-readings table (latest
delivery wins, however late it arrives), unparseable rows quarantined, and the daily and
KPI rows of the touched meters and days rewritten.  No watermark is used because no
lateness bound may drop a correction; the state lives in the store's tables, not in the
stream's state store.  Progress is kept in the query's checkpoint folder, so a stopped
query resumes where it left off, and replaying a micro-batch changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from gridlens.session import folder_path
from gridlens.sources import tables
from gridlens.sources.store import ReadingStore, apply_batches


def start_reading_stream(
    spark: SparkSession,
    source_dir: str,
    store: ReadingStore,
    checkpoint: str,
    file_glob: str = "*.parquet",
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Starts a stream from the Parquet reading files matching ``file_glob`` in
    ``source_dir`` (a landing folder, one or more files per delivery) into ``store``.

    ``available_now`` processes what is there and stops (a scheduled run); otherwise
    the query keeps running and picks up new files as they land.
    """
    schema = spark.read.option("pathGlobFilter", file_glob).parquet(source_dir).schema
    reader = spark.readStream.schema(schema).option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.parquet(source_dir)

    def apply(batch: DataFrame, epoch_id: int) -> None:
        apply_batches(batch.sparkSession, store, batch, load_key=f"epoch-{epoch_id}", skip_applied=False)

    writer = stream.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def _run(spark: SparkSession, data_dir: str, name: str) -> ReadingStore:
    """Consumes what has landed since the last run, whose store and checkpoint are kept."""
    root = folder_path(spark, name, data_dir)
    store = ReadingStore(f"{root}/store")
    # Written as a pattern, the path may be that of a single file as well as a folder.
    query = start_reading_stream(spark, tables.table_path(data_dir, "{interval_readings}"), store, f"{root}/checkpoint")
    query.awaitTermination()
    return store


def run_stream_current_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Streams the landed readings into a maintained current-readings table."""
    return _run(spark, data_dir, "stream-current").current(spark)


def run_stream_daily_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Streams the landed readings and keeps the daily rollup up to date."""
    return _run(spark, data_dir, "stream-daily").daily(spark)


def run_stream_meter_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Streams the landed readings and keeps per meter headline figures up to date."""
    return _run(spark, data_dir, "stream-kpis").kpis(spark)
