"""Days that a meter never delivered, filled from its uploaded exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridlens.sources.uploads import UPLOAD_ROW_COLUMNS

FILLED_COLUMNS = ["meter_id", "ts", *[c for c in UPLOAD_ROW_COLUMNS[4:]], "upload_id", "line_no"]


def backfill_from_uploads(current: DataFrame, rows: DataFrame, uploads: DataFrame) -> DataFrame:
    """Uploaded readings of the days (per meter) on which ``current`` has none at all.

    ``rows`` are the parsed lines of ``uploads``.  Where several share meter and time, the
    line of the latest upload counts, then of the greatest upload_id and line_no.  Columns:
    ``FILLED_COLUMNS``; ``upload_id`` tells filled readings from delivered ones.
    """
    landed = current.select("meter_id", F.to_date("ts").alias("_day")).distinct()
    gaps = rows.withColumn("_day", F.to_date("ts")).join(landed, ["meter_id", "_day"], "left_anti")
    latest = Window.partitionBy("meter_id", "ts").orderBy(F.desc("uploaded_at"), F.desc("upload_id"), F.desc("line_no"))
    return (
        gaps.join(uploads.select("upload_id", "uploaded_at"), "upload_id")
        .withColumn("_copy", F.row_number().over(latest))
        .where("_copy = 1")
        .select(*FILLED_COLUMNS)
    )


def with_backfill(current: DataFrame, filled: DataFrame) -> DataFrame:
    """Current and filled readings in one table, ready for the preparation.  Filled ones
    have an ``upload_id``, and no delivery."""
    return current.unionByName(filled.drop("line_no"), allowMissingColumns=True)
