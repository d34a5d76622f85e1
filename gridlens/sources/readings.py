"""Landed reading batches: parsing, quality flags and the merge into current readings.

Readings arrive one meter delivery (batch) at a time.  A reading can arrive again in a
later batch with corrected values, so the analytics read a merged table with one
current row per (meter_id, ts): the latest delivery wins.

The merge ranks the copies of each (meter_id, ts) and keeps the first: the shuffle key
(meter_id, ts) is spread evenly even when one meter holds a large share of all rows, and
the plan needs a single sort (a grouped aggregate of the winning struct would sort on
both sides of the shuffle).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridlens.functions.columns import finite_or_null, parse_ntz, stripped
from gridlens.sources.tables import MEASURES

CURRENT_COLUMNS = [
    "meter_id",
    "ts",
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

# Which copy of a reading wins, most important first: latest delivery, then the
# largest measures (NULL lowest), then the remaining fields so the choice is total.
PRECEDENCE = [
    "received_at",
    "batch_id",
    "kwh",
    "co2_t",
    "kvarh_lag",
    "kvarh_lead",
    "pf_lag",
    "pf_lead",
    "week_status",
    "load_type",
    "nsm",
]


def parsed_ts(raw_ts: Column | str = "raw_ts") -> Column:
    """Reading time: the trimmed text as ``yyyy-MM-dd HH:mm:ss``, NULL when it fails."""
    c = F.col(raw_ts) if isinstance(raw_ts, str) else raw_ts
    return parse_ntz(stripped(c))


def parse_readings(raw: DataFrame) -> DataFrame:
    """Landed rows with ``ts`` parsed and non-finite measures as NULL.

    Rows whose time does not parse keep ``ts`` NULL; callers split them off.
    """
    cols = [F.col("meter_id"), F.col("raw_ts"), parsed_ts("raw_ts").alias("ts")]
    cols += [finite_or_null(F.col(m).cast("double")).alias(m) for m in MEASURES]
    cols += [F.col(c) for c in ("week_status", "load_type", "nsm", "batch_id", "received_at")]
    return raw.select(*cols)


def quarantined_readings(raw: DataFrame) -> DataFrame:
    """Landed rows whose time is missing or does not parse, with their batch."""
    return parse_readings(raw).filter(F.col("ts").isNull()).drop("ts")


def merge_current(parsed: DataFrame) -> DataFrame:
    """One row per (meter_id, ts): the winning copy by ``PRECEDENCE``.

    Input: rows with a parsed ``ts`` (as ``parse_readings`` gives them, or an already
    merged table).  Merging is idempotent and order-free, so already merged rows can be
    merged again with new batches.
    """
    w = Window.partitionBy("meter_id", "ts").orderBy(*[F.col(c).desc_nulls_last() for c in PRECEDENCE])
    return (
        parsed.filter(F.col("ts").isNotNull())
        .withColumn("_copy", F.row_number().over(w))
        .filter(F.col("_copy") == 1)
        .select(*CURRENT_COLUMNS)
    )


def current_readings(raw: DataFrame) -> DataFrame:
    """Landed batches merged into current readings (see module doc)."""
    return merge_current(parse_readings(raw))
