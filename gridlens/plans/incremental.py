"""Incremental upkeep of current readings, day partials, daily rollup and KPIs.

``refresh(spark, store, raw)`` applies whatever landed batches the store has not seen
yet and rewrites only the partitions, days and meters they touch (see
``gridlens.sources.store``).  ``run_incremental_meter_refresh`` replays the landed
batches of a folder in arrival order in two rounds - the earlier 90% of deliveries, then
the latest 10% - which is how a scheduled job meets new batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlens.session import folder_path
from gridlens.sources import tables
from gridlens.sources.store import ReadingStore, apply_batches


def refresh(spark: SparkSession, store: ReadingStore, raw: DataFrame) -> dict:
    """Applies the batches of ``raw`` not yet applied to ``store``."""
    return apply_batches(spark, store, raw)


def arrival_rounds(raw: DataFrame, shares: tuple[float, ...] = (0.9,)) -> list[DataFrame]:
    """Splits landed rows into groups of whole batches by arrival time, cut at the given
    (approximate) quantiles of batch arrival: with the default, the earlier 90% of
    deliveries and then the latest 10%.  The cut points come from a bounded sketch."""
    arrivals = raw.groupBy("batch_id").agg(F.unix_micros(F.min("received_at")).alias("_at"))
    cuts = arrivals.agg(F.percentile_approx("_at", list(shares), 10000).alias("_q")).first()["_q"]
    edges = [None, *cuts, None]
    out = []
    for lo, hi in zip(edges[:-1], edges[1:]):
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (F.col("_at") > F.lit(lo))
        if hi is not None:
            cond = cond & (F.col("_at") <= F.lit(hi))
        out.append(raw.join(arrivals.filter(cond).select("batch_id"), "batch_id", "left_semi"))
    return out


def run_incremental_meter_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refreshes the store kept for ``data_dir`` with the deliveries it lacks and returns the
    maintained daily rollup.  The first run applies the earlier deliveries, then the latest."""
    store = ReadingStore(folder_path(spark, "store", data_dir))
    raw = tables.interval_readings(spark, data_dir)
    for part in arrival_rounds(raw):
        refresh(spark, store, part)
    return store.daily(spark)
