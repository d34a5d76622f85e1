"""Top-k reports: the dirtiest intervals and the strongest extremes.

The limit is the feature here (a report of at most ``n`` rows per key).  A rank filter
``row_number() <= n`` is planned with a partial per-task group limit before the shuffle,
so no task ever holds more than ``n`` rows of a key; without keys the fleet-wide top-k
is a ``TakeOrderedAndProject``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridlens.functions.columns import join_on_keys
from gridlens.operators.rollups import METER

DEFAULT_Q = 0.99
DEFAULT_N = 200
REPORT_COLUMNS = ["ts", "kwh", "co2_t", "ci", "pf", "load_type", "week_status"]


def _at_quantile(top: DataFrame, counts: DataFrame, keys: Sequence[str], q: float, n: int) -> DataFrame:
    """The first ``n`` rows of each key in ``top`` that reach the ``q``-quantile of ci.

    ``top`` has the n + 1 highest rows of each key by ``rank``, ``counts`` the number ``_n`` of
    all its rows.  The quantile lies between two neighbouring rows: either both are in ``top``,
    or it is below all n."""
    rank = (F.col("_n") - 1) * float(q)
    high, low = F.col("_n") - F.ceil(rank), F.col("_n") - F.floor(rank)
    own = Window.partitionBy(*keys) if keys else Window.partitionBy(F.lit(1))
    at = lambda place: F.max(F.when(F.col("rank") == place, F.col("ci"))).over(own)
    quantile = at(low) + (rank - F.floor(rank)) * (at(high) - at(low))
    return (
        join_on_keys(top, counts, keys).withColumn("_reached", (high >= n) | (F.col("ci") >= quantile))
        .where(F.col("_reached") & (F.col("rank") <= n)).withColumn("rank", F.col("rank").cast("int"))
    )


def dirtiest_intervals(prepared: DataFrame, q: float = DEFAULT_Q, n: int = DEFAULT_N, keys: Sequence[str] = METER) -> DataFrame:
    """Per key: up to ``n`` readings with intensity at or above the key's ``q``-quantile
    of intensity, highest first (ties by time).  Columns: keys, rank, then
    ``REPORT_COLUMNS``.  Nothing but the n + 1 highest rows of a key is ordered."""
    keys = list(keys)
    rows = prepared.where("ci is not null")
    order = Window.partitionBy(*keys).orderBy(F.desc("ci"), F.asc("ts"))
    top = rows.select(*keys, *REPORT_COLUMNS).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= n + 1)
    counts = rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    return _at_quantile(top, counts, keys, q, n).select(*keys, "rank", *REPORT_COLUMNS)


def fleet_dirtiest_intervals(prepared: DataFrame, q: float = DEFAULT_Q, n: int = DEFAULT_N) -> DataFrame:
    """Up to ``n`` readings of the whole fleet with intensity at or above the fleet's
    ``q``-quantile, highest first (ties by time, then meter).  Columns: rank, meter_id,
    ts, kwh, co2_t, ci, pf, load_type."""
    columns = ["meter_id", "ts", "kwh", "co2_t", "ci", "pf", "load_type"]
    rows = prepared.where("ci is not null")
    order = [F.desc("ci"), F.asc("ts"), F.asc("meter_id")]
    top = rows.select(*columns).orderBy(*order).limit(n + 1)
    top = top.withColumn("rank", F.row_number().over(Window.partitionBy(F.lit(1)).orderBy(*order)))
    counts = rows.agg(F.count(F.lit(1)).alias("_n"))
    return _at_quantile(top, counts, [], q, n).select("rank", *columns)
