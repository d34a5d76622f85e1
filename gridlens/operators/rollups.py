"""Headline figures and time rollups over prepared readings.

All of these are grouped aggregates (partial aggregation before the shuffle), keyed by
``keys`` (default: per meter).  Means of power factor and intensity are plain means of
row values; only the load-shift scenario weights by energy.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridlens.functions.columns import clip, join_on_keys, sum0

METER = ("meter_id",)
# Mean PF assumed when a meter has no PF at all, and the margin added for a target.
DEFAULT_MEAN_PF = 0.93
PF_TARGET_MARGIN = 0.02
# Advised target range and the range of targets offered for the what-if.
ADVISED_RANGE = (0.95, 0.99)
WHATIF_RANGE = (0.80, 0.99)
# Floor of the active-energy denominator in the reactive ratio.
ENERGY_FLOOR = 1e-9


def kpi_summary(prepared: DataFrame, keys: Sequence[str] = METER) -> DataFrame:
    """Row count, interval, first and last reading, energy and CO2 totals, mean PF and CI."""
    return prepared.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.max("interval_h").alias("interval_h"),
        F.min("ts").alias("period_start"),
        F.max("ts").alias("period_end"),
        sum0("kwh").alias("total_kwh"),
        sum0("co2_t").alias("total_co2_t"),
        F.avg("pf").alias("avg_pf"),
        F.avg("ci").alias("avg_ci"),
    )


def daily_rollup(prepared: DataFrame, keys: Sequence[str] = METER) -> DataFrame:
    """Per key and calendar day: energy and CO2 totals, mean PF and mean CI."""
    return prepared.groupBy(*keys, "ds").agg(
        sum0("kwh").alias("kwh"),
        sum0("co2_t").alias("co2_t"),
        F.avg("pf").alias("avg_pf"),
        F.avg("ci").alias("avg_ci"),
    )


def monthly_rollup(prepared: DataFrame, keys: Sequence[str] = METER) -> DataFrame:
    """Per key and calendar month (first day of the month): readings, energy and CO2
    totals, mean PF and mean CI - the unit plants are billed and reported in."""
    return prepared.groupBy(*keys, F.trunc("ds", "month").alias("month_start")).agg(
        F.count(F.lit(1)).alias("n_readings"),
        sum0("kwh").alias("kwh"),
        sum0("co2_t").alias("co2_t"),
        F.avg("pf").alias("avg_pf"),
        F.avg("ci").alias("avg_ci"),
    )


def peak_demand(prepared: DataFrame, keys: Sequence[str] = METER) -> DataFrame:
    """Per key and calendar month: the highest interval power (kW), when it first
    occurred, the mean power and the load factor (mean / peak, NULL unless the peak is
    positive) - the figures demand charges and capacity planning use."""
    kw = F.col("kw")
    g = prepared.filter(kw.isNotNull()).groupBy(*keys, F.trunc("ds", "month").alias("month_start")).agg(
        F.max("kw").alias("peak_kw"),
        F.min(F.struct((-kw).alias("k"), F.col("ts").alias("ts"))).alias("_p"),
        F.avg("kw").alias("avg_kw"),
    )
    return g.select(
        *keys,
        "month_start",
        "peak_kw",
        F.col("_p.ts").alias("peak_ts"),
        "avg_kw",
        F.when(F.col("peak_kw") > 0, F.col("avg_kw") / F.col("peak_kw")).alias("load_factor"),
    )


def hour_of_day_profile(prepared: DataFrame, keys: Sequence[str] = METER) -> DataFrame:
    """Per key and hour of day: mean energy, CO2, CI and PF per reading."""
    return prepared.groupBy(*keys, "hour").agg(
        F.avg("kwh").alias("avg_kwh"),
        F.avg("co2_t").alias("avg_co2_t"),
        F.avg("ci").alias("avg_ci"),
        F.avg("pf").alias("avg_pf"),
    )


def reactive_ratio(prepared: DataFrame, keys: Sequence[str] = METER) -> DataFrame:
    """Total reactive energy over total active energy (denominator floored at 1e-9)."""
    return prepared.groupBy(*keys).agg(
        (sum0("kvarh") / F.greatest(sum0("kwh"), F.lit(ENERGY_FLOOR))).alias("ratio")
    )


def load_type_benchmark(prepared: DataFrame, keys: Sequence[str] = METER) -> DataFrame:
    """Per key, week status and load type: mean energy, CO2, CI and PF, with the key's
    reactive ratio over all its rows on every row."""
    groups = (
        prepared.filter(F.col("week_status").isNotNull() & F.col("load_type").isNotNull())
        .groupBy(*keys, "week_status", "load_type")
        .agg(
            F.avg("kwh").alias("avg_kwh"),
            F.avg("co2_t").alias("avg_co2_t"),
            F.avg("ci").alias("avg_ci"),
            F.avg("pf").alias("avg_pf"),
        )
    )
    ratio = reactive_ratio(prepared, keys).withColumnRenamed("ratio", "kvarh_per_kwh")
    return join_on_keys(groups, ratio, keys)


def intensity_by_hour(prepared: DataFrame, keys: Sequence[str] = METER) -> DataFrame:
    """Per key and hour of day: mean carbon intensity."""
    return prepared.groupBy(*keys, "hour").agg(F.avg("ci").alias("avg_ci"))


def intensity_by_weekday(prepared: DataFrame, keys: Sequence[str] = METER) -> DataFrame:
    """Per key and weekday (Monday = 0): mean carbon intensity."""
    return prepared.groupBy(*keys, "weekday").agg(F.avg("ci").alias("avg_ci"))


def pf_targets(avg_pf_col: str = "avg_pf"):
    """(advised, what-if) targets from a mean PF column: mean (0.93 if NULL) + 0.02,
    clipped to the advised and the what-if ranges."""
    b = F.coalesce(F.col(avg_pf_col), F.lit(DEFAULT_MEAN_PF)) + PF_TARGET_MARGIN
    return clip(b, *ADVISED_RANGE), clip(b, *WHATIF_RANGE)


def recommend_pf_target(prepared: DataFrame, keys: Sequence[str] = METER) -> DataFrame:
    """The advised PF target and the default target of the correction what-if."""
    advised, whatif = pf_targets()
    return (
        prepared.groupBy(*keys)
        .agg(F.avg("pf").alias("avg_pf"))
        .select(*keys, "avg_pf", advised.alias("advised_target"), whatif.alias("whatif_target"))
    )


def extreme_days(daily: DataFrame, keys: Sequence[str] = METER, min_days: int = 5) -> DataFrame:
    """Keys with more than ``min_days`` days: the day of most energy and the day of lowest
    mean CI (ties to the earliest day)."""
    peak = F.struct(-F.col("kwh"), F.col("ds"), F.col("kwh").alias("v"))
    clean = F.struct(F.col("avg_ci"), F.col("ds"))
    g = daily.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_days"),
        F.min(F.when(F.col("kwh").isNotNull(), peak)).alias("_p"),
        F.min(F.when(F.col("avg_ci").isNotNull(), clean)).alias("_c"),
    )
    return g.filter(F.col("n_days") > min_days).select(
        *keys,
        "n_days",
        F.col("_p.ds").alias("peak_kwh_day"),
        F.col("_p.v").alias("peak_kwh"),
        F.col("_c.ds").alias("cleanest_day"),
        F.col("_c.avg_ci").alias("cleanest_ci"),
    )


def extreme_hours(hourly: DataFrame, keys: Sequence[str] = METER) -> DataFrame:
    """The hour of highest mean energy and the hour of lowest mean CI (ties to the
    lowest hour)."""
    peak = F.struct(-F.col("avg_kwh"), F.col("hour"))
    clean = F.struct(F.col("avg_ci"), F.col("hour"))
    g = hourly.groupBy(*keys).agg(
        F.min(F.when(F.col("avg_kwh").isNotNull(), peak)).alias("_p"),
        F.min(F.when(F.col("avg_ci").isNotNull(), clean)).alias("_c"),
    )
    return g.select(
        *keys, F.col("_p.hour").cast("int").alias("peak_hour"), F.col("_c.hour").cast("int").alias("clean_hour")
    )
