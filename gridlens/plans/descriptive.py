"""Descriptive jobs: merged and prepared readings, quality checks, rollups, profiles,
correlations, distributions and the dirtiest intervals.

Each ``run_*`` function takes a session and a folder of Parquet tables and returns the
job's result as a lazy DataFrame (jobs with exact quantiles checkpoint one ordering
eagerly).  ``run_meter_descriptive_report`` also writes every side table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gridlens.operators import prepare as prep_ops
from gridlens.operators import profiling, quality, ranking, revisions, rollups
from gridlens.plans.common import kept_readings, load_current, load_prepared, update_daily
from gridlens.sources import tables
from gridlens.session import folder_path, materialize, work_path


def run_current_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """One current row per (meter_id, ts), the latest delivery winning."""
    return load_current(spark, data_dir)


def run_prepare_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current readings with calendar fields, power, PF, intensity and apparent power; kept
    as a table partitioned by meter and date."""
    prepared = load_prepared(spark, data_dir)
    return kept_readings(spark, data_dir, "prepared", prepared, "meter_id", "interval_readings")


def run_interval_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inferred reading interval per meter against the registry's."""
    return prep_ops.interval_check(load_current(spark, data_dir), tables.meters(spark, data_dir))


def run_pf_basis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per meter: PF scale, mean reported PF and whether derived PF is used."""
    return prep_ops.pf_basis(load_current(spark, data_dir))


def run_reading_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per meter data-quality counts over landed rows."""
    return quality.reading_quality(
        tables.interval_readings(spark, data_dir), tables.meters(spark, data_dir)
    )


def run_daily_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per meter and day: readings present against expected."""
    return prep_ops.daily_coverage(load_prepared(spark, data_dir))


def run_kpi_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per meter headline figures."""
    return rollups.kpi_summary(load_prepared(spark, data_dir))


def run_daily_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per meter and day: energy, CO2, mean PF and mean intensity; kept as a table
    partitioned by date, of which only the days that changed are replaced."""
    return update_daily(rollups.daily_rollup(load_prepared(spark, data_dir)), folder_path(spark, "daily", data_dir))


def run_daily_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every state that each meter's daily totals have had as deliveries arrived."""
    return revisions.daily_revisions(tables.interval_readings(spark, data_dir))


def run_monthly_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per meter and calendar month: readings, energy, CO2, mean PF and mean intensity."""
    return rollups.monthly_rollup(load_prepared(spark, data_dir))


def run_peak_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per meter and month: peak interval power, its time, mean power and load factor."""
    return rollups.peak_demand(load_prepared(spark, data_dir))


def run_hour_of_day_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per meter and hour of day: means per reading."""
    return rollups.hour_of_day_profile(load_prepared(spark, data_dir))


def run_load_type_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per meter, week status and load type: means and the reactive ratio."""
    return rollups.load_type_benchmark(load_prepared(spark, data_dir))


def run_reactive_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per meter: reactive over active energy."""
    return rollups.reactive_ratio(load_prepared(spark, data_dir))


def run_intensity_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per meter and hour: mean intensity."""
    return rollups.intensity_by_hour(load_prepared(spark, data_dir))


def run_intensity_by_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per meter and weekday: mean intensity."""
    return rollups.intensity_by_weekday(load_prepared(spark, data_dir))


def run_recommend_pf_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per meter: advised and what-if PF targets."""
    return rollups.recommend_pf_target(load_prepared(spark, data_dir))


def run_extreme_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per meter with more than five days: peak-energy day and cleanest day."""
    return rollups.extreme_days(rollups.daily_rollup(load_prepared(spark, data_dir)))


def run_extreme_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per meter: peak-energy hour and cleanest hour."""
    return rollups.extreme_hours(rollups.hour_of_day_profile(load_prepared(spark, data_dir)))


def run_pairwise_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per meter: Pearson r for all ordered pairs of nine columns."""
    return profiling.pairwise_correlations(load_prepared(spark, data_dir))


def run_strong_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per meter: up to five strongest distinct pairs with |r| >= 0.7."""
    return profiling.strong_correlations(profiling.pairwise_correlations(load_prepared(spark, data_dir)))


def run_classify_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per meter: categorical, discrete or continuous for each prepared column."""
    return profiling.classify_columns(load_prepared(spark, data_dir))


def run_numeric_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per meter and numeric column: count, mean, std, extremes and exact percentiles."""
    return profiling.numeric_summary(load_prepared(spark, data_dir))


def run_approx_numeric_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """As the numeric summary with sketched percentiles."""
    return profiling.approx_numeric_summary(load_prepared(spark, data_dir))


def run_density_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per meter: 50-bin density histogram of energy per reading."""
    return profiling.density_histogram(load_prepared(spark, data_dir))


def run_box_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per meter: box-plot figures of energy per reading."""
    return profiling.box_summary(load_prepared(spark, data_dir))


def run_constant_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per meter: which collinearity columns are constant on complete rows."""
    return profiling.constant_columns(load_prepared(spark, data_dir))


def run_variance_inflation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per meter: variance inflation factors of the collinearity columns."""
    return profiling.variance_inflation(load_prepared(spark, data_dir))


def run_dirtiest_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per meter: up to 200 readings at or above its 99th percentile of intensity."""
    return ranking.dirtiest_intervals(load_prepared(spark, data_dir))


def run_approx_dirtiest_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """As the dirtiest intervals with a sketched 99th percentile."""
    return ranking.dirtiest_intervals(load_prepared(spark, data_dir))


def run_fleet_dirtiest_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Up to 200 readings at or above the fleet's 99th percentile of intensity."""
    return ranking.fleet_dirtiest_intervals(load_prepared(spark, data_dir))


def descriptive_report(prepared: DataFrame, out_dir: str | None = None) -> DataFrame:
    """The whole descriptive job over prepared readings.

    Writes the side tables (daily, hourly, load-type, correlations, dirtiest intervals,
    column classes, numeric summary, VIF) under ``out_dir`` when given, and returns one
    row per meter: KPIs plus reactive ratio, advised target, extreme days and hours.
    """
    prepared = materialize(prepared, "prepared")
    daily = rollups.daily_rollup(prepared)
    hourly = rollups.hour_of_day_profile(prepared)
    if out_dir is not None:
        corr = profiling.pairwise_correlations(prepared)
        side = {
            "daily_rollup": daily,
            "hour_of_day_profile": hourly,
            "load_type_benchmark": rollups.load_type_benchmark(prepared),
            "pairwise_correlations": corr,
            "strong_correlations": profiling.strong_correlations(corr),
            "dirtiest_intervals": ranking.dirtiest_intervals(prepared),
            "classify_columns": profiling.classify_columns(prepared),
            "numeric_summary": profiling.numeric_summary(prepared),
            "variance_inflation": profiling.variance_inflation(prepared),
        }
        for name, df in side.items():
            df.write.mode("overwrite").parquet(f"{out_dir.rstrip('/')}/{name}")
    kpi = rollups.kpi_summary(prepared)
    ratio = rollups.reactive_ratio(prepared).withColumnRenamed("ratio", "reactive_ratio")
    target = rollups.recommend_pf_target(prepared).select("meter_id", "advised_target")
    days = rollups.extreme_days(daily).select("meter_id", "peak_kwh_day", "cleanest_day")
    hours = rollups.extreme_hours(hourly)
    return (
        kpi.join(ratio, "meter_id")
        .join(target, "meter_id")
        .join(days, "meter_id", "left")
        .join(hours, "meter_id", "left")
        .select(
            "meter_id", "n_rows", "interval_h", "period_start", "period_end", "total_kwh",
            "total_co2_t", "avg_pf", "avg_ci", "reactive_ratio", "advised_target",
            "peak_kwh_day", "cleanest_day", "peak_hour", "clean_hour",
        )
    )


def run_meter_descriptive_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole descriptive job; side tables go to a fresh folder under the session's
    checkpoint folder."""
    out = work_path(spark, "descriptive")
    return descriptive_report(load_prepared(spark, data_dir), out)

