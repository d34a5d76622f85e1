"""Preparation of current readings: calendar fields, power, power factor and intensity.

Several derived columns depend on whole-meter figures (the reading interval, whether
power factor is reported in percent, and whether the effective power factor switches
to the value derived from energies).  Those figures are computed by one grouped
aggregate per meter and joined back, never by a window over a meter's rows, so a meter
holding a large share of all readings is still aggregated map-side in parallel.  The
per-meter table has one row per meter; adaptive execution broadcasts it when it is
small and falls back to a (skew-aware) sort-merge join when it is not.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridlens.functions.columns import clip, is_finite, join_on_keys, ntz_epoch_seconds, sum0

# Interval assumed when a meter has a single reading (hours).
DEFAULT_INTERVAL_H = 0.25
# Reported PF above this maximum means the meter reports percent.
PERCENT_PF_LIMIT = 1.5
# Mean reported PF above this value means reported PF is saturated; use energies.
SATURATED_PF_MEAN = 0.98
# Effective PF is clipped to this range.
PF_FLOOR, PF_CEIL = 0.01, 0.999

METER = ("meter_id",)

PREPARED_COLUMNS = [
    "meter_id",
    "ts",
    "ds",
    "hour",
    "month",
    "weekday",
    "week_status",
    "load_type",
    "kwh",
    "co2_t",
    "kvarh_lag",
    "kvarh_lead",
    "pf_lag",
    "pf_lead",
    "nsm",
    "interval_h",
    "pf_rep",
    "kvarh",
    "kw",
    "ci",
    "pf",
    "kva",
]


def _with_raw_pf(cur: DataFrame) -> DataFrame:
    return cur.withColumn("pf_raw", F.greatest("pf_lag", "pf_lead")).withColumn(
        "kvarh", F.coalesce(F.col("kvarh_lag"), F.lit(0.0)) + F.coalesce(F.col("kvarh_lead"), F.lit(0.0))
    )


def first_two_readings(cur: DataFrame, keys: Sequence[str] = METER) -> DataFrame:
    """Per key: ``first_ts`` and ``second_ts`` of its two earliest readings, equal when both
    have the same time (``second_ts`` is NULL with one reading).

    Two partial aggregates and a join on a one-row-per-key table; no sort within a key.
    """
    first = cur.groupBy(*keys).agg(F.min("ts").alias("first_ts"))
    at_first = F.count_if(F.col("ts") == F.col("first_ts"))
    later = F.min(F.when(F.col("ts") > F.col("first_ts"), F.col("ts")))
    return (
        join_on_keys(cur.select(*keys, "ts"), first, keys)
        .groupBy(*keys)
        .agg(F.min("first_ts").alias("first_ts"), F.when(at_first > 1, F.min("first_ts")).otherwise(later).alias("second_ts"))
    )


def interval_hours(first_ts: str = "first_ts", second_ts: str = "second_ts"):
    gap = (ntz_epoch_seconds(second_ts) - ntz_epoch_seconds(first_ts)).cast("double") / 3600.0
    return F.when(F.col(second_ts).isNull() | (gap <= 0), F.lit(DEFAULT_INTERVAL_H)).otherwise(gap)


def meter_profile(cur: DataFrame, keys: Sequence[str] = METER) -> DataFrame:
    """Figures of each meter (or other ``keys``) that the preparation of every row depends on.

    Columns: keys, first_ts, second_ts, interval_h, max_pf_raw, percent_scale,
    mean_pf_rep, total_kvarh, uses_derived.  The mean reported PF is aggregated under
    both scales in the same pass and chosen afterwards, so one scan suffices.
    """
    w = _with_raw_pf(cur)
    pf_pct = clip(F.col("pf_raw") / 100.0, 0.0, 1.0)
    pf_frac = clip(F.col("pf_raw"), 0.0, 1.0)
    stats = w.groupBy(*keys).agg(
        F.max("pf_raw").alias("max_pf_raw"),
        F.avg(pf_pct).alias("_mean_pct"),
        F.avg(pf_frac).alias("_mean_frac"),
        sum0("kvarh").alias("total_kvarh"),
    )
    two = first_two_readings(cur, keys)
    percent = F.coalesce(F.col("max_pf_raw") > PERCENT_PF_LIMIT, F.lit(False))
    mean_rep = F.when(percent, F.col("_mean_pct")).otherwise(F.col("_mean_frac"))
    return (
        join_on_keys(stats, two, keys)
        .select(
            *keys,
            "first_ts",
            "second_ts",
            interval_hours().alias("interval_h"),
            "max_pf_raw",
            percent.alias("percent_scale"),
            mean_rep.alias("mean_pf_rep"),
            "total_kvarh",
        )
        .withColumn(
            "uses_derived",
            F.coalesce(
                (F.col("mean_pf_rep") > SATURATED_PF_MEAN) & (F.col("total_kvarh") > 0), F.lit(False)
            ),
        )
    )


def with_reactive_energy(df: DataFrame) -> DataFrame:
    """``kvarh`` = lagging + leading reactive energy, missing parts counted as 0 (the two
    are added, not netted)."""
    return df.withColumn(
        "kvarh", F.coalesce(F.col("kvarh_lag"), F.lit(0.0)) + F.coalesce(F.col("kvarh_lead"), F.lit(0.0))
    )


def with_calendar(df: DataFrame) -> DataFrame:
    """``ds`` (date), ``hour`` (0-23), ``month`` (1-12) and ``weekday`` (Monday = 0)."""
    return (
        df.withColumn("ds", F.to_date("ts"))
        .withColumn("hour", F.hour("ts"))
        .withColumn("month", F.month("ts"))
        .withColumn("weekday", F.weekday("ts"))
    )


def with_week_status(df: DataFrame) -> DataFrame:
    """Adds ``week_status`` ('Weekend' on Saturday and Sunday, else 'Weekday') only when
    the input has no such column; supplied values, NULL included, are kept."""
    if "week_status" in df.columns:
        return df
    wd = F.col("weekday") if "weekday" in df.columns else F.weekday("ts")
    return df.withColumn("week_status", F.when(wd >= 5, "Weekend").otherwise("Weekday"))


def infer_interval(cur: DataFrame, keys: Sequence[str] = METER) -> DataFrame:
    """Per key: ``interval_h``, hours between its two earliest readings (0.25 with one)."""
    return first_two_readings(cur, keys).select(*keys, interval_hours().alias("interval_h"))


def with_reported_pf(df: DataFrame, keys: Sequence[str] = ("meter_id",)) -> DataFrame:
    """``pf_rep``: the larger of lagging and leading PF, divided by 100 on every row of a
    key whose largest value exceeds 1.5, clipped to [0, 1].  Uses a ``percent_scale``
    column when present, else computes it per key."""
    r = df.withColumn("_pf_raw", F.greatest("pf_lag", "pf_lead"))
    added = "percent_scale" not in r.columns
    if added:
        scale = r.groupBy(*keys).agg(
            F.coalesce(F.max("_pf_raw") > PERCENT_PF_LIMIT, F.lit(False)).alias("percent_scale")
        )
        r = join_on_keys(r, scale, keys)
    div = F.when(F.col("percent_scale"), F.lit(100.0)).otherwise(F.lit(1.0))
    r = r.withColumn("pf_rep", clip(F.col("_pf_raw") / div, 0.0, 1.0)).drop("_pf_raw")
    return r.drop("percent_scale") if added else r


def with_active_power(df: DataFrame) -> DataFrame:
    """``kw`` = kwh / interval_h."""
    return df.withColumn("kw", F.col("kwh") / F.col("interval_h"))


def with_carbon_intensity(df: DataFrame) -> DataFrame:
    """``ci`` = co2_t / kwh where kwh > 0 (tonnes CO2 per kWh), else NULL."""
    return df.withColumn("ci", F.when(F.col("kwh") > 0, F.col("co2_t") / F.col("kwh")))


def derived_pf() -> Column:
    """PF from energies, kwh / sqrt(kwh^2 + kvarh^2), where both are positive."""
    kwh, kvarh = F.col("kwh"), F.col("kvarh")
    return F.when((kwh > 0) & (kvarh > 0), kwh / F.sqrt(kwh * kwh + kvarh * kvarh))


def with_derived_pf(df: DataFrame) -> DataFrame:
    """``pf_calc``: PF derived from active and reactive energy."""
    return df.withColumn("pf_calc", derived_pf())


def with_effective_pf(df: DataFrame, keys: Sequence[str] = ("meter_id",)) -> DataFrame:
    """``pf``: when a key's mean reported PF exceeds 0.98 and its reactive energy total is
    positive, the derived PF (falling back to the reported one), else the reported PF;
    clipped to [0.01, 0.999], NULL kept.  Uses a ``uses_derived`` column when present."""
    r = df
    added = "uses_derived" not in r.columns
    if added:
        flag = r.groupBy(*keys).agg(
            F.coalesce((F.avg("pf_rep") > SATURATED_PF_MEAN) & (F.sum("kvarh") > 0), F.lit(False)).alias(
                "uses_derived"
            )
        )
        r = join_on_keys(r, flag, keys)
    pf = F.when(F.col("uses_derived"), F.coalesce(derived_pf(), F.col("pf_rep"))).otherwise(F.col("pf_rep"))
    r = r.withColumn("pf", clip(pf, PF_FLOOR, PF_CEIL))
    return r.drop("uses_derived") if added else r


def with_apparent_power(df: DataFrame) -> DataFrame:
    """``kva`` = kw / pf where pf > 0."""
    return df.withColumn("kva", F.when(F.col("pf") > 0, F.col("kw") / F.col("pf")))


def drop_non_finite(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Rows whose listed columns are all present and finite."""
    cond = F.lit(True)
    for c in cols:
        cond = cond & is_finite(c)
    return df.filter(cond)


def prepare_readings(
    cur: DataFrame,
    interval_h: float | None = None,
    keys: Sequence[str] = METER,
    keep: Sequence[str] = (),
    profile: DataFrame | None = None,
) -> DataFrame:
    """Derived columns for every reading: ``keys``, ``keep``, then ``PREPARED_COLUMNS``.

    ``cur`` is current readings (one row per meter_id, ts), or any rows with ``ts`` and the
    measures: columns ``meter_id``, ``load_type`` and ``nsm`` may be absent, and an absent
    ``week_status`` is derived from the date.  Each key is a plant of its own; with no keys
    all rows are one plant.  ``interval_h`` overrides the interval inferred from the first
    two readings.  The whole-plant figures come from ``profile``, by default one
    ``meter_profile`` aggregate; the steps then run as one projection.
    """
    prof = (meter_profile(cur, keys) if profile is None else profile).select(*keys, "interval_h", "percent_scale", "uses_derived")
    if interval_h is not None:
        prof = prof.withColumn("interval_h", F.lit(float(interval_h)))
    steps = [
        with_reactive_energy,
        with_reported_pf,
        with_active_power,
        with_carbon_intensity,
        with_effective_pf,
        with_apparent_power,
        with_calendar,
        with_week_status,
    ]
    out = join_on_keys(cur, prof, keys)
    for step in steps:
        out = out.transform(step)
    wanted = dict.fromkeys([*keys, *keep, *PREPARED_COLUMNS])
    return out.select(*[c for c in wanted if c in out.columns])


def interval_check(cur: DataFrame, meters: DataFrame) -> DataFrame:
    """Per meter: inferred interval against the registered one."""
    two = first_two_readings(cur)
    reg = meters.select(
        "meter_id", F.col("interval_min").alias("registry_min"), F.lit(True).alias("_reg")
    )
    out = two.join(reg, "meter_id", "left")
    ih = interval_hours()
    return out.select(
        "meter_id",
        "first_ts",
        "second_ts",
        ih.alias("interval_h"),
        F.col("registry_min").cast("int").alias("registry_min"),
        F.coalesce(F.col("_reg"), F.lit(False)).alias("in_registry"),
        F.when(F.col("registry_min").isNotNull(), ih * 60.0 == F.col("registry_min")).alias("agrees"),
    )


def pf_basis(cur: DataFrame) -> DataFrame:
    """Per meter: the power-factor choices the preparation makes."""
    return meter_profile(cur).select(
        "meter_id", "max_pf_raw", "percent_scale", "mean_pf_rep", "total_kvarh", "uses_derived"
    )


def daily_coverage(prepared: DataFrame) -> DataFrame:
    """Per meter and day: readings present against readings expected at its interval."""
    g = prepared.groupBy("meter_id", "ds").agg(
        F.count(F.lit(1)).alias("n_readings"), F.max("interval_h").alias("_ih")
    )
    expected = F.floor(F.lit(24.0) / F.col("_ih") + 0.5).cast("long")
    return g.select(
        "meter_id",
        "ds",
        "n_readings",
        expected.alias("expected"),
        F.try_divide(100.0 * F.col("n_readings"), expected).alias("coverage_pct"),
    )
