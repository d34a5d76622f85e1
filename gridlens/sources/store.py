"""A maintained store of current readings and their rollups, kept up to date batch by
batch (by the incremental refresh job or by a streaming query's micro-batches).

Tables under the store root (Parquet, written with dynamic partition overwrite):

* ``current``    - current readings, partitioned by meter bucket and period of ``ts``
                   (month by default; ``period="day"`` for fleets with very large meters).
                   A batch rewrites only the partitions it touches: the new rows are
                   merged with those partitions' rows (latest delivery wins).
* ``quarantine`` - landed rows whose time does not parse, partitioned by load key (the
                   micro-batch of a stream, or the range of batches of a refresh), so a
                   replayed load overwrites its own rows.
* ``day_stats``  - per meter and day partial aggregates that do not depend on whole-meter
                   figures, including power-factor sums under both PF scales and both PF
                   branches; partitioned by meter bucket.  Only touched days are recomputed.
* ``profiles``   - per meter interval, PF scale and PF branch, derived from ``day_stats``.
* ``daily``      - the daily rollup, partitioned by ``ds``; only days whose values changed
                   are rewritten.
* ``kpis``       - per meter headline figures, partitioned by meter bucket.
* ``applied``    - ids of the batches applied, so a replayed batch is skipped.

Whole-meter figures (interval, PF scale and branch) are re-derived for every meter a
batch touches from its ``day_stats`` rows (a few hundred per meter-year), never by
re-reading the meter's readings, so the cost of a batch follows the days it touches.
Daily rows are compared and rewritten only for touched days, plus every day of a meter
whose PF scale or branch flipped (the only whole-meter figures a daily row depends on).
Every step is idempotent: re-applying a batch, or resuming after a failure between
steps, gives the same tables.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from gridlens.functions.columns import clip, ntz_epoch_seconds
from gridlens.operators.prepare import (
    DEFAULT_INTERVAL_H,
    PERCENT_PF_LIMIT,
    PF_CEIL,
    PF_FLOOR,
    SATURATED_PF_MEAN,
)
from gridlens.sources.readings import CURRENT_COLUMNS, merge_current, parse_readings

DEFAULT_BUCKETS = 16
SCALES = ("pct", "frac")
BRANCHES = ("rep", "der")


def meter_bucket(n_buckets: int) -> Column:
    return F.pmod(F.xxhash64("meter_id"), F.lit(n_buckets)).cast("int")


@dataclass
class ReadingStore:
    """Paths and layout of a maintained store rooted at ``root``."""

    root: str
    n_buckets: int = DEFAULT_BUCKETS
    period: str = "month"

    def period_of(self, ts: Column) -> Column:
        """Partition value of a reading time: its month (``yyyy-MM``) or day."""
        return F.date_format(ts, "yyyy-MM-dd" if self.period == "day" else "yyyy-MM")

    def path(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{name}"

    # ------------------------------------------------------------------ io helpers

    def read(self, spark: SparkSession, name: str) -> DataFrame | None:
        try:
            return spark.read.parquet(self.path(name))
        except AnalysisException:
            return None

    def _overwrite(self, df: DataFrame, name: str, partition_by: list[str]) -> None:
        (
            df.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(*partition_by)
            .parquet(self.path(name))
        )

    # ------------------------------------------------------------------ tables

    def current(self, spark: SparkSession) -> DataFrame | None:
        """Current readings held by the store (``CURRENT_COLUMNS``)."""
        df = self.read(spark, "current")
        return None if df is None else df.select(*CURRENT_COLUMNS)

    def daily(self, spark: SparkSession) -> DataFrame | None:
        df = self.read(spark, "daily")
        return None if df is None else df.select("meter_id", "ds", "kwh", "co2_t", "avg_pf", "avg_ci")

    def kpis(self, spark: SparkSession) -> DataFrame | None:
        df = self.read(spark, "kpis")
        cols = [
            "meter_id", "n_rows", "interval_h", "period_start", "period_end",
            "total_kwh", "total_co2_t", "avg_pf", "avg_ci",
        ]
        return None if df is None else df.select(*cols)

    def applied_batches(self, spark: SparkSession) -> DataFrame | None:
        return self.read(spark, "applied")


def day_partials(cur: DataFrame) -> DataFrame:
    """Per (meter_id, ds) partial aggregates of current readings that stay valid whatever
    the meter's interval, PF scale and PF branch turn out to be."""
    pf_raw = F.greatest("pf_lag", "pf_lead")
    kvarh = F.coalesce(F.col("kvarh_lag"), F.lit(0.0)) + F.coalesce(F.col("kvarh_lead"), F.lit(0.0))
    kwh = F.col("kwh")
    r = cur.select(
        "meter_id",
        "ts",
        F.to_date("ts").alias("ds"),
        kwh,
        "co2_t",
        pf_raw.alias("pf_raw"),
        kvarh.alias("kvarh"),
    )
    pf_calc = F.when((kwh > 0) & (F.col("kvarh") > 0), kwh / F.sqrt(kwh * kwh + F.col("kvarh") * F.col("kvarh")))
    reps = {"pct": clip(F.col("pf_raw") / 100.0, 0.0, 1.0), "frac": clip(F.col("pf_raw"), 0.0, 1.0)}
    day_w = Window.partitionBy("meter_id", "ds")
    r = r.withColumn("_day_min", F.min("ts").over(day_w))
    aggs = [
        F.count(F.lit(1)).alias("n"),
        F.sum("kwh").alias("kwh_sum"),
        F.sum("co2_t").alias("co2_sum"),
        F.sum(F.when(kwh > 0, F.col("co2_t") / kwh)).alias("ci_sum"),
        F.count(F.when(kwh > 0, F.col("co2_t") / kwh)).alias("ci_n"),
        F.min("ts").alias("ts_min"),
        F.min(F.when(F.col("ts") > F.col("_day_min"), F.col("ts"))).alias("ts_second"),
        F.max("ts").alias("ts_max"),
        F.max("pf_raw").alias("pfraw_max"),
        F.sum("kvarh").alias("kvarh_sum"),
    ]
    for s, rep in reps.items():
        aggs += [F.sum(rep).alias(f"rep_{s}_sum"), F.count(rep).alias(f"rep_{s}_n")]
        for b in BRANCHES:
            pf = clip(F.coalesce(pf_calc, rep) if b == "der" else rep, PF_FLOOR, PF_CEIL)
            aggs += [F.sum(pf).alias(f"pf_{s}_{b}_sum"), F.count(pf).alias(f"pf_{s}_{b}_n")]
    return r.groupBy("meter_id", "ds").agg(*aggs)


def profiles_from_partials(stats: DataFrame) -> DataFrame:
    """Per meter: first two readings, interval, PF scale and branch, from day partials."""
    g = stats.groupBy("meter_id").agg(
        F.min("ts_min").alias("first_ts"),
        F.max("pfraw_max").alias("max_pf_raw"),
        F.sum("kvarh_sum").alias("total_kvarh"),
        *[F.sum(f"rep_{s}_sum").alias(f"_rs_{s}") for s in SCALES],
        *[F.sum(f"rep_{s}_n").alias(f"_rn_{s}") for s in SCALES],
    )
    second = (
        stats.join(g.select("meter_id", "first_ts"), "meter_id")
        .groupBy("meter_id")
        .agg(
            F.min(
                F.when(F.col("ts_min") == F.col("first_ts"), F.col("ts_second")).otherwise(F.col("ts_min"))
            ).alias("second_ts")
        )
    )
    p = g.join(second, "meter_id")
    percent = F.coalesce(F.col("max_pf_raw") > PERCENT_PF_LIMIT, F.lit(False))
    mean_rep = F.when(percent, F.try_divide("_rs_pct", "_rn_pct")).otherwise(F.try_divide("_rs_frac", "_rn_frac"))
    gap = (ntz_epoch_seconds("second_ts") - ntz_epoch_seconds("first_ts")).cast("double") / 3600.0
    interval = F.when(F.col("second_ts").isNull() | (gap <= 0), F.lit(DEFAULT_INTERVAL_H)).otherwise(gap)
    derived = F.coalesce((mean_rep > SATURATED_PF_MEAN) & (F.col("total_kvarh") > 0), F.lit(False))
    return p.select(
        "meter_id",
        interval.alias("interval_h"),
        percent.alias("percent_scale"),
        derived.alias("uses_derived"),
    )


def _chosen(prefix: str, suffix: str) -> Column:
    """The partial of the PF variant the meter's profile selects."""
    out = None
    for s in SCALES:
        for b in BRANCHES:
            cond = (F.col("percent_scale") == (s == "pct")) & (F.col("uses_derived") == (b == "der"))
            c = F.col(f"{prefix}_{s}_{b}_{suffix}")
            out = F.when(cond, c) if out is None else out.when(cond, c)
    return out


def daily_from_partials(stats: DataFrame, profiles: DataFrame) -> DataFrame:
    """The daily rollup rows of the meters in ``profiles``."""
    r = stats.join(profiles, "meter_id")
    return r.select(
        "meter_id",
        "ds",
        F.coalesce(F.col("kwh_sum"), F.lit(0.0)).alias("kwh"),
        F.coalesce(F.col("co2_sum"), F.lit(0.0)).alias("co2_t"),
        F.try_divide(_chosen("pf", "sum"), _chosen("pf", "n")).alias("avg_pf"),
        F.try_divide("ci_sum", "ci_n").alias("avg_ci"),
    )


def kpis_from_partials(stats: DataFrame, profiles: DataFrame) -> DataFrame:
    """The headline figures of the meters in ``profiles``."""
    r = stats.join(profiles, "meter_id")
    g = r.groupBy("meter_id", "interval_h").agg(
        F.sum("n").alias("n_rows"),
        F.min("ts_min").alias("period_start"),
        F.max("ts_max").alias("period_end"),
        F.coalesce(F.sum("kwh_sum"), F.lit(0.0)).alias("total_kwh"),
        F.coalesce(F.sum("co2_sum"), F.lit(0.0)).alias("total_co2_t"),
        F.try_divide(F.sum(_chosen("pf", "sum")), F.sum(_chosen("pf", "n"))).alias("avg_pf"),
        F.try_divide(F.sum("ci_sum"), F.sum("ci_n")).alias("avg_ci"),
    )
    return g.select(
        "meter_id", F.col("n_rows").cast("long"), "interval_h", "period_start", "period_end",
        "total_kwh", "total_co2_t", "avg_pf", "avg_ci",
    )


def _replace_meters(
    spark: SparkSession, store: ReadingStore, name: str, rows: DataFrame, meters_hit: DataFrame, buckets: list
) -> None:
    """Replaces the rows of ``meters_hit`` in a bucket-partitioned table by ``rows``,
    rewriting only the touched buckets."""
    old = store.read(spark, name)
    if old is not None:
        keep = old.filter(F.col("bucket").isin(buckets)).join(meters_hit, "meter_id", "left_anti")
        rows = keep.unionByName(rows.select(*keep.columns))
    store._overwrite(rows.checkpoint(eager=True), name, ["bucket"])


def apply_batches(
    spark: SparkSession,
    store: ReadingStore,
    raw: DataFrame,
    load_key: str | None = None,
    skip_applied: bool = True,
) -> dict:
    """Applies landed rows (one or more batches of ``interval_readings``) to the store.

    With ``skip_applied``, batches already recorded in ``applied`` are skipped (a
    scheduled refresh); a stream passes its micro-batch id as ``load_key`` instead, since
    replaying a micro-batch is harmless.  Returns counts of what was touched.  Partition
    keys of touched partitions are gathered on the driver; they are bounded by buckets x
    months (or days, for the daily table), not by rows.
    """
    if skip_applied:
        applied = store.applied_batches(spark)
        if applied is not None:
            raw = raw.join(applied.select("batch_id"), "batch_id", "left_anti")
    parsed = parse_readings(raw).checkpoint(eager=True)
    span = parsed.agg(F.min("batch_id"), F.max("batch_id"), F.count_distinct("batch_id")).first()
    if not span[2]:
        return {"batches": 0}
    batches = parsed.select("batch_id").distinct()
    key = load_key or f"batches-{span[0]}-{span[1]}-{span[2]}"

    bucket = meter_bucket(store.n_buckets)
    bad = parsed.filter(F.col("ts").isNull()).drop("ts").withColumn("load_key", F.lit(key))
    store._overwrite(bad.withColumn("bucket", bucket), "quarantine", ["load_key"])

    new = merge_current(parsed).withColumn("bucket", bucket).withColumn("period", store.period_of(F.col("ts")))
    new = new.checkpoint(eager=True)
    touched = new.select("bucket", "period").distinct().checkpoint(eager=True)
    parts = [tuple(r) for r in touched.collect()]

    # current: merge touched partitions with the new rows; the semi-join on the touched
    # partition keys (at most buckets x months rows) prunes the scan to those partitions
    existing = store.read(spark, "current")
    if existing is not None and parts:
        old = existing.join(F.broadcast(touched), ["bucket", "period"], "left_semi").select(*CURRENT_COLUMNS)
        merged = merge_current(old.unionByName(new.select(*CURRENT_COLUMNS)))
    else:
        merged = new.select(*CURRENT_COLUMNS)
    merged = (
        merged.withColumn("bucket", bucket)
        .withColumn("period", store.period_of(F.col("ts")))
        .checkpoint(eager=True)
    )
    if parts:
        store._overwrite(merged.sortWithinPartitions("meter_id", "ts"), "current", ["bucket", "period"])

    # day partials of touched (meter, ds)
    touched_days = new.select("meter_id", F.to_date("ts").alias("ds")).distinct()
    day_rows = (
        merged.withColumn("ds", F.to_date("ts")).join(touched_days, ["meter_id", "ds"], "left_semi").drop("ds")
    )
    fresh = day_partials(day_rows).withColumn("bucket", bucket)
    touched_buckets = sorted({p[0] for p in parts})
    old_stats = store.read(spark, "day_stats")
    if old_stats is not None:
        keep = old_stats.filter(F.col("bucket").isin(touched_buckets)).join(
            touched_days, ["meter_id", "ds"], "left_anti"
        )
        stats = keep.unionByName(fresh)
    else:
        stats = fresh
    stats = stats.checkpoint(eager=True)
    store._overwrite(stats, "day_stats", ["bucket"])

    # whole-meter figures, daily rows and KPIs of affected meters
    meters_hit = touched_days.select("meter_id").distinct()
    meter_stats = stats.join(meters_hit, "meter_id", "left_semi")
    prof = profiles_from_partials(meter_stats).checkpoint(eager=True)
    old_prof = store.read(spark, "profiles")
    if old_prof is not None:
        old_prof = old_prof.join(meters_hit, "meter_id", "left_semi").checkpoint(eager=True)
    new_kpis = kpis_from_partials(meter_stats, prof).withColumn("bucket", bucket)
    _replace_meters(spark, store, "kpis", new_kpis, meters_hit, touched_buckets)

    # Daily rows depend on whole-meter figures only through the PF scale and branch: only
    # touched days can change, plus every day of a meter whose PF choice flipped.
    if old_prof is not None:
        was = old_prof.select(
            "meter_id", F.col("percent_scale").alias("_ps"), F.col("uses_derived").alias("_ud")
        )
        flipped = (
            prof.join(was, "meter_id", "left")
            .filter(
                F.col("_ps").isNull()
                | (F.col("_ps") != F.col("percent_scale"))
                | (F.col("_ud") != F.col("uses_derived"))
            )
            .select("meter_id")
        )
        candidates = touched_days.unionByName(meter_stats.join(flipped, "meter_id", "left_semi").select("meter_id", "ds"))
    else:
        candidates = meter_stats.select("meter_id", "ds")
    candidates = candidates.distinct().checkpoint(eager=True)
    cand_days = sorted({r[0] for r in candidates.select("ds").distinct().collect()})
    new_daily = daily_from_partials(meter_stats.join(candidates, ["meter_id", "ds"], "left_semi"), prof)
    new_daily = new_daily.checkpoint(eager=True)

    old_daily = store.daily(spark)
    if old_daily is not None and cand_days:
        mine = old_daily.filter(F.col("ds").isin(cand_days)).join(candidates, ["meter_id", "ds"], "left_semi")
        cols = ["kwh", "co2_t", "avg_pf", "avg_ci"]
        same = None
        for c in cols:
            eq = F.col(f"n.{c}").eqNullSafe(F.col(f"o.{c}"))
            same = eq if same is None else same & eq
        cmp = new_daily.alias("n").join(mine.alias("o"), ["meter_id", "ds"], "full")
        changed_keys = cmp.filter(~same).select("meter_id", "ds")
    else:
        changed_keys = new_daily.select("meter_id", "ds")
    changed_keys = changed_keys.checkpoint(eager=True)
    days = sorted({r[0] for r in changed_keys.select("ds").distinct().collect()})
    if days:
        rewrite = new_daily.join(changed_keys, ["meter_id", "ds"], "left_semi")
        if old_daily is not None:
            untouched = old_daily.filter(F.col("ds").isin(days)).join(changed_keys, ["meter_id", "ds"], "left_anti")
            rewrite = untouched.unionByName(rewrite)
        store._overwrite(rewrite.checkpoint(eager=True), "daily", ["ds"])

    # The old PF choice is what tells which daily rows are stale, so it is replaced last: a
    # run that stops earlier is repeated in full by the next one.
    _replace_meters(spark, store, "profiles", prof.withColumn("bucket", bucket), meters_hit, touched_buckets)

    ids = batches.withColumn("applied_at", F.current_timestamp())
    ids.write.mode("append").parquet(store.path("applied"))
    return {"batches": int(span[2]), "partitions": len(parts), "days_rewritten": len(days)}
