"""What-if scenarios: power-factor correction and load shifting.

Power-factor correction is one grouped aggregate of conditional sums, so a sweep over
many targets is still a single pass (one set of sums per target).

Load shifting moves a share of the energy of the dirtiest intervals (carbon intensity at
or above a quantile) into the cleanest intervals, taken in ascending intensity until
the shifted energy (the budget) is used.  Energy is first totalled over ranges of intensity;
only the range in which a budget runs out is ordered, so neither a huge key nor a grid of
budgets needs a full sort.

Savings are indicative: "money saved" prices all shifted energy although consumption is
unchanged, and the line-loss reduction measured on low-PF rows is applied to all energy.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridlens.functions.columns import join_on_keys, sum0
from gridlens.operators.ordered import exact_quantiles, ordered_positions, quantile_column_name
from gridlens.operators.rollups import METER, pf_targets, recommend_pf_target
from gridlens.session import materialize

DEFAULT_TARGET_PF = 0.95
DEFAULT_LINE_LOSS_PCT = 2.0
DEFAULT_SHIFT_PCT = 0.10
DEFAULT_DIRTY_Q = 0.80
DEFAULT_CLEAN_Q = 0.20
DEFAULT_COST_PER_KWH = 8.0
INTENSITY_RANGES = 32
APPROXIMATE_RANK_ERROR = 0.001
# Floor of the used-energy denominator of the clean intensity.
USED_FLOOR = 1e-9

LOAD_SHIFT_COLUMNS = [
    "baseline_co2_t",
    "shifted_kwh",
    "dirty_ci",
    "clean_ci",
    "co2_saved_t",
    "co2_saved_pct",
    "money_saved",
    "n_dirty",
    "n_clean_used",
    "used_kwh",
]


# --------------------------------------------------------------------------- PF correction


def _correction_sums(target: Column, suffix: str = "") -> list[Column]:
    pf, kw = F.col("pf"), F.col("kw")
    q = pf.isNotNull() & (pf < target) & kw.isNotNull()
    red = kw * (F.tan(F.acos(pf)) - F.tan(F.acos(target))) * F.col("interval_h")
    a, b = kw / pf, kw / target
    return [
        F.count_if(q).alias(f"_nq{suffix}"),
        sum0(F.when(q, red)).alias(f"_red{suffix}"),
        F.sum(F.when(q, a * a - b * b)).alias(f"_num{suffix}"),
        F.sum(F.when(q, a * a)).alias(f"_den{suffix}"),
    ]


def _loss_reduction_pct(suffix: str = "") -> Column:
    num, den, nq = F.col(f"_num{suffix}"), F.col(f"_den{suffix}"), F.col(f"_nq{suffix}")
    ratio = F.greatest(num / den, F.lit(0.0))
    return F.when((nq == 0) | den.isNull() | (den <= 0), F.lit(0.0)).otherwise(100.0 * ratio)


def pf_correction(
    prepared: DataFrame,
    target_pf: float | str = DEFAULT_TARGET_PF,
    keys: Sequence[str] = METER,
) -> DataFrame:
    """Reactive-energy and line-loss reduction if rows below ``target_pf`` were corrected.

    ``target_pf`` is a number or the name of a column holding each row's target (constant
    within a key).  Columns: keys, avg_pf, target_pf, total_kvarh, kvarh_reduction,
    loss_reduction_pct.
    """
    target = F.lit(float(target_pf)) if not isinstance(target_pf, str) else F.col(target_pf)
    g = prepared.groupBy(*keys).agg(
        F.avg("pf").alias("avg_pf"),
        F.max(target).alias("target_pf"),
        sum0("kvarh").alias("total_kvarh"),
        *_correction_sums(target),
    )
    return g.select(
        *keys,
        "avg_pf",
        F.col("target_pf").cast("double").alias("target_pf"),
        "total_kvarh",
        F.col("_red").alias("kvarh_reduction"),
        _loss_reduction_pct().alias("loss_reduction_pct"),
    )


def _savings(total_kwh: Column, loss_pct: Column, avg_ci: Column, line_loss_pct: Column):
    kwh_saved = total_kwh * line_loss_pct / 100.0 * loss_pct / 100.0
    return kwh_saved, kwh_saved * F.coalesce(avg_ci, F.lit(0.0))


def pf_savings(
    prepared: DataFrame,
    target_pf: float | None = None,
    line_loss_pct: float = DEFAULT_LINE_LOSS_PCT,
    keys: Sequence[str] = METER,
) -> DataFrame:
    """Energy and CO2 saved by PF correction at a line loss of ``line_loss_pct``.

    The target defaults to each key's what-if target (mean PF + 0.02 within 0.80-0.99).
    Columns: keys, target_pf, loss_reduction_pct, kwh_saved, co2_saved_t.
    """
    base = prepared.groupBy(*keys).agg(
        F.avg("pf").alias("_avg_pf"), sum0("kwh").alias("_total_kwh"), F.avg("ci").alias("_avg_ci")
    )
    if target_pf is None:
        _, whatif = pf_targets("_avg_pf")
        base = base.withColumn("_target", whatif)
    else:
        base = base.withColumn("_target", F.lit(float(target_pf)))
    rows = join_on_keys(prepared, base.select(*keys, "_target"), keys)
    corr = pf_correction(rows, "_target", keys).select(*keys, "loss_reduction_pct")
    out = join_on_keys(base, corr, keys)
    kwh_saved, co2_saved = _savings(
        F.col("_total_kwh"), F.col("loss_reduction_pct"), F.col("_avg_ci"), F.lit(float(line_loss_pct))
    )
    return out.select(
        *keys,
        F.col("_target").alias("target_pf"),
        "loss_reduction_pct",
        kwh_saved.alias("kwh_saved"),
        co2_saved.alias("co2_saved_t"),
    )


def pf_target_sweep(
    prepared: DataFrame,
    targets: Sequence[float] | None = None,
    line_loss_pct: float = DEFAULT_LINE_LOSS_PCT,
    keys: Sequence[str] = METER,
) -> DataFrame:
    """PF correction and savings for every target (default 0.80 to 0.99 in steps of 0.01),
    computed in one aggregate pass.  Columns: keys, target_pf, kvarh_reduction,
    loss_reduction_pct, kwh_saved, co2_saved_t."""
    targets = list(targets) if targets is not None else [k / 100 for k in range(80, 100)]
    aggs = [sum0("kwh").alias("_total_kwh"), F.avg("ci").alias("_avg_ci")]
    for i, t in enumerate(targets):
        aggs += _correction_sums(F.lit(float(t)), suffix=str(i))
    g = prepared.groupBy(*keys).agg(*aggs)
    per_target = []
    for i, t in enumerate(targets):
        loss = _loss_reduction_pct(str(i))
        kwh_saved, co2_saved = _savings(F.col("_total_kwh"), loss, F.col("_avg_ci"), F.lit(float(line_loss_pct)))
        per_target.append(
            F.struct(
                F.lit(float(t)).alias("target_pf"),
                F.col(f"_red{i}").alias("kvarh_reduction"),
                loss.alias("loss_reduction_pct"),
                kwh_saved.alias("kwh_saved"),
                co2_saved.alias("co2_saved_t"),
            )
        )
    return g.select(*keys, F.inline(F.array(*per_target)))


def capacitor_sizing(prepared: DataFrame, meters: DataFrame, q: float = 0.99) -> DataFrame:
    """Per meter: the capacitor bank (kvar) that lifts all but the top 1 - ``q`` of readings
    to the advised power factor, the largest need, and how many readings exceed the rated
    apparent power before and after (NULL without a registered rating)."""
    target = recommend_pf_target(prepared).select("meter_id", F.col("advised_target").alias("target_pf"))
    low = F.col("pf") < F.col("target_pf")
    need = F.when(
        F.col("kw").isNotNull() & F.col("pf").isNotNull(),
        F.when(low & (F.col("kw") > 0), F.col("kw") * (F.tan(F.acos("pf")) - F.tan(F.acos("target_pf")))).otherwise(0.0),
    )
    rows = (
        prepared.select("meter_id", "kw", "pf", "kva")
        .join(target, "meter_id")
        .join(meters.select("meter_id", "rated_kva"), "meter_id", "left")
        .withColumn("need", need)
    )
    corrected = F.when(low, F.col("kw") / F.col("target_pf")).otherwise(F.col("kva"))
    rated = F.col("rated_kva")
    figures = rows.groupBy("meter_id", "target_pf", "rated_kva").agg(
        F.max("need").alias("max_kvar"),
        F.count_if(F.col("kva") > rated).alias("_over"),
        F.count_if(corrected > rated).alias("_after"),
    )
    bank = exact_quantiles(rows, ["meter_id"], "need", [q])
    return figures.join(bank, "meter_id", "left").select(
        "meter_id",
        "target_pf",
        F.col(quantile_column_name(q)).alias("bank_kvar"),
        "max_kvar",
        "rated_kva",
        F.when(rated.isNotNull(), F.col("_over")).alias("n_over_rated"),
        F.when(rated.isNotNull(), F.col("_after")).alias("n_over_corrected"),
    )


# --------------------------------------------------------------------------- load shift


def usable_intervals(prepared: DataFrame, keys: Sequence[str], tie: Sequence[str]) -> DataFrame:
    """Rows with an intensity (so kwh > 0), narrowed to what load shifting needs and written
    once, as several passes follow."""
    cols = list(dict.fromkeys([*keys, *tie, "ci", "kwh"]))
    rows = prepared.filter(F.col("ci").isNotNull()).select(*cols)
    return materialize(rows, "usable").withColumn("cikwh", F.col("ci") * F.col("kwh"))


def _thresholds(usable: DataFrame, keys: Sequence[str], probs: Sequence[float], approximate: bool = False) -> DataFrame:
    found = exact_quantiles(usable, keys, "ci", list(dict.fromkeys(probs)), APPROXIMATE_RANK_ERROR if approximate else 0.0)
    return materialize(found.drop("key_n"), "thresholds")


def _pools(
    usable: DataFrame, keys: Sequence[str], thresholds: DataFrame, dirty_qs: Sequence[float], clean_q: float
) -> DataFrame:
    """Per key and dirty quantile index i: n_dirty_i, dirty_kwh_i, dirty_ci_i, plus
    clean_kwh, n_usable and the lowest ci."""
    r = join_on_keys(usable, thresholds, keys)
    ci = F.col("ci")
    aggs = [
        F.count(ci).alias("n_usable"),
        F.min(ci).alias("_first_ci"),
        F.sum(F.when(ci <= F.col(quantile_column_name(clean_q)), F.col("kwh"))).alias("clean_kwh"),
    ]
    for i, q in enumerate(dirty_qs):
        dirty = ci >= F.col(quantile_column_name(q))
        aggs += [
            F.count_if(dirty).alias(f"n_dirty_{i}"),
            F.sum(F.when(dirty, F.col("kwh"))).alias(f"dirty_kwh_{i}"),
            F.sum(F.when(dirty, F.col("cikwh"))).alias(f"_dirty_cikwh_{i}"),
        ]
    g = r.groupBy(*keys).agg(*aggs).where("n_usable > 0")
    for i in range(len(dirty_qs)):
        g = g.withColumn(
            f"dirty_ci_{i}", F.col(f"_dirty_cikwh_{i}") / F.greatest(F.col(f"dirty_kwh_{i}"), F.lit(USED_FLOOR))
        )
    return materialize(join_on_keys(g, thresholds, keys), "pools")


def _by_range(usable: DataFrame, keys: Sequence[str], budgets: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``usable`` with the number ``_range`` of the key's intensity range each row is in, and
    per key and budget ``_b<j>``: the range ``_at<j>`` in which it runs out (NULL if it doesn't)
    and the rows, energy and CO2 of the ranges before, ``_n<j>``, ``_k<j>`` and ``_c<j>``."""
    shares = [k / INTENSITY_RANGES for k in range(1, INTENSITY_RANGES)]
    edges = usable.groupBy(*keys).agg(F.percentile_approx("ci", shares, 1000).alias("_edges"))
    ranged = join_on_keys(usable, materialize(edges, "edges"), keys)
    ranged = ranged.withColumn("_range", F.size(F.filter("_edges", lambda e: e < F.col("ci")))).drop("_edges")
    totals = ranged.groupBy(*keys, "_range").agg(F.count("ci").alias("n"), F.sum("kwh").alias("k"), F.sum("cikwh").alias("c"))
    order = Window.partitionBy(*keys or [F.lit(1)]).orderBy("_range")
    summed = join_on_keys(totals.withColumn("_upto", F.sum("k").over(order)), budgets, keys)
    aggs = []
    for j in range(sum(c.startswith("_b") for c in budgets.columns)):
        fits = F.col("_upto") <= F.col(f"_b{j}")
        aggs += [F.max(f"_b{j}").alias(f"_b{j}"), F.min(F.when(~fits, F.col("_range"))).alias(f"_at{j}")]
        aggs += [F.coalesce(F.sum(F.when(fits, F.col(c))), F.lit(0)).alias(f"_{c}{j}") for c in "nkc"]
    return ranged, materialize(summed.groupBy(*keys).agg(*aggs), "ranges")


def _allocated(usable: DataFrame, keys: Sequence[str], budgets: DataFrame) -> DataFrame:
    """Per key and budget ``_b<j>``: rows, energy and CO2 of the cleanest intervals that fit in
    it, ``_nu<j>``, ``_uk<j>`` and ``_uc<j>``."""
    keys = list(keys)
    ranged, limits = _by_range(usable, keys, budgets)
    numbers = range(sum(c.startswith("_b") for c in budgets.columns))
    last = F.array_compact(F.array(*[F.col(f"_at{j}") for j in numbers]))
    # The ranges in which budgets run out, as rows: joined by key, they keep only theirs.
    wanted = limits.select(*keys, F.explode(F.array_distinct(last)).alias("_range"))
    near = ranged.join(F.broadcast(wanted) if not keys else wanted, [*keys, "_range"], "left_semi")
    placed = ordered_positions(near, [*keys, "_range"], ["ci", *_ties(near, keys)], running=["kwh"])
    placed = join_on_keys(placed, limits, keys)
    inside = []
    for j in numbers:
        fits = (F.col("_range") == F.col(f"_at{j}")) & (F.col(f"_k{j}") + F.col("run_kwh") <= F.col(f"_b{j}"))
        inside += [F.count_if(fits).alias(f"_in{j}"), F.sum(F.when(fits, F.col("kwh"))).alias(f"_ik{j}"),
                   F.sum(F.when(fits, F.col("cikwh"))).alias(f"_ic{j}")]
    both = join_on_keys(limits, placed.groupBy(*keys).agg(*inside), keys, "left")
    add = lambda a, b: F.col(a) + F.coalesce(F.col(b), F.lit(0))
    return both.select(*keys, *[c for j in numbers for c in (
        add(f"_n{j}", f"_in{j}").alias(f"_nu{j}"), add(f"_k{j}", f"_ik{j}").alias(f"_uk{j}"), add(f"_c{j}", f"_ic{j}").alias(f"_uc{j}"))])


def _ties(usable: DataFrame, keys: Sequence[str]) -> list[str]:
    """The columns that order rows of equal intensity."""
    return [c for c in usable.columns if c not in (*keys, "ci", "kwh", "cikwh", "_range")]


def load_shift_grid(
    prepared: DataFrame,
    shift_pcts: Sequence[float],
    dirty_qs: Sequence[float],
    clean_q: float = DEFAULT_CLEAN_Q,
    cost_per_kwh: float | str = DEFAULT_COST_PER_KWH,
    keys: Sequence[str] = METER,
    tie: Sequence[str] = ("ts",),
    approximate: bool = False,
    cost_table: DataFrame | None = None,
    thresholds: DataFrame | None = None,
) -> DataFrame:
    """Load-shift results for every (shift_pct, dirty_q) pair.

    Columns: keys, shift_pct, dirty_q, then ``LOAD_SHIFT_COLUMNS``.  ``cost_per_kwh`` is a
    number, or the name of a column of ``cost_table`` (one row per key) such as a tariff.
    ``approximate`` takes the intensity quantiles of large keys from sketches.
    ``thresholds`` are those quantiles where they are known (see ``pool_thresholds``).
    """
    keys = list(keys)
    usable = usable_intervals(prepared, keys, tie)
    if thresholds is None:
        thresholds = _thresholds(usable, keys, [*dirty_qs, clean_q], approximate)
    pools = _pools(usable, keys, thresholds, dirty_qs, clean_q)

    grid = [(s, i) for i in range(len(dirty_qs)) for s in shift_pcts]
    budgets = pools.select(
        *keys, *[(F.lit(float(s)) * F.col(f"dirty_kwh_{i}")).alias(f"_b{j}") for j, (s, i) in enumerate(grid)]
    )
    alloc = _allocated(usable, keys, budgets)
    res = join_on_keys(pools, alloc, keys)
    res = join_on_keys(res, budgets, keys)

    baseline = prepared.groupBy(*keys).agg(sum0("co2_t").alias("baseline_co2_t"))
    if isinstance(cost_per_kwh, str):
        costs = cost_table.select(*keys, F.col(cost_per_kwh).alias("_cost"))
        baseline = join_on_keys(baseline, costs, keys, "left")
    else:
        baseline = baseline.withColumn("_cost", F.lit(float(cost_per_kwh)))
    out = join_on_keys(baseline, res, keys, "left")

    rows = []
    for j, (s, i) in enumerate(grid):
        b, nu = F.col(f"_b{j}"), F.col(f"_nu{j}")
        has = F.col("n_usable").isNotNull()
        none_fit = nu == 0
        used_kwh = F.when(none_fit, b).otherwise(F.col(f"_uk{j}"))
        used_ci = F.when(none_fit, F.col("_first_ci") * b).otherwise(F.col(f"_uc{j}"))
        clean_ci = used_ci / F.greatest(used_kwh, F.lit(USED_FLOOR))
        dirty_ci = F.col(f"dirty_ci_{i}")
        saved = b * (dirty_ci - clean_ci)
        pct = F.when(F.col("baseline_co2_t") > 0, 100.0 * saved / F.col("baseline_co2_t"))
        zero = F.lit(0.0)
        rows.append(
            F.struct(
                F.lit(float(s)).alias("shift_pct"),
                F.lit(float(dirty_qs[i])).alias("dirty_q"),
                F.col("baseline_co2_t").alias("baseline_co2_t"),
                F.when(has, b).otherwise(zero).alias("shifted_kwh"),
                F.when(has, dirty_ci).alias("dirty_ci"),
                F.when(has, clean_ci).alias("clean_ci"),
                F.when(has, saved).otherwise(zero).alias("co2_saved_t"),
                F.when(has, pct).alias("co2_saved_pct"),
                F.when(has, b * F.col("_cost")).otherwise(zero).alias("money_saved"),
                F.when(has, F.col(f"n_dirty_{i}")).otherwise(F.lit(0)).cast("long").alias("n_dirty"),
                F.when(has, F.when(none_fit, F.lit(1)).otherwise(nu)).otherwise(F.lit(0)).cast("long").alias(
                    "n_clean_used"
                ),
                F.when(has, used_kwh).otherwise(zero).alias("used_kwh"),
            )
        )
    return out.select(*keys, F.inline(F.array(*rows)))


def load_shift(
    prepared: DataFrame,
    shift_pct: float = DEFAULT_SHIFT_PCT,
    dirty_q: float = DEFAULT_DIRTY_Q,
    clean_q: float = DEFAULT_CLEAN_Q,
    cost_per_kwh: float | str = DEFAULT_COST_PER_KWH,
    keys: Sequence[str] = METER,
    tie: Sequence[str] = ("ts",),
    approximate: bool = False,
    cost_table: DataFrame | None = None,
    thresholds: DataFrame | None = None,
) -> DataFrame:
    """CO2 and money saved by moving ``shift_pct`` of dirty-interval energy into the
    cleanest intervals.  One row per key of ``prepared``; see ``LOAD_SHIFT_COLUMNS``."""
    g = load_shift_grid(
        prepared, [shift_pct], [dirty_q], clean_q, cost_per_kwh, keys, tie, approximate, cost_table, thresholds
    )
    return g.select(*keys, *LOAD_SHIFT_COLUMNS)


def load_shift_sweep(
    prepared: DataFrame,
    shift_pcts: Sequence[float] | None = None,
    dirty_qs: Sequence[float] = (0.70, 0.80, 0.90),
    keys: Sequence[str] = METER,
) -> DataFrame:
    """Load shift over a grid: shift 0.05 to 0.50 in steps of 0.05 by dirty quantile."""
    shift_pcts = list(shift_pcts) if shift_pcts is not None else [k / 20 for k in range(1, 11)]
    g = load_shift_grid(prepared, shift_pcts, dirty_qs, keys=keys)
    return g.select(
        *keys,
        "shift_pct",
        "dirty_q",
        "shifted_kwh",
        "co2_saved_t",
        "co2_saved_pct",
        "money_saved",
        "n_dirty",
        "n_clean_used",
        "used_kwh",
    )


def intensity_pools(
    prepared: DataFrame,
    dirty_q: float = DEFAULT_DIRTY_Q,
    clean_q: float = DEFAULT_CLEAN_Q,
    keys: Sequence[str] = METER,
    tie: Sequence[str] = ("ts",),
) -> DataFrame:
    """Dirty and clean pools by intensity quantiles (counting rows, not energy): their
    energy, the dirty row count and the energy-weighted dirty intensity."""
    usable = usable_intervals(prepared, keys, tie)
    pools = _pools(usable, keys, _thresholds(usable, keys, [dirty_q, clean_q]), [dirty_q], clean_q)
    return pools.select(
        *keys,
        F.col("n_usable").cast("long").alias("n_usable"),
        F.col(quantile_column_name(dirty_q)).alias("dirty_threshold"),
        F.col(quantile_column_name(clean_q)).alias("clean_threshold"),
        F.col("n_dirty_0").cast("long").alias("n_dirty"),
        F.col("dirty_kwh_0").alias("dirty_kwh"),
        F.col("clean_kwh").alias("clean_kwh"),
        F.col("dirty_ci_0").alias("dirty_ci"),
    )


def pool_thresholds(
    pools: DataFrame, dirty_q: float = DEFAULT_DIRTY_Q, clean_q: float = DEFAULT_CLEAN_Q, keys: Sequence[str] = METER
) -> DataFrame:
    """The thresholds that ``intensity_pools`` has found with these quantiles, for load shifts
    over the same rows: exact quantiles take several passes."""
    names = {"dirty_threshold": dirty_q, "clean_threshold": clean_q}
    return pools.select(*keys, *[F.col(c).alias(quantile_column_name(q)) for c, q in names.items()])


def clean_allocation(
    prepared: DataFrame,
    shift_pct: float = DEFAULT_SHIFT_PCT,
    dirty_q: float = DEFAULT_DIRTY_Q,
    keys: Sequence[str] = METER,
    tie: Sequence[str] = ("ts",),
    thresholds: DataFrame | None = None,
) -> DataFrame:
    """The cleanest intervals that receive the shifted energy, in ascending intensity:
    rows whose running energy stays within the budget, or the first row holding the whole
    budget when none fits.  Columns: keys, pos, *tie, ci, kwh, used_kwh.  ``thresholds`` as in
    ``load_shift_grid``."""
    keys = list(keys)
    usable = usable_intervals(prepared, keys, tie)
    if thresholds is None:
        thresholds = _thresholds(usable, keys, [dirty_q])
    pools = _pools(usable, keys, thresholds, [dirty_q], dirty_q)
    budgets = pools.select(*keys, (F.lit(float(shift_pct)) * F.col("dirty_kwh_0")).alias("_b0"))
    ranged, limits = _by_range(usable, keys, budgets)
    near = join_on_keys(ranged, limits.select(*keys, "_b0", "_at0"), keys)
    near = near.where(F.col("_range") <= F.coalesce("_at0", "_range")).drop("_range", "_at0")
    r = ordered_positions(near, keys, ["ci", *tie], running=["kwh"])
    fits = F.col("run_kwh") <= F.col("_b0")
    used = F.when(fits, F.col("kwh")).otherwise(F.col("_b0"))
    return r.filter(fits | (F.col("pos") == 1)).select(*keys, "pos", *tie, "ci", "kwh", used.alias("used_kwh"))
