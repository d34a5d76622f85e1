"""Profiling of prepared readings: correlations, column classes, distribution summaries
and multicollinearity.

Every statistic is a grouped aggregate that Spark computes partially before the
shuffle (co-moments for correlations and covariances, counts and extremes), except the
exact percentiles, which use the distributed ordering of ``ordered``.  Only the final
7 x 7 solve of the variance inflation factors runs in pandas, on one small row per meter.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridlens.functions.columns import join_on_keys
from gridlens.operators.ordered import exact_quantiles, quantile_column_name, quantile_table
from gridlens.operators.rollups import METER
from gridlens.session import materialize

# Measures and calendar fields of the correlation matrix, in display order.
CORRELATION_COLUMNS = ["kwh", "co2_t", "kvarh", "pf", "kva", "ci", "hour", "month", "weekday"]
# Columns of the collinearity (VIF) analysis.
COLLINEARITY_COLUMNS = ["kw", "kvarh", "kva", "ci", "hour", "month", "weekday"]
# Numeric columns of prepared readings, summarised by ``numeric_summary``.
NUMERIC_COLUMNS = [
    "hour",
    "month",
    "weekday",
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
# Calendar fields that are always discrete.
CALENDAR_FIELDS = ["hour", "month", "weekday"]
SUMMARY_PROBS = [0.05, 0.25, 0.5, 0.75, 0.95]
# Below this 1 - R^2 a column is an exact linear combination of the others.
SINGULAR_TOL = 1e-12


def joint_moments(prepared: DataFrame, cols: Sequence[str], keys: Sequence[str]) -> DataFrame:
    """Sums that correlations need, per key and set of ``cols`` present: ``n``, and as arrays
    the sums, least and greatest values of each column (``s``, ``low``, ``high``) and the sums
    of products of each pair (``p``, a row per column).  Columns count from their mean over
    the key, so that no digits are lost.  Tables of different rows with the same means add up."""
    keys = list(keys)
    means = materialize(prepared.groupBy(*keys).agg(*[F.avg(c).alias(f"_mean{i}") for i, c in enumerate(cols)]), "means")
    rows = join_on_keys(prepared.select(*keys, *cols), means, keys)
    rows = rows.select(*keys, *[(F.col(c).cast("double") - F.col(f"_mean{i}")).alias(f"_x{i}") for i, c in enumerate(cols)])
    x = [F.col(f"_x{i}") for i in range(len(cols))]
    present = sum((F.when(v.isNotNull(), 1 << i).otherwise(0) for i, v in enumerate(x)), F.lit(0))
    return rows.groupBy(*keys, present.alias("present")).agg(
        F.count(F.lit(1)).alias("n"), F.array(*[F.sum(v) for v in x]).alias("s"),
        F.array(*[F.min(v) for v in x]).alias("low"), F.array(*[F.max(v) for v in x]).alias("high"),
        F.array(*[F.array(*[F.sum(x[i] * x[j]) for j in range(i + 1)]) for i in range(len(x))]).alias("p"),
    )


def pairwise_correlations(
    prepared: DataFrame, cols: Sequence[str] = CORRELATION_COLUMNS, keys: Sequence[str] = METER
) -> DataFrame:
    """Pearson r of every ordered pair of ``cols`` over the rows where both are present;
    NULL with fewer than two such rows or a constant column.  Columns: keys, col_a,
    col_b, r."""
    keys, cols = list(keys), list(cols)
    cells = []
    for i in range(len(cols)):
        for j in range(i + 1):
            both = F.col("present").bitwiseAND((1 << i) | (1 << j)) == ((1 << i) | (1 << j))
            own = {"n": F.col("n"), "sa": F.col("s")[i], "sb": F.col("s")[j], "ab": F.col("p")[i][j], "aa": F.col("p")[i][i], "bb": F.col("p")[j][j]}
            spread = {"la": F.col("low")[i], "lb": F.col("low")[j], "ha": F.col("high")[i], "hb": F.col("high")[j]}
            # Pairs that aren't present together stay, without figures, as their r is NULL.
            cells.append(F.struct(F.lit(i).alias("i"), F.lit(j).alias("j"), *[F.when(both, c).alias(n) for n, c in (own | spread).items()]))
    pairs = joint_moments(prepared, cols, keys).select(*keys, F.inline(F.array(*cells)))
    sums = pairs.groupBy(*keys, "i", "j").agg(
        *[F.sum(c).alias(c) for c in ("n", "sa", "sb", "ab", "aa", "bb")], *[F.min(c).alias(c) for c in ("la", "lb")],
        *[F.max(c).alias(c) for c in ("ha", "hb")])
    about = lambda p, a, b: F.col(p) - F.col(a) * F.col(b) / F.col("n")
    r = F.try_divide(about("ab", "sa", "sb"), F.sqrt(about("aa", "sa", "sa")) * F.sqrt(about("bb", "sb", "sb")))
    # Rounding can carry r past 1 by a last digit.
    r = F.when(F.col("i") == F.col("j"), 1.0).otherwise(F.greatest(F.lit(-1.0), F.least(F.lit(1.0), r)))
    r = F.when((F.col("ha") > F.col("la")) & (F.col("hb") > F.col("lb")), r)
    names = F.array(*[F.lit(c) for c in cols])
    way = lambda a, b: F.struct(names[F.col(a)].alias("col_a"), names[F.col(b)].alias("col_b"), r.alias("r"))
    ways = F.when(F.col("i") == F.col("j"), F.array(way("i", "j"))).otherwise(F.array(way("i", "j"), way("j", "i")))
    return sums.select(*keys, F.inline(ways))


def strong_correlations(
    corr: DataFrame, threshold: float = 0.7, n: int = 5, keys: Sequence[str] = METER
) -> DataFrame:
    """Up to ``n`` distinct pairs (col_a < col_b) with |r| >= ``threshold``, strongest
    first (ties by names).  Columns: keys, rank, col_a, col_b, abs_r."""
    strong = corr.filter(
        (F.col("col_a") < F.col("col_b")) & F.col("r").isNotNull() & (F.abs("r") >= threshold)
    ).withColumn("abs_r", F.abs("r"))
    w = Window.partitionBy(*keys).orderBy(F.desc("abs_r"), "col_a", "col_b")
    return (
        strong.withColumn("rank", F.row_number().over(w))
        .filter(F.col("rank") <= n)
        .select(*keys, F.col("rank").cast("int"), "col_a", "col_b", "abs_r")
    )


def classify_columns(prepared: DataFrame, keys: Sequence[str] = METER) -> DataFrame:
    """Class of every column but the keys: 'categorical' (strings, dates, timestamps),
    'discrete' (calendar fields, and integer columns with at most
    min(20, max(10, floor(0.05 n))) distinct values) or 'continuous'."""
    fields = [f for f in prepared.schema.fields if f.name not in keys]
    integral = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)
    numeric = integral + (T.FloatType, T.DoubleType, T.DecimalType)
    counted = [f.name for f in fields if isinstance(f.dataType, integral) and f.name not in CALENDAR_FIELDS]
    aggs = [F.count(F.lit(1)).alias("_n")] + [F.count_distinct(c).alias(f"_d_{c}") for c in counted]
    g = prepared.groupBy(*keys).agg(*aggs)
    limit = F.least(F.lit(20), F.greatest(F.lit(10), F.floor(F.col("_n") * 0.05)))
    cells = []
    for f in fields:
        if f.name in CALENDAR_FIELDS:
            kind = F.lit("discrete")
        elif f.name in counted:
            kind = F.when(F.col(f"_d_{f.name}") <= limit, "discrete").otherwise("continuous")
        elif isinstance(f.dataType, numeric):
            kind = F.lit("continuous")
        else:
            kind = F.lit("categorical")
        cells.append(F.struct(F.lit(f.name).alias("column_name"), kind.alias("kind")))
    return g.select(*keys, F.inline(F.array(*cells)))


def _summary(prepared: DataFrame, cols: Sequence[str], keys: Sequence[str], rank_error: float = 0.0) -> DataFrame:
    keys = list(keys)
    moments = prepared.groupBy(*keys).agg(*[
        F.struct(
            F.count(c).alias("n"), F.avg(c).alias("mean"), F.stddev_samp(F.col(c).cast("double")).alias("std"),
            F.min(c).cast("double").alias("min"), F.max(c).cast("double").alias("max"),
        ).alias(f"_m{i}") for i, c in enumerate(cols)])
    both = join_on_keys(moments, quantile_table(prepared, keys, cols, SUMMARY_PROBS, rank_error), keys)
    cells = []
    for i, c in enumerate(cols):
        m, q = F.col(f"_m{i}"), F.col(f"_q{i}")
        cells.append(F.struct(
            F.lit(c).alias("column_name"), m["n"].alias("n"), m["mean"].alias("mean"),
            F.when(m["n"] >= 2, m["std"]).alias("std"), m["min"].alias("min"),
            *[q[k].alias(f"p{round(100 * p):02d}") for k, p in enumerate(SUMMARY_PROBS)], m["max"].alias("max"),
        ))
    return both.select(*keys, F.inline(F.array(*cells)))


def numeric_summary(
    prepared: DataFrame, cols: Sequence[str] = NUMERIC_COLUMNS, keys: Sequence[str] = METER
) -> DataFrame:
    """Per key and numeric column: n, mean, sample std, min, exact p05/p25/p50/p75/p95
    and max over non-NULL values."""
    return _summary(prepared, cols, keys)


def approx_numeric_summary(
    prepared: DataFrame, cols: Sequence[str] = NUMERIC_COLUMNS, keys: Sequence[str] = METER
) -> DataFrame:
    """As ``numeric_summary`` with percentiles from a bounded sketch (rank error
    below 0.001); n, mean, std and extremes stay exact."""
    return _summary(prepared, cols, keys, rank_error=0.001)


def density_histogram(
    prepared: DataFrame, col: str = "kwh", bins: int = 50, keys: Sequence[str] = METER
) -> DataFrame:
    """Equal-width histogram of ``col`` on [min, max] with ``bins`` bins (the last one
    closed) and densities count / (n * width).  A constant column gives one bin with NULL
    density.  Columns: keys, bin, bin_lo, bin_hi, count, density."""
    keys = list(keys)
    vals = prepared.select(*keys, F.col(col).cast("double").alias("_v")).filter(F.col("_v").isNotNull())
    stats = vals.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("_n"), F.min("_v").alias("_lo"), F.max("_v").alias("_hi")
    )
    width = (F.col("_hi") - F.col("_lo")) / float(bins)
    stats = stats.withColumn("_w", width)
    binned = join_on_keys(vals, stats, keys).withColumn(
        "bin",
        F.when(F.col("_w") > 0, F.least(F.floor((F.col("_v") - F.col("_lo")) / F.col("_w")) + 1, F.lit(bins)))
        .otherwise(F.lit(1))
        .cast("int"),
    )
    counts = binned.groupBy(*keys, "bin").agg(F.count(F.lit(1)).alias("count"))
    n_bins = F.when(F.col("_w") > 0, F.lit(bins)).otherwise(F.lit(1))
    grid = stats.select(*keys, "_n", "_lo", "_hi", "_w", F.explode(F.sequence(F.lit(1), n_bins)).alias("bin"))
    out = grid.join(counts, [*keys, "bin"], "left")
    cnt = F.coalesce(F.col("count"), F.lit(0)).cast("long")
    const = F.col("_w") == 0
    return out.select(
        *keys,
        "bin",
        F.when(const, F.col("_lo")).otherwise(F.col("_lo") + (F.col("bin") - 1) * F.col("_w")).alias("bin_lo"),
        F.when(const, F.col("_lo")).otherwise(F.col("_lo") + F.col("bin") * F.col("_w")).alias("bin_hi"),
        cnt.alias("count"),
        F.when(~const, cnt / (F.col("_n") * F.col("_w"))).alias("density"),
    )


def box_summary(prepared: DataFrame, col: str = "kwh", keys: Sequence[str] = METER) -> DataFrame:
    """Box-plot figures of ``col``: min, q1, median, q3, max and the interquartile range
    (whiskers span the full range)."""
    keys = list(keys)
    vals = prepared.select(*keys, F.col(col).cast("double").alias("_v")).filter(F.col("_v").isNotNull())
    ext = vals.groupBy(*keys).agg(F.min("_v").alias("min"), F.max("_v").alias("max"))
    q = exact_quantiles(vals, keys, "_v", [0.25, 0.5, 0.75])
    q1, med, q3 = (F.col(quantile_column_name(p)) for p in (0.25, 0.5, 0.75))
    return join_on_keys(ext, q, keys).select(
        *keys, "min", q1.alias("q1"), med.alias("median"), q3.alias("q3"), "max", (q3 - q1).alias("iqr")
    )


def _complete_rows(prepared: DataFrame, cols: Sequence[str], keys: Sequence[str]) -> DataFrame:
    cond = None
    for c in cols:
        ok = F.col(c).isNotNull() & ~F.isnan(F.col(c).cast("double"))
        cond = ok if cond is None else cond & ok
    return prepared.select(*keys, *[F.col(c).cast("double").alias(c) for c in cols]).filter(cond)


def constant_columns(
    prepared: DataFrame, cols: Sequence[str] = COLLINEARITY_COLUMNS, keys: Sequence[str] = METER
) -> DataFrame:
    """Per key with complete rows (all ``cols`` present): whether each column is constant
    (minimum equals maximum) on them."""
    rows = _complete_rows(prepared, cols, keys)
    g = rows.groupBy(*keys).agg(*[(F.min(c) == F.max(c)).alias(f"_k_{c}") for c in cols])
    cells = [F.struct(F.lit(c).alias("column_name"), F.col(f"_k_{c}").alias("is_constant")) for c in cols]
    return g.select(*keys, F.inline(F.array(*cells)))


def variance_inflation(
    prepared: DataFrame,
    cols: Sequence[str] = COLLINEARITY_COLUMNS,
    keys: Sequence[str] = METER,
    min_rows: int = 8,
) -> DataFrame:
    """Variance inflation factor of each non-constant column of ``cols`` on the complete
    rows of keys with at least ``min_rows`` of them.  Columns: keys, feature, vif."""
    keys = list(keys)
    cols = list(cols)
    rows = _complete_rows(prepared, cols, keys)
    aggs = [F.count(F.lit(1)).alias("_n")]
    aggs += [(F.min(c) == F.max(c)).alias(f"_k{i}") for i, c in enumerate(cols)]
    for i in range(len(cols)):
        for j in range(i, len(cols)):
            aggs.append(F.covar_pop(cols[i], cols[j]).alias(f"_c{i}_{j}"))
    g = rows.groupBy(*keys).agg(*aggs).filter(F.col("_n") >= min_rows)
    key_fields = [f for f in g.schema.fields if f.name in keys]
    schema = T.StructType(
        key_fields + [T.StructField("feature", T.StringType()), T.StructField("vif", T.DoubleType())]
    )
    ncol = len(cols)
    singular_tol = SINGULAR_TOL

    def _vif_from_covariance(cov: np.ndarray, names: list[str]) -> list[tuple[str, float]]:
        """VIF of each column from the covariance matrix of the non-constant columns: R^2 of
        the least-squares fit of the column on the others (with intercept, which centring
        provides), computed on the correlation scale for conditioning."""
        k = len(names)
        if k == 0:
            return []
        sd = np.sqrt(np.diag(cov))
        corr = cov / np.outer(sd, sd)
        out = []
        for j in range(k):
            others = [i for i in range(k) if i != j]
            if not others:
                r2 = 0.0
            else:
                a = corr[np.ix_(others, others)]
                b = corr[others, j]
                beta, *_ = np.linalg.lstsq(a, b, rcond=None)
                r2 = float(b @ beta)
            resid = 1.0 - r2
            out.append((names[j], float("inf") if resid < singular_tol else 1.0 / resid))
        return out

    def solve(batches):
        for pdf in batches:
            out = []
            for rec in pdf.to_dict("records"):
                keep = [i for i in range(ncol) if not rec[f"_k{i}"]]
                cov = np.empty((len(keep), len(keep)))
                for a, i in enumerate(keep):
                    for b, j in enumerate(keep):
                        lo, hi = min(i, j), max(i, j)
                        cov[a, b] = rec[f"_c{lo}_{hi}"]
                for name, vif in _vif_from_covariance(cov, [cols[i] for i in keep]):
                    out.append({**{k: rec[k] for k in keys}, "feature": name, "vif": vif})
            yield pd.DataFrame(out, columns=[f.name for f in schema.fields])

    return g.mapInPandas(solve, schema)
