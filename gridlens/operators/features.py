"""Daily series and the 51 forecast predictors.

The daily series has one row per meter and day, so a meter's series is bounded by the
length of its history (a few hundred rows per year) however many readings it has.
Windows partitioned by meter are therefore safe here, unlike over raw readings.
Offsets count rows, not days: a gap in the series is not filled.

Predictors (51): ``lag_1``..``lag_28``; rolling mean, sample std and median of the
previous 3, 7, 14, 21 and 28 rows (current row excluded, NULL until the frame is
full); ``same_weekday_last_week`` (lag 7); weekday (Monday 0), month, weekend flag; and
sine/cosine of the day of year at one and two cycles per 365.25 days.
"""

from __future__ import annotations

import datetime as dt
import math
from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridlens.operators.rollups import METER

MAX_LAG = 28
ROLL_WINDOWS = (3, 7, 14, 21, 28)
FOURIER_ORDER = 2
YEAR_DAYS = 365.25

LAG_COLUMNS = [f"lag_{k}" for k in range(1, MAX_LAG + 1)]
ROLL_COLUMNS = (
    [f"roll_mean_{n}" for n in ROLL_WINDOWS]
    + [f"roll_std_{n}" for n in ROLL_WINDOWS]
    + [f"roll_median_{n}" for n in ROLL_WINDOWS]
)
CALENDAR_COLUMNS = ["same_weekday_last_week", "weekday", "month", "is_weekend"]
FOURIER_COLUMNS = [f"{fn}_{k}" for k in range(1, FOURIER_ORDER + 1) for fn in ("sin", "cos")]
PREDICTORS = LAG_COLUMNS + ROLL_COLUMNS + CALENDAR_COLUMNS + FOURIER_COLUMNS


def daily_series(daily: DataFrame, target: str = "kwh", keys: Sequence[str] = METER) -> DataFrame:
    """(keys, ds, y): the daily total of ``target`` ('kwh' or 'co2_t') from a daily rollup;
    days without readings stay absent."""
    if target not in ("kwh", "co2_t"):
        raise ValueError(f"target must be 'kwh' or 'co2_t', not {target!r}")
    return daily.select(*keys, "ds", F.col(target).cast("double").alias("y")).filter(F.col("y").isNotNull())


def _order(keys: Sequence[str]) -> Window:
    return Window.partitionBy(*keys).orderBy("ds")


def lag_columns(keys: Sequence[str] = METER, max_lag: int = MAX_LAG) -> list[Column]:
    """``lag_k`` = y k rows back, k = 1..max_lag."""
    w = _order(keys)
    return [F.lag("y", k).over(w).alias(f"lag_{k}") for k in range(1, max_lag + 1)]


def rolling_columns(
    keys: Sequence[str] = METER,
    windows: Sequence[int] = ROLL_WINDOWS,
    kinds: Sequence[str] = ("mean", "std", "median"),
) -> list[Column]:
    """Mean, sample std and median of the previous n rows (current row excluded), NULL
    until n rows precede, for each n in ``windows`` (``kinds`` selects the statistics)."""
    w = _order(keys)
    stats = {"mean": [], "std": [], "median": []}
    for n in windows:
        frame = w.rowsBetween(-n, -1)
        full = F.count("y").over(frame) == n
        stats["mean"].append(F.when(full, F.avg("y").over(frame)).alias(f"roll_mean_{n}"))
        stats["std"].append(F.when(full, F.stddev_samp("y").over(frame)).alias(f"roll_std_{n}"))
        stats["median"].append(F.when(full, F.percentile("y", 0.5).over(frame)).alias(f"roll_median_{n}"))
    return [c for k in kinds for c in stats[k]]


def last_week_column(keys: Sequence[str] = METER) -> Column:
    """The value of the same weekday last week (seven rows back)."""
    return F.lag("y", 7).over(_order(keys)).alias("same_weekday_last_week")


def day_columns(ds: Column | str = "ds") -> list[Column]:
    """Weekday (Monday 0), month and a 0/1 weekend flag of the day."""
    d = F.col(ds) if isinstance(ds, str) else ds
    wd = F.weekday(d)
    return [wd.alias("weekday"), F.month(d).alias("month"), F.when(wd >= 5, 1).otherwise(0).alias("is_weekend")]


def fourier_columns(ds: Column | str = "ds", order: int = FOURIER_ORDER, period: float = YEAR_DAYS) -> list[Column]:
    """Sine and cosine of 2 pi k dayofyear / period for k = 1..order."""
    d = F.col(ds) if isinstance(ds, str) else ds
    doy = F.dayofyear(d).cast("double")
    cols = []
    for k in range(1, order + 1):
        angle = F.lit(2.0 * math.pi * k) * doy / period
        cols += [F.sin(angle).alias(f"sin_{k}"), F.cos(angle).alias(f"cos_{k}")]
    return cols


def with_lags(series: DataFrame, max_lag: int = MAX_LAG, keys: Sequence[str] = METER) -> DataFrame:
    return series.select("*", *lag_columns(keys, max_lag))


def with_rolling_stats(series: DataFrame, windows: Sequence[int] = ROLL_WINDOWS, keys: Sequence[str] = METER) -> DataFrame:
    return series.select("*", *rolling_columns(keys, windows))


def with_rolling_mean(series: DataFrame, windows: Sequence[int] = ROLL_WINDOWS, keys: Sequence[str] = METER) -> DataFrame:
    return series.select("*", *rolling_columns(keys, windows, ("mean",)))


def with_rolling_std(series: DataFrame, windows: Sequence[int] = ROLL_WINDOWS, keys: Sequence[str] = METER) -> DataFrame:
    return series.select("*", *rolling_columns(keys, windows, ("std",)))


def with_rolling_median(series: DataFrame, windows: Sequence[int] = ROLL_WINDOWS, keys: Sequence[str] = METER) -> DataFrame:
    return series.select("*", *rolling_columns(keys, windows, ("median",)))


def with_last_week(series: DataFrame, keys: Sequence[str] = METER) -> DataFrame:
    return series.select("*", last_week_column(keys))


def with_day_features(series: DataFrame) -> DataFrame:
    return series.select("*", *day_columns())


def with_fourier(series: DataFrame, order: int = FOURIER_ORDER, period: float = YEAR_DAYS) -> DataFrame:
    return series.select("*", *fourier_columns("ds", order, period))


def _predictor_columns(keys: Sequence[str]) -> list[Column]:
    day = day_columns()
    return [*lag_columns(keys), *rolling_columns(keys), last_week_column(keys), *day, *fourier_columns()]


def _complete(df: DataFrame) -> DataFrame:
    cond = None
    for c in PREDICTORS:
        ok = F.col(c).isNotNull()
        cond = ok if cond is None else cond & ok
    return df.filter(cond)


def forecast_features(series: DataFrame, keys: Sequence[str] = METER) -> DataFrame:
    """(keys, ds, y, 51 predictors) for every series row with all predictors present
    (the first 28 rows of each key drop out).  All 43 lag and rolling expressions share
    one window specification, so they plan as a single Window operator."""
    out = series.select(*keys, "ds", "y", *_predictor_columns(keys))
    return _complete(out)


def latest_rows(series: DataFrame, n: int = MAX_LAG, keys: Sequence[str] = METER) -> DataFrame:
    """The last ``n`` rows of each key's series (all rows when it has fewer)."""
    w = Window.partitionBy(*keys).orderBy(F.desc("ds"))
    return series.withColumn("_r", F.row_number().over(w)).filter(F.col("_r") <= n).drop("_r")


def history_arrays(series: DataFrame, keys: Sequence[str] = METER) -> DataFrame:
    """One row per key with at least 28 rows: ``_last`` (its last ds) and ``_arr`` (its
    latest 28 values, oldest first).  At most 28 values per key are gathered."""
    tail = latest_rows(series.select(*keys, "ds", "y"), MAX_LAG, keys)
    g = tail.groupBy(*keys).agg(
        F.sort_array(F.collect_list(F.struct("ds", "y"))).alias("_h"),
        F.count(F.lit(1)).alias("_n"),
        F.max("ds").alias("_last"),
    )
    return g.filter(F.col("_n") >= MAX_LAG).select(
        *keys, "_last", F.transform("_h", lambda s: s["y"]).alias("_arr")
    )


def _window_stats(arr: Column, n: int) -> tuple[Column, Column, Column]:
    """Mean, sample std and median of the last ``n`` values of a 28-value array."""
    part = F.slice(arr, MAX_LAG - n + 1, n)
    mean = F.aggregate(part, F.lit(0.0), lambda acc, x: acc + x) / float(n)
    ss = F.aggregate(part, F.lit(0.0), lambda acc, x: acc + (x - mean) * (x - mean))
    std = F.sqrt(ss / float(n - 1))
    srt = F.array_sort(part)
    if n % 2:
        median = F.element_at(srt, (n + 1) // 2)
    else:
        median = (F.element_at(srt, n // 2) + F.element_at(srt, n // 2 + 1)) / 2.0
    return mean, std, median


def array_predictors(arr: Column, ds: Column) -> list[Column]:
    """The 51 predictors of day ``ds`` from ``arr``, the 28 values before it (oldest
    first), with the same definitions as ``forecast_features``."""
    cols = [F.element_at(arr, MAX_LAG + 1 - k).alias(f"lag_{k}") for k in range(1, MAX_LAG + 1)]
    stats = {n: _window_stats(arr, n) for n in ROLL_WINDOWS}
    cols += [stats[n][0].alias(f"roll_mean_{n}") for n in ROLL_WINDOWS]
    cols += [stats[n][1].alias(f"roll_std_{n}") for n in ROLL_WINDOWS]
    cols += [stats[n][2].alias(f"roll_median_{n}") for n in ROLL_WINDOWS]
    cols.append(F.element_at(arr, MAX_LAG + 1 - 7).alias("same_weekday_last_week"))
    return cols + day_columns(ds) + fourier_columns(ds)


def day_predictors(values: np.ndarray, day: dt.date) -> np.ndarray:
    """The 51 predictors of ``day`` as ``array_predictors`` defines them, for use within a
    task; ``values`` are the 28 before it, oldest first."""
    recent = [values[-n:] for n in ROLL_WINDOWS]
    cycle = 2.0 * math.pi * day.timetuple().tm_yday / YEAR_DAYS
    return np.array([
        *values[::-1],
        *(v.mean() for v in recent), *(v.std(ddof=1) for v in recent), *(np.median(v) for v in recent),
        values[-7], day.weekday(), day.month, day.weekday() >= 5,
        *(wave(k * cycle) for k in range(1, FOURIER_ORDER + 1) for wave in (math.sin, math.cos)),
    ])


def next_day_features(series: DataFrame, keys: Sequence[str] = METER) -> DataFrame:
    """(keys, ds, 51 predictors) for the day after each key's last day, from its latest 28
    values; keys with fewer than 28 rows give nothing.  Same definitions as
    ``forecast_features`` for a new row appended after the last."""
    h = history_arrays(series, keys)
    ds = F.date_add("_last", 1)
    return h.select(*keys, ds.alias("ds"), *array_predictors(F.col("_arr"), ds))


def holdout_split(series: DataFrame, horizon: int | str = 14, min_extra: int = 30, keys: Sequence[str] = METER) -> DataFrame:
    """Series rows of keys with more than ``horizon + min_extra`` rows, the last
    ``horizon`` marked 'test' and the rest 'train'.  ``horizon`` is a number or the name
    of a per-row column holding each key's horizon."""
    h = F.lit(int(horizon)) if not isinstance(horizon, str) else F.col(horizon)
    w_desc = Window.partitionBy(*keys).orderBy(F.desc("ds"))
    w_all = Window.partitionBy(*keys)
    r = series.withColumn("_from_end", F.row_number().over(w_desc)).withColumn("_n", F.count(F.lit(1)).over(w_all))
    r = r.filter(F.col("_n") > h + min_extra)
    return r.withColumn("split", F.when(F.col("_from_end") <= h, "test").otherwise("train")).drop("_from_end", "_n")


def standardization_stats(features: DataFrame, cols: Sequence[str] | None = None, keys: Sequence[str] = METER) -> DataFrame:
    """Per key and column (the predictors and y): mean and population std over the rows
    given, the std replaced by 1 when it is 0.  Columns: keys, column_name, mean, scale."""
    cols = list(cols) if cols is not None else [*PREDICTORS, "y"]
    aggs = []
    for i, c in enumerate(cols):
        aggs += [F.avg(F.col(c).cast("double")).alias(f"_m{i}"), F.stddev_pop(F.col(c).cast("double")).alias(f"_s{i}")]
    g = features.groupBy(*keys).agg(*aggs)
    cells = [
        F.struct(
            F.lit(c).alias("column_name"),
            F.col(f"_m{i}").alias("mean"),
            F.when(F.col(f"_s{i}") == 0, F.lit(1.0)).otherwise(F.col(f"_s{i}")).alias("scale"),
        )
        for i, c in enumerate(cols)
    ]
    return g.select(*keys, F.inline(F.array(*cells)))
