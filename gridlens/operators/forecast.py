"""Forecast protocols over daily series: recursive multi-step forecasts, walk-forward
evaluation, refit-and-forecast-ahead, one-step backtests, accuracy and timelines.

Recursion is sequential in time but parallel across meters: each starts from its 28 latest
values and its own model.  Predictions are not clamped at zero.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridlens.functions import metrics
from gridlens.functions.columns import is_finite
from gridlens.operators.features import (
    MAX_LAG,
    array_predictors,
    forecast_features,
    history_arrays,
    holdout_split,
)
from gridlens.operators.models import DailyModel, MeterModels, fit_model
from gridlens.operators.rollups import METER

DEFAULT_HORIZON = 14
# A series takes part when it has more than horizon + MIN_HISTORY_EXTRA rows.
MIN_HISTORY_EXTRA = 30
# A backtest needs at least this many training feature rows.
MIN_BACKTEST_TRAIN = 25


def recursive_forecast(
    model: DailyModel,
    series: DataFrame,
    horizon: int = DEFAULT_HORIZON,
    keys: Sequence[str] = METER,
    horizon_col: str | None = None,
) -> DataFrame:
    """(keys, step, ds, yhat) for steps 1..horizon after each key's last day, each step's
    prediction fed back as history.  Keys with fewer than 28 rows give nothing.  With
    ``horizon_col`` (a per-key column of ``series``) each key stops at its own horizon,
    ``horizon`` being the largest.

    Each key starts from one row with its latest 28 values.  Where every key has a model of
    its own, all steps are one pass; other models score all keys together, step by step.
    """
    keys = list(keys)
    state = history_arrays(series, keys)
    if horizon_col:
        own = series.groupBy(*keys).agg(F.least(F.max(horizon_col), F.lit(horizon)).alias("_horizon"))
        state = state.join(own, keys)
    else:
        state = state.withColumn("_horizon", F.lit(horizon))
    if isinstance(model, MeterModels):
        return model.forecast(state, "_horizon")
    return _stepwise_forecast(model, state, horizon, keys)


def _stepwise_forecast(model: DailyModel, state: DataFrame, horizon: int, keys: Sequence[str]) -> DataFrame:
    """A step is a projection (next-day predictors), a scoring pass and an array shift.  The
    state is checkpointed every step, as each prediction is an expression of the one before."""
    carry = ["_arr", "_preds", "_last", "_horizon"]
    state = state.withColumn("ds", F.col("_last")).withColumn("_preds", F.array().cast("array<double>"))
    for _ in range(horizon):
        ds = F.date_add("ds", 1)
        feats = state.select(*keys, ds.alias("ds"), *array_predictors(F.col("_arr"), ds), *carry)
        state = model.predict(feats, keep=carry).select(
            *keys,
            "ds",
            F.concat(F.slice("_arr", 2, MAX_LAG - 1), F.array("yhat")).alias("_arr"),
            F.concat("_preds", F.array("yhat")).alias("_preds"),
            "_last",
            "_horizon",
        ).checkpoint(eager=True)
    out = state.select(*keys, "_last", "_horizon", F.posexplode("_preds").alias("_i", "yhat"))
    step = (F.col("_i") + 1).cast("int")
    return out.where(step <= F.col("_horizon")).select(*keys, step.alias("step"), F.date_add("_last", step).alias("ds"), "yhat")


def _take_part(series: DataFrame, horizon: Column, keys: Sequence[str]) -> DataFrame:
    n = F.count(F.lit(1)).over(Window.partitionBy(*keys))
    return series.withColumn("_n", n).filter(F.col("_n") > horizon + MIN_HISTORY_EXTRA).drop("_n")


def walk_forward_forecast(
    series: DataFrame,
    horizon: int = DEFAULT_HORIZON,
    model: str = "boosted_trees",
    keys: Sequence[str] = METER,
    horizon_col: str | None = None,
    fitted: list | None = None,
    **model_params,
) -> DataFrame:
    """Held-out evaluation: per key, the last ``horizon`` rows are forecast recursively by a
    model fitted on the earlier rows only.  (keys, ds, y, yhat), yhat NULL where no
    forecast day matches (gaps).  Keys need more than horizon + 30 rows."""
    keys = list(keys)
    h = horizon_col or horizon
    split = holdout_split(series, h, MIN_HISTORY_EXTRA, keys).checkpoint(eager=True)
    extra = [horizon_col] if horizon_col else []
    train = split.filter(F.col("split") == "train").select(*keys, "ds", "y", *extra)
    test = split.filter(F.col("split") == "test").select(*keys, "ds", "y")
    m = fit_model(forecast_features(train.select(*keys, "ds", "y"), keys), model, keys, **model_params)
    if fitted is not None:
        fitted.append(("walk_forward", m))
    steps = horizon if not horizon_col else _max_int(series, horizon_col)
    fc = recursive_forecast(m, train, steps, keys, horizon_col)
    return attach_predictions(test, fc, keys)


def _max_int(df: DataFrame, col: str) -> int:
    v = df.agg(F.max(col)).first()[0]
    return int(v) if v is not None else 0


def future_forecast(
    series: DataFrame,
    horizon: int = DEFAULT_HORIZON,
    model: str = "boosted_trees",
    keys: Sequence[str] = METER,
    horizon_col: str | None = None,
    fitted: list | None = None,
    **model_params,
) -> DataFrame:
    """Refit on each taking-part key's whole series and forecast ``horizon`` days past its
    end.  (keys, step, ds, yhat)."""
    keys = list(keys)
    hcol = F.col(horizon_col) if horizon_col else F.lit(horizon)
    part = _take_part(series, hcol, keys).checkpoint(eager=True)
    m = fit_model(forecast_features(part.select(*keys, "ds", "y"), keys), model, keys, **model_params)
    if fitted is not None:
        fitted.append(("future", m))
    steps = horizon if not horizon_col else _max_int(part, horizon_col)
    return recursive_forecast(m, part, steps, keys, horizon_col)


def backtest_forecast(
    series: DataFrame,
    back_days: int = DEFAULT_HORIZON,
    model: str = "boosted_trees",
    keys: Sequence[str] = METER,
    back_col: str | None = None,
    fitted: list | None = None,
    **model_params,
) -> DataFrame:
    """One-step backtest: predictors over the whole series, split at the day ``back_days``
    rows from the end; fit on earlier rows, predict later rows from their own (actual)
    lags.  Keys need more than back_days + 30 rows and at least 25 training rows.
    (keys, ds, y, yhat)."""
    keys = list(keys)
    b = F.col(back_col) if back_col else F.lit(back_days)
    part = _take_part(series, b, keys)
    w = Window.partitionBy(*keys).orderBy(F.desc("ds"))
    cut = (
        part.withColumn("_r", F.row_number().over(w))
        .filter(F.col("_r") == b)
        .select(*keys, F.col("ds").alias("_cutoff"))
    )
    feats = forecast_features(part.select(*keys, "ds", "y"), keys).join(cut, keys)
    counts = feats.groupBy(*keys).agg(
        F.count_if(F.col("ds") < F.col("_cutoff")).alias("_ntrain"),
        F.count_if(F.col("ds") >= F.col("_cutoff")).alias("_ntest"),
    )
    ok = counts.filter((F.col("_ntrain") >= MIN_BACKTEST_TRAIN) & (F.col("_ntest") > 0)).select(*keys)
    feats = feats.join(ok, keys).checkpoint(eager=True)
    train = feats.filter(F.col("ds") < F.col("_cutoff")).drop("_cutoff")
    test = feats.filter(F.col("ds") >= F.col("_cutoff")).drop("_cutoff")
    m = fit_model(train, model, keys, **model_params)
    if fitted is not None:
        fitted.append(("backtest", m))
    return m.predict(test).select(*keys, "ds", "y", "yhat")


def rolling_origins(series: DataFrame, horizon: int = DEFAULT_HORIZON, keys: Sequence[str] = METER) -> DataFrame:
    """``series`` as it was at many points of its history, told apart by ``origin``: origin k
    lacks the last ``horizon`` * (k - 1) rows.  Each has more than horizon + 30 rows left, so
    that its last ``horizon`` rows can be held out."""
    later = Window.partitionBy(*keys).orderBy(F.desc("ds"))
    counted = series.withColumn("_later", F.row_number().over(later) - 1)
    counted = counted.withColumn("_n", F.count(F.lit(1)).over(Window.partitionBy(*keys)))
    last = F.least(
        F.floor(F.col("_later") / horizon) + 1, F.ceil((F.col("_n") - MIN_HISTORY_EXTRA) / horizon) - 1
    ).cast("int")
    return counted.where(last >= 1).withColumn("origin", F.explode(F.sequence(F.lit(1), last))).drop("_later", "_n")


def rolling_origin_forecasts(
    series: DataFrame, horizon: int = DEFAULT_HORIZON, model: str = "boosted_trees", keys: Sequence[str] = METER, **model_params
) -> DataFrame:
    """(keys, origin, step, ds, y, yhat): for every origin of ``rolling_origins``, a forecast
    of ``horizon`` days from a model fitted on the rows before those held out there, with the
    actual value of each day (NULL where the series has none).  All origins of all keys are
    fitted side by side."""
    both = [*keys, "origin"]
    train = holdout_split(rolling_origins(series, horizon, keys), horizon, MIN_HISTORY_EXTRA, both)
    train = train.where("split = 'train'").select(*both, "ds", "y").checkpoint(eager=True)
    fitted = fit_model(forecast_features(train, both), model, both, **model_params)
    ahead = recursive_forecast(fitted, train, horizon, both)
    return ahead.join(series.select(*keys, "ds", "y"), [*keys, "ds"], "left").select(*both, "step", "ds", "y", "yhat")


def forecast_accuracy(evaluation: DataFrame, keys: Sequence[str] = METER) -> DataFrame:
    """Per key: rows kept (y and yhat finite), RMSE, MAPE (rows with y != 0), sMAPE (rows
    where y and yhat are not both 0) and WAPE, each NULL when no row qualifies or its
    denominator is 0.  Keys whose rows are all dropped keep a row with n = 0."""
    ok = is_finite("y") & is_finite("yhat")
    y = F.when(ok, F.col("y"))
    yh = F.when(ok, F.col("yhat"))
    g = evaluation.groupBy(*keys).agg(
        F.count_if(ok).cast("long").alias("n"),
        metrics.rmse(y, yh).alias("rmse"),
        metrics.mape(y, yh).alias("mape"),
        metrics.smape(y, yh).alias("smape"),
        metrics.wape(y, yh).alias("wape"),
    )
    return g


def compare_models(evaluations: dict[str, DataFrame], keys: Sequence[str] = METER) -> DataFrame:
    """Per key: the accuracy of each named evaluation (keys, ds, y, yhat) as
    ``<name>_rmse`` and ``<name>_wape``, ``n_eval`` and ``best_model``, the name with the
    lowest RMSE; the first one when they are equal or unknown."""
    keys, names = list(keys), list(evaluations)
    found = None
    for name, rows in evaluations.items():
        own = forecast_accuracy(rows, keys).select(
            *keys, F.col("n").alias("n_eval"), F.col("rmse").alias(f"{name}_rmse"), F.col("wape").alias(f"{name}_wape")
        )
        found = own if found is None else found.join(own.drop("n_eval"), keys)
    best = F.lit(names[0])
    for i, name in enumerate(names[1:], 1):
        lower = [F.col(f"{name}_rmse") < F.col(f"{other}_rmse") for other in names[:i]]
        best = F.when(reduce(and_, lower), name).otherwise(best)
    return found.withColumn("best_model", best)


def attach_predictions(actuals: DataFrame, preds: DataFrame, keys: Sequence[str] = METER) -> DataFrame:
    """Actual rows with the prediction of the same day (NULL where none)."""
    return actuals.join(preds.select(*keys, "ds", "yhat"), [*keys, "ds"], "left")


def attach_actuals(actuals: DataFrame, preds: DataFrame, keys: Sequence[str] = METER) -> DataFrame:
    """Every prediction with the actual value of its day (NULL where none)."""
    return actuals.select(*keys, "ds", "y").join(preds.select(*keys, "ds", "yhat"), [*keys, "ds"], "right")


def forecast_timeline(
    series: DataFrame, evaluation: DataFrame, future: DataFrame | None = None, keys: Sequence[str] = METER
) -> DataFrame:
    """One long table (keys, ds, kind, value): 'history' rows, 'evaluation' rows with a
    prediction and 'future' rows."""
    keys = list(keys)
    parts = [
        series.select(*keys, "ds", F.lit("history").alias("kind"), F.col("y").alias("value")),
        evaluation.filter(F.col("yhat").isNotNull()).select(
            *keys, "ds", F.lit("evaluation").alias("kind"), F.col("yhat").alias("value")
        ),
    ]
    if future is not None:
        parts.append(future.select(*keys, "ds", F.lit("future").alias("kind"), F.col("yhat").alias("value")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def horizon_rule(n: Column, cap: int, share: float, limit: int) -> Column:
    """The default window length for a series of n rows: ``cap``, or fewer for short
    series: min(cap, max(7, min(limit, floor(share * n))))."""
    return F.least(F.lit(cap), F.greatest(F.lit(7), F.least(F.lit(limit), F.floor(n * share)))).cast("int")
