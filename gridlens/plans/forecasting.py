"""Forecasting jobs over the daily series of every meter.

The jobs forecast with the kernel regression, which takes about a second a meter.  Pass
``model="boosted_trees"`` for the boosted trees, which take about twenty.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlens.operators import features as feat
from gridlens.operators import forecast as fc
from gridlens.operators.models import MeterModels, fit_model, score_features
from gridlens.operators.rollups import daily_rollup
from gridlens.plans.common import load_prepared
from gridlens.session import materialize, work_path

DEFAULT_MODEL = "kernel_regression"


def load_series(spark: SparkSession, data_dir: str, target: str = "kwh") -> DataFrame:
    """Daily series of every meter (checkpointed: it feeds several fits)."""
    daily = daily_rollup(load_prepared(spark, data_dir))
    return feat.daily_series(daily, target).checkpoint(eager=True)


def _train_features(series: DataFrame, horizon: int = fc.DEFAULT_HORIZON) -> DataFrame:
    split = feat.holdout_split(series, horizon, fc.MIN_HISTORY_EXTRA)
    train = split.filter(F.col("split") == "train").select("meter_id", "ds", "y")
    return feat.forecast_features(train)


def run_daily_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per meter and day: daily energy (the forecast target)."""
    return load_series(spark, data_dir, "kwh")


def run_forecast_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per meter and day: the 51 predictors of the daily energy series."""
    return feat.forecast_features(load_series(spark, data_dir))


def run_next_day_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per meter: the 51 predictors of the day after its last day."""
    return feat.next_day_features(load_series(spark, data_dir))


def run_holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per meter: training days and the last 14 days held out."""
    return feat.holdout_split(load_series(spark, data_dir), fc.DEFAULT_HORIZON, fc.MIN_HISTORY_EXTRA)


def run_standardization_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per meter and column: training mean and scale."""
    return feat.standardization_stats(_train_features(load_series(spark, data_dir)))


def _fit_in_sample(spark: SparkSession, data_dir: str, model: str, **params) -> DataFrame:
    train = _train_features(load_series(spark, data_dir)).checkpoint(eager=True)
    m = fit_model(train, model, **params)
    m.save(work_path(spark, f"model-{model}"))
    return m.predict(train).select("meter_id", "ds", "y", "yhat")


def run_fit_boosted_trees(spark: SparkSession, data_dir: str, **params) -> DataFrame:
    """Boosted trees on the training days; in-sample predictions.  The model is saved."""
    return _fit_in_sample(spark, data_dir, "boosted_trees", **params)


def run_fit_kernel_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kernel regression on the training days; in-sample predictions.  The model is saved."""
    return _fit_in_sample(spark, data_dir, "kernel_regression")


def run_score_features(spark: SparkSession, data_dir: str, model: str = DEFAULT_MODEL, **params) -> DataFrame:
    """Scores every feature row (training and held-out days) with the model fitted on the
    training days.  A meter too short to hold days out is fitted on all its days."""
    series = load_series(spark, data_dir)
    train, every = _train_features(series), feat.forecast_features(series)
    short = every.join(train.select("meter_id").distinct(), "meter_id", "left_anti")
    m = fit_model(train.unionByName(short), model, **params)
    return score_features(m, every).select("meter_id", "ds", "y", "yhat")


def run_recursive_forecast(spark: SparkSession, data_dir: str, model: str = DEFAULT_MODEL, **params) -> DataFrame:
    """Per meter: 14 recursive steps past its last day from a model fitted on the whole
    series.  A meter of 28 days, none of which can be learned from, is forecast at its mean."""
    series = load_series(spark, data_dir)
    m = fit_model(feat.forecast_features(series), model, **params)
    if isinstance(m, MeterModels):
        m = m.including(series)
    return fc.recursive_forecast(m, series, fc.DEFAULT_HORIZON)


def run_walk_forward_forecast(
    spark: SparkSession, data_dir: str, model: str = DEFAULT_MODEL, **params
) -> DataFrame:
    """Per meter: the held-out last 14 days forecast from earlier days, with actuals."""
    return fc.walk_forward_forecast(
        load_series(spark, data_dir), fc.DEFAULT_HORIZON, model, **params
    )


def run_future_forecast(
    spark: SparkSession, data_dir: str, model: str = DEFAULT_MODEL, **params
) -> DataFrame:
    """Per meter: refit on all days and forecast the next 14; written to a table."""
    out = fc.future_forecast(
        load_series(spark, data_dir), fc.DEFAULT_HORIZON, model, **params
    )
    path = work_path(spark, "future-forecast")
    out.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def run_backtest_forecast(
    spark: SparkSession, data_dir: str, model: str = DEFAULT_MODEL, **params
) -> DataFrame:
    """Per meter: one-step backtest over the last 14 days."""
    return fc.backtest_forecast(
        load_series(spark, data_dir), fc.DEFAULT_HORIZON, model, **params
    )


def run_forecast_accuracy(
    spark: SparkSession, data_dir: str, model: str = DEFAULT_MODEL, **params
) -> DataFrame:
    """Per meter: accuracy of the walk-forward forecast."""
    ev = run_walk_forward_forecast(spark, data_dir, model, **params)
    return fc.forecast_accuracy(ev)


def run_forecast_timeline(
    spark: SparkSession, data_dir: str, model: str = DEFAULT_MODEL, **params
) -> DataFrame:
    """Per meter: history, held-out forecasts and future forecasts in one table."""
    series = load_series(spark, data_dir)
    ev = fc.walk_forward_forecast(series, fc.DEFAULT_HORIZON, model, **params)
    fut = fc.future_forecast(series, fc.DEFAULT_HORIZON, model, **params)
    return fc.forecast_timeline(series, ev, fut)


def run_rolling_origin_accuracy(
    spark: SparkSession, data_dir: str, model: str = DEFAULT_MODEL, **params
) -> DataFrame:
    """Per meter and lead time of 1 to 14 days: accuracy over forecasts started every 14 days
    of the meter's history.  The forecasts are written beside the actual values."""
    rows = fc.rolling_origin_forecasts(load_series(spark, data_dir), fc.DEFAULT_HORIZON, model, **params)
    return fc.forecast_accuracy(materialize(rows, "rolling-origins"), ["meter_id", "step"])


def run_choose_forecast_model(
    spark: SparkSession, data_dir: str, models: tuple[str, str] = ("boosted_trees", "kernel_regression"), **params
) -> DataFrame:
    """Both models forecast each meter's held-out days; the better one is fitted again on all
    days and forecasts the next 14.  Writes both evaluations, the forecasts and the chosen
    models.  ``params`` holds settings by model."""
    series = load_series(spark, data_dir)
    short = {"boosted_trees": "trees", "kernel_regression": "kernel"}
    held_out = {
        name: materialize(fc.walk_forward_forecast(series, fc.DEFAULT_HORIZON, name, **params.get(name, {})), f"evaluation-{name}")
        for name in models
    }
    compared = materialize(
        fc.compare_models({short[name]: rows for name, rows in held_out.items()})
        .replace({v: k for k, v in short.items()}, subset=["best_model"]),
        "model-choice",
    )
    ahead = None
    for name in models:
        own = series.join(compared.where(F.col("best_model") == name).select("meter_id"), "meter_id", "left_semi")
        fitted: list = []
        rows = fc.future_forecast(own, fc.DEFAULT_HORIZON, name, fitted=fitted, **params.get(name, {}))
        fitted[0][1].save(work_path(spark, f"chosen-{name}"))
        ahead = rows if ahead is None else ahead.unionByName(rows)
    total = materialize(ahead, "chosen-forecast").groupBy("meter_id").agg(F.sum("yhat").alias("next_kwh"))
    return compared.join(total, "meter_id", "left").select(
        "meter_id", "n_eval", "trees_rmse", "trees_wape", "kernel_rmse", "kernel_wape", "best_model", "next_kwh"
    )


def forecast_report(
    series: DataFrame,
    model: str = DEFAULT_MODEL,
    out_dir: str | None = None,
    **model_params,
) -> DataFrame:
    """The forecasting job per meter: horizon min(14, max(7, min(60, floor(0.3 n)))),
    walk-forward evaluation, refit and forecast ahead, accuracy.  With ``out_dir``, writes
    the evaluation rows, future forecasts, timeline and fitted models there."""
    info = series.groupBy("meter_id").agg(F.count(F.lit(1)).alias("n_days"))
    info = info.withColumn("horizon", fc.horizon_rule(F.col("n_days"), 14, 0.3, 60)).withColumn(
        "warn_short", F.col("n_days") < 60
    )
    sh = series.join(info.select("meter_id", "horizon"), "meter_id")
    fitted: list = []
    ev = fc.walk_forward_forecast(sh, 14, model, horizon_col="horizon", fitted=fitted, **model_params).checkpoint(
        eager=True
    )
    fut = fc.future_forecast(sh, 14, model, horizon_col="horizon", fitted=fitted, **model_params).checkpoint(
        eager=True
    )
    acc = fc.forecast_accuracy(ev)
    if out_dir is not None:
        base = out_dir.rstrip("/")
        ev.write.mode("overwrite").parquet(f"{base}/evaluation")
        fut.write.mode("overwrite").parquet(f"{base}/future")
        fc.forecast_timeline(series, ev, fut).write.mode("overwrite").parquet(f"{base}/timeline")
        for name, m in fitted:
            m.save(f"{base}/models/{name}")
    return info.join(acc, "meter_id", "left").select(
        "meter_id",
        F.col("n_days").cast("long"),
        "horizon",
        "warn_short",
        F.col("n").alias("n_eval"),
        "rmse",
        "mape",
        "smape",
        "wape",
    )


def backtest_report(
    series: DataFrame, model: str = DEFAULT_MODEL, out_dir: str | None = None, **model_params
) -> DataFrame:
    """The backtest job per meter: back window min(14, max(7, min(90, floor(0.4 n)))), the
    one-step backtest and its accuracy.  With ``out_dir``, writes the backtest rows."""
    info = series.groupBy("meter_id").agg(F.count(F.lit(1)).alias("n_days"))
    info = info.withColumn("back_days", fc.horizon_rule(F.col("n_days"), 14, 0.4, 90)).withColumn(
        "warn_short", F.col("n_days") < 40
    )
    sb = series.join(info.select("meter_id", "back_days"), "meter_id")
    bt = fc.backtest_forecast(sb, 14, model, back_col="back_days", **model_params).checkpoint(eager=True)
    if out_dir is not None:
        bt.write.mode("overwrite").parquet(out_dir)
    acc = fc.forecast_accuracy(bt)
    return info.join(acc, "meter_id", "left").select(
        "meter_id",
        F.col("n_days").cast("long"),
        "back_days",
        "warn_short",
        F.col("n").alias("n_test"),
        "rmse",
        "mape",
        "smape",
        "wape",
    )


def run_forecast_report(spark: SparkSession, data_dir: str, model: str = DEFAULT_MODEL, **params) -> DataFrame:
    """The whole energy forecasting job; outputs go under the session's checkpoint folder."""
    return forecast_report(
        load_series(spark, data_dir, "kwh"), model=model, out_dir=work_path(spark, "forecast-kwh"), **params
    )


def run_co2_forecast_report(spark: SparkSession, data_dir: str, model: str = DEFAULT_MODEL, **params) -> DataFrame:
    """The forecasting job on daily CO2."""
    return forecast_report(
        load_series(spark, data_dir, "co2_t"), model=model, out_dir=work_path(spark, "forecast-co2"), **params
    )


def run_backtest_report(spark: SparkSession, data_dir: str, model: str = DEFAULT_MODEL, **params) -> DataFrame:
    """The whole backtest job on daily energy."""
    return backtest_report(
        load_series(spark, data_dir, "kwh"), model=model, out_dir=work_path(spark, "backtest-kwh"), **params
    )

