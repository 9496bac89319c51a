"""Forecast models that are kept: what the daily refresh fitted, saved in parts, loaded again and used without fitting."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from fareline.functions import models
from fareline.operators import network, prepare as P, sequence as Q
from fareline.operators.baselines import constant_fallback
from fareline.operators.forecasters import price_arrays, smoothed_hybrid
from fareline.operators.model_sets import list_sets, load_part, save_part, stored_parts
from fareline.plans.bookings import stored_bookings
from fareline.plans.prepare import fitted_encoders
from fareline.plans.refresh import MODELS, three_model_forecasts
from fareline.plans.sequence import train_residuals
from fareline.plans.series import daily_price_series
from fareline.plans.stores import latest_run, run_table
from fareline.session import new_work_dir


@F.pandas_udf(ArrayType(DoubleType()))
def _arima_path(prices: pd.Series, phi: pd.Series, theta: pd.Series, h: pd.Series) -> pd.Series:
    return pd.Series([models.forecast_arima111(np.asarray(y, float), a, b, int(n))[0] for y, a, b, n in zip(prices, phi, theta, h)], dtype=object)


def list_saved_models(spark: SparkSession, results: str) -> DataFrame:
    """The sets of saved models in a results folder, what each lacks and can run, and the one that scoring jobs take."""
    return list_sets(stored_parts(spark, f"{results}/models"), run_table(spark, results))


def forecast_saved(spark: SparkSession, series: DataFrame, models: str, run_id: str, h: int = 30) -> DataFrame:
    """`route`, `horizon_day`, `model` and `predicted_price` by the models that a run saved in `models`, from daily prices alone."""
    arima, scaling, lags, price_model = (load_part(spark, models, part, run_id) for part in ("arima", "price_scaler", "meta", "standalone_lstm"))
    look_back = lags.count()
    known = price_arrays(series).join(arima, "route").join(scaling, "route")

    path_of = F.posexplode(_arima_path("prices", "phi", "theta", F.lit(h))).alias("step", "arima_price")
    fitted = known.filter("phi IS NOT NULL").select("route", F.element_at("days", -1).alias("last"), "correction", path_of)
    fitted = fitted.select("route", F.date_add("last", F.col("step") + 1).alias("forecast_date"), (F.col("step") + 1).alias("horizon_day"), "arima_price", "correction")
    constant = constant_fallback(series.join(arima.filter("phi IS NULL"), "route", "left_semi"), h).select("route", "horizon_day", "predicted_price")

    span = F.col("price_max") - F.col("price_min")
    window = F.transform(F.slice("prices", -look_back, look_back), lambda x: F.when(span > 0, (x - F.col("price_min")) / span).otherwise(0.0))
    start = known.select("route", F.element_at("days", -1).alias("last_day"), F.col("price_min").alias("_lo"), F.col("price_max").alias("_hi"), window.alias("_h"))
    rolled = Q.recursive_prices(network.from_row(price_model), start, h)

    parts = [fitted.withColumnRenamed("arima_price", "predicted_price").select(*constant.columns).union(constant), rolled.select(*constant.columns),
             smoothed_hybrid(fitted).select(*constant.columns).union(constant)]
    named = [part.withColumn("model", F.lit(name)) for name, part in zip(MODELS, parts)]
    return named[0].union(named[1]).union(named[2])


def save_models(spark: SparkSession, folder: str, results: str | None = None, h: int = 30) -> DataFrame:
    """Fit and save a complete set of models for the newest successful run, and compare forecasts after loading with those before.

    ``results`` is the folder that holds the runs, and gets the set; without it the runs are those of the data folder and
    the set gets a folder of its own. One row per series and model, with the folder of the sets in `saved_to`.
    """
    root = new_work_dir(spark, "saved-models")
    models, run_id = f"{results or root}/models", latest_run(spark, results or folder).first().run_id
    cleaned = stored_bookings(spark, folder)
    series = daily_price_series(spark, folder, cleaned)
    save_part(fitted_encoders(cleaned), models, "encoders", run_id)
    changes = train_residuals(spark, folder, cleaned, load_part(spark, models, "encoders", run_id))
    save_part(network.as_row(spark, changes), models, "hybrid_lstm", run_id)
    names = [f"residual_lag_{Q.LOOKBACK - i}" for i in range(Q.LOOKBACK)] + list(P.DAY_FEATURES)
    scales = list(zip(names, changes.center.tolist(), changes.spread.tolist()))
    for part, rows in (("residual_scaler", scales[: Q.LOOKBACK]), ("exog_scaler", scales[Q.LOOKBACK :])):
        save_part(spark.createDataFrame(rows, "feature string, mean double, deviation double").coalesce(1), models, part, run_id)
    three_model_forecasts(spark, series, root, models, run_id, h).write.parquet(f"{root}/before")
    before = spark.read.parquet(f"{root}/before").select("route", "model", "horizon_day", F.col("predicted_price").alias("before"))

    pairs = before.join(forecast_saved(spark, series, models, run_id, h), ["route", "model", "horizon_day"], "full")
    difference = F.abs(F.col("before") - F.col("predicted_price")) / F.greatest(F.lit(1.0), F.abs("before"))
    compared = pairs.groupBy("route", "model").agg(F.max(F.coalesce(difference, F.lit(float("inf")))).alias("max_difference"))
    look_back = F.when(F.col("model") != MODELS[0], load_part(spark, models, "meta", run_id).count()).cast("int")
    return compared.join(load_part(spark, models, "price_scaler", run_id), "route").select(
        "route", "model", look_back.alias("look_back"), "price_min", "price_max", "max_difference", F.lit(models).alias("saved_to"))
