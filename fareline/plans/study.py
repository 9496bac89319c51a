"""The model study: back-test, cross-validate and compare every model on the held-out days of each route.

The last 15% of each daily series are held out. ARIMA, the look-back network, the smoothed hybrid and the seasonal naive
forecast them one day ahead and as a whole period ahead; a stepwise seasonal ARIMA does the latter. The column ``protocol``
tells which, and only scores of the same protocol are compared. The study also forecasts the coming days with every model
that the refresh has. Predictions, forecasts, fitted models and the summary are saved below the checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareline.functions.network import Network
from fareline.operators import crossval as C, evaluation, forecasters as M, sequence as Q
from fareline.operators.backtest import BASELINE, ONE_DAY, WHOLE_PERIOD, held_out_forecasts
from fareline.operators.model_sets import MODELS
from fareline.operators.series import eligible_series
from fareline.plans.models import MIN_DAYS
from fareline.plans.refresh import three_model_forecasts
from fareline.plans.series import series_table
from fareline.session import checkpoint_root, new_work_dir

SEASONAL = "Seasonal ARIMA"


def held_out_predictions(series: DataFrame, net: Network) -> DataFrame:
    """Predictions of the test days: route, day, protocol, model, actual_price, predicted_price."""
    eligible = eligible_series(series, MIN_DAYS)
    seasonal = M.holdout_forecast(eligible, 7).filter(F.col("split") == "test").select(
        "route", "day", F.lit(WHOLE_PERIOD).alias("protocol"), F.lit(SEASONAL).alias("model"), "actual_price", "predicted_price")
    return held_out_forecasts(eligible, net).unionByName(seasonal)


def compare_models(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    """One row per protocol, route and model with test-day accuracy, significance against the naive, and CV MAE."""
    checkpoint_root(spark)
    root = new_work_dir(spark, "model-study")
    series_table(spark, folder).write.parquet(f"{root}/series")
    series = spark.read.parquet(f"{root}/series")

    net = Q.train(Q.scaled_windows(series))
    held_out_predictions(series, net).write.parquet(f"{root}/test-predictions")
    three_model_forecasts(spark, series, root, f"{root}/models", "study", net=net).write.parquet(f"{root}/forecasts")
    preds = spark.read.parquet(f"{root}/test-predictions")
    # Each protocol counts as a run of its own, so nothing is compared across them.
    matched = preds.select(F.col("protocol").alias("run_id"), "route", F.col("day").alias("departure_date"), "model",
                           "actual_price", "predicted_price",
                           (F.col("actual_price") - F.col("predicted_price")).alias("error"))
    scores = evaluation.error_metrics(matched)

    dm = evaluation.diebold_mariano(matched)
    vs_naive = dm.filter((F.col("model_a") == BASELINE) | (F.col("model_b") == BASELINE))
    other = F.when(F.col("model_a") == BASELINE, F.col("model_b")).otherwise(F.col("model_a"))
    # The statistic is for loss(model_a) - loss(model_b); flip it so negative means better than the naive.
    sign = F.when(F.col("model_a") == BASELINE, F.lit(-1.0)).otherwise(F.lit(1.0))
    vs_naive = vs_naive.select("run_id", "route", other.alias("model"), (sign * F.col("statistic")).alias("dm_vs_naive"),
                               F.col("p_value").alias("dm_p_value"))

    naive_mae = scores.filter(F.col("model") == BASELINE).select("run_id", "route", F.col("mae").alias("_naive_mae"))
    gain = F.when(F.col("_naive_mae") > 0, 100.0 * (F.col("_naive_mae") - F.col("mae")) / F.col("_naive_mae"))

    folds = C.walk_forward_folds(series, k).checkpoint(eager=True)
    cv = C.cross_validate_arima(folds).unionByName(
        C.cross_validate_windows(folds, k))
    # ARIMA forecasts a fold's test days at once, the network each from the day before.
    is_arima = F.col("model") == MODELS[0]
    cv = cv.withColumns({"run_id": F.when(is_arima, WHOLE_PERIOD).otherwise(ONE_DAY), "model": F.when(is_arima, MODELS[0]).otherwise(MODELS[1])})
    cv_mae = cv.groupBy("run_id", "route", "model").agg(F.count(F.lit(1)).alias("cv_folds"), F.avg("mae").alias("cv_mae_mean"),
                                              F.stddev_samp("mae").alias("cv_mae_sd"))

    summary = (scores.join(naive_mae, ["run_id", "route"], "left").withColumn("gain_over_naive_pct", gain).drop("_naive_mae")
               .join(vs_naive, ["run_id", "route", "model"], "left")
               .join(cv_mae, ["run_id", "route", "model"], "full").withColumnRenamed("run_id", "protocol"))
    summary.write.parquet(f"{root}/summary")
    return spark.read.parquet(f"{root}/summary").withColumn("saved_to", F.lit(root))
