"""The daily refresh.

``refresh_forecasts`` is the scheduled job: clean the bookings, build the
daily series, forecast 30 days with ARIMA, the window regressor and the
smoothed hybrid, store the forecasts, load new actuals, score stored
successful runs against the actuals by segment,
and write the run's audit events.

The results go to a folder that holds the same tables as a data folder, so every report runs on it. A refresh only
appends to them, and scores itself and the runs that actuals without scores concern. The ``SUCCESS`` event is written last, so a run
that stops half way is never published.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareline.functions.network import Network
from fareline.operators import clean, evaluation, forecasters as M, network, sequence as Q, store
from fareline.operators.baselines import constant_fallback
from fareline.operators.model_sets import MODELS, save_part
from fareline.operators.series import daily_price_series, eligible_series
from fareline.plans.models import MIN_DAYS
from fareline.plans.stores import forecast_store, run_table, successful_runs
from fareline.session import checkpoint_root, new_work_dir
from fareline.sources.tables import read_table

# The classified bookings are written once, so the audit counts and the series do not each rerun the
# duplicate check; only the columns those two need are written, not a copy of every booking column.
CLASSIFIED_COLUMNS = ("route", "issue_ts", "departure_ts", "revenue_value", "pax_value", "booking_window", "reason", "copies")
Z95 = 1.96

RUN_EVENT_SCHEMA = ("run_id string, logged_at timestamp, status string, started_at timestamp, finished_at timestamp, "
                    "data_path string, n_rows_raw long, n_rows_processed long, n_routes int, error_message string")


def _written(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to ``path`` and read it back: a lineage cut every executor can reach."""
    df.write.parquet(path)
    return spark.read.parquet(path)


def three_model_forecasts(spark: SparkSession, series: DataFrame, root: str, models: str, run_id: str, h: int = 30,
                          net: Network | None = None) -> DataFrame:
    """30-day forecasts of every eligible series by the three models, each with ARIMA's 95% band.

    The band half-width is 1.96 ARIMA residual deviations for all three
    models; where the ARIMA fit fails, the constant fallback stands in for
    ARIMA and its band's deviation is used for the others.  The fitted models
    are saved in ``models`` as parts of the run's set, from where they can be loaded.
    ``net`` is a price network to use instead of training one.
    """
    eligible = eligible_series(series, MIN_DAYS)
    fits = _written(spark, M.arima_fits(eligible, h), f"{root}/arima-fits")
    fitted_routes = fits.select("route").distinct()
    fallback = constant_fallback(eligible.join(fitted_routes, "route", "left_anti"), h)
    arima = fits.select("route", "forecast_date", "horizon_day", F.col("arima_price").alias("predicted_price"),
                        "sigma").unionByName(
        fallback.select("route", "forecast_date", "horizon_day", "predicted_price",
                        ((F.col("upper_ci_95") - F.col("predicted_price")) / Z95).alias("sigma")))
    sigma = arima.groupBy("route").agg(F.first("sigma").alias("sigma"))
    hybrid = M.smoothed_hybrid(fits).select("route", "forecast_date", "horizon_day", "predicted_price").unionByName(
        fallback.select("route", "forecast_date", "horizon_day", "predicted_price"))

    model = net or Q.train(Q.scaled_windows(series))
    start = Q.last_windows(series).join(eligible.select("route").distinct(), "route", "left_semi")
    save_part(network.as_row(spark, model), models, "standalone_lstm", run_id)
    scaling = start.select("route", F.col("_lo").alias("price_min"), F.col("_hi").alias("price_max"))
    save_part(scaling, models, "price_scaler", run_id)
    coefficients = fits.filter("horizon_day = 1").select("route", "phi", "theta", "sigma", "correction")
    save_part(scaling.select("route").join(coefficients, "route", "left"), models, "arima", run_id)
    lags = F.concat(F.lit("price_lag_"), Q.LOOKBACK - F.col("id"))
    save_part(spark.range(Q.LOOKBACK).select(F.col("id").alias("position"), lags.alias("feature")), models, "meta", run_id)
    seq = Q.recursive_prices(model, start, h)

    parts = [arima.drop("sigma").withColumn("model", F.lit(MODELS[0])),
             seq.withColumn("model", F.lit(MODELS[1])),
             hybrid.withColumn("model", F.lit(MODELS[2]))]
    out = parts[0].unionByName(parts[1]).unionByName(parts[2]).join(sigma, "route", "left")
    half = F.coalesce(F.col("sigma"), F.lit(0.0)) * Z95
    return out.select("route", "forecast_date", "horizon_day", "model", "predicted_price",
                      (F.col("predicted_price") - half).alias("lower_ci_95"),
                      (F.col("predicted_price") + half).alias("upper_ci_95"))


def refresh_forecasts(spark: SparkSession, folder: str, h: int = 30, store_path: str | None = None) -> DataFrame:
    """Run the daily refresh over one data folder; returns the run's audit row with the folder of its results.

    ``store_path`` is the folder that collects the results of all runs. It starts with the forecasts, metrics and runs
    of the data folder; without one, each run starts a folder of its own.
    """
    checkpoint_root(spark)
    run_id = f"refresh-{uuid.uuid4().hex}"
    work = new_work_dir(spark, run_id)
    results = store_path or f"{work}/store"
    for name in ("forecast_rows", "metric_rows", "run_log"):
        if store.read_store(spark, f"{results}/{name}.parquet") is None:
            read_table(spark, folder, name).write.parquet(f"{results}/{name}.parquet")
    started = dt.datetime.now(dt.timezone.utc)

    def log(status: str, counts: dict | None = None, error: str | None = None) -> None:
        now = dt.datetime.now(dt.timezone.utc)
        counts = counts or {}
        row = (run_id, now, status, started, None if status == "RUNNING" else now, folder, counts.get("n_read"),
               counts.get("n_kept"), counts.get("n_routes"), error)
        store.append(spark, spark.createDataFrame([row], RUN_EVENT_SCHEMA), f"{results}/run_log.parquet", "event_id")

    log("RUNNING")
    try:
        counts = _publish(spark, folder, h, run_id, work, results, started)
    except Exception as error:
        log("FAILED", error=str(error))
        raise
    log("SUCCESS", counts)
    mine = F.col("run_id") == run_id
    return (run_table(spark, results).filter(mine)
            .withColumn("n_forecasts", F.lit(read_table(spark, results, "forecast_rows").filter(mine).count()))
            .withColumn("store", F.lit(results)))


def _publish(spark: SparkSession, folder: str, h: int, run_id: str, work: str, results: str, started: dt.datetime) -> dict:
    """Forecast, store and score one run that has begun; returns the counts of its bookings."""
    classified = _written(spark, clean.classify_bookings(read_table(spark, folder, "bookings"))
                          .select(*CLASSIFIED_COLUMNS), f"{work}/classified")
    cleaned = clean.add_features(classified.filter(F.col("reason").isNull()))
    # Not partitioned by route: with many routes that would be one folder of small files per route.
    series = _written(spark, daily_price_series(cleaned), f"{work}/series")

    generated = F.lit(started).cast("timestamp")
    new = three_model_forecasts(spark, series, work, f"{results}/models", run_id, h).withColumn("run_id", F.lit(run_id)).withColumn("generated_at", generated)
    store.append(spark, new.select(*store.FORECAST_COLUMNS), f"{results}/forecast_rows.parquet", "forecast_row")

    store.insert_new_actuals(spark, f"{results}/actuals_feed.parquet", read_table(spark, folder, "actuals_feed"))
    actuals = store.first_reports(read_table(spark, results, "actuals_feed"))
    # Actuals also come from other jobs between two refreshes, so the days that scores cover are kept by themselves.
    days, covered = actuals.select(*store.ACTUALS_KEY).dropna(), store.read_store(spark, f"{results}/scored_days.parquet")
    days = days if covered is None else days.join(covered, store.ACTUALS_KEY, "left_anti")
    days = _written(spark, days, f"{work}/unscored-days")
    concerned = read_table(spark, results, "forecast_rows").join(
        days.withColumnRenamed("departure_date", "forecast_date"), ["route", "forecast_date"], "left_semi").select("run_id")
    this_run = spark.createDataFrame([(run_id,)], "run_id string")
    chosen = concerned.join(successful_runs(spark, results), "run_id", "left_semi").union(this_run).distinct()
    scored = forecast_store(spark, results, chosen)
    metrics = evaluation.segmented_metrics(evaluation.match_actuals(actuals, scored)).withColumn("computed_at", generated)
    store.append(spark, metrics.select(*store.METRIC_COLUMNS), f"{results}/metric_rows.parquet", "metric_row")
    store.append(spark, days, f"{results}/scored_days.parquet")  # after the scores, so that a run repeated after a stop scores them too
    return clean.cleaning_counts(classified).first().asDict()
