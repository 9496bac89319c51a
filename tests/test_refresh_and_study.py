import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from fareline.functions import sarima
from fareline.operators import crossval as C
from fareline.operators.orders import choose_orders
from fareline.operators import store
from fareline.plans import price_lists, refresh, stores
from fareline.plans.price_lists import model_forecasts_requests
from fareline.session import checkpoint_root, new_work_dir
from fareline.sources.price_lists import validate_requests


def _series(spark, values_by_route):
    start = dt.date(2023, 1, 1)
    rows = [(route, start + dt.timedelta(days=i), float(v))
            for route, values in values_by_route.items() for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "route string, day date, price double")


def test_fold_windows_scale_by_the_fold_training_range(spark):
    y = np.arange(100, dtype=float) + 10
    folds = C.walk_forward_folds(_series(spark, {"R": y}), k=2)
    rows = C.fold_windows(folds, 30).filter("fold = 1").orderBy("price").collect()
    n_train = int(100 * 0.85) - 2 * (int(100 * 0.85) // 3)
    lo, hi = 10.0, 10.0 + n_train - 1
    assert rows[0]["_lo"] == lo and rows[0]["_hi"] == hi
    assert rows[0]["label"] == pytest.approx((y[30] - lo) / (hi - lo))
    assert list(rows[0]["_scaled"]) == pytest.approx(((y[:30] - lo) / (hi - lo)).tolist())


def test_price_list_models_forecast_each_valid_request(spark):
    checkpoint_root(spark)
    rng = np.random.default_rng(2)
    t = np.arange(120)
    long = 300 + 20 * np.sin(2 * np.pi * t / 7) + rng.normal(0, 2, 120)
    # Made-up requests: one long weekly list, one too short for the models, one invalid (a zero price).
    lists = spark.createDataFrame([
        (1, ",".join(f"{v:.2f}" for v in long), 14, 7, 0.9, dt.date(2024, 1, 1)),
        (2, "10,11,12,13,14,15,16,17,18,19,20,21", 5, 7, 0.95, dt.date(2024, 1, 1)),
        (3, "10,0,12,13,14,15,16,17,18,19,20", 5, 7, 0.95, None),
    ], "list_id long, prices string, horizon int, seasonal_m int, confidence double, start_date date")
    got = model_forecasts_requests(validate_requests(lists)).toPandas()
    one = got[got["list_id"] == 1]
    assert sorted(one["model"].unique()) == ["holt_winters", "seasonal_arima", "smoothed_hybrid"]
    assert (one.groupby("model")["step"].max() == 14).all()
    arima = one[one["model"] == "seasonal_arima"].sort_values("step")
    fit = choose_orders(spark.createDataFrame([(np.round(long, 2).tolist(), 7)], "prices array<double>, m int")).first()
    assert arima["price"].tolist() == pytest.approx(sarima.forecast(np.round(long, 2), 7, fit.d, fit.seasonal_d, fit.coefficients, 14).tolist())
    assert arima["date"].iloc[0] == dt.date(2024, 1, 1) + dt.timedelta(days=120)
    assert 3 not in set(got["list_id"])
    short = got[(got["list_id"] == 2) & (got["model"] == "seasonal_arima")].sort_values("step")
    assert sorted(got.loc[got["list_id"] == 2, "model"].unique()) == sorted(one["model"].unique())
    assert short["price"].tolist() == [15, 16, 17, 18, 19] and short["detail"].str.startswith("fallback").all()


def test_a_refresh_that_breaks_off_is_logged_as_failed(spark, sf0001, monkeypatch):
    def broken(*args):
        raise RuntimeError("no bookings today")

    path = new_work_dir(spark, "test-results")
    monkeypatch.setattr(refresh, "_publish", broken)
    with pytest.raises(RuntimeError, match="no bookings"):
        refresh.refresh_forecasts(spark, sf0001, store_path=path)
    newest = stores.recent_runs(spark, path, 1).first()
    assert newest.status == "FAILED" and newest.error_message == "no bookings today"


def test_actuals_that_other_jobs_stored_are_scored(spark, sf0001, monkeypatch):
    path = new_work_dir(spark, "test-results")
    late = dt.date(2050, 1, 1)
    actuals = stores.actuals_store(spark, sf0001).select("route", "departure_date").dropna()
    route = actuals.agg(F.min("route")).first()[0]
    days = actuals.union(spark.createDataFrame([(route, late)], actuals.schema))
    made_up = days.select("route", F.col("departure_date").alias("forecast_date"), F.lit(1).alias("horizon_day"), F.lit("ARIMA").alias("model"),
                          *[F.lit(100.0).alias(c) for c in ("predicted_price", "lower_ci_95", "upper_ci_95")])
    monkeypatch.setattr(refresh, "three_model_forecasts", lambda *args: made_up)

    def scored(run_id):
        rows = stores.metric_store(spark, path).filter((F.col("run_id") == run_id) & (F.col("route") == route))
        return rows.agg(F.max("n_obs")).first()[0]

    stores.load_actuals(spark, sf0001, f"{path}/actuals_feed.parquet")
    first = refresh.refresh_forecasts(spark, sf0001, store_path=path).first()["run_id"]
    n = actuals.filter(F.col("route") == route).count()
    assert scored(first) == n  # all of its days had actuals before it
    report = spark.createDataFrame([(10**9, dt.datetime(2050, 1, 2), route, late, 120.0, 5, 1)],
                                   "feed_row long, received_at timestamp, route string, departure_date date, actual_price double, booking_window int, departure_month int")
    store.insert_new_actuals(spark, f"{path}/actuals_feed.parquet", report)
    second = refresh.refresh_forecasts(spark, sf0001, store_path=path).first()["run_id"]
    assert scored(first) == scored(second) == n + 1
