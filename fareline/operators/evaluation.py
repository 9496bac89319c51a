"""Score forecasts against actuals: matching, error metrics, alignment and significance.

All metrics are sums and moments per group, so each is one partial aggregate:
a route with many matched points is combined map-side before the shuffle.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import DoubleType

from fareline.functions import stats
from fareline.functions.columns import null_if_nan, season_label, window_band

# Smallest positive double step: the floor under |actual| in percentage errors.
EPSILON = 2.220446049250313e-16


def match_actuals(actuals: DataFrame, forecasts: DataFrame) -> DataFrame:
    """Inner join of actuals with forecast points on route and date, one row per run and model."""
    a = actuals.select("route", "departure_date", "actual_price", "booking_window")
    f = forecasts.select("run_id", "route", F.col("forecast_date").alias("departure_date"), "model",
                         "predicted_price")
    j = f.join(a, ["route", "departure_date"], "inner")
    return j.select("run_id", "route", "departure_date", "model", "actual_price", "predicted_price",
                    "booking_window", (F.col("actual_price") - F.col("predicted_price")).alias("error"))


def interval_calibration(actuals: DataFrame, forecasts: DataFrame) -> DataFrame:
    """Per model and days ahead, the shares of actuals inside, below and above the forecast's bounds.

    Forecasts without a price or either bound are left out. ``bias`` is the mean of actual minus predicted price.
    """
    priced = forecasts.select("route", F.col("forecast_date").alias("departure_date"), "model", "horizon_day",
                              *[null_if_nan(F.col(c)).alias(c) for c in ("predicted_price", "lower_ci_95", "upper_ci_95")])
    pairs = priced.dropna().join(actuals.select("route", "departure_date", "actual_price"), ["route", "departure_date"])
    actual, low, high = F.col("actual_price"), F.col("lower_ci_95"), F.col("upper_ci_95")

    def share(condition: Column) -> Column:
        return F.count_if(condition) * 100.0 / F.count(F.lit(1))

    return pairs.groupBy("model", "horizon_day").agg(
        F.count(F.lit(1)).alias("n_obs"), share((actual >= low) & (actual <= high)).alias("covered_pct"),
        share(actual < low).alias("below_pct"), share(actual > high).alias("above_pct"),
        F.avg(high - low).alias("mean_width"), F.avg(actual - F.col("predicted_price")).alias("bias"))


def metric_columns(actual: Column, predicted: Column, min_rows: int = 2) -> list[Column]:
    """MAE, RMSE, MAPE (percent), R-squared and n as aggregate expressions.

    R-squared uses the population variance of the actuals (a stable moment
    aggregate); with constant actuals it is 1 for a perfect fit, else 0.
    """
    e = actual - predicted
    n = F.count(F.lit(1))
    enough = n >= min_rows
    sse = F.sum(e * e)
    ss_tot = F.var_pop(actual) * n
    r2 = F.when(ss_tot == 0, F.when(sse == 0, F.lit(1.0)).otherwise(F.lit(0.0))).otherwise(
        1 - sse / ss_tot)
    return [
        F.when(enough, F.avg(F.abs(e))).alias("mae"),
        F.when(enough, F.sqrt(F.avg(e * e))).alias("rmse"),
        F.when(enough, 100.0 * F.avg(F.abs(e) / F.greatest(F.abs(actual), F.lit(EPSILON)))).alias("mape"),
        F.when(enough, r2).alias("r2"),
        n.alias("n_obs"),
    ]


def _scored(matched: DataFrame) -> DataFrame:
    return matched.filter(F.col("actual_price").isNotNull() & F.col("predicted_price").isNotNull())


def error_metrics(matched: DataFrame, keys: list[str] | None = None) -> DataFrame:
    keys = keys or ["run_id", "route", "model"]
    return _scored(matched).groupBy(*keys).agg(
        *metric_columns(F.col("actual_price"), F.col("predicted_price")))


def segmented_metrics(matched: DataFrame) -> DataFrame:
    """Metrics overall, per booking-window band and per season of the departure month.

    Each matched row is exploded into its (at most three) segments and one
    aggregate scores them all; band and season rows need at least two points.
    """
    rows = _scored(matched)
    segments = F.array(
        F.struct(F.lit("Overall").alias("segment"), F.lit("overall").alias("segment_type")),
        F.struct(window_band(F.col("booking_window")).alias("segment"),
                 F.lit("booking_window").alias("segment_type")),
        F.struct(season_label(F.month("departure_date")).alias("segment"), F.lit("season").alias("segment_type")))
    long = rows.withColumn("_s", F.explode(segments)).filter(F.col("_s.segment").isNotNull())
    long = long.select("run_id", "route", "model", "actual_price", "predicted_price",
                       F.col("_s.segment").alias("segment"), F.col("_s.segment_type").alias("segment_type"))
    scored = long.groupBy("run_id", "route", "segment", "segment_type", "model").agg(
        *metric_columns(F.col("actual_price"), F.col("predicted_price")))
    return scored.filter((F.col("segment_type") == "overall") | (F.col("n_obs") >= 2)).select(
        "run_id", "route", "segment", "segment_type", "model", "mae", "rmse", "mape", "r2", "n_obs")


def align_predictions(matched: DataFrame) -> DataFrame:
    """Keep the dates every model of a run and route covers.

    Both windows partition by (run, route) first, so one shuffle serves both.
    """
    rows = matched.filter(F.col("error").isNotNull())
    rr = Window.partitionBy("run_id", "route")
    rrd = Window.partitionBy("run_id", "route", "departure_date")
    tagged = rows.withColumn("_models", F.size(F.collect_set("model").over(rr))).withColumn(
        "_here", F.count(F.lit(1)).over(rrd))
    return tagged.filter(F.col("_here") == F.col("_models")).select(
        "run_id", "route", "departure_date", "model", "actual_price", "predicted_price", "error")


def cumulative_error(matched: DataFrame) -> DataFrame:
    rows = matched.filter(F.col("error").isNotNull())
    w = (Window.partitionBy("run_id", "route", "model").orderBy("departure_date")
         .rowsBetween(Window.unboundedPreceding, 0))
    abs_error = F.abs(F.col("error"))
    return rows.select("run_id", "route", "model", "departure_date", abs_error.alias("abs_error"),
                       F.sum(abs_error).over(w).alias("cum_abs_error"))


@pandas_udf(DoubleType())
def _t_two_sided(stat: pd.Series, df: pd.Series) -> pd.Series:
    return pd.Series([None if (s is None or np.isnan(s)) else 2.0 * stats.t_sf(abs(float(s)), float(d))
                      for s, d in zip(stat, df)], dtype="float64")


def diebold_mariano(matched: DataFrame, min_points: int = 3) -> DataFrame:
    """Diebold-Mariano test (horizon 1) of squared-error loss for every model pair.

    Pairs come from joining a run's and route's errors with themselves on the
    date, model_a < model_b; the moments of d are one partial aggregate.
    """
    rows = matched.filter(F.col("error").isNotNull()).select(
        "run_id", "route", "departure_date", "model", "error")
    a = rows.select("run_id", "route", "departure_date", F.col("model").alias("model_a"),
                    F.col("error").alias("_ea"))
    b = rows.select("run_id", "route", "departure_date", F.col("model").alias("model_b"),
                    F.col("error").alias("_eb"))
    pairs = a.join(b, ["run_id", "route", "departure_date"]).filter(F.col("model_a") < F.col("model_b"))
    d = F.col("_ea") * F.col("_ea") - F.col("_eb") * F.col("_eb")
    agg = pairs.groupBy("run_id", "route", "model_a", "model_b").agg(
        F.count(F.lit(1)).alias("n"), F.avg(d).alias("_mean"), F.var_pop(d).alias("_var"))
    agg = agg.filter(F.col("n") >= min_points)
    n = F.col("n").cast("double")
    stat = F.when(F.col("_var") > 0, F.col("_mean") / F.sqrt(F.col("_var") / n) * F.sqrt((n - 1) / n))
    out = agg.withColumn("statistic", stat).withColumn("p_value", _t_two_sided(F.col("statistic"), n - 1))
    return out.select("run_id", "route", "model_a", "model_b", "n", "statistic", "p_value",
                      (F.col("p_value") < 0.05).alias("significant"))


def nearest_forecast(actuals: DataFrame, forecasts: DataFrame, max_days: int = 3) -> DataFrame:
    """Each actual against each model's forecast on the nearest date within ``max_days``.

    The date range becomes an equi-join: every actual is exploded into its
    2 * max_days + 1 candidate dates and joined on (route, date); the nearest
    (earlier on ties) is a min_by per actual and model.  Actuals without a
    match keep nulls for models that match elsewhere on the route.
    """
    a = actuals.select("route", "departure_date", "actual_price")
    cand = a.withColumn("_off", F.explode(F.sequence(F.lit(-max_days), F.lit(max_days)))).withColumn(
        "forecast_date", F.date_add("departure_date", F.col("_off")))
    f = forecasts.select("route", "forecast_date", "model", "predicted_price")
    hits = cand.join(f, ["route", "forecast_date"])
    best = hits.groupBy("route", "departure_date", "model").agg(
        F.min_by(F.struct("forecast_date", "predicted_price"),
                 F.struct(F.abs(F.col("_off")), F.col("forecast_date"))).alias("_b"))
    models = best.select("route", "model").distinct()
    grid = a.join(models, "route")
    out = grid.join(best, ["route", "departure_date", "model"], "left")
    return out.select("route", "departure_date", "model", "actual_price",
                      F.col("_b.forecast_date").alias("forecast_date"),
                      F.col("_b.predicted_price").alias("predicted_price"),
                      (F.col("actual_price") - F.col("_b.predicted_price")).alias("error"))


def enrich_actuals(actuals: DataFrame, cleaned: DataFrame, all_label: str = "ALL") -> DataFrame:
    """Fill missing lead time and month from the first booking (lowest row id) of the route and day.

    The first bookings come from one grouping-sets aggregate (per route and
    day, and per day for the all-route series), combined map-side.
    """
    base = cleaned.select("route", F.to_date("departure_date").alias("departure_date"), "row_id",
                          "booking_window", F.month("departure_date").alias("_month"))
    first = (base.groupingSets([["route", "departure_date"], ["departure_date"]], "route", "departure_date")
             .agg(F.min_by(F.struct("booking_window", "_month"), F.col("row_id")).alias("_f"),
                  F.grouping("route").alias("_all")))
    first = first.filter((F.col("_all") == 1) | F.col("route").isNotNull()).select(
        F.when(F.col("_all") == 1, F.lit(all_label)).otherwise(F.col("route")).alias("route"),
        "departure_date", "_f")
    j = actuals.join(first, ["route", "departure_date"], "left")
    return j.select("route", "departure_date", "actual_price",
                    F.coalesce(F.col("booking_window"), F.col("_f.booking_window")).alias("booking_window"),
                    F.coalesce(F.col("departure_month"), F.col("_f._month")).cast("int").alias("departure_month"))
