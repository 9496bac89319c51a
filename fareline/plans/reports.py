"""Report jobs over the stores: the latest run's forecasts and metrics, and the actuals.

The latest successful run is one row, so restricting a store's writes to it is a
broadcast semi-join, and only that run's writes are shuffled and merged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fareline.functions.columns import null_if_nan, window_band
from fareline.plans.stores import (ACTUALS_CTE, MERGED_FORECASTS_CTE, MERGED_METRICS_CTE,
                                   RUN_STATUS_CTE, actuals_store, forecast_store, latest_run,
                                   metric_store)
from fareline.sources.tables import read_table

MODEL_COLUMNS = {"ARIMA": "arima", "Standalone LSTM": "standalone_lstm",
                 "ARIMA-LSTM Hybrid": "arima_lstm_hybrid"}
# Model preference for the recommended fare, most preferred first.
FARE_MODEL_PREFERENCE = ["ARIMA-LSTM Hybrid", "ARIMA", "Standalone LSTM"]
# Reliability tiers by mean MAPE (strict upper bounds).
TIER_CUTS = [(5.0, "Excellent"), (10.0, "Good"), (20.0, "Fair")]


def latest_forecast(spark: SparkSession, folder: str, horizon: int = 30) -> DataFrame:
    """Merged forecast points of the latest successful run within the horizon."""
    rows = forecast_store(spark, folder, latest_run(spark, folder))
    return rows.filter(F.col("horizon_day") <= horizon).select(
        "route", "model", "forecast_date", "horizon_day", "predicted_price", "lower_ci_95", "upper_ci_95")


def latest_metrics(spark: SparkSession, folder: str) -> DataFrame:
    rows = metric_store(spark, folder, latest_run(spark, folder))
    return rows.select("route", "segment", "segment_type", "model", "mae", "rmse", "mape", "r2", "n_obs")


def _priced(spark: SparkSession, folder: str) -> DataFrame:
    return latest_forecast(spark, folder).filter(F.col("predicted_price").isNotNull())


def best_model(spark: SparkSession, folder: str) -> DataFrame:
    """Per route the model with the lowest overall MAPE; ties to the first model name."""
    m = latest_metrics(spark, folder).filter((F.col("segment") == "Overall") & F.col("mape").isNotNull())
    best = m.groupBy("route").agg(F.min_by(F.struct("mape", "model"), F.struct("mape", "model")).alias("b"))
    return best.select("route", F.col("b.model").alias("model"), F.col("b.mape").alias("mape"))


def actuals_between(spark: SparkSession, folder: str, start: str = "2021-01-01", end: str = "2021-12-31",
                    limit: int = 90) -> DataFrame:
    """The earliest stored actuals of the route with the most feed rows, between two dates."""
    feed = read_table(spark, folder, "actuals_feed")
    busiest = (feed.groupBy("route").agg(F.count(F.lit(1)).alias("_n"))
               .orderBy(F.col("_n").desc(), F.col("route")).limit(1).select("route"))
    rows = actuals_store(spark, folder).join(F.broadcast(busiest), "route", "left_semi")
    rows = rows.filter(F.col("departure_date").between(F.to_date(F.lit(start)), F.to_date(F.lit(end))))
    return rows.orderBy("departure_date").limit(limit).select("departure_date", "actual_price", "booking_window")


def forecast_summary(spark: SparkSession, folder: str) -> DataFrame:
    """First and last date, price range and mean bounds per route and model."""
    f = latest_forecast(spark, folder)
    return f.groupBy("route", "model").agg(
        F.min("forecast_date").alias("first_date"), F.max("forecast_date").alias("last_date"),
        F.min("predicted_price").alias("min_price"), F.avg("predicted_price").alias("mean_price"),
        F.max("predicted_price").alias("max_price"),
        F.avg(null_if_nan(F.col("lower_ci_95"))).alias("mean_lower"),
        F.avg(null_if_nan(F.col("upper_ci_95"))).alias("mean_upper"))


def forecast_dispersion(spark: SparkSession, folder: str) -> DataFrame:
    """Extremes, median, sample deviation and variation of each model's forecast per route."""
    p = F.col("predicted_price")
    agg = _priced(spark, folder).groupBy("route", "model").agg(
        F.min(p).alias("min_price"), F.avg(p).alias("mean_price"), F.median(p).alias("median_price"),
        F.max(p).alias("max_price"), F.stddev_samp(p).alias("sd"))
    return agg.withColumn("cv_pct", F.try_divide(F.col("sd") * 100.0, F.col("mean_price")))


def model_spread(spark: SparkSession, folder: str) -> DataFrame:
    """Highest minus lowest model prediction per route and day."""
    p = F.col("predicted_price")
    return _priced(spark, folder).groupBy("route", "forecast_date").agg(
        (F.max(p) - F.min(p)).alias("spread"), F.count(p).alias("n_models"))


def _model_rank():
    expr = F.lit(len(FARE_MODEL_PREFERENCE))
    for i, name in reversed(list(enumerate(FARE_MODEL_PREFERENCE))):
        expr = F.when(F.col("model") == name, F.lit(i)).otherwise(expr)
    return expr


def _fare_by_model(spark: SparkSession, folder: str) -> DataFrame:
    per_model = _priced(spark, folder).groupBy("route", "model").agg(
        F.avg("predicted_price").alias("fare"),
        F.avg(null_if_nan(F.col("lower_ci_95"))).alias("_low"),
        F.avg(null_if_nan(F.col("upper_ci_95"))).alias("_high"))
    chosen = (per_model.withColumn("_rank", _model_rank())
              .groupBy("route").agg(F.min_by(F.struct("model", "fare", "_low", "_high"),
                                             F.struct("_rank", "model")).alias("c")))
    return chosen.select("route", "c.model", "c.fare",
                         F.coalesce(F.col("c._low"), F.col("c.fare") * 0.92).alias("low"),
                         F.coalesce(F.col("c._high"), F.col("c.fare") * 1.08).alias("high"))


def recommended_fare(spark: SparkSession, folder: str) -> DataFrame:
    """Mean prediction and bounds of the hybrid, else ARIMA, else the sequence model."""
    return _fare_by_model(spark, folder)


def forecast_kpis(spark: SparkSession, folder: str) -> DataFrame:
    """Price range, change from the last actual, horizon and demand level per route."""
    chosen = _fare_by_model(spark, folder).select("route", "model")
    rows = latest_forecast(spark, folder).join(chosen, ["route", "model"], "inner")
    f = rows.groupBy("route", "model").agg(
        F.min("predicted_price").alias("min_price"), F.max("predicted_price").alias("max_price"),
        F.count_distinct("forecast_date").alias("horizon"),
        F.min_by("predicted_price", "forecast_date").alias("_first"),
        F.avg("predicted_price").alias("_mean"))
    a = actuals_store(spark, folder).groupBy("route").agg(
        F.max_by("actual_price", "departure_date").alias("last_actual"),
        F.count(F.lit(1)).alias("n_actuals"))
    j = f.join(a, "route", "left")
    demand = (F.when(F.col("n_actuals") > 120, "High").when(F.col("n_actuals") > 60, "Medium")
              .otherwise("Low"))
    return j.select("route", "model", "min_price", "max_price", "horizon", "last_actual",
                    (F.col("_first") - F.col("last_actual")).alias("change"),
                    (F.lit(100.0) * F.try_divide(F.col("_mean") - F.col("last_actual"), F.col("last_actual")))
                    .alias("vs_last_pct"),
                    "n_actuals", demand.alias("demand"))


def _pivot(df: DataFrame, index: list[str], value) -> DataFrame:
    pivoted = df.groupBy(*index).pivot("model", list(MODEL_COLUMNS)).agg(value)
    return pivoted.select(*index, *[F.col(f"`{m}`").alias(c) for m, c in MODEL_COLUMNS.items()])


def pivot_forecasts(spark: SparkSession, folder: str) -> DataFrame:
    """Date by model matrix of mean predicted price per route."""
    return _pivot(latest_forecast(spark, folder), ["route", "forecast_date"], F.avg("predicted_price"))


def pivot_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Segment by model matrix of MAPE per route, rounded half-even to two decimals."""
    return _pivot(latest_metrics(spark, folder), ["route", "segment"], F.bround(F.max("mape"), 2))


def unpivot_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """One row per route, model and overall metric, nulls kept."""
    m = latest_metrics(spark, folder).filter(F.col("segment") == "Overall")
    return m.unpivot(["route", "model"], ["mae", "rmse", "mape", "r2"], "metric", "value")


def rolling_volatility(spark: SparkSession, folder: str, n: int = 7, min_rows: int = 3) -> DataFrame:
    """Trailing sample deviation of each model's forecast over the current and 6 previous rows."""
    f = _priced(spark, folder)
    f = f.withColumn("_n", F.count(F.lit(1)).over(Window.partitionBy("route", "model")))
    f = f.filter(F.col("_n") >= min_rows)
    w = Window.partitionBy("route", "model").orderBy("forecast_date").rowsBetween(-(n - 1), 0)
    return f.select("route", "model", "forecast_date", F.stddev_samp("predicted_price").over(w).alias("vol7"))


def forecast_box_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Quartiles, mean, 1.5 IQR whiskers and outlier count per route and model."""
    f = _priced(spark, folder)
    p = F.col("predicted_price")
    q = f.groupBy("route", "model").agg(
        F.percentile(p, 0.25).alias("q1"), F.median(p).alias("median"), F.percentile(p, 0.75).alias("q3"),
        F.avg(p).alias("mean"))
    q = q.withColumn("_lo", F.col("q1") - 1.5 * (F.col("q3") - F.col("q1"))) \
         .withColumn("_hi", F.col("q3") + 1.5 * (F.col("q3") - F.col("q1")))
    j = f.join(q, ["route", "model"])
    inside = (p >= F.col("_lo")) & (p <= F.col("_hi"))
    return j.groupBy("route", "model", "q1", "median", "q3", "mean").agg(
        F.min(F.when(inside, p)).alias("whisker_low"), F.max(F.when(inside, p)).alias("whisker_high"),
        F.count_if(~inside).alias("n_outliers"))


def package_forecasts(spark: SparkSession, folder: str) -> DataFrame:
    """Each route's points nested per model, with ISO dates and two-decimal prices."""
    f = _priced(spark, folder)
    point = F.struct(F.date_format("forecast_date", "yyyy-MM-dd").alias("date"),
                     F.bround("predicted_price", 2).alias("price"),
                     F.bround(null_if_nan(F.col("lower_ci_95")), 2).alias("lower"),
                     F.bround(null_if_nan(F.col("upper_ci_95")), 2).alias("upper"))
    rounded = F.bround("predicted_price", 2)
    return f.groupBy("route", "model").agg(
        F.array_sort(F.collect_list(point)).alias("points"),
        F.bround(F.avg(rounded), 2).alias("mean_price"), F.min(rounded).alias("min_price"),
        F.max(rounded).alias("max_price"))


def _mean_mape(spark: SparkSession, folder: str) -> DataFrame:
    return latest_metrics(spark, folder).groupBy("route", "model").agg(
        F.avg("mape").alias("mean_mape"), F.avg("mae").alias("mean_mae"), F.avg("r2").alias("mean_r2"))


def reliability_tier(spark: SparkSession, folder: str) -> DataFrame:
    """Excellent, Good, Fair or Poor per route and model from the mean MAPE."""
    m = _mean_mape(spark, folder)
    tier = F.when(F.col("mean_mape").isNull(), "Poor")
    for cut, name in TIER_CUTS:
        tier = tier.when(F.col("mean_mape") < cut, name)
    return m.select("route", "model", "mean_mape", tier.otherwise("Poor").alias("tier"))


def reliability_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Error rows per broken limit; else one warning or ok row per route and model."""
    m = _mean_mape(spark, folder)
    errors = F.array_compact(F.array(
        F.when(F.col("mean_mape") > 20, F.lit("mape")),
        F.when(F.col("mean_mae") > 30, F.lit("mae")),
        F.when(F.col("mean_r2") < 0.5, F.lit("r2"))))
    fallback = F.when(F.col("mean_mape") > 10, F.struct(F.lit("warning").alias("level"), F.lit("mape").alias("check"))) \
        .otherwise(F.struct(F.lit("ok").alias("level"), F.lit(None).cast("string").alias("check")))
    alerts = F.when(F.size(errors) > 0,
                    F.transform(errors, lambda e: F.struct(F.lit("error").alias("level"), e.alias("check")))) \
        .otherwise(F.array(fallback))
    return m.select("route", "model", F.explode(alerts).alias("a")).select(
        "route", "model", "a.level", "a.check")


def reliability_matrix(spark: SparkSession, folder: str, model: str = "ARIMA-LSTM Hybrid",
                       k: int = 15) -> DataFrame:
    """Route by segment MAPE of one model for the ``k`` routes with the lowest mean MAPE."""
    m = latest_metrics(spark, folder).filter((F.col("model") == model) & F.col("mape").isNotNull())
    means = m.groupBy("route").agg(F.avg("mape").alias("route_mean_mape"))
    top = means.orderBy("route_mean_mape", "route").limit(k)
    return m.join(F.broadcast(top), "route").select("route", "segment", "mape", "route_mean_mape")


def _overall(spark: SparkSession, folder: str) -> DataFrame:
    return metric_store(spark, folder).filter(F.col("segment") == "Overall")


def gain_over_baseline(spark: SparkSession, folder: str, base: str = "ARIMA") -> DataFrame:
    """Percentage MAE improvement of each model over the base model per run and route."""
    m = _overall(spark, folder)
    b = (m.filter((F.col("model") == base) & F.col("mae").isNotNull() & (F.col("mae") != 0))
         .select("run_id", "route", F.col("mae").alias("_base")))
    others = m.filter((F.col("model") != base) & F.col("mae").isNotNull())
    return others.join(b, ["run_id", "route"]).select(
        "run_id", "route", "model", "mae",
        (F.lit(100.0) * (F.col("_base") - F.col("mae")) / F.col("_base")).alias("gain_pct"))


def rank_models(spark: SparkSession, folder: str) -> DataFrame:
    """Average ranks per metric (R-squared descending) and their mean, per run and route."""
    m = _overall(spark, folder).dropna(subset=["mae", "rmse", "mape", "r2"])
    part = ["run_id", "route"]
    out = m
    for metric, descending in (("mae", False), ("rmse", False), ("mape", False), ("r2", True)):
        order = F.col(metric).desc() if descending else F.col(metric).asc()
        rank = F.rank().over(Window.partitionBy(*part).orderBy(order))
        ties = F.count(F.lit(1)).over(Window.partitionBy(*part, metric))
        out = out.withColumn(f"{metric}_rank", (rank + (ties - 1) / 2.0).cast("double"))
    ranks = [F.col(f"{x}_rank") for x in ("mae", "rmse", "mape", "r2")]
    return out.select("run_id", "route", "model", *ranks,
                      ((ranks[0] + ranks[1] + ranks[2] + ranks[3]) / 4.0).alias("mean_rank"))


def model_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    """Metrics scaled to 0-1 within each run and route, higher being better."""
    m = _overall(spark, folder).dropna(subset=["mae", "rmse", "mape", "r2"])
    w = Window.partitionBy("run_id", "route")
    cols = []
    for metric in ("mae", "rmse", "mape", "r2"):
        lo, hi = F.min(metric).over(w), F.max(metric).over(w)
        scaled = (F.col(metric) - lo) / (hi - lo + F.lit(1e-9))
        cols.append((scaled if metric == "r2" else 1 - scaled).alias(f"{metric}_score"))
    return m.select("run_id", "route", "model", *cols)


def band_price_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Mean, sample deviation and count of stored actual prices per booking-window band."""
    a = actuals_store(spark, folder).withColumn("band", window_band(F.col("booking_window")))
    return a.filter(F.col("band").isNotNull()).groupBy("band").agg(
        F.avg("actual_price").alias("mean_price"), F.stddev_samp("actual_price").alias("sd_price"),
        F.count(F.lit(1)).alias("n"))


def combine_hybrid(spark: SparkSession, folder: str, base: str = "ARIMA",
                   hybrid: str = "ARIMA-LSTM Hybrid") -> DataFrame:
    """Base forecast plus the hybrid's correction per run, route and date, and its floor at 0."""
    f = forecast_store(spark, folder)
    key = ["run_id", "route", "forecast_date"]
    b = f.filter((F.col("model") == base) & F.col("predicted_price").isNotNull()).select(
        *key, F.col("predicted_price").alias("base"))
    h = f.filter(F.col("model") == hybrid).select(*key, F.col("predicted_price").alias("_h"))
    j = b.join(h, key, "left")
    correction = F.coalesce(F.col("_h") - F.col("base"), F.lit(0.0))
    return j.select(*key, "base", correction.alias("correction")) \
        .withColumn("hybrid", F.col("base") + F.col("correction")) \
        .withColumn("floored", F.greatest(F.col("hybrid"), F.lit(0.0)))


# DuckDB reference SQL -------------------------------------------------------------------
LATEST_CTE = MERGED_FORECASTS_CTE + "," + MERGED_METRICS_CTE + "," + RUN_STATUS_CTE + "," + ACTUALS_CTE + """,
lf AS (
  SELECT route, model, forecast_date, horizon_day, predicted_price, lower_ci_95, upper_ci_95
  FROM fmerged WHERE run_id IN (SELECT run_id FROM latest) AND horizon_day <= 30
),
lp AS (SELECT * FROM lf WHERE predicted_price IS NOT NULL),
lm AS (
  SELECT route, segment, segment_type, model, mae, rmse, mape, r2, n_obs
  FROM mmerged WHERE run_id IN (SELECT run_id FROM latest)
)"""

LATEST_FORECAST_SQL = "WITH" + LATEST_CTE + " SELECT * FROM lf"
LATEST_METRICS_SQL = "WITH" + LATEST_CTE + " SELECT * FROM lm"
BEST_MODEL_SQL = "WITH" + LATEST_CTE + """
SELECT route, arg_min(model, (mape, model)) AS model, min(mape) AS mape
FROM lm WHERE segment = 'Overall' AND mape IS NOT NULL GROUP BY route"""
ACTUALS_BETWEEN_SQL = "WITH" + LATEST_CTE + """,
busiest AS (SELECT route FROM actuals_feed GROUP BY route ORDER BY count(*) DESC, route LIMIT 1)
SELECT departure_date, actual_price, booking_window FROM actuals
WHERE route IN (SELECT route FROM busiest) AND departure_date BETWEEN DATE '2021-01-01' AND DATE '2021-12-31'
ORDER BY departure_date LIMIT 90"""
FORECAST_SUMMARY_SQL = "WITH" + LATEST_CTE + """
SELECT route, model, min(forecast_date) AS first_date, max(forecast_date) AS last_date,
  min(predicted_price) AS min_price, avg(predicted_price) AS mean_price, max(predicted_price) AS max_price,
  avg(CASE WHEN lower(CAST(lower_ci_95 AS VARCHAR)) = 'nan' THEN NULL ELSE lower_ci_95 END) AS mean_lower,
  avg(CASE WHEN lower(CAST(upper_ci_95 AS VARCHAR)) = 'nan' THEN NULL ELSE upper_ci_95 END) AS mean_upper
FROM lf GROUP BY route, model"""
FORECAST_DISPERSION_SQL = "WITH" + LATEST_CTE + """
SELECT route, model, min(predicted_price) AS min_price, avg(predicted_price) AS mean_price,
  median(predicted_price) AS median_price, max(predicted_price) AS max_price, stddev_samp(predicted_price) AS sd,
  CASE WHEN avg(predicted_price) = 0 THEN NULL ELSE 100 * stddev_samp(predicted_price) / avg(predicted_price) END
    AS cv_pct
FROM lp GROUP BY route, model"""
MODEL_SPREAD_SQL = "WITH" + LATEST_CTE + """
SELECT route, forecast_date, max(predicted_price) - min(predicted_price) AS spread, count(*) AS n_models
FROM lp GROUP BY route, forecast_date"""
RECOMMENDED_FARE_CTE = """,
pm AS (
  SELECT route, model, avg(predicted_price) AS fare,
    avg(CASE WHEN lower(CAST(lower_ci_95 AS VARCHAR)) = 'nan' THEN NULL ELSE lower_ci_95 END) AS lo,
    avg(CASE WHEN lower(CAST(upper_ci_95 AS VARCHAR)) = 'nan' THEN NULL ELSE upper_ci_95 END) AS hi,
    CASE model WHEN 'ARIMA-LSTM Hybrid' THEN 0 WHEN 'ARIMA' THEN 1 WHEN 'Standalone LSTM' THEN 2 ELSE 3 END AS pref
  FROM lp GROUP BY route, model
),
fare AS (
  SELECT route, model, fare, coalesce(lo, fare * 0.92) AS low, coalesce(hi, fare * 1.08) AS high
  FROM (SELECT *, row_number() OVER (PARTITION BY route ORDER BY pref, model) AS k FROM pm) WHERE k = 1
)"""
RECOMMENDED_FARE_SQL = "WITH" + LATEST_CTE + RECOMMENDED_FARE_CTE + " SELECT * FROM fare"
FORECAST_KPIS_SQL = "WITH" + LATEST_CTE + RECOMMENDED_FARE_CTE + """,
f AS (
  SELECT lf.route, lf.model, min(predicted_price) AS min_price, max(predicted_price) AS max_price,
    count(DISTINCT forecast_date) AS horizon, arg_min(predicted_price, forecast_date) AS first_price,
    avg(predicted_price) AS mean_price
  FROM lf JOIN fare ON lf.route = fare.route AND lf.model = fare.model GROUP BY lf.route, lf.model
),
a AS (SELECT route, arg_max(actual_price, departure_date) AS last_actual, count(*) AS n_actuals
      FROM actuals GROUP BY route)
SELECT f.route, f.model, min_price, max_price, horizon, last_actual, first_price - last_actual AS change,
  100 * (mean_price - last_actual) / last_actual AS vs_last_pct, n_actuals,
  CASE WHEN n_actuals > 120 THEN 'High' WHEN n_actuals > 60 THEN 'Medium' ELSE 'Low' END AS demand
FROM f LEFT JOIN a ON f.route = a.route"""
PIVOT_FORECASTS_SQL = "WITH" + LATEST_CTE + """
SELECT route, forecast_date,
  avg(predicted_price) FILTER (WHERE model = 'ARIMA') AS arima,
  avg(predicted_price) FILTER (WHERE model = 'Standalone LSTM') AS standalone_lstm,
  avg(predicted_price) FILTER (WHERE model = 'ARIMA-LSTM Hybrid') AS arima_lstm_hybrid
FROM lf GROUP BY route, forecast_date"""
PIVOT_METRICS_SQL = "WITH" + LATEST_CTE + """
SELECT route, segment,
  round_even(max(mape) FILTER (WHERE model = 'ARIMA'), 2) AS arima,
  round_even(max(mape) FILTER (WHERE model = 'Standalone LSTM'), 2) AS standalone_lstm,
  round_even(max(mape) FILTER (WHERE model = 'ARIMA-LSTM Hybrid'), 2) AS arima_lstm_hybrid
FROM lm GROUP BY route, segment"""
UNPIVOT_METRICS_SQL = "WITH" + LATEST_CTE + """
SELECT route, model, 'mae' AS metric, mae AS value FROM lm WHERE segment = 'Overall'
UNION ALL SELECT route, model, 'rmse', rmse FROM lm WHERE segment = 'Overall'
UNION ALL SELECT route, model, 'mape', mape FROM lm WHERE segment = 'Overall'
UNION ALL SELECT route, model, 'r2', r2 FROM lm WHERE segment = 'Overall'"""
ROLLING_VOLATILITY_SQL = "WITH" + LATEST_CTE + """
SELECT route, model, forecast_date,
  stddev_samp(predicted_price) OVER (PARTITION BY route, model ORDER BY forecast_date
    ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS vol7
FROM (SELECT *, count(*) OVER (PARTITION BY route, model) AS n FROM lp) WHERE n >= 3"""
FORECAST_BOX_SUMMARY_SQL = "WITH" + LATEST_CTE + """,
q AS (SELECT route, model, quantile_cont(predicted_price, 0.25) AS q1, median(predicted_price) AS median,
        quantile_cont(predicted_price, 0.75) AS q3, avg(predicted_price) AS mean FROM lp GROUP BY route, model)
SELECT q.route, q.model, q1, median, q3, mean,
  min(p.predicted_price) FILTER (WHERE p.predicted_price >= q1 - 1.5 * (q3 - q1)
                                   AND p.predicted_price <= q3 + 1.5 * (q3 - q1)) AS whisker_low,
  max(p.predicted_price) FILTER (WHERE p.predicted_price >= q1 - 1.5 * (q3 - q1)
                                   AND p.predicted_price <= q3 + 1.5 * (q3 - q1)) AS whisker_high,
  count(*) FILTER (WHERE p.predicted_price < q1 - 1.5 * (q3 - q1) OR p.predicted_price > q3 + 1.5 * (q3 - q1))
    AS n_outliers
FROM q JOIN lp p ON p.route = q.route AND p.model = q.model GROUP BY q.route, q.model, q1, median, q3, mean"""
RELIABILITY_TIER_SQL = "WITH" + LATEST_CTE + """
SELECT route, model, avg(mape) AS mean_mape,
  CASE WHEN avg(mape) IS NULL THEN 'Poor' WHEN avg(mape) < 5 THEN 'Excellent' WHEN avg(mape) < 10 THEN 'Good'
       WHEN avg(mape) < 20 THEN 'Fair' ELSE 'Poor' END AS tier
FROM lm GROUP BY route, model"""
RELIABILITY_ALERTS_SQL = "WITH" + LATEST_CTE + """,
m AS (SELECT route, model, avg(mape) AS mape, avg(mae) AS mae, avg(r2) AS r2 FROM lm GROUP BY route, model),
e AS (
  SELECT route, model, 'error' AS level, 'mape' AS "check" FROM m WHERE mape > 20
  UNION ALL SELECT route, model, 'error', 'mae' FROM m WHERE mae > 30
  UNION ALL SELECT route, model, 'error', 'r2' FROM m WHERE r2 < 0.5
)
SELECT * FROM e
UNION ALL
SELECT route, model, CASE WHEN mape > 10 THEN 'warning' ELSE 'ok' END,
  CASE WHEN mape > 10 THEN 'mape' END
FROM m WHERE NOT EXISTS (SELECT 1 FROM e WHERE e.route = m.route AND e.model = m.model)"""
RELIABILITY_MATRIX_SQL = "WITH" + LATEST_CTE + """,
h AS (SELECT * FROM lm WHERE model = 'ARIMA-LSTM Hybrid' AND mape IS NOT NULL),
top AS (SELECT route, avg(mape) AS route_mean_mape FROM h GROUP BY route ORDER BY route_mean_mape, route LIMIT 15)
SELECT h.route, h.segment, h.mape, top.route_mean_mape FROM h JOIN top ON h.route = top.route"""
OVERALL_CTE = MERGED_METRICS_CTE + """,
ov AS (SELECT * FROM mmerged WHERE segment = 'Overall')"""
GAIN_OVER_BASELINE_SQL = "WITH" + OVERALL_CTE + """
SELECT o.run_id, o.route, o.model, o.mae, 100 * (b.mae - o.mae) / b.mae AS gain_pct
FROM ov o JOIN ov b ON o.run_id = b.run_id AND o.route = b.route AND b.model = 'ARIMA'
WHERE o.model <> 'ARIMA' AND o.mae IS NOT NULL AND b.mae IS NOT NULL AND b.mae <> 0"""
RANK_MODELS_SQL = "WITH" + OVERALL_CTE + """,
c AS (SELECT * FROM ov WHERE mae IS NOT NULL AND rmse IS NOT NULL AND mape IS NOT NULL AND r2 IS NOT NULL),
r AS (
  SELECT run_id, route, model,
    CAST(rank() OVER (PARTITION BY run_id, route ORDER BY mae) AS DOUBLE)
      + (count(*) OVER (PARTITION BY run_id, route, mae) - 1) / 2.0 AS mae_rank,
    CAST(rank() OVER (PARTITION BY run_id, route ORDER BY rmse) AS DOUBLE)
      + (count(*) OVER (PARTITION BY run_id, route, rmse) - 1) / 2.0 AS rmse_rank,
    CAST(rank() OVER (PARTITION BY run_id, route ORDER BY mape) AS DOUBLE)
      + (count(*) OVER (PARTITION BY run_id, route, mape) - 1) / 2.0 AS mape_rank,
    CAST(rank() OVER (PARTITION BY run_id, route ORDER BY r2 DESC) AS DOUBLE)
      + (count(*) OVER (PARTITION BY run_id, route, r2) - 1) / 2.0 AS r2_rank
  FROM c
)
SELECT *, (mae_rank + rmse_rank + mape_rank + r2_rank) / 4.0 AS mean_rank FROM r"""
MODEL_SCORECARD_SQL = "WITH" + OVERALL_CTE + """,
c AS (SELECT * FROM ov WHERE mae IS NOT NULL AND rmse IS NOT NULL AND mape IS NOT NULL AND r2 IS NOT NULL)
SELECT run_id, route, model,
  1 - (mae - min(mae) OVER w) / (max(mae) OVER w - min(mae) OVER w + 1e-9) AS mae_score,
  1 - (rmse - min(rmse) OVER w) / (max(rmse) OVER w - min(rmse) OVER w + 1e-9) AS rmse_score,
  1 - (mape - min(mape) OVER w) / (max(mape) OVER w - min(mape) OVER w + 1e-9) AS mape_score,
  (r2 - min(r2) OVER w) / (max(r2) OVER w - min(r2) OVER w + 1e-9) AS r2_score
FROM c WINDOW w AS (PARTITION BY run_id, route)"""
BAND_PRICE_STATS_SQL = "WITH" + ACTUALS_CTE + """
SELECT CASE WHEN booking_window BETWEEN 0 AND 7 THEN 'Last Minute (0-7d)'
            WHEN booking_window BETWEEN 8 AND 14 THEN 'Short Advance (8-14d)'
            WHEN booking_window BETWEEN 15 AND 30 THEN 'Medium Advance (15-30d)'
            WHEN booking_window BETWEEN 31 AND 60 THEN 'Long Advance (31-60d)'
            WHEN booking_window BETWEEN 61 AND 9999 THEN 'Very Long (60d+)' END AS band,
  avg(actual_price) AS mean_price, stddev_samp(actual_price) AS sd_price, count(*) AS n
FROM actuals WHERE booking_window BETWEEN 0 AND 9999 GROUP BY 1"""
COMBINE_HYBRID_SQL = "WITH" + MERGED_FORECASTS_CTE + """
SELECT b.run_id, b.route, b.forecast_date, b.predicted_price AS base,
  coalesce(h.predicted_price - b.predicted_price, 0.0) AS correction,
  b.predicted_price + coalesce(h.predicted_price - b.predicted_price, 0.0) AS hybrid,
  greatest(b.predicted_price + coalesce(h.predicted_price - b.predicted_price, 0.0), 0.0) AS floored
FROM fmerged b LEFT JOIN fmerged h ON h.run_id = b.run_id AND h.route = b.route
  AND h.forecast_date = b.forecast_date AND h.model = 'ARIMA-LSTM Hybrid'
WHERE b.model = 'ARIMA' AND b.predicted_price IS NOT NULL"""
