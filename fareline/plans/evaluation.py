"""Evaluation jobs: stored forecasts against stored actuals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fareline.operators import evaluation as E
from fareline.plans.bookings import CLEANED_BOOKINGS_CTE, cleaned_bookings
from fareline.plans.stores import (ACTUALS_CTE, MERGED_FORECASTS_CTE, RUN_STATUS_CTE, actuals_store,
                                   forecast_store, latest_run, successful_runs)


def matched(spark: SparkSession, folder: str) -> DataFrame:
    """Actuals paired with the merged forecasts of every successful run."""
    forecasts = forecast_store(spark, folder, successful_runs(spark, folder))
    return E.match_actuals(actuals_store(spark, folder), forecasts)


def match_actuals(spark: SparkSession, folder: str) -> DataFrame:
    return matched(spark, folder)


def interval_calibration(spark: SparkSession, folder: str) -> DataFrame:
    """Whether the stored 95% bounds hold what they promise, per model and days ahead."""
    forecasts = forecast_store(spark, folder, successful_runs(spark, folder))
    return E.interval_calibration(actuals_store(spark, folder), forecasts)


def error_metrics(spark: SparkSession, folder: str) -> DataFrame:
    return E.error_metrics(matched(spark, folder))


def segmented_metrics(spark: SparkSession, folder: str) -> DataFrame:
    return E.segmented_metrics(matched(spark, folder))


def align_predictions(spark: SparkSession, folder: str) -> DataFrame:
    return E.align_predictions(matched(spark, folder))


def cumulative_error(spark: SparkSession, folder: str) -> DataFrame:
    return E.cumulative_error(matched(spark, folder))


def diebold_mariano(spark: SparkSession, folder: str) -> DataFrame:
    return E.diebold_mariano(matched(spark, folder))


def nearest_forecast_error(spark: SparkSession, folder: str, max_days: int = 3) -> DataFrame:
    latest = forecast_store(spark, folder, latest_run(spark, folder))
    return E.nearest_forecast(actuals_store(spark, folder), latest, max_days)


def enrich_actuals(spark: SparkSession, folder: str) -> DataFrame:
    return E.enrich_actuals(actuals_store(spark, folder), cleaned_bookings(spark, folder))


# DuckDB reference SQL ---------------------------------------------------------
MATCHED_CTE = MERGED_FORECASTS_CTE + "," + RUN_STATUS_CTE + "," + ACTUALS_CTE + """,
matched AS (
  SELECT f.run_id, f.route, a.departure_date, f.model, a.actual_price, f.predicted_price, a.booking_window,
    a.actual_price - f.predicted_price AS error
  FROM fmerged f JOIN actuals a ON f.route = a.route AND f.forecast_date = a.departure_date
  WHERE f.run_id IN (SELECT run_id FROM runs WHERE status = 'SUCCESS')
),
scored AS (SELECT * FROM matched WHERE actual_price IS NOT NULL AND predicted_price IS NOT NULL)"""

METRICS_SELECT = """
  CASE WHEN count(*) >= 2 THEN avg(abs(actual_price - predicted_price)) END AS mae,
  CASE WHEN count(*) >= 2 THEN sqrt(avg((actual_price - predicted_price) ^ 2)) END AS rmse,
  CASE WHEN count(*) >= 2 THEN 100 * avg(abs(actual_price - predicted_price)
    / greatest(abs(actual_price), 2.220446049250313e-16)) END AS mape,
  CASE WHEN count(*) >= 2 THEN CASE WHEN var_pop(actual_price) * count(*) = 0
    THEN CASE WHEN sum((actual_price - predicted_price) ^ 2) = 0 THEN 1.0 ELSE 0.0 END
    ELSE 1 - sum((actual_price - predicted_price) ^ 2) / (var_pop(actual_price) * count(*)) END END AS r2,
  count(*) AS n_obs"""

MATCH_ACTUALS_SQL = "WITH" + MATCHED_CTE + " SELECT * FROM matched"

INTERVAL_CALIBRATION_SQL = "WITH" + MATCHED_CTE + """,
bounded AS (
  SELECT f.model, f.horizon_day, m.actual_price AS y, f.predicted_price AS p, f.lower_ci_95 AS lo, f.upper_ci_95 AS hi
  FROM fmerged f JOIN matched m ON f.run_id = m.run_id AND f.route = m.route AND f.model = m.model
    AND f.forecast_date = m.departure_date
  WHERE f.predicted_price IS NOT NULL AND NOT isnan(coalesce(f.lower_ci_95, 'nan')) AND NOT isnan(coalesce(f.upper_ci_95, 'nan'))
)
SELECT model, horizon_day, count(*) AS n_obs, 100.0 * count(*) FILTER (WHERE y BETWEEN lo AND hi) / count(*) AS covered_pct,
  100.0 * count(*) FILTER (WHERE y < lo) / count(*) AS below_pct, 100.0 * count(*) FILTER (WHERE y > hi) / count(*) AS above_pct,
  avg(hi - lo) AS mean_width, avg(y - p) AS bias
FROM bounded GROUP BY ALL"""

ERROR_METRICS_SQL = "WITH" + MATCHED_CTE + """
SELECT run_id, route, model,""" + METRICS_SELECT + """
FROM scored GROUP BY run_id, route, model"""

SEGMENTED_METRICS_SQL = "WITH" + MATCHED_CTE + """,
segs AS (
  SELECT *, 'Overall' AS segment, 'overall' AS segment_type FROM scored
  UNION ALL
  SELECT *, CASE WHEN booking_window BETWEEN 0 AND 7 THEN 'Last Minute (0-7d)'
    WHEN booking_window BETWEEN 8 AND 14 THEN 'Short Advance (8-14d)'
    WHEN booking_window BETWEEN 15 AND 30 THEN 'Medium Advance (15-30d)'
    WHEN booking_window BETWEEN 31 AND 60 THEN 'Long Advance (31-60d)'
    WHEN booking_window BETWEEN 61 AND 9999 THEN 'Very Long (60d+)' END, 'booking_window' FROM scored
  UNION ALL
  SELECT *, CASE WHEN month(departure_date) IN (1, 2, 7, 8, 11, 12) THEN 'High Season (Jan-Feb, Jul-Aug, Nov-Dec)'
    WHEN month(departure_date) IN (3, 6, 9, 10) THEN 'Shoulder Season'
    WHEN month(departure_date) IN (4, 5) THEN 'Low Season (Apr-May)' END, 'season' FROM scored
)
SELECT run_id, route, segment, segment_type, model,""" + METRICS_SELECT + """
FROM segs WHERE segment IS NOT NULL GROUP BY run_id, route, segment, segment_type, model
HAVING segment_type = 'overall' OR count(*) >= 2"""

ALIGN_PREDICTIONS_SQL = "WITH" + MATCHED_CTE + """,
ok AS (SELECT * FROM matched WHERE error IS NOT NULL),
m AS (SELECT run_id, route, count(DISTINCT model) AS k FROM ok GROUP BY 1, 2),
d AS (SELECT run_id, route, departure_date, count(*) AS c FROM ok GROUP BY 1, 2, 3)
SELECT o.run_id, o.route, o.departure_date, o.model, o.actual_price, o.predicted_price, o.error
FROM ok o JOIN m USING (run_id, route) JOIN d USING (run_id, route, departure_date) WHERE d.c = m.k"""

CUMULATIVE_ERROR_SQL = "WITH" + MATCHED_CTE + """
SELECT run_id, route, model, departure_date, abs(error) AS abs_error,
  sum(abs(error)) OVER (PARTITION BY run_id, route, model ORDER BY departure_date
                        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum_abs_error
FROM matched WHERE error IS NOT NULL"""

NEAREST_FORECAST_ERROR_SQL = "WITH" + MERGED_FORECASTS_CTE + "," + RUN_STATUS_CTE + "," + ACTUALS_CTE + """,
lf AS (SELECT * FROM fmerged WHERE run_id IN (SELECT run_id FROM latest)),
hits AS (
  SELECT a.route, a.departure_date, f.model, f.forecast_date, f.predicted_price,
    row_number() OVER (PARTITION BY a.route, a.departure_date, f.model
                       ORDER BY abs(date_diff('day', a.departure_date, f.forecast_date)), f.forecast_date) AS k
  FROM actuals a JOIN lf f ON a.route = f.route
   AND abs(date_diff('day', a.departure_date, f.forecast_date)) <= 3
),
best AS (SELECT * FROM hits WHERE k = 1),
models AS (SELECT DISTINCT route, model FROM best)
SELECT a.route, a.departure_date, m.model, a.actual_price, b.forecast_date, b.predicted_price,
  a.actual_price - b.predicted_price AS error
FROM actuals a JOIN models m ON a.route = m.route
LEFT JOIN best b ON b.route = a.route AND b.departure_date = a.departure_date AND b.model = m.model"""

ENRICH_ACTUALS_SQL = "WITH" + CLEANED_BOOKINGS_CTE + "," + ACTUALS_CTE + """,
day_firsts AS (
  SELECT route, day, booking_window, m FROM (
    SELECT route, CAST(departure_date AS DATE) AS day, booking_window, month(departure_date) AS m,
      row_number() OVER (PARTITION BY route, CAST(departure_date AS DATE) ORDER BY row_id) AS k
    FROM cleaned WHERE route IS NOT NULL) WHERE k = 1
  UNION ALL
  SELECT 'ALL', day, booking_window, m FROM (
    SELECT CAST(departure_date AS DATE) AS day, booking_window, month(departure_date) AS m,
      row_number() OVER (PARTITION BY CAST(departure_date AS DATE) ORDER BY row_id) AS k
    FROM cleaned) WHERE k = 1
)
SELECT a.route, a.departure_date, a.actual_price,
  coalesce(a.booking_window, f.booking_window) AS booking_window,
  CAST(coalesce(a.departure_month, f.m) AS INTEGER) AS departure_month
FROM actuals a LEFT JOIN day_firsts f ON a.route = f.route AND a.departure_date = f.day"""
