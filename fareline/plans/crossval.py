"""Walk-forward cross-validation jobs over the daily price series of every route."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fareline.operators import crossval as C
from fareline.plans.series import DAILY_SERIES_CTE, series_table
from fareline.session import checkpoint_root


def walk_forward_folds(spark: SparkSession, folder: str) -> DataFrame:
    return C.walk_forward_folds(series_table(spark, folder)).select("route", "fold", "day", "role")


def cross_validate_naive(spark: SparkSession, folder: str) -> DataFrame:
    return C.cross_validate_naive(C.walk_forward_folds(series_table(spark, folder)))


def cv_summary(spark: SparkSession, folder: str) -> DataFrame:
    return C.cv_summary(C.cross_validate_naive(C.walk_forward_folds(series_table(spark, folder))))


def cross_validate_models(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    """Walk-forward scores of ARIMA(1,1,1) and the window regressor, both refitted on every fold."""
    checkpoint_root(spark)
    folds = C.walk_forward_folds(series_table(spark, folder), k).checkpoint(eager=True)
    arima = C.cross_validate_arima(folds)
    windows = C.cross_validate_windows(folds, k)
    return arima.unionByName(windows)


# DuckDB reference SQL ---------------------------------------------------------
FOLDS_CTE = DAILY_SERIES_CTE + """,
sized AS (
  SELECT route, day, price, t, floor(n * CAST(0.85 AS DOUBLE)) AS nn,
    floor(floor(n * CAST(0.85 AS DOUBLE)) / 6) AS s
  FROM indexed WHERE route <> 'ALL'
),
folds AS (
  SELECT route, CAST(f.fold AS INTEGER) AS fold, day, price, t, nn - (6 - f.fold) * s AS lo,
    CASE WHEN t < nn - (6 - f.fold) * s THEN 'train'
         WHEN t <= nn - (5 - f.fold) * s - 1 THEN 'test' END AS role
  FROM sized, (SELECT unnest(range(1, 6)) AS fold) f WHERE s > 0
),
used AS (SELECT * FROM folds WHERE role IS NOT NULL),
cv AS (
  SELECT x.route, x.fold, CAST(x.lo AS INTEGER) AS n_train, CAST(count(*) AS INTEGER) AS n_test,
    avg(abs(x.price - y.price)) AS mae, sqrt(avg((x.price - y.price) ^ 2)) AS rmse,
    100 * avg(abs(x.price - y.price) / greatest(abs(x.price), 2.220446049250313e-16)) AS mape
  FROM used x JOIN used y ON x.route = y.route AND x.fold = y.fold AND y.role = 'train'
   AND y.t = x.lo - 7 + ((x.t - x.lo) % 7)
  WHERE x.role = 'test' AND x.lo >= 7
  GROUP BY x.route, x.fold, x.lo
)"""

WALK_FORWARD_FOLDS_SQL = "WITH" + FOLDS_CTE + " SELECT route, fold, day, role FROM used"
CROSS_VALIDATE_NAIVE_SQL = "WITH" + FOLDS_CTE + " SELECT * FROM cv"
CV_SUMMARY_SQL = "WITH" + FOLDS_CTE + """
SELECT route, count(*) AS n_folds, avg(mae) AS mae_mean, stddev_samp(mae) AS mae_sd,
  avg(rmse) AS rmse_mean, stddev_samp(rmse) AS rmse_sd, avg(mape) AS mape_mean, stddev_samp(mape) AS mape_sd
FROM cv GROUP BY route"""
