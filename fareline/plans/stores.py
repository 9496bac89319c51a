"""Store jobs: merge forecast and metric writes, load and backfill actuals, audit runs."""

from __future__ import annotations

import bisect

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fareline.operators import store
from fareline.session import new_work_dir
from fareline.sources.price_lists import price_array
from fareline.sources.tables import read_table


# Lazily planned stores that the reports read ------------------------------------
def forecast_store(spark: SparkSession, folder: str, runs: DataFrame | None = None) -> DataFrame:
    """Merged forecast writes of all runs or of some; the run is part of the key, so others are left out unmerged."""
    writes = read_table(spark, folder, "forecast_rows")
    return store.merge_forecast_writes(store.rows_of_runs(writes, runs) if runs is not None else writes)


def metric_store(spark: SparkSession, folder: str, runs: DataFrame | None = None) -> DataFrame:
    """Merged metric writes of all runs or of some."""
    writes = read_table(spark, folder, "metric_rows")
    return store.merge_metric_writes(store.rows_of_runs(writes, runs) if runs is not None else writes)


def actuals_store(spark: SparkSession, folder: str) -> DataFrame:
    return store.first_reports(read_table(spark, folder, "actuals_feed"))


def run_table(spark: SparkSession, folder: str) -> DataFrame:
    return store.run_status(read_table(spark, folder, "run_log"))


def latest_run(spark: SparkSession, folder: str) -> DataFrame:
    return store.latest_successful_run(run_table(spark, folder))


def successful_runs(spark: SparkSession, folder: str) -> DataFrame:
    return run_table(spark, folder).filter(F.col("status") == "SUCCESS").select("run_id")


# Jobs ------------------------------------------------------------------------------
def upsert_forecasts(spark: SparkSession, folder: str) -> DataFrame:
    """Merge all forecast writes (last write wins) and rewrite the store by run partition."""
    out = new_work_dir(spark, "forecast-store")
    store.write_by_run(forecast_store(spark, folder), out)
    return spark.read.parquet(out).select(*store.FORECAST_COLUMNS)


def upsert_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Merge all metric writes (last write wins) and rewrite the metric store."""
    out = new_work_dir(spark, "metric-store")
    store.write_by_run(metric_store(spark, folder), out)
    return spark.read.parquet(out).select(*store.METRIC_COLUMNS)


def load_actuals(spark: SparkSession, folder: str, store_path: str | None = None) -> DataFrame:
    """Append the feed's first report per route and day to the actuals store, by default a fresh one; return the store."""
    path = store_path or new_work_dir(spark, "actuals-store")
    store.insert_new_actuals(spark, path, read_table(spark, folder, "actuals_feed"))
    return store.read_actuals_store(spark, path)


def run_status(spark: SparkSession, folder: str) -> DataFrame:
    """Current state of every run from its audit events."""
    return run_table(spark, folder)


def latest_successful_run(spark: SparkSession, folder: str) -> DataFrame:
    return latest_run(spark, folder).select("run_id", "started_at", "finished_at", "n_routes")


def recent_runs(spark: SparkSession, folder: str, n: int = 10) -> DataFrame:
    """The newest ``n`` runs of any status, rank 1 being the newest."""
    top = run_table(spark, folder).orderBy(F.col("started_at").desc(), F.col("run_id").desc()).limit(n)
    w = Window.orderBy(F.col("started_at").desc(), F.col("run_id").desc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "run_id", "started_at", "status",
                      "n_rows_raw", "n_routes", "error_message")


EXPORT_SCHEMA = T.StructType([
    T.StructField("route", T.StringType()), T.StructField("forecast_date", T.StringType()),
    T.StructField("model", T.StringType()), T.StructField("predicted_price", T.DoubleType()),
    T.StructField("lower_ci_95", T.DoubleType()), T.StructField("upper_ci_95", T.DoubleType())])


def export_forecast_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Write the latest successful run's merged forecasts as headed CSV; return them read back."""
    out = new_work_dir(spark, "forecast-csv")
    rows = forecast_store(spark, folder, latest_run(spark, folder))
    export = rows.select("route", F.date_format("forecast_date", "yyyy-MM-dd").alias("forecast_date"),
                         "model", "predicted_price", "lower_ci_95", "upper_ci_95")
    export.write.mode("overwrite").option("header", True).csv(out)
    return spark.read.option("header", True).schema(EXPORT_SCHEMA).csv(out)


BACKFILL_SCHEMA = "list_id long, accepted boolean"


def _accept_in_order(pdf: pd.DataFrame) -> pd.DataFrame:
    """Accept lists of one route in list-id order unless they overlap an accepted list."""
    pdf = pdf.sort_values("list_id")
    starts: list[int] = []
    ends: list[int] = []
    accepted = []
    for lo, hi in zip(pdf["lo"].tolist(), pdf["hi"].tolist()):
        i = bisect.bisect_right(starts, hi)
        ok = i == 0 or ends[i - 1] < lo
        if ok:
            starts.insert(i, lo)
            ends.insert(i, hi)
        accepted.append(ok)
    return pd.DataFrame({"list_id": pdf["list_id"].to_numpy(), "accepted": accepted})


def backfill_actuals(spark: SparkSession, folder: str, store_path: str | None = None) -> DataFrame:
    """Date price lists day by day and append those whose range the route has no actuals in; return the appended rows.

    They go to the store that ``load_actuals`` fills, once it holds the feed.

    Stored-row conflicts are an equi-join of every candidate date with the
    stored keys (no range join).  Among lists of one route, earlier accepted
    lists block later overlapping ones; that ordered check runs per route on
    one small interval row per list.
    """
    path = store_path or new_work_dir(spark, "actuals-store")
    stored = load_actuals(spark, folder, path).select("route", "departure_date")
    lists = read_table(spark, folder, "price_lists").filter(
        F.col("route").isNotNull() & F.col("start_date").isNotNull())
    points = lists.select("list_id", "submitted_at", "route", "start_date",
                          F.posexplode(price_array(F.col("prices"), exponent=False)).alias("k", "actual_price"))
    points = points.withColumn("departure_date", F.date_add("start_date", F.col("k")))
    clashing = points.join(stored, ["route", "departure_date"], "left_semi").select("list_id").distinct()
    spans = (points.groupBy("list_id", "route")
             .agg(F.min("departure_date").alias("_lo"), F.max("departure_date").alias("_hi"))
             .join(clashing, "list_id", "left_anti")
             .select("list_id", "route", F.unix_date("_lo").alias("lo"), F.unix_date("_hi").alias("hi")))
    accepted = (spans.groupBy("route").applyInPandas(_accept_in_order, BACKFILL_SCHEMA)
                .filter("accepted").select("list_id"))
    rows = points.join(accepted, "list_id", "left_semi").select(
        "list_id", F.col("submitted_at").alias("received_at"), "route", "departure_date", "actual_price",
        F.lit(None).cast("int").alias("booking_window"), F.month("departure_date").alias("departure_month"))
    appended = new_work_dir(spark, "actuals-backfill")
    rows.write.parquet(appended)  # settled before the store changes
    rows = spark.read.parquet(appended)
    store.append(spark, rows, path, "feed_row")
    return rows.select("list_id", "route", "departure_date", "actual_price", "booking_window")


# DuckDB reference SQL --------------------------------------------------------------
MERGED_FORECASTS_CTE = """
fmerged AS (
  SELECT run_id, generated_at, route, forecast_date, model,
    CASE WHEN lower(CAST(predicted_price AS VARCHAR)) = 'nan' THEN NULL ELSE predicted_price END AS predicted_price,
    lower_ci_95, upper_ci_95, horizon_day
  FROM (SELECT *, row_number() OVER (PARTITION BY run_id, route, forecast_date, model
                                     ORDER BY forecast_row DESC) AS k FROM forecast_rows) WHERE k = 1
)"""

MERGED_METRICS_CTE = """
mmerged AS (
  SELECT run_id, computed_at, route, segment, segment_type, model, mae, rmse, mape, r2, n_obs
  FROM (SELECT *, row_number() OVER (PARTITION BY run_id, route, segment, model
                                     ORDER BY metric_row DESC) AS k FROM metric_rows) WHERE k = 1
)"""

RUN_STATUS_CTE = """
runs AS (
  SELECT r.run_id, s.started_at, r.finished_at, r.status, r.data_path, r.n_rows_raw, r.n_rows_processed,
    r.n_routes, r.error_message,
    CAST(date_diff('microsecond', s.started_at, r.finished_at) AS DOUBLE) / 1e6 AS duration_s
  FROM (SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY logged_at DESC, event_id DESC) AS k
        FROM run_log) r
  JOIN (SELECT run_id, min(started_at) AS started_at FROM run_log GROUP BY run_id) s ON r.run_id = s.run_id
  WHERE r.k = 1
),
latest AS (SELECT * FROM runs WHERE status = 'SUCCESS' ORDER BY started_at DESC, run_id DESC LIMIT 1)"""

ACTUALS_CTE = """
actuals AS (
  SELECT route, departure_date, received_at AS recorded_at, actual_price, booking_window, departure_month
  FROM (SELECT *, row_number() OVER (PARTITION BY route, departure_date ORDER BY feed_row) AS k
        FROM actuals_feed WHERE actual_price IS NOT NULL AND NOT lower(CAST(actual_price AS VARCHAR)) = 'nan') WHERE k = 1
)"""

MERGED_FORECASTS_SQL = "WITH" + MERGED_FORECASTS_CTE + " SELECT * FROM fmerged"
MERGED_METRICS_SQL = "WITH" + MERGED_METRICS_CTE + " SELECT * FROM mmerged"
FIRST_ACTUALS_SQL = "WITH" + ACTUALS_CTE + " SELECT * FROM actuals"
RUN_STATUS_SQL = "WITH" + RUN_STATUS_CTE + " SELECT * FROM runs"
LATEST_SUCCESSFUL_RUN_SQL = "WITH" + RUN_STATUS_CTE + """
SELECT run_id, started_at, finished_at, n_routes FROM latest"""
RECENT_RUNS_SQL = "WITH" + RUN_STATUS_CTE + """
SELECT CAST(row_number() OVER (ORDER BY started_at DESC, run_id DESC) AS INTEGER) AS rank, run_id,
  started_at, status, n_rows_raw, n_routes, error_message
FROM runs ORDER BY started_at DESC, run_id DESC LIMIT 10"""
EXPORTED_FORECASTS_SQL = "WITH" + MERGED_FORECASTS_CTE + "," + RUN_STATUS_CTE + """
SELECT route, strftime(forecast_date, '%Y-%m-%d') AS forecast_date, model, predicted_price, lower_ci_95,
  upper_ci_95
FROM fmerged WHERE run_id IN (SELECT run_id FROM latest)"""
