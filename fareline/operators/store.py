"""Result stores: forecasts, metrics, actuals and run audit, with their write rules.

* Forecasts and metrics: the last write of a key wins (``max_by`` over the write
  order, a partial aggregate, so repeated writes of one key never pile up in
  one task).
* Actuals: the first report of a (route, day) wins, within a batch and against
  stored rows; a batch only appends keys the store lacks.
* Runs: audit events; the current state of a run is its latest event.

Stores are folders that are only ever appended to. Repeating a write that broke off is safe: a
repeated forecast or metric replaces its key when the store is read, and actuals whose key is stored are not appended.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareline.functions.columns import null_if_nan

FORECAST_KEY = ["run_id", "route", "forecast_date", "model"]
FORECAST_COLUMNS = ["run_id", "generated_at", "route", "forecast_date", "model", "predicted_price",
                    "lower_ci_95", "upper_ci_95", "horizon_day"]
METRIC_KEY = ["run_id", "route", "segment", "model"]
METRIC_COLUMNS = ["run_id", "computed_at", "route", "segment", "segment_type", "model", "mae", "rmse",
                  "mape", "r2", "n_obs"]
ACTUALS_KEY = ["route", "departure_date"]
ACTUALS_COLUMNS = ["route", "departure_date", "recorded_at", "actual_price", "booking_window",
                   "departure_month"]
REPORT_COLUMNS = ["feed_row", "received_at", "route", "departure_date", "actual_price", "booking_window", "departure_month"]
RUN_COLUMNS = ["status", "finished_at", "data_path", "n_rows_raw", "n_rows_processed", "n_routes",
               "error_message"]


def last_write_wins(writes: DataFrame, key: list[str], order: str, columns: list[str]) -> DataFrame:
    """One row per key: the values of the write with the greatest ``order``."""
    values = [c for c in columns if c not in key]
    merged = writes.groupBy(*key).agg(F.max_by(F.struct(*values), F.col(order)).alias("_w"))
    return merged.select(*key, *[F.col(f"_w.{c}").alias(c) for c in values]).select(*columns)


def read_store(spark: SparkSession, path: str) -> DataFrame | None:
    """The rows of a store, or None where nothing has been written yet."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        return None


def append(spark: SparkSession, rows: DataFrame, path: str, number: str | None = None) -> None:
    """Append rows to a store in the store's columns and types.

    ``number`` names a column that gets numbers above all stored ones, the order of the writes.
    """
    stored = read_store(spark, path)
    if number:
        last = -1 if stored is None else stored.agg(F.coalesce(F.max(number), F.lit(-1))).first()[0]
        rows = rows.withColumn(number, F.monotonically_increasing_id() + F.lit(last + 1))
    (rows if stored is None else rows.to(stored.schema)).write.mode("append").parquet(path)


def merge_forecast_writes(writes: DataFrame) -> DataFrame:
    """Last write wins per (run, route, date, model); NaN predictions are stored as null."""
    merged = last_write_wins(writes, FORECAST_KEY, "forecast_row", FORECAST_COLUMNS)
    return merged.withColumn("predicted_price", null_if_nan(F.col("predicted_price")))


def merge_metric_writes(writes: DataFrame) -> DataFrame:
    return last_write_wins(writes, METRIC_KEY, "metric_row", METRIC_COLUMNS)


def new_reports(feed: DataFrame, stored: DataFrame | None = None) -> DataFrame:
    """Per (route, day) that ``stored`` lacks, the report with the lowest feed row; null or NaN prices are skipped."""
    usable = feed.filter(F.col("actual_price").isNotNull() & ~F.isnan("actual_price"))
    first = usable.groupBy(*ACTUALS_KEY).agg(F.min_by(F.struct(*[c for c in REPORT_COLUMNS if c not in ACTUALS_KEY]), "feed_row").alias("_f"))
    first = first.select(*ACTUALS_KEY, "_f.*").select(*REPORT_COLUMNS)
    return first if stored is None else first.join(stored.select(*ACTUALS_KEY), ACTUALS_KEY, "left_anti")


def first_reports(feed: DataFrame) -> DataFrame:
    """The actuals that a feed gives an empty store."""
    return new_reports(feed).withColumnRenamed("received_at", "recorded_at").select(*ACTUALS_COLUMNS)


def read_actuals_store(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path).withColumnRenamed("received_at", "recorded_at").select(*ACTUALS_COLUMNS)


def insert_new_actuals(spark: SparkSession, path: str, feed: DataFrame) -> None:
    """Append the first report of every key the store lacks; the same feed again appends nothing."""
    append(spark, new_reports(feed, read_store(spark, path)), path)


def run_status(events: DataFrame) -> DataFrame:
    """Current state per run: the latest event (ties to the highest event id)."""
    cur = events.groupBy("run_id").agg(
        F.min("started_at").alias("started_at"),
        F.max_by(F.struct(*RUN_COLUMNS), F.struct("logged_at", "event_id")).alias("_c"))
    duration = (F.unix_micros(F.col("_c.finished_at")) - F.unix_micros(F.col("started_at"))) / 1e6
    return cur.select("run_id", "started_at", *[F.col(f"_c.{c}").alias(c) for c in RUN_COLUMNS],
                      duration.alias("duration_s")).select(
        "run_id", "started_at", "finished_at", "status", "data_path", "n_rows_raw", "n_rows_processed",
        "n_routes", "error_message", "duration_s")


def latest_successful_run(status: DataFrame) -> DataFrame:
    """The one run whose current status is SUCCESS with the latest start; ties to the greatest id."""
    return (status.filter(F.col("status") == "SUCCESS")
            .orderBy(F.col("started_at").desc(), F.col("run_id").desc()).limit(1))


def rows_of_runs(rows: DataFrame, runs: DataFrame) -> DataFrame:
    """Rows of the selected runs; Spark broadcasts the run ids when they are few."""
    return rows.join(runs.select("run_id"), "run_id", "left_semi")


def write_by_run(rows: DataFrame, path: str) -> None:
    """Write a store with a folder for each run, of few files: small runs share a task, and a large one is split."""
    rows.hint("rebalance", "run_id").write.partitionBy("run_id").parquet(path)
