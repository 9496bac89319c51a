"""Watch reported fares: compare each with the forecasts that were in force when it arrived."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fareline.functions.columns import null_if_nan
from fareline.operators.store import merge_forecast_writes
from fareline.plans.stores import MERGED_FORECASTS_CTE, RUN_STATUS_CTE, run_table
from fareline.session import new_work_dir
from fareline.sources.tables import read_table
from fareline.streaming.batches import arriving, read_batches, take_in, write_batch

CHECKED_SCHEMA = ("feed_row long, model string, route string, departure_date date, run_id string, actual_price double, "
                  "predicted_price double, lower_ci_95 double, upper_ci_95 double, verdict string")


def forecasts_in_force(forecasts: DataFrame, runs: DataFrame) -> DataFrame:
    """Forecasts of successful runs with the time ``since`` which each holds and ``until`` which (null: to this day).

    A forecast holds from the end of its run to the end of the next run that forecast the same route, day and model.
    Of runs that end at the same time the one with the greatest id holds.
    """
    ended = runs.filter("status = 'SUCCESS' AND finished_at IS NOT NULL").select("run_id", F.col("finished_at").alias("since"))
    following = Window.partitionBy("route", "forecast_date", "model").orderBy("since", "run_id")
    return (forecasts.filter("predicted_price IS NOT NULL").join(ended, "run_id")
            .withColumn("until", F.lead("since").over(following)).filter("until IS NULL OR until > since"))


def checked_reports(reports: DataFrame, in_force: DataFrame) -> DataFrame:
    """One row per report and model that had a forecast: both prices, the bounds and the verdict.

    Reports without a price are left out. The verdict is null where a bound is missing.
    """
    usable = reports.filter(null_if_nan(F.col("actual_price")).isNotNull()).select("feed_row", "received_at", "route", "departure_date", "actual_price")
    held = in_force.withColumnRenamed("forecast_date", "departure_date")
    pairs = usable.join(held, ["route", "departure_date"]).filter("since <= received_at AND (until IS NULL OR received_at < until)")
    low, high = null_if_nan(F.col("lower_ci_95")), null_if_nan(F.col("upper_ci_95"))
    verdict = (F.when(low.isNull() | high.isNull(), None).when(F.col("actual_price") < low, "below")
               .when(F.col("actual_price") > high, "above").otherwise("inside"))
    return pairs.select("feed_row", "model", "route", "departure_date", "run_id", "actual_price", "predicted_price",
                        "lower_ci_95", "upper_ci_95", verdict.alias("verdict"))


def watch_actuals(spark: SparkSession, folder: str, store_path: str | None = None) -> DataFrame:
    """Check the fares that arrived since the last call; returns all checked ones.

    ``store_path`` keeps the tables ``checked`` and ``alerts`` (fares outside their bounds) and the place in the feed from
    one call to the next; without it all reports are new. Of the forecasts only those for reported days are merged.
    """
    root = store_path or new_work_dir(spark, "watched-actuals")

    def check(reports: DataFrame, batch: int) -> None:
        days = reports.select("route", F.col("departure_date").alias("forecast_date")).distinct()
        writes = read_table(spark, folder, "forecast_rows").join(days, ["route", "forecast_date"], "left_semi")
        held = forecasts_in_force(merge_forecast_writes(writes), run_table(spark, folder))
        write_batch(checked_reports(reports, held), f"{root}/checked", batch)
        checked = spark.read.parquet(f"{root}/checked/batch={batch}")
        write_batch(checked.filter("verdict IN ('below', 'above')"), f"{root}/alerts", batch)

    take_in(arriving(spark, folder, "actuals_feed"), root, check)
    return read_batches(spark, f"{root}/checked", CHECKED_SCHEMA).drop("batch")


WATCHED_ACTUALS_SQL = "WITH" + MERGED_FORECASTS_CTE + "," + RUN_STATUS_CTE + """,
held AS (
  SELECT a.feed_row, f.model, a.route, a.departure_date, f.run_id, a.actual_price, f.predicted_price, f.lower_ci_95, f.upper_ci_95,
    row_number() OVER (PARTITION BY a.feed_row, f.model ORDER BY r.finished_at DESC, f.run_id DESC) AS k
  FROM actuals_feed a JOIN fmerged f ON f.route = a.route AND f.forecast_date = a.departure_date
  JOIN runs r ON r.run_id = f.run_id AND r.status = 'SUCCESS' AND r.finished_at <= a.received_at
  WHERE a.actual_price IS NOT NULL AND lower(CAST(a.actual_price AS VARCHAR)) <> 'nan' AND f.predicted_price IS NOT NULL
)
SELECT feed_row, model, route, departure_date, run_id, actual_price, predicted_price, lower_ci_95, upper_ci_95,
  CASE WHEN lower_ci_95 IS NULL OR upper_ci_95 IS NULL OR lower(CAST(lower_ci_95 AS VARCHAR)) = 'nan'
         OR lower(CAST(upper_ci_95 AS VARCHAR)) = 'nan' THEN NULL
       WHEN actual_price < lower_ci_95 THEN 'below' WHEN actual_price > upper_ci_95 THEN 'above' ELSE 'inside' END AS verdict
FROM held WHERE k = 1"""
