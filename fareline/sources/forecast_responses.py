"""Archived forecast responses: nested JSON documents by route and model, read back into flat forecast rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DOCUMENT = """run_id string, route string, forecasts array<struct<model: string, points: array<struct<
    date: date, predicted_price: double, lower_ci: double, upper_ci: double, horizon_day: int>>>>, broken string"""


def read_forecast_responses(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """One row per forecast point, and the lines that are no valid documents, as `value` and `file`.

    Each line of the files holds one document. Documents without forecasts give no rows.
    """
    lines = spark.read.text(path).select("value", F.col("_metadata.file_path").alias("file")).filter("trim(value) <> ''")
    read = lines.withColumn("document", F.from_json("value", DOCUMENT, {"columnNameOfCorruptRecord": "broken"}))
    each = read.filter("document.broken IS NULL").select("document.run_id", "document.route", F.explode("document.forecasts").alias("forecast"))
    points = each.select("run_id", "route", "forecast.model", F.explode("forecast.points").alias("point"))
    flat = points.select("run_id", "route", "model", F.col("point.date").alias("forecast_date"), "point.horizon_day", "point.predicted_price",
                         F.col("point.lower_ci").alias("lower_ci_95"), F.col("point.upper_ci").alias("upper_ci_95"))
    return flat, read.filter("document.broken IS NOT NULL").select("value", "file")
