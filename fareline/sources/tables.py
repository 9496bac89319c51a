"""Named parquet tables of one data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

TABLES = ("bookings", "actuals_feed", "price_lists", "run_log", "forecast_rows",
          "metric_rows", "routes")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet``; Catalyst prunes columns and pushes filters."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def nan_to_null(df: DataFrame, *columns: str) -> DataFrame:
    """Missing numbers arrive as NaN or null; keep one spelling, null."""
    for c in columns:
        df = df.withColumn(c, F.nanvl(F.col(c), F.lit(None).cast("double")))
    return df
