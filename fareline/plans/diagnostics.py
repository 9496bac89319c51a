"""Diagnostics jobs over the daily price series of every route and ``ALL``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fareline.operators import diagnostics as D
from fareline.plans.series import series_table


def autocorrelation(spark: SparkSession, folder: str, max_lag: int = 60) -> DataFrame:
    return D.autocorrelation(series_table(spark, folder), max_lag)


def partial_autocorrelation(spark: SparkSession, folder: str, max_lag: int = 60) -> DataFrame:
    return D.partial_autocorrelation(series_table(spark, folder), max_lag)


def seasonal_decompose(spark: SparkSession, folder: str, period: int = 7) -> DataFrame:
    return D.seasonal_decompose(series_table(spark, folder), period)


def adf_test(spark: SparkSession, folder: str) -> DataFrame:
    return D.adf_test(series_table(spark, folder))


def kpss_test(spark: SparkSession, folder: str) -> DataFrame:
    return D.kpss_test(series_table(spark, folder))


def stationarity_verdict(spark: SparkSession, folder: str) -> DataFrame:
    series = series_table(spark, folder)
    return D.stationarity_verdict(D.adf_test(series), D.kpss_test(series))


def ljung_box(spark: SparkSession, folder: str) -> DataFrame:
    return D.ljung_box(series_table(spark, folder))


def normality_test(spark: SparkSession, folder: str) -> DataFrame:
    return D.normality_test(series_table(spark, folder))


def qq_points(spark: SparkSession, folder: str) -> DataFrame:
    return D.qq_points(series_table(spark, folder))
