"""Fare analytics and forecasting on Spark.

The package turns raw booking extracts into cleaned feature tables and daily
price series, runs time-series diagnostics, forecasts many series in parallel,
keeps forecast, metric, actuals and run-audit stores, and reports on them.
Every operator takes and returns DataFrames, keyed by series, so one job
handles any number of routes.
"""

__all__ = ["session", "sources", "functions", "operators", "plans", "streaming"]
