"""Seasonal ARIMA orders for many series at once, by a stepwise AIC search whose rounds are Spark jobs.

Each series is reduced to a small summary from which any candidate can be fitted. A round fits one row per series and
candidate, an aggregation finds each series' best so far, and its untried neighbours are the next round's candidates
(the neighbourhood of Hyndman and Khandakar 2008). The search ends when no series has an untried neighbour left.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, IntegerType, StructType

from fareline.functions import sarima

ORDER = ["p", "q", "seasonal_p", "seasonal_q", "constant"]
STARTS = [(2, 2, 1, 1), (0, 0, 0, 0), (1, 0, 1, 0), (0, 1, 0, 1)]
STEPS = [(1, 0, 0, 0), (0, 1, 0, 0), (0, 0, 1, 0), (0, 0, 0, 1), (1, 1, 0, 0), (1, -1, 0, 0), (0, 0, 1, 1)]
NUMBERS = ArrayType(DoubleType())
SUMMARY = StructType().add("d", IntegerType()).add("seasonal_d", IntegerType()).add("rows", IntegerType()).add("factor", NUMBERS)
FIT = StructType().add("aic", DoubleType()).add("sigma2", DoubleType()).add("coefficients", NUMBERS)


@F.pandas_udf(SUMMARY)
def _summary(prices: pd.Series, period: pd.Series) -> pd.DataFrame:
    found = [sarima.summarise(np.asarray(y, float), int(m)) or {} for y, m in zip(prices, period)]
    return pd.DataFrame([{c: row.get(c) for c in SUMMARY.names} for row in found])


@F.pandas_udf(FIT)
def _fit(factor: pd.Series, rows: pd.Series, m: pd.Series, p: pd.Series, q: pd.Series, sp: pd.Series, sq: pd.Series,
         constant: pd.Series) -> pd.DataFrame:
    found = [sarima.fit_candidate(*row) or {} for row in zip(factor, rows, m, p, q, sp, sq, constant)]
    return pd.DataFrame([{c: row.get(c) for c in FIT.names} for row in found])


@F.pandas_udf(NUMBERS)
def forecast_prices(prices: pd.Series, m: pd.Series, d: pd.Series, sd: pd.Series, coefficients: pd.Series, h: pd.Series) -> pd.Series:
    """The next `h` prices of each series; null without coefficients."""
    return pd.Series([None if b is None else sarima.forecast(np.asarray(y, float), int(m), int(d), int(sd), b, int(h))
                      for y, m, d, sd, b, h in zip(prices, m, d, sd, coefficients, h)], dtype=object)


def _candidate(p, q, sp, sq, constant) -> Column:
    return F.struct(*[F.lit(x).alias(name) for name, x in zip(ORDER, (p, q, sp, sq, constant))])


def _neighbours() -> Column:
    """One step up or down from the order of a row, or the same order with the constant put in or left out."""
    at = [F.col(name) for name in ORDER[:4]]
    moves = [tuple(sign * step for step in steps) for steps in STEPS for sign in (1, -1)]
    near = [_candidate(*[a + step for a, step in zip(at, move)], F.col("constant")) for move in moves]
    return F.array(*near, _candidate(*at, F.col("may_drift") & ~F.col("constant")))


def choose_orders(series: DataFrame) -> DataFrame:
    """Append each series' best seasonal ARIMA model to its row.

    `series` has the columns `prices` (an array in time order) and `m` (the period). Appended are the order (`p`, `d`,
    `q`, `seasonal_p`, `seasonal_d`, `seasonal_q`, `constant`), `aic`, `sigma2`, `coefficients`, `n_models` (candidates
    tried) and `status`: 'ok', or 'too_short' for series without a model.
    """
    tasks = int(series.sparkSession.conf.get("spark.sql.shuffle.partitions"))  # the series are small, the fits are not

    def spread(rows: DataFrame) -> DataFrame:
        return rows.repartition(tasks, "_series")

    known = series.repartition(tasks).withColumns({"_series": F.monotonically_increasing_id(), "_summary": _summary("prices", "m")}).checkpoint()
    usable = known.filter("_summary.factor IS NOT NULL").select(
        "_series", "m", "_summary.*", F.expr("_summary.d + _summary.seasonal_d <= 1").alias("may_drift")).drop("d", "seasonal_d")
    starts = F.array(*[_candidate(*start, F.col("may_drift")) for start in STARTS])
    wanted = usable.select("_series", F.explode(starts).alias("order")).select("_series", "order.*")
    tried, more = None, True
    while more:
        fits = spread(wanted).join(spread(usable), "_series").select("_series", "may_drift", *ORDER, _fit("factor", "rows", "m", *ORDER).alias("fit")).checkpoint()
        tried, more = fits if tried is None else tried.unionByName(fits).coalesce(tasks), not fits.isEmpty()
        lowest = F.min_by(F.struct("may_drift", *ORDER, "fit"), F.when(F.col("fit.aic").isNotNull(), F.struct("fit.aic", *ORDER)))
        best = tried.groupBy("_series").agg(lowest.alias("best"), F.count("*").cast("int").alias("n_models"))
        near = best.select("_series", "best.*").select("_series", F.explode(_neighbours()).alias("order")).select("_series", "order.*").distinct()
        possible = (F.greatest("p", "q") <= sarima.MAX_LAG) & (F.greatest("seasonal_p", "seasonal_q") <= sarima.MAX_SEASONAL)
        wanted = near.filter(possible & (F.least(*ORDER[:4]) >= 0)).join(tried, ["_series", *ORDER], "left_anti")
    found = best.select("_series", "n_models", *[F.col(f"best.{name}") for name in ORDER], "best.fit.*")
    return spread(known).join(spread(found), "_series", "left").withColumns({
        "d": F.col("_summary.d"), "seasonal_d": F.col("_summary.seasonal_d"), "n_models": F.coalesce("n_models", F.lit(0)),
        "status": F.when(F.col("aic").isNull(), "too_short").otherwise("ok")}).drop("_series", "_summary")


def order_label() -> Column:
    """The model in the usual notation, such as (1,0,1)(0,1,1)[7]; null without one."""
    orders = "({},{},{})({},{},{})[{}]".replace("{}", "%d")
    label = F.format_string(orders, "p", "d", "q", "seasonal_p", "seasonal_d", "seasonal_q", "m")
    return F.when(F.col("aic").isNotNull(), label)
