"""Walk-forward (expanding window) cross-validation over many daily series.

Folds are rows, not loops: each day is exploded into the folds it belongs to
with its role, and the seasonal naive forecast of a test day is an equi-join
with the training day it repeats.  The whole fold table is days x folds.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fareline.functions import models
from fareline.operators import network
from fareline.operators.evaluation import EPSILON
from fareline.operators.series import ALL_SERIES


def walk_forward_folds(series: DataFrame, k: int = 5, share: float = 0.85) -> DataFrame:
    """Fold i of k tests s days ending (k - i) s days before position n and trains on all before.

    n is the first floor(share * m) days of a series of m days (train plus
    validation), s = floor(n / (k + 1)); series with s = 0 are skipped.
    """
    s = series.filter(F.col("route") != ALL_SERIES)
    w = Window.partitionBy("route").orderBy("day")
    whole = Window.partitionBy("route")
    indexed = s.select("route", "day", "price", (F.row_number().over(w) - 1).alias("t"),
                       F.count(F.lit(1)).over(whole).alias("_m"))
    n = F.floor(F.col("_m") * F.lit(share))
    step = F.floor(n / (k + 1))
    indexed = indexed.withColumn("_n", n).withColumn("_s", step).filter(F.col("_s") > 0)
    folds = indexed.withColumn("fold", F.explode(F.sequence(F.lit(1), F.lit(k))))
    lo = F.col("_n") - (k + 1 - F.col("fold")) * F.col("_s")
    hi = F.col("_n") - (k - F.col("fold")) * F.col("_s") - 1
    role = F.when(F.col("t") < lo, "train").when(F.col("t") <= hi, "test")
    return folds.select("route", F.col("fold").cast("int"), "day", "price", "t", role.alias("role"),
                        lo.alias("_lo")).filter(F.col("role").isNotNull())


def cross_validate_naive(folds: DataFrame, period: int = 7) -> DataFrame:
    """Seasonal naive scores per route and fold; folds with fewer than ``period`` training days are skipped."""
    test = folds.filter((F.col("role") == "test") & (F.col("_lo") >= period))
    j = F.col("t") - F.col("_lo") + 1
    test = test.withColumn("_ref", F.col("_lo") - period + F.pmod(j - 1, F.lit(period)))
    train = folds.filter(F.col("role") == "train").select(
        "route", "fold", F.col("t").alias("_ref"), F.col("price").alias("_pred"))
    scored = test.join(train, ["route", "fold", "_ref"])
    e = F.col("price") - F.col("_pred")
    return scored.groupBy("route", "fold").agg(
        F.first("_lo").cast("int").alias("n_train"), F.count(F.lit(1)).cast("int").alias("n_test"),
        F.avg(F.abs(e)).alias("mae"), F.sqrt(F.avg(e * e)).alias("rmse"),
        (100.0 * F.avg(F.abs(e) / F.greatest(F.abs(F.col("price")), F.lit(EPSILON)))).alias("mape"))


def cv_summary(scores: DataFrame) -> DataFrame:
    aggs = [F.count(F.lit(1)).alias("n_folds")]
    for m in ("mae", "rmse", "mape"):
        aggs += [F.avg(m).alias(f"{m}_mean"), F.stddev_samp(m).alias(f"{m}_sd")]
    return scores.groupBy("route").agg(*aggs)


CV_SCHEMA = "route string, fold int, model string, n_train int, n_test int, mae double, rmse double, mape double"


def _scores(actual: np.ndarray, predicted: np.ndarray) -> tuple[float, float, float]:
    e = actual - predicted
    mape = 100.0 * float(np.mean(np.abs(e) / np.maximum(np.abs(actual), EPSILON)))
    return float(np.mean(np.abs(e))), float(np.sqrt(np.mean(e * e))), mape


def cross_validate_arima(folds: DataFrame) -> DataFrame:
    """ARIMA(1,1,1) refitted on each fold's training days and scored on its test days.

    One grouped map per route and fold (each group is one series' days);
    folds whose fit fails are skipped.
    """
    def score(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("t")
        train = pdf.loc[pdf["role"] == "train", "price"].to_numpy(dtype=float)
        test = pdf.loc[pdf["role"] == "test", "price"].to_numpy(dtype=float)
        got = None
        if len(test):
            try:
                got = models.fit_arima111(train, len(test))
            except (FloatingPointError, ValueError, ZeroDivisionError, OverflowError):
                got = None
        if got is None:
            return pd.DataFrame(columns=[c.split()[0] for c in CV_SCHEMA.split(", ")])
        mae, rmse, mape = _scores(test, np.asarray(got[0]))
        return pd.DataFrame([{"route": pdf["route"].iloc[0], "fold": int(pdf["fold"].iloc[0]), "model": "ARIMA",
                              "n_train": len(train), "n_test": len(test), "mae": mae, "rmse": rmse,
                              "mape": mape}])
    return folds.select("route", "fold", "t", "price", "role").groupBy("route", "fold").applyInPandas(
        score, CV_SCHEMA)


def fold_windows(folds: DataFrame, n: int = 30) -> DataFrame:
    """Per route, fold and day: the ``n`` earlier prices scaled by that fold's training range, and the label."""
    order = Window.partitionBy("route", "fold").orderBy("t")
    whole = Window.partitionBy("route", "fold")
    hist = folds.withColumn("_h", F.collect_list("price").over(order.rowsBetween(-n, -1)))
    train_price = F.when(F.col("role") == "train", F.col("price"))
    hist = hist.withColumn("_lo", F.min(train_price).over(whole)).withColumn("_hi", F.max(train_price).over(whole))
    span = F.col("_hi") - F.col("_lo")

    def scale(x):
        return F.when(span > 0, (x - F.col("_lo")) / span).otherwise(F.lit(0.0))

    return hist.filter(F.size("_h") == n).select(
        "route", "fold", "role", "price", "_lo", "_hi",
        F.transform("_h", scale).alias("_scaled"), scale(F.col("price")).alias("label"))


def cross_validate_windows(folds: DataFrame, k: int, n: int = 30) -> DataFrame:
    """The window regressor refitted per fold on its training windows, one-step scores on its test days.

    The fold windows are written once (reliable checkpoint); each of the ``k``
    fits is a distributed training job on one fold's rows.  Routes need more
    than ``n`` training days in a fold to be scored.
    """
    windows = fold_windows(folds, n).withColumnRenamed("_scaled", "features").checkpoint(eager=True)
    parts = []
    for fold in range(1, k + 1):
        mine = windows.filter(F.col("fold") == fold)
        model = network.fit(mine.filter(F.col("role") == "train"))
        scored = mine.filter(F.col("role") == "test").withColumn("prediction", network.predicted(model, "features"))
        pred = F.col("_lo") + F.col("prediction") * (F.col("_hi") - F.col("_lo"))
        e = F.col("price") - pred
        parts.append(scored.groupBy("route", "fold").agg(
            F.count(F.lit(1)).cast("int").alias("n_test"), F.avg(F.abs(e)).alias("mae"),
            F.sqrt(F.avg(e * e)).alias("rmse"),
            (100.0 * F.avg(F.abs(e) / F.greatest(F.abs(F.col("price")), F.lit(EPSILON)))).alias("mape")))
    scores = reduce(DataFrame.unionByName, parts)
    n_train = folds.filter(F.col("role") == "train").groupBy("route", "fold").agg(
        F.count(F.lit(1)).cast("int").alias("n_train"))
    out = scores.join(n_train, ["route", "fold"], "inner").filter(F.col("n_train") > n)
    return out.select("route", F.col("fold").cast("int"), F.lit("Sequence").alias("model"), "n_train", "n_test",
                      "mae", "rmse", "mape")
