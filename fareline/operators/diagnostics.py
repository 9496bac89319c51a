"""Time-series diagnostics over many daily series at once.

Everything keyed by series runs inside one ``partitionBy(series)`` window or a
grouped map, so each diagnostic costs one shuffle of the daily table (days per
series, not bookings).  Sums over lags (autocorrelation, Ljung-Box) are window
lags and JVM aggregates; the tests that need a regression or sorting (ADF,
KPSS, Shapiro-Wilk, partial autocorrelation) run per series in numpy.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import ArrayType, DoubleType

from fareline.functions import stats

Z95 = 1.96


def _keys(keys: list[str] | None) -> list[str]:
    return keys or ["route"]


def acf_arrays(series: DataFrame, max_lag: int = 60, keys: list[str] | None = None,
               day: str = "day", value: str = "price") -> DataFrame:
    """One row per series: ``n`` and the array of autocorrelations at lags 1..max_lag.

    acf(k) = sum_{t>=k} e_t e_{t-k} / sum_t e_t^2 with e the deviation from the
    series mean; lags at or beyond ``n`` are null, a constant series is all null.
    The lag products come from one window over the series, the sums from one
    aggregate on the same partitioning (no second shuffle).
    """
    keys = _keys(keys)
    ordered = Window.partitionBy(*keys).orderBy(day)
    whole = Window.partitionBy(*keys)
    dev = series.select(*keys, day, (F.col(value) - F.avg(value).over(whole)).alias("_e"))
    products = dev.select(*keys, "_e", *[(F.col("_e") * F.lag("_e", k).over(ordered)).alias(f"_p{k}")
                                         for k in range(1, max_lag + 1)])
    sums = products.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.col("_e") * F.col("_e")).alias("_c0"),
        *[F.sum(f"_p{k}").alias(f"_s{k}") for k in range(1, max_lag + 1)])
    acf = F.array(*[F.try_divide(F.col(f"_s{k}"), F.col("_c0")) for k in range(1, max_lag + 1)])
    return sums.select(*keys, F.col("n").cast("int").alias("n"), acf.alias("acf"))


def autocorrelation(series: DataFrame, max_lag: int = 60, keys: list[str] | None = None,
                    day: str = "day", value: str = "price") -> DataFrame:
    """Long table of acf per lag 1..min(max_lag, n-1) with the 95% Bartlett band."""
    keys = _keys(keys)
    arrays = acf_arrays(series, max_lag, keys, day, value)
    squares = F.transform("acf", lambda r: F.coalesce(r * r, F.lit(0.0)))
    band = F.transform("acf", lambda r, i: F.lit(Z95) * F.sqrt(
        (F.lit(1.0) + 2.0 * F.aggregate(F.slice(squares, 1, i), F.lit(0.0), lambda acc, y: acc + y))
        / F.col("n")))
    rows = arrays.select(*keys, "n", F.posexplode(F.arrays_zip(F.col("acf").alias("acf"),
                                                              band.alias("band"))).alias("_i", "_v"))
    return rows.filter(F.col("_i") + 1 <= F.col("n") - 1).select(
        *keys, (F.col("_i") + 1).cast("int").alias("lag"), F.col("_v.acf").alias("acf"),
        F.col("_v.band").alias("band"))


@pandas_udf(ArrayType(DoubleType()))
def _pacf_from_acf(acf: pd.Series, count: pd.Series) -> pd.Series:
    out = []
    for r, k in zip(acf, count):
        k = int(k)
        if k <= 0 or r is None or any(v is None or np.isnan(v) for v in r[:k]):
            out.append([None] * max(k, 0))
        else:
            out.append(stats.durbin_levinson(list(r[:k])))
    return pd.Series(out)


def partial_autocorrelation(series: DataFrame, max_lag: int = 60, keys: list[str] | None = None,
                            day: str = "day", value: str = "price") -> DataFrame:
    """Yule-Walker partial autocorrelation for lags 1..min(max_lag, n/2 - 1), band 1.96/sqrt(n).

    The Durbin-Levinson recursion runs on each series' (at most ``max_lag``)
    autocorrelations, one Arrow batch of series at a time.
    """
    keys = _keys(keys)
    arrays = acf_arrays(series, max_lag, keys, day, value)
    k = F.least(F.lit(max_lag), F.floor(F.col("n") / 2) - 1).cast("int")
    with_k = arrays.withColumn("_k", F.greatest(k, F.lit(0)))
    with_p = with_k.withColumn("_p", _pacf_from_acf(F.col("acf"), F.col("_k")))
    return with_p.select(*keys, "n", F.posexplode("_p").alias("_i", "pacf")).select(
        *keys, (F.col("_i") + 1).cast("int").alias("lag"), "pacf",
        (F.lit(Z95) / F.sqrt(F.col("n"))).alias("band"))


def seasonal_decompose(series: DataFrame, period: int = 7, keys: list[str] | None = None,
                       day: str = "day", value: str = "price") -> DataFrame:
    """Classical additive decomposition with a centred moving average (odd period).

    The phase means are ``period`` conditional window averages over the same
    series window, so trend, phase means and their mean share one shuffle.
    """
    keys = _keys(keys)
    half = period // 2
    ordered = Window.partitionBy(*keys).orderBy(day)
    centred = ordered.rowsBetween(-half, half)
    whole = Window.partitionBy(*keys)
    t = F.row_number().over(ordered) - 1
    base = series.select(*keys, day, value, t.alias("_t"),
                         F.count(F.lit(1)).over(whole).alias("_n"),
                         F.when(F.count(F.lit(1)).over(centred) == period, F.avg(value).over(centred))
                         .alias("trend"))
    base = base.filter(F.col("_n") >= 2 * period)
    detrended = F.col(value) - F.col("trend")
    phase = F.pmod(F.col("_t"), F.lit(period))
    means = [F.avg(F.when(phase == p, detrended)).over(whole) for p in range(period)]
    phased = base.withColumn("_m", F.array(*means)).withColumn("_ph", phase)
    mean_of_means = F.aggregate("_m", F.lit(0.0), lambda acc, y: acc + y) / F.lit(float(period))
    seasonal = F.element_at("_m", F.col("_ph") + 1) - mean_of_means
    out = phased.withColumn("seasonal", seasonal)
    return out.select(*keys, day, F.col(value).alias("price"), "trend", "seasonal",
                      (F.col(value) - F.col("trend") - F.col("seasonal")).alias("resid"))


def seasonal_residuals(series: DataFrame, period: int = 7, keys: list[str] | None = None,
                       day: str = "day", value: str = "price") -> DataFrame:
    """Seasonal-naive residuals r_t = y_t - y_{t-period}, for t >= period."""
    keys = _keys(keys)
    ordered = Window.partitionBy(*keys).orderBy(day)
    r = F.col(value) - F.lag(value, period).over(ordered)
    return series.select(*keys, day, r.alias("resid")).filter(F.col("resid").isNotNull())


@pandas_udf(DoubleType())
def _chi2_sf(q: pd.Series, df: pd.Series) -> pd.Series:
    return pd.Series([None if (a is None or np.isnan(a)) else stats.chi2_sf(float(a), float(b))
                      for a, b in zip(q, df)], dtype="float64")


def ljung_box(series: DataFrame, period: int = 7, lags: tuple[int, ...] = (10, 20), cap: int = 30,
              keys: list[str] | None = None, day: str = "day", value: str = "price") -> DataFrame:
    """Ljung-Box Q and chi-square p-value of seasonal-naive residuals.

    Lags are ``lags`` plus min(cap, n/2 - 1), each at least 1, once each.
    Lags at or beyond n contribute nothing to Q.
    """
    keys = _keys(keys)
    resid = seasonal_residuals(series, period, keys, day, value)
    max_lag = max(max(lags), cap)
    arrays = acf_arrays(resid, max_lag, keys, day, "resid")
    n = F.col("n").cast("double")
    terms = F.transform("acf", lambda r, i: F.coalesce(
        r * r / F.when(n - (i + 1) > 0, n - (i + 1)), F.lit(0.0)))
    choices = F.array_distinct(F.array(*[F.lit(h) for h in lags],
                                       F.least(F.lit(cap), F.floor(n / 2).cast("int") - 1)))
    rows = arrays.select(*keys, "n", terms.alias("_terms"), F.explode(choices).alias("lag"))
    rows = rows.filter(F.col("lag") >= 1)
    q = n * (n + 2) * F.aggregate(F.slice("_terms", 1, F.col("lag")), F.lit(0.0), lambda acc, y: acc + y)
    rows = rows.select(*keys, F.col("lag").cast("int").alias("lag"), q.alias("q_stat"))
    return rows.withColumn("p_value", _chi2_sf(F.col("q_stat"), F.col("lag").cast("double")))


def _per_series(series: DataFrame, keys: list[str], day: str, value: str, fn, schema: str) -> DataFrame:
    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(day)
        got = fn(pdf[value].to_numpy(dtype=float))
        if got is None:
            return pd.DataFrame(columns=[f.split()[0] for f in schema.split(",")])
        row = {k: pdf[k].iloc[0] for k in keys}
        row.update(got)
        return pd.DataFrame([row])
    return series.select(*keys, day, value).groupBy(*keys).applyInPandas(run, schema)


def _schema(keys: list[str], rest: str) -> str:
    return ", ".join(f"{k} string" for k in keys) + ", " + rest


def adf_test(series: DataFrame, keys: list[str] | None = None, day: str = "day",
             value: str = "price") -> DataFrame:
    """Augmented Dickey-Fuller test with a constant per series (AIC lag choice)."""
    keys = _keys(keys)

    def fn(x):
        got = stats.adf_test(x)
        if got is None:
            return None
        stat, p, lag, nobs = got
        return {"statistic": stat, "p_value": p, "used_lag": lag, "n_obs": nobs, "stationary": p < 0.05}
    return _per_series(series, keys, day, value, fn, _schema(
        keys, "statistic double, p_value double, used_lag int, n_obs int, stationary boolean"))


def kpss_test(series: DataFrame, keys: list[str] | None = None, day: str = "day",
              value: str = "price") -> DataFrame:
    """KPSS level-stationarity test per series."""
    keys = _keys(keys)

    def fn(x):
        got = stats.kpss_test(x)
        if got is None:
            return None
        stat, p, lags = got
        return {"statistic": stat, "p_value": p, "lags": lags, "stationary": p > 0.05}
    return _per_series(series, keys, day, value, fn, _schema(
        keys, "statistic double, p_value double, lags int, stationary boolean"))


def stationarity_verdict(adf: DataFrame, kpss: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """'stationary' when ADF rejects and KPSS does not, 'difference' when neither, else trend."""
    keys = _keys(keys)
    j = adf.select(*keys, F.col("p_value").alias("adf_p")).join(
        kpss.select(*keys, F.col("p_value").alias("kpss_p")), keys, "inner")
    adf_ok = F.col("adf_p") < 0.05
    kpss_ok = F.col("kpss_p") > 0.05
    verdict = (F.when(adf_ok & kpss_ok, "stationary").when(~adf_ok & ~kpss_ok, "difference")
               .otherwise("trend_stationary"))
    return j.select(*keys, "adf_p", "kpss_p", verdict.alias("verdict"))


def normality_test(series: DataFrame, period: int = 7, limit: int = 5000, keys: list[str] | None = None,
                   day: str = "day", value: str = "price") -> DataFrame:
    """Shapiro-Wilk on the first ``limit`` seasonal-naive residuals of each series."""
    keys = _keys(keys)
    resid = seasonal_residuals(series, period, keys, day, value)
    first = resid.withColumn("_k", F.row_number().over(Window.partitionBy(*keys).orderBy(day)))
    first = first.filter(F.col("_k") <= limit).drop("_k")

    def fn(x):
        got = stats.shapiro_wilk(x)
        if got is None:
            return None
        w, p = got
        return {"n": len(x), "w": w, "p_value": p, "normal": p > 0.05}
    return _per_series(first, keys, day, "resid", fn, _schema(
        keys, "n int, w double, p_value double, normal boolean"))


@pandas_udf(DoubleType())
def _filliben_quantile(i: pd.Series, n: pd.Series) -> pd.Series:
    out = []
    for a, b in zip(i.to_numpy(), n.to_numpy()):
        if b == 1:
            p = 0.5
        elif a == 1:
            p = 1.0 - 0.5 ** (1.0 / b)
        elif a == b:
            p = 0.5 ** (1.0 / b)
        else:
            p = (a - 0.3175) / (b + 0.365)
        out.append(stats.norm_ppf(p))
    return pd.Series(out, dtype="float64")


def qq_points(series: DataFrame, period: int = 7, keys: list[str] | None = None,
              day: str = "day", value: str = "price") -> DataFrame:
    """Normal QQ points of seasonal-naive residuals with Filliben plotting positions."""
    keys = _keys(keys)
    resid = seasonal_residuals(series, period, keys, day, value)
    ranked = resid.select(*keys, "resid",
                          F.row_number().over(Window.partitionBy(*keys).orderBy("resid", day)).alias("i"),
                          F.count(F.lit(1)).over(Window.partitionBy(*keys)).alias("_n"))
    return ranked.select(*keys, F.col("i").cast("int").alias("i"),
                         _filliben_quantile(F.col("i"), F.col("_n")).alias("theoretical"),
                         F.col("resid").alias("sample"))

