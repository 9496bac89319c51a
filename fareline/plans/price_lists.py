"""Price-list request jobs: parse the submitted text, validate requests, forecast the valid ones.

Each request is one row whose prices become an array; parsing, checks and the
seasonal naive forecast are array expressions on that row, so requests are
spread over tasks like any other rows.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import ArrayType, DoubleType, StructType

from fareline.functions import models, sarima, stats
from fareline.operators.forecasters import last_season
from fareline.operators.orders import choose_orders, forecast_prices, order_label
from fareline.session import checkpoint_root, new_work_dir
from fareline.sources import price_lists as S
from fareline.sources.tables import read_table

# Share of the sample deviation used as the forecast sigma of a request.
SIGMA_FACTOR = 0.3


def parse_price_lists(spark: SparkSession, folder: str) -> DataFrame:
    return S.explode_price_lists(read_table(spark, folder, "price_lists"))


def validate_price_lists(spark: SparkSession, folder: str, rejected_to: str | None = None) -> DataFrame:
    """The checks of all requests; invalid ones are set aside with their text and reason.

    They are written to the folder ``rejected_to``, or to a new one below the checkpoint folder.
    """
    checked = S.validate_requests(read_table(spark, folder, "price_lists")).drop("_prices")
    checked.filter("NOT valid").drop("valid").write.parquet(rejected_to or new_work_dir(spark, "rejected-requests"))
    return checked.select("list_id", "n_prices", "horizon", "seasonal_m", "confidence", "valid", "reason")


@pandas_udf(DoubleType())
def _two_sided_z(confidence: pd.Series) -> pd.Series:
    return pd.Series([stats.norm_ppf((1.0 + float(c)) / 2.0) for c in confidence], dtype="float64")


def seasonal_naive_requests(requests: DataFrame) -> DataFrame:
    """Seasonal naive forecast of each validated request, with a 0.3-sigma band at its confidence."""
    valid = requests.filter("valid")
    n = F.col("n_prices")
    m = F.col("seasonal_m")
    mean = F.aggregate("_prices", F.lit(0.0), lambda acc, x: acc + x) / n
    var = F.aggregate("_prices", F.lit(0.0), lambda acc, x: acc + (x - mean) * (x - mean)) / (n - 1)
    base = valid.select("list_id", "_prices", "n_prices", "seasonal_m", "horizon", "start_date",
                        (F.lit(SIGMA_FACTOR) * F.sqrt(var)).alias("_sigma"),
                        _two_sided_z(F.col("confidence")).alias("_z"))
    steps = base.withColumn("step", F.explode(F.sequence(F.lit(1), F.col("horizon"))))
    i = F.col("step")
    pos = F.when(n >= m, n - m + F.pmod(i - 1, m) + 1).otherwise(n)
    price = F.element_at("_prices", pos)
    half = F.col("_z") * F.col("_sigma")
    return steps.select(
        "list_id", F.col("step").cast("int"), F.date_add("start_date", n - 1 + i).alias("date"),
        price.alias("price"), (price - half).alias("lower"), (price + half).alias("upper"))


def forecast_price_lists(spark: SparkSession, folder: str) -> DataFrame:
    return seasonal_naive_requests(S.validate_requests(read_table(spark, folder, "price_lists")))


FALLBACK = "fallback: last season repeated"


@pandas_udf(StructType().add("level", DoubleType()).add("alpha", DoubleType()))
def _smoothed_residuals(prices: pd.Series, m: pd.Series, d: pd.Series, sd: pd.Series, coefficients: pd.Series) -> pd.DataFrame:
    rows = zip(prices, m, d, sd, coefficients)
    return pd.DataFrame([(None, None) if b is None else models.simple_smoothing_level(sarima.residuals(np.asarray(y, float), int(m), int(d), int(sd), b))
                         for y, m, d, sd, b in rows], columns=["level", "alpha"], dtype=float)


WINTERS = StructType().add("path", ArrayType(DoubleType()))
for name in ("alpha", "beta", "gamma", "sse"):
    WINTERS = WINTERS.add(name, DoubleType())


@pandas_udf(WINTERS)
def _holt_winters(prices: pd.Series, m: pd.Series, h: pd.Series) -> pd.DataFrame:
    fits = [models.fit_holt_winters(np.asarray(y, float), int(m), int(h)) or (None,) * 5 for y, m, h in zip(prices, m, h)]
    return pd.DataFrame(fits, columns=WINTERS.names)


def model_forecasts_requests(requests: DataFrame) -> DataFrame:
    """Forecasts of every valid request by seasonal ARIMA, the same with smoothed residuals, and Holt-Winters.

    A request that a model can't be fitted to repeats its last season, as ``detail`` says. Bounds are not below zero.
    """
    valid = requests.filter("valid").select("list_id", F.col("_prices").alias("prices"), F.col("seasonal_m").alias("m"), "horizon", "start_date",
                                            _two_sided_z("confidence").alias("z"))
    order = ("prices", "m", "d", "seasonal_d", "coefficients")
    fitted = choose_orders(valid).withColumns({
        "arima": forecast_prices(*order, "horizon"), "smooth": _smoothed_residuals(*order), "winters": _holt_winters("prices", "m", "horizon"),
        "label": order_label()})
    n, mean = F.size("prices"), F.aggregate("prices", F.lit(0.0), lambda total, x: total + x) / F.size("prices")
    spread = F.sqrt(F.aggregate("prices", F.lit(0.0), lambda total, x: total + (x - mean) * (x - mean)) / n)
    corrected = F.transform("arima", lambda x: F.greatest(x + F.col("smooth.level"), F.lit(0.0)))

    def model(name, path, sigma, detail):
        return F.struct(F.lit(name).alias("model"), path.alias("path"), F.when(path.isNull(), spread).otherwise(sigma).alias("sigma"),
                        F.when(path.isNull(), FALLBACK).otherwise(detail).alias("detail"))

    told = F.format_string("alpha=%.3f,beta=%.3f,gamma=%.3f", "winters.alpha", "winters.beta", "winters.gamma")
    each = F.array(model("seasonal_arima", F.col("arima"), F.sqrt("sigma2"), F.col("label")),
                   model("smoothed_hybrid", corrected, F.sqrt("sigma2"), F.format_string("alpha=%.2f", "smooth.alpha")),
                   model("holt_winters", F.col("winters.path"), F.sqrt(F.col("winters.sse") / n), told))
    steps = fitted.select("*", F.explode(each).alias("of")).select("*", F.explode(F.sequence(F.lit(1), F.col("horizon"))).alias("step"))
    price = F.coalesce(F.get("of.path", F.col("step") - 1), last_season(F.col("prices"), F.col("m"), F.col("step") - 1))
    half = F.col("z") * F.col("of.sigma")
    return steps.select("list_id", "of.model", F.col("step").cast("int"), F.date_add("start_date", n - 1 + F.col("step")).alias("date"), price.alias("price"),
                        F.greatest(price - half, F.lit(0.0)).alias("lower"), (price + half).alias("upper"), "of.detail")


def forecast_price_lists_models(spark: SparkSession, folder: str) -> DataFrame:
    """Seasonal ARIMA, Holt-Winters and smoothed-hybrid forecasts of every valid price-list request."""
    checkpoint_root(spark)
    return model_forecasts_requests(S.validate_requests(read_table(spark, folder, "price_lists")))


# DuckDB reference SQL ---------------------------------------------------------
PARSED_CTE = r"""
tokens AS (
  SELECT list_id, i, regexp_replace(tok[i], '^\s+|\s+$', '', 'g') AS tok
  FROM (SELECT list_id, string_split_regex(prices, '[,\n]') AS tok FROM price_lists),
       LATERAL (SELECT unnest(generate_series(1, len(tok))) AS i)
),
kept AS (
  SELECT list_id, i, CAST(tok AS DOUBLE) AS price FROM tokens
  WHERE regexp_full_match(tok, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
),
parsed AS (
  SELECT list_id, CAST(row_number() OVER (PARTITION BY list_id ORDER BY i) - 1 AS INTEGER) AS t, price
  FROM kept
),
requests AS (
  SELECT l.list_id, CAST(coalesce(p.n, 0) AS INTEGER) AS n_prices, coalesce(p.nonpos, 0) AS nonpos,
    CAST(coalesce(l.horizon, 30) AS INTEGER) AS horizon, CAST(coalesce(l.seasonal_m, 7) AS INTEGER) AS seasonal_m,
    coalesce(l.confidence, 0.95) AS confidence
  FROM price_lists l LEFT JOIN (
    SELECT list_id, count(*) AS n, count(*) FILTER (WHERE price <= 0) AS nonpos FROM parsed GROUP BY 1) p
  USING (list_id)
),
checked AS (
  SELECT list_id, n_prices, horizon, seasonal_m, confidence, CASE
    WHEN n_prices < 10 THEN 'too_short' WHEN nonpos > 0 THEN 'non_positive'
    WHEN horizon NOT BETWEEN 1 AND 90 THEN 'bad_horizon'
    WHEN seasonal_m NOT BETWEEN 2 AND 14 THEN 'bad_period'
    WHEN confidence NOT BETWEEN 0.5 AND 0.99 THEN 'bad_confidence' END AS reason
  FROM requests
)"""

PARSE_PRICE_LISTS_SQL = "WITH" + PARSED_CTE + " SELECT list_id, t, price FROM parsed"

VALIDATE_PRICE_LISTS_SQL = "WITH" + PARSED_CTE + """
SELECT list_id, n_prices, horizon, seasonal_m, confidence, reason IS NULL AS valid, reason FROM checked"""
