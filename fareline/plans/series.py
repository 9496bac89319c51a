"""Daily-series jobs: build the series, their windows and the closed-form forecasts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fareline.operators import baselines, series as S
from fareline.plans.bookings import CLEANED_BOOKINGS_CTE, cleaned_bookings
from fareline.session import new_work_dir
from fareline.sources.tables import read_table


def series_table(spark: SparkSession, folder: str) -> DataFrame:
    """The gap-free daily price series of every route and ``ALL``, planned lazily."""
    return S.daily_price_series(cleaned_bookings(spark, folder))


def measures_table(spark: SparkSession, folder: str) -> DataFrame:
    return S.daily_measures(cleaned_bookings(spark, folder))


def daily_price_series(spark: SparkSession, folder: str, cleaned: DataFrame | None = None) -> DataFrame:
    """Write the daily series table for later jobs and return it, read back; ``cleaned`` are the folder's bookings if a job has them."""
    out = new_work_dir(spark, "daily-series")
    # One file set, not a folder per route: the number of routes is unbounded.
    series = series_table(spark, folder) if cleaned is None else S.daily_price_series(cleaned)
    series.write.mode("overwrite").parquet(out)
    return spark.read.parquet(out).select("route", "day", "price", "n_bookings", "filled")


def eligible_routes(spark: SparkSession, folder: str, min_len: int = 60) -> DataFrame:
    """Days per series after gap filling; eligible when at least look-back plus horizon."""
    return S.series_lengths(series_table(spark, folder), min_len)


def horizon_dates(spark: SparkSession, folder: str, h: int = 30) -> DataFrame:
    """The ``h`` future dates after each series' last day."""
    return baselines.horizon_dates(series_table(spark, folder), h)


def seasonal_naive_forecast(spark: SparkSession, folder: str, h: int = 30, period: int = 7) -> DataFrame:
    """Repeat each series' last 7-day cycle for 30 days."""
    return baselines.seasonal_naive(series_table(spark, folder), h, period)


def fallback_forecast(spark: SparkSession, folder: str, h: int = 30) -> DataFrame:
    """The constant fallback used when a model fit fails, with its 95% band."""
    return baselines.constant_fallback(series_table(spark, folder), h)


def trend_seasonal_forecast(spark: SparkSession, folder: str, h: int = 30) -> DataFrame:
    """Least-squares trend plus the last week's deviation pattern."""
    return baselines.trend_seasonal(series_table(spark, folder), h)


def prediction_interval(spark: SparkSession, folder: str, confidence: float = 0.95,
                        sigma_factor: float = 0.3) -> DataFrame:
    """Seasonal naive forecasts with a constant band of z times 0.3 price deviations."""
    series = series_table(spark, folder)
    forecasts = baselines.seasonal_naive(series)
    sigma = series.groupBy("route").agg((F.lit(sigma_factor) * F.stddev_samp("price")).alias("sigma"))
    out = baselines.prediction_interval(forecasts, sigma, confidence)
    return out.select("route", "forecast_date", "predicted_price", "lower", "upper")


def rolling_price_band(spark: SparkSession, folder: str, n: int = 30) -> DataFrame:
    """Trailing 30-day mean and sample deviation with a one-deviation band."""
    w = Window.partitionBy("route").orderBy("day").rowsBetween(-(n - 1), 0)
    s = series_table(spark, folder)
    full = F.count(F.lit(1)).over(w) == n
    s = (s.withColumn("mean30", F.when(full, F.avg("price").over(w)))
         .withColumn("sd30", F.when(full, F.stddev_samp("price").over(w))))
    return s.select("route", "day", "price", "mean30", "sd30",
                    (F.col("mean30") - F.col("sd30")).alias("lower"),
                    (F.col("mean30") + F.col("sd30")).alias("upper"))


def daily_measures(spark: SparkSession, folder: str) -> DataFrame:
    """Median price, passengers and mean lead time per route and day, forward filled."""
    return measures_table(spark, folder)


def rolling_volume(spark: SparkSession, folder: str, n: int = 7) -> DataFrame:
    """Trailing 7-day mean of daily passengers per route."""
    w = Window.partitionBy("route").orderBy("day").rowsBetween(-(n - 1), 0)
    m = measures_table(spark, folder)
    return m.select("route", "day", "pax",
                    F.when(F.count(F.lit(1)).over(w) == n, F.avg("pax").over(w)).alias("pax7"))


def lookback_windows(spark: SparkSession, folder: str, n: int = 30) -> DataFrame:
    """Each day's price with the ``n`` previous prices, oldest first (no ``ALL``)."""
    s = series_table(spark, folder).filter(F.col("route") != S.ALL_SERIES)
    w = Window.partitionBy("route").orderBy("day").rowsBetween(-n, -1)
    hist = s.withColumn("history", F.collect_list("price").over(w))
    return (hist.filter(F.size("history") == n)
            .select("route", "day", "history", F.col("price").alias("label")))


def residual_windows(spark: SparkSession, folder: str, n: int = 30, period: int = 7) -> DataFrame:
    """Seasonal-difference residuals with their ``n`` earlier residuals and feature rows."""
    m = measures_table(spark, folder)
    order = Window.partitionBy("route").orderBy("day")
    resid = (m.withColumn("residual", F.col("price") - F.lag("price", period).over(order))
             .filter(F.col("residual").isNotNull()))
    w = Window.partitionBy("route").orderBy("day").rowsBetween(-n, -1)
    rows = F.collect_list(F.struct("residual", F.array("pax", "avg_bw").alias("feat"))).over(w)
    hist = resid.withColumn("_h", rows).filter(F.size("_h") == n)
    return hist.select("route", "day",
                       F.transform("_h", lambda x: x["residual"]).alias("history"),
                       F.transform("_h", lambda x: x["feat"]).alias("features"),
                       F.col("residual").alias("label"))


def route_region_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Mean observed daily median price per catalogue region and month."""
    s = series_table(spark, folder).filter(~F.col("filled"))
    routes = read_table(spark, folder, "routes").select(F.col("route_code").alias("route"), "region")
    joined = s.join(routes, "route", "inner")
    return (joined.groupBy("region", F.trunc("day", "month").alias("month"))
            .agg(F.avg("price").alias("mean_price"), F.count(F.lit(1)).alias("n_days")))


# DuckDB reference SQL ---------------------------------------------------------
DAILY_SERIES_CTE = CLEANED_BOOKINGS_CTE + """,
daily AS (
  SELECT route, CAST(departure_date AS DATE) AS day, median(price_per_pax) AS price, count(*) AS n_bookings
  FROM cleaned WHERE route IS NOT NULL GROUP BY 1, 2
  UNION ALL
  SELECT 'ALL', CAST(departure_date AS DATE), median(price_per_pax), count(*) FROM cleaned GROUP BY 2
),
bounds AS (SELECT route, min(day) AS lo, max(day) AS hi FROM daily GROUP BY route),
cal AS (SELECT route, CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS day FROM bounds),
series AS (
  SELECT c.route, c.day,
    last_value(d.price IGNORE NULLS) OVER (PARTITION BY c.route ORDER BY c.day
      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS price,
    coalesce(d.n_bookings, 0) AS n_bookings, d.day IS NULL AS filled
  FROM cal c LEFT JOIN daily d ON c.route = d.route AND c.day = d.day
),
indexed AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY route ORDER BY day) - 1 AS INTEGER) AS t,
    count(*) OVER (PARTITION BY route) AS n FROM series
)"""

DAILY_PRICE_SERIES_SQL = "WITH" + DAILY_SERIES_CTE + """
SELECT route, day, price, n_bookings, filled FROM series"""

ELIGIBLE_ROUTES_SQL = "WITH" + DAILY_SERIES_CTE + """
SELECT route, count(*) AS n_days, count(*) >= 60 AS eligible FROM series GROUP BY route"""

HORIZON_DATES_SQL = "WITH" + DAILY_SERIES_CTE + """,
last AS (SELECT route, max(day) AS d FROM series GROUP BY route)
SELECT route, CAST(d + CAST(h AS INTEGER) AS DATE) AS forecast_date, CAST(h AS INTEGER) AS horizon_day
FROM last, range(1, 31) r(h)"""

SEASONAL_NAIVE_FORECAST_SQL = "WITH" + DAILY_SERIES_CTE + """,
steps AS (SELECT route, n, max(day) AS last_day FROM indexed GROUP BY route, n HAVING n >= 7)
SELECT s.route, CAST(s.last_day + CAST(h AS INTEGER) AS DATE) AS forecast_date,
  CAST(h AS INTEGER) AS horizon_day, i.price AS predicted_price
FROM steps s, range(1, 31) r(h), indexed i
WHERE i.route = s.route AND i.t = s.n - 7 + (h - 1) % 7"""

FALLBACK_FORECAST_SQL = "WITH" + DAILY_SERIES_CTE + """,
st AS (SELECT route, n, max(day) AS last_day, stddev_pop(price) AS sigma FROM indexed GROUP BY route, n),
lv AS (SELECT st.*, i.price AS level FROM st JOIN indexed i ON i.route = st.route AND i.t = st.n - least(7, st.n))
SELECT route, CAST(last_day + CAST(h AS INTEGER) AS DATE) AS forecast_date, CAST(h AS INTEGER) AS horizon_day,
  level AS predicted_price, level - 1.96 * sigma AS lower_ci_95, level + 1.96 * sigma AS upper_ci_95
FROM lv, range(1, 31) r(h)"""

TREND_SEASONAL_FORECAST_SQL = "WITH" + DAILY_SERIES_CTE + """,
fit AS (
  SELECT route, n, max(day) AS last_day, regr_slope(price, t) AS b, regr_intercept(price, t) AS a,
    stddev_samp(price) AS sd
  FROM indexed GROUP BY route, n HAVING n >= 14
),
tail AS (
  SELECT i.route, i.t - (i.n - 7) AS j, i.price - avg(i.price) OVER (PARTITION BY i.route) AS c
  FROM indexed i WHERE i.t >= i.n - 7
),
p AS (
  SELECT f.route, f.last_day, h, f.a + f.b * (f.n - 1 + h) + tl.c AS pred, 0.25 * f.sd AS sigma
  FROM fit f, range(1, 31) r(h), tail tl WHERE tl.route = f.route AND tl.j = (h - 1) % 7
)
SELECT route, CAST(last_day + CAST(h AS INTEGER) AS DATE) AS forecast_date, CAST(h AS INTEGER) AS horizon_day,
  pred AS predicted_price, pred - 1.96 * sigma AS lower_ci_95, pred + 1.96 * sigma AS upper_ci_95
FROM p"""

PREDICTION_INTERVAL_SQL = "WITH" + DAILY_SERIES_CTE + """,
steps AS (SELECT route, n, max(day) AS last_day, 0.3 * stddev_samp(price) AS sigma
          FROM indexed GROUP BY route, n HAVING n >= 7)
SELECT s.route, CAST(s.last_day + CAST(h AS INTEGER) AS DATE) AS forecast_date, i.price AS predicted_price,
  i.price - 1.959963984540054 * s.sigma AS lower, i.price + 1.959963984540054 * s.sigma AS upper
FROM steps s, range(1, 31) r(h), indexed i
WHERE i.route = s.route AND i.t = s.n - 7 + (h - 1) % 7"""

ROLLING_PRICE_BAND_SQL = "WITH" + DAILY_SERIES_CTE + """,
w AS (
  SELECT route, day, price,
    CASE WHEN count(*) OVER r = 30 THEN avg(price) OVER r END AS mean30,
    CASE WHEN count(*) OVER r = 30 THEN stddev_samp(price) OVER r END AS sd30
  FROM series WINDOW r AS (PARTITION BY route ORDER BY day ROWS BETWEEN 29 PRECEDING AND CURRENT ROW)
)
SELECT route, day, price, mean30, sd30, mean30 - sd30 AS lower, mean30 + sd30 AS upper FROM w"""

DAILY_MEASURES_CTE = CLEANED_BOOKINGS_CTE + """,
mdaily AS (
  SELECT route, CAST(departure_date AS DATE) AS day, median(price_per_pax) AS price, sum(pax) AS pax,
    avg(booking_window) AS avg_bw
  FROM cleaned WHERE route IS NOT NULL GROUP BY 1, 2
),
mbounds AS (SELECT route, min(day) AS lo, max(day) AS hi FROM mdaily GROUP BY route),
mcal AS (SELECT route, CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS day FROM mbounds),
measures AS (
  SELECT c.route, c.day,
    last_value(d.price IGNORE NULLS) OVER w AS price,
    last_value(d.pax IGNORE NULLS) OVER w AS pax,
    last_value(d.avg_bw IGNORE NULLS) OVER w AS avg_bw
  FROM mcal c LEFT JOIN mdaily d ON c.route = d.route AND c.day = d.day
  WINDOW w AS (PARTITION BY c.route ORDER BY c.day ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
)"""

DAILY_MEASURES_SQL = "WITH" + DAILY_MEASURES_CTE + """
SELECT route, day, price, pax, avg_bw FROM measures"""

ROLLING_VOLUME_SQL = "WITH" + DAILY_MEASURES_CTE + """
SELECT route, day, pax,
  CASE WHEN count(*) OVER r = 7 THEN avg(pax) OVER r END AS pax7
FROM measures WINDOW r AS (PARTITION BY route ORDER BY day ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)"""

ROUTE_REGION_PRICES_SQL = "WITH" + DAILY_SERIES_CTE + """
SELECT r.region, CAST(date_trunc('month', s.day) AS DATE) AS month, avg(s.price) AS mean_price,
  count(*) AS n_days
FROM series s JOIN routes r ON s.route = r.route_code
WHERE NOT s.filled GROUP BY 1, 2"""
