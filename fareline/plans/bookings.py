"""Booking jobs: ingest and clean extracts, audit the cleaning, profile and describe.

``cleaned_bookings`` is the lazily planned feature table that the series,
split and report jobs build on; ``ingest_bookings`` is the job that writes it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fareline.functions import columns as C
from fareline.operators import clean, determinants
from fareline.operators.quantiles import exact_quantiles
from fareline.operators.series import ALL_SERIES
from fareline.session import checkpoint_root, new_work_dir
from fareline.sources.tables import read_table

# Told apart by cleaning, but read by none of the jobs behind it.
UNUSED_COLUMNS = ("source_file", "origin", "destination", "remarks")


def raw_bookings(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "bookings")


def cleaned_bookings(spark: SparkSession, folder: str) -> DataFrame:
    """Kept bookings with all feature columns, planned lazily (nothing written)."""
    return clean.clean_bookings(raw_bookings(spark, folder))


def stored_bookings(spark: SparkSession, folder: str) -> DataFrame:
    """The cleaned bookings for jobs that read them several times: duplicates are sought once, and what is kept is written.

    Dates and numbers are written as parsed, the features are worked out anew at each reading. Columns that no model or
    report uses are left out.
    """
    path = new_work_dir(spark, "kept-bookings")
    raw = clean.resolve_booking_columns(raw_bookings(spark, folder))
    kept = clean.classify_bookings(raw).filter(F.col("reason").isNull()).withColumns(
        {"issue_date": F.col("issue_ts"), "departure_date": F.col("departure_ts"), "revenue": F.col("revenue_value"), "pax": F.col("pax_value")})
    kept.select(*[c for c in raw.columns if c not in UNUSED_COLUMNS]).write.parquet(path)
    return clean.add_features(clean.with_reason(spark.read.parquet(path))).drop("reason")


def ingest_bookings(spark: SparkSession, folder: str) -> DataFrame:
    """Clean the raw extracts and write the feature table, the rejects and the counts.

    The distinct bookings are written once, with their features and apart by whether they are kept; the folder
    ``kept=true`` is the feature table. The rejects and the audit counts then read a few of its columns.
    """
    out = new_work_dir(spark, "ingest")
    raw = raw_bookings(spark, folder)
    features = clean.with_days_since_start(clean.add_features(clean.classify_bookings(raw)), raw)
    features.withColumn("kept", F.col("reason").isNull()).write.partitionBy("kept").parquet(f"{out}/bookings")
    stored = spark.read.parquet(f"{out}/bookings")
    clean.rejects(raw, stored).write.parquet(f"{out}/rejects")
    clean.cleaning_counts(stored).write.parquet(f"{out}/counts")
    return stored.filter("kept = 'true'").select(*clean.FEATURE_TABLE_COLUMNS)


def booking_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Every dropped raw row with the first cleaning rule it breaks."""
    raw = raw_bookings(spark, folder)
    return clean.rejects(raw, clean.classify_bookings(raw))


def cleaning_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Rows read, dropped per rule and kept, and the distinct kept routes."""
    return clean.cleaning_counts(clean.classify_bookings(raw_bookings(spark, folder)))


def profile_bookings(spark: SparkSession, folder: str) -> DataFrame:
    """Type, null count and share per raw column, and the repeated-row count."""
    return clean.profile_table(raw_bookings(spark, folder))


def list_routes(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct non-null routes of the cleaned bookings with their booking counts."""
    return (cleaned_bookings(spark, folder).filter(F.col("route").isNotNull())
            .groupBy("route").agg(F.count(F.lit(1)).alias("n_bookings")).orderBy("route"))


def last_bookings(spark: SparkSession, folder: str, n: int = 500) -> DataFrame:
    """The ``n`` latest bookings in file order per route, and for ``ALL`` overall.

    Per route this is a window top-k, which Spark runs as a partial group limit
    before the shuffle; the overall top-k is a take-ordered.
    """
    cols = ["row_id", "departure_date", "price_per_pax", "booking_window"]
    cleaned = cleaned_bookings(spark, folder)
    w = Window.partitionBy("route").orderBy(F.col("row_id").desc())
    per_route = (cleaned.filter(F.col("route").isNotNull())
                 .withColumn("_rank", F.row_number().over(w)).filter(F.col("_rank") <= n)
                 .select("route", *cols))
    overall = (cleaned.select(*cols).orderBy(F.col("row_id").desc()).limit(n)
               .select(F.lit(ALL_SERIES).alias("route"), *cols))
    return per_route.unionByName(overall)


def describe_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Descriptive statistics of cleaned unit prices in one row."""
    checkpoint_root(spark)
    p = F.col("price_per_pax")
    cleaned = cleaned_bookings(spark, folder).select("price_per_pax", F.lit(1).alias("_all")).checkpoint()
    stats = cleaned.agg(F.lit(1).alias("_all"), F.count(p).alias("n"), F.avg(p).alias("mean"), F.stddev_samp(p).alias("sd"), F.min(p).alias("min"),
                        F.max(p).alias("max"), F.skewness(p).alias("_g1"))
    stats = stats.join(exact_quantiles(cleaned, "price_per_pax", {"q1": 0.25, "median": 0.5, "q3": 0.75}, "_all"), "_all", "left")
    n = F.col("n").cast("double")
    adjust = F.try_divide(F.sqrt(n * (n - 1)), n - 2)
    return stats.select(
        "n", "mean", "median", "sd", "min", "max", "q1", "q3",
        (F.col("q3") - F.col("q1")).alias("iqr"),
        (F.col("_g1") * adjust).alias("skewness"),
        F.try_divide(F.col("sd") * 100.0, F.col("mean")).alias("cv_pct"))


def segment_price_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Mean price, row count, share and premium over the cheapest segment per band and season."""
    cleaned = cleaned_bookings(spark, folder)
    tagged = cleaned.select(
        F.col("price_per_pax"),
        F.col("booking_category").alias("band"),
        C.season_label(F.col("departure_month")).alias("season"))
    long = tagged.select("price_per_pax", F.explode(F.array(
        F.struct(F.lit("band").alias("dimension"), F.col("band").alias("segment")),
        F.struct(F.lit("season").alias("dimension"), F.col("season").alias("segment")))).alias("s"))
    agg = (long.groupBy(F.col("s.dimension").alias("dimension"), F.col("s.segment").alias("segment"))
           .agg(F.count(F.lit(1)).alias("n"), F.avg("price_per_pax").alias("mean_price")))
    dim = Window.partitionBy("dimension")
    total = F.sum("n").over(dim)
    return agg.select(
        "dimension", "segment", "n", "mean_price",
        (F.col("n") * 100.0 / total).alias("share_pct"),
        (F.lit(100.0) * (F.try_divide(F.col("mean_price"), F.min("mean_price").over(dim)) - 1))
        .alias("premium_pct"))


def price_shift(spark: SparkSession, folder: str, break_date: str = "2020-03-01") -> DataFrame:
    """Mean unit price issued before and after a date, and the change, per route and ``ALL``."""
    cleaned = cleaned_bookings(spark, folder)
    before = F.col("issue_date") < F.to_timestamp_ntz(F.lit(break_date))
    agg = (cleaned.select("route", "price_per_pax", before.alias("_before"))
           .groupingSets([["route"], []], "route")
           .agg(F.avg(F.when(F.col("_before"), F.col("price_per_pax"))).alias("mean_before"),
                F.avg(F.when(~F.col("_before"), F.col("price_per_pax"))).alias("mean_after"),
                F.grouping("route").alias("_all")))
    agg = agg.filter((F.col("_all") == 1) | F.col("route").isNotNull())
    return agg.select(
        F.when(F.col("_all") == 1, F.lit(ALL_SERIES)).otherwise(F.col("route")).alias("route"),
        "mean_before", "mean_after",
        (F.lit(100.0) * F.try_divide(F.col("mean_after") - F.col("mean_before"), F.col("mean_before")))
        .alias("change_pct"))


def price_determinants(spark: SparkSession, folder: str) -> DataFrame:
    """The share of price variation that each booking factor explains alone, and beyond all the others."""
    checkpoint_root(spark)
    return determinants.price_determinants(stored_bookings(spark, folder))


def price_histogram(spark: SparkSession, folder: str, bins: int = 50) -> DataFrame:
    """Equal-width bins of unit price per route, empty bins included with count 0."""
    cleaned = cleaned_bookings(spark, folder).filter(F.col("route").isNotNull())
    ranges = cleaned.groupBy("route").agg(F.min("price_per_pax").alias("_lo"),
                                          F.max("price_per_pax").alias("_hi"))
    width = (F.col("_hi") - F.col("_lo")) / F.lit(float(bins))
    ranges = ranges.withColumn("_w", width)
    binned = (cleaned.select("route", "price_per_pax").join(ranges, "route")
              .withColumn("bin", F.when(F.col("_w") == 0, F.lit(1)).otherwise(
                  F.least(F.floor((F.col("price_per_pax") - F.col("_lo")) / F.col("_w")) + 1,
                          F.lit(bins))).cast("int"))
              .groupBy("route", "bin").agg(F.count(F.lit(1)).alias("_count")))
    grid = ranges.withColumn("bin", F.explode(F.sequence(F.lit(1), F.lit(bins))))
    return (grid.join(binned, ["route", "bin"], "left")
            .select("route", "bin",
                    (F.col("_lo") + (F.col("bin") - 1) * F.col("_w")).alias("lo"),
                    (F.col("_lo") + F.col("bin") * F.col("_w")).alias("hi"),
                    F.coalesce(F.col("_count"), F.lit(0)).cast("bigint").alias("count")))


# DuckDB reference SQL ---------------------------------------------------------
# Cleaning rules as plain SQL over the raw ``bookings`` view; the CTEs end in
# ``reasons`` (every row with its drop reason) and ``cleaned`` (kept rows).
CLEANED_BOOKINGS_CTE = r"""
firsts AS (
  SELECT min(row_id) AS row_id FROM bookings
  GROUP BY source_file, issue_date, departure_date, route, origin, destination, revenue, pax,
           cabin, fare_class, channel, agent_code, tax, remarks
),
parsed AS (
  SELECT b.*,
    CASE WHEN regexp_full_match(regexp_replace(b.revenue, '^\s+|\s+$', '', 'g'),
                                '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
         THEN TRY_CAST(regexp_replace(b.revenue, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS revenue_value,
    CASE WHEN lower(CAST(b.pax AS VARCHAR)) = 'nan' THEN NULL ELSE b.pax END AS pax_value,
    CAST(floor(date_diff('microsecond', b.issue_date, b.departure_date) / 86400000000.0) AS INTEGER)
      AS booking_window,
    f.row_id IS NOT NULL AS is_first
  FROM bookings b LEFT JOIN firsts f ON b.row_id = f.row_id
),
reasons AS (
  SELECT *, CASE
    WHEN NOT is_first THEN 'duplicate'
    WHEN issue_date IS NULL OR departure_date IS NULL OR revenue_value IS NULL OR pax_value IS NULL
      THEN 'missing'
    WHEN pax_value <= 0 THEN 'bad_pax'
    WHEN revenue_value < 0 THEN 'bad_revenue'
    WHEN booking_window < 0 THEN 'negative_window' END AS reason
  FROM parsed
),
cleaned AS (
  SELECT row_id, route, issue_date, departure_date, revenue_value AS revenue, pax_value AS pax,
    revenue_value / pax_value AS price_per_pax, booking_window,
    CASE WHEN booking_window <= 7 THEN 'last_minute' WHEN booking_window <= 14 THEN 'short_advance'
         WHEN booking_window <= 30 THEN 'medium_advance' WHEN booking_window <= 60 THEN 'long_advance'
         ELSE 'very_long_advance' END AS booking_category,
    CAST(month(departure_date) AS INTEGER) AS departure_month,
    CAST(isodow(departure_date) - 1 AS INTEGER) AS departure_day_of_week,
    CASE WHEN month(departure_date) IN (1, 2, 7, 8, 11, 12) THEN 1 ELSE 0 END AS is_high_season,
    CAST(date_diff('day', (SELECT min(CAST(issue_date AS DATE)) FROM reasons WHERE reason IS NULL),
                   CAST(issue_date AS DATE)) AS INTEGER) AS days_since_start,
    cabin, fare_class, channel, agent_code
  FROM reasons WHERE reason IS NULL
)"""

INGESTED_BOOKINGS_SQL = "WITH" + CLEANED_BOOKINGS_CTE + """
SELECT row_id, route, issue_date, departure_date, revenue, pax, price_per_pax, booking_window,
  booking_category, departure_month, departure_day_of_week, is_high_season, days_since_start
FROM cleaned"""

BOOKING_REJECTS_SQL = "WITH" + CLEANED_BOOKINGS_CTE + """
SELECT row_id, reason FROM reasons WHERE reason IS NOT NULL"""

CLEANING_COUNTS_SQL = "WITH" + CLEANED_BOOKINGS_CTE + """
SELECT count(*) AS n_read,
  count(*) FILTER (WHERE reason = 'duplicate') AS n_duplicate,
  count(*) FILTER (WHERE reason = 'missing') AS n_missing,
  count(*) FILTER (WHERE reason = 'bad_pax') AS n_bad_pax,
  count(*) FILTER (WHERE reason = 'bad_revenue') AS n_bad_revenue,
  count(*) FILTER (WHERE reason = 'negative_window') AS n_negative_window,
  count(*) FILTER (WHERE reason IS NULL) AS n_kept,
  count(DISTINCT route) FILTER (WHERE reason IS NULL) AS n_routes
FROM reasons"""

ROUTE_BOOKING_COUNTS_SQL = "WITH" + CLEANED_BOOKINGS_CTE + """
SELECT route, count(*) AS n_bookings FROM cleaned WHERE route IS NOT NULL GROUP BY route"""

LAST_BOOKINGS_SQL = "WITH" + CLEANED_BOOKINGS_CTE + """,
ranked AS (
  SELECT route, row_id, departure_date, price_per_pax, booking_window,
    row_number() OVER (PARTITION BY route ORDER BY row_id DESC) AS k FROM cleaned WHERE route IS NOT NULL
)
SELECT route, row_id, departure_date, price_per_pax, booking_window FROM ranked WHERE k <= 500
UNION ALL
SELECT * FROM (SELECT 'ALL' AS route, row_id, departure_date, price_per_pax, booking_window
               FROM cleaned ORDER BY row_id DESC LIMIT 500)"""

PRICE_DESCRIPTION_SQL = "WITH" + CLEANED_BOOKINGS_CTE + """
SELECT count(price_per_pax) AS n, avg(price_per_pax) AS mean, median(price_per_pax) AS median,
  stddev_samp(price_per_pax) AS sd, min(price_per_pax) AS min, max(price_per_pax) AS max,
  quantile_cont(price_per_pax, 0.25) AS q1, quantile_cont(price_per_pax, 0.75) AS q3,
  quantile_cont(price_per_pax, 0.75) - quantile_cont(price_per_pax, 0.25) AS iqr,
  skewness(price_per_pax) AS skewness,
  100 * stddev_samp(price_per_pax) / avg(price_per_pax) AS cv_pct
FROM cleaned"""

SEGMENT_PRICE_PROFILE_SQL = "WITH" + CLEANED_BOOKINGS_CTE + """,
seg AS (
  SELECT 'band' AS dimension, booking_category AS segment, count(*) AS n, avg(price_per_pax) AS mean_price
  FROM cleaned GROUP BY 2
  UNION ALL
  SELECT 'season', CASE WHEN departure_month IN (1,2,7,8,11,12) THEN 'High Season (Jan-Feb, Jul-Aug, Nov-Dec)'
                        WHEN departure_month IN (3,6,9,10) THEN 'Shoulder Season'
                        ELSE 'Low Season (Apr-May)' END, count(*), avg(price_per_pax)
  FROM cleaned GROUP BY 2
)
SELECT dimension, segment, n, mean_price,
  100.0 * n / sum(n) OVER (PARTITION BY dimension) AS share_pct,
  100.0 * (mean_price / min(mean_price) OVER (PARTITION BY dimension) - 1) AS premium_pct
FROM seg"""

PRICE_SHIFT_SQL = "WITH" + CLEANED_BOOKINGS_CTE + """,
g AS (
  SELECT route, avg(price_per_pax) FILTER (WHERE issue_date < TIMESTAMP '2020-03-01') AS mean_before,
    avg(price_per_pax) FILTER (WHERE NOT issue_date < TIMESTAMP '2020-03-01') AS mean_after
  FROM cleaned WHERE route IS NOT NULL GROUP BY route
  UNION ALL
  SELECT 'ALL', avg(price_per_pax) FILTER (WHERE issue_date < TIMESTAMP '2020-03-01'),
    avg(price_per_pax) FILTER (WHERE NOT issue_date < TIMESTAMP '2020-03-01') FROM cleaned
)
SELECT route, mean_before, mean_after, 100 * (mean_after - mean_before) / mean_before AS change_pct FROM g"""

PRICE_HISTOGRAM_SQL = "WITH" + CLEANED_BOOKINGS_CTE + """,
r AS (SELECT route, min(price_per_pax) AS lo, max(price_per_pax) AS hi, (max(price_per_pax) - min(price_per_pax)) / 50.0 AS w
      FROM cleaned WHERE route IS NOT NULL GROUP BY route),
b AS (
  SELECT c.route, CASE WHEN r.w = 0 THEN 1 ELSE least(CAST(floor((c.price_per_pax - r.lo) / r.w) AS BIGINT) + 1, 50) END AS bin,
    count(*) AS n
  FROM cleaned c JOIN r ON c.route = r.route GROUP BY 1, 2
),
grid AS (SELECT route, lo, w, unnest(range(1, 51)) AS bin FROM r)
SELECT g.route, CAST(g.bin AS INTEGER) AS bin, g.lo + (g.bin - 1) * g.w AS lo, g.lo + g.bin * g.w AS hi,
  coalesce(b.n, 0) AS count
FROM grid g LEFT JOIN b ON g.route = b.route AND g.bin = b.bin"""
