"""Bookings by their catalogue route, and how fares move as departure nears."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fareline.plans.bookings import CLEANED_BOOKINGS_CTE, cleaned_bookings
from fareline.session import new_work_dir
from fareline.sources.tables import read_table

DAYS_LEFT = (60, 30, 14, 7)


def alike(text: Column | str) -> Column:
    """The text without blanks at its ends, A-Z in lower case: equal for spellings of one route."""
    return F.translate(F.trim(text), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def with_catalogue_route(bookings: DataFrame, routes: DataFrame) -> DataFrame:
    """Append `route_code` and `matched_by`: the catalogue's route by its exact text, another spelling or the end points.

    Of several codes that are alike, the first in code-point order is taken. Without a match the two are null and 'none'.
    """
    codes = routes.select("route_code").filter("route_code IS NOT NULL").distinct()
    spelled = codes.groupBy(alike("route_code").alias("_key")).agg(F.min("route_code").alias("_code"))
    ends = alike(F.concat(F.trim("origin"), F.lit("-"), F.trim("destination")))
    found = bookings.join(codes.withColumnRenamed("route_code", "_exact"), F.col("route") == F.col("_exact"), "left")
    found = found.join(spelled.select(F.col("_key").alias("_key1"), F.col("_code").alias("_respelled")), alike("route") == F.col("_key1"), "left")
    found = found.join(spelled.select(F.col("_key").alias("_key2"), F.col("_code").alias("_by_ends")), ends == F.col("_key2"), "left")
    how = F.when(F.col("_exact").isNotNull(), "exact").when(F.col("_respelled").isNotNull(), "respelled").when(F.col("_by_ends").isNotNull(), "endpoints")
    return found.select(*bookings.columns, F.coalesce("_exact", "_respelled", "_by_ends").alias("route_code"), how.otherwise("none").alias("matched_by"))


def standardise_routes(spark: SparkSession, folder: str, saved_to: str | None = None) -> DataFrame:
    """Every booking with its catalogue route.

    The whole bookings are written to `saved_to`/bookings for later jobs, and the route texts without a match, with their
    counts, to `saved_to`/unmatched; by default to a new folder below the checkpoint folder.
    """
    path = saved_to or new_work_dir(spark, "standard-routes")
    with_catalogue_route(read_table(spark, folder, "bookings"), read_table(spark, folder, "routes")).write.parquet(f"{path}/bookings")
    saved = spark.read.parquet(f"{path}/bookings")
    saved.filter("route_code IS NULL").groupBy("route").agg(F.count("*").alias("n_bookings")).write.parquet(f"{path}/unmatched")
    return saved.select("row_id", "route", "route_code", "matched_by")


def booking_curve(spark: SparkSession, folder: str) -> DataFrame:
    """Per route and days left before departure: what was booked and paid by then, against the day's final median fare.

    Every departure day with early bookings counts the same.
    """
    kept = cleaned_bookings(spark, folder).filter("route IS NOT NULL")
    early = [F.when(F.col("booking_window") >= n, F.struct("price_per_pax", "pax")) for n in DAYS_LEFT]
    parts = F.array(*[F.struct(F.lit(n).alias("days_left"), F.median(part["price_per_pax"]).alias("fare_then"), F.sum(part["pax"]).alias("pax_then"))
                      for n, part in zip(DAYS_LEFT, early)])
    days = kept.groupBy("route", F.to_date("departure_date").alias("day")).agg(
        F.median("price_per_pax").alias("fare_final"), F.sum("pax").alias("pax"), parts.alias("parts"))
    each = days.select("route", "fare_final", "pax", F.explode("parts").alias("part")).select("route", "fare_final", "pax", "part.*").filter("fare_then <> 0")
    change = 100 * (F.col("fare_final") - F.col("fare_then")) / F.col("fare_then")
    return each.groupBy("route", "days_left").agg(
        F.count("*").alias("n_days"), F.avg(100 * F.col("pax_then") / F.col("pax")).alias("booked_pct"), F.avg(change).alias("change_pct"),
        F.avg(F.abs(change)).alias("abs_change_pct"), (100 * F.count_if(F.col("fare_final") > F.col("fare_then")) / F.count("*")).alias("rose_pct"))


# DuckDB reference SQL ---------------------------------------------------------
BOOKING_CURVE_SQL = "WITH" + CLEANED_BOOKINGS_CTE + """,
days AS (
  SELECT c.route, CAST(c.departure_date AS DATE) AS day, d.n AS days_left, median(c.price_per_pax) AS fare_final, sum(c.pax) AS pax,
    median(c.price_per_pax) FILTER (c.booking_window >= d.n) AS fare_then, sum(c.pax) FILTER (c.booking_window >= d.n) AS pax_then
  FROM cleaned c CROSS JOIN (VALUES (60), (30), (14), (7)) AS d(n) WHERE c.route IS NOT NULL GROUP BY ALL
)
SELECT route, days_left, count(*) AS n_days, avg(100 * pax_then / pax) AS booked_pct, avg(100 * (fare_final - fare_then) / fare_then) AS change_pct,
  avg(abs(100 * (fare_final - fare_then) / fare_then)) AS abs_change_pct, avg(CASE WHEN fare_final > fare_then THEN 100.0 ELSE 0 END) AS rose_pct
FROM days WHERE fare_then <> 0 GROUP BY ALL"""

STANDARDISED_ROUTES_SQL = """
WITH spelled AS (
  SELECT translate(trim(route_code, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS key, min(route_code) AS code
  FROM routes WHERE route_code IS NOT NULL GROUP BY 1
),
keyed AS (
  SELECT row_id, route, translate(trim(route, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS key,
    translate(trim(trim(origin, ' ') || '-' || trim(destination, ' '), ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS ends
  FROM bookings
)
SELECT k.row_id, k.route, coalesce(e.route_code, s.code, p.code) AS route_code,
  CASE WHEN e.route_code IS NOT NULL THEN 'exact' WHEN s.code IS NOT NULL THEN 'respelled' WHEN p.code IS NOT NULL THEN 'endpoints' ELSE 'none' END AS matched_by
FROM keyed k LEFT JOIN (SELECT DISTINCT route_code FROM routes) e ON k.route = e.route_code
LEFT JOIN spelled s ON k.key = s.key LEFT JOIN spelled p ON k.ends = p.key"""
