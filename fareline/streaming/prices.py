"""Keep the daily price table current while booking extracts arrive, and log what each extract changed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fareline.operators.clean import clean_bookings
from fareline.operators.series import ALL_SERIES
from fareline.plans.bookings import CLEANED_BOOKINGS_CTE
from fareline.session import new_work_dir
from fareline.streaming.batches import arriving, read_batches, take_in, write_batch

FARES_SCHEMA = "source_file string, route string, day date, price double, row_hash long, second_hash long, month date"
CHANGES_SCHEMA = ("route string, day date, source_file string, n_new long, n_total long, price_before double, "
                  "price_after double")


def fares(bookings: DataFrame) -> DataFrame:
    """The kept bookings in the few columns that prices need, each with two hashes of all that the booking says."""
    said = sorted(c for c in bookings.columns if c != "row_id")
    hashed = bookings.withColumns({"row_hash": F.xxhash64(*said), "second_hash": F.xxhash64(F.lit(1), *said)})
    # The hashes differ only where the bookings do, so cleaning still finds every repeated row.
    day = F.to_date("departure_date")
    return clean_bookings(hashed).select("source_file", "route", day.alias("day"), F.col("price_per_pax").alias("price"),
                                         "row_hash", "second_hash", F.trunc(day, "month").alias("month"))


def price_changes(fares: DataFrame) -> DataFrame:
    """One row per series, day and extract with bookings for it: their number and the exact median price before and after.

    Extracts count in the order of their names. Equal prices are counted first. The counts of a day are then gone through
    once, extract by extract, with a running median, so no price is repeated for the extracts behind its own.
    """
    series = F.explode(F.array(F.col("route"), F.lit(ALL_SERIES)))
    named = fares.filter("source_file IS NOT NULL").select(series.alias("route"), "day", "source_file", "price")
    counts = named.filter("route IS NOT NULL").groupBy("route", "day", "source_file", "price").agg(F.count(F.lit(1)).alias("n"))
    extracts = Window.partitionBy("route", "day").orderBy("source_file")
    so_far = extracts.rangeBetween(Window.unboundedPreceding, Window.currentRow)
    running = counts.select("route", "day", "source_file", F.lead("source_file").over(extracts).alias("_next"), F.sum("n").over(so_far).alias("n_total"),
                            F.percentile("price", F.lit(0.5), F.col("n")).over(so_far).alias("price_after"))
    # All rows of an extract hold its figures; the last one stays, and the order is kept, so nothing is sorted again.
    known = running.filter(~F.col("source_file").eqNullSafe(F.col("_next")))
    new = F.col("n_total") - F.lag("n_total", 1, 0).over(extracts)
    before = F.lag("price_after").over(extracts)
    return known.select("route", "day", "source_file", new.alias("n_new"), "n_total", before.alias("price_before"), "price_after")


def read_changes(spark: SparkSession, root: str) -> DataFrame:
    """The log of price changes; of a day that was worked out more than once the newest rows."""
    stored = read_batches(spark, f"{root}/changes", CHANGES_SCHEMA)
    newest = F.max("batch").over(Window.partitionBy("route", "day"))
    return stored.withColumn("_newest", newest).filter("batch = _newest").drop("batch", "_newest")


def daily_prices(spark: SparkSession, root: str) -> DataFrame:
    """The daily price table as it stands: `route`, `day`, `price` and `n_bookings` of every day with bookings."""
    last = F.max_by(F.struct("price_after", "n_total"), "source_file").alias("_l")
    return read_changes(spark, root).groupBy("route", "day").agg(last).select(
        "route", "day", F.col("_l.price_after").alias("price"), F.col("_l.n_total").alias("n_bookings"))


def update_daily_prices(spark: SparkSession, folder: str, store_path: str | None = None) -> DataFrame:
    """Take in the booking extracts that arrived since the last call; returns the whole log of price changes.

    ``store_path`` keeps the bookings' prices, the log and the place in the stream from one call to the next;
    ``daily_prices`` reads the current table from it. Bookings that are stored already are left out, so an extract may
    come twice or in parts, and only days with new bookings are worked out again, from all their bookings. A late
    extract therefore takes its place in the order of names.
    """
    root = store_path or new_work_dir(spark, "daily-prices")

    def update(bookings: DataFrame, batch: int) -> None:
        stored = read_batches(spark, f"{root}/fares", FARES_SCHEMA).filter(F.col("batch") < batch)
        key = ["source_file", "row_hash", "second_hash"]
        write_batch(fares(bookings).join(stored.select(*key), key, "left_anti"), f"{root}/fares", batch, "month")
        known = read_batches(spark, f"{root}/fares", FARES_SCHEMA)
        new = known.filter(F.col("batch") == batch)
        # At most twelve values a year; with them only these months' files are read.
        months = [row.month for row in new.select("month").distinct().collect()]
        known = known.filter(F.col("month").isin(months) & (F.col("batch") <= batch))
        # A day of one route is also a day of the series of all routes, so all fares of the day are needed.
        # There are few days, so they go to the fares: dealt by day, a whole day of all routes would weigh on one task.
        touched = known.join(F.broadcast(new.select("day").distinct()), "day", "left_semi")
        changed = new.select(F.explode(F.array("route", F.lit(ALL_SERIES))).alias("route"), "day").distinct()
        write_batch(price_changes(touched).join(changed, ["route", "day"], "left_semi"), f"{root}/changes", batch)

    take_in(arriving(spark, folder, "bookings"), root, update)
    return read_changes(spark, root)


PRICE_CHANGES_SQL = "WITH" + CLEANED_BOOKINGS_CTE + """,
kept AS (SELECT route, CAST(departure_date AS DATE) AS day, source_file, revenue_value / pax_value AS price FROM reasons WHERE reason IS NULL),
fares AS (SELECT * FROM kept WHERE route IS NOT NULL UNION ALL SELECT 'ALL', day, source_file, price FROM kept),
extracts AS (SELECT route, day, source_file, count(*) AS n_new FROM fares GROUP BY ALL)
SELECT e.route, e.day, e.source_file, e.n_new, count(*) AS n_total,
  median(f.price) FILTER (f.source_file < e.source_file) AS price_before, median(f.price) AS price_after
FROM extracts e JOIN fares f ON f.route = e.route AND f.day = e.day AND f.source_file <= e.source_file
GROUP BY e.route, e.day, e.source_file, e.n_new"""
