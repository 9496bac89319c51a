"""Daily series: reduce bookings to one gap-free row per series and day.

Bookings are reduced to the daily grain first (partial aggregation before the
shuffle), so every window and fit afterwards works on days, not bookings, and
a hot route costs no more than its number of days.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ALL_SERIES = "ALL"


def daily_price(cleaned: DataFrame, key: str = "route", all_label: str = ALL_SERIES) -> DataFrame:
    """Exact median unit price and booking count per series and departure day.

    One grouping-sets aggregate yields the per-route groups and the all-route
    series together; rows with a null route count only towards the latter.
    """
    base = cleaned.select(F.col(key).alias("route"), F.to_date("departure_date").alias("day"),
                          F.col("price_per_pax").alias("price"))
    agg = (base.groupingSets([["route", "day"], ["day"]], "route", "day")
           .agg(F.median("price").alias("price"), F.count(F.lit(1)).alias("n_bookings"),
                F.grouping("route").alias("_all")))
    return (agg.filter((F.col("_all") == 1) | F.col("route").isNotNull())
            .select(F.when(F.col("_all") == 1, F.lit(all_label)).otherwise(F.col("route")).alias("route"),
                    "day", "price", "n_bookings"))


def fill_calendar(daily: DataFrame, keys: list[str], day: str, carried: list[str],
                  counts: list[str] | None = None) -> DataFrame:
    """One row per key and calendar day from the first to the last day.

    Each observed day is exploded up to the day before the next observed one,
    so missing days carry the nearest earlier day's values (forward fill) and
    the gap fill needs no calendar join.  ``counts`` become 0 on filled days;
    ``filled`` marks them.
    """
    counts = counts or []
    w = Window.partitionBy(*keys).orderBy(day)
    nxt = F.lead(F.col(day)).over(w)
    spread = daily.withColumn("_next", nxt)
    last = F.coalesce(F.date_sub(F.col("_next"), 1), F.col(day))
    spread = spread.withColumn("_d", F.explode(F.sequence(F.col(day), last)))
    filled = F.col("_d") != F.col(day)
    cols: list[Column] = [F.col(k) for k in keys] + [F.col("_d").alias(day)]
    cols += [F.col(c) for c in carried]
    cols += [F.when(filled, F.lit(0).cast("bigint")).otherwise(F.col(c)).alias(c) for c in counts]
    cols.append(filled.alias("filled"))
    return spread.select(*cols)


def daily_price_series(cleaned: DataFrame, key: str = "route") -> DataFrame:
    """Gap-free daily median price series per route plus the ``ALL`` series."""
    daily = daily_price(cleaned, key)
    return fill_calendar(daily, ["route"], "day", ["price"], ["n_bookings"]).select(
        "route", "day", "price", "n_bookings", "filled")


def daily_measures(cleaned: DataFrame, key: str = "route") -> DataFrame:
    """Per route and day: median price, passenger total and mean lead time, forward filled."""
    daily = (cleaned.filter(F.col(key).isNotNull())
             .groupBy(F.col(key).alias("route"), F.to_date("departure_date").alias("day"))
             .agg(F.median("price_per_pax").alias("price"), F.sum("pax").alias("pax"),
                  F.avg("booking_window").alias("avg_bw")))
    return fill_calendar(daily, ["route"], "day", ["price", "pax", "avg_bw"]).select(
        "route", "day", "price", "pax", "avg_bw")


def with_index(series: DataFrame, keys: list[str] | None = None, day: str = "day") -> DataFrame:
    """Add ``t`` (0-based position in time) and ``n`` (series length) per series."""
    keys = keys or ["route"]
    w = Window.partitionBy(*keys).orderBy(day)
    return (series.withColumn("t", (F.row_number().over(w) - 1).cast("int"))
            .withColumn("n", F.count(F.lit(1)).over(Window.partitionBy(*keys)).cast("int")))


def series_lengths(series: DataFrame, min_len: int = 60) -> DataFrame:
    """Days per series after gap filling and whether it is long enough to forecast."""
    return (series.groupBy("route").agg(F.count(F.lit(1)).alias("n_days"))
            .withColumn("eligible", F.col("n_days") >= min_len))


def eligible_series(series: DataFrame, min_len: int = 60, routes: list[str] | None = None) -> DataFrame:
    """Rows of series with at least ``min_len`` days, optionally only some routes."""
    if routes is not None:
        series = series.filter(F.col("route").isin(list(routes)))
    long_enough = series_lengths(series, min_len).filter("eligible").select("route")
    return series.join(long_enough, "route", "left_semi")
