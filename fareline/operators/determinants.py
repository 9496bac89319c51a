"""How much of the price variation each booking factor explains, by exact least squares over factor levels.

A model gives each level of its factors a number to add. Its fit depends on the bookings only through how many of them
share each pair of levels and on the sum of their prices, which partial aggregates count. The factor with the most
levels is eliminated beforehand, within each of its levels, so the matrix that is solved holds the levels of the others.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FACTORS = ("route", "booking_category", "departure_month", "departure_day_of_week", "cabin", "fare_class", "channel")
# Directions with less than this share of a level's own variation are exact repeats of others, but for rounding.
NEGLIGIBLE = 1e-10

RESULT = "factor string, n_levels long, r2_alone double, r2_added double, r2_all double"


def _explained(counts: np.ndarray, sums: np.ndarray, sizes: np.ndarray) -> float:
    """Sum of squares that the levels explain, given their counts in pairs, price sums and numbers of bookings."""
    scale = 1 / np.sqrt(sizes)
    values, vectors = np.linalg.eigh(counts * scale * scale[:, None])
    known = values > NEGLIGIBLE
    return float(np.sum((vectors[:, known].T @ (sums * scale)) ** 2 / values[known]))


def price_determinants(bookings: DataFrame, price: str = "price_per_pax", factors: tuple[str, ...] = FACTORS) -> DataFrame:
    """One row per factor: its levels, the R-squared of it alone, what it adds to the others', and that of all.

    The first of ``factors`` may have any number of levels. A null is a level of its own, and texts are compared
    exactly. The R-squared are null when all prices are equal; bookings without a price are left out.
    """
    spark = bookings.sparkSession
    main, others = factors[0], factors[1:]
    priced = bookings.filter(F.col(price).isNotNull())
    whole = priced.agg(F.avg(price).alias("mean"), (F.var_pop(price) * F.count(price)).alias("squares")).first()
    # Each level as text with its factor's place before it; no text is mistaken for a null.
    level = [F.concat(F.lit(f"{i}:"), F.coalesce(F.concat(F.lit("="), F.col(c).cast("string")), F.lit("null"))) for i, c in enumerate(others)]
    rows = priced.select(F.col(main).alias("main"), F.array(*level).alias("levels"), (F.col(price) - F.lit(whole["mean"])).alias("price"))

    per_main = rows.groupBy("main").agg(F.count("*").alias("n"), F.sum("price").alias("total"))
    main_levels = per_main.agg(F.count("*").alias("n"), F.sum(F.col("total") * F.col("total") / F.col("n")).alias("explained")).first()
    within = (rows.select("main", "price", F.explode("levels").alias("level")).groupBy("main", "level")
              .agg(F.count("*").alias("k"), F.sum("price").alias("s")).checkpoint())
    sums = within.join(per_main, within["main"].eqNullSafe(per_main["main"])).groupBy("level").agg(
        F.sum("k").alias("n"), F.sum("s").alias("s"), F.sum(F.col("k") * F.col("total") / F.col("n")).alias("s_main")).collect()
    names = sorted(row.level for row in sums)
    place = {name: i for i, name in enumerate(names)}

    def vector(column: str) -> np.ndarray:
        return np.array([row[column] for row in sorted(sums, key=lambda row: row.level)], float)

    def matrix(pairs: DataFrame) -> np.ndarray:
        filled = np.zeros((len(names), len(names)))
        for a, b, value in pairs.collect():  # one row per pair of levels
            filled[place[a], place[b]] = value
        return filled

    second = rows.select(F.explode("levels").alias("a"), "levels").select("a", F.explode("levels").alias("b"))
    counts = matrix(second.groupBy("a", "b").agg(F.count("*")))
    left, right = (within.select(F.col("main").alias(f"main_{x}"), F.col("level").alias(x), F.col("k").alias(f"k_{x}")) for x in "ab")
    sizes = per_main.select("main", F.col("n").alias("size"))
    shared = (left.join(right, F.col("main_a").eqNullSafe(F.col("main_b"))).join(sizes, F.col("main_a").eqNullSafe(F.col("main")))
              .groupBy("a", "b").agg(F.sum(F.col("k_a") * F.col("k_b") / F.col("size"))))
    by_main = matrix(shared)
    n, s, s_main = vector("n"), vector("s"), vector("s_main")
    owner = np.array([int(name.split(":", 1)[0]) for name in names], int)

    def r2(chosen: np.ndarray, with_main: bool) -> float:
        at = np.ix_(chosen, chosen)
        if with_main:
            explained = _explained((counts - by_main)[at], (s - s_main)[chosen], n[chosen]) + main_levels["explained"]
        else:
            explained = _explained(counts[at], s[chosen], n[chosen])
        return min(1.0, explained / whole["squares"])

    flat = not whole["squares"]
    every = np.ones(len(names), bool)
    r2_all = None if flat else r2(every, True)
    result = [(main, main_levels["n"], None if flat else main_levels["explained"] / whole["squares"],
               None if flat else max(0.0, r2_all - r2(every, False)), r2_all)]
    for i, factor in enumerate(others):
        own = owner == i
        result.append((factor, int(own.sum()), None if flat else r2(own, False), None if flat else max(0.0, r2_all - r2(~own, True)), r2_all))
    return spark.createDataFrame(result, RESULT)
