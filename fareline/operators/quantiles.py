"""Exact quantiles of large groups, without a task that holds a group's distinct values."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Brackets per unit of the logarithm: each spans about a two-hundredth of its values' size.
FINENESS = 200


def _bracket(value: Column) -> Column:
    """A whole number that never falls as the value rises."""
    return F.signum(value) * F.floor(F.log1p(F.abs(value)) * FINENESS)


def exact_quantiles(df: DataFrame, value: str, shares: dict[str, float], key: str) -> DataFrame:
    """`key` and, for each name in `shares`, the quantile of `value` at that share, linear between neighbours.

    Equal values are counted before anything else. Counts per bracket then tell in which brackets the wanted ranks lie,
    and only the values of those are put in order. Nulls are left out, and so are groups without a value.
    """
    counts = df.filter(F.col(value).isNotNull()).groupBy(F.col(key).alias("_key"), F.col(value).alias("_value")).agg(F.count("*").alias("_n"))
    counts = counts.withColumn("_bracket", _bracket(F.col("_value"))).checkpoint()  # read twice

    def before(window):
        return F.coalesce(F.sum("_n").over(window.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))

    group = Window.partitionBy("_key")
    brackets = counts.groupBy("_key", "_bracket").agg(F.sum("_n").alias("_n")).select(
        "_key", "_bracket", "_n", before(group.orderBy("_bracket")).alias("_first"), F.sum("_n").over(group).alias("_total"))
    places = {name: share * (F.col("_total") - 1) for name, share in shares.items()}

    def holds(rank: Column) -> Column:
        return (rank >= F.col("_first")) & (rank < F.col("_first") + F.col("_n"))

    wanted = F.lit(False)
    for place in places.values():
        wanted = wanted | holds(F.floor(place)) | holds(F.ceil(place))
    near = counts.join(brackets.filter(wanted).select(F.col("_key").alias("_k"), F.col("_bracket").alias("_b"), "_total", F.col("_first").alias("_below")),
                       F.col("_key").eqNullSafe(F.col("_k")) & (F.col("_bracket") == F.col("_b")))
    ranked = near.withColumn("_first", F.col("_below") + before(Window.partitionBy("_key", "_bracket").orderBy("_value")))

    def quantile(place: Column) -> Column:
        low, high = (F.max(F.when(holds(rank), F.col("_value"))) for rank in (F.floor(place), F.ceil(place)))
        return low + (high - low) * F.max(place - F.floor(place))

    return ranked.groupBy(F.col("_key").alias(key)).agg(*[quantile(place).alias(name) for name, place in places.items()])
