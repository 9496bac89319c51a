"""Price-list requests: price histories submitted as text.

The text is split on commas and newlines, each token is trimmed, and tokens
that are not numbers are skipped; all of it in built-in array functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fareline.functions.columns import DECIMAL_WITH_EXPONENT, PLAIN_DECIMAL, trim_blanks

SEPARATORS = r"[,\n]"

# Request defaults and accepted ranges.
DEFAULT_HORIZON = 30
DEFAULT_PERIOD = 7
DEFAULT_CONFIDENCE = 0.95
MIN_PRICES = 10
HORIZON_RANGE = (1, 90)
PERIOD_RANGE = (2, 14)
CONFIDENCE_RANGE = (0.5, 0.99)


def price_tokens(text: Column, pattern: str = DECIMAL_WITH_EXPONENT) -> Column:
    """Array of the numeric tokens of a price text, in text order."""
    tokens = F.transform(F.split(text, SEPARATORS), lambda x: trim_blanks(x))
    return F.filter(tokens, lambda x: x.rlike(pattern))


def price_array(text: Column, exponent: bool = True) -> Column:
    """Array of prices as doubles; ``exponent=False`` accepts plain decimals only."""
    pattern = DECIMAL_WITH_EXPONENT if exponent else PLAIN_DECIMAL
    return F.transform(price_tokens(text, pattern), lambda x: x.cast("double"))


def explode_price_lists(lists: DataFrame, text: str = "prices", exponent: bool = True) -> DataFrame:
    """One row per kept value: ``list_id``, ``t`` (from 0 in text order) and ``price``."""
    return lists.select("list_id", F.posexplode(price_array(F.col(text), exponent)).alias("t", "price")) \
        .select("list_id", F.col("t").cast("int"), "price")


def with_request_parameters(lists: DataFrame) -> DataFrame:
    """Parsed prices plus horizon, period and confidence with their defaults."""
    return (lists.withColumn("_prices", price_array(F.col("prices")))
            .withColumn("n_prices", F.size("_prices").cast("int"))
            .withColumn("horizon", F.coalesce(F.col("horizon"), F.lit(DEFAULT_HORIZON)).cast("int"))
            .withColumn("seasonal_m", F.coalesce(F.col("seasonal_m"), F.lit(DEFAULT_PERIOD)).cast("int"))
            .withColumn("confidence", F.coalesce(F.col("confidence"), F.lit(DEFAULT_CONFIDENCE))))


def validate_requests(lists: DataFrame) -> DataFrame:
    """Each request with its first failing check, or a null reason when valid."""
    r = with_request_parameters(lists)
    reason = (F.when(F.col("n_prices") < MIN_PRICES, "too_short")
              .when(F.exists("_prices", lambda x: x <= 0), "non_positive")
              .when(~F.col("horizon").between(*HORIZON_RANGE), "bad_horizon")
              .when(~F.col("seasonal_m").between(*PERIOD_RANGE), "bad_period")
              .when(~F.col("confidence").between(*CONFIDENCE_RANGE), "bad_confidence"))
    return r.withColumn("reason", reason).withColumn("valid", F.col("reason").isNull())
