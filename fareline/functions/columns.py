"""Scalar column expressions: parsing, lead time, calendar, bands and seasons.

All are built-in Spark expressions, so they stay inside whole-stage code
generation.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number with an optional sign: "12", "-3.5", ".5", "7.".
PLAIN_DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"
# The same with an optional exponent, as price lists allow: "1e3", "2.5E-1".
DECIMAL_WITH_EXPONENT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"

MICROS_PER_DAY = 86_400_000_000

# Lead-time categories of the feature table: upper bound in days and name.
BOOKING_CATEGORIES = [
    (7, "last_minute"),
    (14, "short_advance"),
    (30, "medium_advance"),
    (60, "long_advance"),
]
LONGEST_CATEGORY = "very_long_advance"
CATEGORY_ORDER = ["last_minute", "short_advance", "medium_advance", "long_advance",
                  "very_long_advance"]

# Metric segments by booking window: inclusive day range and label.
WINDOW_BANDS = [
    (0, 7, "Last Minute (0-7d)"),
    (8, 14, "Short Advance (8-14d)"),
    (15, 30, "Medium Advance (15-30d)"),
    (31, 60, "Long Advance (31-60d)"),
    (61, 9999, "Very Long (60d+)"),
]

# Seasons by departure month.
HIGH_SEASON_MONTHS = (1, 2, 7, 8, 11, 12)
SHOULDER_SEASON_MONTHS = (3, 6, 9, 10)
LOW_SEASON_MONTHS = (4, 5)
SEASON_LABELS = {
    "high": "High Season (Jan-Feb, Jul-Aug, Nov-Dec)",
    "shoulder": "Shoulder Season",
    "low": "Low Season (Apr-May)",
}


def trim_blanks(c: Column) -> Column:
    """Strip leading and trailing whitespace of any kind."""
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def parse_plain_decimal(c: Column) -> Column:
    """Text to double when it is a plain decimal after trimming, else null."""
    t = trim_blanks(c)
    return F.when(t.rlike(PLAIN_DECIMAL), t.try_cast("double"))


def null_if_nan(c: Column) -> Column:
    return F.nanvl(c, F.lit(None).cast("double"))


def lead_days(issue: Column, departure: Column) -> Column:
    """Whole days from issue to departure, floored (10:00 to 00:00 the same day is -1)."""
    diff = F.timestamp_diff("MICROSECOND", issue.cast("timestamp_ntz"),
                            departure.cast("timestamp_ntz"))
    return F.floor(diff / F.lit(float(MICROS_PER_DAY))).cast("int")


def booking_category(window: Column) -> Column:
    expr = F.when(window.isNull(), F.lit(None).cast("string"))
    for upper, name in BOOKING_CATEGORIES:
        expr = expr.when(window <= upper, name)
    return expr.otherwise(LONGEST_CATEGORY)


def category_ordinal(category: Column) -> Column:
    """Lead-time category to 0..4 in lead-time order; anything else is -1."""
    mapping = F.create_map(*[x for i, name in enumerate(CATEGORY_ORDER)
                             for x in (F.lit(name), F.lit(i))])
    return F.coalesce(F.try_element_at(mapping, category), F.lit(-1))


def window_band(window: Column) -> Column:
    """Metric segment of a booking window; null when unknown or beyond 9,999 days."""
    expr = F.when(window.isNull(), F.lit(None).cast("string"))
    for lo, hi, label in WINDOW_BANDS:
        expr = expr.when(window.between(lo, hi), label)
    return expr


def season_key(month: Column) -> Column:
    return (F.when(month.isin(*HIGH_SEASON_MONTHS), "high")
            .when(month.isin(*SHOULDER_SEASON_MONTHS), "shoulder")
            .when(month.isin(*LOW_SEASON_MONTHS), "low"))


def season_label(month: Column) -> Column:
    return (F.when(month.isin(*HIGH_SEASON_MONTHS), SEASON_LABELS["high"])
            .when(month.isin(*SHOULDER_SEASON_MONTHS), SEASON_LABELS["shoulder"])
            .when(month.isin(*LOW_SEASON_MONTHS), SEASON_LABELS["low"]))


def is_high_season(month: Column) -> Column:
    return F.when(month.isin(*HIGH_SEASON_MONTHS), 1).otherwise(0)


def weekday_monday0(ts: Column) -> Column:
    """Day of week with Monday = 0 (``dayofweek`` would give Monday = 2)."""
    return F.weekday(ts)


def is_weekend(ts: Column) -> Column:
    return F.when(F.weekday(ts).isin(5, 6), 1).otherwise(0)


def cyclical(x: Column, period: int) -> tuple[Column, Column]:
    angle = F.lit(2.0 * math.pi) * x / F.lit(float(period))
    return F.sin(angle), F.cos(angle)


def log_window(window: Column) -> Column:
    return F.log1p(F.greatest(window, F.lit(0)).cast("double"))


def share_of(count: str | Column, percent: int) -> Column:
    """The whole part of `percent` hundredths of a count, in whole numbers, so that 70 of 90 are 63."""
    count = F.col(count) if isinstance(count, str) else count
    return F.floor(count * percent / 100)
