"""Booking cleaning: schema resolution, duplicate removal, validation and features.

Every raw row gets exactly one outcome: kept, or dropped for the first rule it
breaks, in this order: duplicate, missing, bad_pax, bad_revenue,
negative_window.  Kept rows get the derived calendar, lead-time and price
columns that every series, split and report starts from.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fareline.functions import columns as C

# Accepted input headers per canonical column, in order of preference.
COLUMN_ALIASES = {
    "issue_date": ["issue_date", "Date of issue day"],
    "departure_date": ["departure_date", "Departure date"],
    "revenue": ["revenue", "Flown CPV", "Revenue", "CPV", "Fare", "Total Revenue"],
    "pax": ["pax", "Flown seg pax", "Pax", "Passengers", "Seg Pax", "PAX"],
    "route": ["route", "Route", "Flight-Flight pair"],
}
REQUIRED = ("issue_date", "departure_date", "revenue", "pax")
REASONS = ("missing", "bad_pax", "bad_revenue", "negative_window")

# Columns of the published feature table.
FEATURE_TABLE_COLUMNS = [
    "row_id", "route", "issue_date", "departure_date", "revenue", "pax", "price_per_pax",
    "booking_window", "booking_category", "departure_month", "departure_day_of_week",
    "is_high_season", "days_since_start",
]


def resolve_booking_columns(df: DataFrame) -> DataFrame:
    """Rename the first present alias of each canonical column.

    Raises ``ValueError`` naming the available columns when a required column is
    missing.  A missing route is allowed and becomes null.
    """
    present = set(df.columns)
    renames: dict[str, str] = {}
    for canonical, aliases in COLUMN_ALIASES.items():
        found = next((a for a in aliases if a in present), None)
        if found is None:
            if canonical in REQUIRED:
                raise ValueError(
                    f"booking column '{canonical}' not found (accepted: {aliases}); "
                    f"available columns: {sorted(present)}")
            continue
        renames[found] = canonical
    out = df
    for src, dst in renames.items():
        if src != dst:
            out = out.withColumnRenamed(src, dst)
    if "route" not in out.columns:
        out = out.withColumn("route", F.lit(None).cast("string"))
    if "row_id" not in out.columns:
        raise ValueError(f"booking column 'row_id' not found; available columns: {sorted(present)}")
    return out


def _as_double(df: DataFrame, name: str):
    dtype = df.schema[name].dataType
    c = F.col(name)
    if isinstance(dtype, T.StringType):
        return C.parse_plain_decimal(c)
    return C.null_if_nan(c.cast("double"))


def with_reason(bookings: DataFrame) -> DataFrame:
    """Parsed values of each row and the first value rule it breaks (null when none)."""
    out = (bookings
           .withColumn("issue_ts", F.col("issue_date").cast("timestamp_ntz"))
           .withColumn("departure_ts", F.col("departure_date").cast("timestamp_ntz"))
           .withColumn("revenue_value", _as_double(bookings, "revenue"))
           .withColumn("pax_value", _as_double(bookings, "pax"))
           .withColumn("booking_window", C.lead_days(F.col("issue_ts"), F.col("departure_ts"))))
    missing = (F.col("issue_ts").isNull() | F.col("departure_ts").isNull()
               | F.col("revenue_value").isNull() | F.col("pax_value").isNull())
    reason = (F.when(missing, "missing")
              .when(F.col("pax_value") <= 0, "bad_pax")
              .when(F.col("revenue_value") < 0, "bad_revenue")
              .when(F.col("booking_window") < 0, "negative_window"))
    return out.withColumn("reason", reason)


def classify_bookings(raw: DataFrame) -> DataFrame:
    """Every distinct booking with parsed values, its drop reason (null when kept) and its number of ``copies``.

    Grouping on every column but ``row_id`` finds the duplicates and already holds all values of the row that stays,
    the copy with the lowest ``row_id``, so the raw table is read once. The partial aggregation collapses copies
    before the shuffle: a booking with many copies cannot overload one task.
    """
    df = resolve_booking_columns(raw)
    others = [c for c in df.columns if c != "row_id"]
    return with_reason(df.groupBy(*others).agg(F.min("row_id").alias("row_id"), F.count(F.lit(1)).alias("copies")))


def with_single_row(df: DataFrame, row: DataFrame) -> DataFrame:
    """Every row of ``df`` with the columns of the one-row aggregate ``row``.

    An equi-join on a constant key with the single row broadcast: no shuffle of
    ``df`` and no cross product.
    """
    one = "__one"
    return df.withColumn(one, F.lit(1)).join(F.broadcast(row.withColumn(one, F.lit(1))), one).drop(one)


def add_features(classified: DataFrame) -> DataFrame:
    """Derived columns of the feature table, from rows of ``classify_bookings``."""
    issue = F.col("issue_date")
    dep = F.col("departure_date")
    feats = (classified
             .drop("revenue", "pax", "issue_date", "departure_date")
             .withColumnRenamed("revenue_value", "revenue")
             .withColumnRenamed("pax_value", "pax")
             .withColumnRenamed("issue_ts", "issue_date")
             .withColumnRenamed("departure_ts", "departure_date")
             .withColumn("price_per_pax", F.try_divide(F.col("revenue"), F.col("pax")))
             .withColumn("booking_category", C.booking_category(F.col("booking_window")))
             .withColumn("booking_month", F.month(issue))
             .withColumn("booking_day_of_week", C.weekday_monday0(issue))
             .withColumn("booking_quarter", F.quarter(issue))
             .withColumn("booking_year", F.year(issue))
             .withColumn("is_weekend_booking", C.is_weekend(issue))
             .withColumn("departure_month", F.month(dep))
             .withColumn("departure_day_of_week", C.weekday_monday0(dep))
             .withColumn("departure_year", F.year(dep))
             .withColumn("is_weekend_departure", C.is_weekend(dep))
             .withColumn("is_high_season", C.is_high_season(F.month(dep)))
             .withColumn("booking_window_log", C.log_window(F.col("booking_window"))))
    for name, source, period in (("booking_month", "booking_month", 12),
                                 ("booking_day_of_week", "booking_day_of_week", 7),
                                 ("departure_month", "departure_month", 12),
                                 ("departure_day_of_week", "departure_day_of_week", 7)):
        s, c = C.cyclical(F.col(source), period)
        feats = feats.withColumn(f"{name}_sin", s).withColumn(f"{name}_cos", c)
    return feats


def with_days_since_start(features: DataFrame, raw: DataFrame) -> DataFrame:
    """Add the days from the earliest kept issue day of ``raw`` to each row's.

    Copies share their issue day, so the earliest one needs no duplicate check: a scan of four columns gives one row,
    which a broadcast join attaches to all.
    """
    kept = with_reason(resolve_booking_columns(raw)).filter(F.col("reason").isNull())
    start = kept.agg(F.min(F.to_date("issue_ts")).alias("_start_day"))
    days = F.datediff(F.to_date("issue_date"), F.col("_start_day")).cast("int")
    return with_single_row(features, start).withColumn("days_since_start", days).drop("_start_day")


def clean_bookings(raw: DataFrame) -> DataFrame:
    """Kept bookings with the derived feature columns (pass-through columns kept), but for ``days_since_start``."""
    classified = classify_bookings(raw)
    return add_features(classified.filter(F.col("reason").isNull())).drop("reason", "copies")


def rejects(raw: DataFrame, classified: DataFrame) -> DataFrame:
    """Rows of ``raw`` that are copies of an earlier one, or whose values break a rule.

    Only row ids are compared with the raw table.
    """
    copies = raw.select("row_id").join(classified.select("row_id"), "row_id", "left_anti")
    return (classified.filter(F.col("reason").isNotNull()).select("row_id", "reason")
            .unionByName(copies.withColumn("reason", F.lit("duplicate"))))


def cleaning_counts(classified: DataFrame) -> DataFrame:
    """One audit row: rows read, dropped per rule, kept and distinct kept routes."""
    aggs = [F.coalesce(F.sum("copies"), F.lit(0)).alias("n_read"),
            F.coalesce(F.sum(F.col("copies") - 1), F.lit(0)).alias("n_duplicate")]
    aggs += [F.count_if(F.col("reason") == r).alias(f"n_{r}") for r in REASONS]
    aggs.append(F.count_if(F.col("reason").isNull()).alias("n_kept"))
    aggs.append(F.count_distinct(F.when(F.col("reason").isNull(), F.col("route"))).alias("n_routes"))
    return classified.agg(*aggs)


def profile_table(df: DataFrame, ignore_for_duplicates: tuple[str, ...] = ("row_id",)) -> DataFrame:
    """Per column: type, row count, null count and share, plus the repeated-row count.

    NaN is a value here, not a null.  Repeated rows are rows minus distinct rows
    over every column except ``ignore_for_duplicates``; copies collapse in the
    partial aggregation.
    """
    names = df.columns
    counts = df.agg(F.count(F.lit(1)).alias("__n"),
                    *[F.count_if(F.col(c).isNull()).alias(f"__null_{i}") for i, c in enumerate(names)])
    keys = [c for c in names if c not in ignore_for_duplicates]
    distinct = df.groupBy(*keys).count().agg(F.count(F.lit(1)).alias("__distinct"))
    stack = ", ".join(f"'{c.replace(chr(39), chr(39) * 2)}', '{df.schema[c].dataType.simpleString()}', `__null_{i}`"
                      for i, c in enumerate(names))
    long = with_single_row(counts, distinct).selectExpr(
        "__n", "__distinct", f"stack({len(names)}, {stack}) as (column_name, data_type, n_null)")
    return long.select(
        "column_name", "data_type",
        F.col("__n").alias("n_rows"),
        F.col("n_null").cast("bigint").alias("n_null"),
        F.try_divide(F.col("n_null") * F.lit(100.0), F.col("__n")).alias("null_pct"),
        (F.col("__n") - F.col("__distinct")).alias("n_duplicate_rows"))
