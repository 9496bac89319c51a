from fareline.plans import bookings as B
from tests.oracle import assert_matches


def test_ingest_matches_sql(spark, sf001):
    assert_matches(B.ingest_bookings(spark, sf001), sf001, B.INGESTED_BOOKINGS_SQL)


def test_rejects_and_counts(spark, sf001):
    assert_matches(B.booking_rejects(spark, sf001), sf001, B.BOOKING_REJECTS_SQL)
    assert_matches(B.cleaning_counts(spark, sf001), sf001, B.CLEANING_COUNTS_SQL)


def test_rejects_and_kept_partition_rows(spark, odd):
    kept = {r.row_id for r in B.cleaned_bookings(spark, odd).select("row_id").collect()}
    dropped = {r.row_id for r in B.booking_rejects(spark, odd).collect()}
    every = {r.row_id for r in B.raw_bookings(spark, odd).select("row_id").collect()}
    assert not kept & dropped
    assert kept | dropped == every


def test_reports(spark, sf001):
    assert_matches(B.list_routes(spark, sf001), sf001, B.ROUTE_BOOKING_COUNTS_SQL)
    assert_matches(B.last_bookings(spark, sf001), sf001, B.LAST_BOOKINGS_SQL)
    assert_matches(B.describe_prices(spark, sf001), sf001, B.PRICE_DESCRIPTION_SQL)
    assert_matches(B.segment_price_profile(spark, sf001), sf001, B.SEGMENT_PRICE_PROFILE_SQL)
    assert_matches(B.price_shift(spark, sf001), sf001, B.PRICE_SHIFT_SQL)
    assert_matches(B.price_histogram(spark, sf001), sf001, B.PRICE_HISTOGRAM_SQL)
