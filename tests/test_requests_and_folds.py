import datetime as dt
import math
import statistics

import pytest

from fareline.functions import stats
from fareline.plans import crossval as C
from fareline.plans import price_lists as P
from fareline.session import checkpoint_root, new_work_dir
from fareline.sources import price_lists as S
from tests.oracle import assert_matches


def test_price_lists_match_sql(spark, sf001):
    assert_matches(P.parse_price_lists(spark, sf001), sf001, P.PARSE_PRICE_LISTS_SQL)
    assert_matches(P.validate_price_lists(spark, sf001), sf001, P.VALIDATE_PRICE_LISTS_SQL)


def test_price_lists_on_odd_rows_match_sql(spark, odd):
    assert_matches(P.parse_price_lists(spark, odd), odd, P.PARSE_PRICE_LISTS_SQL)
    assert_matches(P.validate_price_lists(spark, odd), odd, P.VALIDATE_PRICE_LISTS_SQL)


def test_request_forecast_brute_force(spark):
    # Requests are made up for the test: junk tokens, a short list and a list shorter than its period.
    text = "10, 11,12\n13 ,abc, 14,15,16,17,18,19, 1e1, ,20"
    rows = [(1, text, 5, 7, 0.9, dt.date(2024, 1, 1)),
            (2, "5,6,7,8,9,10,11,12,13,14", None, 12, None, None),
            (3, "1,2,3", None, None, None, None)]
    df = spark.createDataFrame(rows, "list_id long, prices string, horizon int, seasonal_m int, "
                                     "confidence double, start_date date")
    got = {(r.list_id, r.step): r for r in P.seasonal_naive_requests(S.validate_requests(df)).collect()}
    y = [10, 11, 12, 13, 14, 15, 16, 17, 18, 19, 10, 20]
    sigma = 0.3 * statistics.stdev(y)
    z = stats.norm_ppf(0.95)
    for i in range(1, 6):
        r = got[(1, i)]
        assert r.price == y[len(y) - 7 + (i - 1) % 7]
        assert r.lower == pytest.approx(r.price - z * sigma)
        assert r.date == dt.date(2024, 1, 1) + dt.timedelta(days=len(y) - 1 + i)
    assert (1, 6) not in got
    assert got[(2, 1)].price == 14 and got[(2, 30)].price == 14 and got[(2, 1)].date is None
    assert not any(k[0] == 3 for k in got)
    assert math.isclose(got[(2, 1)].upper - got[(2, 1)].price,
                        stats.norm_ppf(0.975) * 0.3 * statistics.stdev(range(5, 15)))


def test_folds_match_sql(spark, sf001):
    assert_matches(C.walk_forward_folds(spark, sf001), sf001, C.WALK_FORWARD_FOLDS_SQL)
    assert_matches(C.cross_validate_naive(spark, sf001), sf001, C.CROSS_VALIDATE_NAIVE_SQL)
    assert_matches(C.cv_summary(spark, sf001), sf001, C.CV_SUMMARY_SQL)


def test_invalid_requests_are_set_aside(spark, sf001):
    checkpoint_root(spark)
    path = new_work_dir(spark, "test-rejected")
    checked = P.validate_price_lists(spark, sf001, path)
    rejected = {(r.list_id, r.reason) for r in spark.read.parquet(path).collect()}
    assert rejected == {(r.list_id, r.reason) for r in checked.filter("NOT valid").collect()} and len(rejected) > 0
