import datetime as dt
import os

from pyspark.sql import functions as F

from fareline.plans.series import daily_price_series
from fareline.session import new_work_dir
from fareline.sources.tables import read_table
from fareline.streaming import actuals, prices
from tests.oracle import assert_matches


def rows_of(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_reported_fares_against_sql(spark, sf001, odd):
    assert_matches(actuals.watch_actuals(spark, sf001), sf001, actuals.WATCHED_ACTUALS_SQL)
    assert_matches(actuals.watch_actuals(spark, odd), odd, actuals.WATCHED_ACTUALS_SQL)


def test_alerts_are_not_repeated_and_later_runs_change_nothing(spark, sf0001):
    folder, root = new_work_dir(spark, "test-data"), new_work_dir(spark, "test-watch")
    day = lambda n: dt.datetime(2024, 1, n, tzinfo=dt.timezone.utc)
    departure = dt.date(2024, 2, 1)

    def add_run(name, n, price):  # made-up runs, forecasts and reports
        event = (n, name, day(n), "SUCCESS", day(n), day(n), None, None, None, None, None)
        spark.createDataFrame([event], read_table(spark, sf0001, "run_log").schema).write.mode("append").parquet(f"{folder}/run_log.parquet")
        forecast = (n, name, day(n), "A-B", departure, "ARIMA", price, price - 5, price + 5, 1)
        spark.createDataFrame([forecast], read_table(spark, sf0001, "forecast_rows").schema).write.mode("append").parquet(f"{folder}/forecast_rows.parquet")

    def report(row, n, price):
        columns = "feed_row long, received_at timestamp, route string, departure_date date, actual_price double"
        spark.createDataFrame([(row, day(n), "A-B", departure, price)], columns).write.mode("append").parquet(f"{folder}/actuals_feed.parquet")

    add_run("first", 2, 100.0)
    report(1, 1, 100.0)
    report(2, 2, 106.0)
    report(3, 9, float("nan"))
    seen = {r.feed_row: (r.run_id, r.verdict) for r in actuals.watch_actuals(spark, folder, root).collect()}
    assert seen == {2: ("first", "above")}
    add_run("a tie", 5, 80.0)
    add_run("second", 5, 200.0)
    report(4, 4, 95.0)
    report(5, 6, 106.0)
    for _ in range(2):
        seen = {r.feed_row: (r.run_id, r.verdict) for r in actuals.watch_actuals(spark, folder, root).collect()}
        assert seen == {2: ("first", "above"), 4: ("first", "inside"), 5: ("second", "below")}
        assert sorted(r.feed_row for r in spark.read.parquet(f"{root}/alerts").collect()) == [2, 5]


def test_price_changes_against_sql(spark, sf0001, odd):
    assert_matches(prices.update_daily_prices(spark, sf0001), sf0001, prices.PRICE_CHANGES_SQL)
    assert_matches(prices.update_daily_prices(spark, odd), odd, prices.PRICE_CHANGES_SQL)


def test_extracts_may_come_in_any_order_in_parts_and_twice(spark, sf0001):
    folder, root = new_work_dir(spark, "test-data"), new_work_dir(spark, "test-prices")
    bookings = read_table(spark, sf0001, "bookings")
    halves = F.col("row_id") % 2 == 0
    late = F.col("source_file") < "extract_2022"
    for part in (bookings.filter(~late), bookings.filter(late & halves), bookings.filter(late)):
        part.coalesce(1).write.mode("append").parquet(f"{folder}/bookings.parquet")
        found = prices.update_daily_prices(spark, folder, root)
    assert rows_of(found) == rows_of(prices.update_daily_prices(spark, sf0001))
    series = daily_price_series(spark, sf0001).filter("NOT filled").select("route", "day", "price", "n_bookings")
    assert rows_of(prices.daily_prices(spark, root)) == rows_of(series)
    batches = len([name for name in os.listdir(f"{root}/changes") if name.startswith("batch=")])
    assert batches == 3 and rows_of(prices.update_daily_prices(spark, folder, root)) == rows_of(found)
    assert len([name for name in os.listdir(f"{root}/changes") if name.startswith("batch=")]) == 3


def test_running_medians_do_not_repeat_prices_for_later_extracts(spark):
    # Made-up prices of one day: null routes count only for the series of all routes, extracts without a name for none.
    day = dt.date(2024, 1, 1)
    rows = [("b", "A-B", 4.0), ("b", "A-B", 4.0), ("a", "A-B", 1.0), ("c", "A-B", 9.0), ("c", None, 10.0), (None, "A-B", 99.0)]
    found = prices.price_changes(spark.createDataFrame([(s, r, day, p) for s, r, p in rows], "source_file string, route string, day date, price double"))
    assert rows_of(found) == [
        ("A-B", day, "a", 1, 1, None, 1.0), ("A-B", day, "b", 2, 3, 1.0, 4.0), ("A-B", day, "c", 1, 4, 4.0, 4.0),
        ("ALL", day, "a", 1, 1, None, 1.0), ("ALL", day, "b", 2, 3, 1.0, 4.0), ("ALL", day, "c", 2, 5, 4.0, 4.0)]
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert "Join" not in plan and plan.count("Generate") == 1
