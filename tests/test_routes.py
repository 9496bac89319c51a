from fareline.plans import routes as P
from fareline.session import new_work_dir
from fareline.sources.forecast_responses import read_forecast_responses
from tests.oracle import assert_matches


def test_routes_and_curves_match_sql(spark, odd, sf0001):
    for folder in (odd, sf0001):
        assert_matches(P.standardise_routes(spark, folder), folder, P.STANDARDISED_ROUTES_SQL)
        assert_matches(P.booking_curve(spark, folder), folder, P.BOOKING_CURVE_SQL)


def test_spellings_and_end_points_find_the_catalogue_route(spark):
    routes = spark.createDataFrame([("AAA-BBB",), ("aaa-bbb",), ("CCC-DDD",), (None,)], "route_code string")
    rows = [("aaa-bbb", None, None), (" AAA-bbb ", None, None), ("CCC-DDD\t", "ccc ", " DDD"), (None, "CCC", None), ("new", "X", "Y"), (None, "Aaa", "bbb")]
    found = P.with_catalogue_route(spark.createDataFrame(rows, "route string, origin string, destination string").coalesce(1), routes).collect()
    assert [(r.route_code, r.matched_by) for r in sorted(found, key=lambda r: rows.index((r.route, r.origin, r.destination)))] == [
        ("aaa-bbb", "exact"), ("AAA-BBB", "respelled"), ("CCC-DDD", "endpoints"), (None, "none"), (None, "none"), ("AAA-BBB", "endpoints")]


def test_responses_are_read_and_broken_lines_set_aside(spark):
    path = new_work_dir(spark, "test-responses")
    point = '{"date": "2024-01-0%d", "predicted_price": 2.5, "lower_ci": null, "horizon_day": %d}'
    lines = ['{"run_id": "r\\n1", "route": "A\\"B", "forecasts": [{"model": "M", "points": [%s, %s]}]}' % (point % (1, 1), point % (2, 2)),
             '{"run_id": "r2", "route": "C", "forecasts": []}', '{"run_id": "r3", "route": ', "no document", '{"route": "D"}']  # made up, some broken
    spark.createDataFrame([(line,) for line in lines], "value string").write.text(path)
    points, broken = read_forecast_responses(spark, path)
    assert sorted((r.run_id, r.route, r.model, str(r.forecast_date), r.horizon_day, r.predicted_price, r.lower_ci_95, r.upper_ci_95) for r in points.collect()) == [
        ("r\n1", 'A"B', "M", "2024-01-01", 1, 2.5, None, None), ("r\n1", 'A"B', "M", "2024-01-02", 2, 2.5, None, None)]
    assert {r.value for r in broken.collect()} == {lines[2], lines[3]}
