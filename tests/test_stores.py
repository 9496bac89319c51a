import datetime as dt

from pyspark.sql import functions as F

from fareline.operators import store
from fareline.plans import reports as R
from fareline.plans import stores as P
from fareline.session import new_work_dir
from tests.oracle import assert_matches


def test_merges_and_runs(spark, sf001):
    assert_matches(P.upsert_forecasts(spark, sf001), sf001, P.MERGED_FORECASTS_SQL)
    assert_matches(P.upsert_metrics(spark, sf001), sf001, P.MERGED_METRICS_SQL)
    assert_matches(P.load_actuals(spark, sf001), sf001, P.FIRST_ACTUALS_SQL)
    assert_matches(P.run_status(spark, sf001), sf001, P.RUN_STATUS_SQL)
    assert_matches(P.latest_successful_run(spark, sf001), sf001, P.LATEST_SUCCESSFUL_RUN_SQL)
    assert_matches(P.recent_runs(spark, sf001), sf001, P.RECENT_RUNS_SQL)
    assert_matches(P.export_forecast_csv(spark, sf001), sf001, P.EXPORTED_FORECASTS_SQL)


def test_first_write_wins_and_replay(spark):
    rows = [(0, dt.datetime(2024, 1, 1), "A-B", dt.date(2024, 2, 1), 10.0, None, None),
            (1, dt.datetime(2024, 1, 2), "A-B", dt.date(2024, 2, 1), 20.0, None, None),
            (2, dt.datetime(2024, 1, 3), "A-B", dt.date(2024, 2, 2), float("nan"), None, None)]
    schema = ("feed_row long, received_at timestamp, route string, departure_date date, actual_price double, "
              "booking_window int, departure_month int")
    first = spark.createDataFrame(rows, schema)
    path = new_work_dir(spark, "test-actuals")
    store.insert_new_actuals(spark, path, first)
    later = spark.createDataFrame([(3, dt.datetime(2024, 1, 4), "A-B", dt.date(2024, 2, 1), 30.0, None, None)],
                                  schema)
    store.insert_new_actuals(spark, path, later)
    store.insert_new_actuals(spark, path, later)
    got = store.read_actuals_store(spark, path).collect()
    assert [(r.departure_date, r.actual_price) for r in got] == [(dt.date(2024, 2, 1), 10.0)]


def test_actuals_and_backfills_share_one_store(spark, sf0001):
    path = new_work_dir(spark, "test-actuals")
    n_actuals = P.load_actuals(spark, sf0001, path).count()
    appended = P.backfill_actuals(spark, sf0001, path)
    n_lists = appended.count()
    assert n_lists > 0
    both = P.load_actuals(spark, sf0001, path)
    assert P.backfill_actuals(spark, sf0001, path).count() == 0
    assert both.count() == store.read_actuals_store(spark, path).count() == n_actuals + n_lists
    assert both.select(*store.ACTUALS_KEY).distinct().count() == n_actuals + n_lists
    # No list lies over days that the route has actuals for.
    spans = appended.groupBy("list_id", "route").agg(F.min("departure_date").alias("lo"), F.max("departure_date").alias("hi"))
    stored = P.load_actuals(spark, sf0001).select("route", "departure_date")
    assert spans.join(stored, "route").filter("departure_date BETWEEN lo AND hi").count() == 0


def test_reports(spark, sf001):
    for job, sql in [
        (R.latest_forecast, R.LATEST_FORECAST_SQL), (R.latest_metrics, R.LATEST_METRICS_SQL),
        (R.best_model, R.BEST_MODEL_SQL), (R.actuals_between, R.ACTUALS_BETWEEN_SQL),
        (R.forecast_summary, R.FORECAST_SUMMARY_SQL), (R.forecast_dispersion, R.FORECAST_DISPERSION_SQL),
        (R.model_spread, R.MODEL_SPREAD_SQL), (R.recommended_fare, R.RECOMMENDED_FARE_SQL),
        (R.forecast_kpis, R.FORECAST_KPIS_SQL), (R.pivot_forecasts, R.PIVOT_FORECASTS_SQL),
        (R.pivot_metrics, R.PIVOT_METRICS_SQL), (R.unpivot_metrics, R.UNPIVOT_METRICS_SQL),
        (R.rolling_volatility, R.ROLLING_VOLATILITY_SQL),
        (R.forecast_box_summary, R.FORECAST_BOX_SUMMARY_SQL),
        (R.reliability_tier, R.RELIABILITY_TIER_SQL), (R.reliability_alerts, R.RELIABILITY_ALERTS_SQL),
        (R.reliability_matrix, R.RELIABILITY_MATRIX_SQL), (R.gain_over_baseline, R.GAIN_OVER_BASELINE_SQL),
        (R.rank_models, R.RANK_MODELS_SQL), (R.model_scorecard, R.MODEL_SCORECARD_SQL),
        (R.band_price_stats, R.BAND_PRICE_STATS_SQL), (R.combine_hybrid, R.COMBINE_HYBRID_SQL),
    ]:
        assert_matches(job(spark, sf001), sf001, sql)


def test_package_forecasts_nests_points(spark, sf001):
    packed = R.package_forecasts(spark, sf001).collect()
    flat = R.latest_forecast(spark, sf001).filter(F.col("predicted_price").isNotNull()).count()
    assert sum(len(r.points) for r in packed) == flat
    for r in packed:
        dates = [p.date for p in r.points]
        assert dates == sorted(dates)
        assert r.min_price == min(p.price for p in r.points)
