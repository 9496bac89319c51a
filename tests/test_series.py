from fareline.plans import series as P
from tests.oracle import assert_matches


def test_daily_series(spark, sf001):
    assert_matches(P.daily_price_series(spark, sf001), sf001, P.DAILY_PRICE_SERIES_SQL)
    assert_matches(P.eligible_routes(spark, sf001), sf001, P.ELIGIBLE_ROUTES_SQL)
    assert_matches(P.horizon_dates(spark, sf001), sf001, P.HORIZON_DATES_SQL)


def test_baseline_forecasts(spark, sf001):
    assert_matches(P.seasonal_naive_forecast(spark, sf001), sf001, P.SEASONAL_NAIVE_FORECAST_SQL)
    assert_matches(P.fallback_forecast(spark, sf001), sf001, P.FALLBACK_FORECAST_SQL)
    assert_matches(P.trend_seasonal_forecast(spark, sf001), sf001, P.TREND_SEASONAL_FORECAST_SQL)
    assert_matches(P.prediction_interval(spark, sf001), sf001, P.PREDICTION_INTERVAL_SQL)


def test_windows(spark, sf001):
    assert_matches(P.rolling_price_band(spark, sf001), sf001, P.ROLLING_PRICE_BAND_SQL)
    assert_matches(P.daily_measures(spark, sf001), sf001, P.DAILY_MEASURES_SQL)
    assert_matches(P.rolling_volume(spark, sf001), sf001, P.ROLLING_VOLUME_SQL)
    assert_matches(P.route_region_prices(spark, sf001), sf001, P.ROUTE_REGION_PRICES_SQL)
