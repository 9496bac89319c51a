import datetime as dt
import itertools

import numpy as np
import pytest

from fareline.functions import sarima
from fareline.operators.orders import choose_orders
from fareline.session import checkpoint_root


def _series(spark, values_by_route):
    start = dt.date(2023, 1, 1)
    rows = [(route, start + dt.timedelta(days=i), float(v))
            for route, values in values_by_route.items() for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "route string, day date, price double")


def _weekly(n=400, seed=0):
    rng = np.random.default_rng(seed)
    t = np.arange(n)
    return 100 + 0.2 * t + 10 * np.sin(2 * np.pi * t / 7) + rng.normal(0, 1, n)


def _chosen(spark, *prices, m=7):
    checkpoint_root(spark)
    rows = spark.createDataFrame([(i, [float(v) for v in y], m) for i, y in enumerate(prices)], "id int, prices array<double>, m int")
    return choose_orders(rows).orderBy("id").collect()


def _aic(y, row, p, q, sp, sq, constant):
    """AIC of one candidate by a plain regression on its own columns."""
    w = sarima.difference(np.asarray(y), row.d, row.seasonal_d, row.m)
    x, target = sarima.regressors(w, sarima.innovations(w, row.m), row.m)
    columns = [0] * constant + [*range(1, 1 + p)] + [*range(6, 6 + sp)] + [*range(8, 8 + q)] + [*range(13, 13 + sq)]
    left = target - x[:, columns] @ np.linalg.lstsq(x[:, columns], target, rcond=None)[0]
    return len(target) * np.log(left @ left / len(target)) + 2 * (len(columns) + 1)


def test_weekly_series_gets_seasonal_terms_and_forecasts_the_cycle(spark):
    y = _weekly()
    fit, = _chosen(spark, y[:370])
    assert fit.seasonal_d == 1 or fit.seasonal_p + fit.seasonal_q > 0
    t = np.arange(370, 400)
    truth = 100 + 0.2 * t + 10 * np.sin(2 * np.pi * t / 7)
    assert np.abs(sarima.forecast(y[:370], 7, fit.d, fit.seasonal_d, fit.coefficients, 30) - truth).mean() < 2.0


def test_random_walk_is_differenced_once(spark):
    fit, = _chosen(spark, np.cumsum(np.random.default_rng(3).normal(0, 1, 300)) + 50)
    assert fit.d == 1


def test_no_neighbour_of_the_chosen_order_is_better(spark):
    series = [_weekly(300, seed=4), np.random.default_rng(5).normal(50, 3, 250), np.cumsum(np.random.default_rng(6).normal(0, 1, 220)) + 90]
    for y, fit in zip(series, _chosen(spark, *series)):
        order = (fit.p, fit.q, fit.seasonal_p, fit.seasonal_q)
        assert _aic(y, fit, *order, fit.constant) == pytest.approx(fit.aic)
        summary = sarima.summarise(y, 7)
        for i, step in itertools.product(range(4), (1, -1)):
            near = [k + step * (i == j) for j, k in enumerate(order)]
            if all(0 <= k <= most for k, most in zip(near, (5, 5, 2, 2))):
                other = sarima.fit_candidate(summary["factor"], summary["rows"], 7, *near, fit.constant)
                assert other is None or _aic(y, fit, *near, fit.constant) >= fit.aic - 1e-9


def test_short_periods_and_prices_that_do_not_vary(spark):
    # With period 2 the seasonal lags 2 and 4 are ordinary ones too.
    rng = np.random.default_rng(8)
    y = 40 + 5 * (np.arange(200) % 2) + rng.normal(0, 0.5, 200)
    fit, = _chosen(spark, y, m=2)
    ahead = sarima.forecast(y, 2, fit.d, fit.seasonal_d, fit.coefficients, 6)
    assert np.abs(ahead - (40 + 5 * (np.arange(200, 206) % 2))).max() < 2
    flat, empty = _chosen(spark, np.full(200, 7.0), [])
    assert (flat.status, empty.status, empty.aic, empty.n_models) == ("ok", "too_short", None, 0)
    assert sarima.forecast(np.full(200, 7.0), 2, flat.d, flat.seasonal_d, flat.coefficients, 3) == pytest.approx([7.0] * 3)


def test_integration_undoes_the_differences():
    y = np.arange(50, dtype=float) ** 1.5
    # Seasonal differences of zero repeat the last season.
    assert sarima.undo_differences(y, np.zeros(7), 0, 1, 7) == pytest.approx(y[-7:])
    # One regular difference with a constant step continues the line.
    assert sarima.undo_differences(y, np.full(3, 2.0), 1, 0, 7) == pytest.approx(y[-1] + 2.0 * np.arange(1, 4))
    for d, sd in itertools.product(range(3), range(2)):
        known = len(sarima.difference(y[:40], d, sd, 7))
        assert sarima.undo_differences(y[:40], sarima.difference(y, d, sd, 7)[known:], d, sd, 7) == pytest.approx(y[40:])


def test_stationarity_check():
    assert sarima.is_stationary({1: 0.5})
    assert not sarima.is_stationary({1: 1.2})
    assert not sarima.is_stationary({1: 0.5, 2: 0.6})
