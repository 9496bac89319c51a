import datetime as dt
import math

import numpy as np
import pytest

from fareline.functions import stats
from fareline.operators import diagnostics as D


def _series(spark, values_by_route):
    start = dt.date(2023, 1, 1)
    rows = [(route, start + dt.timedelta(days=i), float(v))
            for route, values in values_by_route.items() for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "route string, day date, price double")


@pytest.fixture(scope="module")
def sample(spark):
    rng = np.random.default_rng(7)
    walk = 100 + np.cumsum(rng.normal(size=300))
    noise = 50 + rng.normal(size=200) + 3 * np.sin(np.arange(200) * 2 * math.pi / 7)
    values = {"WALK": walk, "NOISE": noise, "FLAT": np.full(40, 9.5), "SHORT": np.arange(10.0)}
    return values, _series(spark, values)


def _acf(x, k):
    e = x - x.mean()
    return float(e[k:] @ e[:len(e) - k] / (e @ e))


def test_autocorrelation_matches_brute_force(sample):
    values, df = sample
    got = {(r.route, r.lag): (r.acf, r.band) for r in D.autocorrelation(df, 60).collect()}
    for route in ("WALK", "NOISE", "SHORT"):
        x = values[route]
        n = len(x)
        for k in range(1, min(60, n - 1) + 1):
            acf = _acf(x, k)
            band = 1.96 * math.sqrt((1 + 2 * sum(_acf(x, j) ** 2 for j in range(1, k))) / n)
            assert got[(route, k)][0] == pytest.approx(acf, rel=1e-9, abs=1e-12)
            assert got[(route, k)][1] == pytest.approx(band, rel=1e-9)
        assert (route, min(60, n - 1) + 1) not in got
    assert all(got[("FLAT", k)][0] is None for k in range(1, 40))


def test_partial_autocorrelation_solves_yule_walker(sample):
    values, df = sample
    got = {(r.route, r.lag): r.pacf for r in D.partial_autocorrelation(df, 60).collect()}
    x = values["NOISE"]
    n = len(x)
    r = np.array([_acf(x, k) for k in range(0, 61)])
    for k in range(1, min(60, n // 2 - 1) + 1):
        toeplitz = np.array([[r[abs(i - j)] for j in range(k)] for i in range(k)])
        phi = np.linalg.solve(toeplitz, r[1:k + 1])
        assert got[("NOISE", k)] == pytest.approx(phi[-1], rel=1e-7, abs=1e-10)
    assert max(k for (route, k) in got if route == "NOISE") == 60
    assert max(k for (route, k) in got if route == "SHORT") == 4


def test_seasonal_decompose_matches_brute_force(sample):
    values, df = sample
    got = {(r.route, r.day): r for r in D.seasonal_decompose(df).collect()}
    assert not any(route == "SHORT" for route, _ in got)
    x = values["NOISE"]
    n = len(x)
    trend = np.array([x[t - 3:t + 4].mean() if 3 <= t <= n - 4 else np.nan for t in range(n)])
    det = x - trend
    phase_means = np.array([np.nanmean(det[p::7]) for p in range(7)])
    seasonal = phase_means - phase_means.mean()
    start = dt.date(2023, 1, 1)
    for t in range(n):
        row = got[("NOISE", start + dt.timedelta(days=t))]
        assert row.seasonal == pytest.approx(seasonal[t % 7], abs=1e-9)
        if np.isnan(trend[t]):
            assert row.trend is None and row.resid is None
        else:
            assert row.trend == pytest.approx(trend[t], rel=1e-12)
            assert row.resid == pytest.approx(x[t] - trend[t] - seasonal[t % 7], abs=1e-9)


def test_ljung_box_statistic_and_tail(sample):
    values, df = sample
    got = {(r.route, r.lag): (r.q_stat, r.p_value) for r in D.ljung_box(df).collect()}
    x = values["NOISE"]
    resid = x[7:] - x[:-7]
    n = len(resid)
    for h in (10, 20, min(30, n // 2 - 1)):
        q = n * (n + 2) * sum(_acf(resid, k) ** 2 / (n - k) for k in range(1, h + 1))
        assert got[("NOISE", h)][0] == pytest.approx(q, rel=1e-9)
        assert 0.0 <= got[("NOISE", h)][1] <= 1.0
    assert sorted(k for (route, k) in got if route == "NOISE") == [10, 20, 30]


def test_distribution_tails():
    assert stats.chi2_sf(3.841458820694124, 1) == pytest.approx(0.05, abs=1e-9)
    assert stats.chi2_sf(18.307038053275146, 10) == pytest.approx(0.05, abs=1e-9)
    assert stats.chi2_sf(43.77297182574219, 30) == pytest.approx(0.05, abs=1e-9)
    assert stats.t_sf(2.2281388519649385, 10) == pytest.approx(0.025, abs=1e-9)
    assert stats.t_sf(-1.959963984540054, 1e9) == pytest.approx(0.975, abs=1e-6)


def test_mackinnon_p_at_known_critical_values():
    assert stats.mackinnon_p(-2.8621) == pytest.approx(0.05, abs=2e-3)
    assert stats.mackinnon_p(-3.4304) == pytest.approx(0.01, abs=2e-3)
    assert stats.mackinnon_p(5.0) == 1.0
    assert stats.mackinnon_p(-30.0) == 0.0


def test_adf_t_statistic_is_the_level_t_value(sample):
    values, df = sample
    got = {r.route: r for r in D.adf_test(df).collect()}
    assert "FLAT" not in got
    for route in ("WALK", "NOISE"):
        x = values[route]
        lag = got[route].used_lag
        dx = np.diff(x)
        rows = range(lag, len(dx))
        design = np.array([[x[t]] + [dx[t - j] for j in range(1, lag + 1)] + [1.0] for t in rows])
        y = dx[lag:]
        beta = np.linalg.lstsq(design, y, rcond=None)[0]
        resid = y - design @ beta
        cov = resid @ resid / (len(y) - design.shape[1]) * np.linalg.inv(design.T @ design)
        assert got[route].statistic == pytest.approx(beta[0] / math.sqrt(cov[0, 0]), rel=1e-8)
        assert got[route].n_obs == len(y)
    assert not got["WALK"].stationary
    assert got["NOISE"].stationary


def test_kpss_and_verdict(sample):
    values, df = sample
    got = {r.route: r for r in D.kpss_test(df).collect()}
    assert "FLAT" not in got
    assert got["WALK"].p_value == pytest.approx(0.01)
    assert got["NOISE"].stationary
    verdicts = {r.route: r.verdict for r in
                D.stationarity_verdict(D.adf_test(df), D.kpss_test(df)).collect()}
    assert verdicts["NOISE"] == "stationary"
    assert verdicts["WALK"] == "difference"


def test_shapiro_wilk_separates_normal_from_skewed():
    rng = np.random.default_rng(3)
    w, p = stats.shapiro_wilk(rng.normal(size=400))
    assert 0.98 < w <= 1.0 and p > 0.05
    w, p = stats.shapiro_wilk(rng.exponential(size=400))
    assert w < 0.95 and p < 1e-6
    w, p = stats.shapiro_wilk(np.array([1.0, 2.0, 4.0]))
    assert 0 < w <= 1 and 0 <= p <= 1
    assert stats.shapiro_wilk(np.ones(10)) is None


def test_qq_points_positions(sample):
    values, df = sample
    got = sorted((r.i, r.theoretical, r.sample) for r in D.qq_points(df).collect() if r.route == "NOISE")
    x = values["NOISE"]
    resid = np.sort(x[7:] - x[:-7])
    n = len(resid)
    assert [g[2] for g in got] == pytest.approx(list(resid))
    assert got[0][1] == pytest.approx(stats.norm_ppf(1 - 0.5 ** (1 / n)))
    assert got[1][1] == pytest.approx(stats.norm_ppf((2 - 0.3175) / (n + 0.365)))
    assert got[-1][1] == pytest.approx(stats.norm_ppf(0.5 ** (1 / n)))


def test_normality_uses_first_residuals(sample, spark):
    values, df = sample
    got = {r.route: r for r in D.normality_test(df, limit=50).collect()}
    x = values["NOISE"]
    w, p = stats.shapiro_wilk((x[7:] - x[:-7])[:50])
    assert got["NOISE"].n == 50
    assert got["NOISE"].w == pytest.approx(w)
    assert got["NOISE"].p_value == pytest.approx(p)
