import datetime as dt
import math

import numpy as np
import pytest

from fareline.functions import stats
from fareline.operators import evaluation as E
from fareline.plans import evaluation as P
from tests.oracle import assert_matches


def test_matching_and_metrics_match_sql(spark, sf001):
    for job, sql in [(P.match_actuals, P.MATCH_ACTUALS_SQL), (P.error_metrics, P.ERROR_METRICS_SQL),
                     (P.segmented_metrics, P.SEGMENTED_METRICS_SQL),
                     (P.align_predictions, P.ALIGN_PREDICTIONS_SQL),
                     (P.cumulative_error, P.CUMULATIVE_ERROR_SQL),
                     (P.nearest_forecast_error, P.NEAREST_FORECAST_ERROR_SQL),
                     (P.interval_calibration, P.INTERVAL_CALIBRATION_SQL),
                     (P.enrich_actuals, P.ENRICH_ACTUALS_SQL)]:
        assert_matches(job(spark, sf001), sf001, sql)


def test_metrics_on_odd_rows_match_sql(spark, odd):
    assert_matches(P.error_metrics(spark, odd), odd, P.ERROR_METRICS_SQL)
    assert_matches(P.nearest_forecast_error(spark, odd), odd, P.NEAREST_FORECAST_ERROR_SQL)


def _matched(spark, rows):
    return spark.createDataFrame(rows, "run_id string, route string, departure_date date, model string, "
                                       "actual_price double, predicted_price double, booking_window int, "
                                       "error double")


def test_diebold_mariano_brute_force(spark):
    rng = np.random.default_rng(11)
    day0 = dt.date(2024, 1, 1)
    actual = 100 + rng.normal(size=40)
    preds = {"A": actual + rng.normal(scale=1.0, size=40), "B": actual + rng.normal(scale=2.0, size=40),
             "C": actual + 0.5}
    rows = []
    for m, p in preds.items():
        for i in range(40):
            if m == "B" and i < 5:
                continue  # B misses the first five days
            rows.append(("r1", "X-Y", day0 + dt.timedelta(days=i), m, float(actual[i]), float(p[i]), 3,
                         float(actual[i] - p[i])))
    got = {(r.model_a, r.model_b): r for r in E.diebold_mariano(_matched(spark, rows)).collect()}
    assert set(got) == {("A", "B"), ("A", "C"), ("B", "C")}
    for a, b in got:
        idx = [i for i in range(40) if not ((a == "B" or b == "B") and i < 5)]
        ea = np.array([actual[i] - preds[a][i] for i in idx])
        eb = np.array([actual[i] - preds[b][i] for i in idx])
        d = ea ** 2 - eb ** 2
        n = len(d)
        stat = d.mean() / math.sqrt(d.var() / n) * math.sqrt((n - 1) / n)
        assert got[(a, b)].n == n
        assert got[(a, b)].statistic == pytest.approx(stat, rel=1e-9)
        assert got[(a, b)].p_value == pytest.approx(2 * stats.t_sf(abs(stat), n - 1), rel=1e-9)


def test_metrics_edge_cases(spark):
    day = dt.date(2024, 3, 1)
    rows = [("r", "A-B", day, "M", 10.0, 10.0, 2, 0.0), ("r", "A-B", day + dt.timedelta(days=1), "M", 10.0, 10.0, 70, 0.0),
            ("r", "C-D", day, "M", 10.0, 12.0, 2, -2.0), ("r", "C-D", day + dt.timedelta(days=1), "M", 10.0, 9.0, 3, 1.0),
            ("r", "E-F", day, "M", 5.0, 4.0, None, 1.0),
            ("r", "E-F", day + dt.timedelta(days=1), "M", 6.0, None, None, None)]
    got = {r.route: r for r in E.error_metrics(_matched(spark, rows)).collect()}
    assert got["A-B"].r2 == 1.0 and got["A-B"].mae == 0.0
    assert got["C-D"].r2 == 0.0 and got["C-D"].mae == 1.5 and got["C-D"].mape == pytest.approx(15.0)
    assert got["C-D"].rmse == pytest.approx(math.sqrt(2.5))
    assert got["E-F"].n_obs == 1 and got["E-F"].mae is None
    seg = {(r.route, r.segment): r.n_obs for r in E.segmented_metrics(_matched(spark, rows)).collect()}
    assert seg[("E-F", "Overall")] == 1
    assert ("A-B", "Last Minute (0-7d)") not in seg
    assert seg[("C-D", "Last Minute (0-7d)")] == 2
    assert seg[("C-D", "Shoulder Season")] == 2
