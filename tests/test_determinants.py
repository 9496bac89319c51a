import numpy as np
import pytest

from fareline.operators.determinants import price_determinants

FACTORS = ("route", "cabin", "month")


def _share(rows, factors):
    """R-squared of a least-squares fit with a column for each level."""
    price = np.array([row[3] for row in rows])
    columns = [np.ones(len(rows))]
    for f in factors:
        columns += [np.array([row[f] == level for row in rows], float) for level in {row[f] for row in rows}]
    design = np.stack(columns, 1)
    error = price - design @ np.linalg.lstsq(design, price, rcond=None)[0]
    return 1 - error @ error / np.sum((price - price.mean()) ** 2)


def test_shares_match_least_squares(spark):
    rng = np.random.default_rng(5)
    rows = []
    for _ in range(400):
        route, cabin = rng.choice(["A-B", "a-b", "A-B ", "C-D"]), rng.choice(["Y", "J", "null"])
        month = int(rng.integers(1, 5)) if route != "C-D" else 9  # a month that only one route has
        rows.append((str(route) if rng.random() > 0.1 else None, str(cabin), month, float(len(cabin) * 10 + month + rng.normal())))
    rows.append((None, None, 1, 50.0))
    got = {r.factor: r for r in price_determinants(spark.createDataFrame(rows, "route string, cabin string, month int, price double"),
                                                   "price", FACTORS).collect()}
    for i, factor in enumerate(FACTORS):
        assert got[factor].n_levels == len({row[i] for row in rows})
        assert got[factor].r2_alone == pytest.approx(_share(rows, [i]), abs=1e-9)
        assert got[factor].r2_all == pytest.approx(_share(rows, [0, 1, 2]), abs=1e-9)
        assert got[factor].r2_added == pytest.approx(_share(rows, [0, 1, 2]) - _share(rows, {0, 1, 2} - {i}), abs=1e-9)


def test_equal_prices_and_no_rows_explain_nothing(spark):
    schema = "route string, cabin string, month int, price double"
    for rows in ([("A-B", "Y", 1, 5.0), ("C-D", "J", 2, 5.0)], []):
        got = price_determinants(spark.createDataFrame(rows, schema), "price", FACTORS).collect()
        assert [(r.n_levels, r.r2_alone, r.r2_added, r.r2_all) for r in got] == [(len(rows), None, None, None)] * 3
