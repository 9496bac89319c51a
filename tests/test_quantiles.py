import numpy as np
import pytest

from fareline.operators.quantiles import exact_quantiles
from fareline.session import checkpoint_root


def test_quantiles_equal_those_of_sorted_values(spark):
    checkpoint_root(spark)
    rng = np.random.default_rng(4)
    groups = {"wide": np.r_[rng.lognormal(5, 2, 3000), -rng.lognormal(2, 1, 500)], "ties": np.repeat([5.0, 5.0, 7.25], 400),
              "near": 100 + rng.random(999) / 1000, "one": np.array([3.5]), "two": np.array([-1.0, 2.0]), "zero": np.zeros(9), None: np.arange(11.0)}
    rows = [(key, float(v)) for key, values in groups.items() for v in values] + [("wide", None), ("without", None)]
    shares = {"low": 0.0, "q1": 0.25, "median": 0.5, "most": 0.975, "high": 1.0}
    got = exact_quantiles(spark.createDataFrame(rows, "k string, v double"), "v", shares, "k").collect()
    assert {row.k for row in got} == set(groups)
    for row in got:
        assert list(row)[1:] == pytest.approx(np.quantile(groups[row.k], list(shares.values())).tolist())
    assert exact_quantiles(spark.createDataFrame([], "k string, v double"), "v", shares, "k").count() == 0
