"""Exact quantiles against numpy, on groups with many distinct, equal and missing values."""

import numpy as np

from starmetrics.operators.quantiles import exact_quantiles


def test_quantiles_equal_numpy(spark):
    rng = np.random.default_rng(5)
    groups = {"distinct": np.round(rng.gamma(2, 4000, 3000), 2), "equal": np.full(50, 7.0),
              "two": np.array([-250.0, 1e6]), "one": np.array([0.0]), None: np.array([1.0, 2.0, 4.0])}
    rows = [(g, float(v)) for g, values in groups.items() for v in values] + [("two", None)]
    points = [0.0, 0.25, 0.5, 0.9, 1.0]
    got = {r.g: r for r in exact_quantiles(spark.createDataFrame(rows, "g string, v double"), "g", ["v"], points).collect()}
    assert got.keys() == groups.keys()
    for g, values in groups.items():
        np.testing.assert_allclose(got[g].v, np.quantile(values, points), rtol=1e-12)
        assert got[g].rows == len(values) + (g == "two")
