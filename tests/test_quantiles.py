"""Exact quantiles against numpy, and without a task that holds a whole group."""

from __future__ import annotations

import numpy as np
import pytest

from cardtide.operators.quantiles import exact_quantiles
from cardtide.plans import profiling


def test_quantiles_are_exact(spark):
    rng = np.random.default_rng(3)
    groups = {
        "many": np.round(rng.lognormal(1, 2, 5000), 2),
        "hot": np.array([0.2] * 900 + [0.3, 7.0, 1e300]),
        "signs": np.array([-5.0, -0.1, 0.0, 0.0, 0.1, 3.0]),
        "one": np.array([4.5]),
        None: np.array([1.0, 2.0]),
    }
    rows = spark.createDataFrame([(k, float(v)) for k, values in groups.items() for v in values], "k string, v double")
    got = {r["k"]: (r["a"], r["b"], r["c"]) for r in exact_quantiles(rows, "k", "v", {"a": 0.25, "b": 0.5, "c": 0.9}).collect()}
    assert got.keys() == groups.keys()
    for k, values in groups.items():
        assert got[k] == pytest.approx(tuple(np.quantile(values, [0.25, 0.5, 0.9])), rel=1e-12), k


def test_price_profile_gathers_no_prices_of_a_whole_rarity(spark, sf0001):
    plan = profiling.column_profile(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert "percentile" not in plan
