"""Prices before events, reprints, own models, unseen-model prices and the saved market model."""

from __future__ import annotations

import datetime
import math
import random
from collections import defaultdict

import pytest
from pyspark.ml import Estimator, PipelineModel
from pyspark.sql import functions as F

from cardtide.operators import own_models as own
from cardtide.operators.calendar import legal_set_keys
from cardtide.operators.catalog import landed_catalog
from cardtide.operators.timeseries import prices_before
from cardtide.plans import valuation
from cardtide.plans.market import stored_masked_prices
from cardtide.sources.tables import Tables

DAY = 86_400_000


def test_prices_before_events_match_a_scan(spark):
    rng = random.Random(4)
    # One hot card, several prices at one time, and times on the edge of a day.
    ticks = [("hot", "a", rng.randrange(60 * DAY), float(rng.randrange(9))) for _ in range(4000)]
    ticks += [(rng.choice("xyz"), "a", rng.choice([1, 2, 30]) * DAY + rng.choice([-1, 0, 1]), float(rng.randrange(9))) for _ in range(200)]
    events = [(rng.choice(["hot", "x", "y", "none"]), "a", rng.choice([rng.randrange(60 * DAY), 2 * DAY, 2 * DAY + 1])) for _ in range(120)]
    found = prices_before(
        spark.createDataFrame(ticks, "cardname string, setname string, ts_ms long, price double"),
        spark.createDataFrame(events, "cardname string, setname string, at_ms long"),
        ["cardname", "setname"],
    )
    series = defaultdict(list)
    for card, _, ts, price in ticks:
        series[card].append((ts, price))
    expected = {(c, "a", t, *max(x for x in series[c] if x[0] < t)) for c, _, t in events if any(ts < t for ts, _ in series[c])}
    assert {tuple(r) for r in found.collect()} == expected and found.count() == len(expected)


class Failing(Estimator):
    """A model that can not be fitted."""

    def _fit(self, dataset):
        raise RuntimeError("no fit")


def test_market_model_is_saved_and_read_back(spark, sf001, tmp_path):
    t = Tables(spark, sf001)
    catalog, legal = landed_catalog(t.cards), legal_set_keys(t.season_sets)
    masked = stored_masked_prices(spark, sf001)
    later = masked.withColumn("twa", F.when(F.col("season") > 20, F.col("twa") * 9).otherwise(F.col("twa")))
    prices = []
    for i, seasonal in enumerate((masked, later)):
        model = valuation.fit_market_model(seasonal, catalog, legal, cutoff=20, trees=3)
        model.write().save(f"{tmp_path}/{i}")
        prices.append({r.id: r.y_pred for r in PipelineModel.load(f"{tmp_path}/{i}").transform(catalog).collect()})
    kept = {r.id: r.y_pred for r in model.transform(catalog).collect()}
    # Prices after the cutoff have no part; the copy read back gives the same prices.
    assert prices[0].keys() == kept.keys() and all(math.isclose(prices[0][i], kept[i], rel_tol=1e-9) for i in kept)
    assert prices[1] == pytest.approx(kept) and min(kept.values()) >= 0.1
    one = catalog.groupBy("setname").count().orderBy("count", "setname").first().setname
    alone = PipelineModel.load(f"{tmp_path}/1").transform(catalog.where(F.col("setname") == one)).collect()
    assert {r.id: r.y_pred for r in alone} == pytest.approx({r.id: kept[r.id] for r in alone})


def test_judged_picks_follow_the_prices(spark, sf001):
    rows = valuation.judge_picks(spark, sf001, trees=2).collect()
    assert rows
    for r in rows:
        outcome = None if r.before is None or r.after is None else "up" if r.after > r.before else "down" if r.after < r.before else "flat"
        assert r.outcome == outcome
        assert r.analyst_right == (None if outcome is None else (r.pick, outcome) in (("buy", "up"), ("sell", "down")))
        assert (r.y_pred is None) == (r.id is None)
