"""Jobs without a SQL restatement, checked against exact results, round trips or held-out accuracy."""

from __future__ import annotations

import bisect
import math
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from cardtide.plans import features, models, profiling, seasonal
from cardtide.plans.profiling import DISTINCT_RSD, QUANTILE_ACCURACY
from oracle import duck


def test_approx_quartiles_within_rank_error(spark, sf001):
    exact = defaultdict(list)
    rows = duck(sf001).execute(f"SELECT rarity, season, price FROM ({seasonal.TICKS_IN_SEASON_SQL})").fetchall()
    for rarity, season, price in rows:
        exact[(rarity, season)].append(price)
    got = profiling.approx_price_quantiles(spark, sf001).collect()
    assert {(r["rarity"], r["season"]) for r in got} == set(exact)
    for r in got:
        vals = sorted(exact[(r["rarity"], r["season"])])
        n = len(vals)
        assert r["n"] == n
        slack = n / QUANTILE_ACCURACY + 1
        for p, col in ((0.25, "q25"), (0.5, "q50"), (0.75, "q75")):
            x = r[col]
            below, upto = bisect.bisect_left(vals, x), bisect.bisect_right(vals, x)
            assert below > 0 or upto > 0
            assert below - slack <= p * n <= upto + slack, (r["rarity"], r["season"], col)


def test_approx_distinct_cards_within_error(spark, sf001):
    sql = """SELECT version, rarity, year(epoch_ms(TRY_CAST(trim(timestamp) AS BIGINT))) AS year,
                    count(DISTINCT (cardname, setname)) AS cards
             FROM price_ticks
             WHERE price IS NOT NULL AND NOT isnan(price) AND regexp_full_match(trim(timestamp), '[0-9]+')
             GROUP BY ALL"""
    exact = {(v, r, y): c for v, r, y, c in duck(sf001).execute(sql).fetchall()}
    got = {(r["version"], r["rarity"], r["year"]): r["cards"] for r in profiling.approx_distinct_cards(spark, sf001).collect()}
    assert got.keys() == exact.keys()
    for k, c in exact.items():
        assert abs(got[k] - c) <= max(1, 3 * DISTINCT_RSD * c), k


def test_feature_table_agrees_with_each_feature_job(spark, sf001):
    table = features.card_feature_table(spark, sf001)
    jobs_to_check = [
        features.creature_features,
        features.loyalty_features,
        features.cost_intensity,
        features.ability_counts,
        features.color_dummies,
    ]
    # The table fills missing ratios with 0 so that models see no gaps.
    filled = {"pt_ratio", "avg_pt", "cmc_per_avg_pt"}
    checked = 0
    for job in jobs_to_check:
        part = job(spark, sf001)
        shared = [c for c in part.columns if c != "id" and c in table.columns]
        joined = part.alias("p").join(table.alias("t"), "id", "full")
        assert joined.where(F.col("p.id").isNull() | F.col("t.id").isNull()).count() == 0, job.__name__
        for c in shared:
            left = F.coalesce(F.col(f"p.{c}"), F.lit(0)) if c in filled else F.col(f"p.{c}")
            differs = ~left.eqNullSafe(F.col(f"t.{c}"))
            assert joined.where(differs).count() == 0, (job.__name__, c)
            checked += 1
    assert table.count() == table.select("id").distinct().count()
    assert checked >= 15


@pytest.fixture(scope="module")
def baseline_score(spark, sf001):
    return models.rmsle(spark, sf001).first()[0]


def _score(df):
    row = df.where(F.col("y_pred").isNotNull()).agg(
        F.sqrt(F.avg(F.pow(F.log1p("y_pred") - F.log1p("y"), 2))).alias("r"), F.count(F.lit(1)).alias("n")
    ).first()
    return row["r"], row["n"]


@pytest.mark.parametrize(
    "job", [models.spot_gbt, models.spot_gbt_by_rarity, models.refined_price_model], ids=lambda f: f.__name__
)
def test_tree_models_beat_the_baseline_on_held_out_cards(spark, sf001, baseline_score, job):
    out = job(spark, sf001)
    score, n = _score(out)
    assert n == models.baseline_mean(spark, sf001).count()
    assert out.where(F.col("y_pred") < 0.1).count() == 0
    assert math.isfinite(score) and score < baseline_score


def test_basic_model_scores_itself(spark, sf001):
    out = models.basic_price_model(spark, sf001)
    score, _ = _score(out)
    reported = [r["rmsle"] for r in out.select("rmsle").distinct().collect()]
    assert len(reported) == 1 and reported[0] == pytest.approx(score)
    # Its fixed feature set has no rarity, so it is only required to give a finite score.
    assert math.isfinite(score)


def test_feature_importances_rank_and_sum(spark, sf001):
    rows = models.feature_importances(spark, sf001).orderBy("rank").collect()
    assert [r["rank"] for r in rows] == list(range(1, len(rows) + 1))
    values = [r["importance"] for r in rows]
    assert values == sorted(values, reverse=True)
    assert abs(sum(values) - 1.0) < 0.01


def test_market_normalized_model_gives_one_floored_price_per_card(spark, sf001):
    out = models.market_normalized_gbt(spark, sf001)
    rows = out.collect()
    assert rows
    assert all(r["y_pred"] >= 0.1 for r in rows)
    assert out.select("id").distinct().count() == len(rows)


def test_model_comparison_scores_every_fold_and_agrees_with_cross_validation(spark, sf001):
    # Few trees: this checks the comparison's bookkeeping, not the models' quality.
    rows = models.model_comparison(spark, sf001, k=5, seed=42, trees=5).collect()
    assert sorted((r["model"], r["fold"]) for r in rows) == sorted(
        (m, f) for m in ("baseline_mean", "baseline_log_mean", "spot_gbt", "spot_gbt_by_rarity") for f in range(1, 6)
    )
    assert all(r["error"] is None and math.isfinite(r["rmsle"]) for r in rows)
    cv = {r["fold"]: r["rmsle"] for r in models.cross_validate(spark, sf001, k=5, seed=42).collect() if r["fold"] > 0}
    got = {r["fold"]: r["rmsle"] for r in rows if r["model"] == "baseline_mean"}
    assert got.keys() == cv.keys()
    for f, v in cv.items():
        assert got[f] == pytest.approx(v, rel=1e-9)
