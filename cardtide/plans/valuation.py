"""What cards should cost: new sets, mispriced cards, the analyst's picks and the caller's own models."""

from __future__ import annotations

from pyspark.ml import Estimator, PipelineModel
from pyspark.ml.evaluation import Evaluator
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardtide.operators import own_models as own
from cardtide.operators.calendar import fold_name, legal_set_keys
from cardtide.operators.catalog import landed_catalog
from cardtide.operators.market import RARITY_PRIORS
from cardtide.operators.market_model import MarketPriceEstimator
from cardtide.operators.models import TREES, gbt
from cardtide.operators.pipeline import price_pipeline
from cardtide.plans.catalog import picks_before_after
from cardtide.plans.market import stored_masked_prices
from cardtide.plans.models import labelled
from cardtide.session import materialize, work_dir
from cardtide.sources.tables import Tables


def _log_trees(trees: int) -> Estimator:
    return price_pipeline(gbt(trees=trees), round_tenths=False)


def fit_market_model(seasonal: DataFrame, catalog: DataFrame, legal: DataFrame, cutoff: int, next_sets: int = 5, trees: int = TREES) -> PipelineModel:
    """Fit the market price model on the seasonal prices of a catalog's cards up to ``cutoff``.

    ``seasonal`` holds prices with their legality, ``legal`` the folded names of each season's legal sets.
    """
    ids = catalog.groupBy("cardname", "setname").agg(F.min("id").alias("id"))
    cards = catalog.withColumnRenamed("rarity", "_rarity").join(ids, ["id", "cardname", "setname"], "left_semi").drop("_rarity")
    rows = seasonal.select("cardname", "setname", "rarity", "season", "twa", "legal").join(cards, ["cardname", "setname"], "left")
    sizes = {int(r["season"]): r["count"] for r in legal.groupBy("season").count().collect()}
    return MarketPriceEstimator(cutoff, sizes, next_sets, trees).fit(rows)


def new_set_backtest(
    spark: SparkSession, tables_dir: str, cutoff: int | None = None, next_sets: int = 5, trees: int = TREES, model_dir: str | None = None
) -> DataFrame:
    """Price newly legal sets with a saved market model, beside what they came to cost and the rarity means.

    The model is fitted up to season ``cutoff`` without the new sets' cards, saved to ``model_dir`` (a
    new folder), and read back for scoring.  Without a cutoff it is the latest one after which
    sets of the catalog become legal.
    """
    t = Tables(spark, tables_dir)
    catalog = landed_catalog(t.cards).withColumn("set_key", fold_name("setname"))
    legal = legal_set_keys(t.season_sets)
    firsts = legal.groupBy("set_key").agg(F.min("season").alias("first"))
    if cutoff is None:
        latest = firsts.join(catalog.select("set_key").distinct(), "set_key", "left_semi").agg(F.max("first")).first()[0]
        if latest is None:
            raise ValueError("no set of the catalog ever becomes legal")
        cutoff = int(latest) - 1
    new_sets = firsts.where(F.col("first") == cutoff + 1)
    new = catalog.join(new_sets, "set_key", "left_semi").drop("set_key")
    old = catalog.join(new_sets, "set_key", "left_anti").drop("set_key")
    masked = stored_masked_prices(spark, tables_dir)
    known = masked.withColumn("set_key", fold_name("setname")).join(new_sets, "set_key", "left_anti")

    path = model_dir or work_dir(spark, "market-model")
    fit_market_model(known, old, legal, cutoff, next_sets, trees).write().save(path)
    prices = PipelineModel.load(path).transform(new).select("id", "y_pred")

    key = ["cardname", "setname", "rarity"]
    actual = masked.where(F.col("season") == cutoff + 1).select(*key, F.col("twa").alias("y"))
    before = masked.where(F.col("season") == cutoff).join(old.select("id", *key), key)
    means = before.groupBy("rarity").agg(F.avg("twa").alias("mean"))
    prior = F.lit(None).cast("double")
    for rarity, price in RARITY_PRIORS.items():
        prior = F.when(F.col("rarity") == rarity, price).otherwise(prior)
    out = new.select("id", *key).join(actual, key, "left").join(prices, "id").join(means, "rarity", "left")
    return materialize(out.select("id", "setname", "rarity", "y", "y_pred", F.coalesce("mean", prior).alias("y_base")))


def mispriced_cards(spark: SparkSession, tables_dir: str, k: int = 5, seed: int = 42, trees: int = TREES) -> DataFrame:
    """Every card's market price beside the price of a model that saw no card of its name.

    ``gap`` is positive where the market pays more than the model.
    """
    rows = materialize(own.folds_by_name(labelled(spark, tables_dir), k, seed))
    priced = own.out_of_fold(rows, lambda: _log_trees(trees), ["id", "cardname", "setname", "rarity", "y"])
    return materialize(priced.withColumn("gap", F.log1p("y") - F.log1p("y_pred")))


def _is_right(pick: Column, outcome: Column) -> Column:
    """Whether prices went the way of the pick; null without a pick or an outcome."""
    right = ((pick == "buy") & (outcome == "up")) | ((pick == "sell") & (outcome == "down"))
    return F.when(pick.isNotNull() & outcome.isNotNull(), right)


def judge_picks(spark: SparkSession, tables_dir: str, trees: int = TREES) -> DataFrame:
    """The analyst's picks and a price model's calls on the same cards, judged by what prices did.

    The model is fitted without any card whose name was picked.
    """
    t = Tables(spark, tables_dir)
    picks = materialize(picks_before_after(spark, tables_dir))
    picked = picks.where(F.col("id").isNotNull())
    rows = labelled(spark, tables_dir).join(picked.select("cardname").distinct(), "cardname", "left_anti")
    rows = materialize(rows.repartition("id").sortWithinPartitions("id"))
    cards = t.cards.dropDuplicates(["id"]).join(picked.select("id").distinct(), "id", "left_semi")
    if rows.isEmpty():
        prices = cards.select("id", F.lit(None).cast("double").alias("y_pred"))
    else:
        prices = _log_trees(trees).fit(rows).transform(cards).select("id", "y_pred")
    outcome = F.when(F.col("after") > F.col("before"), "up").when(F.col("after") < F.col("before"), "down").when(F.col("after") == F.col("before"), "flat")
    call = F.when(F.col("y_pred") > F.col("before"), "buy").when(F.col("y_pred") < F.col("before"), "sell")
    out = picks.join(prices, "id", "left").withColumn("outcome", outcome).withColumn("model_pick", call)
    return materialize(
        out.select(
            "cardname", "setname", "pick", "id", "before", "after", "outcome",
            _is_right(F.col("pick"), F.col("outcome")).alias("analyst_right"),
            "y_pred", "model_pick", _is_right(F.col("model_pick"), F.col("outcome")).alias("model_right"),
        )
    )


def compare_own_models(
    spark: SparkSession,
    tables_dir: str,
    models: dict[str, Estimator] | None = None,
    metric: Evaluator | None = None,
    k: int = 5,
    seed: int = 42,
    trees: int = TREES,
) -> DataFrame:
    """Cross-validate the caller's price models against the rarity means.

    ``models`` maps names to unfitted estimators (see ``cardtide.operators.own_models``); without it
    boosted trees are compared, on the price and on its log, for all cards and for each rarity.
    ``gain`` is the baseline's score less the model's.
    """
    rows = materialize(own.with_features(labelled(spark, tables_dir)))
    scores = own.compare_models(rows, own.tree_models(trees) if models is None else models, metric, k, seed)
    base = scores[own.BASELINE].value
    rows = [(name, s.value, None if s.value is None or base is None else base - s.value, s.error) for name, s in scores.items()]
    return spark.createDataFrame(rows, "model string, score double, gain double, error string")
