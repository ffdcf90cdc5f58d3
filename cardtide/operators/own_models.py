"""Comparing price models that the caller brings, and pricing each card by a model that never saw it.

A price model is an unfitted ``pyspark.ml`` estimator: it is fitted on catalog rows with a price
column ``y``, and its model adds a price column ``y_pred``.  ``price_pipeline()`` gives such models.
Models that take the cards' features ready-made, as a vector ``features``, are fitted faster, and
``TreeModel``, boosted trees over that vector, is fitted on all folds side by side.
"""

from __future__ import annotations

import traceback
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.ml import Estimator, Model, Pipeline, Transformer
from pyspark.ml.evaluation import Evaluator
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardtide.operators import evaluation as ev
from cardtide.operators.market import RARITY_PRIORS, distinct_values
from cardtide.operators.models import ROWS_PER_TASK, TREES, gbt
from cardtide.operators.pipeline import CardFeaturizer, PriceFromPrediction
from cardtide.operators.side_by_side import TreePrices, cross_priced
from cardtide.operators.stages import RmsleEvaluator

BASELINE = "baseline"


class RarityMean(Estimator):
    """Predict the training mean of a card's rarity, or the rarity's prior."""

    def _fit(self, dataset: DataFrame) -> Model:
        means = {r["rarity"]: r["m"] for r in dataset.groupBy("rarity").agg(F.avg("y").alias("m")).collect()}
        return _ByRarity({}, RARITY_PRIORS | means)


class ByRarity(Estimator):
    """One model per rarity, fitted side by side; a rarity without training cards gets its prior, or null without one."""

    def __init__(self, model: Estimator, priors: dict[str, float] = RARITY_PRIORS) -> None:
        super().__init__()
        self.model, self.priors = model, priors

    def _fit(self, dataset: DataFrame) -> Model:
        rarities = distinct_values(dataset, "rarity")
        with ThreadPoolExecutor(max_workers=max(1, min(4, len(rarities)))) as pool:
            fitted = list(pool.map(lambda r: self.model.fit(dataset.where(F.col("rarity") == r)), rarities))
        return _ByRarity(dict(zip(rarities, fitted, strict=True)), self.priors)


class _ByRarity(Model):
    def __init__(self, fitted: dict[str, Model], prices: dict[str, float]) -> None:
        super().__init__()
        self.fitted, self.prices = fitted, prices

    def _transform(self, dataset: DataFrame) -> DataFrame:
        price = F.lit(None).cast("double")
        for rarity, value in self.prices.items():
            price = F.when(F.col("rarity").eqNullSafe(F.lit(rarity)), F.lit(float(value))).otherwise(price)
        other = ~F.coalesce(F.col("rarity").isin(list(self.fitted)), F.lit(False))
        out = dataset.where(other).select("id", "rarity", "y", price.alias("y_pred"))
        for rarity, model in self.fitted.items():
            out = out.union(model.transform(dataset.where(F.col("rarity") == rarity)).select("id", "rarity", "y", "y_pred"))
        return out


class PriceLabel(Transformer):
    """Add ``label``, the price or its log."""

    def __init__(self, log: bool) -> None:
        super().__init__()
        self.log = log

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return dataset.withColumn("label", F.log("y") if self.log else F.col("y"))


class TreeModel(Estimator):
    """Boosted trees over ``features``."""

    def __init__(self, kind: TreePrices, trees: int = TREES) -> None:
        super().__init__()
        self.kind, self.trees = kind, trees

    def _fit(self, dataset: DataFrame) -> Model:
        log = self.kind.log
        one = Pipeline(stages=[PriceLabel(log), gbt(trees=self.trees), PriceFromPrediction(logLabel=log, roundTenths=False)])
        return (ByRarity(one) if self.kind.by_rarity else one).fit(dataset)


def tree_models(trees: int = TREES) -> dict[str, Estimator]:
    """Boosted trees over ``features`` on the price and on its log, for all cards together and for each rarity."""
    return {
        "spot_gbt": TreeModel(TreePrices(log=False, by_rarity=False), trees),
        "spot_gbt_log": TreeModel(TreePrices(log=True, by_rarity=False), trees),
        "spot_gbt_by_rarity": TreeModel(TreePrices(log=False, by_rarity=True), trees),
        "spot_gbt_by_rarity_log": TreeModel(TreePrices(log=True, by_rarity=True), trees),
    }


def with_features(rows: DataFrame) -> DataFrame:
    """Add ``features``, the vector of each card's attributes; prices have no part in it."""
    attributes = rows.drop("y")
    vectors = CardFeaturizer().fit(attributes).transform(attributes)
    return rows.join(vectors.select("id", "features"), "id")


@dataclass
class Score:
    """Mean score of a model over all folds, or the text of the first failure."""

    value: float | None
    error: str | None


def compare_models(
    labelled: DataFrame, models: dict[str, Estimator], metric: Evaluator | None = None, k: int = 5, seed: int = 42, threads: int = 8
) -> dict[str, Score]:
    """Score every model, and the mean price of each rarity as ``baseline``, on the same ``k`` folds of ids.

    ``metric`` is any evaluator over ``y_pred`` and ``y``; the default is the root mean squared log
    error.  A model that fails on a fold has no score, and the others go on.  Folds without
    cards are left out.
    """
    if BASELINE in models:
        raise ValueError(f"the name {BASELINE!r} is taken by the rarity means")
    metric = metric or RmsleEvaluator(predictionCol="y_pred", labelCol="y")
    rows = labelled.withColumn("_fold", ev.fold_of(seed, k)).coalesce(1 + labelled.count() // ROWS_PER_TASK).cache()
    every = {BASELINE: RarityMean(), **models}

    def priced(name: str, fold: int) -> DataFrame:
        if isinstance(every[name], TreeModel):
            return trees[name]().where(F.col("fold") == fold)
        model = every[name].fit(rows.where(F.col("_fold") != fold).drop("_fold"))
        return model.transform(rows.where(F.col("_fold") == fold).drop("_fold"))

    def run(task: tuple[str, int]) -> Score:
        try:
            return Score(float(metric.evaluate(priced(*task))), None)
        except Exception as failure:
            return Score(None, "".join(traceback.format_exception_only(type(failure), failure)).strip())

    try:
        folds = distinct_values(rows, "_fold")
        tasks = [(name, fold) for name in every for fold in folds]
        together = {name: (model.kind, model.trees) for name, model in models.items() if isinstance(model, TreeModel)}
        trees = cross_priced(rows.drop("fold").withColumnRenamed("_fold", "fold"), together, k)
        with ThreadPoolExecutor(max_workers=threads) as pool:
            done = dict(zip(tasks, pool.map(run, tasks), strict=True))
    finally:
        rows.unpersist()
    out = {}
    for name in every:
        own = [done[name, fold] for fold in folds]
        failed = next((s.error for s in own if s.error is not None), None)
        out[name] = Score(None if failed or not own else sum(s.value for s in own) / len(own), failed)
    return out


def folds_by_name(rows: DataFrame, k: int, seed: int, name_col: str = "cardname") -> DataFrame:
    """Add ``_fold``: cards of one name share a fold, and two names at least differ if there are two.

    Folds follow from the names alone.
    """
    names = rows.select(name_col).distinct()
    several = names.limit(2).count() > 1
    while several and len(distinct_values(names.withColumn("_fold", ev.fold_of(seed, k, name_col)), "_fold")) < 2:
        seed += 1
    return rows.withColumn("_fold", ev.fold_of(seed, k, name_col))


def out_of_fold(rows: DataFrame, model: Callable[[], Estimator], keep: list[str]) -> DataFrame:
    """Price the rows of every ``_fold`` by a model fitted on the other folds; null where there are none.

    Training rows are dealt and sorted by id, so a fit does not depend on the order they come in.
    """
    parts = 1 + rows.count() // ROWS_PER_TASK
    folds = distinct_values(rows, "_fold")

    def priced(fold: int) -> DataFrame:
        own = rows.where(F.col("_fold") == fold)
        if len(folds) < 2:
            return own.select(*keep, F.lit(None).cast("double").alias("y_pred"))
        train = rows.where(F.col("_fold") != fold).repartition(parts, "id").sortWithinPartitions("id")
        found = model().fit(train).transform(own.drop("y")).select("id", "y_pred")
        return own.select(*keep).join(found, "id")

    with ThreadPoolExecutor(max_workers=max(1, len(folds))) as pool:
        out = list(pool.map(priced, folds))
    if not out:
        return rows.select(*keep, F.lit(None).cast("double").alias("y_pred"))
    for part in out[1:]:
        out[0] = out[0].unionByName(part)
    return out[0]
