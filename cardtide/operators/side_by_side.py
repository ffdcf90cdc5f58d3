"""Cross-validated boosted trees, grown for all models and folds in the same Spark jobs.

Every level of every boosted tree is a pass over the training cards.  Cross-validation fits dozens
of models on nearly the same cards, so one pass serves them all: each task sums the errors of its
cards by model, tree node and feature value, the sums are shuffled by model, and only the chosen
splits are collected.  A card carries its prediction by every model along, so the
predictions of the models that never saw it are there when the last tree is grown.
"""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pandas as pd
from pyspark import StorageLevel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardtide.operators.market import RARITY_PRIORS
from cardtide.operators.models import DEPTH, RATE, ROWS_PER_TASK, TREES
from cardtide.session import materialize

BINS = 32
# The cards' predictions are stored after so many trees; those of later trees are added in each pass.
STORED_ROUNDS = 5


@dataclass
class Cards:
    """Some cards of one series: feature bins, label and fold, and their predictions by the model of each fold."""

    series: str
    kept: dict[str, list]
    bins: np.ndarray
    label: np.ndarray
    fold: np.ndarray
    predicted: np.ndarray


class Tree:
    """A binary tree; the children of node ``i`` are ``2i`` and ``2i + 1``, and without a split all cards go left."""

    def __init__(self, depth: int) -> None:
        self.depth, nodes = depth, 2 ** (depth + 1)
        self.feature, self.last_left, self.value = np.zeros(nodes, np.int64), np.full(nodes, np.iinfo(np.int64).max), np.zeros(nodes)

    def nodes(self, bins: np.ndarray, level: int) -> np.ndarray:
        """The node of each card on a level."""
        node, rows = np.ones(len(bins), np.int64), np.arange(len(bins))
        for _ in range(level):
            node = 2 * node + (bins[rows, self.feature[node]] > self.last_left[node])
        return node

    def split(self, level: int, splits: np.ndarray) -> None:
        for node, (feature, last_left, left, right) in enumerate(splits, 2**level):
            self.value[2 * node : 2 * node + 2] = left, right
            if feature >= 0:
                self.feature[node], self.last_left[node] = feature, last_left


# The trees of one round of boosting, by series and held-out fold.
Trees = dict[tuple[str, int], Tree]


def feature_cuts(rows: DataFrame, bins: int = BINS) -> list[np.ndarray]:
    """Bounds between the bins of each feature: between all its values if they are few, else between equal shares of the cards."""
    values = rows.select(F.posexplode(vector_to_array("features")).alias("feature", "value")).groupBy("feature", "value").count()
    every = Window.partitionBy("feature")
    ordered = every.orderBy("value")
    share = F.ceil(F.sum("count").over(ordered) * bins / F.sum("count").over(every))
    few = F.count("value").over(every) <= bins
    ranked = values.select(
        "feature", "value", F.lead("value").over(ordered).alias("next"), F.when(few, F.row_number().over(ordered)).otherwise(share).alias("bin")
    )
    ends = ranked.groupBy("feature", "bin").agg(F.max(F.struct("value", "next")).alias("end"))
    cuts: dict[int, list[float]] = {}
    for feature, cut in ends.select("feature", (F.col("end.value") + F.col("end.next")) / 2).collect():
        cuts.setdefault(feature, []).extend([] if cut is None else [cut])
    return [np.sort(np.array(cuts[i], float)) for i in sorted(cuts)]


def _packed(frames: Iterator[pd.DataFrame], cuts: list[np.ndarray], first_bin: np.ndarray, folds: int, keep: list[str]) -> Iterator[pd.DataFrame]:
    for frame in frames:
        for series, part in frame.groupby("series"):
            features = np.stack(part["features"].to_numpy())
            bins = np.stack([first_bin[i] + np.searchsorted(c, features[:, i]) for i, c in enumerate(cuts)], axis=1)
            kept = {c: part[c].tolist() for c in keep}
            cards = Cards(series, kept, bins.astype(np.int32), part["label"].to_numpy(), part["fold"].to_numpy(), np.zeros((len(part), folds)))
            yield pd.DataFrame({"cards": [pickle.dumps(cards)]})


def _with_trees(cards: Cards, rounds: list[Trees]) -> Cards:
    predicted = cards.predicted.copy()
    for trees in rounds:
        for k in range(predicted.shape[1]):
            tree = trees.get((cards.series, k))
            if tree is not None:
                predicted[:, k] += tree.value[tree.nodes(cards.bins, tree.depth)]
    return replace(cards, predicted=predicted)


def _sums(parts: Iterator[Cards], rounds: list[Trees], trees: Trees, first: bool, level: int, n_bins: int) -> dict[tuple[str, int], np.ndarray]:
    """Number of cards and sum of errors by node and bin, for each model that the cards train."""
    out: dict[tuple[str, int], np.ndarray] = {}
    for cards in parts:
        cards = _with_trees(cards, rounds)
        for k in range(cards.predicted.shape[1]):
            train = np.flatnonzero(cards.fold != k + 1)
            if len(train):
                place = cards.bins[train]
                if level:
                    place = place + ((trees[cards.series, k].nodes(place, level) - 2**level) * n_bins)[:, None]
                # The first tree learns the labels, each later one the slope of the squared error.
                error = cards.label[train] if first else 2 * (cards.label[train] - cards.predicted[train, k])
                weights = np.repeat(error, place.shape[1])
                sums = np.stack([np.bincount(place.ravel(), w, 2**level * n_bins) for w in (None, weights)])
                out[cards.series, k] = out.get((cards.series, k), 0) + sums.reshape(2, 2**level, n_bins)
    return out


def _best_splits(sums: np.ndarray, first_bin: np.ndarray) -> np.ndarray:
    """For each node the feature to split by (-1 for none), its last bin on the left, and the mean errors on both sides."""
    n_bins = sums.shape[2]
    feature = np.searchsorted(first_bin, np.arange(n_bins), "right") - 1
    upto = np.concatenate([np.zeros((*sums.shape[:2], 1)), np.cumsum(sums, axis=2)], axis=2)
    left = upto[:, :, 1:] - upto[:, :, first_bin[feature]]
    total = sums[:, :, : first_bin[1] if len(first_bin) > 1 else n_bins].sum(axis=2)
    right = total[:, :, None] - left
    with np.errstate(divide="ignore", invalid="ignore"):
        worth = np.where((left[0] > 0) & (right[0] > 0), left[1] ** 2 / left[0] + right[1] ** 2 / right[0], -np.inf)
        mean, whole = np.nan_to_num(total[1] / total[0]), np.nan_to_num(total[1] ** 2 / total[0])
        best, node = worth.argmax(axis=1), np.arange(sums.shape[1])
        # What sums in another order may differ by is no gain.
        gains = worth[node, best] > whole * (1 + 1e-12)
        sides = [np.where(gains, side[1, node, best] / side[0, node, best], mean) for side in (left, right)]
    return np.stack([np.where(gains, feature[best], -1), best, *sides], axis=1)


def held_out_predictions(rows: DataFrame, folds: int, keep: list[str], trees: int = TREES, depth: int = DEPTH, rate: float = RATE) -> DataFrame:
    """The columns ``keep`` and the ``prediction`` of each row by trees boosted on the other folds of its ``series``.

    ``rows`` holds ``series``, ``fold`` (1 to ``folds``), ``label`` and the vector ``features``.  The prediction is
    null where the series has no other fold.
    """
    spark = rows.sparkSession
    rows = rows.select("series", "label", "features", *dict.fromkeys(["fold", *keep])).cache()
    schema = rows.select(*keep, F.col("label").alias("prediction")).schema
    count = rows.count()
    if not count:
        rows.unpersist()
        return spark.createDataFrame([], schema)
    cuts = feature_cuts(rows)
    widths = np.array([len(c) + 1 for c in cuts])
    first_bin, n_bins = np.cumsum(widths) - widths, int(widths.sum())
    parts = 1 + count // ROWS_PER_TASK
    # Cards of one series lie together, so a task has sums for few models.
    dealt = rows.withColumn("features", vector_to_array("features")).repartitionByRange(parts, "series", F.xxhash64(*keep))
    packed = dealt.mapInPandas(partial(_packed, cuts=cuts, first_bin=first_bin, folds=folds, keep=keep), "cards binary")
    cards = packed.rdd.map(lambda r: pickle.loads(r["cards"])).persist(StorageLevel.MEMORY_AND_DISK)
    stored, rounds, trained = [cards], [], set()

    def best(sums: np.ndarray) -> np.ndarray:
        return _best_splits(sums, first_bin)

    for done in range(trees):
        grown: Trees = {}
        for level in range(depth):
            sums = partial(_sums, rounds=rounds, trees=grown, first=not done, level=level, n_bins=n_bins)
            if parts == 1:
                found = cards.mapPartitions(lambda p, sums=sums: [(model, best(s)) for model, s in sums(p).items()])
            else:
                found = cards.mapPartitions(lambda p, sums=sums: sums(p).items()).reduceByKey(np.add, parts).mapValues(best)
            for model, splits in found.collect():
                grown.setdefault(model, Tree(depth)).split(level, splits)
        for tree in grown.values():
            tree.value *= rate if done else 1.0
        trained |= grown.keys()
        rounds = [*rounds, grown]
        # The last pass has read what is stored now, so what it was made from can go.
        for old in stored[:-1]:
            old.unpersist()
        stored = stored[-1:]
        if len(rounds) == STORED_ROUNDS:
            cards = cards.map(partial(_with_trees, rounds=rounds)).persist(StorageLevel.MEMORY_AND_DISK)
            stored, rounds = [*stored, cards], []

    def predictions(c: Cards) -> Iterator[tuple]:
        own = _with_trees(c, rounds).predicted[np.arange(len(c.fold)), c.fold - 1].tolist()
        known = [p if (c.series, k - 1) in trained else None for p, k in zip(own, c.fold.tolist(), strict=True)]
        return zip(*(c.kept[name] for name in keep), known, strict=True)

    out = materialize(spark.createDataFrame(cards.flatMap(predictions), schema), rows)
    for old in stored:
        old.unpersist()
    return out


@dataclass(frozen=True)
class TreePrices:
    """Which boosted trees to fit: on the price or its log, for all cards together or for each rarity."""

    log: bool
    by_rarity: bool


def cross_priced(
    rows: DataFrame, models: dict[str, tuple[TreePrices, int]], folds: int, priors: dict[str, float] = RARITY_PRIORS
) -> dict[str, Callable[[], DataFrame]]:
    """For each model, given with its number of trees, the price of every card by trees fitted without the card's fold.

    ``rows`` holds ``id, rarity, y, fold`` and the vector ``features``; a result is had by calling it, which raises
    what the fit raised, and holds ``fold, id, rarity, y, y_pred``.  Prices are at least 0.1.  In models by rarity, a
    rarity without training cards gets its prior, or null without one; other models fail without training cards.
    """

    def priced(kind: TreePrices, trees: int) -> DataFrame:
        label = F.log("y") if kind.log else F.col("y")
        series = F.col("rarity") if kind.by_rarity else F.lit("")
        keep = ["fold", "id", "rarity", "y"]
        found = held_out_predictions(rows.select(*keep, "features", series.alias("series"), label.alias("label")), folds, keep, trees)
        if not kind.by_rarity and not found.where("prediction is null").isEmpty():
            raise ValueError("no cards to fit the trees on")
        price = F.greatest(F.exp("prediction") if kind.log else F.col("prediction"), F.lit(0.1))
        prior = F.lit(None).cast("double")
        for rarity, value in priors.items() if kind.by_rarity else ():
            prior = F.when(F.col("rarity") == rarity, float(value)).otherwise(prior)
        return found.select("fold", "id", "rarity", "y", F.when(F.col("prediction").isNull(), prior).otherwise(price).alias("y_pred"))

    # Passes over few cards are short, so those of several models run at the same time.
    with ThreadPoolExecutor(max_workers=max(1, len(models))) as pool:
        return {name: pool.submit(priced, *model).result for name, model in models.items()}
