"""The market price model: one estimator for trees, rarity scales and the forecast market.

``MarketPriceEstimator`` learns from seasonal prices.  Its model is an ordinary
``PipelineModel`` that holds everything needed to price a set of cards later: the frozen
feature layout and the trees, which give a rarity-neutral power, and the rarity scales and
the share of the forecast market that one set takes.  It is saved and read back with
``save`` and ``PipelineModel.load``.
"""

from __future__ import annotations

import json

from pyspark import keyword_only
from pyspark.ml import Estimator, PipelineModel, Transformer
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasPredictionCol
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardtide.operators import market as mk
from cardtide.operators.models import TREES, fit_trees, mean_labels
from cardtide.operators.pipeline import CardFeaturizer


class MarketPrices(Transformer, HasPredictionCol, DefaultParamsReadable, DefaultParamsWritable):
    """Log power to price: by the rarity's scale, then so that each set sums to its share of the market.

    Prices are floored at 0.1 after that.  Every set is scaled by itself, so it gets the same prices
    alone and among others.
    """

    scalesJson = Param(Params._dummy(), "scalesJson", "price scale of each rarity, as JSON", TypeConverters.toString)
    setShare = Param(Params._dummy(), "setShare", "market total that one set sums to", TypeConverters.toFloat)
    outputCol = Param(Params._dummy(), "outputCol", "price prediction column", TypeConverters.toString)

    @keyword_only
    def __init__(self, *, scalesJson: str = "{}", setShare: float = 0.0, outputCol: str = "y_pred") -> None:
        super().__init__()
        self._setDefault(predictionCol="prediction", scalesJson="{}", setShare=0.0, outputCol="y_pred")
        self._set(**self._input_kwargs)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        scales = json.loads(self.getOrDefault(self.scalesJson))
        factor = F.lit(1.0)
        for rarity, scale in scales.items():
            factor = F.when(F.col("rarity") == rarity, F.lit(scale / scales.get("mythic", 1.0))).otherwise(factor)
        priced = dataset.withColumn("price", F.exp(self.getPredictionCol()) * factor)
        out = mk.normalize_to_market(priced, self.getOrDefault(self.setShare), next_sets=1)
        return out.drop("price").withColumnRenamed("normalized", self.getOrDefault(self.outputCol))


class MarketPriceEstimator(Estimator):
    """Fit the market price model on seasonal prices up to ``cutoff``.

    ``legal_sets`` gives the number of legal sets of each season; ``next_sets`` is that of the season
    to price.  The dataset has a row per series and season - ``rarity``, ``season``, ``twa`` and
    ``legal`` - with the card's catalog attributes, which are null for a series without a catalog
    card.  Such series count for the market and the scales, not for the trees.
    """

    def __init__(self, cutoff: int, legal_sets: dict[int, int], next_sets: int = 5, trees: int = TREES) -> None:
        super().__init__()
        self.cutoff, self.legal_sets, self.next_sets, self.trees = cutoff, legal_sets, next_sets, trees

    def _fit(self, dataset: DataFrame) -> PipelineModel:
        spark = dataset.sparkSession
        rows = dataset.where((F.col("season") <= self.cutoff) & F.col("twa").isNotNull())
        # One row per season of the calendar.
        sizes = spark.createDataFrame([(s, n) for s, n in sorted(self.legal_sets.items())], "season int, n int")
        sums = rows.where("legal").groupBy("season").agg(F.sum("twa").alias("y"))
        forecast = mk.forecast_market(sizes.join(sums, "season", "left").na.fill(0.0, ["y"]), self.cutoff, self.next_sets)
        scales = mk.rarity_scaler(mk.rarity_season_mean(rows, legal_only=True), self.cutoff)
        learned = {r["rarity"]: r["scale"] for r in scales.collect()}

        cards = rows.where(F.col("id").isNotNull())
        attributes = cards.drop("season", "twa", "legal").dropDuplicates(["id"])
        featurizer = CardFeaturizer(keepCols=["cardname", "setname", "rarity"]).fit(attributes)
        # Power is rarity-neutral: the trees do not see the rarity.
        layout = featurizer.layout().without("rarity_")
        featurizer._set(layoutJson=json.dumps({"scalars": layout.scalars, "map_keys": layout.map_keys}))
        power = mk.to_power(cards.select("id", "rarity", "twa"), scales).where("price_power > 0")
        vectors = featurizer.transform(attributes).select("id", "features")
        train = vectors.join(mean_labels(power, F.log("price_power")), "id").select("features", "label", "weight")
        model = fit_trees(train, self.trees)
        prices = MarketPrices(scalesJson=json.dumps(learned), setShare=(forecast or 0.0) / self.next_sets)
        return PipelineModel([featurizer, model, prices])
