"""A fit/transform price pipeline over raw catalog rows, as ``pyspark.ml`` stages.

``price_pipeline()`` returns an unfitted :class:`pyspark.ml.Pipeline`:

1. :class:`CardFeaturizer` learns the feature layout on the training catalog -
   the type-line modifier words and the levels of the category columns - and
   its model turns any catalog batch into a ``features`` vector in that frozen
   layout.  A learned level the batch does not contain is -1 in every row of
   the batch; levels first seen at scoring are ignored.  When the batch carries
   the price column, the model also writes ``label`` (``ln(price)`` for a log
   target), so the same stage serves training and scoring.
2. A regressor, boosted trees by default (100 trees of depth 3, rate 0.1).
3. :class:`PriceFromPrediction` maps the raw prediction back to a price,
   floored at 0.10 and optionally rounded to tenths, halves to even.

The fitted ``PipelineModel`` saves and loads with the usual ML writers, and
``RmsleEvaluator`` scores it, also inside ``CrossValidator``.  Non-feature
columns never reach the model: the assembler takes only the learned layout,
and the columns named in ``keepCols`` are carried through untouched.
"""

from __future__ import annotations

import json

from pyspark import keyword_only
from pyspark.ml import Estimator, Model, Pipeline, Transformer
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasFeaturesCol, HasLabelCol, HasPredictionCol
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardtide.functions.prices import round_tenths_half_even
from cardtide.operators.features import card_feature_table
from cardtide.operators.models import BASIC_FEATURES, MAP_FEATURES, SCALAR_FEATURES, FeatureSpec, feature_spec, gbt


class _FeaturizerParams(HasFeaturesCol, HasLabelCol):
    priceCol = Param(Params._dummy(), "priceCol", "price column turned into the label when present", TypeConverters.toString)
    logLabel = Param(Params._dummy(), "logLabel", "train on the natural log of the price", TypeConverters.toBoolean)
    basic = Param(Params._dummy(), "basic", "use the small fixed feature set only", TypeConverters.toBoolean)
    keepCols = Param(Params._dummy(), "keepCols", "input columns carried to the output", TypeConverters.toListString)

    def __init__(self) -> None:
        super().__init__()
        self._setDefault(
            featuresCol="features", labelCol="label", priceCol="y", logLabel=True, basic=False, keepCols=["rarity"]
        )


class CardFeaturizer(Estimator, _FeaturizerParams, DefaultParamsReadable, DefaultParamsWritable):
    """Learn the feature layout of a catalog batch (modifier words and category levels)."""

    @keyword_only
    def __init__(
        self,
        *,
        featuresCol: str = "features",
        labelCol: str = "label",
        priceCol: str = "y",
        logLabel: bool = True,
        basic: bool = False,
        keepCols: list[str] | None = None,
    ) -> None:
        super().__init__()
        self._set(**{k: v for k, v in self._input_kwargs.items() if v is not None})

    def _fit(self, dataset: DataFrame) -> "CardFeaturizerModel":
        if self.getOrDefault(self.basic):
            spec = FeatureSpec(list(BASIC_FEATURES))
        else:
            spec = feature_spec(card_feature_table(dataset), list(SCALAR_FEATURES), list(MAP_FEATURES))
        model = CardFeaturizerModel()
        model._set(
            featuresCol=self.getFeaturesCol(),
            labelCol=self.getLabelCol(),
            priceCol=self.getOrDefault(self.priceCol),
            logLabel=self.getOrDefault(self.logLabel),
            basic=self.getOrDefault(self.basic),
            keepCols=self.getOrDefault(self.keepCols),
            layoutJson=json.dumps({"scalars": spec.scalars, "map_keys": spec.map_keys}),
        )
        return model


class CardFeaturizerModel(Model, _FeaturizerParams, DefaultParamsReadable, DefaultParamsWritable):
    """Catalog rows to ``id``, the kept columns, ``features`` and (with a price) ``label``; one row per id."""

    layoutJson = Param(Params._dummy(), "layoutJson", "frozen feature layout, as JSON", TypeConverters.toString)

    def layout(self) -> FeatureSpec:
        raw = json.loads(self.getOrDefault(self.layoutJson))
        # A batch's maps hold the levels seen in it; a learned level that is not there is simply not the card's.
        return FeatureSpec(list(raw["scalars"]), [(m, k) for m, k in raw["map_keys"]], absent=0.0)

    def featureNames(self) -> list[str]:
        """Names of the vector's slots, in order (for importances)."""
        return self.layout().names

    def _transform(self, dataset: DataFrame) -> DataFrame:
        price = self.getOrDefault(self.priceCol)
        has_price = price in dataset.columns
        keep = [c for c in self.getOrDefault(self.keepCols) if c in dataset.columns and c not in ("id", price)]
        passed = keep + ([price] if has_price else [])
        table = card_feature_table(dataset, keep=passed)
        out = self.layout().assemble(table, ["id", *passed]).withColumnRenamed("features", self.getFeaturesCol())
        if has_price:
            y = F.col(price).cast("double")
            label = F.when(y > 0, F.log(y)) if self.getOrDefault(self.logLabel) else y
            out = out.withColumn(self.getLabelCol(), label)
        return out


class PriceFromPrediction(Transformer, HasPredictionCol, DefaultParamsReadable, DefaultParamsWritable):
    """Raw prediction to a price: ``exp`` for a log target, floored at ``floor``, optionally rounded to tenths."""

    outputCol = Param(Params._dummy(), "outputCol", "price prediction column", TypeConverters.toString)
    logLabel = Param(Params._dummy(), "logLabel", "the prediction is a log price", TypeConverters.toBoolean)
    floor = Param(Params._dummy(), "floor", "smallest price predicted", TypeConverters.toFloat)
    roundTenths = Param(Params._dummy(), "roundTenths", "round to tenths, halves to even", TypeConverters.toBoolean)

    @keyword_only
    def __init__(
        self,
        *,
        predictionCol: str = "prediction",
        outputCol: str = "y_pred",
        logLabel: bool = True,
        floor: float = 0.1,
        roundTenths: bool = True,
    ) -> None:
        super().__init__()
        self._setDefault(predictionCol="prediction", outputCol="y_pred", logLabel=True, floor=0.1, roundTenths=True)
        self._set(**self._input_kwargs)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        raw = F.col(self.getPredictionCol())
        price = F.exp(raw) if self.getOrDefault(self.logLabel) else raw
        price = F.greatest(price, F.lit(float(self.getOrDefault(self.floor))))
        if self.getOrDefault(self.roundTenths):
            price = round_tenths_half_even(price)
        return dataset.withColumn(self.getOrDefault(self.outputCol), price)


def price_pipeline(
    regressor: Estimator | None = None,
    basic: bool = False,
    log_label: bool = True,
    round_tenths: bool = True,
    price_col: str = "y",
    keep: list[str] | None = None,
) -> Pipeline:
    """Unfitted pipeline: catalog rows (with ``price_col`` when training) to ``y_pred``.

    ``regressor`` must read ``features`` and ``label`` and write ``prediction``;
    the default is boosted trees.  ``basic`` restricts the features to the small
    fixed set; otherwise modifier words and category levels are learned at fit.
    """
    featurizer = CardFeaturizer(priceCol=price_col, logLabel=log_label, basic=basic, keepCols=keep or ["rarity"])
    return Pipeline(
        stages=[
            featurizer,
            regressor if regressor is not None else gbt(),
            PriceFromPrediction(logLabel=log_label, roundTenths=round_tenths),
        ]
    )
