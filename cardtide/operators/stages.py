"""pyspark.ml stages: feature state learned at fit time, and the price score.

``CategoryIndicators`` learns the levels of category columns on a training batch
and turns any later batch into ``<column>_<level>`` indicator columns with the
same layout: a level missing from the later batch still gets its column (0), a
category column missing from the batch gives -1 in all its indicators, and
levels first seen at scoring are ignored.  The learned levels are plain params,
so the model saves and loads with ``DefaultParamsWritable``.
"""

from __future__ import annotations

import json

from pyspark import keyword_only
from pyspark.ml import Estimator, Model
from pyspark.ml.evaluation import Evaluator
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasInputCols, HasLabelCol, HasPredictionCol
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardtide.operators.market import distinct_values


class _IndicatorParams(HasInputCols):
    dropLast = Param(Params._dummy(), "dropLast", "leave out each column's greatest level", TypeConverters.toBoolean)
    levelsJson = Param(Params._dummy(), "levelsJson", "learned levels per column, as JSON", TypeConverters.toString)

    def __init__(self) -> None:
        super().__init__()
        self._setDefault(dropLast=False, levelsJson="{}")

    def levels(self) -> dict[str, list[str]]:
        return json.loads(self.getOrDefault(self.levelsJson))


def indicator_name(column: str, level: str) -> str:
    return f"{column}_{level}"


class CategoryIndicators(Estimator, _IndicatorParams, DefaultParamsReadable, DefaultParamsWritable):
    """Learn the levels of ``inputCols`` (distinct non-NULL values, code-point order)."""

    @keyword_only
    def __init__(self, *, inputCols: list[str] | None = None, dropLast: bool = False) -> None:
        super().__init__()
        self._set(**self._input_kwargs)

    def _fit(self, dataset: DataFrame) -> "CategoryIndicatorsModel":
        levels = {}
        for c in self.getInputCols():
            values = [str(v) for v in distinct_values(dataset, c)]
            levels[c] = values[:-1] if self.getOrDefault(self.dropLast) else values
        model = CategoryIndicatorsModel()
        model._set(inputCols=self.getInputCols(), dropLast=self.getOrDefault(self.dropLast), levelsJson=json.dumps(levels))
        return model


class CategoryIndicatorsModel(Model, _IndicatorParams, DefaultParamsReadable, DefaultParamsWritable):
    """Indicator columns for the levels learned at fit time."""

    def _transform(self, dataset: DataFrame) -> DataFrame:
        present = set(dataset.columns)
        cols = {}
        for c, values in self.levels().items():
            for v in values:
                if c in present:
                    cols[indicator_name(c, v)] = F.coalesce((F.col(c).cast("string") == F.lit(v)).cast("int"), F.lit(0))
                else:
                    cols[indicator_name(c, v)] = F.lit(-1)
        return dataset.withColumns(cols) if cols else dataset


class RmsleEvaluator(Evaluator, HasPredictionCol, HasLabelCol, DefaultParamsReadable, DefaultParamsWritable):
    """Root mean squared log error, ``sqrt(mean((ln(p + 1) - ln(y + 1))^2))``; smaller is better.

    Rows without a prediction are not scored.  Usable wherever MLlib takes an
    evaluator, for example ``CrossValidator``.
    """

    @keyword_only
    def __init__(self, *, predictionCol: str = "prediction", labelCol: str = "label") -> None:
        super().__init__()
        self._set(**self._input_kwargs)

    def _evaluate(self, dataset: DataFrame) -> float:
        p, y = self.getPredictionCol(), self.getLabelCol()
        row = dataset.where(F.col(p).isNotNull()).agg(
            F.sqrt(F.avg(F.pow(F.log1p(F.col(p)) - F.log1p(F.col(y)), 2))).alias("r")
        ).first()
        return float("nan") if row is None or row["r"] is None else float(row["r"])

    def isLargerBetter(self) -> bool:
        return False
