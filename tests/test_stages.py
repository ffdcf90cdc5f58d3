"""Fitted indicator stages: frozen levels, missing columns, save and load."""

from __future__ import annotations

import tempfile

from cardtide.operators.stages import CategoryIndicators, CategoryIndicatorsModel


def test_levels_are_frozen_and_persisted(spark):
    train = spark.createDataFrame([("1", "x", "a"), ("2", "y", "b"), ("3", None, "c")], "id string, layout string, kind string")
    model = CategoryIndicators(inputCols=["layout", "kind"], dropLast=True).fit(train)
    score = spark.createDataFrame([("4", "y"), ("5", "z")], "id string, layout string")
    got = {r["id"]: (r["layout_x"], r["kind_a"], r["kind_b"]) for r in model.transform(score).collect()}
    assert got == {"4": (0, -1, -1), "5": (0, -1, -1)}
    assert "layout_y" not in model.transform(score).columns
    path = tempfile.mkdtemp(prefix="cardtide-stage-") + "/model"
    model.save(path)
    again = CategoryIndicatorsModel.load(path)
    assert again.levels() == {"layout": ["x"], "kind": ["a", "b"]}


def test_rmsle_evaluator(spark):
    import math

    from cardtide.operators.stages import RmsleEvaluator

    df = spark.createDataFrame([(math.e - 1, 0.0), (0.0, 0.0), (None, 5.0)], "prediction double, label double")
    ev = RmsleEvaluator()
    assert abs(ev.evaluate(df) - math.sqrt(0.5)) < 1e-9
    assert not ev.isLargerBetter()
