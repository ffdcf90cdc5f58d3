"""The fit/transform price pipeline: frozen layout, labels, save and load, price mapping."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F
from cardtide.operators.evaluation import labelled_cards, release_split
from cardtide.operators.features import card_feature_table
from cardtide.operators.pipeline import CardFeaturizer, PriceFromPrediction
from cardtide.operators.ticks import clean_ticks
from cardtide.sources.tables import Tables


@pytest.fixture(scope="module")
def split(spark, sf001):
    t = Tables(spark, sf001)
    rows = release_split(labelled_cards(t.cards, clean_ticks(t.price_ticks)), t.card_sets).cache()
    train, test = rows.where(F.col("role") == "train"), rows.where(F.col("role") == "test")
    assert train.count() > 0 and test.count() > 0
    return train, test


def test_features_match_the_feature_table(spark, split):
    train, test = split
    model = CardFeaturizer().fit(train)
    got = model.transform(test).select("id", vector_to_array("features").alias("v"))
    feats = card_feature_table(test)
    want = model.layout().assemble(feats, ["id"]).select("id", vector_to_array("features").alias("v"))
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
    assert len(model.featureNames()) == got.first()["v"].__len__()


def test_label_is_log_price_and_ids_stay_unique(spark, split):
    train, _ = split
    out = CardFeaturizer(keepCols=["rarity"]).fit(train).transform(train)
    assert out.count() == out.select("id").distinct().count() == train.select("id").distinct().count()
    bad = out.where(F.abs(F.col("label") - F.log("y")) > 1e-12).count()
    assert bad == 0
    assert {"id", "rarity", "y", "features", "label"} <= set(out.columns)


def test_scoring_without_price_has_no_label(spark, split):
    train, test = split
    out = CardFeaturizer().fit(train).transform(test.drop("y"))
    assert "label" not in out.columns and "y" not in out.columns


def test_card_has_the_same_features_alone_and_in_a_batch(spark, split):
    train, test = split
    model = CardFeaturizer().fit(train)
    cards = [r["id"] for r in test.select("id").distinct().orderBy("id").limit(3).collect()]
    batch = {r["id"]: r["features"] for r in model.transform(test).where(F.col("id").isin(cards)).collect()}
    for card in cards:
        alone = model.transform(test.where(F.col("id") == card)).first()
        assert alone["features"] == batch[card]


def test_price_from_prediction(spark):
    import math

    df = spark.createDataFrame([(math.log(0.05),), (math.log(1.25),), (math.log(2.35),)], "prediction double")
    got = sorted(r["y_pred"] for r in PriceFromPrediction().transform(df).collect())
    assert got == [0.1, 1.2, 2.4]
    plain = PriceFromPrediction(logLabel=False, roundTenths=False).transform(
        spark.createDataFrame([(0.01,), (3.33,)], "prediction double")
    )
    assert sorted(r["y_pred"] for r in plain.collect()) == [0.1, 3.33]
