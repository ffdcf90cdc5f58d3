import math
import random

import pytest
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import functions as F

from cardtide.operators import own_models as own
from cardtide.operators.side_by_side import held_out_predictions


@pytest.fixture(scope="module")
def cards(spark):
    rng = random.Random(5)
    rows = [(str(i), rng.choice(["rare", "common"]), i % 3 + 1, float(rng.randrange(9)), float(rng.randrange(2))) for i in range(400)]
    frame = spark.createDataFrame(rows, "id string, rarity string, fold int, a double, b double")
    frame = frame.withColumn("y", F.exp(F.col("a") * (F.col("b") + 1) / 5))
    return VectorAssembler(inputCols=["a", "b"], outputCol="features").transform(frame).cache()


def test_series_without_another_fold_has_no_prediction(cards):
    rows = cards.where("rarity = 'common' or fold = 1").withColumn("label", F.col("y")).withColumn("series", F.col("rarity"))
    found = held_out_predictions(rows, 3, ["rarity"], trees=2).groupBy("rarity").agg(F.count("prediction").alias("n")).collect()
    assert {r["rarity"]: r["n"] > 0 for r in found} == {"common": True, "rare": False}


def test_comparison_needs_few_jobs_however_many_folds(spark, cards):
    def jobs() -> int:
        return len(spark.sparkContext.statusTracker().getJobIdsForGroup(None))

    before = jobs()
    scores = own.compare_models(cards.drop("fold"), own.tree_models(trees=10), k=8)
    # One job for each level of 10 trees of 4 models is 120; single fits would take 96 times 30 jobs.
    assert jobs() - before < 500
    assert all(s.error is None and math.isfinite(s.value) for s in scores.values())
    assert scores["spot_gbt_log"].value < scores[own.BASELINE].value
