"""Labels, splits, baselines and scores for card price models.

Randomness is a hash of ``(seed, id)``: a row's split or fold never depends on
partitioning, task order or retries, so a lost executor recomputes exactly the
same assignment.  Scores are single aggregations; cross-validation of the
rarity-mean baseline needs no loop over folds (per-fold sums are subtracted
from the totals).
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardtide.functions.prices import round_tenths_half_even
from cardtide.operators import timeseries as ts
from cardtide.operators.catalog import landed_catalog
from cardtide.operators.market import RARITY_PRIORS

HEX_DIGITS = 8
HEX_RANGE = 16**HEX_DIGITS


def hash_hex(seed: int, id_col: str = "id") -> Column:
    """First eight hex digits of ``md5("<seed>:<id>")``; uniform over ids, fixed per (seed, id)."""
    return F.substring(F.md5(F.concat(F.lit(f"{int(seed)}:"), F.col(id_col))), 1, HEX_DIGITS)


def hex_threshold(fraction: float) -> str:
    return format(min(int(round(fraction * HEX_RANGE)), HEX_RANGE - 1), f"0{HEX_DIGITS}x")


def is_test(seed: int, test_fraction: float, id_col: str = "id") -> Column:
    """True for about ``test_fraction`` of ids (compares fixed-width hex, i.e. numbers)."""
    return hash_hex(seed, id_col) < F.lit(hex_threshold(test_fraction))


def fold_of(seed: int, k: int, id_col: str = "id") -> Column:
    """Fold 1..k of an id: equal slices of the hash range."""
    h = hash_hex(seed, id_col)
    expr = F.lit(k)
    for f in range(k - 1, 0, -1):
        expr = F.when(h < F.lit(hex_threshold(f / k)), F.lit(f)).otherwise(expr)
    return expr


def labelled_cards(cards: DataFrame, clean_ticks_v: DataFrame) -> DataFrame:
    """Landed catalog rows with ``y``: the highest price at the latest time of the exact-name series."""
    recent = ts.recent_price(clean_ticks_v, key=["cardname", "setname"]).select(
        "cardname", "setname", F.col("price").alias("y")
    )
    return landed_catalog(cards).join(recent, ["cardname", "setname"], "inner").where(F.col("y") > 0)


def release_split(labelled: DataFrame, card_sets: DataFrame, cutoff: str = "2019-01-01") -> DataFrame:
    """Add ``role``: train for sets released before ``cutoff``, test on or after; undated rows drop.

    A set that is listed twice has its earliest date.
    """
    sets = card_sets.groupBy(F.col("name").alias("setname")).agg(F.min("released_at").alias("released_at"))
    small = sets
    role = F.when(F.col("released_at") < F.to_date(F.lit(cutoff)), "train").when(
        F.col("released_at") >= F.to_date(F.lit(cutoff)), "test"
    )
    return labelled.join(small, "setname", "inner").withColumn("role", role).where(F.col("role").isNotNull())


def priors_frame(spark: SparkSession, priors: dict[str, float] = RARITY_PRIORS) -> DataFrame:
    return spark.createDataFrame([(k, float(v)) for k, v in priors.items()], "rarity string, prior double")


def baseline_mean(train: DataFrame, test: DataFrame, priors: dict[str, float] = RARITY_PRIORS) -> DataFrame:
    """Predict the training mean of the rarity; an unseen rarity gets its prior (NULL without one)."""
    means = train.groupBy("rarity").agg(F.avg("y").alias("_m"))
    # One row per prior rarity, a bound fixed by construction.
    pri = F.broadcast(priors_frame(test.sparkSession, priors))
    return (
        test.join(means, "rarity", "left")
        .join(pri, "rarity", "left")
        .withColumn("y_pred", F.coalesce("_m", "prior"))
        .drop("_m", "prior")
    )


def baseline_log_mean(train: DataFrame, test: DataFrame) -> DataFrame:
    """Geometric mean per rarity (e when unseen), floored at 0.1 and rounded to tenths, halves to even."""
    means = train.groupBy("rarity").agg(F.exp(F.avg(F.log("y"))).alias("_g"))
    g = F.coalesce(F.col("_g"), F.lit(math.e))
    return test.join(means, "rarity", "left").withColumn(
        "y_pred", round_tenths_half_even(F.greatest(g, F.lit(0.1)))
    ).drop("_g")


def log_error(pred: str = "y_pred", actual: str = "y") -> Column:
    return F.log1p(F.col(pred)) - F.log1p(F.col(actual))


def rmsle(df: DataFrame, pred: str = "y_pred", actual: str = "y") -> DataFrame:
    """One row: ``rmsle`` over rows with a prediction, and ``n`` rows scored."""
    scored = df.where(F.col(pred).isNotNull())
    return scored.agg(
        F.sqrt(F.avg(F.pow(log_error(pred, actual), 2))).alias("rmsle"), F.count(F.lit(1)).cast("bigint").alias("n")
    )


def residuals(df: DataFrame) -> DataFrame:
    return df.withColumn("log_diff", F.abs(log_error())).withColumn("abs_diff", F.abs(F.col("y_pred") - F.col("y")))


def top_errors(res: DataFrame, k: int = 10) -> DataFrame:
    """The k largest absolute log errors (ties by id), ranked 1..k; a top-k, so only k rows leave each task."""
    top = res.where(F.col("log_diff").isNotNull()).orderBy(F.desc("log_diff"), "id").limit(k)
    from pyspark.sql import Window

    # At most k rows remain, so a single ordered window over them is tiny.
    w = Window.orderBy(F.desc("log_diff"), "id")
    return top.select(F.row_number().over(w).alias("rank"), "id", "rarity", "y", "y_pred", "log_diff")


def price_histogram(df: DataFrame, bins: int = 30) -> DataFrame:
    """Shared equal-width histogram of actual and predicted prices; empty bins count 0."""
    values = df.select(F.lit("actual").alias("series"), F.col("y").alias("v")).unionByName(
        df.where(F.col("y_pred").isNotNull()).select(F.lit("predicted").alias("series"), F.col("y_pred").alias("v"))
    )
    # One aggregate row: the shared range of both series.
    row = values.agg(F.min("v").alias("lo"), F.max("v").alias("hi")).first()
    spark = df.sparkSession
    if row is None or row["lo"] is None:
        return spark.createDataFrame([], "series string, bin int, lower double, count bigint")
    lo, hi = float(row["lo"]), float(row["hi"])
    width = (hi - lo) / bins
    b = F.lit(1) if hi == lo else F.least(F.floor((F.col("v") - F.lit(lo)) / F.lit(width)).cast("int") + 1, F.lit(bins))
    counts = values.groupBy("series", b.alias("bin")).agg(F.count(F.lit(1)).alias("_n"))
    grid = spark.createDataFrame(
        [(s, i, lo + (i - 1) * width) for s in ("actual", "predicted") for i in range(1, bins + 1)],
        "series string, bin int, lower double",
    )
    return grid.join(counts, ["series", "bin"], "left").select(
        "series", "bin", "lower", F.coalesce("_n", F.lit(0)).cast("bigint").alias("count")
    )


def cross_validate_baseline(labelled: DataFrame, k: int = 5, seed: int = 42, priors: dict[str, float] = RARITY_PRIORS) -> DataFrame:
    """RMSLE of the rarity-mean baseline on each of k hash folds, plus fold 0 with the mean score.

    The model fitted without fold f is ``(total - fold f) / (count - fold f)`` per
    rarity, so all k fits come from one grouped aggregation.
    """
    rows = labelled.select("id", "rarity", "y", fold_of(seed, k).alias("fold"))
    per = rows.groupBy("fold", "rarity").agg(F.sum("y").alias("s"), F.count(F.lit(1)).alias("c"))
    tot = per.groupBy("rarity").agg(F.sum("s").alias("ts"), F.sum("c").alias("tc"))
    other = per.join(tot, "rarity").select(
        "fold", "rarity", F.try_divide(F.col("ts") - F.col("s"), (F.col("tc") - F.col("c")).cast("double")).alias("_m")
    )
    # One row per prior rarity, a bound fixed by construction.
    pri = F.broadcast(priors_frame(labelled.sparkSession, priors))
    pred = (
        rows.join(other, ["fold", "rarity"], "left")
        .join(pri, "rarity", "left")
        .withColumn("y_pred", F.coalesce("_m", "prior"))
        .where(F.col("y_pred").isNotNull())
    )
    scores = pred.groupBy("fold").agg(
        F.count(F.lit(1)).cast("bigint").alias("n"), F.sqrt(F.avg(F.pow(log_error(), 2))).alias("rmsle")
    )
    mean = scores.agg(F.sum("n").cast("bigint").alias("n"), F.avg("rmsle").alias("rmsle")).withColumn("fold", F.lit(0))
    return scores.unionByName(mean).select(F.col("fold").cast("int").alias("fold"), "n", "rmsle")
