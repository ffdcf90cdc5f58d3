"""Market operators: legality masks, market sizes, rarity scales and normalization.

A card's seasonal price counts towards the tournament market only in seasons in
which its set is legal.  The legal-set list is a small dimension (a handful of
sets per season), so Spark broadcasts it by its size; all fact-side work is
partial aggregation.
"""

from __future__ import annotations

import warnings

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardtide.operators.calendar import fold_name, legal_set_keys
from cardtide.operators.ticks import KEY

# Prior price scale of each rarity tier, used before any seasonal mean is known.
RARITY_PRIORS = {"mythic": 10.0, "rare": 1.5, "uncommon": 0.5, "common": 0.2}


def distinct_values(df: DataFrame, col: str) -> list:
    """Sorted distinct non-NULL values of a category column, such as rarities or type-line words."""
    return sorted(r[0] for r in df.select(col).where(F.col(col).isNotNull()).distinct().collect())


def legal_mask(seasonal: DataFrame, season_sets: DataFrame, setname: str = "setname") -> DataFrame:
    """Add ``legal`` (set legal in that season, folded names) and ``legal_price``."""
    legal = legal_set_keys(season_sets).withColumn("_legal", F.lit(True))
    joined = seasonal.withColumn("set_key", fold_name(setname)).join(legal, ["season", "set_key"], "left")
    is_legal = F.coalesce(F.col("_legal"), F.lit(False))
    return (
        joined.withColumn("legal", is_legal)
        .withColumn("legal_price", F.when(F.col("legal"), F.col("twa")))
        .drop("set_key", "_legal")
    )


def with_constant_list(df: DataFrame, name: str, values: list) -> DataFrame:
    """Repeat every row once per value of a short, known list (a tiny grid without a join)."""
    return df.withColumn(name, F.explode(F.array(*[F.lit(v) for v in values])))


def market_size(masked: DataFrame, seasons: DataFrame, rarities: list[str]) -> DataFrame:
    """Summed legal seasonal price per season and rarity, plus a total row (rarity NULL).

    Every calendar season gets a row for every listed rarity and a total; an
    empty sum is 0.
    """
    per = masked.where(F.col("legal") & F.col("twa").isNotNull()).groupBy("season", "rarity").agg(
        F.sum("twa").alias("_m")
    )
    # Each sum counts for its rarity and for the total, so the prices are computed once.
    both = F.explode(F.array("rarity", F.lit(None).cast("string"))).alias("rarity")
    sums = per.select("season", both, "_m").groupBy("season", "rarity").agg(F.sum("_m").alias("_m"))
    cal = seasons.select(F.col("season").cast("int").alias("season")).distinct()
    grid = with_constant_list(cal, "rarity", rarities).unionByName(cal.withColumn("rarity", F.lit(None).cast("string")))
    return grid.join(sums, grid["season"].eqNullSafe(sums["season"]) & grid["rarity"].eqNullSafe(sums["rarity"]), "left").select(
        grid["season"], grid["rarity"], F.coalesce(sums["_m"], F.lit(0.0)).alias("market")
    )


def rarity_season_mean(masked: DataFrame, legal_only: bool = True) -> DataFrame:
    """Mean of non-NULL seasonal prices per rarity and season (legal keys only by default)."""
    df = masked.where(F.col("twa").isNotNull())
    if legal_only:
        df = df.where(F.col("legal"))
    return df.groupBy("rarity", "season").agg(
        F.avg("twa").alias("mean_price"), F.count(F.lit(1)).cast("bigint").alias("cards")
    )


def season_totals(seasonal: DataFrame) -> DataFrame:
    """Sum and count of non-NULL seasonal prices per rarity and season, no legality mask."""
    return (
        seasonal.where(F.col("twa").isNotNull())
        .groupBy("rarity", "season")
        .agg(F.sum("twa").alias("total"), F.count(F.lit(1)).cast("bigint").alias("cards"))
    )


def forecast_market(series: DataFrame, cutoff: int, next_sets: int = 5) -> float | None:
    """Least-squares forecast of the market at ``cutoff + 1`` from ``(season, n, y)`` rows.

    Regressors: intercept, season, n, n^2, sqrt(n), sin(n).  While n takes at most
    five levels, these functions of n span the level indicators, so the fit is
    the within-level model: ``mean_y(n) + b * (t - mean_s(n))`` with ``b`` the
    pooled within-level slope, computed here with two small aggregations.  With
    more levels the full design is solved by MLlib's linear regression.
    """
    data = series.where(F.col("season") <= F.lit(cutoff)).select(
        F.col("season").cast("double").alias("s"), F.col("n").cast("double").alias("n"), F.col("y").cast("double").alias("y")
    )
    levels = distinct_values(data, "n")
    t = float(cutoff + 1)
    if len(levels) <= 5 and float(next_sets) in levels:
        by_n = data.groupBy("n").agg(F.avg("s").alias("ms"), F.avg("y").alias("my"))
        dev = data.join(by_n, "n").select(
            ((F.col("s") - F.col("ms")) * (F.col("y") - F.col("my"))).alias("sxy"),
            ((F.col("s") - F.col("ms")) * (F.col("s") - F.col("ms"))).alias("sxx"),
        )
        sums = dev.agg(F.sum("sxy").alias("sxy"), F.sum("sxx").alias("sxx")).first()
        b = (sums["sxy"] / sums["sxx"]) if sums["sxx"] else 0.0
        row = by_n.where(F.col("n") == F.lit(float(next_sets))).first()
        return float(row["my"] + b * (t - row["ms"]))
    if float(next_sets) not in levels:
        warnings.warn("next_sets was not seen in training; the forecast depends on the solver", stacklevel=2)
    from pyspark.ml.feature import VectorAssembler
    from pyspark.ml.regression import LinearRegression

    def basis(df: DataFrame) -> DataFrame:
        return df.select(
            "s", "n", "y", (F.col("n") ** 2).alias("n2"), F.sqrt("n").alias("nr"), F.sin("n").alias("ns")
        )

    assembler = VectorAssembler(inputCols=["s", "n", "n2", "nr", "ns"], outputCol="features")
    model = LinearRegression(featuresCol="features", labelCol="y", regParam=0.0, solver="normal").fit(
        assembler.transform(basis(data))
    )
    point = data.sparkSession.createDataFrame([(t, float(next_sets), 0.0)], "s double, n double, y double")
    return float(model.transform(assembler.transform(basis(point))).first()["prediction"])


def priors_frame(df_like: DataFrame, priors: dict[str, float] = RARITY_PRIORS) -> DataFrame:
    spark = df_like.sparkSession
    return spark.createDataFrame([(k, float(v)) for k, v in priors.items()], "rarity string, prior double")


def rarity_scaler(season_means: DataFrame, cutoff: int | None = None, priors: dict[str, float] = RARITY_PRIORS) -> DataFrame:
    """Exponentially weighted mean of seasonal means per rarity, seeded with a prior.

    For each present mean ``m`` in season order, ``scale = (3 * scale + m) / 4``.
    The fold runs over one short list per rarity (at most one entry per season).
    """
    means = season_means.where(F.col("mean_price").isNotNull())
    if cutoff is not None:
        means = means.where(F.col("season") <= F.lit(cutoff))
    lists = means.groupBy("rarity").agg(F.sort_array(F.collect_list(F.struct("season", "mean_price"))).alias("_ms"))
    pri = priors_frame(season_means, priors)
    joined = pri.join(lists, "rarity", "left")
    fold = F.aggregate(
        F.coalesce(F.col("_ms"), F.array().cast("array<struct<season:int,mean_price:double>>")),
        F.col("prior"),
        lambda acc, x: (acc * F.lit(3.0) + x["mean_price"]) / F.lit(4.0),
    )
    return joined.select("rarity", fold.alias("scale"))


def to_power(df: DataFrame, scales: DataFrame, price: str = "twa", rarity: str = "rarity") -> DataFrame:
    """Add ``price_power = price * scale[mythic] / scale[rarity]`` and its inverse ``price_back``.

    A rarity without a scale keeps its price (factor 1 both ways).
    """
    # The scale table has one row per prior rarity, so a whole-table window is tiny.
    mythic = F.max(F.when(F.col("rarity") == "mythic", F.col("scale"))).over(Window.partitionBy())
    factors = scales.select(F.col("rarity").alias("_fr"), (mythic / F.col("scale")).alias("_f"))
    # One row per prior rarity by construction, so the broadcast needs no count.
    small = F.broadcast(factors)
    out = df.join(small, df[rarity] == small["_fr"], "left")
    f = F.coalesce(F.col("_f"), F.lit(1.0))
    return (
        out.withColumn("price_power", F.col(price) * f)
        .withColumn("price_back", F.col("price_power") / f)
        .drop("_fr", "_f")
    )


def normalize_to_market(prices: DataFrame, market: float, next_sets: int = 5, group: str = "setname", floor: float = 0.1) -> DataFrame:
    """Scale prices so each group sums to ``market / next_sets``; floor applied last.

    Group sums are a partial aggregation joined back to the rows, so a group
    holding a large share of all rows is never gathered into one task.
    """
    target = F.lit(float(market) / float(next_sets))
    sums = prices.groupBy(group).agg(F.sum("price").alias("_sum"))
    scaled = F.when(F.col("_sum") == 0, F.lit(floor)).otherwise(
        F.greatest(F.col("price") * target / F.col("_sum"), F.lit(floor))
    )
    return prices.join(sums, group, "left").withColumn("normalized", scaled).drop("_sum")


def pivot_seasons(seasonal: DataFrame, seasons: list[int], value: str, key: list[str] = KEY) -> DataFrame:
    """Wide table: one row per key, column ``s<N>`` holding season N's value."""
    wide = seasonal.groupBy(*key).pivot("season", seasons).agg(F.first(value))
    return wide.select(*key, *[F.col(str(s)).cast("double").alias(f"s{s}") for s in seasons])
