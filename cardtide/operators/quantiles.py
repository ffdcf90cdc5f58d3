"""Exact quantiles of groups of any size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Ranges of values per unit of their natural logarithm.
RANGES = 1000


def value_range(value: str) -> Column:
    """Number of a short range of values; it never falls as the value rises."""
    size = F.least(F.log1p(F.abs(value)), F.lit(1000.0))
    return (F.signum(value) * F.floor(size * RANGES)).cast("bigint")


def exact_quantiles(rows: DataFrame, key: str, value: str, shares: dict[str, float]) -> DataFrame:
    """Quantiles of ``value`` per ``key``, one column per entry of ``shares``, interpolated between neighbours.

    Equal values are counted first, and the counts are summed over short ranges of values.  The
    sums tell which ranges hold the quantiles, and only the values in those are put in order.
    ``value`` must not be null or NaN.
    """
    counts = rows.groupBy(key, value).agg(F.count(F.lit(1)).alias("_n")).withColumn("_range", value_range(value))
    ranges = counts.groupBy(key, "_range").agg(F.sum("_n").alias("_n"))
    group = Window.partitionBy(key)
    ranges = ranges.withColumn("_before", F.sum("_n").over(group.orderBy("_range")) - F.col("_n")).withColumn("_all", F.sum("_n").over(group))
    # A quantile lies between two places in the order of values, nearer to the one with more weight.
    places = []
    for name, share in shares.items():
        place = F.lit(share) * (F.col("_all") - 1)
        low, part = F.floor(place), place - F.floor(place)
        places += [F.struct(F.lit(name).alias("name"), (low + i).alias("place"), w.alias("weight")) for i, w in ((0, 1 - part), (1, part))]
    wanted = ranges.select(F.col(key).alias("_key"), F.col("_range").alias("_in"), "_before", "_n", F.inline(F.array(*places))).where(
        "weight > 0 and place >= _before and place < _before + _n"
    )
    wanted = wanted.groupBy("_key", "_in", "_before").agg(F.collect_list(F.struct("name", "place", "weight")).alias("_places"))
    ordered = Window.partitionBy(key, "_range").orderBy(value)
    # Null-safe equality adds no filter to one use of the counts, so Spark shuffles them once for both.
    same = F.col(key).eqNullSafe(F.col("_key")) & F.col("_range").eqNullSafe(F.col("_in"))
    inside = counts.join(wanted, same).withColumn("_end", F.col("_before") + F.sum("_n").over(ordered))
    found = inside.select(key, value, "_n", "_end", F.inline("_places")).where("place < _end and place >= _end - _n")
    part = F.col("weight") * F.col(value)
    return found.groupBy(key).agg(*[F.sum(F.when(F.col("name") == name, part)).alias(name) for name in shares])
