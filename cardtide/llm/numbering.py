"""Consecutive numbers for the rows of a table, without bringing them into one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardtide.llm.storage import stored

_PLACE = (1 << 33) - 1


def number_rows(df: DataFrame, order: list[Column], group: Column | None = None) -> DataFrame:
    """Add ``_row_no``: 0, 1, ... in the order of ``order``, within each ``group`` if one is given.

    The rows are split into sorted ranges, which may cut a large group; each range
    counts its own rows, and the counts of the ranges before it are added.  The sorted
    table is written to the shared folder first, so that numbers never change when a
    lost task runs again.  Rows that are equal in ``order`` take their numbers in any order.
    """
    keyed = df.withColumn("_group", F.lit("") if group is None else F.coalesce(F.concat(F.lit("="), group.cast("string")), F.lit("")))
    keys = [F.col("_group"), *order]
    ranges = keyed.repartitionByRange(*keys).sortWithinPartitions(*keys).withColumn("_at", F.monotonically_increasing_id())
    table = stored(ranges, "numbered")
    part, place = F.shiftright("_at", 33), F.col("_at").bitwiseAND(_PLACE)
    counts = table.groupBy(part.alias("_part"), "_group").agg(F.count("*").alias("_rows"), F.min(place).alias("_first"))
    before = F.sum("_rows").over(Window.partitionBy("_group").orderBy("_part")) - F.col("_rows")
    shifts = counts.select("_part", "_group", (before - F.col("_first")).alias("_shift"))
    joined = table.withColumn("_part", part).join(shifts, ["_part", "_group"])
    return joined.withColumn("_row_no", place + F.col("_shift")).drop("_part", "_group", "_at", "_shift")
