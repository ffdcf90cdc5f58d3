"""Seasonal time-weighted means from summaries of short time spans.

Time is cut at the bounds of all seasons and at the start of every year of 365 days, so
a span lies either inside a season or outside it.  A series' summary of a span is its first
and last tick and the weighted sum between them.  A new tick, late or not, changes the
summary of its own span alone; what lies between two spans follows from their last and
first ticks when the means are read.
"""

from __future__ import annotations

import json
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardtide.operators import timeseries as ts
from cardtide.operators.joins import interval_join
from cardtide.operators.ticks import KEY
from cardtide.streaming.incremental import key_bucket

DAY_MS = 86_400_000
YEAR_MS = 365 * DAY_MS
_TICK = "struct<ts_ms:bigint,price:double>"
SPAN_SUMMARY = f"cardname string, setname string, rarity string, span bigint, first {_TICK}, last {_TICK}, value double, weight bigint"


def in_spans(ticks: DataFrame, calendar: DataFrame) -> DataFrame:
    """Add ``span``, the start of the span that holds the tick."""
    year = F.col("ts_ms") - F.col("ts_ms") % F.lit(YEAR_MS)
    bounds = {int(b) // DAY_MS for r in calendar.select("begin_ms", "end_ms").collect() for b in r if b is not None}
    if not bounds:
        return ticks.withColumn("span", year)
    # Seasons begin and end at midnight, so a table with one entry a day finds the latest bound.
    first, last = min(bounds), max(bounds)
    latest = list(accumulate(range(first, last + 1), lambda bound, day: day if day in bounds else bound))
    table = F.from_json(F.lit(json.dumps([day * DAY_MS for day in latest])), "array<bigint>")
    day = F.floor(F.col("ts_ms") / F.lit(DAY_MS)) - F.lit(first)
    return ticks.withColumn("span", F.greatest(year, F.get(table, F.least(day, F.lit(last - first)).cast("int"))))


def span_bucket(buckets: int) -> Column:
    """Number of the year and group of series that a row with ``span`` belongs to."""
    return F.floor(F.col("span") / F.lit(YEAR_MS)) * F.lit(buckets) + key_bucket(KEY, buckets)


def summarize_spans(ticks: DataFrame) -> DataFrame:
    """First tick, last tick, weighted sum and weight of every series and span."""
    weight = F.floor((F.col("next_ts_ms") - F.col("ts_ms")) / F.lit(ts.WEIGHT_QUANTUM_MS))
    value = weight * (F.col("price") + F.col("next_price")) / 2
    tick = F.struct("ts_ms", "price")
    return ts.tick_segments(ticks, [*KEY, "span"]).groupBy(*KEY, "span").agg(
        F.min(tick).alias("first"),
        F.max(tick).alias("last"),
        F.coalesce(F.sum(value), F.lit(0.0)).alias("value"),
        F.coalesce(F.sum(weight), F.lit(0)).alias("weight"),
    )


def season_means(summaries: DataFrame, calendar: DataFrame) -> DataFrame:
    """The time-weighted mean of every series and season, equal to that of the ticks themselves."""
    following = F.lead("first").over(Window.partitionBy(*KEY).orderBy("span"))
    between = summaries.withColumn("_next", following).select(
        *KEY, "last.ts_ms", "last.price", F.col("_next.ts_ms").alias("next_ts_ms"), F.col("_next.price").alias("next_price")
    )
    # A first tick on the last instant of a season gives the season a row, though no weight.
    firsts = summaries.select(
        *KEY, "first.ts_ms", "first.price", F.try_add("first.ts_ms", F.lit(1)).alias("next_ts_ms"), F.col("first.price").alias("next_price")
    )
    pairs = ts.season_pairs(between.unionByName(firsts), calendar, "trapezoid")
    seasons = calendar.select("season", "begin_ms", "end_ms")
    covered = (F.col("span") >= F.col("begin_ms")) & (F.col("span") < F.col("end_ms"))
    within = interval_join(summaries.where("weight > 0"), seasons, "span", None, "begin_ms", "end_ms", covered)
    parts = pairs.select(*KEY, "season", (F.col("w") * F.col("v")).alias("value"), F.col("w").alias("weight"))
    parts = parts.unionByName(within.select(*KEY, "season", "value", "weight"))
    return parts.groupBy(*KEY, "season").agg(F.try_divide(F.sum("value"), F.sum("weight")).alias("twa"))
