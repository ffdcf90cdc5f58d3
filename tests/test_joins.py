"""The bucketed range join gives the same pairs as a join on the plain condition."""

from __future__ import annotations

from pyspark.sql import functions as F

from cardtide.operators import joins, timeseries as ts
from cardtide.operators.calendar import season_calendar
from cardtide.operators.ticks import clean_ticks
from cardtide.sources.tables import Tables


def test_interval_join_matches_plain_condition(spark, sf001):
    t = Tables(spark, sf001)
    ticks = clean_ticks(t.price_ticks)
    segs = ts.tick_segments(ticks).cache()
    cal = season_calendar(t.seasons).select("season", F.col("begin_ms").alias("_B"), F.col("end_ms").alias("_E"))
    cond = (F.col("ts_ms") <= F.col("_E")) & (F.col("next_ts_ms").isNull() | (F.col("next_ts_ms") > F.col("_B")))
    a = joins.interval_join(segs, cal, "ts_ms", "next_ts_ms", "_B", "_E", cond)
    b = segs.join(F.broadcast(cal), cond)
    assert a.count() == b.count() > 0
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    point_cond = (F.col("ts_ms") >= F.col("_B")) & (F.col("ts_ms") <= F.col("_E"))
    c = joins.interval_join(ticks, cal, "ts_ms", None, "_B", "_E", point_cond)
    d = ticks.join(F.broadcast(cal), point_cond)
    assert c.exceptAll(d).count() == 0 and d.exceptAll(c).count() == 0
    segs.unpersist()
