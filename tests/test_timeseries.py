"""Seasonal means, bookends, segments and latest prices on small hand-made series."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from cardtide.operators import timeseries as ts

DAY = 86_400_000
TICK_SCHEMA = "cardname string, setname string, rarity string, ts_ms bigint, price double"


def _calendar(spark, seasons):
    return spark.createDataFrame(
        [(s, None, None, b * DAY, e * DAY) for s, b, e in seasons],
        "season int, begin_date date, end_date date, begin_ms bigint, end_ms bigint",
    )


def _ticks(spark, series):
    rows = [(k, "Set", "rare", d * DAY, float(p)) for k, pts in series.items() for d, p in pts]
    return spark.createDataFrame(rows, TICK_SCHEMA)


# One season from day 10 to day 20; the cases of the seasonal-average fixture.
CASES = {
    "A": [(5, 2), (12, 4), (16, 8)],
    "B": [(3, 7)],
    "C": [(15, 1), (17, 3)],
    "D": [(25, 9)],
    "E": [(5, 2), (10, 6)],
    "F": [(20, 5)],
    "G": [(12, 4), (20, 10)],
}


def _twa(spark, method):
    segs = ts.tick_segments(_ticks(spark, CASES))
    out = ts.season_weighted_average(segs, _calendar(spark, [(1, 10, 20)]), method)
    return {r["cardname"]: r["twa"] for r in out.collect()}


def test_trapezoid_cases(spark):
    got = _twa(spark, "trapezoid")
    assert got.keys() == {"A", "B", "C", "E", "F", "G"}
    assert got["A"] == pytest.approx(6.2)
    assert got["B"] == pytest.approx(7.0)
    assert got["C"] == pytest.approx(2.6)
    assert got["E"] == pytest.approx(6.0)
    assert got["F"] is None
    assert got["G"] == pytest.approx(4.0)


def test_step_cases(spark):
    got = _twa(spark, "step")
    assert got["A"] == pytest.approx(5.2)
    assert got["C"] == pytest.approx(2.2)
    assert got["G"] == pytest.approx(4.0)
    assert got["F"] is None


def test_plain_mean_excludes_bounds(spark):
    out = ts.season_mean(_ticks(spark, CASES), _calendar(spark, [(1, 10, 20)]))
    got = {r["cardname"]: (r["avg_price"], r["ticks"]) for r in out.collect()}
    assert got == {"A": (6.0, 2), "C": (2.0, 2), "G": (4.0, 1)}


def _brute_twa(points, b, e, method):
    """Direct statement: bookends, in-season ticks, ordered pairs, weights in 86.4 s units."""
    pts = sorted(set(points))
    before_b = [p for p in pts if p[0] < b]
    before_e = [p for p in pts if p[0] < e]
    chosen = []
    if before_b:
        last = max(before_b)
        chosen.append((b, 0, last[1]))
    if before_e:
        last = max(before_e)
        chosen.append((e, 0, last[1]))
    chosen += [(t, 1, p) for t, p in pts if b <= t <= e]
    keys = [(t, p) for t, _, p in sorted(chosen)]
    if not keys:
        return "none"
    sw = sv = 0
    for (t0, p0), (t1, p1) in zip(keys, keys[1:]):
        w = (t1 - t0) // 86_400
        sw += w
        sv += w * ((p0 + p1) / 2 if method == "trapezoid" else p0)
    return None if sw == 0 else sv / sw


@pytest.mark.parametrize("method", ["trapezoid", "step"])
def test_matches_brute_force_on_random_series(spark, method):
    rng = random.Random(11)
    seasons = [(1, 10, 20), (2, 21, 35), (3, 40, 41)]
    series = {}
    for k in range(25):
        n = rng.randint(1, 12)
        # Days on a coarse grid make repeated times and boundary ticks common.
        series[f"k{k}"] = [(rng.choice(range(0, 50, 2)) * DAY // 2, rng.choice([1.0, 2.0, 2.5, 3.0])) for _ in range(n)]
    rows = [(k, "Set", "rare", t, p) for k, pts in series.items() for t, p in pts]
    ticks = spark.createDataFrame(rows + rows[:5], TICK_SCHEMA)
    out = ts.season_weighted_average(ts.tick_segments(ticks), _calendar(spark, seasons), method)
    got = {(r["cardname"], r["season"]): r["twa"] for r in out.collect()}
    for k, pts in series.items():
        for s, b, e in seasons:
            want = _brute_twa(pts, b * DAY, e * DAY, method)
            if want == "none":
                assert (k, s) not in got
            elif want is None:
                assert got[(k, s)] is None
            else:
                assert got[(k, s)] == pytest.approx(want)


def test_segments_cross_time_buckets(spark):
    """Ticks inside one bucket and across empty buckets link to their true successors, whatever the bucket width."""
    hour, minute = 3_600_000, 60_000
    rows = [
        ("hot", "S", "rare", d * DAY + h * hour + m * minute, float(d % 5 + h + m))
        for d in range(0, 40, 3)
        for h in (0, 5)
        for m in (0, 30)
    ]
    df = spark.createDataFrame(rows, TICK_SCHEMA)
    results = []
    for width in (minute, hour, DAY, 30 * DAY):
        segs = ts.tick_segments(df, bucket_ms=width).orderBy("ts_ms").collect()
        assert len(segs) == len(rows)
        for a, b in zip(segs, segs[1:]):
            assert a["next_ts_ms"] == b["ts_ms"] and a["next_price"] == b["price"]
        assert segs[-1]["next_ts_ms"] is None
        results.append([tuple(r) for r in segs])
    assert all(r == results[0] for r in results)


def test_latest_prices_keep_ties(spark):
    ticks = spark.createDataFrame(
        [("c", "s", "rare", 1, 2.0), ("c", "s", "rare", 5, 3.0), ("c", "s", "rare", 5, 4.0), ("c", "s", "rare", 5, 4.0)],
        TICK_SCHEMA,
    )
    got = sorted((r["ts_ms"], r["price"]) for r in ts.latest_prices(ticks).collect())
    assert got == [(5, 3.0), (5, 4.0)]
    recent = ts.recent_price(ticks).first()
    assert (recent["ts_ms"], recent["price"]) == (5, 4.0)


def test_asof_bookends_take_highest_price_on_ties(spark):
    ticks = _ticks(spark, {"a": [(2, 1), (4, 3), (4, 5), (12, 9)]})
    out = ts.asof_bookends(ts.tick_segments(ticks), _calendar(spark, [(1, 10, 20)]))
    got = {r["boundary"]: (r["ts_ms"], r["price"]) for r in out.collect()}
    assert got == {"begin": (4 * DAY, 5.0), "end": (12 * DAY, 9.0)}


def test_monthly_median_is_exact(spark):
    ticks = spark.createDataFrame(
        [("c", "s", "rare", 0, 1.0), ("c", "s", "rare", 1, 2.0), ("c", "s", "rare", 2, 10.0), ("d", "s", "rare", 3, 3.0)],
        TICK_SCHEMA,
    )
    row = ts.monthly_price_stats(ticks).first()
    assert row["ticks"] == 4 and row["median_price"] == pytest.approx(2.5) and row["mean_price"] == pytest.approx(4.0)


def test_no_python_in_seasonal_plan(spark):
    segs = ts.tick_segments(_ticks(spark, CASES))
    plan = ts.season_weighted_average(segs, _calendar(spark, [(1, 10, 20)]))._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "ArrowEval" not in plan
    assert F is not None


def test_price_moves_edges(spark):
    series = {
        # 1 -> 1.5 is exactly 50 % (not more); 1.5 -> 4 is; 4 -> 0 is -100 %; a move from 0 has no share.
        "A": [(1, 1.0), (2, 1.5), (3, 4.0), (4, 0.0), (5, 9.0)],
        # Two prices at one time: the move between them has duration 0.
        "B": [(1, 2.0), (2, 2.0), (2, 5.0)],
    }
    out = ts.price_moves(ts.tick_segments(_ticks(spark, series)), 0.5)
    got = sorted((r["cardname"], r["prev_ts_ms"] // DAY, r["ts_ms"] // DAY, r["price"], r["duration_ms"]) for r in out.collect())
    assert got == [("A", 2, 3, 4.0, DAY), ("A", 3, 4, 0.0, DAY), ("B", 2, 2, 5.0, 0)]


def test_flagship_scan_is_pruned_and_filtered(spark, sf0001):
    from cardtide.plans import seasonal

    plan = seasonal.season_twa(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    scans = [line for line in plan.splitlines() if "FileScan parquet" in line and "price_ticks" in line]
    assert scans
    for line in scans:
        assert "EqualTo(version,2)" in line and "IsNotNull(price)" in line
    # Repeats are removed by a partial aggregation below the shuffle of the series' buckets,
    # and no shuffle sends single ticks.
    lines = plan.splitlines()
    dedupe = [
        i
        for i, line in enumerate(lines)
        if "Exchange hashpartitioning(" in line and "_bucket" in line
    ]
    assert dedupe and all("HashAggregate" in lines[i + 1] and "partial_collect_set" in lines[i + 1] for i in dedupe)
    assert not [line for line in lines if "Exchange hashpartitioning(" in line and "ts_ms" in line]
    assert "Python" not in plan
    # Seasons are found by an equi-join on time buckets, never by comparing every pair.
    assert "NestedLoopJoin" not in plan and "CartesianProduct" not in plan


def test_volatility_by_hand(spark):
    day = 86_400_000
    calendar = spark.createDataFrame([(1, 10 * day, 20 * day)], "season int, begin_ms long, end_ms long")
    rows = [("A", "S", "rare", d * day, p) for d, p in ((5, 2.0), (12, 4.0), (16, 8.0))]
    rows += [("B", "S", "rare", 3 * day, 7.0)]
    ticks = spark.createDataFrame(rows, "cardname string, setname string, rarity string, ts_ms long, price double")
    got = {r["cardname"]: (r["twa"], r["volatility"]) for r in ts.season_volatility(ts.tick_segments(ticks), calendar).collect()}
    assert got["A"] == pytest.approx((6.2, 1.8330), abs=1e-4)
    assert got["B"] == (7.0, 0.0)


def test_points_of_a_season_are_distinct_without_a_shuffle_of_ticks(spark):
    # A tick on a boundary repeats the price before it, another changes it.
    ticks = _ticks(spark, {"a": [(5, 1), (10, 1), (12, 2), (12, 2), (20, 3)]})
    segs = ts.tick_segments(ticks)
    want = [(10, 1.0), (12, 2.0), (20, 2.0), (20, 3.0)]
    out = ts.bookended_series(segs, _calendar(spark, [(1, 10, 20)]))
    assert sorted((r["ts_ms"] // DAY, r["price"]) for r in out.collect()) == want
    twice = ts.bookended_series(segs, _calendar(spark, [(1, 10, 20), (1, 11, 20)]))
    assert sorted((r["ts_ms"] // DAY, r["price"]) for r in twice.collect()) == sorted([*want, (11, 1.0)])


def test_volatility_shuffles_each_pair_of_points_once(spark):
    segs = ts.tick_segments(_ticks(spark, CASES))
    out = ts.season_volatility(segs, _calendar(spark, [(1, 10, 20)]))
    plan = out._jdf.queryExecution().executedPlan().toString()
    assert sum("Exchange hashpartitioning(" in line and "season" in line for line in plan.splitlines()) == 1
