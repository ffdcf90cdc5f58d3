"""Price-series operators: segments, as-of lookups, seasonal and latest prices.

Ticks are irregular: only price changes are stored.  A price therefore holds
from its tick until the next tick of the same series, and every seasonal
statistic is computed from *segments* ``[ts_ms, next_ts_ms)``.

Skew.  One card may hold a large share of all ticks, so nothing here puts a
whole series in one task.  Segments are built in two levels: the distinct ticks of
a series are gathered per time bucket, and only the first and last tick of every
non-empty bucket are compared with those of the neighbouring buckets.  Aggregates
are partial (map-side) before they shuffle.

Buckets are 30 days wide by default.  A bucket holds the distinct ticks of one card
in that time, however often they were stored, and names its card once; of a sparse
series, several ticks share one row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardtide.functions.prices import utc_instant, utc_month_start
from cardtide.operators.joins import interval_join
from cardtide.operators.ticks import KEY, TICK_COLUMNS

DAY_BUCKET_MS = 86_400_000
MONTH_BUCKET_MS = 30 * DAY_BUCKET_MS
# Weights of the time-weighted mean are whole multiples of this many milliseconds.
WEIGHT_QUANTUM_MS = 86_400


def tick_segments(ticks: DataFrame, key: list[str] = KEY, bucket_ms: int = MONTH_BUCKET_MS) -> DataFrame:
    """Each distinct tick with the next tick of its series: ``next_ts_ms, next_price``.

    Ticks of a series are ordered by ``(ts_ms, price)``; the last tick gets NULLs.
    Ticks are shuffled once, as one row per series and bucket; repeats are removed in
    each task before that.
    """
    # Non-NULL keys stated up front keep both uses of the buckets identical, so Spark
    # reuses one shuffle for the ticks inside a bucket and for its first and last tick.
    not_null = F.lit(True)
    for c in key:
        not_null = not_null & F.col(c).isNotNull()
    # Adding 0.0 makes a negative zero equal to zero.
    tick = F.struct("ts_ms", (F.col("price") + F.lit(0.0)).alias("price"))
    buckets = (
        ticks.where(not_null)
        .withColumn("_bucket", F.floor(F.col("ts_ms") / F.lit(bucket_ms)).cast("bigint"))
        .groupBy(*key, "_bucket")
        .agg(F.sort_array(F.collect_set(tick)).alias("_ticks"))
    )
    pairs = F.size("_ticks") - 1
    inside = buckets.select(
        *key, F.slice("_ticks", 1, pairs).alias("_tick"), F.slice("_ticks", 2, pairs).alias("_next")
    ).select(*key, F.inline(F.arrays_zip("_tick", "_next")))
    across = Window.partitionBy(*key).orderBy("_bucket")
    ends = buckets.select(*key, "_bucket", F.element_at("_ticks", 1).alias("_first"), F.element_at("_ticks", -1).alias("_tick"))
    between = ends.select(*key, "_tick", F.lead("_first").over(across).alias("_next"))
    return inside.union(between).select(
        *key, "_tick.ts_ms", "_tick.price", F.col("_next.ts_ms").alias("next_ts_ms"), F.col("_next.price").alias("next_price")
    )


def segments_with_duration(segments: DataFrame, key: list[str] = KEY) -> DataFrame:
    return segments.select(
        *key, "ts_ms", "price", "next_ts_ms", "next_price", (F.col("next_ts_ms") - F.col("ts_ms")).alias("duration_ms")
    )


def season_segments(segments: DataFrame, calendar: DataFrame) -> DataFrame:
    """Pairs of a segment and a season it touches: ``ts_ms <= E`` and the segment ends after ``B``.

    The segment that covers ``B`` carries the price in force before the season
    (the begin bookend); a segment running past ``E`` is cut at ``E``.
    """
    cal = calendar.select("season", F.col("begin_ms").alias("_B"), F.col("end_ms").alias("_E"))
    cond = (F.col("ts_ms") <= F.col("_E")) & (F.col("next_ts_ms").isNull() | (F.col("next_ts_ms") > F.col("_B")))
    return interval_join(segments, cal, "ts_ms", "next_ts_ms", "_B", "_E", cond)


def season_weighted_average(
    segments: DataFrame,
    calendar: DataFrame,
    method: str = "trapezoid",
    key: list[str] = KEY,
    quantum_ms: int = WEIGHT_QUANTUM_MS,
) -> DataFrame:
    """Time-weighted mean price per key and season.

    The points of a key in season ``[B, E]`` are the price in force at ``B``, every
    tick inside ``[B, E]`` and the price in force at ``E``.  Consecutive points are
    weighted by ``floor(dt_ms / quantum_ms)``; the trapezoid method averages the two
    prices of a pair, the step method holds the earlier one.  A season whose
    weights sum to zero gets NULL; a key with no tick up to ``E`` gets no row.

    Each clipped segment is one pair of points, so the mean is a single
    aggregation over segment-season pairs; no bookend rows are materialized.
    """
    return (
        season_pairs(segments, calendar, method, key, quantum_ms)
        .groupBy(*key, "season")
        .agg(F.sum(F.col("w") * F.col("v")).alias("_sv"), F.sum("w").alias("_sw"))
        .select(*key, "season", F.try_divide(F.col("_sv"), F.col("_sw")).alias("twa"))
    )


def season_pairs(
    segments: DataFrame, calendar: DataFrame, method: str, key: list[str] = KEY, quantum_ms: int = WEIGHT_QUANTUM_MS
) -> DataFrame:
    """Pairs of consecutive points per key and season: weight ``w`` and value ``v``."""
    if method not in ("trapezoid", "step"):
        raise ValueError(f"unknown method {method!r}")
    j = season_segments(segments, calendar)
    start = F.greatest(F.col("ts_ms"), F.col("_B"))
    end = F.least(F.coalesce(F.col("next_ts_ms"), F.col("_E")), F.col("_E"))
    w = F.floor((end - start) / F.lit(quantum_ms)).cast("bigint")
    if method == "trapezoid":
        p_end = F.when(F.col("next_ts_ms") < F.col("_E"), F.col("next_price")).otherwise(F.col("price"))
        value = (F.col("price") + p_end) / F.lit(2.0)
    else:
        value = F.col("price")
    return j.select(*key, "season", w.alias("w"), value.alias("v"))


def season_volatility(segments: DataFrame, calendar: DataFrame, key: list[str] = KEY) -> DataFrame:
    """Time-weighted mean and standard deviation of the price per key and season.

    The pairs of one card and season are shuffled once, as one row; they are the distinct
    ticks of that time.  Deviations below 1e-6 are rounding and count as 0.
    """
    seasons = season_pairs(segments, calendar, "trapezoid", key).groupBy(*key, "season").agg(
        F.try_divide(F.sum(F.col("w") * F.col("v")), F.sum("w")).alias("twa"),
        F.sum("w").alias("_w"),
        F.collect_list(F.struct("w", "v")).alias("_pairs"),
    )
    squares = F.aggregate("_pairs", F.lit(0.0), lambda total, p: total + p["w"] * (p["v"] - F.col("twa")) * (p["v"] - F.col("twa")))
    spread = seasons.select(*key, "season", "twa", F.sqrt(F.try_divide(squares, "_w")).alias("_sd"))
    return spread.select(*key, "season", "twa", F.when(F.col("_sd") < 1e-6, 0.0).otherwise(F.col("_sd")).alias("volatility"))


def price_moves(segments: DataFrame, min_change: float, key: list[str] = KEY) -> DataFrame:
    """Consecutive tick pairs whose price moved by more than ``min_change`` (a share) of the earlier price.

    Each segment is one move, from its tick to the next tick of the series (in
    series order, so two prices at one time form a move of duration 0).  The
    change is ``(price - prev_price) / prev_price``; a move from a zero price has
    no share and is never an event.
    """
    change = F.try_divide(F.col("next_price") - F.col("price"), F.col("price"))
    return segments.where(F.col("next_ts_ms").isNotNull()).select(
        *key,
        F.col("ts_ms").alias("prev_ts_ms"),
        F.col("price").alias("prev_price"),
        F.col("next_ts_ms").alias("ts_ms"),
        F.col("next_price").alias("price"),
        (F.col("next_ts_ms") - F.col("ts_ms")).alias("duration_ms"),
        change.alias("change"),
    ).where(F.abs(F.col("change")) > F.lit(float(min_change)))


def season_boundaries(calendar: DataFrame) -> DataFrame:
    """Two rows per season: its ``begin`` and ``end`` instants."""
    return calendar.select(
        "season",
        F.explode(
            F.array(
                F.struct(F.lit("begin").alias("boundary"), F.col("begin_ms").alias("boundary_ms")),
                F.struct(F.lit("end").alias("boundary"), F.col("end_ms").alias("boundary_ms")),
            )
        ).alias("_b"),
    ).select("season", "_b.boundary", "_b.boundary_ms")


def asof_bookends(segments: DataFrame, calendar: DataFrame, key: list[str] = KEY) -> DataFrame:
    """For each key and season boundary, the latest tick strictly before it (highest price on ties).

    A segment ``[ts, next)`` holds the price in force at boundary ``b`` exactly when
    ``ts < b <= next`` (or it is the last tick).  Because ticks at one time are
    ordered by price, only the highest of them has a later ``next``.
    """
    bounds = season_boundaries(calendar).withColumn("_b_end", F.col("boundary_ms"))
    cond = (F.col("ts_ms") < F.col("boundary_ms")) & (
        F.col("next_ts_ms").isNull() | (F.col("next_ts_ms") >= F.col("boundary_ms"))
    )
    j = interval_join(segments, bounds, "ts_ms", "next_ts_ms", "boundary_ms", "_b_end", cond)
    return j.select(*key, "season", "boundary", "boundary_ms", "ts_ms", "price")


def prices_before(ticks: DataFrame, events: DataFrame, key: list[str] = KEY, at: str = "at_ms", bucket_ms: int = DAY_BUCKET_MS) -> DataFrame:
    """The latest price strictly before each event, where every series has event times of its own.

    ``events`` holds ``key`` and the time ``at``; repeats count once, and an event without an earlier
    tick has no row.  At equal times the highest price holds.

    A series is never sorted.  Its ticks shrink to the last one of each day, in each task first;
    an event takes the last of the days before its own, or a tick of its own day.
    """
    events = events.select(*key, F.col(at).alias("_at")).distinct().withColumn("_day", F.floor(F.col("_at") / bucket_ms))
    ticks = ticks.withColumn("_day", F.floor(F.col("ts_ms") / bucket_ms))
    latest = F.max(F.struct("ts_ms", "price")).alias("_last")
    days = ticks.groupBy(*key, "_day").agg(latest).withColumnRenamed("_day", "_tick_day")
    earlier = days.join(events, key).where("_tick_day < _day").select(*key, "_at", "_last")
    same_day = ticks.join(events, [*key, "_day"]).where("ts_ms < _at").select(*key, "_at", F.struct("ts_ms", "price").alias("_last"))
    found = earlier.union(same_day).groupBy(*key, "_at").agg(F.max("_last").alias("_last"))
    return found.select(*key, F.col("_at").alias(at), "_last.ts_ms", "_last.price")


def ticks_in_season(ticks: DataFrame, calendar: DataFrame, key: list[str] = KEY, closed: bool = True) -> DataFrame:
    """Distinct ticks with the seasons containing them, ``[B, E]`` (or ``(B, E)`` when not closed)."""
    cal = calendar.select("season", F.col("begin_ms").alias("_B"), F.col("end_ms").alias("_E"))
    if closed:
        cond = (F.col("ts_ms") >= F.col("_B")) & (F.col("ts_ms") <= F.col("_E"))
    else:
        cond = (F.col("ts_ms") > F.col("_B")) & (F.col("ts_ms") < F.col("_E"))
    pts = ticks.select(*key, "ts_ms", "price").dropDuplicates([*key, "ts_ms", "price"])
    j = interval_join(pts, cal, "ts_ms", None, "_B", "_E", cond)
    return j.select(*key, "season", "ts_ms", "price")


def bookended_series(segments: DataFrame, calendar: DataFrame, key: list[str] = KEY) -> DataFrame:
    """Distinct points a time-weighted mean uses: bookends at ``B`` and ``E`` plus in-season ticks.

    Only a tick on a boundary can repeat a bookend, so only the points on boundaries are compared.
    """
    ends = asof_bookends(segments, calendar, key).select(
        *key, "season", F.col("boundary_ms").alias("ts_ms"), "price"
    )
    bounds = season_boundaries(calendar).select("season", "boundary_ms")
    at_bounds = segments.join(bounds, F.col("ts_ms") == F.col("boundary_ms")).select(*key, "season", "ts_ms", "price")
    cal = calendar.select("season", F.col("begin_ms").alias("_B"), F.col("end_ms").alias("_E"))
    within = (F.col("ts_ms") > F.col("_B")) & (F.col("ts_ms") < F.col("_E"))
    inside = interval_join(segments.select(*key, "ts_ms", "price"), cal, "ts_ms", None, "_B", "_E", within)
    points = ends.unionByName(at_bounds).distinct().unionByName(inside.select(*key, "season", "ts_ms", "price"))
    # A season listed twice may hold one tick in both of its ranges.
    listed_twice = not calendar.groupBy("season").count().where("count > 1").isEmpty()
    return points.distinct() if listed_twice else points


def season_mean(ticks: DataFrame, calendar: DataFrame, key: list[str] = KEY) -> DataFrame:
    """Plain mean and count of distinct ticks strictly inside each season."""
    inside = ticks_in_season(ticks, calendar, key, closed=False)
    return inside.groupBy(*key, "season").agg(
        F.avg("price").alias("avg_price"), F.count(F.lit(1)).cast("bigint").alias("ticks")
    )


def latest_prices(ticks: DataFrame, key: list[str] = KEY) -> DataFrame:
    """Every distinct price observed at each key's latest time.

    The greatest time per key shrinks to one row per key before its shuffle; the ticks
    at that time are then picked from a second read, so no series is shuffled or sorted.
    """
    last = ticks.groupBy(*[F.col(c).alias(f"_{c}") for c in key]).agg(F.max("ts_ms").alias("_last"))
    same = F.col("ts_ms") == F.col("_last")
    for c in key:
        same = same & F.col(c).eqNullSafe(F.col(f"_{c}"))
    return ticks.join(last, same).select(*key, "ts_ms", "price").distinct()


def recent_price(ticks: DataFrame, key: list[str] = KEY) -> DataFrame:
    """The single most recent price per key: latest time, highest price at that time."""
    top = ticks.groupBy(*key).agg(F.max(F.struct("ts_ms", "price")).alias("_top"))
    return top.select(*key, F.col("_top.ts_ms").alias("ts_ms"), F.col("_top.price").alias("price"))


def first_and_last_price(ticks: DataFrame, key: list[str]) -> DataFrame:
    """Price at the earliest and at the latest time per key, the highest price on equal times."""
    neg = F.struct(F.col("ts_ms"), (-F.col("price")).alias("neg"))
    agg = ticks.groupBy(*key).agg(F.min(neg).alias("_first"), F.max(F.struct("ts_ms", "price")).alias("_last"))
    return agg.select(*key, (-F.col("_first.neg")).alias("before"), F.col("_last.price").alias("after"))


def card_history(ticks_raw_version: DataFrame, cardname: str, setname: str) -> DataFrame:
    """One card's stored ticks with readable UTC instants (NULL and NaN prices kept as NULL)."""
    from cardtide.functions.prices import epoch_ms_from_text

    ts = epoch_ms_from_text("timestamp")
    price = F.when(~F.isnan("price"), F.col("price"))
    return (
        ticks_raw_version.where((F.col("cardname") == F.lit(cardname)) & (F.col("setname") == F.lit(setname)))
        .select(ts.alias("ts_ms"), price.alias("price"), "rarity")
        .where(F.col("ts_ms").isNotNull())
        .distinct()
        .select("ts_ms", utc_instant("ts_ms").alias("ts"), "price", "rarity")
    )


def monthly_price_stats(ticks: DataFrame, key: list[str] = KEY) -> DataFrame:
    """Mean and exact median of distinct ticks per rarity and UTC month.

    ``median`` keeps one counter per distinct price, so its buffer is bounded by
    the price grid, not by the number of ticks.
    """
    pts = ticks.select(*key, "ts_ms", "price").dropDuplicates([*key, "ts_ms", "price"])
    return (
        pts.withColumn("month", utc_month_start("ts_ms"))
        .groupBy("rarity", "month")
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("ticks"),
            F.avg("price").alias("mean_price"),
            F.median("price").alias("median_price"),
        )
    )


__all__ = [
    "TICK_COLUMNS",
    "asof_bookends",
    "bookended_series",
    "card_history",
    "first_and_last_price",
    "latest_prices",
    "monthly_price_stats",
    "price_moves",
    "prices_before",
    "recent_price",
    "season_mean",
    "season_volatility",
    "season_weighted_average",
    "segments_with_duration",
    "tick_segments",
    "ticks_in_season",
]
