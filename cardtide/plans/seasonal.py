"""Seasonal price jobs: time-weighted and plain seasonal means, bookends, latest prices.

Each job reads the landed tables of a folder and returns a DataFrame.  The
``*_SQL`` constants restate the result in plain SQL over the same tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardtide.operators import timeseries as ts
from cardtide.operators.calendar import season_calendar
from cardtide.operators.ticks import clean_ticks
from cardtide.plans.sql_fragments import CALENDAR_CTE, TWA_POINTS_CTES, clean_ticks_cte, twa_sql
from cardtide.sources.tables import Tables


def _ticks(spark: SparkSession, tables_dir: str, version: int | None = 2) -> DataFrame:
    return clean_ticks(Tables(spark, tables_dir).price_ticks, version)


def _calendar(spark: SparkSession, tables_dir: str) -> DataFrame:
    return season_calendar(Tables(spark, tables_dir).seasons)


def seasonal_twa_frame(spark: SparkSession, tables_dir: str, version: int = 2, method: str = "trapezoid") -> DataFrame:
    segs = ts.tick_segments(_ticks(spark, tables_dir, version))
    return ts.season_weighted_average(segs, _calendar(spark, tables_dir), method)


def season_twa(spark: SparkSession, tables_dir: str, version: int = 2) -> DataFrame:
    """Trapezoidal time-weighted mean price of every card in every season.

    Prices in force before a season are carried into it; weights are whole
    86.4-second units of elapsed time.
    """
    return seasonal_twa_frame(spark, tables_dir, version, "trapezoid")


SEASON_TWA_SQL = twa_sql(2, "trapezoid")


def season_twa_step(spark: SparkSession, tables_dir: str, version: int = 2) -> DataFrame:
    """Step-wise time-weighted mean: each price is held until the next point."""
    return seasonal_twa_frame(spark, tables_dir, version, "step")


SEASON_TWA_STEP_SQL = twa_sql(2, "step")


def season_avg(spark: SparkSession, tables_dir: str, version: int = 2) -> DataFrame:
    """Plain mean and count of each card's distinct ticks strictly inside each season."""
    return ts.season_mean(_ticks(spark, tables_dir, version), _calendar(spark, tables_dir))


SEASON_AVG_SQL = f"""WITH {clean_ticks_cte(2)},
{CALENDAR_CTE}
SELECT t.cardname, t.setname, t.rarity, c.season, avg(t.price) AS avg_price, count(*) AS ticks
FROM ticks t JOIN cal c ON t.ts_ms > c.b AND t.ts_ms < c.e
GROUP BY ALL"""


def most_ticked_card(ticks: DataFrame) -> tuple[str, str] | None:
    """The (cardname, setname) with the most distinct ticks; ties go to the smallest names."""
    row = (
        ticks.distinct()
        .groupBy("cardname", "setname")
        .agg(F.count(F.lit(1)).alias("n"))
        .orderBy(F.desc("n"), "cardname", "setname")
        .first()
    )
    return None if row is None else (row["cardname"], row["setname"])


def card_twa(
    spark: SparkSession, tables_dir: str, cardname: str | None = None, setname: str | None = None, version: int = 2
) -> DataFrame:
    """Trapezoidal seasonal mean of one card (every rarity it is stored under).

    Without a card, the card with the most ticks is used.  The card filter is
    pushed into the Parquet scan.
    """
    ticks = _ticks(spark, tables_dir, version)
    if cardname is None or setname is None:
        picked = most_ticked_card(ticks)
        if picked is None:
            return spark.createDataFrame([], "rarity string, season int, twa double")
        cardname, setname = picked
    one = ticks.where((F.col("cardname") == F.lit(cardname)) & (F.col("setname") == F.lit(setname)))
    twa = ts.season_weighted_average(ts.tick_segments(one), _calendar(spark, tables_dir))
    return twa.select("rarity", "season", "twa")


CARD_TWA_SQL = f"""WITH {clean_ticks_cte(2, "all_ticks")},
chosen AS (
  SELECT cardname, setname FROM all_ticks GROUP BY ALL ORDER BY count(*) DESC, cardname, setname LIMIT 1
),
ticks AS (SELECT a.* FROM all_ticks a JOIN chosen USING (cardname, setname)),
{CALENDAR_CTE},
{TWA_POINTS_CTES}
SELECT rarity, season,
       CASE WHEN sum((nts - ts_ms) // 86400) = 0 THEN NULL
            ELSE sum((nts - ts_ms) // 86400 * (price + np) / 2.0) / sum((nts - ts_ms) // 86400) END AS twa
FROM paired GROUP BY rarity, season"""


def price_volatility(spark: SparkSession, tables_dir: str, version: int = 2) -> DataFrame:
    """How much each card's price swings within each season, around its time-weighted mean."""
    segs = ts.tick_segments(_ticks(spark, tables_dir, version))
    return ts.season_volatility(segs, _calendar(spark, tables_dir))


PRICE_VOLATILITY_SQL = f"""WITH {clean_ticks_cte(2)},
{CALENDAR_CTE},
{TWA_POINTS_CTES},
pairs AS (SELECT cardname, setname, rarity, season, (nts - ts_ms) // 86400 AS w, (price + np) / 2.0 AS v FROM paired),
means AS (SELECT cardname, setname, rarity, season, sum(w * v) / nullif(sum(w), 0) AS twa FROM pairs GROUP BY ALL),
spread AS (
  SELECT cardname, setname, rarity, season, twa, sqrt(sum(w * (v - twa) * (v - twa)) / nullif(sum(w), 0)) AS sd
  FROM pairs JOIN means USING (cardname, setname, rarity, season) GROUP BY ALL
)
SELECT cardname, setname, rarity, season, twa, CASE WHEN sd < 1e-6 THEN 0.0 ELSE sd END AS volatility FROM spread"""


def asof_bookends(spark: SparkSession, tables_dir: str, version: int = 2) -> DataFrame:
    """Price in force just before every season boundary, per card, with unlimited lookback."""
    segs = ts.tick_segments(_ticks(spark, tables_dir, version))
    return ts.asof_bookends(segs, _calendar(spark, tables_dir))


ASOF_BOOKENDS_SQL = f"""WITH {clean_ticks_cte(2)},
{CALENDAR_CTE},
bounds AS (
  SELECT season, 'begin' AS boundary, b AS boundary_ms FROM cal
  UNION ALL SELECT season, 'end', e FROM cal
)
SELECT t.cardname, t.setname, t.rarity, x.season, x.boundary, x.boundary_ms,
       max({{'t': t.ts_ms, 'p': t.price}}).t AS ts_ms, max({{'t': t.ts_ms, 'p': t.price}}).p AS price
FROM ticks t JOIN bounds x ON t.ts_ms < x.boundary_ms
GROUP BY ALL"""


def bookended_series(spark: SparkSession, tables_dir: str, version: int = 2) -> DataFrame:
    """Distinct points of each card and season that a time-weighted mean uses."""
    segs = ts.tick_segments(_ticks(spark, tables_dir, version))
    return ts.bookended_series(segs, _calendar(spark, tables_dir))


BOOKENDED_SERIES_SQL = f"""WITH {clean_ticks_cte(2)},
{CALENDAR_CTE},
bounds AS (
  SELECT season, b AS bound FROM cal UNION ALL SELECT season, e AS bound FROM cal
),
bookends AS (
  SELECT t.cardname, t.setname, t.rarity, x.season, x.bound AS ts_ms,
         max({{'t': t.ts_ms, 'p': t.price}}).p AS price
  FROM ticks t JOIN bounds x ON t.ts_ms < x.bound
  GROUP BY ALL
)
SELECT * FROM bookends
UNION
SELECT t.cardname, t.setname, t.rarity, c.season, t.ts_ms, t.price
FROM ticks t JOIN cal c ON t.ts_ms BETWEEN c.b AND c.e"""


def ticks_in_season(spark: SparkSession, tables_dir: str, version: int = 2) -> DataFrame:
    """Distinct ticks assigned to the seasons whose closed interval contains them."""
    return ts.ticks_in_season(_ticks(spark, tables_dir, version), _calendar(spark, tables_dir))


TICKS_IN_SEASON_SQL = f"""WITH {clean_ticks_cte(2)},
{CALENDAR_CTE}
SELECT t.cardname, t.setname, t.rarity, c.season, t.ts_ms, t.price
FROM ticks t JOIN cal c ON t.ts_ms BETWEEN c.b AND c.e"""


def tick_segments(spark: SparkSession, tables_dir: str, version: int = 2) -> DataFrame:
    """Every distinct tick with the next tick's time and price and the time until it."""
    return ts.segments_with_duration(ts.tick_segments(_ticks(spark, tables_dir, version)))


TICK_SEGMENTS_SQL = f"""WITH {clean_ticks_cte(2)}
SELECT cardname, setname, rarity, ts_ms, price,
       lead(ts_ms) OVER w AS next_ts_ms, lead(price) OVER w AS next_price,
       lead(ts_ms) OVER w - ts_ms AS duration_ms
FROM ticks
WINDOW w AS (PARTITION BY cardname, setname, rarity ORDER BY ts_ms, price)"""


def price_change_events(spark: SparkSession, tables_dir: str, version: int = 2, min_change: float = 0.5) -> DataFrame:
    """Ticks at which a card's price moved by more than ``min_change`` of the previous tick's price.

    Moves are taken between consecutive distinct ticks of a series (ordered by
    time, then price), with the earlier tick, the duration and the relative change;
    the default flags moves of more than 50 percent either way.
    """
    return ts.price_moves(ts.tick_segments(_ticks(spark, tables_dir, version)), min_change)


PRICE_CHANGE_EVENTS_SQL = f"""WITH {clean_ticks_cte(2)},
m AS (
  SELECT cardname, setname, rarity, lag(ts_ms) OVER w AS prev_ts_ms, lag(price) OVER w AS prev_price, ts_ms, price
  FROM ticks
  WINDOW w AS (PARTITION BY cardname, setname, rarity ORDER BY ts_ms, price)
)
SELECT cardname, setname, rarity, prev_ts_ms, prev_price, ts_ms, price, ts_ms - prev_ts_ms AS duration_ms,
       (price - prev_price) / prev_price AS change
FROM m
WHERE prev_ts_ms IS NOT NULL AND prev_price <> 0 AND abs((price - prev_price) / prev_price) > 0.5"""


def latest_prices(spark: SparkSession, tables_dir: str, version: int = 2) -> DataFrame:
    """Latest stored price of every card, keeping every price seen at the latest time."""
    return ts.latest_prices(_ticks(spark, tables_dir, version))


LATEST_PRICES_SQL = f"""WITH {clean_ticks_cte(2)}
SELECT t.cardname, t.setname, t.rarity, t.ts_ms, t.price
FROM ticks t
JOIN (SELECT cardname, setname, rarity, max(ts_ms) AS m FROM ticks GROUP BY ALL) l
  ON t.cardname = l.cardname AND t.setname = l.setname AND t.rarity = l.rarity AND t.ts_ms = l.m"""


def monthly_price_stats(spark: SparkSession, tables_dir: str, version: int = 2) -> DataFrame:
    """Mean and exact median of distinct ticks per rarity and UTC calendar month."""
    return ts.monthly_price_stats(_ticks(spark, tables_dir, version))


MONTHLY_PRICE_STATS_SQL = f"""WITH {clean_ticks_cte(2)}
SELECT rarity, CAST(date_trunc('month', make_timestamp(ts_ms * 1000)) AS DATE) AS month,
       count(*) AS ticks, avg(price) AS mean_price, median(price) AS median_price
FROM ticks GROUP BY ALL"""


def card_history(
    spark: SparkSession, tables_dir: str, cardname: str | None = None, setname: str | None = None, version: int = 2
) -> DataFrame:
    """One card's stored history with UTC instants; without a card, the most-ticked card."""
    raw = Tables(spark, tables_dir).price_ticks.where(F.col("version") == F.lit(version))
    if cardname is None or setname is None:
        picked = most_ticked_card(_ticks(spark, tables_dir, version))
        if picked is None:
            return spark.createDataFrame([], "ts_ms bigint, ts timestamp, price double, rarity string")
        cardname, setname = picked
    return ts.card_history(raw, cardname, setname)


CARD_HISTORY_SQL = f"""WITH {clean_ticks_cte(2, "all_ticks")},
chosen AS (
  SELECT cardname, setname FROM all_ticks GROUP BY ALL ORDER BY count(*) DESC, cardname, setname LIMIT 1
)
SELECT DISTINCT TRY_CAST(trim(p.timestamp) AS BIGINT) AS ts_ms,
       make_timestamp(TRY_CAST(trim(p.timestamp) AS BIGINT) * 1000) AS ts,
       CASE WHEN isnan(p.price) THEN NULL ELSE p.price END AS price, p.rarity
FROM price_ticks p JOIN chosen c ON p.cardname = c.cardname AND p.setname = c.setname
WHERE p.version = 2 AND regexp_full_match(trim(p.timestamp), '[0-9]+')"""


def fill_recent_prices(spark: SparkSession, tables_dir: str, version: int = 2) -> DataFrame:
    """Every catalog printing with its single most recent stored price and time (any rarity)."""
    t = Tables(spark, tables_dir)
    recent = ts.recent_price(_ticks(spark, tables_dir, version), key=["cardname", "setname"])
    cards = t.cards.select("id", F.col("name").alias("cardname"), F.col("set_name").alias("setname")).dropDuplicates(["id"])
    return cards.join(recent, ["cardname", "setname"], "left").select(
        "id", "cardname", "setname", F.col("ts_ms").alias("recent_ts_ms"), F.col("price").alias("recent_price")
    )


FILL_RECENT_PRICES_SQL = f"""WITH {clean_ticks_cte(2)},
recent AS (
  SELECT cardname, setname, max({{'t': ts_ms, 'p': price}}) AS top FROM ticks GROUP BY ALL
)
SELECT c.id, c.name AS cardname, c.set_name AS setname, r.top.t AS recent_ts_ms, r.top.p AS recent_price
FROM (SELECT DISTINCT id, name, set_name FROM cards) c
LEFT JOIN recent r ON r.cardname = c.name AND r.setname = c.set_name"""
