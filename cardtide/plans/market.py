"""Legality and market jobs: legal prices, market sizes, scales, seasonal matrices and refreshes.

The seasonal price of a card is its trapezoidal time-weighted mean per season
(see :func:`cardtide.plans.seasonal.season_twa`).  These jobs mask it by
tournament legality, total it into a market, learn per-rarity scales and widen
it into one column per season.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardtide.operators import calendar as calendar_ops
from cardtide.operators import market as mk
from cardtide.operators import timeseries as ts
from cardtide.operators.calendar import fold_name, legal_set_keys
from cardtide.operators.market import forecast_market
from cardtide.operators.ticks import KEY, clean_ticks
from cardtide.plans.seasonal import _calendar, _ticks, seasonal_twa_frame
from cardtide.plans.sql_fragments import CALENDAR_CTE, clean_ticks_cte, twa_sql
from cardtide.session import materialize, work_dir
from cardtide.sources import sinks
from cardtide.sources.tables import Tables


def _indent(sql: str) -> str:
    return sql.replace("\n", "\n  ")


TWA_CTE = f"twa AS (\n  {_indent(twa_sql(2, 'trapezoid'))}\n)"
LEGAL_CTE = "legal AS (SELECT DISTINCT season, lower(trim(setname)) AS k FROM season_sets)"
MASKED_CTE = """masked AS (
  SELECT t.*, l.k IS NOT NULL AS legal, CASE WHEN l.k IS NOT NULL THEN t.twa END AS legal_price
  FROM twa t LEFT JOIN legal l ON l.season = t.season AND l.k = lower(trim(t.setname))
)"""


def masked_prices(spark: SparkSession, tables_dir: str, version: int = 2) -> DataFrame:
    twa = seasonal_twa_frame(spark, tables_dir, version)
    return mk.legal_mask(twa, Tables(spark, tables_dir).season_sets)


def stored_twa(spark: SparkSession, tables_dir: str, version: int = 2) -> DataFrame:
    """Seasonal prices (those that exist), stored for jobs that select by set or read them twice.

    A condition on the set would otherwise move below the pairing of ticks with their
    successors, on one side only, and the ticks would be read once for each side.
    """
    return materialize(seasonal_twa_frame(spark, tables_dir, version).where(F.col("twa").isNotNull()))


def stored_masked_prices(spark: SparkSession, tables_dir: str, version: int = 2) -> DataFrame:
    return mk.legal_mask(stored_twa(spark, tables_dir, version), Tables(spark, tables_dir).season_sets)


# --- calendar and legality -------------------------------------------------


def season_legality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The season calendar joined to its legal sets, as one long clean relation."""
    t = Tables(spark, tables_dir)
    return calendar_ops.season_legality(t.seasons, t.season_sets, t.card_sets)


SEASON_LEGALITY_SQL = f"""WITH {CALENDAR_CTE},
known AS (SELECT lower(trim(name)) AS k, min(name) AS known_name FROM card_sets GROUP BY 1),
legal AS (
  SELECT s.season, lower(trim(s.setname)) AS k, coalesce(min(kn.known_name), min(trim(s.setname))) AS setname
  FROM season_sets s LEFT JOIN known kn ON kn.k = lower(trim(s.setname))
  GROUP BY 1, 2
)
SELECT c.season, c.begin_date, c.end_date, c.b AS begin_ms, c.e AS end_ms, l.setname
FROM cal c JOIN legal l ON l.season = c.season"""


def unmatched_legal_sets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Legality set names that match no known set, with their case/space-insensitive match."""
    t = Tables(spark, tables_dir)
    return calendar_ops.unmatched_legal_sets(t.season_sets, t.card_sets)


UNMATCHED_LEGAL_SETS_SQL = """SELECT s.setname, count(DISTINCT s.season) AS seasons,
       (SELECT min(c.name) FROM card_sets c WHERE lower(trim(c.name)) = lower(trim(s.setname))) AS normalized_match
FROM season_sets s
WHERE s.setname NOT IN (SELECT name FROM card_sets WHERE name IS NOT NULL)
GROUP BY s.setname"""


def legal_set_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of distinct legal sets per season."""
    t = Tables(spark, tables_dir)
    return calendar_ops.legal_set_count(t.seasons, t.season_sets)


LEGAL_SET_COUNT_SQL = """SELECT s.season, count(DISTINCT lower(trim(l.setname))) AS n_sets
FROM (SELECT DISTINCT season FROM seasons) s LEFT JOIN season_sets l ON l.season = s.season
GROUP BY s.season"""


def season_basis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Square, square root and sine of each season's number of legal sets."""
    t = Tables(spark, tables_dir)
    return calendar_ops.season_basis(t.seasons, t.season_sets)


SEASON_BASIS_SQL = f"""SELECT season, n_sets AS n, pow(n_sets, 2)::DOUBLE AS n_sq, sqrt(n_sets) AS n_sqrt, sin(n_sets) AS n_sin
FROM ({LEGAL_SET_COUNT_SQL})"""


# --- legality masks and market sizes -----------------------------------------


def legal_prices(spark: SparkSession, tables_dir: str, version: int = 2) -> DataFrame:
    """Seasonal prices masked by legality: illegal seasons get a missing price, not zero."""
    return masked_prices(spark, tables_dir, version).select(*KEY, "season", "twa", "legal", "legal_price")


LEGAL_PRICES_SQL = f"""WITH {TWA_CTE},
{LEGAL_CTE},
{MASKED_CTE}
SELECT cardname, setname, rarity, season, twa, legal, legal_price FROM masked"""


def _rarities_v2(spark: SparkSession, tables_dir: str, version: int = 2) -> list[str]:
    raw = Tables(spark, tables_dir).price_ticks.where(F.col("version") == F.lit(version))
    return mk.distinct_values(raw, "rarity")


def market_size_frame(spark: SparkSession, tables_dir: str, version: int = 2, masked: DataFrame | None = None) -> DataFrame:
    masked = stored_masked_prices(spark, tables_dir, version) if masked is None else masked
    return mk.market_size(masked, Tables(spark, tables_dir).seasons, _rarities_v2(spark, tables_dir, version))


def standard_market_size(spark: SparkSession, tables_dir: str, version: int = 2) -> DataFrame:
    """Summed legal seasonal price per season and rarity, with an all-rarity total (rarity NULL)."""
    return market_size_frame(spark, tables_dir, version)


STANDARD_MARKET_SIZE_SQL = f"""WITH {TWA_CTE},
{LEGAL_CTE},
{MASKED_CTE},
rar AS (SELECT DISTINCT rarity FROM price_ticks WHERE version = 2 AND rarity IS NOT NULL),
cal AS (SELECT DISTINCT season FROM seasons),
m AS (SELECT season, rarity, sum(twa) AS s FROM masked WHERE legal AND twa IS NOT NULL GROUP BY ALL)
SELECT c.season, r.rarity, coalesce(m.s, 0.0) AS market
FROM cal c CROSS JOIN rar r LEFT JOIN m ON m.season = c.season AND m.rarity = r.rarity
UNION ALL
SELECT c.season, NULL AS rarity, coalesce((SELECT sum(s) FROM m WHERE m.season = c.season), 0.0) AS market
FROM cal c"""


def rarity_season_mean(spark: SparkSession, tables_dir: str, legal_only: bool = True, version: int = 2) -> DataFrame:
    """Mean seasonal price per rarity and season over legal cards (or all cards)."""
    return mk.rarity_season_mean(stored_masked_prices(spark, tables_dir, version), legal_only)


RARITY_SEASON_MEAN_SQL = f"""WITH {TWA_CTE},
{LEGAL_CTE},
{MASKED_CTE}
SELECT rarity, season, avg(twa) AS mean_price, count(*) AS cards
FROM masked WHERE twa IS NOT NULL AND legal GROUP BY ALL"""


def season_totals(spark: SparkSession, tables_dir: str, version: int = 2) -> DataFrame:
    """Total seasonal price and card count per rarity and season, without a legality mask."""
    return mk.season_totals(seasonal_twa_frame(spark, tables_dir, version))


SEASON_TOTALS_SQL = f"""WITH {TWA_CTE}
SELECT rarity, season, sum(twa) AS total, count(*) AS cards FROM twa WHERE twa IS NOT NULL GROUP BY ALL"""


# --- seasonal matrices and refresh outputs -----------------------------------


def _season_list(spark: SparkSession, tables_dir: str) -> list[int]:
    return mk.distinct_values(Tables(spark, tables_dir).seasons, "season")


def season_matrix(spark: SparkSession, tables_dir: str, version: int = 2) -> DataFrame:
    """Wide table of each card's plain in-season mean, one ``s<N>`` column per season."""
    means = ts.season_mean(_ticks(spark, tables_dir, version), _calendar(spark, tables_dir))
    return mk.pivot_seasons(means, _season_list(spark, tables_dir), "avg_price")


def _wide_sql(source_cte: str, value: str, n: int = 32) -> str:
    cols = ",\n  ".join(f"max(CASE WHEN season = {i} THEN {value} END) AS s{i}" for i in range(1, n + 1))
    return f"""WITH {source_cte}
SELECT cardname, setname, rarity,
  {cols}
FROM src GROUP BY cardname, setname, rarity"""


SEASON_MATRIX_SQL = _wide_sql(
    f"""{clean_ticks_cte(2)},
{CALENDAR_CTE},
src AS (
  SELECT t.cardname, t.setname, t.rarity, c.season, avg(t.price) AS v
  FROM ticks t JOIN cal c ON t.ts_ms > c.b AND t.ts_ms < c.e GROUP BY ALL
)""",
    "v",
)


def seasonal_matrix_frame(spark: SparkSession, tables_dir: str, version: int = 2) -> DataFrame:
    twa = seasonal_twa_frame(spark, tables_dir, version)
    return mk.pivot_seasons(twa, _season_list(spark, tables_dir), "twa")


def matrix_schema(seasons: list[int]) -> T.StructType:
    fields = [T.StructField(c, T.StringType()) for c in KEY]
    fields += [T.StructField(f"s{s}", T.DoubleType()) for s in seasons]
    return T.StructType(fields)


def refresh_seasonal_averages(spark: SparkSession, tables_dir: str, out_dir: str, version: int = 2) -> str:
    """Write the seasonal matrix of one version as CSV, one output per rarity; returns its folder.

    The refresh is a new snapshot, which takes the place of the version's previous one.
    """
    path = f"{out_dir.rstrip('/')}/version={version}"
    return sinks.write_csv_by(seasonal_matrix_frame(spark, tables_dir, version), path, "rarity")


def write_seasonal_averages(spark: SparkSession, tables_dir: str, out_dir: str | None = None, version: int = 2) -> DataFrame:
    """Whole seasonal refresh: time-weighted matrix written per rarity, then read back."""
    out = out_dir or work_dir(spark, "seasonal-refresh")
    path = refresh_seasonal_averages(spark, tables_dir, out, version)
    return sinks.read_csv_outputs(spark, path, matrix_schema(_season_list(spark, tables_dir)))


WRITE_SEASONAL_AVERAGES_SQL = _wide_sql(f"{TWA_CTE},\nsrc AS (SELECT * FROM twa)", "twa")


def combine_rarities(
    spark: SparkSession,
    tables_dir: str,
    rarities: tuple[str, ...] = ("common", "uncommon", "rare", "mythic"),
    out_dir: str | None = None,
    version: int = 2,
) -> DataFrame:
    """Read the per-rarity refresh outputs back as one table; a missing rarity fails the job."""
    out = out_dir or work_dir(spark, "seasonal-refresh")
    path = refresh_seasonal_averages(spark, tables_dir, out, version)
    schema = matrix_schema(_season_list(spark, tables_dir))
    return sinks.read_csv_outputs(spark, path, schema, "rarity", list(rarities))


COMBINE_RARITIES_SQL = _wide_sql(
    f"{TWA_CTE},\nsrc AS (SELECT * FROM twa WHERE rarity IN ('common', 'uncommon', 'rare', 'mythic'))", "twa"
)

# Basic-land names dropped from collectible price tables by default.
BASIC_LAND_NAMES = ("Plains", "Island", "Swamp", "Mountain", "Forest")


def drop_collectibles(
    spark: SparkSession,
    tables_dir: str,
    sets: tuple[str, ...] = (),
    names: tuple[str, ...] = BASIC_LAND_NAMES,
    version: int = 2,
) -> DataFrame:
    """The seasonal matrix without deny-listed sets and basic-land names."""
    m = seasonal_matrix_frame(spark, tables_dir, version)
    if sets:
        m = m.where(~F.col("setname").isin(list(sets)))
    if names:
        m = m.where(~F.col("cardname").isin(list(names)))
    return m


DROP_COLLECTIBLES_SQL = _wide_sql(
    f"{TWA_CTE},\nsrc AS (SELECT * FROM twa WHERE cardname NOT IN ('Plains', 'Island', 'Swamp', 'Mountain', 'Forest'))",
    "twa",
)


def select_seasons(spark: SparkSession, tables_dir: str, n: int = 28, version: int = 2) -> DataFrame:
    """Seasonal prices cut at season ``n`` (earlier seasons only)."""
    return seasonal_twa_frame(spark, tables_dir, version).where(F.col("season") <= F.lit(n))


SELECT_SEASONS_SQL = f"""WITH {TWA_CTE}
SELECT cardname, setname, rarity, season, twa FROM twa WHERE season <= 28"""


# --- forecasts, scales and normalization -------------------------------------


def default_cutoff(spark: SparkSession, tables_dir: str) -> int:
    """The season before the calendar's last one, so the last season can be forecast."""
    seasons = _season_list(spark, tables_dir)
    return seasons[-2] if len(seasons) > 1 else seasons[-1]


def market_series(spark: SparkSession, tables_dir: str, version: int = 2, masked: DataFrame | None = None) -> DataFrame:
    """``(season, n, y)``: total legal market and number of legal sets per season, from ``masked`` prices if given."""
    total = market_size_frame(spark, tables_dir, version, masked).where(F.col("rarity").isNull()).select("season", F.col("market").alias("y"))
    t = Tables(spark, tables_dir)
    counts = calendar_ops.legal_set_count(t.seasons, t.season_sets).select("season", F.col("n_sets").alias("n"))
    return total.join(counts, "season")


def market_forecast(
    spark: SparkSession, tables_dir: str, cutoff: int | None = None, next_sets: int = 5, version: int = 2
) -> DataFrame:
    """Forecast next season's legal-market size; the cutoff defaults to the second-to-last season."""
    c = default_cutoff(spark, tables_dir) if cutoff is None else cutoff
    series = market_series(spark, tables_dir, version).cache()
    try:
        value = forecast_market(series, c, next_sets)
    finally:
        series.unpersist()
    return spark.createDataFrame([(c + 1, next_sets, value)], "season int, next_sets int, forecast double")


MARKET_FORECAST_SQL = f"""WITH market AS ({_indent(STANDARD_MARKET_SIZE_SQL)}),
counts AS ({_indent(LEGAL_SET_COUNT_SQL)}),
cut AS (SELECT max(season) AS c FROM seasons WHERE season < (SELECT max(season) FROM seasons)),
d AS (
  SELECT m.season::DOUBLE AS s, n.n_sets::DOUBLE AS n, m.market AS y
  FROM market m JOIN counts n ON n.season = m.season
  WHERE m.rarity IS NULL AND m.season <= (SELECT c FROM cut)
),
lv AS (SELECT n, avg(s) AS ms, avg(y) AS my FROM d GROUP BY n),
slope AS (
  SELECT sum((d.s - lv.ms) * (d.y - lv.my)) / sum((d.s - lv.ms) * (d.s - lv.ms)) AS b
  FROM d JOIN lv ON lv.n = d.n
)
SELECT ((SELECT c FROM cut) + 1)::INTEGER AS season, 5 AS next_sets,
       lv.my + slope.b * ((SELECT c FROM cut) + 1 - lv.ms) AS forecast
FROM lv, slope WHERE lv.n = 5"""


def scales_frame(spark: SparkSession, tables_dir: str, cutoff: int | None = None, version: int = 2) -> DataFrame:
    means = mk.rarity_season_mean(stored_masked_prices(spark, tables_dir, version), legal_only=True)
    return mk.rarity_scaler(means, cutoff)


def rarity_scaler(spark: SparkSession, tables_dir: str, cutoff: int | None = None, version: int = 2) -> DataFrame:
    """Per-rarity price scale: an exponentially weighted mean of legal seasonal means."""
    return scales_frame(spark, tables_dir, cutoff, version)


def _scaler_sql() -> str:
    return f"""WITH {TWA_CTE},
{LEGAL_CTE},
{MASKED_CTE},
means AS (
  SELECT rarity, season, avg(twa) AS m FROM masked WHERE twa IS NOT NULL AND legal GROUP BY ALL
),
ranked AS (
  SELECT rarity, m, row_number() OVER (PARTITION BY rarity ORDER BY season) AS i,
         count(*) OVER (PARTITION BY rarity) AS k
  FROM means
),
priors(rarity, prior) AS (VALUES ('mythic', 10.0), ('rare', 1.5), ('uncommon', 0.5), ('common', 0.2))
SELECT p.rarity,
       pow(0.75, coalesce(max(r.k), 0)) * p.prior + coalesce(sum(0.25 * pow(0.75, r.k - r.i) * r.m), 0.0) AS scale
FROM priors p LEFT JOIN ranked r ON r.rarity = p.rarity
GROUP BY p.rarity, p.prior"""


RARITY_SCALER_SQL = _scaler_sql()


def price_to_power(spark: SparkSession, tables_dir: str, version: int = 2) -> DataFrame:
    """Seasonal prices converted to rarity-neutral power and back."""
    twa = stored_twa(spark, tables_dir, version)
    means = mk.rarity_season_mean(mk.legal_mask(twa, Tables(spark, tables_dir).season_sets))
    return mk.to_power(twa, mk.rarity_scaler(means)).select(*KEY, "season", "twa", "price_power", "price_back")


PRICE_TO_POWER_SQL = f"""WITH scales AS ({_indent(RARITY_SCALER_SQL)}),
{TWA_CTE},
f AS (SELECT s.rarity, (SELECT scale FROM scales WHERE rarity = 'mythic') / s.scale AS f FROM scales s)
SELECT t.cardname, t.setname, t.rarity, t.season, t.twa,
       t.twa * coalesce(f.f, 1.0) AS price_power, t.twa * coalesce(f.f, 1.0) / coalesce(f.f, 1.0) AS price_back
FROM twa t LEFT JOIN f ON f.rarity = t.rarity
WHERE t.twa IS NOT NULL"""


def normalize_to_market(
    spark: SparkSession, tables_dir: str, market: float = 100.0, next_sets: int = 5, version: int = 2
) -> DataFrame:
    """Each set's latest card prices rescaled to sum to ``market / next_sets``, floored at 0.1."""
    # One row per card, stored once: the sets' sums and the scaled prices both start from it.
    recent = materialize(ts.recent_price(clean_ticks(Tables(spark, tables_dir).price_ticks, version)))
    return mk.normalize_to_market(recent, market, next_sets).select(*KEY, "price", "normalized")


NORMALIZE_TO_MARKET_SQL = f"""WITH {clean_ticks_cte(2)},
x AS (SELECT cardname, setname, rarity, max({{'t': ts_ms, 'p': price}}).p AS price FROM ticks GROUP BY ALL),
s AS (SELECT setname, sum(price) AS total FROM x GROUP BY setname)
SELECT x.cardname, x.setname, x.rarity, x.price,
       CASE WHEN s.total = 0 THEN 0.1 ELSE greatest(x.price * (100.0 / 5) / s.total, 0.1) END AS normalized
FROM x JOIN s USING (setname)"""


def price_corrector(spark: SparkSession, tables_dir: str, version: int = 2) -> DataFrame:
    """Latest prices floored at ten cents and rounded to tenths, halves to even."""
    from cardtide.functions.prices import price_corrector as corrector

    recent = ts.recent_price(clean_ticks(Tables(spark, tables_dir).price_ticks, version))
    return recent.select(*KEY, "price", corrector("price").alias("corrected"))


PRICE_CORRECTOR_SQL = f"""WITH {clean_ticks_cte(2)},
x AS (SELECT cardname, setname, rarity, max({{'t': ts_ms, 'p': price}}).p AS price FROM ticks GROUP BY ALL)
SELECT cardname, setname, rarity, price, round_even(greatest(price, 0.1) * 10, 0) / 10 AS corrected FROM x"""


def season_returns(spark: SparkSession, tables_dir: str, version: int = 2) -> DataFrame:
    """Season-over-season change of each card's time-weighted price.

    For every card and season with a price, the previous season in which the card
    had a price, that price, and the relative change.  The window runs over one
    row per card and season, so a card's partition is bounded by the calendar.
    """
    twa = seasonal_twa_frame(spark, tables_dir, version).where(F.col("twa").isNotNull())
    w = Window.partitionBy(*KEY).orderBy("season")
    prev = F.lag("twa").over(w)
    return twa.select(
        *KEY,
        "season",
        "twa",
        F.lag("season").over(w).alias("prev_season"),
        prev.alias("prev_twa"),
        F.try_divide(F.col("twa") - prev, prev).alias("change"),
    )


SEASON_RETURNS_SQL = f"""WITH {TWA_CTE},
p AS (
  SELECT cardname, setname, rarity, season, twa,
    lag(season) OVER w AS prev_season, lag(twa) OVER w AS prev_twa
  FROM twa WHERE twa IS NOT NULL
  WINDOW w AS (PARTITION BY cardname, setname, rarity ORDER BY season)
)
SELECT *, CASE WHEN prev_twa = 0 THEN NULL ELSE (twa - prev_twa) / prev_twa END AS change FROM p"""


def rotation_effect(spark: SparkSession, tables_dir: str, version: int = 2) -> DataFrame:
    """How prices move when a set rotates out: per rarity and season of leaving, the mean change.

    A set leaves in season s when it is legal in s - 1 and not in s.  For each of
    its cards with prices in both seasons, the relative change from s - 1 to s is
    averaged per rarity and season.
    """
    masked = masked_prices(spark, tables_dir, version).where(F.col("twa").isNotNull())
    # One row per card and season, so a card's partition is bounded by the calendar.
    w = Window.partitionBy(*KEY).orderBy("season")
    last = F.lag(F.struct("season", "legal", "twa")).over(w)
    pairs = (
        masked.withColumn("last", last)
        .where((F.col("last.season") == F.col("season") - 1) & F.col("last.legal") & ~F.col("legal"))
        .select("rarity", "season", F.col("last.twa").alias("before"), F.col("twa").alias("after"))
        .where(F.col("before") != 0)
    )
    return pairs.groupBy("rarity", "season").agg(
        F.count(F.lit(1)).cast("bigint").alias("cards"),
        F.avg((F.col("after") - F.col("before")) / F.col("before")).alias("mean_change"),
    )


ROTATION_EFFECT_SQL = f"""WITH {TWA_CTE},
{LEGAL_CTE},
{MASKED_CTE},
b AS (SELECT cardname, setname, rarity, season + 1 AS season, twa AS before FROM masked WHERE legal AND twa IS NOT NULL),
a AS (SELECT cardname, setname, rarity, season, twa AS after FROM masked WHERE NOT legal AND twa IS NOT NULL)
SELECT rarity, season, count(*) AS cards, avg((after - before) / before) AS mean_change
FROM b JOIN a USING (cardname, setname, rarity, season) WHERE before <> 0 GROUP BY rarity, season"""


def season_turnover(spark: SparkSession, tables_dir: str, version: int = 2) -> DataFrame:
    """Sets rotating in and out of legality per season, with the market value that moves with them.

    For each calendar season ``s`` whose predecessor ``s - 1`` is in the calendar:
    the sets legal in ``s`` but not in ``s - 1`` (entering) and legal in ``s - 1``
    but not in ``s`` (leaving), as sorted folded names and counts; ``value_in`` is
    the summed seasonal price in ``s`` of the entering sets' cards and
    ``value_out`` the summed seasonal price in ``s - 1`` of the leaving sets'
    cards (0 when none).  Legality lists and the calendar are small; the seasonal
    prices are joined to the rotating sets and summed with partial aggregation.
    """
    t = Tables(spark, tables_dir)
    cal = t.seasons.select(F.col("season").cast("int").alias("season")).distinct()
    pairs = cal.join(cal.select((F.col("season") + 1).alias("season")), "season", "inner")
    legal = legal_set_keys(t.season_sets)
    before = legal.select((F.col("season") + 1).alias("season"), "set_key")
    entering = legal.join(before, ["season", "set_key"], "left_anti").join(pairs, "season", "inner")
    leaving = before.join(legal, ["season", "set_key"], "left_anti").join(pairs, "season", "inner")

    prices = stored_twa(spark, tables_dir, version)
    prices = prices.select(F.col("season"), fold_name("setname").alias("set_key"), "twa")
    # An entering set counts with its prices in this season, a leaving one with those before.
    moves = entering.select("season", "set_key", F.col("season").alias("_s"), F.lit(True).alias("_in")).unionByName(
        leaving.select((F.col("season") - 1).alias("season"), "set_key", F.col("season").alias("_s"), F.lit(False).alias("_in"))
    )
    values = (
        prices.join(moves, ["season", "set_key"], "inner")
        .groupBy(F.col("_s").alias("season"))
        .agg(F.sum(F.when(F.col("_in"), F.col("twa"))).alias("value_in"), F.sum(F.when(~F.col("_in"), F.col("twa"))).alias("value_out"))
    )
    sets_in = entering.groupBy("season").agg(F.sort_array(F.collect_list("set_key")).alias("sets_in"))
    sets_out = leaving.groupBy("season").agg(F.sort_array(F.collect_list("set_key")).alias("sets_out"))
    empty = F.array().cast("array<string>")
    return (
        pairs.join(sets_in, "season", "left")
        .join(sets_out, "season", "left")
        .join(values, "season", "left")
        .select(
            "season",
            F.coalesce("sets_in", empty).alias("sets_in"),
            F.coalesce("sets_out", empty).alias("sets_out"),
            F.size(F.coalesce("sets_in", empty)).cast("bigint").alias("n_in"),
            F.size(F.coalesce("sets_out", empty)).cast("bigint").alias("n_out"),
            F.coalesce("value_in", F.lit(0.0)).alias("value_in"),
            F.coalesce("value_out", F.lit(0.0)).alias("value_out"),
        )
    )


SEASON_TURNOVER_SQL = f"""WITH {TWA_CTE},
{LEGAL_CTE},
cal AS (SELECT DISTINCT season FROM seasons),
pairs AS (SELECT c.season FROM cal c JOIN cal p ON p.season = c.season - 1),
ent AS (
  SELECT l.season, l.k FROM legal l JOIN pairs USING (season)
  WHERE NOT EXISTS (SELECT 1 FROM legal o WHERE o.season = l.season - 1 AND o.k = l.k)
),
lev AS (
  SELECT o.season + 1 AS season, o.k FROM legal o JOIN pairs p ON p.season = o.season + 1
  WHERE NOT EXISTS (SELECT 1 FROM legal l WHERE l.season = o.season + 1 AND l.k = o.k)
),
vin AS (
  SELECT e.season, sum(t.twa) AS v FROM ent e JOIN twa t ON t.season = e.season AND lower(trim(t.setname)) = e.k
  WHERE t.twa IS NOT NULL GROUP BY e.season
),
vout AS (
  SELECT x.season, sum(t.twa) AS v FROM lev x JOIN twa t ON t.season = x.season - 1 AND lower(trim(t.setname)) = x.k
  WHERE t.twa IS NOT NULL GROUP BY x.season
)
SELECT p.season,
  coalesce((SELECT list_sort(list(k)) FROM ent WHERE ent.season = p.season), []::VARCHAR[]) AS sets_in,
  coalesce((SELECT list_sort(list(k)) FROM lev WHERE lev.season = p.season), []::VARCHAR[]) AS sets_out,
  (SELECT count(*) FROM ent WHERE ent.season = p.season) AS n_in,
  (SELECT count(*) FROM lev WHERE lev.season = p.season) AS n_out,
  coalesce((SELECT v FROM vin WHERE vin.season = p.season), 0.0) AS value_in,
  coalesce((SELECT v FROM vout WHERE vout.season = p.season), 0.0) AS value_out
FROM pairs p"""


def set_price_index(spark: SparkSession, tables_dir: str, version: int = 2) -> DataFrame:
    """Each set's summed seasonal price, relative to the season in which the set first became legal.

    Sets that were never legal have no row; the index is missing where the set has no
    price, or a total of 0, in its first legal season.
    """
    first_legal = legal_set_keys(Tables(spark, tables_dir).season_sets).groupBy("set_key").agg(F.min("season").alias("base_season"))
    totals = (
        stored_twa(spark, tables_dir, version)
        .groupBy("setname", "season")
        .agg(F.sum("twa").alias("total"))
    )
    based = totals.withColumn("set_key", fold_name("setname")).join(first_legal, "set_key")
    # One row per set and season.
    base = F.max(F.when(F.col("season") == F.col("base_season"), F.col("total"))).over(Window.partitionBy("setname"))
    return based.withColumn("_base", base).select(
        "setname", "season", "base_season", "total",
        F.when(F.col("_base") != 0, F.col("total") / F.col("_base")).alias("price_index"),
    )


SET_PRICE_INDEX_SQL = f"""WITH {TWA_CTE},
base AS (SELECT lower(trim(setname)) AS k, min(season) AS base_season FROM season_sets GROUP BY 1),
totals AS (SELECT setname, season, sum(twa) AS total FROM twa WHERE twa IS NOT NULL GROUP BY ALL)
SELECT t.setname, t.season, b.base_season, t.total,
  t.total / nullif((SELECT o.total FROM totals o WHERE o.setname = t.setname AND o.season = b.base_season), 0) AS price_index
FROM totals t JOIN base b ON b.k = lower(trim(t.setname))"""
