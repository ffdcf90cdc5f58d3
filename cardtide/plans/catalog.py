"""Catalog jobs: landing the catalog and set list, deduplication, sampling, recent prices and picks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardtide.operators import catalog as cat
from cardtide.operators import timeseries as ts
from cardtide.operators.ticks import clean_ticks
from cardtide.plans.market import _season_list, _wide_sql, TWA_CTE, seasonal_matrix_frame
from cardtide.plans.seasonal import fill_recent_prices
from cardtide.plans.sql_fragments import clean_ticks_cte
from cardtide.session import work_dir
from cardtide.sources import sinks
from cardtide.sources.tables import CARDS, Tables

CATALOG_FILTER_SQL = "lang = 'en' AND legalities['vintage'] IS NOT NULL AND legalities['vintage'] <> 'not_legal'"


def build_card_catalog(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Land the catalog: playable English printings, one row per id, written as a Parquet table.

    The table is written to ``<out_dir>/catalog``, which must not exist yet.
    """
    landed = cat.landed_catalog(Tables(spark, tables_dir).cards)
    path = f"{(out_dir or work_dir(spark, 'catalog')).rstrip('/')}/catalog"
    landed.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


BUILD_CARD_CATALOG_SQL = f"""SELECT DISTINCT ON (id) id, name AS cardname, set_name AS setname, type_line, mana_cost, rarity,
  oracle_text, power, toughness, loyalty, cmc, "set", color_identity, colors, reprint, layout, legalities
FROM cards WHERE {CATALOG_FILTER_SQL}"""


def clean_set_catalog(spark: SparkSession, tables_dir: str, codes: tuple[str, ...] = ()) -> DataFrame:
    """The set list without undated sets, excluded set types and listed codes."""
    return cat.clean_set_catalog(Tables(spark, tables_dir).card_sets, codes)


CLEAN_SET_CATALOG_SQL = """SELECT name, code, block_code, card_count, set_type, released_at FROM card_sets
WHERE released_at IS NOT NULL AND set_type NOT IN ('memorabilia', 'funny', 'treasure_chest')"""


def exclude_sets(spark: SparkSession, tables_dir: str, sets: tuple[str, ...] = ()) -> DataFrame:
    """Printings outside the listed sets."""
    return cat.exclude_sets(Tables(spark, tables_dir).cards, sets)


EXCLUDE_SETS_SQL = "SELECT DISTINCT id, name AS cardname, set_name AS setname FROM cards"


def dedup_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Catalog rows identical apart from their id, collapsed to the smallest id with a copy count."""
    return cat.dedup_rows(Tables(spark, tables_dir).cards)


DEDUP_ROWS_SQL = """SELECT min(id) AS id, count(*) AS copies FROM cards
GROUP BY name, set_name, type_line, mana_cost, rarity, oracle_text, power, toughness, loyalty, cmc, "set",
  color_identity, colors, reprint, layout, list_sort(map_entries(legalities)), lang"""


def sample_rows(spark: SparkSession, tables_dir: str, n: int = 10, seed: int = 42) -> DataFrame:
    """Exactly n distinct printings drawn at random, reproducibly for the seed."""
    return cat.sample_rows(Tables(spark, tables_dir).cards, n, seed)


SAMPLE_ROWS_SQL = """SELECT id, cardname, setname FROM (
  SELECT DISTINCT id, name AS cardname, set_name AS setname FROM cards
) ORDER BY md5('42:' || id), id LIMIT 10"""


def distinct_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct set names, set types and color identities with counts."""
    t = Tables(spark, tables_dir)
    return cat.distinct_values(t.cards, t.card_sets)


DISTINCT_VALUES_SQL = """SELECT 'setname' AS kind, set_name AS value, count(DISTINCT id) AS count FROM cards GROUP BY set_name
UNION ALL SELECT 'set_type', set_type, count(*) FROM card_sets GROUP BY set_type
UNION ALL SELECT 'colors', array_to_string(color_identity, ''), count(DISTINCT id) FROM cards GROUP BY 2"""


def filter_priced(spark: SparkSession, tables_dir: str, threshold: float | None = None) -> DataFrame:
    """Printings with a recent price (above ``threshold`` when given)."""
    df = fill_recent_prices(spark, tables_dir).where(F.col("recent_price").isNotNull())
    if threshold is not None:
        df = df.where(F.col("recent_price") > F.lit(float(threshold)))
    return df.select("id", "cardname", "setname", "recent_price")


FILTER_PRICED_SQL = f"""WITH {clean_ticks_cte(2)},
recent AS (SELECT cardname, setname, max({{'t': ts_ms, 'p': price}}).p AS p FROM ticks GROUP BY ALL)
SELECT DISTINCT c.id, c.name AS cardname, c.set_name AS setname, r.p AS recent_price
FROM cards c JOIN recent r ON r.cardname = c.name AND r.setname = c.set_name"""


def features_with_seasonal(spark: SparkSession, tables_dir: str, version: int = 2) -> DataFrame:
    """Landed catalog joined to the seasonal price matrix on the exact card key."""
    landed = cat.landed_catalog(Tables(spark, tables_dir).cards).select("id", "cardname", "setname", "rarity")
    matrix = seasonal_matrix_frame(spark, tables_dir, version).withColumnRenamed("rarity", "price_rarity")
    seasons = [f"s{s}" for s in _season_list(spark, tables_dir)]
    return landed.join(matrix, ["cardname", "setname"], "inner").select(
        "id", "cardname", "setname", "rarity", "price_rarity", *seasons
    )


FEATURES_WITH_SEASONAL_SQL = f"""WITH matrix AS ({_wide_sql(f"{TWA_CTE},\nsrc AS (SELECT * FROM twa)", "twa")}),
catalog AS (SELECT DISTINCT ON (id) id, name, set_name, rarity FROM cards WHERE {CATALOG_FILTER_SQL})
SELECT c.id, c.name AS cardname, c.set_name AS setname, c.rarity, m.rarity AS price_rarity,
  {", ".join(f"m.s{i}" for i in range(1, 33))}
FROM catalog c JOIN matrix m ON m.cardname = c.name AND m.setname = c.set_name"""

RECENT_PRICE_SCHEMA = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("cardname", T.StringType()),
        T.StructField("setname", T.StringType()),
        T.StructField("rarity", T.StringType()),
        T.StructField("type_line", T.StringType()),
        T.StructField("mana_cost", T.StringType()),
        T.StructField("cmc", T.DoubleType()),
        T.StructField("power", T.StringType()),
        T.StructField("toughness", T.StringType()),
        T.StructField("loyalty", T.StringType()),
        T.StructField("oracle_text", T.StringType()),
        T.StructField("ts_ms", T.LongType()),
        T.StructField("price", T.DoubleType()),
    ]
)


def recent_prices_frame(spark: SparkSession, tables_dir: str, version: int = 2) -> DataFrame:
    landed = cat.landed_catalog(Tables(spark, tables_dir).cards)
    latest = ts.latest_prices(clean_ticks(Tables(spark, tables_dir).price_ticks, version)).select(
        "cardname", "setname", "ts_ms", "price"
    )
    return landed.join(latest, ["cardname", "setname"], "inner").select(*[f.name for f in RECENT_PRICE_SCHEMA.fields])


def write_recent_prices(spark: SparkSession, tables_dir: str, out_dir: str | None = None, version: int = 2) -> DataFrame:
    """Catalog joined to each card's latest prices, written as CSV per rarity and read back."""
    path = f"{(out_dir or work_dir(spark, 'recent-prices')).rstrip('/')}/version={version}"
    written = sinks.write_csv_by(recent_prices_frame(spark, tables_dir, version), path, "rarity")
    return sinks.read_csv_outputs(spark, written, RECENT_PRICE_SCHEMA, "rarity")


WRITE_RECENT_PRICES_SQL = f"""WITH {clean_ticks_cte(2)},
latest AS (
  SELECT t.cardname, t.setname, t.ts_ms, t.price FROM ticks t
  JOIN (SELECT cardname, setname, rarity, max(ts_ms) AS m FROM ticks GROUP BY ALL) l
    ON t.cardname = l.cardname AND t.setname = l.setname AND t.rarity = l.rarity AND t.ts_ms = l.m
),
catalog AS (SELECT DISTINCT ON (id) * FROM cards WHERE {CATALOG_FILTER_SQL})
SELECT c.id, c.name AS cardname, c.set_name AS setname, c.rarity, c.type_line, c.mana_cost, c.cmc, c.power,
  c.toughness, c.loyalty, c.oracle_text, l.ts_ms, l.price
FROM catalog c JOIN latest l ON l.cardname = c.name AND l.setname = c.set_name"""


def picks_before_after(spark: SparkSession, tables_dir: str, version: int = 2) -> DataFrame:
    """Analyst picks with their first catalog id and the card's first and last stored price.

    Picks are few, so their price keys are broadcast (after a size check) to
    filter the tick scan before the per-key first/last aggregation.
    """
    t = Tables(spark, tables_dir)
    picks = t.picks.distinct().withColumn("_front", F.substring_index("cardname", "/", 1))
    ids = (
        t.cards.groupBy(F.col("name").alias("cardname"), F.col("set_name").alias("setname"))
        .agg(F.min("id").alias("id"))
    )
    keys = picks.select(F.col("_front").alias("cardname"), "setname").distinct()
    small_keys = keys
    ticks = clean_ticks(t.price_ticks, version).join(small_keys, ["cardname", "setname"], "left_semi")
    prices = ts.first_and_last_price(ticks, ["cardname", "setname"]).withColumnRenamed("cardname", "_front")
    return (
        picks.join(ids, ["cardname", "setname"], "left")
        .join(prices, ["_front", "setname"], "left")
        .select("cardname", "setname", "pick", "id", "before", "after")
    )


PICKS_BEFORE_AFTER_SQL = f"""WITH {clean_ticks_cte(2)},
p AS (SELECT DISTINCT * FROM picks),
fl AS (
  SELECT cardname, setname, min({{'t': ts_ms, 'n': -price}}).n AS neg_first, max({{'t': ts_ms, 'p': price}}).p AS after
  FROM ticks GROUP BY ALL
)
SELECT p.cardname, p.setname, p.pick,
  (SELECT min(id) FROM cards c WHERE c.name = p.cardname AND c.set_name = p.setname) AS id,
  -fl.neg_first AS before, fl.after
FROM p LEFT JOIN fl ON fl.cardname = split_part(p.cardname, '/', 1) AND fl.setname = p.setname"""


def card_feature_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    from cardtide.operators.features import card_feature_table as build

    return build(Tables(spark, tables_dir).cards)


__all__ = ["CARDS"]
