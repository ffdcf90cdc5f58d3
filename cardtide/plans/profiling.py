"""Profiling jobs: price distributions, approximate quantiles and distinct counts, feature correlations."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardtide.functions.cards import creature_columns
from cardtide.functions.prices import epoch_ms_from_text, utc_year, valid_price
from cardtide.operators import timeseries as ts
from cardtide.operators.features import card_feature_table, creature_features
from cardtide.operators.quantiles import exact_quantiles
from cardtide.operators.ticks import clean_ticks
from cardtide.plans.features import FEATURE_BASE_CTE
from cardtide.plans.models import labelled
from cardtide.plans.seasonal import _calendar
from cardtide.plans.sql_fragments import labelled_ctes
from cardtide.sources.tables import Tables

# Relative accuracy of approximate quantiles: 1 / 10000 of the group size.
QUANTILE_ACCURACY = 10_000
# Relative standard deviation of the distinct-count sketch.
DISTINCT_RSD = 0.01


def column_profile(spark: SparkSession, tables_dir: str, version: int = 2) -> DataFrame:
    """Count, mean, sample deviation, extremes and interpolated quartiles of stored prices per rarity.

    Quartiles are exact; no task holds the prices of a whole rarity.
    """
    raw = Tables(spark, tables_dir).price_ticks.where(F.col("version") == F.lit(version))
    rows = raw.where(valid_price("price") & epoch_ms_from_text("timestamp").isNotNull()).distinct()
    stats = rows.groupBy("rarity").agg(
        F.count(F.lit(1)).cast("bigint").alias("n"),
        F.avg("price").alias("mean"),
        F.stddev_samp("price").alias("std"),
        F.min("price").alias("min"),
        F.max("price").alias("max"),
    )
    quartiles = exact_quantiles(rows, "rarity", "price", {"q25": 0.25, "median": 0.5, "q75": 0.75})
    std = F.when(F.col("n") >= 2, F.col("std")).alias("std")
    return stats.join(quartiles.withColumnRenamed("rarity", "_rarity"), F.col("rarity").eqNullSafe(F.col("_rarity"))).select(
        "rarity", "n", "mean", std, "min", "q25", "median", "q75", "max"
    )


COLUMN_PROFILE_SQL = """WITH r AS (
  SELECT DISTINCT * FROM price_ticks
  WHERE version = 2 AND price IS NOT NULL AND NOT isnan(price) AND regexp_full_match(trim(timestamp), '[0-9]+')
)
SELECT rarity, count(*) AS n, avg(price) AS mean, CASE WHEN count(*) >= 2 THEN stddev_samp(price) END AS std,
  min(price) AS min, quantile_cont(price, 0.25) AS q25, quantile_cont(price, 0.5) AS median,
  quantile_cont(price, 0.75) AS q75, max(price) AS max
FROM r GROUP BY rarity"""


def approx_price_quantiles(spark: SparkSession, tables_dir: str, version: int = 2) -> DataFrame:
    """Approximate price quartiles of in-season ticks per rarity and season, with the exact count."""
    inside = ts.ticks_in_season(clean_ticks(Tables(spark, tables_dir).price_ticks, version), _calendar(spark, tables_dir))
    q = F.percentile_approx("price", [0.25, 0.5, 0.75], QUANTILE_ACCURACY)
    return inside.groupBy("rarity", "season").agg(F.count(F.lit(1)).cast("bigint").alias("n"), q.alias("_q")).select(
        "rarity", "season", "n", F.col("_q")[0].alias("q25"), F.col("_q")[1].alias("q50"), F.col("_q")[2].alias("q75")
    )


def approx_distinct_cards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate number of distinct cards with ticks per version, rarity and UTC year (HyperLogLog++)."""
    ticks = Tables(spark, tables_dir).price_ticks
    ts_ms = epoch_ms_from_text("timestamp")
    rows = ticks.where(valid_price("price") & ts_ms.isNotNull()).select(
        "version", "rarity", utc_year(ts_ms).alias("year"), F.xxhash64("cardname", "setname").alias("_card")
    )
    return rows.groupBy("version", "rarity", "year").agg(
        F.approx_count_distinct("_card", DISTINCT_RSD).cast("bigint").alias("cards")
    )


PAIR_FEATURES = ["y", "cmc", "avg_pt", "blocks", "activated", "triggered", "mana_intensity"]


def feature_pair_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pearson correlation and pair count for every pair of price and card features, in one aggregation."""
    cards = Tables(spark, tables_dir).cards
    # The feature table fills missing creature measures with 0; here they stay missing.
    feats = card_feature_table(cards).select("id", *(c for c in PAIR_FEATURES[1:] if c != "avg_pt"))
    feats = feats.join(creature_features(cards).select("id", "avg_pt"), "id")
    data = labelled(spark, tables_dir).select("id", "y").join(feats, "id", "inner")
    pairs = list(combinations(sorted(PAIR_FEATURES), 2))
    aggs = []
    for i, (a, b) in enumerate(pairs):
        both = F.col(a).isNotNull() & F.col(b).isNotNull()
        aggs += [
            F.count(F.when(both, 1)).alias(f"n{i}"),
            F.corr(F.when(both, F.col(a).cast("double")), F.when(both, F.col(b).cast("double"))).alias(f"c{i}"),
            F.stddev_samp(F.when(both, F.col(a).cast("double"))).alias(f"sa{i}"),
            F.stddev_samp(F.when(both, F.col(b).cast("double"))).alias(f"sb{i}"),
        ]
    one = data.agg(*aggs)
    entries = [
        F.struct(
            F.lit(a).alias("feature_a"),
            F.lit(b).alias("feature_b"),
            F.col(f"n{i}").cast("bigint").alias("n"),
            F.when(
                (F.col(f"n{i}") >= 2) & (F.col(f"sa{i}") > 0) & (F.col(f"sb{i}") > 0), F.col(f"c{i}")
            ).alias("corr"),
        )
        for i, (a, b) in enumerate(pairs)
    ]
    return one.select(F.inline(F.array(*entries)))


def _pair_sql() -> str:
    pairs = list(combinations(sorted(PAIR_FEATURES), 2))
    selects = []
    for a, b in pairs:
        both = f"{a} IS NOT NULL AND {b} IS NOT NULL"
        selects.append(
            f"""SELECT '{a}' AS feature_a, '{b}' AS feature_b, count(*) FILTER (WHERE {both}) AS n,
  CASE WHEN count(*) FILTER (WHERE {both}) >= 2
        AND stddev_samp({a}::DOUBLE) FILTER (WHERE {both}) > 0 AND stddev_samp({b}::DOUBLE) FILTER (WHERE {both}) > 0
       THEN corr({a}::DOUBLE, {b}::DOUBLE) FILTER (WHERE {both}) END AS corr
FROM d"""
        )
    union = "\nUNION ALL\n".join(selects)
    return f"""WITH {labelled_ctes(2)},
{FEATURE_BASE_CTE},
fv AS (
  SELECT id, cmc, CASE WHEN pt_type = 'static' THEN (p + t) / 2.0 END AS avg_pt,
    len(regexp_split_to_array(txt, '\\r*\\n')) AS blocks, len(regexp_extract_all(txt, ':')) AS activated,
    len(regexp_extract_all(txt, 'When|At|As')) AS triggered,
    CASE WHEN mana_cost IS NULL OR (regexp_full_match(mana_cost, '\\{{[^{{}}]*\\}}') AND NOT regexp_full_match(mana_cost, '\\{{[WUBRG]\\}}'))
         THEN 0 ELSE length(mana_cost) END - 2 AS mana_intensity
  FROM feat
),
d AS (SELECT l.y, fv.* FROM labelled l JOIN fv USING (id))
{union}"""


FEATURE_PAIR_STATS_SQL = _pair_sql()


def log_price_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cards per rarity and bin of ``ln(price + 1)``, 0.1 wide, with their share of the rarity."""
    bin_ = F.floor(F.log(F.col("y") + 1) * 10).cast("int")
    counts = labelled(spark, tables_dir).groupBy("rarity", bin_.alias("bin")).agg(F.count("*").alias("cards"))
    # One row per rarity and bin.
    total = F.sum("cards").over(Window.partitionBy("rarity"))
    return counts.select("rarity", "bin", (F.col("bin") / 10).alias("lower"), "cards", (F.col("cards") / total).alias("share"))


LOG_PRICE_DISTRIBUTION_SQL = f"""WITH {labelled_ctes(2)},
b AS (SELECT rarity, floor(ln(y + 1) * 10)::INTEGER AS bin, count(*) AS cards FROM labelled GROUP BY ALL)
SELECT rarity, bin, bin / 10.0 AS lower, cards, cards / sum(cards) OVER (PARTITION BY rarity) AS share FROM b"""


# Measures of the joint price, cost and creature counts.
GRID_FEATURES = ["avg_pt", "cmc", "cmc_per_avg_pt", "power", "price", "pt_ratio", "toughness"]


def feature_pair_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cards per rarity on a grid over every pair of price, cost and creature measures.

    Cells are 0.1 wide for the price, taken as ``ln(price + 1)``, and 0.5 for the others.
    A card counts for the pairs of which it has both measures.
    """
    creature = creature_columns()
    static = creature["pt_type"] == "static"
    values = {
        "price": F.log(F.col("y") + 1) * 5,
        "cmc": F.col("cmc"),
        "power": F.when(static, creature["power_n"]),
        "toughness": F.when(static, creature["toughness_n"]),
        **{c: creature[c] for c in ("pt_ratio", "avg_pt", "cmc_per_avg_pt")},
    }
    cells = labelled(spark, tables_dir).select("rarity", *(F.floor(v * 2).cast("int").alias(c) for c, v in values.items()))
    pairs = [
        F.when(
            F.col(a).isNotNull() & F.col(b).isNotNull(),
            F.struct(F.lit(a).alias("feature_a"), F.lit(b).alias("feature_b"), F.col(a).alias("cell_a"), F.col(b).alias("cell_b")),
        )
        for a, b in combinations(GRID_FEATURES, 2)
    ]
    rows = cells.select("rarity", F.explode(F.array_compact(F.array(*pairs))).alias("p")).select("rarity", "p.*")
    return rows.groupBy(*rows.columns).agg(F.count("*").alias("cards"))


_GRID_ROWS = " UNION ALL ".join(
    f"SELECT rarity, '{a}' AS feature_a, '{b}' AS feature_b, {a} AS cell_a, {b} AS cell_b FROM m WHERE {a} IS NOT NULL AND {b} IS NOT NULL"
    for a, b in combinations(GRID_FEATURES, 2)
)
FEATURE_PAIR_COUNTS_SQL = f"""WITH {labelled_ctes(2)},
{FEATURE_BASE_CTE},
m AS (
  SELECT l.rarity, floor(ln(l.y + 1) * 10)::INTEGER AS price, floor(cmc * 2)::INTEGER AS cmc,
    CASE WHEN pt_type = 'static' THEN p * 2 END AS power, CASE WHEN pt_type = 'static' THEN t * 2 END AS toughness,
    CASE WHEN pt_type = 'static' AND t <> 0 THEN floor(2.0 * p / t)::INTEGER END AS pt_ratio,
    CASE WHEN pt_type = 'static' THEN p + t END AS avg_pt,
    CASE WHEN pt_type = 'static' AND p + t <> 0 THEN floor(cmc / ((p + t) / 2.0) * 2)::INTEGER END AS cmc_per_avg_pt
  FROM labelled l JOIN feat USING (id)
)
SELECT *, count(*) AS cards FROM ({_GRID_ROWS}) GROUP BY ALL"""
