"""Card feature jobs over the landed catalog, one row per printing id."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardtide.operators import features as fe
from cardtide.sources.tables import Tables


def _cards(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Tables(spark, tables_dir).cards


# Per-id base features restated in SQL; each SQL restatement selects from it.
FEATURE_BASE_CTE = r"""c AS (SELECT DISTINCT ON (id) * FROM cards),
f AS (
  SELECT c.*,
    CASE WHEN power IS NULL OR toughness IS NULL THEN 'none'
         WHEN contains(power, '*') OR contains(toughness, '*') OR toughness <= '0'
              OR NOT regexp_full_match(power, '\s*[+-]?[0-9]+\s*')
              OR NOT regexp_full_match(toughness, '\s*[+-]?[0-9]+\s*') THEN 'variable'
         ELSE 'static' END AS pt_type
  FROM c
),
g AS (
  SELECT f.*,
    CASE WHEN pt_type = 'static' THEN TRY_CAST(trim(power) AS INTEGER) ELSE 0 END AS p,
    CASE WHEN pt_type = 'static' THEN TRY_CAST(trim(toughness) AS INTEGER) ELSE 0 END AS t,
    CASE WHEN loyalty IS NOT NULL AND regexp_full_match(loyalty, '-?[0-9]+') THEN TRY_CAST(loyalty AS INTEGER) ELSE 0 END AS loyalty_n,
    CASE WHEN loyalty IS NOT NULL AND regexp_full_match(loyalty, '-?[0-9]+') THEN 'static' ELSE 'variable' END AS l_type,
    coalesce(oracle_text, '') AS txt,
    list_transform(string_split(coalesce(type_line, ''), '//'), lambda x: trim(x)) AS faces
  FROM f
),
h AS (
  SELECT g.*,
    flatten(list_transform(faces, lambda x: list_filter(regexp_split_to_array(trim(split_part(x, ' — ', 1)), '\s+'), lambda w: w <> ''))) AS lw,
    flatten(list_transform(faces, lambda x: CASE WHEN position(' — ' IN x) > 0
        THEN list_filter(regexp_split_to_array(trim(substr(x, position(' — ' IN x) + 3)), '\s+'), lambda w: w <> '')
        ELSE []::VARCHAR[] END)) AS rw
  FROM g
),
feat AS (
  SELECT h.*,
    list_sort(list_distinct(list_filter(lw, lambda w: list_contains(['Creature', 'Land', 'Instant', 'Sorcery', 'Enchantment', 'Artifact', 'Planeswalker'], w)))) AS main_types,
    list_sort(list_distinct(list_filter(lw, lambda w: NOT list_contains(['Creature', 'Land', 'Instant', 'Sorcery', 'Enchantment', 'Artifact', 'Planeswalker'], w)))) AS modifiers,
    list_sort(list_distinct(rw)) AS subtypes
  FROM h
)"""


def creature_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Power/toughness class (static, variable, none) and the derived ratio, mean and cost measures."""
    return fe.creature_features(_cards(spark, tables_dir))


CREATURE_FEATURES_SQL = f"""WITH {FEATURE_BASE_CTE}
SELECT id, pt_type, p AS power_n, t AS toughness_n,
  CASE WHEN pt_type = 'static' AND t <> 0 THEN p::DOUBLE / t END AS pt_ratio,
  CASE WHEN pt_type = 'static' THEN (p + t) / 2.0 END AS avg_pt,
  CASE WHEN pt_type = 'static' AND p + t <> 0 THEN cmc / ((p + t) / 2.0) END AS cmc_per_avg_pt
FROM feat"""


def creature_features_ext(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sum, product, geometric mean and cost per each of static power and toughness."""
    return fe.creature_features_ext(_cards(spark, tables_dir))


CREATURE_FEATURES_EXT_SQL = f"""WITH {FEATURE_BASE_CTE}
SELECT id,
  CASE WHEN pt_type = 'static' THEN p + t END AS pt_sum,
  CASE WHEN pt_type = 'static' THEN p * t END AS pt_prod,
  CASE WHEN pt_type = 'static' AND p * t >= 0 THEN sqrt(p * t) END AS pt_sqrt,
  CASE WHEN pt_type = 'static' AND p + t <> 0 THEN cmc / (p + t) END AS cmc_per_pt_sum,
  CASE WHEN pt_type = 'static' AND p * t > 0 THEN cmc / sqrt(p * t) END AS cmc_per_pt_sqrt
FROM feat"""


def loyalty_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Loyalty as a number with a static/variable flag."""
    return fe.loyalty_features(_cards(spark, tables_dir))


LOYALTY_FEATURES_SQL = f"""WITH {FEATURE_BASE_CTE}
SELECT id, loyalty_n, l_type FROM feat"""


def cost_intensity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Casting-difficulty scores from the cost text and the number of colors."""
    return fe.cost_intensity(_cards(spark, tables_dir))


COST_INTENSITY_SQL = rf"""WITH {FEATURE_BASE_CTE}
SELECT id,
  (CASE WHEN mana_cost IS NULL OR (regexp_full_match(mana_cost, '\{{[^{{}}]*\}}') AND NOT regexp_full_match(mana_cost, '\{{[WUBRG]\}}'))
        THEN 0 ELSE length(mana_cost) END - 2)::INTEGER AS mana_intensity,
  (CASE WHEN colors IS NULL OR len(colors) = 0 THEN 0 ELSE 5 * len(colors) - 2 END)::INTEGER AS color_intensity
FROM feat"""


def ability_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rules-text blocks and counts of activated, triggered and mana abilities."""
    return fe.ability_counts(_cards(spark, tables_dir))


ABILITY_COUNTS_SQL = rf"""WITH {FEATURE_BASE_CTE}
SELECT id,
  len(regexp_split_to_array(txt, '\r*\n'))::INTEGER AS blocks,
  len(regexp_extract_all(txt, ':'))::INTEGER AS activated,
  len(regexp_extract_all(txt, 'When|At|As'))::INTEGER AS triggered,
  len(regexp_extract_all(txt, 'Add|add'))::INTEGER AS mana_abilities
FROM feat"""


def type_sets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main types, modifiers and subtypes of each type line."""
    return fe.type_sets(_cards(spark, tables_dir))


TYPE_SETS_SQL = f"""WITH {FEATURE_BASE_CTE}
SELECT id, main_types, modifiers, subtypes FROM feat"""


def type_vocabulary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Modifier and subtype vocabularies with the number of cards using each word."""
    return fe.type_vocabulary(_cards(spark, tables_dir))


TYPE_VOCABULARY_SQL = f"""WITH {FEATURE_BASE_CTE},
w AS (
  SELECT id, 'modifier' AS kind, unnest(modifiers) AS word FROM feat
  UNION ALL SELECT id, 'subtype', unnest(subtypes) FROM feat
)
SELECT kind, word, count(DISTINCT id) AS cards FROM w GROUP BY ALL"""


def type_dummies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flags of the seven main types and every learned modifier, per card."""
    return fe.type_dummies(_cards(spark, tables_dir))


TYPE_DUMMIES_SQL = f"""WITH {FEATURE_BASE_CTE},
vocab AS (
  SELECT 'main' AS kind, unnest(['Creature', 'Land', 'Instant', 'Sorcery', 'Enchantment', 'Artifact', 'Planeswalker']) AS word
  UNION SELECT DISTINCT 'modifier', unnest(modifiers) FROM feat
)
SELECT f.id, v.kind, v.word,
  (CASE WHEN v.kind = 'main' THEN list_contains(f.main_types, v.word) ELSE list_contains(f.modifiers, v.word) END)::INTEGER AS flag
FROM feat f CROSS JOIN vocab v"""


def color_dummies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Indicators of the five identity colors."""
    return fe.color_dummies(_cards(spark, tables_dir))


COLOR_DUMMIES_SQL = f"""WITH {FEATURE_BASE_CTE}
SELECT id,
  list_contains(color_identity, 'W')::INTEGER AS color_w, list_contains(color_identity, 'U')::INTEGER AS color_u,
  list_contains(color_identity, 'B')::INTEGER AS color_b, list_contains(color_identity, 'R')::INTEGER AS color_r,
  list_contains(color_identity, 'G')::INTEGER AS color_g
FROM feat"""

CATEGORY_LONG_CTE = """cat AS (
  SELECT id, 'rarity' AS col, rarity AS val FROM feat
  UNION ALL SELECT id, 'layout', layout FROM feat
  UNION ALL SELECT id, 'pt_type', pt_type FROM feat
  UNION ALL SELECT id, 'l_type', l_type FROM feat
),
levels AS (SELECT DISTINCT col, val AS level FROM cat WHERE val IS NOT NULL)"""


def category_dummies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Indicator of every level of rarity, layout, power/toughness type and loyalty type."""
    return fe.category_dummies(_cards(spark, tables_dir))


CATEGORY_DUMMIES_SQL = f"""WITH {FEATURE_BASE_CTE},
{CATEGORY_LONG_CTE}
SELECT c.id, l.col AS "column", l.level, coalesce((c.val = l.level)::INTEGER, 0) AS flag
FROM cat c JOIN levels l ON l.col = c.col"""


def one_hot_drop_last(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The same indicators without each column's greatest level."""
    return fe.one_hot_drop_last(_cards(spark, tables_dir))


ONE_HOT_DROP_LAST_SQL = f"""WITH {FEATURE_BASE_CTE},
{CATEGORY_LONG_CTE},
kept AS (SELECT * FROM levels l WHERE l.level < (SELECT max(level) FROM levels m WHERE m.col = l.col))
SELECT c.id, l.col AS "column", l.level, coalesce((c.val = l.level)::INTEGER, 0) AS flag
FROM cat c JOIN kept l ON l.col = c.col"""


def align_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Indicators of reprints aligned to the levels learned on first printings (-1 where absent)."""
    cards = _cards(spark, tables_dir)
    return fe.align_columns(cards.where(~F.col("reprint")), cards.where(F.col("reprint")))


ALIGN_COLUMNS_SQL = f"""WITH {FEATURE_BASE_CTE},
{CATEGORY_LONG_CTE.replace("FROM feat", "FROM feat WHERE NOT reprint").replace("cat AS", "tcat AS").replace("FROM cat", "FROM tcat").replace("levels AS", "fitted AS")},
{CATEGORY_LONG_CTE.replace("FROM feat", "FROM feat WHERE reprint").replace("cat AS", "scat AS").replace("FROM cat", "FROM scat").replace("levels AS", "own AS")}
SELECT s.id, f.col AS "column", f.level,
  CASE WHEN EXISTS (SELECT 1 FROM own o WHERE o.col = f.col AND o.level = f.level)
       THEN coalesce((s.val = f.level)::INTEGER, 0) ELSE -1 END AS value
FROM scat s JOIN fitted f ON f.col = s.col"""


def bool_to_int(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The reprint flag as 0 or 1."""
    return fe.bool_to_int(_cards(spark, tables_dir))


BOOL_TO_INT_SQL = f"""WITH {FEATURE_BASE_CTE}
SELECT id, reprint::INTEGER AS reprint_int FROM feat"""


def fill_missing(spark: SparkSession, tables_dir: str, fill_value: int = 0) -> DataFrame:
    """Missing catalog attributes filled with a constant."""
    return fe.fill_missing(_cards(spark, tables_dir), fill_value)


FILL_MISSING_SQL = f"""WITH {FEATURE_BASE_CTE}
SELECT id, coalesce(power, '0') AS power, coalesce(toughness, '0') AS toughness, coalesce(loyalty, '0') AS loyalty,
  coalesce(mana_cost, '0') AS mana_cost, coalesce(oracle_text, '0') AS oracle_text, coalesce(cmc, 0.0) AS cmc
FROM feat"""


def card_feature_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The full per-card feature table for price models."""
    return fe.card_feature_table(_cards(spark, tables_dir))
