"""Catalog operators: landing, cleaning, deduplicating and sampling printings and sets."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The project's 16 catalog attributes, with the key renamed to (cardname, setname).
CATALOG_COLUMNS = [
    "id",
    "cardname",
    "setname",
    "type_line",
    "mana_cost",
    "rarity",
    "oracle_text",
    "power",
    "toughness",
    "loyalty",
    "cmc",
    "set",
    "color_identity",
    "colors",
    "reprint",
    "layout",
    "legalities",
]

# Set types that never hold tournament cards.
EXCLUDED_SET_TYPES = ("memorabilia", "funny", "treasure_chest")


def playable_english(cards: DataFrame, fmt: str = "vintage") -> Column:
    """English printings whose legality in ``fmt`` is present and not ``not_legal``."""
    status = F.try_element_at(F.col("legalities"), F.lit(fmt))
    return (F.col("lang") == "en") & status.isNotNull() & (status != "not_legal")


def landed_catalog(cards: DataFrame) -> DataFrame:
    """One row per id of playable English printings, key renamed to ``cardname, setname``."""
    return (
        cards.where(playable_english(cards))
        .dropDuplicates(["id"])
        .withColumnsRenamed({"name": "cardname", "set_name": "setname"})
        .select(*CATALOG_COLUMNS)
    )


def clean_set_catalog(card_sets: DataFrame, codes: tuple[str, ...] = ()) -> DataFrame:
    df = card_sets.where(F.col("released_at").isNotNull() & ~F.col("set_type").isin(list(EXCLUDED_SET_TYPES)))
    if codes:
        df = df.where(~F.col("code").isin(list(codes)))
    return df.select("name", "code", "block_code", "card_count", "set_type", "released_at")


def exclude_sets(cards: DataFrame, sets: tuple[str, ...] = ()) -> DataFrame:
    """Printings (one per id) outside the listed sets; a missing set name is kept."""
    df = cards.dropDuplicates(["id"])
    if sets:
        df = df.where(F.col("set_name").isNull() | ~F.col("set_name").isin(list(sets)))
    return df.select("id", F.col("name").alias("cardname"), F.col("set_name").alias("setname"))


def comparable(df: DataFrame, col: str) -> Column:
    """A groupable form of a column: maps become their entries sorted by key."""
    dtype = df.schema[col].dataType
    if isinstance(dtype, T.MapType):
        return F.array_sort(F.map_entries(F.col(col)))
    return F.col(col)


def dedup_rows(cards: DataFrame) -> DataFrame:
    """Groups of rows equal in every column but ``id``: smallest id and group size."""
    rest = [c for c in cards.columns if c != "id"]
    keyed = cards.select("id", *[comparable(cards, c).alias(c) for c in rest])
    return keyed.groupBy(*rest).agg(F.min("id").alias("id"), F.count(F.lit(1)).cast("bigint").alias("copies")).select(
        "id", "copies"
    )


def hash_order(seed: int, id_col: str = "id") -> Column:
    """A reproducible pseudo-random order key of an id for a seed (independent of partitioning)."""
    return F.md5(F.concat(F.lit(f"{int(seed)}:"), F.col(id_col)))


def sample_rows(cards: DataFrame, n: int, seed: int) -> DataFrame:
    """Exactly ``min(n, ids)`` distinct printings, each id equally likely, fixed by the seed.

    Ordering by a hash of (seed, id) and keeping the first n is a top-k: each
    task keeps its own n best and only those reach the final merge.
    """
    ids = cards.dropDuplicates(["id"]).select("id", F.col("name").alias("cardname"), F.col("set_name").alias("setname"))
    return ids.orderBy(hash_order(seed), "id").limit(int(n))


def distinct_values(cards: DataFrame, card_sets: DataFrame) -> DataFrame:
    """Distinct set names, set types and color identities with their counts."""
    names = cards.groupBy(F.col("set_name").alias("value")).agg(F.countDistinct("id").alias("count")).withColumn(
        "kind", F.lit("setname")
    )
    types = card_sets.groupBy(F.col("set_type").alias("value")).agg(F.count(F.lit(1)).alias("count")).withColumn(
        "kind", F.lit("set_type")
    )
    colors = cards.groupBy(F.array_join(F.col("color_identity"), "").alias("value")).agg(
        F.countDistinct("id").alias("count")
    ).withColumn("kind", F.lit("colors"))
    return names.unionByName(types).unionByName(colors).select("kind", "value", F.col("count").cast("bigint").alias("count"))
