"""Per-card feature tables: stats, abilities, type sets, colors and indicator columns.

Every operator takes the catalog with one row per printing ``id`` and returns
one row per ``id`` (or per ``id`` and indicator, in long form).  Learned
vocabularies - the distinct levels of a category, the modifier words of type
lines - are small by nature and are brought to the driver behind a size check,
then applied to every row as literal arrays, so no join multiplies the catalog.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardtide.functions import cards as fc
from cardtide.operators.market import distinct_values

CATEGORY_COLUMNS = ["rarity", "layout", "pt_type", "l_type"]


def one_per_id(cards: DataFrame) -> DataFrame:
    """One row per printing id (rows sharing an id are copies)."""
    return cards.dropDuplicates(["id"])


def with_columns(df: DataFrame, cols: dict[str, Column]) -> DataFrame:
    return df.withColumns(cols)


def creature_features(cards: DataFrame) -> DataFrame:
    cols = fc.creature_columns()
    return one_per_id(cards).select("id", *[v.alias(k) for k, v in cols.items()])


def creature_features_ext(cards: DataFrame) -> DataFrame:
    cols = fc.creature_ext_columns()
    return one_per_id(cards).select("id", *[v.alias(k) for k, v in cols.items()])


def loyalty_features(cards: DataFrame) -> DataFrame:
    cols = fc.loyalty_columns()
    return one_per_id(cards).select("id", *[v.alias(k) for k, v in cols.items()])


def cost_intensity(cards: DataFrame) -> DataFrame:
    cols = fc.cost_columns()
    return one_per_id(cards).select("id", *[v.alias(k) for k, v in cols.items()])


def ability_counts(cards: DataFrame) -> DataFrame:
    cols = fc.ability_columns()
    return one_per_id(cards).select("id", *[v.alias(k) for k, v in cols.items()])


def type_sets(cards: DataFrame) -> DataFrame:
    cols = fc.type_set_columns()
    return one_per_id(cards).select("id", *[v.alias(k) for k, v in cols.items()])


def color_dummies(cards: DataFrame) -> DataFrame:
    cols = fc.color_columns()
    return one_per_id(cards).select("id", *[v.alias(k) for k, v in cols.items()])


def bool_to_int(cards: DataFrame) -> DataFrame:
    return one_per_id(cards).select("id", F.col("reprint").cast("int").alias("reprint_int"))


def fill_missing(cards: DataFrame, fill_value: int | float = 0) -> DataFrame:
    """Missing text attributes become ``fill_value`` as text, missing cmc becomes ``fill_value``."""
    text = str(int(fill_value)) if float(fill_value).is_integer() else str(fill_value)
    return one_per_id(cards).select(
        "id",
        *[F.coalesce(F.col(c), F.lit(text)).alias(c) for c in ["power", "toughness", "loyalty", "mana_cost", "oracle_text"]],
        F.coalesce(F.col("cmc"), F.lit(float(fill_value))).alias("cmc"),
    )


def type_vocabulary(cards: DataFrame) -> DataFrame:
    """Distinct modifier and subtype words with the number of ids using each."""
    ts = type_sets(cards)
    words = ts.select(
        "id",
        F.explode(
            F.concat(
                F.transform("modifiers", lambda w: F.struct(F.lit("modifier").alias("kind"), w.alias("word"))),
                F.transform("subtypes", lambda w: F.struct(F.lit("subtype").alias("kind"), w.alias("word"))),
            )
        ).alias("kw"),
    )
    return words.groupBy(F.col("kw.kind").alias("kind"), F.col("kw.word").alias("word")).agg(
        F.countDistinct("id").cast("bigint").alias("cards")
    )


def modifier_vocabulary(cards: DataFrame) -> list[str]:
    ts = type_sets(cards).select(F.explode("modifiers").alias("word"))
    return distinct_values(ts, "word")


def type_dummies(cards: DataFrame, vocabulary: list[str] | None = None) -> DataFrame:
    """Long-form flags for the seven main types and each vocabulary modifier."""
    vocab = modifier_vocabulary(cards) if vocabulary is None else vocabulary
    ts = type_sets(cards)
    pairs = [F.struct(F.lit("main").alias("kind"), F.lit(w).alias("word")) for w in fc.MAIN_TYPES]
    pairs += [F.struct(F.lit("modifier").alias("kind"), F.lit(w).alias("word")) for w in vocab]
    ex = ts.select("id", "main_types", "modifiers", F.explode(F.array(*pairs)).alias("kw"))
    has = F.when(
        F.col("kw.kind") == "main", F.array_contains("main_types", F.col("kw.word"))
    ).otherwise(F.array_contains("modifiers", F.col("kw.word")))
    return ex.select("id", F.col("kw.kind").alias("kind"), F.col("kw.word").alias("word"), has.cast("int").alias("flag"))


def category_frame(cards: DataFrame) -> DataFrame:
    """``id`` with the four category columns: rarity, layout, pt_type and l_type."""
    kind = fc.pt_type()
    loy = fc.loyalty_columns()
    return one_per_id(cards).select("id", "rarity", "layout", kind.alias("pt_type"), loy["l_type"].alias("l_type"))


def category_levels(frame: DataFrame, columns: list[str] = CATEGORY_COLUMNS) -> dict[str, list[str]]:
    return {c: distinct_values(frame, c) for c in columns}


def indicator_long(frame: DataFrame, levels: dict[str, list[str]]) -> DataFrame:
    """One row per id, column and level: ``flag`` = 1 when the value equals the level."""
    pairs = [
        F.struct(F.lit(c).alias("column"), F.lit(v).alias("level")) for c, vs in levels.items() for v in vs
    ]
    if not pairs:
        return frame.select("id", F.lit(None).cast("string").alias("column"), F.lit(None).cast("string").alias("level"), F.lit(0).alias("flag")).where(F.lit(False))
    ex = frame.select("*", F.explode(F.array(*pairs)).alias("cl"))
    value = F.lit(None).cast("string")
    for c in levels:
        value = F.when(F.col("cl.column") == c, F.col(c)).otherwise(value)
    return ex.select(
        "id",
        F.col("cl.column").alias("column"),
        F.col("cl.level").alias("level"),
        F.coalesce((value == F.col("cl.level")).cast("int"), F.lit(0)).alias("flag"),
    )


def category_dummies(cards: DataFrame) -> DataFrame:
    frame = category_frame(cards)
    return indicator_long(frame, category_levels(frame))


def one_hot_drop_last(cards: DataFrame) -> DataFrame:
    frame = category_frame(cards)
    levels = {c: vs[:-1] for c, vs in category_levels(frame).items()}
    return indicator_long(frame, levels)


def align_columns(train: DataFrame, score: DataFrame) -> DataFrame:
    """Indicators of a scoring batch for the (column, level) pairs learned on a training batch.

    A fitted level that the scoring batch does not have for that column gives -1;
    levels seen only at scoring are dropped.
    """
    fitted = category_levels(category_frame(train))
    frame = category_frame(score)
    own = category_levels(frame)
    long = indicator_long(frame, fitted)
    present = [F.struct(F.lit(c).alias("c"), F.lit(v).alias("v")) for c, vs in own.items() for v in vs]
    present_arr = F.array(*present) if present else F.array().cast("array<struct<c:string,v:string>>")
    seen = F.array_contains(present_arr, F.struct(F.col("column").alias("c"), F.col("level").alias("v")))
    return long.select("id", "column", "level", F.when(seen, F.col("flag")).otherwise(F.lit(-1)).alias("value"))


def card_feature_table(cards: DataFrame, keep: list[str] | tuple[str, ...] = ()) -> DataFrame:
    """All per-card features of one catalog, one row per id, ready for a model.

    Learned levels (categories, modifiers) become map columns so the table keeps
    a fixed schema whatever the catalog holds.  ``keep`` names further input
    columns (a label, say) that are passed through after ``id``.
    """
    keep = [c for c in keep if c != "id"]
    base = one_per_id(cards)
    cr = fc.creature_columns()
    loy = fc.loyalty_columns()
    ab = fc.ability_columns()
    co = fc.cost_columns()
    col = fc.color_columns()
    tsc = fc.type_set_columns()
    frame = base.select(
        "id",
        *[F.col(c).alias(f"_keep_{i}") for i, c in enumerate(keep)],
        "cmc",
        "rarity",
        "layout",
        F.col("reprint").cast("int").alias("reprint_int"),
        cr["pt_type"].alias("pt_type"),
        cr["power_n"].alias("power_n"),
        cr["toughness_n"].alias("toughness_n"),
        F.coalesce(cr["pt_ratio"], F.lit(0.0)).alias("pt_ratio"),
        F.coalesce(cr["avg_pt"], F.lit(0.0)).alias("avg_pt"),
        F.coalesce(cr["cmc_per_avg_pt"], F.lit(0.0)).alias("cmc_per_avg_pt"),
        loy["loyalty_n"].alias("loyalty_n"),
        loy["l_type"].alias("l_type"),
        *[v.alias(k) for k, v in ab.items()],
        *[v.alias(k) for k, v in co.items()],
        *[v.alias(k) for k, v in col.items()],
        tsc["main_types"].alias("_mains"),
        tsc["modifiers"].alias("_mods"),
    )
    frame = frame.cache()
    try:
        levels = category_levels(frame)
        vocab = distinct_values(frame.select(F.explode("_mods").alias("w")), "w")
    finally:
        frame.unpersist()
    mains = {f"type_{t.lower()}": F.array_contains("_mains", t).cast("int") for t in fc.MAIN_TYPES}
    if vocab:
        modifiers = F.map_from_arrays(
            F.array(*[F.lit(w) for w in vocab]),
            F.array(*[F.array_contains("_mods", w).cast("int") for w in vocab]),
        )
    else:
        modifiers = F.create_map().cast("map<string,int>")
    dummy_keys = [f"{c}_{v}" for c, vs in levels.items() for v in vs]
    dummy_vals = [F.coalesce((F.col(c) == F.lit(v)).cast("int"), F.lit(0)) for c, vs in levels.items() for v in vs]
    dummies = (
        F.map_from_arrays(F.array(*[F.lit(k) for k in dummy_keys]), F.array(*dummy_vals))
        if dummy_keys
        else F.create_map().cast("map<string,int>")
    )
    return frame.select(
        "id",
        *[F.col(f"_keep_{i}").alias(c) for i, c in enumerate(keep)],
        "cmc",
        "reprint_int",
        "power_n",
        "toughness_n",
        "pt_ratio",
        "avg_pt",
        "cmc_per_avg_pt",
        "loyalty_n",
        "blocks",
        "activated",
        "triggered",
        "mana_abilities",
        "mana_intensity",
        "color_intensity",
        "color_w",
        "color_u",
        "color_b",
        "color_r",
        "color_g",
        *[v.alias(k) for k, v in mains.items()],
        modifiers.alias("modifiers"),
        dummies.alias("dummies"),
    )
