"""The season calendar and the sets legal in each season.

Seasons are irregular date intervals ``[begin_date, end_date]``; their bounds are
taken as midnight UTC of each date, so the rest of the end day belongs to no
season.  Legality is a long relation ``(season, set)``.  Set names in the
legality list are hand-typed, so they are compared after trimming and case
folding.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardtide.functions.prices import date_from_text, midnight_ms


def fold_name(col: str | Column) -> Column:
    """Trimmed, lower-cased name used to compare hand-typed set names."""
    c = F.col(col) if isinstance(col, str) else col
    return F.lower(F.trim(c))


def season_calendar(seasons: DataFrame) -> DataFrame:
    """``season, begin_date, end_date, begin_ms, end_ms`` per calendar row."""
    b = date_from_text("begin_date")
    e = date_from_text("end_date")
    return seasons.select(
        F.col("season").cast("int").alias("season"),
        b.alias("begin_date"),
        e.alias("end_date"),
        midnight_ms(b).alias("begin_ms"),
        midnight_ms(e).alias("end_ms"),
    )


def legal_set_keys(season_sets: DataFrame) -> DataFrame:
    """Distinct ``(season, set_key)`` pairs, ``set_key`` being the folded set name."""
    return season_sets.select(F.col("season").cast("int").alias("season"), fold_name("setname").alias("set_key")).distinct()


def season_legality(seasons: DataFrame, season_sets: DataFrame, card_sets: DataFrame) -> DataFrame:
    """One row per season and distinct legal set, with the calendar bounds.

    ``setname`` takes the set list's spelling where the folded names agree,
    otherwise the trimmed legality spelling.
    """
    cal = season_calendar(seasons)
    legal = season_sets.select(
        F.col("season").cast("int").alias("season"), F.trim("setname").alias("trimmed"), fold_name("setname").alias("set_key")
    )
    known = card_sets.select(fold_name("name").alias("set_key"), F.col("name").alias("known_name")).groupBy("set_key").agg(
        F.min("known_name").alias("known_name")
    )
    named = (
        legal.join(known, "set_key", "left")
        .groupBy("season", "set_key")
        .agg(F.coalesce(F.min("known_name"), F.min("trimmed")).alias("setname"))
    )
    return cal.join(named, "season", "inner").select(
        "season", "begin_date", "end_date", "begin_ms", "end_ms", "setname"
    )


def legal_set_count(seasons: DataFrame, season_sets: DataFrame) -> DataFrame:
    """Number of distinct folded legal set names per calendar season (0 if none)."""
    counts = legal_set_keys(season_sets).groupBy("season").agg(F.count(F.lit(1)).alias("n_sets"))
    return (
        seasons.select(F.col("season").cast("int").alias("season"))
        .distinct()
        .join(counts, "season", "left")
        .select("season", F.coalesce("n_sets", F.lit(0)).cast("bigint").alias("n_sets"))
    )


def season_basis(seasons: DataFrame, season_sets: DataFrame) -> DataFrame:
    """Square, square root and sine (radians) of each season's legal-set count."""
    n = F.col("n_sets")
    return legal_set_count(seasons, season_sets).select(
        "season",
        n.alias("n"),
        F.pow(n.cast("double"), 2).alias("n_sq"),
        F.sqrt(n.cast("double")).alias("n_sqrt"),
        F.sin(n.cast("double")).alias("n_sin"),
    )


def unmatched_legal_sets(season_sets: DataFrame, card_sets: DataFrame) -> DataFrame:
    """Legality names that match no known set exactly, with their folded match if any."""
    exact = card_sets.select(F.col("name").alias("setname"))
    folded = card_sets.groupBy(fold_name("name").alias("set_key")).agg(F.min("name").alias("normalized_match"))
    names = season_sets.groupBy("setname").agg(F.countDistinct("season").alias("seasons"))
    return (
        names.join(exact, "setname", "left_anti")
        .withColumn("set_key", fold_name("setname"))
        .join(folded, "set_key", "left")
        .select("setname", F.col("seasons").cast("bigint").alias("seasons"), "normalized_match")
    )
