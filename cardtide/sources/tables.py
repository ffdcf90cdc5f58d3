"""Declared schemas of the landed tables and readers for them.

Every input is read with an explicit schema so that a changed or partial landing
fails loudly instead of being silently re-inferred, and so that Parquet scans get
column pruning and filter pushdown from the start.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# One row per printing, as landed from a card API.
CARDS = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("set_name", T.StringType()),
        T.StructField("type_line", T.StringType()),
        T.StructField("mana_cost", T.StringType()),
        T.StructField("rarity", T.StringType()),
        T.StructField("oracle_text", T.StringType()),
        T.StructField("power", T.StringType()),
        T.StructField("toughness", T.StringType()),
        T.StructField("loyalty", T.StringType()),
        T.StructField("cmc", T.DoubleType()),
        T.StructField("set", T.StringType()),
        T.StructField("color_identity", T.ArrayType(T.StringType())),
        T.StructField("colors", T.ArrayType(T.StringType())),
        T.StructField("reprint", T.BooleanType()),
        T.StructField("layout", T.StringType()),
        T.StructField("legalities", T.MapType(T.StringType(), T.StringType())),
        T.StructField("lang", T.StringType()),
    ]
)

# Stored price observations; time is epoch milliseconds kept as text.
PRICE_TICKS = T.StructType(
    [
        T.StructField("cardname", T.StringType()),
        T.StructField("setname", T.StringType()),
        T.StructField("timestamp", T.StringType()),
        T.StructField("price", T.DoubleType()),
        T.StructField("rarity", T.StringType()),
        T.StructField("version", T.IntegerType()),
    ]
)

# Fetched web pages holding a price chart.
PRICE_PAGES = T.StructType(
    [
        T.StructField("page_id", T.LongType()),
        T.StructField("url", T.StringType()),
        T.StructField("html", T.StringType()),
        T.StructField("fetched_at", T.TimestampType()),
    ]
)

# Hand-made analyst buy/sell calls.
PICKS = T.StructType(
    [
        T.StructField("cardname", T.StringType()),
        T.StructField("setname", T.StringType()),
        T.StructField("pick", T.StringType()),
    ]
)

# The set list.
CARD_SETS = T.StructType(
    [
        T.StructField("code", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("block_code", T.StringType()),
        T.StructField("card_count", T.IntegerType()),
        T.StructField("set_type", T.StringType()),
        T.StructField("released_at", T.DateType()),
    ]
)

# Season calendar, dates as M/d/yyyy text.
SEASONS = T.StructType(
    [
        T.StructField("begin_date", T.StringType()),
        T.StructField("end_date", T.StringType()),
        T.StructField("season", T.IntegerType()),
    ]
)

# Sets legal in each season, one per row.
SEASON_SETS = T.StructType(
    [
        T.StructField("begin_date", T.StringType()),
        T.StructField("end_date", T.StringType()),
        T.StructField("season", T.IntegerType()),
        T.StructField("setname", T.StringType()),
    ]
)

SCHEMAS: dict[str, T.StructType] = {
    "cards": CARDS,
    "price_ticks": PRICE_TICKS,
    "price_pages": PRICE_PAGES,
    "picks": PICKS,
    "card_sets": CARD_SETS,
    "seasons": SEASONS,
    "season_sets": SEASON_SETS,
}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one landed Parquet table of ``tables_dir`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(tables_dir, name))


class Tables:
    """Lazy access to the landed tables of one folder: ``Tables(spark, d).price_ticks``."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.tables_dir = tables_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return read_table(self.spark, self.tables_dir, name)
        raise AttributeError(name)
