"""Readers of landed files in their raw formats: paged catalog JSON and CSV exports.

A card API returns pages shaped ``{"data": [card, card, ...]}``; the set list
uses the same envelope.  These readers declare the page schema up front, so a
field the API drops or renames surfaces as NULLs in known columns, never as a
silently different table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardtide.sources.sinks import CSV_OPTIONS
from cardtide.sources.tables import CARD_SETS, CARDS


def paged(schema: T.StructType) -> T.StructType:
    return T.StructType([T.StructField("data", T.ArrayType(schema))])


def read_json_pages(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Rows of every page's ``data`` array; each file holds one page (multi-line JSON)."""
    pages = spark.read.schema(paged(schema)).option("multiLine", "true").json(path)
    return pages.select(F.inline("data"))


def read_catalog_pages(spark: SparkSession, path: str) -> DataFrame:
    return read_json_pages(spark, path, CARDS)


def read_set_pages(spark: SparkSession, path: str) -> DataFrame:
    return read_json_pages(spark, path, CARD_SETS)


def read_catalog_csv(spark: SparkSession, path: str, schema: T.StructType = CARDS) -> DataFrame:
    """A catalog exported as CSV with a header; list and map columns are JSON text.

    Text may span lines.  ``from_json`` also accepts single-quoted lists such as
    ``['W', 'U']``, which some exports write.
    """
    flat = T.StructType(
        [
            T.StructField(f.name, T.StringType() if isinstance(f.dataType, (T.ArrayType, T.MapType)) else f.dataType)
            for f in schema.fields
        ]
    )
    df = spark.read.schema(flat).options(**CSV_OPTIONS).csv(path)
    cols = []
    for f in schema.fields:
        if isinstance(f.dataType, (T.ArrayType, T.MapType)):
            cols.append(F.from_json(F.col(f.name), f.dataType, {"allowSingleQuotes": "true"}).alias(f.name))
        else:
            cols.append(F.col(f.name))
    return df.select(*cols)
