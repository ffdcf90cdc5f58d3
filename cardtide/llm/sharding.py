"""Reproducible shuffle of a corpus into shards.

A keyed Feistel network permutes the row numbers 0 to n-1: a row's shard and its slot
there follow from its number alone, and the other way round.  The network works on a
power of two; numbers that land beyond the last row are permuted again until they
fall on a row (cycle walking), which keeps the mapping one to one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardtide.llm.numbering import number_rows

ROUNDS = 6
# The network's range is less than twice the number of rows: a walk goes on with a chance below one half a step.
WALK = 64


def permuted(number: Column, n: int, seed: int = 0) -> Column:
    """The place of row ``number`` in a pseudo-random order of ``n`` rows that ``seed`` names."""
    bits = max(2, (n - 1).bit_length())
    low = bits // 2
    low_mask, high_mask = (1 << low) - 1, (1 << (bits - low)) - 1

    def turn(x: Column, i: Column) -> Column:
        """Change one half of ``x`` by a hash of the other half."""
        high = F.shiftleft(F.xxhash64(x.bitwiseAND(low_mask), i, F.lit(seed)).bitwiseAND(high_mask), low)
        return x.bitwiseXOR(F.when(i % 2 == 0, high).otherwise(F.xxhash64(F.shiftright(x, low), i, F.lit(seed)).bitwiseAND(low_mask)))

    def network(x: Column) -> Column:
        return F.aggregate(F.sequence(F.lit(0), F.lit(ROUNDS - 1)), x, turn)

    first = network(number.cast("long"))
    out = F.aggregate(F.sequence(F.lit(1), F.lit(WALK)), first, lambda x, _: F.when(x < n, x).otherwise(network(x)))
    return F.when(out < n, out).otherwise(F.raise_error(F.lit("row number beyond the table after the longest walk")).cast("long"))


def shard_rows(df: DataFrame, shards: int, order: list[Column], seed: int = 0) -> DataFrame:
    """Add ``shard`` (0 to ``shards`` - 1) and ``slot`` (0, 1, ... within the shard) to every row.

    Rows are numbered in the order of ``order`` and shuffled by ``seed``.  Shards differ
    by one row at most.  Repeated rows each get a slot; an empty table stays empty.
    Columns named ``shard`` or ``slot`` are replaced.
    """
    numbered = number_rows(df.drop("shard", "slot"), order)
    place = permuted(F.col("_row_no"), numbered.count(), seed)
    return numbered.withColumn("_place", place).select(
        *(F.col(f"`{c}`") for c in df.columns if c not in ("shard", "slot")),
        (F.col("_place") % shards).cast("int").alias("shard"),
        F.floor(F.col("_place") / shards).alias("slot"),
    )


def document_shards(spark, tables_dir: str, shards: int = 24) -> DataFrame:
    """Shard and slot of every document, with even row counts.

    Returns doc_id, size (bytes of the text plus 8), text_crc32, law (``rows``), shard,
    slot and grown_shard (null: with another shard count, any row may move).
    """
    text = F.coalesce("text", F.lit("")).cast("binary")
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select(
        "doc_id", (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text).alias("text_crc32")
    )
    placed = shard_rows(docs, shards, [F.col("doc_id"), F.col("text_crc32"), F.col("size")])
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
