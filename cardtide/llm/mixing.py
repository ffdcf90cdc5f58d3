"""Interleaving of sources at target weights by Pfair scheduling.

Each source is cut into blocks; one that starts over goes on within the block.  Block ``i`` of a source with weight ``w`` may not come
before slot ``floor(i / w)`` and must have come by slot ``ceil((i + 1) / w)``; every slot
takes the released block with the earliest deadline.  At any point of the stream, each
source has then had its weight's share to within less than one block.

The schedule covers the whole stream.  It is worked out from the sources' row counts alone
and has at most ``MOST_SLOTS`` slots: in a longer stream the blocks are larger.
"""

from __future__ import annotations

import heapq
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardtide.llm.numbering import number_rows

BLOCK_ROWS = 32
MOST_SLOTS = 1 << 20
# Target weights, where none are given: row counts to this power, which lifts small sources a little.
SMOOTHING = 0.9


def block_shares(rows: dict[str, int], weights: dict[str, float], block_rows: int = BLOCK_ROWS) -> tuple[dict[str, int], int]:
    """Blocks of each source in the shortest stream that holds all rows at the target weights, and the rows of a block."""
    total = sum(weights.values())
    length = max(n * total / weights[s] for s, n in rows.items())
    block_rows = max(block_rows, int(-(-length // MOST_SLOTS)))
    return {s: max(-(-n // block_rows), ceil(length * weights[s] / total / block_rows - 1e-9)) for s, n in rows.items()}, block_rows


def pfair_order(shares: dict[str, int]) -> list[str]:
    """The source of each slot, by earliest deadline among the released blocks."""
    slots = sum(shares.values())
    releases: list[list] = [[] for _ in range(slots)]
    for source, share in shares.items():
        for i in range(share):
            releases[i * slots // share].append((-(-(i + 1) * slots // share), source))
    ready: list[tuple[int, str]] = []
    out = []
    for released in releases:
        for block in released:
            heapq.heappush(ready, block)
        out.append(heapq.heappop(ready)[1])
    return out


def mix_sources(
    df: DataFrame,
    source_col: str = "source",
    order: list | None = None,
    weights: dict[str | None, float] | None = None,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Arrange all rows into one stream in which each source has its target weight.

    Adds ``_mix``, a struct of ``position`` (order in the stream), ``slot`` (the block's),
    ``block`` and ``epoch``.  No row is left out: the stream ends when every source has
    been read to its end once, and sources that run out earlier start over (``epoch`` 1
    and on).  ``order`` fixes the order within a source (default: all columns' hash).

    ``weights`` maps sources to positive weights; a source it does not name takes the
    least of them.  Without weights they follow the sources' row counts (see
    ``SMOOTHING``).  Rows with a null source are a source of their own, and repeated rows
    count as often as they come.  The length of a text does not matter.
    """
    key = F.coalesce(F.concat(F.lit("="), F.col(source_col).cast("string")), F.lit(""))
    order = order or [F.xxhash64(*df.columns)]
    numbered = number_rows(df, order, F.col(source_col)).withColumn("_source", key)
    rows = {r["_source"]: r["rows"] for r in numbered.groupBy("_source").agg(F.count("*").alias("rows")).collect()}
    if not rows:
        empty = "struct<position:bigint,slot:bigint,block:bigint,epoch:bigint>"
        return df.limit(0).withColumn("_mix", F.lit(None).cast(empty))
    if weights is None:
        targets = {s: n**SMOOTHING for s, n in rows.items()}
    else:
        named = {"" if s is None else f"={s}": w for s, w in weights.items()}
        targets = {s: named.get(s, min(named.values())) for s in rows}
    shares, block_rows = block_shares(rows, targets, block_rows)
    names = sorted(rows)
    turns = np.searchsorted(names, pfair_order(shares))
    slots = {s: np.flatnonzero(turns == k) for k, s in enumerate(names)}
    end = max(int(slots[s][(n - 1) // block_rows]) * block_rows + (n - 1) % block_rows for s, n in rows.items()) + 1
    spark = df.sparkSession
    sizes = spark.createDataFrame([(s, rows[s], -(-shares[s] * block_rows // rows[s])) for s in names], "_source string, _rows long, _epochs long")
    columns = [np.repeat(names, [shares[s] for s in names]), np.concatenate([np.arange(shares[s]) for s in names]), np.concatenate([slots[s] for s in names])]
    plan = spark.createDataFrame(pa.table(dict(zip(("_source", "_block", "_slot"), map(pa.array, columns), strict=True))))
    # One row per source, and one per slot, of which there are MOST_SLOTS or little more.
    at = numbered.join(F.broadcast(sizes), "_source").withColumn("_epoch", F.explode(F.sequence(F.lit(0).cast("long"), F.col("_epochs") - 1)))
    at = at.withColumn("_place", F.col("_row_no") + F.col("_epoch") * F.col("_rows")).withColumn("_block", F.floor(F.col("_place") / block_rows))
    at = at.join(F.broadcast(plan), ["_source", "_block"])
    at = at.withColumn("_position", F.col("_slot") * block_rows + F.col("_place") % block_rows).where(F.col("_position") < end)
    mix = F.struct(F.col("_position").alias("position"), F.col("_slot").alias("slot"), F.col("_block").alias("block"), F.col("_epoch").alias("epoch"))
    return at.select(*(F.col(f"`{c}`") for c in df.columns), mix.alias("_mix"))


def in_mixed_order(mixed: DataFrame) -> DataFrame:
    """The rows sorted by their position in the stream, without it."""
    position = F.col("_mix.position")
    return mixed.repartitionByRange(position).sortWithinPartitions(position).drop("_mix")


def document_mix(spark, tables_dir: str) -> DataFrame:
    """Position of every document in a training stream that holds the sources at their target weights.

    Returns doc_id, source, position, slot, block and epoch; documents of small sources may come again.
    """
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "source")
    return mix_sources(docs, order=[F.xxhash64("doc_id"), F.col("doc_id")]).select("doc_id", "source", "_mix.*")
