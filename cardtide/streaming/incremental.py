"""Incremental maintenance of derived tables while rows arrive as a stream.

Every micro-batch is handled by ``foreachBatch`` in two idempotent steps:

1. The batch's rows are written to an append-only store partitioned by
   ``(bucket, batch_id)``.  A replayed batch (after a restart from the
   checkpoint) overwrites exactly its own partitions, so nothing is doubled.
2. The derived table is recomputed for the hash buckets the batch touched and
   those bucket partitions of the result are replaced (dynamic partition
   overwrite).  Late rows therefore revise results already reported.

Each replaced bucket also receives one marker row, so a bucket whose new result
is empty is still replaced; readers drop the markers.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cardtide.operators.market import distinct_values
from cardtide.sources.snapshots import path_exists

BUCKETS = 64
MARKER = "_marker"


def key_bucket(cols: list[str], buckets: int = BUCKETS) -> Column:
    return F.pmod(F.xxhash64(*[F.col(c) for c in cols]), F.lit(buckets)).cast("bigint")


def overwrite_partitions(df: DataFrame, path: str, cols: list[str]) -> None:
    """Replace the ``cols`` partitions present in ``df``.

    Rows are rebalanced on the partition columns first, so each partition is
    written by few tasks (few files per bucket and batch instead of one per task
    and bucket); adaptive execution splits a bucket that holds a hot key over
    several tasks and merges small ones.
    """
    (
        df.hint("rebalance", *cols)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*cols)
        .parquet(path)
    )


def append_batch(batch: DataFrame, store: str, batch_id: int) -> None:
    """Store a batch under ``(bucket, batch_id)``; a replay rewrites the same partitions."""
    overwrite_partitions(batch.withColumn("batch_id", F.lit(int(batch_id))), store, ["bucket", "batch_id"])


def read_buckets(spark: SparkSession, path: str, schema: StructType, buckets: list[int]) -> DataFrame:
    """Stored rows of the given buckets; files of other buckets are not opened."""
    return spark.read.schema(schema).parquet(path).where(F.col("bucket").isin(buckets)).select(*schema.names)


def replace_buckets(result: DataFrame, path: str, buckets: list[int], template_cols: list[str]) -> None:
    """Write ``result`` (with a ``bucket`` column) over the given buckets of ``path``, one marker row each."""
    spark = result.sparkSession
    markers = spark.createDataFrame([(b,) for b in buckets], "bucket bigint").select(
        *[F.lit(None).cast(result.schema[c].dataType).alias(c) for c in template_cols],
        F.lit(True).alias(MARKER),
        "bucket",
    )
    rows = result.select(*template_cols, F.lit(False).alias(MARKER), "bucket")
    overwrite_partitions(rows.unionByName(markers), path, ["bucket"])


def read_result(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The maintained table with the columns of ``schema``; empty while no row has arrived."""
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    df = spark.read.parquet(path)
    return df.where(~F.col(MARKER)).select(*spark.createDataFrame([], schema).columns)


def maintain(
    spark: SparkSession,
    stream: DataFrame,
    bucket: Column,
    store: str,
    result: str,
    recompute: Callable[[DataFrame], DataFrame],
    checkpoint: str,
    reduce_batch: Callable[[DataFrame], DataFrame] | None = None,
) -> None:
    """Run ``stream`` to the end of its input, keeping ``result`` equal to ``recompute(all rows)``.

    ``recompute`` must work per bucket: it receives every stored row of the touched
    buckets, and ``bucket`` must give the same number on its rows as on the input.
    When the result can be merged from partial results
    (``recompute(a + b) == recompute(reduce(a) + reduce(b))``), ``reduce_batch``
    shrinks each batch before it is stored, so the store holds partial results
    instead of raw rows.
    """

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        reduced = reduce_batch(batch) if reduce_batch is not None else batch
        keyed = reduced.withColumn("bucket", bucket).cache()
        try:
            touched = distinct_values(keyed, "bucket")
            if not touched:
                return
            append_batch(keyed, store, batch_id)
            rows = read_buckets(spark, store, keyed.schema, touched)
            out = recompute(rows.drop("bucket")).withColumn("bucket", bucket)
            replace_buckets(out, result, touched, [c for c in out.columns if c != "bucket"])
        finally:
            keyed.unpersist()

    query = stream.writeStream.foreachBatch(on_batch).option("checkpointLocation", checkpoint).trigger(
        availableNow=True
    ).start()
    query.awaitTermination()
