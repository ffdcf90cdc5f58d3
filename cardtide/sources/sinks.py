"""Sinks: per-rarity CSV refreshes and the partitioned tick store.

A refresh is written as a new snapshot, so it replaces the previous one as a whole: a
rarity that no longer occurs leaves nothing behind.  The tick store only grows.  Rows
are rebalanced on the partition columns before a partitioned write, so each partition
gets a few files of a useful size rather than one small file per task; adaptive
execution splits a partition that is much larger than the rest (one rarity holding
most rows).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardtide.sources.snapshots import next_snapshot, snapshot_path

CSV_OPTIONS = {
    "header": "true",
    # Keep names exactly as stored, including leading or trailing spaces.
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "multiLine": "true",
    "escape": '"',
    # Missing values are written as \N so that empty text survives the round trip.
    "nullValue": "\\N",
}


def nested_to_json(df: DataFrame) -> DataFrame:
    """Replace array, map and struct columns with their JSON text (CSV holds only scalars)."""
    cols = []
    for f in df.schema.fields:
        if isinstance(f.dataType, (T.ArrayType, T.MapType, T.StructType)):
            cols.append(F.to_json(F.col(f.name)).alias(f.name))
        else:
            cols.append(F.col(f.name))
    return df.select(*cols)


def write_csv_by(df: DataFrame, path: str, partition_col: str = "rarity") -> str:
    """Write a new snapshot under ``path``, one CSV output with a header per value of ``partition_col``; returns its folder."""
    snapshot = snapshot_path(path, next_snapshot(df.sparkSession, path))
    rows = nested_to_json(df).hint("rebalance", partition_col)
    rows.write.mode("errorifexists").options(**CSV_OPTIONS).partitionBy(partition_col).csv(snapshot)
    return snapshot


def read_csv_outputs(
    spark: SparkSession, path: str, schema: T.StructType, partition_col: str = "rarity", values: list[str] | None = None
) -> DataFrame:
    """Read per-partition CSV outputs back as one table (all, or only ``values``).

    A listed value without an output fails, because a missing part would silently
    shrink the combined table.
    """
    reader = spark.read.schema(schema).options(**CSV_OPTIONS).option("basePath", path)
    if values is None:
        df = reader.csv(path)
    else:
        df = reader.csv([f"{path.rstrip('/')}/{partition_col}={v}" for v in values])
    return df.select(*[f.name for f in schema.fields])


def append_partitioned_parquet(df: DataFrame, path: str, partition_cols: list[str]) -> None:
    df.hint("rebalance", *partition_cols).write.mode("append").partitionBy(*partition_cols).parquet(path)
