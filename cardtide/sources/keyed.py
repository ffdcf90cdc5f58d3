"""A table keyed by URL that keeps only the latest fetch of each page.

The table is split into parts by a hash of the URL.  A merge writes a snapshot
(``snapshot=000001``, ``snapshot=000002``...) that holds only the parts in which a
page is new or was fetched again; a part's present state is in the newest committed
snapshot that has it.  So one page costs the rewriting of one part, however large the
table.  A snapshot counts only once Spark has committed it (its ``_SUCCESS`` marker
exists): a merge that stopped half way is ignored and redone under a new number.  No
folder is ever overwritten or removed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardtide.operators.ingest import latest_pages
from cardtide.operators.market import distinct_values
from cardtide.session import materialize
from cardtide.sources.snapshots import hadoop_path, next_snapshot, snapshot_numbers, snapshot_path

# The number of parts is a property of the stored tables: all merges and reads share it.
PARTS = 64
COLUMNS = "url string, page_id bigint, fetched_at timestamp, html string"


def committed_snapshots(spark: SparkSession, table: str) -> list[int]:
    """Numbers of the committed snapshots of a table, ascending."""
    return snapshot_numbers(spark, table)


def current_parts(spark: SparkSession, table: str) -> dict[int, str]:
    """The folder that holds each part's present state."""
    folders = {}
    for number in committed_snapshots(spark, table):
        root, fs = hadoop_path(spark, snapshot_path(table, number))
        for status in fs.listStatus(root):
            name = status.getPath().getName()
            if name.startswith("part="):
                folders[int(name.removeprefix("part="))] = f"{snapshot_path(table, number)}/{name}"
    return folders


def _read(spark: SparkSession, folders: list[str]) -> DataFrame:
    return spark.read.schema(COLUMNS).parquet(*folders) if folders else spark.createDataFrame([], COLUMNS)


def read_latest(spark: SparkSession, table: str) -> DataFrame | None:
    """The latest fetch of every page; None before the first merge."""
    folders = current_parts(spark, table)
    return _read(spark, list(folders.values())) if committed_snapshots(spark, table) else None


def merge_latest(spark: SparkSession, table: str, fetches: DataFrame) -> int:
    """Merge page fetches into the table; returns the number of its newest snapshot.

    Fetches that are no later than the stored ones change nothing and write nothing.
    """
    part = F.pmod(F.xxhash64("url"), F.lit(PARTS)).cast("int")
    folders = current_parts(spark, table)
    keys = fetches.groupBy("url").agg(F.max(F.struct("fetched_at", "page_id")).alias("_new")).withColumn("part", part)
    # Texts are left out here: only the times of the pages' parts are read.
    keys = materialize(keys)
    held = _read(spark, [folders[p] for p in distinct_values(keys, "part") if p in folders])
    held = held.select("url", F.struct("fetched_at", "page_id").alias("_old"))
    later = materialize(keys.join(held, keys["url"].eqNullSafe(held["url"]), "left").where("_old IS NULL OR _new > _old").select(keys["url"], "part"))
    touched = distinct_values(later, "part")
    done = committed_snapshots(spark, table)
    if not touched and done:
        return done[-1]
    stored = _read(spark, [folders[p] for p in touched if p in folders])
    batch = fetches.select(*stored.columns).where(part.isin(touched))
    # A stored fetch may arrive again; one copy of each fetch is kept.
    merged = latest_pages(stored.unionByName(batch).dropDuplicates(["url", "page_id"])).withColumn("part", part)
    number = next_snapshot(spark, table)
    merged.hint("rebalance", "part").write.mode("errorifexists").partitionBy("part").parquet(snapshot_path(table, number))
    return number
