"""Outputs kept as numbered snapshots: every run adds a folder, readers take the newest complete one.

A snapshot counts once Spark has committed it (its ``_SUCCESS`` marker exists), so a
run that stopped half way is ignored and redone under a new number.  No folder is ever
overwritten or removed, and nothing of an earlier run shows in a later snapshot.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

PREFIX = "snapshot="


def hadoop_path(spark: SparkSession, path: str):
    """The path and its file system, local or remote."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    p, fs = hadoop_path(spark, path)
    return fs.exists(p)


def snapshot_numbers(spark: SparkSession, table: str, committed_only: bool = True) -> list[int]:
    """Numbers of the table's snapshot folders (only committed ones by default), ascending."""
    root, fs = hadoop_path(spark, table)
    if not fs.exists(root):
        return []
    names = [s.getPath().getName() for s in fs.listStatus(root) if s.isDirectory()]
    return sorted(
        int(n[len(PREFIX):])
        for n in names
        if n.startswith(PREFIX) and (not committed_only or path_exists(spark, f"{table}/{n}/_SUCCESS"))
    )


def snapshot_path(table: str, number: int) -> str:
    return f"{table}/{PREFIX}{number:06d}"


def committed_paths(spark: SparkSession, table: str) -> list[str]:
    """Folders of the committed snapshots, oldest first."""
    return [snapshot_path(table, n) for n in snapshot_numbers(spark, table)]


def next_snapshot(spark: SparkSession, table: str) -> int:
    """A number after every folder present, so one left by a stopped run is never written over."""
    taken = snapshot_numbers(spark, table, committed_only=False)
    return taken[-1] + 1 if taken else 1
