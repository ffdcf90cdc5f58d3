"""Intermediate tables in the cluster's shared checkpoint folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from cardtide.session import work_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet under the shared checkpoint folder and read it back.

    Later steps start from the files: they neither repeat the work nor depend on an
    executor that may be lost.
    """
    path = work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
