"""Connected components of a link table, by minimum labels with pointer jumping."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardtide.session import ensure_checkpoint_dir


def connected_components(links: DataFrame) -> DataFrame:
    """``(id, component)`` for every id of ``links(a, b)``; a component is named by its least id.

    Every pass takes the least label among the neighbours (summed up before the
    shuffle, so a hub costs one row a task), then follows the label's own label.
    The labels are checkpointed after each pass.  Ids without links are not returned.
    """
    ensure_checkpoint_dir(links.sparkSession)
    edges = links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b"))).checkpoint()
    labels = edges.groupBy(F.col("a").alias("id")).agg(F.min("b").alias("near"))
    labels = labels.select("id", F.least("id", "near").alias("component")).checkpoint()
    while True:
        near = (
            edges.join(labels.withColumnRenamed("id", "b"), "b")
            .groupBy(F.col("a").alias("id"))
            .agg(F.min("component").alias("near"))
        )
        lower = labels.join(near, "id").select(
            "id", F.col("component").alias("before"), F.least("component", "near").alias("component")
        )
        parents = labels.select(F.col("id").alias("component"), F.col("component").alias("above"))
        moved = lower.join(parents, "component").select(
            "id", F.least("component", "above").alias("component"), "before"
        ).checkpoint()
        labels = moved.select("id", "component")
        if moved.where("component < before").isEmpty():
            return labels
