"""Spark session helpers shared by jobs, tests and command-line use."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import DataFrame, SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Checkpoint files of results no longer referenced are removed by Spark itself.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def local_session(cores: int | str = "*", shuffle_partitions: int = 8, app: str = "cardtide") -> SparkSession:
    """A local session for tests and small runs (UTC, AQE on, no web UI)."""
    builder = SparkSession.builder.master(f"local[{cores}]").appName(app)
    for key, value in DEFAULT_CONF.items():
        builder = builder.config(key, value)
    builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    builder = builder.config("spark.driver.memory", os.environ.get("CARDTIDE_DRIVER_MEMORY", "8g"))
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(spark)
    return spark


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the cluster's shared checkpoint folder, setting a local one only where none is set.

    On a cluster ``spark.checkpoint.dir`` names a shared folder that survives the
    loss of an executor; it is read, never overridden.  A single-machine session
    without one (tests, a laptop) gets a fresh folder of its own; a cluster session
    without one is an error.
    """
    current = spark.conf.get("spark.checkpoint.dir", None)
    if not current:
        current = spark.sparkContext.getCheckpointDir()
    if not current and spark.sparkContext.master.split("[")[0] != "local":
        raise ValueError("spark.checkpoint.dir must name a folder that the driver and all executors share")
    if not current:
        current = tempfile.mkdtemp(prefix="cardtide-ckpt-")
        spark.conf.set("spark.checkpoint.dir", current)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(current)
    return current


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for a job's intermediate tables, under the shared checkpoint folder."""
    base = ensure_checkpoint_dir(spark)
    import uuid

    return f"{base.rstrip('/')}/{name}-{uuid.uuid4().hex}"


def materialize(result: DataFrame, *cached: DataFrame) -> DataFrame:
    """Store ``result`` in the shared checkpoint folder, then release the ``cached`` inputs.

    For jobs that cache inputs across several passes (iterative fits, repeated
    reads) and return a small result: the result no longer depends on the cached
    data, so nothing stays cached after the job, and a lost executor does not send
    a later reader of the result back through the job.
    """
    ensure_checkpoint_dir(result.sparkSession)
    out = result.checkpoint(eager=True)
    for df in cached:
        df.unpersist()
    return out


# Target bytes of one shuffle partition and one file split on a cluster.
PARTITION_BYTES = 256 * 1024 * 1024


def cluster_conf(input_bytes: int, total_cores: int, partition_bytes: int = PARTITION_BYTES) -> dict[str, str]:
    """SQL settings that size partitions for a job reading ``input_bytes`` on ``total_cores`` cores.

    File splits and shuffle partitions aim at ``partition_bytes`` each, so a task
    holds a bounded amount whatever the input size.  The initial shuffle
    partition count covers the whole input at that size (and at least two waves
    of tasks); adaptive execution then coalesces small partitions, splits skewed
    join partitions and turns joins with a measured small side into broadcasts.
    Apply with ``SparkSession.builder.config`` before the session starts (the
    SQL settings can also be changed later with ``spark.conf.set``).
    """
    if input_bytes < 0 or total_cores <= 0 or partition_bytes <= 0:
        raise ValueError("input size, cores and partition size must be positive")
    partitions = max(2 * total_cores, -(-input_bytes // partition_bytes))
    return {
        "spark.sql.files.maxPartitionBytes": str(partition_bytes),
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": str(partitions),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(partition_bytes),
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": str(4 * partition_bytes),
        "spark.sql.session.timeZone": "UTC",
        # Context setting (applies when the session is built): Spark removes the
        # checkpoint files of results that are no longer referenced.
        "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    }
