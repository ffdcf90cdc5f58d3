"""Partition sizing for cluster runs."""

from __future__ import annotations

import pytest

from cardtide.session import PARTITION_BYTES, cluster_conf


def test_partitions_cover_the_input_at_the_target_size():
    tb = 1024**4
    conf = cluster_conf(100 * tb, total_cores=8000)
    n = int(conf["spark.sql.shuffle.partitions"])
    assert n * PARTITION_BYTES >= 100 * tb > (n - 1) * PARTITION_BYTES
    assert conf["spark.sql.adaptive.coalescePartitions.initialPartitionNum"] == str(n)
    assert conf["spark.sql.files.maxPartitionBytes"] == str(PARTITION_BYTES)


def test_small_inputs_still_fill_the_cores():
    conf = cluster_conf(10 * 1024**2, total_cores=64)
    assert conf["spark.sql.shuffle.partitions"] == "128"


def test_settings_apply_to_a_session(spark):
    conf = cluster_conf(1024**3, total_cores=8)
    keys = ("spark.sql.files.maxPartitionBytes", "spark.sql.adaptive.advisoryPartitionSizeInBytes")
    before = {k: spark.conf.get(k, None) for k in keys}
    try:
        for key in keys:
            spark.conf.set(key, conf[key])
            assert spark.conf.get(key) == conf[key]
    finally:
        for key, value in before.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def test_rejects_bad_sizes():
    with pytest.raises(ValueError):
        cluster_conf(1, total_cores=0)
