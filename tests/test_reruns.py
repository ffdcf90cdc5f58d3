"""Writers run twice on changed data: the tick store keeps its history, a refresh replaces the last one."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.errors import AnalysisException

from cardtide.plans import market
from cardtide.sources.tables import Tables


def _rows(df):
    return sorted(map(tuple, df.collect()))


def _tables(spark, source: str, **changed) -> str:
    """A folder with the tables of ``source``, some of them replaced."""
    folder = tempfile.mkdtemp(prefix="cardtide-tables-")
    for name in os.listdir(source):
        if name.removesuffix(".parquet") not in changed:
            os.symlink(os.path.join(source, name), os.path.join(folder, name))
    for name, df in changed.items():
        df.write.parquet(f"{folder}/{name}.parquet")
    return folder


def test_a_refresh_replaces_the_previous_one(spark, sf0001):
    ticks = Tables(spark, sf0001).price_ticks
    fewer = _tables(spark, sf0001, price_ticks=ticks.where("rarity != 'mythic'"))
    out = tempfile.mkdtemp(prefix="cardtide-refresh-")
    before = market.write_seasonal_averages(spark, sf0001, out)
    assert before.where("rarity = 'mythic'").count() > 0
    after = market.write_seasonal_averages(spark, fewer, out)
    assert after.count() > 0 and after.where("rarity = 'mythic'").count() == 0
    with pytest.raises(AnalysisException):
        market.combine_rarities(spark, fewer, out_dir=out)
