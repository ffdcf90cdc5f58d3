"""How often jobs read the tick table, the largest one, by their plans."""

from __future__ import annotations

import re

import pytest

from cardtide.plans import market, models, seasonal


def tick_scans(df) -> int:
    """Scans in the plan that ran, where an exchange that is used again counts once."""
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    return len(re.findall(r"FileScan parquet \[[^\]]*timestamp#", plan))


@pytest.mark.parametrize(
    "job, reads",
    [
        (seasonal.season_twa, 1),
        (seasonal.latest_prices, 2),
        (market.legal_prices, 1),
        (market.rotation_effect, 1),
        # These start from a stored table of seasonal or latest prices.
        (market.standard_market_size, 0),
        (market.season_turnover, 0),
        (market.set_price_index, 0),
        (market.price_to_power, 0),
        (market.normalize_to_market, 0),
        (models.temporal_holdout, 0),
    ],
)
def test_ticks_are_read_as_seldom_as_can_be(spark, sf0001, job, reads):
    assert tick_scans(job(spark, sf0001)) == reads
