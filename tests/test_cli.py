"""The command-line runner: job names, exact round trip of a written result, no overwrite."""

from __future__ import annotations

import os
import tempfile

import pytest

from cardtide.__main__ import main, resolve
from cardtide.plans import seasonal


def test_written_result_equals_the_job(spark, sf0001):
    out = os.path.join(tempfile.mkdtemp(prefix="cardtide-cli-"), "twa")
    main(["plans.seasonal.season_twa", sf0001, out])
    written = spark.read.parquet(out)
    direct = seasonal.season_twa(spark, sf0001)
    assert written.schema == direct.schema
    assert written.count() > 0
    assert written.exceptAll(direct).count() == 0 and direct.exceptAll(written).count() == 0
    before = sorted(os.listdir(out))
    with pytest.raises(Exception):
        main(["plans.seasonal.season_twa", sf0001, out])
    # The refused rerun leaves the earlier result as it was.
    assert sorted(os.listdir(out)) == before
    assert spark.read.parquet(out).exceptAll(direct).count() == 0


def test_csv_output_keeps_rows(spark, sf0001):
    out = os.path.join(tempfile.mkdtemp(prefix="cardtide-cli-"), "market")
    main(["plans.market.standard_market_size", sf0001, out, "--format", "csv"])
    assert spark.read.option("header", "true").csv(out).count() == _market_rows(spark, sf0001)


def _market_rows(spark, d):
    from cardtide.plans import market

    return market.standard_market_size(spark, d).count()


@pytest.mark.parametrize("name", ["os.system", "plans.seasonal", "session.local_session", "plans.seasonal._ticks", "plans.seasonal.nope"])
def test_only_jobs_can_be_named(name):
    with pytest.raises(ValueError):
        resolve(name)
