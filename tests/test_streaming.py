"""Streaming jobs over ticks arriving in several files, out of order, with a restart."""

from __future__ import annotations

import glob
import os
import shutil
import tempfile

import pytest

from cardtide.operators import timeseries as ts
from cardtide.operators.calendar import season_calendar
from cardtide.operators.ticks import clean_ticks
from cardtide.sources.tables import PRICE_TICKS, SEASONS, Tables
from cardtide.streaming import jobs
from cardtide.streaming.spans import in_spans, season_means, span_bucket, summarize_spans

DAY = 86_400_000


def _write(spark, folder, name, rows, schema):
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, name))


def _tables(spark):
    base = tempfile.mkdtemp(prefix="cardtide-stream-")
    seasons = [("1/10/1970", "1/20/1970", 1), ("1/21/1970", "2/10/1970", 2)]
    spark.createDataFrame(seasons, SEASONS).coalesce(1).write.parquet(os.path.join(base, "seasons.parquet"))
    return base


def _tick(card, day, price):
    return (card, "Set", str(day * DAY), float(price), "rare", 2)


# Batches of made-up ticks; the third arrives late and revises season 1.
BATCHES = [
    [_tick("a", 5, 2), _tick("a", 12, 4), _tick("b", 30, 1)],
    [_tick("a", 25, 6), _tick("b", 35, 3), _tick("b", 35, 3), (" c", "Set", "bad", 1.0, "rare", 2)],
    [_tick("a", 16, 8), _tick("b", 35, 5), _tick("a", 1, 9)],
]


def _expected_twa(spark, rows, seasons_path):
    ticks = spark.createDataFrame(rows, PRICE_TICKS)
    cal = season_calendar(spark.read.parquet(seasons_path))
    out = ts.season_weighted_average(ts.tick_segments(clean_ticks(ticks)), cal)
    return {(r["cardname"], r["season"]): r["twa"] for r in out.collect()}


def test_streaming_twa_and_latest_with_late_rows_and_restart(spark):
    base = _tables(spark)
    incoming = os.path.join(base, "incoming")
    state = tempfile.mkdtemp(prefix="cardtide-state-")
    os.makedirs(incoming)
    schema = PRICE_TICKS
    # First two files, then a run; then the late file and a restarted run on the same state.
    for i, rows in enumerate(BATCHES[:2]):
        _write(spark, incoming, f"part{i}", rows, schema)
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(os.path.join(incoming, "*"))
    first = jobs.streaming_season_twa(spark, base, state_dir=os.path.join(state, "twa"), stream=stream)
    got1 = {(r["cardname"], r["season"]): r["twa"] for r in first.collect()}
    want1 = _expected_twa(spark, BATCHES[0] + BATCHES[1], os.path.join(base, "seasons.parquet"))
    assert got1.keys() == want1.keys()
    _write(spark, incoming, "part2", BATCHES[2], schema)
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(os.path.join(incoming, "*"))
    second = jobs.streaming_season_twa(spark, base, state_dir=os.path.join(state, "twa"), stream=stream)
    got2 = {(r["cardname"], r["season"]): r["twa"] for r in second.collect()}
    want2 = _expected_twa(spark, BATCHES[0] + BATCHES[1] + BATCHES[2], os.path.join(base, "seasons.parquet"))
    assert got2.keys() == want2.keys()
    for k, v in want2.items():
        assert got2[k] == pytest.approx(v) if v is not None else got2[k] is None
    assert got2[("a", 1)] != got1[("a", 1)]

    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(os.path.join(incoming, "*"))
    latest = jobs.streaming_latest_prices(spark, base, state_dir=os.path.join(state, "latest"), stream=stream)
    got = sorted((r["cardname"], r["ts_ms"], r["price"]) for r in latest.collect())
    assert got == [("a", 25 * DAY, 6.0), ("b", 35 * DAY, 3.0), ("b", 35 * DAY, 5.0)]


def test_a_late_tick_opens_only_its_own_span_files(spark):
    base = _tables(spark)
    incoming, state = os.path.join(base, "incoming"), os.path.join(base, "state")
    os.makedirs(incoming)
    rows = [_tick(c, d, 1 + d % 7) for c in "abcdefgh" for d in range(1, 1500, 9)]

    def run():
        stream = spark.readStream.schema(PRICE_TICKS).parquet(os.path.join(incoming, "*"))
        return jobs.streaming_season_twa(spark, base, state_dir=state, stream=stream)

    _write(spark, incoming, "part0", rows, PRICE_TICKS)
    run()
    late = _tick("c", 14, 50)
    bucket = spark.createDataFrame([("c", "Set", "rare", 9 * DAY)], "cardname string, setname string, rarity string, span bigint")
    own = bucket.select(span_bucket(8)).first()[0]
    folders = [f for f in glob.glob(os.path.join(state, "store", "bucket=*")) if not f.endswith(f"bucket={own}")]
    assert len(folders) > 10
    summaries = {f: os.stat(f).st_mtime_ns for f in glob.glob(os.path.join(state, "result", "*", "*.parquet"))}
    # The other spans' ticks are deliberately made unreadable: the batch must not need them.
    for file in (f for folder in folders for f in glob.glob(os.path.join(folder, "*", "*"))):
        with open(file, "wb") as fh:
            fh.write(b"unreadable")
    _write(spark, incoming, "part1", [late], PRICE_TICKS)
    got = {(r["cardname"], r["season"]): r["twa"] for r in run().collect()}
    assert got == pytest.approx(_expected_twa(spark, [*rows, late], os.path.join(base, "seasons.parquet")))
    changed = [f for f, at in summaries.items() if not os.path.exists(f) or os.stat(f).st_mtime_ns != at]
    assert {os.path.basename(os.path.dirname(f)) for f in changed} == {f"bucket={own}"}


def test_means_from_spans_equal_those_from_ticks(spark, odd, sf0001):
    seasons = [("1/10/1970", "1/20/1970", 1), ("1/20/1970", "2/10/1970", 2), ("1/15/1970", "8/1/1970", 3)]
    calendar = season_calendar(spark.createDataFrame(seasons, SEASONS))
    # Ticks on the bounds of touching and overlapping seasons, at equal times, and one at the greatest time.
    days = [(c, d, p) for c, ds in {"a": [9, 19, 19, 20], "b": [19], "c": [40, 31, 300], "d": [14, 14, 95, 181]}.items() for p, d in enumerate(ds, 1)]
    ticks = spark.createDataFrame([_tick(*t) for t in days] + [("e", "Set", str(2**63 - 1), 1.0, "rare", 2)], PRICE_TICKS)
    cases = [(ticks, calendar)]
    cases += [(Tables(spark, t).price_ticks, season_calendar(Tables(spark, t).seasons)) for t in (odd, sf0001)]
    for raw, cal in cases:
        clean = clean_ticks(raw)
        got, want = (
            {tuple(r)[:4]: r["twa"] for r in df.collect()}
            for df in (
                season_means(summarize_spans(in_spans(clean, cal)), cal),
                ts.season_weighted_average(ts.tick_segments(clean), cal),
            )
        )
        assert want and got == pytest.approx(want)


def test_a_stream_without_files_gives_an_empty_table(spark):
    base = _tables(spark)
    incoming = os.path.join(base, "none-yet")
    os.makedirs(incoming)
    stream = spark.readStream.schema(PRICE_TICKS).parquet(incoming)
    latest = jobs.streaming_latest_prices(spark, base, state_dir=os.path.join(base, "state"), stream=stream)
    assert latest.columns == ["cardname", "setname", "rarity", "ts_ms", "price"] and latest.isEmpty()


def test_files_that_have_arrived_are_one_batch(spark):
    base = _tables(spark)
    state = os.path.join(base, "state")
    for i, rows in enumerate(BATCHES):
        _write(spark, os.path.join(base, "price_ticks.parquet"), f"part{i}.parquet", rows, PRICE_TICKS)
    files = glob.glob(os.path.join(base, "price_ticks.parquet", "*", "*.parquet"))
    folder = os.path.join(base, "landed")
    os.makedirs(os.path.join(folder, "price_ticks.parquet"))
    for i, file in enumerate(files):
        shutil.copy(file, os.path.join(folder, "price_ticks.parquet", f"{i}.parquet"))
    latest = jobs.streaming_latest_prices(spark, folder, state_dir=state)
    assert sorted((r["cardname"], r["price"]) for r in latest.collect()) == [("a", 6.0), ("b", 3.0), ("b", 5.0)]
    assert len(files) == 3 and os.listdir(os.path.join(state, "checkpoint", "commits")).count("0") == 1
    assert "1" not in os.listdir(os.path.join(state, "checkpoint", "commits"))
