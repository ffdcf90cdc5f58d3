"""Streaming jobs: latest prices, seasonal time-weighted means and page ingest over arriving rows.

Each job reads its landed table as a file stream (new files are new rows, in any
order), maintains its result incrementally with :mod:`cardtide.streaming.incremental`
and returns the maintained table.  A job restarted from its checkpoint folder
resumes after the last committed batch and converges to the same result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cardtide.operators import ingest as ing
from cardtide.operators import timeseries as ts
from cardtide.operators.calendar import season_calendar
from cardtide.operators.ticks import KEY, clean_ticks
from cardtide.session import work_dir
from cardtide.sources.tables import PRICE_PAGES, PRICE_TICKS, Tables
from cardtide.streaming.incremental import key_bucket, maintain, read_result
from cardtide.streaming.spans import SPAN_SUMMARY, in_spans, season_means, span_bucket, summarize_spans

# Columns that name a price series.
SERIES = "cardname string, setname string, rarity string"


def table_stream(spark: SparkSession, tables_dir: str, name: str, schema) -> DataFrame:
    """A file stream over ``<tables_dir>/<name>.parquet`` (a file or a folder of files).

    All files that have arrived since the last run are one batch, so what is stored is
    brought up to date once, however many files the new rows come in.
    """
    # As a pattern, the path may name a single file as well as a folder.
    path = f"{tables_dir.rstrip('/')}/{name[:-1]}[{name[-1]}].parquet"
    return spark.readStream.schema(schema).parquet(path)


def _state_dir(spark: SparkSession, name: str, state_dir: str | None) -> str:
    return (state_dir or work_dir(spark, name)).rstrip("/")


def streaming_latest_prices(
    spark: SparkSession, tables_dir: str, version: int = 2, state_dir: str | None = None, stream: DataFrame | None = None
) -> DataFrame:
    """Every card's latest price kept current while ticks stream in; late rows included."""
    base = _state_dir(spark, "stream-latest", state_dir)
    src = stream if stream is not None else table_stream(spark, tables_dir, "price_ticks", PRICE_TICKS)
    ticks = clean_ticks(src, version)
    # Latest prices merge: the latest of per-batch latest prices is the latest overall,
    # so the store keeps one row per card and price at each batch's latest time.
    maintain(
        spark, ticks, key_bucket(KEY), f"{base}/store", f"{base}/result", ts.latest_prices, f"{base}/checkpoint",
        reduce_batch=ts.latest_prices,
    )
    return read_result(spark, f"{base}/result", f"{SERIES}, ts_ms bigint, price double")


def streaming_season_twa(
    spark: SparkSession,
    tables_dir: str,
    version: int = 2,
    state_dir: str | None = None,
    stream: DataFrame | None = None,
    buckets: int = 8,
) -> DataFrame:
    """Every card's seasonal time-weighted mean maintained as ticks stream in; late ticks revise seasons.

    Each batch renews the span summaries of the years and card groups it has ticks for, and
    reads no others; the means come from the summaries.  ``buckets`` is the number of card
    groups; it and the season calendar stay the same for all runs on one ``state_dir``.
    """
    base = _state_dir(spark, "stream-twa", state_dir)
    src = stream if stream is not None else table_stream(spark, tables_dir, "price_ticks", PRICE_TICKS)
    calendar = season_calendar(Tables(spark, tables_dir).seasons)
    ticks = in_spans(clean_ticks(src, version), calendar)
    maintain(
        spark, ticks, span_bucket(buckets), f"{base}/store", f"{base}/result", summarize_spans, f"{base}/checkpoint"
    )
    return season_means(read_result(spark, f"{base}/result", SPAN_SUMMARY), calendar)


def streaming_tick_ingest(
    spark: SparkSession, tables_dir: str, version: int = 2, state_dir: str | None = None, stream: DataFrame | None = None
) -> DataFrame:
    """The page ingest run continuously: a card's ticks are replaced when a later fetch of its page lands.

    Each page is parsed once, in the batch that brings it; the store keeps its series, not its text.
    """
    base = _state_dir(spark, "stream-ingest", state_dir)
    src = stream if stream is not None else table_stream(spark, tables_dir, "price_pages", PRICE_PAGES)
    cards = Tables(spark, tables_dir).cards.cache()

    def recompute(rows: DataFrame) -> DataFrame:
        keys = ing.catalog_keys(cards)
        return (
            ing.ingest_ticks(cards, ing.latest_series(rows), version)
            .join(keys.select("cardname", "setname", "rarity", "page_key"), ["cardname", "setname", "rarity"])
        )

    try:
        maintain(
            spark, src, key_bucket(["page_key"]), f"{base}/store", f"{base}/result", recompute, f"{base}/checkpoint",
            reduce_batch=ing.fetched_series,
        )
    finally:
        cards.unpersist()
    return read_result(
        spark, f"{base}/result", "cardname string, setname string, ts_ms bigint, price double, rarity string, version int"
    )
