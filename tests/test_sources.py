"""Landed-file readers and sinks: exact round trips through paged JSON and CSV."""

from __future__ import annotations

import json
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from cardtide.sources import landing, sinks
from cardtide.sources.tables import CARDS

# Made-up catalog rows, with awkward text: quotes, commas, line breaks, empty strings.
ROWS = [
    ("a1", "Hot // Cold", "First Set", "Instant // Instant", "{R}", "rare", 'Deal 2, "then" draw.\r\r\nAdd {R}.', None, None,
     None, 1.0, "fst", ["R"], None, False, "split", {"vintage": "legal"}, "en"),
    ("a2", "Émile, Wanderer ", "First Set", "Creature — Elf", None, "common", "", "1", "*", None, 2.0, "fst", [], [],
     True, "normal", {"vintage": "not_legal", "modern": "banned"}, "fr"),
]


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_catalog_json_pages_round_trip(spark):
    base = tempfile.mkdtemp(prefix="cardtide-pages-")
    names = [f.name for f in CARDS.fields]
    for i, row in enumerate(ROWS):
        with open(os.path.join(base, f"page{i}.json"), "w", encoding="utf-8") as fh:
            json.dump({"data": [dict(zip(names, row))], "has_more": False}, fh, ensure_ascii=False, indent=1)
    got = landing.read_catalog_pages(spark, base)
    assert _rows(got) == _rows(spark.createDataFrame(ROWS, CARDS))


def test_catalog_csv_round_trip(spark):
    base = tempfile.mkdtemp(prefix="cardtide-csv-")
    df = spark.createDataFrame(ROWS, CARDS)
    written = sinks.write_csv_by(df, base, "rarity")
    back = landing.read_catalog_csv(spark, written, CARDS.__class__([f for f in CARDS.fields if f.name != "rarity"]))
    want = df.drop("rarity")
    assert _rows(back) == _rows(want)


def test_merge_never_writes_over_a_stopped_snapshot(spark):
    import datetime

    from cardtide.sources import keyed

    table = os.path.join(tempfile.mkdtemp(prefix="cardtide-keyed-"), "pages")
    # Made-up fetches of two pages.
    at = datetime.datetime(2020, 1, 1)
    first = spark.createDataFrame(
        [("https://example.test/A/X", 1, at, "<p>1</p>"), ("https://example.test/A/Y", 2, at, "<p>2</p>")],
        "url string, page_id bigint, fetched_at timestamp, html string",
    )
    assert keyed.merge_latest(spark, table, first) == 1
    # A merge that stopped half way leaves an uncommitted folder behind.
    stopped = os.path.join(table, "snapshot=000002")
    os.makedirs(stopped)
    with open(os.path.join(stopped, "part-0.txt"), "w") as fh:
        fh.write("partial")
    assert keyed.committed_snapshots(spark, table) == [1]
    assert keyed.merge_latest(spark, table, first) == 1
    page = first.where("page_id = 1")
    again = page.withColumn("page_id", F.lit(9).cast("bigint")).withColumn("html", F.lit("<p>9</p>"))
    before = keyed.current_parts(spark, table)
    assert keyed.merge_latest(spark, table, again) == 3
    assert os.path.exists(os.path.join(stopped, "part-0.txt"))
    after = keyed.current_parts(spark, table)
    # The other page's part stays where it was, and the older fetch coming again changes nothing.
    assert sum(before[p] != after[p] for p in before) == 1 and len(before) == 2
    assert keyed.merge_latest(spark, table, page) == 3
    assert _rows(keyed.read_latest(spark, table).select("page_id", "html")) == [(2, "<p>2</p>"), (9, "<p>9</p>")]
