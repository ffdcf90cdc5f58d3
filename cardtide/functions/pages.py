"""Column expressions for fetched price pages: page keys, chart extraction and debouncing.

A price page embeds its chart as JavaScript.  The series is the first ``"data"``
array of every ``text/javascript`` script that contains ``var results = [``;
decoy scripts (other ``"data"`` arrays, non-JavaScript script types) are skipped.
Extraction uses JVM regular expressions over the whole page text, so a page
becomes an array of ``(pos, ts_ms, price)`` structs without leaving the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cardtide.functions.prices import round_one_decimal_exact

# Patterns of the chart script, its first "data" array and the [time, price] pairs in it.
SCRIPT_PATTERN = r"""(?is)<script[^>]*type=["']text/javascript["'][^>]*>(.*?)</script>"""
SERIES_PATTERN = r'''"data"\s*:\s*\[((?:\s*\[[^\]]*\]\s*,?)*+)'''
PAIR_PATTERN = r"\[([^\]]*)\]"
CHART_MARKER = "var results = ["

POINT_TYPE = "array<struct<pos:int,ts_ms:bigint,price:double>>"


def _c(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col


def page_key(set_name: str | Column, card_name: str | Column) -> Column:
    """``Set_Name/Front_Name``: the front face name (before the first '/'), white-space runs as '_'."""
    front = F.trim(F.substring_index(_c(card_name), "/", 1))
    return F.regexp_replace(F.concat(_c(set_name), F.lit("/"), front), r"\s+", "_")


def url_key(url: str | Column) -> Column:
    """The last two '/'-separated segments of a URL (an empty segment counts)."""
    parts = F.split(_c(url), "/")
    n = F.size(parts)
    return F.when(
        n >= 2, F.concat(F.element_at(parts, n - 1), F.lit("/"), F.element_at(parts, n))
    )


def chart_points(html: str | Column) -> Column:
    """The chart series of a page as ``array<struct<pos, ts_ms, price>>`` (empty without a chart)."""
    scripts = F.regexp_extract_all(_c(html), F.lit(SCRIPT_PATTERN), 1)
    charts = F.filter(scripts, lambda s: F.instr(s, CHART_MARKER) > 0)
    bodies = F.transform(charts, lambda s: F.regexp_extract(s, SERIES_PATTERN, 1))
    pairs = F.flatten(F.transform(bodies, lambda b: F.regexp_extract_all(b, F.lit(PAIR_PATTERN), 1)))

    def point(p: Column, i: Column) -> Column:
        fields = F.split(p, ",")
        return F.struct(
            (i + 1).cast("int").alias("pos"),
            F.trim(F.element_at(fields, 1)).try_cast("bigint").alias("ts_ms"),
            F.trim(F.element_at(fields, 2)).try_cast("double").alias("price"),
        )

    return F.coalesce(F.transform(pairs, point), F.array().cast(POINT_TYPE))


def debounce(points: str | Column) -> Column:
    """Keep a point when its price, rounded to tenths, is positive and unlike the last two kept prices.

    The state - the last two kept prices, starting at 0 and 0 - follows series
    order and changes only when a point is kept, so it is a left fold over the
    page's own array; no shuffle and no window over dropped points.
    """
    rounded = F.transform(
        _c(points), lambda p: p.withField("price", round_one_decimal_exact(p["price"]))
    )
    init = F.struct(
        F.lit(0.0).alias("l1"), F.lit(0.0).alias("l2"), F.array().cast(POINT_TYPE).alias("kept")
    )

    def step(acc: Column, x: Column) -> Column:
        keep = (x["price"] > 0) & (x["price"] != acc["l1"]) & (x["price"] != acc["l2"])
        return F.when(
            F.coalesce(keep, F.lit(False)),
            F.struct(x["price"].alias("l1"), acc["l1"].alias("l2"), F.concat(acc["kept"], F.array(x)).alias("kept")),
        ).otherwise(acc)

    return F.aggregate(rounded, init, step, lambda acc: acc["kept"])
