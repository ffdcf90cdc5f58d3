"""Tick validation against a plain-Python restatement, on built rows with skew and odd values."""

from __future__ import annotations

import math
import re
from collections import Counter

from cardtide.operators.ticks import validate_ticks
from cardtide.sources.tables import PRICE_TICKS, Tables


def _brute_force(rows):
    """Reasons per distinct row, restated row by row."""

    def ts(text):
        t = text.strip()
        return int(t) if re.fullmatch(r"[0-9]+", t) else None

    def valid_price(p):
        return p is not None and not math.isnan(p) and p > 0

    copies = Counter(rows)
    top = {}
    for (card, st, text, price, rarity, version), _ in copies.items():
        t = ts(text)
        if t is not None and valid_price(price):
            k = (card, st, rarity, version, t)
            top[k] = max(top.get(k, price), price)
    out = Counter()
    for row, k in copies.items():
        card, st, text, price, rarity, version = row
        t = ts(text)
        if t is None:
            out[(row, "bad_timestamp")] += k
        elif not valid_price(price):
            out[(row, "bad_price")] += k
        else:
            reason = "conflict" if price < top[(card, st, rarity, version, t)] else "ok"
            out[(row, reason)] += 1
            if k > 1:
                out[(row, "repeat")] += k - 1
    return out


def _key(row):
    return tuple("nan" if isinstance(v, float) and math.isnan(v) else v for v in row)


def test_validation_matches_brute_force(spark):
    # Made-up ticks: one row copied 2,000 times (a hot group of copies), a time with
    # several prices, padded and broken timestamps, NULL, NaN and zero prices.
    hot = ("Hot Card", "Alpha", "1600000000000", 2.5, "rare", 2)
    rows = [hot] * 2000
    rows += [
        ("Hot Card", "Alpha", "1600000000000", 3.0, "rare", 2),
        ("Hot Card", "Alpha", " 1600000000000 ", 1.0, "rare", 2),
        ("Hot Card", "Alpha", "1600000000000", 3.0, "rare", 3),
        ("Hot Card", "Alpha", "16000000x0000", 9.0, "rare", 2),
        ("Hot Card", "Alpha", "16000000x0000", 9.0, "rare", 2),
        ("Hot Card", "Alpha", "", 1.0, "rare", 2),
        ("Hot Card", "Alpha", "1600000000001", None, "rare", 2),
        ("Hot Card", "Alpha", "1600000000001", float("nan"), "rare", 2),
        ("Hot Card", "Alpha", "1600000000001", 0.0, "rare", 2),
        ("Hot Card", "Alpha", "1600000000001", 0.5, "rare", 2),
        ("Hot Card", "Alpha", "1600000000001", 0.5, "rare", 2),
        ("Other ", "Beta", "1600000000000", 0.1, "common", 2),
        ("Other", "Beta", "1600000000000", 0.2, "common", 2),
    ]
    df = spark.createDataFrame(rows, PRICE_TICKS).repartition(7)
    got = Counter()
    for r in validate_ticks(df).collect():
        row = (r["cardname"], r["setname"], r["timestamp"], r["price"], r["rarity"], r["version"])
        got[(_key(row), r["reason"])] += r["n"]
    want = Counter({(_key(row), reason): n for (row, reason), n in _brute_force(rows).items()})
    assert got == want
    assert sum(got.values()) == len(rows)
    assert got[(_key(hot), "conflict")] == 1 and got[(_key(hot), "repeat")] == 1999


def test_validation_shuffles_the_ticks_once(spark, sf0001):
    tagged = validate_ticks(Tables(spark, sf0001).price_ticks)
    plan = tagged._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning(") == 1
