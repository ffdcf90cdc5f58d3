"""Card features, page parsing, debouncing, scaling and baselines on small hand-made rows."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from cardtide.functions import cards as fc
from cardtide.functions.pages import chart_points, debounce, page_key
from cardtide.functions.prices import price_corrector, round_one_decimal_exact
from cardtide.operators import evaluation as ev
from cardtide.operators import market as mk
from cardtide.operators.features import align_columns, one_hot_drop_last

CARD_SCHEMA = (
    "id string, name string, set_name string, type_line string, mana_cost string, rarity string, oracle_text string, "
    "power string, toughness string, loyalty string, cmc double, set string, color_identity array<string>, "
    "colors array<string>, reprint boolean, layout string, legalities map<string,string>, lang string"
)


def _card(i, power=None, toughness=None, cmc=1.0, loyalty=None, cost=None, text=None, type_line="Creature", colors=None, rarity="rare", layout="normal", reprint=False):
    return (f"id{i}", f"Card {i}", "Set", type_line, cost, rarity, text, power, toughness, loyalty, cmc, "set",
            colors or [], colors, reprint, layout, {"vintage": "legal"}, "en")


def test_creature_features(spark):
    rows = [_card(1, "3", "4", 6.0), _card(2, None, None, 2.0), _card(3, "*", "1+*", 2.0), _card(4, "4", "5", 4.0),
            _card(5, "2", "0", 1.0), _card(6, "-1", "1", 1.0), _card(7, "1.5", "2", 1.0)]
    df = spark.createDataFrame(rows, CARD_SCHEMA)
    cols = fc.creature_columns()
    got = {r["id"]: r for r in df.select("id", *[v.alias(k) for k, v in cols.items()]).collect()}
    assert got["id1"]["pt_type"] == "static" and got["id1"]["pt_ratio"] == pytest.approx(0.75)
    assert got["id1"]["avg_pt"] == pytest.approx(3.5) and got["id1"]["cmc_per_avg_pt"] == pytest.approx(1.7142857)
    assert got["id2"]["pt_type"] == "none" and got["id2"]["power_n"] == 0 and got["id2"]["avg_pt"] is None
    assert got["id3"]["pt_type"] == "variable"
    assert got["id4"]["cmc_per_avg_pt"] == pytest.approx(0.8888889)
    assert got["id5"]["pt_type"] == "variable"
    assert got["id6"]["pt_ratio"] == pytest.approx(-1.0) and got["id6"]["avg_pt"] == 0.0 and got["id6"]["cmc_per_avg_pt"] is None
    assert got["id7"]["pt_type"] == "variable"


def test_loyalty_cost_abilities_types(spark):
    rows = [
        _card(1, loyalty="3", cost="{3}", text="When this enters, draw.\r\r\n{T}: Add {G}.",
              type_line="Legendary Creature — Elf Druid // Land", colors=[]),
        _card(2, loyalty="X", cost="{G}", text=None, colors=["G"]),
        _card(3, loyalty=None, cost="{2}{U}{U}", text="", colors=["U", "G"]),
        _card(4, loyalty="3.0", cost=None, text="Attack\nAt the end\n", colors=None),
    ]
    df = spark.createDataFrame(rows, CARD_SCHEMA)
    cols = {**fc.loyalty_columns(), **fc.cost_columns(), **fc.ability_columns(), **fc.type_set_columns()}
    got = {r["id"]: r for r in df.select("id", *[v.alias(k) for k, v in cols.items()]).collect()}
    assert (got["id1"]["loyalty_n"], got["id1"]["l_type"]) == (3, "static")
    assert (got["id2"]["loyalty_n"], got["id2"]["l_type"]) == (0, "variable")
    assert (got["id3"]["loyalty_n"], got["id4"]["l_type"]) == (0, "variable")
    assert [got[f"id{i}"]["mana_intensity"] for i in range(1, 5)] == [-2, 1, 7, -2]
    assert [got[f"id{i}"]["color_intensity"] for i in range(1, 5)] == [0, 3, 8, 0]
    assert [got["id1"][k] for k in ("blocks", "activated", "triggered", "mana_abilities")] == [2, 1, 1, 1]
    assert [got["id2"][k] for k in ("blocks", "activated", "triggered", "mana_abilities")] == [1, 0, 0, 0]
    assert got["id4"]["blocks"] == 3 and got["id4"]["triggered"] == 2
    assert got["id1"]["main_types"] == ["Creature", "Land"]
    assert got["id1"]["modifiers"] == ["Legendary"] and got["id1"]["subtypes"] == ["Druid", "Elf"]


def test_one_hot_and_alignment(spark):
    rows = [_card(1, layout="a"), _card(2, layout="b"), _card(3, layout="c"), _card(4, layout="a")]
    df = spark.createDataFrame(rows, CARD_SCHEMA)
    kept = {r["level"] for r in one_hot_drop_last(df).where(F.col("column") == "layout").collect()}
    assert kept == {"a", "b"}
    train = spark.createDataFrame([_card(1, layout="x"), _card(2, layout="y")], CARD_SCHEMA)
    score = spark.createDataFrame([_card(3, layout="y", reprint=True), _card(4, layout="z", reprint=True)], CARD_SCHEMA)
    got = {(r["id"], r["level"]): r["value"] for r in align_columns(train, score).where(F.col("column") == "layout").collect()}
    assert got == {("id3", "x"): -1, ("id3", "y"): 1, ("id4", "x"): -1, ("id4", "y"): 0}


def test_page_key_and_chart_extraction(spark):
    # A made-up page: a decoy script, then the chart with a second (foil) series.
    html = (
        '<script type="text/javascript">var x={"data":[[1,9]]};</script>\n'
        '<script type="text/javascript">var results = [{"label":"a","data": [[1500000000000, 1.24],\n'
        '[1500086400000,1.31]]},{"data":[[1,99]]}];</script>'
        "<script type='application/json'>var results = [{\"data\": [[5, 5]]}]</script>"
    )
    df = spark.createDataFrame([("Hot // Cold", "First Set", html)], "name string, set_name string, html string")
    row = df.select(page_key("set_name", "name").alias("k"), chart_points("html").alias("p")).first()
    assert row["k"] == "First_Set/Hot"
    assert [(p["pos"], p["ts_ms"], p["price"]) for p in row["p"]] == [(1, 1500000000000, 1.24), (2, 1500086400000, 1.31)]


def test_debounce_keeps_real_changes(spark):
    prices = [1.0, 1.0, 1.1, 1.0, 0.0, 1.2, 1.0, 1.2, 1.1]
    pts = [(i + 1, 1000 * i, p) for i, p in enumerate(prices)]
    df = spark.createDataFrame([(pts,)], "p array<struct<pos:int,ts_ms:bigint,price:double>>")
    kept = df.select(debounce("p").alias("k")).first()["k"]
    assert [p["pos"] for p in kept] == [1, 3, 6, 7, 9]
    again = spark.createDataFrame([(kept,)], "p array<struct<pos:int,ts_ms:bigint,price:double>>")
    assert [p["pos"] for p in again.select(debounce("p").alias("k")).first()["k"]] == [1, 3, 6, 7, 9]


def test_roundings(spark):
    df = spark.createDataFrame([(0.15,), (0.25,), (0.35,), (0.45,), (0.02,), (1.26,), (1234.56,)], "x double")
    got = df.select(round_one_decimal_exact("x").alias("a"), price_corrector("x").alias("b")).collect()
    assert [r["a"] for r in got] == [0.1, 0.2, 0.3, 0.5, 0.0, 1.3, 1234.6]
    assert [r["b"] for r in got][4:6] == [0.1, 1.3]
    assert [r["b"] for r in got][1] == 0.2


def test_rarity_scaler_and_power(spark):
    means = spark.createDataFrame(
        [("mythic", 1, 14.0), ("mythic", 3, 7.0), ("rare", 2, 3.5)], "rarity string, season int, mean_price double"
    )
    scales = {r["rarity"]: r["scale"] for r in mk.rarity_scaler(means).collect()}
    assert scales == pytest.approx({"mythic": 10.0, "rare": 2.0, "uncommon": 0.5, "common": 0.2})
    prices = spark.createDataFrame([("rare", 3.0), ("bonus", 4.0)], "rarity string, twa double")
    got = {r["rarity"]: (r["price_power"], r["price_back"]) for r in mk.to_power(prices, mk.rarity_scaler(means)).collect()}
    assert got["rare"] == pytest.approx((15.0, 3.0)) and got["bonus"] == pytest.approx((4.0, 4.0))


def test_normalize_to_market(spark):
    df = spark.createDataFrame([("a", "S", 30.0), ("b", "S", 9.9), ("c", "S", 0.1)], "cardname string, setname string, price double")
    got = sorted(r["normalized"] for r in mk.normalize_to_market(df, 100.0, 5).collect())
    assert got == pytest.approx([0.1, 4.95, 15.0])


def test_baselines_and_rmsle(spark):
    train = spark.createDataFrame([("1", "rare", 1.0), ("2", "rare", 4.0)], "id string, rarity string, y double")
    test = spark.createDataFrame([("3", "rare", 2.0), ("4", "mythic", 2.0)], "id string, rarity string, y double")
    assert {r["rarity"]: r["y_pred"] for r in ev.baseline_mean(train, test).collect()} == {"rare": 2.5, "mythic": 10.0}
    assert {r["rarity"]: r["y_pred"] for r in ev.baseline_log_mean(train, test).collect()} == {"rare": 2.0, "mythic": 2.7}
    scored = spark.createDataFrame([(math.e - 1, 0.0), (0.0, 0.0)], "y_pred double, y double")
    assert ev.rmsle(scored).first()["rmsle"] == pytest.approx(0.7071, abs=1e-4)


def test_hash_split_is_stable_and_fair(spark):
    ids = spark.range(20000).select(F.col("id").cast("string").alias("id"))
    a = ids.select("id", ev.is_test(42, 0.2).alias("t"))
    share = a.agg(F.avg(F.col("t").cast("double"))).first()[0]
    assert abs(share - 0.2) < 0.01
    b = ids.repartition(7).select("id", ev.is_test(42, 0.2).alias("t"))
    assert a.exceptAll(b).count() == 0
    folds = ids.select(ev.fold_of(42, 5).alias("f")).groupBy("f").count().collect()
    assert sorted(r["f"] for r in folds) == [1, 2, 3, 4, 5]


def test_large_stats_and_line_breaks(spark):
    from cardtide.functions.cards import creature_ext_columns, loyalty_columns

    rows = [("99999", "99999", 2.0, "3"), ("2", "8", 5.0, "3\n"), ("2", None, 1.0, None)]
    cards = spark.createDataFrame(rows, "power string, toughness string, cmc double, loyalty string")
    found = cards.select(*(c.alias(n) for n, c in (creature_ext_columns() | loyalty_columns()).items())).collect()
    assert (found[0].pt_sum, found[0].pt_prod, found[0].pt_sqrt) == (199998, None, 99999.0)
    assert tuple(found[1])[:5] == (10, 16, 4.0, 0.5, 1.25) and tuple(found[2])[:5] == (None,) * 5
    assert [(r.loyalty_n, r.l_type) for r in found] == [(3, "static"), (0, "variable"), (0, "variable")]


def test_times_too_large_for_a_number_are_valid(spark):
    from cardtide.operators.ticks import validate_ticks

    rows = [("a", "s", "9" * 20, 1.0, "rare", 2), ("a", "s", "9" * 20, 2.0, "rare", 2), ("a", "s", "12\n", 1.0, "rare", 2), ("a", "s", " 012 ", 1.0, "rare", 2)]
    ticks = spark.createDataFrame(rows, "cardname string, setname string, timestamp string, price double, rarity string, version int")
    found = {(r.timestamp, r.price): r.reason for r in validate_ticks(ticks).collect()}
    assert found == {("9" * 20, 1.0): "conflict", ("9" * 20, 2.0): "ok", ("12\n", 1.0): "bad_timestamp", (" 012 ", 1.0): "ok"}
