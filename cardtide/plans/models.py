"""Model and evaluation jobs: labels, splits, baselines, scores and boosted-tree price models.

Labelled cards are the landed catalog's printings with their latest stored price
(version 2); cards of sets released before a cutoff date train the models and
the rest test them.
"""

from __future__ import annotations

import traceback
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardtide.operators import evaluation as ev
from cardtide.operators import models as ml
from cardtide.operators.features import card_feature_table
from cardtide.operators.market import distinct_values
from cardtide.operators.side_by_side import TreePrices, cross_priced
from cardtide.operators.ticks import clean_ticks
from cardtide.plans.market import stored_masked_prices, stored_twa
from cardtide.plans.sql_fragments import labelled_ctes, twa_sql
from cardtide.session import materialize
from cardtide.sources.tables import Tables

CUTOFF = "2019-01-01"


def labelled(spark: SparkSession, tables_dir: str, version: int = 2) -> DataFrame:
    t = Tables(spark, tables_dir)
    return ev.labelled_cards(t.cards, clean_ticks(t.price_ticks, version))


def split_rows(spark: SparkSession, tables_dir: str, cutoff: str = CUTOFF) -> DataFrame:
    return ev.release_split(labelled(spark, tables_dir), Tables(spark, tables_dir).card_sets, cutoff)


SPLIT_CTES = f"""{labelled_ctes(2)},
split AS (
  SELECT l.*, CASE WHEN s.released_at < DATE '2019-01-01' THEN 'train' ELSE 'test' END AS role
  FROM labelled l JOIN card_sets s ON s.name = l.set_name WHERE s.released_at IS NOT NULL
),
means AS (SELECT rarity, avg(y) AS m, exp(avg(ln(y))) AS g FROM split WHERE role = 'train' GROUP BY rarity),
priors(rarity, prior) AS (VALUES ('mythic', 10.0), ('rare', 1.5), ('uncommon', 0.5), ('common', 0.2)),
base AS (
  SELECT s.id, s.rarity, s.y, coalesce(m.m, p.prior) AS y_pred
  FROM split s LEFT JOIN means m USING (rarity) LEFT JOIN priors p USING (rarity) WHERE s.role = 'test'
)"""


def _baseline(spark: SparkSession, tables_dir: str, cutoff: str = CUTOFF) -> DataFrame:
    rows = split_rows(spark, tables_dir, cutoff)
    return ev.baseline_mean(rows.where(F.col("role") == "train"), rows.where(F.col("role") == "test"))


def train_test_split(spark: SparkSession, tables_dir: str, seed: int = 42, test_fraction: float = 0.2) -> DataFrame:
    """Labelled cards split at random by a hash of (seed, id)."""
    return labelled(spark, tables_dir).select("id", "y", ev.is_test(seed, test_fraction).alias("is_test"))


TRAIN_TEST_SPLIT_SQL = f"""WITH {labelled_ctes(2)}
SELECT id, y, substr(md5('42:' || id), 1, 8) < '{ev.hex_threshold(0.2)}' AS is_test FROM labelled"""


def default_holdout(twa: DataFrame, card_sets: DataFrame) -> tuple[str, int]:
    """The most recently released set with seasonal prices, and the season before its first one."""
    dated = card_sets.select(F.col("name").alias("setname"), "released_at").where(F.col("released_at").isNotNull())
    firsts = twa.groupBy("setname").agg(F.min("season").alias("first")).join(dated, "setname")
    row = firsts.orderBy(F.desc("released_at"), "setname").first()
    if row is None:
        raise ValueError("no dated set has seasonal prices")
    return row["setname"], max(int(row["first"]) - 1, 1)


def temporal_holdout(spark: SparkSession, tables_dir: str, holdout_set: str | None = None, season: int | None = None) -> DataFrame:
    """Train on older sets up to season t, test on the held-out set at season t + 1."""
    twa = stored_twa(spark, tables_dir)
    card_sets = Tables(spark, tables_dir).card_sets
    if holdout_set is None or season is None:
        holdout_set, season = default_holdout(twa, card_sets)
    sets = card_sets.groupBy(F.col("name").alias("setname")).agg(F.min("released_at").alias("released_at"))
    h_date = sets.where(F.col("setname") == F.lit(holdout_set)).select("released_at").first()
    if h_date is None or h_date[0] is None:
        raise ValueError(f"set {holdout_set!r} has no release date")
    dated = sets.where(F.col("released_at").isNotNull())
    rows = twa.join(dated, "setname", "inner")
    role = F.when((F.col("setname") == F.lit(holdout_set)) & (F.col("season") == F.lit(season + 1)), "test").when(
        (F.col("released_at") < F.lit(h_date[0])) & (F.col("season") <= F.lit(season)), "train"
    )
    return rows.withColumn("role", role).where(F.col("role").isNotNull()).select(
        "cardname", "setname", "rarity", "season", "twa", "role"
    )


TEMPORAL_HOLDOUT_SQL = f"""WITH twa AS ({twa_sql(2, 'trapezoid')}),
dated AS (SELECT name AS setname, released_at FROM card_sets WHERE released_at IS NOT NULL),
firsts AS (SELECT t.setname, min(t.season) AS first, any_value(d.released_at) AS released_at
  FROM twa t JOIN dated d USING (setname) WHERE t.twa IS NOT NULL GROUP BY t.setname),
h AS (SELECT setname, greatest(first - 1, 1) AS t, released_at FROM firsts ORDER BY released_at DESC, setname LIMIT 1)
SELECT w.cardname, w.setname, w.rarity, w.season, w.twa,
  CASE WHEN w.setname = h.setname AND w.season = h.t + 1 THEN 'test' ELSE 'train' END AS role
FROM twa w JOIN dated d USING (setname), h
WHERE w.twa IS NOT NULL AND ((w.setname = h.setname AND w.season = h.t + 1) OR (d.released_at < h.released_at AND w.season <= h.t))"""


def baseline_mean(spark: SparkSession, tables_dir: str, cutoff: str = CUTOFF) -> DataFrame:
    """Predict each test card's price as the training mean of its rarity (or the rarity's prior)."""
    return _baseline(spark, tables_dir, cutoff).select("id", "rarity", "y", "y_pred")


BASELINE_MEAN_SQL = f"""WITH {SPLIT_CTES}
SELECT id, rarity, y, y_pred FROM base"""


def baseline_log_mean(spark: SparkSession, tables_dir: str, cutoff: str = CUTOFF) -> DataFrame:
    """Predict the training geometric mean of the rarity, floored and rounded to tenths."""
    rows = split_rows(spark, tables_dir, cutoff)
    out = ev.baseline_log_mean(rows.where(F.col("role") == "train"), rows.where(F.col("role") == "test"))
    return out.select("id", "rarity", "y", "y_pred")


BASELINE_LOG_MEAN_SQL = f"""WITH {SPLIT_CTES}
SELECT s.id, s.rarity, s.y, round_even(greatest(coalesce(m.g, exp(1.0)), 0.1) * 10, 0) / 10 AS y_pred
FROM split s LEFT JOIN means m USING (rarity) WHERE s.role = 'test'"""


def rmsle(spark: SparkSession, tables_dir: str, cutoff: str = CUTOFF) -> DataFrame:
    """Root mean squared log error of the baseline on the test cards."""
    return ev.rmsle(_baseline(spark, tables_dir, cutoff))


RMSLE_SQL = f"""WITH {SPLIT_CTES}
SELECT sqrt(avg(pow(ln(y_pred + 1) - ln(y + 1), 2))) AS rmsle, count(*) AS n FROM base WHERE y_pred IS NOT NULL"""


def residuals(spark: SparkSession, tables_dir: str, cutoff: str = CUTOFF) -> DataFrame:
    """Per test card: prediction, actual, absolute log and plain errors of the baseline."""
    return ev.residuals(_baseline(spark, tables_dir, cutoff)).select("id", "rarity", "y", "y_pred", "log_diff", "abs_diff")


RESIDUALS_SQL = f"""WITH {SPLIT_CTES}
SELECT id, rarity, y, y_pred, abs(ln(y_pred + 1) - ln(y + 1)) AS log_diff, abs(y_pred - y) AS abs_diff FROM base"""


def top_errors(spark: SparkSession, tables_dir: str, cutoff: str = CUTOFF) -> DataFrame:
    """The ten worst-predicted test cards of the baseline."""
    return ev.top_errors(ev.residuals(_baseline(spark, tables_dir, cutoff)), 10)


TOP_ERRORS_SQL = f"""WITH {SPLIT_CTES},
r AS (SELECT id, rarity, y, y_pred, abs(ln(y_pred + 1) - ln(y + 1)) AS log_diff FROM base WHERE y_pred IS NOT NULL)
SELECT (row_number() OVER (ORDER BY log_diff DESC, id))::INTEGER AS rank, id, rarity, y, y_pred, log_diff
FROM r ORDER BY log_diff DESC, id LIMIT 10"""


def price_histogram(spark: SparkSession, tables_dir: str, cutoff: str = CUTOFF, bins: int = 30) -> DataFrame:
    """Shared 30-bin histogram of actual and baseline-predicted test prices."""
    return ev.price_histogram(_baseline(spark, tables_dir, cutoff), bins)


PRICE_HISTOGRAM_SQL = f"""WITH {SPLIT_CTES},
v AS (SELECT 'actual' AS series, y AS v FROM base UNION ALL SELECT 'predicted', y_pred FROM base WHERE y_pred IS NOT NULL),
b AS (SELECT min(v) AS lo, max(v) AS hi FROM v),
binned AS (
  SELECT series, CASE WHEN b.hi = b.lo THEN 1 ELSE least(floor((v - b.lo) / ((b.hi - b.lo) / 30))::INTEGER + 1, 30) END AS bin
  FROM v, b
),
grid AS (SELECT s.series, i::INTEGER AS bin FROM (VALUES ('actual'), ('predicted')) s(series), range(1, 31) r(i))
SELECT g.series, g.bin, b.lo + (g.bin - 1) * ((b.hi - b.lo) / 30) AS lower,
  (SELECT count(*) FROM binned x WHERE x.series = g.series AND x.bin = g.bin) AS count
FROM grid g, b"""


def cross_validate(spark: SparkSession, tables_dir: str, k: int = 5, seed: int = 42) -> DataFrame:
    """Baseline RMSLE on each of k hash folds of the labelled cards, plus their mean as fold 0."""
    return ev.cross_validate_baseline(labelled(spark, tables_dir), k, seed)


def _fold_case(k: int = 5, seed: int = 42) -> str:
    h = f"substr(md5('{seed}:' || id), 1, 8)"
    parts = " ".join(f"WHEN {h} < '{ev.hex_threshold(f / k)}' THEN {f}" for f in range(1, k))
    return f"CASE {parts} ELSE {k} END"


CROSS_VALIDATE_SQL = f"""WITH {labelled_ctes(2)},
f AS (SELECT id, rarity, y, {_fold_case()} AS fold FROM labelled),
priors(rarity, prior) AS (VALUES ('mythic', 10.0), ('rare', 1.5), ('uncommon', 0.5), ('common', 0.2)),
p AS (
  SELECT a.fold, a.y,
    coalesce((SELECT avg(b.y) FROM f b WHERE b.rarity = a.rarity AND b.fold <> a.fold), pr.prior) AS y_pred
  FROM f a LEFT JOIN priors pr USING (rarity)
),
s AS (SELECT fold, count(*) AS n, sqrt(avg(pow(ln(y_pred + 1) - ln(y + 1), 2))) AS rmsle FROM p WHERE y_pred IS NOT NULL GROUP BY fold)
SELECT fold::INTEGER AS fold, n, rmsle FROM s
UNION ALL SELECT 0, sum(n)::BIGINT, avg(rmsle) FROM s"""


# --- boosted-tree models ---------------------------------------------------------


def model_inputs(
    spark: SparkSession, tables_dir: str, cutoff: str = CUTOFF
) -> tuple[DataFrame, DataFrame, ml.FeatureSpec, list[DataFrame]]:
    """Train and test rows with card features, the frozen feature layout and the cached frames to release."""
    feats = card_feature_table(Tables(spark, tables_dir).cards).cache()
    spec = ml.feature_spec(feats)
    rows = split_rows(spark, tables_dir, cutoff).select("id", "rarity", "y", "role").join(feats, "id", "inner").cache()
    return rows.where(F.col("role") == "train"), rows.where(F.col("role") == "test"), spec, [rows, feats]


def spot_gbt(spark: SparkSession, tables_dir: str, log_y: bool = True, cutoff: str = CUTOFF, trees: int = ml.TREES) -> DataFrame:
    """Boosted trees on card features predicting the latest price of each test card."""
    train, test, spec, cached = model_inputs(spark, tables_dir, cutoff)
    out, _ = ml.spot_gbt(train, test, spec, log_y, trees)
    return materialize(out, *cached)


def spot_gbt_by_rarity(spark: SparkSession, tables_dir: str, cutoff: str = CUTOFF, trees: int = ml.TREES) -> DataFrame:
    """One boosted-tree model per rarity; rarities without training cards fall back to a prior."""
    train, test, spec, cached = model_inputs(spark, tables_dir, cutoff)
    return materialize(ml.spot_gbt_by_rarity(train, test, spec, trees=trees), *cached)


def basic_price_model(spark: SparkSession, tables_dir: str, cutoff: str = CUTOFF, trees: int = ml.TREES) -> DataFrame:
    """Small feature set, log-target trees, rounded predictions and the test score."""
    train, test, _, cached = model_inputs(spark, tables_dir, cutoff)
    return materialize(ml.rounded_model(train, test, ml.FeatureSpec(list(ml.BASIC_FEATURES)), trees), *cached)


def refined_price_model(spark: SparkSession, tables_dir: str, cutoff: str = CUTOFF, trees: int = ml.TREES) -> DataFrame:
    """Full feature set, log-target trees, rounded predictions and the test score."""
    train, test, spec, cached = model_inputs(spark, tables_dir, cutoff)
    return materialize(ml.rounded_model(train, test, spec, trees), *cached)


def feature_importances(spark: SparkSession, tables_dir: str, cutoff: str = CUTOFF, trees: int = ml.TREES) -> DataFrame:
    """Features of the fitted tree price model ranked by importance."""
    train, _, spec, cached = model_inputs(spark, tables_dir, cutoff)
    model = ml.fit_gbt(train, spec, F.log("y"), trees)
    for df in cached:
        df.unpersist()
    pairs = sorted(ml.importances(model, spec), key=lambda p: (-p[1], p[0]))
    rows = [(i + 1, name, round(imp, 4)) for i, (name, imp) in enumerate(pairs)]
    return spark.createDataFrame(rows, "rank int, feature string, importance double")


def model_comparison(spark: SparkSession, tables_dir: str, k: int = 5, seed: int = 42, trees: int = ml.TREES) -> DataFrame:
    """Cross-validate the baselines and the tree models on shared hash folds; a failing model is recorded."""
    feats = card_feature_table(Tables(spark, tables_dir).cards).cache()
    spec = ml.feature_spec(feats)
    rows = labelled(spark, tables_dir).select("id", "rarity", "y").withColumn("fold", ev.fold_of(seed, k))
    # Vectors are made once for all models and folds.
    rows = spec.assemble(rows.join(feats, "id", "inner"), ["id", "rarity", "y", "fold"]).cache()

    fitted = {"baseline_mean": ev.baseline_mean, "baseline_log_mean": ev.baseline_log_mean}
    kinds = {"spot_gbt": TreePrices(log=True, by_rarity=False), "spot_gbt_by_rarity": TreePrices(log=True, by_rarity=True)}
    priced = cross_priced(rows, {name: (kind, trees) for name, kind in kinds.items()}, k)

    def run(task):
        name, fold = task
        try:
            if name in priced:
                out = priced[name]().where(F.col("fold") == fold)
            else:
                out = fitted[name](rows.where(F.col("fold") != fold), rows.where(F.col("fold") == fold))
            return (name, fold, ml.rmsle_value(out), None)
        except Exception as exc:
            return (name, fold, None, "".join(traceback.format_exception_only(type(exc), exc)).strip())

    tasks = [(m, f) for m in [*fitted, *kinds] for f in range(1, k + 1)]
    with ThreadPoolExecutor(max_workers=8) as pool:
        results = list(pool.map(run, tasks))
    rows.unpersist()
    feats.unpersist()
    return spark.createDataFrame(results, "model string, fold int, rmsle double, error string")


# --- headline model: market-normalized power --------------------------------------


def default_normalizer_cutoff(spark: SparkSession, tables_dir: str) -> int:
    """The last season c such that some set first becomes legal in season c + 1."""
    from cardtide.operators.calendar import legal_set_keys

    keys = legal_set_keys(Tables(spark, tables_dir).season_sets)
    firsts = keys.groupBy("set_key").agg(F.min("season").alias("first"))
    seasons = distinct_values(firsts.where(F.col("first") > 1), "first")
    if not seasons:
        raise ValueError("no set becomes legal after the first season")
    return int(seasons[-1]) - 1


def market_normalized_gbt(
    spark: SparkSession, tables_dir: str, cutoff: int | None = None, next_sets: int = 5, trees: int = ml.TREES
) -> DataFrame:
    """Learn rarity-neutral power from legal seasonal prices, then price each newly legal set.

    Fit on seasons up to ``c``: legality mask, market forecast for ``c + 1``,
    rarity scales on the masked prices, every training price turned into power,
    trees on ``ln power`` over card features.  Score the cards of sets first legal
    in ``c + 1``: power back to price, each set scaled to ``forecast / next_sets``,
    then floored at 0.1.
    """
    from cardtide.operators import market as mk
    from cardtide.operators.calendar import fold_name, legal_set_keys
    from cardtide.operators.catalog import landed_catalog
    from cardtide.plans.market import forecast_market, market_series

    c = default_normalizer_cutoff(spark, tables_dir) if cutoff is None else cutoff
    t = Tables(spark, tables_dir)
    masked = stored_masked_prices(spark, tables_dir).cache()
    train_prices = masked.where((F.col("season") <= F.lit(c)) & F.col("twa").isNotNull())
    series = market_series(spark, tables_dir, masked=masked).cache()
    forecast = forecast_market(series, c, next_sets)
    scales = mk.rarity_scaler(mk.rarity_season_mean(masked, legal_only=True), c).cache()
    powered = mk.to_power(train_prices, scales).where(F.col("price_power") > 0)

    feats = card_feature_table(t.cards).cache()
    # Power is rarity-neutral: the model does not see the rarity.
    spec = ml.feature_spec(feats).without("rarity_")
    catalog = landed_catalog(t.cards).select("id", "cardname", "setname", "rarity")
    key_ids = catalog.groupBy("cardname", "setname").agg(F.min("id").alias("id"))
    power = powered.join(key_ids, ["cardname", "setname"], "inner")
    train = ml.mean_labels(power, F.log("price_power")).join(feats, "id", "inner")
    model = ml.fit_trees(spec.assemble(train, ["label", "weight"]), trees)

    legal = legal_set_keys(t.season_sets)
    first_legal = legal.groupBy("set_key").agg(F.min("season").alias("first")).where(F.col("first") == F.lit(c + 1))
    first_small = first_legal
    new_cards = catalog.withColumn("set_key", fold_name("setname")).join(first_small, "set_key", "left_semi")
    scored = ml.predict(model, new_cards.join(feats, "id", "inner"), spec, ["id", "cardname", "setname", "rarity"])
    mythic = scales.where(F.col("rarity") == "mythic").first()
    m_scale = float(mythic["scale"]) if mythic else 1.0
    # One scale per prior rarity, a bound fixed by construction.
    priced = scored.join(F.broadcast(scales), "rarity", "left").select(
        "id",
        "cardname",
        "setname",
        "rarity",
        (F.exp("prediction") * F.coalesce(F.col("scale") / F.lit(m_scale), F.lit(1.0))).alias("price"),
    )
    normalized = mk.normalize_to_market(priced, forecast if forecast is not None else 0.0, next_sets)
    actual = masked.where(F.col("season") == F.lit(c + 1)).select("cardname", "setname", "rarity", F.col("twa").alias("y"))
    result = normalized.join(actual, ["cardname", "setname", "rarity"], "left").select(
        "id", "setname", "y", F.col("normalized").alias("y_pred")
    )
    return materialize(result, masked, series, scales, feats)
