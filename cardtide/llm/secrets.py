"""Secrets in texts: known forms by pattern, and other random strings by a character model.

Two Markov models give the probability of each character after the one before it: one
learned from secrets, one from ordinary tokens: names, paths, slugs and rules.  A long
token whose log-likelihood ratio speaks for the first is reported as ``random``.  The
ordinary tokens are learned in two halves and each is judged by the other, so a secret
among them does not vouch for itself.  Everything runs as Spark expressions.
"""

from __future__ import annotations

import json
import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardtide.llm.storage import stored

# Kind, pattern, and what a match must satisfy.  A run shorter than asked for can not
# hold a longer one, so the length stands in the pattern; only an assignment may end
# inside another, and is measured after matching.
ASSIGNMENT = r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
KINDS = {
    "assign": (ASSIGNMENT, 2, 12),
    "access": (r"(AKIA[A-Z0-9]{14,})", 1, 18),
    "hex": (r"([0-9a-f]{16,})", 1, 16),
}
TOKEN = r"([A-Za-z0-9+/_=-]{20,})"
ORDINARY = r"([A-Za-z0-9+/_=-]{8,})"
# Lines drawn with one character are ordinary, whether or not the texts learned from hold any.
RULES = [c * 20 for c in "-=_+/"]
ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-."
# Learning looks at this many labelled strings of either kind, and takes ordinary tokens from this many texts.
SAMPLE_STRINGS = 20_000
SAMPLE_TEXTS = 1_000
# Weight, in characters, of how often a character is seen at all.
BACKOFF = 10
# Mean log-likelihood ratio a character, in nats, from which a token counts as random.
RATIO = 1.0

# Matches whose places are summed together.
BLOCK = 64
SPANS = "array<struct<start:int,rank:int,kind:string,end:int,value:string>>"


def find_spans(text: str, kind: str, rank: int, pattern: str, group: int, least: int) -> Column:
    """Matches of ``pattern`` in column ``text``, left to right, with their places in code points.

    The matches and the pieces between them, in turn, make up the text: their lengths
    add up to the places.  The running sums are built in blocks of ``BLOCK`` matches, then over
    the blocks, since adding to an array copies it.
    """
    quoted = "'" + pattern.replace("\\", "\\\\").replace("'", "\\'") + "'"
    parts = f"struct(split({text}, {quoted}, -1) as p, regexp_extract_all({text}, {quoted}, 0) as m, regexp_extract_all({text}, {quoted}, {group}) as v)"
    add = lambda length: f"(acc, i) -> concat(acc, array(acc[size(acc) - 1] + {length}))"
    block = f"sequence(b * {BLOCK}, least(b * {BLOCK} + {BLOCK}, size(x.m)) - 1)"
    within = f"transform(sequence(0, int((size(x.m) - 1) div {BLOCK})), b -> aggregate({block}, array(0), {add('length(x.p[i]) + length(x.m[i])')}))"
    before = f"aggregate(y, array(0), {add('i[size(i) - 1]')})"
    begin = f"z[int(i div {BLOCK})] + y[int(i div {BLOCK})][i % {BLOCK}] + length(x.p[i])"
    span = f"named_struct('start', {begin}, 'rank', {rank}, 'kind', '{kind}', 'end', {begin} + length(x.m[i]), 'value', x.v[i])"
    long_enough = f"filter(sequence(0, size(x.m) - 1), i -> length(x.v[i]) >= {least})"
    # Each one-element array names a value for the lambda after it.
    found = f"transform(array({parts}), x -> transform(array({within}), y -> transform(array({before}), z -> transform({long_enough}, i -> {span}))[0])[0])[0]"
    return F.expr(f"if({text} rlike {quoted}, cast({found} as {SPANS}), cast(array() as {SPANS}))")


def half_of(value: Column) -> Column:
    """The half, 0 or 1, to which a token belongs."""
    return F.pmod(F.xxhash64(value), F.lit(2)).cast("int")


def fit_character_model(samples: DataFrame) -> list[float]:
    """Log-likelihood ratios of character pairs, from ``samples(value, secret)``.

    The result has, for the tokens of either half, one number for each pair of characters
    of ``ALPHABET`` (and one place for all others); ordinary tokens count for the other
    half only.  A character rarely seen after another counts by how often it
    is seen at all.  Half of the weight of secrets is on an even draw, as a secret may
    use characters that the samples lack.
    """
    code = lambda c: F.instr(F.lit(ALPHABET), c)
    at = F.explode(F.sequence(F.lit(1), F.length("value") - 1))
    pairs = samples.where(F.length("value") > 1).select("value", "secret", half_of(F.col("value")).alias("half"), at.alias("at"))
    pairs = pairs.select("secret", "half", code(F.substring("value", F.col("at"), F.lit(1))).alias("a"), code(F.substring("value", F.col("at") + 1, F.lit(1))).alias("b"))
    size = len(ALPHABET) + 1
    secrets, *plain = ([[0] * size for _ in range(size)] for _ in range(3))
    # At most four rows for each pair of characters.
    for row in pairs.groupBy("secret", "half", "a", "b").count().collect():
        (secrets if row["secret"] else plain[1 - row["half"]])[row["a"]][row["b"]] += row["count"]
    for table in plain:
        for rule in RULES:
            c = ALPHABET.index(rule[0]) + 1
            table[c][c] += len(rule) - 1

    def chances(table: list[list[int]]) -> list[list[float]]:
        total = sum(map(sum, table)) + size
        alone = [(sum(column) + 1) / total for column in zip(*table, strict=True)]
        return [[(n + BACKOFF * alone[b]) / (sum(row) + BACKOFF) for b, n in enumerate(row)] for row in table]

    secret = chances(secrets)
    return [round(math.log((secret[a][b] + 1 / size) / 2 / p[a][b]), 4) for p in map(chances, plain) for a in range(size) for b in range(size)]


def randomness(value: str, model: list[float]) -> str:
    """SQL for the mean log-likelihood ratio a character of the SQL expression ``value``."""
    size = len(ALPHABET) + 1
    ratios = f"from_json('{json.dumps(model)}', 'array<double>')"
    codes = f"transform(split({value}, ''), c -> instr('{ALPHABET}', c))"
    half = f"cast(pmod(xxhash64({value}), 2) as int) * {size * size}"
    total = f"aggregate(sequence(1, size(x.c) - 1), 0D, (acc, i) -> acc + {ratios}[x.h + x.c[i - 1] * {size} + x.c[i]])"
    return f"transform(array(named_struct('c', {codes}, 'h', {half})), x -> {total} / size(x.c))[0]"


def find_secrets(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    sample_strings: int = SAMPLE_STRINGS,
    sample_texts: int = SAMPLE_TEXTS,
    ratio: float = RATIO,
) -> DataFrame:
    """One row per document: ``id`` and ``spans``, an array of ``start``, ``end``, ``kind`` and ``value``.

    Places count code points, the end exclusive.  Spans are sorted by start, then kind
    (assign, access, hex, random).  Random tokens that overlap a span of another kind are
    left out.  The model learns from strings found by pattern and from the
    ordinary tokens of ``sample_texts`` texts, at most ``sample_strings`` of each.  A null
    text counts as empty.  Repeated rows are each scanned.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(F.col(id_col).alias("id"), text.alias("text"))
    known = F.concat(*(find_spans("text", kind, rank, *how) for rank, (kind, how) in enumerate(KINDS.items())))
    tokens = find_spans("text", "random", len(KINDS), TOKEN, 1, 0)
    scanned = stored(rows.select("id", known.alias("known"), tokens.alias("tokens")), "secret-candidates")

    secrets = scanned.select(F.explode("known.value").alias("value")).distinct()
    secrets = secrets.orderBy(F.xxhash64("value"), "value").limit(sample_strings)
    key = F.xxhash64("text")
    chosen = rows.select(key.alias("key")).distinct().orderBy(F.xxhash64("key"), "key").limit(sample_texts)
    plain = rows.withColumn("key", key).join(F.broadcast(chosen), "key")
    rest = F.col("text")
    for pattern, _, _ in KINDS.values():
        rest = F.regexp_replace(rest, F.lit(pattern), F.lit(" "))
    plain = plain.select(F.explode(F.regexp_extract_all(rest, F.lit(ORDINARY), F.lit(1))).alias("value")).distinct()
    plain = plain.orderBy(F.xxhash64("value"), "value").limit(sample_strings)
    model = fit_character_model(secrets.withColumn("secret", F.lit(True)).union(plain.withColumn("secret", F.lit(False))))

    apart = F.filter("tokens", lambda t: ~F.exists("known", lambda k: (k["start"] < t["end"]) & (t["start"] < k["end"])))
    scored = scanned.select("id", "known", apart.alias("tokens"))
    scored = scored.withColumn("random", F.expr(f"filter(tokens, t -> {randomness('t.value', model)} >= {ratio})"))
    spans = F.array_sort(F.concat("known", "random"))
    return scored.select("id", F.transform(spans, lambda s: F.struct(s["start"], s["end"], s["kind"], s["value"])).alias("spans"))


def document_secrets(spark, tables_dir: str) -> DataFrame:
    """Secrets in every document.

    Returns doc_id, the numbers of known forms (n_assign, n_access, n_hex), base_sha256
    (digest of their ``kind:start:end``, comma-joined), spans (all spans, written alike)
    and n_random.
    """
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    found = find_secrets(docs)
    of = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    written = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    base = F.filter("spans", lambda s: s["kind"] != "random")
    return found.select(
        F.col("id").alias("doc_id"),
        *(of(kind) for kind in KINDS),
        F.sha2(written(base).cast("binary"), 256).alias("base_sha256"),
        written(F.col("spans")).alias("spans"),
        of("random"),
    )
