"""How the sources of a language differ in their words, with text left behind until the end.

Words are counted by a digest of fixed width; only the digests are shuffled with the
counts.  For the digests that stay, the smallest and the greatest string with that digest
are looked up.  Where they differ, two words share a digest, and its counts are split by
word.  The text itself is joined back for the rows of the result alone.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardtide.llm.storage import stored
from cardtide.llm.words import FOLD, text_slices

LEAST_DOCS = 3
TOP_TERMS = 200
# Shares are whole numbers of this unit, so sums do not depend on their order.
UNIT = 1_000_000_000
_SLICE_BYTES = 8 << 20
_LETTER = ((FOLD >= 97) & (FOLD <= 122)) | (np.arange(256) >= 128)


def _terms(data: np.ndarray, offsets: np.ndarray) -> tuple[pa.Array, np.ndarray]:
    """Runs of letters, folded to lower case, and the text of each."""
    folded = FOLD[data]
    inside = np.concatenate([[False], _LETTER[folded], [False]])
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    start = np.flatnonzero(inside[1:] & (~inside[:-1] | edge))
    end = np.flatnonzero(inside[:-1] & (~inside[1:] | edge))
    start = start[: len(end)]
    # Every second string is a word; those between hold the separators.
    cuts = np.append(np.column_stack([start, end]).ravel(), len(data)).astype(np.int64)
    both = pa.LargeStringArray.from_buffers(2 * len(start), pa.py_buffer(cuts), pa.py_buffer(folded))
    return both.take(pa.array(np.arange(0, 2 * len(start), 2))), np.searchsorted(offsets, start, "right") - 1


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences and documents of each term of a language's source, within a slice of the texts."""
    for batch in batches:
        langs, sources = (batch.column(c).dictionary_encode() for c in ("lang", "source"))
        group = langs.indices.to_numpy().astype(np.int64) * len(sources.dictionary) + sources.indices.to_numpy()
        for lo, _, data, offsets in text_slices(batch.column("text"), _SLICE_BYTES):
            terms, text = _terms(data, offsets)
            if not len(terms):
                continue
            terms = terms.dictionary_encode()
            size = len(terms.dictionary)
            in_text, n = np.unique(text * size + terms.indices.to_numpy(), return_counts=True)
            key, at, docs = np.unique(in_text % size * (int(group.max()) + 1) + group[lo + in_text // size], return_inverse=True, return_counts=True)
            term, of = np.divmod(key, int(group.max()) + 1)
            lang, source = np.divmod(of, len(sources.dictionary))
            yield pa.RecordBatch.from_arrays(
                [
                    langs.dictionary.take(pa.array(lang)),
                    sources.dictionary.take(pa.array(source)),
                    terms.dictionary.take(pa.array(term)).cast(pa.string()),
                    pa.array(np.bincount(at, n).astype(np.int64)),
                    pa.array(docs),
                    pa.array(np.append(True, term[1:] != term[:-1])),
                ],
                names=["lang", "source", "term", "n", "docs", "named"],
            )


def _kept_terms(counted: DataFrame, least_docs: int) -> DataFrame:
    """One row for each term in enough documents of a language, with its count in each source."""
    by_source = counted.repartition("lang", "digest").groupBy("lang", "digest", "split", "source").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
    by_term = by_source.groupBy("lang", "digest", "split").agg(
        F.sum("docs").alias("docs"), F.sum("n").alias("n"), F.collect_list(F.struct("source", "n")).alias("sources")
    )
    return stored(by_term.where(F.col("docs") >= least_docs).drop("docs"), "kept-terms")


def _names(counted: DataFrame, kept: DataFrame) -> DataFrame:
    """The smallest and the greatest string of each kept digest."""
    named = counted.where("named").select("digest", "split", "term")
    named = named.join(kept.select("digest", "split").distinct(), ["digest", "split"], "left_semi")
    return stored(named.groupBy("digest", "split").agg(F.min("term").alias("term"), F.max("term").alias("last")), "term-names")


def share(n: Column | np.ndarray, total: Column | np.ndarray, divide) -> Column | np.ndarray:
    """``1 + floor(UNIT * (n + 1) / total)``, three digits at a time so that no product overflows."""
    whole, rest = divide(n + 1, total)
    for _ in range(3):
        digits, rest = divide(rest * 1000, total)
        whole = whole * 1000 + digits
    return whole + 1


def _divide(a: Column, b: Column) -> tuple[Column, Column]:
    return F.call_function("div", a, b), a % b


def _compare_sources(totals) -> object:
    """Sums, over a task's terms, of how far the share in each source lies from that in each other one."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        groups = totals.value
        sums = {lang: np.zeros((len(names), len(names)), np.int64) for lang, (names, _) in groups.items()}
        for batch in batches:
            langs = batch.column("lang").dictionary_encode()
            for k, lang in enumerate(langs.dictionary.to_pylist()):
                names, total = groups[lang]
                own = batch.column("sources").filter(pc.equal(langs.indices, k))
                for lo in range(0, len(own), 4096):
                    part = own.slice(lo, 4096)
                    flat = part.flatten()
                    n = np.zeros((len(part), len(names)), np.int64)
                    at = pc.index_in(flat.field("source"), pa.array(names, pa.string())).to_numpy()
                    n[np.repeat(np.arange(len(part)), part.value_lengths().to_numpy()), at] = flat.field("n").to_numpy()
                    p = share(n, total, np.divmod)
                    for i in range(len(names)):
                        sums[lang][i] += ((p[:, i : i + 1] - p) ** 2 // p).sum(axis=0)
        for lang, table in sums.items():
            names = pa.array(groups[lang][0], pa.string())
            i, j = np.nonzero(table)
            columns = [pa.array([lang] * len(i), pa.string()), names.take(pa.array(i)), names.take(pa.array(j)), pa.array(table[i, j])]
            yield pa.RecordBatch.from_arrays(columns, names=["lang", "source", "item", "value"])

    return run


def source_divergence(
    docs: DataFrame,
    text_col: str = "text",
    lang_col: str = "lang",
    source_col: str = "source",
    least_docs: int = LEAST_DOCS,
    top: int = TOP_TERMS,
    digest_bits: int = 64,
) -> DataFrame:
    """How far the sources of each language lie apart, and the terms that set each source off.

    A term is a run of letters with A-Z folded.  A language keeps the terms in at least
    ``least_docs`` of its documents; a source's share of a term is smoothed by one count for each
    kept term.  The distance of share p from share q is ``(p - q)**2 / q``, in whole units.

    Returns lang, source, part, item, value and rank.  ``part`` is 'pair' (item: another source of
    the language, value: distance summed over all terms) or 'term' (item: a term more frequent in
    the source than in the language, value: its distance, the first ``top`` ranks).  Nulls in
    any of the three columns count as empty text.  Repeated rows count as often as they come.
    Sources without a kept term take part with even shares; without any kept term distances are 0.

    The table of sources is sent to all tasks; the result holds every pair of them.
    """
    rows = docs.select(*(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(n) for c, n in ((lang_col, "lang"), (source_col, "source"), (text_col, "text"))))
    digest = F.shiftright(F.xxhash64("term"), 64 - digest_bits) if digest_bits < 64 else F.xxhash64("term")
    counted = rows.mapInArrow(_count, "lang string, source string, term string, n long, docs long, named boolean")
    written = stored(counted.withColumn("digest", digest), "term-counts")
    counted = written.withColumn("split", F.lit(""))
    kept = _kept_terms(counted, least_docs)
    names = _names(counted, kept)
    shared = names.where("term != last").select("digest", F.lit(True).alias("shared"))
    if not shared.isEmpty():
        split = F.when(F.col("shared"), F.col("term")).otherwise("")
        # A term is named once for all groups of a slice, which holds for its part of a digest too.
        counted = written.join(shared, "digest", "left").withColumn("split", split)
        kept = _kept_terms(counted, least_docs)
        names = _names(counted, kept)

    in_source = kept.select("lang", "digest", "split", F.col("n").alias("n_lang"), F.explode("sources").alias("s")).select("lang", "digest", "split", "n_lang", "s.*")
    languages = kept.groupBy("lang").agg(F.count("*").alias("terms"), F.sum("n").alias("n_total"))
    sizes = in_source.groupBy("lang", "source").agg(F.sum("n").alias("n_source"))
    groups = rows.select("lang", "source").distinct().join(languages, "lang", "left").join(sizes, ["lang", "source"], "left")
    groups = stored(groups.na.fill(0, ["terms", "n_total", "n_source"]), "sources")

    members = defaultdict(list)
    for g in groups.where("terms > 0").sort("lang", "source").collect():
        members[g.lang].append((g.source, g.n_source + g.terms))
    totals = {lang: ([s for s, _ in own], np.array([n for _, n in own])) for lang, own in members.items()}
    compare = _compare_sources(docs.sparkSession.sparkContext.broadcast(totals))
    sums = kept.select("lang", "sources").mapInArrow(compare, "lang string, source string, item string, value long")
    sums = sums.groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))
    others = groups.select("lang", F.col("source").alias("item"))
    pairs = groups.select("lang", "source").join(others, "lang").where("source != item").join(sums, ["lang", "source", "item"], "left")
    pairs = pairs.select("lang", "source", F.lit("pair").alias("part"), "item", F.coalesce("value", F.lit(0).cast("long")).alias("value"))

    group = Window.partitionBy("lang", "source")
    p = share(F.col("n"), F.col("n_source") + F.col("terms"), _divide)
    q = share(F.col("n_lang"), F.col("n_total") + F.col("terms"), _divide)
    scored = in_source.join(groups, ["lang", "source"]).withColumn("p", p).withColumn("q", q).where("p > q")
    scored = scored.select("lang", "source", "digest", "split", F.expr("(p - q) * (p - q) div q").alias("value"))
    best = scored.withColumn("place", F.row_number().over(group.orderBy(F.desc("value")))).where(F.col("place") <= top)
    least = best.groupBy("lang", "source").agg(F.min("value").alias("least"))
    # Terms that tie with the last rank are told apart by their text.
    terms = scored.join(least, ["lang", "source"]).where("value >= least").join(names.drop("last"), ["digest", "split"])
    terms = terms.select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), "value")
    rank = F.row_number().over(group.orderBy(F.desc("value"), "item"))
    return pairs.withColumn("rank", rank).union(terms.withColumn("rank", rank).where(F.col("rank") <= top))


def document_source_divergence(spark, tables_dir: str) -> DataFrame:
    """Distances between the sources of each language of ``documents``, and the terms that set each source off."""
    return source_divergence(spark.read.parquet(f"{tables_dir}/documents.parquet"))


SOURCE_DIVERGENCE_SQL = r"""
WITH docs AS (
  SELECT row_number() OVER () AS doc, coalesce(lang, '') AS lang, coalesce(source, '') AS source,
         translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
  FROM documents
), words AS (
  SELECT doc, lang, source, unnest(regexp_extract_all(text, '[^\x00-\x40\x5B-\x60\x7B-\x7F]+')) AS term FROM docs
), kept AS (
  SELECT lang, term, count(*)::HUGEINT AS n FROM words GROUP BY lang, term HAVING count(DISTINCT doc) >= 3
), lang_size AS (
  SELECT lang, count(*)::HUGEINT AS v, sum(n)::HUGEINT AS n FROM kept GROUP BY lang
), groups AS (
  SELECT DISTINCT lang, source FROM docs
), found AS (
  SELECT lang, source, term, count(*)::HUGEINT AS n FROM words SEMI JOIN kept USING (lang, term) GROUP BY lang, source, term
), sizes AS (
  SELECT lang, source, coalesce(sum(n), 0)::HUGEINT AS n FROM groups LEFT JOIN found USING (lang, source) GROUP BY lang, source
), shares AS (
  SELECT g.lang, g.source, k.term, coalesce(f.n, 0) AS n, 1 + (1000000000 * (coalesce(f.n, 0) + 1)) // (g.n + l.v) AS p,
         1 + (1000000000 * (k.n + 1)) // (l.n + l.v) AS q
  FROM sizes g JOIN kept k ON k.lang = g.lang JOIN lang_size l ON l.lang = g.lang
  LEFT JOIN found f ON f.lang = g.lang AND f.source = g.source AND f.term = k.term
), sums AS (
  SELECT a.lang, a.source, b.source AS item, sum(((a.p - b.p) * (a.p - b.p)) // b.p) AS value
  FROM shares a JOIN shares b ON a.lang = b.lang AND a.term = b.term AND a.source <> b.source GROUP BY ALL
), lines AS (
  SELECT a.lang, a.source, 'pair' AS part, b.source AS item, coalesce(s.value, 0) AS value
  FROM groups a JOIN groups b ON a.lang = b.lang AND a.source <> b.source
  LEFT JOIN sums s ON s.lang = a.lang AND s.source = a.source AND s.item = b.source
  UNION ALL
  SELECT lang, source, 'term', term, ((p - q) * (p - q)) // q FROM shares WHERE n > 0 AND p > q
)
SELECT lang, source, part, item, value::BIGINT AS value,
       row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item)::INTEGER AS rank
FROM lines QUALIFY part = 'pair' OR rank <= 200
"""
