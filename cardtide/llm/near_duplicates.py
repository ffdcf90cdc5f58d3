"""Near-duplicate documents by weighted MinHash with darts.

Each distinct run of five words is an element whose weight is its number of
occurrences.  Darts fall on the weight axis of every element as a Poisson process in
rank: the hashed gaps of element and unit of weight are the same in every document.
A dart also names one coordinate of the signature; the earliest dart of a coordinate
is its value.  Two documents agree in a coordinate with the probability of their
weighted Jaccard similarity, and the work is linear in the document's length plus a
constant, whatever the signature's size.

Documents that agree in a whole band of coordinates are candidates.  A band may be
shared by very many documents, so its members are first compared with a leading member
only.  Where that does not join all members of a band, those still apart are compared
with each other, in blocks of bounded size: by signature first, then exactly.  Every
link is decided by the exact similarity of two texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardtide.llm.components import connected_components
from cardtide.llm.groups import sorted_groups
from cardtide.llm.storage import stored
from cardtide.llm.words import mix, shingles, split_words, text_slices

SHINGLE_WORDS = 5
SIMILARITY = 0.8
BANDS = 36
BAND_ROWS = 7
# Members of a band whose signatures one task compares with as many others at a time.
BLOCK = 4096

# The rank axis is cut into cells of this length, in which darts are thrown side by side.
CELL = 4
_UNIT = np.uint64(0xD6E8FEB86659FD93)


def units_of_weight(elements: np.ndarray, owner: np.ndarray) -> np.ndarray:
    """For each occurrence of an element in its owner: how many came before it."""
    key = mix(elements + mix(owner.astype(np.uint64)))
    order = np.argsort(key)
    key = key[order]
    fresh = np.ones(len(key), bool)
    fresh[1:] = key[1:] != key[:-1]
    at = np.arange(len(key))
    out = np.empty(len(key), np.uint64)
    out[order] = at - np.maximum.accumulate(np.where(fresh, at, 0))
    return out


def dart_signatures(elements: np.ndarray, owner: np.ndarray, n_owners: int, size: int) -> np.ndarray:
    """Signatures of ``n_owners`` weighted sets, one row of ``size`` values each (all ones: an empty set).

    ``elements`` holds one entry per unit of weight.  Darts are thrown up to the rank at
    which about ``size * (ln(size) + 4)`` have fallen on a set; sets with a coordinate
    still open are thrown again up to twice the rank.
    """
    none = np.uint64(0xFFFFFFFFFFFFFFFF)
    table = np.full((n_owners, size), none)
    weight = np.bincount(owner, minlength=n_owners)
    regions = mix(elements + units_of_weight(elements, owner) * _UNIT)
    reach = size * (np.log(size) + 4)
    open_rows = weight > 0
    while open_rows.any():
        take = open_rows[owner]
        limit = (reach / np.maximum(weight, 1))[owner[take]]
        cells = np.ceil(limit / CELL).astype(np.int64)
        row, limit = np.repeat(owner[take], cells), np.repeat(limit, cells)
        cell = np.arange(len(row)) - np.repeat(np.cumsum(cells) - cells, cells)
        region = mix(np.repeat(regions[take], cells) ^ mix(cell.astype(np.uint64)))
        rank = cell * float(CELL)
        limit = np.minimum(limit, rank + CELL)
        while len(region):
            region = mix(region)
            rank = rank - np.log(((region >> np.uint64(11)).astype(np.float64) + 1) / 2.0**53)
            near = rank < limit
            region, row, rank, limit = region[near], row[near], rank[near], limit[near]
            dart = mix(region ^ _UNIT)
            place = (dart >> np.uint64(32)) % np.uint64(size)
            # Rank in the high bits orders the darts, the hash below tells them apart.
            value = ((rank * 2**22).astype(np.uint64) << np.uint64(32)) | (dart & np.uint64(0xFFFFFFFF))
            np.minimum.at(table.reshape(-1), row * size + place.astype(np.int64), value)
        open_rows = (weight > 0) & (table == none).any(axis=1)
        reach *= 2
    return table


def band_keys(signatures: np.ndarray, bands: int, rows: int) -> np.ndarray:
    """One 64-bit key per signature and band."""
    keys = np.tile(mix(np.arange(bands, dtype=np.uint64)), (len(signatures), 1))
    parts = signatures.reshape(len(signatures), bands, rows)
    for r in range(rows):
        keys = mix(keys + parts[:, :, r])
    return keys.view(np.int64)


def _sign(bands: int, rows: int, words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lo, hi, data, offsets in text_slices(batch.column("text"), 1 << 18):
                split = split_words(data, offsets)
                elements, owner = shingles(split, words)
                signatures = dart_signatures(elements, owner, hi - lo, bands * rows)
                keys = band_keys(signatures, bands, rows)
                place = np.arange(len(split.hashes)) - split.first[:-1][split.text_of]
                total = np.zeros(hi - lo, np.uint64)
                np.add.at(total, split.text_of, mix(split.hashes + mix(place.astype(np.uint64))))
                n_words = np.diff(split.first)
                filled = np.where(n_words > 0, bands, 0)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("id").slice(lo, hi - lo),
                        batch.column("copy").slice(lo, hi - lo),
                        pa.array(total.view(np.int64)),
                        pa.array(n_words),
                        pa.ListArray.from_arrays(
                            pa.array(np.concatenate([[0], np.cumsum(filled)]).astype(np.int32)),
                            pa.array(keys[n_words > 0].reshape(-1)),
                        ),
                        pa.array([row.tobytes() for row in signatures.astype(np.uint8)], pa.binary()),
                    ],
                    names=["id", "copy", "words", "n_words", "bands", "sketch"],
                )

    return run


def _links_apart(words: int, threshold: float):
    """Links between the members of a band that are not joined yet; one for each two components is enough.

    The share of equal coordinates in two signatures strays from the similarity by five
    standard deviations at most, but for about one pair in a million; pairs beyond that
    are not compared exactly.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in sorted_groups(batches, ["band", "low", "high"]):
            node, component, block = (group.column(c).to_numpy().copy() for c in ("node", "component", "block"))
            size = len(group.column("sketch")[0].as_py())
            sketch = np.frombuffer(b"".join(group.column("sketch").to_pylist()), np.uint8).reshape(-1, size)
            least = size * (threshold - 5 * np.sqrt(threshold * (1 - threshold) / size))
            units = list(_unit_sets(group.column("text"), words))
            first, second = (np.flatnonzero(block == group.column(c)[0].as_py()) for c in ("low", "high"))
            links = []
            for i in first:
                others = second[component[second] != component[i]]
                others = others[(sketch[others] == sketch[i]).sum(axis=1) >= least]
                for j in others:
                    if component[j] != component[i] and similarity(units[i], units[j]) >= threshold:
                        component[component == component[j]] = component[i]
                        links.append((node[i], node[j]))
            if links:
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*links, strict=True)], names=["a", "b"])

    return run


def _unit_sets(column: pa.Array, words: int) -> Iterator[np.ndarray]:
    """For each text the sorted hashes of its units of weight, which are all different."""
    for lo, hi, data, offsets in text_slices(column):
        elements, owner = shingles(split_words(data, offsets), words)
        units = mix(elements + units_of_weight(elements, owner) * _UNIT)
        for part in np.split(units, np.searchsorted(owner, np.arange(1, hi - lo))):
            yield np.sort(part)


def similarity(a: np.ndarray, b: np.ndarray) -> float:
    """Weighted Jaccard similarity of two texts, given their units of weight; two empty texts are equal."""
    if not len(a) or not len(b):
        return float(len(a) == len(b))
    shared = int((b[np.minimum(np.searchsorted(b, a), len(b) - 1)] == a).sum())
    return shared / (len(a) + len(b) - shared)


def _compare(words: int, threshold: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            both = zip(_unit_sets(batch.column("text_a"), words), _unit_sets(batch.column("text_b"), words), strict=True)
            near = pa.array([similarity(x, y) >= threshold for x, y in both], pa.bool_())
            yield batch.select(["a", "b"]).filter(near)

    return run


def near_duplicate_classes(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    threshold: float = SIMILARITY,
    shingle_words: int = SHINGLE_WORDS,
    bands: int = BANDS,
    band_rows: int = BAND_ROWS,
) -> DataFrame:
    """One row per document: ``id``, ``copy`` (hash of its text), ``class_id`` and ``class_size``.

    Documents with the same words are one class from the start; further classes are
    joined by links, pairs of different texts whose weighted Jaccard similarity over
    runs of ``shingle_words`` words is at least ``threshold``.  ``class_id`` is the least
    id of the class.  A null text counts as empty.  Texts without words are joined only if they are equal.
    Repeated rows give repeated rows, in one class.  A row without an id is compared
    like any other; a class of such rows alone has a null ``class_id``.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(F.col(id_col).cast("long").alias("id"), text.alias("text"), F.xxhash64(text).alias("copy"))
    signed = rows.mapInArrow(
        _sign(bands, band_rows, shingle_words), "id long, copy long, words long, n_words long, bands array<long>, sketch binary"
    )
    # One text stands for all documents with the same words; `node` names it from here on.
    node = F.when(F.col("n_words") > 0, F.col("words")).otherwise(F.col("copy")).alias("node")
    signed = stored(signed.select("id", "copy", node, "bands", "sketch"), "signatures")
    texts = signed.groupBy("node").agg(F.min("copy").alias("copy"), F.first("bands").alias("bands"))
    members = stored(texts.select("node", "copy", F.explode("bands").alias("band")), "bands")
    shared = members.groupBy("band").agg(F.count("*").alias("size")).where("size > 1")
    members = stored(members.join(shared, "band"), "shared-bands")
    # A text close to many others shares most bands: it leads.
    reach = members.groupBy("node", "copy").agg(F.sum("size").alias("reach"))
    candidates = rows.join(reach.select("node", "copy"), "copy").groupBy("node").agg(F.first("text").alias("text"))
    candidates = stored(candidates, "candidates")
    members = stored(members.join(reach.select("node", "reach"), "node").drop("copy"), "members")

    best = F.max(F.struct("reach", "node")).alias("lead")
    leaders = members.groupBy("band").agg(best).select("band", F.col("lead.node").alias("b"))
    pairs = members.join(leaders, "band").where("node != b").select(F.col("node").alias("a"), "b").distinct()
    compared = (
        pairs.join(candidates.select(F.col("node").alias("a"), F.col("text").alias("text_a")), "a")
        .join(candidates.select(F.col("node").alias("b"), F.col("text").alias("text_b")), "b")
        .mapInArrow(_compare(shingle_words, threshold), "a long, b long")
    )
    links = stored(compared, "links")

    # Bands of three or more texts that the leader has not joined.
    joined = connected_components(links).withColumnRenamed("id", "node")
    placed = members.join(joined, "node", "left").withColumn("component", F.coalesce("component", "node"))
    apart = (
        placed.where("size > 2")
        .groupBy("band", "size")
        .agg(F.min("component").alias("low"), F.max("component").alias("high"))
        .where("low != high")
        .select("band", F.ceil(F.col("size") / BLOCK).alias("blocks"))
    )
    sketches = signed.join(reach.select("copy", "node"), ["copy", "node"]).groupBy("node").agg(F.first("sketch").alias("sketch"))
    block = F.pmod(F.xxhash64("node"), F.col("blocks"))
    blocks = (
        placed.join(apart, "band")
        .join(sketches, "node")
        .join(candidates, "node")
        .select("band", "node", "component", "sketch", "text", block.alias("block"), F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))
        .select("band", "node", "component", "sketch", "text", "block", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"))
        .repartition("band", "low", "high")
        .sortWithinPartitions("band", "low", "high")
    )
    more = blocks.mapInArrow(_links_apart(shingle_words, threshold), "a long, b long")
    links = stored(links.union(more), "all-links")
    joined = connected_components(links).withColumnRenamed("id", "node")

    placed = signed.select("id", "copy", "node").join(joined, "node", "left").withColumn("component", F.coalesce("component", "node"))
    names = placed.groupBy("component").agg(F.min("id").alias("class_id"), F.count("*").alias("class_size"))
    return placed.join(names, "component").select("id", "copy", "class_id", "class_size")


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """Keep one document of each class of near duplicates: the one with the least id, with all its columns.

    Of repeated rows one stays.  Rows without an id are dropped only as copies of a
    document that stays; a class of such rows alone keeps one row per distinct text.
    """
    classes = near_duplicate_classes(docs, id_col, text_col, **options)
    kept = classes.where(F.col("id").eqNullSafe(F.col("class_id"))).select(F.col("id").alias("_kept_id"), F.col("copy").alias("_kept_copy")).distinct()
    marked = docs.withColumn("_copy", F.xxhash64(F.coalesce(F.col(text_col), F.lit(""))))
    match = F.col(id_col).cast("long").eqNullSafe(F.col("_kept_id")) & (F.col("_copy") == F.col("_kept_copy"))
    stay = marked.join(kept, match, "left_semi")
    return stay.dropDuplicates([id_col, "_copy"]).drop("_copy")


def near_duplicates(spark, tables_dir: str) -> DataFrame:
    """Near-duplicate class of every document of the ``documents`` table.

    Returns doc_id, class_id (least doc_id of the class), class_size and kept (one
    document of each class).
    """
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return near_duplicate_classes(docs).select(
        F.col("id").alias("doc_id"),
        "class_id",
        "class_size",
        F.col("id").eqNullSafe(F.col("class_id")).alias("kept"),
    )
