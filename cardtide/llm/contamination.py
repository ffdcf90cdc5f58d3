"""Benchmark passages in training texts, found with suffix arrays.

Each task sorts the suffixes of the texts it holds, word by word, into a suffix array.
Every suffix of every benchmark item is then narrowed down in it by binary search, one
word a step, which gives all places where a passage occurs and how far it goes on.
Texts do not move between tasks; the benchmark goes to the tasks, in blocks of bounded
size when it is large.

Words that no item holds can not take part in a match.  They are one symbol, and
suffixes too close before one to hold a whole passage are left out of the array.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardtide.llm.words import split_words, text_slices

WINDOW = 13
# Bytes of benchmark text that are searched for at a time.
BLOCK_BYTES = 64 << 20
FOUND = (
    T.StructType()
    .add("n_words", "long")
    .add("n_hit", "long")
    .add("items", T.ArrayType(T.StringType()))
    .add("longest_match", "long")
    .add("longest_at", "long")
)
_SLICE_BYTES = 2 << 20


class Passages:
    """Benchmark items as word numbers, ready to be searched for."""

    def __init__(self, items: list[str | None], texts: list[str | None], window: int):
        column = pa.array(texts, pa.large_string())
        parts = [split_words(data, offsets) for _, _, data, offsets in text_slices(column)]
        hashes = np.concatenate([np.zeros(0, np.uint64), *(p.hashes for p in parts)])
        length = np.concatenate([np.zeros(0, np.int64), *(np.diff(p.first) for p in parts)])
        self.items = items
        self.vocabulary, numbers = np.unique(hashes, return_inverse=True)
        # Word 0 stands for words of no item, and ends each text.
        self.words = np.append(numbers + 1, 0).astype(np.int64)
        item = np.repeat(np.arange(len(length)), length)
        ends = np.cumsum(length)[item] if len(item) else item
        left = ends - np.arange(len(item))
        need = np.minimum(window, length)[item]
        start = np.flatnonzero(left >= need)
        self.start, self.item, self.need = start, item[start], need[start]
        self.shortest = int(self.need.min()) if len(start) else 0

    def number(self, hashes: np.ndarray) -> np.ndarray:
        at = np.minimum(np.searchsorted(self.vocabulary, hashes), len(self.vocabulary) - 1)
        return np.where(self.vocabulary[at] == hashes, at + 1, 0)


def suffix_array(words: np.ndarray, starts: np.ndarray, depth: int) -> np.ndarray:
    """``starts`` in the order of the words that follow them, compared over ``depth`` words.

    ``words`` ends with at least ``depth`` zeros.  Each pass compares as many words as
    fit a 64-bit key and goes on only with suffixes that are still tied.
    """
    bits = max(1, int(words.max(initial=0)).bit_length())
    step = max(1, 63 // bits)

    def key(at: np.ndarray, skip: int) -> np.ndarray:
        out = np.zeros(len(at), np.int64)
        for k in range(step):
            out = (out << bits) | words[at + skip + k]
        return out

    out = starts.copy()
    group = np.zeros(len(out), np.int64)
    tied = np.arange(len(out))
    for skip in range(0, depth, step):
        if not len(tied):
            break
        value = key(out[tied], skip)
        order = np.lexsort((value, group[tied]))
        value, groups = value[order], group[tied][order]
        out[tied] = out[tied][order]
        fresh = np.ones(len(tied), bool)
        fresh[1:] = (value[1:] != value[:-1]) | (groups[1:] != groups[:-1])
        group[tied] = tied[np.maximum.accumulate(np.where(fresh, np.arange(len(tied)), 0))]
        alone = fresh & np.append(fresh[1:], True)
        tied = tied[~alone]
    return out


def search(words: np.ndarray, array: np.ndarray, passages: Passages) -> tuple[np.ndarray, np.ndarray]:
    """All ``(passage, place)`` at which a passage's window occurs, by binary search in the suffix array."""
    low = np.zeros(len(passages.start), np.int64)
    high = np.full(len(passages.start), len(array))
    live = np.arange(len(passages.start))
    for depth in range(int(passages.need.max(initial=0))):
        live = live[(low[live] < high[live])]
        open_ = live[depth < passages.need[live]]
        if not len(open_):
            break
        wanted = passages.words[passages.start[open_] + depth]
        for bound, side in ((low, 0), (high, 1)):
            lo, hi = low[open_].copy(), high[open_].copy()
            while (lo < hi).any():
                middle = (lo + hi) // 2
                there = words[array[np.minimum(middle, len(array) - 1)] + depth]
                right = (lo < hi) & (there < wanted + side)
                lo, hi = np.where(right, middle + 1, lo), np.where(right | (lo >= hi), hi, middle)
            if side:
                high[open_] = lo
            else:
                first = lo
        low[open_] = first
    count = np.maximum(high - low, 0)
    passage = np.repeat(np.arange(len(count)), count)
    return passage, array[np.arange(len(passage)) - np.repeat(np.cumsum(count) - count, count) + np.repeat(low, count)]


def _longest(passages: Passages, passage: np.ndarray, place: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Length and begin of the match that holds each found window: windows in a row make one longer match."""
    order = np.lexsort((place, place - passages.start[passage], passages.item[passage]))
    at, item = place[order], passages.item[passage][order]
    offset = at - passages.start[passage][order]
    fresh = np.ones(len(order), bool)
    fresh[1:] = (offset[1:] != offset[:-1]) | (item[1:] != item[:-1]) | (at[1:] != at[:-1] + 1)
    run = np.cumsum(fresh) - 1
    length, begin = np.empty(len(order), np.int64), np.empty(len(order), np.int64)
    length[order] = (np.bincount(run) - 1)[run] + passages.need[passage[order]]
    begin[order] = at[fresh][run]
    return length, begin


def _scan(blocks: list, window: int, columns: list[str]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lo, hi, data, offsets in text_slices(batch.column("_text"), _SLICE_BYTES):
                split = split_words(data, offsets)
                n = len(split.hashes)
                text_of = split.text_of
                edges = np.zeros(n + 1, np.int64)
                found: list[dict] = [{} for _ in range(hi - lo)]
                best = np.zeros((hi - lo, 2), np.int64)
                for block in blocks:
                    passages = block.value
                    if not len(passages.start) or not n:
                        continue
                    # A zero after each text keeps matches within it.
                    place = np.arange(n) + text_of
                    words = np.zeros(n + hi - lo + int(passages.need.max()) + 64, np.int64)
                    words[place] = passages.number(split.hashes)
                    gaps = np.append(np.flatnonzero(words == 0), len(words))
                    ahead = gaps[np.searchsorted(gaps, place)] - place
                    array = suffix_array(words, place[ahead >= passages.shortest], int(passages.need.max()))
                    passage, at = search(words, array, passages)
                    if not len(passage):
                        continue
                    at = np.searchsorted(place, at)
                    np.add.at(edges, at, 1)
                    np.add.at(edges, at + passages.need[passage], -1)
                    longest, begin = _longest(passages, passage, at)
                    for text, item in np.unique(np.column_stack([text_of[at], passages.item[passage]]), axis=0):
                        found[text][passages.items[item]] = None
                    order = np.argsort(longest, kind="stable")
                    order = order[longest[order] >= best[text_of[at[order]], 0]]
                    best[text_of[at[order]]] = np.column_stack([longest, begin - split.first[text_of[at]]])[order]
                hit = np.add.reduceat(np.append(np.cumsum(edges[:-1]) > 0, False).astype(np.int64), split.first[:-1]) if n else 0
                n_words = np.diff(split.first)
                n_hit = np.where(n_words > 0, hit, 0)
                items = [sorted(x for x in names if x is not None) for names in found]
                yield pa.RecordBatch.from_arrays(
                    [
                        *(batch.column(c).slice(lo, hi - lo) for c in columns),
                        pa.array(n_words, pa.int64()),
                        pa.array(n_hit, pa.int64()),
                        pa.array(items, pa.list_(pa.string())),
                        pa.array(best[:, 0]),
                        pa.array(best[:, 1]),
                    ],
                    names=[*columns, "n_words", "n_hit", "items", "longest_match", "longest_at"],
                )

    return run


def _benchmark_blocks(benchmark: DataFrame, item_col: str, text_col: str, window: int, block_bytes: int) -> list:
    """The benchmark as broadcast blocks; the driver holds one block at a time."""
    context = benchmark.sparkSession.sparkContext
    out, items, texts, size = [], [], [], 0
    rows = benchmark.select(F.col(item_col).cast("string"), F.col(text_col)).where(F.col(text_col).isNotNull()).distinct()
    for item, text in rows.toLocalIterator():
        items.append(item)
        texts.append(text)
        size += len(text)
        if size >= block_bytes:
            out.append(context.broadcast(Passages(items, texts, window)))
            items, texts, size = [], [], 0
    if items:
        out.append(context.broadcast(Passages(items, texts, window)))
    return out


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
    window: int = WINDOW,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Add to every document what it shares with the benchmark.

    A passage is ``window`` consecutive words of an item, or the whole item if it is
    shorter.  Adds ``_found``, a struct of ``n_words``, ``n_hit`` (words inside any
    occurrence of a passage), ``items`` (ids of the items found, sorted as text),
    ``longest_match`` (words of the longest verbatim match) and ``longest_at`` (the word
    it starts at).  Texts that are null or have no words have nothing found; so has an
    empty benchmark.  Items without an id count for the words hit, not for ``items``.
    """
    blocks = _benchmark_blocks(benchmark, item_col, item_text_col, window, block_bytes)
    rows = docs.select(F.struct(*(docs[f"`{c}`"] for c in docs.columns)).alias("_row"), F.col(text_col).alias("_text"))
    schema = T.StructType([rows.schema["_row"], *FOUND.fields])
    out = rows.mapInArrow(_scan(blocks, window, ["_row"]), schema)
    return out.select("_row.*", F.struct(*FOUND.names).alias("_found"))


def is_contaminated(found: str = "_found"):
    """At least a twentieth of the document's words lie in benchmark passages."""
    hit = F.col(f"{found}.n_hit")
    return (hit > 0) & (20 * hit >= F.col(f"{found}.n_words"))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """Keep the documents that are not contaminated, with their columns as they are."""
    found = find_contamination(docs, benchmark, **options)
    return found.where(~is_contaminated()).drop("_found")


def benchmark_contamination(spark, tables_dir: str) -> DataFrame:
    """What every document of ``documents`` shares with the items of ``benchmark``.

    Returns doc_id, n_words, n_hit, n_items, items_sha256 (digest of the comma-joined
    item ids), contaminated, longest_match and longest_at.
    """
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    found = find_contamination(docs, spark.read.parquet(f"{tables_dir}/benchmark.parquet"))
    return found.select(
        "doc_id",
        "_found.n_words",
        "_found.n_hit",
        F.size("_found.items").cast("long").alias("n_items"),
        F.sha2(F.array_join("_found.items", ",").cast("binary"), 256).alias("items_sha256"),
        is_contaminated().alias("contaminated"),
        "_found.longest_match",
        "_found.longest_at",
    )
