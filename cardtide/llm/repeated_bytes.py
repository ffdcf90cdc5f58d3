"""Removal of byte strings that an earlier document holds, by induced suffix sorting.

A string of 50 bytes is repeated if it also starts in a document with a smaller id.  To
find all such strings, not every suffix has to travel.  Each string of 50 bytes has an
anchor, the run of 16 bytes in it with the least hash, which is the same one wherever the
string occurs.  Only about one suffix in 17 begins at an anchor.

* Texts are cut into pieces, one for all neighbouring strings with the same anchor.  Spark
  deals the pieces by anchor, and those that fingerprints show to be alone are dropped.
* Spark sorts the suffixes that begin at the anchors, on disk where memory is short.
* The suffixes before them are induced from that order, one byte at a time: suffixes that
  begin one byte earlier are ordered by that byte, then by the order of the suffixes after
  it.  The length of the prefix that neighbours have in common is carried along, and
  neighbours with 50 bytes in common hold the same string.

A piece that an earlier document of the same batch holds is settled at once and not
compared again, so a passage in a third of all documents is sent once for each batch.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardtide.llm.storage import stored
from cardtide.llm.words import long_runs, mix, text_slices

LENGTH = 50
ANCHOR_BYTES = 16
_SLICE_BYTES = 4 << 20
# Rows of complete anchor groups that are sorted together.
_CHUNK_ROWS = 1 << 17
_VALUES = mix(np.arange(256, dtype=np.uint64))
_FAR = np.iinfo(np.int64).max
# ``place`` holds, from the lowest bits: the anchor's distance from the first string (6), the number of strings (6),
# a fingerprint of the bytes before the anchor and one of those after it (12 each), and the first string's place.
_PRINT = (1 << 12) - 1
_AT = 36


def _segments(column: pa.Array, length: int) -> Iterator[tuple[int, int, int, np.ndarray, np.ndarray]]:
    """``(first row, end row, place in the text, bytes, offsets)``; a long text comes in parts that overlap."""
    for lo, hi, data, offsets in text_slices(column, _SLICE_BYTES):
        if hi - lo > 1 or len(data) <= _SLICE_BYTES:
            yield lo, hi, 0, data, offsets
            continue
        for at in range(0, len(data) - length + 1, _SLICE_BYTES):
            part = data[at : at + _SLICE_BYTES + length - 1]
            yield lo, hi, at, part, np.array([0, len(part)])


def anchors(grams: np.ndarray, window: int) -> np.ndarray:
    """The first place of the least value in every ``window`` values in a row."""
    least, place, reach = grams, np.arange(len(grams), dtype=np.int32), 1
    while reach < window:
        step = min(reach, window - reach)
        lower = least[step:] < least[:-step]
        place = np.where(lower, place[step:], place[:-step])
        least = np.where(lower, least[step:], least[:-step])
        reach += step
    return place


def _equal(data: np.ndarray, a: np.ndarray, b: np.ndarray, size: np.ndarray) -> np.ndarray:
    """Whether the ``size`` bytes from ``a`` on and from ``b`` on are the same."""
    out = np.ones(len(a), bool)
    for k in range(int(size.max(initial=0))):
        step = np.minimum(k, size - 1)
        out &= data[a + step] == data[b + step]
    return out


def _cut(length: int, gram: int):
    """Pieces of the texts: the strings at ``at`` to ``at + strings - 1``, with their anchor ``lead`` bytes in."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, tags = batch.column("id").to_numpy(), batch.column("tag").to_numpy()
            for lo, hi, base, data, offsets in _segments(batch.column("text"), length):
                if len(data) < length:
                    continue
                values = _VALUES[data]
                half = (length - gram) // 2
                grams, whole, near = long_runs(values, gram), long_runs(values, length), long_runs(values, gram + half)
                text = np.repeat(np.arange(hi - lo), np.maximum(0, np.diff(offsets) - length + 1))
                first = np.searchsorted(text, np.arange(hi - lo))
                start = np.arange(len(text)) - first[text] + offsets[text]
                if not len(start):
                    continue
                anchor = anchors(grams, length - gram + 1)[start]
                begin = np.flatnonzero(np.append(True, anchor[1:] != anchor[:-1]))
                strings = np.diff(np.append(begin, len(start)))
                at, anchor, text = start[begin], anchor[begin], text[begin]
                content = mix(whole[at] + mix(whole[at + strings - 1]) + strings.astype(np.uint64))
                # Texts that repeat themselves at once, such as rules of dashes, give one row.
                fresh = np.append(True, (content[1:] != content[:-1]) | (text[1:] != text[:-1]))
                times = np.diff(np.append(np.flatnonzero(fresh), len(at)))
                at, anchor, text, content, strings = at[fresh], anchor[fresh], text[fresh], content[fresh], strings[fresh]
                own = ids[lo:hi][text]
                order = np.lexsort((own, content))
                opens = np.append(True, content[order][1:] != content[order][:-1])
                earliest = np.empty(len(own), np.int64)
                earliest[order] = order[opens][np.cumsum(opens) - 1]
                known = own[earliest] < own
                later = np.flatnonzero(known)
                known[later] = _equal(data, at[earliest[later]], at[later], strings[later] + length - 1)
                key = np.where(known, mix(content + own.astype(np.uint64)), grams[anchor])
                before, after = (near[np.clip(x, 0, len(near) - 1)].view(np.int64) & _PRINT for x in (anchor - half, anchor))
                place = ((at - offsets[text] + base) << _AT) | (after << 24) | (before << 12) | (strings << 6) | (anchor - at)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(key.view(np.int64)),
                        pa.array(own),
                        pa.array(tags[lo:hi][text]),
                        pa.array(place),
                        pa.array(times.astype(np.int32)),
                        pa.array(known),
                        pa.array(content.view(np.int64)),
                    ],
                    names=["anchor", "id", "tag", "place", "times", "known", "content"],
                )

    return run


def _whole_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows sorted by anchor in larger batches, none of which ends within an anchor."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        held.append(batch)
        if sum(b.num_rows for b in held) < _CHUNK_ROWS:
            continue
        whole = pa.concat_batches(held)
        anchor = whole.column("anchor").to_numpy()
        cut = int(np.searchsorted(anchor, anchor[-1]))
        if cut:
            yield whole.slice(0, cut)
        held = [whole.slice(cut)]
    if held:
        yield pa.concat_batches(held)


def _shared(half: int):
    """Pieces that an earlier document holds as a whole, and those that may share a string with another one.

    Pieces are the same if both digests are, that of the anchor and that of the content; of such
    pieces the earliest goes on.  Strings that are equal have ``half`` more bytes before the
    anchor or after it in common.
    """

    def spread(key: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The least and the greatest id among the rows with the same key, for each row."""
        order = np.argsort(key, kind="stable")
        opens = np.flatnonzero(np.append(True, key[order][1:] != key[order][:-1]))
        out = np.empty((2, len(key)), np.int64)
        for k, least in enumerate((np.minimum, np.maximum)):
            out[k, order] = np.repeat(least.reduceat(ids[order], opens), np.diff(np.append(opens, len(key))))
        return out[0], out[1]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _whole_anchors(batches):
            anchor, ids, place = (batch.column(c).to_numpy() for c in ("anchor", "id", "place"))
            known = batch.column("known").to_numpy(zero_copy_only=False).copy()
            group = np.cumsum(np.append(False, anchor[1:] != anchor[:-1]))
            own = np.flatnonzero(~known)
            if len(own):
                content = mix(batch.column("content").to_numpy()[own].view(np.uint64) + group[own].astype(np.uint64))
                known[own] = spread(content, ids[own])[0] < ids[own]
            keep = known.copy()
            lead, strings = place & 63, (place >> 6) & 63
            for side, used in ((12, lead >= half), (24, lead - strings < half)):
                rows = np.flatnonzero(used & ~known)
                if len(rows):
                    first, last = spread((group[rows] << 12) | ((place[rows] >> side) & _PRINT), ids[rows])
                    keep[rows[first < last]] = True
            out = batch.drop_columns(["known", "content"]).append_column("known", pa.array(known))
            yield out.filter(pa.array(keep))

    return run


def _texts_of_pieces(length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pieces = batch.column("pieces")
            for lo, hi, data, offsets in text_slices(batch.column("text"), _SLICE_BYTES):
                part = pieces.slice(lo, hi - lo)
                flat = part.flatten()
                row = np.repeat(np.arange(hi - lo), part.value_lengths().to_numpy())
                place = flat.field("place").to_numpy()
                begin = offsets[row] + (place >> _AT)
                size = ((place >> 6) & 63) + length - 1
                ends = np.cumsum(size)
                at = np.repeat(begin - ends + size, size) + np.arange(int(size.sum()))
                cuts = np.append(0, ends).astype(np.int64)
                text = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(size), [None, pa.py_buffer(cuts), pa.py_buffer(data[at])])
                take = pa.array(lo + row)
                yield pa.RecordBatch.from_arrays(
                    [flat.field("anchor"), batch.column("id").take(take), batch.column("tag").take(take), flat.field("place"), flat.field("times"), text.cast(pa.binary())],
                    names=["anchor", "id", "tag", "place", "times", "piece"],
                )

    return run


def _least_between(values: np.ndarray, lo: np.ndarray, hi: np.ndarray) -> np.ndarray:
    """The least of ``values[lo:hi]`` for many ranges, none of them empty."""
    size = hi - lo
    level = np.frexp(size.astype(np.float64))[1] - 1
    out, table, reach = np.empty(len(lo), values.dtype), values, 1
    for k in range(int(level.max(initial=-1)) + 1):
        here = np.flatnonzero(level == k)
        out[here] = np.minimum(table[lo[here]], table[hi[here] - reach])
        table = np.minimum(table[:-reach], table[reach:]) if len(table) > reach else table
        reach *= 2
    return out


def repeated_strings(group: np.ndarray, ids: np.ndarray, lead: np.ndarray, strings: np.ndarray, text: np.ndarray, length: int) -> np.ndarray:
    """For each piece, a bit for each of its strings that a piece with a smaller id holds too.

    ``group`` numbers the anchors.  ``text`` has one row a piece, with the anchors in one
    column, and rows in the order of group and of the text from the anchor on.
    """
    n, left = len(group), int(lead.max(initial=0))
    order = np.arange(n)
    differ = (text[1:, left:] != text[:-1, left:]) | (group[1:] != group[:-1])[:, None]
    common = np.append(0, np.where(differ.any(axis=1), differ.argmax(axis=1), differ.shape[1])).astype(np.int32)
    found = np.zeros(n, np.int64)
    for back in range(left + 1):
        if back:
            # Suffixes that begin one byte earlier, from the order of those after them.
            byte = group[order] * 256 + text[order, left - back]
            step = np.argsort(byte, kind="stable")
            same = np.flatnonzero(byte[step][1:] == byte[step][:-1]) + 1
            longer = np.zeros(n, np.int32)
            longer[same] = 1 + _least_between(common, step[same - 1] + 1, step[same] + 1)
            order, common = order[step], longer
        held = (lead[order] >= back) & (lead[order] - back < strings[order])
        run = np.flatnonzero(common < length)
        first = np.minimum.reduceat(np.where(held, ids[order], _FAR), run)
        hit = order[held & (np.repeat(first, np.diff(np.append(run, n))) < ids[order])]
        found[hit] |= np.int64(1) << (lead[hit] - back)
    return found


def _compare(length: int, gram: int):
    left = length - gram
    width = left + length

    def rows_of(batch: pa.RecordBatch) -> pa.RecordBatch:
        place = batch.column("place").to_numpy()
        lead, strings = place & 63, (place >> 6) & 63
        piece = batch.column("piece")
        offsets = np.frombuffer(piece.buffers()[1], np.int32)[piece.offset : piece.offset + len(piece) + 1].astype(np.int64)
        data = np.frombuffer(piece.buffers()[2], np.uint8)[offsets[0] : offsets[-1]]
        text = np.zeros(len(place) * width, np.uint8)
        shift = np.arange(len(place)) * width + left - lead - (offsets[:-1] - offsets[0])
        text[np.repeat(shift, np.diff(offsets)) + np.arange(len(data))] = data
        anchor = batch.column("anchor").to_numpy()
        group = np.cumsum(np.append(False, anchor[1:] != anchor[:-1])).astype(np.int64)
        text = text.reshape(-1, width)[:, left - int(lead.max()) :]
        found = repeated_strings(group, batch.column("id").to_numpy(), lead, strings, text, length)
        hit = np.flatnonzero(found)
        out = batch.select(["id", "tag", "place", "times"]).take(pa.array(hit))
        return out.append_column("found", pa.array(found[hit]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _whole_anchors(batches):
            yield rows_of(batch)

    return run


def _remove(length: int, text_col: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lo, hi, data, offsets in text_slices(batch.column("_row").field(text_col), _SLICE_BYTES):
                marks = batch.column("_marks").slice(lo, hi - lo)
                row = np.repeat(np.arange(hi - lo), np.nan_to_num(marks.value_lengths().to_numpy(zero_copy_only=False)).astype(np.int64))
                flat = marks.flatten()
                place, times, found = (flat.field(c).to_numpy() for c in ("place", "times", "found"))
                edges = np.zeros(len(data) + 1, np.int32)
                for k in range(int(((place >> 6) & 63).max(initial=0))):
                    hit = np.flatnonzero((found >> k) & 1)
                    again = times[hit].astype(np.int64)
                    turn = np.arange(int(again.sum())) - np.repeat(np.cumsum(again) - again, again)
                    start = np.repeat(offsets[row[hit]] + (place[hit] >> _AT) + k, again) + turn * np.repeat((place[hit] >> 6) & 63, again)
                    np.add.at(edges, start, 1)
                    np.add.at(edges, start + length, -1)
                gone = np.cumsum(edges[:-1], dtype=np.int32) > 0
                kept = np.append(0, np.cumsum(~gone))[offsets]
                border = np.zeros(len(data) + 1, bool)
                border[offsets] = True
                begins = np.flatnonzero(gone & np.append(True, ~gone[:-1] | border[1:-1])[: len(gone)])
                ends = np.flatnonzero(gone & np.append(~gone[1:] | border[1:-1], True)[-len(gone) :] if len(gone) else gone) + 1
                cuts = np.searchsorted(begins, offsets)
                text_of = np.repeat(np.arange(hi - lo), np.diff(cuts))
                spans = pa.StructArray.from_arrays([pa.array(begins - offsets[text_of]), pa.array(ends - offsets[text_of])], names=["start", "end"])
                text = pa.LargeBinaryArray.from_buffers(pa.large_binary(), hi - lo, [None, pa.py_buffer(kept.astype(np.int64)), pa.py_buffer(data[~gone])])
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("_row").slice(lo, hi - lo),
                        pa.array(np.diff(offsets)),
                        pa.ListArray.from_arrays(pa.array(cuts.astype(np.int32)), spans),
                        text.cast(pa.binary()),
                    ],
                    names=["_row", "n_bytes", "spans", "kept"],
                )

    return run


def find_repeated_bytes(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = LENGTH, anchor_bytes: int = ANCHOR_BYTES
) -> DataFrame:
    """Add to every document which of its bytes an earlier document holds, in strings of ``length`` bytes.

    Adds ``_repeats``, a struct of ``n_bytes``, ``spans`` (places of removed bytes, ``start`` and
    ``end``, end exclusive) and ``kept`` (the other bytes in order, which need not be whole
    characters).  Texts are taken as UTF-8; a null text is empty, and texts shorter than
    ``length`` lose nothing.  ``id_col`` holds integers.  Rows with the same id do not count as
    earlier than each other; a row without an id loses nothing and takes nothing from others.
    Repeated rows get equal results.  ``length`` is at most 63 bytes more than ``anchor_bytes``.
    """
    if not 0 <= length - anchor_bytes < 63:
        raise ValueError("length must be 0 to 62 bytes more than anchor_bytes")
    text = F.coalesce(F.col(text_col), F.lit(""))
    keys = [F.col(id_col).cast("long").alias("id"), F.hash(text).alias("tag")]
    texts = docs.select(*keys, text.alias("text")).where("id is not null")
    piece = "anchor long, id long, tag int, place long, times int"
    cut = texts.mapInArrow(_cut(length, anchor_bytes), f"{piece}, known boolean, content long")
    shared = stored(cut.repartition("anchor").sortWithinPartitions("anchor").mapInArrow(_shared((length - anchor_bytes) // 2), f"{piece}, known boolean"), "shared-pieces")
    pieces = shared.where("not known").groupBy("id", "tag").agg(F.collect_list(F.struct("anchor", "place", "times")).alias("pieces"))
    from_anchor = F.expr("substring(piece, cast(place & 63 as int) + 1)")
    compared = (
        texts.join(pieces, ["id", "tag"])
        .mapInArrow(_texts_of_pieces(length), f"{piece}, piece binary")
        .repartition("anchor")
        .sortWithinPartitions("anchor", from_anchor)
        .mapInArrow(_compare(length, anchor_bytes), "id long, tag int, place long, times int, found long")
    )
    every = F.lit(-1).cast("long").alias("found")
    marks = compared.union(shared.where("known").select("id", "tag", "place", "times", every))
    mark = F.struct("place", "times", F.expr("found & (shiftleft(1L, cast(shiftright(place, 6) & 63 as int)) - 1)").alias("found"))
    marks = stored(marks.groupBy("id", "tag").agg(F.collect_list(mark).alias("marks")), "repeated-strings")
    rows = docs.select(F.struct(*(docs[f"`{c}`"] for c in docs.columns)).alias("_row"), *keys)
    rows = rows.join(marks, ["id", "tag"], "left").select("_row", F.col("marks").alias("_marks"))
    row_type = rows.schema["_row"].dataType.simpleString()
    out = rows.mapInArrow(_remove(length, text_col), f"_row {row_type}, n_bytes long, spans array<struct<start:long,end:long>>, kept binary")
    return out.select("_row.*", F.struct("n_bytes", "spans", "kept").alias("_repeats"))


def remaining_bytes(spark, tables_dir: str) -> DataFrame:
    """What remains of every document once bytes that earlier documents hold are removed.

    Returns doc_id, n_bytes, n_removed, n_spans and kept_sha256.
    """
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    found = find_repeated_bytes(docs)
    return found.select(
        "doc_id",
        "_repeats.n_bytes",
        (F.col("_repeats.n_bytes") - F.octet_length("_repeats.kept")).alias("n_removed"),
        F.size("_repeats.spans").cast("long").alias("n_spans"),
        F.sha2("_repeats.kept", 256).alias("kept_sha256"),
    )
