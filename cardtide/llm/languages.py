"""Language identification with string kernels.

Two texts are alike by the share of distinct character sequences of one to four bytes
that both hold (a blended-spectrum presence kernel, normalised).  A Nyström
approximation expresses the kernel by its values against a set of landmark texts;
kernel ridge regression then fits one score per language against the rest.  Texts are scored many at
a time: their presence vectors are the rows of one matrix, multiplied by another that folds
landmarks and regression together.  Long texts are scored in pieces that cover all of them,
as a text that is long enough holds nearly every sequence.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardtide.llm.words import FOLD, mix, text_slices

UNKNOWN = "und"
GRAM_BYTES = 4
# Sequences are hashed into this many cells.
CELLS = 1 << 16
# Learning looks at this many labelled texts, the languages taken in turn, and keeps this many landmarks.
SAMPLE_TEXTS = 2400
LANDMARKS = 240
RIDGE = 1e-2
PIECE_BYTES = 1 << 14
# Pieces of one text that learning looks at, evenly spaced.
SAMPLE_PIECES = 4
# Pieces that are scored together.
_ROWS = 128
_LETTER = regex.compile(r"\p{L}")


def gram_cells(data: np.ndarray) -> list[np.ndarray]:
    """The cell of the sequence of each length that begins at each byte, after folding A-Z."""
    folded = FOLD[data].astype(np.uint64)
    code, cells = np.zeros(len(data), np.uint64), []
    for k in range(GRAM_BYTES):
        code[: len(data) - k] = (code[: len(data) - k] << np.uint64(8)) | folded[k:]
        cells.append((mix(code + np.uint64(k << 40)) % np.uint64(CELLS)).astype(np.int64))
    return cells


def text_pieces(offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Begin, end and text of pieces of at most ``PIECE_BYTES`` that cover the texts; an empty text has one."""
    pieces = np.maximum(1, -(-np.diff(offsets) // PIECE_BYTES))
    text = np.repeat(np.arange(len(pieces)), pieces)
    begin = offsets[text] + (np.arange(len(text)) - np.repeat(np.cumsum(pieces) - pieces, pieces)) * PIECE_BYTES
    return begin, np.minimum(begin + PIECE_BYTES, offsets[1:][text]), text


def _presence_rows(cells: list[np.ndarray], begin: np.ndarray, end: np.ndarray, last: np.ndarray) -> np.ndarray:
    """A row for each piece, with a one in the cell of every sequence that begins in it and ends in the same text."""
    out = np.zeros((len(begin), CELLS), np.float32)
    for i in range(len(begin)):
        for k in range(GRAM_BYTES):
            out[i, cells[k][begin[i] : max(begin[i], min(end[i], last[i] - k))]] = 1
    return out


@dataclass
class LanguageModel:
    """``languages``, a weight for each cell and language, and an offset for each language."""

    languages: list[str]
    weights: np.ndarray
    offsets: np.ndarray

    def likeness(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Scores of texts without the offsets: the mean over a text's pieces, by their length."""
        begin, end, text = text_pieces(offsets)
        cells, out = gram_cells(data), np.zeros((len(offsets) - 1, len(self.languages)))
        for lo in range(0, len(begin), _ROWS):
            part = slice(lo, lo + _ROWS)
            rows = _presence_rows(cells, begin[part], end[part], offsets[1:][text[part]])
            scores = rows @ self.weights / np.sqrt(np.maximum(1, rows.sum(axis=1)))[:, None]
            np.add.at(out, text[part], scores * (end[part] - begin[part])[:, None])
        return out / np.maximum(1, np.diff(offsets))[:, None]


def _presence(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The distinct cells of up to ``SAMPLE_PIECES`` pieces of each text."""
    for batch in batches:
        rows, found = [], []
        for lo, _, data, offsets in text_slices(batch.column("text"), 1 << 18):
            begin, end, text = text_pieces(offsets)
            cells, n = gram_cells(data), np.bincount(text)
            for i in range(len(n)):
                first = int(np.searchsorted(text, i))
                for j in first + np.unique(np.linspace(0, n[i] - 1, SAMPLE_PIECES).astype(int)):
                    own = _presence_rows(cells, begin[j : j + 1], end[j : j + 1], offsets[i + 1 : i + 2])
                    rows.append(lo + i)
                    found.append(np.flatnonzero(own[0]).astype(np.int32).tobytes())
        yield pa.RecordBatch.from_arrays([batch.column("lang").take(pa.array(rows, pa.int64())), pa.array(found, pa.binary())], names=["lang", "cells"])


def fit_languages(
    docs: DataFrame,
    key: Column,
    text_col: str = "text",
    lang_col: str = "lang",
    sample_texts: int = SAMPLE_TEXTS,
    landmarks: int = LANDMARKS,
    ridge: float = RIDGE,
) -> LanguageModel:
    """Fit on at most ``sample_texts`` labelled texts, chosen in the order of ``key``.

    The languages take turns, so a rare language is represented like a common one.
    Texts that are null or without a label are left out.  Without any labelled text
    the model knows no language.  A long text is represented by ``SAMPLE_PIECES`` pieces.
    The driver gets the sample's cells, at most ``CELLS`` numbers a piece, and solves one
    system of ``landmarks`` unknowns.  Repeated rows count once.
    """
    labelled = docs.where(F.col(text_col).isNotNull() & F.col(lang_col).isNotNull())
    keys = labelled.select(F.col(lang_col).alias("lang"), F.xxhash64(text_col).alias("copy"), key.alias("key")).distinct()
    turn = F.row_number().over(Window.partitionBy("lang").orderBy("key", "copy"))
    # Repeats of a text count once.
    chosen = keys.withColumn("turn", turn).where(F.col("turn") <= sample_texts).orderBy("turn", "key", "copy").limit(sample_texts)
    texts = labelled.select(F.col(lang_col).alias("lang"), F.xxhash64(text_col).alias("copy"), F.col(text_col).alias("text"))
    sample = texts.join(F.broadcast(chosen.select("lang", "copy").distinct()), ["lang", "copy"])
    sample = sample.groupBy("lang", "copy").agg(F.first("text").alias("text")).select("lang", "text")
    rows = sorted((r.lang, r.cells) for r in sample.mapInArrow(_presence, "lang string, cells binary").collect())
    languages = sorted({lang for lang, _ in rows})
    if not languages:
        return LanguageModel([], np.zeros((CELLS, 0), np.float32), np.zeros(0))
    cells = [np.frombuffer(bytes(row), np.int32) for _, row in rows]
    label = np.searchsorted(languages, [lang for lang, _ in rows])
    place = np.zeros(len(rows))
    for k in range(len(languages)):
        place[label == k] = np.arange((label == k).sum())
    chosen_marks = np.lexsort((label, place))[:landmarks]
    marks = np.zeros((CELLS, len(chosen_marks)), np.float32)
    for k, i in enumerate(chosen_marks):
        marks[cells[i], k] = 1 / np.sqrt(max(1, len(cells[i])))
    # Nyström features of a text x: K(x, landmarks) K(landmarks, landmarks)^(-1/2).
    values, vectors = np.linalg.eigh((marks.T @ marks).astype(np.float64))
    root = vectors[:, values > 1e-6] / np.sqrt(values[values > 1e-6])
    kernel = np.array([marks[x].sum(axis=0) / np.sqrt(max(1, len(x))) for x in cells])
    features = kernel @ root
    features = np.column_stack([features, np.ones(len(rows))])
    system = features.T @ features + ridge * len(rows) / len(languages) * np.eye(features.shape[1])
    solution = np.linalg.solve(system, features.T @ (label[:, None] == np.arange(len(languages))))
    weights = marks @ (root @ solution[:-1])
    return LanguageModel(languages, weights.astype(np.float32), solution[-1])


def _score(shared):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model: LanguageModel = shared.value
        for batch in batches:
            texts = batch.column("_text")
            letter = np.array([t.is_valid and _LETTER.search(t.as_py()) is not None for t in texts], bool)
            alike = np.zeros((len(texts), len(model.languages)))
            if model.languages:
                for lo, hi, data, offsets in text_slices(texts, 1 << 20):
                    alike[lo:hi] = model.likeness(data, offsets)
                best = (alike + model.offsets).argmax(axis=1)
                alike = alike[np.arange(len(texts)), best]
                sure = np.clip(alike + model.offsets[best], 0, 1)
                found = pa.array(model.languages, pa.string()).take(pa.array(best))
            else:
                letter, alike, sure, found = np.zeros(len(texts), bool), np.zeros(len(texts)), np.zeros(len(texts)), pa.nulls(len(texts), pa.string())
            known = pa.array(letter)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("_row"),
                    pc.if_else(known, found, UNKNOWN),
                    pa.array(np.where(letter, sure, 0.0)),
                    pa.array(np.where(letter, alike, 0.0)),
                ],
                names=["_row", "lang_pred", "score", "likeness"],
            )

    return run


def predict_language(docs: DataFrame, model: LanguageModel, text_col: str = "text") -> DataFrame:
    """Add ``_language``, a struct of ``lang``, ``score`` (0 to 1) and ``likeness``, to every document.

    The score ranks the known languages; one of them leads for any text.  The likeness is
    the part of it that comes from byte sequences shared with texts of the language, and
    is near zero for a text in none of them, however long.  The language is ``und`` with score
    and likeness 0 for a text that is null or has no letter, and for all texts if the model
    knows no language.  Repeated rows get equal results.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    rows = docs.select(F.struct(*(docs[f"`{c}`"] for c in docs.columns)).alias("_row"), F.col(text_col).alias("_text"))
    schema = T.StructType([rows.schema["_row"], T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType()), T.StructField("likeness", T.DoubleType())])
    out = rows.mapInArrow(_score(shared), schema)
    return out.select("_row.*", F.struct(F.col("lang_pred").alias("lang"), "score", "likeness").alias("_language"))


def id_checksum(id_col: str = "doc_id") -> Column:
    """CRC-32 of a document id written as text."""
    return F.crc32(F.col(id_col).cast("string").cast("binary"))


def document_languages(spark, tables_dir: str) -> DataFrame:
    """Predicted language of every document; a third of the documents is held out from learning.

    Returns doc_id, held_out, lang_pred and score.
    """
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    held_out = F.coalesce(id_checksum() % 3 == 1, F.lit(False))
    model = fit_languages(docs.where(id_checksum() % 3 != 1), id_checksum())
    return predict_language(docs.select("doc_id", "text"), model).select(
        "doc_id", held_out.alias("held_out"), F.col("_language.lang").alias("lang_pred"), F.col("_language.score").alias("score")
    )
