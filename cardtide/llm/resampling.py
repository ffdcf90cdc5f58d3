"""Importance resampling: draw the documents that are most like a target collection.

Texts are folded to lower case, their separators collapsed to single spaces, and all runs
of words found by one regular expression that lets matches overlap.  The runs are hashed
into buckets.  How much more frequent a bucket is in the target than in the corpus gives
each document a weight; weights with Gumbel noise are ranked, which draws documents
without replacement in proportion to their importance.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardtide.llm.numbering import number_rows
from cardtide.llm.storage import stored
from cardtide.llm.words import FOLD, IS_WORD

BUCKETS = 10_000
SIZES = (1, 1)
SEED = 2024
LEAST_WORDS = 20
PERCENT = 10
_SPACED = np.where(IS_WORD, FOLD, 32).astype(np.uint8)


def collapsed(text: bytes) -> bytes:
    """The words of a text in lower case, joined by single spaces."""
    out = _SPACED[np.frombuffer(text, np.uint8)]
    space = out == 32
    return out[~space | np.append(False, ~space[:-1])].tobytes().rstrip(b" ") if len(out) else b""


def run_pattern(size: int) -> regex.Pattern:
    """Runs of ``size`` words, from the begin of a word to the end of one."""
    return regex.compile(rb"(?<![^ ])[^ ]++(?: [^ ]++){%d}(?![^ ])" % (size - 1))


def _features(sizes: tuple[int, int], buckets: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        patterns = [run_pattern(size) for size in range(sizes[0], sizes[1] + 1)]
        for batch in batches:
            found, words = [], []
            for text in batch.column("_text"):
                spaced = collapsed(text.as_buffer() if text.is_valid else b"")
                words.append(spaced.count(b" ") + 1 if spaced else 0)
                runs = [np.fromiter((crc32(m[0]) for m in p.finditer(spaced, overlapped=True)), np.int64) for p in patterns]
                found.append(np.concatenate(runs) % buckets)
            cuts = np.append(0, np.cumsum([len(x) for x in found])).astype(np.int32)
            values = pa.array(np.concatenate([np.zeros(0, np.int64), *found]).astype(np.int32))
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(words, pa.int64()), pa.ListArray.from_arrays(pa.array(cuts), values)], names=["id", "n_words", "features"]
            )

    return run


def hashed_features(docs: DataFrame, id_col: str, text_col: str, sizes: tuple[int, int] = SIZES, buckets: int = BUCKETS) -> DataFrame:
    """``id``, ``n_words`` and ``features``, the bucket of every run of words, repeats included."""
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("_text"))
    return rows.mapInArrow(_features(sizes, buckets), f"id {rows.schema['id'].dataType.simpleString()}, n_words long, features array<int>")


def _bucket_counts(features: DataFrame, buckets: int) -> np.ndarray:
    out = np.zeros(buckets)
    for bucket, n in features.select(F.explode("features").alias("bucket")).groupBy("bucket").count().collect():
        out[bucket] = n
    return out


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of a bucket's smoothed share in the target to that in the corpus."""
    n = len(corpus)
    ratios = (target + 1) * (corpus.sum() + n) / ((corpus + 1) * (target.sum() + n))
    return np.array([math.floor(1000 * math.log(x)) for x in ratios], np.int64)


def _weigh(shared):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            features = batch.column("features")
            sums = np.append(0, np.cumsum(shared.value[features.flatten().to_numpy()]))
            ends = np.append(0, np.cumsum(features.value_lengths().to_numpy()))
            columns = [batch.column("id"), batch.column("n_words"), pa.array(np.diff(ends)), pa.array(np.diff(sums[ends]))]
            yield pa.RecordBatch.from_arrays(columns, names=["id", "n_words", "n_features", "weight"])

    return run


def gumbel_noise(id_col: Column, seed: int) -> Column:
    """Thousandths of Gumbel noise that the id and the seed fix."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(id_col.cast("string"), F.lit(""))).cast("binary"), 256)
    draw = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 4294967296.0
    return F.floor(-1000 * F.log(-F.log(draw))).cast("long")


def importance_sample(
    docs: DataFrame,
    target: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    target_text_col: str = "text",
    sizes: tuple[int, int] = SIZES,
    buckets: int = BUCKETS,
    least_words: int = LEAST_WORDS,
    percent: int = PERCENT,
    seed: int = SEED,
) -> DataFrame:
    """Weight, score and rank of every document in a draw that follows the target's words.

    Features are all runs of ``sizes[0]`` to ``sizes[1]`` words.  Of the documents with at least
    ``least_words`` words, ``percent`` in a hundred are drawn: those with the highest scores, ties to
    the smaller id.  Returns one row per document: ``id``, ``n_features``, ``weight``, ``score``
    and ``rank`` (from 1; null if not drawn).  Null texts have no words and weigh 0.  Repeated
    rows are documents of their own.  Without a target text all words count as equally rare in it.
    """
    features = stored(hashed_features(docs, id_col, text_col, sizes, buckets), "features")
    wanted = hashed_features(target.withColumn("_target", F.lit(0)), "_target", target_text_col, sizes, buckets)
    gains = docs.sparkSession.sparkContext.broadcast(bucket_gains(_bucket_counts(features, buckets), _bucket_counts(wanted, buckets)))
    id_type = features.schema["id"].dataType.simpleString()
    weighed = features.mapInArrow(_weigh(gains), f"id {id_type}, n_words long, n_features long, weight long")
    scored = stored(weighed.withColumn("score", F.col("weight") + gumbel_noise(F.col("id"), seed)), "scores")
    able = F.coalesce(F.col("n_words") >= least_words, F.lit(False))
    drawn = scored.where(able).count() * percent // 100
    rank = F.col("_row_no") + 1
    ranked = number_rows(scored.where(able), [F.desc("score"), F.asc("id")]).withColumn("rank", F.when(rank <= drawn, rank))
    columns = ["id", "n_features", "weight", "score", "rank"]
    return ranked.select(columns).union(scored.where(~able).withColumn("rank", F.lit(None).cast("long")).select(columns))


def document_sample(spark, tables_dir: str) -> DataFrame:
    """A tenth of ``documents`` drawn to follow the words of ``benchmark``.

    Returns doc_id, n_features, weight, score and rank, one row for every document.
    """
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    return importance_sample(docs, spark.read.parquet(f"{tables_dir}/benchmark.parquet").select("text")).withColumnRenamed("id", "doc_id")
