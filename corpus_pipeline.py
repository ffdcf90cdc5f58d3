"""Training corpus from raw documents: identify languages, deduplicate, decontaminate, mix and shard.

Each stage takes the session, the documents its predecessor kept and the folder of
tables, and returns documents; the last adds each document's shard and slot.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardtide.llm.contamination import drop_contaminated
from cardtide.llm.languages import UNKNOWN, fit_languages, predict_language
from cardtide.llm.mixing import in_mixed_order, mix_sources
from cardtide.llm.near_duplicates import drop_near_duplicates
from cardtide.llm.sharding import shard_rows
from cardtide.llm.storage import stored

SHARDS = 24
# Texts less like their best language than this are in none of the known ones.  Of held-out texts in known
# languages nearly all reach it; of texts in a language left out of learning about one in ten or fewer do.
LEAST_LIKENESS = 0.15


def keep_known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop texts that are null, have no letter, or resemble none of the labelled languages.

    Without any labelled text no language can be told from another: then every text with a letter stays.
    """
    model = fit_languages(docs, F.xxhash64("doc_id"))
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    language = F.col("_language")
    known = (language["lang"] != UNKNOWN) & (language["likeness"] >= LEAST_LIKENESS)
    return predict_language(docs, model).where(known).drop("_language")


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each class of near duplicates."""
    return drop_near_duplicates(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents of which benchmark passages make up a twentieth or more."""
    return drop_contaminated(docs, spark.read.parquet(f"{tables_dir}/benchmark.parquet"))


def mix_to_target_weights(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Bring the sources to their target weights; documents of small sources may come again."""
    return in_mixed_order(mix_sources(docs, order=[F.xxhash64("doc_id", "text")]))


def assign_shards(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Shuffle the documents into shards of even row counts."""
    return shard_rows(docs, SHARDS, [F.col("doc_id"), F.xxhash64("text")])


STAGES = [
    ("language identification", keep_known_languages),
    ("near-duplicate removal", keep_one_of_near_duplicates),
    ("benchmark decontamination", keep_uncontaminated),
    ("source mixing", mix_to_target_weights),
    ("sharding", assign_shards),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table; each stage's result is stored before the next one reads it."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
