"""Exact duplicates through an extendible-hash index.

Texts are indexed by a 64-bit hash.  A directory maps the leading bits of the hash to
buckets; a bucket that holds more than it should is split by one more bit, and the
directory doubles, until all buckets fit.  A bucket, a range of hash values, has one
owner task, which follows the chain of entries with equal hashes and compares the
texts themselves.  A bucket that splitting cannot help, because one hash fills it,
is spread over several pages, whose groups are merged afterwards.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardtide.llm.storage import stored

# Largest depth of the directory, which so has 2**DEPTH cells at most.
DEPTH = 16
BUCKET_BYTES = 4 << 20
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def fold_ascii(text: Column) -> Column:
    """Lower-case A-Z and nothing else."""
    return F.when(text.rlike("[^\\x00-\\x7F]"), F.translate(text, _UPPER, _LOWER)).otherwise(F.lower(text))


def bucket_directory(entries: DataFrame, bucket_bytes: int = BUCKET_BYTES, depth: int = DEPTH) -> DataFrame:
    """Directory of ``entries(hash, bytes)``: for each used ``cell``, its ``bucket`` and the bucket's ``pages``.

    A cell is the first ``depth`` bits of a hash.  A bucket is split as long as it holds
    more than ``bucket_bytes`` in more than one hash and the directory can still double.
    """
    cell = F.shiftrightunsigned("hash", 64 - depth)
    cells = entries.groupBy(cell.alias("cell")).agg(
        F.sum("bytes").alias("bytes"), F.min("hash").alias("low"), F.max("hash").alias("high")
    )
    # What a bucket would hold at each depth of the directory.
    level = F.explode(F.sequence(F.lit(0), F.lit(depth))).alias("level")
    prefix = F.expr(f"shiftright(cell, {depth} - level)").alias("prefix")
    levels = cells.select("*", level).select("*", prefix)
    loads = levels.groupBy("level", "prefix").agg(
        F.sum("bytes").alias("load"), F.min("low").alias("least"), F.max("high").alias("most")
    )
    splits = (F.col("load") > bucket_bytes) & (F.col("least") < F.col("most")) & (F.col("level") < depth)
    bucket = F.struct("level", "prefix", "load")
    own = levels.select("cell", "level", "prefix").join(loads.where(~splits), ["level", "prefix"])
    own = own.groupBy("cell").agg(F.min(bucket).alias("own"))
    return own.select(
        "cell",
        F.expr(f"shiftleft(own.prefix, {depth} - own.level) * {depth + 1} + own.level").alias("bucket"),
        F.ceil(F.greatest(F.col("own.load"), F.lit(1)) / (2 * bucket_bytes)).alias("pages"),
    )


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", bucket_bytes: int = BUCKET_BYTES) -> DataFrame:
    """One row per document: ``id``, ``keep_id``, ``group_size`` and ``text_sha256``.

    Texts are equal when they are identical after lower-casing A-Z; a null text counts
    as empty.  The largest id of a group stays; ids that are null never do, unless the
    group has no other.  Repeated rows count each.
    """
    folded = fold_ascii(F.coalesce(F.col(text_col), F.lit("")))
    rows = docs.select(F.col(id_col).alias("id"), folded.alias("text")).withColumn("hash", F.xxhash64("text"))
    digest = F.sha2(F.col("text").cast("binary"), 256)
    entries = stored(rows.select("id", "hash", digest.alias("text_sha256"), F.octet_length("text").alias("bytes")), "entries")
    directory = stored(bucket_directory(entries, bucket_bytes), "directory")

    page = F.pmod(F.xxhash64("id"), F.col("pages"))
    owned = (
        rows.withColumn("cell", F.shiftrightunsigned("hash", 64 - DEPTH))
        .join(F.broadcast(directory), "cell")
        .select("id", "hash", "text", "bucket", "pages", page.alias("page"))
        .repartition("bucket", "page")
    )
    # The owner of a page compares the texts of equal hashes byte by byte.
    found = owned.groupBy("bucket", "page", "pages", "hash", "text").agg(F.max("id").alias("keep_id"), F.count("*").alias("group_size"))
    groups = stored(
        found.select("hash", digest.alias("text_sha256"), F.when(F.col("pages") > 1, F.col("text")).alias("text"), "keep_id", "group_size"),
        "index",
    )
    merged = groups.where("text is not null").groupBy("hash", "text_sha256", "text")
    merged = merged.agg(F.max("keep_id").alias("keep_id"), F.sum("group_size").alias("group_size"))
    index = groups.where("text is null").drop("text").unionByName(merged.drop("text"))
    return entries.join(index, ["hash", "text_sha256"]).select("id", "keep_id", "group_size", "text_sha256")


def document_copies(spark, tables_dir: str) -> DataFrame:
    """For every document the copy that stays: doc_id, keep_id, group_size, kept and text_sha256."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return exact_duplicates(docs).select(
        F.col("id").alias("doc_id"), "keep_id", "group_size", F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256"
    )
