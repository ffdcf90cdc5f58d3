"""Cleaning and validating the stored price ticks.

A stored tick is ``(cardname, setname, timestamp text, price, rarity, version)``.
Downstream operators work on the cleaned form ``(cardname, setname, rarity,
ts_ms bigint, price double)``: one scrape version, a parseable time and a real
price.  The key of a price series is ``(cardname, setname, rarity)``, compared as
exact text.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from cardtide.functions.prices import epoch_ms_from_text, valid_price

KEY = ["cardname", "setname", "rarity"]
TICK_COLUMNS = [*KEY, "ts_ms", "price"]


def clean_ticks(raw: DataFrame, version: int | None = 2) -> DataFrame:
    """Ticks of one version (all versions when ``None``) with a valid price and time.

    The version and NULL-price filters reach the Parquet scan as pushed filters.
    Repeats are not removed here; operators that need distinct ticks remove them
    with a partial (map-side) aggregation before their first shuffle.
    """
    df = raw
    if version is not None:
        df = df.where(F.col("version") == F.lit(version))
    ts = epoch_ms_from_text("timestamp")
    return df.where(valid_price("price")).select(*KEY, ts.alias("ts_ms"), "price").where(F.col("ts_ms").isNotNull())


def _count_copies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each distinct row of a batch once, with the number of its copies there."""
    for batch in batches:
        rows = pa.Table.from_batches([batch])
        counted = rows.group_by(rows.column_names, use_threads=False).aggregate([([], "count_all")])
        yield from counted.select([*rows.column_names, "count_all"]).to_batches()


def validate_ticks(raw: DataFrame) -> DataFrame:
    """Tag every raw tick row with the first matching quality reason.

    Reasons, in order: ``bad_timestamp`` (trimmed text not all digits),
    ``bad_price`` (NULL, NaN or not positive), ``repeat`` (of k identical rows,
    k - 1 are repeats), ``conflict`` (another valid row of the same card, version and
    time has a higher price), else ``ok``.  Returns the six original columns, the
    reason and ``n``, the number of rows with that reason, per distinct row.

    Skew.  Identical rows are first collapsed to one row with a multiplicity within
    each batch of a task, so even a group of copies holding a large share of all rows
    leaves a task as a few rows.  The collapsed rows are then shuffled once, by card,
    version and time, for both the copies of other tasks and the conflict check: a hot
    card is spread over its many times, and one time holds at most one row per distinct
    price and timestamp spelling, however often those rows were stored.  Times that are no
    number, or too large for one, are compared as text; the latter are valid.
    """
    cols = ["cardname", "setname", "timestamp", "price", "rarity", "version"]
    slot = ["cardname", "setname", "rarity", "version", "_time"]
    rows = raw.select(*cols)
    counted = rows.mapInArrow(_count_copies, StructType([*rows.schema, StructField("count_all", LongType())])).withColumn(
        "_time", F.regexp_replace(F.trim("timestamp"), "^0+(?=[0-9])", "")
    )
    grouped = counted.repartition(*slot).groupBy(*cols, "_time").agg(F.sum("count_all").alias("_copies"))
    bad_ts = ~F.coalesce(F.col("_time").rlike(r"^[0-9]+\z"), F.lit(False))
    bad_price = ~valid_price("price") | (F.col("price") <= 0)
    tagged = grouped.withColumn("_first", F.when(bad_ts, "bad_timestamp").when(bad_price, "bad_price"))
    valid = F.col("_first").isNull()
    # Highest valid price per card, version and time; a valid row below it conflicts.
    tagged = tagged.withColumn("_top", F.max(F.when(valid, F.col("price"))).over(Window.partitionBy(*slot)))
    # Of k identical valid rows one keeps its reason (ok or conflict) and the other
    # k - 1 are repeats; bad rows keep their reason for every copy.
    reason = F.when(~valid, F.col("_first")).when(F.col("price") < F.col("_top"), "conflict").otherwise("ok")
    main = F.struct(reason.alias("reason"), F.when(valid, F.lit(1)).otherwise(F.col("_copies")).cast("bigint").alias("n"))
    repeat = F.struct(F.lit("repeat").alias("reason"), (F.col("_copies") - 1).cast("bigint").alias("n"))
    outputs = F.when(valid & (F.col("_copies") > 1), F.array(main, repeat)).otherwise(F.array(main))
    return tagged.select(*cols, F.inline(outputs))
