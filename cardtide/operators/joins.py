"""Interval (range) joins as equi-joins on coarse time buckets.

Spark has no range join of its own: a condition on ranges alone compares every pair of
rows.  Both sides are therefore split over the time buckets they touch and joined on
the bucket.  Spark broadcasts a small side, such as a season calendar, by itself.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

def interval_join(
    left: DataFrame,
    right: DataFrame,
    left_start: str,
    left_end: str | None,
    right_start: str,
    right_end: str,
    condition: Column | None,
    bucket_ms: int = 30 * 86_400_000,
) -> DataFrame:
    """Inner join of rows whose closed ranges overlap, refined by an exact ``condition``.

    ``left`` rows span ``[left_start, left_end]`` (``left_end`` NULL means open to the
    right); ``right`` rows span ``[right_start, right_end]``.  ``condition`` states the
    exact predicate over columns whose names differ between the two sides; the ranges
    only have to contain every matching pair.
    A pair is kept only in the bucket holding the start of its overlap, so it is
    emitted once.  Buckets span the time of ``right``, which is read once for its bounds.
    """
    l_cols, r_cols = left.columns, right.columns
    lo_hi = right.agg(F.min(right_start).alias("lo"), F.max(right_end).alias("hi")).first()
    if lo_hi is None or lo_hi["lo"] is None:
        return left.join(right, F.lit(False), "inner")
    lo, hi = int(lo_hi["lo"]), int(lo_hi["hi"])
    bucket = F.lit(bucket_ms)

    def buckets(start: Column, end: Column) -> Column:
        s = F.floor(F.greatest(start, F.lit(lo)) / bucket).cast("bigint")
        e = F.floor(F.least(end, F.lit(hi)) / bucket).cast("bigint")
        return F.explode(F.sequence(s, e))

    l_end = F.coalesce(F.col(left_end), F.lit(hi)) if left_end is not None else F.col(left_start)
    lb = left.where((F.col(left_start) <= F.lit(hi)) & (l_end >= F.lit(lo))).select(
        "*", buckets(F.col(left_start), l_end).alias("_ij_bucket")
    )
    rb = right.select("*", buckets(F.col(right_start), F.col(right_end)).alias("_ij_bucket"))
    l_alias, r_alias = lb.alias("_ij_l"), rb.alias("_ij_r")
    cond = condition if condition is not None else F.lit(True)
    first_bucket = F.floor(F.greatest(F.col(f"_ij_l.{left_start}"), F.col(f"_ij_r.{right_start}")) / bucket)
    joined = l_alias.join(
        r_alias,
        (F.col("_ij_l._ij_bucket") == F.col("_ij_r._ij_bucket"))
        & (F.col(f"_ij_l.{left_start}") <= F.col(f"_ij_r.{right_end}"))
        & cond
        & (F.col("_ij_l._ij_bucket") == first_bucket.cast("bigint")),
        "inner",
    )
    return joined.select(*[F.col(f"_ij_l.{c}") for c in l_cols], *[F.col(f"_ij_r.{c}") for c in r_cols])
