"""Column expressions for prices and times.

All of these are built-in Spark expressions, so they stay inside whole-stage
code generation; none of them calls back into Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MS_PER_DAY = 86_400_000


def epoch_ms_from_text(col: str | Column = "timestamp") -> Column:
    """Epoch milliseconds from text that is all digits after trimming spaces; NULL otherwise."""
    text = F.trim(F.col(col) if isinstance(col, str) else col)
    return F.when(text.rlike(r"^[0-9]+\z"), text.try_cast("bigint"))


def valid_price(col: str | Column = "price") -> Column:
    """True for a present, non-NaN price."""
    c = F.col(col) if isinstance(col, str) else col
    return c.isNotNull() & ~F.isnan(c)


def date_from_text(col: str | Column) -> Column:
    """A ``M/d/yyyy`` date."""
    c = F.col(col) if isinstance(col, str) else col
    return F.to_date(c, "M/d/yyyy")


def midnight_ms(date_col: Column) -> Column:
    """Epoch milliseconds of midnight UTC starting a date, independent of the session zone."""
    return F.unix_date(date_col).cast("bigint") * F.lit(MS_PER_DAY)


def utc_instant(ms_col: str | Column) -> Column:
    c = F.col(ms_col) if isinstance(ms_col, str) else ms_col
    return F.timestamp_millis(c)


def utc_month_start(ms_col: str | Column) -> Column:
    """First day of the UTC calendar month containing an epoch-ms instant."""
    c = F.col(ms_col) if isinstance(ms_col, str) else ms_col
    day = F.date_from_unix_date(F.floor(c / F.lit(MS_PER_DAY)).cast("int"))
    return F.trunc(day, "month")


def utc_year(ms_col: str | Column) -> Column:
    c = F.col(ms_col) if isinstance(ms_col, str) else ms_col
    return F.year(F.date_from_unix_date(F.floor(c / F.lit(MS_PER_DAY)).cast("int")))


def round_one_decimal_exact(col: str | Column) -> Column:
    """Round to one decimal by the exact binary value of the double, ties to even.

    This is how a scraper that calls Python's ``round(x, 1)`` stores prices:
    0.15 -> 0.1 (its binary value lies below the half), 0.45 -> 0.5, 0.25 -> 0.2.
    ``format_number`` formats the exact binary value with half-even rounding.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.regexp_replace(F.format_number(c, 1), ",", "").cast("double")


def round_tenths_half_even(col: str | Column) -> Column:
    """Round ``x * 10`` to the nearest integer, halves to even, then divide by 10 (NumPy style)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.rint(c * F.lit(10.0)) / F.lit(10.0)


def price_corrector(col: str | Column, floor: float = 0.1) -> Column:
    """Floor a price at ``floor`` and round it to tenths, halves to even."""
    c = F.col(col) if isinstance(col, str) else col
    return round_tenths_half_even(F.greatest(c, F.lit(floor)))
