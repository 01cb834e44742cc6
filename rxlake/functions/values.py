"""Column expressions for periods, numeric text, validity and exact rounding.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rxlake.schema import MONEY_LIMIT

# A text value counts as a number when it is a plain finite decimal:
# optional sign, digits with an optional fraction, optional exponent, and no
# surrounding white space.
DECIMAL_TEXT = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def period_year(year_month: str | Column) -> Column:
    """Characters 1-4 of the period's decimal text, as an integer."""
    return F.substring(_col(year_month).cast("string"), 1, 4).try_cast("int")


def period_month(year_month: str | Column) -> Column:
    """Characters 5-6 of the period's decimal text, as an integer.

    Periods are not validated: 202513 gives 13, 202500 gives 0, and a text
    too short for a month gives NULL.
    """
    return F.substring(_col(year_month).cast("string"), 5, 2).try_cast("int")


def in_period(year_month: str | Column, year: int, month: int | None = None) -> Column:
    """Whether whole-number periods have this ``year`` (and ``month``), as comparisons that a Parquet scan can use.

    Keeps what ``period_year`` and ``period_month`` read from the text: all numbers that begin
    with the digits of the year and month, or whose last digit alone is the month.
    """
    value, largest = _col(year_month), 2**63 - 1
    low = year if month is None else year * 100 + month
    high = low + 1
    found = F.lit(False) if month is None or month > 9 else value == F.lit(year * 10 + month)
    while low <= largest:
        found = found | value.between(F.lit(low), F.lit(min(high - 1, largest)))
        low, high = low * 10, high * 10
    return found


def split_period(df, column: str = "year_month"):
    """Add integer ``year`` and ``month`` columns derived from ``column``."""
    return df.withColumns({"year": period_year(column), "month": period_month(column)})


def month_index(year: str | Column, month: str | Column) -> Column:
    """Months since year 0, so that consecutive calendar months differ by 1."""
    return _col(year) * 12 + (_col(month) - 1)


def is_decimal_text(c: str | Column) -> Column:
    """True when a text value reads as a finite decimal number."""
    return _col(c).rlike(rf"\A{DECIMAL_TEXT}\z")


def finite_below(c: str | Column, limit: float = MONEY_LIMIT) -> Column:
    """True for a number that is not NaN, not infinite and below ``limit``."""
    c = _col(c)
    return ~F.isnan(c) & (c < F.lit(float(limit))) & (c > F.lit(float("-inf")))


def zero_if_missing(c: str | Column, dtype: T.DataType) -> Column:
    """NULL, and NaN for floating columns, become 0."""
    c = _col(c)
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        return F.when(c.isNull() | F.isnan(c), F.lit(0.0)).otherwise(c)
    return F.coalesce(c, F.lit(0).cast(dtype))


def round_ratio(numerator: str | Column, denominator: str | Column, scale: int = 2) -> Column:
    """``numerator / denominator`` rounded half away from zero to ``scale`` places.

    Both sides are decimals with at most six decimals (or whole numbers). The
    quotient is computed on their unscaled integer values with exact decimal
    remainders, so it is rounded once, never twice. NULL when the denominator
    is 0 or NULL. Returns DECIMAL(38, scale).
    """
    num = _col(numerator)
    den = _col(denominator)
    whole = T.DecimalType(38, 0)
    n = (F.abs(num).cast(T.DecimalType(38, 6)) * F.lit(10**6)).cast(whole)
    d = (F.abs(den).cast(T.DecimalType(38, 6)) * F.lit(10**6)).cast(whole)
    two_d = (d * F.lit(2)).cast(whole)
    top = (n * F.lit(2 * 10**scale) + d).cast(whole)
    q = ((top - top % two_d) / two_d).cast(whole)
    negative = (num < 0) != (den < 0)
    signed = F.when(negative & (n != 0), -q).otherwise(q)
    return F.when(d != 0, (signed / F.lit(10**scale)).cast(T.DecimalType(38, scale)))
