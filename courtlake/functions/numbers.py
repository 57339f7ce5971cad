"""Number parsing for text measures and money; dirty text gives NULL, never an error."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from courtlake.functions.text import col_of

MEASURE_TYPE = "decimal(5,1)"
MONEY_TYPE = "decimal(10,0)"


def int_truncated(c: str | Column) -> Column:
    """Text of an integer, or of a number with a fractional part truncated toward zero."""
    return col_of(c).try_cast("decimal(38,18)").try_cast("int")


def measure(c: str | Column) -> Column:
    """A one-decimal measure, rounded half up; '--', blanks and overflow give NULL."""
    return col_of(c).try_cast(MEASURE_TYPE)


def parse_money(c: str | Column) -> Column:
    """'$1,250,000.50' becomes 1250001 as decimal(10,0) (half up); unreadable text gives NULL."""
    return F.translate(col_of(c), "$,", "").try_cast(MONEY_TYPE)


def loose_number(c: str | Column) -> Column:
    """Any numeric text as an exact decimal; other text gives NULL."""
    return col_of(c).try_cast("decimal(38,6)")


def strict_integer(c: str | Column) -> Column:
    """Text of an integer only (surrounding blanks allowed); '12.5' gives NULL."""
    return col_of(c).try_cast("bigint")


def exact_mean(total: Column, count: Column, scale: int) -> Column:
    """total / count as an exact decimal quotient rounded half up to ``scale`` places.

    ``total`` must already be a decimal; dividing decimals keeps enough digits
    that rounding the quotient equals rounding the true mean.
    """
    return F.round(F.try_divide(total, count.cast("decimal(20,0)")), scale)
