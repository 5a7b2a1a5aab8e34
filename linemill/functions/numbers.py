"""Integer parsing and arithmetic that behave the same with Spark's ANSI mode on or off."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from linemill.functions.columns import ColumnOrName, to_column
from linemill.functions.text import matches_fully


def parse_int(text: ColumnOrName) -> Column:
    """Parse optionally signed ASCII digits as a 32-bit integer; return null for anything else.

    This is stricter than a plain cast, which trims whitespace.
    """
    return F.when(matches_fully(text, "[+-]?[0-9]+"), to_column(text).try_cast("int"))


def integer_divide(dividend: ColumnOrName, divisor: ColumnOrName | int) -> Column:
    """Return the quotient as a bigint, truncated toward zero: -7 divided by 2 is -3."""
    return F.call_function(
        "div", dividend, F.lit(divisor) if isinstance(divisor, int) else divisor
    )


def decimal_sum(value: ColumnOrName) -> Column:
    """Aggregate function: return the sum of integers as a 38-digit decimal.

    A bigint would overflow after about four billion values near the 32-bit limit.
    """
    return F.sum(to_column(value).cast("decimal(28, 0)"))


def integer_mean(value: ColumnOrName) -> Column:
    """Aggregate function: return the mean of the non-null values, truncated toward zero."""
    return integer_divide(decimal_sum(value), F.nullif(F.count(value), F.lit(0)))
