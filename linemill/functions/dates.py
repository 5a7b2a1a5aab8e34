"""Date and timestamp expressions that are independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from linemill.functions.columns import ColumnOrName, to_column
from linemill.functions.text import matches_fully


def parse_day(text: ColumnOrName) -> Column:
    """Parse a date like `2024-1-5` or `2024-01-05`; other formats and invalid dates return null."""
    is_well_formed = matches_fully(text, "(?!0000)[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}")
    return F.when(is_well_formed, to_column(text).try_cast("date"))


def month_start(timestamp: ColumnOrName) -> Column:
    """Truncate a date or `timestamp_ntz` to the first day of its month."""
    return F.trunc(to_column(timestamp).cast("date"), "month")


def timestamp_ntz_literal(text: str) -> Column:
    """Create a `timestamp_ntz` literal from an ISO string such as `2024-03-01`."""
    return F.lit(text).cast("timestamp_ntz")
