"""Sparse, versioned wide-column tables, stored as one row per cell version.

A cell is keyed by `(row_key, family, qualifier)`, and its highest `version` is current. A null
`value` in that version is a tombstone: the cell is absent, with no fallback to older versions.
"""

from __future__ import annotations

import re
from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linemill.functions.text import matches_fully

CELL_KEY = ("row_key", "family", "qualifier")
CELL_VERSION_KEY = (*CELL_KEY, "version")
CELL_COLUMNS = (*CELL_VERSION_KEY, "value")


def scan_cells(cells: DataFrame, family: str | None = None) -> DataFrame:
    """Return the latest version of each cell, optionally filtered to one column family."""
    if family is not None:
        cells = cells.where(F.col("family") == family)
    return cells.groupBy(*CELL_KEY).agg(
        F.max("version").alias("version"), F.max_by("value", "version").alias("value")
    )


def to_cells(
    df: DataFrame,
    key_col: str,
    value_col: str,
    family: str,
    qualifier: str,
    version: Column | int = 1,
) -> DataFrame:
    """Convert each row to a cell, with `key_col` as the row key and `value_col` cast to string."""
    return df.select(
        F.col(key_col).cast("string").alias("row_key"),
        F.lit(family).alias("family"),
        F.lit(qualifier).alias("qualifier"),
        F.lit(version).cast("bigint").alias("version"),
        F.col(value_col).cast("string").alias("value"),
    )


def has_qualifier(qualifier: str, ignore_case: bool = False) -> Column:
    """Return a predicate that matches cells with the given qualifier."""
    if ignore_case:
        return matches_fully("qualifier", f"(?iu){re.escape(qualifier)}")
    return F.col("qualifier") == qualifier


def pivot_cells(
    cells: DataFrame, columns: Mapping[str, str], ignore_case: Collection[str] = ()
) -> DataFrame:
    """Pivot the latest cells of one column family into `(row_key, *columns)`.

    `columns` maps each output column to its qualifier. Columns in `ignore_case` match their
    qualifier case-insensitively; if several cells in a row match, the maximum value is used.
    """
    agg_exprs = (
        F.max(
            F.when(has_qualifier(qualifier, name in ignore_case), F.col("value"))
        ).alias(name)
        for name, qualifier in columns.items()
    )
    return cells.groupBy("row_key").agg(*agg_exprs)


def drop_incomplete_rows(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop rows with a missing value in any of `columns`. Empty strings are not missing."""
    return df.dropna(subset=list(columns))
