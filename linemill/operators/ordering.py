"""Global sorting and row numbering without moving all rows to a single partition.

Range partitioning sends all rows with the same sort key to one task. To avoid this skew, these
operators accept `spread_by`: columns that distinguish otherwise equal rows, such as the source file
and offset. Their hash is appended to the sort key, so a hot key can span many tasks. The
`spread_by` columns are dropped before the shuffle and are not returned.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linemill.functions.columns import ColumnOrName
from linemill.plans.materialize import materialize

SLICE_ID_COL = "_slice"
ROW_ID_COL = "_row"
SECTION_SEPARATOR = "-" * 17

_TIE_BREAK_COL = "_tie_break"


def sort_by_key(
    df: DataFrame, order: Sequence[ColumnOrName], spread_by: Sequence[str] = ()
) -> DataFrame:
    """Sort all rows, keeping duplicates: numbers by value, strings by UTF-8 bytes, nulls first."""
    if not spread_by:
        return df.orderBy(*order)
    return (
        _with_tie_break(df, spread_by)
        .orderBy(*order, _TIE_BREAK_COL)
        .drop(_TIE_BREAK_COL)
    )


def sort_into_slices(
    df: DataFrame, order: Sequence[ColumnOrName], spread_by: Sequence[str] = ()
) -> DataFrame:
    """Sort and materialise, adding a partition id (`SLICE_ID_COL`) and a row id (`ROW_ID_COL`).

    Both ids follow the sort order, and row ids are consecutive within a partition. Range boundaries
    are sampled, so the ids are only stable because the result is materialised.
    """
    id_cols = {
        SLICE_ID_COL: F.spark_partition_id(),
        ROW_ID_COL: F.monotonically_increasing_id(),
    }
    return materialize(sort_by_key(df, order, spread_by).withColumns(id_cols))


def add_global_position(
    df: DataFrame,
    order: Sequence[ColumnOrName],
    spread_by: Sequence[str] = (),
    name: str = "position",
) -> DataFrame:
    """Add a 1-based global row number following `order`; ties get consecutive numbers.

    This requires one shuffle. The result stays sorted across partitions, so it can be written
    without another sort. Only one summary row per partition is collected to the driver.
    """
    sorted_df = sort_into_slices(df, order, spread_by)
    slice_stats = (
        sorted_df.groupBy(SLICE_ID_COL).agg(F.min(ROW_ID_COL), F.count("*")).collect()
    )
    offsets = [0] * (1 + max((row[SLICE_ID_COL] for row in slice_stats), default=0))
    next_position = 1
    for slice_id, first_row_id, row_count in sorted(slice_stats):
        offsets[slice_id] = next_position - first_row_id
        next_position += row_count
    offset = F.from_json(F.lit(str(offsets)), "array<bigint>")[F.col(SLICE_ID_COL)]
    return sorted_df.withColumn(name, F.col(ROW_ID_COL) + offset).drop(
        SLICE_ID_COL, ROW_ID_COL
    )


def secondary_sort(
    df: DataFrame,
    primary_col: str,
    secondary_col: str,
    as_text: bool = False,
    spread_by: Sequence[str] = (),
) -> DataFrame:
    """Sort by `primary_col`, then by `secondary_col`, and add the row number as `position`.

    With `as_text`, `secondary_col` is sorted lexicographically: -1, -2, 10, 100, 7, 9.
    """
    return add_global_position(
        df,
        [
            primary_col,
            F.col(secondary_col).cast("string") if as_text else secondary_col,
        ],
        spread_by,
    )


def build_sectioned_report(
    df: DataFrame,
    order_by: Sequence[str],
    line: Column,
    section_by: Sequence[str] | None = None,
    spread_by: Sequence[str] = (),
) -> DataFrame:
    """Return sorted text rows `(line_no, *section_by, line)`, with a separator before each section.

    `line` formats a row from its `order_by` columns. There is one section per distinct value of
    `section_by`, which must be a prefix of `order_by` and defaults to all of `order_by`.
    """
    section_by = list(order_by if section_by is None else section_by)
    if not section_by or section_by != list(order_by[: len(section_by)]):
        raise ValueError(
            f"section_by {section_by} must be a leading part of {list(order_by)}"
        )
    entries = df.select(*order_by, *spread_by, F.lit(True).alias("_is_entry"))
    separators = df.select(*section_by).distinct().withColumn("_is_entry", F.lit(False))
    numbered = add_global_position(
        entries.unionByName(separators, allowMissingColumns=True),
        [*section_by, "_is_entry", *order_by[len(section_by) :]],
        spread_by,
        name="line_no",
    )
    text = F.when(F.col("_is_entry"), line).otherwise(SECTION_SEPARATOR)
    return numbered.select("line_no", *section_by, text.alias("line"))


def _with_tie_break(df: DataFrame, spread_by: Sequence[str]) -> DataFrame:
    return df.withColumn(_TIE_BREAK_COL, F.xxhash64(*spread_by)).drop(*spread_by)
