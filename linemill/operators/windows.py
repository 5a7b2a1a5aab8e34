"""Skew-tolerant window functions and ordered aggregations.

A standard window processes each group in a single task, so it is used only for regular groups. Hot
groups are range-partitioned into sorted slices of about one task each. The window runs within each
slice, and a small summary table with one row per slice carries totals and lag/lead values across
slice boundaries.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from linemill.functions.columns import ColumnOrName
from linemill.functions.numbers import integer_divide
from linemill.operators.ordering import ROW_ID_COL, SLICE_ID_COL, sort_into_slices
from linemill.operators.skew import HotKeys, null_safe_join
from linemill.plans.limits import get_shuffle_partitions


@dataclass(frozen=True)
class WindowFunction:
    """A window function that can be evaluated slice by slice."""

    within: Callable[[WindowSpec], Column]
    """Computes the local value, treating the slice as the whole group."""
    summary: Column
    """The per-slice aggregate that the other slices depend on."""
    carry: Callable[[Column, WindowSpec], Column]
    """Computes the value carried into a slice, given a window over the group's summaries."""
    combine: Callable[[Column, Column], Column]
    """Combines the local value and the carry into the final value."""


def row_position() -> WindowFunction:
    """Return the 1-based row number within the group, as a bigint."""
    return running_total(F.lit(1))


def running_total(value: ColumnOrName) -> WindowFunction:
    """Return the cumulative sum of a non-null `value`, including the current row."""
    start = Window.unboundedPreceding
    return WindowFunction(
        within=lambda window: F.sum(value).over(window.rowsBetween(start, 0)),
        summary=F.sum(value),
        carry=lambda total, window: F.sum(total).over(window.rowsBetween(start, -1)),
        combine=lambda local_sum, carry: local_sum + F.coalesce(carry, F.lit(0)),
    )


def group_total(value: ColumnOrName) -> WindowFunction:
    """Return the sum of `value` over the whole group."""

    def sum_over_group(column: ColumnOrName, window: WindowSpec) -> Column:
        unbounded_window = window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        return F.sum(column).over(unbounded_window)

    return WindowFunction(
        within=lambda window: sum_over_group(value, window),
        summary=F.sum(value),
        carry=sum_over_group,
        combine=lambda _, carry: carry,
    )


def previous_row(*columns: str) -> WindowFunction:
    """Return a struct of `columns` from the previous row (lag); null on a group's first row."""
    return _offset_window_function(F.struct(*columns), F.lag, F.max_by)


def next_row(*columns: str) -> WindowFunction:
    """Return a struct of `columns` from the next row (lead); null on a group's last row."""
    return _offset_window_function(F.struct(*columns), F.lead, F.min_by)


def apply_window_functions(
    df: DataFrame,
    keys: Sequence[str] | HotKeys,
    order: Sequence[ColumnOrName],
    functions: Mapping[str, WindowFunction],
    spread_by: Sequence[str] = (),
) -> DataFrame:
    """Add one column per entry of `functions`, partitioned by `keys` and ordered by `order`.

    With no keys the whole table is one group. `df` is scanned once to detect hot keys, unless
    `keys` is already a `HotKeys`. The `spread_by` columns are used as in `operators.ordering` and
    dropped from the result.
    """
    if not isinstance(keys, HotKeys) and not keys:
        return _apply_sliced_windows(df, [], order, functions, spread_by)
    hot_keys = keys if isinstance(keys, HotKeys) else HotKeys(df, keys)
    window = Window.partitionBy(*hot_keys.keys).orderBy(*order)
    window_cols = {
        name: function.within(window) for name, function in functions.items()
    }
    if not hot_keys:
        return df.drop(*spread_by).withColumns(window_cols)
    regular_df, hot_df = hot_keys.split(df)
    sliced = _apply_sliced_windows(hot_df, hot_keys.keys, order, functions, spread_by)
    return regular_df.drop(*spread_by).withColumns(window_cols).unionByName(sliced)


def concatenate_groups(
    df: DataFrame,
    key: str,
    order: ColumnOrName,
    text: Column,
    separator: str = "",
    tasks: int = 0,
) -> DataFrame:
    """Return `(key, items, text)`: each group's row count and its texts concatenated in `order`.

    The slices of a hot group are sorted and concatenated in parallel, so the final task only
    appends a few partial results. An output row cannot exceed Spark's 2 GB limit. The result is
    sorted by key, so that the large rows need no further shuffle on write. For large inputs, set
    `tasks` higher than the session's shuffle partitions.
    """

    def build_aggregates(*sort_cols: str) -> list[Column]:
        sorted_texts = F.sort_array(F.collect_list(F.struct(*sort_cols, "text")))[
            "text"
        ]
        return [
            F.sum("items").alias("items"),
            F.array_join(sorted_texts, separator).alias("text"),
        ]

    entries = df.select(key, order, text, F.lit(1)).toDF(key, "_order", "text", "items")
    sort_cols = ["_order"]
    if hot_keys := HotKeys(df, [key], in_memory=True):
        regular_df, hot_df = hot_keys.split(entries)
        # Range partitioning cannot split identical rows, so deduplicate first and expand afterwards.
        deduplicated = hot_df.groupBy(key, "_order", "text").agg(
            F.count("*").alias("items")
        )
        repeats = F.repeat(
            F.concat(F.lit(separator), "text"), (F.col("items") - 1).cast("int")
        )
        slice_texts = (
            sort_into_slices(deduplicated, [key, "_order", "text"])
            .withColumn("text", F.concat("text", repeats))
            .groupBy(key, SLICE_ID_COL)
            .agg(*build_aggregates(ROW_ID_COL))
        )
        entries = regular_df.unionByName(slice_texts, allowMissingColumns=True)
        sort_cols.append(SLICE_ID_COL)
    if tasks > get_shuffle_partitions(df.sparkSession):
        partitioned = entries.repartitionByRange(tasks, key)
    else:
        partitioned = entries.repartitionByRange(key)
    return (
        partitioned.groupBy(key)
        .agg(*build_aggregates(*sort_cols))
        .sortWithinPartitions(key)
    )


def collect_values(
    df: DataFrame, key: str, value: str, separator: str = ":"
) -> DataFrame:
    """Return `(key, value_count, value_list)`, with values sorted as strings and duplicates kept."""
    text = F.col(value).cast("string")
    concatenated = concatenate_groups(
        df.where(text.isNotNull()), key, text, text, separator
    )
    return concatenated.withColumnsRenamed(
        {"items": "value_count", "text": "value_list"}
    )


def exact_quantiles(
    counts: DataFrame, keys: Sequence[str], value: str, steps: int
) -> DataFrame:
    """Return `(*keys, step, position, value)` for `step` from 0 to `steps`, without interpolation.

    `counts` has one row per group and distinct value, with its `count`. With a group's N values in
    ascending order, each step selects the value at `position` max(1, ceil(step * N / steps)).
    """
    functions = {"_through": running_total("count"), "_total": group_total("count")}
    cumulative = apply_window_functions(counts, keys, [value], functions)
    preceding_count = F.col("_through") - F.col("count")
    first_step = F.when(preceding_count == 0, 0).otherwise(
        integer_divide(preceding_count * steps, "_total") + 1
    )
    last_step = integer_divide(F.col("_through") * steps, "_total")
    quantiles = cumulative.withColumn(
        "step",
        F.explode(F.when(first_step <= last_step, F.sequence(first_step, last_step))),
    )
    position = F.greatest(
        integer_divide(F.col("step") * F.col("_total") + steps - 1, steps), F.lit(1)
    )
    return quantiles.select(
        *keys, F.col("step").cast("int"), position.alias("position"), value
    )


def _offset_window_function(
    row: Column,
    offset_fn: Callable[[Column], Column],
    boundary_agg: Callable[[Column, str], Column],
) -> WindowFunction:
    return WindowFunction(
        within=lambda window: offset_fn(row).over(window),
        summary=boundary_agg(row, ROW_ID_COL),
        carry=lambda summary, window: offset_fn(summary).over(window),
        combine=F.coalesce,
    )


def _apply_sliced_windows(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[ColumnOrName],
    functions: Mapping[str, WindowFunction],
    spread_by: Sequence[str],
) -> DataFrame:
    sliced = sort_into_slices(df, [*keys, *order], spread_by)
    carry_cols = {name: f"_carry_{name}" for name in functions}
    # A slice boundary splits at most one group, so this has at most (groups + partitions) rows.
    summaries = sliced.groupBy(*keys, SLICE_ID_COL).agg(
        *(
            function.summary.alias(carry_cols[name])
            for name, function in functions.items()
        )
    )
    summary_window = Window.partitionBy(*keys).orderBy(SLICE_ID_COL)
    carries = summaries.withColumns(
        {
            carry_cols[name]: fn.carry(F.col(carry_cols[name]), summary_window)
            for name, fn in functions.items()
        }
    )
    slice_window = Window.partitionBy(SLICE_ID_COL, *keys).orderBy(ROW_ID_COL)
    # Hash partitioning on so few slice IDs would leave some tasks idle and give others several slices.
    partitioned = sliced.repartitionById(
        max(1, sliced.rdd.getNumPartitions()), SLICE_ID_COL
    )
    partial = partitioned.withColumns(
        {name: fn.within(slice_window) for name, fn in functions.items()}
    )
    combined = {
        name: function.combine(F.col(name), F.col(carry_cols[name]))
        for name, function in functions.items()
    }
    return (
        null_safe_join(partial, F.broadcast(carries), [*keys, SLICE_ID_COL], "inner")
        .withColumns(combined)
        .drop(SLICE_ID_COL, ROW_ID_COL, *carry_cols.values())
    )
