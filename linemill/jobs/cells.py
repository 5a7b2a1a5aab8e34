"""Maintenance of versioned cell tables: edits, retention, history, profiling and export."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linemill.functions.numbers import parse_int
from linemill.functions.text import has_line_break, format_key_value_line
from linemill.jobs.base import JobResult, job, quarantine
from linemill.operators.aggregates import top_per_group
from linemill.operators.cells import (
    CELL_KEY,
    CELL_COLUMNS,
    CELL_VERSION_KEY,
    scan_cells,
)
from linemill.operators.ordering import add_global_position, sort_by_key
from linemill.operators.skew import HotKeys, lookup_join
from linemill.operators.windows import (
    next_row,
    apply_window_functions,
    previous_row,
    row_position,
)
from linemill.plans.materialize import (
    MaterializedFrame,
    materialize,
    materialize_with_stats,
)
from linemill.sources import schemas
from linemill.sources.inputs import read_cell_source, read_table
from linemill.sources.outputs import write_lines
from linemill.sources.versioned import VersionedTable, open_cell_table

PUT = "put"
DELETE = "delete"


def split_valid_and_invalid_edits(edits_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the valid edits and the deduplicated invalid edits with a rejection `reason`."""
    reason = _edit_rejection_reason()
    invalid_df = edits_df.withColumn("reason", reason).where(reason.isNotNull())
    return edits_df.where(reason.isNull()), invalid_df.distinct()


def compute_tombstones(
    edits_df: DataFrame, prior_tombstones_df: DataFrame
) -> MaterializedFrame:
    """Return each cell's highest `deleted_through` version from valid edits and prior tombstones."""
    deletes_df = prior_tombstones_df.union(
        edits_df.where(F.col("op") == DELETE).select(*CELL_VERSION_KEY)
    )
    return materialize_with_stats(
        deletes_df.groupBy(*CELL_KEY).agg(
            F.max("deleted_through").alias("deleted_through")
        )
    )


def resolve_edits(
    cells_df: DataFrame, edits_df: DataFrame, tombstones: MaterializedFrame
) -> tuple[DataFrame, DataFrame]:
    """Resolve valid edits into the versions to upsert and the stored version keys to delete.

    For multiple puts to the same version, the highest `edit_id` wins. A tombstone removes all stored
    and incoming versions of its cell up to and including its own, regardless of edit order.
    """
    is_deleted = F.col("version") <= F.col("deleted_through")
    puts_df = edits_df.where(F.col("op") == PUT)
    latest_puts_df = puts_df.groupBy(*CELL_VERSION_KEY).agg(
        F.max_by("value", "edit_id").alias("value")
    )
    joined_df = lookup_join(
        latest_puts_df, tombstones, CELL_KEY, "left", skewed_like=puts_df
    )
    upserts_df = joined_df.where(~is_deleted.eqNullSafe(True)).select(*CELL_COLUMNS)
    deletes_df = lookup_join(
        cells_df.select(*CELL_VERSION_KEY), tombstones, CELL_KEY
    ).where(is_deleted)
    return upserts_df, deletes_df.select(*CELL_VERSION_KEY)


def get_latest_versions(cells_df: DataFrame, keep: int) -> DataFrame:
    """Return the latest `keep` versions of each cell."""
    return top_per_group(cells_df, CELL_KEY, [F.desc("version")], keep).select(
        *CELL_COLUMNS
    )


def get_changes_since(cells_df: DataFrame, version: int) -> DataFrame:
    """Return cells whose current value was added, removed or changed compared with `version`."""
    as_of_version = F.when(F.col("version") <= version, F.col("version"))
    old, new = F.col("old_value"), F.col("new_value")
    change_type = (
        F.when(old.isNull(), "added").when(new.isNull(), "removed").otherwise("changed")
    )
    return (
        cells_df.groupBy(*CELL_KEY)
        .agg(
            F.max_by("value", as_of_version).alias("old_value"),
            F.max_by("value", "version").alias("new_value"),
        )
        .where(~old.eqNullSafe(new))
        .select(*CELL_KEY, change_type.alias("change"), old, new)
    )


def build_value_history(cells_df: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history, collapsing consecutive cell versions that have the same value."""
    hot_keys = HotKeys(cells_df, CELL_KEY)
    newest_first = [F.desc("version")]
    ranked_df = apply_window_functions(
        cells_df,
        hot_keys,
        newest_first,
        {"depth": row_position(), "older": next_row("value")},
    )
    is_unchanged = F.col("older").isNotNull() & F.col("value").eqNullSafe(
        F.col("older.value")
    )
    changes_df = ranked_df.where(~is_unchanged).drop("older")
    periods_df = apply_window_functions(
        changes_df, hot_keys, newest_first, {"newer": previous_row("version", "depth")}
    )
    return periods_df.select(
        *CELL_KEY,
        F.col("version").alias("valid_from"),
        F.col("newer.version").alias("valid_to"),
        "value",
        (F.col("depth") - F.coalesce("newer.depth", F.lit(0))).alias("versions"),
    )


def profile_columns(cells_df: DataFrame) -> DataFrame:
    """Compute version counts, row counts and current-value statistics per family and qualifier."""
    current_df = cells_df.groupBy(*CELL_KEY).agg(
        F.count("*").alias("versions"), F.max_by("value", "version").alias("value")
    )
    value = F.col("value")
    return current_df.groupBy("family", "qualifier").agg(
        F.sum("versions").alias("versions"),
        F.count("*").alias("row_keys"),
        F.count_if(value.isNull()).alias("null_values"),
        F.count_if(value == "").alias("empty_values"),
        F.count(parse_int(value)).alias("integer_values"),
        F.count_distinct(value).alias("distinct_values"),
    )


def list_tables(spark: SparkSession, table_names: Sequence[str]) -> DataFrame:
    """Return row, cell and version counts and the key range per family of the named cell tables."""
    table_dfs = (
        spark.table(name).withColumn("table_name", F.lit(name)) for name in table_names
    )
    cells_df = (
        reduce(DataFrame.unionByName, table_dfs)
        .groupBy("table_name", *CELL_KEY)
        .count()
    )
    return cells_df.groupBy("table_name", "family").agg(
        F.count_distinct("row_key").alias("row_keys"),
        F.count("*").alias("cells"),
        F.sum("count").alias("versions"),
        F.min("row_key").alias("first_key"),
        F.max("row_key").alias("last_key"),
    )


@job
def import_cells(spark: SparkSession, input_path: str, output_path: str) -> JobResult:
    """Import cells into a versioned table that other jobs can update, overwriting its contents."""
    table = open_cell_table(spark, output_path)
    rows_written = _reset_table(table, read_cell_source(spark, input_path))
    return JobResult(table.read(), {"rows_written": rows_written})


@job
def load_sorted_cells(
    spark: SparkSession, input_path: str, output_path: str
) -> JobResult:
    """Overwrite a cell table with cells sorted across all files of each column family.

    Cells are sorted by row key, qualifier and descending version. This costs one more shuffle than
    `import_cells`, but lets selective reads skip most files. The result contains each cell with
    its `position` within its family.
    """
    sort_keys = ["family", "row_key", "qualifier", F.desc("version")]
    sorted_df = add_global_position(read_cell_source(spark, input_path), sort_keys)
    rows_written = _reset_table(open_cell_table(spark, output_path), sorted_df)
    family_offsets_df = sorted_df.groupBy("family").agg(
        F.min("position").alias("start")
    )
    position = (F.col("position") - F.col("start") + 1).alias("position")
    joined_df = lookup_join(sorted_df, family_offsets_df, ["family"], "left")
    result_df = joined_df.select(
        "family", position, "row_key", "qualifier", "version", "value"
    )
    return JobResult(result_df, {"rows_written": rows_written})


@job
def merge_cell_edits(
    spark: SparkSession,
    edits_path: str,
    output_path: str,
    run_id: str,
    *,
    quarantine_path: str | None = None,
    strict: bool = False,
) -> JobResult:
    """Merge puts and deletes into a versioned cell table in one commit, writing only the changes.

    Tombstones are persisted in the `deletes` table, so later runs cannot restore a deleted version.
    """
    table = VersionedTable.open(spark, output_path)
    valid_df, invalid_df = split_valid_and_invalid_edits(
        read_table(spark, edits_path, schemas.CELL_EDITS_SCHEMA)
    )
    rejected_count = quarantine(invalid_df, quarantine_path, strict)
    tombstone_table = _open_tombstone_table(table)
    prior_tombstones_df = tombstone_table.read()
    if tombstone_table.exists():
        prior_tombstones_df = lookup_join(
            prior_tombstones_df,
            valid_df.select(*CELL_KEY).distinct(),
            CELL_KEY,
            "left_semi",
        )
    tombstones = compute_tombstones(valid_df, prior_tombstones_df)
    upserts_df, deletes_df = resolve_edits(table.read(), valid_df, tombstones)
    rows_written = table.upsert(upserts_df, run_id, delete=deletes_df)
    tombstone_table.upsert(tombstones.frame, run_id)
    return JobResult(
        table.read(), {"bad_edits": rejected_count, "rows_written": rows_written}
    )


@job
def trim_cell_versions(
    spark: SparkSession, output_path: str, *, keep: int = 3
) -> JobResult:
    """Atomically rewrite a versioned cell table, keeping the latest `keep` versions of each cell."""
    if keep < 1:
        raise ValueError("at least one version of each cell must be kept")
    table = VersionedTable.open(spark, output_path)
    rows_written = table.replace(get_latest_versions(table.read(), keep))
    return JobResult(table.read(), {"rows_written": rows_written})


@job
def export_cells(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    *,
    quarantine_path: str | None = None,
    strict: bool = False,
) -> JobResult:
    """Write the current cells as sorted `row_key:family:qualifier TAB value` lines.

    The output is not quoted or escaped, so cells containing line breaks are quarantined.
    """
    line = format_key_value_line(F.concat_ws(":", *CELL_KEY), "value")
    current_df = materialize(
        scan_cells(read_cell_source(spark, input_path))
    ).withColumn("line", line)
    invalid_df = current_df.where(has_line_break("line")).select(*CELL_COLUMNS)
    rejected_count = quarantine(
        invalid_df.withColumn("reason", F.lit("line_break")), quarantine_path, strict
    )
    valid_df = current_df.where(~has_line_break("line")).select(*CELL_KEY, "line")
    rows_written = write_lines(sort_by_key(valid_df, CELL_KEY), output_path)
    return JobResult(
        valid_df, {"bad_cells": rejected_count, "rows_written": rows_written}
    )


def _open_tombstone_table(table: VersionedTable) -> VersionedTable:
    schema = "row_key string, family string, qualifier string, deleted_through bigint"
    return VersionedTable(table.spark, f"{table.log.path}/deletes", schema, CELL_KEY)


def _reset_table(table: VersionedTable, cells_df: DataFrame) -> int:
    rows_written = table.replace(cells_df)
    if (tombstone_table := _open_tombstone_table(table)).exists():
        tombstone_table.replace(tombstone_table.read().limit(0))
    return rows_written


def _edit_rejection_reason() -> Column:
    return (
        F.when(F.col("op").isNull() | ~F.col("op").isin(PUT, DELETE), "unknown_op")
        .when(F.concat(*CELL_KEY).isNull(), "incomplete_cell")
        .when(F.col("version").isNull(), "missing_version")
    )
