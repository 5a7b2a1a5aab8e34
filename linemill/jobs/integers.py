"""Sorting, ranking and order statistics for files with one 32-bit integer per line."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linemill.errors import BadInputError
from linemill.functions.dates import timestamp_ntz_literal
from linemill.functions.numbers import decimal_sum
from linemill.jobs.base import JobResult, job, publish_table, read_records
from linemill.operators.ordering import add_global_position
from linemill.operators.records import RECORD_ID_COL, parse_integers
from linemill.operators.sketches import estimate_quantiles
from linemill.operators.windows import (
    exact_quantiles,
    next_row,
    apply_window_functions,
    previous_row,
)
from linemill.plans.materialize import materialize
from linemill.sources.filesystem import exists, is_write_complete
from linemill.sources.inputs import read_line_source
from linemill.sources.outputs import check_writable, write_key_values
from linemill.sources.schemas import LINE_LOCATION_COLUMNS
from linemill.sources.text import read_key_values
from linemill.sources.versioned import FULL, VersionedTable

MERGED_INTEGERS_SCHEMA = "value int, position bigint, old_position bigint"


def integer_values(lines: DataFrame) -> DataFrame:
    """Return `(file_path, byte_offset, value)` for each valid line."""
    return parse_integers(lines).accepted().select(*LINE_LOCATION_COLUMNS, "value")


def compute_percentiles(values: DataFrame) -> DataFrame:
    """Return the exact `(percentile, position, value)` for each integer percentile from 0 to 100."""
    quantiles = exact_quantiles(values.groupBy("value").count(), [], "value", steps=100)
    return quantiles.withColumnRenamed("step", "percentile")


def find_consecutive_runs(values: DataFrame) -> DataFrame:
    """Return `(run_start, run_end, occurrences, gap_after)` for each run of consecutive values."""
    distinct_values = add_global_position(values.groupBy("value").count(), ["value"])
    # Gaps and islands: value minus position is constant within a run, so it is the grouping key.
    runs = distinct_values.groupBy(
        (F.col("value") - F.col("position")).alias("run")
    ).agg(
        F.min("value").alias("run_start"),
        F.max("value").alias("run_end"),
        F.sum("count").alias("occurrences"),
    )
    with_next_run = apply_window_functions(
        runs.drop("run"), [], ["run_start"], {"next": next_row("run_start")}
    )
    gap = F.col("next.run_start").cast("bigint") - F.col("run_end") - 1
    return with_next_run.select(
        "run_start", "run_end", "occurrences", gap.alias("gap_after")
    )


def estimate_boundaries(values: DataFrame, num_ranges: int = 64) -> DataFrame:
    """Return `(cut_no, boundary, total_values)`: split points for ranges of roughly equal row count.

    A single scan builds a mergeable quantile sketch per task, so no sort is needed.
    """
    summary = estimate_quantiles(
        values, "value", [i / num_ranges for i in range(1, num_ranges)]
    )
    return summary.select(
        F.posexplode("quantiles").alias("index", "boundary"), "total"
    ).select(
        (F.col("index") + 1).alias("cut_no"),
        F.col("boundary").cast("int"),
        F.col("total").alias("total_values"),
    )


def find_descents(lines: DataFrame) -> DataFrame:
    """Return `(file_path, value_count, value_sum, descents, first_descent, sorted_within)` per file.

    All values form one sequence, ordered by path and offset. A descent is a value smaller than its
    predecessor. Descents across a file boundary are counted but do not affect `sorted_within`.
    """
    window_functions = {"before": previous_row("file_path", "value")}
    is_descent = F.col("value") < F.col("before.value")
    is_same_file = F.col("file_path") == F.col("before.file_path")
    return (
        apply_window_functions(
            integer_values(lines), [], LINE_LOCATION_COLUMNS, window_functions
        )
        .unionByName(lines.select("file_path").distinct(), allowMissingColumns=True)
        .groupBy("file_path")
        .agg(
            F.count("value").alias("value_count"),
            F.coalesce(decimal_sum("value"), F.lit(0))
            .cast("bigint")
            .alias("value_sum"),
            F.count_if(is_descent).alias("descents"),
            F.min(F.when(is_descent, F.col("byte_offset"))).alias("first_descent"),
            (F.count_if(is_descent & is_same_file) == 0).alias("sorted_within"),
        )
    )


def merge_ranked_values(numbered: DataFrame, values: DataFrame) -> DataFrame:
    """Merge new `values` into `(value, position)` rows, returning `(value, position, old_position)`.

    The merge is stable: among equal values, existing rows come first, in their original order.
    """
    existing_values = numbered.select("value", F.col("position").alias("old_position"))
    new_values = materialize(
        values.select("value", F.monotonically_increasing_id().alias(RECORD_ID_COL))
    )
    merged = add_global_position(
        existing_values.unionByName(new_values, allowMissingColumns=True),
        order=["value", F.asc_nulls_last("old_position")],
        spread_by=[RECORD_ID_COL],
    )
    return merged.select("value", "position", "old_position")


def read_ranked_values(spark: SparkSession, path: str) -> DataFrame:
    """Read `value TAB position` lines as `(value, position)` rows."""
    return read_key_values(spark, path).select(
        F.col("key").cast("int").alias("value"),
        F.col("value").cast("bigint").alias("position"),
    )


@job
def sort_integers(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    *,
    quarantine_path: str | None = None,
    strict: bool = False,
) -> JobResult:
    """Write all integers in ascending order as `value TAB position` lines, numbered from 1."""
    values, counts = read_records(
        spark, input_path, parse_integers, quarantine_path, strict
    )
    numbered = add_global_position(values, ["value"], spread_by=[RECORD_ID_COL])
    rows_written = write_key_values(numbered, output_path, "value", "position")
    return JobResult(numbered, {**counts, "rows_written": rows_written})


@job
def merge_sorted_integers(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    run_id: str,
    *,
    since: str | None = None,
    before: str | None = None,
    recovery_path: str | None = None,
) -> JobResult:
    """Merge the integers that arrived in `[since, before)` into a `sort_integers` output.

    The result is staged under `recovery_path`, once per `run_id`, and then overwrites the output.
    If a run is interrupted in between, the next run first restores the output from the staged copy.
    """
    recovery_table = VersionedTable(spark, recovery_path, MERGED_INTEGERS_SCHEMA)

    def publish(df: DataFrame, label: str) -> int:
        rows_written = write_key_values(df, output_path, "value", "position")
        recovery_table.append(df.limit(0), f"{label}.published")
        return rows_written

    rows_written = 0
    for last_commit in recovery_table.log.live()[-1:]:
        if last_commit.kind == FULL:
            rows_written = publish(
                recovery_table.read().orderBy("position"), last_commit.label
            )
    if recovery_table.has(run_id):
        return JobResult(
            recovery_table.written_by(run_id).orderBy("position"),
            {"rows_written": rows_written},
        )

    check_writable(spark, output_path)
    if not exists(spark, output_path):
        numbered = recovery_table.read().limit(0)
    elif is_write_complete(spark, output_path):
        numbered = read_ranked_values(spark, output_path)
    else:
        raise BadInputError(
            f"{output_path} is an unfinished output; run its sort again first"
        )
    lines = read_line_source(spark, input_path)
    if since:
        lines = lines.where(F.col("arrived_at") >= timestamp_ntz_literal(since))
    if before:
        lines = lines.where(F.col("arrived_at") < timestamp_ntz_literal(before))
    merged = merge_ranked_values(numbered, parse_integers(lines).accepted())
    recovery_table.replace(merged, run_id)
    return JobResult(merged, {"rows_written": publish(merged, run_id)})


@job
def check_sort_order(
    spark: SparkSession, input_path: str, output_path: str, *, numbered: bool = False
) -> JobResult:
    """Write a per-file summary of sort order violations, and report totals across all files.

    With `numbered`, the input is `value TAB position` lines, as written by `sort_integers`.
    """
    lines = read_line_source(spark, input_path, located=True)
    if numbered:
        lines = lines.withColumn("line", F.substring_index("line", "\t", 1))
    file_stats = publish_table(find_descents(lines), output_path).rows
    totals = file_stats.agg(
        *map(F.sum, ["value_count", "value_sum", "descents"])
    ).first()
    value_count, value_sum, descents = (total or 0 for total in totals)
    return JobResult(
        file_stats,
        {"value_count": value_count, "value_sum": value_sum, "sorted": not descents},
    )
