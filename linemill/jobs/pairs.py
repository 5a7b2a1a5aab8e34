"""Secondary sorts, reports and per-key statistics for files of `first second` integer pairs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linemill.functions.text import format_key_value_line
from linemill.jobs.base import JobResult, job, read_records
from linemill.operators.aggregates import top_per_group
from linemill.operators.ordering import secondary_sort, build_sectioned_report
from linemill.operators.records import (
    RECORD_ID_COL,
    parse_first_pairs,
    parse_last_pairs,
)
from linemill.operators.windows import apply_window_functions, row_position
from linemill.plans.materialize import materialize
from linemill.sources.outputs import write_key_values, write_lines
from linemill.sources.schemas import LINE_LOCATION_COLUMNS

PAIR_COLUMNS = ("first", "second")

# The relative rank error of each key's approximate quantiles is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 250


def first_pairs(lines: DataFrame) -> DataFrame:
    """Return `(file_path, byte_offset, first, second)` for the first pair on each valid line."""
    return (
        parse_first_pairs(lines)
        .accepted()
        .select(*LINE_LOCATION_COLUMNS, *PAIR_COLUMNS)
    )


def last_pairs(lines: DataFrame) -> DataFrame:
    """Return `(file_path, byte_offset, first, second)` for the last pair on each pairs-only line."""
    return (
        parse_last_pairs(lines).accepted().select(*LINE_LOCATION_COLUMNS, *PAIR_COLUMNS)
    )


def add_row_number_per_key(pairs: DataFrame) -> DataFrame:
    """Return `(first, position, second)`, numbering each key's values from 1 in ascending order."""
    with_ids = materialize(
        pairs.select(
            *PAIR_COLUMNS, F.monotonically_increasing_id().alias(RECORD_ID_COL)
        )
    )
    window_functions = {"position": row_position()}
    numbered = apply_window_functions(
        with_ids, ["first"], ["second"], window_functions, spread_by=[RECORD_ID_COL]
    )
    return numbered.select("first", "position", "second")


def get_top_values(pairs: DataFrame, top: int = 3) -> DataFrame:
    """Return `(first, position, second, occurrences)` for each key's `top` largest distinct values."""
    counts = pairs.groupBy(*PAIR_COLUMNS).agg(F.count("*").alias("occurrences"))
    top_values = top_per_group(counts, ["first"], [F.desc("second")], top)
    return top_values.select("first", "position", "second", "occurrences")


def estimate_percentiles(pairs: DataFrame) -> DataFrame:
    """Return `(first, value_count, median, p95)`, using a bounded-size quantile sketch per key."""
    summaries = pairs.groupBy("first").agg(
        F.count("*").alias("value_count"),
        F.percentile_approx("second", [0.5, 0.95], QUANTILE_ACCURACY).alias("found"),
    )
    median, p95 = F.get("found", 0), F.get("found", 1)
    return summaries.select(
        "first", "value_count", median.alias("median"), p95.alias("p95")
    )


@job
def sort_pairs_as_text(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    *,
    quarantine_path: str | None = None,
    strict: bool = False,
) -> JobResult:
    """Write each line's last pair as `first TAB second`, sorted by first, then by second as text."""
    pairs, counts = read_records(
        spark, input_path, parse_last_pairs, quarantine_path, strict
    )
    sorted_pairs = secondary_sort(
        pairs, *PAIR_COLUMNS, as_text=True, spread_by=[RECORD_ID_COL]
    )
    rows_written = write_key_values(sorted_pairs, output_path, *PAIR_COLUMNS)
    return JobResult(
        sorted_pairs.select("position", *PAIR_COLUMNS),
        {**counts, "rows_written": rows_written},
    )


@job
def report_pairs(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    *,
    by_first: bool = False,
    quarantine_path: str | None = None,
    strict: bool = False,
) -> JobResult:
    """Write each line's first pair in numeric order, with a separator before each distinct pair.

    With `by_first`, write one separator per distinct `first` value instead.
    """
    pairs, counts = read_records(
        spark, input_path, parse_first_pairs, quarantine_path, strict
    )
    report = build_sectioned_report(
        pairs,
        order_by=PAIR_COLUMNS,
        line=format_key_value_line(*PAIR_COLUMNS),
        section_by=["first"] if by_first else PAIR_COLUMNS,
        spread_by=[RECORD_ID_COL],
    )
    return JobResult(
        report, {**counts, "rows_written": write_lines(report, output_path)}
    )
