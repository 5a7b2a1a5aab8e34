"""Deduplication of log lines.

Lines are compared byte for byte, with no decoding, parsing, trimming or case folding. Empty lines
are valid values; unreadable (null) lines are dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linemill.functions.dates import timestamp_ntz_literal, month_start
from linemill.functions.paths import parent_folder
from linemill.jobs.base import JobResult, job, publish_table
from linemill.jobs.deliveries import (
    COMMITS_BEFORE_COMPACTION,
    MONTH_COLUMN,
    iter_monthly_batches,
)
from linemill.operators.aggregates import distinct_lines
from linemill.operators.ordering import sort_by_key
from linemill.operators.pairs import explode_pairs_tiled
from linemill.operators.sketches import build_bloom_filter, probe_bloom_filter
from linemill.operators.skew import lookup_join
from linemill.plans.limits import get_shuffle_partitions
from linemill.plans.materialize import materialize, materialize_with_stats
from linemill.sources.inputs import read_line_source, read_table
from linemill.sources.layouts import Buckets
from linemill.sources.outputs import write_key_values
from linemill.sources.versioned import VersionedTable

SEEN_LINES_SCHEMA = f"line string, {MONTH_COLUMN} date"
BLOOM_FILTER_SCHEMA = "block bigint, bits bigint, blocks bigint"


def find_duplicate_lines(lines_df: DataFrame) -> DataFrame:
    """Return `(line, copies, files, first_path, first_offset)` for lines in multiple locations.

    An identical redelivered row counts as the same occurrence, not a duplicate. The first
    occurrence is the earliest by arrival time, with ties broken by path and offset.
    """
    occurrences_df = lines_df.where(F.col("line").isNotNull()).distinct()
    first_occurrence = F.min(F.struct("arrived_at", "file_path", "byte_offset"))
    return (
        occurrences_df.groupBy("line")
        .agg(
            F.count("*").alias("copies"),
            F.count_distinct("file_path").alias("files"),
            first_occurrence["file_path"].alias("first_path"),
            first_occurrence["byte_offset"].alias("first_offset"),
        )
        .where(F.col("copies") > 1)
    )


def compute_folder_overlap(lines_df: DataFrame) -> DataFrame:
    """Return `(folder_a, folder_b, shared, only_a, only_b)` for each folder pair sharing a line.

    Lines are pre-aggregated by the set of folders containing them, so pairs are generated once per
    distinct set instead of once per line. A set of n folders implies n(n-1)/2 output rows, so each
    set is small relative to the output.
    """
    folders = F.sort_array(F.collect_set(parent_folder("file_path")))
    line_folders_df = (
        lines_df.where(F.col("line").isNotNull())
        .groupBy("line")
        .agg(folders.alias("items"))
    )
    folder_sets_df = materialize(line_folders_df.groupBy("items").count())
    folder_sizes = materialize_with_stats(
        folder_sets_df.select(F.explode("items").alias("folder"), "count")
        .groupBy("folder")
        .agg(F.sum("count").alias("size"))
    )
    overlaps_df = (
        explode_pairs_tiled(folder_sets_df)
        .groupBy("a", "b")
        .agg(F.sum("count").alias("shared"))
    )
    for side in ("a", "b"):
        size_lookup = folder_sizes.select(
            F.col("folder").alias(side), F.col("size").alias(f"size_{side}")
        )
        overlaps_df = lookup_join(overlaps_df, size_lookup, [side])
    return overlaps_df.select(
        F.col("a").alias("folder_a"),
        F.col("b").alias("folder_b"),
        "shared",
        (F.col("size_a") - F.col("shared")).alias("only_a"),
        (F.col("size_b") - F.col("shared")).alias("only_b"),
    )


@job
def deduplicate_lines(
    spark: SparkSession, input_path: str, output_path: str
) -> JobResult:
    """Deduplicate and sort lines, writing each as a key with an empty value: `line TAB`."""
    distinct_df = materialize(distinct_lines(_read_non_null_lines(spark, input_path)))
    rows_written = write_key_values(
        sort_by_key(distinct_df, ["line"]), output_path, "line", F.lit("")
    )
    return JobResult(distinct_df, {"rows_written": rows_written})


@job
def deduplicate_deliveries(
    spark: SparkSession, input_path: str, output_path: str
) -> JobResult:
    """Append new lines to a table in monthly batches, deduplicating against all previous loads.

    The table is hash-bucketed by line, so each run scans it once and shuffles only the incoming
    data. The bucket count is the number of shuffle partitions in the first run.
    """
    layout = Buckets("line", get_shuffle_partitions(spark))
    table = VersionedTable(spark, output_path, SEEN_LINES_SCHEMA, layout=layout)
    first_month = F.min(month_start("arrived_at")).alias(MONTH_COLUMN)
    incoming_df = (
        _read_non_null_lines(spark, input_path).groupBy("line").agg(first_month)
    )
    new_lines_df = incoming_df.join(table.read(), "line", "left_anti")
    batches = iter_monthly_batches(new_lines_df, table)
    rows_appended = {
        label: table.append(batch_df, label) for label, batch_df in batches
    }
    table.compact(COMMITS_BEFORE_COMPACTION)
    return JobResult(table.read(), {"rows_appended": rows_appended})


@job
def summarise_history(
    spark: SparkSession, input_path: str, output_path: str, *, before: str | None = None
) -> JobResult:
    """Write a Bloom filter of the lines that arrived before a cutoff. No line text is stored."""
    history_df = _read_non_null_lines(spark, input_path)
    if before:
        history_df = history_df.where(
            F.col("arrived_at") < timestamp_ntz_literal(before)
        )
    return publish_table(build_bloom_filter(history_df, "line"), output_path)


@job
def screen_lines(
    spark: SparkSession,
    input_path: str,
    summary_path: str,
    output_path: str,
    *,
    since: str | None = None,
) -> JobResult:
    """Flag each distinct line that arrived at or after `since` as definitely new or `maybe_seen`.

    Lines are checked against the Bloom filter from `summarise_history`; the history is not read.
    """
    lines_df = _read_non_null_lines(spark, input_path)
    if since:
        lines_df = lines_df.where(F.col("arrived_at") >= timestamp_ntz_literal(since))
    bloom_filter_df = read_table(spark, summary_path, BLOOM_FILTER_SCHEMA)
    flagged_df = probe_bloom_filter(
        distinct_lines(lines_df), "line", bloom_filter_df, "maybe_seen"
    )
    return publish_table(flagged_df, output_path)


def _read_non_null_lines(spark: SparkSession, path: str) -> DataFrame:
    return read_line_source(spark, path, spread=False, exact_bytes=True).dropna(
        subset=["line"]
    )
