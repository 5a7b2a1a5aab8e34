"""Streaming word and identifier counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linemill.jobs.base import JobResult, job
from linemill.jobs.code import COUNT_FAMILY, COUNT_QUALIFIER, COUNT_TABLE
from linemill.operators.cells import scan_cells, to_cells
from linemill.operators.tokens import identifier_count, tokenize
from linemill.sources.schemas import LINES_SCHEMA
from linemill.sources.versioned import VersionedTable, open_cell_table
from linemill.streaming.runner import (
    FILES_PER_BATCH,
    StreamingJob,
    run_streaming_jobs,
    read_table_stream,
)

RUNNING_COUNTS_SCHEMA = "word string, count bigint, last_seen timestamp_ntz"


@job
def stream_word_counts(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    *,
    follow: bool = False,
    files_per_batch: int = FILES_PER_BATCH,
) -> JobResult:
    """Upsert each word's running count and latest arrival time into the `counts` table."""
    table = VersionedTable(
        spark, f"{output_path}/counts", RUNNING_COUNTS_SCHEMA, key=["word"]
    )
    counts_df = (
        tokenize(read_table_stream(spark, input_path, LINES_SCHEMA, files_per_batch))
        .groupBy("word")
        .agg(F.count("*").alias("count"), F.max("arrived_at").alias("last_seen"))
    )
    run_streaming_jobs(
        [StreamingJob("counts", counts_df, table.upsert, compacts=[table])],
        output_path,
        follow,
    )
    return JobResult(table.read())


@job
def stream_identifier_counts(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    *,
    follow: bool = False,
    files_per_batch: int = FILES_PER_BATCH,
) -> JobResult:
    """Append a cell version for each identifier count a batch updates; return the latest cells."""
    table = open_cell_table(spark, f"{output_path}/{COUNT_TABLE}")

    def append_cell_versions(batch_df: DataFrame, batch_id: str) -> None:
        cells_df = to_cells(
            batch_df, "word", "count", COUNT_FAMILY, COUNT_QUALIFIER, int(batch_id) + 1
        )
        table.append(cells_df, batch_id)

    counts_df = identifier_count(
        read_table_stream(spark, input_path, LINES_SCHEMA, files_per_batch)
    )
    run_streaming_jobs(
        [StreamingJob("counts", counts_df, append_cell_versions)], output_path, follow
    )
    return JobResult(scan_cells(table.read()))
