"""An inverted index that follows a stream of file rewrites and removals."""

from __future__ import annotations

from pyspark.sql import SparkSession

from linemill.jobs.base import JobResult, job
from linemill.jobs.index import StoredIndex
from linemill.sources.schemas import TEXT_UPDATES_SCHEMA
from linemill.streaming.runner import (
    FILES_PER_BATCH,
    StreamingJob,
    run_streaming_jobs,
    read_table_stream,
)


@job
def stream_index(
    spark: SparkSession,
    text_path: str,
    updates_path: str,
    output_path: str,
    *,
    follow: bool = False,
    files_per_batch: int = FILES_PER_BATCH,
) -> JobResult:
    """Apply updates to the `index` table and return the flattened index.

    Updates may arrive out of order. If the index does not exist, it is first built from
    `text_path`.
    """
    index = StoredIndex(spark, f"{output_path}/index")
    index.build_if_missing(text_path)
    updates_df = read_table_stream(
        spark, updates_path, TEXT_UPDATES_SCHEMA, files_per_batch
    )
    run_streaming_jobs(
        [StreamingJob("index", updates_df, index.apply, compacts=[index.files])],
        output_path,
        follow,
    )
    return JobResult(index.read())
