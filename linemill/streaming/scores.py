"""Running mean scores over a stream of score files."""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from linemill.functions.numbers import decimal_sum, integer_mean
from linemill.jobs.base import REJECTED_LINES_SCHEMA, JobResult, job
from linemill.operators.records import parse_scores
from linemill.sources.schemas import LINES_SCHEMA
from linemill.sources.versioned import VersionedTable
from linemill.streaming.runner import (
    FILES_PER_BATCH,
    StreamingJob,
    run_streaming_jobs,
    read_table_stream,
)

RUNNING_MEANS_SCHEMA = "name string, scores bigint, total bigint, average bigint"


@job
def stream_mean_scores(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    *,
    follow: bool = False,
    files_per_batch: int = FILES_PER_BATCH,
) -> JobResult:
    """Upsert each name's count, sum and integer mean into `averages`; quarantine invalid lines."""
    averages_table = VersionedTable(
        spark, f"{output_path}/averages", RUNNING_MEANS_SCHEMA, key=["name"]
    )
    quarantine_table = VersionedTable(
        spark, f"{output_path}/quarantine", REJECTED_LINES_SCHEMA
    )
    parsed = parse_scores(
        read_table_stream(spark, input_path, LINES_SCHEMA, files_per_batch)
    )
    means_df = (
        parsed.accepted()
        .groupBy("name")
        .agg(
            F.count("score").alias("scores"),
            decimal_sum("score").alias("total"),
            integer_mean("score").alias("average"),
        )
    )
    streaming_jobs = [
        StreamingJob(
            "averages", means_df, averages_table.upsert, compacts=[averages_table]
        ),
        StreamingJob("quarantine", parsed.rejected(), quarantine_table.append),
    ]
    run_streaming_jobs(streaming_jobs, output_path, follow)
    return JobResult(averages_table.read())
