"""Start and await streaming queries that write their micro-batches to versioned tables."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from linemill.sources.filesystem import is_file
from linemill.sources.revised import RevisedFiles
from linemill.sources.versioned import VersionedTable

FILES_PER_BATCH = 10_000

_COMMITS_BEFORE_COMPACTION = 200
_POLL_SECONDS = 1


@dataclass(frozen=True)
class StreamingJob:
    """A streaming DataFrame and its micro-batch handler.

    `handle` receives the batch DataFrame and the batch ID as a string. Spark replays an incomplete
    batch with the same rows and ID, so using the ID as the commit label gives exactly-once writes.
    The tables in `compacts` are compacted periodically.
    """

    name: str
    stream: DataFrame
    handle: Callable[[DataFrame, str], object]
    compacts: Sequence[VersionedTable | RevisedFiles] = ()


def read_table_stream(
    spark: SparkSession, path: str, schema: str, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Read a Parquet directory or file as a stream with the given schema."""
    if is_file(spark, path):
        # The file source accepts only directories and globs, so turn the file name into a glob.
        parent_dir, separator, file_name = path.rpartition("/")
        path = f"{parent_dir}{separator}{{{file_name}}}"
    reader = spark.readStream.schema(schema).option(
        "maxFilesPerTrigger", files_per_batch
    )
    return reader.parquet(path)


def run_streaming_jobs(
    jobs: Sequence[StreamingJob], output_path: str, follow: bool = False
) -> None:
    """Run jobs concurrently until all available input is processed or, with `follow`, stopped.

    If one job fails, the others are stopped and its error is raised.
    """
    queries: list[StreamingQuery] = []
    try:
        for job in jobs:
            queries.append(_start(job, f"{output_path}/checkpoints/{job.name}", follow))
        active_queries = queries
        while active_queries:
            active_queries = [
                query
                for query in active_queries
                if not query.awaitTermination(_POLL_SECONDS)
            ]
    finally:
        for query in queries:
            query.stop()


def _start(job: StreamingJob, checkpoint_path: str, follow: bool) -> StreamingQuery:
    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Materialize the batch even if the handler has nothing left to write, because evaluating
        # it is what updates the state store.
        batch_df.persist()
        try:
            if batch_df.count():
                job.handle(batch_df, str(batch_id))
        finally:
            batch_df.unpersist()
        for table in job.compacts:
            table.compact(_COMMITS_BEFORE_COMPACTION)

    writer = job.stream.writeStream.outputMode("update").foreachBatch(process_batch)
    if not follow:
        writer = writer.trigger(availableNow=True)
    return writer.option("checkpointLocation", checkpoint_path).start()
