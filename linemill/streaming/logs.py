"""Deduplication and daily visitor counts over a stream of log lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linemill.jobs.base import JobResult, job
from linemill.jobs.visits import (
    DAY_PARTITIONING,
    VISIT_LEDGER_SCHEMA,
    VISIT_KEY,
    filter_new_visits,
    open_visit_ledger,
)
from linemill.operators.records import parse_visits
from linemill.sources.schemas import LINES_SCHEMA
from linemill.sources.versioned import VersionedTable
from linemill.streaming.runner import (
    FILES_PER_BATCH,
    StreamingJob,
    run_streaming_jobs,
    read_table_stream,
)

DAILY_METRIC_COLUMNS = ("visitors", "hits", "late_hits")
DAILY_METRICS_SCHEMA = "day date, visitors bigint, hits bigint, late_hits bigint"
VISITORS_SCHEMA = "day date, address string"


@job
def stream_distinct_lines(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    *,
    follow: bool = False,
    files_per_batch: int = FILES_PER_BATCH,
) -> JobResult:
    """Append the first occurrence of each non-null line to the `lines` table.

    `dropDuplicates` would shuffle every copy of a line to one task, whereas an aggregation combines
    them map-side first. A line is new if all its occurrences have the same batch timestamp. If two
    batches share a timestamp, an anti-join excludes the lines that the first one already wrote.
    """
    table = VersionedTable(
        spark, f"{output_path}/lines", "line string, first_seen timestamp"
    )
    first_seen = F.col("first_seen")

    def append_new_lines(batch_df: DataFrame, batch_id: str) -> None:
        batch_timestamp = F.timestamp_micros(
            F.lit(batch_df.select(F.unix_micros(first_seen)).first()[0])
        )
        table.append(
            batch_df.join(
                table.read().where(first_seen == batch_timestamp), "line", "left_anti"
            ),
            batch_id,
        )

    new_lines_df = (
        read_table_stream(spark, input_path, LINES_SCHEMA, files_per_batch)
        .select("line", F.current_timestamp().alias("now"))
        .dropna()
        .groupBy("line")
        .agg(F.min("now").alias("first_seen"), F.max("now").alias("last_seen"))
        .where(first_seen == F.col("last_seen"))
    )
    run_streaming_jobs(
        [StreamingJob("lines", new_lines_df, append_new_lines, compacts=[table])],
        output_path,
        follow,
    )
    return JobResult(table.read().select("line"))


@job
def stream_visitors(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    *,
    days_allowed: int = 2,
    follow: bool = False,
    files_per_batch: int = FILES_PER_BATCH,
) -> JobResult:
    """Maintain daily counts of distinct addresses, hits and late hits in the `days` table.

    A visit is late if it arrived more than `days_allowed` days after its event date, so lateness
    does not depend on processing order. Late visits are written to the `late` table and excluded
    from visitor counts. Redelivered lines are counted once. The query itself is stateless: each
    batch looks up the stored line positions and visitors for the days it affects.
    """
    daily_table = VersionedTable(
        spark, f"{output_path}/days", DAILY_METRICS_SCHEMA, key=["day"]
    )
    visitors_table = VersionedTable(
        spark, f"{output_path}/visitors", VISITORS_SCHEMA, layout=DAY_PARTITIONING
    )
    ledger = open_visit_ledger(spark, f"{output_path}/counted")
    late_visits_table = VersionedTable(
        spark, f"{output_path}/late", VISIT_LEDGER_SCHEMA
    )
    is_late = F.datediff(F.col("arrived_at").cast("date"), "day") > days_allowed

    def update_daily_metrics(batch_df: DataFrame, batch_id: str) -> None:
        ledger.append(filter_new_visits(batch_df, ledger), batch_id)
        visits_df = ledger.written_by(batch_id)
        late_visits_table.append(visits_df.where(is_late), batch_id)
        on_time_df = visits_df.where(~is_late).select(*VISIT_KEY).distinct()
        existing_visitors_df = visitors_table.read(only=visits_df)
        visitors_table.append(
            on_time_df.join(existing_visitors_df, list(VISIT_KEY), "left_anti"),
            batch_id,
        )
        hits_df = visits_df.select(
            "day", F.lit(0), (~is_late).cast("int"), is_late.cast("int")
        )
        new_visitors_df = visitors_table.written_by(batch_id).select(
            "day", F.lit(1), F.lit(0), F.lit(0)
        )
        increments_df = hits_df.union(new_visitors_df).withColumn(
            "changed", F.lit(True)
        )
        totals_df = (
            daily_table.read()
            .withColumn("changed", F.lit(False))
            .union(increments_df)
            .groupBy("day")
            .agg(
                F.max("changed").alias("changed"),
                *(F.sum(c).alias(c) for c in DAILY_METRIC_COLUMNS),
            )
        )
        daily_table.upsert(totals_df.where("changed"), batch_id)

    parsed_df = parse_visits(
        read_table_stream(spark, input_path, LINES_SCHEMA, files_per_batch)
    ).accepted()
    streaming_job = StreamingJob(
        "days",
        parsed_df,
        update_daily_metrics,
        compacts=[daily_table, visitors_table, ledger],
    )
    run_streaming_jobs([streaming_job], output_path, follow)
    return JobResult(daily_table.read())
