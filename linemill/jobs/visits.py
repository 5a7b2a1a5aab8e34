"""Jobs over visit logs, where each `date address` line is one visit by that address on that day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linemill.functions.dates import month_start
from linemill.jobs.base import REJECTED_LINES_SCHEMA, JobResult, job
from linemill.jobs.deliveries import (
    COMMITS_BEFORE_COMPACTION,
    MONTH_COLUMN,
    iter_monthly_batches,
)
from linemill.operators.records import parse_visits
from linemill.sources.inputs import read_line_source, read_table
from linemill.sources.layouts import Folders
from linemill.sources.outputs import write_table
from linemill.sources.schemas import LINE_LOCATION_COLUMNS
from linemill.sources.versioned import APPEND, VersionedTable

VISIT_KEY = ("day", "address")
VISITS_SCHEMA = "day date, address string, hits bigint, first_arrived timestamp_ntz"
VISIT_LEDGER_SCHEMA = "file_path string, byte_offset bigint, arrived_at timestamp_ntz, day date, address string"
DAILY_SKETCHES_SCHEMA = "day date, sketch binary"

DAY_PARTITIONING = Folders("day")

DAYS_PER_WEEK = 7

# 2^14 HyperLogLog registers: at most 16 KB per day, with a standard error of 0.8%.
SKETCH_PRECISION = 14


def count_visitors_by_day(visits: DataFrame) -> DataFrame:
    """Return exact `(day, visitors, new_visitors, week_visitors)` counts for each day with a visit.

    `week_visitors` covers a trailing 7-day window that includes the day. A visit counts only in
    windows that do not contain the address's previous visit, so plain sums give distinct counts.
    """
    gap, days_ahead = F.col("gap"), F.col("ahead")
    return (
        _compute_visit_gaps(visits)
        .withColumn("ahead", F.explode(F.lit(list(range(DAYS_PER_WEEK)))))
        .groupBy(F.date_add("day", days_ahead).alias("day"))
        .agg(
            F.count_if(days_ahead == 0).alias("visitors"),
            F.count_if((days_ahead == 0) & gap.isNull()).alias("new_visitors"),
            F.count_if(gap.isNull() | (gap + days_ahead >= DAYS_PER_WEEK)).alias(
                "week_visitors"
            ),
        )
        .where(F.col("visitors") > 0)
    )


def find_visit_streaks(visits: DataFrame) -> DataFrame:
    """Return `(address, first_day, last_day, days, days_away)` per streak of consecutive days."""
    running_window = (
        Window.partitionBy("address")
        .orderBy("day")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    starts_new_streak = F.col("gap") > 1
    return (
        _compute_visit_gaps(visits)
        .withColumn("streak", F.count_if(starts_new_streak).over(running_window))
        .groupBy("address", "streak")
        .agg(
            F.min("day").alias("first_day"),
            F.max("day").alias("last_day"),
            F.count("*").cast("int").alias("days"),
            F.max(F.when(starts_new_streak, F.col("gap") - 1)).alias("days_away"),
        )
        .drop("streak")
    )


def estimate_visitors(sketches: DataFrame) -> DataFrame:
    """Merge daily HLL sketches to estimate `(period, visitors)` per day, per month and `all`."""
    day = F.col("day").cast("string")
    periods = F.explode(F.array(day, F.substring(day, 1, 7), F.lit("all"))).alias(
        "period"
    )
    visitors = F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("visitors")
    return sketches.select(periods, "sketch").groupBy("period").agg(visitors)


def open_visit_ledger(spark: SparkSession, path: str) -> VersionedTable:
    """Open the ledger of loaded visits, which is used to deduplicate redelivered lines."""
    return VersionedTable(spark, path, VISIT_LEDGER_SCHEMA, layout=DAY_PARTITIONING)


def filter_new_visits(visits: DataFrame, ledger: VersionedTable) -> DataFrame:
    """Deduplicate visits and drop those whose file, offset and day are already in the ledger.

    Only the ledger partitions for the incoming days are read.
    """
    deduplicated = visits.groupBy(*LINE_LOCATION_COLUMNS, *VISIT_KEY).agg(
        F.min("arrived_at").alias("arrived_at")
    )
    return deduplicated.join(
        ledger.read(only=visits), [*LINE_LOCATION_COLUMNS, "day"], "left_anti"
    )


@job
def sketch_visitors(
    spark: SparkSession, input_path: str, output_path: str
) -> JobResult:
    """Write a mergeable HLL sketch of each day's addresses and return visitor estimates."""
    visits = parse_visits(read_line_source(spark, input_path)).accepted()
    sketch = F.hll_sketch_agg("address", SKETCH_PRECISION).alias("sketch")
    rows_written = write_table(visits.groupBy("day").agg(sketch), output_path)
    estimates = estimate_visitors(read_table(spark, output_path, DAILY_SKETCHES_SCHEMA))
    return JobResult(estimates, {"rows_written": rows_written})


@job
def load_visits(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    *,
    quarantine_path: str | None = None,
) -> JobResult:
    """Load logs, batched by arrival month, into a table with one row per day and address.

    Late-arriving lines are merged into the day of the visit. Lines are deduplicated by file and
    offset, so each counts once regardless of when or how often it is delivered. Each batch is
    appended to the `loaded` ledger and aggregated from there, so a restart completes an interrupted
    batch.
    """
    table = VersionedTable(
        spark, output_path, VISITS_SCHEMA, VISIT_KEY, DAY_PARTITIONING
    )
    ledger = open_visit_ledger(spark, f"{output_path}/loaded")
    quarantine_table = VersionedTable(
        spark, quarantine_path, REJECTED_LINES_SCHEMA, LINE_LOCATION_COLUMNS
    )
    parsed = parse_visits(read_line_source(spark, input_path, located=True))
    rejected_count = quarantine_table.upsert(
        parsed.rejected().drop("arrived_at").distinct()
    )

    def upsert_batch(label: str) -> int:
        visits = ledger.written_by(label)
        new_hits = visits.select(*VISIT_KEY, F.lit(1), "arrived_at")
        grouped = table.read(only=visits).union(new_hits).groupBy(*VISIT_KEY)
        merged = grouped.agg(F.sum("hits"), F.min("first_arrived")).toDF(
            *table.schema.names
        )
        return table.upsert(
            merged.join(visits.select(*VISIT_KEY).distinct(), [*VISIT_KEY]), label
        )

    recovery_labels = [
        commit.label for commit in ledger.log.live()[-1:] if commit.kind == APPEND
    ]
    rows_upserted = {
        label: upsert_batch(label) for label in recovery_labels if not table.has(label)
    }
    new_visits = filter_new_visits(parsed.accepted(), ledger).withColumn(
        MONTH_COLUMN, month_start("arrived_at")
    )
    for label, batch in iter_monthly_batches(new_visits, ledger):
        ledger.append(batch, label)
        rows_upserted[label] = upsert_batch(label)
    for output_table in (table, ledger, quarantine_table):
        output_table.compact(COMMITS_BEFORE_COMPACTION)
    return JobResult(
        table.read(), {"bad_lines": rejected_count, "rows_upserted": rows_upserted}
    )


def _compute_visit_gaps(visits: DataFrame) -> DataFrame:
    """Return each address's distinct visit days, with the `gap` in days since the previous one.

    Deduplicating before the window limits skew: even the busiest address has one row per day.
    """
    previous_day = F.lag("day").over(Window.partitionBy("address").orderBy("day"))
    return (
        visits.select(*VISIT_KEY)
        .distinct()
        .withColumn("gap", F.datediff("day", previous_day))
    )
