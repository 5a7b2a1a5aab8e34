"""Incremental computation of the mean student age from a stream of cell edits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linemill.functions.numbers import integer_divide
from linemill.jobs.base import JobResult, job
from linemill.jobs.cells import DELETE, PUT, split_valid_and_invalid_edits
from linemill.jobs.students import (
    INFO_FAMILY,
    MEAN_AGE_TABLE,
    is_name_or_age,
    build_mean_age_cell,
    pivot_student_cells,
)
from linemill.operators.cells import drop_incomplete_rows, scan_cells
from linemill.plans.limits import get_shuffle_partitions
from linemill.plans.materialize import materialize
from linemill.sources.inputs import read_cell_source
from linemill.sources.layouts import Buckets
from linemill.sources.schemas import CELL_EDITS_SCHEMA
from linemill.sources.versioned import VersionedTable, open_cell_table
from linemill.streaming.runner import (
    FILES_PER_BATCH,
    StreamingJob,
    run_streaming_jobs,
    read_table_stream,
)


class MeanAgeTracker:
    """Persistent state for the running mean age.

    A delete is a tombstone for all versions up to and including its own. A cell's current value is
    therefore its highest-version put if that is newer than its highest-version delete, and absent
    otherwise. Only these two maxima are stored per cell, so out-of-order and duplicate edits do not
    affect the result. State is bucketed by row key. Each batch reads and recomputes only the
    affected rows, then applies the delta to the totals.
    """

    _KEY = ("row_key", "qualifier")
    _CELLS = (
        "row_key string, qualifier string, version bigint, edit_id bigint, value string, "
        "deleted_through bigint"
    )
    _TOTALS = "students bigint, age_sum bigint"

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        layout = Buckets("row_key", get_shuffle_partitions(spark))
        self._cells = VersionedTable(
            spark, f"{path}/cells", self._CELLS, self._KEY, layout
        )
        self._totals = VersionedTable(spark, f"{path}/totals", self._TOTALS)
        self._published = open_cell_table(spark, f"{path}/{MEAN_AGE_TABLE}")
        self._rejects = VersionedTable(
            spark,
            f"{path}/quarantine",
            f"{CELL_EDITS_SCHEMA}, reason string",
            key=["edit_id"],
        )
        self.upserted_tables = [self._cells, self._rejects]

    def start_from(self, cells_path: str) -> None:
        """Initialize the state from the cell table at `cells_path`, unless it already exists."""
        if not self._cells.exists():
            cells_df = read_cell_source(self._spark, cells_path, INFO_FAMILY).where(
                is_name_or_age()
            )
            self._cells.replace(scan_cells(cells_df))
        if not self._totals.exists():
            self._totals.replace(
                self._add_up(self._contributions(self._cells.read(), 1))
            )

    def apply(self, edits_df: DataFrame, batch_id: str) -> None:
        """Apply one batch of edits and publish the updated mean."""
        valid_df, invalid_df = split_valid_and_invalid_edits(edits_df)
        self._rejects.upsert(invalid_df, batch_id)
        name_age_edits_df = valid_df.where(is_name_or_age())
        previous_state_df = materialize(
            self._cells.read(before=batch_id, only=name_age_edits_df)
        )
        self._cells.upsert(self._merge(previous_state_df, name_age_edits_df), batch_id)
        deltas_df = self._contributions(previous_state_df, -1).union(
            self._contributions(self._cells.written_by(batch_id), 1)
        )
        self._totals.replace(
            self._add_up(self._totals.read().union(deltas_df)), batch_id
        )
        self._published.replace(
            build_mean_age_cell(self.mean(), version=int(batch_id) + 1), batch_id
        )

    def mean(self) -> DataFrame:
        """Return one `(students, age_sum, average)` row, or no rows if there are no students."""
        totals_df = self._totals.read().where(F.col("students") > 0)
        return totals_df.withColumn("average", integer_divide("age_sum", "students"))

    def _merge(self, state_df: DataFrame, edits_df: DataFrame) -> DataFrame:
        """Merge edits into the state. Initial cells have no `edit_id`, so puts win version ties."""
        op = F.col("op")
        put_struct = F.struct("version", "edit_id", "value")
        existing_df = state_df.select(
            *self._KEY, put_struct.alias("put"), "deleted_through"
        )
        incoming_df = edits_df.select(
            *self._KEY,
            F.when(op == PUT, put_struct),
            F.when(op == DELETE, F.col("version")),
        )
        return (
            existing_df.union(incoming_df)
            .groupBy(*self._KEY)
            .agg(
                F.max("put").alias("put"),
                F.max("deleted_through").alias("deleted_through"),
            )
            .select(*self._KEY, "put.*", "deleted_through")
        )

    @staticmethod
    def _contributions(state_df: DataFrame, sign: int) -> DataFrame:
        is_deleted = (F.col("version") <= F.col("deleted_through")).eqNullSafe(True)
        students_df = drop_incomplete_rows(
            pivot_student_cells(state_df.where(~is_deleted)), ["name", "age"]
        )
        age = F.col("age").cast("bigint")
        return students_df.select(
            F.lit(sign).alias("students"), (sign * age).alias("age_sum")
        )

    @staticmethod
    def _add_up(df: DataFrame) -> DataFrame:
        return df.agg(
            *(F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in df.columns)
        )


@job
def stream_mean_age(
    spark: SparkSession,
    cells_path: str,
    edits_path: str,
    output_path: str,
    *,
    follow: bool = False,
    files_per_batch: int = FILES_PER_BATCH,
) -> JobResult:
    """Publish the students' mean age after each batch of edits; invalid edits are quarantined."""
    tracker = MeanAgeTracker(spark, output_path)
    tracker.start_from(cells_path)
    edits_df = read_table_stream(spark, edits_path, CELL_EDITS_SCHEMA, files_per_batch)
    streaming_job = StreamingJob(
        "mean_age", edits_df, tracker.apply, compacts=tracker.upserted_tables
    )
    run_streaming_jobs([streaming_job], output_path, follow)
    return JobResult(tracker.mean())
