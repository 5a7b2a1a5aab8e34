"""Jobs that ingest text files, derive document names, sort lines and apply file updates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from linemill.functions.paths import base_name
from linemill.jobs.base import JobResult, job, publish_table
from linemill.operators.ordering import add_global_position
from linemill.sources import schemas
from linemill.sources.inputs import is_parquet, read_line_source, read_table
from linemill.sources.outputs import write_table
from linemill.sources.revised import open_text_table
from linemill.sources.text import read_lines_with_offsets, split_lines

INGESTED_LINES_SCHEMA = f"update_id bigint, doc string, {schemas.LINES_SCHEMA}"


def documents(lines: DataFrame) -> DataFrame:
    """Add `doc`, the file's base name. Files with the same base name count as one document."""
    return lines.withColumn("doc", base_name("file_path"))


def explode_update_lines(updates: DataFrame) -> DataFrame:
    """Deduplicate updates by `update_id` and split each body into lines with byte offsets."""
    unique_updates = updates.where(F.col("body").isNotNull()).dropDuplicates(
        ["update_id"]
    )
    return split_lines(unique_updates, "body", ["update_id"])


@job
def ingest_text(spark: SparkSession, input_path: str, output_path: str) -> JobResult:
    """Convert raw text to a line table with document names and byte offsets.

    The input is a directory of text files or a Parquet table of whole-file updates. Downstream jobs
    read the resulting table faster than raw text. `update_id` is null for text file input.
    """
    if is_parquet(spark, input_path):
        lines = explode_update_lines(
            read_table(spark, input_path, schemas.TEXT_UPDATES_SCHEMA)
        )
    else:
        lines = read_lines_with_offsets(spark, input_path)
    return publish_table(
        documents(lines).to(StructType.fromDDL(INGESTED_LINES_SCHEMA)), output_path
    )


@job
def update_text(
    spark: SparkSession,
    text_path: str,
    updates_path: str,
    output_path: str,
    run_id: str,
) -> JobResult:
    """Apply file inserts, updates and deletes to a text table that any text job can read.

    A missing table is initialised from `text_path`. Updates may be duplicated or arrive out of
    order across runs. Returns the current lines, each with its source `update_id`, if any.
    """
    text_table = open_text_table(spark, output_path)
    if not text_table.rows.exists():
        text_table.rows.replace(
            read_line_source(spark, text_path, located=True, spread=False)
        )
    updates = read_table(spark, updates_path, schemas.TEXT_UPDATES_SCHEMA)
    rows_written = text_table.apply(
        updates, run_id, lambda files: split_lines(files, "body", ["file_path"])
    )
    return JobResult(text_table.read(), {"rows_written": rows_written})


@job
def sort_text_lines(
    spark: SparkSession, input_path: str, output_path: str
) -> JobResult:
    """Write all lines as a `(position, line)` table in UTF-8 byte order, keeping duplicates."""
    lines = read_line_source(spark, input_path, located=True, spread=False).drop(
        "arrived_at"
    )
    numbered_lines = add_global_position(
        lines, ["line"], spread_by=schemas.LINE_LOCATION_COLUMNS
    ).select("position", "line")
    return JobResult(
        numbered_lines, {"rows_written": write_table(numbered_lines, output_path)}
    )
