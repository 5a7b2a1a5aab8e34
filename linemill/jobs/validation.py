"""Validate the inputs of the parsing jobs before running them."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linemill.jobs.base import REJECTED_LINES_SCHEMA, JobResult, job, quarantine
from linemill.operators import records
from linemill.sources.inputs import read_line_source, read_table
from linemill.sources.schemas import LINE_LOCATION_COLUMNS


def find_rejected_lines(
    scores: DataFrame, integers: DataFrame, pairs: DataFrame
) -> DataFrame:
    """Return `(job, file_path, byte_offset, line, reason)` for every line a job would reject."""
    parsed_by_job = {
        "score_average": records.parse_scores(scores),
        "integer_sort": records.parse_integers(integers),
        "pair_text_sort": records.parse_last_pairs(pairs),
        "pair_report": records.parse_first_pairs(pairs),
    }
    rejected_dfs = (
        parsed.rejected().select(
            F.lit(job_name).alias("job"), *LINE_LOCATION_COLUMNS, "line", "reason"
        )
        for job_name, parsed in parsed_by_job.items()
    )
    return reduce(DataFrame.union, rejected_dfs)


@job
def validate_inputs(
    spark: SparkSession,
    scores_path: str,
    integers_path: str,
    pairs_path: str,
    output_path: str,
    *,
    strict: bool = False,
) -> JobResult:
    """Write the malformed lines of the score, integer and pair inputs to one quarantine table."""
    paths = (scores_path, integers_path, pairs_path)
    rejected_lines = find_rejected_lines(
        *(read_line_source(spark, path, located=True) for path in paths)
    )
    rows_written = quarantine(rejected_lines, output_path, strict)
    quarantined_lines = read_table(
        spark, output_path, f"job string, {REJECTED_LINES_SCHEMA}"
    )
    return JobResult(quarantined_lines, {"rows_written": rows_written})
