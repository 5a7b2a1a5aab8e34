"""Shared job utilities: the result type, path validation and quarantining of invalid records."""

from __future__ import annotations

import functools
import inspect
import os
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field
from itertools import combinations
from typing import Any, ParamSpec

from pyspark.sql import Column, DataFrame, SparkSession

from linemill.errors import BadInputError, OutputConflictError
from linemill.operators.records import ParsedLines
from linemill.sources.filesystem import overlap
from linemill.sources.inputs import read_line_source
from linemill.sources.outputs import write_table
from linemill.sources.schemas import LINE_LOCATION_COLUMNS
from linemill.sources.text import read_lines_with_offsets

P = ParamSpec("P")

REJECTED_LINES_SCHEMA = (
    "file_path string, byte_offset bigint, line string, reason string"
)

_MAX_LISTED_FILES = 10_000


@dataclass(frozen=True)
class JobResult:
    """A job's output rows and run metrics."""

    rows: DataFrame
    report: dict[str, Any] = field(default_factory=dict)


def job(function: Callable[P, JobResult]) -> Callable[P, JobResult]:
    """Mark a function as a job entry point and validate its `*_path` arguments before it runs.

    Paths must not overlap, so a job can never overwrite its own input. `quarantine_path` defaults
    to `<output_path>_quarantine`, and `recovery_path` defaults to
    `<output_path>_recovery`.
    """
    signature = inspect.signature(function)

    @functools.wraps(function)
    def wrapper(*args: P.args, **kwargs: P.kwargs) -> JobResult:
        bound = signature.bind(*args, **kwargs)
        bound.apply_defaults()
        arguments = bound.arguments
        paths = {
            name: os.fspath(value)
            for name, value in arguments.items()
            if name.endswith("_path") and value is not None
        }
        for kind in ("quarantine", "recovery"):
            if f"{kind}_path" in arguments:
                paths.setdefault(
                    f"{kind}_path", f"{paths['output_path'].rstrip('/')}_{kind}"
                )
        _require_disjoint_paths(arguments["spark"], paths)
        arguments.update(paths)
        return function(*bound.args, **bound.kwargs)

    return wrapper


def publish_table(df: DataFrame, path: str, **report: Any) -> JobResult:
    """Write a job's output as a table and return a `JobResult` that reads from that table."""
    rows_written = write_table(df, path)
    stored_df = df.sparkSession.read.schema(df.schema).parquet(path)
    return JobResult(stored_df, {**report, "rows_written": rows_written})


def quarantine(rejected_df: DataFrame, path: str, strict: bool = False) -> int:
    """Write rejected rows to a quarantine table and return the row count.

    In strict mode, any rejected row raises `BadInputError` after being written for inspection.
    """
    rejected_count = write_table(rejected_df, path)
    if strict and rejected_count:
        raise BadInputError(
            f"{rejected_count} bad records in the input; they are listed in {path}"
        )
    return rejected_count


def read_records(
    spark: SparkSession,
    input_path: str,
    parse: Callable[[DataFrame], ParsedLines],
    quarantine_path: str,
    strict: bool = False,
    *,
    keep_place: bool = False,
    group_by: Sequence[str] = (),
    aggregates: Sequence[Column] = (),
) -> tuple[DataFrame, dict[str, int]]:
    """Parse the input and quarantine invalid lines.

    Return the valid records or their aggregates (see `ParsedLines.sift`), and the line counts.
    """
    lines_df = read_line_source(spark, input_path, located=keep_place)
    records_df, rejected_df, counts = parse(lines_df).sift(
        LINE_LOCATION_COLUMNS if keep_place else (), group_by, aggregates
    )
    if "byte_offset" not in lines_df.columns:
        # Computing offsets in raw text requires a shuffle, so only re-read files with bad lines.
        bad_files = (
            rejected_df.select("file_path").distinct().take(_MAX_LISTED_FILES + 1)
        )
        file_paths = (
            [row.file_path for row in bad_files]
            if len(bad_files) <= _MAX_LISTED_FILES
            else None
        )
        rejected_df = parse(
            read_lines_with_offsets(spark, input_path, file_paths)
        ).rejected()
    quarantine(
        rejected_df.select(*LINE_LOCATION_COLUMNS, "line", "reason"),
        quarantine_path,
        strict,
    )
    return records_df, counts


def _require_disjoint_paths(spark: SparkSession, paths: dict[str, str]) -> None:
    for (name, path), (other_name, other_path) in combinations(paths.items(), 2):
        if overlap(spark, path, other_path):
            raise OutputConflictError(
                f"{name} ({path}) and {other_name} ({other_path}) overlap"
            )
