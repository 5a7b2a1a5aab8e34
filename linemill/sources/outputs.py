"""Write results as unquoted text or as Parquet.

Row order is preserved: the part files of a sorted DataFrame are sorted when read in name order. An
output is complete once it has Spark's `_SUCCESS` marker, which an interrupted run never writes.
Each writer returns the number of rows written.

`mode` is Spark's save mode, `overwrite` or `errorifexists`. A directory is overwritten only if it
contains nothing but files from a previous Spark write.
"""

from __future__ import annotations

import re
from collections.abc import Callable

from pyspark.sql import DataFrame, DataFrameWriter, Observation, SparkSession
from pyspark.sql import functions as F

from linemill.errors import OutputConflictError
from linemill.functions.columns import ColumnOrName, to_column
from linemill.functions.text import format_key_value_line
from linemill.sources.filesystem import list_child_names, exists, is_file

OVERWRITE = "overwrite"
ERROR_IF_EXISTS = "errorifexists"

_BYTE_ORDER_MARK = "\ufeff"
_IDS_PER_PARTITION = 2**33
_SPARK_OUTPUT_PATTERN = re.compile(r"\.?(part-.*|_SUCCESS(\.crc)?|_temporary)")


def write_lines(
    df: DataFrame, path: str, line: ColumnOrName = "line", mode: str = OVERWRITE
) -> int:
    """Write one column as lines of text.

    Readers strip a leading U+FEFF from a file as a byte order mark (BOM). If a file's first line
    starts with that character, an extra BOM is prepended to preserve it.
    """
    lines_df = df.select(
        to_column(line).alias("line"), F.monotonically_increasing_id().alias("id")
    )
    is_first_line = F.col("id") % _IDS_PER_PARTITION == 0
    bom = F.when(
        is_first_line & F.col("line").startswith(_BYTE_ORDER_MARK), _BYTE_ORDER_MARK
    )
    return _write(lines_df.select(F.concat_ws("", bom, "line")), path, "text", mode)


def write_key_values(
    df: DataFrame,
    path: str,
    key: ColumnOrName,
    value: ColumnOrName,
    mode: str = OVERWRITE,
) -> int:
    """Write `key TAB value` lines. An empty value keeps the tab; a null value omits it."""
    return write_lines(df, path, format_key_value_line(key, value), mode)


def write_table(df: DataFrame, path: str, mode: str = OVERWRITE) -> int:
    """Write a Parquet table."""
    return _write(df, path, "parquet", mode)


def check_writable(spark: SparkSession, path: str, mode: str = OVERWRITE) -> None:
    """Raise `OutputConflictError` if `path` exists, unless overwriting a previous Spark output."""
    if mode not in (OVERWRITE, ERROR_IF_EXISTS):
        raise ValueError(
            f"mode must be {OVERWRITE!r} or {ERROR_IF_EXISTS!r}, not {mode!r}"
        )
    if not exists(spark, path):
        return
    if mode == ERROR_IF_EXISTS:
        raise OutputConflictError(f"output path {path} already exists")
    if is_file(spark, path) or not all(
        map(_SPARK_OUTPUT_PATTERN.fullmatch, list_child_names(spark, path))
    ):
        raise OutputConflictError(
            f"{path} holds something other than an earlier output"
        )


def run_writer(df: DataFrame, save_fn: Callable[[DataFrameWriter], None]) -> int:
    """Call `save_fn` to configure and run a writer for `df`, and return the row count."""
    observation = Observation()
    writer = df.observe(observation, F.count("*").alias("rows")).write
    # Completeness checks rely on `_SUCCESS`, so enable it even if the cluster disables it.
    save_fn(writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", True))
    return observation.get["rows"]


def _write(df: DataFrame, path: str, file_format: str, mode: str) -> int:
    check_writable(df.sparkSession, path, mode)
    return run_writer(df, lambda writer: writer.save(path, file_format, mode))
