"""Read raw text files as lines.

LF, CRLF and a lone CR are all line terminators. Directories are read recursively, skipping files
whose names start with `_` or `.`. A byte order mark (BOM) is stripped, and invalid UTF-8 bytes are
replaced with U+FFFD unless `exact_bytes` is set. Large files are split across multiple tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linemill.functions.paths import decode_uri

_LINE_PATTERN = r"(?!\z)[^\r\n]*(?:\r\n?|\n)?"
_SINGLE_BYTE_ENCODING = "ISO-8859-1"
_BYTE_ORDER_MARK_BYTES = 3
_COMPRESSED_FILE_PATTERN = r"\.(?:gz|bz2|deflate|lz4|snappy|zst)\z"


def read_lines(spark: SparkSession, path: str, exact_bytes: bool = False) -> DataFrame:
    """Read a file or directory as `(file_path, line, arrived_at)`, including blank lines.

    `arrived_at` is the file's modification time. No shuffle is needed. With `exact_bytes`,
    non-UTF-8 lines are left unchanged; they can then be compared and written, but not parsed.
    """
    line = F.col("value") if exact_bytes else F.make_valid_utf8("value")
    return spark.read.text(path, recursiveFileLookup=True).select(
        _file_path(), line.alias("line"), _arrived_at()
    )


def read_documents(
    spark: SparkSession, path: str, name_pattern: str = r"[^/]*\z"
) -> DataFrame:
    """Read `(doc, line)` rows, where `doc` is the first `name_pattern` match in the file path."""
    doc_name = F.regexp_extract("file_path", name_pattern, 0)
    return read_lines(spark, path).select(doc_name.alias("doc"), "line")


def read_key_values(spark: SparkSession, path: str) -> DataFrame:
    """Read lines as `(key, value)`, split on the first tab. `value` is null if there is no tab."""
    parts_df = spark.read.text(path).select(F.split("value", "\t", 2).alias("parts"))
    return parts_df.select(
        F.get("parts", 0).alias("key"), F.get("parts", 1).alias("value")
    )


def read_lines_with_offsets(
    spark: SparkSession, path: str, file_paths: Sequence[str] | None = None
) -> DataFrame:
    """Read lines like `read_lines`, as `(file_path, byte_offset, line, arrived_at)`.

    Spark's text source exposes the start offset of each file block, but not of each line. Offsets
    are therefore a running sum of line lengths per block, and a second scan finds each block's base
    offset. Files are split into blocks only at LF. If given, `file_paths` limits the files read.
    """
    block_keys = ["file_path", "_block"]
    records_df = spark.read.text(path, lineSep="\n", recursiveFileLookup=True).select(
        _file_path(),
        F.col("_metadata.file_block_start").alias("_block"),
        F.col("_metadata.file_size").alias("_file_size"),
        _arrived_at(),
        F.concat("value", F.lit("\n")).alias("_text"),
    )
    if file_paths is not None:
        records_df = records_df.where(F.col("file_path").isin(list(file_paths)))
    indexed_df = records_df.drop("_file_size").withColumn(
        "_record", F.monotonically_increasing_id()
    )
    lines_df = split_lines(indexed_df, "_text", block_keys, ["_record"])
    return lines_df.join(_compute_block_offsets(records_df), block_keys).select(
        "file_path",
        (F.col("_start") + F.col("byte_offset")).alias("byte_offset"),
        "line",
        "arrived_at",
    )


def split_lines(
    df: DataFrame, text: str, partition_by: Sequence[str], order_by: Sequence[str] = ()
) -> DataFrame:
    """Explode the `text` column into one `(byte_offset, line)` row per line.

    Offsets are cumulative UTF-8 byte counts within each `partition_by` group, sorted by `order_by`.
    """
    other_cols = [name for name in df.columns if name != text]
    raw_text = F.decode(F.col(text).cast("binary"), _SINGLE_BYTE_ENCODING)
    exploded = F.posexplode(F.regexp_extract_all(raw_text, F.lit(_LINE_PATTERN), 0))
    line_bytes = F.encode(F.rtrim("_piece", F.lit("\r\n")), _SINGLE_BYTE_ENCODING)
    lines_df = df.select(
        *other_cols, exploded.alias("_piece_no", "_piece")
    ).withColumns(
        {
            "_bytes": F.length("_piece"),
            "line": F.make_valid_utf8(line_bytes.cast("string")),
        }
    )
    window = Window.partitionBy(*partition_by).orderBy(*order_by, "_piece_no")
    end_offset = F.sum("_bytes").over(window.rowsBetween(Window.unboundedPreceding, 0))
    return lines_df.select(
        *other_cols, (end_offset - F.col("_bytes")).alias("byte_offset"), "line"
    )


def _compute_block_offsets(records_df: DataFrame) -> DataFrame:
    """Return `(file_path, _block, _start)`, the byte offset of the first line read per block."""
    blocks_df = records_df.groupBy("file_path", "_block", "_file_size").agg(
        F.sum(F.octet_length("_text")).alias("_bytes")
    )
    file_window = Window.partitionBy("file_path")
    # The text source strips the BOM, so detect it from the missing bytes: three, or two if the
    # file has no trailing LF and its last line was counted with one.
    missing_bytes = F.col("_file_size") - F.sum("_bytes").over(file_window)
    has_bom = (missing_bytes > 0) & ~F.col("file_path").rlike(_COMPRESSED_FILE_PATTERN)
    preceding_bytes = F.sum("_bytes").over(file_window.orderBy("_block")) - F.col(
        "_bytes"
    )
    start_offset = preceding_bytes + F.when(has_bom, _BYTE_ORDER_MARK_BYTES).otherwise(
        0
    )
    return blocks_df.select("file_path", "_block", start_offset.alias("_start"))


def _file_path() -> Column:
    return decode_uri("_metadata.file_path").alias("file_path")


def _arrived_at() -> Column:
    return (
        F.col("_metadata.file_modification_time")
        .cast("timestamp_ntz")
        .alias("arrived_at")
    )
