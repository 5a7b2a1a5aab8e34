"""Read job and query inputs from any supported storage format."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linemill.sources import schemas
from linemill.sources.filesystem import exists, size_in_bytes
from linemill.sources.revised import is_file_revision_table, open_text_table
from linemill.sources.text import read_lines, read_lines_with_offsets
from linemill.sources.versioned import open_cell_table

_MIN_BYTES_PER_TASK = 128 * 1024


def table_path(data_dir: str, table_name: str) -> str:
    """Return the path of a table in a data directory."""
    return f"{str(data_dir).rstrip('/')}/{table_name}.parquet"


def load_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Load one of the tables in `schemas.TABLE_SCHEMAS` from a data directory."""
    return read_table(
        spark, table_path(data_dir, table_name), schemas.TABLE_SCHEMAS[table_name]
    )


def load_lines(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Load a line table from a data directory, partitioned for parallel tokenizing or parsing."""
    return read_line_source(spark, table_path(data_dir, table_name))


def read_table(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a Parquet file or directory with an explicit schema."""
    return spark.read.schema(schema).parquet(path)


def is_parquet(spark: SparkSession, path: str) -> bool:
    """Return whether `path`, or the first data file under it, has a `.parquet` extension."""
    if path.rstrip("/").endswith(".parquet"):
        return True
    files_df = spark.read.load(path, "binaryFile", recursiveFileLookup=True).select(
        "path"
    )
    return any(row.path.endswith(".parquet") for row in files_df.take(1))


def read_line_source(
    spark: SparkSession,
    path: str,
    *,
    located: bool = False,
    spread: bool = True,
    exact_bytes: bool = False,
) -> DataFrame:
    """Read lines from a Parquet line table, a `RevisedFiles`, or a text file or directory.

    The result always has `file_path`, `line` and `arrived_at`. Set `located` to also guarantee
    `byte_offset`, which costs a shuffle for raw text. With `spread`, an input with too few splits
    to use most cores is repartitioned first, which pays off if its lines are tokenized or parsed.
    `exact_bytes` is passed through to `read_lines`.
    """
    if is_file_revision_table(spark, path):
        return open_text_table(spark, path).read().drop("update_id")
    if is_parquet(spark, path):
        lines_df = read_table(spark, path, schemas.LINES_SCHEMA)
    elif located:
        return read_lines_with_offsets(spark, path)
    else:
        lines_df = read_lines(spark, path, exact_bytes)
    return repartition_small_scan(lines_df, path) if spread else lines_df


def read_cell_source(
    spark: SparkSession, path: str, family: str | None = None
) -> DataFrame:
    """Read cells from a versioned table, plain Parquet, or a catalog table named `path`.

    If `family` is given, filter to that column family; versioned tables use partition pruning.
    """
    table = open_cell_table(spark, path)
    if table.exists():
        family_df = spark.range(0, 1, numPartitions=1).select(
            F.lit(family).alias("family")
        )
        return table.read(only=None if family is None else family_df)
    if (
        path.isidentifier()
        and not exists(spark, path)
        and spark.catalog.tableExists(path)
    ):
        cells_df = spark.table(path)
    else:
        cells_df = read_table(spark, path, schemas.CELLS_SCHEMA)
    return cells_df if family is None else cells_df.where(F.col("family") == family)


def repartition_small_scan(df: DataFrame, path: str) -> DataFrame:
    """Repartition `df`, a scan of `path`, if it has so few splits that most cores would be idle."""
    spark = df.sparkSession
    num_splits = df.rdd.getNumPartitions()
    num_cores = spark.sparkContext.defaultParallelism
    if num_cores <= 2 * num_splits:
        return df
    num_partitions = min(num_cores, size_in_bytes(spark, path) // _MIN_BYTES_PER_TASK)
    return df.repartition(num_partitions) if num_partitions > 2 * num_splits else df
