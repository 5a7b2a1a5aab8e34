"""Table storage layouts that let a batch skip irrelevant data through partitioning or bucketing."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from linemill.operators.skew import lookup_join
from linemill.plans.materialize import materialize_with_stats
from linemill.sources.outputs import ERROR_IF_EXISTS, write_table, run_writer

RowFilter = Callable[[DataFrame], DataFrame]

_PARTITION_COL = "part"

# Key sets up to this size become an IN filter, which lets Spark prune buckets and row groups.
_LISTED_BYTES = 16 * 1024


@dataclass(frozen=True)
class Plain:
    """Parquet files with no partitioning or bucketing."""

    def write(self, df: DataFrame, path: str) -> int:
        """Write `df` to a new directory and return the row count."""
        return write_table(df, path, ERROR_IF_EXISTS)

    def scan(
        self, spark: SparkSession, schema: StructType, paths: Sequence[str]
    ) -> DataFrame:
        """Read sibling directories created by `write`."""
        return spark.read.schema(schema).parquet(*paths)


@dataclass(frozen=True)
class Folders:
    """Parquet files partitioned by a low-cardinality column, such as a day or a column family.

    Without `order`, rows are rebalanced by partition value first to limit the number of files. With
    it, each task sorts and writes its own rows without a shuffle; `-name` sorts descending.
    """

    column: str
    order: Sequence[str] = ()

    def write(self, df: DataFrame, path: str) -> int:
        """Write `df` to a new directory and return the row count."""
        df = df.withColumn(_PARTITION_COL, self._folder())
        if self.order:
            sort_keys = (
                F.desc(name[1:]) if name[0] == "-" else name for name in self.order
            )
            df = df.sortWithinPartitions(_PARTITION_COL, *sort_keys)
        else:
            df = df.hint("rebalance", _PARTITION_COL)
        return run_writer(
            df, lambda writer: writer.partitionBy(_PARTITION_COL).parquet(path)
        )

    def scan(
        self, spark: SparkSession, schema: StructType, paths: Sequence[str]
    ) -> DataFrame:
        """Read sibling directories created by `write`."""
        reader = spark.read.schema(
            StructType(list(schema)).add(_PARTITION_COL, "string")
        )
        # Without this option, Spark rejects partitions under different base paths.
        return reader.option("ignoreInvalidPartitionPaths", True).parquet(*paths)

    def restriction(self, keys_df: DataFrame) -> RowFilter:
        """Return a pruning filter for `keys_df`, collecting its partition names to the driver."""
        partitions = [
            name for (name,) in keys_df.select(self._folder()).distinct().collect()
        ]
        return lambda df: df.where(F.col(_PARTITION_COL).isin(partitions))

    def _folder(self) -> Column:
        """Encode any value as a partition name that is valid and distinct on any file system."""
        value = F.col(self.column).cast("string")
        sanitized_prefix = F.regexp_replace(
            F.left(value, F.lit(32)), "[^A-Za-z0-9-]", "_"
        )
        return F.concat_ws("_", sanitized_prefix, F.hex(F.xxhash64(value)))


@dataclass(frozen=True)
class Buckets:
    """Sorted hash buckets on a high-cardinality column; joins on it do not shuffle stored rows."""

    column: str
    count: int

    def write(self, df: DataFrame, path: str) -> int:
        """Write `df` to a new directory and return the row count."""

        def save_bucketed(writer: DataFrameWriter) -> None:
            bucketed_writer = writer.bucketBy(self.count, self.column).sortBy(
                self.column
            )
            with _temporary_table(df.sparkSession) as table_name:
                bucketed_writer.saveAsTable(table_name, "parquet", path=path)

        return run_writer(df.repartition(self.count, self.column), save_bucketed)

    def scan(
        self, spark: SparkSession, schema: StructType, paths: Sequence[str]
    ) -> DataFrame:
        """Read sibling directories created by `write`."""
        parents, _, names = zip(*(path.rpartition("/") for path in paths))
        pattern = f"{parents[0]}/{{{','.join(names)}}}".replace("\\", "\\\\").replace(
            "'", "\\'"
        )
        with _temporary_table(spark) as table_name:
            spark.sql(
                f"CREATE TABLE {table_name} ({schema.toDDL()}) USING parquet "
                f"CLUSTERED BY ({self.column}) INTO {self.count} BUCKETS LOCATION '{pattern}'"
            )
            return spark.table(table_name)

    def restriction(self, keys_df: DataFrame) -> RowFilter:
        """Return a filter that restricts a scan to the non-null keys in `keys_df`."""
        join_keys = [self.column]
        distinct_keys = materialize_with_stats(keys_df.select(join_keys).distinct())
        if distinct_keys.size_in_bytes > _LISTED_BYTES:
            return lambda df: lookup_join(
                df, distinct_keys, join_keys, "left_semi", distinct_keys.frame
            )
        key_values = [value for (value,) in distinct_keys.frame.collect()]
        return lambda df: df.where(F.col(self.column).isin(key_values))


Layout = Plain | Folders | Buckets
LAYOUTS = {cls.__name__: cls for cls in (Plain, Folders, Buckets)}


@contextmanager
def _temporary_table(spark: SparkSession) -> Iterator[str]:
    """Yield a temporary table name, since bucketing needs the catalog. Cleanup keeps the files."""
    table_name = f"linemill_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
