"""Materialize DataFrames in the shared checkpoint directory, where they survive executor loss."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field, replace
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    AtomicType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from linemill.plans.workspace import new_scratch_path, ensure_checkpoint_dir

_AQE_ENABLED_KEY = "spark.sql.adaptive.enabled"
_FIELD_BYTES = "8L"

# As in Spark's shuffle partition coalescing, smaller data is not worth a second partition.
_MIN_SPLIT_BYTES = 2**20


@dataclass(frozen=True)
class MaterializedFrame:
    """A materialized DataFrame, with its size and any other metrics observed during the write."""

    frame: DataFrame
    rows: int
    size_in_bytes: int
    figures: dict[str, Any] = field(default_factory=dict)

    def select(self, *columns: Column | str) -> MaterializedFrame:
        """Select or rename columns, keeping the original size as an upper bound."""
        return replace(self, frame=self.frame.select(*columns))

    def updated(self, df: DataFrame) -> MaterializedFrame:
        """Wrap a lazy DataFrame with the same keys and columns, reusing this frame's size stats."""
        return MaterializedFrame(df, self.rows, self.size_in_bytes)

    def where(self, condition: Column, rows: int) -> MaterializedFrame:
        """Filter by `condition`, scaling the size estimate to the known number of matching `rows`."""
        size = self.size_in_bytes * rows // max(1, self.rows)
        return MaterializedFrame(self.frame.where(condition), rows, size)


def materialize(df: DataFrame) -> DataFrame:
    """Checkpoint `df`, preserving its partitions and their row order."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


@contextmanager
def known_partitioning(spark: SparkSession) -> Iterator[None]:
    """Disable adaptive query execution (AQE) so that checkpoints keep their output partitioning.

    With AQE, a checkpoint loses the key of its last shuffle and has to be shuffled on it again.
    Use this for plans whose shuffles have explicit partition counts, where AQE has nothing to tune.
    """
    previous_setting = spark.conf.get(_AQE_ENABLED_KEY)
    spark.conf.set(_AQE_ENABLED_KEY, "false")
    try:
        yield
    finally:
        spark.conf.set(_AQE_ENABLED_KEY, previous_setting)


def materialize_as_table(df: DataFrame) -> DataFrame:
    """Write `df` as Parquet and read it back. Row order is not preserved.

    Unlike a checkpoint, a table supports column pruning and gives the optimizer its actual size.
    """
    path = new_scratch_path(df.sparkSession, "table")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize_with_metrics(
    df: DataFrame, *, as_table: bool = False, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize `df` and compute the aggregates in `metrics` in the same pass."""
    observation = Observation()
    observed = df.observe(
        observation, *(metric.alias(name) for name, metric in metrics.items())
    )
    materialized = materialize_as_table(observed) if as_table else materialize(observed)
    return materialized, dict(observation.get)


def materialize_with_stats(
    df: DataFrame, *, as_table: bool = False, **metrics: Column
) -> MaterializedFrame:
    """Like `materialize_with_metrics`, but also record the row count and estimated size in bytes."""
    size_metrics = {
        "_rows": F.expr("count(*)"),
        "_bytes": F.expr(f"coalesce(sum({_row_size_sql(df.schema)}), 0)"),
    }
    frame, metric_values = materialize_with_metrics(
        df, as_table=as_table, **size_metrics, **metrics
    )
    num_rows = metric_values.pop("_rows")
    size = metric_values.pop("_bytes")
    return MaterializedFrame(
        frame.coalesce(1) if size < _MIN_SPLIT_BYTES else frame,
        num_rows,
        size,
        metric_values,
    )


def _row_size_sql(schema: StructType) -> str:
    """Return a SQL expression that estimates a row's uncompressed in-memory size in bytes."""
    field_sizes = (
        _value_size_sql(_quote_identifier(column.name), column.dataType)
        for column in schema
    )
    return " + ".join([_FIELD_BYTES, *field_sizes])


def _value_size_sql(expr: str, data_type: DataType) -> str:
    if isinstance(data_type, StructType):
        size_exprs = [
            _value_size_sql(f"{expr}.{_quote_identifier(child.name)}", child.dataType)
            for child in data_type
        ]
    elif isinstance(data_type, (StringType, BinaryType)):
        size_exprs = [f"coalesce(octet_length({expr}), 0)"]
    elif isinstance(data_type, ArrayType):
        merge_lambda = (
            f"(total, item) -> total + {_value_size_sql('item', data_type.elementType)}"
        )
        size_exprs = [f"coalesce(aggregate({expr}, 0L, {merge_lambda}), 0)"]
    elif isinstance(data_type, MapType):
        accessors = {"map_keys": data_type.keyType, "map_values": data_type.valueType}
        size_exprs = [
            _value_size_sql(f"{fn}({expr})", ArrayType(element_type))
            for fn, element_type in accessors.items()
        ]
    elif isinstance(data_type, AtomicType):
        size_exprs = []
    else:
        size_exprs = [_value_size_sql(f"cast({expr} AS string)", StringType())]
    return " + ".join([_FIELD_BYTES, *size_exprs])


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"
