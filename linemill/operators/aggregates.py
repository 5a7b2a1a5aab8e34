"""Grouped aggregations. All of them combine rows map-side, so hot keys do not cause skew."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linemill.functions.columns import ColumnOrName
from linemill.functions.numbers import integer_mean


def group_average(
    df: DataFrame, keys: Sequence[ColumnOrName], value_col: str
) -> DataFrame:
    """Return `(*keys, average)`: each group's mean of `value_col`, truncated toward zero."""
    return df.groupBy(*keys).agg(integer_mean(value_col).alias("average"))


def table_average(df: DataFrame, value_col: str, row_key: str) -> DataFrame:
    """Return one row `(row_key, count, total, average)`, or none without non-null values."""
    return (
        df.where(F.col(value_col).isNotNull())
        .groupBy(F.lit(row_key).alias("row_key"))
        .agg(
            F.count("*").alias("count"),
            F.sum(value_col).alias("total"),
            integer_mean(value_col).alias("average"),
        )
    )


def distinct_lines(df: DataFrame, text: str = "line") -> DataFrame:
    """Deduplicate lines by exact match. Nulls are dropped, but the empty string is kept."""
    return df.select(text).where(F.col(text).isNotNull()).distinct()


def top_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName], limit: int
) -> DataFrame:
    """Return the first `limit` rows of each group by `order_by`, with a 1-based `position`.

    Spark also applies the limit within each map task (for limits up to
    `spark.sql.optimizer.windowGroupLimitThreshold`), so few rows of a hot group are shuffled.
    """
    position = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("position", position).where(F.col("position") <= limit)
