"""Shared helpers for corpus operators: row identity, row ordering and materialization.

Unless an operator documents otherwise:

- Null text is treated as an empty string. Text is never truncated.
- Each row is a separate document, even if its `doc_id` is null or duplicated. Rows with the same
  id are ordered by a hash of their text, and rows with a null id have the lowest priority.
- Reports return one row per input row and ignore extra columns. Filters return the retained rows
  unchanged, preserving all columns regardless of their names.
- Empty input produces an empty result with the usual schema.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linemill.operators.ordering import add_global_position
from linemill.plans.limits import get_broadcast_threshold, get_shuffle_partitions
from linemill.plans.materialize import (
    MaterializedFrame,
    materialize_as_table,
    materialize_with_stats,
)

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def text_or_empty(column: str = "text") -> Column:
    """Return `column` as a string aliased to `text`, replacing nulls with an empty string."""
    return F.coalesce(F.col(column).cast("string"), F.lit("")).alias("text")


def select_texts(docs: DataFrame) -> DataFrame:
    """Select `(doc_id, text)` for row-wise processing."""
    return docs.select(F.col("doc_id").cast("bigint"), text_or_empty())


def with_row_ids(docs: DataFrame, nulls_first: bool = False) -> DataFrame:
    """Return `(number, doc_id, text, row)`, where `number` is a unique row id in `doc_id` order.

    `row` holds the input row as a struct so its columns cannot collide with intermediate columns.
    If `doc_id` is unique and non-null, which takes one scan of that column to check, it is reused
    as the row id. Otherwise the rows are materialized and sorted.
    """
    rows = docs.select(F.struct("*").alias("row"))
    doc_id = F.col("row.doc_id").cast("bigint")
    id_counts = docs.groupBy("doc_id").count()
    if id_counts.where(F.col("doc_id").isNull() | (F.col("count") > 1)).isEmpty():
        rows = rows.withColumn("number", doc_id)
    else:
        id_order = doc_id.asc_nulls_first() if nulls_first else doc_id.asc_nulls_last()
        tagged = materialize(rows.withColumn("tag", F.monotonically_increasing_id()))
        rows = add_global_position(
            tagged, [id_order, F.xxhash64("row.text")], ["tag"], name="number"
        )
    return rows.select(
        "number", doc_id.alias("doc_id"), text_or_empty("row.text"), "row"
    )


def join_on_row_id(rows: DataFrame, results: MaterializedFrame, how: str) -> DataFrame:
    """Join on the unique row id `number`, broadcasting `results` if its measured size allows."""
    can_broadcast = results.size_in_bytes <= get_broadcast_threshold(rows.sparkSession)
    return rows.join(
        results.frame.hint("broadcast" if can_broadcast else "merge"), "number", how
    )


def exclude_rows(rows: DataFrame, excluded: DataFrame) -> DataFrame:
    """Anti-join `with_row_ids` output with `excluded` on `number` and restore the input columns."""
    excluded_ids = materialize_with_metrics(excluded.select("number"))
    return join_on_row_id(rows, excluded_ids, "left_anti").select("row.*")


def repartition_by_keys(
    df: DataFrame, num_partitions: int, *keys: Column | str
) -> DataFrame:
    """Repartition by `keys`, using `num_partitions` if it exceeds the session's shuffle partitions.

    Deriving `num_partitions` from the data size bounds how much each task reads and sorts.
    """
    if num_partitions > get_shuffle_partitions(df.sparkSession):
        return df.repartition(num_partitions, *keys)
    return df.repartition(*keys)


def materialize(df: DataFrame) -> DataFrame:
    """Write `df` to shared storage, where it survives executor loss, and read it back."""
    with _shuffle_cleanup_enabled(df.sparkSession):
        return materialize_as_table(df)


def materialize_with_metrics(df: DataFrame, **metrics: Column) -> MaterializedFrame:
    """Like `materialize`, but also collect the table size and the aggregates in `metrics`."""
    with _shuffle_cleanup_enabled(df.sparkSession):
        return materialize_with_stats(df, as_table=True, **metrics)


@contextmanager
def _shuffle_cleanup_enabled(spark: SparkSession) -> Iterator[None]:
    """Make Spark delete shuffle files when a write finishes, not at a later garbage collection."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)
