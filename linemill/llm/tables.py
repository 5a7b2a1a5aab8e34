"""Load the corpus tables from a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from linemill.sources.inputs import repartition_small_scan, table_path

# Columns to read from each table. Any others are ignored.
TABLE_COLUMNS = {
    "documents": ["doc_id", "text"],
    "benchmark": ["item_id", "text"],
    "labels": ["doc_id", "toxic"],
    "pages": ["page_id", "url", "html"],
}


def load(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a Parquet table and select its `TABLE_COLUMNS`."""
    return spark.read.parquet(table_path(data_dir, table_name)).select(
        *TABLE_COLUMNS[table_name]
    )


def load_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read `(doc_id, text)`, repartitioning if there are too few splits to use most cores."""
    return repartition_small_scan(
        load(spark, data_dir, "documents"), table_path(data_dir, "documents")
    )
