"""Split the pending rows of an incremental load into monthly batches.

Pending rows are identified by key rather than by timestamp, so late, redelivered and appended data
is handled correctly, and an interrupted load automatically resumes its unfinished months.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linemill.plans.workspace import new_scratch_path
from linemill.sources.versioned import VersionedTable

MONTH_COLUMN = "batch_month"

# Number of commits at which a load compacts the table into a single commit.
COMMITS_BEFORE_COMPACTION = 100


def iter_monthly_batches(
    df: DataFrame, table: VersionedTable
) -> Iterator[tuple[str, DataFrame]]:
    """Yield `(label, batch_df)` per month, with a label not yet used in `table`, e.g. `2024-02.1`.

    Rows are staged once, partitioned by `MONTH_COLUMN`, so each batch reads only its own partition.
    """
    spark = df.sparkSession
    staging_path = new_scratch_path(spark, "batches")
    df.write.partitionBy(MONTH_COLUMN).parquet(staging_path)
    staged_df = spark.read.schema(df.schema).parquet(staging_path)
    load_counts = Counter(label.partition(".")[0] for label in table.log.labels())
    for (month,) in (
        staged_df.select(MONTH_COLUMN).distinct().orderBy(MONTH_COLUMN).collect()
    ):
        prefix = f"{month:%Y-%m}" if month else "undated"
        yield f"{prefix}.{load_counts[prefix] + 1}", staged_df.where(
            F.col(MONTH_COLUMN).eqNullSafe(month)
        )
