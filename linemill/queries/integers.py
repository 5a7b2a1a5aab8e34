"""Queries that parse, sort and summarise the integer files."""

from pyspark.sql import DataFrame, SparkSession

from linemill.jobs import integers
from linemill.plans.workspace import new_scratch_path
from linemill.queries import sql
from linemill.sources.inputs import load_lines, table_path

INCREMENTAL_START_DATE = "2024-03-01"


def parsed_integers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the value and location of each line that parses as a single integer."""
    return integers.integer_values(load_lines(spark, sf_dir, "number_lines"))


PARSED_INTEGERS_SQL = (
    f"WITH {sql.INTEGERS_CTE} SELECT file_path, byte_offset, value FROM integers"
)


def integer_sort_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return all integers with their ascending sort positions and write them as text."""
    output_path = new_scratch_path(spark, "integers")
    return integers.sort_integers(
        spark, table_path(sf_dir, "number_lines"), output_path
    ).rows


SORTED_INTEGERS_SQL = f"""
WITH {sql.INTEGERS_CTE} SELECT value, row_number() OVER (ORDER BY value) AS position FROM integers
"""


def integer_percentiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the exact percentiles from 0 to 100."""
    return integers.compute_percentiles(parsed_integers(spark, sf_dir))


PERCENTILES_SQL = f"""
WITH sorted AS ({SORTED_INTEGERS_SQL}),
wanted AS (
    SELECT p::INT AS percentile,
           greatest(1, (p * (SELECT count(*) FROM sorted) + 99) // 100) AS position
    FROM range(101) AS steps(p)
)
SELECT percentile, position, value FROM wanted JOIN sorted USING (position)
"""


def integer_runs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the runs of consecutive integers and the gaps between them (gaps and islands)."""
    return integers.find_consecutive_runs(parsed_integers(spark, sf_dir))


CONSECUTIVE_RUNS_SQL = f"""
WITH {sql.INTEGERS_CTE}
SELECT min(value) AS run_start, max(value) AS run_end, count(*) AS occurrences,
       (lead(min(value)) OVER (ORDER BY run))::BIGINT - max(value) - 1 AS gap_after
FROM (SELECT value, value - dense_rank() OVER (ORDER BY value) AS run FROM integers)
GROUP BY run
"""


def sorted_output_merge(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the historical integers in sorted order, then merge in the new ones and renumber."""
    input_path = table_path(sf_dir, "number_lines")
    output_path = new_scratch_path(spark, "integers")
    integers.merge_sorted_integers(
        spark, input_path, output_path, "old", before=INCREMENTAL_START_DATE
    )
    return integers.merge_sorted_integers(
        spark, input_path, output_path, "new", since=INCREMENTAL_START_DATE
    ).rows


MERGED_INTEGERS_SQL = f"""
WITH {sql.INTEGERS_CTE}
SELECT value, row_number() OVER (ORDER BY value, old_position NULLS LAST) AS position, old_position
FROM (
    SELECT value, row_number() OVER (ORDER BY value) AS old_position
    FROM integers WHERE arrived_at < '{INCREMENTAL_START_DATE}'
    UNION ALL SELECT value, NULL FROM integers WHERE arrived_at >= '{INCREMENTAL_START_DATE}'
)
"""


def approx_sort_boundaries(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate the boundaries that split the integers into 64 roughly equal range partitions."""
    return integers.estimate_boundaries(parsed_integers(spark, sf_dir))


def sort_order_validation(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each file's value count, sum and violations of ascending sort order."""
    output_path = new_scratch_path(spark, "order")
    return integers.check_sort_order(
        spark, table_path(sf_dir, "number_lines"), output_path
    ).rows


DESCENTS_SQL = f"""
WITH {sql.INTEGERS_CTE},
steps AS (
    SELECT *, value < lag(value) OVER w AS falls, file_path = lag(file_path) OVER w AS within
    FROM integers WINDOW w AS (ORDER BY file_path, byte_offset)
)
SELECT file_path, count(value) AS value_count, coalesce(sum(value), 0)::BIGINT AS value_sum,
       count(*) FILTER (falls) AS descents, min(byte_offset) FILTER (falls) AS first_descent,
       count(*) FILTER (falls AND within) = 0 AS sorted_within
FROM (SELECT DISTINCT file_path FROM number_lines) LEFT JOIN steps USING (file_path)
GROUP BY file_path
"""
