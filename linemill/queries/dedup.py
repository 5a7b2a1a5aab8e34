"""Queries that deduplicate log lines."""

from pyspark.sql import DataFrame, SparkSession

from linemill.jobs import dedup
from linemill.plans.workspace import new_scratch_path
from linemill.queries import sql
from linemill.sources.inputs import load_table, table_path
from linemill.streaming.logs import stream_distinct_lines

INCREMENTAL_START_DATE = "2024-03-01"


def line_dedup_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the distinct log lines and write them as sorted text."""
    output_path = new_scratch_path(spark, "distinct_lines")
    return dedup.deduplicate_lines(
        spark, table_path(sf_dir, "visit_lines"), output_path
    ).rows


def stream_line_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Deduplicate the log lines as a stream and return the emitted lines."""
    output_path = new_scratch_path(spark, "line_stream")
    return stream_distinct_lines(
        spark, table_path(sf_dir, "visit_lines"), output_path
    ).rows


DISTINCT_LINES_SQL = "SELECT DISTINCT line FROM visit_lines WHERE line IS NOT NULL"


def line_dedup_incremental(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Deduplicate monthly batches incrementally and return each line with its first-seen month."""
    output_path = new_scratch_path(spark, "seen_lines")
    return dedup.deduplicate_deliveries(
        spark, table_path(sf_dir, "visit_lines"), output_path
    ).rows


FIRST_MONTHS_SQL = """
SELECT line, date_trunc('month', min(arrived_at))::DATE AS batch_month
FROM visit_lines WHERE line IS NOT NULL GROUP BY line
"""


def duplicate_line_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each duplicated line with its occurrence count, file count and first location."""
    return dedup.find_duplicate_lines(load_table(spark, sf_dir, "visit_lines"))


DUPLICATE_LINES_SQL = """
SELECT line, count(*) AS copies, count(DISTINCT file_path) AS files,
       first(file_path ORDER BY arrived_at, file_path, byte_offset) AS first_path,
       first(byte_offset ORDER BY arrived_at, file_path, byte_offset) AS first_offset
FROM (SELECT DISTINCT * FROM visit_lines WHERE line IS NOT NULL)
GROUP BY line HAVING copies > 1
"""


def folder_line_overlap(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many distinct lines every two log folders share, and how many only one has."""
    return dedup.compute_folder_overlap(load_table(spark, sf_dir, "visit_lines"))


FOLDER_OVERLAP_SQL = f"""
WITH held AS (
    SELECT *, count(*) OVER (PARTITION BY folder) AS size
    FROM (SELECT DISTINCT {sql.FOLDER_EXPR} AS folder, line FROM visit_lines WHERE line IS NOT NULL)
)
SELECT a.folder AS folder_a, b.folder AS folder_b, count(*) AS shared,
       a.size - count(*) AS only_a, b.size - count(*) AS only_b
FROM held a JOIN held b USING (line) WHERE a.folder < b.folder
GROUP BY a.folder, b.folder, a.size, b.size
"""


def approx_seen_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Check new lines against a persisted Bloom filter of the historical lines."""
    input_path = table_path(sf_dir, "visit_lines")
    bloom_filter_path = new_scratch_path(spark, "history")
    dedup.summarise_history(
        spark, input_path, bloom_filter_path, before=INCREMENTAL_START_DATE
    )
    output_path = new_scratch_path(spark, "screened")
    return dedup.screen_lines(
        spark, input_path, bloom_filter_path, output_path, since=INCREMENTAL_START_DATE
    ).rows
