"""Queries over the visit logs."""

from pyspark.sql import DataFrame, SparkSession

from linemill.jobs import visits
from linemill.operators.records import parse_visits
from linemill.plans.workspace import new_scratch_path
from linemill.queries import sql
from linemill.sources.inputs import load_lines, table_path
from linemill.streaming.logs import stream_visitors


def visit_table_load(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load the logs in monthly batches and return the hit counts per day and address."""
    output_path = new_scratch_path(spark, "visits")
    return visits.load_visits(
        spark, table_path(sf_dir, "visit_lines"), output_path
    ).rows


VISIT_TABLE_SQL = f"""
WITH {sql.VISITS_CTE}
SELECT "day", address, count(*) AS hits, min(arrived_at) AS first_arrived FROM visits GROUP BY ALL
"""


def daily_visitors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count distinct addresses per day: total, first-time and over a trailing 7-day window."""
    return visits.count_visitors_by_day(_load_visits(spark, sf_dir))


DAILY_VISITORS_SQL = f"""
WITH {sql.VISITS_CTE},
seen AS (
    SELECT DISTINCT "day", address, min("day") OVER (PARTITION BY address) AS debut FROM visits
)
SELECT d."day",
       count(*) FILTER (s."day" = d."day") AS visitors,
       count(*) FILTER (debut = d."day") AS new_visitors,
       count(DISTINCT address) AS week_visitors
FROM (SELECT DISTINCT "day" FROM visits) d JOIN seen s ON s."day" BETWEEN d."day" - 6 AND d."day"
GROUP BY d."day"
"""


def visit_streaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the streaks of consecutive visit days for each address."""
    return visits.find_visit_streaks(_load_visits(spark, sf_dir))


STREAKS_SQL = f"""
WITH {sql.VISITS_CTE},
marked AS (
    SELECT DISTINCT address, "day",
           "day" - (dense_rank() OVER (PARTITION BY address ORDER BY "day"))::INT AS streak
    FROM visits
)
SELECT address, min("day") AS first_day, max("day") AS last_day, count(*)::INT AS "days",
       (min("day") - lag(max("day")) OVER (PARTITION BY address ORDER BY streak) - 1)::INT
           AS days_away
FROM marked GROUP BY address, streak
"""


def approx_distinct_visitors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate distinct addresses per day, per month and overall from stored daily sketches."""
    output_path = new_scratch_path(spark, "daily_sketches")
    return visits.sketch_visitors(
        spark, table_path(sf_dir, "visit_lines"), output_path
    ).rows


def stream_daily_visitors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stream the logs and return the visitor, hit and late hit counts per day."""
    output_path = new_scratch_path(spark, "visit_stream")
    return stream_visitors(spark, table_path(sf_dir, "visit_lines"), output_path).rows


ON_TIME_VISITORS_SQL = f"""
WITH {sql.VISITS_CTE}
SELECT "day", count(DISTINCT address) FILTER (NOT late) AS visitors,
       count(*) FILTER (NOT late) AS hits, count(*) FILTER (late) AS late_hits
FROM (SELECT *, arrived_at::DATE - "day" > 2 AS late FROM visits) GROUP BY "day"
"""


def _load_visits(spark: SparkSession, sf_dir: str) -> DataFrame:
    return parse_visits(load_lines(spark, sf_dir, "visit_lines")).accepted()
