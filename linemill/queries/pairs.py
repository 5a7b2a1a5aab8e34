"""Queries that parse, sort and aggregate the integer pair files."""

from pyspark.sql import DataFrame, SparkSession

from linemill.jobs import pairs
from linemill.operators.windows import collect_values
from linemill.plans.materialize import materialize
from linemill.plans.workspace import new_scratch_path
from linemill.queries import sql
from linemill.sources.inputs import load_lines, table_path


def parsed_first_pairs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each valid line's leading integer pair and location; a missing second value is 0."""
    return pairs.first_pairs(load_lines(spark, sf_dir, "pair_lines"))


FIRST_PAIRS_SQL = f"WITH {sql.FIRST_PAIRS_CTE} SELECT * FROM pairs"


def parsed_last_pairs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the last pair and location of each line that contains only integer pairs."""
    return pairs.last_pairs(load_lines(spark, sf_dir, "pair_lines"))


LAST_PAIRS_SQL = f"WITH {sql.LAST_PAIRS_CTE} SELECT * FROM pairs"


def pair_text_sort_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write and return the pairs numbered by `first` numerically, then `second` as a string."""
    output_path = new_scratch_path(spark, "pairs")
    return pairs.sort_pairs_as_text(
        spark, table_path(sf_dir, "pair_lines"), output_path
    ).rows


PAIRS_IN_TEXT_ORDER_SQL = f"""
WITH {sql.LAST_PAIRS_CTE}
SELECT row_number() OVER (ORDER BY "first", "second"::TEXT) AS position, "first", "second"
FROM pairs
"""


def pair_report_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write a report with one section per distinct pair and return its lines."""
    output_path = new_scratch_path(spark, "pair_report")
    report = pairs.report_pairs(spark, table_path(sf_dir, "pair_lines"), output_path)
    return report.rows.select("line_no", "line")


PAIR_REPORT_SQL = f"""
WITH {sql.FIRST_PAIRS_CTE}
SELECT row_number() OVER (ORDER BY "first", "second", kind) AS line_no, line
FROM (
    SELECT "first", "second", 1 AS kind, "first" || chr(9) || "second" AS line FROM pairs
    UNION ALL SELECT DISTINCT "first", "second", 0, repeat('-', 17) FROM pairs
)
"""


def pair_report_by_first(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write a report with one section per `first` value and return its lines."""
    output_path = new_scratch_path(spark, "pair_report")
    return pairs.report_pairs(
        spark, table_path(sf_dir, "pair_lines"), output_path, by_first=True
    ).rows


REPORT_BY_FIRST_SQL = f"""
WITH {sql.FIRST_PAIRS_CTE}
SELECT row_number() OVER (ORDER BY "first", "second" NULLS FIRST) AS line_no, "first", line
FROM (
    SELECT "first", "second", "first" || chr(9) || "second" AS line FROM pairs
    UNION ALL SELECT DISTINCT "first", NULL, repeat('-', 17) FROM pairs
)
"""


def pair_secondary_sort(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign row numbers within each key in ascending order of value."""
    return pairs.add_row_number_per_key(parsed_first_pairs(spark, sf_dir))


NUMBERED_VALUES_SQL = f"""
WITH {sql.FIRST_PAIRS_CTE}
SELECT "first", row_number() OVER (PARTITION BY "first" ORDER BY "second") AS position, "second"
FROM pairs
"""


def pair_value_lists(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Collect each key's values into a colon-delimited string in lexicographic order."""
    pairs_df = materialize(parsed_last_pairs(spark, sf_dir).select(*pairs.PAIR_COLUMNS))
    return collect_values(pairs_df, *pairs.PAIR_COLUMNS)


VALUE_LISTS_SQL = f"""
WITH {sql.LAST_PAIRS_CTE}
SELECT "first", count(*) AS value_count,
       string_agg("second"::TEXT, ':' ORDER BY "second"::TEXT) AS value_list
FROM pairs GROUP BY "first"
"""


def pair_top_values(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the three largest distinct values for each key."""
    return pairs.get_top_values(parsed_first_pairs(spark, sf_dir))


TOP_VALUES_SQL = f"""
WITH {sql.FIRST_PAIRS_CTE}
SELECT "first", (row_number() OVER (PARTITION BY "first" ORDER BY "second" DESC))::INT AS position,
       "second", count(*) AS occurrences
FROM pairs GROUP BY "first", "second" QUALIFY position <= 3
"""


def approx_pair_percentiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate the median and 95th percentile of each key's values."""
    return pairs.estimate_percentiles(parsed_first_pairs(spark, sf_dir))
