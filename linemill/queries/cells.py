"""Queries that read and maintain the student table as a table of versioned cells."""

from pyspark.sql import DataFrame, SparkSession

from linemill.jobs import cells
from linemill.jobs.code import COUNT_TABLE, count_identifiers
from linemill.jobs.students import (
    INFO_FAMILY,
    MEAN_AGE_TABLE,
    STUDENT_TABLE,
    average_student_age,
)
from linemill.operators.cells import scan_cells
from linemill.plans.workspace import new_scratch_path
from linemill.queries import sql
from linemill.sources.inputs import load_table, table_path
from linemill.sources.versioned import open_cell_table

# 2023-07-01 UTC, in epoch milliseconds.
LAST_EXPORT_VERSION = 1_688_169_600_000

_CELL_KEY_SQL = "row_key, family, qualifier"


def newest_cell_scan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the latest version of each cell in the `info` column family."""
    return scan_cells(load_table(spark, sf_dir, "student_cells"), INFO_FAMILY)


LATEST_INFO_CELLS_SQL = (
    f"WITH {sql.latest_cells_cte()} SELECT * FROM newest WHERE family = 'info'"
)


def cell_edits_merge(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Merge the pending puts and deletes into a stored copy of the table and return its rows."""
    edits_path = table_path(sf_dir, "student_edits")
    return cells.merge_cell_edits(
        spark, edits_path, _write_cell_table(spark, sf_dir), "edits"
    ).rows


EDITED_CELLS_SQL = f"WITH {sql.EDITED_CELLS_CTE} SELECT * FROM edited"


def cell_changes_since(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the cells whose value differs from their value at the last export."""
    return cells.get_changes_since(
        load_table(spark, sf_dir, "student_cells"), LAST_EXPORT_VERSION
    )


CHANGED_CELLS_SQL = f"""
WITH earlier AS (FROM student_cells WHERE version <= {LAST_EXPORT_VERSION}),
o AS (WITH {sql.latest_cells_cte("earlier")} FROM newest),
n AS (WITH {sql.latest_cells_cte()} FROM newest)
SELECT {_CELL_KEY_SQL},
       CASE WHEN o.value IS NULL THEN 'added' WHEN n.value IS NULL THEN 'removed' ELSE 'changed' END
           AS change,
       o.value AS old_value, n.value AS new_value
FROM n LEFT JOIN o USING ({_CELL_KEY_SQL}) WHERE o.value IS DISTINCT FROM n.value
"""


def cell_value_history(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the validity intervals of each cell's values (SCD Type 2 history)."""
    return cells.build_value_history(load_table(spark, sf_dir, "student_cells"))


VALUE_HISTORY_SQL = f"""
WITH runs AS (
    SELECT *, row_number() OVER (PARTITION BY {_CELL_KEY_SQL} ORDER BY version)
            - row_number() OVER (PARTITION BY {_CELL_KEY_SQL}, value ORDER BY version) AS run
    FROM student_cells
)
SELECT {_CELL_KEY_SQL}, min(version) AS valid_from,
       lead(min(version)) OVER (PARTITION BY {_CELL_KEY_SQL} ORDER BY min(version)) AS valid_to,
       value, count(*) AS versions
FROM runs GROUP BY {_CELL_KEY_SQL}, value, run
"""


def cell_version_retention(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Trim a stored copy of the table to the latest three versions per cell and return its rows."""
    return cells.trim_cell_versions(spark, _write_cell_table(spark, sf_dir)).rows


RETAINED_VERSIONS_SQL = f"""
SELECT * FROM student_cells
QUALIFY row_number() OVER (PARTITION BY {_CELL_KEY_SQL} ORDER BY version DESC) <= 3
"""


def cell_text_export(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Export the latest cells as text and return each cell with its exported line."""
    output_path = new_scratch_path(spark, "export")
    return cells.export_cells(
        spark, table_path(sf_dir, "student_cells"), output_path
    ).rows


EXPORTED_LINES_SQL = rf"""
WITH {sql.latest_cells_cte()}
SELECT {_CELL_KEY_SQL}, concat_ws(':', {_CELL_KEY_SQL}) || coalesce(chr(9) || value, '') AS line
FROM newest WHERE NOT regexp_matches(line, '[\n\r]')
"""


def cell_column_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Profile each column present in the table, counting null, empty, integer and distinct values."""
    return cells.profile_columns(load_table(spark, sf_dir, "student_cells"))


COLUMN_PROFILE_SQL = f"""
WITH marked AS (
    SELECT *, version = max(version) OVER (PARTITION BY {_CELL_KEY_SQL}) AS newest FROM student_cells
)
SELECT family, qualifier, count(*) AS versions, count(DISTINCT row_key) AS row_keys,
       count(*) FILTER (newest AND value IS NULL) AS null_values,
       count(*) FILTER (newest AND value = '') AS empty_values,
       count({sql.integer_expr("value")}) FILTER (newest) AS integer_values,
       count(DISTINCT value) FILTER (newest) AS distinct_values
FROM marked GROUP BY family, qualifier
"""


def cell_table_bulk_load(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Bulk load the cells in key order, partitioned by column family, and return the loaded rows."""
    source_path = table_path(sf_dir, "student_cells")
    output_path = new_scratch_path(spark, "students")
    return cells.load_sorted_cells(spark, source_path, output_path).rows


CELLS_IN_KEY_ORDER_SQL = """
SELECT family,
       row_number() OVER (PARTITION BY family ORDER BY row_key, qualifier, version DESC)
           AS position,
       row_key, qualifier, version, value
FROM student_cells
"""


def cell_table_catalog(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Publish the student table and both result tables by name, and summarize their contents."""
    counts_path = new_scratch_path(spark, COUNT_TABLE)
    mean_age_path = new_scratch_path(spark, MEAN_AGE_TABLE)
    students_path = _write_cell_table(spark, sf_dir)
    paths = {
        STUDENT_TABLE: students_path,
        COUNT_TABLE: counts_path,
        MEAN_AGE_TABLE: mean_age_path,
    }
    for name, path in paths.items():
        open_cell_table(spark, path).publish(name)
    count_identifiers(spark, table_path(sf_dir, "source_lines"), counts_path)
    average_student_age(spark, STUDENT_TABLE, mean_age_path)
    return cells.list_tables(spark, list(paths))


PUBLISHED_FAMILIES_SQL = f"""
WITH {sql.IDENTIFIERS_CTE}, {sql.student_rows_cte()},
published AS (
    SELECT 'Student' AS table_name, {_CELL_KEY_SQL} FROM student_cells
    UNION ALL SELECT DISTINCT 'wordcount', word, 'result', '' FROM identifiers
    UNION ALL SELECT DISTINCT 'StudentAge', 'student_avgage', 'avg_age', '' FROM students
)
SELECT table_name, family, count(DISTINCT row_key) AS row_keys,
       count(DISTINCT (row_key, qualifier)) AS cells, count(*) AS versions,
       min(row_key) AS first_key, max(row_key) AS last_key
FROM published GROUP BY table_name, family
"""


def _write_cell_table(spark: SparkSession, sf_dir: str) -> str:
    path = new_scratch_path(spark, "students")
    cells.import_cells(spark, table_path(sf_dir, "student_cells"), path)
    return path
