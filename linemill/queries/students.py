"""Queries on student records, ages and scores."""

from pyspark.sql import DataFrame, SparkSession

from linemill.jobs import students
from linemill.jobs.cells import import_cells
from linemill.jobs.scores import build_score_table
from linemill.plans.workspace import new_scratch_path
from linemill.queries import sql
from linemill.sources.inputs import load_lines, load_table, table_path
from linemill.streaming.students import stream_mean_age


def student_rows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write and return a typed table with one row per row key, flagging incomplete records."""
    output_path = new_scratch_path(spark, "students")
    return students.load_students(
        spark, table_path(sf_dir, "student_cells"), output_path
    ).rows


STUDENT_ROWS_SQL = f"""
WITH {sql.student_rows_cte()}
SELECT row_key, name, age, name IS NOT NULL AND age IS NOT NULL AS complete FROM people
"""


def complete_students(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the student records that have both a name and an integer age."""
    return students.students(load_table(spark, sf_dir, "student_cells"))


COMPLETE_STUDENTS_SQL = (
    f"WITH {sql.student_rows_cte()} SELECT row_key, name, age FROM students"
)


def student_average_age_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the integer mean age as a cell and return it with the student count and age sum."""
    output_path = new_scratch_path(spark, students.MEAN_AGE_TABLE)
    return students.average_student_age(
        spark, table_path(sf_dir, "student_cells"), output_path
    ).rows


MEAN_AGE_CELL_SQL = f"""
WITH {sql.student_rows_cte()}
SELECT 'student_avgage' AS row_key, 'avg_age' AS family, 'age' AS qualifier,
       (sum(age) // count(*))::TEXT AS value, count(*) AS students, sum(age)::BIGINT AS age_sum
FROM students HAVING count(*) > 0
"""


def average_age_by_class(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the student count and the mean, min and max age for each school class."""
    return students.summarise_ages_by_class(load_table(spark, sf_dir, "student_cells"))


AGES_BY_CLASS_SQL = f"""
WITH {sql.student_rows_cte()}
SELECT coalesce(class_name, '') AS class_name, count(*) AS students,
       (sum(age) // count(*))::BIGINT AS average, min(age) AS youngest, max(age) AS oldest
FROM students GROUP BY 1
"""


def score_average_by_age(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the mean score grouped by student age."""
    scores = build_score_table(load_lines(spark, sf_dir, "score_lines"))
    return students.summarise_scores_by_age(
        load_table(spark, sf_dir, "student_cells"), scores
    )


SCORES_BY_AGE_SQL = f"""
WITH {sql.student_rows_cte()}, {sql.SCORES_CTE}
SELECT age, count(DISTINCT row_key) AS students, count(*) AS scores,
       (sum(score) // count(*))::BIGINT AS average
FROM scores JOIN (FROM students QUALIFY count(*) OVER (PARTITION BY name) = 1) USING (name)
GROUP BY age
"""


def roster_reconciliation(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return names that are unmatched or ambiguous between the score files and student table."""
    scores = build_score_table(load_lines(spark, sf_dir, "score_lines"))
    return students.reconcile_names(load_table(spark, sf_dir, "student_cells"), scores)


UNMATCHED_NAMES_SQL = f"""
WITH {sql.student_rows_cte()}, {sql.SCORES_CTE}
SELECT name,
       CASE WHEN p.n IS NULL THEN 'unknown' WHEN s.n IS NULL THEN 'unscored'
            WHEN p.n > 1 THEN 'ambiguous' END AS status,
       coalesce(s.n, 0) AS scores, coalesce(p.n, 0) AS row_keys
FROM (SELECT name, count(*) AS n FROM scores GROUP BY name) s
FULL JOIN (SELECT name, count(*) AS n FROM people WHERE name IS NOT NULL GROUP BY name) p
USING (name)
WHERE status IS NOT NULL
"""


def score_averages_upsert(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Upsert this year's mean scores into a copy of the table and return its mean-score cells."""
    target_path = new_scratch_path(spark, "students")
    import_cells(spark, table_path(sf_dir, "student_cells"), target_path)
    return students.store_mean_scores(
        spark, table_path(sf_dir, "score_lines"), target_path, "means"
    ).rows


MEAN_SCORE_CELLS_SQL = f"""
WITH {sql.student_rows_cte()}, {sql.SCORES_CTE},
means AS (
    SELECT row_key, mean
    FROM people
    JOIN (SELECT name, (sum(score) // count(*))::TEXT AS mean FROM scores GROUP BY name)
    USING (name)
)
SELECT row_key, CASE WHEN mean IS NULL THEN version ELSE coalesce(version + 1, 1) END AS version,
       coalesce(mean, value) AS value, mean IS NOT NULL AS updated
FROM means FULL JOIN (FROM newest WHERE family = 'result' AND qualifier = 'average') USING (row_key)
"""


def stream_student_average_age(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the pending edits as a stream and return the updated mean student age."""
    cells_path = table_path(sf_dir, "student_cells")
    edits_path = table_path(sf_dir, "student_edits")
    return stream_mean_age(
        spark, cells_path, edits_path, new_scratch_path(spark, "age_stream")
    ).rows


EDITED_MEAN_AGE_SQL = f"""
WITH {sql.EDITED_CELLS_CTE}, {sql.student_rows_cte("edited")}
SELECT count(*) AS students, sum(age)::BIGINT AS age_sum, (sum(age) // count(*))::BIGINT AS average
FROM students HAVING count(*) > 0
"""
