"""Jobs over the student table's `info` column family, alone and joined to the score files.

A row's name comes from the `Name` qualifier (case-insensitive) and may be empty. Its age comes from
the `Age` qualifier (case-sensitive) and must be an integer. A row with both is a *student*.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linemill.functions.numbers import (
    decimal_sum,
    integer_mean,
    parse_int,
    integer_divide,
)
from linemill.jobs.base import JobResult, job, publish_table, quarantine
from linemill.operators.aggregates import group_average, table_average
from linemill.operators.cells import (
    has_qualifier,
    pivot_cells,
    drop_incomplete_rows,
    scan_cells,
    to_cells,
)
from linemill.operators.records import BAD_INTEGER, parse_scores
from linemill.operators.skew import lookup_join
from linemill.plans.materialize import materialize
from linemill.sources.inputs import read_cell_source, read_line_source
from linemill.sources.versioned import VersionedTable, open_cell_table

# Source table, column family and qualifiers for student details.
STUDENT_TABLE = "Student"
INFO_FAMILY = "info"
NAME = "Name"
AGE = "Age"
CLASS = "Class"

# Output table and cell coordinates for the mean age.
MEAN_AGE_TABLE = "StudentAge"
MEAN_AGE_ROW = "student_avgage"
MEAN_AGE_FAMILY = "avg_age"
MEAN_AGE_QUALIFIER = "age"

# Column family and qualifier for each student's mean score.
MEAN_SCORE_FAMILY = "result"
MEAN_SCORE_QUALIFIER = "average"


def is_name_or_age() -> Column:
    """Return a predicate that matches the name and age cells of the `info` family."""
    qualifier_filter = has_qualifier(NAME, ignore_case=True) | has_qualifier(AGE)
    return (F.col("family") == INFO_FAMILY) & qualifier_filter


def pivot_student_cells(latest_cells: DataFrame) -> DataFrame:
    """Pivot the latest `info` cells to `(row_key, name, age, class_name)`, null where missing."""
    columns = {"name": NAME, "age": AGE, "class_name": CLASS}
    return pivot_cells(latest_cells, columns, ignore_case=["name"]).withColumn(
        "age", parse_int("age")
    )


def students(cells: DataFrame, with_class: bool = False) -> DataFrame:
    """Return `(row_key, name, age)` for every student, plus `class_name` if `with_class` is set."""
    cell_filter = is_name_or_age() | (has_qualifier(CLASS) & F.lit(with_class))
    rows = pivot_student_cells(scan_cells(cells.where(cell_filter), INFO_FAMILY))
    complete_rows = drop_incomplete_rows(rows, ["name", "age"])
    return complete_rows if with_class else complete_rows.drop("class_name")


def get_row_names(cells: DataFrame) -> DataFrame:
    """Return `(row_key, name)` for every row that has a name, with or without an age."""
    latest_cells = scan_cells(
        cells.where(has_qualifier(NAME, ignore_case=True)), INFO_FAMILY
    )
    return drop_incomplete_rows(pivot_student_cells(latest_cells), ["name"]).select(
        "row_key", "name"
    )


def find_invalid_ages(latest_cells: DataFrame) -> DataFrame:
    """Return the latest `Age` cells with a non-null, non-integer value, adding a `reason`."""
    is_invalid = (
        has_qualifier(AGE) & F.col("value").isNotNull() & parse_int("value").isNull()
    )
    return latest_cells.where(is_invalid).withColumn("reason", F.lit(BAD_INTEGER))


def build_mean_age_cell(mean_age: DataFrame, version: int = 1) -> DataFrame:
    """Build the mean age output cell from the `average` column of a single-row DataFrame."""
    keyed = mean_age.withColumn("row_key", F.lit(MEAN_AGE_ROW))
    return to_cells(
        keyed, "row_key", "average", MEAN_AGE_FAMILY, MEAN_AGE_QUALIFIER, version
    )


def summarise_ages_by_class(cells: DataFrame) -> DataFrame:
    """Return `(class_name, students, average, youngest, oldest)`; a missing class becomes ''."""
    class_name = F.coalesce("class_name", F.lit("")).alias("class_name")
    return (
        students(cells, with_class=True)
        .groupBy(class_name)
        .agg(
            F.count("*").alias("students"),
            integer_mean("age").alias("average"),
            F.min("age").alias("youngest"),
            F.max("age").alias("oldest"),
        )
    )


def summarise_scores_by_age(cells: DataFrame, scores: DataFrame) -> DataFrame:
    """Return `(age, students, scores, average)` over scores whose name matches exactly one student.

    Both sides are aggregated to one row per name before the join.
    """
    uniquely_named_students = (
        students(cells)
        .groupBy("name")
        .agg(F.count("*").alias("bearers"), F.min("age").alias("age"))
        .where(F.col("bearers") == 1)
    )
    score_totals = scores.groupBy("name").agg(
        F.count("*").alias("scores"), decimal_sum("score").alias("total")
    )
    return (
        score_totals.join(uniquely_named_students, "name")
        .groupBy("age")
        .agg(
            F.count("*").alias("students"),
            F.sum("scores").alias("scores"),
            integer_divide(F.sum("total"), F.sum("scores")).alias("average"),
        )
    )


def reconcile_names(cells: DataFrame, scores: DataFrame) -> DataFrame:
    """Return `(name, status, scores, row_keys)` for `unknown`, `unscored` and `ambiguous` names."""
    tagged_names = scores.select("name", F.lit(True).alias("is_score")).union(
        get_row_names(cells).select("name", F.lit(False))
    )
    counts = tagged_names.groupBy("name").agg(
        F.count_if("is_score").alias("scores"),
        F.count_if(~F.col("is_score")).alias("row_keys"),
    )
    status = (
        F.when(F.col("row_keys") == 0, "unknown")
        .when(F.col("scores") == 0, "unscored")
        .when(F.col("row_keys") > 1, "ambiguous")
    )
    report = counts.select("name", status.alias("status"), "scores", "row_keys")
    return report.where(F.col("status").isNotNull())


@job
def average_student_age(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    *,
    quarantine_path: str | None = None,
    strict: bool = False,
) -> JobResult:
    """Overwrite the output table with a single cell holding the students' integer mean age.

    The table is empty if there are no students. Returns the cell with `students` and `age_sum`.
    """
    info_cells = read_cell_source(spark, input_path, INFO_FAMILY)
    latest_cells = materialize(scan_cells(info_cells.where(is_name_or_age())))
    rejected_count = quarantine(
        find_invalid_ages(latest_cells), quarantine_path, strict
    )
    complete_rows = drop_incomplete_rows(
        pivot_student_cells(latest_cells), ["name", "age"]
    )
    mean_age = materialize(table_average(complete_rows, "age", MEAN_AGE_ROW))
    table = open_cell_table(spark, output_path)
    rows_written = table.replace(build_mean_age_cell(mean_age))
    age_stats = mean_age.drop("average").toDF("row_key", "students", "age_sum")
    result = table.read().drop("version").join(age_stats, "row_key")
    return JobResult(
        result, {"bad_cells": rejected_count, "rows_written": rows_written}
    )


@job
def load_students(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    *,
    quarantine_path: str | None = None,
    strict: bool = False,
) -> JobResult:
    """Write one typed row per row key with `info` cells, flagging the complete rows."""
    latest_cells = materialize(
        scan_cells(read_cell_source(spark, input_path, INFO_FAMILY))
    )
    rejected_count = quarantine(
        find_invalid_ages(latest_cells), quarantine_path, strict
    )
    is_complete = (F.col("name").isNotNull() & F.col("age").isNotNull()).alias(
        "complete"
    )
    rows = pivot_student_cells(latest_cells).select(
        "row_key", "name", "age", is_complete
    )
    return publish_table(rows, output_path, bad_cells=rejected_count)


@job
def store_mean_scores(
    spark: SparkSession, scores_path: str, output_path: str, run_id: str
) -> JobResult:
    """Append each name's mean score as a new cell version to every row with that name.

    Idempotent per `run_id`. Returns `(row_key, version, value, updated)` for the current mean score
    of every row that has one.
    """
    table = VersionedTable.open(spark, output_path)
    if not table.has(run_id):
        scores = parse_scores(read_line_source(spark, scores_path)).accepted()
        row_names = materialize(
            get_row_names(read_cell_source(spark, output_path, INFO_FAMILY))
        )
        mean_scores = lookup_join(
            row_names, group_average(scores, ["name"], "score"), ["name"]
        )
        rows = mean_scores.join(
            _read_current_mean_scores(spark, output_path), "row_key", "left"
        )
        version = F.coalesce(F.col("version") + 1, F.lit(1))
        new_cells = to_cells(
            rows, "row_key", "average", MEAN_SCORE_FAMILY, MEAN_SCORE_QUALIFIER, version
        )
        table.append(new_cells, run_id)
    updated_keys = table.written_by(run_id).select(
        "row_key", F.lit(True).alias("updated")
    )
    current_scores = _read_current_mean_scores(spark, output_path).join(
        updated_keys, "row_key", "left"
    )
    return JobResult(current_scores.fillna({"updated": False}))


def _read_current_mean_scores(spark: SparkSession, path: str) -> DataFrame:
    result_cells = read_cell_source(spark, path, MEAN_SCORE_FAMILY)
    latest_cells = scan_cells(result_cells.where(has_qualifier(MEAN_SCORE_QUALIFIER)))
    return latest_cells.select("row_key", "version", "value")
