"""Queries that aggregate, rank and predict scores from the score files."""

from pyspark.sql import DataFrame, SparkSession

from linemill.jobs import scores
from linemill.models.score_levels import adjust_for_subjects, train_score_model
from linemill.plans.workspace import new_scratch_path
from linemill.queries import sql
from linemill.sources.inputs import load_lines, table_path
from linemill.sources.schemas import LINE_LOCATION_COLUMNS
from linemill.streaming.scores import stream_mean_scores

_AVERAGE_EXPR = "(sum(score) // count(*))::BIGINT AS average"


def score_average_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the integer mean score per name and write the results as sorted text."""
    output_path = new_scratch_path(spark, "averages")
    return scores.average_scores(
        spark, table_path(sf_dir, "score_lines"), output_path
    ).rows


MEAN_SCORES_SQL = (
    f"WITH {sql.SCORES_CTE} SELECT name, {_AVERAGE_EXPR} FROM scores GROUP BY name"
)


def score_table_load(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write and return a typed table with one row per score, including its source location."""
    output_path = new_scratch_path(spark, "scores")
    return scores.load_scores(
        spark, table_path(sf_dir, "score_lines"), output_path
    ).rows


SCORE_TABLE_SQL = f"WITH {sql.SCORES_CTE} SELECT * FROM scores"


def score_leaderboard(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rank all names by integer mean score."""
    return scores.build_leaderboard(_load_scores(spark, sf_dir))


LEADERBOARD_SQL = f"""
SELECT *, row_number() OVER (ORDER BY average DESC, name) AS position,
       rank() OVER (ORDER BY average DESC) AS place
FROM ({MEAN_SCORES_SQL})
"""


def subject_score_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the counts, min, max, mean and exact median per subject and overall."""
    return scores.summarise_subjects(_load_scores(spark, sf_dir))


SUBJECT_SUMMARIES_SQL = f"""
WITH {sql.SCORES_CTE}
SELECT scope, subject, count(*) AS scores, count(DISTINCT name) AS names,
       min(score) AS lowest, max(score) AS highest, {_AVERAGE_EXPR},
       list(score ORDER BY score)[(count(*) + 1) // 2] AS median
FROM (
    SELECT 'subject' AS scope, subject, name, score FROM scores
    UNION ALL SELECT 'total', '*', name, score FROM scores
)
GROUP BY scope, subject
"""


def subject_top_names(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top ten names by mean score in each subject."""
    return scores.get_top_names(_load_scores(spark, sf_dir))


TOP_NAMES_SQL = f"""
WITH {sql.SCORES_CTE}
SELECT subject,
       (row_number() OVER (PARTITION BY subject ORDER BY average DESC, name))::INT AS position,
       name, scores, average
FROM (SELECT subject, name, count(*) AS scores, {_AVERAGE_EXPR} FROM scores GROUP BY subject, name)
QUALIFY position <= 10
"""


def adjusted_score_averages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the mean score per name, adjusted for subject difficulty."""
    return adjust_for_subjects(_load_scores(spark, sf_dir))


_ADJUSTMENT_CTES = "".join(f""",
levels_{n} AS (
    SELECT name, count(*) AS scores, avg(score - shift) AS adjusted
    FROM used JOIN shifts_{n - 1} USING (subject) GROUP BY name
),
shifts_{n} AS (
    SELECT subject, avg(score - adjusted) AS shift
    FROM used JOIN levels_{n} USING (name) GROUP BY subject
)""" for n in range(1, 11))

ADJUSTED_SCORES_SQL = f"""
WITH {sql.SCORES_CTE},
used AS MATERIALIZED (FROM scores WHERE score BETWEEN 0 AND 100),
shifts_0 AS (SELECT DISTINCT subject, 0::DOUBLE AS shift FROM used){_ADJUSTMENT_CTES}
SELECT * FROM levels_10
"""


def score_prediction(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train a score model and return the actual and predicted scores for the holdout set."""
    model_path = new_scratch_path(spark, "score_model")
    predictions = train_score_model(
        spark, table_path(sf_dir, "score_lines"), model_path
    ).rows
    return predictions.select(
        *LINE_LOCATION_COLUMNS, "pair_no", "name", "subject", "score", "predicted"
    )


def stream_score_average(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stream the score files and return the final running mean for each name."""
    output_path = new_scratch_path(spark, "score_stream")
    return stream_mean_scores(
        spark, table_path(sf_dir, "score_lines"), output_path
    ).rows


RUNNING_MEANS_SQL = f"""
WITH {sql.SCORES_CTE}
SELECT name, count(*) AS scores, sum(score)::BIGINT AS total, {_AVERAGE_EXPR} FROM scores GROUP BY name
"""


def _load_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    return scores.build_score_table(load_lines(spark, sf_dir, "score_lines"))
