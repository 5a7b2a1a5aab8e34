"""Load and aggregate score files: `<subject>.txt` with lines of `name score [name score ...]`.

Integer means are truncated toward zero, so -3 and -4 average to -3.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linemill.functions.numbers import integer_mean
from linemill.functions.paths import stem
from linemill.jobs.base import JobResult, job, publish_table, read_records
from linemill.operators.aggregates import group_average, top_per_group
from linemill.operators.ordering import add_global_position, sort_by_key
from linemill.operators.records import parse_scores
from linemill.operators.skew import lookup_join
from linemill.operators.windows import exact_quantiles
from linemill.plans.materialize import materialize
from linemill.sources.outputs import write_key_values
from linemill.sources.schemas import LINE_LOCATION_COLUMNS

SCORES_SCHEMA = "file_path string, byte_offset bigint, pair_no int, subject string, name string, score int"


def build_score_table(lines: DataFrame) -> DataFrame:
    """Parse valid lines into one `SCORES_SCHEMA` row per score, with source location and subject."""
    return _with_subject(parse_scores(lines).accepted())


def build_leaderboard(scores: DataFrame) -> DataFrame:
    """Return `(name, average, position, place)`, ranked by descending average.

    `position` is a unique row number, while `place` is a rank shared by ties.
    """
    averages = group_average(scores, ["name"], "score")
    numbered = add_global_position(averages, [F.desc("average"), "name"])
    ranks = numbered.groupBy("average").agg(F.min("position").alias("place"))
    return lookup_join(numbered, ranks, ["average"]).select(
        "name", "average", "position", "place"
    )


def summarise_subjects(scores: DataFrame) -> DataFrame:
    """Return counts, min, max, mean and exact lower median per subject and overall (subject `*`)."""
    scopes = F.stack(F.lit(2), F.lit("subject"), "subject", F.lit("total"), F.lit("*"))
    materialized = materialize(scores.select("subject", "name", "score"))
    scoped = materialized.select(scopes.alias("scope", "subject"), "name", "score")
    group_keys = ["scope", "subject"]
    stats = scoped.groupBy(*group_keys).agg(
        F.count("*").alias("scores"),
        F.count_distinct("name").alias("names"),
        F.min("score").alias("lowest"),
        F.max("score").alias("highest"),
        integer_mean("score").alias("average"),
    )
    histogram = materialize(scoped.groupBy(*group_keys, "score").count())
    quantiles = exact_quantiles(histogram, group_keys, "score", steps=2)
    medians = quantiles.where(F.col("step") == 1).select(
        *group_keys, F.col("score").alias("median")
    )
    return stats.join(medians, group_keys)


def get_top_names(scores: DataFrame, top: int = 10) -> DataFrame:
    """Return `(subject, position, name, scores, average)` for each subject's `top` highest averages."""
    averages = scores.groupBy("subject", "name").agg(
        F.count("*").alias("scores"), integer_mean("score").alias("average")
    )
    top_names = top_per_group(averages, ["subject"], [F.desc("average"), "name"], top)
    return top_names.select("subject", "position", "name", "scores", "average")


@job
def average_scores(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    *,
    quarantine_path: str | None = None,
    strict: bool = False,
) -> JobResult:
    """Write each name's integer mean score as `name TAB average` lines sorted by name."""
    averages, counts = read_records(
        spark,
        input_path,
        parse_scores,
        quarantine_path,
        strict,
        group_by=["name"],
        aggregates=[integer_mean("score").alias("average")],
    )
    rows_written = write_key_values(
        sort_by_key(averages, ["name"]), output_path, "name", "average"
    )
    return JobResult(averages, {**counts, "rows_written": rows_written})


@job
def load_scores(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    *,
    quarantine_path: str | None = None,
    strict: bool = False,
) -> JobResult:
    """Load score files into a typed table that records each score's source location."""
    scores, counts = read_records(
        spark, input_path, parse_scores, quarantine_path, strict, keep_place=True
    )
    return publish_table(_with_subject(scores), output_path, **counts)


def _with_subject(scores: DataFrame) -> DataFrame:
    subject = stem("file_path", ".txt").alias("subject")
    return scores.select(*LINE_LOCATION_COLUMNS, "pair_no", subject, "name", "score")
