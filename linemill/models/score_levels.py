"""An additive score model: a per-name level plus a per-subject offset.

Levels and offsets are fitted by alternating least squares. Scores are pre-aggregated to a count
and a sum per (name, subject), so the iterations never scan individual scores.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linemill.jobs.base import JobResult, job, publish_table
from linemill.jobs.scores import build_score_table
from linemill.operators.skew import FactTable, lookup_join
from linemill.plans.materialize import materialize, materialize_with_stats
from linemill.sources.inputs import read_line_source, read_table
from linemill.sources.outputs import write_table

LOWEST, HIGHEST = 0, 100

# Scores from lines whose byte offset is divisible by this value are held out as the test set.
HOLDOUT_MODULUS = 5

# For prediction, each mean is shrunk towards the global mean by this many pseudo-observations.
SHRINKAGE = 0.5


def filter_valid_scores(scores: DataFrame) -> DataFrame:
    """Keep scores from `LOWEST` to `HIGHEST` inclusive; others are treated as data errors."""
    return scores.where(F.col("score").between(LOWEST, HIGHEST))


@dataclass(frozen=True)
class ScoreModel:
    """A fitted model with tables `names` `(name, scores, level)` and `subjects` `(subject, offset)`.

    Levels and offsets are relative to the intercept `base`.
    """

    base: float
    names: DataFrame
    subjects: DataFrame

    @classmethod
    def fit(
        cls,
        scores: DataFrame,
        iterations: int,
        base: float = 0.0,
        shrinkage: float = 0.0,
    ) -> ScoreModel:
        """Fit the model from zero offsets. Each iteration updates all levels, then all offsets."""
        pair_stats = materialize(
            scores.groupBy("name", "subject").agg(
                F.count("*").alias("count"), F.sum(F.col("score") - base).alias("total")
            )
        )

        def mean_residual(effect_col: str) -> Column:
            residual = F.sum(F.col("total") - F.col("count") * F.col(effect_col))
            return residual / (F.sum("count") + shrinkage)

        level_aggs = [
            F.sum("count").alias("scores"),
            mean_residual("offset").alias("level"),
        ]
        offset_agg = mean_residual("level").alias("offset")
        subjects = materialize_with_stats(
            pair_stats.select("subject", F.lit(0.0).alias("offset")).distinct()
        )
        with FactTable(pair_stats, ["subject"]) as by_subject, FactTable(
            pair_stats, ["name"]
        ) as by_name:
            for iteration in range(1, iterations + 1):
                levels = by_subject.join(subjects).groupBy("name").agg(*level_aggs)
                # Materialize levels only on the first iteration (to measure size) and the last.
                names = (
                    materialize_with_stats(levels)
                    if iteration in (1, iterations)
                    else names.updated(levels)
                )
                subjects = materialize_with_stats(
                    by_name.join(names).groupBy("subject").agg(offset_agg)
                )
        return cls(base, names.frame, subjects.frame)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> ScoreModel:
        """Load a saved model from `path`."""
        return cls(
            read_table(spark, f"{path}/base", "base double").first()["base"],
            read_table(
                spark, f"{path}/names", "name string, scores bigint, level double"
            ),
            read_table(spark, f"{path}/subjects", "subject string, offset double"),
        )

    def save(self, path: str) -> None:
        """Write the model's tables under `path`, overwriting any existing ones."""
        one_row = self.names.sparkSession.range(1, numPartitions=1)
        write_table(self.names, f"{path}/names")
        write_table(self.subjects, f"{path}/subjects")
        write_table(one_row.select(F.lit(self.base).alias("base")), f"{path}/base")

    def predict(self, exams: DataFrame) -> DataFrame:
        """Add `predicted` to rows with a `name` and `subject`. Unseen values have zero effect."""
        with_level = lookup_join(
            exams, self.names.select("name", "level"), ["name"], "left"
        )
        with_offset = lookup_join(
            with_level, self.subjects, ["subject"], "left", skewed_like=exams
        )
        estimate = (
            self.base + F.coalesce("level", F.lit(0)) + F.coalesce("offset", F.lit(0))
        )
        predicted = F.least(F.greatest(estimate, F.lit(LOWEST)), F.lit(HIGHEST))
        return with_offset.select(*exams.columns, predicted.alias("predicted"))


def adjust_for_subjects(scores: DataFrame, iterations: int = 10) -> DataFrame:
    """Return `(name, scores, adjusted)`: each name's mean score adjusted for subject difficulty."""
    model = ScoreModel.fit(filter_valid_scores(scores), iterations)
    return model.names.withColumnRenamed("level", "adjusted")


@job
def train_score_model(
    spark: SparkSession, input_path: str, model_path: str, *, iterations: int = 3
) -> JobResult:
    """Train a model that predicts a name's score in a subject, then save and evaluate it.

    Returns the held-out scores with their predictions. Reports the RMSE of the model and of a
    baseline that always predicts the training mean.
    """
    scores = materialize(
        filter_valid_scores(
            build_score_table(read_line_source(spark, input_path, located=True))
        )
    )
    is_held_out = F.col("byte_offset") % HOLDOUT_MODULUS == 0
    train_df = scores.where(~is_held_out)
    train_mean = train_df.agg(
        F.coalesce(F.avg("score"), F.lit((LOWEST + HIGHEST) / 2))
    ).first()[0]
    ScoreModel.fit(train_df, iterations, base=train_mean, shrinkage=SHRINKAGE).save(
        model_path
    )

    def rmse(prediction: Column) -> Column:
        return F.sqrt(F.avg((F.col("score") - prediction) ** 2))

    evaluation = materialize_with_stats(
        ScoreModel.load(spark, model_path).predict(scores.where(is_held_out)),
        held_out=F.count("*"),
        error=rmse(F.col("predicted")),
        error_of_mean=rmse(F.lit(train_mean)),
    )
    return JobResult(evaluation.frame, evaluation.figures)


@job
def predict_scores(
    spark: SparkSession, input_path: str, model_path: str, output_path: str
) -> JobResult:
    """Impute scores for missed exams: add `predicted` to a Parquet table of `(name, subject)`."""
    exams = read_table(spark, input_path, "name string, subject string")
    return publish_table(ScoreModel.load(spark, model_path).predict(exams), output_path)
