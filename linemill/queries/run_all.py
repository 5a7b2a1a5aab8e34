"""The query that runs all core jobs."""

from pyspark.sql import DataFrame, SparkSession

from linemill.jobs.run_all import run_all
from linemill.plans.workspace import new_scratch_path


def all_jobs_resumable_run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the nine core jobs and return the run log with each job's status and row counts."""
    return run_all(spark, sf_dir, new_scratch_path(spark, "all_jobs"), "first").rows
