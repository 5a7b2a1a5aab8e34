"""The shared checkpoint directory where jobs store intermediate results."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

from linemill.errors import LinemillError

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the `spark.checkpoint.dir` directory, setting it up for `DataFrame.checkpoint`.

    Only a local session may omit the setting, in which case a temporary directory is used.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if not checkpoint_dir:
        if not sc.master.startswith("local"):
            raise LinemillError(
                f"set {CHECKPOINT_DIR_KEY} to a folder that all executors can reach"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="linemill-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, name: str) -> str:
    """Return a unique path under the checkpoint directory, without creating it.

    All scratch paths of a Spark application share a parent directory, which can be deleted once
    the application has finished.
    """
    app_id = spark.sparkContext.applicationId
    return f"{ensure_checkpoint_dir(spark)}/linemill-{app_id}/{uuid.uuid4().hex}/{name}"
