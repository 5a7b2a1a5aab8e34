"""Size thresholds, read from the session config so that they can be tuned per cluster."""

from __future__ import annotations

import math
import re

from pyspark.sql import SparkSession

HOT_KEY_ROWS_KEY = "spark.linemill.hotKeyRows"
TASK_ROWS_KEY = "spark.linemill.taskRows"
BROADCAST_THRESHOLD_KEY = "spark.sql.autoBroadcastJoinThreshold"

_DEFAULT_HOT_KEY_ROWS = 25_000
_DEFAULT_TASK_ROWS = 1_000_000
_BYTES_PER_UNIT = {"": 1, "k": 2**10, "m": 2**20, "g": 2**30, "t": 2**40, "p": 2**50}


def get_hot_key_threshold(spark: SparkSession) -> int:
    """Return the row count at or below which a key is never treated as hot."""
    return int(spark.conf.get(HOT_KEY_ROWS_KEY, str(_DEFAULT_HOT_KEY_ROWS)))


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the maximum broadcast size in bytes; negative if broadcasting is disabled."""
    setting = spark.conf.get(BROADCAST_THRESHOLD_KEY).strip().lower()
    number, unit = re.fullmatch(r"(-?\d+)([kmgtp]?)b?", setting).groups()
    return int(number) * _BYTES_PER_UNIT[unit]


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the number of shuffle partitions before Spark coalesces small ones."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def get_rows_per_task(spark: SparkSession) -> int:
    """Return the target number of rows for one task to sort or aggregate."""
    return int(spark.conf.get(TASK_ROWS_KEY, str(_DEFAULT_TASK_ROWS)))


def estimate_num_partitions(spark: SparkSession, num_rows: float) -> int:
    """Return the partition count for `num_rows`, at least the session's shuffle partitions."""
    return max(
        get_shuffle_partitions(spark), math.ceil(num_rows / get_rows_per_task(spark))
    )
