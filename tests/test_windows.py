import math
import random
from collections import defaultdict
from fractions import Fraction

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from linemill.operators import windows
from linemill.operators.aggregates import top_per_group
from tests.helpers import to_multiset, frame, get_executed_plan

SCHEMA = "id int, key string, value int"


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(2)
    keys = ["hot"] * 150 + [None] * 60 + [f"k{rng.randrange(40)}" for _ in range(90)]
    rng.shuffle(keys)
    return [
        (row_id, key, rng.choice([-1, 9, 10, 10, 100]))
        for row_id, key in enumerate(keys)
    ]


def group_values_by_key(rows):
    groups = defaultdict(list)
    for _, key, value in rows:
        groups[key].append(value)
    return groups


@pytest.mark.parametrize("keys", [["key"], []], ids=["keyed", "whole table"])
def test_distributed_window_functions_match_native_windows(
    spark, rows, either_size, keys
):
    df = frame(spark, rows, SCHEMA).withColumn("sparse", F.nullif("value", F.lit(10)))
    window = Window.partitionBy(*keys).orderBy(F.desc("id"))
    expected_df = df.select(
        "*",
        F.row_number().over(window),
        F.sum("value").over(window),
        F.sum("value").over(Window.partitionBy(*keys)),
        F.lag(F.struct("sparse")).over(window),
        F.lead(F.struct("id", "sparse")).over(window),
    )
    functions = {
        "position": windows.row_position(),
        "so_far": windows.running_total("value"),
        "total": windows.group_total("value"),
        "before": windows.previous_row("sparse"),
        "after": windows.next_row("id", "sparse"),
    }
    assert to_multiset(
        windows.apply_window_functions(df, keys, [F.desc("id")], functions)
    ) == to_multiset(expected_df)


def test_row_numbering_spreads_skewed_key_across_partitions(spark, as_if_large):
    df = spark.range(4000).select(
        "id", (F.col("id") * 0).alias("key"), F.lit(7).alias("value")
    )
    numbered_df = windows.apply_window_functions(
        df, ["key"], ["value"], {"n": windows.row_position()}, ["id"]
    )
    partitions = (
        numbered_df.groupBy(F.spark_partition_id())
        .agg(F.collect_list("n").alias("n"))
        .collect()
    )
    assert sorted(n for partition in partitions for n in partition.n) == list(
        range(1, 4001)
    )
    assert max(len(partition.n) for partition in partitions) < 1500


def test_collected_values_are_complete_and_sorted_lexicographically(
    spark, rows, either_size
):
    collected_df = windows.collect_values(
        frame(spark, [*rows, (0, "hot", None)], SCHEMA), "key", "value"
    )
    assert to_multiset(collected_df) == to_multiset(
        (key, len(values), ":".join(sorted(map(str, values))))
        for key, values in group_values_by_key(rows).items()
    )


def test_exact_quantiles_use_nearest_rank(spark, rows, either_size):
    expected = []
    for key, values in group_values_by_key(rows).items():
        for step in range(8):
            position = max(1, math.ceil(Fraction(step * len(values), 7)))
            expected.append((key, step, position, sorted(values)[position - 1]))
    counts_df = frame(spark, rows, SCHEMA).groupBy("key", "value").count()
    assert to_multiset(
        windows.exact_quantiles(counts_df, ["key"], "value", steps=7)
    ) == to_multiset(expected)


def test_top_per_group_applies_partial_limit_before_shuffle(spark):
    df = spark.range(100).withColumn("key", F.col("id") % 2)
    top_df = top_per_group(df, ["key"], [F.desc("id")], 2)
    assert "Partial" in get_executed_plan(top_df).partition("Exchange")[2]
    assert to_multiset(top_df) == to_multiset(
        [(98, 0, 1), (96, 0, 2), (99, 1, 1), (97, 1, 2)]
    )
