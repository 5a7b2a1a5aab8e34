import random

import pytest
from pyspark.sql import functions as F

from linemill.operators.ordering import (
    add_global_position,
    secondary_sort,
    build_sectioned_report,
)
from tests.helpers import INT_MAX, INT_MIN, frame


def test_global_positions_follow_sort_order_across_partitions(spark, either_size):
    rng = random.Random(1)
    values = [
        rng.choice([None, INT_MIN, INT_MAX, rng.randrange(50)]) for _ in range(500)
    ]
    df = frame(spark, list(enumerate(values)), "id int, value int")
    expected = sorted(values, key=lambda value: (value is not None, value))
    actual = add_global_position(df, ["value"], spread_by=["id"]).collect()
    assert actual == [
        (value, position) for position, value in enumerate(expected, start=1)
    ]


def test_skewed_sort_key_is_distributed_across_all_partitions(spark, as_if_large):
    df = spark.range(4000).withColumn("value", F.col("id") * 0)
    numbered_df = add_global_position(df, ["value"], spread_by=["id"])
    partition_sizes = [
        row["count"]
        for row in numbered_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert len(partition_sizes) == 4 and max(partition_sizes) < 1500


def test_add_global_position_handles_empty_input(spark):
    assert add_global_position(frame(spark, [], "value int"), ["value"]).collect() == []


@pytest.mark.parametrize(
    ("as_text", "seconds"),
    [(False, [-2, -1, 7, 9, 10, 100]), (True, [-1, -2, 10, 100, 7, 9])],
)
def test_secondary_sort_orders_numerically_or_lexicographically(
    spark, as_text, seconds
):
    pairs_df = frame(
        spark, [(10, 0), *((2, second) for second in sorted(seconds))], "a int, b int"
    )
    actual = secondary_sort(pairs_df, "a", "b", as_text).drop("position").collect()
    assert actual == [*((2, second) for second in seconds), (10, 0)]


def test_section_columns_must_be_prefix_of_sort_columns(spark):
    with pytest.raises(ValueError, match="leading part"):
        build_sectioned_report(
            frame(spark, [], "a int, b int"), ["a", "b"], F.lit(""), section_by=["b"]
        )
