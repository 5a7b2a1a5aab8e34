import pytest
from pyspark.sql import functions as F

from linemill.operators.skew import FactTable, HotKeys, lookup_join
from linemill.plans.limits import BROADCAST_THRESHOLD_KEY
from tests.helpers import to_multiset, frame, get_executed_plan, settings


@pytest.fixture
def facts(spark):
    keys = ["hot"] * 400 + [None] * 50 + ["unmatched"] * 20 + ["cold", "twice"]
    return frame(spark, list(enumerate(keys)), "id int, key string")


@pytest.fixture
def lookup(spark):
    rows = [
        ("hot", "h" * 2000),
        ("cold", "c"),
        ("twice", "1"),
        ("twice", "2"),
        (None, "n"),
    ]
    return frame(spark, rows, "key string, label string")


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_matches_plain_join(spark, facts, lookup, either_size, how):
    assert to_multiset(lookup_join(facts, lookup, ["key"], how)) == to_multiset(
        facts.join(lookup, "key", how)
    )


def test_rejects_join_types_that_would_duplicate_rows(facts, lookup):
    with pytest.raises(ValueError, match="copied"):
        lookup_join(facts, lookup, ["key"], "full")


@pytest.mark.parametrize(("limit", "broadcast"), [("3k", True), ("2KB", False)])
def test_lookup_is_broadcast_only_within_size_threshold(
    spark, facts, lookup, limit, broadcast
):
    with settings(spark, {BROADCAST_THRESHOLD_KEY: limit}):
        assert (
            "BroadcastHashJoin"
            in get_executed_plan(lookup_join(facts, lookup, ["key"]))
        ) == broadcast


def test_hot_key_is_spread_across_partitions(facts, lookup, as_if_large):
    joined_df = lookup_join(facts, lookup, ["key"])
    partition_sizes = [
        row["count"]
        for row in joined_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert max(partition_sizes) < 250


@pytest.mark.parametrize(
    ("in_memory", "expected"),
    [(True, {"hot", None, "unmatched"}), (False, {"hot", None})],
)
def test_hot_keys_are_detected_by_row_count_and_fraction(
    facts, as_if_large, in_memory, expected
):
    regular_df, hot_df = HotKeys(facts, ["key"], in_memory).split(facts)
    assert {row.key for row in hot_df.collect()} == expected
    assert to_multiset(regular_df) + to_multiset(hot_df) == to_multiset(facts)


def test_fact_table_shuffles_once_and_unpersists_on_exit(
    spark, facts, lookup, as_if_large
):
    with FactTable(facts, ["key"]) as table:
        plan_above_cache = get_executed_plan(table.join(lookup)).partition(
            "InMemoryTableScan"
        )[0]
        assert (
            "SortMergeJoin" in plan_above_cache and "Exchange" not in plan_above_cache
        )
    assert "InMemoryTableScan" not in get_executed_plan(table.join(lookup))
