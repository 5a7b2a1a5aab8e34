import random
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from linemill.jobs.words import find_cooccurring_words
from linemill.operators import pairs
from tests.helpers import to_multiset, frame, make_lines_df, stages_run


def brute_force_frequent_pairs(baskets, min_count):
    itemsets = [set(basket) for basket in baskets if basket]
    item_counts = Counter(item for items in itemsets for item in items)
    pair_counts = Counter(
        pair for items in itemsets for pair in combinations(sorted(items), 2)
    )
    return to_multiset(
        (a, b, count, item_counts[a], item_counts[b], len(itemsets))
        for (a, b), count in pair_counts.items()
        if count >= min_count
    )


def run_frequent_pairs(spark, baskets, min_count):
    df = frame(spark, [(basket,) for basket in baskets], "basket array<string>")
    return pairs.find_frequent_pairs(df, F.col("basket"), min_count)


@pytest.mark.parametrize("min_count", [1, 4])
def test_pair_counts_are_exact_for_small_and_large_itemsets(
    spark, monkeypatch, min_count
):
    monkeypatch.setattr(pairs, "TILE", 5)
    rng = random.Random(3)
    items = [f"i{number}" for number in range(30)]
    baskets = [rng.choices(items, k=rng.randrange(6)) for _ in range(150)]
    baskets += [rng.choices(items, k=18) for _ in range(7)]
    baskets += [None, baskets[-1], baskets[0]]
    assert to_multiset(
        run_frequent_pairs(spark, baskets, min_count)
    ) == brute_force_frequent_pairs(baskets, min_count)


def test_oversized_itemset_is_fully_counted_without_exploding_all_pairs(spark):
    items = [f"i{number:05d}" for number in range(40_000)]
    adjacent_pairs = [items[start : start + 2] for start in range(0, len(items), 2)]
    result_df = run_frequent_pairs(spark, [items, *adjacent_pairs], min_count=2)
    assert to_multiset(result_df.select("a", "b", "together")) == to_multiset(
        (*pair, 2) for pair in adjacent_pairs
    )


def test_tiled_explode_emits_each_pair_once(spark):
    items = [f"i{number:03d}" for number in range(2 * pairs.TILE + 1)]
    itemsets_df = frame(spark, [(items,), (["only"],), ([],)], "items array<string>")
    assert to_multiset(pairs.explode_pairs_tiled(itemsets_df)) == to_multiset(
        combinations(items, 2)
    )


def test_itemsets_are_shuffled_once(spark):
    rng = random.Random(7)
    items = [f"i{number}" for number in range(30)]
    baskets = [rng.sample(items, 8) for _ in range(12_000)]
    with stages_run(spark) as stages:
        actual = to_multiset(run_frequent_pairs(spark, baskets, min_count=5))
    assert actual == brute_force_frequent_pairs(baskets, min_count=5)
    assert sum(stage.shuffleWriteRecords() for stage in stages) < 1.2 * len(baskets)
    assert spark.conf.get("spark.sql.adaptive.enabled") == "true"


@pytest.mark.parametrize(
    "worded", [[], ["red fox", "fox red", " red\tfox red", "red", "a b"]]
)
def test_cooccurrence_counts_duplicate_and_reordered_lines_and_ignores_blank_lines(
    spark, worded
):
    lines_df = make_lines_df(spark, [*worded, None, "", " \t"])
    expected = [("fox", "red", 6, 6 * 10 / (6 * 8))] if worded else []
    assert find_cooccurring_words(lines_df.union(lines_df)).collect() == expected
