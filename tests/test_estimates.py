"""Check that approximate queries stay within their error bounds relative to exact results."""

import random
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from linemill.operators import sketches
from linemill.operators.records import parse_visits
from linemill.queries import dedup, integers, pairs, visits
from linemill.sources.inputs import load_table
from tests.helpers import to_multiset, frame


@pytest.fixture(params=["sample", "awkward"])
def folder(request, data_dir, awkward_dir):
    return awkward_dir if request.param == "awkward" else str(data_dir / "sf0.1")


def assert_rank_is_close(sorted_values, value, target_rank, tolerance):
    lower_rank = bisect_left(sorted_values, value)
    upper_rank = bisect_right(sorted_values, value)
    assert lower_rank < upper_rank, "the value must occur"
    assert (
        lower_rank <= target_rank + tolerance and upper_rank >= target_rank - tolerance
    )


def test_approx_sort_boundaries(spark, folder):
    sorted_values = sorted(
        row.value for row in integers.parsed_integers(spark, folder).collect()
    )
    boundaries = sorted(integers.approx_sort_boundaries(spark, folder).collect())
    assert [row.cut_no for row in boundaries] == list(range(1, 64))
    assert [row.boundary for row in boundaries] == sorted(
        row.boundary for row in boundaries
    )
    for cut_no, boundary, total in boundaries:
        assert total == len(sorted_values)
        assert_rank_is_close(
            sorted_values, boundary, cut_no * total / 64, total / 1000 + 1
        )


def test_approx_percentiles_per_key(spark, folder):
    values_by_key = defaultdict(list)
    for row in pairs.parsed_first_pairs(spark, folder).collect():
        values_by_key[row.first].append(row.second)
    estimates = pairs.approx_pair_percentiles(spark, folder).collect()
    assert sorted(row.first for row in estimates) == sorted(values_by_key)
    for key, count, median, p95 in estimates:
        assert count == len(values_by_key[key]) and median <= p95
        assert_rank_is_close(
            sorted(values_by_key[key]), median, 0.5 * count, count / 100 + 1
        )
        assert_rank_is_close(
            sorted(values_by_key[key]), p95, 0.95 * count, count / 100 + 1
        )


def test_approx_distinct_visitors(spark, folder):
    addresses_by_period = defaultdict(set)
    for visit in (
        parse_visits(load_table(spark, folder, "visit_lines")).accepted().collect()
    ):
        for period in (visit.day.isoformat(), visit.day.isoformat()[:7], "all"):
            addresses_by_period[period].add(visit.address)
    exact_counts = {
        period: len(addresses) for period, addresses in addresses_by_period.items()
    }
    estimates = dict(visits.approx_distinct_visitors(spark, folder).collect())
    assert estimates == pytest.approx(exact_counts, rel=0.05, abs=2)


def test_approx_seen_lines_has_no_false_negatives_and_few_false_positives(
    spark, folder
):
    historical_lines, new_lines = set(), set()
    for row in load_table(spark, folder, "visit_lines").dropna().collect():
        (historical_lines if row.arrived_at < datetime(2024, 3, 1) else new_lines).add(
            row.line
        )
    results = dedup.approx_seen_lines(spark, folder).collect()
    flagged_lines = {line for line, maybe_seen in results if maybe_seen}
    assert sorted(line for line, _ in results) == sorted(new_lines)
    assert flagged_lines >= new_lines & historical_lines
    assert (
        len(flagged_lines - historical_lines)
        <= 0.02 * len(new_lines - historical_lines) + 5
    )


def test_empty_bloom_filter_matches_nothing(spark):
    bloom_filter = sketches.build_bloom_filter(frame(spark, [], "line string"), "line")
    probes_df = frame(spark, [("",), ("a",)], "line string")
    result_df = sketches.probe_bloom_filter(probes_df, "line", bloom_filter, "seen")
    assert to_multiset(result_df) == to_multiset([("", False), ("a", False)])


def test_finds_frequent_values_in_long_tailed_data(spark):
    values = (
        ["edge"] * 100
        + ["below"] * 99
        + ["top"] * 3000
        + [f"r{n}" for n in range(6801)]
    )
    random.Random(5).shuffle(values)
    df = frame(
        spark, [(value,) for value in [*values, None]], "value string"
    ).repartition(4)
    result_df = sketches.find_frequent_values(df, "value", one_in=100).where(
        F.col("total") == len(values)
    )
    assert to_multiset(result_df.drop("total")) == to_multiset(
        Counter(values).most_common(2)
    )
