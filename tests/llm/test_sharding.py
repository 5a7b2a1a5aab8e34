import random
import zlib
from collections import Counter, defaultdict
from functools import cache
from itertools import accumulate, groupby

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from linemill.llm.queries import balanced_shards
from linemill.llm.sharding import assign_shards, find_min_capacity, write_shards
from tests.helpers import to_multiset, frame, write_parquet
from tests.llm.corpora import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_DOCUMENTS,
    documents,
    generate_text,
)


def brute_force_optimal_sharding(sizes, num_shards):
    @cache
    def min_capacity(start, remaining_shards):
        if remaining_shards == 1 or start == len(sizes):
            return sum(sizes[start:])
        ends = range(start + 1, len(sizes) + 1)
        return min(
            max(sum(sizes[start:end]), min_capacity(end, remaining_shards - 1))
            for end in ends
        )

    return min_capacity(0, num_shards)


def count_required_shards(sizes, capacity):
    num_shards, remaining_capacity = 0, 0
    for size in sizes:
        if size > remaining_capacity:
            num_shards = num_shards + 1
            remaining_capacity = capacity
        remaining_capacity -= size
    return num_shards


def collect_shard_assignments(spark, rows, num_shards):
    df = frame(spark, rows, "name string, bytes bigint")
    assignments = assign_shards(df, num_shards, F.col("name"), F.col("bytes")).collect()
    assert to_multiset(row[:2] for row in assignments) == to_multiset(rows)
    return sorted(assignments, key=lambda row: (row.shard, row.slot))


@given(st.lists(st.integers(1, 50), min_size=1, max_size=12), st.integers(1, 5))
def test_min_capacity_matches_brute_force(sizes, num_shards):
    capacity = find_min_capacity(
        list(accumulate(sizes)), [True] * len(sizes), num_shards
    )
    assert capacity == brute_force_optimal_sharding(sizes, num_shards)


@pytest.mark.parametrize("copies", [0, 3000])
def test_minimizes_max_shard_size_with_intact_groups_and_contiguous_slots(
    spark, as_if_large, copies
):
    rng = random.Random(copies)
    rows = [
        (f"g{rng.randrange(5000)}", int(rng.paretovariate(2) * 50)) for _ in range(6000)
    ]
    assignments = collect_shard_assignments(spark, rows + [("hot", 90)] * copies, 16)

    slots_by_shard = defaultdict(list)
    bytes_by_shard = Counter()
    for row in assignments:
        slots_by_shard[row.shard].append(row.slot)
        bytes_by_shard[row.shard] += row.bytes
    assert list(slots_by_shard) == list(range(16))
    assert all(slots == list(range(len(slots))) for slots in slots_by_shard.values())

    groups = [
        list(members)
        for _, members in groupby(assignments, lambda row: (row.name, row.shard))
    ]
    assert len(groups) == len({row.name for row in assignments})
    group_sizes = [sum(row.bytes for row in group) for group in groups]
    max_shard_size = max(bytes_by_shard.values())
    assert (
        max_shard_size == max(group_sizes)
        or count_required_shards(group_sizes, max_shard_size - 1) > 16
    )


def test_handles_nulls_and_fewer_groups_than_shards(spark):
    assignments = collect_shard_assignments(
        spark, [("a", 5), (None, None), ("", 0), ("b", 1), ("a", 5)], 8
    )
    assert {row.shard for row in assignments} == {0, 1, 2}
    assert len({row.shard for row in assignments if not row.name}) == 1


def test_write_shards_partitions_output_by_shard(spark, tmp_path):
    rows = [(n, generate_text(n % 30, 10)) for n in range(60)] + [(None, None)]
    write_shards(documents(spark, rows), str(tmp_path / "out"), 3)
    assert sorted(path.name for path in (tmp_path / "out").glob("shard=*")) == [
        "shard=0",
        "shard=1",
        "shard=2",
    ]
    assert to_multiset(
        spark.read.parquet(str(tmp_path / "out")).select("doc_id", "text")
    ) == to_multiset(rows)


def test_balanced_shards_query_reports_sizes_and_checksums(spark, tmp_path):
    write_parquet(tmp_path / "documents.parquet", EDGE_CASE_DOCUMENTS, DOCUMENTS_SCHEMA)
    result = balanced_shards(spark, str(tmp_path)).drop("shard", "slot")
    encoded = [(doc_id, (text or "").encode()) for doc_id, text in EDGE_CASE_DOCUMENTS]
    assert to_multiset(result) == to_multiset(
        (n, len(b) + 1, zlib.crc32(b), "bytes", None) for n, b in encoded
    )


def test_slots_are_independent_of_input_partitioning(spark):
    rows = [(n, generate_text(n % 7, 3)) for n in range(50)]
    single_partition_df, multi_partition_df = (
        assign_shards(
            documents(spark, rows, num_partitions),
            3,
            F.col("text"),
            F.lit(1),
            F.col("doc_id"),
        )
        for num_partitions in (1, 4)
    )
    assert to_multiset(single_partition_df) == to_multiset(multi_partition_df)
