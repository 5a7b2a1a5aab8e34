"""Partition a table into shards, minimizing the largest shard without splitting any group.

Rows are ordered by the digest of their group key, and each shard is a contiguous slice of that
order. A binary search finds the minimum capacity at which greedy packing fits within the shard
count, and that packing determines the cut points.

The search avoids collecting every group. It works on *ranges*, which aggregate all groups sharing a
digest prefix, and uses Spark to expand only the ranges that contain a cut. An unexpanded range is
treated as splittable anywhere, which can only underestimate the capacity, so once no cut falls
inside one the capacity is both feasible and minimal. Rows are processed only by built-in DataFrame
functions.
"""

from __future__ import annotations

import json
from bisect import bisect_left, bisect_right
from collections.abc import Sequence
from itertools import accumulate, pairwise
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linemill.llm.corpus import materialize, text_or_empty
from linemill.operators.ordering import add_global_position

# Hex digits added to a range's prefix when it is expanded, giving at most 256 subranges.
_DIGITS_PER_LEVEL = 2


class GroupRange(NamedTuple):
    """Totals for the groups sharing a digest prefix. `atomic` means there is only one group."""

    prefix: str
    size: int
    rows: int
    atomic: bool


def assign_shards(
    df: DataFrame,
    num_shards: int,
    group: Column,
    size: Column,
    order: Column | None = None,
) -> DataFrame:
    """Add a zero-based `shard` and `slot`, the row's gapless zero-based position in its shard.

    Rows with the same `group` share a shard and get consecutive slots, sorted by `order` if given,
    with ties broken arbitrarily. A null group is treated as the empty string. A `size` that is null
    or below 1 counts as 1. Shards are empty only if there are fewer groups than shards. Existing
    `shard` and `slot` columns are replaced and all others kept. Empty input gives empty output.
    """
    if num_shards < 1:
        raise ValueError("there must be at least one shard")
    keyed = materialize(
        df.select(
            F.struct("*").alias("row"),
            F.sha2(F.coalesce(group.cast("string"), F.lit("")), 256).alias("digest"),
            F.greatest(size.cast("bigint"), F.lit(1)).alias("size"),
            (F.lit(0) if order is None else order).alias("order"),
            F.monotonically_increasing_id().alias("tag"),
        )
    )
    shard_offsets = _compute_shard_offsets(keyed, num_shards)
    positioned = add_global_position(
        keyed.drop("size"), ["digest", "order"], spread_by=["tag"]
    )
    shard, slot = _find_shard_and_slot(F.col("position") - 1, shard_offsets)
    sharded_row = F.col("row").withField("shard", shard).withField("slot", slot)
    return positioned.select(sharded_row.alias("row")).select("row.*")


def write_shards(docs: DataFrame, path: str, num_shards: int) -> None:
    """Write documents to a new path as Parquet partitioned by shard, co-locating identical texts."""
    text = text_or_empty()
    sharded = assign_shards(
        docs, num_shards, text, F.octet_length(text) + 1, F.col("doc_id")
    )
    sharded.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )


def compute_greedy_cuts(
    ends: Sequence[int], atomic: Sequence[bool], capacity: int, num_shards: int
) -> list[int]:
    """Return each shard's end offset when shards are filled greedily up to `capacity`."""
    cuts, cut = [], 0
    for _ in range(num_shards):
        cut = min(cut + capacity, ends[-1])
        idx = bisect_right(ends, cut)
        if idx < len(ends) and atomic[idx]:
            cut = ends[idx - 1] if idx else 0
        cuts.append(cut)
    return cuts


def find_min_capacity(
    ends: Sequence[int], atomic: Sequence[bool], num_shards: int
) -> int:
    """Binary search for the smallest capacity at which greedy packing fits all ranges."""
    total = ends[-1]
    return bisect_left(
        range(total + 1),
        total,
        key=lambda capacity: compute_greedy_cuts(ends, atomic, capacity, num_shards)[
            -1
        ],
    )


def _compute_shard_offsets(keyed: DataFrame, num_shards: int) -> list[int]:
    """Return the starting row offset of each non-empty shard."""
    ranges = _expand_ranges(keyed, {""})
    while ranges:
        ends = list(accumulate(r.size for r in ranges))
        atomic = [r.atomic for r in ranges]
        cuts = compute_greedy_cuts(
            ends, atomic, find_min_capacity(ends, atomic, num_shards), num_shards
        )
        cuts = _split_largest_shards(sorted({0, *cuts}), ends, atomic, num_shards)
        prefixes_to_expand = {
            ranges[bisect_right(ends, cut)].prefix for cut in set(cuts) - {0, *ends}
        }
        if not prefixes_to_expand:
            row_offsets = [0, *accumulate(r.rows for r in ranges)]
            return [row_offsets[bisect_right(ends, cut)] for cut in cuts[:-1]]
        unchanged = [r for r in ranges if r.prefix not in prefixes_to_expand]
        ranges = sorted(unchanged + _expand_ranges(keyed, prefixes_to_expand))
    return [0]


def _split_largest_shards(
    cuts: list[int], ends: Sequence[int], atomic: Sequence[bool], num_shards: int
) -> list[int]:
    """Halve the largest splittable shards while any shard is unused, e.g. due to a skewed group."""

    def find_split_point(low: int, high: int) -> int:
        mid = (low + high) // 2
        idx = bisect_right(ends, mid)
        points = (ends[idx - 1] if idx else 0, ends[idx]) if atomic[idx] else (mid,)
        interior_points = [point for point in points if low < point < high]
        return min(interior_points, key=lambda point: abs(point - mid), default=0)

    while len(cuts) <= num_shards:
        candidates = [
            (high - low, cut)
            for low, high in pairwise(cuts)
            if (cut := find_split_point(low, high))
        ]
        if not candidates:
            break
        cuts = sorted([*cuts, max(candidates)[1]])
    return cuts


def _expand_ranges(keyed: DataFrame, prefixes: set[str]) -> list[GroupRange]:
    """Return the sorted subranges one level below the given prefixes."""
    digest = F.col("digest")
    child_prefixes = [
        F.when(
            digest.substr(1, length).isin(
                [prefix for prefix in prefixes if len(prefix) == length]
            ),
            digest.substr(1, length + _DIGITS_PER_LEVEL),
        )
        for length in set(map(len, prefixes))
    ]
    totals = (
        keyed.select(F.coalesce(*child_prefixes).alias("prefix"), "digest", "size")
        .where(F.col("prefix").isNotNull())
        .groupBy("prefix")
        .agg(F.sum("size"), F.count("*"), F.min(digest) == F.max(digest))
    )
    return sorted(GroupRange(*row) for row in totals.collect())


def _find_shard_and_slot(
    row_index: Column, shard_offsets: Sequence[int]
) -> tuple[Column, Column]:
    """Return the shard and slot of a row index by binary search over the shard offsets."""
    offsets = F.from_json(F.lit(json.dumps(shard_offsets)), "array<bigint>")
    steps = F.array(
        *(F.lit(2**bit) for bit in reversed(range(len(shard_offsets).bit_length())))
    )
    shard = F.aggregate(
        steps,
        F.lit(0),
        lambda idx, step: F.when(
            F.get(offsets, idx + step) <= row_index, idx + step
        ).otherwise(idx),
    )
    return shard, row_index - F.get(offsets, shard)
