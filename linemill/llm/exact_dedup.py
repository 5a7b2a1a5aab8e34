"""Exact deduplication using an extendible hash index, stored as Parquet in shared storage.

Based on Fagin et al., "Extendible hashing", 1979. Each text is keyed by a 64-bit hash. The
directory maps the key's leading bits to a bucket (a key range) and doubles whenever an overflowing
bucket needs another bit to split. Each bucket is processed by a single task, which compares texts
byte for byte and chains distinct texts with the same key, so hash collisions never merge texts.
Rows are processed with built-in DataFrame functions only.
"""

from __future__ import annotations

import json
import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linemill.llm.corpus import (
    with_row_ids,
    repartition_by_keys,
    materialize,
    materialize_with_metrics,
)
from linemill.operators.skew import lookup_join
from linemill.plans.limits import get_shuffle_partitions
from linemill.plans.materialize import MaterializedFrame

BUCKET_BYTES = 128 * 2**20

# The directory is broadcast, so it is capped at 2**MAX_DEPTH slots. Past that, buckets grow instead.
MAX_DEPTH = 20

_BUCKETS_PER_TASK = 8
_SPARE_BITS = 2


class Bucket(NamedTuple):
    """The range of keys whose first `depth` bits equal `prefix`."""

    prefix: int
    depth: int

    def slots(self, depth: int) -> slice:
        """Return the slots that map to this bucket in a directory of the given depth."""
        return slice(
            self.prefix << depth - self.depth, self.prefix + 1 << depth - self.depth
        )


@dataclass(frozen=True)
class HashIndex:
    """An extendible hash index over distinct texts.

    `directory` has `2**depth` rows of `(slot, bucket, local_depth, crowded)`.

    `entries` has one row per distinct text: `(bucket, key, link, keeper, group_size, chained_text)`.
    `link` is the position in the key's collision chain, and `keeper` identifies the retained row.
    `chained_text` is set only on a hash collision, where lookups need it to tell the texts apart.
    """

    depth: int
    directory: DataFrame
    entries: MaterializedFrame


def mark_duplicates(
    docs: DataFrame,
    bucket_bytes: int = BUCKET_BYTES,
    key: Callable[[Column], Column] = F.xxhash64,
) -> DataFrame:
    """Return `(doc_id, keep_id, group_size, kept, text_sha256)` for every row.

    Texts are compared byte for byte, with null treated as empty. In each duplicate group, exactly
    one row is `kept`: the one with the largest id, even if that row is itself repeated. Null ids
    sort lowest. `key` hashes a text to 64 bits; hash quality affects only performance. Text is
    never truncated, extra columns are ignored, and empty input produces no rows.
    """
    rows = _with_hash_key(docs.select("doc_id", "text"), key)
    metadata_cols = [
        "number",
        "doc_id",
        "key",
        F.sha2("text", 256).alias("text_sha256"),
    ]
    keys = _materialize_keys(rows, metadata_cols)
    entries = build_index(rows, keys, bucket_bytes).entries
    has_collision = F.col("chained_text").isNotNull()
    group_size = F.col("group_size")

    # Without a collision, all texts with a key are known to be equal, so the key alone can be joined.
    duplicates = entries.where(
        ~has_collision & (group_size > 1), entries.figures["copied"]
    )
    joined = lookup_join(
        keys.frame, duplicates.select("key", "keeper", group_size), ["key"], "left"
    )
    if entries.figures["chained"]:
        collisions = entries.frame.where(has_collision).withColumnRenamed(
            "chained_text", "text"
        )
        matched = lookup_join(rows, collisions, ["key", "text"])
        non_colliding = lookup_join(
            joined, collisions.select("key").distinct(), ["key"], "left_anti"
        )
        joined = non_colliding.drop("size").unionByName(
            matched.select(*metadata_cols, "keeper", group_size)
        )

    survivor = F.coalesce("keeper", F.struct("number", "doc_id"))
    return joined.select(
        "doc_id",
        survivor["doc_id"].alias("keep_id"),
        F.coalesce(group_size, F.lit(1)).alias("group_size"),
        (survivor["number"] == F.col("number")).alias("kept"),
        "text_sha256",
    )


def drop_duplicates(docs: DataFrame, bucket_bytes: int = BUCKET_BYTES) -> DataFrame:
    """Return the rows that `mark_duplicates` marks as `kept`, preserving all columns.

    The retained rows are stored in the index itself, so the texts are shuffled only once.
    """
    rows = _with_hash_key(docs, F.xxhash64)
    index = build_index(
        rows, _materialize_keys(rows, ["key"]), bucket_bytes, with_rows=True
    )
    return index.entries.frame.select("keeper.row.*")


def build_directory(prefix_sizes: Sequence[int], capacity: float) -> list[Bucket]:
    """Return the bucket for each slot, splitting from a single bucket until none overflows.

    `prefix_sizes` holds the data size for each key prefix at the maximum allowed depth.
    """
    max_depth = len(prefix_sizes).bit_length() - 1
    cumulative_sizes = [0, *accumulate(prefix_sizes)]

    def needs_split(bucket: Bucket) -> bool:
        span = bucket.slots(max_depth)
        return (
            bucket.depth < max_depth
            and cumulative_sizes[span.stop] - cumulative_sizes[span.start] > capacity
        )

    directory = [Bucket(0, 0)]
    while to_split := set(filter(needs_split, directory)):
        directory = [
            (
                Bucket(2 * bucket.prefix + bit, bucket.depth + 1)
                if bucket in to_split
                else bucket
            )
            for bucket in directory
            for bit in (0, 1)
        ]
    return directory


def build_index(
    rows: DataFrame,
    keys: MaterializedFrame,
    bucket_bytes: int = BUCKET_BYTES,
    with_rows: bool = False,
) -> HashIndex:
    """Build a hash index from `with_row_ids` output that has an added `key` column.

    `keys` holds each row's `key` and `size`, with the total size as a metric. Each `keeper` struct
    contains the retained row's `number` and `doc_id`, plus the full `row` if `with_rows` is set.
    """
    candidate = F.struct("number", "doc_id")
    if with_rows:
        candidate = candidate.withField("row", _with_text(F.col("row"), F.lit("")))
    total_bytes = keys.figures["size"] or 1
    target_bytes = total_bytes / (
        _BUCKETS_PER_TASK * get_shuffle_partitions(rows.sparkSession)
    )
    capacity = min(bucket_bytes, target_bytes)
    depth, directory, has_skew = _materialize_directory(
        keys.frame, total_bytes, capacity
    )

    bucketed = rows.join(
        F.broadcast(directory), _directory_slot(depth) == F.col("slot")
    ).select(
        "crowded",
        "bucket",
        "key",
        "text",
        candidate.alias("keeper"),
        F.lit(1).cast("bigint").alias("group_size"),
    )
    shuffle_input = bucketed.where(~F.col("crowded")).drop("crowded")
    if has_skew:
        # Splitting cannot separate duplicates, so pre-aggregate skewed buckets before repartitioning.
        shuffle_input = shuffle_input.unionByName(
            _merge_duplicate_entries(bucketed.where("crowded"))
        )

    survivor = F.col("keeper")
    if with_rows:
        survivor = survivor.withField("row", _with_text(survivor["row"], F.col("text")))
    key_window = Window.partitionBy("bucket", "key")
    partitioned = repartition_by_keys(
        shuffle_input, min(math.ceil(total_bytes / bucket_bytes), 2**depth), "bucket"
    )
    entries = _merge_duplicate_entries(partitioned).select(
        "bucket",
        "key",
        F.row_number().over(key_window.orderBy("text")).alias("link"),
        survivor.alias("keeper"),
        "group_size",
        F.when(F.count("*").over(key_window) > 1, F.col("text")).alias("chained_text"),
    )
    metrics = {
        "chained": F.count("chained_text"),
        "copied": F.count_if(F.col("group_size") > 1),
    }
    return HashIndex(depth, directory, materialize_with_metrics(entries, **metrics))


def _with_hash_key(docs: DataFrame, key: Callable[[Column], Column]) -> DataFrame:
    return with_row_ids(docs, nulls_first=True).withColumn(
        "key", key(F.col("text")).cast("bigint")
    )


def _materialize_keys(
    rows: DataFrame, columns: Sequence[Column | str]
) -> MaterializedFrame:
    with_sizes = rows.select(*columns, (F.octet_length("text") + 1).alias("size"))
    return materialize_with_metrics(with_sizes, size=F.sum("size"))


def _with_text(row: Column, text: Column) -> Column:
    """Replace the struct's `text` field unless it is null. Used to avoid shuffling text twice."""
    return row.withField("text", F.when(row["text"].isNotNull(), text))


def _materialize_directory(
    keys: DataFrame, total_bytes: int, capacity: float
) -> tuple[int, DataFrame, bool]:
    """Return the directory's depth, its table, and whether any bucket is skewed by duplicates."""
    max_depth = min(
        MAX_DEPTH, math.ceil(math.log2(total_bytes / capacity)) + _SPARE_BITS
    )
    key_sizes = keys.groupBy("key").agg(
        F.max("size").alias("one"), F.sum("size").alias("all")
    )
    distinct_sizes = [0] * 2**max_depth
    raw_sizes = [0] * 2**max_depth
    for slot, distinct_size, raw_size in (
        key_sizes.groupBy(_directory_slot(max_depth)).sum("one", "all").collect()
    ):
        distinct_sizes[slot], raw_sizes[slot] = distinct_size, raw_size

    buckets = build_directory(distinct_sizes, capacity)
    depth = len(buckets).bit_length() - 1
    skewed = {
        b for b in set(buckets) if sum(raw_sizes[b.slots(max_depth)]) > 2 * capacity
    }
    bucket_rows = [
        [b.slots(depth).start, b.depth, int(b in skewed)]
        for b in dict.fromkeys(buckets)
    ]
    bucket, local_depth, is_skewed = (F.col("col")[field] for field in range(3))
    last_slot = bucket + F.pow(2, depth - local_depth).cast("bigint") - 1
    directory = (
        keys.sparkSession.range(0, 1, numPartitions=1)
        .select(
            F.explode(
                F.from_json(F.lit(json.dumps(bucket_rows)), "array<array<bigint>>")
            )
        )
        .select(
            F.explode(F.sequence(bucket, last_slot)).alias("slot"),
            bucket.alias("bucket"),
            local_depth.alias("local_depth"),
            (is_skewed == 1).alias("crowded"),
        )
    )
    return depth, materialize(directory), bool(skewed)


def _directory_slot(depth: int) -> Column:
    return F.shiftrightunsigned(F.shiftrightunsigned("key", 1), 63 - depth)


def _merge_duplicate_entries(entries: DataFrame) -> DataFrame:
    return entries.groupBy("bucket", "key", "text").agg(
        F.max_by("keeper", "keeper.number").alias("keeper"),
        F.sum("group_size").alias("group_size"),
    )
