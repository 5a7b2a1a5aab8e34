"""Exact co-occurrence counts for items in sets, such as the words in a line."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linemill.operators.ordering import add_global_position
from linemill.operators.packing import coalesce_batches, serialize_batch, unpack
from linemill.operators.skew import lookup_join, get_partition_keys
from linemill.plans.limits import (
    get_shuffle_partitions,
    get_rows_per_task,
    estimate_num_partitions,
)
from linemill.plans.materialize import (
    MaterializedFrame,
    known_partitioning,
    materialize,
    materialize_as_table,
    materialize_with_stats,
)

# Maximum number of items per tile side, which bounds the pairs generated from one row.
TILE = 128

# Factors for sizing tasks: a set uses more memory than a typical row, and an encoded pair uses less.
_ROWS_PER_SET = 3
_PAIRS_PER_ROW = 4

_ITEMS_PER_CHUNK = 16_384
_ID_BITS = 32
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def explode_pairs(sets: DataFrame) -> DataFrame:
    """Explode `items` into one `(a, b)` row per pair, where `a` precedes `b` in the array.

    The cost per row is quadratic in the array length, so callers must ensure the arrays are short.
    """
    other_cols = [name for name in sets.columns if name != "items"]
    exploded = sets.select("*", F.posexplode("items").alias("_index", "a"))
    subsequent_items = F.slice("items", F.col("_index") + 2, F.array_size("items"))
    return exploded.select(*other_cols, "a", F.explode(subsequent_items).alias("b"))


def explode_pairs_tiled(sets: DataFrame) -> DataFrame:
    """Explode pairs like `explode_pairs`, for sorted arrays of any length.

    Each set's pairs are split into `TILE` by `TILE` tiles, which are distributed across all tasks.
    """
    pairs = (
        _split_into_tiles(sets)
        .withColumn("a", F.explode("a"))
        .withColumn("b", F.explode("b"))
    )
    return pairs.where(F.col("a") < F.col("b"))


def find_frequent_pairs(df: DataFrame, items: Column, min_count: int) -> DataFrame:
    """Find the pairs `a < b` that co-occur in the `items` array of at least `min_count` rows.

    Returns `(a, b, together, a_count, b_count, sets)`, counting the rows that contain both items,
    each item, and any item. Counts are exact, but most pairs of a long array are never generated:

    - Duplicate rows are expanded once, and items in fewer than `min_count` sets are pruned.
    - If long sets (more than `TILE` items) account for most pairs, they are expanded only over
      items that occur in at least `min_count` long sets. Any other frequent pair must also occur in
      a short set, so it is found there and its count in the long sets is looked up.

    Entire rows are shuffled, so `df` should contain only the columns that `items` needs.
    """
    spark = df.sparkSession
    set_size = F.array_size("items")
    is_long = F.col("long")
    tasks = estimate_num_partitions(spark, _ROWS_PER_SET * df.count())
    partition_keys = F.from_json(
        F.lit(str(get_partition_keys(spark, tasks))), "array<bigint>"
    )
    pairs_per_set = set_size.cast("double") * (set_size - 1) / 2
    partition_key = partition_keys[
        F.pmod(F.xxhash64("*"), F.array_size(partition_keys))
    ]
    # Shuffle the rows before building their larger arrays. The sets then stay partitioned by `part`.
    deduplicated = (
        df.withColumn("_part", partition_key)
        .repartition(tasks, "_part")
        .groupBy("_part", *df.columns)
        .agg(F.count("*").alias("_weight"))
    )
    # Ids are assigned during materialisation, so set and item ids stay stable across reads.
    with known_partitioning(spark):
        sets = materialize_with_stats(
            deduplicated.select("_part", "_weight", F.array_distinct(items))
            .toDF("part", "weight", "items")
            .withColumn("set_id", F.monotonically_increasing_id())
            .withColumn("long", set_size > TILE),
            filled=F.sum(F.when(set_size > 0, F.col("weight"))),
            short_pairs=F.coalesce(F.sum(F.when(~is_long, pairs_per_set)), F.lit(0.0)),
            long_pairs=F.coalesce(F.sum(F.when(is_long, pairs_per_set)), F.lit(0.0)),
        )
    partition_item_counts = materialize_as_table(
        sets.frame.select("part", "weight", "long", F.explode("items").alias("item"))
        .groupBy("part", "item")
        .agg(
            F.sum("weight").alias("count"),
            F.sum(F.when(is_long, F.col("weight")).otherwise(0)).alias("in_long"),
        )
    )
    # `unseen` is an upper bound on what pruned long sets could add to the count of an item's pairs.
    prune_long_sets = sets.figures["long_pairs"] > sets.figures["short_pairs"]
    long_set_count = F.sum("in_long")
    pruned_count = F.when(
        F.lit(prune_long_sets) & (long_set_count < min_count), long_set_count
    ).otherwise(0)
    frequent_items = materialize(
        partition_item_counts.groupBy("item")
        .agg(
            F.sum("count").alias("count"),
            long_set_count.alias("in_long"),
            pruned_count.alias("unseen"),
        )
        .where(F.col("count") >= min_count)
    )
    vocabulary = materialize_with_stats(
        add_global_position(frequent_items, ["in_long", "item"], name="id")
    )
    item_ids = lookup_join(
        partition_item_counts.select("part", "item"), vocabulary, ["item"]
    )
    pairs = pair_counts = _count_encoded_pairs(
        _encode_items(sets.frame, item_ids, tasks), vocabulary, min_count
    )
    for side in ("a", "b"):
        entry = F.struct("item", "count").alias(f"{side}_entry")
        item_lookup = vocabulary.select(F.col("id").alias(side), entry)
        pairs = lookup_join(pairs, item_lookup, [side], skewed_like=pair_counts)
    min_entry = F.least("a_entry", "b_entry")
    max_entry = F.greatest("a_entry", "b_entry")
    return pairs.select(
        min_entry["item"].alias("a"),
        max_entry["item"].alias("b"),
        "together",
        min_entry["count"].alias("a_count"),
        max_entry["count"].alias("b_count"),
        F.lit(sets.figures["filled"]).cast("bigint").alias("sets"),
    )


def _split_into_tiles(sets: DataFrame) -> DataFrame:
    """Replace `items` with one row per pair of slices `(a, b)`, where `b` is `a` or a later slice."""
    other_cols = [name for name in sets.columns if name != "items"]

    def explode_tile_starts(start: Column) -> Column:
        return F.explode(F.sequence(start, F.array_size("items"), F.lit(TILE)))

    return (
        sets.where(F.array_size("items") > 1)
        .withColumn("_row", explode_tile_starts(F.lit(1)))
        .withColumn("_column", explode_tile_starts(F.col("_row")))
        .select(
            *other_cols,
            F.slice("items", F.col("_row"), TILE).alias("a"),
            F.slice("items", F.col("_column"), TILE).alias("b"),
        )
        .repartition(get_shuffle_partitions(sets.sparkSession))
    )


def _encode_items(sets: DataFrame, item_ids: DataFrame, tasks: int) -> DataFrame:
    """Dictionary-encode `items` as sorted ids, cogrouping each `part` with only the ids it needs."""

    def encode_partition(partition: pa.Table, lookup: pa.Table) -> pa.Table:
        items = partition["items"].combine_chunks()
        lookup_indices = pc.index_in(items.flatten(), lookup["item"])
        ids = lookup["id"].take(lookup_indices.drop_null()).to_numpy()
        offsets = np.append(0, np.cumsum(items.value_lengths().fill_null(0)))
        encoded_offsets = np.append(0, np.cumsum(lookup_indices.is_valid()))[offsets]
        row_prefix = (
            np.repeat(np.arange(len(items)), np.diff(encoded_offsets)) << _ID_BITS
        )
        encoded = pa.ListArray.from_arrays(
            encoded_offsets,
            pa.array(np.sort(row_prefix + ids) - row_prefix, pa.int32()),
        )
        return partition.select(["set_id", "weight", "long"]).append_column(
            "items", encoded
        )

    grouped_sets, grouped_ids = (
        df.repartition(tasks, "part").groupBy("part")
        for df in (sets, item_ids.select("part", "item", "id"))
    )
    schema = "set_id bigint, weight bigint, long boolean, items array<int>"
    return materialize(
        grouped_sets.cogroup(grouped_ids).applyInArrow(encode_partition, schema)
    )


def _count_encoded_pairs(
    encoded_sets: DataFrame, vocabulary: MaterializedFrame, min_count: int
) -> DataFrame:
    """Return `(a, b, together)` by item id. Ids follow `in_long`, so `a` is in no more long sets than `b`."""
    # Items with the same `unseen` value have contiguous ids, and `unseen` is below `min_count`.
    pruned_groups = vocabulary.frame.where(F.col("unseen") > 0).groupBy("unseen")
    id_ranges = sorted(pruned_groups.agg(F.min("id"), F.max("id")).collect())
    min_pruned_id, max_pruned_id = (
        (id_ranges[0][1], id_ranges[-1][2]) if id_ranges else (1, 0)
    )
    range_starts = np.array([start for _, start, _ in id_ranges] + [max_pruned_id + 1])
    thresholds = min_count - np.array(
        [0, *(pruned_count for pruned_count, _, _ in id_ranges), 0]
    )

    long_sets = encoded_sets.where("long")
    set_size = F.array_size("items")
    pruned_sets = long_sets.select(
        "weight", F.filter("items", lambda item: item > max_pruned_id).alias("items")
    )
    short_sets = encoded_sets.where(~F.col("long")).select("weight", "items")
    expected_pairs = (
        short_sets.union(pruned_sets)
        .agg(F.sum(set_size.cast("double") * (set_size - 1) / 2))
        .first()[0]
    )
    is_off_diagonal = F.col("a")[0] != F.col("b")[0]
    tiles = _split_into_tiles(pruned_sets).select(
        "weight",
        F.when(is_off_diagonal, F.concat("a", "b")).otherwise(F.col("a")),
        F.when(is_off_diagonal, F.array_size("a")).otherwise(0),
    )
    candidates = materialize_as_table(
        _sum_pair_weights(
            short_sets.withColumn("split", F.lit(0)).union(tiles),
            expected_pairs or 0,
            lambda a: thresholds[np.searchsorted(range_starts, a, "right")],
        )
    )
    is_pruned = F.col("a").between(min_pruned_id, max_pruned_id)
    complete_counts = candidates.where(~is_pruned).withColumnRenamed(
        "weight", "together"
    )
    if not id_ranges:
        return complete_counts
    long_set_items = long_sets.select("set_id", "weight", F.explode("items").alias("a"))
    partial_counts = candidates.where(is_pruned)
    sets_with_a = lookup_join(
        partial_counts.select("a", "b"), long_set_items.where(is_pruned), ["a"]
    )
    sets_with_b = long_set_items.select("set_id", F.col("a").alias("b"))
    sets_with_both = lookup_join(sets_with_a, sets_with_b, ["set_id", "b"], "left_semi")
    merged_counts = materialize(
        partial_counts.union(sets_with_both.select("a", "b", "weight"))
        .groupBy("a", "b")
        .agg(F.sum("weight").alias("together"))
        .where(F.col("together") >= min_count)
    )
    return merged_counts.union(complete_counts)


def _sum_pair_weights(
    tiles: DataFrame,
    expected_pairs: float,
    get_threshold: Callable[[np.ndarray], np.ndarray],
) -> DataFrame:
    """Sum pair weights over all tiles, returning `(a, b, weight)` where `weight >= get_threshold(a)`.

    Most pairs occur once, so map-side aggregation removes few rows. Pairs are therefore shuffled as
    sorted, delta-encoded, compressed integers, with the bucket count based on `expected_pairs`.
    """
    spark = tiles.sparkSession
    pairs_per_batch = _PAIRS_PER_ROW * get_rows_per_task(spark)
    tasks = estimate_num_partitions(spark, expected_pairs / _PAIRS_PER_ROW)
    bucket_keys = get_partition_keys(spark, tasks)

    def map_to_buckets(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair_batches = (
            pairs for batch in batches for pairs in _generate_tile_pairs(batch)
        )
        for batch in coalesce_batches(pair_batches, pairs_per_batch):
            pair_keys, weights = _sum_weights_by_key(
                batch["pair"].to_numpy(), batch["weight"].to_numpy()
            )
            hashes = (
                pair_keys.view(np.uint64) * _HASH_MULTIPLIER >> np.uint64(_ID_BITS)
            ).astype(np.uint32)
            bucket_ids = (hashes % len(bucket_keys)).astype(
                np.min_scalar_type(len(bucket_keys))
            )
            sort_order, bucket_sizes = np.argsort(
                bucket_ids, kind="stable"
            ), np.bincount(bucket_ids)
            payloads = {
                key: serialize_batch(
                    pa.record_batch(
                        {
                            "step": np.diff(pair_keys[indices], prepend=0),
                            "weight": weights[indices],
                        }
                    )
                )
                for key, indices in zip(
                    bucket_keys, np.split(sort_order, np.cumsum(bucket_sizes))
                )
                if len(indices)
            }
            yield pa.record_batch(
                {"bucket": list(payloads), "packed": list(payloads.values())}
            )

    def reduce_bucket(bucket: pa.Table) -> pa.Table:
        batches = [unpack(payload) for payload in bucket["packed"]]
        pair_keys, weights = _sum_weights_by_key(
            np.concatenate([np.cumsum(batch["step"].to_numpy()) for batch in batches]),
            np.concatenate([batch["weight"].to_numpy() for batch in batches]),
        )
        meets_threshold = weights >= get_threshold(pair_keys >> _ID_BITS)
        a, b = np.divmod(pair_keys[meets_threshold], 2**_ID_BITS)
        return pa.table({"a": a, "b": b, "weight": weights[meets_threshold]})

    shuffled = tiles.mapInArrow(
        map_to_buckets, "bucket bigint, packed binary"
    ).repartition(tasks, "bucket")
    return shuffled.groupBy("bucket").applyInArrow(
        reduce_bucket, "a bigint, b bigint, weight bigint"
    )


def _generate_tile_pairs(tiles: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Yield `(pair, weight)` batches for the pairs in each tile's `items`.

    If `split` is nonzero, only pairs with one item on each side of that index are generated.
    """
    ids = tiles["items"].flatten().to_numpy().astype(np.int64)
    sizes = tiles["items"].value_lengths().to_numpy()
    tile_idx = np.repeat(np.arange(len(tiles)), sizes)
    item_idx = np.arange(len(ids))
    tile_end = np.cumsum(sizes)[tile_idx]
    split, weight = (tiles[name].to_numpy()[tile_idx] for name in ("split", "weight"))
    split_idx = tile_end - sizes[tile_idx] + split
    pairs_per_item = np.where(
        split == 0,
        tile_end - item_idx - 1,
        np.where(item_idx < split_idx, tile_end - split_idx, 0),
    )
    for start in range(0, len(ids), _ITEMS_PER_CHUNK):
        chunk = slice(start, start + _ITEMS_PER_CHUNK)
        repeats = pairs_per_item[chunk]
        b_idx = np.arange(repeats.sum()) + np.repeat(
            tile_end[chunk] - np.cumsum(repeats), repeats
        )
        pair_keys = np.repeat(ids[chunk] << _ID_BITS, repeats) + ids[b_idx]
        yield pa.record_batch(
            {"pair": pair_keys, "weight": np.repeat(weight[chunk], repeats)}
        )


def _sum_weights_by_key(
    keys: np.ndarray, weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct keys and the total weight of each."""
    distinct_keys, sums = np.unique(keys, return_counts=True)
    weighted_idx = np.flatnonzero(weights > 1)
    weighted_idx = weighted_idx[np.argsort(keys[weighted_idx])]
    np.add.at(
        sums,
        np.searchsorted(distinct_keys, keys[weighted_idx]),
        weights[weighted_idx] - 1,
    )
    return distinct_keys, sums
