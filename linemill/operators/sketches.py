"""Probabilistic data structures: count-min sketch, KLL quantile sketch and Bloom filter."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linemill.plans.materialize import materialize_with_stats

_COUNT_MIN_HASHES = 2
_COUNTERS_PER_FREQUENT_VALUE = 16

_KLL_SIZE = 2**13
_MERGE_BUCKETS = 512

# 16 bits per value, 6 of them set, give a false positive rate of about 0.5%.
_VALUES_PER_BLOCK = 4
_BITS_PER_VALUE = 6
_BIT_INDEX_WIDTH = 6


def find_frequent_values(df: DataFrame, column: str, one_in: int) -> DataFrame:
    """Return `(column, count, total)` for values with a frequency of at least 1 / `one_in`.

    The first pass builds a fixed-size count-min sketch. All counters of a frequent value reach the
    threshold, and at most `one_in` counters per hash can. The second pass counts only the few
    candidates whose counters all reach it, so there are no false negatives and counts are exact.
    """
    values = df.select(column).where(F.col(column).isNotNull())
    width = _COUNTERS_PER_FREQUENT_VALUE * one_in
    counters = [
        F.pmod(F.xxhash64(F.lit(seed), column), F.lit(width)) + seed * width
        for seed in range(_COUNT_MIN_HASHES)
    ]
    sketch = materialize_with_stats(
        values.select(F.explode(F.array(*counters)).alias("counter"))
        .groupBy("counter")
        .count(),
        increments=F.sum("count"),
    )
    total = F.lit((sketch.figures["increments"] or 0) // _COUNT_MIN_HASHES).cast(
        "bigint"
    )
    is_frequent = F.col("count") * one_in >= total
    frequent_counters = F.broadcast(
        sketch.frame.where(is_frequent).select(F.col("counter").alias("_heavy"))
    )
    for counter in counters:
        values = values.join(frequent_counters, counter == F.col("_heavy"), "left_semi")
    return values.groupBy(column).count().where(is_frequent).withColumn("total", total)


def estimate_quantiles(
    df: DataFrame, column: str, fractions: Sequence[float]
) -> DataFrame:
    """Return one `(quantiles, total)` row for an integer column, or no rows if it has no values.

    Each task builds a KLL sketch. The sketches are merged in two stages, because a large scan
    produces too many for one task. The quantiles are actual values of the column, with a rank
    error below 0.1% of `total`.
    """
    partial_sketches = (
        df.where(F.col(column).isNotNull())
        .groupBy(F.spark_partition_id() % _MERGE_BUCKETS)
        .agg(
            F.kll_sketch_agg_bigint(column, _KLL_SIZE).alias("sketch"),
            F.count("*").alias("rows"),
        )
    )
    merged = partial_sketches.agg(
        F.kll_merge_agg_bigint("sketch", _KLL_SIZE).alias("sketch"),
        F.sum("rows").alias("total"),
    )
    quantiles = F.kll_sketch_get_quantile_bigint("sketch", F.lit(list(fractions)))
    return merged.where(F.col("total") > 0).select(
        quantiles.alias("quantiles"), "total"
    )


def build_bloom_filter(df: DataFrame, column: str) -> DataFrame:
    """Build a Bloom filter on `column` as a `(block, bits, blocks)` table of 64-bit blocks.

    The filter is sized from the approximate distinct count, at 16 bits per value. It is built and
    probed as a distributed table, so it does not have to fit in any one executor's memory.
    """
    distinct_count = df.agg(F.approx_count_distinct(column)).first()[0]
    num_blocks = F.lit(distinct_count // _VALUES_PER_BLOCK + 1).cast("bigint")
    return df.groupBy(_block(column, num_blocks).alias("block")).agg(
        F.bit_or(_mask(column)).alias("bits"), num_blocks.alias("blocks")
    )


def probe_bloom_filter(
    df: DataFrame, column: str, bloom_filter: DataFrame, flag_col: str
) -> DataFrame:
    """Add a boolean `flag_col`: false if the value is definitely not in the filter, else true.

    Deduplicate the values first so that they hash evenly across the blocks.
    """
    first_row = bloom_filter.select("blocks").first()
    num_blocks = F.lit(first_row["blocks"] if first_row else 1).cast("bigint")
    lookup = bloom_filter.select(
        F.col("block").alias("_block"), F.col("bits").alias("_bits")
    )
    probes = df.withColumns(
        {"_block": _block(column, num_blocks), "_mask": _mask(column)}
    )
    might_contain = F.col("_bits").bitwiseAND(F.col("_mask")).eqNullSafe(F.col("_mask"))
    return probes.join(lookup, "_block", "left").select(
        *df.columns, might_contain.alias(flag_col)
    )


def _block(column: str, num_blocks: Column) -> Column:
    return F.pmod(F.xxhash64(column), num_blocks)


def _mask(column: str) -> Column:
    """Return the value's bitmask within its block. Each bit index is six bits of a second hash."""
    second_hash = F.xxhash64(F.xxhash64(column))
    bit_indices = (
        F.shiftright(second_hash, _BIT_INDEX_WIDTH * n).bitwiseAND(63).cast("int")
        for n in range(_BITS_PER_VALUE)
    )
    one = F.lit(1).cast("bigint")
    bits = (F.call_function("shiftleft", one, index) for index in bit_indices)
    return reduce(lambda mask, bit: mask.bitwiseOR(bit), bits)
