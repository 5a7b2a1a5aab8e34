"""Hot key detection and salted joins for skewed data."""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linemill.plans.limits import (
    get_broadcast_threshold,
    get_hot_key_threshold,
    get_shuffle_partitions,
    estimate_num_partitions,
)
from linemill.plans.materialize import MaterializedFrame, materialize_with_stats

ROW_COUNT_COL = "_row_count"

_KEY_ROW_COUNT_COL = "_key_rows"
_SALT_COL = "_salt"
_MIN_TRACKED_KEYS = 10_000
_SAMPLED_ROWS_PER_HOT_KEY = 250

# Several splits can hash to one partition, so each must be well below the average partition size.
_SPLITS_PER_TASK = 4


class HotKeys:
    """The keys of a table that have too many rows for a single task.

    A key is hot if its row count exceeds both `spark.linemill.hotKeyRows` and a quarter of the
    average shuffle partition. The second threshold bounds the number of hot keys, which are
    broadcast. For operations that hold a group `in_memory`, only the first threshold applies, and
    the list is capped to the largest keys, never fewer than the second threshold would select.

    Detection scans the table once and counts a sample. Hot keys only affect how a row is processed,
    never the result, so a key near a threshold may be classified either way. `total_rows` is the
    table's row count, estimated from the same sample; it is 0 below the first threshold.
    If the counts per key are known, pass the keys with a `ROW_COUNT_COL` instead of the table.
    """

    def __init__(
        self, df: DataFrame, keys: Sequence[str], in_memory: bool = False
    ) -> None:
        self.keys = list(keys)
        threshold = get_hot_key_threshold(df.sparkSession)
        num_splits = _SPLITS_PER_TASK * get_shuffle_partitions(df.sparkSession)
        if ROW_COUNT_COL in df.columns:
            source_df = df
            estimated_rows = F.sum(ROW_COUNT_COL)
        else:
            fraction = min(1.0, _SAMPLED_ROWS_PER_HOT_KEY / threshold)
            source_df = df.select(*keys).sample(fraction, seed=0)
            estimated_rows = F.count("*") / fraction
        row_count = F.col(_KEY_ROW_COUNT_COL)
        is_key = F.col("_is_key")
        top_keys = materialize_with_stats(
            source_df.groupingSets([self.keys, []], *keys)
            .agg(
                estimated_rows.alias(_KEY_ROW_COUNT_COL),
                (F.grouping_id() == 0).alias("_is_key"),
            )
            .where(row_count > threshold)
            .orderBy(row_count.desc())
            .limit(1 + max(_MIN_TRACKED_KEYS, num_splits)),
            total=F.max(row_count),
            largest=F.max(F.when(is_key, row_count)),
        )
        self.total_rows = top_keys.figures["total"] or 0
        rows_per_split = 0 if in_memory else self.total_rows / num_splits
        self._piece_rows = max(threshold, rows_per_split)
        self._found = (top_keys.figures["largest"] or 0) > self._piece_rows
        self._table = top_keys.frame.where(
            is_key & (row_count > self._piece_rows)
        ).drop("_is_key")

    def __bool__(self) -> bool:
        return self._found

    def split(self, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split `df` into the rows with regular keys and the rows with hot keys."""
        return self._join(df, "left_anti"), self._join(df, "left_semi")

    def scatter(self, df: DataFrame) -> DataFrame:
        """Salt each row by hashing its content, so that task retries are deterministic.

        Exact duplicates get the same salt; aggregate them first.
        """
        salt = F.pmod(F.xxhash64(*df.columns), F.col(_SALT_COL))
        return self._with_salt_count(df).withColumn(_SALT_COL, salt)

    def replicate(self, df: DataFrame) -> DataFrame:
        """Replicate each row once per salt value of its key."""
        salts = F.explode(F.sequence(F.lit(0).cast("bigint"), F.col(_SALT_COL) - 1))
        return self._with_salt_count(df).select(*df.columns, salts.alias(_SALT_COL))

    def _with_salt_count(self, df: DataFrame) -> DataFrame:
        num_salts = F.coalesce(
            F.ceil(F.col(_KEY_ROW_COUNT_COL) / self._piece_rows), F.lit(1)
        )
        return self._join(df, "left").select(*df.columns, num_salts.alias(_SALT_COL))

    def _join(self, df: DataFrame, how: str) -> DataFrame:
        return null_safe_join(df, F.broadcast(self._table), self.keys, how)


class FactTable:
    """A large, possibly skewed table that is joined to lookup tables on the same join keys.

    Each lookup is measured first and broadcast if it fits `spark.sql.autoBroadcastJoinThreshold`.
    Otherwise a sort-merge join is used, with each hot key salted across many tasks and the
    matching lookup rows replicated for every salt.

    Detecting hot keys costs an extra scan of the facts. If they are expensive to compute, pass the
    stored table their keys come from as `skewed_like`, and it is scanned instead.

    Inside a `with` block the shuffled facts stay cached, so repeated joins shuffle them only once.
    """

    def __init__(
        self,
        facts: DataFrame,
        keys: Sequence[str],
        skewed_like: DataFrame | None = None,
    ) -> None:
        self._facts = facts
        self._skewed_like = facts if skewed_like is None else skewed_like
        self._keys = list(keys)
        self._reused = False
        self._cached: DataFrame | None = None

    def __enter__(self) -> FactTable:
        self._reused = True
        return self

    def __exit__(self, *_: object) -> None:
        if self._cached is not None:
            self._cached.unpersist()
        self._reused, self._cached = False, None

    def join(
        self, lookup: DataFrame | MaterializedFrame, how: str = "inner"
    ) -> DataFrame:
        """Join to a table with few rows per key. `how` is inner, left, left_semi or left_anti."""
        if how not in ("inner", "left", "left_semi", "left_anti"):
            raise ValueError(f"a {how} join would return the lookup's copied rows")
        if isinstance(lookup, DataFrame):
            lookup = materialize_with_stats(lookup)
        if lookup.size_in_bytes <= get_broadcast_threshold(self._facts.sparkSession):
            return self._facts.join(F.broadcast(lookup.frame), self._keys, how)
        lookup_df = self._hot.replicate(lookup.frame) if self._hot else lookup.frame
        return (
            self._salted_facts()
            .join(lookup_df.hint("merge"), self._salted_keys, how)
            .drop(_SALT_COL)
        )

    @cached_property
    def _hot(self) -> HotKeys:
        return HotKeys(self._skewed_like, self._keys)

    @property
    def _salted_keys(self) -> list[str]:
        return [*self._keys, _SALT_COL] if self._hot else self._keys

    def _salted_facts(self) -> DataFrame:
        if self._cached is not None:
            return self._cached
        salted = self._hot.scatter(self._facts) if self._hot else self._facts
        if not self._reused:
            return repartition_if_large(salted, self._salted_keys, self._hot.total_rows)
        partitioned = salted.repartition(
            get_shuffle_partitions(salted.sparkSession), *self._salted_keys
        )
        self._cached = partitioned.sortWithinPartitions(*self._salted_keys).persist()
        # The planner only uses a cache's partitioning once the cache is materialized.
        self._cached.count()
        return self._cached


def lookup_join(
    facts: DataFrame,
    lookup: DataFrame | MaterializedFrame,
    keys: Sequence[str],
    how: str = "inner",
    skewed_like: DataFrame | None = None,
) -> DataFrame:
    """Join skewed facts to a lookup: broadcast if it is small, else salted. See `FactTable`."""
    return FactTable(facts, keys, skewed_like).join(lookup, how)


def repartition_if_large(
    df: DataFrame, keys: Sequence[str], num_rows: float
) -> DataFrame:
    """Repartition by `keys` if `num_rows` needs more than the session's shuffle partitions."""
    num_partitions = estimate_num_partitions(df.sparkSession, num_rows)
    return (
        df.repartition(num_partitions, *keys)
        if num_partitions > get_shuffle_partitions(df.sparkSession)
        else df
    )


def get_partition_keys(spark: SparkSession, num_partitions: int) -> list[int]:
    """Return integer keys that hash to distinct partitions; consecutive ones often collide."""
    candidates = spark.range(0, 32 * num_partitions, numPartitions=1)
    partition_keys = candidates.groupBy(
        F.pmod(F.hash("id"), F.lit(num_partitions))
    ).agg(F.min("id"))
    return sorted(key for _, key in partition_keys.collect())


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Equi-join on `keys`, treating null keys as equal, as `groupBy` does."""
    aliases = {key: f"_right_{key}" for key in keys}
    condition = [F.col(key).eqNullSafe(F.col(alias)) for key, alias in aliases.items()]
    return left.join(right.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )
