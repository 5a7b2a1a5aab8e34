"""The flat index stored in blocks of whole documents, for jobs that look up every entry's word.

Joining the index to a word table would shuffle each entry twice: by word, then back by document.
Here the entries stay in place, and each block receives one row per distinct word.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linemill.operators.packing import (
    coalesce_batches,
    serialize_batch,
    short_rows,
    unpack,
)
from linemill.operators.skew import lookup_join, get_partition_keys
from linemill.plans.limits import get_shuffle_partitions, get_rows_per_task
from linemill.plans.materialize import MaterializedFrame, materialize_with_stats
from linemill.plans.workspace import new_scratch_path
from linemill.sources.layouts import Buckets

# A packed entry uses several times less task memory than a Spark row.
ENTRIES_PER_ROW = 4

_MIN_BLOCK_ENTRIES = 250_000
_SAMPLES_PER_CHUNK = 2_000
_SAMPLES_PER_BLOCK = 200


@dataclass(frozen=True)
class Block:
    """A sparse matrix in COO format: `words[slot[i]]` occurs `tf[i]` times in `docs[row[i]]`."""

    key: int
    docs: pa.Array
    words: pa.Array
    row: np.ndarray
    slot: np.ndarray
    tf: np.ndarray

    def sum_by_doc(self, values: np.ndarray) -> np.ndarray:
        """Sum per-entry `values` by document, in the order of `docs`."""
        return np.bincount(self.row, values, len(self.docs))

    def sum_by_word(self, values: np.ndarray) -> np.ndarray:
        """Sum per-entry `values` by word, in the order of `words`."""
        return np.bincount(self.slot, values, len(self.words))


class IndexBlocks:
    """A flat index `(word, doc, tf)` stored in blocks. The block count scales with `entries`.

    Blocks are range-partitioned by document name, and block keys increase with the names.
    A block's parts are merged before it is written, which costs a second shuffle. With
    `read_once`, the parts are written as they are and merged on read instead.
    """

    def __init__(
        self,
        index: DataFrame,
        entries_per_row: int = ENTRIES_PER_ROW,
        *,
        read_once: bool = False,
    ) -> None:
        spark = index.sparkSession
        chunks = _pack_chunks(index)
        self.entries = chunks.figures["entries"] or 0
        parallelism = min(
            get_shuffle_partitions(spark), self.entries // _MIN_BLOCK_ENTRIES
        )
        self._count = max(
            parallelism,
            self.entries // (entries_per_row * get_rows_per_task(spark)) + 1,
        )
        keys = get_partition_keys(spark, self._count)
        blocks = _split_by_range(
            chunks.frame, keys, _compute_range_bounds(chunks, len(keys))
        )
        if not read_once:
            blocks = _merge_block_parts(blocks, len(keys))
        layout = Buckets("block", self._count)
        path = new_scratch_path(spark, "blocks")
        layout.write(blocks, path)
        self._stored = layout.scan(spark, blocks.schema, [path])

    @property
    def vocabulary(self) -> DataFrame:
        """Each block's words as `(block, slot, word, spread)`.

        `spread` is the word's document frequency within the block.
        """
        return self._listed.frame.drop("docs")

    @property
    def documents(self) -> int:
        """The number of documents across all blocks."""
        return self._listed.figures["documents"] or 0

    def spreads(self) -> DataFrame:
        """Return `(word, spread)`: each word's document frequency across all blocks."""
        return self.vocabulary.groupBy("word").agg(F.sum("spread").alias("spread"))

    def address(self, word_table: DataFrame | MaterializedFrame) -> DataFrame:
        """Replace `word` with `block` and `slot`, repeating rows for each block with that word."""
        return lookup_join(self.vocabulary.drop("spread"), word_table, ["word"]).drop(
            "word"
        )

    def map(self, func: Callable[[Block], pa.Table], schema: str) -> DataFrame:
        """Apply `func` to each block."""

        def process_block(block_parts: pa.Table) -> pa.Table:
            return func(_deserialize_block(block_parts))

        return self._stored.groupBy("block").applyInArrow(process_block, schema)

    def apply(
        self, func: Callable[[Block, pa.Table], pa.Table], df: DataFrame, schema: str
    ) -> DataFrame:
        """Cogroup the blocks with `df` on `block`, and call `func` with each block and its rows."""

        def process_block(block_parts: pa.Table, rows: pa.Table) -> pa.Table:
            return func(_deserialize_block(block_parts), rows)

        grouped = df.repartition(self._count, "block").groupBy("block")
        return (
            self._stored.groupBy("block")
            .cogroup(grouped)
            .applyInArrow(process_block, schema)
        )

    @cached_property
    def _listed(self) -> MaterializedFrame:
        schema = "block bigint, slot bigint, word string, spread bigint, docs bigint"
        doc_count = F.sum(F.when(F.col("slot") == 0, F.col("docs")))
        return materialize_with_stats(
            self.map(_get_block_vocabulary, schema), as_table=True, documents=doc_count
        )


def _pack_chunks(index: DataFrame) -> MaterializedFrame:
    """Serialize entries into chunks without shuffling, each with a `sample` of document names."""
    chunk_size = get_rows_per_task(index.sparkSession)
    sample_step = chunk_size // _SAMPLES_PER_CHUNK + 1

    def pack_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in coalesce_batches(batches, chunk_size):
            encoded = {
                name: rows[name].dictionary_encode("encode") for name in ("doc", "word")
            }
            packed = serialize_batch(pa.record_batch({**encoded, "tf": rows["tf"]}))
            sample = list(_as_bytes(rows["doc"][::sample_step]))
            yield pa.record_batch(
                {"entries": [len(rows)], "sample": [sample], "packed": [packed]}
            )

    schema = "entries bigint, sample array<binary>, packed binary"
    chunks = index.select("doc", "word", "tf").mapInArrow(pack_batches, schema)
    sample_count = F.sum(F.array_size("sample"))
    with short_rows(index.sparkSession):
        return materialize_with_stats(
            chunks, as_table=True, entries=F.sum("entries"), sampled=sample_count
        )


def _compute_range_bounds(chunks: MaterializedFrame, num_blocks: int) -> np.ndarray:
    """Return the document names that split the entries into `num_blocks` roughly equal ranges."""
    if num_blocks == 1:
        return np.array([], object)
    fraction = min(1.0, _SAMPLES_PER_BLOCK * num_blocks / chunks.figures["sampled"])
    sample = chunks.frame.select(F.explode("sample")).sample(fraction, seed=0)
    doc_names = np.array(sorted(bytes(name) for (name,) in sample.collect()), object)
    return doc_names[np.arange(1, num_blocks) * len(doc_names) // num_blocks]


def _as_bytes(strings: pa.Array) -> np.ndarray:
    return strings.fill_null("").cast(pa.binary()).to_numpy(zero_copy_only=False)


def _split_by_range(
    chunks: DataFrame, keys: list[int], bounds: np.ndarray
) -> DataFrame:
    """Split each chunk at the range `bounds` into one `(block, packed)` row per non-empty range."""

    def split_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in (
            unpack(packed) for batch in batches for packed in batch["packed"]
        ):
            docs = chunk["doc"]
            range_ids = np.searchsorted(bounds, _as_bytes(docs.dictionary))[
                docs.indices.to_numpy()
            ]
            range_ids = range_ids.astype(np.min_scalar_type(len(keys)))
            order = np.argsort(range_ids, kind="stable")
            sizes = np.bincount(range_ids)
            for key, row_indices in zip(keys, np.split(order, np.cumsum(sizes))):
                if len(row_indices):
                    part = chunk.take(row_indices)
                    encoded = {
                        name: _compact_dictionary(part[name])
                        for name in ("doc", "word")
                    }
                    packed = serialize_batch(
                        pa.record_batch({**encoded, "tf": part["tf"]})
                    )
                    yield pa.record_batch({"block": [key], "packed": [packed]})

    return chunks.select("packed").mapInArrow(
        split_chunks, "block bigint, packed binary"
    )


def _merge_block_parts(parts: DataFrame, num_partitions: int) -> DataFrame:
    """Merge each block's parts into a single `(block, packed)` row."""

    def merge(group: pa.Table) -> pa.Table:
        return pa.table(
            {
                "block": group["block"][:1],
                "packed": [serialize_batch(_unpack_entries(group))],
            }
        )

    return (
        parts.repartition(num_partitions, "block")
        .groupBy("block")
        .applyInArrow(merge, parts.schema)
    )


def _unpack_entries(parts: pa.Table) -> pa.RecordBatch:
    entries = pa.Table.from_batches(map(unpack, parts["packed"])).unify_dictionaries()
    (batch,) = entries.combine_chunks().to_batches()
    return batch


def _compact_dictionary(array: pa.DictionaryArray) -> pa.DictionaryArray:
    used = array.indices.dictionary_encode()
    return pa.DictionaryArray.from_arrays(
        used.indices, array.dictionary.take(used.dictionary)
    )


def _deserialize_block(parts: pa.Table) -> Block:
    docs, words, tf = _unpack_entries(parts).columns
    coo_arrays = (
        column.to_numpy().astype(np.int64)
        for column in (docs.indices, words.indices, tf)
    )
    return Block(
        parts["block"][0].as_py(), docs.dictionary, words.dictionary, *coo_arrays
    )


def _get_block_vocabulary(block: Block) -> pa.Table:
    num_words = len(block.words)
    return pa.table(
        {
            "block": np.full(num_words, block.key),
            "slot": np.arange(num_words),
            "word": block.words,
            "spread": np.bincount(block.slot),
            "docs": np.full(num_words, len(block.docs)),
        }
    )
