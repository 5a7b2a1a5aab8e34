"""Helpers for processing text on executors: size-limited Arrow batches and word offset arrays."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

Batches = Iterator[pa.RecordBatch]

BATCH_BYTES = 4 * 2**20

# Lookup tables that flag word bytes. All bytes of non-ASCII characters count as word bytes.
NON_WHITESPACE_TABLE = bytes(not bytes([byte]).isspace() for byte in range(256))
ALPHANUMERIC_TABLE = bytes(byte > 127 or bytes([byte]).isalnum() for byte in range(256))

_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def map_texts(
    df: DataFrame, function: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Run `map_batches` after replacing invalid UTF-8 in the `text` column with U+FFFD."""
    return map_batches(
        df.withColumn("text", F.make_valid_utf8("text")), function, schema
    )


def map_batches(
    df: DataFrame, function: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Run `mapInArrow` with a limit on the batch size."""
    limit_batch_bytes(df.sparkSession)
    return df.mapInArrow(function, schema)


def limit_batch_bytes(spark: SparkSession) -> None:
    """Limit Arrow batches to about `BATCH_BYTES`, unless the session already sets a limit.

    A worker needs many times the batch size in memory, and Spark's default suits lighter workloads.
    The config is read at execution time, so it must remain set on the session.
    """
    if spark.conf.get(_ARROW_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_CONF, str(BATCH_BYTES))


def to_bytes_array(column: pa.Array) -> np.ndarray:
    """Convert a string or binary column to a NumPy array of `bytes` objects."""
    return column.cast(pa.large_binary()).to_numpy(zero_copy_only=False)


@dataclass(frozen=True)
class Words:
    """The words of a batch of texts, indexed consecutively from 0 across the batch.

    `data` is the concatenated texts, each followed by a newline. Word `i` is
    `data[starts[i]:ends[i]]`. Text `t` starts at byte `text_starts[t]` and contains the words with
    indices in `[first[t], first[t + 1])`.
    """

    data: bytes
    starts: np.ndarray
    ends: np.ndarray
    text_starts: np.ndarray
    first: np.ndarray

    @classmethod
    def split(
        cls, texts: Sequence[bytes], word_byte_table: bytes, lower: bool = False
    ) -> Words:
        """Split texts into runs of bytes flagged in `word_byte_table`. `lower` lowercases A-Z."""
        data = b"\n".join([*texts, b""])
        is_word_byte = np.frombuffer(b"\0" + data.translate(word_byte_table), bool)
        boundaries = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1])
        starts = boundaries[0::2].copy()
        ends = boundaries[1::2].copy()
        text_starts = lengths_to_offsets(len(text) + 1 for text in texts)
        first_word_indices = np.searchsorted(starts, text_starts)
        return cls(
            data.lower() if lower else data,
            starts,
            ends,
            text_starts,
            first_word_indices,
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.first)

    def text_of(self, word_indices: np.ndarray) -> np.ndarray:
        """Return the index of the text that contains each given word."""
        return np.searchsorted(self.first, word_indices, side="right") - 1

    def to_arrow(self) -> pa.Array:
        """Return all words as an Arrow binary array."""
        offsets = np.append(np.column_stack([self.starts, self.ends]), len(self.data))
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(self.data)]
        words_and_gaps = pa.Array.from_buffers(
            pa.large_binary(), len(offsets) - 1, buffers
        )
        return words_and_gaps.take(np.arange(0, len(words_and_gaps), 2))

    def encode(self) -> tuple[np.ndarray, pa.Array]:
        """Dictionary-encode the words and return `(indices, dictionary)`."""
        encoded = self.to_arrow().dictionary_encode()
        return encoded.indices.to_numpy(), encoded.dictionary


def lengths_to_offsets(lengths: Iterable[int]) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the total length."""
    sizes = (
        lengths if isinstance(lengths, np.ndarray) else np.fromiter(lengths, np.int64)
    )
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def spread(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return all index pairs `(i, j)` with `0 <= j < counts[i]`, as two arrays."""
    parent_indices = np.repeat(np.arange(len(counts)), counts)
    return parent_indices, np.arange(len(parent_indices)) - np.repeat(
        lengths_to_offsets(counts)[:-1], counts
    )


def run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of rows equal in all columns, then the row count."""
    is_boundary = np.zeros(len(columns[0]) + 1, bool)
    is_boundary[[0, -1]] = True
    for column in columns:
        is_boundary[1:-1] |= column[1:] != column[:-1]
    return np.flatnonzero(is_boundary)


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build a list array whose row `i` is `values[offsets[i]:offsets[i + 1]]`."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_struct_array(**fields: np.ndarray) -> pa.StructArray:
    """Build a struct array with one int32 field per keyword argument."""
    columns = [pa.array(values, pa.int32()) for values in fields.values()]
    return pa.StructArray.from_arrays(columns, list(fields))
