"""Pack many small rows into one compressed value to cut per-row storage and shuffle overhead."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import SparkSession

_MAX_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_UNLIMITED = 2**31 - 1


@contextmanager
def short_rows(spark: SparkSession) -> Iterator[None]:
    """Temporarily limit Arrow batches by row count only, unless the session sets a byte limit.

    Spark otherwise computes the batch size after every row, which is expensive for small rows.
    """
    if spark.conf.get(_MAX_BATCH_BYTES_KEY, None) is not None:
        yield
        return
    spark.conf.set(_MAX_BATCH_BYTES_KEY, str(_UNLIMITED))
    try:
        yield
    finally:
        spark.conf.unset(_MAX_BATCH_BYTES_KEY)


def coalesce_batches(
    batches: Iterable[pa.RecordBatch],
    target_size: int,
    size_of: Callable[[pa.RecordBatch], int] = len,
) -> Iterator[pa.RecordBatch]:
    """Concatenate a task's batches, flushing at `target_size` as measured by `size_of` (default: rows)."""
    buffer, buffered_size = [], 0
    for batch in batches:
        buffer.append(batch)
        buffered_size += size_of(batch)
        if buffered_size >= target_size:
            combined = pa.concat_batches(buffer)
            buffer = []
            buffered_size = 0
            yield combined
    if buffered_size:
        yield pa.concat_batches(buffer)


def serialize_batch(batch: pa.RecordBatch) -> bytes:
    """Serialise a batch to zstd-compressed Arrow IPC bytes for storage in a binary column."""
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with pa.ipc.new_stream(sink, batch.schema, options=options) as writer:
        writer.write_batch(batch)
    return sink.getvalue().to_pybytes()


def unpack(packed: pa.BinaryScalar) -> pa.RecordBatch:
    """Deserialise a batch produced by `serialize_batch`."""
    options = pa.ipc.IpcReadOptions(use_threads=False)
    return pa.ipc.open_stream(packed.as_buffer(), options=options).read_next_batch()
