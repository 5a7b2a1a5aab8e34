"""Shuffle identical text windows together across documents and report the repeated occurrences.

A corpus has one window per word or byte, too many to shuffle as individual rows, so windows are
packed as NumPy records into compressed blocks. Each record has a `bucket` derived from its content,
and Spark groups the blocks by bucket. Every task deduplicates its records locally, like a map-side
combine, and forwards only the first occurrence of each window, so a passage found in a third of all
documents does not skew its bucket. The repeats are then shuffled the same way by document, and
adjacent ones are merged into runs.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from linemill.llm.batches import (
    Batches,
    to_bytes_array,
    to_list_array,
    map_texts,
    run_offsets,
    to_struct_array,
)
from linemill.llm.corpus import (
    join_on_row_id,
    repartition_by_keys,
    materialize_with_metrics,
)
from linemill.plans.limits import get_shuffle_partitions

# A run of `count` repeated windows beginning at `start` in the document with row id `number`. If
# `distance` is positive, a window is a repeat only if the window `distance` positions earlier in
# the same document is also one.
REPEAT_DTYPE = np.dtype(
    [("number", "i8"), ("start", "i4"), ("count", "i4"), ("distance", "i4")]
)

SPANS_TYPE = "array<struct<start: int, end: int>>"

WindowExtractor = Callable[[Batches], Iterator[np.ndarray]]

# Takes arrays of windows and returns (candidate first occurrences, repeats).
WindowReducer = Callable[[list[np.ndarray]], tuple[np.ndarray, np.ndarray]]

# Maximum number of blocks a task splits its buffered records into. Higher bucket counts use a
# multi-stage shuffle, so blocks stay large enough to compress well at any corpus size.
FAN_OUT = 1024

_HELD_BYTES = 32 * 2**20
_BUCKETS_PER_TASK = 3
_MAX_BUCKETS_PER_TASK = 32
_BLOCKS_SCHEMA = "key bigint, settled boolean, count int, fields array<binary>"
_REPEATS_SCHEMA = (
    "number bigint, repeats array<struct<start: int, count: int, distance: int>>"
)


def choose_bucket_count(rows: DataFrame, text_bytes_per_bucket: int) -> int:
    """Choose enough buckets that each fits in worker memory and no task is left idle."""
    total_bytes = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    min_buckets = min(
        FAN_OUT, _BUCKETS_PER_TASK * get_shuffle_partitions(rows.sparkSession)
    )
    return max(min_buckets, math.ceil(total_bytes / text_bytes_per_bucket))


def with_repeats(
    rows: DataFrame,
    extractor: WindowExtractor,
    reducer: WindowReducer,
    window: np.dtype,
    buckets: int,
) -> DataFrame:
    """Return `(doc_id, text, repeats)` for rows produced by `with_row_ids`.

    `repeats` is null for documents that have none. `extractor` converts batches of `(number, text)`
    into arrays of dtype `window` or `REPEAT_DTYPE`.
    """
    unpack = partial(_unpack_blocks, window=window)
    num_partitions = math.ceil(buckets / _MAX_BUCKETS_PER_TASK)
    widths = [1]
    while widths[0] * FAN_OUT < buckets:
        widths.insert(0, widths[0] * FAN_OUT)

    def reduce_and_pack(
        batches: Batches, read: WindowExtractor, width: int, last_stop: bool = False
    ) -> Batches:
        for records in filter(
            len, _reduce_in_chunks(read(batches), reducer, last_stop)
        ):
            yield _pack_blocks(records, buckets, width)

    def shuffle_by_bucket(blocks: DataFrame) -> GroupedData:
        checksum = F.xxhash64("fields")
        for width, next_width in pairwise(widths):
            salted = repartition_by_keys(
                blocks, num_partitions, "key", F.pmod(checksum, F.lit(width))
            )
            repack = partial(reduce_and_pack, read=unpack, width=next_width)
            blocks = salted.sortWithinPartitions("key", checksum).mapInArrow(
                repack, _BLOCKS_SCHEMA
            )
        return repartition_by_keys(blocks, num_partitions, "key").groupBy("key")

    def reduce_bucket(bucket: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return reduce_and_pack(bucket, unpack, widths[0], last_stop=True)

    def aggregate_repeats(bucket: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield _group_by_document(np.concatenate(list(unpack(bucket))))

    # Local deduplication depends on input order, so sort to keep task retries deterministic.
    sorted_rows = rows.select("number", "text").sortWithinPartitions("number")
    window_blocks = map_texts(
        sorted_rows,
        partial(reduce_and_pack, read=extractor, width=widths[0]),
        _BLOCKS_SCHEMA,
    )
    repeat_blocks = shuffle_by_bucket(window_blocks).applyInArrow(
        reduce_bucket, _BLOCKS_SCHEMA
    )
    doc_repeats = materialize_with_metrics(
        shuffle_by_bucket(repeat_blocks).applyInArrow(
            aggregate_repeats, _REPEATS_SCHEMA
        )
    )
    return join_on_row_id(rows, doc_repeats, "left").select("doc_id", "text", "repeats")


def to_repeat_records(
    numbers: np.ndarray,
    starts: np.ndarray,
    counts: np.ndarray | int,
    distances: np.ndarray | int = 0,
) -> np.ndarray:
    """Build `REPEAT_DTYPE` records in document order, merging contiguous runs."""
    runs = np.empty(len(numbers), REPEAT_DTYPE)
    runs["number"], runs["start"] = numbers, starts
    runs["count"], runs["distance"] = counts, distances
    runs = runs.take(np.lexsort([runs["start"], runs["number"]]))
    cum_counts = np.cumsum(runs["count"], dtype=np.int64)
    offsets = run_offsets(
        runs["number"], runs["distance"], runs["start"] + runs["count"] - cum_counts
    )
    merged = runs.take(offsets[:-1])
    merged["count"] = np.diff(cum_counts[offsets[1:] - 1], prepend=0)
    return merged


def iter_repeats_by_row(column: pa.ListArray) -> Iterator[tuple[int, list[np.ndarray]]]:
    """Yield `(row index, [starts, counts, distances])` for each non-empty `repeats` row."""
    offsets = column.offsets.to_numpy()
    fields = [field.to_numpy() for field in column.values.flatten()]
    for row in np.flatnonzero(np.diff(offsets)):
        yield row, [field[offsets[row] : offsets[row + 1]] for field in fields]


def merge_intervals(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Merge overlapping or adjacent intervals into an array of `[start, end)` rows."""
    starts, ends = np.sort(starts), np.sort(ends)
    is_boundary = np.ones(len(starts) + 1, bool)
    is_boundary[1:-1] = starts[1:] > ends[:-1]
    return np.column_stack([starts[is_boundary[:-1]], ends[is_boundary[1:]]])


def remove_spans(text: bytes, spans: np.ndarray) -> bytes:
    """Remove the given sorted byte ranges from the text."""
    bounds = [0, *spans.ravel().tolist(), len(text)]
    return b"".join(text[start:end] for start, end in zip(bounds[0::2], bounds[1::2]))


def build_spans_column(spans: dict[int, np.ndarray], rows: int) -> pa.ListArray:
    """Build a `SPANS_TYPE` column of length `rows` from spans keyed by row index.

    `spans` must be in row order. Rows missing from it get an empty list.
    """
    counts = np.zeros(rows + 1, np.int64)
    counts[[row + 1 for row in spans]] = [
        len(row_spans) for row_spans in spans.values()
    ]
    starts, ends = np.concatenate([np.empty((0, 2), np.int32), *spans.values()]).T
    return to_list_array(to_struct_array(start=starts, end=ends), np.cumsum(counts))


def _reduce_in_chunks(
    arrays: Iterable[np.ndarray], reducer: WindowReducer, last_stop: bool
) -> Iterator[np.ndarray]:
    """Apply `reducer` to chunks of bounded size.

    In the final stage (`last_stop`), first occurrences carry over to the next chunk instead of
    being emitted.
    """
    carryover: list[np.ndarray] = []
    for chunk in _iter_chunks(arrays):
        repeats = [records for records in chunk if records.dtype == REPEAT_DTYPE]
        windows = [records for records in chunk if records.dtype != REPEAT_DTYPE]
        chunk.clear()
        if windows:
            first_occurrences, new_repeats = reducer(carryover + windows)
            windows.clear()
            repeats.append(new_repeats)
            if last_stop:
                carryover = [first_occurrences]
            else:
                yield first_occurrences
        yield np.concatenate(repeats)


def _iter_chunks(arrays: Iterable[np.ndarray]) -> Iterator[list[np.ndarray]]:
    chunk, chunk_bytes = [], 0
    for records in filter(len, arrays):
        chunk.append(records)
        chunk_bytes += records.nbytes
        if chunk_bytes >= _HELD_BYTES:
            yield chunk
            chunk, chunk_bytes = [], 0
    if chunk:
        yield chunk


def _pack_blocks(records: np.ndarray, buckets: int, width: int) -> pa.RecordBatch:
    """Pack records into compressed blocks, one per `width` buckets, preserving record order."""
    is_repeat = records.dtype == REPEAT_DTYPE
    bucket_ids = (
        _document_bucket(records["number"], buckets) if is_repeat else records["bucket"]
    )
    sort_keys = np.sort(
        bucket_ids.astype(np.int64) // width << 32 | np.arange(len(records))
    )
    keys, records = sort_keys >> 32, records.take(sort_keys & 0xFFFFFFFF)
    offsets = run_offsets(keys)
    compress = partial(pa.Codec("zstd", 3).compress, asbytes=True)
    columns = [records[name] for name in records.dtype.names]
    fields = [
        [compress(_to_byte_planes(c[start:end])) for c in columns]
        for start, end in pairwise(offsets)
    ]
    return pa.record_batch(
        {
            "key": keys[offsets[:-1]],
            "settled": np.full(len(fields), is_repeat),
            "count": np.diff(offsets).astype(np.int32),
            "fields": pa.array(fields, pa.list_(pa.binary())),
        }
    )


def _to_byte_planes(values: np.ndarray) -> bytes:
    """Byte-shuffle values (all first bytes, then all second bytes, etc.) to improve compression."""
    return (
        np.ascontiguousarray(values)
        .view(np.uint8)
        .reshape(-1, values.itemsize)
        .T.tobytes()
    )


def _unpack_blocks(batches: Batches, window: np.dtype) -> Iterator[np.ndarray]:
    codec = pa.Codec("zstd")
    for batch in batches:
        fields = iter(to_bytes_array(batch["fields"].flatten()))
        for is_repeat, count in zip(
            batch["settled"].to_pylist(), batch["count"].to_pylist()
        ):
            records = np.empty(count, REPEAT_DTYPE if is_repeat else window)
            for name in records.dtype.names:
                values = records[name]
                planes = np.frombuffer(
                    codec.decompress(next(fields), values.nbytes), np.uint8
                )
                interleaved = np.ascontiguousarray(
                    planes.reshape(values.itemsize, -1).T
                )
                values[:] = interleaved.view(values.dtype).reshape(values.shape)
            yield records


def _document_bucket(numbers: np.ndarray, buckets: int) -> np.ndarray:
    """Hash row ids to buckets, using only a subset because there are fewer repeats than windows."""
    hashes = numbers.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> 32
    return hashes % buckets // _BUCKETS_PER_TASK * _BUCKETS_PER_TASK


def _group_by_document(repeats: np.ndarray) -> pa.RecordBatch:
    runs = to_repeat_records(*(repeats[name] for name in REPEAT_DTYPE.names))
    offsets = run_offsets(runs["number"])
    run_structs = to_struct_array(
        start=runs["start"], count=runs["count"], distance=runs["distance"]
    )
    numbers = runs["number"][offsets[:-1]]
    return pa.record_batch(
        {"number": numbers, "repeats": to_list_array(run_structs, offsets)}
    )
