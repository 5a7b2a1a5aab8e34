"""Exact substring deduplication: remove byte strings that also occur in an earlier document.

1. Each task splits its documents into shards. A shard's suffix array and LCP array identify every
   window (a byte string of the given length) that already occurred in that shard.
2. First occurrences must still be compared across shards. Every window has an *anchor* (minimizer),
   its 16-byte substring with the smallest hash, so equal windows have equal anchors and adjacent
   windows usually share one. The shard emits only the suffixes that start at anchors, in
   suffix-array order, each with the bytes of its surrounding windows. This record is a *fragment*.
3. Spark buckets the fragments by anchor hash. Within a bucket, the sorted runs of all shards are
   merged by binary search, and the windows of adjacent suffixes are compared byte for byte.

Hashes only determine where bytes are compared, so the result is exact.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linemill.llm.batches import (
    Batches,
    to_bytes_array,
    map_texts,
    lengths_to_offsets,
    run_offsets,
    spread,
)
from linemill.llm.corpus import with_row_ids
from linemill.llm.repeats import (
    SPANS_TYPE,
    to_repeat_records,
    choose_bucket_count,
    remove_spans,
    merge_intervals,
    iter_repeats_by_row,
    build_spans_column,
    with_repeats,
)
from linemill.llm.suffix_array import (
    MAX_SHARD_BYTES,
    compute_lcp,
    read_uint64_at,
    merge_sorted_runs,
    build_suffix_array,
)

MATCH_BYTES = 50
MAX_MATCH_BYTES = 1000
SHARD_BYTES = 250_000
TEXT_BYTES_PER_BUCKET = 4 * 2**20

# An anchor with more fragments than this is a hot key: its windows are bucketed individually to
# avoid skew.
HOT_ANCHOR_THRESHOLD = 50_000

_ANCHOR_BYTES = 16
_SAMPLES_PER_HOT_ANCHOR = 50
_MAX_HOT_ANCHORS = 2**22
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def remove_repeated_bytes(
    docs: DataFrame,
    length: int = MATCH_BYTES,
    shard_bytes: int = SHARD_BYTES,
    text_bytes_per_bucket: int = TEXT_BYTES_PER_BUCKET,
    hot_fragments: int = HOT_ANCHOR_THRESHOLD,
) -> DataFrame:
    """Remove duplicate substrings, returning `(doc_id, n_bytes, n_removed, spans, kept)` per row.

    A UTF-8 byte is removed if it lies in a substring of `length` bytes that also occurs in a
    document with a smaller id. Substrings never cross document boundaries and are matched against
    the original input; repeats within a single document are kept. `spans` holds the maximal removed
    byte ranges, end-exclusive. `kept` is the remaining text, as binary because a span may split a
    multi-byte character. The other arguments only affect how the work is partitioned.

    Texts shorter than `length` are unchanged, and null text is treated as empty. Among duplicate
    rows, one counts as the earliest. Rows with a null id sort last. Long texts are not truncated,
    other columns are ignored, and empty input gives empty output.
    """
    if not 1 <= length <= MAX_MATCH_BYTES:
        raise ValueError(f"length must be from 1 to {MAX_MATCH_BYTES}")
    if not 2 * length <= shard_bytes <= MAX_SHARD_BYTES:
        raise ValueError(
            f"shard_bytes must be from twice the length to {MAX_SHARD_BYTES}"
        )
    indexed_docs = with_row_ids(docs.select("doc_id", "text"))
    layout = FragmentLayout(length)
    buckets = choose_bucket_count(indexed_docs, text_bytes_per_bucket)
    hot_anchors = _find_hot_anchors(indexed_docs, layout, shard_bytes, hot_fragments)

    def extract_records(batches: Batches) -> Iterator[np.ndarray]:
        for shard in _iter_shards(batches, length, shard_bytes):
            yield from _search_shard(shard, layout, buckets, hot_anchors)

    return map_texts(
        with_repeats(
            indexed_docs,
            extract_records,
            partial(_merge_runs, layout=layout),
            layout.fragment,
            buckets,
        ),
        partial(_remove_repeated_bytes, length=length),
        f"doc_id bigint, n_bytes bigint, n_removed bigint, spans {SPANS_TYPE}, kept binary",
    )


@dataclass(frozen=True)
class Shard:
    """Document chunks concatenated in row id order, and the windows that fit within one chunk.

    `positions` holds the window starts in `data`, and `pieces` maps each byte to its chunk. For
    each chunk, `numbers` holds the document's row id and `shifts` the value to add to a shard
    position to get the offset in that document.
    """

    data: np.ndarray
    positions: np.ndarray
    pieces: np.ndarray
    numbers: np.ndarray
    shifts: np.ndarray

    def locate(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Map shard positions to row ids and document offsets."""
        chunk_indices = self.pieces[positions]
        return self.numbers[chunk_indices], positions + self.shifts[chunk_indices]


class FragmentLayout:
    """Record layout of a fragment, which stores the windows around an anchor.

    A window's slot ranges from 0 (anchor at the window's end) to `reach` (anchor at its start). A
    fragment holds `count` windows starting at `slot`, the first at offset `start` in document
    `number`. Its `bytes` field holds the suffix starting at the anchor, followed by the bytes
    before the anchor, and is zeroed outside the fragment's windows.
    """

    def __init__(self, length: int) -> None:
        self.length = length
        self.anchor = min(_ANCHOR_BYTES, length)
        self.reach = length - self.anchor
        width = length + self.reach
        self.fragment = np.dtype(
            [
                ("number", "i8"),
                ("start", "i4"),
                ("bucket", "u4"),
                ("slot", "i2"),
                ("count", "i2"),
                ("bytes", "u1", (width,)),
            ]
        )
        self._offsets = np.roll(np.arange(width, dtype=np.int16), -self.reach)

    def covered(self, slots: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Return a mask of the `bytes` columns covered by each run of windows."""
        ends = slots + counts + (self.length - 1)
        return (self._offsets >= slots[:, None]) & (self._offsets < ends[:, None])

    def around(self, data: np.ndarray, anchors: np.ndarray) -> np.ndarray:
        """Return the unmasked `bytes` for each anchor, spanning every window that contains it."""
        padded = np.pad(data, (self.reach, self.length))
        in_text_order = sliding_window_view(padded, len(self._offsets))[anchors]
        return np.roll(in_text_order, -self.reach, axis=1)

    def choose_anchors(self, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each window's anchor position, and the candidate anchor hash at each position."""
        size = len(data)
        uint64_at = read_uint64_at(data, size + self.anchor)
        hashes = np.ones(size, np.uint64)
        for offset in range(0, self.anchor, 8):
            byte_mask = np.uint64(256 ** min(8, self.anchor - offset) - 1)
            hashes = (
                hashes ^ uint64_at[offset : offset + size] & byte_mask
            ) * _HASH_MULTIPLIER
            hashes ^= hashes >> 32
        position_mask = np.uint64(MAX_SHARD_BYTES)
        min_keys = hashes * _HASH_MULTIPLIER & ~position_mask | np.arange(
            size, dtype=np.uint64
        )
        span = 1
        while span <= self.reach:
            step = min(span, self.reach + 1 - span)
            min_keys = np.minimum(min_keys[:-step], min_keys[step:])
            span = span + step
        return (min_keys & position_mask).astype(np.int64), hashes


def _iter_shards(batches: Batches, length: int, shard_bytes: int) -> Iterator[Shard]:
    """Pack texts into shards, splitting a text that does not fit into overlapping chunks."""
    chunks: list[tuple[int, int, bytes]] = []
    free_bytes = shard_bytes
    for batch in batches:
        for row_id, text in zip(
            batch["number"].to_pylist(), to_bytes_array(batch["text"])
        ):
            offset = 0
            while offset + length <= len(text):
                chunk = text[offset : offset + free_bytes - 1]
                chunks.append((row_id, offset, chunk))
                offset += len(chunk) - length + 1
                free_bytes -= len(chunk) + 1
                if free_bytes <= length:
                    yield _build_shard(chunks, length)
                    chunks, free_bytes = [], shard_bytes
    if chunks:
        yield _build_shard(chunks, length)


def _build_shard(chunks: list[tuple[int, int, bytes]], length: int) -> Shard:
    row_ids, offsets, texts = zip(*chunks)
    sizes = np.array([len(text) + 1 for text in texts])
    starts = lengths_to_offsets(sizes)[:-1]
    chunk_indices, window_offsets = spread(sizes - length)
    return Shard(
        # 0xFF never occurs in UTF-8, so no window can match a string that crosses a chunk boundary.
        data=np.frombuffer(b"\xff".join([*texts, b""]), np.uint8),
        positions=starts[chunk_indices] + window_offsets,
        pieces=np.repeat(np.arange(len(sizes), dtype=np.int32), sizes),
        numbers=np.array(row_ids),
        shifts=np.array(offsets) - starts,
    )


def _search_shard(
    shard: Shard, layout: FragmentLayout, buckets: int, hot_anchors: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield the repeats within a shard, then its remaining windows as fragments in suffix order."""
    suffix_array = build_suffix_array(shard.data, layout.length)
    predecessors, lcp = compute_lcp(shard.data, suffix_array, layout.length)
    is_repeat = lcp[shard.positions] == layout.length

    # Equal windows are sorted by position, so a suffix's predecessor is its previous occurrence.
    repeat_positions = shard.positions[is_repeat]
    (row_ids, starts), (source_ids, source_starts) = shard.locate(
        repeat_positions
    ), shard.locate(predecessors[repeat_positions])
    yield to_repeat_records(
        row_ids, starts, 1, np.where(source_ids == row_ids, starts - source_starts, 0)
    )

    anchors, hashes = layout.choose_anchors(shard.data)
    run_starts, counts = _find_anchor_runs(shard.positions[~is_repeat], anchors)
    bucket_keys = hashes[anchors[run_starts]]
    is_hot = _is_in_sorted(bucket_keys, hot_anchors)
    if is_hot.any():
        run_indices, window_offsets = spread(counts[is_hot])
        hot_positions = run_starts[is_hot][run_indices] + window_offsets
        run_starts = np.concatenate([run_starts[~is_hot], hot_positions])
        counts = np.concatenate([counts[~is_hot], np.ones_like(hot_positions)])
        bucket_keys = np.concatenate(
            [bucket_keys[~is_hot], _window_hashes(hashes, hot_positions, layout)]
        )

    rank = np.empty(len(suffix_array), np.int32)
    rank[suffix_array] = np.arange(len(suffix_array), dtype=np.int32)
    suffix_order = np.argsort(rank[anchors[run_starts]], kind="stable")
    run_starts = run_starts[suffix_order]
    fragments = np.empty(len(run_starts), layout.fragment)
    fragments["number"], fragments["start"] = shard.locate(run_starts)
    fragments["bucket"] = bucket_keys[suffix_order] % buckets
    fragments["slot"] = layout.reach - anchors[run_starts] + run_starts
    fragments["count"] = counts[suffix_order]
    byte_mask = layout.covered(fragments["slot"], fragments["count"])
    fragments["bytes"] = layout.around(shard.data, anchors[run_starts]) * byte_mask
    yield fragments


def _find_anchor_runs(
    positions: np.ndarray, anchors: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and window count of each run of consecutive windows sharing an anchor."""
    boundaries = run_offsets(anchors[positions], positions - np.arange(len(positions)))
    return positions[boundaries[:-1]], np.diff(boundaries)


def _window_hashes(
    hashes: np.ndarray, positions: np.ndarray, layout: FragmentLayout
) -> np.ndarray:
    combined = np.zeros(len(positions), np.uint64)
    for offset in [*range(0, layout.reach, layout.anchor), layout.reach]:
        combined = (combined + hashes[positions + offset]) * _HASH_MULTIPLIER
    return combined >> 16


def _is_in_sorted(values: np.ndarray, sorted_values: np.ndarray) -> np.ndarray:
    return np.searchsorted(sorted_values, values, "right") > np.searchsorted(
        sorted_values, values, "left"
    )


def _find_hot_anchors(
    docs: DataFrame, layout: FragmentLayout, shard_bytes: int, hot_fragments: int
) -> np.ndarray:
    """Return the sorted hashes of hot anchors, estimated by sampling. Only affects bucketing."""

    def extract_anchor_hashes(batches: Batches) -> Batches:
        for shard in _iter_shards(batches, layout.length, shard_bytes):
            anchors, hashes = layout.choose_anchors(shard.data)
            run_starts, _ = _find_anchor_runs(shard.positions, anchors)
            yield pa.record_batch(
                {"anchor": hashes[anchors[run_starts]].view(np.int64)}
            )

    fraction = min(1.0, _SAMPLES_PER_HOT_ANCHOR / hot_fragments)
    sample = docs.select("number", "text").sample(fraction, seed=0)
    anchor_counts = (
        map_texts(sample, extract_anchor_hashes, "anchor bigint")
        .groupBy("anchor")
        .count()
    )
    hot_anchors = anchor_counts.where(F.col("count") > hot_fragments * fraction)
    top_anchors = hot_anchors.orderBy(F.desc("count")).limit(_MAX_HOT_ANCHORS).toArrow()
    return np.sort(top_anchors["anchor"].to_numpy().view(np.uint64))


def _merge_runs(
    runs: list[np.ndarray], layout: FragmentLayout
) -> tuple[np.ndarray, np.ndarray]:
    """Merge sorted runs of fragments, returning the deduplicated run and the repeats found."""
    anchors, order = merge_sorted_runs(
        [_as_byte_strings(run["bytes"][:, : layout.anchor]) for run in runs]
    )
    merged = np.concatenate(runs).take(order)
    group_sizes = np.diff(run_offsets(anchors))
    candidate_indices = np.flatnonzero(np.repeat(group_sizes > 1, group_sizes))
    candidate_indices = candidate_indices[
        np.argsort(_as_byte_strings(merged["bytes"][candidate_indices]), kind="stable")
    ]
    candidates = merged.take(candidate_indices)

    # Identical fragments are now adjacent, so compare only one representative per group.
    boundaries = run_offsets(
        _as_byte_strings(candidates["bytes"]), candidates["slot"], candidates["count"]
    )
    group_ids = np.repeat(np.arange(len(boundaries) - 1), np.diff(boundaries))
    min_row_ids = np.minimum.reduceat(candidates["number"], boundaries[:-1])
    is_duplicate = candidates["number"] > min_row_ids[group_ids]
    is_duplicate_window = _mark_duplicate_windows(
        candidates.take(boundaries[:-1]), min_row_ids, layout
    )

    rows, slots = np.nonzero(is_duplicate_window[group_ids[~is_duplicate]])
    duplicates = candidates[is_duplicate]
    partial_matches = np.flatnonzero(~is_duplicate)[rows]
    repeats = to_repeat_records(
        np.concatenate([duplicates["number"], candidates["number"][partial_matches]]),
        np.concatenate(
            [
                duplicates["start"],
                candidates["start"][partial_matches]
                + slots
                - candidates["slot"][partial_matches],
            ]
        ),
        np.concatenate([duplicates["count"], np.ones_like(slots)]),
    )
    return np.delete(merged, candidate_indices[is_duplicate]), repeats


def _mark_duplicate_windows(
    fragments: np.ndarray, row_ids: np.ndarray, layout: FragmentLayout
) -> np.ndarray:
    """For each sorted fragment and slot, flag windows that also occur under a smaller row id."""
    is_duplicate = np.zeros((len(fragments), layout.reach + 1), bool)
    group_sizes = np.diff(
        run_offsets(_as_byte_strings(fragments["bytes"][:, : layout.anchor]))
    )
    candidate_indices = np.flatnonzero(np.repeat(group_sizes > 1, group_sizes))
    candidate_bytes = fragments["bytes"][candidate_indices]
    start_slots = fragments["slot"][candidate_indices]
    end_slots = start_slots + fragments["count"][candidate_indices]
    for slot in range(layout.reach + 1) if len(candidate_indices) else ():
        rows = np.flatnonzero((start_slots <= slot) & (slot < end_slots))
        window_mask = layout.covered(np.array([slot]), np.array([1]))
        windows = _as_byte_strings(candidate_bytes.take(rows, 0) * window_mask)
        order = np.argsort(windows, kind="stable")
        boundaries = run_offsets(windows.take(order))
        rows = candidate_indices[rows[order]]
        min_row_ids = np.repeat(
            np.minimum.reduceat(row_ids[rows], boundaries[:-1]), np.diff(boundaries)
        )
        is_duplicate[rows[row_ids[rows] > min_row_ids], slot] = True
    return is_duplicate


def _as_byte_strings(matrix: np.ndarray) -> np.ndarray:
    """View the rows of a byte matrix as fixed-width strings that compare lexicographically."""
    return np.ascontiguousarray(matrix).view(f"S{matrix.shape[1]}").ravel()


def _remove_repeated_bytes(batches: Batches, length: int) -> Batches:
    for batch in batches:
        texts = to_bytes_array(batch["text"])
        sizes = np.fromiter(map(len, texts), np.int64)
        spans = {}
        for row, repeats in iter_repeats_by_row(batch["repeats"]):
            starts, ends = _find_cross_document_runs(sizes[row], *repeats)
            spans[row] = merge_intervals(starts, ends + length - 1)
            texts[row] = remove_spans(texts[row], spans[row])
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_bytes": sizes,
                "n_removed": sizes - np.fromiter(map(len, texts), np.int64),
                "spans": build_spans_column(spans, len(texts)),
                "kept": pa.array(texts, pa.binary()),
            }
        )


def _find_cross_document_runs(
    size: int, starts: np.ndarray, counts: np.ndarray, distances: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the window runs found in earlier documents, resolving in-document back-references."""
    is_cross_doc = distances == 0
    if is_cross_doc.all() or not is_cross_doc.any():
        return starts[is_cross_doc], starts[is_cross_doc] + counts[is_cross_doc]
    is_duplicate = np.zeros(size + 1, bool)
    for start, end in merge_intervals(
        starts[is_cross_doc], starts[is_cross_doc] + counts[is_cross_doc]
    ):
        is_duplicate[start:end] = True
    for start, count, distance in sorted(
        zip(starts[~is_cross_doc], counts[~is_cross_doc], distances[~is_cross_doc])
    ):
        source_mask = is_duplicate[
            start - distance : start - distance + min(count, distance)
        ]
        is_duplicate[start : start + count] |= np.tile(
            source_mask, -(-count // len(source_mask))
        )[:count]
    boundaries = np.flatnonzero(np.diff(is_duplicate, prepend=False))
    return boundaries[0::2], boundaries[1::2]
