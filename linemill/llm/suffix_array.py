"""Suffix array and longest common prefix (LCP) construction, and merging of sorted suffixes.

Based on Larsson and Sadakane, "Faster suffix sorting", 2007, and Kasai et al., "Linear-time
longest-common-prefix computation in suffix arrays and its applications", 2001.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

# A sort key packs two ranks and a position into 63 bits.
MAX_SHARD_BYTES = 2**21 - 1

_LANE_BYTES = 32


def build_suffix_array(data: np.ndarray, depth: int) -> np.ndarray:
    """Return the suffix positions of `data`, sorted by their first `depth` bytes, then by position.

    Uses prefix doubling: each pass doubles the sorted prefix length and re-sorts only the groups
    that are still tied. A suffix's rank is the start index of its group.
    """
    size = len(data)
    if size > MAX_SHARD_BYTES:
        raise ValueError(f"a shard holds at most {MAX_SHARD_BYTES} bytes")
    position_bits = size.bit_length()
    indices = np.arange(size)
    keys, prefix_len = _pack_leading_symbols(data, 63 - position_bits, depth)
    keys = keys << position_bits | indices
    suffix_array = np.empty(size, np.int64)
    rank = np.zeros(size + 1, np.int32)
    while len(keys):
        keys.sort()
        suffixes = keys & (2**position_bits - 1)
        suffix_array[indices] = suffixes
        if prefix_len >= depth:
            break
        keys >>= position_bits
        is_boundary = np.ones(len(keys) + 1, bool)
        np.not_equal(keys[1:], keys[:-1], out=is_boundary[1:-1])
        group_ranks = np.maximum.accumulate(indices * is_boundary[:-1]) + 1
        rank[suffixes] = group_ranks
        tied = np.flatnonzero(~(is_boundary[:-1] & is_boundary[1:]))
        indices = indices.take(tied)
        suffixes = suffixes.take(tied)
        step = min(prefix_len, depth - prefix_len)
        keys = (
            group_ranks.take(tied) << position_bits | rank.take(suffixes + step)
        ) << position_bits | suffixes
        prefix_len += step
    return suffix_array


def compute_lcp(
    data: np.ndarray, suffix_array: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each position's predecessor in `suffix_array` and their LCP length, capped at `depth`.

    The first suffix gets predecessor `len(data)` and LCP 0. Kasai's algorithm, which starts each
    comparison from the previous position's LCP minus one, is vectorised across fixed-size lanes.
    """
    size = len(data)
    lane_starts = np.arange(0, size, _LANE_BYTES)
    predecessors = np.full(len(lane_starts) * _LANE_BYTES, size, np.int32)
    predecessors[suffix_array[1:]] = suffix_array[:-1]
    uint64_at = read_uint64_at(data, len(predecessors) + depth + 1)
    lcp_by_step = np.empty((_LANE_BYTES, len(lane_starts)), np.int32)
    lcp = last_pred = np.zeros(len(lane_starts), np.int64)
    for step, pred in enumerate(
        predecessors.reshape(-1, _LANE_BYTES).T.astype(np.int64, order="C")
    ):
        pos = lane_starts + step
        # Suffixes are unsorted beyond `depth`, so a capped LCP only carries over to the same pair
        # shifted by one byte.
        lcp = np.maximum(lcp - 1, 0) * ((lcp < depth) | (pred == last_pred + 1))
        matched = _count_matching_bytes(uint64_at, pos + lcp, pred + lcp)
        lcp += matched
        active = np.flatnonzero((matched == 8) & (lcp < depth))
        while len(active):
            matched = _count_matching_bytes(
                uint64_at, pos[active] + lcp[active], pred[active] + lcp[active]
            )
            lcp[active] += matched
            active = active[(matched == 8) & (lcp[active] < depth)]
        lcp = np.minimum(lcp, np.clip(size - np.maximum(pos, pred), 0, depth))
        lcp_by_step[step], last_pred = lcp, pred
    return predecessors[:size], lcp_by_step.T.ravel()[:size]


def merge_sorted_runs(runs: Sequence[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Merge sorted arrays, returning the values and their indices in the concatenated input.

    Runs are merged pairwise, using binary search to find the insertion points of one in the other.
    """
    if len(runs) == 1:
        return np.ascontiguousarray(runs[0]), np.arange(len(runs[0]))
    mid = len(runs) // 2
    (left, left_indices), (right, right_indices) = merge_sorted_runs(
        runs[:mid]
    ), merge_sorted_runs(runs[mid:])
    is_right = np.zeros(len(left) + len(right), bool)
    is_right[np.searchsorted(left, right, side="right") + np.arange(len(right))] = True
    right_counts = np.cumsum(is_right)
    merge_order = np.where(
        is_right, len(left) + right_counts - 1, np.arange(len(is_right)) - right_counts
    )
    source_indices = np.concatenate([left_indices, right_indices + len(left)])
    return np.concatenate([left, right]).take(merge_order), source_indices.take(
        merge_order
    )


def read_uint64_at(data: np.ndarray, num_positions: int) -> np.ndarray:
    """Read a little-endian uint64 at each of the first `num_positions` offsets, zero-padded."""
    padded = np.zeros(max(num_positions, len(data)) + 8, np.uint8)
    padded[: len(data)] = data
    return np.ndarray(num_positions, "<u8", padded, strides=1).copy()


def _pack_leading_symbols(
    data: np.ndarray, key_bits: int, depth: int
) -> tuple[np.ndarray, int]:
    """Pack each suffix's leading bytes into a `key_bits`-bit key, skipping unused byte values."""
    codes = np.cumsum(np.bincount(data, minlength=256) > 0)
    symbol_bits = max(1, int(codes[-1]).bit_length())
    num_symbols = min(key_bits // symbol_bits, depth)
    symbols = np.concatenate([codes.take(data), np.zeros(num_symbols, np.int64)])
    keys = symbols[: len(data)].copy()
    for offset in range(1, num_symbols):
        keys <<= symbol_bits
        keys |= symbols[offset : offset + len(data)]
    return keys, num_symbols


def _count_matching_bytes(
    uint64_at: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the common prefix length, up to eight bytes, for each pair of positions."""
    diff_bits = uint64_at.take(left) ^ uint64_at.take(right)
    return np.bitwise_count((diff_bits - 1) & ~diff_bits) >> 3
