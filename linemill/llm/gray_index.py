"""Tree index for Hamming distance search over 64-bit fingerprints sorted in Gray code order.

Based on Tang et al., "Efficient processing of Hamming-distance-based similarity-search queries over
MapReduce", 2015. Adjacent fingerprints in Gray code order share most of their leading bits. Each
node stores the bits common to all fingerprints in its subtree, excluding those already stored by an
ancestor. A traversal therefore compares each bit once and prunes a subtree as soon as the
accumulated distance exceeds the limit.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

_FANOUT = 4
_PAIRS_PER_BATCH = 2**14


def gray_rank(codes: np.ndarray) -> np.ndarray:
    """Return the rank of each 64-bit code in the reflected Gray code sequence."""
    for shift in (1, 2, 4, 8, 16, 32):
        codes = codes ^ codes >> shift
    return codes


class GrayIndex:
    """Index of Gray-ordered `fingerprints`. `levels` holds node masks and patterns, root first."""

    def __init__(self, fingerprints: np.ndarray) -> None:
        self.fingerprints = fingerprints[np.argsort(gray_rank(fingerprints))]
        self.levels: list[tuple[np.ndarray, np.ndarray]] = []
        and_bits = or_bits = self.fingerprints
        common_masks = ~np.zeros_like(and_bits)
        while len(common_masks) > 1:
            group_starts = np.arange(0, len(common_masks), _FANOUT)
            patterns, child_masks = and_bits, common_masks
            and_bits = np.bitwise_and.reduceat(and_bits, group_starts)
            or_bits = np.bitwise_or.reduceat(or_bits, group_starts)
            common_masks = ~(and_bits ^ or_bits)
            self.levels.insert(
                0,
                (
                    child_masks & ~np.repeat(common_masks, _FANOUT)[: len(child_masks)],
                    patterns,
                ),
            )
        self.levels.insert(0, (common_masks, and_bits))

    def close_pairs(self, max_distance: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of all index pairs `i < j` with Hamming distance at most `max_distance`."""
        all_indices = np.arange(len(self.fingerprints))
        stack = [
            (
                0,
                all_indices,
                np.zeros_like(all_indices),
                np.zeros(len(all_indices), np.uint8),
            )
        ]
        while stack:
            level, queries, nodes, distances = stack.pop()
            masks, patterns = self.levels[level]
            diff_bits = (
                self.fingerprints.take(queries) ^ patterns.take(nodes)
            ) & masks.take(nodes)
            distances = distances + np.bitwise_count(diff_bits)
            leaves_per_node = _FANOUT ** (len(self.levels) - 1 - level)
            has_later_leaf = (nodes + 1) * leaves_per_node > queries + 1
            candidates = np.flatnonzero((distances <= max_distance) & has_later_leaf)
            if leaves_per_node == 1:
                yield queries[candidates], nodes[candidates]
                continue
            for start in range(0, len(candidates), _PAIRS_PER_BATCH):
                batch = candidates[start : start + _PAIRS_PER_BATCH]
                children = (nodes[batch, None] * _FANOUT + np.arange(_FANOUT)).ravel()
                in_bounds = children < len(self.levels[level + 1][0])
                batch = np.repeat(batch, _FANOUT)[in_bounds]
                stack.append(
                    (level + 1, queries[batch], children[in_bounds], distances[batch])
                )

    def linked_groups(self, max_distance: int) -> np.ndarray:
        """Map each fingerprint to the first one in its connected component of `close_pairs`."""
        roots = np.arange(len(self.fingerprints))
        for left, right in self.close_pairs(max_distance):
            while (unmerged := roots[left] != roots[right]).any():
                left = roots[left[unmerged]]
                right = roots[right[unmerged]]
                np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
                while not np.array_equal(ancestors := roots[roots], roots):
                    roots = ancestors
        return self.fingerprints[roots]
