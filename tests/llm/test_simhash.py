import random
from collections import defaultdict
from itertools import combinations

import numpy as np
import pytest
import xxhash

from linemill.llm.corpus import materialize_with_metrics
from linemill.llm.gray_index import GrayIndex, gray_rank
from linemill.llm.simhash import (
    drop_near_duplicates,
    group_near_duplicates,
    link_fingerprints,
)
from tests.helpers import to_multiset, frame
from tests.llm.corpora import EDGE_CASE_DOCUMENTS, documents, generate_text


def fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = [
        b" ".join(words[n : n + 3]) for n in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles]
    return sum(
        (2 * sum(h >> bit & 1 for h in hashes) > len(hashes)) << bit
        for bit in range(64)
    )


def is_close(left, right, max_distance=3):
    return ((left ^ right) % 2**64).bit_count() <= max_distance


def find_connected_components(nodes, edges):
    neighbours, component_ids = defaultdict(set), {}
    for src, dst in edges:
        neighbours[src].add(dst)
        neighbours[dst].add(src)
    for start in sorted(nodes):
        stack = [start]
        while stack:
            if (node := stack.pop()) not in component_ids:
                component_ids[node] = start
                stack += neighbours[node]
    return component_ids


def generate_clustered_fingerprints(count, seed):
    """Generate fingerprints with about a third in one cluster and the rest chained or isolated."""
    rng = random.Random(seed)
    fingerprints = [rng.getrandbits(64), 0, 2**64 - 1]
    while len(fingerprints) < count:
        base = rng.choice([fingerprints[0], fingerprints[-1], rng.getrandbits(64)])
        fingerprints.append(
            base ^ sum(1 << bit for bit in rng.sample(range(64), rng.randrange(6)))
        )
    return np.unique(np.array(fingerprints, np.uint64))


def test_gray_rank_inverts_gray_code():
    ranks = np.array([0, 1, 2, 3, 77, 2**63, 2**64 - 1], np.uint64)
    assert gray_rank(ranks ^ ranks >> 1).tolist() == ranks.tolist()


@pytest.mark.parametrize(
    "count, distance", [(0, 3), (1, 3), (17, 64), (900, 1), (900, 3), (900, 6)]
)
def test_index_finds_exactly_the_pairs_within_hamming_distance(count, distance):
    index = GrayIndex(generate_clustered_fingerprints(count, distance)[:count])
    values = index.fingerprints.tolist()
    actual = [pair for batch in index.close_pairs(distance) for pair in zip(*batch)]
    pairs = combinations(range(len(values)), 2)
    assert sorted(actual) == [
        (i, j) for i, j in pairs if is_close(values[i], values[j], distance)
    ]


def test_masks_on_each_leaf_to_root_path_cover_every_bit_once():
    index = GrayIndex(generate_clustered_fingerprints(200, 1))
    for leaf in range(len(index.fingerprints)):
        path_masks = [
            int(masks[leaf >> 2 * height])
            for height, (masks, _) in enumerate(index.levels[::-1])
        ]
        assert (
            sum(path_masks) == 2**64 - 1 and sum(map(int.bit_count, path_masks)) == 64
        )


def test_splitting_oversized_cells_preserves_connected_components(spark):
    values = generate_clustered_fingerprints(900, 2).view(np.int64).tolist()
    distinct_fingerprints = materialize_with_metrics(
        frame(spark, [(value,) for value in values], "fingerprint bigint")
    )
    edges = link_fingerprints(distinct_fingerprints, cell_size=90).collect()
    close_pairs = [pair for pair in combinations(values, 2) if is_close(*pair)]
    assert find_connected_components(values, edges) == find_connected_components(
        values, close_pairs
    )


def test_groups_match_brute_force(spark, either_size):
    rng = random.Random(6)
    rows = [
        *EDGE_CASE_DOCUMENTS,
        (1, "One"),
        (2, "two  WORDS"),
        (3, "Two\twords"),
        (4, "É a"),
        (5, "é a"),
    ]
    for base_id in range(10, 100, 10):
        words = generate_text(base_id, 400).split()
        for doc_id in rng.sample(range(base_id, base_id + 10), 10):
            words[rng.randrange(400)] = f"edit{doc_id}"
            rows.append((doc_id, " ".join(words)))
    fingerprints = {doc_id: fingerprint(text) for doc_id, text in rows}
    close_pairs = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if is_close(fingerprints[a], fingerprints[b])
    ]
    assert any(fingerprints[a] != fingerprints[b] for a, b in close_pairs)
    component_ids = find_connected_components(fingerprints, close_pairs)
    actual = group_near_duplicates(documents(spark, rows)).collect()
    assert to_multiset(
        (n, value % 2**64, group_id) for n, value, group_id in actual
    ) == to_multiset((n, fingerprints[n], component_ids[n]) for n in fingerprints)


def test_keeps_one_row_per_group_and_prefers_non_null_ids(spark):
    rows = [
        (None, "a b c"),
        (4, "A b c"),
        (4, "A b c"),
        (4, "other"),
        (None, None),
        (None, None),
    ]
    deduplicated = drop_near_duplicates(documents(spark, rows))
    assert to_multiset(deduplicated) == to_multiset(
        [(4, "A b c"), (4, "other"), (None, None)]
    )
