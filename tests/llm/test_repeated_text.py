"""Test passage-level and byte-level deduplication against brute-force implementations."""

import re
from hashlib import sha256

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from linemill.llm import queries, repeats
from linemill.llm.substring_dedup import remove_repeated_passages, rolling_hashes
from linemill.llm.suffix_array import compute_lcp, merge_sorted_runs, build_suffix_array
from linemill.llm.suffix_dedup import remove_repeated_bytes
from tests.helpers import to_multiset
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    documents,
    generate_overlapping_documents,
    generate_text,
)


def get_marked_spans(mask):
    return [match.span() for match in re.finditer(b"\x01+", bytes(mask))]


def brute_force_repeated_passages(rows, window):
    seen, expected = set(), {}
    for doc_id, text in sorted(rows):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        mask = [False] * len(words)
        for start in range(len(words) - window + 1):
            passage = tuple(words[start : start + window])
            if passage in seen:
                mask[start : start + window] = [True] * window
            seen.add(passage)
        kept_words = [word for word, is_removed in zip(words, mask) if not is_removed]
        expected[doc_id] = (len(words), sum(mask), get_marked_spans(mask), kept_words)
    return expected


def brute_force_repeated_bytes(rows, length):
    seen, expected = set(), {}
    for doc_id, text in sorted(rows):
        data = (text or "").encode()
        substrings = [
            data[start : start + length] for start in range(len(data) - length + 1)
        ]
        mask = [False] * len(data)
        for start, substring in enumerate(substrings):
            if substring in seen:
                mask[start : start + length] = [True] * length
        seen.update(substrings)
        kept_bytes = bytes(
            byte for byte, is_removed in zip(data, mask) if not is_removed
        )
        expected[doc_id] = (len(data), sum(mask), get_marked_spans(mask), kept_bytes)
    return expected


def collect_passage_results(df):
    return {
        doc_id: (
            n_words,
            n_removed,
            list(map(tuple, spans)),
            re.findall(r"[^\x20\x09-\x0D]+", text),
        )
        for doc_id, n_words, n_removed, spans, text in df.collect()
    }


def collect_byte_results(df):
    return {
        doc_id: (n_bytes, n_removed, list(map(tuple, spans)), bytes(kept_bytes))
        for doc_id, n_bytes, n_removed, spans, kept_bytes in df.collect()
    }


@settings(deadline=None, max_examples=300)
@given(
    parts=st.lists(
        st.sampled_from([b"\0", b"a", b"b", b"\xff", b"ab" * 20]), min_size=1
    ),
    depth=st.integers(1, 70),
)
def test_suffix_array_and_lcp_match_brute_force(parts, depth):
    text = b"".join(parts)
    data = np.frombuffer(text, np.uint8)
    suffix_array = build_suffix_array(data, depth)
    assert suffix_array.tolist() == sorted(
        range(len(text)), key=lambda pos: text[pos : pos + depth]
    )
    predecessors, lcp = compute_lcp(data, suffix_array, depth)
    assert lcp[suffix_array[0]] == 0
    for prev_pos, pos in zip(suffix_array, suffix_array[1:]):
        pairs = list(zip(text[prev_pos : prev_pos + depth], text[pos:]))
        expected = next((n for n, (a, b) in enumerate(pairs) if a != b), len(pairs))
        assert (predecessors[pos], lcp[pos]) == (prev_pos, expected)


@given(st.lists(st.lists(st.integers(0, 9)), min_size=1))
def test_merge_sorted_runs_matches_stable_sort(runs):
    runs = [np.array(sorted(run), np.int64) for run in runs]
    values, order = merge_sorted_runs(runs)
    assert order.tolist() == np.argsort(np.concatenate(runs), kind="stable").tolist()
    assert values.tolist() == sorted(np.concatenate(runs))


@given(st.lists(st.integers(0, 2**64 - 1), max_size=30), st.integers(1, 8))
def test_rolling_hashes_match_polynomial_hash(values, window):
    expected = [
        sum(
            value * 31**n
            for n, value in enumerate(reversed(values[start : start + window]))
        )
        % 2**64
        for start in range(len(values) - window + 1)
    ]
    assert rolling_hashes(np.array(values, np.uint64), window, 31).tolist() == expected


@pytest.mark.parametrize("window", [1, 3, 20])
def test_passage_removal_matches_brute_force(spark, window):
    rows = generate_overlapping_documents(window, 150) + EDGE_CASE_DOCUMENTS
    result = remove_repeated_passages(documents(spark, rows), window)
    assert collect_passage_results(result) == brute_force_repeated_passages(
        rows, window
    )


def test_passage_removal_preserves_surrounding_whitespace(spark):
    rows = [(1, "a b c"), (2, " x\ny  a b\tc\n\nz\n"), (3, "a b x b c")]
    result = remove_repeated_passages(documents(spark, rows), window=3)
    assert to_multiset(result.select("doc_id", "text")) == to_multiset(
        [rows[0], (2, " x\ny  z\n"), rows[2]]
    )


@pytest.mark.parametrize(
    "length, shard_bytes", [(1, 9000), (13, 9000), (50, 700), (50, 250_000)]
)
def test_byte_removal_matches_brute_force(spark, length, shard_bytes):
    rows = generate_overlapping_documents(length, 150) + EDGE_CASE_DOCUMENTS
    result = remove_repeated_bytes(documents(spark, rows), length, shard_bytes)
    assert collect_byte_results(result) == brute_force_repeated_bytes(rows, length)


def test_repeated_bytes_query_on_sample_data(spark, data_dir):
    table = pq.read_table(data_dir / "sf0.001" / "documents.parquet").to_pydict()
    expected = brute_force_repeated_bytes(
        zip(table["doc_id"], table["text"]), 50
    ).items()
    assert to_multiset(
        queries.repeated_bytes(spark, str(data_dir / "sf0.001"))
    ) == to_multiset(
        (doc_id, n_bytes, n_removed, len(spans), sha256(kept_bytes).hexdigest())
        for doc_id, (n_bytes, n_removed, spans, kept_bytes) in expected
    )


def test_repeats_within_document_are_removed_only_if_seen_in_earlier_document(spark):
    original = generate_text(1, 30)
    copied = generate_text(2, 30)
    rows = [(1, copied), (2, f"{original}|{original}|{copied}/{copied}")]
    result = remove_repeated_bytes(
        documents(spark, rows).repartitionByRange(2, "doc_id")
    )
    assert collect_byte_results(result)[2][3] == f"{original}|{original}|/".encode()


def test_low_fan_out_small_batches_and_hot_keys_do_not_change_results(
    spark, as_if_large, monkeypatch
):
    monkeypatch.setattr(repeats, "FAN_OUT", 3)
    monkeypatch.setattr(repeats, "_HELD_BYTES", 4000)
    rows = generate_overlapping_documents(7, 120, passages=3)
    docs = documents(spark, rows)
    passage_result = remove_repeated_passages(docs, text_bytes_per_bucket=2500)
    assert collect_passage_results(passage_result) == brute_force_repeated_passages(
        rows, 20
    )
    byte_result = remove_repeated_bytes(
        docs, 50, 900, text_bytes_per_bucket=2500, hot_fragments=20
    )
    assert collect_byte_results(byte_result) == brute_force_repeated_bytes(rows, 50)


@pytest.mark.parametrize("remove", [remove_repeated_passages, remove_repeated_bytes])
def test_keeps_one_duplicate_row_intact_and_orders_null_ids_last(spark, remove):
    text = generate_text(1, 40)
    other_text = generate_text(2, 40)
    rows = [(None, text), (5, text), (5, text), (5, other_text), (None, None)]
    result = remove(documents(spark, rows)).selectExpr("doc_id", "n_removed > 0")
    assert to_multiset(result) == to_multiset(
        [(None, True), (5, False), (5, True), (5, False), (None, False)]
    )
