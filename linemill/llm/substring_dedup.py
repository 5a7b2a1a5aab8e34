"""Deduplicate passages across a corpus using Rabin-Karp hashes of sliding word windows.

Every window gets two independent hashes. One selects the bucket that Spark groups by. The other is
a 64-bit deduplication key within the bucket: every occurrence after the first is a repeat. Buckets
hold about a million windows regardless of corpus size, so the collision probability per window
stays near 2**-44.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame

from linemill.llm.batches import (
    NON_WHITESPACE_TABLE,
    Batches,
    Words,
    to_bytes_array,
    map_texts,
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

WINDOW_WORDS = 20
TEXT_BYTES_PER_BUCKET = 6 * 2**20

_WINDOW_DTYPE = np.dtype(
    [("hash", "u8"), ("number", "i8"), ("start", "i4"), ("bucket", "u4")]
)

# The bases must be odd to be invertible modulo 2**64.
_HASH_BASES = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4D)


def remove_repeated_passages(
    docs: DataFrame,
    window: int = WINDOW_WORDS,
    text_bytes_per_bucket: int = TEXT_BYTES_PER_BUCKET,
) -> DataFrame:
    """Return `(doc_id, n_words, n_removed, spans, text)` per row, with repeats removed from `text`.

    Words are split on ASCII whitespace and compared without normalization. A word is removed if it
    belongs to a sequence of `window` words that also starts earlier, either in a document with a
    smaller id or in the same document. All windows are evaluated against the original input.
    `spans` holds the maximal removed ranges as zero-based, end-exclusive word offsets. Whitespace
    following a removed range is removed too.

    Texts shorter than one window are unchanged, and null texts become empty. Among duplicate rows,
    one is treated as the first occurrence. Rows with a null id sort last. Long texts are not
    truncated, other columns are ignored, and empty input gives empty output.
    """
    if window < 1:
        raise ValueError("a window has at least one word")
    rows = with_row_ids(docs.select("doc_id", "text"))
    buckets = choose_bucket_count(rows, text_bytes_per_bucket)
    extractor = partial(_hash_windows, window=window, buckets=buckets)
    return map_texts(
        with_repeats(rows, extractor, _deduplicate_windows, _WINDOW_DTYPE, buckets),
        partial(_remove_repeated_words, window=window),
        f"doc_id bigint, n_words bigint, n_removed bigint, spans {SPANS_TYPE}, text string",
    )


def rolling_hashes(values: np.ndarray, window: int, base: int) -> np.ndarray:
    """Return `sum(values[i + k] * base**(window - 1 - k))` modulo 2**64 for each full window `i`.

    Each hash is derived from two prefix sums, so the cost does not depend on `window`.
    """
    if len(values) < window:
        return np.empty(0, np.uint64)
    prefix_sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * _powers(pow(base, -1, 2**64), len(values)), out=prefix_sums[1:])
    return (prefix_sums[window:] - prefix_sums[:-window]) * _powers(base, len(values))[
        window - 1 :
    ]


def _powers(base: int, count: int) -> np.ndarray:
    return np.cumprod(np.full(count, base, np.uint64))


def _hash_windows(batches: Batches, window: int, buckets: int) -> Iterator[np.ndarray]:
    for batch in batches:
        words = Words.split(to_bytes_array(batch["text"]), NON_WHITESPACE_TABLE)
        codes, distinct_words = words.encode()
        digests = b"".join(map(xxhash.xxh3_128_digest, to_bytes_array(distinct_words)))
        digest_halves = np.frombuffer(digests, np.uint64).reshape(-1, 2).T
        doc_indices, starts = spread(np.maximum(words.counts - window + 1, 0))
        word_indices = words.first[doc_indices] + starts
        dedup_hashes, bucket_hashes = (
            rolling_hashes(half.take(codes), window, base).take(word_indices)
            for half, base in zip(digest_halves, _HASH_BASES)
        )
        windows = np.empty(len(word_indices), _WINDOW_DTYPE)
        windows["hash"], windows["bucket"] = (
            dedup_hashes,
            (bucket_hashes >> 32) * buckets >> 32,
        )
        windows["number"], windows["start"] = (
            batch["number"].to_numpy()[doc_indices],
            starts,
        )
        yield windows


def _deduplicate_windows(lots: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Return the first window for each hash, and the remaining windows as repeat records."""
    windows = np.concatenate(lots)
    order = np.argsort(windows["hash"])
    counts = np.diff(run_offsets(windows["hash"][order]))
    duplicate_indices = order[np.repeat(counts > 1, counts)]
    counts = counts[counts > 1]
    group_offsets = np.cumsum(counts) - counts

    row_ids = windows["number"][duplicate_indices]
    starts = windows["start"][duplicate_indices]
    in_first_doc = row_ids == np.repeat(
        np.minimum.reduceat(row_ids, group_offsets), counts
    )
    first_start = np.minimum.reduceat(
        np.where(in_first_doc, starts, np.iinfo(np.int32).max), group_offsets
    )
    is_repeat = ~in_first_doc | (starts != np.repeat(first_start, counts))
    return np.delete(windows, duplicate_indices[is_repeat]), to_repeat_records(
        row_ids[is_repeat], starts[is_repeat], 1
    )


def _remove_repeated_words(batches: Batches, window: int) -> Batches:
    for batch in batches:
        texts = to_bytes_array(batch["text"])
        words = Words.split(texts, NON_WHITESPACE_TABLE)
        removed_counts = np.zeros(len(texts), np.int64)
        spans = {}
        for row, (starts, counts, _) in iter_repeats_by_row(batch["repeats"]):
            spans[row] = merge_intervals(starts, starts + counts + window - 1)
            removed_counts[row] = np.diff(spans[row]).sum()
            word_offsets = (
                words.starts[words.first[row] : words.first[row + 1]]
                - words.text_starts[row]
            )
            texts[row] = remove_spans(
                texts[row], np.append(word_offsets, len(texts[row]))[spans[row]]
            )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_words": words.counts,
                "n_removed": removed_counts,
                "spans": build_spans_column(spans, len(texts)),
                "text": pa.array(texts, pa.binary()).cast(pa.string()),
            }
        )
