"""Find benchmark text in training documents through a stored positional inverted index.

The index is Parquet with one row per segment and term. A segment is a few megabytes of documents,
whose words are numbered through, so even the commonest term has no list longer than a segment. A
search reads the lists of its own terms only. Within each segment it starts every phrase from its
rarest term, shifts those positions by the term's offset in the phrase, and intersects them with
the lists of the other terms, rarer ones first.

Words are runs of ASCII letters and digits and of any non-ASCII characters, with A-Z lower-cased.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linemill.llm.batches import (
    ALPHANUMERIC_TABLE,
    Batches,
    Words,
    to_bytes_array,
    to_list_array,
    map_texts,
    lengths_to_offsets,
    run_offsets,
    spread,
)
from linemill.llm.corpus import (
    join_on_row_id,
    with_row_ids,
    exclude_rows,
    materialize_with_metrics,
    text_or_empty,
)
from linemill.plans.workspace import new_scratch_path

WINDOW_WORDS = 10

# Benchmark items are sent to every task in blocks of about this size. Each block scans the index.
BLOCK_BYTES = 2 * 2**20

_CANDIDATES_AT_ONCE = 2**20

# The empty term is a sentinel: its row lists the segment's documents and their start positions.
_POSTINGS_SCHEMA = (
    "segment bigint, term string, positions array<int>, "
    "numbers array<bigint>, doc_ids array<bigint>"
)
_MATCHES_SCHEMA = "number bigint, doc_id bigint, item_id string, start bigint, end bigint, gaps bigint"


@dataclass(frozen=True)
class PositionalIndex:
    """Inverted index of every word position in a corpus, reusable across benchmarks."""

    postings: DataFrame

    @classmethod
    def build(cls, docs: DataFrame, path: str | None = None) -> PositionalIndex:
        """Index `docs` into a new directory, by default a scratch path in shared storage."""
        return _build_positional_index(
            with_row_ids(docs.select("doc_id", "text")), path
        )

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> PositionalIndex:
        """Load an existing index from `path`."""
        return cls(spark.read.schema(_POSTINGS_SCHEMA).parquet(path))

    def documents(self) -> DataFrame:
        """Return `(number, doc_id, n_words)` for every indexed row."""
        doc_metadata = F.transform(
            "numbers",
            lambda row_id, i: F.struct(
                row_id.alias("number"),
                F.get("doc_ids", i).alias("doc_id"),
                (F.get("positions", i + 1) - F.get("positions", i))
                .cast("long")
                .alias("n_words"),
            ),
        )
        return self.postings.where(F.col("term") == "").select(F.inline(doc_metadata))

    def search(
        self,
        items: DataFrame,
        window: int = WINDOW_WORDS,
        slop: int = 0,
        block_bytes: int = BLOCK_BYTES,
    ) -> DataFrame:
        """Return `(number, doc_id, item_id, start, end, gaps)` for every window match.

        `items` has columns `(item_id, text)`. A window is `window` consecutive words of an item, or
        the whole item if it is shorter; items without words have no windows. A window matches the
        zero-based word range `[start, end)` if its words appear there in order with at most `slop`
        intervening words. `gaps` counts those words: it is 0 for an exact phrase match and positive
        for a proximity match.
        """
        if window < 1 or slop < 0:
            raise ValueError("a window has at least one word, and slop is not negative")
        item_texts = items.select(F.col("item_id").cast("string"), text_or_empty())
        unique_items = materialize_with_metrics(item_texts.distinct())
        num_blocks = max(1, math.ceil(unique_items.size_in_bytes / block_bytes))
        block_id = F.pmod(F.xxhash64("item_id", "text"), F.lit(num_blocks))
        block_matches = (
            self._search_block(
                unique_items.frame.where(block_id == i).toArrow(), window, slop
            )
            for i in range(num_blocks)
        )
        return reduce(DataFrame.unionByName, block_matches)

    def _search_block(self, items: pa.Table, window: int, slop: int) -> DataFrame:
        words = Words.split(
            to_bytes_array(items["text"]), ALPHANUMERIC_TABLE, lower=True
        )
        codes, terms = words.encode()
        item_indices, window_offsets = spread(
            np.maximum(words.counts - window + 1, words.counts > 0)
        )
        windows = _Windows(
            item_ids=items["item_id"].combine_chunks().take(item_indices),
            starts=words.first[item_indices] + window_offsets,
            lengths=np.minimum(words.counts, window)[item_indices],
            words=codes,
            terms=len(terms),
        )

        def search_segment(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            yield from _Segment(pa.Table.from_batches(batches), windows.terms).find(
                windows, slop
            )

        query_terms = pa.concat_arrays([pa.array([""]), terms.cast(pa.string())])
        term_codes = pa.table({"term": query_terms, "code": np.arange(-1, len(terms))})
        spark = self.postings.sparkSession
        postings = self.postings.join(
            F.broadcast(spark.createDataFrame(term_codes)), "term"
        ).drop("term")
        return materialize_with_metrics(
            postings.groupBy("segment").applyInArrow(search_segment, _MATCHES_SCHEMA)
        ).frame


def report_contamination(
    docs: DataFrame, items: DataFrame, window: int = WINDOW_WORDS, slop: int = 0
) -> DataFrame:
    """Return `(doc_id, n_words, n_hit, item_ids, contaminated)` for every row.

    `n_hit` counts the words covered by any window match; see `PositionalIndex.search`. `item_ids`
    lists the distinct matching items, sorted as strings. Items with a null id count toward `n_hit`
    but are not listed. Null text has no words, in both documents and items. Duplicate rows each get
    the same result. Text is never truncated and extra columns are ignored. Empty `docs` produces no
    rows, and empty `items` produces no hits.
    """
    index = PositionalIndex.build(docs)
    spans = F.collect_set(F.struct("start", "end"))
    hit_positions = F.flatten(
        F.transform(spans, lambda span: F.sequence(span.start, span.end - 1))
    )
    hits = (
        index.search(items, window, slop)
        .groupBy("number")
        .agg(
            F.size(F.array_distinct(hit_positions)).cast("bigint").alias("n_hit"),
            F.sort_array(F.collect_set("item_id")).alias("item_ids"),
        )
    )
    return join_on_row_id(
        index.documents(), materialize_with_metrics(hits), "left"
    ).select(
        "doc_id",
        "n_words",
        F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
        F.coalesce("item_ids", F.array()).alias("item_ids"),
        F.col("n_hit").isNotNull().alias("contaminated"),
    )


def drop_contaminated(
    docs: DataFrame, items: DataFrame, window: int = WINDOW_WORDS, slop: int = 0
) -> DataFrame:
    """Drop rows that match any window of a benchmark item, preserving all columns."""
    rows = with_row_ids(docs)
    matches = _build_positional_index(rows).search(items, window, slop)
    return exclude_rows(rows, matches.select("number").distinct())


@dataclass(frozen=True)
class _Windows:
    """Query windows. Window `i` is `words[starts[i]:][:lengths[i]]`, from item `item_ids[i]`."""

    item_ids: pa.Array
    starts: np.ndarray
    lengths: np.ndarray
    words: np.ndarray
    terms: int


class _Segment:
    """A segment's postings for the query terms, as a sorted array of `code << 32 | position`."""

    def __init__(self, rows: pa.Table, terms: int) -> None:
        rows = rows.sort_by("code")
        self.numbers = rows["numbers"][0].values
        self.doc_ids = rows["doc_ids"][0].values
        self.doc_starts = rows["positions"][0].values.to_numpy()
        codes = rows["code"].to_numpy()[1:]
        posting_lists = rows["positions"].combine_chunks()[1:]
        self.frequency = np.zeros(terms, np.int64)
        self.frequency[codes] = posting_lists.value_lengths()
        self.list_starts = lengths_to_offsets(self.frequency)
        postings = (
            np.repeat(codes << 32, self.frequency[codes])
            | posting_lists.flatten().to_numpy()
        )
        self.postings = np.append(postings, terms << 32)

    def find(self, windows: _Windows, slop: int) -> Batches:
        """Yield the matches for all windows, processing candidates in bounded batches."""
        missing_cumsum = lengths_to_offsets(self.frequency[windows.words] == 0)
        eligible = np.flatnonzero(
            missing_cumsum[windows.starts + windows.lengths]
            == missing_cumsum[windows.starts]
        )
        if not len(eligible):
            return
        # Pad short windows by repeating the last word at the same offset, which adds no constraint.
        offsets = np.minimum(
            np.arange(windows.lengths.max()), windows.lengths[eligible, None] - 1
        )
        terms = windows.words[windows.starts[eligible, None] + offsets].astype(np.int64)
        candidate_cumsum = np.cumsum(self.frequency[terms].min(axis=1) * (slop + 1))
        for low, high in pairwise(run_offsets(candidate_cumsum // _CANDIDATES_AT_ONCE)):
            rows, starts = self._intersect(terms[low:high], offsets[low:high], slop)
            rows += low
            ends = self._earliest_ends(terms[rows], offsets[rows], starts, slop)
            gaps = ends - starts - windows.lengths[eligible[rows]]
            doc_indices = np.searchsorted(self.doc_starts, starts, side="right") - 1
            matched = np.flatnonzero(
                (gaps <= slop) & (ends <= self.doc_starts[doc_indices + 1])
            )
            doc_indices = doc_indices[matched]
            yield pa.record_batch(
                {
                    "number": self.numbers.take(doc_indices),
                    "doc_id": self.doc_ids.take(doc_indices),
                    "item_id": windows.item_ids.take(eligible[rows[matched]]),
                    "start": starts[matched] - self.doc_starts[doc_indices],
                    "end": ends[matched] - self.doc_starts[doc_indices],
                    "gaps": gaps[matched],
                }
            )

    def _intersect(
        self, terms: np.ndarray, offsets: np.ndarray, slop: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return `(window, start)` pairs where each term occurs at most `slop` past its offset."""
        frequency_order = np.argsort(self.frequency[terms], axis=1)
        terms, offsets = (
            np.take_along_axis(matrix, frequency_order, 1)
            for matrix in (terms, offsets)
        )
        rows, posting_indices = spread(self.frequency[terms[:, 0]])
        starts = (
            self.postings[self.list_starts[terms[rows, 0]] + posting_indices]
            & 0xFFFFFFFF
        )[:, None]
        starts = np.maximum(starts - offsets[rows, :1] - np.arange(slop + 1), 0)
        rows, starts = np.divmod(np.unique(rows[:, None] << 32 | starts), 2**32)
        for term, offset in zip(terms.T, offsets.T):
            max_distance = np.where(offset[rows] > 0, slop, 0)
            in_range = (
                self._distance_to_next(term[rows], starts + offset[rows])
                <= max_distance
            )
            rows, starts = rows[in_range], starts[in_range]
        return rows, starts

    def _earliest_ends(
        self, terms: np.ndarray, offsets: np.ndarray, starts: np.ndarray, slop: int
    ) -> np.ndarray:
        """Return each window's end position, greedily matching the next occurrence of each word."""
        positions = starts
        for term, step in zip(terms.T[1:], np.diff(offsets).T):
            positions = (
                positions
                + step
                + np.minimum(self._distance_to_next(term, positions + step), slop + 1)
            )
        return positions + 1

    def _distance_to_next(self, terms: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return the distance to each term's next occurrence, or 2**31 or more if there is none."""
        search_keys = terms << 32 | positions
        return self.postings[np.searchsorted(self.postings, search_keys)] - search_keys


def _build_positional_index(
    rows: DataFrame, path: str | None = None
) -> PositionalIndex:
    path = path or new_scratch_path(rows.sparkSession, "positional_index")
    postings = map_texts(
        rows.select("number", "doc_id", "text"), _build_postings, _POSTINGS_SCHEMA
    )
    postings.write.parquet(path, compression="zstd")
    return PositionalIndex.open(rows.sparkSession, path)


def _build_postings(batches: Batches) -> Batches:
    """Build one segment per batch, using the row id of its first document as the segment id."""
    for batch in batches:
        words = Words.split(
            to_bytes_array(batch["text"]), ALPHANUMERIC_TABLE, lower=True
        )
        codes, terms = words.encode()
        positions_by_term = (
            np.sort(codes.astype(np.int64) << 32 | np.arange(len(codes))) & 0xFFFFFFFF
        )
        positions = np.concatenate([words.first, positions_by_term]).astype(np.int32)
        list_lengths = np.concatenate([[len(words.first)], np.bincount(codes)])
        doc_list_offsets = np.concatenate([[0], np.full(len(list_lengths), len(batch))])
        yield pa.record_batch(
            {
                "segment": pa.repeat(batch["number"][0], len(list_lengths)),
                "term": pa.concat_arrays([pa.array([""]), terms.cast(pa.string())]),
                "positions": to_list_array(positions, lengths_to_offsets(list_lengths)),
                "numbers": to_list_array(batch["number"], doc_list_offsets),
                "doc_ids": to_list_array(batch["doc_id"], doc_list_offsets),
            }
        )
