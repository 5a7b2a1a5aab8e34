"""The inverted index: which documents hold a word, and how often.

Its basic form is the flat table `(word, doc, tf)`, which has no limit on size. A *posting list*
spells a word's rows as text, `D10.txt:2;D9.txt:1;`, in UTF-8 byte order of document.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linemill.functions.text import count_words_in_text, words
from linemill.jobs.base import JobResult, job, publish_table
from linemill.jobs.text_files import documents
from linemill.operators.blocks import ENTRIES_PER_ROW, Block, IndexBlocks
from linemill.operators.skew import ROW_COUNT_COL, repartition_if_large
from linemill.operators.tokens import term_frequency
from linemill.operators.windows import (
    concatenate_groups,
    apply_window_functions,
    running_total,
)
from linemill.plans.limits import get_broadcast_threshold, estimate_num_partitions
from linemill.plans.materialize import (
    MaterializedFrame,
    materialize,
    materialize_with_stats,
)
from linemill.sources import schemas
from linemill.sources.filesystem import size_in_bytes
from linemill.sources.inputs import read_line_source, read_table
from linemill.sources.outputs import write_key_values
from linemill.sources.revised import RevisedFiles
from linemill.sources.text import read_key_values

TERM_FREQUENCIES_SCHEMA = "word string, doc string, tf bigint"

# Approximate size of one posting list entry.
_BYTES_PER_POSTING = 16

# Concatenation tasks are balanced by run count, so a long list must be split into many runs.
_POSTINGS_PER_RUN = 128

_POSTINGS_PER_BATCH = 250_000
_RUNS_SCHEMA = "word string, block_no int, docs int, first_doc string, last_doc string, postings string"


def index_documents(lines: DataFrame) -> DataFrame:
    """Build the flat index `(word, doc, tf)` from lines with a `file_path` column."""
    return term_frequency(documents(lines))


def posting_lists(index: DataFrame) -> DataFrame:
    """Return `(word, postings)` sorted by word, with each word's full posting list in one row.

    Use `posting_blocks` for a corpus in which one list could approach 2 GB.
    """
    blocks = IndexBlocks(index, read_once=True)
    formatted = blocks.map(
        partial(_format_posting_runs, block_size=_POSTINGS_PER_RUN), _RUNS_SCHEMA
    )
    runs = materialize(formatted.select("word", "first_doc", "postings"))
    num_partitions = estimate_num_partitions(
        index.sparkSession, blocks.entries / ENTRIES_PER_ROW
    )
    postings = concatenate_groups(
        runs, "word", "first_doc", F.col("postings"), tasks=num_partitions
    )
    return postings.select("word", F.col("text").alias("postings"))


def parse_posting_lists(postings: DataFrame) -> DataFrame:
    """Parse `posting_lists` output into `(word, doc, tf)`. Document names must not contain `;`."""
    entries = postings.select(
        "word", F.explode(F.split("postings", ";")).alias("entry")
    )
    tf = F.substring_index("entry", ":", -1)
    doc = F.left("entry", F.length("entry") - F.length(tf) - 1)
    return entries.where(F.col("entry") != "").select(
        "word", doc.alias("doc"), tf.cast("bigint").alias("tf")
    )


def posting_blocks(index: DataFrame, block_size: int = 128) -> DataFrame:
    """Split each word's posting list into numbered blocks of up to `block_size` documents."""
    if block_size < 1:
        raise ValueError(f"a block needs at least one document, not {block_size}")
    blocks = IndexBlocks(index)
    cumulative = apply_window_functions(
        blocks.vocabulary, ["word"], ["block"], {"sum": running_total("spread")}
    )
    offsets = cumulative.select(
        "block", "slot", (F.col("sum") - F.col("spread")).alias("before")
    )

    def split_into_runs(block: Block, block_offsets: pa.Table) -> pa.Table:
        return _format_posting_runs(
            block, block_offsets.sort_by("slot")["before"].to_numpy(), block_size
        )

    keys = ["word", "block_no"]
    runs = repartition_if_large(
        blocks.apply(split_into_runs, offsets, _RUNS_SCHEMA),
        keys,
        blocks.entries / ENTRIES_PER_ROW,
    )
    sorted_runs = F.sort_array(F.collect_list(F.struct("first_doc", "postings")))
    return runs.groupBy(keys).agg(
        F.sum("docs").cast("int").alias("docs"),
        F.min("first_doc").alias("first_doc"),
        F.max("last_doc").alias("last_doc"),
        F.array_join(sorted_runs["postings"], "").alias("postings"),
    )


def word_positions(lines: DataFrame) -> DataFrame:
    """Return `(word, doc, position)`, numbering each document's words across lines and files.

    Only lines are shuffled, to compute a running word count. The far more numerous words are not.
    """
    with_lengths = documents(lines).select(
        "doc",
        *schemas.LINE_LOCATION_COLUMNS,
        "line",
        count_words_in_text("line").alias("length"),
    )
    cumulative = apply_window_functions(
        with_lengths,
        ["doc"],
        schemas.LINE_LOCATION_COLUMNS,
        {"through": running_total("length")},
    )
    tokens = cumulative.select("*", F.posexplode(words("line")).alias("index", "word"))
    position = F.col("through") - F.col("length") + F.col("index") + 1
    return tokens.select("word", "doc", position.alias("position"))


def summarise_documents(index: DataFrame) -> DataFrame:
    """Return `(doc, distinct_words, total_words, top_word)`; ties go to the word that sorts first."""
    return index.groupBy("doc").agg(
        F.count("*").alias("distinct_words"),
        F.sum("tf").alias("total_words"),
        F.min(F.struct(-F.col("tf"), "word"))["word"].alias("top_word"),
    )


class StoredIndex:
    """An incrementally updated index whose update cost depends only on the changed files.

    Counts are stored per file, because an update replaces one file and a document may span several.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self.files = RevisedFiles(
            spark, path, "file_path string, word string, tf bigint"
        )

    def build_if_missing(self, text_path: str) -> None:
        """Build the index from `text_path` unless it already exists."""
        if not self.files.rows.exists():
            lines = read_line_source(self._spark, text_path)
            file_sizes = lines.groupBy("file_path").agg(
                F.sum(F.octet_length("line")).alias("bytes")
            )
            files = materialize_with_stats(file_sizes, total=F.sum("bytes"))
            self.files.fill(
                term_frequency(lines, doc="file_path", lengths=files.frame), files
            )

    def apply(self, updates: DataFrame, label: str) -> int:
        """Atomically merge the updates that are newer than the index."""
        count_words = partial(term_frequency, doc="file_path", text="body")
        return self.files.apply(updates, label, count_words)

    def read(self) -> DataFrame:
        """Return the flat index `(word, doc, tf)`.

        Only files that share a document name need aggregating. If the list of those files is too
        large to broadcast, all rows are aggregated instead.
        """
        file_sizes = documents(self.files.sizes())
        is_shared = F.count("*").over(Window.partitionBy("doc")) > 1
        files = materialize_with_stats(
            file_sizes.withColumn("is_shared", is_shared), total=F.sum(ROW_COUNT_COL)
        )
        shared_files = materialize_with_stats(
            files.frame.where("is_shared").drop("doc"), total=F.sum(ROW_COUNT_COL)
        )
        counts = self.files.read(sizes=files.frame)

        def sum_term_frequencies(
            file_counts: DataFrame, file_stats: MaterializedFrame
        ) -> DataFrame:
            partitioned = repartition_if_large(
                documents(file_counts),
                ["word", "doc"],
                file_stats.figures["total"] or 0,
            )
            return partitioned.groupBy("word", "doc").agg(F.sum("tf").alias("tf"))

        if shared_files.size_in_bytes > get_broadcast_threshold(self._spark):
            return sum_term_frequencies(counts, files)
        shared_paths = F.broadcast(shared_files.frame.select("file_path"))
        single_file_counts = documents(
            counts.join(shared_paths, "file_path", "left_anti")
        ).drop("file_path")
        return sum_term_frequencies(
            self.files.read(only=shared_paths, sizes=shared_files.frame), shared_files
        ).unionByName(single_file_counts)


@job
def build_index(spark: SparkSession, input_path: str, output_path: str) -> JobResult:
    """Write the inverted index as `word TAB postings` lines sorted by word."""
    postings = materialize(
        posting_lists(index_documents(read_line_source(spark, input_path)))
    )
    return _write_posting_lists(postings, output_path)


@job
def store_term_frequencies(
    spark: SparkSession, input_path: str, output_path: str
) -> JobResult:
    """Write the index as a flat table of `(word, doc, tf)`."""
    return publish_table(
        index_documents(read_line_source(spark, input_path)), output_path
    )


@job
def store_posting_blocks(
    spark: SparkSession, input_path: str, output_path: str, *, block_size: int = 128
) -> JobResult:
    """Write the index as a table of bounded-size blocks, so posting lists can be read in chunks."""
    blocks = posting_blocks(
        index_documents(read_line_source(spark, input_path)), block_size
    )
    return publish_table(blocks, output_path)


@job
def store_word_positions(
    spark: SparkSession, input_path: str, output_path: str
) -> JobResult:
    """Write a positional index `(word, doc, position)` for phrase and proximity search."""
    lines = read_line_source(spark, input_path, located=True)
    return publish_table(word_positions(lines), output_path)


@job
def export_and_reload_index(
    spark: SparkSession, input_path: str, output_path: str
) -> JobResult:
    """Export the index as text, read it back and summarise each document from the reloaded data.

    Documents whose names contain a semicolon, tab or line break would be ambiguous and are excluded.
    """
    index = index_documents(read_line_source(spark, input_path)).where(
        ~F.col("doc").rlike("[;\t\n\r]")
    )
    report = _write_posting_lists(posting_lists(index), output_path).report
    reloaded = parse_posting_lists(
        read_key_values(spark, output_path).toDF("word", "postings")
    )
    estimated_rows = size_in_bytes(spark, output_path) / _BYTES_PER_POSTING
    return JobResult(
        summarise_documents(repartition_if_large(reloaded, ["doc"], estimated_rows)),
        report,
    )


@job
def update_index(
    spark: SparkSession,
    text_path: str,
    updates_path: str,
    output_path: str,
    run_id: str,
) -> JobResult:
    """Merge updated, new and deleted files into a stored index, and return the flat index.

    If the index does not exist, it is first built from `text_path`.
    """
    index = StoredIndex(spark, output_path)
    index.build_if_missing(text_path)
    rows_written = index.apply(
        read_table(spark, updates_path, schemas.TEXT_UPDATES_SCHEMA), run_id
    )
    return JobResult(index.read(), {"rows_written": rows_written})


def _write_posting_lists(postings: DataFrame, path: str) -> JobResult:
    rows_written = write_key_values(postings, path, "word", "postings")
    return JobResult(postings, {"rows_written": rows_written})


def _format_posting_runs(
    block: Block, before: np.ndarray | int = 0, block_size: int = 2**62
) -> pa.Table:
    """Serialize an index block's postings as runs of consecutive documents (`_RUNS_SCHEMA`).

    `before` is the number of documents that precede this block in each word's posting list. No run
    crosses a multiple of `block_size` in the full list.
    """
    doc_rank = np.argsort(pc.sort_indices(block.docs.fill_null("")).to_numpy())
    sort_order = np.argsort(block.slot * len(doc_rank) + doc_rank[block.row])
    doc_freq = np.bincount(block.slot)
    position_offsets = before - np.cumsum(doc_freq) + doc_freq

    def format_batch(start: int) -> pa.RecordBatch:
        indices = sort_order[start : start + _POSTINGS_PER_BATCH]
        docs = block.docs.take(block.row[indices])
        slot = block.slot[indices]
        block_no = (
            start + np.arange(len(slot)) + position_offsets[slot]
        ) // block_size + 1
        run_starts = np.flatnonzero(
            np.diff(slot, prepend=-1) | np.diff(block_no, prepend=0)
        )
        run_offsets = np.append(run_starts, len(slot)).astype(np.int32)
        tf = pa.array(block.tf[indices]).cast(pa.string())
        postings = pc.binary_join_element_wise(docs, ":", tf, ";", "").fill_null("")
        return pa.record_batch(
            {
                "word": block.words.take(slot[run_starts]),
                "block_no": block_no[run_starts].astype(np.int32),
                "docs": np.diff(run_offsets),
                "first_doc": docs.take(run_starts),
                "last_doc": docs.take(run_offsets[1:] - 1),
                "postings": pc.binary_join(
                    pa.ListArray.from_arrays(run_offsets, postings), ""
                ),
            }
        )

    return pa.Table.from_batches(
        map(format_batch, range(0, len(sort_order), _POSTINGS_PER_BATCH))
    )
