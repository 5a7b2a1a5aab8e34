"""Word counts and derived statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linemill.functions.text import words
from linemill.jobs.base import JobResult, job
from linemill.jobs.index import StoredIndex
from linemill.operators.neighbours import find_min_neighbour_positions
from linemill.operators.ordering import add_global_position, sort_by_key
from linemill.operators.pairs import find_frequent_pairs
from linemill.operators.sketches import find_frequent_values
from linemill.operators.skew import lookup_join
from linemill.operators.tokens import tokenize, tokenize_with_context, word_count
from linemill.operators.windows import (
    group_total,
    apply_window_functions,
    row_position,
    running_total,
)
from linemill.plans.materialize import materialize
from linemill.sources import schemas
from linemill.sources.inputs import read_line_source, read_table
from linemill.sources.outputs import (
    ERROR_IF_EXISTS,
    OVERWRITE,
    check_writable,
    write_key_values,
)
from linemill.sources.revised import RevisedFiles
from linemill.sources.versioned import MERGE, VersionedTable

WORD_COUNTS_SCHEMA = "word string, count bigint"
WORD_RANKING_SCHEMA = f"{WORD_COUNTS_SCHEMA}, position bigint, coverage double"


def rank_words(counts: DataFrame) -> DataFrame:
    """Add `position` by descending count and `coverage`, the cumulative share of all tokens."""
    ranked = apply_window_functions(
        counts,
        keys=[],
        order=[F.desc("count"), "word"],
        functions={
            "position": row_position(),
            "covered": running_total("count"),
            "total": group_total("count"),
        },
    )
    coverage = F.col("covered") / F.col("total")
    return ranked.select("word", "count", "position", coverage.alias("coverage"))


def suggest_spellings(counts: DataFrame) -> DataFrame:
    """Return `(word, count, suggestion, suggestion_count)` for likely misspellings.

    The suggestion is the most frequent word at edit distance 1, with ties broken lexicographically.
    Words without a more frequent suggestion are omitted.
    """
    ranked = add_global_position(materialize(counts), [F.desc("count"), "word"])
    best_neighbours = find_min_neighbour_positions(ranked).where(
        F.col("neighbour") < F.col("position")
    )
    suggestions = ranked.toDF("suggestion", "suggestion_count", "neighbour")
    return (
        lookup_join(
            materialize(ranked.join(best_neighbours, "position")),
            suggestions,
            ["neighbour"],
        )
        .where(F.col("suggestion_count") > F.col("count"))
        .select("word", "count", "suggestion", "suggestion_count")
    )


def count_bigrams(lines: DataFrame) -> DataFrame:
    """Return `(word, next_word, count, share)` per bigram; `share` sums to 1 for each `word`."""
    bigram_counts = materialize(
        tokenize_with_context(lines)
        .select("word", F.get("words", F.col("index") + 1).alias("next_word"))
        .where(F.col("next_word").isNotNull())
        .groupBy("word", "next_word")
        .count()
    )
    word_totals = bigram_counts.groupBy("word").agg(F.sum("count").alias("total"))
    share = (F.col("count") / F.col("total")).alias("share")
    return lookup_join(bigram_counts, word_totals, ["word"]).select(
        "word", "next_word", "count", share
    )


def find_cooccurring_words(lines: DataFrame, min_lines: int = 5) -> DataFrame:
    """Return `(word_a, word_b, line_count, lift)` for words that share at least `min_lines` lines.

    `lift` is the ratio of observed co-occurrences to those expected under independence.
    """
    count_product = F.col("a_count").cast("double") * F.col("b_count")
    return find_frequent_pairs(lines.select("line"), words("line"), min_lines).select(
        F.col("a").alias("word_a"),
        F.col("b").alias("word_b"),
        F.col("together").alias("line_count"),
        (F.col("together").cast("double") * F.col("sets") / count_product).alias(
            "lift"
        ),
    )


def estimate_frequent_words(lines: DataFrame, inverse_support: int = 1000) -> DataFrame:
    """Return `(word, estimate, total_words)` for words with frequency >= `1 / inverse_support`."""
    frequent_words = find_frequent_values(
        tokenize(lines.select("line")), "word", inverse_support
    )
    return frequent_words.toDF("word", "estimate", "total_words")


@job
def count_words(spark: SparkSession, input_path: str, output_path: str) -> JobResult:
    """Write `word TAB count` lines sorted by word. The output path must not exist yet."""
    return _write_counts(spark, input_path, output_path, ERROR_IF_EXISTS)


@job
def recount_words(spark: SparkSession, input_path: str, output_path: str) -> JobResult:
    """Write `word TAB count` lines sorted by word, overwriting any existing or partial output."""
    return _write_counts(spark, input_path, output_path, OVERWRITE)


@job
def rank_vocabulary(
    spark: SparkSession, input_path: str, output_path: str, run_id: str
) -> JobResult:
    """Write word counts to `counts`, then their ranking to `ranking`, under the output path.

    An interrupted run resumes from its stored counts when restarted with the same `run_id`.
    """
    counts_table = VersionedTable(spark, f"{output_path}/counts", WORD_COUNTS_SCHEMA)
    ranking_table = VersionedTable(spark, f"{output_path}/ranking", WORD_RANKING_SCHEMA)
    resumed = counts_table.has(run_id)
    if not resumed:
        counts_table.replace(word_count(read_line_source(spark, input_path)), run_id)
    if not ranking_table.has(run_id):
        ranking_table.replace(rank_words(counts_table.written_by(run_id)), run_id)
    return JobResult(ranking_table.written_by(run_id), {"resumed": resumed})


@job
def update_word_counts(
    spark: SparkSession,
    text_path: str,
    updates_path: str,
    output_path: str,
    run_id: str,
) -> JobResult:
    """Incrementally update a word-count table for inserted, updated and deleted files.

    A missing table is built from `text_path`. The companion `files` table tracks each file's counts
    and the update they reflect, so updates may be duplicated or arrive out of order across runs.
    Only changed words are written, once per `run_id`. Returns their `(word, old_count, new_count)`.
    """
    index = StoredIndex(spark, f"{output_path}/files")
    index.build_if_missing(text_path)
    table = VersionedTable(spark, output_path, WORD_COUNTS_SCHEMA, key=["word"])
    if not table.exists():
        table.replace(
            index.files.read().groupBy("word").agg(F.sum("tf").alias("count"))
        )
    index.apply(read_table(spark, updates_path, schemas.TEXT_UPDATES_SCHEMA), run_id)
    # An earlier run may have failed after committing to the index but before updating the counts.
    applied_labels = set(table.log.labels()) - {run_id}
    pending_labels = (
        label
        for label in index.files.revisions.log.labels(MERGE)
        if label not in applied_labels
    )
    return {
        label: _update_counts(table, index.files, label) for label in pending_labels
    }[run_id]


def _update_counts(table: VersionedTable, files: RevisedFiles, label: str) -> JobResult:
    old_rows, new_rows = files.changes(label)
    signed_counts = new_rows.select("word", "tf").union(
        old_rows.select("word", -F.col("tf"))
    )
    deltas = (
        signed_counts.groupBy("word")
        .agg(F.sum("tf").alias("change"))
        .where(F.col("change") != 0)
    )
    old_count = F.coalesce("count", F.lit(0))
    changed_words = materialize(
        deltas.join(table.read(before=label), "word", "left").select(
            "word",
            old_count.alias("old_count"),
            (old_count + F.col("change")).alias("new_count"),
        )
    )
    counts = changed_words.select("word", F.col("new_count").alias("count"))
    is_deleted = F.col("count") == 0
    rows_written = table.upsert(
        counts.where(~is_deleted), label, delete=counts.where(is_deleted)
    )
    return JobResult(changed_words, {"rows_written": rows_written})


def _write_counts(
    spark: SparkSession, input_path: str, output_path: str, mode: str
) -> JobResult:
    check_writable(spark, output_path, mode)
    counts = materialize(word_count(read_line_source(spark, input_path)))
    rows_written = write_key_values(
        sort_by_key(counts, ["word"]), output_path, "word", "count", mode
    )
    return JobResult(counts, {"rows_written": rows_written})
