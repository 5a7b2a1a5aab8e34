"""Test stream recovery: each stream reads its input in random order over several micro-batches,
is interrupted midway, and must still match its reference SQL query over the full input.
"""

import random
import time
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from linemill.jobs.cells import split_valid_and_invalid_edits
from linemill.operators.records import parse_scores
from linemill.queries import code, dedup, index, scores, students, visits, words
from linemill.sources.inputs import load_table, table_path
from linemill.sources.versioned import CommitLog, VersionedTable, open_cell_table
from linemill.streaming.counts import stream_identifier_counts, stream_word_counts
from linemill.streaming.index import stream_index
from linemill.streaming.logs import stream_distinct_lines, stream_visitors
from linemill.streaming.scores import stream_mean_scores
from linemill.streaming.students import stream_mean_age
from tests.helpers import (
    assert_matches_sql,
    to_multiset,
    make_line_rows,
    stopped_at,
    write_parquet,
)

NUM_BATCHES = 3


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "out")


@pytest.fixture
def interrupted(spark, awkward_dir, tmp_path, output):
    """Return a runner that crashes a stream in its second batch, adds the last file and restarts."""

    def run(stream_job, table_name, dies_at, after_commit=False, initial_table=None):
        rows = pq.read_table(table_path(awkward_dir, table_name))
        shuffled_indices = random.Random(8).sample(range(len(rows)), len(rows))
        input_dir = tmp_path / "incoming"
        input_dir.mkdir()

        def write_batch(batch_id):
            pq.write_table(
                rows.take(shuffled_indices[batch_id::NUM_BATCHES]),
                input_dir / f"{batch_id}.parquet",
            )

        def run_stream():
            initial_paths = (
                [table_path(awkward_dir, initial_table)] if initial_table else []
            )
            return stream_job(
                spark, *initial_paths, input_dir, output, files_per_batch=1
            ).rows

        for batch_id in range(NUM_BATCHES - 1):
            write_batch(batch_id)
        with stopped_at(dies_at, "1", after_commit):
            run_stream()
        write_batch(NUM_BATCHES - 1)
        return run_stream()

    return run


@pytest.mark.parametrize("after_commit", [False, True])
def test_word_counts_match_sql_after_restart(interrupted, awkward_dir, after_commit):
    counts_df = interrupted(stream_word_counts, "text_lines", "counts", after_commit)
    assert_matches_sql(counts_df, words.RUNNING_COUNTS_SQL, awkward_dir)


@pytest.mark.parametrize("after_commit", [False, True])
def test_distinct_lines_are_emitted_exactly_once(
    interrupted, awkward_dir, after_commit
):
    lines_df = interrupted(stream_distinct_lines, "visit_lines", "lines", after_commit)
    assert_matches_sql(lines_df, dedup.DISTINCT_LINES_SQL, awkward_dir)


def test_identifier_counts_write_one_version_per_change(
    spark, interrupted, awkward_dir, output
):
    cells_df = interrupted(
        stream_identifier_counts, "source_lines", "wordcount", after_commit=True
    )
    assert_matches_sql(cells_df.drop("version"), code.IDENTIFIER_CELLS_SQL, awkward_dir)
    versions_df = (
        open_cell_table(spark, f"{output}/wordcount")
        .read()
        .where(F.col("row_key") == "Core")
    )
    assert sorted(row.version for row in versions_df.collect()) == [1, 2, 3]


def test_mean_scores_quarantine_each_invalid_line_once(
    spark, interrupted, awkward_dir, output
):
    means_df = interrupted(
        stream_mean_scores, "score_lines", "quarantine", after_commit=True
    )
    assert_matches_sql(means_df, scores.RUNNING_MEANS_SQL, awkward_dir)
    rejected_df = (
        parse_scores(load_table(spark, awkward_dir, "score_lines"))
        .rejected()
        .drop("arrived_at")
    )
    assert to_multiset(
        VersionedTable.open(spark, f"{output}/quarantine").read()
    ) == to_multiset(rejected_df)


@pytest.mark.parametrize("dies_at", ["rows", "revisions"])
def test_index_handles_out_of_order_updates(interrupted, awkward_dir, dies_at):
    postings_df = interrupted(
        stream_index, "text_updates", dies_at, initial_table="text_lines"
    )
    assert_matches_sql(postings_df, index.UPDATED_TERM_FREQUENCIES_SQL, awkward_dir)


@pytest.mark.parametrize("dies_at", ["counted", "visitors", "days"])
def test_daily_visitors_route_late_visits_to_separate_table(
    spark, interrupted, awkward_dir, output, dies_at
):
    daily_df = interrupted(stream_visitors, "visit_lines", dies_at, after_commit=True)
    assert_matches_sql(daily_df, visits.ON_TIME_VISITORS_SQL, awkward_dir)
    late_df = VersionedTable.open(spark, f"{output}/late").read()
    assert late_df.count() == sum(day.late_hits for day in daily_df.collect()) > 0
    assert not list(Path(output).glob("checkpoints/*/state"))


@pytest.mark.parametrize("dies_at", ["cells", "totals"])
def test_each_batch_publishes_mean_age(
    spark, interrupted, awkward_dir, output, dies_at
):
    mean_df = interrupted(
        stream_mean_age,
        "student_edits",
        dies_at,
        after_commit=True,
        initial_table="student_cells",
    )
    assert_matches_sql(mean_df, students.EDITED_MEAN_AGE_SQL, awkward_dir)
    published_table = open_cell_table(spark, f"{output}/StudentAge")
    assert published_table.log.labels() == ["0", "1", "2"]
    expected_cell = (
        "student_avgage",
        "avg_age",
        "age",
        NUM_BATCHES,
        str(mean_df.first().average),
    )
    assert published_table.read().collect() == [expected_cell]
    _, invalid_df = split_valid_and_invalid_edits(
        load_table(spark, awkward_dir, "student_edits")
    )
    assert to_multiset(
        VersionedTable.open(spark, f"{output}/quarantine").read()
    ) == to_multiset(invalid_df)


def test_follow_mode_processes_new_files_until_stopped(spark, tmp_path, output):
    input_dir = tmp_path / "incoming"
    commit_log = CommitLog(spark, f"{output}/counts")
    input_dir.mkdir()
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(stream_word_counts, spark, input_dir, output, follow=True)
        try:
            for batch_id in ("0", "1"):
                staged_file = Path(
                    write_parquet(tmp_path / "new.parquet", make_line_rows(["fox"]))
                )
                staged_file.rename(input_dir / f"{batch_id}.parquet")
                deadline = time.monotonic() + 120
                while not commit_log.find(batch_id):
                    assert time.monotonic() < deadline and not future.done()
                    time.sleep(0.1)
        finally:
            while not future.done():
                for query in spark.streams.active:
                    query.stop()
                time.sleep(0.1)
    assert future.result().rows.select("word", "count").collect() == [("fox", 2)]
