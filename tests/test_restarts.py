"""Test that jobs that update stored state recover when interrupted and restarted."""

import os
from datetime import date, datetime

import pyarrow.parquet as pq
import pytest

from linemill.cli import compact_table
from linemill.errors import LinemillError
from linemill.jobs import (
    cells,
    dedup,
    index,
    integers,
    students,
    text_files,
    visits,
    words,
)
from linemill.sources import schemas
from linemill.sources.versioned import VersionedTable, open_cell_table
from tests.helpers import (
    BASE_TIMESTAMP,
    to_multiset,
    make_line_rows,
    stopped_at,
    write_files,
    write_parquet,
    read_output_lines,
)

JANUARY, FEBRUARY, MARCH = (datetime(2024, month, 5) for month in (1, 2, 3))

parametrize_crash_timing = pytest.mark.parametrize(
    "after_commit", [False, True], ids=["during", "after"]
)


@pytest.fixture
def text(tmp_path):
    rows = make_line_rows(["red fox"], "/t/D1") + make_line_rows(
        ["red gone"], "/t/old/D1"
    )
    return write_parquet(tmp_path / "text.parquet", rows)


@pytest.fixture
def updates(tmp_path):
    rows = [
        (1, "/t/old/D1", None, MARCH, MARCH),
        (2, "/t/D2", "fox\nfox", MARCH, MARCH),
    ]
    return write_parquet(
        tmp_path / "updates.parquet", rows * 2, schemas.TEXT_UPDATES_SCHEMA
    )


@pytest.fixture
def logs(tmp_path):
    late_rows = make_line_rows(
        ["2024-01-02 a", "2024-2-1 b", "nonsense"], "/l/2", FEBRUARY
    )
    rows = make_line_rows(["2024-1-2 a"], "/l/1", JANUARY) + late_rows * 2
    return write_parquet(
        tmp_path / "logs.parquet", rows + make_line_rows(["2024-1-2 a"], "/l/3", MARCH)
    )


@pytest.fixture
def stored_cells(spark, tmp_path):
    rows = [
        ("s1", "info", "Name", 1, "ann"),
        ("s1", "result", "average", 7, "10"),
        ("s1", "result", "average", 8, "20"),
    ]
    source_path = write_parquet(tmp_path / "cells.parquet", rows, schemas.CELLS_SCHEMA)
    cells.import_cells(spark, source_path, tmp_path / "table")
    return rows, open_cell_table(spark, str(tmp_path / "table"))


def test_ranking_resumes_from_stored_counts(spark, tmp_path, text):
    with stopped_at("ranking", "run"):
        words.rank_vocabulary(spark, text, tmp_path / "out", "run")
    result = words.rank_vocabulary(
        spark, tmp_path / "no longer there", tmp_path / "out", "run"
    )
    assert result.report == {"resumed": True}
    assert to_multiset(result.rows) == to_multiset(
        [("red", 2, 1, 0.5), ("fox", 1, 2, 0.75), ("gone", 1, 3, 1.0)]
    )


@parametrize_crash_timing
def test_word_count_update_is_applied_exactly_once(
    spark, tmp_path, text, updates, after_commit
):
    args = (spark, text, updates, tmp_path / "counts", "run")
    with stopped_at("counts", "run", after_commit):
        words.update_word_counts(*args)
    changed_df = words.update_word_counts(*args).rows
    assert to_multiset(changed_df) == to_multiset(
        [("red", 2, 1), ("fox", 1, 3), ("gone", 1, 0)]
    )
    stored_df = VersionedTable.open(spark, str(tmp_path / "counts")).read()
    assert to_multiset(stored_df) == to_multiset([("red", 1), ("fox", 3)])


@pytest.mark.parametrize("dies_at", ["rows", "revisions"])
def test_interrupted_index_merge_preserves_old_index(
    spark, tmp_path, text, updates, dies_at
):
    index_path = str(tmp_path / "index")
    with stopped_at(dies_at, "run"):
        index.update_index(spark, text, updates, index_path, "run")
    old_postings = [("red", "D1", 2), ("fox", "D1", 1), ("gone", "D1", 1)]
    assert to_multiset(index.StoredIndex(spark, index_path).read()) == to_multiset(
        old_postings
    )
    merged_df = index.update_index(spark, text, updates, index_path, "run").rows
    assert to_multiset(merged_df) == to_multiset(
        [("red", "D1", 1), ("fox", "D1", 1), ("fox", "D2", 2)]
    )


def test_handles_duplicate_and_out_of_order_updates_across_runs(spark, tmp_path, text):
    counts_path = str(tmp_path / "counts")
    current_path = str(tmp_path / "current")
    first_update = (2, "/t/old/D1", "red fox", FEBRUARY, MARCH)
    updates_by_run = {
        "first": [first_update],
        "resent": [first_update, (3, "/t/D1", None, MARCH, MARCH)],
        "older": [
            (4, "/t/D1", "revived", JANUARY, MARCH),
            (1, "/t/old/D1", "fox\n", MARCH, MARCH),
        ],
    }
    for run_id, rows in updates_by_run.items():
        updates_path = write_parquet(
            tmp_path / f"{run_id}.parquet", rows, schemas.TEXT_UPDATES_SCHEMA
        )
        if run_id == "first":
            with stopped_at("counts", run_id):
                words.update_word_counts(spark, text, updates_path, counts_path, run_id)
        else:
            words.update_word_counts(spark, text, updates_path, counts_path, run_id)
        text_files.update_text(spark, text, updates_path, current_path, run_id)
        if run_id == "resent":
            assert len(compact_table(spark, current_path).report["current"]) == 1
    assert VersionedTable.open(spark, counts_path).read().collect() == [("fox", 1)]
    assert words.count_words(
        spark, current_path, tmp_path / "fresh"
    ).rows.collect() == [("fox", 1)]


@pytest.fixture
def sorted_output(spark, tmp_path):
    integers.sort_integers(
        spark, write_files(tmp_path / "old", {"1": [5, 1]}), tmp_path / "sorted"
    )
    return (
        spark,
        write_files(tmp_path / "new", {"2": [3, 1]}),
        tmp_path / "sorted",
        "new",
    )


@pytest.mark.parametrize(
    "label, after_commit", [("new", False), ("new", True), ("new.published", False)]
)
def test_sorted_merge_adds_new_values_exactly_once(
    tmp_path, sorted_output, label, after_commit
):
    with stopped_at("sorted_recovery", label, after_commit):
        integers.merge_sorted_integers(*sorted_output)
    if label == "new":
        assert read_output_lines(tmp_path / "sorted") == ["1\t1", "5\t2"]
    else:
        (tmp_path / "sorted" / "_SUCCESS").unlink()
    for _ in range(2):
        result = integers.merge_sorted_integers(*sorted_output)
        assert read_output_lines(tmp_path / "sorted") == [
            "1\t1",
            "1\t2",
            "3\t3",
            "5\t4",
        ]
        assert result.rows.collect() == [
            (1, 1, 1),
            (1, 2, None),
            (3, 3, None),
            (5, 4, 2),
        ]


def test_sorted_merge_rejects_incomplete_output(tmp_path, sorted_output):
    (tmp_path / "sorted" / "_SUCCESS").unlink()
    with pytest.raises(LinemillError, match="unfinished"):
        integers.merge_sorted_integers(*sorted_output)


@pytest.mark.parametrize("dies_at", ["loaded", "visits"])
def test_visit_load_resumes_from_incomplete_month(spark, tmp_path, logs, dies_at):
    with stopped_at(dies_at, "2024-02.1"):
        visits.load_visits(spark, logs, tmp_path / "visits")
    result = visits.load_visits(spark, logs, tmp_path / "visits")
    assert result.report["rows_upserted"] == {"2024-02.1": 2, "2024-03.1": 1}
    expected = [
        (date(2024, 1, 2), "a", 3, JANUARY),
        (date(2024, 2, 1), "b", 1, FEBRUARY),
    ]
    assert to_multiset(result.rows) == to_multiset(expected)
    rejected_df = VersionedTable.open(spark, str(tmp_path / "visits_quarantine")).read()
    assert rejected_df.collect() == [("/l/2", 200, "nonsense", "wrong_token_count")]


def test_new_files_are_loaded_regardless_of_arrival_time(spark, tmp_path):
    for i, day in enumerate([9, 9, 5, 20]):
        rows = make_line_rows(
            ["2024-1-2 a", f"line {i}"], f"/l/{i}", datetime(2024, 1, day)
        )
        write_parquet(tmp_path / "logs" / f"{i}.parquet", rows)
        load_result = visits.load_visits(spark, tmp_path / "logs", tmp_path / "visits")
        dedup_result = dedup.deduplicate_deliveries(
            spark, tmp_path / "logs", tmp_path / "seen"
        )
    assert load_result.rows.collect() == [(date(2024, 1, 2), "a", 4, JANUARY)]
    assert dedup_result.rows.count() == 5


def test_appending_to_raw_log_counts_only_new_line(spark, tmp_path):
    lines = ["2024-1-2 a", "2024-1-2 b"]
    for num_lines in (1, 2):
        logs_dir = write_files(tmp_path / "logs", {"gate.log": lines[:num_lines]})
        os.utime(f"{logs_dir}/gate.log", (0, num_lines * 10**8))
        visits_df = visits.load_visits(spark, logs_dir, tmp_path / "visits").rows
    assert to_multiset(visits_df.select("address", "hits")) == to_multiset(
        [("a", 1), ("b", 1)]
    )


def test_incremental_deduplication_is_idempotent(spark, tmp_path, logs):
    args = (spark, logs, tmp_path / "seen")
    with stopped_at("seen", "2024-02.1"):
        dedup.deduplicate_deliveries(*args)
    resumed = dedup.deduplicate_deliveries(*args)
    assert resumed.report["rows_appended"] == {"2024-02.1": 3}
    rerun = dedup.deduplicate_deliveries(*args)
    assert (rerun.report["rows_appended"], rerun.rows.count()) == ({}, 4)


def test_tombstone_masks_older_versions_put_in_later_runs(
    spark, tmp_path, stored_cells
):
    rows, table = stored_cells
    cell_key = ("s1", "result", "average")
    edits_by_run = {
        "delete": [(1, "delete", *cell_key, 9, None, BASE_TIMESTAMP)],
        "puts": [
            (n, "put", *cell_key, version, "x", BASE_TIMESTAMP)
            for n, version in [(2, 5), (3, 10)]
        ],
    }
    for run_id, edits in edits_by_run.items():
        edits_path = write_parquet(
            tmp_path / f"{run_id}.parquet", edits, schemas.CELL_EDITS_SCHEMA
        )
        cells.merge_cell_edits(spark, edits_path, table.log.path, run_id)
    assert to_multiset(table.read()) == to_multiset([rows[0], (*cell_key, 10, "x")])

    cells.import_cells(spark, tmp_path / "cells.parquet", table.log.path)
    assert (
        cells.merge_cell_edits(spark, edits_path, table.log.path, "afresh").rows.count()
        == 5
    )


def test_cell_edits_are_merged_atomically(spark, tmp_path, stored_cells):
    rows, table = stored_cells
    edits = [
        (1, "delete", "s1", "result", "average", 7, None, BASE_TIMESTAMP),
        (2, "put", "s1", "info", "Name", 1, "Ann", BASE_TIMESTAMP),
        (3, "PUT", "s1", "info", "Name", 2, "no", BASE_TIMESTAMP),
        (4, "put", "s1", None, "Name", 2, "no", BASE_TIMESTAMP),
        (5, "put", "s1", "info", "Name", None, "no", BASE_TIMESTAMP),
    ]
    edits_path = write_parquet(
        tmp_path / "edits.parquet", edits * 2, schemas.CELL_EDITS_SCHEMA
    )
    with stopped_at("table", "run"):
        cells.merge_cell_edits(spark, edits_path, table.log.path, "run")
    assert to_multiset(table.read()) == to_multiset(rows)
    for run_id in ("run", "again"):
        cells.merge_cell_edits(spark, edits_path, table.log.path, run_id)
        assert to_multiset(table.read()) == to_multiset(
            [("s1", "info", "Name", 1, "Ann"), rows[2]]
        )
    reasons = pq.read_table(tmp_path / "table_quarantine")["reason"].to_pylist()
    assert sorted(reasons) == ["incomplete_cell", "missing_version", "unknown_op"]


def test_trimming_cell_versions_is_idempotent(spark, stored_cells):
    rows, table = stored_cells
    for _ in range(2):
        cells.trim_cell_versions(spark, table.log.path, keep=1)
        assert to_multiset(table.read()) == to_multiset([rows[0], rows[2]])


def test_missing_cell_table_raises_error(spark, tmp_path):
    with pytest.raises(LinemillError, match="no versioned table"):
        cells.trim_cell_versions(spark, tmp_path / "misspelled")


@parametrize_crash_timing
def test_restart_does_not_duplicate_mean_score(
    spark, tmp_path, stored_cells, after_commit
):
    rows, table = stored_cells
    scores_dir = write_files(
        tmp_path / "sheets", {"art.txt": ["ann 50 ann 61 stranger 1"]}
    )
    with stopped_at("table", "run", after_commit):
        students.store_mean_scores(spark, scores_dir, table.log.path, "run")
    result = students.store_mean_scores(spark, scores_dir, table.log.path, "run")
    assert result.rows.collect() == [("s1", 9, "55", True)]
    assert to_multiset(table.read()) == to_multiset(
        [*rows, ("s1", "result", "average", 9, "55")]
    )
