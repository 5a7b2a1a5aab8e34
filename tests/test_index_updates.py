"""Check that an updated index is read in few scans, with or without its initial file manifest."""

from collections import Counter

import pytest

from linemill.jobs import index
from linemill.operators.skew import ROW_COUNT_COL, HotKeys
from linemill.plans.limits import BROADCAST_THRESHOLD_KEY, TASK_ROWS_KEY
from linemill.sources import schemas
from linemill.sources.versioned import VersionedTable
from tests.helpers import (
    BASE_TIMESTAMP,
    SimulatedCrash,
    to_multiset,
    frame,
    make_line_rows,
    settings,
    stages_run,
    write_parquet,
)

EDGE_CASE_LINES = [
    *[("/t/D1", "red fox red")] * 2,
    ("/t/D1", None),
    ("/old/D1", "fox"),
    ("/t/D2", "gone"),
    ("/t/D3", "red"),
    ("/t/D4", "red"),
    ("/old/D4", None),
    ("/t/blank", " "),
    (None, "no name no"),
]
EDGE_CASE_UPDATES = {
    "/t/D2": None,
    "/new/D3": "red\nnew",
    "/t/blank": "filled",
    "/t/empty": "",
}


def write_inputs(input_dir, text, updates):
    line_rows = [row for path, line in text for row in make_line_rows([line], path)]
    update_rows = [
        (n, *update, BASE_TIMESTAMP, BASE_TIMESTAMP)
        for n, update in enumerate(updates.items())
    ]
    return (
        write_parquet(input_dir / "text.parquet", line_rows),
        write_parquet(
            input_dir / "updates.parquet", update_rows * 2, schemas.TEXT_UPDATES_SCHEMA
        ),
    )


def build_expected_index(text, updates):
    current_lines = [(path, line) for path, line in text if path not in updates] + [
        *updates.items()
    ]
    term_frequencies = Counter(
        (word, path and path.rpartition("/")[2])
        for path, line in current_lines
        for word in (line or "").split()
    )
    return to_multiset((*entry, tf) for entry, tf in term_frequencies.items())


def test_stored_term_frequencies_are_scanned_twice_and_shuffled_once(spark, tmp_path):
    text = [
        (f"/t/D{n}", " ".join(f"word{k:03d}" for k in range(200))) for n in range(200)
    ]
    updates = {f"/t/D{n}": "rewritten" for n in range(50)} | {
        "/other/D99": "word000 new"
    }
    num_entries = 200 * 200
    index_path = str(tmp_path / "index")
    with settings(spark, {BROADCAST_THRESHOLD_KEY: "1k", TASK_ROWS_KEY: "4000"}):
        index.update_index(
            spark, *write_inputs(tmp_path, text, updates), index_path, "run"
        )
        with stages_run(spark) as stages:
            actual = to_multiset(index.StoredIndex(spark, index_path).read())
    assert actual == build_expected_index(text, updates)
    assert sum(stage.inputRecords() for stage in stages) < 2.2 * num_entries
    assert sum(stage.shuffleWriteRecords() for stage in stages) < 1.2 * num_entries
    assert max(stages, key=lambda stage: stage.shuffleReadRecords()).numTasks() >= 10


def test_compaction_preserves_index_of_edge_case_files(spark, tmp_path, either_size):
    input_paths = write_inputs(tmp_path, EDGE_CASE_LINES, EDGE_CASE_UPDATES)
    index_path = str(tmp_path / "index")
    expected = build_expected_index(EDGE_CASE_LINES, EDGE_CASE_UPDATES)
    assert (
        to_multiset(index.update_index(spark, *input_paths, index_path, "run").rows)
        == expected
    )
    stored_index = index.StoredIndex(spark, index_path)
    stored_index.files.compact()
    assert to_multiset(stored_index.read()) == expected


def test_rerun_recovers_from_crash_before_file_manifest_is_written(
    spark, tmp_path, monkeypatch
):
    job_args = (
        spark,
        *write_inputs(tmp_path, EDGE_CASE_LINES, EDGE_CASE_UPDATES),
        tmp_path / "index",
        "run",
    )
    original_replace = VersionedTable.replace

    def replace_then_crash(table, rows, label):
        original_replace(table, rows, label)
        raise SimulatedCrash

    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(VersionedTable, "replace", replace_then_crash)
        index.update_index(*job_args)
    assert to_multiset(index.update_index(*job_args).rows) == build_expected_index(
        EDGE_CASE_LINES, EDGE_CASE_UPDATES
    )


def test_large_files_are_detected_as_hot_keys_from_row_counts(spark):
    schema = f"file_path string, {ROW_COUNT_COL} bigint"
    row_counts_df = frame(
        spark, [("/t/journal", 900_000), ("/t/D1", 100), ("/t/blank", None)], schema
    )
    hot_keys = HotKeys(row_counts_df, ["file_path"])
    assert hot_keys.total_rows == 900_100
    assert hot_keys.split(row_counts_df)[1].collect() == [("/t/journal", 900_000)]
