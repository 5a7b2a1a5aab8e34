import json

import pyarrow.parquet as pq
import pytest

from linemill.cli import main
from linemill.queries import cells, search
from linemill.sources.inputs import table_path
from linemill.sources.versioned import VersionedTable
from tests.helpers import assert_matches_sql, write_files, read_output_lines

pytestmark = pytest.mark.usefixtures("spark")


def test_job_prints_json_report(tmp_path, capsys):
    source = write_files(tmp_path / "in", {"a": ["1 2", "1 3", "", "x"]})
    assert main(["report-pairs", source, str(tmp_path / "out"), "--by-first"]) == 0
    expected_report = {
        "good_lines": 2,
        "skipped_lines": 1,
        "bad_lines": 1,
        "rows_written": 3,
    }
    assert json.loads(capsys.readouterr().out) == expected_report
    assert read_output_lines(tmp_path / "out") == ["-" * 17, "1\t2", "1\t3"]


@pytest.mark.parametrize("paths", [["in"], ["in", "out", "extra"]])
def test_word_count_requires_exactly_two_paths(paths):
    with pytest.raises(SystemExit, match="2"):
        main(["count-words", *paths])


@pytest.mark.parametrize(
    ("source", "message"), [("in", "1 bad records"), ("absent", "absent")]
)
def test_failed_job_prints_error_and_returns_exit_code_1(
    tmp_path, capsys, source, message
):
    write_files(tmp_path / "in", {"a": ["ann"]})
    assert (
        main(
            [
                "average-scores",
                str(tmp_path / source),
                str(tmp_path / "out"),
                "--strict",
            ]
        )
        == 1
    )
    assert message in capsys.readouterr().err
    assert not (tmp_path / "out").exists()


def test_query_result_is_written_as_parquet(tmp_path, awkward_dir):
    assert (
        main(["query", "integer_percentiles", awkward_dir, str(tmp_path / "out")]) == 0
    )
    assert pq.read_table(tmp_path / "out").num_rows == 101
    assert main(["query", "no_such_query", awkward_dir, str(tmp_path / "out")]) == 1


@pytest.mark.parametrize(
    ("options", "sql"),
    [([], search.ALL_WORD_MATCHES_SQL), (["--ranked"], search.RANKED_MATCHES_SQL)],
    ids=["all words", "ranked"],
)
def test_stored_index_search_matches_reference_sql(
    spark, tmp_path, awkward_dir, options, sql
):
    index_path = str(tmp_path / "index")
    matches_path = str(tmp_path / "matches")
    searches_path = table_path(awkward_dir, "saved_searches")
    assert (
        main(
            [
                "store-term-frequencies",
                table_path(awkward_dir, "text_lines"),
                index_path,
            ]
        )
        == 0
    )
    assert (
        main(["search-index", index_path, searches_path, matches_path, *options]) == 0
    )
    assert_matches_sql(spark.read.parquet(matches_path), sql, awkward_dir)


def test_compaction_preserves_rows(spark, tmp_path, awkward_dir):
    path = str(tmp_path / "students")
    assert main(["import-cells", table_path(awkward_dir, "student_cells"), path]) == 0
    assert (
        main(
            ["merge-cell-edits", table_path(awkward_dir, "student_edits"), path, "run"]
        )
        == 0
    )
    assert main(["compact-table", path]) == 0
    table = VersionedTable.open(spark, path)
    assert len(table.log.live()) == 1
    assert_matches_sql(table.read(), cells.EDITED_CELLS_SQL, awkward_dir)
