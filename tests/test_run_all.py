import pytest

from linemill.errors import JobsFailedError
from linemill.jobs.run_all import STEPS, run_all
from linemill.sources.schemas import CELLS_SCHEMA
from linemill.sources.versioned import VersionedTable
from tests.helpers import write_files, write_parquet, read_output_lines

INPUTS = {
    "text_lines/D0.txt": ["red fox", "red"],
    "score_lines/art.txt": ["ann 80"],
    "visit_lines/a.log": ["2024-1-3 x"] * 3,
    "number_lines/a.txt": ["2", "one"],
    "pair_lines/a.txt": ["1 2"],
    "source_lines/A.java": ["class A"],
}


def test_restart_reruns_only_incomplete_jobs(spark, tmp_path):
    input_dir = write_files(tmp_path / "data", INPUTS)
    output_dir = tmp_path / "out"
    student_cells = [("s", "info", "Name", 1, "Ann"), ("s", "info", "Age", 1, "20")]
    write_parquet(
        tmp_path / "data" / "student_cells.parquet", student_cells, CELLS_SCHEMA
    )

    with pytest.raises(JobsFailedError, match="^integer_sort failed"):
        run_all(spark, input_dir, output_dir, "nightly", strict=True)
    ledger = (
        VersionedTable.open(spark, str(output_dir / "ledger" / "nightly"))
        .read()
        .collect()
    )
    assert len(ledger) == len(STEPS) == 9
    assert [(row.job, row.status) for row in ledger if row.error] == [
        ("integer_sort", "failed")
    ]

    write_files(input_dir, {"number_lines/a.txt": ["2", "1"]})
    (output_dir / "word_counts" / "_SUCCESS").unlink()
    result = run_all(spark, input_dir, output_dir, "nightly", strict=True)
    ledger = {row.job: row[1:] for row in result.rows.collect()}
    assert result.report == {"ran": ["word_count", "integer_sort"]}
    assert ledger["integer_sort"] == ("succeeded", 2, 2, 0, 2, None)
    assert ledger["line_dedup"] == ("succeeded", 1, 3, 0, 1, None)
    assert read_output_lines(output_dir / "integers") == ["1\t1", "2\t2"]
    assert read_output_lines(output_dir / "word_counts") == ["fox\t1", "red\t2"]
